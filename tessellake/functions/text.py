"""Text-cleaning column expressions (native regular expressions, Unicode-aware)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English and French stop words removed from token lists
STOP_WORDS = [
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that",
    "the", "this", "to", "was", "with",
    "au", "aux", "ce", "ces", "dans", "de", "des", "du", "elle", "en", "et", "il", "la", "le", "les", "leur", "ne",
    "pas", "par", "pour", "qui", "que", "sur", "un", "une",
]

URL = r"(https?://|www\.)\S*"
MENTION_OR_TAG = r"[@#][\p{L}\p{Nd}_]+"
NOT_WORDS = r"[^\p{L}\p{Nd}']+"


def clean_text(col: Column) -> Column:
    """Lower-case; drop URLs, mentions and hashtags; punctuation and emoji to spaces; single spaces."""
    t = F.lower(col)
    t = F.regexp_replace(t, URL, "")
    t = F.regexp_replace(t, MENTION_OR_TAG, "")
    return F.trim(F.regexp_replace(t, NOT_WORDS, " "))


def tokens(clean: Column, stop_words: list[str] = STOP_WORDS) -> Column:
    """Space-separated tokens of cleaned text, without stop words or empty strings."""
    return F.filter(F.split(clean, " "), lambda t: (t != "") & ~t.isin(stop_words))
