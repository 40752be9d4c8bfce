"""Rule-based quality filter that runs its cheapest, most selective rules first.

Each rule measures one number per text and rejects texts outside its range.  A
document goes as soon as one rule rejects it, so later rules see only what is
left.  The order comes from a sample: each rule's time and share of rejections
are measured by Spark tasks, and rules run by rejections per second.  The order
changes the time alone, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellake.llm.texts import BYTE_VALUES, Words, find_words, mix, span_hashes, sums_by_text, text_chunks
from tessellake.session import ship_package
from tessellake.sources.tables import read_table

SAMPLE_ROWS = 2_000
#: Marks of markup, tables and filler.
SYMBOLS = b"#*$%&|<>"
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_LETTER = _UPPER.copy()
_LETTER[97:123] = True
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(SYMBOLS)] = True


class Texts:
    """Some texts laid end to end; what rules measure is computed on first use and shared between them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> Texts:
        sizes = np.diff(self.offsets)
        kept = self.data[np.repeat(rows, sizes)]
        return Texts(kept, np.concatenate([[0], np.cumsum(sizes[rows])]))

    @cached_property
    def words(self) -> Words:
        return find_words(self.data, self.offsets, BYTE_VALUES)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.words.bounds)

    def count(self, bytes_wanted: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked in a table of 256."""
        return sums_by_text(bytes_wanted[self.data], self.offsets)

    @cached_property
    def word_chars(self) -> np.ndarray:
        return self.count(_WORD_LEADS)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self.count(_SYMBOL)

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Owner and hash of each line that holds a word."""
        breaks = np.flatnonzero(self.data == 10)
        ends = np.sort(np.concatenate([breaks, self.offsets[1:]]), kind="stable")
        starts = np.sort(np.concatenate([breaks + 1, self.offsets[:-1]]), kind="stable")
        owner = np.repeat(np.arange(len(self)), sums_by_text(self.data == 10, self.offsets) + 1)
        held = np.searchsorted(self.words.starts, ends) > np.searchsorted(self.words.starts, starts)
        starts, ends = starts[held], ends[held]
        return owner[held], span_hashes(BYTE_VALUES[self.data], starts, ends)

    @cached_property
    def n_lines(self) -> np.ndarray:
        return np.bincount(self._lines[0], minlength=len(self))

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of the same text."""
        owner, hashes = self._lines
        order, again = _repeats(owner, hashes)
        return np.bincount(owner[order[again]], minlength=len(self))

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words that stand in a run of three words found at least twice in the same text."""
        words, owner = self.words, self.words.owners()
        first = np.flatnonzero(owner[:-2] == owner[2:]) if len(owner) > 2 else np.zeros(0, dtype=np.int64)
        h = words.hashes
        runs = mix(mix(h[first] * np.uint64(3) + h[first + 1]) * np.uint64(5) + h[first + 2])
        order, again = _repeats(owner[first], runs)
        twice = again.copy()
        twice[:-1] |= again[1:]
        at = first[order[twice]]
        marked = np.zeros(len(owner) + 2, dtype=bool)
        for step in range(3):
            marked[at + step] = True
        return sums_by_text(marked[:len(owner)], words.bounds)


#: First bytes of characters that are not white space.
_WORD_LEADS = np.array([(b & 0xC0) != 0x80 and b not in (9, 10, 11, 12, 13, 32) for b in range(256)])


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal hashes of one owner together, and which rows in it equal the row before."""
    keys = mix(hashes + mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), dtype=bool)
    again[1:] = keys[order][1:] == keys[order][:-1]
    return order, again


@dataclass(frozen=True)
class Rule:
    """Rejects a text whose measure is below ``low`` or above ``high``."""

    name: str
    measure: Callable[[Texts], np.ndarray]
    low: float = -np.inf
    high: float = np.inf

    def rejects(self, texts: Texts) -> np.ndarray:
        value = self.measure(texts)
        return (value < self.low) | (value > self.high)


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


BASE_RULES = (
    Rule("words", lambda t: t.n_words, low=50),
    Rule("repeated_words", lambda t: 100 * t.n_repeat_words - 50 * t.n_words, high=0),
)
RULES = (
    Rule("symbols", lambda t: _share(t.n_symbols, t.n_words), high=0.2),
    Rule("capitals", lambda t: _share(t.count(_UPPER), t.count(_LETTER)), high=0.4),
    Rule("word_length", lambda t: _share(t.word_chars, t.n_words), low=2, high=15),
    Rule("duplicate_lines", lambda t: _share(t.n_dup_lines, t.n_lines), high=0.5),
)


def run_cascade(texts: Texts, rules: tuple[Rule, ...]) -> np.ndarray:
    """Which texts pass every rule; each rule sees only those that passed the ones before it."""
    passed = np.zeros(len(texts), dtype=bool)
    kept = np.arange(len(texts))
    for rule in rules:
        bad = rule.rejects(texts)
        if bad.all():
            return passed
        if bad.any():
            kept, texts = kept[~bad], texts.take(~bad)
    passed[kept] = True
    return passed


def order_rules(df: DataFrame, text_col: str, rules: tuple[Rule, ...], sample_rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """Rules by rejections per second, measured on about ``sample_rows`` rows spread over the table."""
    total = df.count()
    if not total:
        return rules
    ship_package(df.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column("text")):
                spent, rejected = [], []
                for rule in rules:
                    texts, began = Texts(data, offsets), time.perf_counter()
                    rejected.append(int(rule.rejects(texts).sum()))
                    spent.append(time.perf_counter() - began)
                yield pa.RecordBatch.from_arrays([pa.array(range(len(rules)), pa.int32()), pa.array(spent),
                                                  pa.array(rejected, pa.int64())], ["rule", "spent", "rejected"])

    sample = df.select(F.col(text_col).cast("string").alias("text")).sample(fraction=min(1.0, sample_rows / total), seed=7)
    found = sample.mapInArrow(measure, "rule int, spent double, rejected long") \
        .groupBy("rule").agg(F.sum("rejected") / F.sum("spent")).collect()
    value = {r[0]: r[1] for r in found}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: -value.get(i, 0.0)))


def filter_by_rules(df: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = BASE_RULES + RULES) -> DataFrame:
    """Keep the rows whose text passes every rule, with all their columns.

    Null text counts as empty and fails the word count.  Repeated rows stay or
    go together.  An empty table stays empty.
    """
    ship_package(df.sparkSession)
    ordered = order_rules(df, text_col, rules)
    at = df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(at)):
                yield batch.slice(first, last - first).filter(pa.array(run_cascade(Texts(data, offsets), ordered)))

    return df.mapInArrow(run, df.schema)


def quality_report(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word, symbol and repetition counts of every text, and whether it passes the rules.

    Columns: the id, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too few or too many
    repeated words) and ``kept``.  Only texts that pass the base rules enter
    the cascade.  Null text counts as empty; every row gives one row.
    """
    ship_package(df.sparkSession)
    ordered = order_rules(df, text_col, RULES)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    source = df.select(F.col(id_col).alias("key"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column("text")):
                texts = Texts(data, offsets)
                failed = np.any([rule.rejects(texts) for rule in BASE_RULES], axis=0)
                kept = ~failed
                if kept.any():
                    kept[kept] = run_cascade(texts.take(kept) if failed.any() else texts, ordered)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(first, last - first), *(pa.array(getattr(texts, c), pa.int64()) for c in counts),
                     pa.array(failed), pa.array(kept)], ["key", *counts, "base_failed", "kept"])

    schema = f"key {source.schema['key'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in counts)
    return source.mapInArrow(run, schema + ", base_failed boolean, kept boolean").withColumnRenamed("key", id_col)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_report(read_table(spark, root, "documents", ["doc_id", "text"]))
