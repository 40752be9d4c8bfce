"""Columns of one type from documents whose fields vary in type from row to row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_array(document: Column, path: str) -> Column:
    """An array of texts as it is, a single text as an array of one; NULL for a missing field or another type."""
    one = F.when(_type_of(document, path) == "STRING", F.array(F.try_variant_get(document, path, "string")))
    return F.coalesce(F.try_variant_get(document, path, "array<string>"), one)


def whole_number(document: Column, path: str) -> Column:
    """A number, plain or wrapped as ``{"$numberInt": "24"}``; NULL for a text, a missing field or another type."""
    plain = F.when(_type_of(document, path) != "STRING", F.try_variant_get(document, path, "int"))
    return F.coalesce(plain, F.try_variant_get(document, f"{path}['$numberInt']", "int"))


def _type_of(document: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(document, path, "variant"))
