"""Rows kept from training."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """True for the rows kept from training: a fixed share, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))
