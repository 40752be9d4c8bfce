"""Ordered-sequence operators that stay balanced when one key is very large."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_sequence(df: DataFrame, key: str, order: list[str], carry: list[str], bucket: Column,
                         prefix: str = "prev_") -> DataFrame:
    """Attach the previous row's ``carry`` columns within each ``key``, in ``order``.

    A plain ``lag`` over ``Window.partitionBy(key)`` puts every row of a key in
    one task.  Here each key's sequence is cut into ``bucket`` slices (for
    example the month of the timestamp, which must be non-decreasing along
    ``order``): ``lag`` runs per (key, bucket), and the first row of a slice
    takes the last row of the key's previous non-empty slice, found from one
    small row per slice.  Results equal the plain ``lag``.
    """
    tagged = df.withColumn("_bkt", bucket)
    ordering = [F.col(c) for c in order]
    w = Window.partitionBy(key, "_bkt").orderBy(*ordering)
    local = tagged.select("*", *[F.lag(c).over(w).alias(f"{prefix}{c}") for c in carry],
                          F.row_number().over(w).alias("_pos"))
    last = tagged.groupBy(key, "_bkt").agg(
        F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*ordering)).alias("_last"))
    w2 = Window.partitionBy(key).orderBy("_bkt")
    prev_slice = last.select(key, "_bkt", F.lag("_last").over(w2).alias("_prev_slice"))
    joined = local.join(prev_slice, [key, "_bkt"], "left")
    out = joined
    for c in carry:
        out = out.withColumn(f"{prefix}{c}", F.when(F.col("_pos") == 1, F.col("_prev_slice")[c])
                             .otherwise(F.col(f"{prefix}{c}")))
    return out.drop("_bkt", "_pos", "_prev_slice")


def fill_from_neighbours(df: DataFrame, key: str, order: str, value: str, bucket: Column, out: str = "filled") -> DataFrame:
    """Fill gaps in ``value`` along each ``key`` with the last known value, and before the first with that.

    Adds ``out``, a struct of the known row's ``order`` and ``value``; NULL if
    the key has no value at all.  ``order`` is unique within a key.  Each sequence is cut into ``bucket`` slices
    (non-decreasing along ``order``), so that a long one is spread over many
    tasks; a slice takes what it lacks from one small row per slice.
    """
    known = F.when(F.col(value).isNotNull(), F.struct(F.col(order), F.col(value)))
    tagged = df.withColumn("_bkt", bucket).withColumn("_known", known)
    slices = tagged.groupBy(key, "_bkt").agg(F.min("_known").alias("_first"), F.max("_known").alias("_last"))
    whole = Window.partitionBy(key)
    slices = slices.select(
        key, "_bkt", F.min("_first").over(whole).alias("_first"),
        F.max("_last").over(whole.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    inside = F.last("_known", ignorenulls=True).over(
        Window.partitionBy(key, "_bkt").orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    return tagged.withColumn("_inside", inside).join(slices, [key, "_bkt"]) \
        .withColumn(out, F.coalesce("_inside", "_before", "_first")).drop("_bkt", "_known", "_inside", "_before", "_first")
