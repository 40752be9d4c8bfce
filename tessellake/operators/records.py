"""Keyed record operators: latest row per key, field-wise upsert, top-k, dense keys.

All of them are expressed as aggregations (``max_by`` / ``max`` of a struct)
rather than windows over raw rows, so Spark combines partial results on the map
side and a key holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessellake.sources.lake import Lake


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row whose ``order`` struct is greatest.

    ``order`` must make a total order within a key (add tie-breakers), or the
    tied rows must be equal.
    """
    cols = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in cols])


def earliest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row whose ``order`` struct is smallest."""
    cols = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*cols), F.struct(*order)).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in cols])


def fieldwise_upsert(df: DataFrame, key: str, version: str, fields: list[str]) -> DataFrame:
    """Fold records into one current row per key, applying them in ``version`` order.

    Each record sets its non-NULL fields and leaves the others as stored, so a
    field ends as its value in the latest record that supplied it.  Records
    sharing a version are merged by taking the greatest value, which makes the
    result independent of their arrival order.  Audit columns: ``created_at``
    (first version, never reset), ``updated_at`` (last version) and
    ``versions`` (distinct versions seen).
    """
    aggs = [
        F.max(F.when(F.col(f).isNotNull(), F.struct(F.col(version).alias("v"), F.col(f).alias("x"))))["x"].alias(f)
        for f in fields
    ]
    return df.groupBy(key).agg(
        *aggs,
        F.min(version).alias("created_at"),
        F.max(version).alias("updated_at"),
        F.count_distinct(version).alias("versions"),
    )


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k.

    ``order`` must be total (end with a unique tie-breaker).  Spark plans this
    as a per-partition top-k followed by one small merge; the window then only
    sees the ``k`` surviving rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def dense_keys(df: DataFrame, order_col: str, key_col: str, start: int = 1) -> DataFrame:
    """Gap-free surrogate keys ``start, start+1, ...`` in ascending ``order_col``.

    Avoids a single-partition window: rows are range-partitioned and written
    with their partition's number, numbered inside each partition, and shifted
    by the row count of all earlier ones.  The written table fixes which rows
    each partition holds, so recomputing a lost task gives the same keys.
    """
    lake = Lake(df.sparkSession)
    dealt = df.repartitionByRange(order_col).withColumn("_part", F.spark_partition_id())
    tagged = lake.publish_and_read(dealt, "keys/" + key_col)
    numbered = tagged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(order_col)))
    offsets = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return numbered.join(offsets, "_part") \
        .withColumn(key_col, (F.col("_offset") + F.col("_local") + F.lit(start - 1)).cast("bigint")) \
        .drop("_part", "_local", "_offset")


def block_pairs(packed: DataFrame, other: str) -> DataFrame:
    """Every row beside every row, whose columns have the prefix ``other``; pairs with the same left row follow each other.

    Made for rows that each hold a block of many records.  They are stored once and read by the tasks that need them, so
    nothing is copied by a shuffle.
    """
    spark = packed.sparkSession
    held = Lake(spark).publish_and_read(packed.repartition(4 * spark.sparkContext.defaultParallelism), "blocks/packed")
    return held.crossJoin(held.select(*[F.col(c).alias(other + c) for c in held.columns]))


def positions_within(df: DataFrame, by: list[str], order: list[Column], lead_value: str, out: str = "position",
                     buckets: int = 32) -> DataFrame:
    """1-based position of each row inside its ``by`` group in ``order`` (a total order).

    ``lead_value`` is the numeric first sort key.  Rows are numbered inside
    range buckets of that key and shifted by the size of all earlier buckets
    of the same group, so a large group is spread over many tasks instead of
    one window partition.  Equal to ``row_number()`` over the group.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(b for b in df.approxQuantile(lead_value, probs, 0.001) if b is not None))
    bucket = F.lit(0)
    for i, b in enumerate(bounds):
        bucket = F.when(F.col(lead_value) > F.lit(b), F.lit(i + 1)).otherwise(bucket)
    tagged = df.withColumn("_pb", bucket)
    local = tagged.withColumn("_pl", F.row_number().over(Window.partitionBy(*by, "_pb").orderBy(*order)))
    sizes = tagged.groupBy(*by, "_pb").agg(F.count(F.lit(1)).alias("_pn"))
    offsets = sizes.withColumn("_po", F.coalesce(F.sum("_pn").over(
        Window.partitionBy(*by).orderBy("_pb").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return local.join(offsets.select(*by, "_pb", "_po"), [*by, "_pb"]) \
        .withColumn(out, (F.col("_po") + F.col("_pl")).cast("int")).drop("_pb", "_pl", "_po")
