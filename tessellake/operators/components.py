"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessellake.sources.lake import Lake


def connected_components(edges: DataFrame, name: str, max_rounds: int = 50) -> DataFrame:
    """Smallest node of each node's component, as ``(node, root)`` for every node that is not its own root.

    ``edges`` has columns ``a`` and ``b`` of one ordered type, with ``a > b``.
    Each round links a node's larger neighbours, then its smaller ones, to the
    smallest node it knows, so a chain of n nodes needs about log n rounds.
    A node's smallest neighbour comes from a partial aggregate, and Spark can
    split the joins of a busy node.  Rounds are written to the shared folder
    under ``name``; an empty graph gives an empty result.
    """
    lake = Lake(edges.sparkSession)
    now = lake.publish_and_read(edges.select("a", "b").distinct(), name)
    before = _mark(now)
    for _ in range(max_rounds):
        if not before[0]:
            break
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = lake.publish_and_read(small.unionByName(low.withColumnRenamed("m", "b")).distinct(), name)
        after = _mark(now)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _mark(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]
