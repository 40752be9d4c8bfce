"""Running totals over a global order, without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, order_value: str, sums: list[str], descending: bool = False,
                   buckets: int = 64) -> DataFrame:
    """Cumulative sums of ``sums`` in ``order_value`` order, one row per input row.

    ``df`` should hold one row per distinct ``order_value`` (aggregate first).
    Rows are cut into range buckets at approximate quantiles; each bucket runs
    its own cumulative window, then adds the totals of all earlier buckets.
    Output columns ``cum_<name>`` include the current row.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(b for b in df.approxQuantile(order_value, probs, 0.001) if b is not None))
    bucket = F.lit(0)
    for i, b in enumerate(bounds):
        bucket = F.when(F.col(order_value) > F.lit(b), F.lit(i + 1)).otherwise(bucket)
    if descending:
        bucket = F.lit(len(bounds)) - bucket
    key = F.desc(order_value) if descending else F.asc(order_value)
    tagged = df.withColumn("_rb", bucket)
    w = Window.partitionBy("_rb").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.select("*", *[F.sum(c).over(w).alias(f"_loc_{c}") for c in sums])
    sizes = tagged.groupBy("_rb").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sums])
    before = Window.orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_rb", *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}")
                                    for c in sums])
    out = local.join(F.broadcast(offsets), "_rb")
    for c in sums:
        out = out.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.col(f"_loc_{c}"))
    return out.drop("_rb", *[f"_loc_{c}" for c in sums], *[f"_off_{c}" for c in sums])
