"""Customers over time: versions of their record, site sessions, the visit before an order, and who orders again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessellake.operators.sequences import fill_from_neighbours, previous_in_sequence
from tessellake.plans.lake import bronze_customers, build_silver_visits, newest_first, silver_orders_df
from tessellake.sources.lake import Lake
from tessellake.sources.tables import read_table

TRACKED = ["email", "phone", "country", "city", "marketing_consent"]
SESSION_MINUTES = 30


def month(col: str) -> Column:
    return F.date_trunc("month", F.col(col))


def known_visits(spark: SparkSession, root: str) -> DataFrame:
    """Clean site visits of known customers."""
    return build_silver_visits(read_table(spark, root, "site_visits")).filter("customer_id is not null")


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of a customer's tracked fields with the period in which it was valid.

    The stored table is derived from all landings, so landing the same records
    again leaves it as it is.
    """
    landings = bronze_customers(spark, root).filter("customer_id is not null").groupBy("customer_id", "landed_at") \
        .agg(*[F.max(c).alias(c) for c in TRACKED]).withColumn("seen", F.lit(True))
    before = previous_in_sequence(landings, "customer_id", ["landed_at"], ["seen", *TRACKED], month("landed_at"))
    same = F.col("prev_seen").isNotNull()
    for c in TRACKED:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    order = Window.partitionBy("customer_id").orderBy("landed_at")
    versions = before.filter(~same).select(
        "customer_id", F.row_number().over(order).alias("version"), *TRACKED, F.col("landed_at").cast("timestamp_ntz").alias("valid_from"),
        F.lead("landed_at").over(order).cast("timestamp_ntz").alias("valid_to"))
    return Lake(spark).publish_and_read(versions.withColumn("is_current", F.col("valid_to").isNull()), "silver/customer_history")


def visit_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of each customer: visits that follow each other within half an hour."""
    visits = known_visits(spark, root)
    times = previous_in_sequence(visits.select("customer_id", "ts").distinct(), "customer_id", ["ts"], ["ts"], month("ts"))
    gap = F.timestamp_diff("MICROSECOND", F.col("prev_ts"), F.col("ts"))
    starts = times.select("customer_id", "ts", F.when(gap.isNull() | (gap > SESSION_MINUTES * 60_000_000), True).alias("opens"))
    sessions = fill_from_neighbours(starts, "customer_id", "ts", "opens", month("ts"), "start")
    return visits.join(sessions.select("customer_id", "ts", F.col("start.ts").alias("session_start")), ["customer_id", "ts"]) \
        .groupBy("customer_id", "session_start").agg(
            F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("visits"), F.count_distinct("path").alias("pages"),
            F.min_by("path", F.struct("ts", "path")).alias("entry_path"), F.min_by("path", F.struct(newest_first("ts"), F.col("path"))).alias("exit_path"))


def order_last_visit(spark: SparkSession, root: str) -> DataFrame:
    """Every clean order with the page that its customer last visited before it.

    Visits and orders of a customer are laid on one time line, along which the last visit is carried forward.
    """
    orders = silver_orders_df(spark, root, ["order_id", "customer_id", "order_ts"])
    visits = known_visits(spark, root).groupBy("customer_id", "ts").agg(F.min("path").alias("path"))
    line = orders.select("customer_id", F.col("order_ts").alias("ts")).distinct().join(visits, ["customer_id", "ts"], "full")
    last = fill_from_neighbours(line, "customer_id", "ts", "path", month("ts"), "visit").filter("visit.ts <= ts") \
        .select("customer_id", F.col("ts").alias("order_ts"), F.col("visit.ts").alias("visit_ts"), F.col("visit.path").alias("visit_path"))
    return orders.join(last, ["customer_id", "order_ts"], "left").select(
        "order_id", "customer_id", "order_ts", "visit_ts", "visit_path",
        F.timestamp_diff("SECOND", F.col("visit_ts"), F.col("order_ts")).alias("seconds_since_visit"))


def customer_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Per month of first order: how many customers order in each later month."""
    active = silver_orders_df(spark, root, ["customer_id", "order_ts"]).select("customer_id", F.to_date(month("order_ts")).alias("month")).distinct()
    firsts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    counts = active.join(firsts, "customer_id").groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active"))
    # From here on there is one row per pair of months.
    cohorts = counts.select("cohort_month", "month", "active", F.max("month").over(Window.partitionBy()).alias("last")) \
        .filter("month = cohort_month").select("cohort_month", F.col("active").alias("customers"), F.explode(
            F.sequence("cohort_month", "last", F.make_interval(months=F.lit(1)))).alias("month"))
    seen = F.coalesce("active", F.lit(0))
    return cohorts.join(counts, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "customers",
        seen.alias("active"), (seen / F.col("customers")).alias("retention"))
