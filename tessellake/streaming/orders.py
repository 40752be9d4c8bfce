"""Structured Streaming forms of the lake feeds.

Every stream reads Parquet files landing in a folder (files whose name
matches the feed's pattern, and files inside folders whose name does), keeps
its progress in a checkpoint under the lake, and runs with ``trigger(availableNow=True)``: it processes whatever has
landed, then stops.  Running it again resumes from the checkpoint, so each
file is processed once.  Sinks are either Spark's file sink (exactly-once
through its commit log) or ``foreachBatch`` writers that overwrite a folder
named by the batch id, so a replayed batch replaces its own output.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessellake.functions.parsing import is_ipv4, parse_timestamp
from tessellake.plans.lake import (VISIT_TS, build_silver_customers, build_silver_orders, revenue_by_country_df,
                                   top_products_revenue_df)
from tessellake.sources.lake import Lake, exists, list_dirs


def _stream_dir(spark: SparkSession, job: str, source: str) -> str:
    """Checkpoint and output folder of one stream over one source folder."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return Lake(spark).path(f"streams/{job}/{tag}")


def file_stream(spark: SparkSession, folder: str, pattern: str, schema: StructType) -> DataFrame:
    """New Parquet files in ``folder`` whose names match ``pattern``, read with a declared schema.

    A match may also be a folder, as Spark writes a table; then the files in it are read.
    """
    return spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/{pattern}")


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _batches(spark: SparkSession, folder: str, schema: str | None = None, before: int | None = None) -> DataFrame | None:
    """What finished batches wrote to ``folder``, with the number of the ``batch``; None if none has finished.

    With ``schema``, batches without rows may have left no file to read it from.  A batch that may be a replay passes
    its own number as ``before``, and so leaves out what it wrote the first time.
    """
    done = [d for d in list_dirs(spark, folder) if d.startswith("batch=") and exists(spark, f"{folder}/{d}/_SUCCESS")
            and (before is None or int(d.removeprefix("batch=")) < before)]
    if not done:
        return None
    reader = spark.read.option("basePath", folder)
    if schema:
        reader = reader.schema(f"{schema}, batch int")
    return reader.parquet(*[f"{folder}/{d}" for d in done])


ORDER_SCHEMA = ("order_id bigint, customer_id bigint, product_id int, quantity int, unit_price double, "
                "total_amount double, order_ts string, channel string, payment_method string, "
                "discount_applied double, shipping_cost double, landed_at timestamp_ntz")
VISIT_SCHEMA = "customer_id bigint, path string, ip string, ts string"


def ingest_orders(spark: SparkSession, folder: str, pattern: str = "shop_orders*.parquet") -> DataFrame:
    """Land order files into the bronze table, partitioned by ingest date; each file exactly once."""
    base = _stream_dir(spark, "bronze_orders", f"{folder}|{pattern}")
    stream = file_stream(spark, folder, pattern, StructType.fromDDL(ORDER_SCHEMA)) \
        .withColumn("ingest_date", F.to_date("landed_at"))
    _run(stream.writeStream.format("parquet").partitionBy("ingest_date").option("path", f"{base}/table"),
         f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table")


def bronze_orders_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the order files of ``root`` into bronze and return the bronze table."""
    cols = [c.split(" ")[0] for c in ORDER_SCHEMA.split(", ")]
    return ingest_orders(spark, root).select(*cols, "ingest_date")


def clean_visits_stream(spark: SparkSession, folder: str, pattern: str = "site_visits*.parquet") -> DataFrame:
    """Validate visit files as they land: silver rows without the address, rejects with a reason."""
    base = _stream_dir(spark, "silver_visits", f"{folder}|{pattern}")
    ts = parse_timestamp("ts", VISIT_TS)
    stream = file_stream(spark, folder, pattern, StructType.fromDDL(VISIT_SCHEMA)) \
        .withColumn("reason", F.when(~is_ipv4("ip"), F.lit("bad_ip")).when(ts.isNull(), F.lit("bad_ts"))) \
        .withColumn("ts_parsed", ts)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.filter(F.col("reason").isNull()).select("customer_id", "path", F.col("ts_parsed").alias("ts")) \
            .write.mode("overwrite").parquet(f"{base}/silver/batch={batch_id}")
        batch.filter(F.col("reason").isNotNull()).select("customer_id", "path", "ip", "ts", "reason") \
            .write.mode("overwrite").parquet(f"{base}/rejects/batch={batch_id}")

    _run(stream.writeStream.foreachBatch(write), f"{base}/checkpoint")
    out = _batches(spark, f"{base}/silver")
    if out is None:
        return spark.createDataFrame([], "customer_id bigint, path string, ts timestamp_ntz")
    return out.select("customer_id", "path", "ts")


def stream_silver_visits(spark: SparkSession, root: str) -> DataFrame:
    """Streaming visit cleaner over the visit files of ``root``; returns the silver output."""
    return clean_visits_stream(spark, root)


def dedupe_orders_stream(spark: SparkSession, folder: str, pattern: str = "shop_orders*.parquet",
                         delay_days: int = 3) -> DataFrame:
    """Emit each order id once, in its first landing.

    A batch keeps the earliest landing of each of its orders, without those
    that earlier batches emitted.  Emitted orders are stored in landing order,
    and a batch reads back only ``delay_days`` before its own earliest landing:
    an order lands again sooner than that, so older ones need no look.
    """
    base = _stream_dir(spark, "order_dedup", f"{folder}|{pattern}")
    schema = StructType.fromDDL(ORDER_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("order_id").agg(F.min_by(F.struct(*schema.names), "landed_at").alias("row")).select("row.*")
        emitted = _batches(spark, f"{base}/table", ORDER_SCHEMA, before=batch_id)
        if emitted is not None:
            since = batch.agg(F.date_sub(F.to_date(F.min("landed_at")), delay_days).cast("string")).first()[0]
            recent = emitted.filter(F.col("landed_at") >= F.lit(since).cast("timestamp_ntz")) if since else emitted
            first = first.join(recent.select("order_id"), "order_id", "left_anti")
        first.select(*schema.names).repartitionByRange("landed_at").write.mode("overwrite").parquet(f"{base}/table/batch={batch_id}")

    stream = file_stream(spark, folder, pattern, schema)
    _run(stream.writeStream.foreachBatch(write), f"{base}/checkpoint")
    out = _batches(spark, f"{base}/table", ORDER_SCHEMA)
    return spark.createDataFrame([], schema) if out is None else out.select(*schema.names)


def stream_order_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Streaming removal of repeated order rows over the order files of ``root``."""
    return dedupe_orders_stream(spark, root)


def _staged_orders(spark: SparkSession, base: str) -> DataFrame | None:
    staged = _batches(spark, f"{base}/staged")
    return build_silver_orders(staged) if staged is not None else None


def daily_sales_stream(spark: SparkSession, folder: str, pattern: str = "shop_orders*.parquet",
                       delay: str = "4 days") -> DataFrame:
    """Revenue per order day kept current as order files land.

    A landing counts once: streaming state remembers landings until the
    watermark on the order's time passes them.  Orders land up to a day after
    that time and are corrected up to two days later, so ``delay`` keeps all.

    Each batch stores its rows in the order of their days, then adds up only the days
    that it touches, in one-day tumbling windows over the latest landing of
    each order.  A correction keeps its order's time, so it touches the day that
    it corrects.  The last total of a day is the current one; a replayed batch
    overwrites its own folders.
    """
    base = _stream_dir(spark, "daily_sales", f"{folder}|{pattern}")
    stream = file_stream(spark, folder, pattern, StructType.fromDDL(ORDER_SCHEMA)) \
        .withColumn("event_ts", parse_timestamp("order_ts", ["yyyy-MM-dd HH:mm:ss[.f]"]).cast("timestamp")) \
        .filter(F.col("event_ts").isNotNull()).withWatermark("event_ts", delay) \
        .dropDuplicatesWithinWatermark(["order_id", "landed_at"])

    def write(batch: DataFrame, batch_id: int) -> None:
        landed = batch.drop("event_ts").withColumn("order_day", F.substring("order_ts", 1, 10))
        landed.repartitionByRange("order_day", "order_id").write.mode("overwrite").parquet(f"{base}/landed/batch={batch_id}")
        held = _batches(spark, f"{base}/landed", f"{ORDER_SCHEMA}, order_day string")
        touched = [r[0] for r in held.filter(F.col("batch") == batch_id).select("order_day").distinct().collect()]
        orders = build_silver_orders(held.filter(F.col("order_day").isin(touched)), ["order_id", "order_ts", "total_amount"])
        orders.groupBy(F.window("order_ts", "1 day").alias("w")) \
            .agg(F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue"), F.count(F.lit(1)).alias("orders")) \
            .select(F.to_date(F.col("w.start")).alias("order_date"), "revenue", "orders") \
            .write.mode("overwrite").parquet(f"{base}/days/batch={batch_id}")

    _run(stream.writeStream.foreachBatch(write), f"{base}/checkpoint")
    days = _batches(spark, f"{base}/days")
    if days is None:
        return spark.createDataFrame([], "order_date date, revenue double, orders bigint")
    return days.groupBy("order_date").agg(F.max_by(F.struct("revenue", "orders"), "batch").alias("last")) \
        .select("order_date", "last.revenue", "last.orders")


def stream_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Streaming revenue per order day over the order files of ``root``."""
    return daily_sales_stream(spark, root)


def gold_kpis_stream(spark: SparkSession, folder: str, customers: DataFrame,
                     pattern: str = "shop_orders*.parquet") -> DataFrame:
    """Top products and revenue per country, rewritten from all orders seen after every batch."""
    base = _stream_dir(spark, "gold_kpis", f"{folder}|{pattern}")
    silver_customers = build_silver_customers(customers)
    stream = file_stream(spark, folder, pattern, StructType.fromDDL(ORDER_SCHEMA))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/staged/batch={batch_id}")
        orders = _staged_orders(spark, base)
        country = revenue_by_country_df(orders, silver_customers).select(
            F.lit("country").alias("kind"), F.col("country").alias("name"), F.lit(None).cast("int").alias("rank"),
            "revenue")
        top = top_products_revenue_df(orders).select(
            F.lit("top_product").alias("kind"), F.col("product_id").cast("string").alias("name"), "rank", "revenue")
        Lake(spark, base).publish(country.unionByName(top), "gold")

    _run(stream.writeStream.foreachBatch(write), f"{base}/checkpoint")
    return Lake(spark, base).current("gold")


def stream_gold_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Gold KPIs refreshed per batch of order files in ``root``, with countries from the customer feed."""
    return gold_kpis_stream(spark, root, spark.read.parquet(f"{root.rstrip('/')}/shop_customers.parquet"))
