"""Web-shop lake: bronze feeds to silver tables to gold KPIs.

Bronze tables are the raw landed records (``shop_orders``, ``shop_customers``,
``site_visits``).  The ``build_*`` functions are the pure transformations; the
jobs named after a table also write it to the lake and return what was
written.  Gold KPIs are always recomputed over all silver rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellake.functions.parsing import is_ipv4, parse_date, parse_timestamp, percent
from tessellake.operators.records import fieldwise_upsert, latest_per_key, top_k
from tessellake.sources.lake import Lake, replace_catalog_table, write_text_file, run_stamp
from tessellake.sources.tables import read_table

ORDER_TS = ["yyyy-MM-dd HH:mm:ss[.f]"]
VISIT_TS = ["yyyy-MM-dd'T'HH:mm:ss[.f][Z]"]

CUSTOMER_FIELDS = ["first_name", "last_name", "email", "phone", "age", "country", "city", "gender",
                   "marketing_consent", "signup_date"]


# ---------------------------------------------------------------- silver builders

SILVER_ORDER_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "unit_price", "total_amount", "order_ts",
                        "order_date", "channel", "payment_method", "discount_applied", "shipping_cost", "landed_at"]
# raw columns each silver column is derived from (besides the keys the rules always need)
_SILVER_SOURCES = {"quantity": ["quantity"], "unit_price": ["unit_price"],
                   "total_amount": ["quantity", "unit_price", "total_amount"], "order_date": [],
                   "order_ts": [], "order_id": [], "customer_id": [], "landed_at": []}


def build_silver_orders(bronze: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest landing per order, bad ids and dates dropped, amounts repaired.

    Dedupe runs first (the latest landing is the truth), then rows without a
    customer or with an unparsable ``order_ts`` are dropped.  Negative quantity
    and unit price become 0 and the total is recomputed from them.  Passing
    ``columns`` keeps only those silver columns, and only their raw sources
    are read and shuffled.
    """
    wanted = columns or SILVER_ORDER_COLUMNS
    raw = {"order_id", "landed_at", "customer_id", "order_ts"}
    for c in wanted:
        raw.update(_SILVER_SOURCES.get(c, [c]))
    latest = latest_per_key(bronze.select(*[c for c in bronze.columns if c in raw]), ["order_id"],
                            [F.col("landed_at")])
    ts = parse_timestamp("order_ts", ORDER_TS)
    qty = F.when(F.col("quantity") < 0, F.lit(0)).otherwise(F.col("quantity"))
    price = F.when(F.col("unit_price") < 0, F.lit(0.0)).otherwise(F.col("unit_price"))
    exprs = {
        "order_id": F.col("order_id"), "customer_id": F.col("customer_id"), "product_id": F.col("product_id"),
        "quantity": qty.cast("int"), "unit_price": price.cast("double"),
        "total_amount": F.when(price.isNotNull(), F.round(qty * price, 2)).otherwise(F.col("total_amount"))
        .cast("double"),
        "order_ts": F.col("_ts"), "order_date": F.to_date("_ts"), "channel": F.lower(F.trim("channel")),
        "payment_method": F.col("payment_method"), "discount_applied": F.col("discount_applied"),
        "shipping_cost": F.col("shipping_cost"), "landed_at": F.col("landed_at"),
    }
    return (latest
            .withColumn("_ts", ts)
            .filter(F.col("customer_id").isNotNull() & F.col("_ts").isNotNull())
            .select(*[exprs[c].alias(c) for c in wanted]))


def email_hash(col: Column) -> Column:
    """Lower-case hex SHA-256 of the email as given; NULL for NULL or blank."""
    return F.when(col.isNull() | (F.trim(col) == ""), F.lit(None).cast("string")).otherwise(F.sha2(col, 256))


def initials(first: Column, last: Column) -> Column:
    return F.concat(F.coalesce(F.substring(first, 1, 1), F.lit("")), F.coalesce(F.substring(last, 1, 1), F.lit("")))


def build_silver_customers(bronze: DataFrame) -> DataFrame:
    """One validated, anonymised row per customer: the latest landing wins.

    Names, email and phone never leave this function: only initials and an
    email hash are kept.
    """
    typed = (bronze
             .withColumn("signup", parse_date("signup_date", ["yyyy-MM-dd"]))
             .filter(F.col("customer_id").isNotNull() & F.col("signup").isNotNull())
             .select("customer_id",
                     initials(F.col("first_name"), F.col("last_name")).alias("initials"),
                     email_hash(F.col("email")).alias("email_h"),
                     "age",
                     F.when(F.col("country").isNull() | (F.trim("country") == ""), F.lit("NA"))
                     .otherwise(F.col("country")).alias("country"),
                     "city", "gender", "marketing_consent",
                     F.col("signup").alias("signup_date"), "landed_at"))
    # greatest landed_at, then smallest email hash with NULL last; one
    # combinable aggregate, so a hot customer is merged map-side
    cols = [c for c in typed.columns if c != "customer_id"]
    order = F.struct(newest_first("landed_at"), F.col("email_h").isNull(), F.col("email_h"))
    chosen = typed.groupBy("customer_id").agg(F.min_by(F.struct(*cols), order).alias("_row"))
    return chosen.select("customer_id", *[F.col("_row")[c].alias(c) for c in cols])


def newest_first(col: str) -> Column:
    """Sort key that puts later ``timestamp_ntz`` values first in ascending order."""
    return F.timestamp_diff("MICROSECOND", F.col(col), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def build_silver_visits(raw: DataFrame) -> DataFrame:
    """Visits with a valid IPv4 address and ISO timestamp; the address is dropped."""
    ts = parse_timestamp("ts", VISIT_TS)
    return raw.filter(is_ipv4("ip") & ts.isNotNull()).select("customer_id", "path", ts.alias("ts"))


def build_customer_upsert(bronze: DataFrame) -> DataFrame:
    """Merge every landed customer record into one current row per customer."""
    keyed = bronze.filter(F.col("customer_id").isNotNull())
    return fieldwise_upsert(keyed, "customer_id", "landed_at", CUSTOMER_FIELDS)


def net_amount() -> Column:
    return F.col("total_amount") - F.coalesce(F.col("discount_applied"), F.lit(0.0)) \
        + F.coalesce(F.col("shipping_cost"), F.lit(0.0))


def purchases(silver_orders: DataFrame) -> DataFrame:
    """Silver orders with a known total, with their net amount."""
    return silver_orders.filter(F.col("total_amount").isNotNull()).withColumn("net_amount", net_amount())


# ---------------------------------------------------------------- loaders

def bronze_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_orders")


def bronze_customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_customers")


def silver_orders_df(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return build_silver_orders(bronze_orders(spark, root), columns)


def silver_customers_df(spark: SparkSession, root: str) -> DataFrame:
    return build_silver_customers(bronze_customers(spark, root))


def customer_upsert_df(spark: SparkSession, root: str) -> DataFrame:
    return build_customer_upsert(bronze_customers(spark, root))


# ---------------------------------------------------------------- silver jobs

def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    """Write the silver orders table and return it."""
    return Lake(spark).publish_and_read(silver_orders_df(spark, root), "silver/orders")


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    """Write the anonymised silver customers table and return it."""
    return Lake(spark).publish_and_read(silver_customers_df(spark, root), "silver/customers")


def silver_visits(spark: SparkSession, root: str) -> DataFrame:
    """Write silver visits (no address column) and return them."""
    visits = build_silver_visits(read_table(spark, root, "site_visits"))
    return Lake(spark).publish_and_read(visits, "silver/visits")


def customer_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge landed customer records into the current customer table.

    The merged table is written as a new version and only then becomes current;
    the merge is a pure function of the input, so re-running changes nothing.
    """
    lake = Lake(spark)
    lake.publish(customer_upsert_df(spark, root), "current/customers")
    return lake.current("current/customers")


# ---------------------------------------------------------------- customer gold

def customer_metrics_df(spark: SparkSession, root: str) -> DataFrame:
    buys = purchases(silver_orders_df(spark, root, ["customer_id", "total_amount", "discount_applied",
                                                     "shipping_cost", "order_date"]))
    per_customer = buys.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("net_amount").alias("total_spent"),
        F.avg("net_amount").alias("avg_transaction_amount"),
        F.min("order_date").alias("first_purchase_date"),
        F.max("order_date").alias("last_purchase_date"))
    people = customer_upsert_df(spark, root).select(
        "customer_id",
        F.when(F.col("first_name").isNull() & F.col("last_name").isNull(), F.lit(None).cast("string"))
        .otherwise(F.concat_ws(" ", "first_name", "last_name")).alias("full_name"),
        "country", "city")
    # aggregate first, then join: the join sees one row per buyer
    return per_customer.join(people, "customer_id", "left").select(
        "customer_id", "full_name", "country", "city", "total_transactions", "total_spent",
        "avg_transaction_amount", "first_purchase_date", "last_purchase_date")


def customer_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per buying customer: purchases, total and mean spend, first and last purchase day."""
    return replace_catalog_table(spark, customer_metrics_df(spark, root), "customer_metrics")


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per product: orders, net revenue, mean unit price and distinct buyers."""
    orders = silver_orders_df(spark, root, ["product_id", "customer_id", "unit_price", "total_amount",
                                            "discount_applied", "shipping_cost"]).withColumn("net_amount", net_amount())
    perf = orders.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_sales"),
        F.coalesce(F.sum("net_amount"), F.lit(0.0)).alias("total_revenue"),
        F.avg("unit_price").alias("avg_price"),
        F.count_distinct("customer_id").alias("unique_customers"))
    return replace_catalog_table(spark, perf, "product_performance")


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, purchases, distinct buyers and mean purchase value per calendar month."""
    buys = purchases(silver_orders_df(spark, root, ["customer_id", "total_amount", "discount_applied",
                                                     "shipping_cost", "order_date"]))
    monthly = buys.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.sum("net_amount").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_distinct("customer_id").alias("unique_customers")) \
        .withColumn("avg_transaction_value", F.col("total_revenue") / F.col("total_transactions"))
    return replace_catalog_table(spark, monthly, "monthly_revenue")


def country_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per country: customers, their net revenue, value per customer, consent rate."""
    people = customer_upsert_df(spark, root).select(
        "customer_id", F.coalesce("country", F.lit("Unknown")).alias("country"), "marketing_consent")
    spend = purchases(silver_orders_df(spark, root, ["customer_id", "total_amount", "discount_applied",
                                                      "shipping_cost"])).groupBy("customer_id") \
        .agg(F.sum("net_amount").alias("spent"))
    joined = people.join(spend, "customer_id", "left")
    stats = joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.coalesce(F.sum("spent"), F.lit(0.0)).alias("total_revenue"),
        F.count_if(F.coalesce(F.col("marketing_consent"), F.lit(False))).alias("_consenting")) \
        .select("country", "total_customers", "total_revenue",
                (F.col("total_revenue") / F.col("total_customers")).alias("avg_customer_value"),
                percent(F.col("_consenting"), F.col("total_customers")).alias("marketing_consent_rate"))
    return replace_catalog_table(spark, stats, "country_statistics")


# ---------------------------------------------------------------- sales gold

def sales_by_day_df(orders: DataFrame) -> DataFrame:
    """Revenue and orders per day; ``orders`` holds each order once."""
    return orders.groupBy("order_date").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue"),
        F.count("order_id").alias("orders"))


def top_products_revenue_df(orders: DataFrame) -> DataFrame:
    per_product = orders.groupBy("product_id").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"))
    ranked = top_k(per_product, [F.desc("revenue"), F.asc("product_id")], 10)
    return ranked.select("rank", "product_id", "revenue", "units")


def average_order_value_df(orders: DataFrame) -> DataFrame:
    known = orders.filter(F.col("total_amount").isNotNull())
    return known.agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue")) \
        .withColumn("aov", F.try_divide(F.col("revenue"), F.col("orders")))


def revenue_by_channel_df(orders: DataFrame) -> DataFrame:
    return orders.groupBy("channel").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue"),
        F.count(F.lit(1)).alias("orders"))


def revenue_by_country_df(orders: DataFrame, customers: DataFrame) -> DataFrame:
    # one row per customer on the right: the join cannot multiply orders
    joined = orders.join(customers.select("customer_id", "country"), "customer_id")
    return joined.groupBy("country").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"))


def _gold(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return Lake(spark).publish_and_read(df, f"gold/{name}")


def sales_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and distinct orders per order day (gold)."""
    orders = silver_orders_df(spark, root, ["order_id", "order_date", "total_amount"])
    return _gold(spark, sales_by_day_df(orders), "sales_by_day")


def top_products_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with the highest revenue (gold)."""
    orders = silver_orders_df(spark, root, ["product_id", "quantity", "total_amount"])
    return _gold(spark, top_products_revenue_df(orders), "top_products_revenue")


def average_order_value(spark: SparkSession, root: str) -> DataFrame:
    """Average value per order over all orders with a known total (gold)."""
    orders = silver_orders_df(spark, root, ["total_amount"])
    return _gold(spark, average_order_value_df(orders), "average_order_value")


def revenue_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and orders per normalised sales channel (gold)."""
    orders = silver_orders_df(spark, root, ["channel", "total_amount"])
    return _gold(spark, revenue_by_channel_df(orders), "revenue_by_channel")


def revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders and buyers per customer country (gold)."""
    orders = silver_orders_df(spark, root, ["customer_id", "total_amount"])
    df = revenue_by_country_df(orders, silver_customers_df(spark, root))
    return _gold(spark, df, "revenue_by_country")


def gold_snapshot_publish(spark: SparkSession, root: str) -> DataFrame:
    """Write the five KPI tables under one run stamp, then a manifest of row counts.

    Silver inputs are materialised once for the run so all five tables see the
    same rows.  The manifest is written last: a reader that lists only stamps
    carrying a manifest never sees a partial snapshot.
    """
    lake = Lake(spark)
    stamp = run_stamp()
    base = f"gold_snapshots/{stamp}"
    orders = lake.publish_and_read(silver_orders_df(spark, root), f"{base}/_inputs/silver_orders")
    customers = lake.publish_and_read(silver_customers_df(spark, root), f"{base}/_inputs/silver_customers")
    tables = {
        "sales_by_day": sales_by_day_df(orders),
        "top_products_revenue": top_products_revenue_df(orders),
        "average_order_value": average_order_value_df(orders),
        "revenue_by_channel": revenue_by_channel_df(orders),
        "revenue_by_country": revenue_by_country_df(orders, customers),
    }
    counts = []
    for name, df in tables.items():
        written = lake.publish_and_read(df, f"{base}/{name}")
        counts.append((name, written.count()))
    manifest = "\n".join(f"{n},{c}" for n, c in counts) + "\n"
    write_text_file(spark, f"{lake.root}/{base}/_MANIFEST.csv", "table_name,rows\n" + manifest)
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def committed_snapshots(spark: SparkSession) -> list[str]:
    """Run stamps whose manifest exists, oldest first."""
    from tessellake.sources.lake import exists, list_dirs
    lake = Lake(spark)
    base = f"{lake.root}/gold_snapshots"
    return [d for d in list_dirs(spark, base) if exists(spark, f"{base}/{d}/_MANIFEST.csv")]
