"""Store sales, order-line price bands and login logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellake.sources.lake import Lake
from tessellake.sources.tables import read_table

#: Name, lower bound (held), upper bound (held by the last band alone).
PRICE_BANDS = [("0-25000", 0.0, 25000.0), ("25000-50000", 25000.0, 50000.0), ("50000-75000", 50000.0, 75000.0),
               ("75000-100000", 75000.0, 100000.0)]


def lineitem_price_bands(spark: SparkSession, root: str) -> DataFrame:
    """Each order line with the price band that holds its price; lines outside all bands are left out.

    A range join against the band table, which has a handful of rows and so
    reaches every task.  Lines per band go to ``reports/price_band_counts``.
    """
    bands = spark.createDataFrame([(*b, b == PRICE_BANDS[-1]) for b in PRICE_BANDS], "band string, low double, high double, last boolean")
    lines = read_table(spark, root, "lineitem", ["l_orderkey", "l_linenumber", "l_extendedprice"])
    price = F.col("l_extendedprice")
    inside = (price >= F.col("low")) & ((price < F.col("high")) | (F.col("last") & (price == F.col("high"))))
    banded = lines.join(F.broadcast(bands), inside).select(
        F.col("l_orderkey").cast("bigint"), F.col("l_linenumber").cast("int"), price.cast("double").alias("l_extendedprice"), "band")
    Lake(spark).publish(banded.groupBy("band").agg(F.count(F.lit(1)).alias("lines")), "reports/price_band_counts")
    return banded


def sales_profitability(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, profit, margin and profit weighted by department priority, per department and discount level."""
    discount = F.col("discount")
    level = F.when(discount > 0.2, "Remise forte").when(discount > 0, "Remise faible").when(discount <= 0, "Pas de remise")
    priority = F.when(F.col("department") == "Technology", 1.5).when(F.col("department") == "Furniture", 1.2).otherwise(1.0)
    totals = read_table(spark, root, "store_sales", ["department", "discount", "sales", "profit"]) \
        .groupBy("department", level.alias("discount_level")).agg(
            F.count(F.lit(1)).alias("sales_count"), F.sum("sales").alias("revenue"), F.sum("profit").alias("profit"))
    return totals.select("*", F.when(F.col("revenue") != 0, F.col("profit") / F.col("revenue")).alias("margin"),
                         (F.col("profit") * priority).alias("weighted_profit"))


def sales_average_discounts(spark: SparkSession, root: str) -> DataFrame:
    """Mean discount per region and department: of all sales alike, and weighted by each sale's amount.

    Sales without a discount or an amount count in neither mean.  The weighted
    mean is NULL where the amounts add up to nothing.
    """
    sales = read_table(spark, root, "store_sales", ["region", "department", "discount", "sales"]) \
        .filter("discount IS NOT NULL AND sales IS NOT NULL")
    return sales.groupBy("region", "department").agg(
        F.count(F.lit(1)).alias("sales_count"), F.avg("discount").alias("mean_discount"),
        F.try_divide(F.sum(F.col("discount") * F.col("sales")), F.sum("sales")).alias("weighted_discount"))


def sales_loyalty_scores(spark: SparkSession, root: str) -> DataFrame:
    """Amount after the customer's status discount, and loyalty points, for every sale.

    Amounts are reckoned in decimals and rounded half-even, as on the receipt.
    """
    status, category = F.col("customer_status"), F.col("category")
    share = F.when(status == "Premium", F.lit("0.95")).when(status == "VIP", F.lit("0.90")).otherwise(F.lit("1.00"))
    total = F.bround(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price").cast("decimal(16,6)") * share.cast("decimal(3,2)"), 2)
    base = F.when(status == "Standard", 1).when(status == "Premium", 2).when(status == "VIP", 3).otherwise(0)
    bonus = F.when(category == "Électronique", 2).when(category == "Sport", 1).otherwise(0)
    sales = read_table(spark, root, "store_sales", ["sale_id", "customer_status", "category", "quantity", "unit_price"])
    return sales.select("sale_id", "customer_status", "category", total.cast("double").alias("total"),
                        (base + bonus + F.floor(total / 100)).cast("int").alias("score"))


def login_log_parse(spark: SparkSession, root: str) -> DataFrame:
    """Time, level, user, address and action of every login line; a part that is missing is empty."""
    line, email = F.col("log_message"), F.col("email")
    found = read_table(spark, root, "login_log", ["log_message"]).select(
        "log_message", F.regexp_extract(line, r"([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})", 1).alias("logged_at"),
        F.regexp_extract(line, r"\[(INFO|ERROR|WARNING)\]", 1).alias("level"),
        F.regexp_extract(line, r"User: ([a-z0-9._-]+@[a-z0-9.-]+)", 1).alias("email"),
        F.regexp_extract(line, r"IP: ([0-9]{1,3}(?:\.[0-9]{1,3}){3})", 1).alias("ip"),
        F.regexp_extract(line, r"(logged in|failed login)", 1).alias("action"))
    return found.select(
        "log_message", "logged_at", "level", "email", F.regexp_extract(email, r"^([^@]*)@", 1).alias("username"),
        F.regexp_extract(email, r"@(.*)", 1).alias("domain"), "ip", "action",
        F.when(email.rlike(r"@.+\.[a-z]{2,}\z"), "OUI").otherwise("NON").alias("email_valid"))
