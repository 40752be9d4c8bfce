"""Loads of the order feed: enrichment with customer, product and tax, and figures gathered while loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessellake.plans.catalog import current_products
from tessellake.plans.lake import silver_customers_df, silver_orders_df
from tessellake.sources.lake import Lake
from tessellake.sources.tables import read_table

#: Percent of tax by country; elsewhere none is due.
TAX_RATES = {"FR": 20.0, "BE": 21.0, "CH": 7.7, "LU": 17.0, "CA": 5.0, "MA": 20.0}
UNKNOWN = "INCONNU"


def orders_with_tax(spark: SparkSession, root: str) -> DataFrame:
    """Every clean order with its customer's country, its product and the amount with tax.

    What is not known reads ``INCONNU``.  The orders go to ``silver/orders_with_tax``;
    orders and amounts per category to ``reports/category_amounts``.
    """
    orders = silver_orders_df(spark, root, ["order_id", "customer_id", "product_id", "total_amount"])
    customers = silver_customers_df(spark, root).select("customer_id", "country")
    products = current_products(spark, root, ["name", "category"]).select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"), "category")
    rate = F.lit(0.0)
    for country, percent in TAX_RATES.items():
        rate = F.when(F.col("country") == country, percent).otherwise(rate)
    joined = orders.join(customers, "customer_id", "left").join(products, "product_id", "left").select(
        "order_id", "customer_id", "product_id", *[F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in ("country", "product_name", "category")],
        "total_amount", rate.alias("tax_rate"), (F.col("total_amount") * (1 + rate / 100)).alias("total_with_tax"))
    lake = Lake(spark)
    taxed = lake.publish_and_read(joined, "silver/orders_with_tax")
    lake.publish(taxed.groupBy("category").agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("total_amount"),
                                               F.avg("total_amount").alias("mean_amount")), "reports/category_amounts")
    return taxed


def known_customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_customers", ["customer_id"]).filter("customer_id IS NOT NULL").distinct()


def orders_load_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Load the valid raw orders into ``bronze/valid_orders`` and report what the load saw.

    Counts and price figures are observed by the writing tasks themselves, so
    the orders are not read again for them.  The list of unknown customers has
    no bound that an observation could hold, and comes from the two id columns.

    The load has a session of its own: one that has held an observation can no
    longer be serialised, which MLlib's logistic regression models need.
    """
    loader = spark.newSession()
    known, orders = known_customers(loader, root), read_table(loader, root, "shop_orders")
    price = F.col("unit_price")
    kind = F.when(F.col("known").isNull(), "unknown_customer").when(price.isNull(), "missing_price") \
        .when(price < 0, "negative_price").otherwise("valid")
    sorted_out = orders.join(known.withColumn("known", F.lit(True)), "customer_id", "left").withColumn("kind", kind)
    kinds = ["valid", "unknown_customer", "missing_price", "negative_price"]
    valid_price = F.when(F.col("kind") == "valid", price)
    seen = Observation()
    observed = sorted_out.observe(
        seen, F.count(F.lit(1)).alias("rows_read"), *[F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in kinds],
        F.sum(valid_price).alias("price_sum"), F.min(valid_price).alias("price_min"), F.max(valid_price).alias("price_max"))
    Lake(loader, Lake(spark).root).publish(observed.filter("kind = 'valid'").select(*orders.columns), "bronze/valid_orders")
    figures = seen.get
    names = ["rows_read", *kinds, "price_sum", "price_min", "price_max"]
    strangers = read_table(spark, root, "shop_orders", ["customer_id"]).filter("customer_id IS NOT NULL").distinct() \
        .join(known_customers(spark, root), "customer_id", "left_anti")
    return strangers.agg(F.sort_array(F.collect_list("customer_id")).alias("unknown_customer_ids")).select(
        *[F.lit(figures[name]).cast("double" if name.startswith("price") else "bigint").alias(name) for name in names],
        "unknown_customer_ids")
