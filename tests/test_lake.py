import pytest

from reference_sql import assert_same_rows, duck
from tessellake.plans import lake, lake_sql

CASES = [
    (lake.silver_orders, lake_sql.SILVER_ORDERS),
    (lake.silver_customers, lake_sql.SILVER_CUSTOMERS),
    (lake.silver_visits, lake_sql.SILVER_VISITS),
    (lake.customer_upsert, lake_sql.CUSTOMER_UPSERT),
    (lake.customer_metrics, lake_sql.CUSTOMER_METRICS),
    (lake.product_performance, lake_sql.PRODUCT_PERFORMANCE),
    (lake.monthly_revenue, lake_sql.MONTHLY_REVENUE),
    (lake.country_statistics, lake_sql.COUNTRY_STATISTICS),
    (lake.sales_by_day, lake_sql.SALES_BY_DAY),
    (lake.top_products_revenue, lake_sql.TOP_PRODUCTS_REVENUE),
    (lake.average_order_value, lake_sql.AVERAGE_ORDER_VALUE),
    (lake.revenue_by_channel, lake_sql.REVENUE_BY_CHANNEL),
    (lake.revenue_by_country, lake_sql.REVENUE_BY_COUNTRY),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def test_gold_snapshot_manifest(spark, sf001):
    manifest = {r.table_name: r.rows for r in lake.gold_snapshot_publish(spark, sf001).collect()}
    assert manifest["top_products_revenue"] == 10
    assert manifest["average_order_value"] == 1
    assert manifest["sales_by_day"] == lake.sales_by_day(spark, sf001).count()
    assert lake.committed_snapshots(spark)


def test_upsert_is_idempotent(spark, sf001):
    first = sorted(lake.customer_upsert(spark, sf001).collect())
    again = sorted(lake.customer_upsert(spark, sf001).collect())
    assert first == again


def test_silver_customers_hold_no_contact_data(spark, sf001):
    cols = set(lake.silver_customers(spark, sf001).columns)
    assert not cols & {"first_name", "last_name", "email", "phone"}


def test_repartitioning_changes_nothing(spark, sf001):
    bronze = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    a = sorted(lake.build_silver_orders(bronze).collect())
    b = sorted(lake.build_silver_orders(bronze.repartition(13, "channel")).collect())
    assert a == b


def test_cleaning_is_idempotent_on_its_output(spark, sf001):
    silver = lake.build_silver_orders(spark.read.parquet(f"{sf001}/shop_orders.parquet"))
    again = lake.build_silver_orders(silver.select(
        "order_id", "customer_id", "product_id", "quantity", "unit_price", "total_amount",
        silver.order_ts.cast("string").alias("order_ts"), "channel", "payment_method", "discount_applied",
        "shipping_cost", "landed_at"))
    assert sorted(silver.collect()) == sorted(again.collect())
