"""Results that must not depend on the session's time zone, partition count or clock, and exact rounding."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tessellake.functions.parsing import is_ipv4, parse_timestamp, percent
from tessellake.operators.records import dense_keys
from tessellake.plans import air_quality, catalog, shop_analytics
from tessellake.sources.lake import Lake, run_stamp


@pytest.mark.parametrize("job", [air_quality.weather_clean_interpolated, shop_analytics.churn_features,
                                 catalog.price_history_30d])
def test_same_rows_in_any_time_zone(spark, sf0001, job):
    before, found = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found.append(sorted(map(str, job(spark, sf0001).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found[0] == found[1] and found[0]


def test_parsers_and_rounding(spark):
    row = spark.sql("select 57L a, 800L b, 0L z, '1.2.3.4\n' ip, '2025-01-01 00:00:59.99999999' t").select(
        percent(F.col("a"), F.col("b")), percent(F.col("a"), F.col("z")), is_ipv4("ip"),
        parse_timestamp("t", ["yyyy-MM-dd HH:mm:ss[.f]"])).first()
    assert tuple(row) == (7.13, None, False, datetime(2025, 1, 1, 0, 0, 59, 999999))


def test_keys_stay_dense_over_many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "500")
        rows = dense_keys(spark.range(0, 3000, 3), "id", "sk").orderBy("id").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [r.sk for r in rows] == list(range(1, 1001))


def test_stamps_sort_in_the_order_they_were_made():
    stamps = [run_stamp()[:21] for _ in range(20_000)]
    assert stamps == sorted(stamps)


def test_delete_makes_the_rest_current(spark, sf0001):
    deleted = shop_analytics.orders_delete_small(spark, sf0001).count()
    assert deleted and Lake(spark).current("silver/orders").filter("total_amount < 1").count() == 0
