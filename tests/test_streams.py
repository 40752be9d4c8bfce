"""Order and visit streams: files landing one after the other, with a restart between them."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from tessellake.plans import lake
from tessellake.streaming import orders as streams

# orders and visits made up for these tests
DAY = dt.datetime(2025, 3, 1, 10)
HOUR = dt.timedelta(hours=1)


def order(order_id, quantity, ordered, landed, customer=1, price=10.0):
    return (order_id, customer, 7, quantity, price, quantity * price, ordered.strftime("%Y-%m-%d %H:%M:%S.%f"), "web", "card",
            0.0, 1.0, landed)


FIRST = [order(1, 1, DAY, DAY + HOUR), order(1, 1, DAY, DAY + HOUR),  # an exact repeat
         order(2, 2, DAY, DAY + 2 * HOUR), order(2, 3, DAY, DAY + 20 * HOUR),  # corrected within the same file
         order(3, 5, DAY + 24 * HOUR, DAY + 25 * HOUR)]
SECOND = [order(1, 4, DAY, DAY + 40 * HOUR),  # corrects an order of the first file
          order(4, 1, DAY + 48 * HOUR, DAY + 49 * HOUR), order(5, 1, DAY, DAY + 23 * HOUR),  # lands almost a day late
          order(6, 9, DAY, DAY + 41 * HOUR, customer=None)]


@pytest.fixture()
def feed(spark, tmp_path):
    def land(name, rows, schema=streams.ORDER_SCHEMA):
        pq.write_table(spark.createDataFrame(rows, schema).toArrow(), tmp_path / f"{name}.parquet")
    land.folder = str(tmp_path)
    return land


def test_daily_sales_follow_corrections_and_count_nothing_twice(spark, feed):
    feed("shop_orders_1", FIRST)
    days = {str(r.order_date): (r.revenue, r.orders) for r in streams.daily_sales_stream(spark, feed.folder).collect()}
    assert days == {"2025-03-01": (40.0, 2), "2025-03-02": (50.0, 1)}
    feed("shop_orders_2", SECOND)
    want = {"2025-03-01": (80.0, 3), "2025-03-02": (50.0, 1), "2025-03-03": (10.0, 1)}
    for _ in range(2):  # the second run finds no new file
        got = streams.daily_sales_stream(spark, feed.folder)
        assert {str(r.order_date): (r.revenue, r.orders) for r in got.collect()} == want
    silver = lake.build_silver_orders(spark.read.parquet(f"{feed.folder}/shop_orders*.parquet"))
    assert {str(r.order_date): (r.revenue, r.orders) for r in lake.sales_by_day_df(silver).collect()} == want


def test_orders_are_emitted_once_in_their_first_landing(spark, feed):
    feed("shop_orders_1", FIRST)
    assert sorted((r.order_id, r.quantity) for r in streams.dedupe_orders_stream(spark, feed.folder).collect()) == [(1, 1), (2, 2), (3, 5)]
    feed("shop_orders_2", SECOND)
    got = streams.dedupe_orders_stream(spark, feed.folder)
    assert got.columns == [c.split(" ")[0] for c in streams.ORDER_SCHEMA.split(", ")]
    assert sorted((r.order_id, r.quantity) for r in got.collect()) == [(1, 1), (2, 2), (3, 5), (4, 1), (5, 1), (6, 9)]


def test_bronze_holds_every_row_of_every_file_once(spark, feed):
    feed("shop_orders_1", FIRST)
    assert streams.bronze_orders_stream_ingest(spark, feed.folder).count() == len(FIRST)
    feed("shop_orders_2", SECOND)
    got = streams.bronze_orders_stream_ingest(spark, feed.folder).collect()
    assert sorted((r.order_id, r.landed_at) for r in got) == sorted((r[0], r[-1]) for r in FIRST + SECOND)
    assert all(r.ingest_date == r.landed_at.date() for r in got)


def test_visits_are_checked_as_they_land(spark, feed):
    feed("site_visits_1", [(1, "/a", "1.2.3.4", "2025-03-01T10:00:00"), (2, "/b", "999.999.999.999", "not-a-date")], streams.VISIT_SCHEMA)
    assert [r.path for r in streams.stream_silver_visits(spark, feed.folder).collect()] == ["/a"]
    feed("site_visits_2", [(3, "/c", "1.2.3.4", "2025-03-01T11:00:00Z"), (3, "/d", "1.2.3.4", "not-a-date")], streams.VISIT_SCHEMA)
    assert sorted(r.path for r in streams.stream_silver_visits(spark, feed.folder).collect()) == ["/a", "/c"]


def test_bronze_reads_a_table_that_is_a_folder_of_files(spark, tmp_path):
    feed = spark.createDataFrame(FIRST, streams.ORDER_SCHEMA).repartition(3)
    for landed in (1, 2):
        feed.write.mode("append").parquet(f"{tmp_path}/shop_orders.parquet")
        assert streams.bronze_orders_stream_ingest(spark, str(tmp_path)).count() == landed * len(FIRST)


def test_gold_kpis_read_a_table_that_is_a_folder_of_files(spark, tmp_path):
    spark.createDataFrame(FIRST, streams.ORDER_SCHEMA).repartition(3).write.parquet(f"{tmp_path}/shop_orders.parquet")
    person = (1, "A", "B", "a@example.org", None, 30, "FR", "Lyon", None, True, "2025-01-01", DAY)
    spark.createDataFrame([person], "customer_id long, first_name string, last_name string, email string, phone string, age int, country string, "
                                    "city string, gender string, marketing_consent boolean, signup_date string, landed_at timestamp_ntz") \
        .write.parquet(f"{tmp_path}/shop_customers.parquet")
    got = {(r.kind, r.name, r["rank"]): r.revenue for r in streams.stream_gold_kpis(spark, str(tmp_path)).collect()}
    assert got == {("country", "FR", None): 90.0, ("top_product", "7", 1): 90.0}
