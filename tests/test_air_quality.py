import pytest

from reference_sql import assert_same_rows, duck
from tessellake.plans import air_quality as aq
from tessellake.plans import air_quality_sql as sql

CASES = [
    (aq.sensor_hourly_clean, sql.SENSOR_HOURLY_CLEAN),
    (aq.sensor_reject_report, sql.SENSOR_REJECT_REPORT),
    (aq.threshold_exceedance, sql.THRESHOLD_EXCEEDANCE),
    (aq.alert_day_peaks, sql.ALERT_DAY_PEAKS),
    (aq.composite_pollution_index, sql.COMPOSITE_POLLUTION_INDEX),
    (aq.seasonal_pollution_profile, sql.SEASONAL_POLLUTION_PROFILE),
    (aq.air_quality_dashboard, sql.AIR_QUALITY_DASHBOARD),
    (aq.pollutant_daily_pivot, sql.POLLUTANT_DAILY_PIVOT),
    (aq.station_pairs_same_city, sql.STATION_PAIRS_SAME_CITY),
]


@pytest.mark.parametrize("job,q", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, q):
    assert_same_rows(job(spark, sf001), duck(sf001), q)


def test_reject_counts_add_up(spark, sf001):
    rows = {r.stage: r.rows for r in aq.sensor_reject_report(spark, sf001).collect()}
    total = spark.read.parquet(f"{sf001}/sensor_readings.parquet").count()
    assert sum(rows.values()) == total
    assert rows["kept"] == aq.valid_readings(spark.read.parquet(f"{sf001}/sensor_readings.parquet")).count()


def test_interpolation_by_position(spark):
    df = spark.createDataFrame(
        [("a", 1, None), ("a", 2, 1.0), ("a", 3, None), ("a", 4, None), ("a", 5, 4.0), ("a", 6, None),
         ("b", 1, None), ("b", 2, None)], "k string, t int, x double")
    out = {(r.k, r.t): r.x for r in aq.interpolate_by_position(df, ["k"], "t", ["x"]).collect()}
    assert [out[("a", t)] for t in range(1, 7)] == [1.0, 1.0, 2.0, 3.0, 4.0, 4.0]
    assert out[("b", 1)] is None and out[("b", 2)] is None


def test_sample_is_reproducible_and_sized(spark, sf001):
    a = sorted(aq.readings_seeded_sample(spark, sf001).collect())
    raw = spark.read.parquet(f"{sf001}/sensor_readings.parquet").repartition(7)
    n = raw.count()
    assert abs(len(a) - 0.01 * n) <= 4 * (n * 0.01 * 0.99) ** 0.5
    assert a == sorted(aq.readings_seeded_sample(spark, sf001).collect())


def test_readings_are_parsed_once_and_dealt_out_once(spark):
    rows = [("s", "2025-01-01 10:05:00", "NO2", "ug", "4,5"), ("s", "01/01/2025 10:05", "NO2", "ug", "3"), ("s", "2025-01-01 10:30:00", "NO2", "ug", "6"),
            ("s", "2025-01-01 11:00:00", "NO2", "ug", "-1"), ("s", "soon", "NO2", "ug", "1")]
    raw = spark.createDataFrame(rows, "station_id string, timestamp string, pollutant string, unit string, value string")
    stations = spark.createDataFrame([("s", "S", "Lyon", "urban")], "station_id string, station_name string, city string, station_type string")
    hourly = aq.hourly_series(aq.valid_readings(raw), stations)
    assert [(r.hour, r.value_mean, r.value_min, r.measurement_count) for r in hourly.collect()] == [(10, 4.5, 3.0, 2)]
    plan = aq.valid_readings(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert not any("RLIKE" in line for line in plan.splitlines() if "Filter" in line)
