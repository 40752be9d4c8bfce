"""Air-quality feed: raw sensor readings to hourly station series, and reports.

``hourly_readings`` is the clean hourly table (one row per station, pollutant,
unit, date and hour) that every report starts from.  Parsing, validation,
rejection accounting and the duplicate rule all run as native expressions
and aggregates; the only dimension join is against the fixed station list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessellake.functions.parsing import hour_start, parse_decimal_comma, parse_timestamp, percent
from tessellake.operators.records import top_k
from tessellake.operators.sequences import fill_from_neighbours
from tessellake.sources.lake import Lake
from tessellake.sources.tables import read_table

READING_TS = ["yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm", "MM/dd/yyyy HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss"]
WEATHER_TS = ["yyyy-MM-dd HH:mm:ss"]
VALUE_MIN, VALUE_MAX = 0.0, 1000.0

# information and alert limits per pollutant (same unit as the readings)
LIMITS = {
    "PM2.5": (25.0, 50.0),
    "PM10": (50.0, 80.0),
    "NO2": (200.0, 400.0),
    "O3": (180.0, 240.0),
    "SO2": (300.0, 500.0),
    "CO": (10.0, 20.0),
}
NO_LIMIT = 9999.0

WEATHER_MEASURES = ["temperature_c", "humidity_pct", "wind_speed_kmh", "precipitation_mm"]
# plausible ranges; values outside become NULL
WEATHER_RANGES = {
    "temperature_c": (-50.0, 60.0),
    "humidity_pct": (0.0, 100.0),
    "wind_speed_kmh": (0.0, None),
    "precipitation_mm": (0.0, None),
}

REJECT_STAGES = ["unparsable_timestamp", "non_numeric_value", "negative_value", "outlier_value", "duplicate", "kept"]


def info_limit(pollutant: Column) -> Column:
    m = F.create_map(*[x for k, (i, _) in LIMITS.items() for x in (F.lit(k), F.lit(i))])
    return F.coalesce(F.try_element_at(m, pollutant), F.lit(NO_LIMIT))


def alert_limit(pollutant: Column) -> Column:
    m = F.create_map(*[x for k, (_, a) in LIMITS.items() for x in (F.lit(k), F.lit(a))])
    return F.coalesce(F.try_element_at(m, pollutant), F.lit(NO_LIMIT))


# ---------------------------------------------------------------- cleaning

def classify_readings(raw: DataFrame) -> DataFrame:
    """Raw readings with parsed ``ts``, numeric ``v`` and the first failed check (or NULL).

    Both are parsed in a list of one, for Spark would move a later filter before plain columns and parse every text again for it.
    """
    parsed = F.struct(parse_timestamp("timestamp", READING_TS).alias("ts"), parse_decimal_comma("value").alias("v"))
    return raw.select("*", F.explode_outer(F.array(parsed)).alias("_parsed")).select(*raw.columns, "_parsed.ts", "_parsed.v").withColumn(
        "reject",
        F.when(F.col("ts").isNull(), F.lit("unparsable_timestamp"))
        .when(F.col("v").isNull(), F.lit("non_numeric_value"))
        .when(F.col("v") < VALUE_MIN, F.lit("negative_value"))
        .when(F.col("v") > VALUE_MAX, F.lit("outlier_value")))


def valid_readings(raw: DataFrame) -> DataFrame:
    """Readings that pass every check, one per station, instant and pollutant (smallest value).

    Rows are dealt out by station, pollutant and hour, so hourly and finer groups need no further shuffle.
    """
    ok = classify_readings(raw).filter(F.col("reject").isNull()) \
        .select("station_id", "ts", "pollutant", "unit", "v", F.to_date("ts").alias("date"), F.hour("ts").alias("hour"))
    return ok.repartition("station_id", "pollutant", "date", "hour").groupBy("station_id", "pollutant", "date", "hour", "ts") \
        .agg(F.min(F.struct("v", "unit")).alias("_r")) \
        .select("station_id", "ts", "pollutant", "date", "hour", F.col("_r.unit").alias("unit"), F.col("_r.v").alias("value"))


def hourly_series(readings: DataFrame, stations: DataFrame) -> DataFrame:
    hourly = readings.groupBy(
        "station_id", "pollutant", "unit", "date", "hour").agg(
        # mean in decimal arithmetic so that "half-up" applies to the exact mean
        F.round(F.avg(F.col("value").cast("decimal(20,6)")), 2).cast("double").alias("value_mean"),
        F.round(F.min("value"), 2).alias("value_min"),
        F.round(F.max("value"), 2).alias("value_max"),
        F.count(F.lit(1)).alias("measurement_count"))
    dims = stations.select("station_id", "station_name", "city", "station_type")
    return hourly.join(dims, "station_id", "left").select(
        "station_id", "pollutant", "unit", "date", "hour", F.year("date").alias("year"),
        F.month("date").alias("month"), "value_mean", "value_min", "value_max", "measurement_count",
        "station_name", "city", "station_type")


def hourly_readings(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "sensor_readings")
    return hourly_series(valid_readings(raw), read_table(spark, root, "stations"))


def sensor_hourly_clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean readings into the hourly station table, written partitioned by date."""
    hourly = hourly_readings(spark, root).repartitionByRange("date").sortWithinPartitions("date")
    written = Lake(spark).publish_and_read(hourly, "air/hourly", partition_by=["date"])
    return written.select("station_id", "pollutant", "unit", "date", "hour", "year", "month", "value_mean",
                          "value_min", "value_max", "measurement_count", "station_name", "city", "station_type")


def sensor_reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Readings lost at each cleaning stage, in stage order; the counts sum to the input."""
    tagged = classify_readings(read_table(spark, root, "sensor_readings"))
    # rows that pass every check, grouped by the duplicate key: each group keeps one
    groups = tagged.filter(F.col("reject").isNull()).groupBy("station_id", "ts", "pollutant") \
        .agg(F.count(F.lit(1)).alias("n"))
    dup = groups.agg(F.sum(F.col("n") - 1).alias("duplicate"), F.count(F.lit(1)).alias("kept"))
    failed = tagged.groupBy("reject").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("reject").isNotNull())
    passed = dup.selectExpr("stack(2, 'duplicate', cast(duplicate as bigint), 'kept', cast(kept as bigint)) "
                            "as (reject, rows)")
    stages = failed.unionByName(passed)
    all_stages = F.broadcast(stages.sparkSession.createDataFrame([(s, i) for i, s in enumerate(REJECT_STAGES)],
                                                                 "stage string, pos int"))
    return all_stages.join(stages, all_stages.stage == stages.reject, "left") \
        .select("stage", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


# ---------------------------------------------------------------- exceedances

def threshold_exceedance(spark: SparkSession, root: str) -> DataFrame:
    """Per pollutant: hourly means strictly above the information and alert limits."""
    h = hourly_readings(spark, root)
    agg = h.groupBy("pollutant").agg(
        F.count(F.lit(1)).alias("total_measures"),
        F.count_if(F.col("value_mean") > info_limit(F.col("pollutant"))).alias("info_count"),
        F.count_if(F.col("value_mean") > alert_limit(F.col("pollutant"))).alias("alert_count"))
    return agg.select("pollutant", "total_measures", "info_count", "alert_count",
                      percent(F.col("info_count"), F.col("total_measures")).alias("pct_info"),
                      percent(F.col("alert_count"), F.col("total_measures")).alias("pct_alert"))


def alert_day_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Each day, town and pollutant with an hourly mean above the alert limit, and its peak."""
    h = hourly_readings(spark, root).filter(F.col("city").isNotNull())
    above = h.filter(F.col("value_mean") > alert_limit(F.col("pollutant")))
    return above.groupBy("date", "city", "pollutant").agg(
        F.max("value_mean").alias("peak_value"), F.count(F.lit(1)).alias("alert_hours"))


def composite_pollution_index(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` town-days with the highest mean of value / information limit."""
    h = hourly_readings(spark, root).filter(F.col("city").isNotNull())
    per_day = h.groupBy("date", "city").agg(
        F.avg(F.col("value_mean") / info_limit(F.col("pollutant"))).alias("_index"))
    ranked = top_k(per_day, [F.desc("_index"), F.asc("date"), F.asc("city")], k)
    return ranked.select("rank", "date", "city", F.round("_index", 3).alias("pollution_index"))


def season_of(month: Column) -> Column:
    """1 winter (Dec-Feb), 2 spring, 3 summer, 4 autumn."""
    return (F.when(month.isin(12, 1, 2), 1).when(month.isin(3, 4, 5), 2)
            .when(month.isin(6, 7, 8), 3).otherwise(4))


def seasonal_pollution_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean hourly level per pollutant by hour, weekday (Monday 0), month and season.

    One scan: each hourly row is fanned out to its four (dimension, bucket)
    pairs and a single aggregate runs over all of them.
    """
    h = hourly_readings(spark, root)
    dims = F.array(
        F.struct(F.lit("hour").alias("dimension"), F.col("hour").alias("bucket")),
        F.struct(F.lit("weekday").alias("dimension"), F.weekday("date").alias("bucket")),
        F.struct(F.lit("month").alias("dimension"), F.month("date").alias("bucket")),
        F.struct(F.lit("season").alias("dimension"), season_of(F.month("date")).alias("bucket")))
    fanned = h.select("pollutant", "value_mean", F.explode(dims).alias("d"))
    return fanned.groupBy("pollutant", F.col("d.dimension").alias("dimension"),
                          F.col("d.bucket").cast("int").alias("bucket")).agg(
        F.avg("value_mean").alias("mean_value"), F.count(F.lit(1)).alias("rows"))


def air_quality_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """One summary row: period, coverage, mean levels, exceedances, best and worst town."""
    h = hourly_readings(spark, root)
    ratio = F.col("value_mean") / info_limit(F.col("pollutant"))

    def mean_of(p: str) -> Column:
        return F.avg(F.when(F.col("pollutant") == p, F.col("value_mean")))

    summary = h.agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("measures"), F.count_distinct("city").alias("cities"),
        F.count_distinct("station_id").alias("stations"),
        mean_of("PM2.5").alias("mean_pm25"), mean_of("PM10").alias("mean_pm10"),
        mean_of("NO2").alias("mean_no2"), mean_of("O3").alias("mean_o3"),
        F.count_if(F.col("value_mean") > info_limit(F.col("pollutant"))).alias("info_exceedances"),
        F.count_if(F.col("value_mean") > alert_limit(F.col("pollutant"))).alias("alert_exceedances"))
    towns = h.filter(F.col("city").isNotNull()).groupBy("city").agg(F.avg(ratio).alias("r"))
    extremes = towns.agg(
        F.min_by("city", F.struct(F.lit(0.0) - F.col("r"), F.col("city"))).alias("worst_city"),
        F.min_by("city", F.struct(F.col("r"), F.col("city"))).alias("best_city"))
    # both sides are one-row aggregates: pair them by a constant key
    return summary.withColumn("_k", F.lit(1)).join(extremes.withColumn("_k", F.lit(1)), "_k").select(
        "first_date", "last_date", F.datediff("last_date", "first_date").alias("days"), "measures", "cities",
        "stations", "mean_pm25", "mean_pm10", "mean_no2", "mean_o3", "info_exceedances", "alert_exceedances",
        "worst_city", "best_city")


# ---------------------------------------------------------------- weather

def interpolate_by_position(df: DataFrame, keys: list[str], order: str, cols: list[str]) -> DataFrame:
    """Fill NULLs linearly by row position between the nearest non-NULL rows of each series.

    Before the first or after the last known value a gap takes that value;
    a series with no value stays NULL.  Uses running frames only (no frame
    ending at unbounded following), so each series is sorted once.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    pos = F.row_number().over(w)
    out = df.withColumn("_pos", pos)
    back = Window.partitionBy(*keys).orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    fwd = Window.partitionBy(*keys).orderBy(F.desc("_pos")).rowsBetween(Window.unboundedPreceding, 0)
    for c in cols:
        out = out.withColumn(f"_pv_{c}", F.last(F.when(F.col(c).isNotNull(), F.struct(F.col("_pos").alias("p"),
                                                                                      F.col(c).alias("v"))),
                                                 ignorenulls=True).over(back)) \
            .withColumn(f"_nv_{c}", F.last(F.when(F.col(c).isNotNull(), F.struct(F.col("_pos").alias("p"),
                                                                                  F.col(c).alias("v"))),
                                           ignorenulls=True).over(fwd))
    for c in cols:
        pv, nv = F.col(f"_pv_{c}"), F.col(f"_nv_{c}")
        frac = (F.col("_pos") - pv["p"]) / (nv["p"] - pv["p"])
        filled = (F.when(F.col(c).isNotNull(), F.col(c))
                  .when(pv.isNull(), nv["v"])
                  .when(nv.isNull(), pv["v"])
                  .otherwise(pv["v"] + (nv["v"] - pv["v"]) * frac))
        out = out.withColumn(c, filled)
    return out.drop("_pos", *[f"_pv_{c}" for c in cols], *[f"_nv_{c}" for c in cols])


def weather_hourly(raw: DataFrame) -> DataFrame:
    """Town weather reduced to one row per town and hour, impossible values nulled."""
    ts = parse_timestamp("timestamp", WEATHER_TS)
    cleaned = raw.select("city", ts.alias("ts"), *[
        F.when(F.col(c).between(lo, hi) if hi is not None else (F.col(c) >= lo), F.col(c)).alias(c)
        for c, (lo, hi) in WEATHER_RANGES.items()], "weather_condition").filter(F.col("ts").isNotNull())
    return cleaned.groupBy("city", hour_start("ts").alias("hour")).agg(
        *[F.avg(c).alias(c) for c in WEATHER_MEASURES],
        F.mode("weather_condition", deterministic=True).alias("weather_condition"))


def weather_clean_df(spark: SparkSession, root: str) -> DataFrame:
    hourly = weather_hourly(read_table(spark, root, "weather"))
    return interpolate_by_position(hourly, ["city"], "hour", WEATHER_MEASURES).select(
        "city", "hour", *WEATHER_MEASURES, "weather_condition")


def weather_clean_interpolated(spark: SparkSession, root: str) -> DataFrame:
    """One row per town and hour with impossible values nulled and gaps interpolated."""
    return weather_clean_df(spark, root)


def weather_condition_filled(spark: SparkSession, root: str) -> DataFrame:
    """Each town's weather condition over time, gaps filled with the last known one, at the start with the first known one."""
    said = F.when(~F.col("weather_condition").rlike(r"(?U)^\s*$"), F.col("weather_condition"))
    times = read_table(spark, root, "weather", ["city", "timestamp", "weather_condition"]).select(
        "city", parse_timestamp("timestamp", ["yyyy-MM-dd HH:mm:ss"]).alias("ts"), said.alias("condition")).filter("ts is not null")
    observed = times.groupBy("city", "ts").agg(F.mode("condition", deterministic=True).alias("observed"))
    filled = fill_from_neighbours(observed, "city", "ts", "observed", F.date_trunc("month", F.col("ts")))
    return filled.select("city", "ts", "observed", F.col("filled.observed").alias("condition"), F.col("filled.ts").alias("source_ts"))


def town_hourly_pollution(spark: SparkSession, root: str) -> DataFrame:
    h = hourly_readings(spark, root).filter(F.col("city").isNotNull())
    hour_ts = F.timestamp_add("HOUR", F.col("hour"), F.col("date").cast("timestamp_ntz"))
    return h.groupBy("city", hour_ts.alias("hour"), "pollutant").agg(
        F.avg("value_mean").alias("value_mean"), F.count(F.lit(1)).alias("stations"))


def pollution_weather_df(spark: SparkSession, root: str) -> DataFrame:
    left = town_hourly_pollution(spark, root)
    right = weather_clean_df(spark, root)
    return left.join(right, ["city", "hour"], "left").select(
        "city", "hour", "pollutant", "value_mean", "stations", *WEATHER_MEASURES, "weather_condition")


def pollution_weather_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Each town's hourly pollutant means beside that town's weather for the hour."""
    return pollution_weather_df(spark, root)


POLLUTANT_COLUMNS = {"PM2.5": "pm2_5", "PM10": "pm10", "NO2": "no2", "O3": "o3", "SO2": "so2", "CO": "co"}


def pollutant_daily_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean level per town, one column per pollutant (values listed, so one pass)."""
    h = hourly_readings(spark, root).filter(F.col("city").isNotNull())
    wide = h.groupBy("date", "city").pivot("pollutant", list(POLLUTANT_COLUMNS)).agg(F.avg("value_mean"))
    return wide.select("date", "city", *[F.col(f"`{p}`").alias(c) for p, c in POLLUTANT_COLUMNS.items()])


def readings_seeded_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible sample: a row is kept when a seeded hash of its own values falls under ``fraction``.

    The choice depends only on the seed and the row, so reruns, partitioning
    and order give the same rows and identical rows are kept together.
    """
    raw = read_table(spark, root, "sensor_readings")
    h = F.xxhash64(F.lit(seed), *[F.coalesce(F.col(c), F.lit("\u0000null")) for c in raw.columns],
                   *[F.col(c).isNull() for c in raw.columns])
    u = (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)
    return raw.filter(u < fraction)


def station_pairs_same_city(spark: SparkSession, root: str) -> DataFrame:
    """Every unordered pair of stations in the same town, with great-circle distance."""
    from tessellake.functions.geo import haversine_km
    st = read_table(spark, root, "stations").select("station_id", "city", "lat", "lon")
    a, b = st.alias("a"), st.alias("b")
    pairs = a.join(b, (F.col("a.city") == F.col("b.city")) & (F.col("a.station_id") < F.col("b.station_id")))
    return pairs.select(F.col("a.city").alias("city"), F.col("a.station_id").alias("station_a"),
                        F.col("b.station_id").alias("station_b"),
                        haversine_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon")).alias("distance_km"))
