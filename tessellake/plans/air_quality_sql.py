"""Reference SQL (DuckDB dialect) for the air-quality jobs."""

_LIMITS = """
  (SELECT * FROM (VALUES ('PM2.5', 25.0, 50.0), ('PM10', 50.0, 80.0), ('NO2', 200.0, 400.0),
                         ('O3', 180.0, 240.0), ('SO2', 300.0, 500.0), ('CO', 10.0, 20.0))
     AS l(pollutant, info, alert))
"""

CLASSIFIED = r"""
WITH p AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(timestamp, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(timestamp, '%d/%m/%Y %H:%M')
      WHEN regexp_full_match(timestamp, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(timestamp, '%m/%d/%Y %H:%M:%S')
      WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S')
    END AS ts,
    CASE WHEN regexp_full_match(replace(value, ',', '.'), '-?\d+(\.\d+)?') THEN try_cast(replace(value, ',', '.') AS DOUBLE) END AS v
  FROM sensor_readings
)
SELECT *, CASE WHEN ts IS NULL THEN 'unparsable_timestamp' WHEN v IS NULL THEN 'non_numeric_value'
               WHEN v < 0 THEN 'negative_value' WHEN v > 1000 THEN 'outlier_value' END AS reject
FROM p
"""

VALID = f"""
SELECT station_id, ts, pollutant, arg_min(unit, v) AS unit, min(v) AS value
FROM ({CLASSIFIED}) WHERE reject IS NULL GROUP BY station_id, ts, pollutant
"""

HOURLY = f"""
WITH h AS (
  SELECT station_id, pollutant, unit, CAST(ts AS DATE) AS date, hour(ts)::INT AS hour,
    ((2 * sum(round(value * 1000000)::HUGEINT) + count(*) * 10000) // (2 * count(*) * 10000)) / 100.0 AS value_mean, round(min(value), 2) AS value_min, round(max(value), 2) AS value_max,
    count(*) AS measurement_count
  FROM ({VALID}) GROUP BY ALL
)
SELECT h.station_id, pollutant, unit, date, hour, year(date)::INT AS year, month(date)::INT AS month,
  value_mean, value_min, value_max, measurement_count, s.station_name, s.city, s.station_type
FROM h LEFT JOIN stations s USING (station_id)
"""

SENSOR_HOURLY_CLEAN = HOURLY

SENSOR_REJECT_REPORT = f"""
WITH c AS ({CLASSIFIED}),
g AS (SELECT count(*) AS n FROM c WHERE reject IS NULL GROUP BY station_id, ts, pollutant),
counts AS (
  SELECT reject AS stage, count(*) AS rows FROM c WHERE reject IS NOT NULL GROUP BY reject
  UNION ALL SELECT 'duplicate', sum(n - 1) FROM g
  UNION ALL SELECT 'kept', count(*) FROM g
)
SELECT s.stage, coalesce(c.rows, 0)::BIGINT AS rows
FROM (VALUES ('unparsable_timestamp'), ('non_numeric_value'), ('negative_value'), ('outlier_value'),
             ('duplicate'), ('kept')) AS s(stage)
LEFT JOIN counts c USING (stage)
"""

_WITH_LIMITS = f"""
SELECT h.*, coalesce(l.info, 9999.0) AS info, coalesce(l.alert, 9999.0) AS alert
FROM ({HOURLY}) h LEFT JOIN {_LIMITS} l USING (pollutant)
"""

THRESHOLD_EXCEEDANCE = f"""
SELECT pollutant, count(*) AS total_measures,
  count(*) FILTER (WHERE value_mean > info) AS info_count,
  count(*) FILTER (WHERE value_mean > alert) AS alert_count,
  round(100.0 * count(*) FILTER (WHERE value_mean > info) / count(*), 2) AS pct_info,
  round(100.0 * count(*) FILTER (WHERE value_mean > alert) / count(*), 2) AS pct_alert
FROM ({_WITH_LIMITS}) GROUP BY pollutant
"""

ALERT_DAY_PEAKS = f"""
SELECT date, city, pollutant, max(value_mean) AS peak_value, count(*) AS alert_hours
FROM ({_WITH_LIMITS}) WHERE city IS NOT NULL AND value_mean > alert GROUP BY date, city, pollutant
"""

COMPOSITE_POLLUTION_INDEX = f"""
WITH d AS (
  SELECT date, city, avg(value_mean / info) AS idx FROM ({_WITH_LIMITS}) WHERE city IS NOT NULL GROUP BY date, city
)
SELECT CAST(row_number() OVER (ORDER BY idx DESC, date, city) AS INTEGER) AS rank, date, city,
  round(idx, 3) AS pollution_index
FROM d ORDER BY idx DESC, date, city LIMIT 10
"""

SEASONAL_POLLUTION_PROFILE = f"""
WITH h AS ({HOURLY}), f AS (
  SELECT pollutant, 'hour' AS dimension, hour AS bucket, value_mean FROM h
  UNION ALL SELECT pollutant, 'weekday', (isodow(date) - 1)::INT, value_mean FROM h
  UNION ALL SELECT pollutant, 'month', month(date)::INT, value_mean FROM h
  UNION ALL SELECT pollutant, 'season',
    CASE WHEN month(date) IN (12, 1, 2) THEN 1 WHEN month(date) IN (3, 4, 5) THEN 2
         WHEN month(date) IN (6, 7, 8) THEN 3 ELSE 4 END, value_mean FROM h
)
SELECT pollutant, dimension, bucket::INT AS bucket, avg(value_mean) AS mean_value, count(*) AS rows
FROM f GROUP BY ALL
"""

AIR_QUALITY_DASHBOARD = f"""
WITH h AS ({_WITH_LIMITS}),
t AS (SELECT city, avg(value_mean / info) AS r FROM h WHERE city IS NOT NULL GROUP BY city)
SELECT min(date) AS first_date, max(date) AS last_date, (max(date) - min(date))::INT AS days,
  count(*) AS measures, count(DISTINCT city) AS cities, count(DISTINCT station_id) AS stations,
  avg(value_mean) FILTER (WHERE pollutant = 'PM2.5') AS mean_pm25,
  avg(value_mean) FILTER (WHERE pollutant = 'PM10') AS mean_pm10,
  avg(value_mean) FILTER (WHERE pollutant = 'NO2') AS mean_no2,
  avg(value_mean) FILTER (WHERE pollutant = 'O3') AS mean_o3,
  count(*) FILTER (WHERE value_mean > info) AS info_exceedances,
  count(*) FILTER (WHERE value_mean > alert) AS alert_exceedances,
  (SELECT city FROM t ORDER BY r DESC, city LIMIT 1) AS worst_city,
  (SELECT city FROM t ORDER BY r ASC, city LIMIT 1) AS best_city
FROM h
"""

POLLUTANT_DAILY_PIVOT = f"""
SELECT date, city,
  avg(value_mean) FILTER (WHERE pollutant = 'PM2.5') AS pm2_5,
  avg(value_mean) FILTER (WHERE pollutant = 'PM10') AS pm10,
  avg(value_mean) FILTER (WHERE pollutant = 'NO2') AS no2,
  avg(value_mean) FILTER (WHERE pollutant = 'O3') AS o3,
  avg(value_mean) FILTER (WHERE pollutant = 'SO2') AS so2,
  avg(value_mean) FILTER (WHERE pollutant = 'CO') AS co
FROM ({HOURLY}) WHERE city IS NOT NULL GROUP BY date, city
"""

STATION_PAIRS_SAME_CITY = """
SELECT a.city, a.station_id AS station_a, b.station_id AS station_b,
  2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km
FROM stations a JOIN stations b ON a.city = b.city AND a.station_id < b.station_id
"""
