"""Reference SQL (DuckDB dialect) for the access-log reports."""

from tessellake.plans.weblog import COMBINED

_RE = COMBINED.replace("'", "''")

REQUESTS = f"""
WITH m AS (
  SELECT regexp_extract(value, '{_RE}', ['ip','dd','mon','yyyy','hh','mi','ss','sign','oh','om','method','path',
                                         'status','size','referer','agent']) AS g
  FROM access_log WHERE NOT starts_with(value, '#') AND regexp_matches(value, '{_RE}')
), t AS (
  SELECT g.ip,
    make_timestamp(g.yyyy::INT, list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], g.mon),
                   g.dd::INT, g.hh::INT, g.mi::INT, g.ss::DOUBLE)
      - (CASE WHEN g.sign = '-' THEN -1 ELSE 1 END) * ((g.oh::INT * 60 + g.om::INT) * INTERVAL 1 MINUTE) AS ts,
    g.method, g.path, g.status::INT AS status,
    coalesce(try_cast(g.size AS BIGINT), 0) AS size, g.referer, g.agent AS user_agent
  FROM m
)
SELECT *, CAST(ts AS DATE) AS date, hour(ts)::INT AS hour, year(ts)::INT AS year, month(ts)::INT AS month,
  day(ts)::INT AS day FROM t
"""

ACCESS_LOG_PARSE = REQUESTS

TRAFFIC_HOURLY = f"""
SELECT date_trunc('hour', ts) AS hour, count(*) AS requests, count(DISTINCT ip) AS unique_ips,
  sum(size)::BIGINT AS bytes_sent
FROM ({REQUESTS}) GROUP BY 1
"""

STATUS_DISTRIBUTION = f"""
SELECT status, count(*) AS requests, round(count(*) * 100.0 / sum(count(*)) OVER (), 2) AS percentage
FROM ({REQUESTS}) GROUP BY status
"""

TOP_PAGES = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, path) AS INTEGER) AS rank, path, count(*) AS hits,
  count(DISTINCT ip) AS unique_visitors
FROM ({REQUESTS}) GROUP BY path ORDER BY hits DESC, path LIMIT 10
"""

TOP_CLIENT_IPS = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, ip) AS INTEGER) AS rank, ip, count(*) AS requests,
  count(DISTINCT path) AS unique_paths
FROM ({REQUESTS}) GROUP BY ip ORDER BY requests DESC, ip LIMIT 10
"""

SUSPICIOUS_CLIENTS = f"""
WITH p AS (
  SELECT ip, count(*) AS total_requests, count(*) FILTER (WHERE status >= 400) AS errors
  FROM ({REQUESTS}) GROUP BY ip
)
SELECT ip, total_requests, errors, round(errors * 100.0 / total_requests, 2) AS error_rate FROM p
WHERE total_requests > 500 OR round(errors * 100.0 / total_requests, 2) > 50
"""

SENSITIVE_PATH_ATTEMPTS = f"""
SELECT ip, path, count(*) AS attempts, list_sort(list(DISTINCT status)) AS statuses
FROM ({REQUESTS})
WHERE path IN ('/admin', '/.env', '/wp-admin', '/phpmyadmin', '/config', '/.git', '/backup')
GROUP BY ip, path
"""

TOP_SERVER_ERROR_PATHS = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, path) AS INTEGER) AS rank, path, count(*) AS error_count
FROM ({REQUESTS}) WHERE status BETWEEN 500 AND 599 GROUP BY path ORDER BY error_count DESC, path LIMIT 10
"""

TRAFFIC_ANOMALIES = f"""
WITH h AS ({TRAFFIC_HOURLY}), s AS (
  SELECT hour, requests,
    avg(requests) OVER w AS moving_avg, stddev_samp(requests) OVER w AS moving_std,
    count(*) OVER w::HUGEINT AS n, sum(requests::HUGEINT) OVER w AS s,
    sum(requests::HUGEINT * requests::HUGEINT) OVER w AS q
  FROM h WINDOW w AS (ORDER BY hour ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT hour, requests, moving_avg, moving_std FROM s
WHERE n > 1 AND (n * requests - s) * (n * requests - s) * (n - 1) > 4 * (n * q - s * s)
"""

LOG_CLEAN_LINES = f"""
WITH g AS (
  SELECT value, count(*) AS n,
    coalesce(regexp_full_match(value, '\\s*'), true) AS blank,
    coalesce(NOT starts_with(value, '#') AND regexp_matches(value, '{_RE}'), false) AS ok
  FROM access_log GROUP BY value
), t AS (
  SELECT sum(n) AS input, sum(CASE WHEN blank THEN n ELSE 0 END) AS blank,
    sum(CASE WHEN NOT blank THEN n - 1 ELSE 0 END) AS duplicate,
    count(*) FILTER (WHERE NOT blank AND NOT ok) AS malformed,
    count(*) FILTER (WHERE NOT blank AND ok) AS kept
  FROM g
)
SELECT 'input' AS step, input::BIGINT AS lines FROM t UNION ALL SELECT 'blank', blank::BIGINT FROM t
UNION ALL SELECT 'duplicate', duplicate::BIGINT FROM t UNION ALL SELECT 'malformed', malformed::BIGINT FROM t
UNION ALL SELECT 'kept', kept::BIGINT FROM t
"""
