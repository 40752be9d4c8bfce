"""Comparison of a job's rows with those of its reference SQL on DuckDB."""

import math
import os

import duckdb

TABLES = ["stations", "sensor_readings", "weather", "access_log", "shop_customers", "shop_orders",
          "site_visits", "campaigns", "race_results", "crop_yield", "catalog_products", "documents",
          "labels", "pages", "embeddings", "benchmark", "lineitem", "store_sales", "login_log", "event_payloads"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(spark_df, con, sql, digits=6):
    got = [tuple(_norm(v, digits) for v in r) for r in spark_df.collect()]
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    want = [tuple(_norm(v, digits) for v in r) for r in rel.fetchall()]
    assert spark_df.columns == names, (spark_df.columns, names)
    assert len(got) == len(want), (len(got), len(want))
    got_s, want_s = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got_s, want_s):
        assert _close(g, w), (g, w)


def _close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-5)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b
