"""Jobs without a SQL statement, checked against brute-force NumPy/pandas versions or their laws."""

import math

import numpy as np
import pandas as pd
import pytest
from tessellake.operators.records import dense_keys
from tessellake.plans import crop, shop_analytics


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dl, dp = math.radians(b[1] - a[1]), p2 - p1
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_dense_keys_are_gap_free(spark):
    df = spark.createDataFrame([(i * 7 % 1000,) for i in range(1000)], "k long").distinct()
    keys = sorted((r.k, r.sk) for r in dense_keys(df, "k", "sk").collect())
    assert [sk for _, sk in keys] == list(range(1, len(keys) + 1))


def test_sampling_distribution_law(spark, sf0001):
    means = [r.sample_mean for r in shop_analytics.order_amount_sampling_distribution(spark, sf0001).collect()]
    pop = [r.total_amount for r in shop_analytics.silver_orders_df(spark, sf0001)
           .filter("total_amount is not null").collect()]
    mu, sigma = np.mean(pop), np.std(pop)
    assert len(means) == 1000
    assert abs(np.mean(means) - mu) <= 4 * sigma / math.sqrt(100000)
    assert abs(np.std(means, ddof=1) - sigma / 10) <= 0.15 * sigma / 10


def test_roc_matches_brute_force(spark, sf0001):
    got = crop.rule_score_roc_pr(spark, sf0001).collect()[0]
    pdf = pd.read_parquet(f"{sf0001}/crop_yield.parquet").dropna(subset=["average_rain_fall_mm_per_year"])
    y = (pdf["hg_ha_yield"] >= 60000).to_numpy().astype(int)
    s = pdf["average_rain_fall_mm_per_year"].to_numpy()
    P, N = y.sum(), len(y) - y.sum()
    pts, ap, prev_r = [(0.0, 0.0)], 0.0, 0.0
    best = (-1.0, None)
    for t in sorted(set(s), reverse=True):
        pred = s >= t
        tp, fp = (pred & (y == 1)).sum(), (pred & (y == 0)).sum()
        r, p = tp / P, tp / (tp + fp)
        ap += (r - prev_r) * p
        prev_r = r
        pts.append((fp / N, r))
        f1 = 2 * tp / (2 * tp + fp + (P - tp))
        if f1 >= best[0]:
            best = (f1, t) if f1 > best[0] or t > best[1] else best
    auc = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(pts, pts[1:]))
    assert got.auc == pytest.approx(auc)
    assert got.average_precision == pytest.approx(ap)
    assert got.best_f1 == pytest.approx(best[0])


def test_explanations_add_up(spark, sf0001):
    crop.crop_yield_explanations(spark, sf0001)
    from tessellake.sources.lake import Lake
    rows = Lake(spark).current("analysis/crop_yield_contributions").collect()
    for r in rows[:200]:
        assert r.bias + sum(r.contributions) == pytest.approx(r.prediction, rel=1e-9, abs=1e-6)


def test_forest_laws(spark, sf0001):
    reg = {r.split: r for r in crop.crop_yield_forest_regression(spark, sf0001).collect()}
    total = spark.read.parquet(f"{sf0001}/crop_yield.parquet").count()
    assert reg["train"].rows + reg["test"].rows == total
