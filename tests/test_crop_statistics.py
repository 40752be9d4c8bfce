"""Regression, factor and classification figures of the crop table, and weather statistics, against NumPy."""

import itertools

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.regression import RandomForestRegressor

from tessellake.plans import crop


@pytest.fixture(scope="module")
def crops(spark, sf0001):
    return crop.crops(spark, sf0001).toPandas()


def r_squared(x, y):
    x = np.column_stack([np.ones(len(x)), x])
    rest = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    return 1 - (rest ** 2).sum() / ((y - y.mean()) ** 2).sum(), rest


def test_least_squares_and_diagnostics(spark, sf0001, crops):
    rows = crops.dropna(subset=[*crop.NUMERIC, crop.LABEL])
    x, y = rows[crop.NUMERIC].to_numpy(float), rows[crop.LABEL].to_numpy(float)
    r2, rest = r_squared(x, y)
    centred = x - x.mean(axis=0)  # the same slopes, without the large sums of the raw years
    slopes = np.linalg.lstsq(centred, y - y.mean(), rcond=None)[0]
    variance = (rest ** 2).sum() / (len(y) - x.shape[1] - 1)
    errors = np.sqrt(variance * np.diag(np.linalg.inv(centred.T @ centred)))
    got = {r.term: r for r in crop.crop_yield_ols(spark, sf0001).collect()}
    assert [got[c].coef for c in crop.NUMERIC] == pytest.approx(slopes, rel=1e-5)
    assert [got[c].std_err for c in crop.NUMERIC] == pytest.approx(errors, rel=1e-5)
    assert got["intercept"].r2 == pytest.approx(r2, rel=1e-6)

    checks = {r.term: r for r in crop.crop_yield_ols_diagnostics(spark, sf0001).collect()}
    for i, c in enumerate(crop.NUMERIC):
        assert checks[c].vif == pytest.approx(1 / (1 - r_squared(np.delete(x, i, axis=1), x[:, i])[0]), rel=1e-5)
        assert checks[c].bp_lm == pytest.approx(len(y) * r_squared(x, rest ** 2)[0], rel=1e-4)


def test_factorability_and_factors(spark, sf0001, crops):
    x = crops[crop.FACTOR_COLS].dropna().to_numpy(float)
    r = np.corrcoef(x, rowvar=False)
    plain = partial = 0.0
    for i, j in itertools.combinations(range(x.shape[1]), 2):
        others = np.delete(x, [i, j], axis=1)
        plain += r[i, j] ** 2
        partial += np.corrcoef(r_squared(others, x[:, i])[1], r_squared(others, x[:, j])[1])[0, 1] ** 2
    got = crop.crop_factorability(spark, sf0001).first()
    assert (got.n, got.kmo, got.dof) == (len(x), pytest.approx(plain / (plain + partial), rel=1e-5), 6)

    loadings = crop.crop_factor_analysis(spark, sf0001).toPandas()
    by_variable = loadings.groupby("variable")
    assert set(by_variable.groups) == set(crop.FACTOR_COLS)
    assert loadings["factor"].nunique() == max(1, (np.linalg.eigvalsh(r) > 1).sum())
    for _, rows in by_variable:
        assert rows["communality"].iloc[0] == pytest.approx((rows["loading"] ** 2).sum(), abs=1e-5)
        assert (rows["salient"] == (rows["loading"].abs() >= 0.4)).all()


def test_rule_report_and_class_weights(spark, sf0001, crops):
    truth = (crops[crop.LABEL] >= crop.HIGH_YIELD_CUT).to_numpy()
    said = crops["item"].isin(crop.HIGH_YIELD_CROPS).to_numpy()
    got = {r["class"]: r for r in crop.rule_score_classification_report(spark, sf0001).collect()}
    for name, is_class, says_class in (("0", ~truth, ~said), ("1", truth, said)):
        both = (is_class & says_class).sum()
        assert (got[name].tp, got[name].support) == (both, is_class.sum())
        assert (got[name].precision, got[name].recall) == pytest.approx((both / says_class.sum(), both / is_class.sum()))
    assert got["macro"].f1 == pytest.approx((got["0"].f1 + got["1"].f1) / 2)
    assert got["weighted"].recall == pytest.approx((truth == said).mean())
    weights = {r.label: (r.rows, r.weight) for r in crop.crop_class_weights(spark, sf0001).collect()}
    assert weights == {c: (n, pytest.approx(len(truth) / 2 / n)) for c, n in ((0, (~truth).sum()), (1, truth.sum()))}


def test_a_forest_is_fitted_once_for_all_depths(spark, monkeypatch):
    # made-up yields that depend on all columns
    rng = np.random.default_rng(5)
    rows = [("AB"[i % 2], "xyz"[i % 3], *map(float, x), float(1000 * (i % 3) + 300 * x[0] + 100 * x[1] * x[3]), i % 4 % 3) for i, x in enumerate(rng.random((240, 4)))]
    data = spark.createDataFrame(rows, ["area", "item", *crop.NUMERIC, crop.LABEL, "fold"]).coalesce(2).cache()
    forest = RandomForestRegressor(featuresCol="features", labelCol=crop.LABEL, seed=crop.SEED)
    fitted, fit = [], RandomForestRegressor.fit
    monkeypatch.setattr(RandomForestRegressor, "fit", lambda self, *args: fitted.append(self.getNumTrees()) or fit(self, *args))
    errors = crop.cross_validate(data, forest, [4], [2, 5])
    assert fitted == [4] * 3
    for (trees, depth), found in errors.items():
        for fold, error in enumerate(found):
            stages = [*crop.feature_stages(), forest.copy({forest.numTrees: trees, forest.maxDepth: depth})]
            scored = Pipeline(stages=stages).fit(data.filter(f"fold != {fold}")).transform(data.filter(f"fold = {fold}")).toPandas()
            assert error == pytest.approx(((scored.prediction - scored[crop.LABEL]) ** 2).mean() ** 0.5, rel=1e-9)
