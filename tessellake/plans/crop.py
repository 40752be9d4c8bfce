"""Crop-yield modelling: forests, least squares with diagnostics, factor analysis, rule metrics.

Models are MLlib pipelines fitted by Spark; least squares and correlation
matrices come from one aggregate of cross-products over all rows, with the
p x p algebra finished on the driver.
"""

from __future__ import annotations

import json
import math
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessellake.functions import distributions as dist
from tessellake.operators.ranking import running_totals
from tessellake.session import ship_package
from tessellake.sources.lake import Lake, list_dirs, run_stamp, write_text_file
from tessellake.sources.tables import read_table

LABEL = "hg_ha_yield"
NUMERIC = ["year", "average_rain_fall_mm_per_year", "pesticides_tonnes", "avg_temp"]
CATEGORICAL = ["area", "item"]
CLIMATE = ["average_rain_fall_mm_per_year", "pesticides_tonnes", "avg_temp"]
SEED = 42
HIGH_YIELD_CUT = 60000
# crops the fixed rule predicts as high yield
HIGH_YIELD_CROPS = ["Potatoes", "Cassava", "Sweet potatoes", "Plantains and others", "Yams"]


def crops(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crop_yield")


def split_column(df: DataFrame, train_share: float = 0.8, seed: int = SEED) -> Column:
    """'train' or 'test' from a seeded hash of the row's own values (repeatable, partition-independent)."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return F.when(u < train_share, F.lit("train")).otherwise(F.lit("test"))


def feature_stages(numeric: list[str] = NUMERIC, categorical: list[str] = CATEGORICAL) -> list:
    """Median imputation (fitted on training rows), category indicators with a slot for unseen values."""
    imputed = [f"{c}__imp" for c in numeric]
    idx = [f"{c}__idx" for c in categorical]
    return [
        Imputer(inputCols=numeric, outputCols=imputed, strategy="median", relativeError=0.0001),
        StringIndexer(inputCols=categorical, outputCols=idx, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=idx, outputCols=[f"{c}__vec" for c in categorical], dropLast=False,
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[*imputed, *[f"{c}__vec" for c in categorical]], outputCol="features",
                        handleInvalid="keep"),
    ]


def with_split(spark: SparkSession, root: str) -> DataFrame:
    df = crops(spark, root)
    return df.withColumn("split", split_column(df))


def _regression_metrics(pred: DataFrame, label: str = LABEL, by: str = "split") -> DataFrame:
    e = F.col("prediction") - F.col(label)
    stats = pred.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("_sse"), F.var_pop(label).alias("_var"))
    return stats.select(by, "rows", "rmse", "mae",
                        (1 - F.col("_sse") / (F.col("_var") * F.col("rows"))).alias("r2"))


def fit_regressor(train: DataFrame, trees: int = 30, depth: int = 12) -> PipelineModel:
    rf = RandomForestRegressor(featuresCol="features", labelCol=LABEL, numTrees=trees, maxDepth=depth, seed=SEED,
                               subsamplingRate=1.0, featureSubsetStrategy="onethird")
    return Pipeline(stages=[*feature_stages(), rf]).fit(train)


def crop_yield_forest_regression(spark: SparkSession, root: str) -> DataFrame:
    """Random-forest regression of yield; held-out error per split; model and metrics saved."""
    data = with_split(spark, root).cache()
    t0 = time.perf_counter()
    model = fit_regressor(data.filter(F.col("split") == "train"))
    fit_s = time.perf_counter() - t0
    metrics = _regression_metrics(model.transform(data)).orderBy("split")
    rows = metrics.collect()
    lake = Lake(spark)
    path = lake.path("models/crop_yield_forest_regression/v=" + str(int(time.time() * 1000)))
    model.write().overwrite().save(path)
    write_text_file(spark, path + "_metrics.json",
                    json.dumps({"fit_seconds": fit_s, "metrics": [r.asDict() for r in rows]}))
    data.unpersist()
    return spark.createDataFrame(rows, "split string, rows bigint, rmse double, mae double, r2 double")


def high_yield_threshold(df: DataFrame) -> float:
    """Approximate median yield (relative rank error 0.001)."""
    return df.approxQuantile(LABEL, [0.5], 0.001)[0]


def crop_yield_high_yield_label(spark: SparkSession, root: str) -> DataFrame:
    """Each record labelled high-yield when its yield exceeds the approximate median."""
    df = crops(spark, root)
    m = high_yield_threshold(df)
    return df.select("area", "item", "year", LABEL, F.lit(float(m)).alias("threshold"),
                     (F.col(LABEL) > F.lit(m)).cast("int").alias("high_yield"))


def _classification_rows(pred: DataFrame, label: str, by: str = "split") -> DataFrame:
    """Accuracy and support-weighted F1 per ``by`` value, from confusion counts."""
    cells = pred.groupBy(by, label, F.col("prediction").cast("int").alias("p")).agg(F.count(F.lit(1)).alias("n"))
    counted = cells.collect()
    out = []
    for key in sorted({r[by] for r in counted}):
        cc = {(r[label], r["p"]): r["n"] for r in counted if r[by] == key}
        classes = sorted({k[0] for k in cc} | {k[1] for k in cc})
        total = sum(cc.values())
        acc = sum(cc.get((c, c), 0) for c in classes) / total
        wf1 = 0.0
        for c in classes:
            tp = cc.get((c, c), 0)
            fp = sum(v for (t, p), v in cc.items() if p == c and t != c)
            fn = sum(v for (t, p), v in cc.items() if t == c and p != c)
            support = tp + fn
            prec = tp / (tp + fp) if tp + fp else 0.0
            rec = tp / (tp + fn) if tp + fn else 0.0
            f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
            wf1 += f1 * support / total
        out.append((key, total, acc, wf1))
    return pred.sparkSession.createDataFrame(out, f"{by} string, rows bigint, accuracy double, weighted_f1 double")


def crop_yield_forest_classifier(spark: SparkSession, root: str) -> DataFrame:
    """100-tree, depth-8 forest classifier of the high-yield label; accuracy and weighted F1 per split."""
    df = crops(spark, root)
    m = high_yield_threshold(df)
    data = df.withColumn("split", split_column(df)).withColumn("high_yield", (F.col(LABEL) > F.lit(m)).cast("int"))
    rf = RandomForestClassifier(featuresCol="features", labelCol="high_yield", numTrees=100, maxDepth=8, seed=SEED)
    model = Pipeline(stages=[*feature_stages(), rf]).fit(data.filter(F.col("split") == "train"))
    result = _classification_rows(model.transform(data), "high_yield")
    path = Lake(spark).path("models/crop_yield_forest_classifier/v=" + str(int(time.time() * 1000)))
    model.write().overwrite().save(path)
    write_text_file(spark, path + "_metrics.json", json.dumps([r.asDict() for r in result.collect()]))
    return result


# ---------------------------------------------------------------- least squares

def _cross_products(df: DataFrame, cols: list[str]) -> tuple[int, np.ndarray]:
    """n and the (p+1) x (p+1) matrix of sums of products of [1, cols], in one aggregate."""
    terms = [F.lit(1.0)] + [F.col(c).cast("double") for c in cols]
    k = len(terms)
    exprs = [F.sum(terms[i] * terms[j]).alias(f"s{i}_{j}") for i in range(k) for j in range(i, k)]
    r = df.agg(*exprs).collect()[0]
    m = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            m[i, j] = m[j, i] = r[f"s{i}_{j}"] or 0.0
    return int(m[0, 0]), m


def _ols_rows(spark: SparkSession, root: str) -> DataFrame:
    return crops(spark, root).dropna(subset=[LABEL, *NUMERIC])


def _ols_fit(df: DataFrame) -> dict:
    n, m = _cross_products(df, [*NUMERIC, LABEL])
    p = len(NUMERIC)
    xtx, xty = m[: p + 1, : p + 1], m[: p + 1, p + 1]
    beta = np.linalg.solve(xtx, xty)
    fitted = F.lit(float(beta[0]))
    for b, c in zip(beta[1:], NUMERIC):
        fitted = fitted + F.lit(float(b)) * F.col(c)
    resid = F.col(LABEL) - fitted
    s = df.agg(F.sum(resid * resid).alias("sse"), F.var_pop(LABEL).alias("v")).collect()[0]
    return {"n": n, "beta": beta, "xtx": xtx, "sse": s["sse"], "sst": s["v"] * n, "resid": resid}


def crop_yield_ols(spark: SparkSession, root: str) -> DataFrame:
    """Least squares of yield on year and climate inputs: coefficients, errors, t, p, R²."""
    fit = _ols_fit(_ols_rows(spark, root))
    n, beta, p = fit["n"], fit["beta"], len(NUMERIC)
    s2 = fit["sse"] / (n - p - 1)
    cov = s2 * np.linalg.inv(fit["xtx"])
    r2 = 1 - fit["sse"] / fit["sst"]
    adj = 1 - (1 - r2) * (n - 1) / (n - p - 1)
    rows = []
    for name, b, var in zip(["intercept", *NUMERIC], beta, np.diag(cov)):
        se = math.sqrt(float(var))
        t = b / se
        rows.append((name, float(b), float(se), float(t), float(dist.t_two_sided(float(t), n - p - 1)),
                     float(r2), float(adj)))
    return spark.createDataFrame(rows, "term string, coef double, std_err double, t double, p_value double, "
                                       "r2 double, adj_r2 double")


def _corr_matrix(df: DataFrame, cols: list[str]) -> np.ndarray:
    pairs = [(i, j) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    r = df.agg(*[F.corr(cols[i], cols[j]).alias(f"c{i}_{j}") for i, j in pairs]).collect()[0]
    m = np.eye(len(cols))
    for i, j in pairs:
        m[i, j] = m[j, i] = r[f"c{i}_{j}"]
    return m


def crop_yield_ols_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """VIF per regressor and the Breusch-Pagan test of the yield regression."""
    df = _ols_rows(spark, root).cache()
    fit = _ols_fit(df)
    inv = np.linalg.inv(_corr_matrix(df, NUMERIC))
    vifs = np.diag(inv)
    u = fit["resid"] * fit["resid"]
    n, xtx = fit["n"], fit["xtx"]
    sums = df.agg(F.sum(u).alias("su"), F.sum(u * u).alias("suu"),
                  *[F.sum(F.col(c) * u).alias(f"x{i}") for i, c in enumerate(NUMERIC)]).collect()[0]
    xtu = np.array([sums["su"], *[sums[f"x{i}"] for i in range(len(NUMERIC))]])
    g = np.linalg.solve(xtx, xtu)
    mean_u = sums["su"] / n
    sst = sums["suu"] - n * mean_u ** 2
    ssr = float(g @ xtu) - n * mean_u ** 2
    lm = n * ssr / sst
    bp_p = dist.chi2_sf(lm, len(NUMERIC))
    df.unpersist()
    rows = [(c, float(v), bool(v < 5), float(lm), bp_p) for c, v in zip(NUMERIC, vifs)]
    return spark.createDataFrame(rows, "term string, vif double, acceptable boolean, bp_lm double, bp_p double")


FACTOR_COLS = ["average_rain_fall_mm_per_year", "pesticides_tonnes", "avg_temp", LABEL]


def crop_factorability(spark: SparkSession, root: str) -> DataFrame:
    """Kaiser-Meyer-Olkin measure and Bartlett's sphericity test on the crop measures."""
    df = crops(spark, root).dropna(subset=FACTOR_COLS)
    n = df.count()
    r = _corr_matrix(df, FACTOR_COLS)
    inv = np.linalg.inv(r)
    d = np.sqrt(np.outer(np.diag(inv), np.diag(inv)))
    a = -inv / d
    off = ~np.eye(len(FACTOR_COLS), dtype=bool)
    kmo = float((r[off] ** 2).sum() / ((r[off] ** 2).sum() + (a[off] ** 2).sum()))
    p = len(FACTOR_COLS)
    chi2 = float(-(n - 1 - (2 * p + 5) / 6) * math.log(np.linalg.det(r)))
    dof = p * (p - 1) // 2
    return spark.createDataFrame([(n, kmo, chi2, dof, dist.chi2_sf(chi2, dof))],
                                 "n bigint, kmo double, bartlett_chi2 double, dof int, bartlett_p double")


def varimax(loadings: np.ndarray, iterations: int = 100, tol: float = 1e-8) -> np.ndarray:
    p, k = loadings.shape
    if k < 2:
        return loadings
    rot = np.eye(k)
    d = 0.0
    for _ in range(iterations):
        lam = loadings @ rot
        u, s, vt = np.linalg.svd(loadings.T @ (lam ** 3 - lam @ np.diag((lam ** 2).sum(axis=0)) / p))
        rot = u @ vt
        d_new = s.sum()
        if d_new < d * (1 + tol):
            break
        d = d_new
    return loadings @ rot


def crop_factor_analysis(spark: SparkSession, root: str, salient: float = 0.4) -> DataFrame:
    """Principal-axis factors (eigenvalue > 1 rule) with varimax rotation.

    Returns the loading table (variable, factor, loading, salient flag,
    communality) and writes each row's regression-method factor scores to the
    lake as ``analysis/crop_factor_scores``.
    """
    df = crops(spark, root).dropna(subset=FACTOR_COLS)
    r = _corr_matrix(df, FACTOR_COLS)
    k = max(1, int((np.linalg.eigvalsh(r) > 1).sum()))
    h2 = 1 - 1 / np.diag(np.linalg.inv(r))
    for _ in range(200):
        reduced = r.copy()
        np.fill_diagonal(reduced, h2)
        vals, vecs = np.linalg.eigh(reduced)
        order = np.argsort(vals)[::-1][:k]
        load = vecs[:, order] * np.sqrt(np.clip(vals[order], 0, None))
        new_h2 = (load ** 2).sum(axis=1)
        if np.max(np.abs(new_h2 - h2)) < 1e-8:
            h2 = new_h2
            break
        h2 = np.minimum(new_h2, 0.9999)
    rotated = varimax(load)
    for j in range(k):
        if rotated[np.argmax(np.abs(rotated[:, j])), j] < 0:
            rotated[:, j] = -rotated[:, j]
    weights = np.linalg.solve(r, rotated)
    stats = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(FACTOR_COLS)],
                   *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(FACTOR_COLS)]).collect()[0]
    z = [(F.col(c) - stats[f"m{i}"]) / stats[f"s{i}"] for i, c in enumerate(FACTOR_COLS)]
    scores = [sum((z[i] * float(weights[i, j]) for i in range(len(FACTOR_COLS))), F.lit(0.0)).alias(f"factor_{j + 1}")
              for j in range(k)]
    Lake(spark).publish(df.select("area", "item", "year", *scores), "analysis/crop_factor_scores")
    rows = [(c, j + 1, float(rotated[i, j]), bool(abs(rotated[i, j]) >= salient), float((rotated[i] ** 2).sum()))
            for i, c in enumerate(FACTOR_COLS) for j in range(k)]
    return spark.createDataFrame(rows, "variable string, factor int, loading double, salient boolean, communality double")


# ---------------------------------------------------------------- rule-based scores

def _rule_frame(spark: SparkSession, root: str) -> DataFrame:
    df = crops(spark, root)
    return df.select("*", (F.col(LABEL) >= HIGH_YIELD_CUT).cast("int").alias("label"),
                     F.coalesce(F.col("item").isin(HIGH_YIELD_CROPS), F.lit(False)).cast("int").alias("prediction"))


def rule_score_classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class, macro and weighted precision, recall, F1 and accuracy of the fixed crop rule."""
    cells = {(r["label"], r["prediction"]): r["n"] for r in
             _rule_frame(spark, root).groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(cells.values())
    acc = (cells.get((0, 0), 0) + cells.get((1, 1), 0)) / total if total else None
    rows, per = [], []
    for c in (0, 1):
        tp = cells.get((c, c), 0)
        fp = cells.get((1 - c, c), 0)
        fn = cells.get((c, 1 - c), 0)
        support = tp + fn
        prec = tp / (tp + fp) if tp + fp else 0.0
        rec = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        per.append((prec, rec, f1, support))
        rows.append((str(c), tp, fp, fn, support, prec, rec, f1, acc))
    macro = [sum(x[i] for x in per) / 2 for i in range(3)]
    weighted = [sum(x[i] * x[3] for x in per) / total for i in range(3)] if total else [None] * 3
    rows.append(("macro", None, None, None, None, *macro, acc))
    rows.append(("weighted", None, None, None, None, *weighted, acc))
    return spark.createDataFrame(rows, "class string, tp bigint, fp bigint, fn bigint, support bigint, "
                                       "precision double, recall double, f1 double, accuracy double")


def rule_score_roc_pr(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC, average precision and best-F1 threshold of rainfall as a score for high yield.

    Counts per distinct score are accumulated from the highest score down
    (bucketed running totals); every curve quantity is then a sum or arg-max
    over those rows, using the previous point = cumulative minus the current.
    A figure that needs a class without rows is NULL.
    """
    scored = _rule_frame(spark, root).filter(F.col("average_rain_fall_mm_per_year").isNotNull()) \
        .select(F.col("average_rain_fall_mm_per_year").alias("s"), "label")
    per = scored.groupBy("s").agg(F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg"))
    cum = running_totals(per, "s", ["pos", "neg"], descending=True)
    tot = per.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).collect()[0]
    P, N = float(tot["P"] or 0), float(tot["N"] or 0)
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    tp0, fp0 = tp - F.col("pos"), fp - F.col("neg")
    tpr, tpr0 = F.try_divide(tp, F.lit(P)), F.try_divide(tp0, F.lit(P))
    fpr, fpr0 = F.try_divide(fp, F.lit(N)), F.try_divide(fp0, F.lit(N))
    prec = tp / (tp + fp)
    f1 = 2 * tp / (2 * tp + (fp) + (P - tp))
    r = cum.agg(F.sum((fpr - fpr0) * (tpr + tpr0) / 2).alias("auc"),
                F.sum((tpr - tpr0) * prec).alias("ap"),
                F.max_by(F.struct(f1.alias("f1"), F.col("s").alias("thr")), F.struct(f1, F.col("s"))).alias("best")
                ).select("auc", "ap", "best.*").collect()[0]
    best = (r["thr"], r["f1"]) if P else (None, None)
    return spark.createDataFrame([(int(P), int(N), r["auc"], r["ap"], *best)],
                                 "positives bigint, negatives bigint, auc double, average_precision double, "
                                 "best_threshold double, best_f1 double")


def crop_class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights n / (k * n_class) for the fixed high-yield label."""
    counts = _rule_frame(spark, root).groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    tot = counts.agg(F.sum("rows").alias("n"), F.count(F.lit(1)).alias("k")).collect()[0]
    return counts.select(F.col("label").cast("int"), "rows",
                         (F.lit(float(tot["n"])) / (F.lit(tot["k"]) * F.col("rows"))).alias("weight"))


# ---------------------------------------------------------------- tuning, importance, registry

def leaf_values(tree: dict, depth: int) -> np.ndarray:
    """What each leaf of a tree predicts, in order, once the tree is cut at ``depth``."""
    values, todo = [], [(0, 0, tree["pred"][0])]
    while todo:
        node, level, value = todo.pop()
        if level <= depth:
            value = tree["pred"][node]
        if tree["left"][node] < 0:
            values.append(value)
        else:
            todo += [(tree[side][node], level + 1, value) for side in ("right", "left")]
    return np.array(values)


def errors_by_depth(spark: SparkSession, model: PipelineModel, rows: DataFrame, depths: list[int]) -> list[float]:
    """RMSE on ``rows`` of a forest cut at each of ``depths``.

    Trees grow level by level, so a forest fitted with a lower limit and the same seed is this one without its lower levels.
    """
    path = Lake(spark).path(f"models/crop_yield_folds/v={run_stamp()}")
    model.write().save(path)
    trees = _forest_nodes(spark, path)
    values = [[leaf_values(t, depth) for t in trees] for depth in depths]

    def square_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = batch.column("leaves").flatten().to_numpy().reshape(len(batch), len(trees)).astype(int)
            label = batch.column("label").to_numpy()
            found = [sum(v[leaves[:, i]] for i, v in enumerate(cut)) / len(trees) for cut in values]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(depths)), pa.int32()), pa.array([((f - label) ** 2).sum() for f in found], pa.float64()),
                                              pa.array([len(batch)] * len(depths), pa.int64())], ["cut", "total", "n"])

    reached = model.transform(rows).select(vector_to_array("leaves").alias("leaves"), F.col(LABEL).cast("double").alias("label"))
    sums = reached.mapInArrow(square_errors, "cut int, total double, n long").groupBy("cut").agg(F.sqrt(F.sum("total") / F.sum("n")).alias("rmse"))
    return [r["rmse"] for r in sums.orderBy("cut").collect()]


def cross_validate(data: DataFrame, forest: RandomForestRegressor, sizes: list[int], depths: list[int], folds: int = 3) -> dict[tuple[int, int], list[float]]:
    """Validation RMSE per value of the column ``fold``, for each number of trees and depth.

    Features are fitted on the other folds' rows, once for all forests; a forest is fitted once for all depths.
    """
    ship_package(data.sparkSession)
    errors = {(size, depth): [] for size in sizes for depth in depths}
    for fold in range(folds):
        rest = data.filter(F.col("fold") != fold)
        features = Pipeline(stages=feature_stages()).fit(rest)
        known, unseen = (features.transform(rows).select("features", LABEL).persist() for rows in (rest, data.filter(F.col("fold") == fold)))

        def fit(size: int) -> list[float]:
            deepest = forest.copy({forest.numTrees: size, forest.maxDepth: max(depths), forest.leafCol: "leaves"})
            return errors_by_depth(data.sparkSession, Pipeline(stages=[deepest]).fit(known), unseen, depths)

        with ThreadPoolExecutor(len(sizes)) as pool:
            for size, found in zip(sizes, pool.map(inheritable_thread_target(data.sparkSession)(fit), sizes)):
                for depth, rmse in zip(depths, found):
                    errors[size, depth].append(rmse)
        known.unpersist()
        unseen.unpersist()
    return errors


def crop_yield_model_tuning(spark: SparkSession, root: str) -> DataFrame:
    """Three-fold grid search of forest size and depth, ranked by mean validation RMSE; best refit saved."""
    train = with_split(spark, root).filter(F.col("split") == "train")
    fold = F.pmod(F.xxhash64(F.lit(SEED + 1), *[F.col(c) for c in crops(spark, root).columns]), F.lit(3)).cast("int")
    train = train.withColumn("fold", fold).cache()
    rf = RandomForestRegressor(featuresCol="features", labelCol=LABEL, seed=SEED)
    rows = [(trees, depth, float(np.mean(errors)), float(np.std(errors)))
            for (trees, depth), errors in cross_validate(train, rf, [20, 50], [5, 10]).items()]
    ranked = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    out = [(t, d, m, s, i + 1) for i, (t, d, m, s) in enumerate(ranked)]
    best = Pipeline(stages=[*feature_stages(), rf.copy({rf.numTrees: ranked[0][0], rf.maxDepth: ranked[0][1]})]).fit(train)
    best.write().overwrite().save(Lake(spark).path("models/crop_yield_tuned/v=" + str(int(time.time() * 1000))))
    train.unpersist()
    return spark.createDataFrame(out, "trees int, max_depth int, mean_rmse double, std_rmse double, rank int")


def feature_names(model: PipelineModel, df: DataFrame) -> list[str]:
    """Names of the assembled features from the vector metadata, e.g. 'area=India'."""
    meta = model.transform(df.limit(1)).schema["features"].metadata["ml_attr"]["attrs"]
    attrs = sorted((a for group in meta.values() for a in group), key=lambda a: a["idx"])
    names = []
    for a in attrs:
        name = a["name"]
        for c in NUMERIC:
            if name == f"{c}__imp":
                name = c
        for c in CATEGORICAL:
            if name.startswith(f"{c}__vec_"):
                name = f"{c}={name[len(c) + 6:]}"
        names.append(name)
    return names


def crop_yield_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Ranked forest importances named after the expanded category indicators."""
    data = with_split(spark, root)
    model = fit_regressor(data.filter(F.col("split") == "train"))
    imp = model.stages[-1].featureImportances.toArray()
    names = feature_names(model, data)
    ranked = sorted(zip(names, imp), key=lambda x: (-x[1], x[0]))
    return spark.createDataFrame([(n, float(v), i + 1) for i, (n, v) in enumerate(ranked)],
                                 "feature string, importance double, rank int")


def model_registry_batch_score(spark: SparkSession, root: str) -> DataFrame:
    """Save the yield forest as a new version with a run-history row, then score every record with the latest."""
    lake = Lake(spark)
    base = "models/registry/crop_yield"
    versions = [int(d.split("=")[1]) for d in list_dirs(spark, lake.path(base)) if d.startswith("v=")]
    version = max(versions, default=0) + 1
    data = with_split(spark, root)
    t0 = time.perf_counter()
    model = fit_regressor(data.filter(F.col("split") == "train"))
    fit_s = time.perf_counter() - t0
    test = _regression_metrics(model.transform(data.filter(F.col("split") == "test"))).collect()
    model.write().save(lake.path(f"{base}/v={version}"))
    hist = spark.createDataFrame([(version, fit_s, *(test[0][k] for k in ("rows", "rmse", "mae", "r2")))],
                                 "version int, fit_seconds double, test_rows bigint, rmse double, mae double, r2 double")
    hist.write.mode("append").parquet(lake.path("models/registry/crop_yield_history"))
    latest = max(int(d.split("=")[1]) for d in list_dirs(spark, lake.path(base)) if d.startswith("v="))
    scorer = PipelineModel.load(lake.path(f"{base}/v={latest}"))
    scored = scorer.transform(crops(spark, root))
    return scored.select("area", "item", "year", LABEL, F.lit(latest).cast("int").alias("version"),
                         F.col("prediction").alias("predicted_yield"))


def _forest_nodes(spark: SparkSession, model_path: str) -> list[dict]:
    """Node tables of a saved forest, one dict of arrays per tree (size bounded by trees x nodes)."""
    stage_dirs = [d for d in list_dirs(spark, f"{model_path}/stages") if "RandomForest" in d]
    data = spark.read.parquet(f"{model_path}/stages/{stage_dirs[0]}/data")
    rows = data.select("treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild",
                       "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold",
                       "nodeData.split.numCategories").collect()
    trees: dict[int, dict] = {}
    for r in rows:
        t = trees.setdefault(r["treeID"], {})
        t[r["id"]] = r
    out = []
    for tid in sorted(trees):
        t = trees[tid]
        size = max(t) + 1
        arr = {"pred": np.zeros(size), "left": -np.ones(size, dtype=int), "right": -np.ones(size, dtype=int),
               "feat": np.zeros(size, dtype=int), "thr": np.zeros(size), "cat": np.zeros(size, dtype=bool),
               "cats": {}}
        for i, r in t.items():
            arr["pred"][i], arr["left"][i], arr["right"][i] = r["prediction"], r["leftChild"], r["rightChild"]
            arr["feat"][i] = r["featureIndex"]
            vals = r["leftCategoriesOrThreshold"] or [0.0]
            if r["numCategories"] is not None and r["numCategories"] >= 0:
                arr["cat"][i] = True
                arr["cats"][i] = set(vals)
            else:
                arr["thr"][i] = vals[0]
        out.append(arr)
    return out


def _saabas(trees: list[dict], x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Path attribution for a forest: bias + sum of contributions equals the mean leaf value per row."""
    m, p = x.shape
    contrib = np.zeros((m, p))
    bias = np.zeros(m)
    pred = np.zeros(m)
    rows = np.arange(m)
    for t in trees:
        node = np.zeros(m, dtype=int)
        bias += t["pred"][0]
        while True:
            inner = t["left"][node] >= 0
            if not inner.any():
                break
            r, nd = rows[inner], node[inner]
            f = t["feat"][nd]
            v = x[r, f]
            go_left = np.where(t["cat"][nd], [v_ in t["cats"].get(n_, ()) for v_, n_ in zip(v, nd)], v <= t["thr"][nd])
            nxt = np.where(go_left, t["left"][nd], t["right"][nd])
            np.add.at(contrib, (r, f), t["pred"][nxt] - t["pred"][nd])
            node[inner] = nxt
        pred += t["pred"][node]
    k = len(trees)
    return bias / k, contrib / k, pred / k


def crop_yield_explanations(spark: SparkSession, root: str) -> DataFrame:
    """Additive per-row feature contributions of the yield forest, and mean absolute contribution per feature.

    Contributions follow each row's path in every tree (Saabas attribution):
    the root value is the bias and each split adds the change in node value to
    the split's feature, so bias + contributions = prediction for every row.
    Per-row contributions are written to ``analysis/crop_yield_contributions``;
    the returned table ranks features by mean absolute contribution.
    """
    ship_package(spark)
    data = with_split(spark, root)
    model = fit_regressor(data.filter(F.col("split") == "train"))
    path = Lake(spark).path("models/crop_yield_explained/v=" + str(int(time.time() * 1000)))
    model.write().overwrite().save(path)
    trees = _forest_nodes(spark, path)
    names = feature_names(model, data)
    shared = spark.sparkContext.broadcast(trees)
    feats = model.transform(data).select("area", "item", "year", LABEL, "prediction",
                                         vector_to_array("features").alias("x"))

    def explain(batches):
        forest = shared.value
        for pdf in batches:
            x = np.array(pdf["x"].tolist(), dtype=np.float64)
            bias, contrib, pred = _saabas(forest, x)
            out = pdf.drop(columns=["x"])
            out["bias"] = bias
            out["contributions"] = list(contrib)
            out["explained_prediction"] = pred
            yield out

    rows = feats.mapInPandas(explain, f"area string, item string, year int, {LABEL} bigint, prediction double, "
                                      "bias double, contributions array<double>, explained_prediction double")
    written = Lake(spark).publish_and_read(rows, "analysis/crop_yield_contributions")
    means = written.select(F.posexplode("contributions").alias("i", "c")).groupBy("i") \
        .agg(F.avg(F.abs("c")).alias("mean_abs_contribution"))
    lookup = spark.createDataFrame(list(enumerate(names)), "i int, feature string")
    ranked = means.join(F.broadcast(lookup), "i").select("feature", "mean_abs_contribution")
    return ranked.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("mean_abs_contribution"), F.asc("feature"))).cast("int"))


def yield_errors_by_crop(spark: SparkSession, root: str) -> DataFrame:
    """How far the least-squares yield regression errs for each crop.

    The ten rows with the greatest errors go to ``reports/worst_yield_errors``.
    """
    rows = _ols_rows(spark, root)
    errors = rows.withColumn("residual", -_ols_fit(rows)["resid"])
    size = F.abs("residual")
    worst = errors.orderBy(size.desc(), *rows.columns).limit(10)
    Lake(spark).publish(worst, "reports/worst_yield_errors")
    return errors.groupBy("item").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("residual").alias("mean_residual"), F.avg(size).alias("mae"),
        F.sqrt(F.avg(F.col("residual") ** 2)).alias("rmse"), F.max(size).alias("max_abs_residual"))


def weighted_scores(tp: int, fp: int, fn: int, tn: int) -> tuple[float, float, float, float]:
    """Accuracy, and precision, recall and F1 averaged over both classes by their number of rows."""
    n = tp + fp + fn + tn
    if not n:
        return 0.0, 0.0, 0.0, 0.0
    means = np.zeros(3)
    for hit, false, missed in ((tp, fp, fn), (tn, fn, fp)):
        precision = hit / (hit + false) if hit + false else 0.0
        recall = hit / (hit + missed) if hit + missed else 0.0
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        means += np.array([precision, recall, f1]) * (hit + missed) / n
    return (tp + tn) / n, *map(float, means)


def yield_classifier_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Three classifiers of the high-yield label, measured on held-out rows; the best by F1 is saved.

    Features are prepared once, from the training rows, and shared by all three.
    """
    df = crops(spark, root)
    high = (F.col(LABEL) > F.lit(high_yield_threshold(df))).cast("int").alias("high_yield")
    data = df.select("*", split_column(df).alias("split"), high)
    prepared = Pipeline(stages=feature_stages()).fit(data.filter("split = 'train'"))
    rows = prepared.transform(data).select("split", "high_yield", "features").persist()
    common = {"featuresCol": "features", "labelCol": "high_yield"}
    models = {
        "boosted_trees": GBTClassifier(maxIter=50, stepSize=0.1, maxDepth=5, seed=SEED, **common),
        "logistic_regression": LogisticRegression(regParam=0.05, **common),
        "random_forest": RandomForestClassifier(numTrees=100, maxDepth=8, seed=SEED, **common),
    }
    fitted, found = {}, []
    for name, model in models.items():
        fitted[name] = model.fit(rows.filter("split = 'train'"))
        said, true = F.col("prediction") == 1, F.col("high_yield") == 1
        counts = fitted[name].transform(rows.filter("split = 'test'")).agg(
            F.count_if(said & true), F.count_if(said & ~true), F.count_if(~said & true), F.count_if(~said & ~true)).first()
        found.append((name, sum(counts), *counts, *weighted_scores(*counts)))
    rows.unpersist()
    best = min(found, key=lambda r: (-r[-1], r[0]))[0]
    PipelineModel(stages=[*prepared.stages, fitted[best]]).write().overwrite().save(
        Lake(spark).path("models/yield_classifier/v=" + str(int(time.time() * 1000))))
    return spark.createDataFrame(
        [(*r, r[0] == best) for r in found], "model string, rows bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
                                             "accuracy double, precision double, recall double, f1 double, best boolean")
