"""House-price jobs over census tracts: profiling, preparation, regression and model selection."""

from __future__ import annotations

import random
import re
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcraft.functions.bins import bin_from_edges, equal_width_bin
from mixcraft.functions.columns import double_columns
from mixcraft.operators import binning, profile
from mixcraft.operators.drift import drift_report
from mixcraft.operators.evaluate import classification_report, residual_flag
from mixcraft.operators.features import (HOUSING_NUMERIC, HOUSING_RATIOS, HousingPreparation, correlation_scores,
                                         fit_clip_bounds, income_band, level_column_name, medians, quantile_edges,
                                         rank_features, treat_outliers)
from mixcraft.operators.models import (LinearFit, assemble, complete_rows, moments, ols, ols_inference, r2_expr, regressor,
                                       vif_elimination as vif_elimination_op, vif_from_cov)
from mixcraft.operators.preparation import preparation
from mixcraft.operators.quantiles import exact_quantiles
from mixcraft.operators.split import kfold, random_split, stratified_split
from mixcraft.plans.common import output_path, read_table, scratch_path

TARGET = "median_house_value"
# Location classes of the tracts, in the order their indicator columns appear.
LOCATION_LEVELS = ["INLAND", "NEAR COAST", "LAKESIDE", "BAYFRONT", "ISLAND"]
OLS_FEATURES = ["median_income", "housing_median_age", "total_rooms", "total_bedrooms", "population", "households"]


def tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "housing_tracts")


def features_of(df: DataFrame) -> list[str]:
    """The double columns other than the target, in table order."""
    return double_columns(df, exclude=[TARGET])


# ---------------------------------------------------------------------------
# Bins, split and preparation


def income_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income band 1..5 from right-closed edges 0, 1.5, 3, 4.5, 6, infinity."""
    return tracts(spark, data_dir).select("tract_id", "median_income",
                                          income_band(F.col("median_income")).alias("income_cat"))


def stratified_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tracts(spark, data_dir).withColumn("income_cat", income_band(F.col("median_income")))
    return stratified_split(t, F.col("income_cat"), ["tract_id"], test_size=0.2, seed=42, broadcast_counts=True)


def housing_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split that keeps the income-band mix equal in train and test."""
    return stratified_tracts(spark, data_dir).select("tract_id", "income_cat", "split")


PREPARED_COLUMNS = (["tract_id"] + HOUSING_NUMERIC + HOUSING_RATIOS
                    + [level_column_name("op_", v) for v in LOCATION_LEVELS] + [TARGET])
PREPARED_FEATURES = PREPARED_COLUMNS[1:-1]


def fit_preparation(spark: SparkSession, data_dir: str) -> HousingPreparation:
    return HousingPreparation.fit(tracts(spark, data_dir), levels=LOCATION_LEVELS)


def prepare_housing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute medians, add ratios, standardise numerics and one-hot the location class; save the fit."""
    prep = fit_preparation(spark, data_dir)
    prep.save(spark, output_path(spark, data_dir, "housing_preparation"))
    return prep.transform(tracts(spark, data_dir)).select(*PREPARED_COLUMNS)


def fitted_transform_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the preparation (in this call's own folder), load it in a new session and apply the loaded copy."""
    path = scratch_path(spark, data_dir, "housing_preparation")
    fit_preparation(spark, data_dir).save(spark, path)
    loaded = HousingPreparation.load(spark.newSession(), path)
    return loaded.transform(tracts(spark, data_dir)).select(*PREPARED_COLUMNS)


def outlier_capping_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each feature at its 1st and 99th percentiles, keeping every row."""
    t = tracts(spark, data_dir)
    feats = features_of(t)
    bounds = fit_clip_bounds(t, feats, method="percentile", lower_q=0.01, upper_q=0.99)
    return treat_outliers(t, bounds, action="cap").select("tract_id", *feats, TARGET)


# ---------------------------------------------------------------------------
# Profiles


def segmented_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric profile of every double column within each location class."""
    t = tracts(spark, data_dir)
    return profile.segmented_profile(t, "ocean_proximity", double_columns(t))


def bivariate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of house value per location class."""
    return profile.bivariate_summary(tracts(spark, data_dir), "ocean_proximity", TARGET)


def density_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of each double column on a 50-point grid."""
    t = tracts(spark, data_dir)
    return profile.density_table(t, double_columns(t))


def percentile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile curve with fine tails for each double column."""
    t = tracts(spark, data_dir)
    return profile.percentile_table(t, double_columns(t))


def correlation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise correlations of the double columns, flagging |r| > 0.6."""
    t = tracts(spark, data_dir)
    return profile.correlation_pairs(t, double_columns(t))


def normality_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jarque-Bera ranking of the double columns."""
    t = tracts(spark, data_dir)
    return profile.normality_rank(t, double_columns(t))


def correlation_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation ratio of location class with each double column."""
    t = tracts(spark, data_dir)
    return profile.correlation_ratio(t, "ocean_proximity", double_columns(t))


def information_gain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation and decile-bin mutual information of each feature with house value."""
    t = tracts(spark, data_dir)
    return profile.information_scores(t, features_of(t), TARGET)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five features most correlated (in absolute value) with house value."""
    t = tracts(spark, data_dir)
    return rank_features(correlation_scores(t, features_of(t), TARGET), k=5).select("feature", "score", "rank")


def auto_bin(spark: SparkSession, data_dir: str, column: str = "median_income", n_bins: int = 10) -> DataFrame:
    """Median income binned three ways: equal width, equal frequency and target-guided (tree splits).

    The target-guided edges are the split thresholds of a one-feature
    regression tree of house value with at most ``n_bins`` leaves.
    """
    from pyspark.ml.regression import DecisionTreeRegressor

    t = tracts(spark, data_dir)
    st = t.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    freq = quantile_edges(t, column, n_bins)
    data = assemble(t.filter(F.col(column).isNotNull()), [column])
    depth = max(1, int(np.log2(n_bins)))  # 2^depth leaves at most
    tree = DecisionTreeRegressor(featuresCol="features", labelCol=TARGET, maxDepth=depth, seed=42).fit(data)
    thresholds = sorted(set(_tree_thresholds(tree.toDebugString)))
    sup = [float(st["lo"])] + thresholds + [float(st["hi"])]
    x = F.col(column)
    return t.select(
        "tract_id", x.alias("value"),
        equal_width_bin(x, F.lit(st["lo"]), F.lit(st["hi"]), n_bins).alias("equal_width_bin"),
        bin_from_edges(x, F.array(*[F.lit(float(e)) for e in freq])).alias("equal_frequency_bin"),
        bin_from_edges(x, F.array(*[F.lit(float(e)) for e in sup])).alias("supervised_bin"))


def _tree_thresholds(debug: str) -> list[float]:
    """Split thresholds of a fitted one-feature tree, read from its printed description."""
    return [float(v) for v in re.findall(r"If \(feature 0 <= ([-0-9.eE+]+)\)", debug)]


# ---------------------------------------------------------------------------
# Linear models


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of house value on six tract features with an intercept."""
    fit = ols(tracts(spark, data_dir), OLS_FEATURES, TARGET)
    return spark.createDataFrame(fit.terms(), "term string, beta double")


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density of each feature among tracts whose value the regression over-, under- or closely predicts."""
    t = complete_rows(tracts(spark, data_dir), OLS_FEATURES + [TARGET])
    flag = residual_flag(F.col(TARGET), ols(t, OLS_FEATURES, TARGET).predict_expr())
    return profile.level_densities(t, flag, OLS_FEATURES).select(
        F.col("column").alias("feature"), F.col("level").alias("flag"), "grid_index", "x", "n", "density")


def _vif_rows(df: DataFrame, feats: list[str]) -> dict[str, float]:
    m = moments(complete_rows(df, feats), feats)
    return vif_from_cov(m.cov, feats)


def coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard errors, t values, p-values, 95% intervals and VIF of the house-value regression."""
    t = tracts(spark, data_dir)
    fit = ols(t, OLS_FEATURES, TARGET)
    rows_used = complete_rows(t, OLS_FEATURES + [TARGET])
    vif = _vif_rows(rows_used, OLS_FEATURES)
    rows = ols_inference(t, fit, TARGET, vif)
    return spark.createDataFrame(
        [(r["term"], r["beta"], r["std_error"], r["t_value"], r["p_value"], r["ci_low"], r["ci_high"], r["vif"])
         for r in rows],
        "term string, beta double, std_error double, t_value double, p_value double, ci_low double, "
        "ci_high double, vif double")


def vif_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance inflation factor of each feature among all features (complete rows)."""
    t = tracts(spark, data_dir)
    feats = features_of(t)
    v = _vif_rows(t, feats)
    return spark.createDataFrame([(f, v[f]) for f in feats], "feature string, vif double")


def vif_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the highest-VIF feature until none exceeds 15; one covariance pass, then p x p steps."""
    t = tracts(spark, data_dir)
    feats = features_of(t)
    m = moments(complete_rows(t, feats), feats)
    rows = vif_elimination_op(m.cov, feats, 15.0)
    return spark.createDataFrame([(r["feature"], r["dropped_at"], r["final_vif"]) for r in rows],
                                 "feature string, dropped_at int, final_vif double")


def pca_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal components of the standardised features: loadings and explained variance ratios."""
    t = tracts(spark, data_dir)
    feats = features_of(t)
    m = moments(complete_rows(t, feats), feats)
    sd = np.sqrt(np.diag(m.cov))
    corr = m.cov / np.outer(sd, sd)
    vals, vecs = np.linalg.eigh(corr)
    order = np.argsort(vals)[::-1]
    rows = []
    total = float(vals.sum())
    for k, idx in enumerate(order, start=1):
        v = vecs[:, idx]
        v = v / np.linalg.norm(v)
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        for f, load in zip(feats, v):
            rows.append((k, f, float(load), float(vals[idx] / total)))
    return spark.createDataFrame(rows, "component int, feature string, loading double, explained_variance_ratio double")


# ---------------------------------------------------------------------------
# Scoring new tracts


def fit_value_scorer(t: DataFrame, path: str) -> None:
    """Fit the preparation and a linear model of house value on ``t``, and save both under ``path``.

    The location indicators add up to one, so the effects of the classes that occur
    are held to a sum of zero: the last one is minus the sum of the others.
    """
    spark = t.sparkSession
    prep = HousingPreparation.fit(t, levels=LOCATION_LEVELS)
    rows = prep.transform(t).select(*PREPARED_COLUMNS).fillna(0.0, subset=PREPARED_FEATURES)
    numeric = HOUSING_NUMERIC + HOUSING_RATIOS
    places = PREPARED_FEATURES[len(numeric):]
    seen = rows.agg(*[F.max(c).alias(c) for c in places]).first()
    *free, last = [c for c in places if seen[c]] or [places[-1]]
    fit = ols(rows.withColumns({c: F.col(c) - F.col(last) for c in free}), numeric + free, TARGET)
    coef = dict(zip(fit.features, fit.coef))
    coef[last] = -sum(coef[c] for c in free)
    prep.save(spark, f"{path}/preparation")
    LinearFit(PREPARED_FEATURES, fit.intercept, np.array([coef.get(c, 0.0) for c in PREPARED_FEATURES]), fit.n).save(
        spark, f"{path}/model")


def score_tracts(t: DataFrame, path: str) -> DataFrame:
    """Predicted house value of each tract, by the preparation and model saved under ``path``; nothing is refitted."""
    spark = t.sparkSession
    prep, model = HousingPreparation.load(spark, f"{path}/preparation"), LinearFit.load(spark, f"{path}/model")
    rows = prep.transform(t).fillna(0.0, subset=PREPARED_FEATURES)
    return rows.select("tract_id", model.predict_expr().alias("yhat"))


def pipeline_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the new tracts with the saved preparation and model of the known ones; write the scores."""
    saved = scratch_path(spark, data_dir, "house_value_scorer")
    fit_value_scorer(tracts(spark, data_dir), saved)
    out = output_path(spark, data_dir, "new_tract_scores")
    score_tracts(read_table(spark, data_dir, "new_tracts"), saved).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def batch_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of the new tracts has moved from the known tracts."""
    return drift_report(tracts(spark, data_dir), read_table(spark, data_dir, "new_tracts"), HOUSING_NUMERIC, ["ocean_proximity"])


# ---------------------------------------------------------------------------
# Tree models and model selection


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_preparation(spark, data_dir).transform(tracts(spark, data_dir)).select(*PREPARED_COLUMNS)


def _prepared_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared features, nulls as 0, with the stratified ``split``: a tract is split before it is prepared, so nothing is joined."""
    rows = fit_preparation(spark, data_dir).transform(stratified_tracts(spark, data_dir))
    return rows.select(*PREPARED_COLUMNS, "split").fillna(0.0, subset=PREPARED_FEATURES)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest importance of each tract feature (location indicators summed), ranked."""
    from mixcraft.operators.features import impute, medians, one_hot

    t = tracts(spark, data_dir)
    feats = features_of(t)
    data = impute(t, medians(t, feats))
    data = one_hot(data, "ocean_proximity", LOCATION_LEVELS, namer=lambda v: level_column_name("op_", v))
    ind = [level_column_name("op_", v) for v in LOCATION_LEVELS]
    model = regressor("forest", TARGET, numTrees=50, maxDepth=8).fit(assemble(data, feats + ind))
    imp = model.featureImportances.toArray()
    scores = {f: float(imp[i]) for i, f in enumerate(feats)}
    scores["ocean_proximity"] = float(sum(imp[len(feats):]))
    total = sum(scores.values()) or 1.0
    ranked = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))
    return spark.createDataFrame([(f, s / total, i + 1) for i, (f, s) in enumerate(ranked)],
                                 "feature string, importance double, rank int")


def tree_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees of house value fitted on train tracts and scored on the stratified test tracts."""
    data = assemble(_prepared_split(spark, data_dir), PREPARED_FEATURES)
    model = regressor("boosted", TARGET, maxIter=60, maxDepth=5).fit(data.filter(F.col("split") == "train"))
    pred = model.transform(data.filter(F.col("split") == "test"))
    return pred.select("tract_id", F.col(TARGET).alias("actual"), "prediction")


def regression_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares, random forest and boosted trees of house value, scored side by side on the test tracts.

    All three fit the same prepared features of the stratified train tracts;
    the metrics (RMSE, MAPE, WMAPE, R2, adjusted R2) come from one aggregate
    over the stacked predictions.
    """
    from mixcraft.operators.evaluate import compare_regressions

    data = assemble(_prepared_split(spark, data_dir), PREPARED_FEATURES).select("features", TARGET, "split").cache()
    train, preds = data.filter(F.col("split") == "train"), data.filter(F.col("split") == "test")
    for name, params in {"linear": {}, "forest": {"numTrees": 50, "maxDepth": 10},
                         "boosted": {"maxIter": 60, "maxDepth": 5}}.items():
        preds = regressor(name, TARGET, predictionCol=name, **params).fit(train).transform(preds)
    out = compare_regressions(preds, TARGET, ["linear", "forest", "boosted"], p=len(PREPARED_FEATURES))
    rows = out.collect()
    data.unpersist()
    return spark.createDataFrame([tuple(r) for r in rows], out.schema)


def classification_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression, random forest and boosted trees of above-median house value, judged on the same test tracts."""
    from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
    from pyspark.ml.functions import vector_to_array

    middle = exact_quantiles(tracts(spark, data_dir), [TARGET], [0.5])[TARGET][0]
    data = _prepared_split(spark, data_dir).withColumn("label", F.when(F.col(TARGET) > F.lit(middle), 1.0).otherwise(0.0))
    data = assemble(data, PREPARED_FEATURES).select("features", "label", "split").cache()
    train, test = data.filter("split = 'train'"), data.filter("split = 'test'")
    models = {"logit": LogisticRegression(maxIter=200), "forest": RandomForestClassifier(numTrees=50, maxDepth=10, seed=42),
              "boosted": GBTClassifier(maxIter=40, maxDepth=5, seed=42)}
    parts = []
    for name, estimator in models.items():
        scored = estimator.fit(train).transform(test).select("label", vector_to_array("probability")[1].alias("p"))
        parts.append((name, *classification_report(scored, "label", "p", margin=1e-15).first()))
    data.unpersist()
    parts.sort(key=lambda r: (-r[-1], r[0]))
    return spark.createDataFrame(
        [(*r, i) for i, r in enumerate(parts, start=1)],
        "model string, tp bigint, fp bigint, tn bigint, fn bigint, accuracy double, precision double, recall double, "
        "f1 double, log_loss double, roc_auc double, rank int")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear, tree, forest and boosted candidates ranked by mean R squared over three shared folds."""
    from mixcraft.operators.boosting import boosted_fold_scores

    rows = kfold(_prepared(spark, data_dir).fillna(0.0, subset=PREPARED_FEATURES), ["tract_id"], 3)
    rows = rows.select(*PREPARED_FEATURES, TARGET, "fold").cache()
    data = assemble(rows, PREPARED_FEATURES).select("features", TARGET, "fold")
    candidates = {"linear": {}, "tree": {"maxDepth": 8}, "forest": {"numTrees": 50, "maxDepth": 10}}

    def fold_r2(task):
        name, fold = task
        model = regressor(name, TARGET, **candidates[name]).fit(data.filter(F.col("fold") != fold))
        pred = model.transform(data.filter(F.col("fold") == fold))
        return name, pred.agg(r2_expr(TARGET, "prediction")).first()[0]

    # Independent fits are submitted from a few threads, as CrossValidator's parallelism does.
    with ThreadPoolExecutor(max_workers=4) as pool:
        boosted = pool.submit(boosted_fold_scores, rows, PREPARED_FEATURES, TARGET, "fold", 3, rounds=100, depth=5)
        results = list(pool.map(fold_r2, [(name, fold) for name in candidates for fold in range(3)]))
        results += [("boosted", r2) for r2 in boosted.result()]
    scores = [(name, float(np.mean([r for n, r in results if n == name]))) for name in [*candidates, "boosted"]]
    rows.unpersist()
    ranked = sorted(scores, key=lambda kv: (-kv[1], kv[0]))
    return spark.createDataFrame([(m, s, i + 1) for i, (m, s) in enumerate(ranked)],
                                 "model string, cv_r2 double, rank int")


def tune_housing_forest(spark: SparkSession, data_dir: str, trials: int = 5, seed: int = 42) -> DataFrame:
    """Five random-forest trials (depth 5-30, features 1-8, trees 1-25) scored by holdout R squared.

    The best model is saved for reuse.
    """
    prep = random_split(_prepared(spark, data_dir).fillna(0.0, subset=PREPARED_FEATURES), ["tract_id"], 0.2, seed)
    data = assemble(prep, PREPARED_FEATURES).select("features", TARGET, "split").cache()
    train, hold = data.filter(F.col("split") == "train"), data.filter(F.col("split") == "test")
    rng = random.Random(seed)
    draws = [(trial, rng.randint(5, 30), rng.randint(1, 8), rng.randint(1, 25)) for trial in range(1, trials + 1)]

    def run_trial(draw):
        trial, depth, feats, trees = draw
        model = regressor("forest", TARGET, maxDepth=depth, featureSubsetStrategy=str(feats), numTrees=trees,
                          seed=seed + trial).fit(train)
        r2 = float(model.transform(hold).agg(r2_expr(TARGET, "prediction")).first()[0])
        return [trial, depth, feats, trees, r2], model

    # Trials are independent fits on the same rows, so they are submitted side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        fitted = list(pool.map(run_trial, draws))
    rows = [r for r, _ in fitted]
    best = None
    for r, model in fitted:
        if best is None or r[4] > best[1]:
            best = (r[0], r[4], model)
    data.unpersist()
    best[2].write().overwrite().save(output_path(spark, data_dir, "housing_forest_best"))
    return spark.createDataFrame([tuple(r) + (r[0] == best[0],) for r in rows],
                                 "trial int, max_depth int, max_features int, num_trees int, r2 double, is_best boolean")


# ---------------------------------------------------------------------------
# Declared preparation and target-guided bins

#: Column groups with their steps in order, and what is kept of a prepared table.
TRACT_PREPARATION = {
    "groups": [
        {"columns": ["housing_median_age", "median_income"], "steps": ["cap outliers", "fill medians"]},
        {"columns": ["total_rooms", "total_bedrooms", "population", "households"],
         "steps": ["fill medians", "log", "standardise"]},
        {"columns": ["ocean_proximity"], "steps": ["encode classes"]},
    ],
    "target": TARGET,
    "keep": ["tract_id", "housing_median_age", "median_income", "total_rooms", "total_bedrooms", "population",
             "households", "ocean_proximity"],
}


def composed_feature_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the declared preparation on all tracts, save it, load it and apply it to the new tracts."""
    path = scratch_path(spark, data_dir, "tract_preparation")
    preparation(TRACT_PREPARATION).fit(tracts(spark, data_dir)).save(path)
    return PipelineModel.load(path).transform(read_table(spark, data_dir, "new_tracts"))


def target_guided_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bins of every numeric feature that tell tracts above the median value from the others as well as possible."""
    rows = tracts(spark, data_dir)
    return binning.target_guided_bins(rows, HOUSING_NUMERIC, F.col(TARGET) > F.lit(medians(rows, [TARGET])[TARGET]))
