"""Reports, encodings and model jobs against the same figures worked out with NumPy and pandas."""

import os

import numpy as np
import pandas as pd
import pytest

from mixcraft.operators.evaluate import regression_metrics
from mixcraft.operators.features import apply_target_encoding, fit_target_encoding, treat_outliers
from mixcraft.plans import housing, sales


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def known(folder):
    return pd.read_parquet(f"{folder}/housing_tracts.parquet")


@pytest.fixture(scope="module")
def scored(spark, small):
    return sales.scored_sales(spark, small)[0].toPandas()


def r_squared(actual, predicted) -> float:
    return 1 - ((actual - predicted) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()


def inflation(x: np.ndarray) -> list[float]:
    return list(np.diag(np.linalg.inv(np.corrcoef(x, rowvar=False))))


def test_principal_components_rebuild_the_correlations(spark, folder, known):
    got = housing.pca_summary(spark, folder).toPandas()
    feats = list(got[got.component == 1].feature)
    load = got.pivot(index="feature", columns="component", values="loading").loc[feats].to_numpy()
    share = got.drop_duplicates("component").sort_values("component").explained_variance_ratio.to_numpy()
    want = np.corrcoef(known[feats].dropna().to_numpy(float), rowvar=False)
    assert np.allclose(load @ np.diag(share * len(feats)) @ load.T, want, atol=1e-8)
    assert np.allclose(load.T @ load, np.eye(len(feats)), atol=1e-8) and (np.diff(share) <= 0).all()
    assert all(column[np.abs(column).argmax()] > 0 for column in load.T)


def test_eliminated_features_had_the_largest_inflation(spark, folder, known):
    got = housing.vif_elimination(spark, folder).toPandas()
    left, x = list(got.feature), known[list(got.feature)].dropna().to_numpy(float)
    for feature in got.dropna(subset="dropped_at").sort_values("dropped_at").feature:
        values = inflation(x[:, [list(got.feature).index(f) for f in left]])
        assert max(values) > 15 and left[int(np.argmax(values))] == feature
        left.remove(feature)
    final = got.set_index("feature").final_vif
    values = inflation(x[:, [list(got.feature).index(f) for f in left]])
    assert max(values) <= 15 and [final[f] for f in left] == pytest.approx(values, rel=1e-6)


def test_coefficient_table_equals_the_normal_equations(spark, folder, known):
    got = housing.coefficient_table(spark, folder).toPandas().set_index("term")
    rows = known.dropna(subset=[*housing.OLS_FEATURES, housing.TARGET])
    x = np.column_stack([np.ones(len(rows)), rows[housing.OLS_FEATURES].to_numpy(float)])
    y = rows[housing.TARGET].to_numpy(float)
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    errors = np.sqrt(((y - x @ beta) ** 2).sum() / (len(y) - x.shape[1]) * np.diag(np.linalg.inv(x.T @ x)))
    order = ["intercept", *housing.OLS_FEATURES]
    assert list(got.beta[order]) == pytest.approx(list(beta), rel=1e-6)
    assert list(got.std_error[order]) == pytest.approx(list(errors), rel=1e-5)
    assert list(got.vif[housing.OLS_FEATURES]) == pytest.approx(inflation(x[:, 1:]), rel=1e-5)


def test_regression_metrics_of_worked_rows(spark):
    rows = [("train", 10.0, 12.0), ("train", 20.0, 19.0), ("train", 0.0, 1.0), ("train", 30.0, 30.0), ("test", 5.0, 4.0), ("test", 7.0, 9.0)]
    got = {r.subset: r for r in regression_metrics(spark.createDataFrame(rows, "s string, y double, p double"), "y", "p", "s", 1).collect()}
    assert got["train"].rmse == pytest.approx(1.5 ** 0.5)
    assert got["train"].mape == pytest.approx(100 * (0.2 + 0.05 + 0) / 3)  # the row with y = 0 has no relative error
    assert got["train"].wmape == pytest.approx(100 * 4 / 60)
    assert got["train"].r2 == pytest.approx(1 - 6 / 500)
    assert got["train"].adj_r2 == pytest.approx(1 - 6 / 500 * 3 / 2)
    assert got["test"].adj_r2 is None and got["full"].n == 6


def test_price_model_report_equals_its_scored_rows(spark, small, scored):
    got = sales.sales_regression_metrics(spark, small).toPandas().set_index("subset")
    for name, part in [("full", scored), *scored.groupby("split")]:
        assert got.n[name] == len(part)
        assert got.rmse[name] == pytest.approx(((part.yhat - part.unit_price) ** 2).mean() ** 0.5, rel=1e-6)
        assert got.r2[name] == pytest.approx(r_squared(part.unit_price, part.yhat), rel=1e-6)


def test_residual_reports_equal_their_scored_rows(spark, small, scored):
    test = scored[(scored.split == "test") & (scored.unit_price > 100)]
    ratio = test.yhat / test.unit_price
    flag = pd.Series(np.select([ratio > 1.3, ratio < 0.7], ["over", "under"], "within"), test.index, name="flag")
    counts = {r.flag: (r.n, r.pct) for r in sales.sales_residual_flags(spark, small).collect()}
    for name in ("over", "under", "within"):
        n = int((flag == name).sum())
        assert counts[name] == (n, pytest.approx(100 * n / len(test)))
    joint = pd.crosstab(test.business_unit.fillna("none"), flag)
    for r in sales.sales_residual_index(spark, small).collect():
        unit = r.business_unit or "none"
        want = 100 * (joint[r.flag][unit] / joint[r.flag].sum()) / (joint.loc[unit].sum() / joint.to_numpy().sum())
        assert r.n == joint[r.flag][unit] and abs(r["index"] - want) <= 0.5 + 1e-9


def test_linear_effects_equal_their_scored_rows(spark, small, scored):
    terms = {r.term: r.beta for r in sales.train_sales_price_model(spark, small).collect()}
    train, test = scored[scored.split == "train"], scored[scored.split == "test"]
    want = {f: (terms[f] * (test[f] - train[f].mean())).abs().mean() for f in sales.FEATURES}
    got = sales.sales_linear_shap(spark, small).orderBy("rank").collect()
    assert {r.feature: r.mean_abs_shap for r in got} == pytest.approx(want, rel=1e-5, abs=1e-9)
    assert [r.mean_abs_shap for r in got] == pytest.approx(sorted(want.values(), reverse=True), rel=1e-5, abs=1e-9)


def test_target_encoding_of_worked_rows(spark):
    train = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("a", 5.0), ("b", 11.0), (None, 0.0)], "k string, y double")
    table, prior = fit_target_encoding(train, ["k"], "y")
    new = spark.createDataFrame([("a",), ("b",), ("new",), (None,)], "k string")
    got = {r.k: r.e for r in apply_target_encoding(new, table, prior, {"k": "e"}).collect()}
    weight = 1 / (1 + np.exp(-2))
    assert prior == 4.0 and got == pytest.approx({"a": weight * 3 + (1 - weight) * 4, "b": 4.0, "new": 4.0, None: 4.0})


def test_target_encoding_moves_no_rows_for_columns_with_few_levels(spark):
    train = spark.range(4000).selectExpr("cast(id % 7 as string) a", "cast(id % 5 as string) b", "cast(id as double) y")
    table, prior = fit_target_encoding(train, ["a", "b"], "y")
    new = spark.range(50).selectExpr("id", "cast(id % 8 as string) a", "cast(id % 5 as string) b")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the size of the level table were unknown
    try:
        out = apply_target_encoding(new, table, prior, {"a": "ea", "b": "eb"})
        plan = out._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
    assert out.columns == ["id", "a", "b", "ea", "eb"] and out.filter("a = '7'").select("ea").distinct().first()[0] == prior


def test_outliers_are_capped_dropped_or_replaced(spark):
    df = spark.createDataFrame([(1, -9.0), (2, 2.0), (3, 50.0), (4, None)], "id int, x double")

    def treated(action, **more):
        return {r.id: r.x for r in treat_outliers(df, {"x": (0.0, 10.0)}, action, **more).collect()}

    assert treated("cap") == {1: 0.0, 2: 2.0, 3: 10.0, 4: None}
    assert treated("drop") == {2: 2.0, 4: None}
    assert treated("replace", replacement={"x": 3.0}) == {1: 3.0, 2: 2.0, 3: 3.0, 4: None}


def test_importances_share_one_and_find_the_driver(spark, folder):
    got = housing.feature_importance(spark, folder).orderBy("rank").toPandas()
    assert len(got) == 9 and list(got["rank"]) == list(range(1, 10))
    assert got.importance.sum() == pytest.approx(1) and (got.importance >= 0).all() and got.importance.is_monotonic_decreasing
    assert "median_income" in set(got.feature[:2])


def test_boosted_trees_predict_each_test_tract(spark, folder, known):
    got = housing.tree_regression(spark, folder).toPandas().set_index("tract_id")
    split = housing.housing_stratified_split(spark, folder).filter("split = 'test'").toPandas()
    assert sorted(got.index) == sorted(split.tract_id)
    assert (got.actual == known.set_index("tract_id")[housing.TARGET][got.index]).all()
    assert r_squared(got.actual, got.prediction) >= 0.5


def test_forest_trials_mark_the_best(spark, folder):
    got = housing.tune_housing_forest(spark, folder).orderBy("trial").toPandas()
    assert list(got.trial) == [1, 2, 3, 4, 5] and got.r2.max() >= 0.5
    assert got.max_depth.between(5, 30).all() and got.max_features.between(1, 8).all() and got.num_trees.between(1, 25).all()
    assert list(got.trial[got.is_best]) == [got.trial[got.r2.idxmax()]]


def test_leaderboard_ranks_by_score(spark, folder):
    got = housing.model_leaderboard(spark, folder).orderBy("rank").toPandas()
    assert set(got.model) == {"linear", "tree", "forest", "boosted"} and list(got["rank"]) == [1, 2, 3, 4]
    assert got.cv_r2.is_monotonic_decreasing and got.cv_r2.min() >= 0.4


def test_models_compared_on_the_same_tracts(spark, folder):
    got = housing.regression_comparison(spark, folder).toPandas().set_index("model")
    assert set(got.index) == {"linear", "forest", "boosted"} and got.n.nunique() == 1
    spread = got.rmse ** 2 / (1 - got.r2)  # the variance of the test values, whatever the model
    assert spread.max() == pytest.approx(spread.min(), rel=1e-9) and got.r2.min() >= 0.5


def test_grid_search_averages_its_folds(spark, small):
    got = sales.sales_grid_search(spark, small, num_trees=20).orderBy("fold").toPandas()
    assert list(got.fold) == [0, 1, 2] and list(got.is_best) == [True, False, False]
    assert got.r2[0] == pytest.approx((got.r2[1] + got.r2[2]) / 2) and got.r2[0] >= 0.6
