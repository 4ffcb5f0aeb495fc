"""Linear-model fits against NumPy on planted data, and the inference helpers against known values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from mixcraft.operators.distributions import t_quantile, t_two_sided_p
from mixcraft.operators.logistic import logit
from mixcraft.operators.models import bayesian_linear, lasso_cv, mixed_effects, moments, ols, vif_from_cov


def planted(spark, n=2000, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) * [1.0, 5.0, 0.2] + [10.0, -3.0, 1.0]
    y = 4.0 + x @ np.array([1.5, -0.7, 3.0]) + rng.normal(scale=0.5, size=n)
    rows = [(int(i), *map(float, xi), float(yi)) for i, (xi, yi) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id long, a double, b double, c double, y double"), x, y


def test_ols_matches_numpy(spark):
    df, x, y = planted(spark)
    fit = ols(df, ["a", "b", "c"], "y")
    want = np.linalg.lstsq(np.column_stack([np.ones(len(y)), x]), y, rcond=None)[0]
    assert [fit.intercept, *fit.coef] == pytest.approx(list(want), rel=1e-8)


def test_ols_rank_deficient_takes_minimum_norm(spark):
    rows = [(float(i), 2.0 * i, 1.0 + 3.0 * i) for i in range(20)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    fit = ols(df, ["a", "b"], "y")
    design = np.column_stack([np.ones(20), [r[0] for r in rows], [r[1] for r in rows]])
    want = np.linalg.pinv(design) @ np.array([r[2] for r in rows])
    assert [fit.intercept, *fit.coef] == pytest.approx(list(want), rel=1e-6, abs=1e-9)


def test_t_distribution_known_values():
    assert t_quantile(0.975, 10) == pytest.approx(2.2281388519649385, rel=1e-9)
    assert t_two_sided_p(2.2281388519649385, 10) == pytest.approx(0.05, rel=1e-9)
    assert t_quantile(0.975, 1e6) == pytest.approx(1.959966, rel=1e-5)


def test_vif_matches_auxiliary_regressions(spark):
    df, x, _ = planted(spark)
    m = moments(df, ["a", "b", "c"])
    v = vif_from_cov(m.cov, ["a", "b", "c"])
    for j, name in enumerate("abc"):
        others = np.column_stack([np.ones(len(x)), np.delete(x, j, axis=1)])
        resid = x[:, j] - others @ np.linalg.lstsq(others, x[:, j], rcond=None)[0]
        r2 = 1 - resid.var() / x[:, j].var()
        assert v[name] == pytest.approx(1 / (1 - r2), rel=1e-8)


def test_lasso_solution_satisfies_optimality(spark):
    df, x, y = planted(spark)
    folded = df.withColumn("fold", (F.col("id") % 5).cast("int"))
    fit, lam, cv = lasso_cv(folded, ["a", "b", "c"], "y", "fold", [1e-3, 1e-2, 1e-1, 1.0])
    assert lam in cv and cv[lam] == min(cv.values())
    xc, yc = x - x.mean(axis=0), y - y.mean()
    grad = xc.T @ (yc - xc @ fit.coef) / len(y)
    for g, b in zip(grad, fit.coef):
        if b != 0:
            assert g == pytest.approx(lam * np.sign(b), abs=1e-7)
        else:
            assert abs(g) <= lam + 1e-7
    assert fit.intercept == pytest.approx(y.mean() - x.mean(axis=0) @ fit.coef, rel=1e-9)


def test_bayesian_posterior_matches_closed_form(spark):
    df, x, y = planted(spark, n=300)
    post = bayesian_linear(df, ["a", "b", "c"], "y", prior_sd=5.0)
    xd = np.column_stack([np.ones(len(y)), x])
    beta = np.linalg.lstsq(xd, y, rcond=None)[0]
    s2 = ((y - xd @ beta) ** 2).sum() / (len(y) - 4)
    a = xd.T @ xd / s2 + np.eye(4) / 25
    assert list(post["mean"]) == pytest.approx(list(np.linalg.solve(a, xd.T @ y / s2)), rel=1e-6)
    assert list(post["sd"]) == pytest.approx(list(np.sqrt(np.diag(np.linalg.inv(a)))), rel=1e-6)


def test_logit_matches_newton(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1500, 2))
    p = 1 / (1 + np.exp(-(0.3 + x @ np.array([1.2, -0.8]))))
    y = (rng.uniform(size=1500) < p).astype(int)
    df = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(x, y)], "a double, b double, y int")
    rows, _ = logit(df, ["a", "b"], "y")
    xd = np.column_stack([np.ones(1500), x])
    beta = np.zeros(3)
    for _ in range(50):
        mu = 1 / (1 + np.exp(-xd @ beta))
        h = xd.T @ (xd * (mu * (1 - mu))[:, None])
        beta = beta + np.linalg.solve(h, xd.T @ (y - mu))
    se = np.sqrt(np.diag(np.linalg.inv(h)))
    assert [r["beta"] for r in rows] == pytest.approx(list(beta), rel=1e-5)
    assert [r["std_error"] for r in rows] == pytest.approx(list(se), rel=1e-4)


def test_logit_rejects_one_class(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 1)], "a double, y int")
    with pytest.raises(ValueError):
        logit(df, ["a"], "y")


def test_logit_of_a_level_with_one_class_keeps_all_terms(spark):
    # level b has only ones: its term has no finite best value, the intercept stays at the log-odds of level a
    rows = [(0.0, int(i < 3)) for i in range(10)] + [(1.0, 1)] * 7
    found, fit = logit(spark.createDataFrame(rows, "b double, y int"), ["b"], "y")
    assert fit.extra["unbounded"] == ["b"]
    assert found[0]["beta"] == pytest.approx(np.log(3 / 7), abs=1e-6)
    assert found[0]["std_error"] == pytest.approx(np.sqrt(1 / 3 + 1 / 7), rel=1e-5)
    assert found[1]["beta"] == pytest.approx(np.log(7.5 / 0.5) - np.log(3 / 7), abs=1e-6)  # half a row added per class


def test_logit_of_wholly_separated_classes_is_finite(spark):
    # with one two-level input, the bias-reduced fit adds half a row to each of the four cells
    rows = [(0.0, 0)] * 6 + [(1.0, 1)] * 9
    found, fit = logit(spark.createDataFrame(rows, "b double, y int"), ["b"], "y")
    assert fit.extra["unbounded"] == ["intercept", "b"]
    assert found[0]["beta"] == pytest.approx(np.log(0.5 / 6.5), abs=1e-6)
    assert found[1]["beta"] == pytest.approx(np.log(9.5 / 0.5) - np.log(0.5 / 6.5), abs=1e-6)


def test_logit_with_a_redundant_input_shares_its_effect(spark):
    rows = [(float(i % 7), float(i % 7), int(i % 7 > i % 5)) for i in range(70)]
    df = spark.createDataFrame(rows, "a double, b double, y int")
    both, one = logit(df, ["a", "b"], "y")[0], logit(df, ["a"], "y")[0]
    assert both[1]["beta"] == pytest.approx(both[2]["beta"]) == pytest.approx(one[1]["beta"] / 2, rel=1e-6)


def test_mixed_effects_recovers_planted_slopes(spark):
    rng = np.random.default_rng(11)
    rows = []
    fixed = np.array([2.0, -1.0])
    for g in range(30):
        u = rng.normal(scale=0.5, size=2)
        x = rng.uniform(size=(80, 2))
        y = x @ (fixed + u) + rng.normal(scale=0.1, size=80)
        rows += [(f"g{g}", float(a), float(b), float(c)) for (a, b), c in zip(x, y)]
    df = spark.createDataFrame(rows, "grp string, a double, b double, y double")
    res = mixed_effects(df, "grp", ["a", "b"], "y")
    assert list(res["fixed"]) == pytest.approx(list(fixed), abs=0.35)
    assert np.all(np.diag(res["D"]) > 0.05)


def test_mixed_effects_settle_soon_where_a_slope_is_the_same_in_all_groups(spark):
    rng = np.random.default_rng(3)
    g = np.repeat(np.arange(60), 12)
    x = rng.uniform(size=(len(g), 3))
    slopes = np.array([1.0, 2.0, -1.0]) + np.column_stack([rng.normal(size=60), np.zeros((60, 2))])
    y = (x * slopes[g]).sum(axis=1) + rng.normal(scale=0.5, size=len(g))
    df = spark.createDataFrame([(f"g{a}", *map(float, b), float(c)) for a, b, c in zip(g, x, y)], "grp string, a double, b double, c double, y double")
    res = mixed_effects(df, "grp", ["a", "b", "c"], "y", max_iter=50)

    def log_likelihood(d, s2):
        total = 0.0
        for k in range(60):
            rows = x[g == k]
            v = rows @ d @ rows.T + s2 * np.eye(len(rows))
            left = y[g == k] - rows @ res["fixed"]
            total -= (np.linalg.slogdet(v)[1] + left @ np.linalg.solve(v, left)) / 2
        return total

    best = log_likelihood(res["D"], res["sigma2"])
    for step in [*np.eye(3) * 0.02, np.ones(3) * 0.02, np.array([0.02, -0.02, 0])]:
        assert log_likelihood(res["D"] + np.outer(step, step), res["sigma2"]) <= best + 1e-6
    assert max(log_likelihood(res["D"], res["sigma2"] * f) for f in (0.98, 1.02)) < best
    assert max(log_likelihood(res["D"] * f, res["sigma2"]) for f in (0.95, 1.05)) < best
