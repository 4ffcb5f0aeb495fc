"""Media response jobs: plain recomputation, planted curves and group effects, and the laws that hold for any data."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from mixcraft.operators.budget import plan_budget
from mixcraft.operators.hierarchical import hierarchical_regression
from mixcraft.operators.models import bayesian_linear
from mixcraft.operators.running_regression import RunningRegression
from mixcraft.operators.timeseries import adstock
from mixcraft.plans import media, mix


def test_carry_over_of_very_different_half_lives(spark):
    rows = [("g", t, float(t == 0) * 1e6 + t % 3) for t in range(3000)]
    got = adstock(spark.createDataFrame(rows, "g string, t int, x double"), ["g"], ["t"], ["x"], [1, 100]).orderBy("t").toPandas()
    for h in (1, 100):
        y, want = 0.0, []
        for _, _, x in rows:
            y = x + 0.5 ** (1 / h) * y
            want.append(y)
        assert np.allclose(got[f"x_{h}_adstock"], want, rtol=1e-9)


def test_returns_by_period(spark, data_root):
    path = os.path.join(data_root, "odd")
    got = media.media_returns_by_period(spark, path).toPandas()
    sums = got.groupby(["level", "channel"])[["sales", "spend"]].sum()
    for level in ("Monthly", "Quarterly", "Yearly"):
        assert np.allclose(sums.loc[level], sums.loc["Overall"])
    sales, spend = mix.channel_sales(spark, path).toPandas(), mix.channel_spend(spark, path).toPandas()
    years = got[got["level"] == "Yearly"].set_index(["period", "channel"])
    for table, name in ((sales, "sales"), (spend, "spend")):
        for (year, channel), total in table.groupby(["year", "channel"])[name].sum().items():
            assert math.isclose(years.loc[(str(year), channel), name], total, rel_tol=1e-9, abs_tol=1e-9)
    assert {"2019-1", "2019-Q1", "2019", "Overall"} <= set(got["period"])


def promised(plan: pd.DataFrame, spend: np.ndarray) -> float:
    gain = plan.assign(g=plan["elasticity"] * np.log(spend / plan["spend"])).groupby("group")["g"].sum()
    return float((plan.groupby("group")["sales"].first() * np.exp(gain)).sum())


def test_no_other_budget_promises_more(spark):
    rng = np.random.default_rng(4)
    rows = [(f"g{g}", c, float(rng.uniform(1, 100)), e, float([0, 50, 900, 4000][g % 4]))
            for g in range(12) for c, e in (("a", 0.3), ("b", 0.05), ("c", 0.0), ("d", 0.2))]
    schema = "group string, channel string, spend double, elasticity double, sales double"
    plan = plan_budget(spark.createDataFrame(rows, schema), "group").toPandas().sort_values(["group", "channel"]).reset_index(drop=True)
    new, old = plan["new_spend"].to_numpy(), plan["spend"].to_numpy()
    assert len(plan) == len(rows) and old.sum() * (1 - 1e-9) <= new.sum() <= old.sum() * (1 + 1e-12)
    assert (new >= 0.1 * old * (1 - 1e-12)).all() and (new <= 3 * old * (1 + 1e-12)).all()
    assert np.allclose(new[(plan["elasticity"] == 0) | (plan["sales"] == 0)], 0.1 * old[(plan["elasticity"] == 0) | (plan["sales"] == 0)])
    best = promised(plan, new)
    assert math.isclose(best, plan.groupby("group")["new_sales"].first().sum())
    for _ in range(3000):  # move money between two channels
        i, j = rng.choice(len(new), 2, replace=False)
        move = min(new[i] - 0.1 * old[i], 3 * old[j] - new[j]) * rng.random()
        other = new.copy()
        other[i], other[j] = other[i] - move, other[j] + move
        assert promised(plan, other) <= best * (1 + 1e-9)
    tenfold = plan_budget(spark.createDataFrame([(*r[:4], r[4] * 10) for r in rows], schema), "group").toPandas()
    assert np.allclose(tenfold.sort_values(["group", "channel"])["new_spend"], new, rtol=1e-6)


def test_budget_plan(spark, data_root):
    plan = media.media_budget_plan(spark, os.path.join(data_root, "sf0.001")).toPandas()
    assert plan["new_spend"].sum() <= plan["spend"].sum() * (1 + 1e-9)
    assert plan.groupby("ppg_item")["new_sales"].first().sum() >= plan.groupby("ppg_item")["sales"].first().sum() * (1 - 1e-9)


def test_running_regression(spark, scratch):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(90, 2))
    rows = [(int(i), float(a) if i % 13 else None, float(b), float(2 + a - 3 * b + rng.normal())) for i, (a, b) in enumerate(x)]
    df = spark.createDataFrame(rows, "i int, a double, b double, y double")
    whole = bayesian_linear(df, ["a", "b"], "y")
    for name, cuts in {"three": (0, 2, 50, 90), "one": (0, 90)}.items():
        model = RunningRegression(spark, f"{scratch}/running-{name}", ["a", "b"], "y")
        assert model.posterior()["mean"] == [None] * 3
        for low, high in zip(cuts, cuts[1:]):
            part = df.filter(f"i >= {low} AND i < {high}")
            assert model.update(part, f"to {high}") and not model.update(part, f"to {high}")
        after = RunningRegression(spark, f"{scratch}/running-{name}", ["a", "b"], "y").posterior()
        assert after["n"] == 83 and np.allclose(after["mean"], whole["mean"]) and np.allclose(after["sd"], whole["sd"])


def test_yearly_updates_end_at_the_fit_to_all_rows(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    got = media.incremental_mix_update(spark, path).toPandas()
    last = got[got["year"] == got["year"].max()].set_index("term")
    whole = bayesian_linear(mix.log_transform(spark, path), mix.MODEL_FEATURES, "units_sold")
    assert np.allclose(last.loc[whole["terms"], "posterior_mean"], whole["mean"]) and (last["n_rows"] == whole["n"]).all()


def exact_posterior(y, x, g):
    """Posterior means and deviations with one input, by weighing a fine grid of all three spreads."""
    groups = sorted(set(g))
    own = np.array([[a == b for b in g] for a in g], float)
    design = np.column_stack([np.ones(len(y)), x])
    axis = np.exp(np.linspace(-5, 1.3, 22))
    noise = np.exp(np.linspace(-1.6, -0.4, 14))
    weights, means, seconds = [], [], []
    prior = np.zeros((2 + 2 * len(groups),) * 2)
    wide = np.column_stack([design, *[design * np.array([[a == b] for a in g]) for b in groups]])
    pick = np.vstack([np.eye(2, len(prior)), *[np.eye(2, len(prior)) + np.eye(2, len(prior), 2 + 2 * k) for k in range(len(groups))]])
    for t0 in axis:
        for t1 in axis:
            prior = np.diag([25, 25] + [t0 ** 2, t1 ** 2] * len(groups))
            cover = wide @ prior @ wide.T
            for s in noise:
                v = cover + s ** 2 * np.eye(len(y))
                gain = np.linalg.solve(v, np.column_stack([y, wide @ prior]))
                weights.append(-np.linalg.slogdet(v)[1] / 2 - y @ gain[:, 0] / 2 - (t0 ** 2 + t1 ** 2 + s ** 2) / 2 + np.log(t0 * t1 * s))
                mean = pick @ prior @ wide.T @ gain[:, 0]
                means.append(mean)
                seconds.append(mean ** 2 + np.diag(pick @ (prior - prior @ wide.T @ gain[:, 1:]) @ pick.T))
    w = np.exp(np.array(weights) - max(weights))
    w /= w.sum()
    return w @ means, np.sqrt(w @ seconds - (w @ means) ** 2)


def test_group_effects_equal_the_exact_posterior(spark):
    rng = np.random.default_rng(6)
    sizes, slopes = [14, 12, 10, 8, 2], [2.0, 1.4, 2.6, 1.9, 3.5]
    g = np.repeat(np.arange(5), sizes)
    x = rng.normal(size=len(g)) + 1
    y = 3 + np.array(slopes)[g] * x + rng.normal(size=len(g)) * 0.4
    df = spark.createDataFrame([(f"g{a}", float(b), float(c)) for a, b, c in zip(g, x, y)], "grp string, x double, y double")
    got = hierarchical_regression(df, "grp", ["x"], "y").toPandas().fillna({"grp": ""}).sort_values(["grp", "term"])
    mean, sd = exact_posterior(y, x - x.mean(), g)
    assert (np.abs(got["posterior_mean"] - mean) < 0.1 * sd).all()
    assert np.allclose(got["posterior_sd"], sd, rtol=0.1)


def test_groups_that_share_most_coefficients(spark):
    rng = np.random.default_rng(7)
    groups, weeks, inputs = 90, 50, [f"x{i}" for i in range(8)]
    x = rng.normal(size=(groups * weeks, 8)) * [5, 5, 5, 5, 5, 0.5, 0.5, 0.5]
    level = np.repeat(rng.normal(size=groups) * 0.5, weeks)
    pdf = pd.DataFrame(x, columns=inputs).assign(grp=np.repeat([f"g{i}" for i in range(groups)], weeks),
                                                 y=level + x.sum(axis=1) + rng.normal(size=len(x)) * 0.15)
    got = hierarchical_regression(spark.createDataFrame(pdf), "grp", inputs, "y").toPandas()
    slopes = got[got.term != "global_intercept"]
    assert len(got) == (groups + 1) * 9 and (np.abs(slopes.posterior_mean - 1) < 5 * slopes.posterior_sd).all()
