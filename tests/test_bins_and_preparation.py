"""Optimal bins against an exhaustive search, declared preparations and joint tables against plain pandas."""

import math
import os
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from mixcraft.operators.binning import best_division, target_guided_bins
from mixcraft.operators.crosstabs import bivariate_tables
from mixcraft.operators.preparation import preparation
from mixcraft.plans import housing


def value_of(ends, n0, n1, t0, t1):
    """Information value of a division, or None if it isn't allowed."""
    woe, iv, start = [], 0.0, 0
    for end in ends:
        a, b = sum(n0[start:end]), sum(n1[start:end])
        if a and b:
            woe.append(math.log((a / t0) / (b / t1)))
            iv += (a / t0 - b / t1) * woe[-1]
        elif len(ends) > 1:
            return None
        start = end
    steps = np.diff(woe)
    return iv if len(ends) == 1 or (steps > 0).all() or (steps < 0).all() else None


def test_bins_equal_an_exhaustive_search():
    rng = np.random.default_rng(1)
    for trial in range(150):
        n, most = int(rng.integers(1, 10)), int(rng.integers(1, 6))
        n0, n1 = (rng.integers(0, [3, 50][trial % 2], n).tolist() for _ in range(2))
        t0, t1 = sum(n0) + int(rng.integers(0, 5)), sum(n1) + int(rng.integers(0, 5))
        options = [[*cuts, n] for k in range(most) for cuts in combinations(range(1, n), k)]
        valued = [(value_of(o, n0, n1, t0, t1), o) for o in options]
        top = max(v for v, _ in valued if v is not None)
        want = min(((len(o), o) for v, o in valued if v is not None and v >= top - 1e-12))[1]
        assert best_division(n0, n1, t0, t1, most) == want


def test_bins_of_odd_columns(spark):
    rows = [(float(i % 40) if i % 11 else None, 5.0, None, i % 40 > 25) for i in range(400)] + [(float("nan"), 5.0, None, True)]
    df = spark.createDataFrame(rows, "x double, constant double, empty double, y boolean")
    got = target_guided_bins(df, ["x", "constant", "empty"], F.col("y")).toPandas().set_index(["feature", "bin"]).sort_index()
    assert list(got.loc["constant"].index) == [1] and got.loc[("constant", 1), "upper"] == 5.0
    assert list(got.loc["empty"].index) == [0] and pd.isna(got.loc[("empty", 0), "upper"])
    x = got.loc["x"]
    assert x.loc[0, "n0"] + x.loc[0, "n1"] == 38 and x[["n0", "n1"]].sum().sum() == 401
    assert np.allclose(x["iv"], x["iv_part"].sum())


def test_tract_bins_rise_or_fall(spark, data_root):
    got = housing.target_guided_bins(spark, os.path.join(data_root, "sf0.001")).toPandas()
    assert got["feature"].nunique() == 8
    for _, bins in got[got["bin"] > 0].sort_values("bin").groupby("feature"):
        steps = np.diff(bins["woe"])
        assert len(bins) <= 5 and ((steps > 0).all() or (steps < 0).all()) and bins["upper"].is_monotonic_increasing


def plain_preparation(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
    out = new[["tract_id"]].copy()
    for c in ("housing_median_age", "median_income"):
        low, high = (old[c].mean() + k * old[c].std(ddof=0) for k in (-3, 3))
        out[c] = new[c].clip(low, high).fillna(old[c].clip(low, high).median())
    for c in ("total_rooms", "total_bedrooms", "population", "households"):
        a, b = (np.log1p(t[c].fillna(old[c].median()).clip(lower=0)) for t in (old, new))
        out[c] = (b - a.mean()) / a.std(ddof=0)
    y, p = old.groupby("ocean_proximity")["median_house_value"], old["median_house_value"].mean()
    w = (1 / (1 + np.exp(1 - y.size()))).where(y.size() > 1, 0)
    out["ocean_proximity"] = new["ocean_proximity"].map(w * y.mean() + (1 - w) * p).fillna(p)
    return out.sort_values("tract_id").reset_index(drop=True)


def test_declared_preparation(spark, data_root):
    for folder in ("odd", "sf0.001"):
        path = os.path.join(data_root, folder)
        old, new = (pd.read_parquet(f"{path}/{t}.parquet") for t in ("housing_tracts", "new_tracts"))
        got = housing.composed_feature_preparation(spark, path).toPandas().sort_values("tract_id").reset_index(drop=True)
        pd.testing.assert_frame_equal(got, plain_preparation(old, new), rtol=1e-9)


def test_preparation_of_any_table(spark, scratch):
    df = spark.createDataFrame([(1, None, "a", 1.0), (2, -3.0, "a", 2.0), (3, 7.0, "b", 6.0), (4, None, None, 3.0)],
                               "k long, v double, `c.d` string, y double")
    first = {"groups": [{"columns": ["v"], "steps": ["fill medians", "standardise"]},
                        {"columns": ["c.d"], "steps": ["encode classes"]}], "target": "y", "keep": ["k", "v", "c.d"]}
    fitted = preparation(first).fit(df)
    turned = preparation({**first, "groups": first["groups"][::-1]}).fit(df)
    fitted.save(f"{scratch}/preparation-of-any-table")
    loaded = PipelineModel.load(f"{scratch}/preparation-of-any-table")
    rows = sorted(map(tuple, fitted.transform(df).collect()))
    assert rows == sorted(map(tuple, loaded.transform(df).collect())) == sorted(map(tuple, turned.transform(df).collect()))
    assert rows[1] == tuple(loaded.transform(df.filter("k = 2")).first())
    assert rows[2][2] == rows[3][2] == 3.0  # a single row and no class: the mean of all
    with pytest.raises(ValueError, match="no column c.d"):
        loaded.transform(df.drop("c.d"))
    with pytest.raises(ValueError, match="no column w"):
        preparation({"groups": [{"columns": ["w"], "steps": ["log"]}], "keep": ["k"]}).fit(df).transform(df)
    with pytest.raises(ValueError, match="no such step"):
        preparation({"groups": [{"columns": ["v"], "steps": ["guess"]}], "keep": ["k"]})


def test_joint_tables(spark):
    rng = np.random.default_rng(3)
    rows = [(float(rng.integers(0, 30)) if i % 9 else None, 4.0, "ab"[i % 2] if i % 5 else None, str(i % 3)) for i in range(300)]
    names = ["x", "constant", "a", "b"]
    pdf = pd.DataFrame(rows, columns=names)
    edges = sorted(set(np.quantile(pdf["x"].dropna(), np.arange(11) / 10)))
    pdf["x"] = [None if math.isnan(v) else str(max(1, sum(e < v for e in edges[:-1]))) for v in pdf["x"]]
    pdf["constant"] = "1"
    want = {}
    for a, b in combinations(names, 2):
        for pair in zip(pdf[a], pdf[b]):
            want[(a, b, *pair)] = want.get((a, b, *pair), 0) + 1
    got = bivariate_tables(spark.createDataFrame(rows, "x double, constant double, a string, b string"), names[:2], names[2:]).collect()
    assert {tuple(r)[:4]: r.n for r in got} == want
    for r in got:
        assert math.isclose(r.share, r.n / sum(n for k, n in want.items() if k[:3] == (r.x, r.y, r.x_level)))
