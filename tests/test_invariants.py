"""Laws that must hold for any input: parts add up, splits partition, transforms invert."""

import datetime as dt
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mixcraft.operators import attribution as attr
from mixcraft.operators.features import inverse_log_transform, log_transform
from mixcraft.operators.split import random_split, sequential_split, stratified_split


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.floats(0, 50), st.floats(0, 500), st.floats(0, 500)), min_size=1, max_size=6),
       st.floats(-0.01, 0.01), st.floats(-0.01, 0.01))
def test_contributions_sum_to_prediction(spark, rows, b_m1, b_m2):
    panel = spark.createDataFrame([("g", dt.date(2020, 1, 5) + dt.timedelta(weeks=i), *r) for i, r in enumerate(rows)],
                                  "grp string, week date, b1 double, m1 double, m2 double")
    coefs = spark.createDataFrame([("global_intercept", None, 2.0), ("b1", None, 0.01), ("m1", None, b_m1),
                                   ("m2", None, b_m2), ("group_intercept", "g", 0.0)], "term string, grp string, beta double")
    c = attr.resolve_coefficients(coefs, panel.columns, group_col="grp")
    wide, labels = attr.decompose_wide(panel, c, base=["b1"], impact=["m1", "m2"])
    for r in wide.collect():
        raw_abs = abs(r["m1_contribution_impact"]) + abs(r["m2_contribution_impact"])
        if raw_abs > 0:
            assert sum(r[t] for t in labels) == pytest.approx(r[attr.PREDICTED], rel=1e-9)


def test_stratified_split_exact_counts_and_complete(spark):
    rng = np.random.default_rng(0)
    sizes = {"a": 1000, "b": 37, "c": 5, None: 12}
    rows, k = [], 0
    for s, n in sizes.items():
        for _ in range(n):
            rows.append((k, s, float(rng.normal())))
            k += 1
    df = spark.createDataFrame(rows, "id long, s string, v double")
    out = stratified_split(df, F.col("s"), ["id"], 0.2, seed=42, n_buckets=64).cache()
    assert out.count() == len(rows) and out.select("id").distinct().count() == len(rows)
    got = {(r.s, r.split): r.n for r in out.groupBy("s", "split").agg(F.count(F.lit(1)).alias("n")).collect()}
    for s, n in sizes.items():
        assert abs(got.get((s, "test"), 0) - round(0.2 * n)) <= 1
        assert got.get((s, "test"), 0) + got.get((s, "train"), 0) == n


def test_random_split_is_repeatable_and_near_share(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    a = random_split(df, ["k"], 0.2, 42)
    b = random_split(df.repartition(5), ["k"], 0.2, 42)
    assert a.exceptAll(b).count() == 0
    n_test = a.filter(F.col("split") == "test").count()
    assert abs(n_test - 4000) <= 4 * math.sqrt(0.16 * 20000) + 1


def test_sequential_split_takes_last_periods(spark):
    rows = [(g, dt.date(2020, 1, 5) + dt.timedelta(weeks=w)) for g in "ab" for w in range(10) if not (g == "b" and w < 3)]
    out = sequential_split(spark.createDataFrame(rows, "g string, w date"), "w", 0.2)
    test_weeks = sorted({r.w for r in out.filter(F.col("split") == "test").collect()})
    assert test_weeks == [dt.date(2020, 1, 5) + dt.timedelta(weeks=8), dt.date(2020, 1, 5) + dt.timedelta(weeks=9)]


def test_log_transform_inverts(spark):
    vals = [0.0, 1e-9, 3.5, 1e6, -0.5, None, -2.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    back = inverse_log_transform(log_transform(df, ["x"]), ["x"]).collect()
    for v, r in zip(vals, back):
        if v is None or v <= -1:
            assert r.x is None
        else:
            assert r.x == pytest.approx(v, rel=1e-12, abs=1e-15)
