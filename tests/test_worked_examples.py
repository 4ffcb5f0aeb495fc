"""Small hand-checked examples for the core operators, including null and repeated rows."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mixcraft.functions.bins import right_closed_bins
from mixcraft.operators import attribution as attr
from mixcraft.operators import timeseries
from mixcraft.operators.evaluate import adjusted_r2
from mixcraft.operators.features import woe_table
from mixcraft.operators.models import ols
from mixcraft.operators.profile import correlation_ratio
from mixcraft.operators.validate import set_analysis


def series(spark, values):
    rows = [("g", i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "g string, t int, x double")


def ordered(df, col):
    return [r[col] for r in df.orderBy("t").collect()]


def test_fill_gaps_backward_then_forward(spark):
    out = timeseries.fill_gaps(series(spark, [None, 1.0, None, 3.0, None]), ["g"], ["t"], ["x"])
    assert ordered(out, "x") == [1.0, 1.0, 3.0, 3.0, 3.0]


def test_fill_gaps_never_crosses_groups(spark):
    df = spark.createDataFrame([("a", 0, 1.0), ("a", 1, None), ("b", 0, None), ("b", 1, None)], "g string, t int, x double")
    out = {(r.g, r.t): r.x for r in timeseries.fill_gaps(df, ["g"], ["t"], ["x"]).collect()}
    assert out == {("a", 0): 1.0, ("a", 1): 1.0, ("b", 0): None, ("b", 1): None}


def test_lag_counts_rows_and_fills_zero(spark):
    out = timeseries.lag_features(series(spark, [1.0, 2.0, 3.0, 4.0]), ["g"], ["t"], ["x"], [2])
    assert ordered(out, "x_lag_2") == [0.0, 0.0, 1.0, 2.0]


def test_stocking_lag_sums_previous_rows(spark):
    out = timeseries.stocking_lag(series(spark, [1.0, 2.0, 3.0, 4.0, None]), ["g"], ["t"], ["x"], [3])
    assert ordered(out, "x_stock_3") == [1.0, 3.0, 6.0, 9.0, None]


def test_adstock_recursion(spark):
    out = timeseries.adstock(series(spark, [100.0, 0.0, 0.0, 50.0]), ["g"], ["t"], ["x"], [1])
    assert ordered(out, "x_1_adstock") == pytest.approx([100.0, 50.0, 25.0, 62.5])


def test_adstock_matches_exact_recursion_on_long_series(spark):
    rng = np.random.default_rng(7)
    xs = [float(v) for v in rng.choice([0.0, 0.0, 5.0, 120.0], size=400)]
    out = ordered(timeseries.adstock(series(spark, xs), ["g"], ["t"], ["x"], [2]), "x_2_adstock")
    d, y, want = 0.5 ** 0.5, 0.0, []
    for x in xs:
        y = x + d * y
        want.append(y)
    assert out == pytest.approx(want, rel=1e-12, abs=1e-9)


def test_customer_history_flags_and_gaps(spark):
    rows = [("c1", dt.date(2020, 1, 1), 1, 0, 0), ("c1", dt.date(2020, 1, 1), 2, 0, 1),
            ("c1", dt.date(2020, 1, 5), 3, 0, 2), ("c2", dt.date(2020, 1, 9), 4, 0, 3)]
    df = spark.createDataFrame(rows, "c string, d date, o int, f bigint, r bigint")
    out = timeseries.customer_history(df, "c", "d", ["o"], ["f", "r"], "first", "gap")
    got = {r.o: (r.first, r.gap) for r in out.collect()}
    assert got == {1: (1, 0), 2: (1, 0), 3: (0, 4), 4: (1, 0)}


def test_customer_history_exact_copies_get_one_gap(spark):
    # Two identical lines on the customer's second date: only one of them carries the gap.
    rows = [("c1", dt.date(2020, 1, 1), 1, 0, 0), ("c1", dt.date(2020, 1, 3), 2, 0, 1), ("c1", dt.date(2020, 1, 3), 2, 0, 2)]
    df = spark.createDataFrame(rows, "c string, d date, o int, f bigint, r bigint")
    gaps = sorted(r.gap for r in timeseries.customer_history(df, "c", "d", ["o"], ["f", "r"], "first", "gap").collect())
    assert gaps == [0, 0, 2]


def test_customer_history_unchanged_by_repartitioning(spark):
    from mixcraft.sources.fingerprint import table_fingerprint

    rng = np.random.default_rng(3)
    rows = [(f"c{rng.integers(0, 5)}", dt.date(2020, 1, 1) + dt.timedelta(days=int(rng.integers(0, 40))),
             int(rng.integers(0, 9)), 0, i) for i in range(300)]
    df = spark.createDataFrame(rows, "c string, d date, o int, f bigint, r bigint")
    a = timeseries.customer_history(df, "c", "d", ["o"], ["f", "r"], "first", "gap")
    b = timeseries.customer_history(df.repartition(7), "c", "d", ["o"], ["f", "r"], "first", "gap")
    assert table_fingerprint(a).first() == table_fingerprint(b).first()


def test_income_bins_are_right_closed(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 1.5, 1.51, 6.0, 7.0, None]], "x double")
    edges = [0.0, 1.5, 3.0, 4.5, 6.0, float("inf")]
    got = [r.b for r in df.select(right_closed_bins(F.col("x"), edges).alias("b")).collect()]
    assert got == [None, 1, 2, 4, 5, None]


def test_set_analysis_sizes(spark):
    a = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "k int")
    b = spark.createDataFrame([(3,), (4,)], "k int")
    r = set_analysis(a, b, ["k"]).first()
    assert (r.a_minus_b, r.b_minus_a, r.union_size, r.intersection_size) == (2, 1, 4, 1)


def test_information_value_example(spark):
    rows = [("a", 0)] * 3 + [("a", 1)] + [("b", 0)] + [("b", 1)] * 3
    df = spark.createDataFrame(rows, "lvl string, y int")
    iv = sum(r.iv_part for r in woe_table(df, F.col("lvl"), "y").collect())
    assert iv == pytest.approx(math.log(3))


def test_correlation_ratio_example(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0), ("b", 7.0)], "cat string, v double")
    assert correlation_ratio(df, "cat", ["v"]).first().eta == pytest.approx(math.sqrt(0.8))


def test_adjusted_r2_example(spark):
    row = spark.range(1).select(adjusted_r2(F.lit(0.9), F.lit(11), 2).alias("a")).first()
    assert row.a == pytest.approx(0.875)


def test_ols_docstring_example(spark):
    df = spark.createDataFrame([(1.0, 1.0, 6.0), (1.0, 2.0, 8.0), (2.0, 2.0, 9.0), (2.0, 3.0, 11.0)], "a double, b double, y double")
    fit = ols(df, ["a", "b"], "y")
    assert fit.coef == pytest.approx([1.0, 2.0])
    assert fit.intercept == pytest.approx(3.0)
    pred = spark.createDataFrame([(3.0, 5.0)], "a double, b double").select(fit.predict_expr().alias("p")).first().p
    assert pred == pytest.approx(16.0)


def _one_row_model(spark):
    panel = spark.createDataFrame([("g", dt.date(2020, 1, 5), 1.0, 1.0, 1.0)], "grp string, week date, b1 double, m1 double, m2 double")
    coefs = spark.createDataFrame(
        [("global_intercept", None, math.log(100)), ("b1", None, math.log(2)), ("m1", None, math.log(2)),
         ("m2", None, math.log(1.5)), ("m2", None, math.log(1.5))], "term string, grp string, beta double")
    return panel, attr.resolve_coefficients(coefs, panel.columns, group_col="grp")


def test_decomposition_example(spark):
    panel, coefs = _one_row_model(spark)
    wide, labels = attr.decompose_wide(panel, coefs, base=["b1"], impact=["m1", "m2"])
    r = wide.first()
    assert r[attr.PREDICTED] == pytest.approx(600.0)
    assert [r[t] for t in labels] == pytest.approx([100.0, 100.0, 240.0, 160.0])


def test_baseline_example(spark):
    panel, coefs = _one_row_model(spark)
    wide, labels = attr.contribution_vs_baseline(panel, coefs, {"b1": None, "m1": 0.0, "m2": 0.0})
    r = wide.first()
    assert r["baseline_sales"] == pytest.approx(200.0)
    assert [r["m1_contribution_inc_base"], r["m2_contribution_inc_base"]] == pytest.approx([240.0, 160.0])


def test_response_curve_example(spark):
    sales = spark.createDataFrame([("tv", 2020, 1000.0)], "channel string, year int, sales double")
    spend = spark.createDataFrame([("tv", 2020, 10.0)], "channel string, year int, spend double")
    rows = {round(r.multiplier, 2): r for r in attr.response_curves(sales, spend, {"tv": 0.5}).collect()}
    assert len(rows) == 30 and min(rows) == -0.9 and max(rows) == 2.0
    assert rows[0.2].new_sales == pytest.approx(822.118800, rel=1e-7)
    assert rows[0.2].new_spend == pytest.approx(12.0)


def test_append_rows_and_outer_alignment(spark):
    from mixcraft.operators.clean import align_outer, append_rows

    a = spark.createDataFrame([(1, "x", 1.0), (None, "n", 2.0)], "k int, s string, a double")
    b = spark.createDataFrame([(2, "y", 5.0), (None, None, 6.0)], "k int, s string, b double")
    stacked = append_rows(a, b)
    assert stacked.count() == 4 and set(stacked.columns) == {"k", "s", "a", "b"}
    out = {(r.k, r.s): (r.a, r.b) for r in align_outer(a, b, ["k"]).collect()}
    assert out == {(1, "x"): (1.0, None), (None, "n"): (2.0, 6.0), (2, "y"): (None, 5.0)}
