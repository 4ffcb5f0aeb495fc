"""Quantiles by position equal Spark's exact percentile, whatever the ties, groups and partitions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from mixcraft.operators.quantiles import exact_quantiles, grouped_quantiles

PROBS = [0.0, 0.002, 0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 0.998, 1.0]


@pytest.fixture(params=[True, False], ids=["coalesced", "many partitions"])
def partitions(spark, request):
    """Small tables end in one partition unless coalescing is off."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, request.param)
    yield
    spark.conf.set(key, before)


def test_columns_match_direct_percentile(spark, partitions):
    rng = np.random.default_rng(4)
    n = 8000
    table = {"continuous": rng.lognormal(size=n), "ties": rng.integers(0, 50, size=n).astype(float),
             "heavy_tie": np.where(np.arange(n) % 4, 5.0, rng.normal(size=n))}
    rows = [tuple(map(float, r)) for r in zip(*table.values())] + [(None,) * 3, (float("nan"),) * 3]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in table)).repartition(4)
    got = exact_quantiles(df, list(table), PROBS)
    for c in table:
        want = df.filter(~F.isnan(c)).agg(F.percentile(c, F.array(*[F.lit(p) for p in PROBS]))).first()[0]
        assert got[c] == pytest.approx(want, rel=1e-12, abs=1e-12)


def test_short_and_empty_columns(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (4.0, None)], "a double, b double")
    out = exact_quantiles(df, ["a", "b"], [0.5, 0.75])
    assert out["a"] == pytest.approx([2.0, 3.0]) and out["b"] == [None, None]
    assert exact_quantiles(df.limit(0), ["a"], [0.5]) == {"a": [None]}


def test_groups_match_direct_percentile(spark, partitions):
    rng = np.random.default_rng(9)
    rows = [("a", float(v)) for v in rng.normal(size=3000)] + [(None, float(v)) for v in rng.integers(0, 5, 400)]
    rows += [("b", float(v)) for v in range(10)] + [("b", None), ("only null", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r["__q"] for r in grouped_quantiles(df, ["g"], F.col("x"), PROBS).collect()}
    want = df.filter("x is not null").groupBy("g").agg(F.percentile("x", F.array(*[F.lit(p) for p in PROBS])).alias("q"))
    want = {r["g"]: r["q"] for r in want.collect()}
    assert set(got) == set(want) == {"a", "b", None}
    for g in want:
        assert got[g] == pytest.approx(want[g], rel=1e-12, abs=1e-12)
