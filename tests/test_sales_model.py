"""The split, the price model and its scores fit together."""

import os

import pytest
from pyspark.sql import functions as F

from mixcraft.plans import sales


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_split_keeps_every_priced_row_and_a_fifth_of_each_decile(spark, folder):
    split = sales.sales_train_test_split(spark, folder)
    deciles = split.groupBy("price_decile").agg(F.count("*").alias("n"), F.count_if(F.col("split") == "test").alias("test"))
    rows = deciles.collect()
    assert len(rows) > 1 and all(abs(r["test"] - 0.2 * r["n"]) <= 1 for r in rows)
    assert sum(r["n"] for r in rows) == sales.build_sales_table(spark, folder).filter("unit_price is not null").count()


def test_scores_are_the_linear_model_of_the_encoded_features(spark, folder):
    terms = {r["term"]: r["beta"] for r in sales.train_sales_price_model(spark, folder).collect()}
    scored = sales.score_sales_test(spark, folder).toPandas()
    want = terms["intercept"] + sum(terms[f] * scored[f] for f in sales.FEATURES)
    assert len(scored) > 0 and scored["yhat"].to_numpy() == pytest.approx(want.to_numpy(), rel=1e-6)
