"""Densities per level, scoring of new tracts, classifier comparison and the onboarding of an export."""

import os

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mixcraft.operators.drift import drift_report
from mixcraft.operators.profile import level_densities
from mixcraft.plans import documents, housing, sales
from mixcraft.sources.files import DatasetCatalog


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def test_level_densities_equal_the_formula(spark):
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=300), rng.normal(3, 2, size=200)
    rows = [("a", float(v)) for v in a] + [("b", float(v)) for v in b] + [("one", 1.0), (None, 99.0), ("a", None)]
    out = level_densities(spark.createDataFrame(rows, "g string, x double"), F.col("g"), ["x"]).toPandas()
    every = np.concatenate([a, b, [1.0]])
    grid = every.min() + np.arange(50) * (every.max() - every.min()) / 49
    for name, v in (("a", a), ("b", b)):
        part = out[out.level == name].sort_values("grid_index")
        h = v.std(ddof=1) * len(v) ** -0.2
        want = np.exp(-0.5 * ((grid[:, None] - v) / h) ** 2).sum(1) / (len(v) * h * np.sqrt(2 * np.pi))
        assert np.allclose(part.x, grid) and np.allclose(part.density, want) and set(part.n) == {len(v)}
    assert out[out.level == "one"].density.isna().all() and set(out.level) == {"a", "b", "one"}


def test_residual_and_confusion_densities_cover_all_rows(spark, sf):
    tracts = spark.read.parquet(f"{sf}/housing_tracts.parquet").dropna(subset=housing.OLS_FEATURES).count()
    res = housing.residual_density(spark, sf).filter("grid_index = 0").groupBy("feature").agg(F.sum("n").alias("n")).collect()
    assert {r.feature: r.n for r in res} == dict.fromkeys(housing.OLS_FEATURES, tracts)
    cells = documents.confusion_density(spark, sf).filter("grid_index = 0").agg(F.sum("n")).first()[0]
    assert cells == documents.logit_design(spark, sf)[0].count()


def test_known_tracts_keep_their_fitted_value(spark, sf, scratch):
    known = spark.read.parquet(f"{sf}/housing_tracts.parquet")
    path = os.path.join(scratch, "scorer")
    housing.fit_value_scorer(known, path)
    rows = housing.HousingPreparation.load(spark, f"{path}/preparation").transform(known).fillna(0.0).toPandas()
    x = np.column_stack([np.ones(len(rows)), rows[housing.PREPARED_FEATURES].to_numpy(float)])
    want = x @ np.linalg.lstsq(x, rows[housing.TARGET].to_numpy(float), rcond=None)[0]
    got = housing.score_tracts(known.drop(housing.TARGET), path).toPandas().set_index("tract_id").yhat
    assert np.allclose(got[rows.tract_id], want)
    model = housing.LinearFit.load(spark, f"{path}/model")
    assert sum(b for f, b in zip(model.features, model.coef) if f.startswith("op_")) == pytest.approx(0, abs=1e-6)
    # a class that the fit hasn't seen has no effect, and a tract's value doesn't depend on its batch
    one = known.limit(1)
    other, none = (housing.score_tracts(one.withColumn("ocean_proximity", F.lit(v).cast("string")), path).first().yhat
                   for v in ("MOON", None))
    assert other == none
    first = one.first()
    assert housing.score_tracts(one, path).first().yhat == pytest.approx(got[first.tract_id])


def test_every_new_tract_is_scored(spark, sf):
    out = housing.pipeline_batch_score(spark, sf)
    assert out.filter("yhat is not null").count() == spark.read.parquet(f"{sf}/new_tracts.parquet").count()


def test_drift_laws(spark):
    a = spark.createDataFrame([(float(i % 40), "x" if i % 3 else None) for i in range(400)], "v double, k string")
    b = spark.createDataFrame([(float(i % 40) + 10, "y") for i in range(200)], "v double, k string")

    def distances(left, right, **kw):
        return {r.feature: r.distance for r in drift_report(left, right, ["v"], ["k"], **kw).collect()}

    assert distances(a, b) == pytest.approx({"v": 0.25, "k": 1.0})
    assert distances(a, b) == distances(b, a) == distances(a.union(a), b, buckets=3)
    assert distances(a, a.union(a)) == {"v": 0.0, "k": 0.0}
    assert distances(a, b.limit(0))["v"] is None


def test_tracts_are_split_without_joining_them(spark, sf):
    rows = housing._prepared_split(spark, sf)
    split = housing.housing_stratified_split(spark, sf).select("tract_id", "split")
    want = housing.prepare_housing_features(spark, sf).fillna(0.0, subset=housing.PREPARED_FEATURES).join(split, "tract_id")
    assert sorted(rows.collect()) == sorted(want.select(rows.columns).collect())
    # the split reads its counts and places beside the rows; no further table of all tracts is sent or sorted
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("Relation") < \
        want._jdf.queryExecution().optimizedPlan().toString().count("Relation")


def test_classifiers_are_judged_on_the_same_tracts(spark, sf):
    rows = housing.classification_comparison(spark, sf).collect()
    assert [r["rank"] for r in rows] == [1, 2, 3] and {r.model for r in rows} == {"logit", "forest", "boosted"}
    assert len({(r.tp + r.fn, r.fp + r.tn) for r in rows}) == 1
    assert all(r.roc_auc >= 0.8 for r in rows)


def export(spark, folder, quantity="2"):
    """An export of two made-up order lines, the second with an impossible date."""
    catalog = DatasetCatalog(spark, {
        "raw/orders": {"uri": f"{folder}/raw.parquet"}, "quarantine/orders": {"uri": f"{folder}/bad.parquet"},
        "cleaned/orders": {"uri": f"{folder}/cleaned/year={{year}}", "format": "parquet"}})
    heads = ["Orderno", "InvoiceNo", "LedgerDate", "SKU", "Customername", "Quantity", "UnitCost", "SellingCost",
             "UnitPrice", "SellingPrice", "ExportedAt"]
    rest = [" s 1 ", "Ann  Lee", quantity, "1.5", "3.0", "NaN", None, "2021-05-01 10:00:00.000001"]
    catalog.save(spark.createDataFrame([("1", "7", "01/05/2021", *rest), ("2", "8", "31/02/2021", *rest)],
                                       ", ".join(f"{h} string" for h in heads)), "raw/orders")
    return catalog


def test_export_is_onboarded_by_key(spark, scratch):
    catalog = export(spark, os.path.join(scratch, "onboard"))
    row, = sales.onboard_orders(catalog).collect()
    assert (row.order_no, row.sku, row.customername, row.quantity, row.unit_price) == (1, "s 1", "Ann Lee", 2, None)
    assert str(row.exported_at) == "2021-05-01 10:00:00.000001"
    assert [r.reason for r in catalog.load("quarantine/orders").collect()] == [sales.INVALID_DATE]
    assert catalog.load("cleaned/orders", year=2021).count() == 1
    with pytest.raises(KeyError, match="known: cleaned/orders"):
        catalog.load("cleaned/order")
    with pytest.raises(KeyError, match="year"):
        catalog.load("cleaned/orders")


def test_unreadable_number_stops_the_onboarding(spark, scratch):
    with pytest.raises(PySparkException):
        sales.onboard_orders(export(spark, os.path.join(scratch, "onboard_bad"), quantity="two"))
