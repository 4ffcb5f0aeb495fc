"""Scans, sinks, catalog tables, fingerprints, fitted-state round trips and the incremental stream."""

import datetime as dt
import os
import warnings

import pandas as pd
import pytest
from pyspark.sql import functions as F

from mixcraft.sources.catalog import register_and_read, table_name
from mixcraft.sources.files import DatasetCatalog, DatasetSpec, read_csv, union_scan, write_csv
from mixcraft.sources.fingerprint import table_fingerprint


def test_union_scan_skips_other_layouts_and_aligns_by_name(spark, scratch):
    folder = os.path.join(scratch, "union_scan")
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    a.coalesce(1).write.mode("overwrite").parquet(f"{folder}/1")
    a.select("v", "k").coalesce(1).write.mode("overwrite").parquet(f"{folder}/2")
    a.withColumn("extra", F.lit(1)).coalesce(1).write.mode("overwrite").parquet(f"{folder}/3")
    with warnings.catch_warnings(record=True) as w:
        warnings.simplefilter("always")
        out = union_scan(spark, folder)
    assert sorted(out.columns) == ["k", "v"] and out.count() == 2
    assert sum("skipping" in str(x.message) for x in w) == 1
    with pytest.raises(ValueError):
        union_scan(spark, folder, strict=True)


def test_fingerprint_laws(spark):
    base = spark.createDataFrame([(1, "a", 1.0), (2, "", None), (3, None, float("nan"))], "k int, s string, x double")
    fp = table_fingerprint(base).first()
    assert table_fingerprint(base.repartition(3).orderBy(F.desc("k"))).first() == fp
    assert table_fingerprint(base.union(base.limit(1))).first().fingerprint != fp.fingerprint
    swapped = spark.createDataFrame([(1, "a", 1.0), (2, None, None), (3, None, float("nan"))], "k int, s string, x double")
    assert table_fingerprint(swapped).first().fingerprint != fp.fingerprint
    nan_null = spark.createDataFrame([(1, "a", 1.0), (2, "", None), (3, None, None)], "k int, s string, x double")
    assert table_fingerprint(nan_null).first().fingerprint != fp.fingerprint


def test_named_dataset_templates(spark, scratch):
    cat = DatasetCatalog(spark, {"clean/orders": {"uri": os.path.join(scratch, "ds", "{day}", "orders.parquet")}})
    df = spark.createDataFrame([(1,)], "k int")
    cat.save(df, "clean/orders", day="d1")
    assert cat.load("clean/orders", day="d1").count() == 1
    with pytest.raises(KeyError):
        cat.load("clean/orders")
    with pytest.warns(UserWarning):
        DatasetSpec(uri="/x/{a}.csv").resolve(a=1, b=2)
    assert cat.list("clean/") == ["clean/orders"]


def test_catalog_round_trip(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a")], "k int, v string")
    assert table_name(" my  panel ") == "my_panel"
    back = register_and_read(df, "my panel")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_incremental_load_survives_restart(spark, scratch):
    from mixcraft.streaming.incremental import read_loaded, run_incremental_load, start_incremental_load

    root = os.path.join(scratch, "stream")
    t0 = dt.datetime(2021, 1, 1)
    # Made-up export lines: an exact copy, a padded name, an impossible date and a null quantity.
    rows = [
        (1, 10, "01/02/2021", " A-1 ", "Cust  One", 2, 1.0, 2.0, 3.0, 6.0, t0),
        (1, 10, "01/02/2021", " A-1 ", "Cust  One", 2, 1.0, 2.0, 3.0, 6.0, t0),
        (2, 11, "30/02/2021", "A-2", "Cust Two", 1, 1.0, 1.0, 1.0, 1.0, t0 + dt.timedelta(days=1)),
        (3, 12, "02/02/2021", "A-3", "Cust Two", None, 1.0, 1.0, 1.0, 1.0, t0 + dt.timedelta(days=2)),
        (4, 13, "03/02/2020", "A-4", "Cust Three", 5, float("nan"), 1.0, 1.0, 5.0, t0 + dt.timedelta(days=40)),
        (1, 10, "01/02/2021", "A-1", "Cust One", 3, 1.0, 3.0, 3.0, 9.0, t0 + dt.timedelta(days=60)),
    ]
    schema = ("order_no bigint, invoice_no bigint, ledger_date string, sku string, customername string, quantity bigint, "
              "unit_cost double, selling_cost double, unit_price double, selling_price double, exported_at timestamp_ntz")
    for i, chunk in enumerate([rows[:2], rows[2:4], rows[4:5], rows[5:]]):
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/landing/{i}")
    src, target, quar, ck = f"{root}/landing/*/*.parquet", f"{root}/out", f"{root}/quarantine", f"{root}/ck"
    q = start_incremental_load(spark, src, target, quar, ck, available_now=False, processing_time="0 seconds")
    while q.lastProgress is None or q.lastProgress["batchId"] < 0:
        q.awaitTermination(0.2)
    q.stop()
    run_incremental_load(spark, src, target, quar, ck)
    run_incremental_load(spark, src, target, quar, ck)
    got = sorted((r.order_no, r.sku, r.customername, r.quantity, r.unit_cost) for r in read_loaded(spark, target).collect())
    assert got == [(1, "A-1", "Cust One", 2, 1.0), (1, "A-1", "Cust One", 3, 1.0), (4, "A-4", "Cust Three", 5, None)]
    reasons = sorted(r.reason for r in spark.read.parquet(quar).collect())
    assert reasons == ["invalid ledger_date", "null quantity"]


def test_incremental_load_writes_each_day_to_one_file(spark, scratch):
    from mixcraft.streaming.incremental import read_loaded, run_incremental_load

    root = os.path.join(scratch, "stream_days")
    # Made-up export lines of five days, enough for several tasks.
    lines = spark.range(60_000).selectExpr(
        "id order_no", "id invoice_no", "'01/02/2021' ledger_date", "concat('A-', id) sku", "concat('Cust ', id) customername",
        "1L quantity", "1.0D unit_cost", "1.0D selling_cost", "2.0D unit_price", "2.0D selling_price",
        "cast(timestamp'2021-02-01' + make_interval(0, 0, 0, cast(id % 5 as int)) as timestamp_ntz) exported_at")
    lines.coalesce(1).write.parquet(f"{root}/landing/0")
    limit = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        run_incremental_load(spark, f"{root}/landing/*/*.parquet", f"{root}/out", f"{root}/quarantine", f"{root}/ck")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", limit)
    assert len(spark.read.parquet(f"{root}/out").inputFiles()) == 5
    assert read_loaded(spark, f"{root}/out").count() == 60_000


def test_housing_preparation_round_trip(spark, data_root, scratch):
    from mixcraft.operators.features import HousingPreparation
    from mixcraft.plans.housing import LOCATION_LEVELS, PREPARED_COLUMNS

    tracts = spark.read.parquet(os.path.join(data_root, "odd", "housing_tracts.parquet"))
    prep = HousingPreparation.fit(tracts, levels=LOCATION_LEVELS)
    path = os.path.join(scratch, "prep")
    prep.save(spark, path)
    loaded = HousingPreparation.load(spark, path)
    a = prep.transform(tracts).select(*PREPARED_COLUMNS).toPandas().sort_values("tract_id").reset_index(drop=True)
    b = loaded.transform(tracts).select(*PREPARED_COLUMNS).toPandas().sort_values("tract_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_csv_keeps_empty_texts_nulls_line_breaks_and_backslashes(spark, scratch):
    texts = ["", None, " a ", "two\nlines", "\r\n", "\\N", "\\n", "\\\\s", 'say "hi", you', "a\\", "\\\"", "#x"]
    df = spark.createDataFrame([(i, t, None if i % 2 else 0.5) for i, t in enumerate(texts)], "id int, t string, x double")
    path = f"{scratch}/texts_csv"
    write_csv(df, path)
    assert sorted(read_csv(spark, path, "id int, t string, x double").collect()) == sorted(df.collect())


def test_table_replaces_leftover_folder_of_another_layout(spark):
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    spark.range(3).write.parquet(f"{warehouse}/left_over")
    for rows in ([("a", 1.0)], [("b", 2.0), ("b", 2.0)]):
        df = spark.createDataFrame(rows, "name string, x double")
        assert register_and_read(df, "left over").collect() == df.collect()
