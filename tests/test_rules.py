"""Small rules: spend-column matching, baseline rule parsing and the sampling laws."""

import os

import pytest

import datetime as dt
from pyspark.sql import functions as F
from mixcraft.functions.dates import parse_date_strict
from mixcraft.operators import timeseries
from mixcraft.operators.attribution import parse_rule, spend_column_for
from mixcraft.plans import sales


def test_spend_column_matching():
    cols = ["tv_national", "tv_regional", "radio", "social_paid", "display", "search"]
    assert spend_column_for("tv", cols) == "tv_national"
    assert spend_column_for("radio", cols) == "radio"
    assert spend_column_for("social", cols) == "social_paid"
    assert spend_column_for("print", cols) is None
    assert spend_column_for("tv", ["tv_regional", "tv", "tv_national"]) == "tv"


@pytest.mark.parametrize("rule, parsed", [
    ("Mean", ("mean", None)), ("median", ("median", None)), (" Mode ", ("mode", None)), ("As is", ("asis", None)),
    ("", ("value", 0.0)), (None, ("value", 0.0)), ("0.5", ("value", 0.5)), ("-1", ("value", -1.0)),
    ("0", ("value", 0.0)),
])
def test_baseline_rule_parsing(rule, parsed):
    assert parse_rule(rule) == parsed


def test_sample_rows_laws(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    a = sales.order_lines_sample(spark, folder, 0.1, 42)
    b = sales.order_lines_sample(spark, folder, 0.1, 42)
    c = sales.order_lines_sample(spark, folder, 0.1, 7)
    full = sales.raw_order_lines(spark, folder).drop("_src_file", "_src_row")
    n = full.count()
    assert abs(a.count() - 0.1 * n) <= 4 * (0.09 * n) ** 0.5 + 1
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(c).count() > 0
    assert a.exceptAll(full).count() == 0


def test_adstock_is_the_plain_recursion_at_any_length(spark):
    for n in (900, 901, 5000):
        xs = [1e6] + [0.0] * (n - 2) + [3.0]
        df = spark.createDataFrame([("g", t, x) for t, x in enumerate(xs)], "g string, t int, x double")
        out = [r[0] for r in timeseries.adstock(df, ["g"], ["t"], ["x"], [1]).orderBy("t").select("x_1_adstock").collect()]
        y, want = 0.0, []
        for x in xs:
            y = x + 0.5 * y
            want.append(y)
        assert out == pytest.approx(want, rel=1e-9, abs=1e-300)


def test_dates_with_signs_are_invalid(spark):
    df = spark.createDataFrame([("01/02/2020",), ("01/02/-2020",), ("01/02/+12020",), ("30/02/2020",)], "d string")
    assert [str(r[0]) for r in df.select(parse_date_strict(F.col("d"))).collect()] == ["2020-02-01"] + ["None"] * 3


def test_late_exports_and_all_invalid_lines_are_loaded(spark, scratch):
    from mixcraft.streaming.incremental import ORDER_COLUMNS, read_loaded, run_incremental_load

    root = f"{scratch}/late"
    # made-up export lines: a line exported a month before the newest one arrives last, with a copy of an old line
    def line(no, day, date="01/01/2021"):
        return (no, 1, date, "A", "C", 1, 1.0, 1.0, 1.0, 1.0, day)

    march, february = dt.datetime(2021, 3, 1), dt.datetime(2021, 2, 1)
    schema = ("order_no bigint, invoice_no bigint, ledger_date string, sku string, customername string, quantity bigint, "
              "unit_cost double, selling_cost double, unit_price double, selling_price double, exported_at timestamp_ntz")
    for i, rows in enumerate([[line(1, march)], [line(2, february), line(1, march), *[line(3, march, "x")] * 3]]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/in/{i}")
        run_incremental_load(spark, f"{root}/in/*/*.parquet", f"{root}/out", f"{root}/bad", f"{root}/progress")
    assert sorted(r.order_no for r in read_loaded(spark, f"{root}/out").select(*ORDER_COLUMNS).collect()) == [1, 2]
    assert spark.read.parquet(f"{root}/bad").count() == 3


def test_sales_jobs_run_side_by_side(spark, data_root):
    from concurrent.futures import ThreadPoolExecutor

    data = f"{data_root}/sf0.001"
    with ThreadPoolExecutor(3) as pool:
        jobs = [pool.submit(lambda f=f: f(spark, data).count()) for f in
                (sales.clean_product_master, sales.build_sales_table, sales.customer_repeat_rate)]
    assert [j.result() > 0 for j in jobs] == [True] * 3


def test_current_lines_keep_the_latest_version(spark, data_root):
    data = f"{data_root}/odd"
    now = sales.current_order_lines(spark, data).toPandas()
    line = ["order_no", "invoice_no", "ledger_date", "sku", "customername", "unit_cost", "unit_price"]
    old = sales.clean_order_lines(spark, data).toPandas()
    assert not now.duplicated(line).any() and len(now) == len(old.drop_duplicates(line))
    latest = old.groupby(line, dropna=False).exported_at.max().reset_index()
    assert len(now.merge(latest, on=line + ["exported_at"])) == len(now)
