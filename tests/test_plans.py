"""Plan shape: no Python UDFs, pruned scans, and the registered jobs of each family run end to end."""

import contextlib
import io
import os

import pytest

from mixcraft.plans import documents, housing, mix, sales


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [mix.contribution_decomposition, mix.adstock, mix.numeric_profile,
                                 sales.customer_history_features, sales.order_line_rule_checks,
                                 housing.correlation_table, documents.information_value])
def test_no_python_udf_in_plan(spark, data_root, job):
    text = plan_text(job(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_scan_reads_only_needed_columns(spark, data_root):
    text = plan_text(documents.class_histograms(spark, os.path.join(data_root, "sf0.001")))
    assert "text" not in [c.strip() for line in text.splitlines() if "ReadSchema" in line
                          for c in line.split("struct<", 1)[-1].rstrip(">").replace(":", ",").split(",")]


@pytest.mark.parametrize("job", [sales.sales_regression_metrics, sales.sales_residual_flags, sales.sales_linear_shap,
                                 mix.mix_model_fit, mix.mixed_effects_fit, mix.bayesian_refit, mix.lasso_cv,
                                 mix.mix_feature_build, mix.mix_attribution_report, mix.mix_exploration_report,
                                 housing.vif_elimination, housing.pca_summary, housing.coefficient_table,
                                 housing.information_gain_scores, housing.auto_bin, documents.classification_report,
                                 documents.confusion_index, mix.random_split, housing.housing_stratified_split])
def test_jobs_run(spark, data_root, job):
    df = job(spark, os.path.join(data_root, "sf0.001"))
    assert df.count() >= 0 and len(df.columns) > 0


def test_customer_history_has_no_row_level_customer_window(spark, data_root):
    from mixcraft.plans.sales import clean_orders, raw_order_lines, with_history

    good, _ = clean_orders(raw_order_lines(spark, os.path.join(data_root, "sf0.001")))
    text = plan_text(with_history(good))
    windows = [line for line in text.splitlines() if "windowspecdefinition(" in line]
    assert windows, "expected windows over the per-customer dates"
    assert not any("windowspecdefinition(customername" in line for line in windows)


def test_stratified_split_ranks_inside_sub_buckets(spark):
    from pyspark.sql import functions as F

    from mixcraft.operators.split import stratified_split

    df = spark.range(1000).select(F.col("id"), (F.col("id") % 3).alias("s"))
    text = plan_text(stratified_split(df, F.col("s"), ["id"], 0.2))
    ranking = [line for line in text.splitlines() if "row_number()" in line and "windowspecdefinition(" in line]
    assert ranking and all("__b" in line for line in ranking)
