"""Media jobs on the weekly panel: forms and curves of response, group effects, returns by period and budgets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcraft.functions.columns import col
from mixcraft.operators import attribution as attr
from mixcraft.operators.budget import plan_budget
from mixcraft.operators.hierarchical import hierarchical_regression
from mixcraft.operators.media_curves import media_curves
from mixcraft.operators.media_forms import best_forms, chosen_series, with_forms
from mixcraft.operators.models import complete_rows, moments
from mixcraft.operators.running_regression import RunningRegression
from mixcraft.plans.common import collapsed_panel, output_path, read_table, scratch_path
from mixcraft.plans.mix import (ADSTOCK_HALF_LIVES, LAGS, LOG_COLUMNS, MEDIA, MEDIA_BETAS, MODEL_FEATURES, channel_spend,
                                decomposition_wide, log_transform, model_rows)
from mixcraft.sources.scratch import cut_lineage


def best_media_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly series of each media variable in the form that suits its group best; the choices are written too."""
    forms = with_forms(collapsed_panel(spark, data_dir), "ppg_item", "week_start", MEDIA, ADSTOCK_HALF_LIVES, LAGS, MEDIA_BETAS)
    forms = cut_lineage(forms)
    path = output_path(spark, data_dir, "best_media_forms")
    best_forms(forms, "ppg_item", "units_sold", MEDIA, ADSTOCK_HALF_LIVES, LAGS).write.mode("overwrite").parquet(path)
    return chosen_series(forms, spark.read.parquet(path), "ppg_item", "week_start", MEDIA, ADSTOCK_HALF_LIVES, LAGS)


def media_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-life and saturation of each channel per group, fitted together beside price, distribution, promotion and holidays."""
    return media_curves(collapsed_panel(spark, data_dir), "ppg_item", "week_start", "units_sold",
                        ["acv_distribution", "avg_price", "promo_depth", "holiday_flag"], MEDIA)


def hierarchical_mix_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the log mix model for every group, drawn towards the shared ones where data are thin."""
    train = model_rows(spark, data_dir).filter("split = 'train'")
    return hierarchical_regression(train, "ppg_item", MODEL_FEATURES, "units_sold")


def incremental_mix_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix model after each year's data, brought up to date from saved statistics."""
    rows = cut_lineage(complete_rows(log_transform(spark, data_dir), LOG_COLUMNS).withColumn("year", F.year("week_start")))
    model = RunningRegression(spark, scratch_path(spark, data_dir, "running_mix_model"), MODEL_FEATURES, "units_sold")
    out = []
    for (year,) in rows.select("year").distinct().orderBy("year").collect():
        model.update(rows.filter(F.col("year") == year), str(year))
        now = model.posterior()
        out += [(year, t, now["n"], m if m is None else float(m), s if s is None else float(s))
                for t, m, s in zip(now["terms"], now["mean"], now["sd"])]
    return spark.createDataFrame(out, "year int, term string, n_rows bigint, posterior_mean double, posterior_sd double")


def media_returns_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on media spend per channel for every month, quarter and year and over all time."""
    wide, _ = decomposition_wide(spark, data_dir)
    return attr.returns_by_period(wide, read_table(spark, data_dir, "media_spend"), "week_start", "units_sold", "sales_dollars")


def media_elasticities(spark: SparkSession, data_dir: str) -> dict[str, float]:
    """Percent of units that one percent more media brings, per channel, with an intercept for every group.

    0 where the data don't determine it or say that it is negative.
    """
    rows = complete_rows(log_transform(spark, data_dir), LOG_COLUMNS)
    means = rows.groupBy("ppg_item").agg(*[F.avg(col(c)).alias(f"_{c}") for c in LOG_COLUMNS])
    within = moments(rows.join(means, "ppg_item").select(*[(col(c) - F.col(f"_{c}")).alias(c) for c in LOG_COLUMNS]), LOG_COLUMNS)
    cov = within.cov[1:, 1:]
    scale = np.sqrt(np.diag(cov))
    scale = np.where(scale > 1e-9, scale, 1.0)
    size, axes = np.linalg.eigh(cov / np.outer(scale, scale))
    sound = size > 1e-9
    beta = axes[:, sound] @ (axes[:, sound].T @ (within.cov[1:, 0] / scale) / size[sound]) / scale
    open_ = (np.abs(axes[:, ~sound]) > 1e-6).any(axis=1)
    return {f: 0.0 if open_[i] else max(0.0, float(beta[i])) for i, f in enumerate(MODEL_FEATURES) if f in MEDIA}


def media_budget_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest year's media budget, dealt out anew so that the response curves promise the most sales."""
    elasticity = media_elasticities(spark, data_dir)
    panel = collapsed_panel(spark, data_dir).select("ppg_item", F.year("week_start").alias("year"), "sales_dollars")
    year = panel.agg(F.max("year")).first()[0]
    sales = panel.filter(F.col("year") == year).groupBy("ppg_item").agg(F.sum("sales_dollars").alias("sales"))
    rates = F.create_map(*[F.lit(x) for pair in elasticity.items() for x in pair])
    base = (channel_spend(spark, data_dir).filter((F.col("year") == year) & (F.col("spend") > 0)).join(sales, "ppg_item", "left")
            .select("ppg_item", "channel", "year", "spend", F.coalesce("sales", F.lit(0.0)).alias("sales"),
                    rates[F.col("channel")].alias("elasticity")))
    return plan_budget(cut_lineage(base), "ppg_item").select(
        "ppg_item", "channel", "year", "elasticity", "spend", "new_spend", "sales", "new_sales")
