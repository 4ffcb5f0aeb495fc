"""Marketing-mix jobs over the weekly panel, media spend and model coefficients.

The panel is first collapsed to one row per (ppg_item, week_start), each
column taking its largest non-null value (repeated rows are export copies).
Every series window is partitioned by ``ppg_item``; a series has one row per
week, so window partitions stay bounded by the calendar.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcraft.functions.columns import col, double_columns
from mixcraft.operators import attribution as attr
from mixcraft.operators import profile, timeseries
from mixcraft.operators.evaluate import regression_metrics
from mixcraft.operators.features import fit_minmax, log1p_safe, minmax_scale as minmax
from mixcraft.operators.models import bayesian_linear, complete_rows, lasso_cv as lasso_cv_fit, mixed_effects
from mixcraft.operators.split import group_kfold, random_split as random_split_op, sequential_split as seq_split
from mixcraft.plans.common import PANEL_KEYS, collapsed_panel, output_path, read_table, scratch_path
from mixcraft.sources.catalog import register_and_read
from mixcraft.sources.scratch import cut_lineage

MEDIA = ["tv", "radio", "social", "display", "search"]
# Saturation betas of the media variables (S-curve and logistic transforms).
MEDIA_BETAS = {"tv": 0.00000064, "radio": 0.000012, "social": 0.0000055, "display": 0.0000058,
               "search": 0.00000065}
ADSTOCK_HALF_LIVES = [1, 2, 4]
LAGS = [1, 2, 3]
STOCK_WINDOWS = [1, 2, 3]
# Model inputs of the log-log mix model: target first, then the eight predictors.
LOG_COLUMNS = ["units_sold", "tv", "radio", "social", "display", "search", "acv_distribution", "avg_price",
               "promo_depth"]
MODEL_FEATURES = LOG_COLUMNS[1:]
SCALED_COLUMNS = ["tv", "radio", "social", "display", "search", "acv_distribution", "avg_price", "promo_depth"]
# Baseline rule per model variable: a statistic, a number, blank (0) or 'As is'.
BASELINE_RULES = {"tv": "Min", "radio": "0", "social": "", "display": "Median", "search": "Mean",
                  "avg_price": "Mean", "acv_distribution": "As is", "promo_depth": "Mode", "holiday_flag": "Max"}
# Expected coefficient signs used to tighten priors in the Bayesian refit.
EXPECTED_SIGNS = {"tv": 1, "radio": 1, "social": 1, "display": 1, "search": 1, "avg_price": -1}
LASSO_PENALTIES = [10 ** (k / 2) for k in range(-8, 1)]


def _coefficients(spark: SparkSession, data_dir: str, panel: DataFrame) -> attr.Coefficients:
    return attr.resolve_coefficients(read_table(spark, data_dir, "mix_coefficients"), panel.columns)


# ---------------------------------------------------------------------------
# Attribution


def predict_from_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted weekly units per group from the log-linear coefficients (fixed plus group effects)."""
    panel = collapsed_panel(spark, data_dir)
    out = attr.predict(panel, _coefficients(spark, data_dir, panel))
    return out.select("ppg_item", "week_start", "units_sold", "eta", "predicted_units")


def decomposition_wide(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    panel = collapsed_panel(spark, data_dir)
    return attr.decompose_wide(panel, _coefficients(spark, data_dir, panel))


def contribution_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's predicted units split into intercept, base and media contributions (long form)."""
    wide, labels = decomposition_wide(spark, data_dir)
    return attr.unpivot_terms(wide, PANEL_KEYS, labels + [attr.PREDICTED])


def contribution_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributions summed by week, quarter and year per group and term, with shares of the prediction."""
    wide, labels = decomposition_wide(spark, data_dir)
    return attr.rollup_periods(wide, "ppg_item", "week_start", labels)


def contribution_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributions in units and in dollars at each row's own price, per group, year and term."""
    wide, labels = decomposition_wide(spark, data_dir)
    return attr.value_by_year(wide, "ppg_item", "week_start", "avg_price", labels)


def category_channel_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each category's yearly predicted units that came from each media channel."""
    wide, _ = decomposition_wide(spark, data_dir)
    impact = [attr.contribution_label(v, "impact") for v in MEDIA]
    agg = wide.groupBy("category", F.year("week_start").cast("int").alias("year")).agg(
        *[F.sum(c).alias(v) for v, c in zip(MEDIA, impact)], F.sum(attr.PREDICTED).alias("predicted"))
    items = F.array(*[F.struct(F.lit(v).alias("channel"), F.col(v).alias("contribution")) for v in MEDIA])
    long = agg.select("category", "year", "predicted", F.explode(items).alias("e"))
    return long.select("category", "year", "e.channel", "e.contribution", "predicted",
                       F.try_divide(F.col("e.contribution"), F.col("predicted")).alias("share"))


def channel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollar sales driven by each channel per group and year at the week's realised price."""
    wide, _ = decomposition_wide(spark, data_dir)
    return attr.channel_sales(wide, "ppg_item", "week_start", "units_sold", "sales_dollars")


def channel_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Media spend per group, year and channel (channel matched to its spend column by name or prefix)."""
    return attr.channel_spend(read_table(spark, data_dir, "media_spend"), "ppg_item", "week_start")


def channel_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on spend per channel, with sales and spend shares and efficiency, per group and year."""
    return attr.channel_roi(channel_sales(spark, data_dir), channel_spend(spark, data_dir), "ppg_item")


def response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected channel sales for the latest year at thirty spend multipliers from -0.9 to 2.0."""
    panel = collapsed_panel(spark, data_dir)
    coefs = _coefficients(spark, data_dir, panel)
    betas = {v: coefs.fixed.get(v, 0.0) for v in MEDIA}
    return attr.response_curves(channel_sales(spark, data_dir), channel_spend(spark, data_dir), betas)


def group_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response curves of each product group, from its own spend, sales and slope."""
    coefs = _coefficients(spark, data_dir, collapsed_panel(spark, data_dir))
    return attr.group_response_curves(channel_sales(spark, data_dir), channel_spend(spark, data_dir), coefs)


def media_spend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks and dollars per group and channel where exposure or spend lacks its counterpart."""
    return attr.reconcile_spend(collapsed_panel(spark, data_dir), read_table(spark, data_dir, "media_spend"), *PANEL_KEYS)


def baseline_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model variable next to its configured baseline (statistic, number, zero or itself)."""
    panel = collapsed_panel(spark, data_dir)
    consts = attr.baseline_constants(panel, BASELINE_RULES)
    based = attr.baseline_columns(panel, consts)
    items = F.array(*[F.struct(F.lit(v).alias("variable"), col(v).cast("double").alias("actual"),
                               col(f"{v}__base").cast("double").alias("baseline")) for v in BASELINE_RULES])
    return based.select(*PANEL_KEYS, F.explode(items).alias("e")).select(*PANEL_KEYS, "e.*")


def contribution_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's lift of predicted units over the baseline prediction, split per variable."""
    panel = collapsed_panel(spark, data_dir)
    coefs = _coefficients(spark, data_dir, panel)
    consts = attr.baseline_constants(panel, BASELINE_RULES)
    wide, labels = attr.contribution_vs_baseline(panel, coefs, consts)
    return attr.unpivot_terms(wide, PANEL_KEYS, labels, names=("term", "value"))


# ---------------------------------------------------------------------------
# Panel features


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing measures filled backward then forward within each group's weekly series."""
    panel = collapsed_panel(spark, data_dir)
    return timeseries.fill_gaps(panel, ["ppg_item"], ["week_start"], double_columns(panel))


def trend_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position 1, 2, 3, ... of each week within its group."""
    out = timeseries.trend_index(collapsed_panel(spark, data_dir), ["ppg_item"], ["week_start"])
    return out.select(*PANEL_KEYS, "trend")


def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO-week and calendar-month mean units over the overall mean, on every row."""
    out = timeseries.seasonality_index(collapsed_panel(spark, data_dir), "units_sold", "week_start")
    return out.select(*PANEL_KEYS, "s_index_weekly", "s_index_monthly")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Media values 1, 2 and 3 rows earlier in each group (0 when absent), long form."""
    out = timeseries.lag_features(collapsed_panel(spark, data_dir), ["ppg_item"], ["week_start"], MEDIA, LAGS)
    spec = [(f"{c}_lag_{k}", c, k) for c in MEDIA for k in LAGS]
    return timeseries.melt_features(out, PANEL_KEYS, spec, names=("column", "lag", "value"))


def stocking_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sums over the current and previous weeks of each media variable, long form."""
    out = timeseries.stocking_lag(collapsed_panel(spark, data_dir), ["ppg_item"], ["week_start"], MEDIA,
                                  STOCK_WINDOWS)
    spec = [(f"{c}_stock_{w}", c, w) for c in MEDIA for w in STOCK_WINDOWS]
    return timeseries.melt_features(out, PANEL_KEYS, spec, names=("column", "window", "value"))


def _adstocked(panel: DataFrame) -> DataFrame:
    return timeseries.adstock(panel, ["ppg_item"], ["week_start"], MEDIA, ADSTOCK_HALF_LIVES)


def adstock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geometric carry-over of each media variable for half-lives 1, 2 and 4, long form."""
    out = _adstocked(collapsed_panel(spark, data_dir))
    spec = [(f"{c}_{h}_adstock", c, h) for c in MEDIA for h in ADSTOCK_HALF_LIVES]
    return timeseries.melt_features(out, PANEL_KEYS, spec, names=("column", "half_life", "value"))


def s_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saturating response of each media variable, alpha the group's 90th percentile."""
    out = timeseries.s_curve(collapsed_panel(spark, data_dir), ["ppg_item"], MEDIA, MEDIA_BETAS)
    items = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"S_{c}_alpha").alias("alpha"),
                               F.col(f"S_{c}").alias("value")) for c in MEDIA])
    return out.select(*PANEL_KEYS, F.explode(items).alias("e")).select(*PANEL_KEYS, "e.*")


def logistic_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic transform of positive media values; zero and negative values unchanged."""
    panel = collapsed_panel(spark, data_dir)
    items = F.array(*[F.struct(F.lit(c).alias("column"),
                               timeseries.logistic_curve_expr(col(c), MEDIA_BETAS[c]).alias("value")) for c in MEDIA])
    return panel.select(*PANEL_KEYS, F.explode(items).alias("e")).select(*PANEL_KEYS, "e.*")


def _candidates() -> list[tuple[str, dict]]:
    out = []
    for v in MEDIA:
        out.append((v, {"variable": v, "candidate": "raw", "parameter": 0, "order": 0}))
        for i, h in enumerate(ADSTOCK_HALF_LIVES):
            out.append((f"{v}_{h}_adstock", {"variable": v, "candidate": "adstock", "parameter": h, "order": i + 1}))
    return out


def _transform_corrs(panel: DataFrame) -> DataFrame:
    return timeseries.grouped_correlations(_adstocked(panel), ["ppg_item"], "units_sold", _candidates())


def transform_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of units sold with each raw and adstocked media candidate, per group."""
    c = _transform_corrs(collapsed_panel(spark, data_dir))
    return c.select("ppg_item", "variable", "candidate", F.col("parameter").cast("int"), "corr")


def best_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and variable, the candidate with the highest signed correlation (raw competes)."""
    c = _transform_corrs(collapsed_panel(spark, data_dir))
    best = timeseries.best_by_rank(c, ["ppg_item", "variable"], "corr", "order")
    return best.select("ppg_item", "variable", "candidate", F.col("parameter").cast("int"), "corr")


# ---------------------------------------------------------------------------
# Model inputs and splits


def log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + x) of the target and the eight predictors (null where x <= -1)."""
    panel = collapsed_panel(spark, data_dir)
    return panel.select(*PANEL_KEYS, *[log1p_safe(col(c)).alias(c) for c in LOG_COLUMNS])


def sequential_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last fifth of the panel's distinct weeks are test weeks for every group."""
    return seq_split(collapsed_panel(spark, data_dir).select(*PANEL_KEYS), "week_start", 0.2)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 holdout of panel rows decided by the row key alone."""
    return random_split_op(collapsed_panel(spark, data_dir).select(*PANEL_KEYS), PANEL_KEYS, 0.2, 42)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs scaled by training-period minima and maxima (no clipping on test rows)."""
    panel = seq_split(collapsed_panel(spark, data_dir), "week_start", 0.2)
    bounds = fit_minmax(panel.filter(F.col("split") == "train"), SCALED_COLUMNS)
    return minmax(panel, bounds).select(*PANEL_KEYS, "split", *SCALED_COLUMNS)


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transformed model columns with the sequential split attached."""
    logs = log_transform(spark, data_dir)
    split = sequential_split(spark, data_dir)
    return logs.join(split, PANEL_KEYS)


def lasso_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso of log units on the log predictors, penalty by five-fold CV over groups."""
    rows = complete_rows(model_rows(spark, data_dir).filter(F.col("split") == "train"), LOG_COLUMNS)
    folded = group_kfold(rows, "ppg_item", 5)
    fit, lam, _ = lasso_cv_fit(folded, MODEL_FEATURES, "units_sold", "fold", LASSO_PENALTIES)
    terms = [("global_intercept", float(fit.intercept), lam)] + [(f, float(b), lam) for f, b in zip(fit.features, fit.coef)]
    return spark.createDataFrame(terms, "term string, beta double, penalty double")


def bayesian_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior mean and sd of each coefficient under independent N(0, 5^2) priors."""
    rows = complete_rows(model_rows(spark, data_dir).filter(F.col("split") == "train"), LOG_COLUMNS)
    post = bayesian_linear(rows, MODEL_FEATURES, "units_sold", prior_sd=5.0)
    data = [(t, float(m), float(s)) for t, m, s in zip(post["terms"], post["mean"], post["sd"])]
    return spark.createDataFrame(data, "term string, posterior_mean double, posterior_sd double")


def bayesian_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on the newest weeks with priors centred on the fit to earlier weeks.

    Variables with an expected sign get prior sd 1, the rest 5; the table flags
    posterior means whose sign contradicts the expectation.
    """
    rows = complete_rows(model_rows(spark, data_dir), LOG_COLUMNS)
    earlier = bayesian_linear(rows.filter(F.col("split") == "train"), MODEL_FEATURES, "units_sold", prior_sd=5.0)
    terms = earlier["terms"]
    sd = [1.0 if EXPECTED_SIGNS.get(t) else 5.0 for t in terms]
    later = bayesian_linear(rows.filter(F.col("split") == "test"), MODEL_FEATURES, "units_sold",
                            prior_mean=earlier["mean"], prior_sd=sd)
    data = []
    for i, t in enumerate(terms):
        sign = EXPECTED_SIGNS.get(t)
        ok = None if sign is None else bool(np.sign(later["mean"][i]) in (0, sign))
        data.append((t, float(earlier["mean"][i]), float(sd[i]), float(later["mean"][i]), float(later["sd"][i]),
                     sign, ok))
    return spark.createDataFrame(data, "term string, prior_mean double, prior_sd double, posterior_mean double, "
                                       "posterior_sd double, expected_sign int, sign_ok boolean")


def mixed_effects_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed plus per-group random slopes of log units on 0-1 scaled inputs (no intercept).

    Returns each group's coefficients and their average (ppg_item null).
    """
    panel = seq_split(collapsed_panel(spark, data_dir), "week_start", 0.2)
    bounds = fit_minmax(panel.filter(F.col("split") == "train"), SCALED_COLUMNS)
    scaled = minmax(panel, bounds).withColumn(
        "log_units", F.when(F.col("units_sold") > 0, F.ln("units_sold")).otherwise(F.lit(0.0)))
    train = scaled.filter(F.col("split") == "train").fillna(0.0, subset=SCALED_COLUMNS)
    res = mixed_effects(train, "ppg_item", SCALED_COLUMNS, "log_units")
    data = []
    for g in res["groups"]:
        for f, b, u in zip(res["features"], res["group_coef"][g], res["random"][g]):
            data.append((g, f, float(b - u), float(u), float(b)))
    for f, b, a in zip(res["features"], res["fixed"], res["averaged"]):
        data.append((None, f, float(b), float(a - b), float(a)))
    return spark.createDataFrame(data, "ppg_item string, term string, fixed double, random double, coefficient double")


# ---------------------------------------------------------------------------
# Profiles of the panel


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, moments, percentiles, zeros, missing share and active weeks per variable, per group and overall."""
    panel = collapsed_panel(spark, data_dir)
    return profile.numeric_profile(panel, double_columns(panel), "ppg_item", "week_start")


def zscore_outlier_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks more than three standard deviations from the mean, overall and within the group."""
    panel = collapsed_panel(spark, data_dir)
    return profile.zscore_outliers(panel, double_columns(panel), "ppg_item", "week_start")


def covariance_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty most strongly correlated pairs of panel variables, with covariance."""
    panel = read_table(spark, data_dir, "media_panel")
    return profile.covariance_top_pairs(panel, double_columns(panel), 50)


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every panel variable with units sold, per group and overall."""
    panel = collapsed_panel(spark, data_dir)
    return profile.target_correlation(panel, double_columns(panel, exclude=["units_sold"]), "units_sold", "ppg_item")


def data_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric share, missing cells, duplicate rows and duplicate columns of the raw panel."""
    return profile.data_health(read_table(spark, data_dir, "media_panel"))


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-sigma, interquartile-fence and infinite counts per panel variable."""
    panel = read_table(spark, data_dir, "media_panel")
    return profile.outlier_summary(panel, double_columns(panel))


def time_series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals of sales, price and media per category."""
    panel = collapsed_panel(spark, data_dir)
    out = profile.time_series_profile(panel, "category", "week_start", "ppg_item",
                                      ["units_sold", "sales_dollars"] + MEDIA, ["avg_price"])
    return out.select("category", "month", "n_groups", "units_sold", "sales_dollars", "avg_price", *MEDIA)


def register_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the raw panel as the managed table 'mix_panel_weekly' and read it back by name."""
    return register_and_read(read_table(spark, data_dir, "media_panel"), "mix panel weekly")


# ---------------------------------------------------------------------------
# Composite jobs


def mix_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel plus seasonality and trend, profiled, outlier-flagged and correlated with units sold.

    The outlier and correlation tables are written beside the returned numeric profile.
    """
    panel = collapsed_panel(spark, data_dir)
    panel = timeseries.seasonality_index(panel, "units_sold", "week_start")
    panel = timeseries.trend_index(panel, ["ppg_item"], ["week_start"]).withColumn("trend", F.col("trend").cast("double"))
    out = output_path(spark, data_dir, "mix_exploration")
    staged = scratch_path(spark, data_dir, "mix_exploration_panel")
    panel.write.mode("overwrite").parquet(staged)
    panel = spark.read.parquet(staged)
    cols = double_columns(panel)
    profile.zscore_outliers(panel, cols, "ppg_item", "week_start").write.mode("overwrite").parquet(f"{out}/outliers")
    profile.target_correlation(panel, [c for c in cols if c != "units_sold"], "units_sold", "ppg_item") \
        .write.mode("overwrite").parquet(f"{out}/correlations")
    return profile.numeric_profile(panel, cols, "ppg_item", "week_start")


def _with_best_media(rows: DataFrame, choice: DataFrame) -> DataFrame:
    """Add ``<var>_best``: the adstock that ``choice`` names for the group, or the raw values."""
    pick = choice.groupBy("ppg_item").pivot("variable", MEDIA).agg(F.first("parameter"))
    pick = pick.select("ppg_item", *[F.col(v).alias(f"__p_{v}") for v in MEDIA])
    best = {}
    for v in MEDIA:
        e = F.when(F.col(f"__p_{v}") == 0, col(v))
        for h in ADSTOCK_HALF_LIVES:
            e = e.when(F.col(f"__p_{v}") == h, col(f"{v}_{h}_adstock"))
        best[f"{v}_best"] = e.otherwise(col(v))
    return rows.join(pick, "ppg_item", "left").withColumns(best).drop(*[f"__p_{v}" for v in MEDIA])


def mix_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap filling, adstocks, saturation curves of the adstocks and lags; best transform per group and variable.

    Returns the wide feature table, with ``<var>_best`` holding the chosen
    candidate's values; the choice table is written beside it.
    """
    panel = collapsed_panel(spark, data_dir)
    filled = timeseries.fill_gaps(panel, ["ppg_item"], ["week_start"], double_columns(panel))
    ad = _adstocked(filled)
    ad_cols = [f"{c}_{h}_adstock" for c in MEDIA for h in ADSTOCK_HALF_LIVES]
    betas = {f"{c}_{h}_adstock": MEDIA_BETAS[c] for c in MEDIA for h in ADSTOCK_HALF_LIVES}
    feats = timeseries.s_curve(ad, ["ppg_item"], ad_cols, betas)
    feats = timeseries.lag_features(feats, ["ppg_item"], ["week_start"], MEDIA, LAGS)
    corr = timeseries.grouped_correlations(ad, ["ppg_item"], "units_sold", _candidates())
    choice = timeseries.best_by_rank(corr, ["ppg_item", "variable"], "corr", "order")
    out = output_path(spark, data_dir, "mix_features")
    choice.write.mode("overwrite").parquet(f"{out}/choices")
    choice = spark.read.parquet(f"{out}/choices")
    return _with_best_media(feats, choice)


def fit_mix_model(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit log units on log inputs, with each group's media in the carry-over form that suits it best.

    Media forms, input ranges and the lasso are all chosen on the training weeks (the first
    four fifths). Inputs are scaled to those ranges, so one penalty treats them alike. Returns
    the complete rows with ``actual`` and ``predicted`` units, and the coefficients per scaled
    input (``beta``) and per log unit (``elasticity``; null for an input that never changes).
    """
    split = seq_split(panel, "week_start", 0.2)
    ad = _adstocked(split)
    corr = timeseries.grouped_correlations(ad.filter("split = 'train'"), ["ppg_item"], "units_sold", _candidates())
    best = _with_best_media(ad, timeseries.best_by_rank(corr, ["ppg_item", "variable"], "corr", "order"))
    source = {c: f"{c}_best" if c in MEDIA else c for c in LOG_COLUMNS}
    logs = best.select(*PANEL_KEYS, "split", *[log1p_safe(col(s)).alias(c) for c, s in source.items()])
    rows = cut_lineage(complete_rows(logs, LOG_COLUMNS))
    bounds = fit_minmax(rows.filter("split = 'train'"), MODEL_FEATURES)
    scaled = minmax(rows, bounds)
    folded = group_kfold(scaled.filter("split = 'train'"), "ppg_item", 5)
    fit, _, _ = lasso_cv_fit(folded, MODEL_FEATURES, "units_sold", "fold", LASSO_PENALTIES)
    predicted = scaled.select(*PANEL_KEYS, "split", F.expm1("units_sold").alias("actual"),
                              F.expm1(fit.predict_expr()).alias("predicted"))
    terms = [("global_intercept", float(fit.intercept), None)]
    for f, b in zip(fit.features, fit.coef):
        low, high = bounds[f]
        terms.append((f, float(b), float(b / (high - low)) if high > low else None))
    table = panel.sparkSession.createDataFrame(terms, "term string, beta double, elasticity double")
    return predicted, table


def mix_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the lasso mix model on transformed media and scaled inputs; report fit metrics per split.

    Coefficients and per-row predictions (back on the unit scale) are written beside the metrics.
    """
    predicted, coefficients = fit_mix_model(collapsed_panel(spark, data_dir))
    out = output_path(spark, data_dir, "mix_model")
    predicted.write.mode("overwrite").parquet(f"{out}/predictions")
    coefficients.write.mode("overwrite").parquet(f"{out}/coefficients")
    return regression_metrics(spark.read.parquet(f"{out}/predictions"), "actual", "predicted", "split",
                              p=len(MODEL_FEATURES))


def mix_attribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit and dollar contributions by period, channel ROI against spend, and response curves.

    The decomposition is written once and the three reports read it back; the
    ROI table is returned and the others are written beside it.
    """
    wide, labels = decomposition_wide(spark, data_dir)
    out = output_path(spark, data_dir, "mix_attribution")
    staged = scratch_path(spark, data_dir, "mix_decomposition")
    wide.write.mode("overwrite").parquet(staged)
    wide = spark.read.parquet(staged)
    attr.rollup_periods(wide, "ppg_item", "week_start", labels).write.mode("overwrite").parquet(f"{out}/rollup")
    attr.value_by_year(wide, "ppg_item", "week_start", "avg_price", labels).write.mode("overwrite").parquet(
        f"{out}/value")
    sales = attr.channel_sales(wide, "ppg_item", "week_start", "units_sold", "sales_dollars")
    spend = channel_spend(spark, data_dir)
    panel = collapsed_panel(spark, data_dir)
    fixed = _coefficients(spark, data_dir, panel).fixed
    betas = {v: fixed.get(v, 0.0) for v in MEDIA}
    attr.response_curves(sales, spend, betas).write.mode("overwrite").parquet(f"{out}/response_curves")
    return attr.channel_roi(sales, spend, "ppg_item")
