"""Model evaluation tables: regression metrics, classification metrics, residual and share indices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixcraft.functions.columns import col


def adjusted_r2(r2: Column, n: Column, p: int) -> Column:
    """1 - (1 - R2)(n - 1)/(n - p - 1)."""
    return F.lit(1.0) - (F.lit(1.0) - r2) * F.try_divide(n - 1, n - F.lit(p) - 1)


def regression_metrics(df: DataFrame, y: str, yhat: str, subset: str, p: int,
                       subsets: Sequence[str] = ("train", "test"), full: str = "full",
                       no_adjusted: Sequence[str] = ("test",)) -> DataFrame:
    """n, RMSE, MAPE (rows with y != 0), WMAPE, R2 and adjusted R2 per subset and over all rows.

    One aggregate with grouping sets gives the subsets and the total.
    """
    e = col(yhat) - col(y)
    agg = df.groupingSets([[col(subset)], []], col(subset)).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("__mse"),
        F.avg(F.when(col(y) != 0, F.abs(e / col(y)))).alias("__mape"),
        F.try_divide(F.sum(F.abs(e)), F.sum(F.abs(col(y)))).alias("__wmape"),
        F.sum(e * e).alias("__sse"), (F.var_pop(col(y)) * F.count(col(y))).alias("__sst"))
    name = F.coalesce(col(subset), F.lit(full))
    r2 = F.lit(1.0) - F.try_divide(F.col("__sse"), F.col("__sst"))
    out = agg.select(name.alias("subset"), F.col("n").cast("bigint"), F.sqrt("__mse").alias("rmse"),
                     (F.col("__mape") * 100).alias("mape"), (F.col("__wmape") * 100).alias("wmape"), r2.alias("r2"))
    return out.withColumn("adj_r2", F.when(F.col("subset").isin(list(no_adjusted)), F.lit(None).cast("double"))
                          .otherwise(adjusted_r2(F.col("r2"), F.col("n"), p)))


def compare_regressions(df: DataFrame, y: str, predictions: Sequence[str], p: int) -> DataFrame:
    """Metrics for several prediction columns at once (one row per model)."""
    long = df.select(col(y), F.explode(F.array(*[F.struct(F.lit(c).alias("model"), col(c).alias("__yhat"))
                                                 for c in predictions])).alias("e")).select(col(y), "e.*")
    return regression_metrics(long, y, "__yhat", "model", p, subsets=tuple(predictions)).filter(
        F.col("subset") != "full").withColumnRenamed("subset", "model")


def auc_from_scores(df: DataFrame, label: str, score: str) -> float:
    """ROC AUC as P(score_pos > score_neg) with ties counting one half, exact.

    Uses ``BinaryClassificationMetrics`` without down-sampling, which sorts the
    distinct scores with a distributed range partitioning.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    ev = BinaryClassificationEvaluator(rawPredictionCol="__s", labelCol="__y", metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(df.select(col(score).cast("double").alias("__s"), col(label).cast("double").alias("__y"))))


def classification_report(df: DataFrame, label: str, prob: str, threshold: float = 0.5, margin: float = 0.0) -> DataFrame:
    """Confusion counts, accuracy, precision, recall, F1, log loss and ROC AUC in one row.

    The log loss holds probabilities at least ``margin`` away from 0 and 1; without
    a margin, one wrong row that the model was certain of makes it infinite.
    """
    y, p = col(label), col(prob)
    pred = (p > threshold).cast("int")
    held = F.least(F.greatest(p, F.lit(margin)), F.lit(1.0 - margin))
    sure = F.when(y == 1, held).when(y == 0, 1 - held)  # probability given to what came true
    agg = df.agg(
        F.count_if((pred == 1) & (y == 1)).alias("tp"), F.count_if((pred == 1) & (y == 0)).alias("fp"),
        F.count_if((pred == 0) & (y == 0)).alias("tn"), F.count_if((pred == 0) & (y == 1)).alias("fn"),
        F.avg(F.when(sure > 0, -F.ln(sure)).when(sure <= 0, F.lit(float("inf")))).alias("log_loss"))
    auc = auc_from_scores(df, label, prob)
    prec = F.try_divide(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn"))
    return agg.select(
        *[F.col(c).cast("bigint") for c in ("tp", "fp", "tn", "fn")],
        F.try_divide(F.col("tp") + F.col("tn"), F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias("accuracy"),
        prec.alias("precision"), rec.alias("recall"),
        F.try_divide(2 * prec * rec, prec + rec).alias("f1"), "log_loss", F.lit(auc).alias("roc_auc"))


def confusion_cell(y: Column, pred: Column) -> Column:
    return (F.when((y == 1) & (pred == 1), "TP").when((y == 0) & (pred == 1), "FP")
            .when((y == 0) & (pred == 0), "TN").otherwise("FN"))


def residual_flag(y: Column, yhat: Column, threshold: float = 0.3, relative: bool = True) -> Column:
    """'over' when yhat > y(1+t), 'under' when yhat < y(1-t), else 'within' (absolute: y +- t)."""
    if relative:
        hi, lo = y * (1 + threshold), y * (1 - threshold)
    else:
        hi, lo = y + threshold, y - threshold
    return F.when(yhat > hi, "over").when(yhat < lo, "under").otherwise("within")


def flag_counts(df: DataFrame, flag: str, flags: Sequence[str] = ("over", "under", "within")) -> DataFrame:
    """Count per flag, every flag present, with its percentage of rows."""
    counts = df.groupBy(col(flag).alias("flag")).agg(F.count(F.lit(1)).alias("__n"))
    all_flags = df.sparkSession.createDataFrame([(f,) for f in flags], "flag string")
    total = df.agg(F.count(F.lit(1)).alias("__tot"))
    return all_flags.join(counts, "flag", "left").crossJoin(total).select(
        "flag", F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("n"),
        F.try_divide(F.coalesce(F.col("__n"), F.lit(0)) * 100.0, F.col("__tot")).alias("pct"))


def share_index(df: DataFrame, level: str, cell: str, level_name: str | None = None,
                cell_name: str | None = None) -> DataFrame:
    """index = round_half_even(100 * P(level | cell) / P(level)) per level and cell with rows.

    Counts come from one grouped aggregate; the margins are windows over the
    (level x cell) count table, which is tiny.
    """
    counts = df.groupBy(col(level).alias("__l"), col(cell).alias("__c")).agg(F.count(F.lit(1)).alias("n"))
    in_cell = F.sum("n").over(Window.partitionBy("__c"))
    in_level = F.sum("n").over(Window.partitionBy("__l"))
    total = F.sum("n").over(Window.partitionBy())
    idx = F.bround(F.lit(100.0) * (F.col("n") / in_cell) / (in_level / total), 0).cast("bigint")
    return counts.select(F.col("__l").alias(level_name or level), F.col("__c").alias(cell_name or cell),
                         F.col("n").cast("bigint"), idx.alias("index"))


def class_histograms(df: DataFrame, label: str, value: str, bins: int = 20) -> DataFrame:
    """Histogram of ``value`` per class on one shared equal-width grid; rows without a value are in no bin."""
    df = df.filter(col(value).isNotNull())
    st = df.agg(F.min(col(value)).alias("__lo"), F.max(col(value)).alias("__hi"))
    w = (F.col("__hi") - F.col("__lo")) / F.lit(float(bins))
    b = F.when(w == 0, F.lit(1)).otherwise(F.least(F.floor((col(value) - F.col("__lo")) / w), F.lit(bins - 1)) + 1)
    t = df.crossJoin(F.broadcast(st)).withColumns({"__bin": b.cast("int"), "__w": w})
    agg = t.groupBy(col(label), "__bin").agg(F.count(F.lit(1)).alias("n"), F.first("__lo").alias("__lo"),
                                             F.first("__w").alias("__w"))
    low = F.col("__lo") + (F.col("__bin") - 1) * F.col("__w")
    return agg.select(col(label), F.col("__bin").alias("bin"), low.alias("bin_low"),
                      (low + F.col("__w")).alias("bin_high"), F.col("n").cast("bigint"))


def linear_shap(df: DataFrame, betas: Mapping[str, float], means: Mapping[str, float], split: str,
                test: str = "test") -> DataFrame:
    """Mean |beta_j (x_j - train mean)| over test rows per feature, ranked (ties by name)."""
    t = df.filter(col(split) == test)
    feats = list(betas)
    agg = t.agg(*[F.avg(F.abs(F.lit(float(betas[f])) * (col(f) - F.lit(float(means[f]))))).alias(f"s{i}")
                  for i, f in enumerate(feats)])
    items = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"s{i}").alias("mean_abs_shap"))
                      for i, f in enumerate(feats)])
    long = agg.select(F.explode(items).alias("e")).select("e.*")
    return long.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("mean_abs_shap").desc_nulls_last(), "feature")).cast("int"))
