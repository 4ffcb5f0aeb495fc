"""Document-quality jobs: a logistic classifier of the quality label and its diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcraft.functions.bins import bin_from_edges
from mixcraft.operators.evaluate import class_histograms as histograms, classification_report as report
from mixcraft.operators.evaluate import confusion_cell, share_index
from mixcraft.operators.features import quantile_edges, woe_table
from mixcraft.operators.logistic import logit, probability
from mixcraft.operators.profile import level_densities
from mixcraft.plans.common import read_table


def labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels inner-joined to documents (length, language and source only; the text is not read)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "n_chars", "lang", "source")
    return read_table(spark, data_dir, "labels").select("doc_id", "quality").join(docs, "doc_id")


def logit_design(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """log_chars = ln(1 + n_chars) and one indicator per language except the alphabetically first.

    Rows without a language, a label or a length of 0 or more cannot enter the likelihood and are dropped.
    """
    df = labelled_documents(spark, data_dir).filter("lang IS NOT NULL AND n_chars >= 0 AND quality IS NOT NULL")
    langs = [r[0] for r in df.select("lang").distinct().orderBy("lang").collect()]
    ind = {f"lang_{v}": (F.col("lang") == F.lit(v)).cast("double") for v in langs[1:]}
    design = df.withColumn("log_chars", F.log1p(F.col("n_chars").cast("double"))).withColumns(ind)
    return design, ["log_chars"] + list(ind)


def logit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression of quality on length and language, with standard errors.

    A language whose documents are all good or all bad keeps its row, with a bias-reduced value.
    """
    design, feats = logit_design(spark, data_dir)
    rows, _ = logit(design, feats, "quality")
    return spark.createDataFrame([(r["term"], r["beta"], r["std_error"], r["z"], r["p_value"]) for r in rows],
                                 "term string, beta double, std_error double, z double, p_value double")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the logit fit with the fitted probability ``p`` of quality 1 and the class at 0.5."""
    design, feats = logit_design(spark, data_dir)
    _, fit = logit(design, feats, "quality")
    return design.withColumn("p", probability(fit)).withColumn("predicted", (F.col("p") > 0.5).cast("int"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy, precision, recall, F1, log loss and ROC AUC at threshold 0.5."""
    return report(scored_documents(spark, data_dir), "quality", "p", 0.5)


def confusion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over-representation of each source in each confusion cell."""
    s = scored_documents(spark, data_dir).withColumn("cell", confusion_cell(F.col("quality"), F.col("predicted")))
    return share_index(s, "source", "cell")


def confusion_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """How document length is distributed within each confusion cell."""
    s = scored_documents(spark, data_dir)
    return level_densities(s, confusion_cell(F.col("quality"), F.col("predicted")), ["n_chars"]).select(
        F.col("level").alias("cell"), "grid_index", "x", "n", "density")


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document-length histogram per quality class on one 20-bin grid."""
    return histograms(labelled_documents(spark, data_dir), "quality", "n_chars", 20)


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of evidence per level and information value of language and source."""
    df = labelled_documents(spark, data_dir)
    parts = []
    for feat in ("lang", "source"):
        t = woe_table(df, F.col(feat), "quality").withColumn("feature", F.lit(feat))
        parts.append(t)
    long = parts[0].unionByName(parts[1])
    iv = long.groupBy("feature").agg(F.sum("iv_part").alias("iv"))
    return long.join(iv, "feature").select("feature", "level", "n0", "n1", "woe", "iv_part", "iv")


def woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document length replaced by the weight of evidence of its decile bin."""
    df = labelled_documents(spark, data_dir)
    edges = quantile_edges(df, "n_chars", 10)
    binned = df.withColumn("bin", bin_from_edges(F.col("n_chars").cast("double"),
                                                 F.array(*[F.lit(float(e)) for e in edges])))
    table = woe_table(binned, F.col("bin"), "quality").select(F.col("level").alias("bin"), "woe")
    return binned.join(F.broadcast(table), "bin", "left").select("doc_id", F.col("bin").cast("int"), "woe")
