"""How far the values of a new batch have moved from the rows a model was fitted on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixcraft.functions.columns import col

def drift_report(train: DataFrame, batch: DataFrame, numeric: Sequence[str], classes: Sequence[str] = (),
                 buckets: int = 200) -> DataFrame:
    """Missing shares of both sides and their distance, between 0 and 1, per column.

    Numeric columns take the largest gap between the two cumulative distributions
    (null if a side has no values); class columns half the summed share differences,
    null being a class of its own. Equal values are counted before anything is
    ordered. The running counts are then built within value ranges, with the sums of
    the ranges below added, so that no task holds all values of a column. More
    ``buckets`` make smaller ranges and never change the result.
    """
    items = F.array(
        *[F.struct(F.lit(c).alias("feature"), col(c).cast("double").alias("value"), F.lit(None).cast("string").alias("level"),
                   col(c).isNull().alias("missing")) for c in numeric],
        *[F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("value"), col(c).cast("string").alias("level"),
                   col(c).isNull().alias("missing")) for c in classes])
    long = (train.select(F.lit(1).alias("t"), F.explode(items).alias("i"))
            .union(batch.select(F.lit(0).alias("t"), F.explode(items).alias("i"))).select("t", (1 - F.col("t")).alias("b"), "i.*"))
    present = (~F.col("missing")).cast("int")
    edges = F.percentile_approx("value", F.array(*[F.lit(k / buckets) for k in range(1, buckets)]))
    # one row per column
    sides = long.groupBy("feature").agg(
        F.sum("t").alias("all_t"), F.sum("b").alias("all_b"), F.sum(F.col("t") * present).alias("n_t"),
        F.sum(F.col("b") * present).alias("n_b"), edges.alias("edges"))

    values = (long.filter("value is not null").groupBy("feature", "value").agg(F.sum("t").alias("t"), F.sum("b").alias("b"))
              .join(F.broadcast(sides.select("feature", "n_t", "n_b", "edges")), "feature")
              .withColumn("bucket", F.size(F.filter("edges", lambda e: e < F.col("value")))).drop("edges"))
    below = Window.partitionBy("feature").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = values.groupBy("feature", "bucket").agg(F.sum("t").alias("st"), F.sum("b").alias("sb")).select(
        "feature", "bucket", *[F.coalesce(F.sum(s).over(below), F.lit(0)).alias(o) for s, o in (("st", "below_t"), ("sb", "below_b"))])
    upto = Window.partitionBy("feature", "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    gap = F.abs(F.try_divide(F.col("below_t") + F.col("run_t"), "n_t") - F.try_divide(F.col("below_b") + F.col("run_b"), "n_b"))
    numeric_gaps = (values.withColumns({"run_t": F.sum("t").over(upto), "run_b": F.sum("b").over(upto)})
                    .join(F.broadcast(offsets), ["feature", "bucket"]).groupBy("feature").agg(F.max(gap).alias("distance")))

    share_gap = F.abs(F.try_divide("t", "all_t") - F.try_divide("b", "all_b"))
    class_gaps = (long.filter(F.col("feature").isin(list(classes))).groupBy("feature", "level")
                  .agg(F.sum("t").alias("t"), F.sum("b").alias("b"))
                  .join(F.broadcast(sides.select("feature", "all_t", "all_b")), "feature")
                  .groupBy("feature").agg((F.sum(share_gap) / 2).alias("distance")))
    return sides.join(numeric_gaps.union(class_gaps), "feature", "left").select(
        "feature", F.try_divide(F.col("all_t") - F.col("n_t"), "all_t").alias("train_missing"),
        F.try_divide(F.col("all_b") - F.col("n_b"), "all_b").alias("batch_missing"), "distance")
