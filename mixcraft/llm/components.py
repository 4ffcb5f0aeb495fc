"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcraft.sources.scratch import cut_lineage


def connected(links: DataFrame) -> DataFrame:
    """Smallest node that each node reaches: columns ``node`` and ``component``.

    ``links`` has integer columns ``a`` and ``b``. In each step a node takes the
    smallest label among its neighbours and then its label's own label, which
    halves the way to the smallest node; it ends when no label changes. All
    steps are grouped minima and equi-joins, so no task gathers a component.
    """
    # a link of each node with itself brings its own label along
    both = cut_lineage(links.select("a", "b").union(links.select("b", "a")).union(links.selectExpr("a", "a"))
                       .union(links.selectExpr("b", "b")).toDF("node", "other").distinct())
    labels = cut_lineage(both.groupBy("node").agg(F.min("other").alias("label")))
    while True:
        lower = (both.join(labels.toDF("other", "seen"), "other").groupBy("node")
                 .agg(F.min("seen").alias("next"), F.max(F.when(F.col("other") == F.col("node"), F.col("seen"))).alias("label")))
        jump = labels.toDF("at", "beyond")
        after = cut_lineage(lower.join(jump, lower["next"] == jump["at"])
                            .select("node", F.least("next", "beyond").alias("next"), "label"))
        labels = after.select("node", F.col("next").alias("label"))
        if after.filter("next < label").isEmpty():
            return labels.withColumnRenamed("label", "component")
