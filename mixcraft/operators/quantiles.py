"""Exact quantiles (linear interpolation) of any number of rows, columns and groups in one sort.

Spark's ``percentile`` merges all distinct values of a group in one task. Here
all values are sorted once by group and value across the cluster; the row
counts of each group in each partition say where the wanted positions lie, and
a join on the position picks their values. The number of jobs depends on
neither groups, columns nor levels, and equal values are spread over partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixcraft.functions.columns import col
from mixcraft.sources.scratch import cut_lineage

# monotonically_increasing_id holds the partition above this bit and the row's place in it below.
PARTITION_BIT = 33


def grouped_quantiles(df: DataFrame, keys: Sequence[str], value: Column, probs: Sequence[float],
                      name: str = "__q") -> DataFrame:
    """Exact percentiles per group as ``(keys..., name array<double>)``, one row per group with values.

    Null and NaN values are ignored; null keys form groups of their own.
    """
    value = value.cast("double")
    rows = (df.select(F.struct(*[col(k).alias(k) for k in keys]).alias("key"), value.alias("v"))
            .filter(F.col("v").isNotNull() & ~F.isnan("v")))
    place = F.monotonically_increasing_id()
    # the input place only spreads equal values over partitions
    ranked = cut_lineage(rows.withColumn("tie", place).orderBy("key", "v", "tie").select("key", "v", place.alias("at")))

    group = Window.partitionBy("key")
    spans = (ranked.groupBy("key", F.shiftright("at", PARTITION_BIT).alias("part"))
             .agg(F.min("at").alias("start"), F.count("*").alias("n"))
             .withColumns({"total": F.sum("n").over(group), "below": F.sum("n").over(group.orderBy("part")) - F.col("n")}))
    levels = F.array(*[F.lit(float(p)) for p in probs])

    def position(p: Column) -> Column:
        return (F.col("total") - 1) * p

    ranks = F.array_union(F.transform(levels, lambda p: F.floor(position(p))),
                          F.transform(levels, lambda p: F.ceil(position(p))))
    wanted = (spans.select("*", F.explode(ranks).alias("rank"))
              .filter((F.col("rank") >= F.col("below")) & (F.col("rank") < F.col("below") + F.col("n")))
              .select("key", "total", "rank", (F.col("start") + F.col("rank") - F.col("below")).alias("at")))
    found = (wanted.join(ranked.select("at", "v"), "at").groupBy("key", "total")
             .agg(F.map_from_entries(F.collect_list(F.struct("rank", "v"))).alias("values")))

    def interpolated(p: Column) -> Column:
        at = position(p)
        low, high = F.col("values")[F.floor(at)], F.col("values")[F.ceil(at)]
        return F.when(low == high, low).otherwise((F.ceil(at) - at) * low + (at - F.floor(at)) * high)

    return found.select("key.*", F.transform(levels, interpolated).alias(name))


def exact_quantiles(df: DataFrame, columns: Mapping[str, Column] | Sequence[str],
                    probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Exact percentiles of several columns; ``columns`` maps names to expressions (or lists column names).

    A column without values has ``None`` at every level.
    """
    exprs = dict(columns) if isinstance(columns, Mapping) else {c: col(c) for c in columns}
    if not exprs:
        return {}
    cells = F.array(*[F.struct(F.lit(c).alias("column"), e.cast("double").alias("value")) for c, e in exprs.items()])
    long = df.select(F.inline(cells))
    found = {r["column"]: r["__q"] for r in grouped_quantiles(long, ["column"], F.col("value"), probs).collect()}
    return {c: found.get(c, [None] * len(probs)) for c in exprs}
