"""Samples and train/test splits.

Assignments come from a seeded hash of each row's key, never from a driver-side
random stream, so they are repeatable, survive task retries and do not depend
on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixcraft.functions.columns import col
from mixcraft.functions.hashing import seeded_unit


def sample_rows(df: DataFrame, row_id: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample: each row (repeats included) is kept independently with probability ``fraction``.

    ``row_id`` names columns that identify a row, such as its file and place, and are dropped. The draw
    depends on them and the seed only, not on how the input is split into tasks.
    """
    return df.filter(seeded_unit(seed, *[col(c) for c in row_id]) < F.lit(float(fraction))).drop(*row_id)


def random_split(df: DataFrame, key: Sequence[str], test_size: float = 0.2, seed: int = 42,
                 name: str = "split") -> DataFrame:
    """'test' with probability ``test_size`` from the seed and the row key only, else 'train'."""
    u = seeded_unit(seed, *[col(k) for k in key])
    return df.withColumn(name, F.when(u < F.lit(float(test_size)), "test").otherwise("train"))


def sequential_split(df: DataFrame, time: str, test_size: float = 0.2, name: str = "split") -> DataFrame:
    """The last ceil(test_size * p) of the p distinct periods are 'test', the same cut for every group.

    The window runs over the distinct periods only (bounded by the calendar), which are broadcast back.
    """
    periods = df.select(col(time).alias("__t")).distinct()
    ranked = periods.select(
        "__t", F.row_number().over(Window.orderBy(F.col("__t").desc())).alias("__rn"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("__p"))
    cut = ranked.select("__t", F.when(F.col("__rn") <= F.ceil(F.col("__p") * F.lit(float(test_size))), "test")
                        .otherwise("train").alias(name))
    return df.join(F.broadcast(cut), col(time) == F.col("__t"), "left").drop("__t")


def stratified_split(df: DataFrame, stratum: Column, key: Sequence[str], test_size: float = 0.2,
                     seed: int = 42, name: str = "split", n_buckets: int = 4096,
                     broadcast_counts: bool = False) -> DataFrame:
    """Exactly round(test_size * n) 'test' rows in every stratum of n rows, chosen at random.

    Rows are ordered inside a stratum by a seeded hash u of their key, which
    identifies a row, and the first ones are 'test'. Only the last of them has to
    be found: u is cut into ``n_buckets`` ranges, their counts tell which range
    holds it, and only that range is ranked. All rows are then compared with it
    where they are, so full rows are neither sorted nor moved for the split. Null
    strata form one stratum of their own. Pass ``broadcast_counts`` when the
    number of strata is known to be small.
    """
    u = seeded_unit(seed, *[col(k) for k in key])
    tagged = df.withColumns({"__s": stratum, "__b": F.floor(u * F.lit(n_buckets)).cast("int"),
                             "__o": F.struct(u.alias("u"), *[col(k).alias(f"k{i}") for i, k in enumerate(key)])})
    per_s = Window.partitionBy("__s")
    before = F.coalesce(F.sum("__n").over(per_s.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    target = F.round(F.sum("__n").over(per_s) * F.lit(float(test_size)))
    last = (tagged.groupBy("__s", "__b").agg(F.count(F.lit(1)).alias("__n"))
            .select(F.col("__s").alias("__cs"), F.col("__b").alias("__cb"), "__n", (target - before).alias("__place"))
            .filter("__place between 1 and __n"))
    if broadcast_counts:
        last = F.broadcast(last)  # one row per stratum; else the rows may be sent, if their file is small
    ranked = tagged.select("__s", "__b", "__o").join(
        last, F.col("__s").eqNullSafe(F.col("__cs")) & (F.col("__b") == F.col("__cb")))
    cuts = (ranked.withColumn("__r", F.row_number().over(Window.partitionBy("__s", "__b").orderBy("__o")))
            .filter("__r = __place").select("__cs", F.col("__o").alias("__cut")))
    out = tagged.join(F.broadcast(cuts) if broadcast_counts else cuts, F.col("__s").eqNullSafe(F.col("__cs")), "left")
    return out.withColumn(name, F.when(F.col("__o") <= F.col("__cut"), "test").otherwise("train")).drop(
        "__s", "__b", "__o", "__cs", "__cut")


def kfold(df: DataFrame, key: Sequence[str], k: int, seed: int = 42, name: str = "fold") -> DataFrame:
    """Random fold id 0..k-1 from the seeded key hash."""
    u = seeded_unit(seed, *[col(c) for c in key])
    return df.withColumn(name, F.least(F.floor(u * F.lit(k)), F.lit(k - 1)).cast("int"))


def group_kfold(df: DataFrame, group: str, k: int, name: str = "fold") -> DataFrame:
    """Fold id 0..k-1 per group (each group wholly in one fold), dealt round-robin by group order."""
    groups = df.select(col(group).alias("__g")).distinct()
    dealt = groups.select("__g", F.pmod(F.row_number().over(Window.orderBy("__g")) - 1, F.lit(k))
                          .cast("int").alias(name))
    # One row per group: adaptive execution broadcasts it when it is small.
    return df.join(dealt, col(group).eqNullSafe(F.col("__g")), "left").drop("__g")


def ceil_share(n: int, share: float) -> int:
    return int(math.ceil(n * share))
