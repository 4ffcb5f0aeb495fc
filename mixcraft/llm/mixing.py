"""Mixing sources to target weights.

The mix has as many words as the corpus. Each source's share follows its
weight, but no source is repeated more than a set number of times; what such a
source cannot take is shared among the others by weight. The rate
``target / source size`` then says how often each document appears: ``floor``
of it for certain, plus one more copy with the probability of its fraction,
drawn from a seeded hash of the document key, so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixcraft.functions.columns import col as column
from mixcraft.llm.words import word_count
from mixcraft.sources.scratch import cut_lineage

#: Sources up to which the rate table is broadcast (about 100 bytes each).
BROADCAST_SOURCES = 50_000
#: Parts that a source's documents are dealt to when the rate table is too large to broadcast.
SALTS = 64


def source_targets(sizes: DataFrame, cap: float = 3.0) -> DataFrame:
    """Targets per source from rows (source, source_size, weight): columns ``target`` and ``rate`` are added.

    Filling all sources in proportion to weight until each meets its cap has a
    closed form: with sources in order of ``cap * size / weight``, the first
    ones end at their caps and the rest share what remains by weight. The
    window runs over one row per source. A source without words gets nothing.
    """
    full = F.lit(float(cap)) * F.col("source_size")
    order = Window.orderBy("_level", "source").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    ranked = (sizes.withColumn("_full", full).withColumn("_level", F.col("_full") / F.col("weight"))
              .withColumn("_all", F.sum("source_size").over(everything).cast("double"))
              .withColumn("_left", F.col("_all") - F.sum("_full").over(order) + F.col("_full"))
              .withColumn("_weights", F.sum("weight").over(everything) - F.sum("weight").over(order) + F.col("weight"))
              .withColumn("_share", F.col("_left") / F.col("_weights")))
    # the fill level is the share at the first source that it doesn't fill
    level = F.min(F.when(F.col("_level") >= F.col("_share"), F.struct("_level", "source", "_share"))).over(everything)
    return (ranked.withColumn("_fill", level["_share"])
            .withColumn("target", F.least(F.col("_full"), F.coalesce(F.col("_fill"), F.col("_level")) * F.col("weight")))
            .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
            .select("source", "source_size", "weight", "target", "rate"))


def cycled_weights(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, in code point order with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                   (place % len(weights) + 1).cast("int")))


def mix_plan(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
             weights: DataFrame | None = None, cap: float = 3.0, seed: int = 17) -> DataFrame:
    """How often each document appears in the mix.

    ``weights`` has columns ``source`` and ``weight`` (positive); without it the
    sources weigh 1, 2, 3 in turn. Returns one row per input row: the key,
    ``size`` (words), ``source_size``, ``target`` (words of its source in the
    mix), ``rate``, ``copies`` and ``taken`` (size times copies). A null source
    is a source of its own; null and empty texts have size 0; sources absent
    from ``weights`` take no part. Rows that repeat a key get the same draw.
    """
    return (_planned(docs.select(F.col(key).alias("_key"), F.col(source).alias("source"), word_count(text).alias("size")),
                     weights, cap, seed)
            .select(F.col("_key").alias(key), "size", "source_size", "target", "rate", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                    weights: DataFrame | None = None, cap: float = 3.0, seed: int = 17) -> DataFrame:
    """The mix itself: each document as often as ``mix_plan`` says, with the columns of ``docs``, whatever their names."""
    sized = docs.select(F.col(key).alias("_key"), F.col(source).alias("source"), word_count(text).alias("size"),
                        F.struct(*map(column, docs.columns)).alias("_row"))
    return (_planned(sized, weights, cap, seed).filter("copies > 0")
            .select("_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy"))
            .select("_row.*"))


def _planned(sized: DataFrame, weights: DataFrame | None, cap: float, seed: int) -> DataFrame:
    """Add rates and copies to rows with ``_key``, ``source`` and ``size``."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        weighted = cycled_weights(totals)
    else:
        given = weights.select(F.col("source").alias("_s"), F.col("weight").cast("double").alias("weight"))
        weighted = totals.join(given, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    rates = cut_lineage(source_targets(weighted, cap))
    draw = F.pmod(F.xxhash64(F.col("_key"), F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    whole = F.floor("rate")
    copies = (whole + F.when(draw < F.col("rate") - whole, 1).otherwise(0)).cast("long")
    return _with_rates(sized, rates).withColumn("copies", F.coalesce(copies, F.lit(0)))


def _with_rates(sized: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach each row's source rates without gathering a large source in one task."""
    right = rates.drop("weight").withColumnRenamed("source", "_s")
    same = F.col("source").eqNullSafe(F.col("_s"))
    if rates.count() <= BROADCAST_SOURCES:
        return sized.join(F.broadcast(right), same, "left")
    salt: Column = F.pmod(F.xxhash64("_key"), F.lit(SALTS))
    spread = right.withColumn("_salt_r", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).cast("long"))
    return sized.withColumn("_salt", salt).join(spread, same & (F.col("_salt") == F.col("_salt_r")), "left")
