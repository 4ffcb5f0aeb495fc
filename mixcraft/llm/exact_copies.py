"""Exact duplicates by content-defined chunk recipes.

A text is cut where its own content says so (after the first sentence or line
end past a minimum length), so equal passages give equal chunks wherever they
stand. Chunks are reduced to 64-bit identifiers, and one pass over the
distinct chunks proves which identifiers stand for a single chunk. From then
on a document is its *recipe*, the ordered list of chunk identifiers; grouping
and joining move recipes of a few hundred bytes, never long texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixcraft.llm.words import squeezed
from mixcraft.sources.scratch import cut_lineage

#: A chunk ends at the first sentence mark or blank-separated bar after 512 characters, or at 4,096 characters.
CHUNK = r"(?s).{512,4095}?[.!?|;](?= |$)|.{1,4096}"


def recipes(docs: DataFrame, key: str = "doc_id", text: str = "text",
            fingerprint: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per document: its key, its recipe and the SHA-256 of its squeezed text.

    A chunk's identifier is its 64-bit fingerprint. Where two different chunks
    share a fingerprint, their SHA-256 is added to tell them apart; the list of
    such fingerprints is what chance leaves (a few hundred among 10^11 chunks).
    """
    chunks = (docs.select(squeezed(text).alias("_norm"))
              .select(F.explode(F.regexp_extract_all("_norm", F.lit(CHUNK), F.lit(0))).alias("_chunk")))
    shared = (chunks.groupBy("_chunk").agg(F.lit(1).alias("_one"))
              .groupBy(fingerprint(F.col("_chunk")).alias("_fp")).agg(F.count("*").alias("_n"))
              .filter("_n > 1"))
    unproven = F.array(*[F.lit(r["_fp"]).cast("long") for r in shared.select("_fp").toLocalIterator()])

    def identifier(chunk: Column) -> Column:
        fp = fingerprint(chunk).cast("long")
        return F.struct(fp.alias("fp"), F.when(F.array_contains(unproven, fp), F.sha2(chunk, 256)).alias("sha"))

    return (docs.select(F.col(key).alias("_key"), squeezed(text).alias("_norm"))
            .select("_key", F.transform(F.regexp_extract_all("_norm", F.lit(CHUNK), F.lit(0)), identifier)
                    .alias("recipe"), F.sha2("_norm", 256).alias("text_sha256")))


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 fingerprint: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Group documents whose texts are equal up to the length and kind of blank runs.

    Returns one row per input row: the key column, ``keep_id`` (smallest key of
    the group), ``group_size`` (rows of the group), ``kept`` (is this the row
    that stays) and ``text_sha256``. Null and empty texts form one group, apart
    from a text of blanks only, which squeezes to one space. Rows that repeat a
    key all count in ``group_size``; a row without a key stays only if no row of
    its group has one. Other columns are ignored; an empty table
    gives an empty result.
    """
    listed = cut_lineage(recipes(docs, key, text, fingerprint))
    groups = (listed.groupBy("recipe").agg(F.min("_key").alias("keep_id"), F.count("*").alias("group_size"))
              .filter("group_size > 1"))
    one = F.col("keep_id").isNull()
    return (listed.join(groups, "recipe", "left")
            .select(F.col("_key").alias(key), F.when(one, F.col("_key")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.when(one, 1).otherwise(F.col("group_size")).cast("long").alias("group_size"),
                    (one | F.col("_key").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256"))
