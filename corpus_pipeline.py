"""From raw documents to a training mix of token ids.

Each stage takes what the one before it kept, decides, and applies its
decision. ``run`` writes every stage's result to the shared folder and reads it
back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcraft.llm import bpe, exact_copies, mixing, near_copies, quality
from mixcraft.llm.queries import KEEP_FROM
from mixcraft.plans.common import read_table
from mixcraft.sources.scratch import cut_lineage, shared_folder

#: Dropped keys up to which they are broadcast (8 bytes each); more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose key isn't in ``dropped``; the long texts stay in place while the list is short."""
    dropped = cut_lineage(dropped.select("doc_id"))
    return docs.join(F.broadcast(dropped) if dropped.count() <= BROADCAST_KEYS else dropped, "doc_id", "left_anti")


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scores = quality.quality_scores(docs, read_table(spark, data_dir, "labels"))
    return _without(docs, scores.filter(F.col("score") < KEEP_FROM)).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _without(docs, exact_copies.exact_copies(docs).filter("not kept")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word runs."""
    return _without(docs, near_copies.near_copies(docs).filter("not kept")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and thin out documents until the sources meet their weights."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document of the mix."""
    return bpe.encoded(docs).withColumn("n_tokens", F.size("ids"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the token ids of the mix."""
    docs, folder = read_table(spark, data_dir, "documents"), shared_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
