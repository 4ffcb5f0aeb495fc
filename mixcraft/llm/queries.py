"""The corpus jobs: each operator over its whole table, reduced to comparable columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcraft.llm import exact_copies as copies
from mixcraft.llm import near_copies as near
from mixcraft.llm import bpe, language, mixing, neighbours, quality, repeats, target_sampling, token_files, url_rules
from mixcraft.llm import manifest as merkle
from mixcraft.plans.common import read_table
from mixcraft.sources.scratch import shared_folder

#: Quality score from which a document is kept.
KEEP_FROM = 0.3
#: Hosts and paths whose pages are blocked or let through.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have equal texts, and which one of each group stays."""
    return copies.exact_copies(read_table(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document gives to a mix that weighs its sources 1, 2, 3 in turn."""
    return mixing.mix_plan(read_table(spark, data_dir, "documents"))


def encode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document by the word vocabulary and decode it again; digests of both results."""
    docs = read_table(spark, data_dir, "documents")
    return (bpe.decoded(bpe.encoded(docs))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def write_and_read_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files with id 2 after each, read them back and check-sum each document."""
    folder = shared_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), folder, end_id=2)
    return (token_files.read_token_files(spark, folder)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document holds too."""
    return (repeats.without_repeats(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents share at least 80% of their word pairs, directly or through others."""
    return near.near_copies(read_table(spark, data_dir, "documents"), shingle=2)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"))


def fold(key: str, parts: int) -> Column:
    """Fold of a document, from the CRC-32 of its key written as text."""
    return F.crc32(F.col(key).cast("string")) % parts


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = quality.quality_scores(docs, labels.filter(fold("doc_id", 5) != 0))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    found = language.languages(docs, language.learn(docs.filter(fold("doc_id", 4) != 2)))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the address rules block or let through."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judged_urls(read_table(spark, data_dir, "pages"), rules)


def draw_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, by preference those that use words as the benchmark texts do."""
    return target_sampling.draw_like(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), longest=1)


def prove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hash tree over all documents, checked against copies of which a fifth have their capitals lowered."""
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    lowered = merkle.row_digest(*map(F.col, fields[:-1]), url_rules.lower_ascii(F.col("text")))
    proven = merkle.manifest(read_table(spark, data_dir, "documents"), fields,
                             carry={"altered": F.when(fold("doc_id", 5) == 0, lowered)})
    return (proven.withColumn("folded_root", merkle.folded(F.coalesce("altered", "leaf"), F.col("proof")))
            .select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
