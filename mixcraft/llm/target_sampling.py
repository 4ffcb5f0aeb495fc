"""Drawing the documents that are most like a target text collection.

Importance resampling on hashed word runs: each bucket of features weighs as
much as it is more frequent in the target than in the corpus, a document weighs
the sum over its features, and Gumbel noise on that weight turns taking the
highest scores into drawing without replacement.

Texts are handled as UTF-8 bytes. One table of 256 bytes lowers A to Z and
blanks every separator, ``split`` gives the words, and the CRC-32 of a run of
words is continued from that of the run without its last word.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcraft.llm.positions import numbered
from mixcraft.sources.scratch import cut_lineage

#: Letters, digits and all bytes beyond ASCII stay; A to Z are lowered; the rest separates words.
LETTERS = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: Bytes of one text that are split at once; a longer text is cut between words.
PIECE_BYTES = 1 << 20


def word_lists(text: bytes, piece: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """The words of a text in order, a bounded number at a time."""
    at = 0
    while at < len(text):
        end = at + piece
        while end < len(text) and LETTERS[text[end]] != 32:  # on to the next separator
            end += 1
        yield text[at:end].translate(LETTERS).split()
        at = end


def feature_codes(text: bytes, longest: int) -> Iterator[tuple[int, list[int]]]:
    """For each list of words: its length, and the CRC-32 of every run of 1 to ``longest`` words that ends in it."""
    before: list[bytes] = []
    for words in word_lists(text):
        both = before + words
        codes = list(map(crc32, both))
        found = codes[len(before):]
        for n in range(1, longest):
            codes = list(map(crc32, [b" " + w for w in both[n:]], codes))
            found += codes[max(0, len(before) - n):]
        yield len(words), found
        before = both[len(both) - longest + 1:] if longest > 1 else []


def bucket_counts(docs: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch[0].cast(pa.binary()):
                for _, codes in feature_codes(value.as_py() or b"", longest):
                    tally = Counter(codes)
                    np.add.at(total, np.fromiter(tally, np.int64, len(tally)) % buckets,
                              np.fromiter(tally.values(), np.int64, len(tally)))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    sums = (docs.select(F.col(text)).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())  # at most one row per bucket
    counts = np.zeros(buckets, np.int64)
    counts[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    s, t, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n))))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(key: object, seed: int) -> int:
    """Gumbel noise in thousandths, rounded down, from a hash of the seed and the key."""
    h = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def draw_like(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text",
              percent: int = 10, least_words: int = 20, longest: int = 2, buckets: int = 10_000,
              seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, the likelier the more like ``target``.

    Features are runs of 1 to ``longest`` words. Returns one row per input row:
    key, ``n_features``, ``weight``, ``score`` (weight plus noise) and ``rank``,
    1 for the highest score and null for documents that aren't drawn; ties go
    to the smaller key. Null and empty texts have no features and weight 0. Rows
    that repeat a key share its noise and are ranked one by one. An empty
    target or table is allowed; other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, target_text, longest, buckets))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for k, value in zip(batch["key"].to_pylist(), batch["text"].cast(pa.binary())):
                words = features = weight = 0
                for n, codes in feature_codes(value.as_py() or b"", longest):
                    words, features = words + n, features + len(codes)
                    weight += int(gains[np.array(codes, np.int64) % buckets].sum())
                out.append((words, features, weight, weight + noise(k, seed)))
            columns = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch["key"], *(pa.array(c, pa.int64()) for c in columns)],
                                             ["key", "words", "n_features", "weight", "score"])

    kind = rows.schema["key"].dataType.simpleString()
    scored = cut_lineage(rows.mapInArrow(score, f"key {kind}, words long, n_features long, weight long, score long"))
    able = F.coalesce(F.col("words") >= least_words, F.lit(False))
    drawn = scored.filter(able).count() * percent // 100
    ranked = numbered(scored.filter(able), [F.col("score").desc(), F.col("key").asc()], into="rank")
    rank = F.when(F.col("rank") < drawn, F.col("rank") + 1)
    return (ranked.withColumn("rank", rank).unionByName(scored.filter(~able).withColumn("rank", F.lit(None).cast("long")))
            .select(F.col("key").alias(key), "n_features", "weight", "score", "rank"))
