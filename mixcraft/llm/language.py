"""Language identification by prediction by partial matching.

For each language a tree of byte contexts of up to three bytes holds how often
each byte followed. A text costs, under a language, the bits that an arithmetic
coder would need with these counts frozen: the longest known context predicts
the next byte, and a byte that it hasn't seen costs an escape and is left to
the next shorter context. The language of fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcraft.llm.arrow import slices

#: Documents per language that are used for learning, at most about.
SAMPLE = 2_000
ORDER = 3


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row of each byte, and the byte with the three before it in one number; spaces stand before a text."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]].astype(np.uint32)
    starts = offsets[:-1] - offsets[0]
    code = data.copy()
    for back in range(1, ORDER + 1):
        before = np.full(len(data), 32, np.uint32)
        before[back:] = data[:-back]
        for i in range(back):  # the first bytes of a text don't see the text before it
            at = starts[starts + i < offsets[1:] - offsets[0]] + i
            before[at] = 32
        code |= before << np.uint32(8 * back)
    return np.repeat(np.arange(len(texts)), np.diff(offsets)), code


class ContextTrees:
    """Counts of all languages by context length, and the code lengths that follow from them."""

    def __init__(self, code: np.ndarray, language: np.ndarray, count: np.ndarray, languages: int):
        self.languages, self.levels = languages, []
        for order in range(ORDER + 1):
            key = code & np.uint32((1 << 8 * (order + 1)) - 1)
            keys, at = np.unique(key, return_inverse=True)
            seen = np.zeros((len(keys) + 1, languages))  # the last row stands for bytes never seen here
            np.add.at(seen, (at, language), count)
            contexts, of = np.unique(keys >> np.uint32(8), return_inverse=True)
            total, kinds = (np.zeros((len(contexts) + 1, languages)) for _ in range(2))
            np.add.at(total, of, seen[:-1])
            np.add.at(kinds, of, seen[:-1] > 0)
            self.levels.append((keys, seen, contexts, total, kinds))

    def bits(self, code: np.ndarray) -> np.ndarray:
        """Code length of each byte in its context, a column per language."""
        cost = np.full((len(code), self.languages), 8.0)
        for order, (keys, seen, contexts, total, kinds) in enumerate(self.levels):
            key = code & np.uint32((1 << 8 * (order + 1)) - 1)
            n = seen[_place(keys, key)]
            here = _place(contexts, key >> np.uint32(8))
            all_, new = total[here], kinds[here]
            known = all_ > 0
            base = np.log2(np.where(known, all_ + new, 1))
            cost = np.where(n > 0, base - np.log2(np.maximum(n, 1)),
                            np.where(known, base - np.log2(np.maximum(new, 1)) + cost, cost))
        return cost


def _place(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Row of each wanted key, or the row after the last."""
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return np.where(keys[at] == wanted, at, len(keys)) if len(keys) else np.zeros(len(wanted), int)


def learn(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          sample: int = SAMPLE) -> tuple[list[str], ContextTrees]:
    """Context trees from about ``sample`` whole documents per language, chosen by a hash of the key."""
    known = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r["lang"]: r["n"] for r in known.groupBy(F.col(lang).alias("lang")).agg(F.count("*").alias("n")).collect()}
    names = sorted(counts)
    share = F.lit(0)
    for name in names:
        share = F.when(F.col(lang) == name, int(min(1.0, sample / counts[name]) * (1 << 30))).otherwise(share)
    chosen = known.filter(F.pmod(F.xxhash64(key, F.lit(23)), F.lit(1 << 30)) < share)
    number = {name: i for i, name in enumerate(names)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            row, code = grams(batch["text"])
            own = np.array([number[x] for x in batch["lang"].to_pylist()], np.int64)[row]
            both, n = np.unique(own << 32 | code.astype(np.int64), return_counts=True)
            yield pa.RecordBatch.from_pydict({"gram": both, "n": n})

    table = (chosen.select(F.lower(text).alias("text"), F.col(lang).alias("lang"))
             .mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow())
    gram = table["gram"].to_numpy()
    return names, ContextTrees((gram & 0xFFFFFFFF).astype(np.uint32), gram >> 32, table["n"].to_numpy(), len(names))


def languages(docs: DataFrame, model: tuple[list[str], ContextTrees], key: str = "doc_id",
              text: str = "text") -> DataFrame:
    """Language of every whole text: ``key``, ``lang_pred`` and ``score``, one row per input row.

    ``score`` is the probability of the language if all learned ones are as
    likely beforehand. Texts that are null or have no letters are ``und`` with
    score 0, as is everything if no language was learned. Case is ignored.
    """
    names, trees = model
    rows = docs.select(F.col(key).alias("key"), F.lower(text).alias("text"),
                       F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("letters"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            row, code = grams(batch["text"])
            which, distinct = pd.factorize(code)
            bits = trees.bits(distinct)
            total = np.stack([np.bincount(row, bits[which, i], len(batch)) for i in range(len(names))], axis=1)
            best = total.argmin(1)
            score = 1 / np.exp2(np.maximum(total.min(1, keepdims=True) - total, -1000)).sum(1)
            fine = batch["letters"].to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array([names[i] if ok else "und" for i, ok in zip(best, fine)], pa.string()),
                 pa.array(np.where(fine, score, 0.0))], ["key", "lang_pred", "score"])

    if not names:
        return rows.select(F.col("key").alias(key), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(judge, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)
