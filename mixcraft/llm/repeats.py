"""Removal of long passages that an earlier document holds too, by seed and extend.

Seeds are winnowed: of the 12-word runs in each window of 50 words, the one of
smallest hash. Equal windows have equal seeds, so only documents that meet on a
seed can share a passage. Neighbouring windows with one seed form a *reach*,
the stretch over which that seed can be extended both ways. Where all reaches
of a seed agree, one comparison settles all their windows; where they differ,
a passage ends inside, and its windows are compared one by one to find how far
it extends. Every comparison is a grouped minimum of document keys, so a
passage in a million documents costs no more per copy than one in two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcraft.llm.arrow import joined, slices
from mixcraft.llm.word_hashes import BASE, INVERSE, Words, mixed, powers, runs_hash
from mixcraft.sources.scratch import cut_lineage

SEED_WORDS = 12


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all whole windows, and the seed of each."""
    k = min(SEED_WORDS, window)
    low, width = runs_hash(words.hash, k), 1
    span = window - k + 1
    while width < span:  # sliding minimum by doubling
        step = min(width, span - width)
        low = np.minimum(low[:-step], low[step:]) if len(low) > step else low[:0]
        width += step
    first = np.flatnonzero(words.doc[:len(low)] == words.doc[window - 1:window - 1 + len(low)])
    return first, low[first]


def _reaches(texts: pa.Array, window: int):
    """Row, seed, content hash, first word (within its text) and window count of every reach."""
    words = Words(texts)
    first, seed = _windows(words, window)
    if not len(first):
        return None
    new = np.concatenate([[True], (np.diff(first) != 1) | (seed[1:] != seed[:-1])])
    begin = first[new]
    count = np.diff(np.append(np.flatnonzero(new), len(first)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hash * powers(BASE, len(words.hash)))])
    content = mixed((sums[begin + count + window - 1] - sums[begin]) * powers(INVERSE, len(sums))[begin]
                    + count.astype(np.uint64))
    offset = np.concatenate([[0], np.cumsum(words.count)])
    return words.doc[begin], seed[new].view(np.int64), content.view(np.int64), begin - offset[words.doc[begin]], count


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """Stretches of words that also start in a document of smaller key: ``key``, ``mark``, ``first`` and ``words``.

    ``mark`` is a hash of the text, which tells rows of one key apart. A stretch is reported in parts that may overlap or touch. Null texts have
    no words. The texts are taken as they are, not as removal would leave them.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.xxhash64(text).alias("mark"), F.col(text).alias("text"))

    def reaches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = _reaches(batch["text"], window)
            if found:
                row, seed, content, first, count = found
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seed), pa.array(content), *(batch[c].take(pa.array(row)) for c in ("doc", "mark")),
                     pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32))],
                    ["seed", "content", "doc", "mark", "first", "n"])

    all_reaches = rows.mapInArrow(reaches, "seed long, content long, doc long, mark long, first int, n int")
    shared = (all_reaches.groupBy("seed").agg(F.min("doc").alias("a"), F.max("doc").alias("b"))
              .filter("a < b").select("seed"))
    met = cut_lineage(all_reaches.join(shared, "seed"))
    # documents of smaller key that hold the whole reach, and seeds whose reaches differ somewhere
    earliest = met.groupBy("content").agg(F.min("doc").alias("source"), F.max("doc").alias("b")).filter("source < b")
    open_seeds = (met.groupBy("seed").agg(F.min("content").alias("a"), F.max("content").alias("b"))
                  .filter("a != b").select("seed", F.lit(True).alias("open")))
    judged = met.join(earliest.select("content", "source"), "content", "left").join(open_seeds, "seed", "left")
    whole = F.col("source") < F.col("doc")
    settled = judged.filter(whole).select("doc", "mark", "first", (F.col("n") + window - 1).alias("words"))
    # only the earliest holder of a reach needs to compare its single windows
    detail = (judged.filter(F.col("open") & F.coalesce(~whole, F.lit(True))).groupBy("doc", "mark")
              .agg(F.collect_list(F.struct("first", "n")).alias("parts")))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            batch = batch.filter(batch["parts"].is_valid())
            words = Words(batch["text"])
            hashes = runs_hash(words.hash, window)
            offset = np.concatenate([[0], np.cumsum(words.count)])
            parts = batch["parts"]
            of = np.repeat(np.arange(len(batch)), np.diff(parts.offsets.to_numpy()))
            flat = parts.flatten()
            begin, n = (flat.field(i).to_numpy().astype(np.int64) for i in (0, 1))
            place = joined(begin + offset[of], n, np.arange(len(words.hash)))
            row = np.repeat(of, n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[place].view(np.int64)), *(batch[c].take(pa.array(row)) for c in ("doc", "mark")),
                 pa.array((place - offset[row]).astype(np.int32))], ["window", "doc", "mark", "first"])

    # a left join, as the removal joins the texts too: Spark then deals them out only once
    single = rows.join(detail, ["doc", "mark"], "left").mapInArrow(windows, "window long, doc long, mark long, first int")
    sources = single.groupBy("window").agg(F.min("doc").alias("source"), F.max("doc").alias("b")).filter("source < b")
    extended = (single.join(sources, "window").filter("source < doc")
                .select("doc", "mark", "first", F.lit(window).alias("words")))
    return settled.union(extended).withColumnRenamed("doc", key)


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """Remove each word that lies in a window of words which also starts in a document of smaller key.

    Returns one row per input row: key, ``n_words``, ``n_removed`` and ``kept``,
    the remaining words joined by one space (empty for null texts). Repeats
    within one document stay, as do rows that share a key. Keys are integers.
    """
    spans = (repeated_passages(docs, key, text, window).groupBy(F.col(key).alias("doc"), "mark")
             .agg(F.collect_list(F.struct("first", "words")).alias("parts")))
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.xxhash64(text).alias("mark"), F.col(text).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch["text"])
            offset = np.concatenate([[0], np.cumsum(words.count)])
            parts = batch["parts"]
            of = np.repeat(np.arange(len(batch)), np.diff(parts.offsets.to_numpy()))
            flat = parts.flatten()
            begin, n = (flat.field(i).to_numpy().astype(np.int64) for i in (0, 1))
            depth = (np.bincount(begin + offset[of], minlength=len(words.hash) + 1)
                     - np.bincount(begin + offset[of] + n, minlength=len(words.hash) + 1))
            stay = np.cumsum(depth)[:-1] == 0
            start, length, doc = words.start[stay], (words.end - words.start)[stay] + 1, words.doc[stay]
            # each word is copied with the byte after it, which becomes the space between words
            padded = np.append(words.data, np.uint8(32))
            out = joined(start, length, padded)
            ends = np.cumsum(length)
            out[ends - 1] = 32
            last = np.append(doc[1:] != doc[:-1], True)[:len(doc)]
            keep = np.ones(len(out), bool)
            keep[ends[last] - 1] = False
            sizes = np.bincount(doc, weights=length, minlength=len(batch)).astype(np.int64)
            sizes -= sizes > 0
            texts = pa.LargeStringArray.from_buffers(len(batch), pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)])),
                                                     pa.py_buffer(out[keep]))
            removed = words.count - np.bincount(doc, minlength=len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(words.count), pa.array(removed),
                                              texts.cast(pa.string())], ["doc", "n_words", "n_removed", "kept"])

    return (rows.join(spans, ["doc", "mark"], "left")
            .mapInArrow(cut, "doc long, n_words long, n_removed long, kept string").withColumnRenamed("doc", key))
