"""Near-duplicate documents by SetSketch registers.

A document is its set of word shingles. Every shingle is the source of a stream
of exponentially distributed arrival times, each at a random register, and a
register keeps the exponent of the earliest arrival of any shingle. Registers
of two sets agree with a probability close to their Jaccard similarity and are
merged by a maximum. Documents that agree on a band of registers are
candidates; a joint likelihood over all registers and the exact set sizes drops
most of the rest, and the full sets decide.

Documents with equal sets are one *class* throughout, and a band's bucket is
first compared with its hub only. What a bucket holds of parts that are not
connected by then is compared in blocks, by an index of their full sets inside
a task, so no table ever holds all pairs of a group, and no connection is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixcraft.llm.arrow import joined, slices
from mixcraft.llm.components import connected
from mixcraft.llm.word_hashes import Words, mixed, runs_hash
from mixcraft.sources.scratch import cut_lineage

#: 48 bands of 6 registers find a pair of similarity 0.8 but for 5 in 10 million.
BANDS, BAND_ROWS = 48, 6
REGISTERS = BANDS * BAND_ROWS
#: Registers hold exponents of this base; the closer to 1, the closer to plain minima.
BASE = 1.02
LOWEST = 1 << 15
#: Shingles of all documents of a block, about (8 bytes each).
BLOCK_SHINGLES = 400_000


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted: (number per text, hashes in a row).

    A to Z count as lower case. A text of fewer words than ``size`` has one
    shingle, all its words; one without words has none.
    """
    words = Words(texts, fold_case=True)
    runs = runs_hash(words.hash, size)
    whole = words.doc[:len(runs)] == words.doc[size - 1:size - 1 + len(runs)]
    doc, value = words.doc[:len(runs)][whole], runs[whole]
    first = np.concatenate([[0], np.cumsum(words.count)])
    short = np.flatnonzero((words.count > 0) & (words.count < size))
    if len(short):
        one = [runs_hash(words.hash[first[i]:first[i + 1]], int(words.count[i]))[0] for i in short]
        doc, value = np.concatenate([doc, short]), np.concatenate([value, np.array(one, np.uint64)])
    order = np.argsort(value)
    order = order[np.argsort(doc[order], kind="stable")]
    doc, value = doc[order], value[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])
    return np.bincount(doc[new], minlength=len(texts)), value[new]


def registers(counts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """SetSketch registers (rows of ``REGISTERS`` int32) of sets given as in ``shingle_sets``.

    Arrival times are drawn up to a horizon at which nearly every register of
    the set has one; registers still empty keep 0, the truncation.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    horizon = (np.log(REGISTERS) + 4) / np.maximum(counts, 1)
    earliest = np.full(len(counts) * REGISTERS, np.inf)
    state, time = values.copy(), np.zeros(len(values))
    while len(state):
        state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
        time -= np.log1p((state >> np.uint64(11)) * -(2.0 ** -53)) / REGISTERS
        live = time < horizon[owner]
        state, time, owner = state[live], time[live], owner[live]
        place = (mixed(state ^ np.uint64(0xD1B54A32D192ED03)) >> np.uint64(32)) % np.uint64(REGISTERS)
        np.minimum.at(earliest, owner * REGISTERS + place.astype(np.int64), time)
    exponent = np.floor(1 - np.log(np.where(np.isfinite(earliest), earliest, 1)) / np.log(BASE)) + LOWEST
    return np.where(np.isfinite(earliest), np.maximum(exponent, 1), 0).astype(np.int32).reshape(-1, REGISTERS)


def similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of register rows, given the exact sizes of their sets.

    For each similarity on a grid, the chances that a register of ``a`` is
    larger, smaller or equal follow from the sizes; the counts of the three
    events over all registers choose the best.
    """
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    equal = a.shape[1] - more - less
    u, v = size_a / (size_a + size_b), size_b / (size_a + size_b)
    grid = np.linspace(0, 1, 101)[None, :-1] * np.minimum(u / v, v / u)[:, None]

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)

    up, down = chance(u[:, None] - v[:, None] * grid), chance(v[:, None] - u[:, None] * grid)
    fit = more * np.log(up) + less * np.log(down) + equal * np.log(np.maximum(1 - up - down, 1e-12))
    return grid[np.arange(len(grid)), fit.argmax(1)]


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in slices(batches, "text"):
            counts, values = shingle_sets(batch["text"], size)
            rows, ends = registers(counts, values), np.cumsum(counts)
            sets = [xxhash.xxh3_128_digest(values[e - n:e]) for e, n in zip(ends, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(counts, pa.int64()), pa.array(sets, pa.binary()),
                 pa.array([r.tobytes() for r in rows.astype(np.uint16)], pa.binary())],
                ["doc", "n", "same", "registers"])

    return docs.mapInArrow(sketch, "doc long, n long, same binary, registers binary")


def _band_rows(classes: DataFrame) -> DataFrame:
    """One row for each class and band: the bucket it falls in."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mixed(np.arange(1, REGISTERS + 1, dtype=np.uint64)).reshape(BANDS, BAND_ROWS) | np.uint64(1)
        for batch in batches:
            if batch.num_rows:
                rows = np.frombuffer(b"".join(batch["registers"].to_pylist()), np.uint16).astype(np.uint64)
                bucket = mixed((mixed(rows.reshape(-1, BANDS, BAND_ROWS)) * factors).sum(2)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket.ravel()), *(batch[c].take(pa.array(np.repeat(np.arange(len(batch)), BANDS)))
                                                 for c in ("doc", "n"))], ["bucket", "doc", "n"])

    return classes.select("doc", "n", "registers").mapInArrow(cut, "bucket long, doc long, n long")


def _likely(pairs: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """Keep the pairs (a, b) whose registers don't rule out a similarity of ``least``."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, REGISTERS)
                        for c in ("ra", "rb"))
                sizes = [batch[c].to_numpy().astype(float) for c in ("na", "nb")]
                # five standard errors of the estimate at the threshold
                slack = 5 * np.sqrt(least * (1 - least) / REGISTERS)
                fits = pa.array(similarity(a, b, *sizes) >= least - slack)
                yield batch.select(["a", "b"]).filter(fits)

    side = classes.select("doc", "n", "registers")
    both = (pairs.join(side.toDF("a", "na", "ra"), "a").join(side.toDF("b", "nb", "rb"), "b")
            .select("a", "b", "na", "nb", "ra", "rb"))
    return both.mapInArrow(judge, "a long, b long")


def _full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The whole shingle sets of the documents listed in ``wanted``."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts, values = shingle_sets(batch["text"], size)
            ends = np.cumsum(counts)
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array([values[e - n:e].tobytes() for e, n in zip(ends, counts)], pa.binary())],
                ["doc", "shingles"])

    return docs.join(wanted.select("doc").distinct(), "doc", "left_semi").mapInArrow(sets, "doc long, shingles binary")


def _verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Keep the pairs whose full shingle sets have 100 * intersection >= percent * union."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = []
            for x, y in zip(batch["sa"], batch["sb"]):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                fits.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(fits, pa.bool_()))

    full = _full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc")), size)
    return (pairs.join(full.toDF("a", "sa"), "a").join(full.toDF("b", "sb"), "b").select("a", "b", "sa", "sb")
            .mapInArrow(compare, "a long, b long"))


def links_between(left: list[int], right: list[int], part: np.ndarray, sets: list[np.ndarray],
                  percent: int) -> list[tuple[int, int]]:
    """Parts that a link joins, among the rows ``left`` and ``right``; parts that are joined already are left out."""
    now, found = part.copy(), []
    sizes = np.array([len(sets[j]) for j in right])
    values = np.concatenate([sets[j] for j in right])
    order = np.argsort(values, kind="stable")
    owner = np.repeat(np.arange(len(right)), sizes)[order]
    keys, starts, lengths = np.unique(values[order], return_index=True, return_counts=True)
    rows = np.array(right)
    for i in left:
        at = np.minimum(np.searchsorted(keys, sets[i]), len(keys) - 1)
        at = at[keys[at] == sets[i]]
        both = np.bincount(joined(starts[at], lengths[at], owner), minlength=len(right))
        fits = 100 * both >= percent * (len(sets[i]) + sizes - both)
        for j in rows[fits & (now[rows] != now[i])]:
            if now[j] != now[i]:
                found.append((int(part[i]), int(part[j])))
                now[now == now[j]] = now[i]
    return found


def _meetings(rest: DataFrame) -> DataFrame:
    """Documents of each meeting: columns ``meeting``, ``doc``, ``n`` and ``part``.

    All documents of a bucket go to the same meeting. Buckets that share parts
    mostly name the same one, the smallest part around, so that a document
    rarely goes to several.
    """
    seats = rest.select("bucket", "part").distinct()
    near = seats.groupBy("bucket").agg(F.min("part").alias("low"))
    around = seats.join(near, "bucket").groupBy("part").agg(F.min("low").alias("low"))
    meeting = rest.join(around, "part").groupBy("bucket").agg(F.min("low").alias("meeting"))
    return rest.join(meeting, "bucket").select("meeting", "doc", "n", "part").distinct()


def _parts_joined(rest: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between the parts that share a bucket, from rows (bucket, doc, n, part).

    The documents of a meeting are dealt into blocks of bounded content, apart
    by set size, and every two blocks whose sizes allow a link are compared
    inside one group. So a document moves once per pair of blocks, not once per
    pair of documents.
    """
    # sets whose sizes lie two levels apart can't reach the similarity
    level = F.floor(F.log("n") / F.lit(float(np.log(100 / percent) + 1e-9))).cast("int")
    members = cut_lineage(_meetings(rest).withColumn("level", level))
    # a few numbers per meeting: how many blocks each level has, and with which others each block is compared
    levels = (members.groupBy("meeting", "level").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
              .groupBy("meeting").agg(F.map_from_entries(F.collect_list(F.struct("level", "blocks"))).alias("size")))
    placed = members.join(levels, "meeting").withColumn(
        "block", F.pmod(F.xxhash64("doc"), F.col("size")[F.col("level")]).cast("int"))

    def blocks_of(at: Column) -> Column:
        n = F.coalesce(F.try_element_at("size", at), F.lit(0))
        return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))

    def tile(low: Column, i: Column, high: Column, j: Column, side: int) -> Column:
        return F.struct(F.struct(low.alias("low"), i.alias("i"), high.alias("high"), j.alias("j")).alias("tile"), F.lit(side).alias("side"))

    level, block = F.col("level"), F.col("block")
    own = F.transform(blocks_of(level), lambda j: F.when(j == block, tile(level, block, level, j, 3))
                      .when(j > block, tile(level, block, level, j, 1)).otherwise(tile(level, j, level, block, 2)))
    above = F.transform(blocks_of(level + 1), lambda j: tile(level, block, level + 1, j, 1))
    below = F.transform(blocks_of(level - 1), lambda j: tile(level - 1, j, level, block, 2))
    rows = (placed.withColumn("tiles", F.concat(own, above, below)).join(_full_sets(docs, members, size), "doc")
            .select("meeting", "part", "shingles", F.inline("tiles")))

    def compare(table: pa.Table) -> pa.Table:
        side, part = (table[c].to_numpy() for c in ("side", "part"))
        found = []
        if (side & 1).any() and (side & 2).any() and (part != part[0]).any():
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
            found = links_between(np.flatnonzero(side & 1).tolist(), np.flatnonzero(side & 2).tolist(), part, sets, percent)
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return rows.groupBy("meeting", "tile").applyInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5,
                percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    Two documents are linked if 100 * intersection >= ``percent`` * union of
    their sets of ``shingle``-word runs, A to Z read as lower case. Returns one
    row per input row: key, ``n_shingles``, ``component_id`` (smallest key of
    the group) and ``kept`` (is this that document). Texts without words are
    linked with nothing; shorter texts have one shingle, all their words. Keys
    are unique integers; other columns are ignored.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    sketched = cut_lineage(_sketches(rows, shingle))
    # documents with equal sets are represented by the smallest key
    heads = sketched.filter("n > 0").groupBy("same").agg(F.min("doc").alias("head"))
    classes = cut_lineage(sketched.join(heads, (sketched["doc"] == heads["head"])).select("doc", "n", "registers"))
    shared = _band_rows(classes)
    hubs = shared.groupBy("bucket").agg(F.min(F.struct("doc", "n")).alias("hub"), F.max("doc").alias("last"))
    buckets = cut_lineage(shared.join(hubs.filter("hub.doc < last").select("bucket", "hub"), "bucket"))

    def close(a, b):  # sizes alone rule out the rest
        return (100 * F.least(a, b) >= percent * F.greatest(a, b))

    def links(pairs: DataFrame) -> DataFrame:
        candidates = cut_lineage(_likely(pairs.distinct(), classes, percent / 100))
        return cut_lineage(_verified(candidates, rows, shingle, percent))

    first = links(buckets.filter((F.col("hub.doc") < F.col("doc")) & close(F.col("hub.n"), F.col("n")))
                  .select(F.col("hub.doc").alias("a"), F.col("doc").alias("b")))
    groups = connected(first)
    # what a bucket holds of groups that aren't connected yet
    member = (buckets.join(groups.toDF("doc", "found"), "doc", "left")
              .select("bucket", "doc", "n", F.coalesce("found", "doc").alias("part")))
    mixed_buckets = (member.groupBy("bucket").agg(F.min("part").alias("x"), F.max("part").alias("y"))
                     .filter("x < y").select("bucket"))
    rest = cut_lineage(member.join(mixed_buckets, "bucket", "left_semi"))
    across = connected(cut_lineage(_parts_joined(rest, rows, shingle, percent)))
    final = (heads.join(groups.toDF("head", "part"), "head", "left").withColumn("part", F.coalesce("part", "head"))
             .join(across.toDF("part", "component"), "part", "left")
             .select("same", F.coalesce("component", "part").alias("component")))
    return (sketched.join(final, "same", "left")
            .select(F.col("doc").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "doc").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))
