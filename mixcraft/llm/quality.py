"""A text quality classifier: random-indexing word vectors and a two-layer network.

Random indexing gives each word a few fixed random signs in a short vector; a
word's own vector is the sum of those of its neighbours. Words enter twice, as
themselves and as their shape (``Aa,`` for ``Hello,``), and a word that repeats
the one before it has a shape of its own. A document is the mean of its words'
vectors. The network is fitted on a bounded sample of labelled documents, and
its outputs are divided by a temperature that fits held-back rows best, so that
scores are probabilities. Fitting uses NumPy; all documents are scored by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcraft.llm.arrow import slices
from mixcraft.llm.word_hashes import Words, mixed
from mixcraft.sources.scratch import cut_lineage

#: Words and shapes share this many vectors of this many numbers, each with so many random signs.
BUCKETS, WIDTH, SIGNS = 4096, 64, 4
#: Labelled documents used for fitting, at most about.
SAMPLE = 20_000

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[97:123] = _SHAPE[128:] = 97
_SHAPE[65:91], _SHAPE[48:58], _SHAPE[9:14] = 65, 48, 32


def shapes(texts: pa.Array) -> pa.Array:
    """Texts with letters as ``a`` and ``A``, digits as ``0``, and runs of one sign shortened to one."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = _SHAPE[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]]
    keep = np.append(True, data[1:] != data[:-1])[:len(data)]
    starts = offsets[:-1] - offsets[0]
    keep[starts[starts < len(data)]] = True
    ends = np.concatenate([[0], np.cumsum(keep)])[offsets - offsets[0]]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[keep]))


def _units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of each word, and the buckets of the word and of its shape."""
    words, forms = Words(texts), Words(shapes(texts))
    form = forms.hash.copy()
    again = (words.hash[1:] == words.hash[:-1]) & (words.doc[1:] == words.doc[:-1])
    form[1:][again] = 7
    size = np.uint64(BUCKETS // 2)
    return words.doc, (words.hash % size).astype(np.int64), (mixed(form) % size + size).astype(np.int64)


def _index() -> tuple[np.ndarray, np.ndarray]:
    """The random places and signs of all buckets."""
    rng = np.random.default_rng(5)
    return rng.integers(0, WIDTH, (BUCKETS, SIGNS)), rng.choice([-1.0, 1.0], (BUCKETS, SIGNS))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of all buckets from the texts of ``docs``: summed signs of neighbouring words, scaled to length 1."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = _index()
        total = np.zeros(BUCKETS * WIDTH)
        for batch in slices(batches, "text"):
            doc, *units = _units(batch["text"])
            near = np.flatnonzero(doc[1:] == doc[:-1])
            for own in units:
                for other in units:
                    for a, b in ((near, near + 1), (near + 1, near)):
                        at = own[a][:, None] * WIDTH + places[other[b]]
                        total += np.bincount(at.ravel(), signs[other[b]].ravel(), BUCKETS * WIDTH)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": used, "value": total[used]})

    sums = (docs.select("text").mapInArrow(gather, "place long, value double")
            .groupBy("place").agg(F.sum("value").alias("value")).toArrow())
    vectors = np.zeros(BUCKETS * WIDTH)
    vectors[sums["place"].to_numpy()] = sums["value"].to_numpy()
    vectors = vectors.reshape(BUCKETS, WIDTH)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector and mean shape vector of each text, side by side; zeros without words."""
    doc, *units = _units(texts)
    count = np.maximum(np.bincount(doc, minlength=len(texts)), 1)[:, None]
    half, out = BUCKETS // 2, np.zeros((len(texts), 2 * WIDTH), np.float32)
    for i in range(0, len(texts), 256):
        a, b = np.searchsorted(doc, [i, i + 256])
        n = min(256, len(texts) - i)
        for k, unit in enumerate(units):
            used = np.bincount((doc[a:b] - i) * half + unit[a:b] - k * half, minlength=n * half).reshape(n, half)
            out[i:i + n, k * WIDTH:(k + 1) * WIDTH] = used.astype(np.float32) @ vectors[k * half:(k + 1) * half]
    return (out / count).astype(np.float32)


@dataclass
class Network:
    """Two layers and a temperature; ``score`` gives the probability of label 1."""

    mean: np.ndarray
    spread: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.spread @ self.w1 + self.b1) @ self.w2 + self.b2

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x).astype(float) / self.temperature, -40, 40)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 24, steps: int = 400, rate: float = 0.02,
                decay: float = 1e-3) -> Network:
    """Fit by Adam on nine tenths of the rows and set the temperature on the rest. One class alone gives its share."""
    rng = np.random.default_rng(3)
    flat = np.zeros(x.shape[1])
    if len(y) < 20 or y.min() == y.max():
        share = (y.sum() + 1) / (len(y) + 2)
        return Network(flat, flat + 1, np.zeros((x.shape[1], 1)), np.zeros(1), np.zeros(1), float(np.log(share / (1 - share))))
    held = rng.random(len(y)) < 0.1
    net = Network(x[~held].mean(0), x[~held].std(0) + 1e-3, rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)),
                  np.zeros(hidden), rng.normal(0, hidden ** -0.5, hidden), 0.0)
    z, t = (x[~held] - net.mean) / net.spread, y[~held]
    weights = [net.w1, net.b1, net.w2, np.zeros(1)]
    m, v = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        w1, b1, w2, b2 = weights
        h = np.tanh(z @ w1 + b1)
        error = (1 / (1 + np.exp(-np.clip(h @ w2 + b2, -40, 40))) - t) / len(t)
        back = error[:, None] * w2 * (1 - h ** 2)
        for i, g in enumerate((z.T @ back + decay * w1, back.sum(0), h.T @ error + decay * w2, error.sum(keepdims=True))):
            m[i], v[i] = 0.9 * m[i] + 0.1 * g, 0.999 * v[i] + 0.001 * g ** 2
            weights[i] = weights[i] - rate * (m[i] / (1 - 0.9 ** step)) / (np.sqrt(v[i] / (1 - 0.999 ** step)) + 1e-8)
    net.w1, net.b1, net.w2, net.b2 = *weights[:3], float(weights[3][0])
    if held.any():
        logit, grid = net.logits(x[held]), np.geomspace(0.25, 8, 60)
        loss = [np.logaddexp(0, np.where(y[held] == 1, -logit, logit) / g).mean() for g in grid]
        net.temperature = float(grid[int(np.argmin(loss))])
    return net


def quality_scores(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "quality", sample: int = SAMPLE) -> DataFrame:
    """Probability that each whole text is of label 1: columns ``key`` and ``score``, one row per input row.

    ``labels`` has the key and a label of 0 or 1 (others and nulls are left
    out). About ``sample`` labelled rows, chosen by a hash of the key, are used
    for fitting; only texts enter a score. Null and empty texts are scored as
    texts without words. With no usable labels every score is 0.5.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    known = labels.filter(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("double").alias("label"))
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("key", F.lit(11)), F.lit(1 << 30)) < int(share * (1 << 30)))
    # the sample is bounded, so its keys fit a broadcast and its texts one small table
    taught = cut_lineage(rows.join(F.broadcast(chosen), "key").select("key", "label", "text"))
    vectors = word_vectors(taught)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x = pooled(batch["text"], vectors)
            yield pa.RecordBatch.from_arrays([batch["key"], batch["label"], pa.array([r.tobytes() for r in x], pa.binary())],
                                             ["key", "label", "x"])

    kind = rows.schema["key"].dataType.simpleString()
    table = taught.mapInArrow(features, f"key {kind}, label double, x binary").orderBy("key", "label", "x").toArrow()
    x = np.frombuffer(b"".join(table["x"].to_pylist()), np.float32).reshape(-1, 2 * WIDTH)
    network = fit_network(x.astype(float), table["label"].to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(network.score(pooled(batch["text"], vectors)))],
                                             ["key", "score"])

    return rows.mapInArrow(score, f"key {kind}, score double").withColumnRenamed("key", key)
