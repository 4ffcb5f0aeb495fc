"""Bayesian regression in which every group has coefficients of its own, drawn towards shared ones.

y = sum_j (b_j + u_gj) x_j + noise, with b_j ~ N(0, prior_sd), u_gj ~ N(0, t_j)
and half-normal priors of scale 1 on the spreads t_j and the noise s. Given
the spreads, everything else is normal and follows from each group's sums of
products, so only the spreads need sampling: their posterior is climbed by
Newton steps, then covered by weighted draws. Each step weighs many spreads at
once in one pass over the table of group sums, of which only totals per draw
reach the driver, however many groups there are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcraft.functions.columns import col
from mixcraft.operators.models import complete_rows
from mixcraft.sources.scratch import cut_lineage

#: Draws per round, and how many equally weighted ones must be left of them.
DRAWS, ENOUGH = 4000, 800
#: Draws weighed at once, so that their matrices stay in the processor's cache.
BLOCK = 250


def group_sums(df: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """Per group: row count ``n`` and the upper triangle of the Gram matrix of ``columns``, row by row, as ``sums``."""
    pairs = [F.sum(col(a) * col(b)) for i, a in enumerate(columns) for b in columns[i:]]
    return df.groupBy(col(group).alias("group")).agg(F.count("*").alias("n"), F.array(*pairs).alias("sums"))


def _grams(batch: pa.RecordBatch, size: int) -> np.ndarray:
    """Gram matrices of all groups of a batch."""
    out = np.zeros((batch.num_rows, size, size))
    i, j = np.triu_indices(size)
    out[:, i, j] = out[:, j, i] = batch["sums"].flatten().to_numpy().reshape(batch.num_rows, -1)
    return out


def _weighed(gram: np.ndarray, spread: np.ndarray, noise: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A group's precision matrix of [inputs, target] for each draw, by the last axis, and its log determinant but for the noise.

    The spreads enter the group's covariance one input at a time, each by a rank-one
    update of all draws at once.
    """
    total, logdet = gram[:, :, None] / noise, np.zeros(len(noise))
    for j, variance in enumerate(spread ** 2):
        row = total[j].copy()
        grown = 1 + variance * row[j]
        total -= row[:, None] * (row * (variance / grown))
        total[j] = total[:, j] = row / grown  # the same values, without cancellation
        logdet += np.log(grown)
    return total, logdet


def _totals(stats: DataFrame, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each draw (log spreads, log noise): the groups' summed precision matrix of [inputs, target], and log determinant."""
    p = draws.shape[1] - 1
    upper = np.triu_indices(p + 1)
    names = [f"v{i}" for i in range(len(upper[0]) + 1)]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spread, noise = np.exp(draws[:, :p]).T, np.exp(2 * draws[:, p])
        total, logdet = np.zeros((p + 1, p + 1, len(draws))), np.zeros(len(draws))
        for batch in batches:
            grams, rows = _grams(batch, p + 1), batch["n"].to_numpy()
            for at in range(0, len(draws), BLOCK):
                block = slice(at, at + BLOCK)
                for gram in grams:
                    own, grown = _weighed(gram, spread[:, block], noise[block])
                    total[:, :, block] += own
                    logdet[block] += grown
            logdet += rows.sum() * 2 * draws[:, p]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(draws))), *map(pa.array, total[upper]), pa.array(logdet)],
                                         ["i", *names])

    sums = (stats.mapInArrow(weigh, "i long, " + ", ".join(f"{c} double" for c in names))
            .groupBy("i").agg(*[F.sum(c).alias(c) for c in names]).toArrow().sort_by("i"))
    flat = np.column_stack([sums[c].to_numpy() for c in names])
    total = np.zeros((len(draws), p + 1, p + 1))
    total[:, upper[0], upper[1]] = total[:, upper[1], upper[0]] = flat[:, :-1]
    return total, flat[:, -1]


def _shared(total: np.ndarray, prior_sd: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Precision, mean and covariance of the shared coefficients for each draw."""
    p = total.shape[1] - 1
    precision = total[:, :p, :p] + np.eye(p) / prior_sd ** 2
    cov = np.linalg.inv(precision)
    return precision, (cov @ total[:, :p, p:])[:, :, 0], cov


def _log_density(stats: DataFrame, draws: np.ndarray, prior_sd: float) -> tuple[np.ndarray, np.ndarray]:
    """Log posterior density of each draw, up to a constant, and the totals it rests on."""
    total, logdet = _totals(stats, draws)
    precision, mean, _ = _shared(total, prior_sd)
    fit = np.einsum("mi,mi->m", mean, total[:, :-1, -1]) - total[:, -1, -1]
    prior = (draws - np.exp(2 * draws) / 2).sum(axis=1)  # half-normal, on the log scale
    return (fit - logdet - np.linalg.slogdet(precision)[1]) / 2 + prior, total


def _peak(stats: DataFrame, start: np.ndarray, prior_sd: float, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Highest point of the density and the covariance of the normal curve that touches it there.

    Every round tries several step lengths, and takes the slopes and curvature
    around each of them, in one pass.
    """
    k, h = len(start), 1e-2
    unit = np.eye(k) * h
    pairs = [(i, j) for i in range(k) for j in range(i)]
    around = np.vstack([np.zeros(k), unit, -unit, *[unit[i] + unit[j] for i, j in pairs]])
    centres, best = start[None], -np.inf
    for _ in range(rounds):
        value, _ = _log_density(stats, (centres[:, None] + around[None]).reshape(-1, k), prior_sd)
        value = value.reshape(len(centres), -1)
        top = int(np.argmax(value[:, 0]))
        gain, best = value[top, 0] - best, value[top, 0]
        at, f = centres[top], value[top]
        up, down = f[1:k + 1], f[k + 1:2 * k + 1]
        slope, curve = (up - down) / (2 * h), np.diag((up + down - 2 * f[0]) / h ** 2)
        for (i, j), both in zip(pairs, f[2 * k + 1:]):
            curve[i, j] = curve[j, i] = (both - up[i] - up[j] + f[0]) / h ** 2
        size, axes = np.linalg.eigh(-curve)
        cov = axes / np.maximum(np.abs(size), 0.05) @ axes.T
        if gain < 1e-4:
            break
        step = cov @ slope
        step /= max(1.0, np.abs(step).max() / 2)
        centres = np.vstack([at, at + np.array([1, 0.5, 0.2, 0.05])[:, None] * step])
    return at, cov


def _proposal(draws: np.ndarray, centre: np.ndarray, root: np.ndarray, freedom: int) -> np.ndarray:
    """Log density of each draw under a t distribution, up to a constant."""
    z = np.linalg.solve(root, (draws - centre).T)
    return -(freedom + len(centre)) / 2 * np.log1p((z ** 2).sum(axis=0) / freedom) - np.log(np.diag(root)).sum()


def spreads(stats: DataFrame, start: np.ndarray, prior_sd: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weighted draws from the posterior of (log spreads, log noise): draws, weights and totals.

    Every round adds draws from a better proposal. All of them count, weighed against the
    mixture of all proposals: where many spreads may be zero, no single round is enough.
    """
    rng = np.random.default_rng(8)
    centre, cov = _peak(stats, start, prior_sd)
    k, freedom = len(start), 6
    draws, value, total = np.empty((0, k)), np.empty(0), np.empty((0, k, k))
    proposals = []
    for _ in range(24):
        root = np.linalg.cholesky(cov * 1.2)
        proposals.append((centre, root))
        z = rng.standard_normal((DRAWS, k)) / np.sqrt(rng.chisquare(freedom, (DRAWS, 1)) / freedom)
        new = centre + z @ root.T
        new_value, new_total = _log_density(stats, new, prior_sd)
        draws, value, total = np.vstack([draws, new]), np.append(value, new_value), np.concatenate([total, new_total])
        weight = value - np.logaddexp.reduce([_proposal(draws, *p, freedom) for p in proposals])
        weight = np.exp(weight - weight.max())
        weight /= weight.sum()
        if 1 / (weight ** 2).sum() >= ENOUGH:
            return draws, weight, total
        # no draw may dominate the next round's centre and spread
        soft = np.minimum(weight, np.sort(weight)[-50])
        soft /= soft.sum()
        centre = soft @ draws
        cov = (draws - centre).T @ ((draws - centre) * soft[:, None]) + 1e-6 * np.eye(k)
    raise RuntimeError("the spreads of the groups can't be sampled well enough")


def hierarchical_regression(df: DataFrame, group: str, features: Sequence[str], target: str,
                            prior_sd: float = 5.0) -> DataFrame:
    """Posterior ``posterior_mean`` and ``posterior_sd`` of each ``term``: shared (null ``group``) and of every group.

    Features are centred over all complete rows; the term ``global_intercept``
    is the level at these means. Rows with nulls are left out.
    """
    features, terms = list(features), ["global_intercept", *features]
    rows = complete_rows(df, [*features, target])
    means = rows.agg(*[F.avg(col(f)).alias(f) for f in features]).first()
    if means is None or means[0] is None:
        raise ValueError("no complete rows")
    centred = rows.select(col(group).alias("group"), F.lit(1.0).alias("one"), *[(col(f) - means[f]).alias(f) for f in features],
                          col(target).alias("_target"))
    # few bytes but long work per group: every core gets its share
    tasks = 2 * df.sparkSession.sparkContext.defaultParallelism
    stats = cut_lineage(group_sums(centred, "group", ["one", *features, "_target"]).repartition(tasks, "group"))
    p = len(terms)
    whole = stats.agg(F.sum("n"), *[F.sum(F.col("sums")[i]) for i in range((p + 1) * (p + 2) // 2)]).first()
    gram = np.zeros((p + 1, p + 1))
    gram[np.triu_indices(p + 1)] = whole[1:]
    gram = gram + np.triu(gram, 1).T
    rss = gram[p, p] - gram[:p, p] @ np.linalg.pinv(gram[:p, :p]) @ gram[:p, p]
    start = np.append(np.full(p, np.log(0.3)), np.log(max(rss / whole[0], 1e-12)) / 2)
    draws, weight, total = spreads(stats, start, prior_sd)

    _, mean, cov = _shared(total, prior_sd)
    shared = weight @ mean
    sd = np.sqrt(weight @ (np.diagonal(cov, axis1=1, axis2=2) + (mean - shared) ** 2))
    keep = np.searchsorted(np.cumsum(weight), (np.arange(1000) + 0.5) / 1000).clip(0, len(weight) - 1)
    draws, mean, cov = draws[keep], mean[keep], cov[keep]

    def effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spread, noise = np.exp(draws[:, :p]), np.exp(2 * draws[:, p])
        for batch in batches:
            centre, width = [], []
            for gram in _grams(batch, p + 1):
                inner = spread[:, :, None] * gram[:p, :p] * spread[:, None, :] + noise[:, None, None] * np.eye(p)
                pull = spread[:, :, None] * np.linalg.inv(inner) * spread[:, None, :]
                own = mean + np.einsum("mij,mj->mi", pull, gram[:p, p] - mean @ gram[:p, :p])
                left = np.eye(p) - pull @ gram[:p, :p]
                var = noise[:, None] * np.diagonal(pull, axis1=1, axis2=2) + np.einsum("mij,mjk,mik->mi", left, cov, left)
                centre.append(own.mean(axis=0))
                width.append(np.sqrt((var + (own - own.mean(axis=0)) ** 2).mean(axis=0)))
            if centre:
                yield pa.RecordBatch.from_arrays(
                    [batch["group"].take(pa.array(np.repeat(np.arange(len(batch)), p))), pa.array(terms * len(batch)),
                     pa.array(np.concatenate(centre)), pa.array(np.concatenate(width))],
                    ["group", "term", "posterior_mean", "posterior_sd"])

    kind = stats.schema["group"].dataType.simpleString()
    schema = f"group {kind}, term string, posterior_mean double, posterior_sd double"
    common = df.sparkSession.createDataFrame([(None, t, float(m), float(s)) for t, m, s in zip(terms, shared, sd)], schema)
    return stats.mapInArrow(effects, schema).union(common).withColumnRenamed("group", group)
