"""Logistic regression whose terms all get a finite value.

A likelihood has no maximum when some combination of inputs tells the classes
apart without error, for example when every document of one language is good:
the term of that language grows without end. Such terms are found while the
fit runs and get a bias-reduced value instead (Firth 1993); all other terms
keep their maximum-likelihood values.

Each step of the fit is one scan in which every partition adds up its share of
the gradient and the information matrix; only these sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixcraft.functions.columns import col
from mixcraft.operators.distributions import normal_sf
from mixcraft.operators.models import LinearFit, complete_rows
from mixcraft.sources.scratch import cut_lineage

#: A term is unbounded if it still moves the log-odds of some row by more than this when the likelihood has settled.
STILL_MOVING = 0.05
#: Most that one bias-reduced step may move the log-odds of a row through one term.
LONGEST_STEP = 5.0


def probability(fit: LinearFit) -> Column:
    """Fitted probability of label 1."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-fit.predict_expr()))


def _step_sums(data: DataFrame, beta: np.ndarray, free: Sequence[int]) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Log-likelihood, gradient and information at ``beta``, and the sums of w (1/2 - p) x_i x_j x_k over ``free`` terms."""
    k, free = len(beta), list(free)

    def partials(batches):
        total = np.zeros(1 + k + k * k + len(free) ** 3)
        for pdf in batches:
            rows = pdf.to_numpy(dtype=float)
            x, y = np.column_stack([np.ones(len(rows)), rows[:, :-1]]), rows[:, -1]
            eta = x @ beta
            p = np.exp(-np.logaddexp(0.0, -eta))
            w = np.exp(-np.logaddexp(0.0, -eta) - np.logaddexp(0.0, eta))  # p (1 - p), exact far out as well
            z = x[:, free]
            miss = np.where(y > 0.5, np.exp(-np.logaddexp(0.0, eta)), -p)
            total += np.concatenate([[-np.logaddexp(0.0, np.where(y > 0.5, -eta, eta)).sum()], x.T @ miss,
                                     ((x * w[:, None]).T @ x).ravel(),
                                     np.einsum("n,ni,nj,nk->ijk", w * (0.5 - p), z, z, z, optimize=True).ravel()])
        yield pd.DataFrame({"i": np.arange(len(total), dtype="int32"), "v": total})

    total = np.zeros(1 + k + k * k + len(free) ** 3)
    for r in data.mapInPandas(partials, "i int, v double").groupBy("i").agg(F.sum("v").alias("v")).collect():
        total[r.i] = r.v
    return (total[0], total[1:k + 1], total[k + 1:k + 1 + k * k].reshape(k, k),
            total[k + 1 + k * k:].reshape((len(free),) * 3))


def _inverse(info: np.ndarray) -> np.ndarray:
    """Inverse of an information matrix whose terms may differ widely in scale; redundant terms share their effect."""
    scale = np.sqrt(np.where(np.diag(info) > 0, np.diag(info), 1.0))
    return np.linalg.pinv(info / np.outer(scale, scale), rcond=1e-13, hermitian=True) / np.outer(scale, scale)


def _reduced_bias(data: DataFrame, beta: np.ndarray, free: list[int], reach: np.ndarray, max_iter: int) -> np.ndarray:
    """``beta`` with its ``free`` terms at their bias-reduced values, the others held."""
    beta = beta.copy()
    beta[free] = 0.0
    for _ in range(max_iter):
        _, grad, info, third = _step_sums(data, beta, free)
        inv = _inverse(info[np.ix_(free, free)])
        step = inv @ (grad[free] + np.einsum("ij,ijk->k", inv, third))
        size = float(np.max(np.abs(step) * reach[free]))
        beta[free] += step * min(1.0, LONGEST_STEP / max(size, 1e-300))
        if size < 1e-9:
            return beta
    raise RuntimeError(f"the bias-reduced fit hasn't settled after {max_iter} steps (last step {size:.2g})")


def logit(df: DataFrame, features: Sequence[str], label: str, max_iter: int = 100) -> tuple[list[dict], LinearFit]:
    """Unpenalised logistic regression of a 0/1 label with an intercept, over the rows without nulls.

    Returns rows of (term, beta, std_error, z, p_value), the intercept first, and the fit.
    ``fit.extra["unbounded"]`` names the terms without a finite best value, which carry
    bias-reduced ones. A label with one class, or no complete row, is a ``ValueError``.
    """
    features = list(features)
    data = cut_lineage(complete_rows(df, features + [label]).select(
        *[col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)], col(label).cast("double").alias("y")))
    seen = data.agg(F.min("y"), F.max("y"), F.count("y"),
                    *[F.max(F.abs(F.col(f"x{i}"))) for i in range(len(features))]).first()
    if seen[0] == seen[1]:
        raise ValueError("the target has one class")
    reach, beta, before = np.array([1.0, *seen[3:]]), np.zeros(len(features) + 1), -np.inf
    for _ in range(max_iter):
        likelihood, grad, info, _ = _step_sums(data, beta, [])
        if likelihood < before - 1e-9 * (1 + abs(before)):  # went too far: halve the last step
            step = step / 2
            beta = beta - step
            continue
        inv = _inverse(info)
        step = inv @ grad
        moving = np.abs(step) * reach
        if likelihood - before < 1e-10 * (1 + abs(likelihood)) or moving.max() < 1e-10:
            beta = beta + np.where(moving > STILL_MOVING, 0.0, step)
            break
        before, beta = likelihood, beta + step
    else:
        raise RuntimeError(f"the logistic fit hasn't settled after {max_iter} steps")
    free = [int(i) for i in np.flatnonzero(moving > STILL_MOVING)]
    errors = np.sqrt(np.diag(inv))
    if free:
        beta = _reduced_bias(data, beta, free, reach, max_iter)
        errors[free] = np.sqrt(np.diag(_inverse(_step_sums(data, beta, [])[2])))[free]
    names = ["intercept", *features]
    rows = []
    for name, b, e in zip(names, beta, errors):
        z = float(b / e) if e > 0 else float("nan")
        rows.append({"term": name, "beta": float(b), "std_error": float(e), "z": z, "p_value": 2.0 * normal_sf(abs(z))})
    return rows, LinearFit(features, float(beta[0]), beta[1:], seen[2], {"unbounded": [names[i] for i in free]})
