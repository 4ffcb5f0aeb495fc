"""Model fitting.

Every pass over rows runs on Spark. Linear models reduce the table to
sufficient statistics in one aggregate (means and centred cross products, or
per-group / per-fold Gram matrices); only p x p matrices and coefficients
reach the driver, where NumPy solves them. Tree models use ``pyspark.ml``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcraft.functions.columns import col
from mixcraft.operators.distributions import t_quantile, t_two_sided_p
from mixcraft.operators.features import load_json, save_json


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with no null (or NaN) among ``cols``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & col(c).isNotNull() & ~F.isnan(col(c))
    return df.filter(cond)


# ---------------------------------------------------------------------------
# Sufficient statistics


@dataclass
class Moments:
    """Row count, means and population covariance of a set of columns."""

    n: int
    names: list[str]
    mean: np.ndarray
    cov: np.ndarray

    def index(self, name: str) -> int:
        return self.names.index(name)


def moments(df: DataFrame, cols: Sequence[str]) -> Moments:
    """Means and population covariance of complete rows, from one cross-moments scan."""
    from mixcraft.operators.moments import cross_moments

    cols = list(cols)
    n, mean, cov = cross_moments(df, cols).mean_cov_complete()
    return Moments(n, cols, mean, cov)


def grouped_gram(df: DataFrame, group: str, cols: Sequence[str]) -> dict:
    """Per-group uncentred Gram matrices of ``cols`` (include a column of ones for intercepts).

    One grouped aggregate; the result has groups x p^2 numbers.
    """
    cols = list(cols)
    p = len(cols)
    aggs = []
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.sum(col(cols[i]) * col(cols[j])).alias(f"g{i}_{j}"))
    rows = df.groupBy(col(group).alias("__g")).agg(F.count(F.lit(1)).alias("__n"), *aggs).collect()
    out = {}
    for r in rows:
        g = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                g[i, j] = g[j, i] = r[f"g{i}_{j}"] or 0.0
        out[r["__g"]] = (int(r["__n"]), g)
    return out


# ---------------------------------------------------------------------------
# Least squares


@dataclass
class LinearFit:
    """Coefficients of a linear model with an intercept."""

    features: list[str]
    intercept: float
    coef: np.ndarray
    n: int = 0
    extra: dict = field(default_factory=dict)

    def terms(self, intercept_name: str = "intercept") -> list[tuple[str, float]]:
        return [(intercept_name, float(self.intercept))] + [(f, float(b)) for f, b in zip(self.features, self.coef)]

    def predict_expr(self):
        e = F.lit(float(self.intercept))
        for f, b in zip(self.features, self.coef):
            e = e + F.lit(float(b)) * col(f)
        return e

    def save(self, spark: SparkSession, path: str) -> None:
        save_json(spark, {"features": self.features, "intercept": float(self.intercept),
                          "coef": [float(b) for b in self.coef], "n": self.n}, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearFit":
        d = load_json(spark, path)
        return cls(d["features"], d["intercept"], np.array(d["coef"]), d.get("n", 0))


def _solve_min_norm(n: int, mean_x: np.ndarray, cxx: np.ndarray, cxy: np.ndarray, mean_y: float):
    """OLS with intercept from centred moments; the minimum-norm solution when rank-deficient."""
    p = len(mean_x)
    if p == 0:
        return mean_y, np.zeros(0)
    eig = np.linalg.eigvalsh(cxx) if p else np.array([])
    tol = max(eig.max(initial=0.0), 1e-300) * p * np.finfo(float).eps * 16
    if eig.min(initial=1.0) > tol:
        beta = np.linalg.solve(cxx, cxy)
        return mean_y - float(mean_x @ beta), beta
    # Rank-deficient: minimum-norm solution of the full normal equations.
    g = np.zeros((p + 1, p + 1))
    g[0, 0] = 1.0
    g[0, 1:] = g[1:, 0] = mean_x
    g[1:, 1:] = cxx + np.outer(mean_x, mean_x)
    rhs = np.concatenate([[mean_y], cxy + mean_x * mean_y])
    sol = np.linalg.pinv(g, rcond=1e-12, hermitian=True) @ rhs
    return float(sol[0]), sol[1:]


def ols(df: DataFrame, features: Sequence[str], target: str) -> LinearFit:
    """Ordinary least squares with an intercept over the rows with no nulls.

    One aggregate gives means and centred cross products; every row counts once.
    """
    features = list(features)
    data = complete_rows(df, features + [target])
    m = moments(data, features + [target])
    p = len(features)
    b0, beta = _solve_min_norm(m.n, m.mean[:p], m.cov[:p, :p], m.cov[:p, p], m.mean[p])
    return LinearFit(features, b0, beta, m.n, {"moments": m})


def ols_inference(df: DataFrame, fit: LinearFit, target: str, vif: Mapping[str, float] | None = None) -> list[dict]:
    """Standard errors, t values, two-sided p-values and 95% intervals of an OLS fit.

    The residual sum of squares is a second exact pass over the same rows.
    """
    m: Moments = fit.extra["moments"]
    p = len(fit.features)
    n = m.n
    data = complete_rows(df, fit.features + [target])
    rss = data.agg(F.sum(F.pow(col(target) - fit.predict_expr(), 2))).first()[0]
    dof = n - p - 1
    sigma2 = rss / dof
    cxx = m.cov[:p, :p] * n
    inv = np.linalg.pinv(cxx)
    xbar = m.mean[:p]
    var_slopes = sigma2 * np.diag(inv)
    var_b0 = sigma2 * (1.0 / n + float(xbar @ inv @ xbar))
    tq = t_quantile(0.975, dof)
    rows = []
    for term, beta, var in [("intercept", fit.intercept, var_b0)] + list(zip(fit.features, fit.coef, var_slopes)):
        var, beta = float(var), float(beta)
        se = math.sqrt(var) if var >= 0 else float("nan")
        t = beta / se if se > 0 else float("nan")
        rows.append({"term": term, "beta": float(beta), "std_error": se, "t_value": t,
                     "p_value": t_two_sided_p(t, dof), "ci_low": float(beta - tq * se),
                     "ci_high": float(beta + tq * se),
                     "vif": None if term == "intercept" or vif is None else vif.get(term)})
    return rows


def vif_from_cov(cov: np.ndarray, names: Sequence[str]) -> dict[str, float]:
    """VIF_j = 1 / (1 - R2_j) from the covariance matrix: the diagonal of the inverse correlation matrix.

    A singular design gives infinity for the features involved.
    """
    p = len(names)
    if p == 1:
        return {names[0]: 1.0}
    out = {}
    for j in range(p):
        others = [k for k in range(p) if k != j]
        s_oo = cov[np.ix_(others, others)]
        s_oj = cov[others, j]
        var_j = cov[j, j]
        if var_j <= 0:
            out[names[j]] = float("nan")
            continue
        explained = float(s_oj @ np.linalg.pinv(s_oo, hermitian=True) @ s_oj)
        r2 = explained / var_j
        out[names[j]] = float("inf") if r2 >= 1.0 - 1e-12 else float(1.0 / (1.0 - r2))
    return out


def vif_elimination(cov: np.ndarray, names: Sequence[str], threshold: float = 15.0) -> list[dict]:
    """Drop the highest-VIF feature (ties: the later one) until none exceeds ``threshold``."""
    remaining = list(range(len(names)))
    dropped = {}
    rnd = 0
    while True:
        rnd += 1
        sub = [names[i] for i in remaining]
        v = vif_from_cov(cov[np.ix_(remaining, remaining)], sub)
        worst = None
        for i, name in zip(remaining, sub):
            if worst is None or v[name] >= v[names[worst]]:
                worst = i
        if len(remaining) > 1 and v[names[worst]] > threshold:
            dropped[names[worst]] = rnd
            remaining.remove(worst)
            continue
        final = v
        break
    return [{"feature": n, "dropped_at": dropped.get(n), "final_vif": None if n in dropped else float(final[n])}
            for n in names]


# ---------------------------------------------------------------------------
# Lasso by coordinate descent on sufficient statistics


def _lasso_cd(s_xx: np.ndarray, s_xy: np.ndarray, lam: float, tol: float = 1e-14, max_iter: int = 100000):
    """Minimise 1/2 b'S b - b's + lam |b|_1 (centred, per-row scale) by cyclic coordinate descent."""
    p = len(s_xy)
    b = np.zeros(p)
    diag = np.diag(s_xx).copy()
    for _ in range(max_iter):
        delta = 0.0
        for j in range(p):
            if diag[j] <= 0:
                continue
            r = s_xy[j] - s_xx[j] @ b + diag[j] * b[j]
            new = np.sign(r) * max(abs(r) - lam, 0.0) / diag[j]
            delta = max(delta, abs(new - b[j]) * math.sqrt(diag[j]))
            b[j] = new
        if delta < tol:
            break
    return b


def _centred(gram: np.ndarray, n: int):
    """Means and population covariances from an uncentred Gram of [1, x..., y]."""
    mean = gram[0, 1:] / n
    cov = gram[1:, 1:] / n - np.outer(mean, mean)
    return mean, cov


def lasso_cv(df: DataFrame, features: Sequence[str], target: str, fold_col: str,
             penalties: Sequence[float]) -> tuple[LinearFit, float, dict]:
    """Lasso ``(1/2n)|y - b0 - Xb|^2 + lam |b|_1`` with ``lam`` chosen by k-fold CV.

    One grouped aggregate gives each fold's Gram matrix of [1, X, y]; training
    statistics of a fold are the total minus the fold. Coordinate descent then
    runs on p x p matrices on the driver. Returns the refit on all rows, the
    chosen penalty, and the mean validation error per penalty.
    """
    features = list(features)
    data = complete_rows(df, features + [target]).withColumn("__one", F.lit(1.0))
    cols = ["__one"] + features + [target]
    per_fold = grouped_gram(data, fold_col, cols)
    total = sum(g for _, g in per_fold.values())
    n_total = sum(n for n, _ in per_fold.values())
    p = len(features)
    cv = {}
    for lam in penalties:
        errs = []
        for fold, (n_v, g_v) in per_fold.items():
            n_t = n_total - n_v
            if n_t <= 0 or n_v <= 0:
                continue
            mean, cov = _centred(total - g_v, n_t)
            b = _lasso_cd(cov[:p, :p], cov[:p, p], lam)
            b0 = mean[p] - mean[:p] @ b
            coef = np.concatenate([[b0], b, [-1.0]])
            sse = float(coef @ g_v @ coef)
            errs.append(sse / n_v)
        cv[lam] = float(np.mean(errs)) if errs else float("nan")
    best = min(penalties, key=lambda lam: (cv[lam], lam))
    mean, cov = _centred(total, n_total)
    b = _lasso_cd(cov[:p, :p], cov[:p, p], best)
    b0 = float(mean[p] - mean[:p] @ b)
    return LinearFit(features, b0, b, n_total), best, cv


# ---------------------------------------------------------------------------
# Gaussian Bayesian regression (closed form)


def bayesian_linear(df: DataFrame, features: Sequence[str], target: str,
                    prior_mean: Sequence[float] | None = None, prior_sd: Sequence[float] | float = 5.0,
                    sigma2: float | None = None) -> dict:
    """Posterior of a linear model with independent normal priors on [intercept, features].

    The noise variance is the least-squares residual variance RSS / (n - k)
    unless given. One aggregate gives X'X, X'y and y'y.
    """
    features = list(features)
    data = complete_rows(df, features + [target]).withColumn("__one", F.lit(1.0))
    cols = ["__one"] + features + [target]
    g = grouped_gram(data.withColumn("__all", F.lit(0)), "__all", cols)
    if not g:
        raise ValueError("no complete rows")
    return {"terms": ["global_intercept"] + features, **gaussian_posterior(*g[0], prior_mean, prior_sd, sigma2)}


def gaussian_posterior(n: int, gram: np.ndarray, prior_mean: Sequence[float] | None = None,
                       prior_sd: Sequence[float] | float = 5.0, sigma2: float | None = None) -> dict:
    """Posterior ``mean`` and ``sd`` of coefficients from the row count and the Gram matrix of [inputs..., target]."""
    k = len(gram) - 1
    xtx, xty, yty = gram[:k, :k], gram[:k, k], gram[k, k]
    if sigma2 is None:
        beta_ls = np.linalg.pinv(xtx, hermitian=True) @ xty
        rss = max(yty - 2 * beta_ls @ xty + beta_ls @ xtx @ beta_ls, 0.0)
        sigma2 = rss / (n - k)
    mu = np.zeros(k) if prior_mean is None else np.asarray(prior_mean, dtype=float)
    tau = np.full(k, float(prior_sd)) if np.isscalar(prior_sd) else np.asarray(prior_sd, dtype=float)
    a = xtx / sigma2 + np.diag(1.0 / tau ** 2)
    a_inv = np.linalg.inv(a)
    mean = a_inv @ (xty / sigma2 + mu / tau ** 2)
    return {"mean": mean, "sd": np.sqrt(np.diag(a_inv)), "sigma2": sigma2, "n": n}


# ---------------------------------------------------------------------------
# Mixed effects: fixed slopes plus per-group random slopes, maximum likelihood over group statistics


def mixed_effects(df: DataFrame, group: str, features: Sequence[str], target: str,
                  max_iter: int = 300, tol: float = 1e-9) -> dict:
    """Linear mixed model y = X b + X u_g + e, u_g ~ N(0, D), e ~ N(0, s2), no intercept.

    Sufficient statistics X'X, X'y and y'y per group come from one grouped
    aggregate. The likelihood is then maximised over L, with D = s2 L L', as b and s2
    follow from it: scoring steps lead near the maximum and Newton steps into it, until
    one promises to raise the log likelihood by less than ``tol`` per group. A fit that hasn't
    settled after ``max_iter`` steps is an error. Returns fixed effects, per-group random
    effects and the averaged group coefficients.
    """
    features = list(features)
    data = complete_rows(df, features + [target])
    stats = grouped_gram(data, group, features + [target])
    p = len(features)
    groups = sorted(stats, key=lambda g: (g is None, g))
    if groups:
        b, u, d, s2 = _fit_mixed(np.stack([stats[g][1] for g in groups]), sum(stats[g][0] for g in groups), max_iter, tol)
    else:
        b, u, d, s2 = np.zeros(p), np.zeros((0, p)), np.zeros((p, p)), 0.0
    per_group = {g: b + u[k] for k, g in enumerate(groups)}
    avg = (b + u).mean(axis=0) if groups else b
    return {"features": features, "fixed": b, "random": {g: u[k] for k, g in enumerate(groups)},
            "group_coef": per_group, "averaged": avg, "sigma2": s2, "D": d, "groups": groups}


def _fit_mixed(gram: np.ndarray, n: int, max_iter: int, tol: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Fixed effects, random effects per group, their covariance and the noise variance, from each group's Gram of [X, y]."""
    # inputs turned and scaled to be alike; directions in which they never vary take no part
    size, axes = np.linalg.eigh(gram[:, :-1, :-1].mean(axis=0))
    seen = size > max(size.max(), 1e-300) * 1e-13
    turn = axes[:, seen] / np.sqrt(size[seen])
    k, m = turn.shape[1], len(gram)
    xx, xy, yy = turn.T @ gram[:, :-1, :-1] @ turn, gram[:, :-1, -1] @ turn, gram[:, -1, -1].sum()
    low = np.tril_indices(k)

    def likelihood(theta: np.ndarray):
        """Negative log likelihood per group, its slopes, and the estimates that go with ``theta``."""
        root = np.zeros((k, k))
        root[low] = theta
        xl, yl = xx @ root, xy @ root
        inner = np.eye(k) + root.T @ xl
        pull = xl @ np.linalg.inv(inner)
        info = xx - pull @ xl.transpose(0, 2, 1)
        score = xy - np.einsum("gij,gj->gi", pull, yl)
        total = info.sum(axis=0)
        b = np.linalg.pinv(total, hermitian=True) @ score.sum(axis=0)
        rss = yy - np.einsum("gi,gi->", yl, np.linalg.solve(inner, yl[:, :, None])[:, :, 0]) - b @ score.sum(axis=0)
        s2 = max(rss / n, 1e-12)
        left = score - info @ b
        value = (n * np.log(s2) + np.linalg.slogdet(inner)[1].sum()) / 2
        return value / m, ((total - left.T @ left / s2) @ root)[low] / m, (b, root, s2, left, info)

    def curvature(found: tuple, near: bool) -> np.ndarray:
        """Second derivatives of the likelihood, or their expected values, which are never negative."""
        _, root, s2, left, info = found
        moves = np.zeros((len(low[0]), k, k))  # how D / s2 moves with each entry of the root
        for t, (i, j) in enumerate(zip(*low)):
            moves[t, i, :] += root[:, j]
            moves[t, :, i] += root[:, j]
        flat, total = info.reshape(m, -1), info.sum(axis=0)
        bent = np.einsum("ijkl,tjk->til", (flat.T @ flat).reshape(k, k, k, k), moves) / 2
        if not near:
            level = np.einsum("ij,tij->t", total, moves)
            return (np.einsum("sil,til->st", moves, bent) - np.outer(level, level) / (2 * n)) / m
        outer = left.T @ left
        square = (flat.T @ (left[:, :, None] * left[:, None, :]).reshape(m, -1)).reshape(k, k, k, k)
        cross = (flat.T @ left).reshape(k, k, k)
        shift = -np.einsum("tjk,ijk->ti", moves, cross) @ np.linalg.pinv(total, hermitian=True)
        turned = np.einsum("ijkl,tjk->til", square, moves) + np.einsum("ijl,tj->til", cross, shift)
        noise = np.einsum("ij,tij->t", outer, moves) / n
        bent = (turned + turned.transpose(0, 2, 1)) / (2 * s2) - bent - noise[:, None, None] * outer / (2 * s2 ** 2)
        same = low[1][:, None] == low[1]
        return (np.einsum("sil,til->st", moves, bent) + same * (total - outer / s2)[np.ix_(low[0], low[0])]) / m

    theta = np.eye(k)[low]
    value, slope, found = likelihood(theta)
    near, damping = False, 1e-6
    for _ in range(max_iter if k else 0):
        size, axes = np.linalg.eigh(curvature(found, near))
        while True:
            step = -axes @ ((axes.T @ slope) / (np.abs(size) + damping))
            new = likelihood(theta + step)
            if new[0] <= value or damping > 1e10:
                break
            damping *= 10
        promised, damping = -float(step @ slope), max(damping / 10, 1e-12)
        if new[0] <= value:
            theta, (value, slope, found) = theta + step, new
        if near and promised < tol:
            break
        near = near or promised < 1e-3
    else:
        if k:
            raise RuntimeError(f"the mixed model hasn't converged after {max_iter} steps")
    b, root, s2, left, _ = found
    spread = turn @ root
    return turn @ b, left @ root @ spread.T, spread @ spread.T * s2, s2


# ---------------------------------------------------------------------------
# Tree models and model selection


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(df)


def regressor(kind: str, label: str, features_col: str = "features", seed: int = 42, **params):
    """A ``pyspark.ml`` regressor by name: linear, tree, forest or boosted."""
    from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressor, LinearRegression,
                                       RandomForestRegressor)

    common = {"featuresCol": features_col, "labelCol": label}
    if kind == "linear":
        return LinearRegression(solver="normal", regParam=0.0, **common, **params)
    if kind == "tree":
        return DecisionTreeRegressor(seed=seed, **common, **params)
    if kind == "forest":
        return RandomForestRegressor(seed=seed, **common, **params)
    if kind == "boosted":
        return GBTRegressor(seed=seed, **common, **params)
    raise ValueError(kind)


def r2_expr(y: str, yhat: str):
    """Aggregate R squared: 1 - SSE / SST."""
    return F.lit(1.0) - F.try_divide(F.sum(F.pow(col(y) - col(yhat), 2)), F.var_pop(col(y)) * F.count(col(y)))
