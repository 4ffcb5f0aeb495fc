"""Pairwise cross moments in one scan.

Each partition turns its rows into a NumPy block and accumulates, for every
pair of columns (i, j), the row count where both are present and the sums
of x_i, x_i^2 and x_i * x_j over those rows (p x p matrices, one BLAS product
each). Spark then sums the partial matrices with a grouped aggregate, so the
driver only ever sees p x p numbers. Values are shifted by the column means
of a first, cheap pass, which keeps the sums free of cancellation.

Used for pairwise-complete correlation and covariance tables and for the
Gram matrices of linear models, where hundreds of separate covariance
aggregates would otherwise run outside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcraft.functions.columns import col

_SCHEMA = "i int, j int, n double, sx double, sxx double, sxy double, lo double, hi double"


@dataclass
class CrossMoments:
    """Pairwise sums of shifted values: ``n[i, j]``, ``sx[i, j]`` (sum of x_i where i and j are present),
    ``sxx[i, j]`` (sum of x_i^2 there) and ``sxy[i, j]``; plus the shift, and constant-column flags."""

    names: list[str]
    shift: np.ndarray
    n: np.ndarray
    sx: np.ndarray
    sxx: np.ndarray
    sxy: np.ndarray
    constant: np.ndarray

    def _centred(self):
        n = np.where(self.n > 0, self.n, np.nan)
        cxy = self.sxy - self.sx * self.sx.T / n
        cxx = self.sxx - self.sx ** 2 / n
        return n, cxy, cxx

    def covariance(self, ddof: int = 1) -> np.ndarray:
        n, cxy, _ = self._centred()
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(n - ddof > 0, cxy / (n - ddof), np.nan)

    def correlation(self) -> np.ndarray:
        """Pairwise-complete Pearson correlation; NaN where a side is constant or fewer than 2 rows."""
        n, cxy, cxx = self._centred()
        with np.errstate(divide="ignore", invalid="ignore"):
            r = cxy / np.sqrt(cxx * cxx.T)
        bad = self.constant | self.constant.T | ~(cxx > 0) | ~(cxx.T > 0) | ~(n >= 2)
        return np.where(bad, np.nan, np.clip(r, -1.0, 1.0))

    def mean_cov_complete(self) -> tuple[int, np.ndarray, np.ndarray]:
        """Row count, means and population covariance, for data without missing values."""
        n = int(self.n[0, 0]) if self.n.size else 0
        mean = self.shift + np.diag(self.sx) / n
        cov = (self.sxy - np.outer(np.diag(self.sx), np.diag(self.sx)) / n) / n
        return n, mean, cov


def cross_moments(df: DataFrame, cols: Sequence[str]) -> CrossMoments:
    """Pairwise cross moments of ``cols`` (null and NaN count as missing) in two passes."""
    cols = list(cols)
    p = len(cols)
    data = df.select(*[col(c).cast("double").alias(f"c{k}") for k, c in enumerate(cols)])
    clean = [F.when(~F.isnan(F.col(f"c{k}")), F.col(f"c{k}")) for k in range(p)]
    first = data.agg(*[F.avg(e).alias(f"m{k}") for k, e in enumerate(clean)]).first()
    shift = np.array([first[f"m{k}"] if first[f"m{k}"] is not None else 0.0 for k in range(p)])
    names = [f"c{k}" for k in range(p)]

    def partials(batches):
        n = np.zeros((p, p))
        sx = np.zeros((p, p))
        sxx = np.zeros((p, p))
        sxy = np.zeros((p, p))
        lo, hi = np.full((p, p), np.inf), np.full((p, p), -np.inf)
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=float, na_value=np.nan) - shift
            mask = ~np.isnan(x)
            z = np.where(mask, x, 0.0)
            m = mask.astype(float)
            n += m.T @ m
            sx += z.T @ m
            sxx += (z * z).T @ m
            sxy += z.T @ z
            for j in range(p if len(x) else 0):  # range of each column where column j has a value too
                both = mask & mask[:, j:j + 1]
                lo[:, j] = np.minimum(lo[:, j], np.where(both, x, np.inf).min(0))
                hi[:, j] = np.maximum(hi[:, j], np.where(both, x, -np.inf).max(0))
        ii, jj = np.meshgrid(np.arange(p), np.arange(p), indexing="ij")
        yield pd.DataFrame({"i": ii.ravel().astype("int32"), "j": jj.ravel().astype("int32"), "n": n.ravel(),
                            "sx": sx.ravel(), "sxx": sxx.ravel(), "sxy": sxy.ravel(), "lo": lo.ravel(), "hi": hi.ravel()})

    rows = (data.mapInPandas(partials, _SCHEMA).groupBy("i", "j")
            .agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sxx", "sxy")], F.min("lo").alias("lo"), F.max("hi").alias("hi")).collect())
    out = {k: np.zeros((p, p)) for k in ("n", "sx", "sxx", "sxy", "lo", "hi")}
    for r in rows:
        for k in out:
            out[k][r.i, r.j] = r[k]
    return CrossMoments(cols, shift, out["n"], out["sx"], out["sxx"], out["sxy"], out["lo"] >= out["hi"])
