"""Null-safe statistical aggregate expressions.

Spark's ``corr`` raises under ANSI mode on a constant column; these forms
return null instead. Pairwise statistics use only rows where both sides are
non-null, as pandas does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def both_present(x: Column, y: Column) -> Column:
    return x.isNotNull() & y.isNotNull()


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are non-null; null if either is constant."""
    ok = both_present(x, y)
    xx, yy = F.when(ok, x), F.when(ok, y)
    return F.try_divide(F.covar_pop(xx, yy), F.sqrt(F.var_pop(xx) * F.var_pop(yy)))


def pair_count(x: Column, y: Column) -> Column:
    return F.count_if(both_present(x, y))


def covariance_samp(x: Column, y: Column) -> Column:
    ok = both_present(x, y)
    return F.covar_samp(F.when(ok, x), F.when(ok, y))


def finite(x: Column) -> Column:
    """x where it is a finite number, else null (NaN and +-inf become null)."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def present(x: Column) -> Column:
    """x unless NaN (null stays null)."""
    return F.when(~F.isnan(x), x)


def percentiles(x: Column, probs: list[float]) -> Column:
    """Exact percentiles by linear interpolation between order statistics."""
    return F.percentile(x, F.array(*[F.lit(float(p)) for p in probs]))
