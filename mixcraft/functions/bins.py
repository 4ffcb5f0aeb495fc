"""Binning expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def right_closed_bins(c: Column, edges: Sequence[float]) -> Column:
    """Bin ids 1..len(edges)-1 for intervals (e[i-1], e[i]]; values outside give null.

    ``Bucketizer`` is left-closed, so the chain is written out explicitly.
    """
    expr = None
    for i in range(1, len(edges)):
        lo, hi = float(edges[i - 1]), float(edges[i])
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(None).cast("int")) if expr is not None else F.lit(None).cast("int")


def bin_from_edges(x: Column, edges: Column) -> Column:
    """1-based bin of ``x`` against a sorted, de-duplicated edge array.

    Bins are closed on the right with the lowest edge inside bin 1, so equal
    values always share a bin (unlike ``ntile``). ``x`` above the last edge
    lands in the last bin; null ``x`` gives null.
    """
    inner = F.slice(edges, 1, F.greatest(F.size(edges) - 1, F.lit(1)))
    n_below = F.size(F.filter(inner, lambda e: e < x))
    return F.when(x.isNull(), F.lit(None).cast("int")).otherwise(
        F.greatest(F.lit(1), n_below).cast("int"))


def equal_width_bin(x: Column, lo: Column, hi: Column, n_bins: int) -> Column:
    """1-based equal-width bin on [lo, hi]; the maximum joins the last bin; all in bin 1 if lo = hi."""
    width = (hi - lo) / F.lit(float(n_bins))
    raw = F.floor(F.try_divide(x - lo, width)) + 1
    return F.when(x.isNull(), F.lit(None).cast("int")).when(width == 0, F.lit(1)).otherwise(
        F.least(raw, F.lit(n_bins)).cast("int"))
