"""Bins of numeric features that tell two classes apart as well as possible.

Every feature is first cut into fine quantile bins, and one pass counts both
classes in each. Dynamic programming then joins neighbouring fine bins: the
best division that starts with a given bin depends only on that bin, so all
divisions are weighed without listing them. The counts have a few dozen rows
per feature, and features are solved side by side in Spark tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcraft.functions.bins import bin_from_edges
from mixcraft.functions.columns import col
from mixcraft.operators.quantiles import exact_quantiles

#: Information values that differ by less count as equal.
EQUAL = 1e-12


def best_division(n0: Sequence[int], n1: Sequence[int], total0: int, total1: int, most: int = 5) -> list[int]:
    """Ends (exclusive) of one to ``most`` bins over fine bins with these class counts, of highest information value.

    More than one bin is allowed only if each holds both classes and the weight
    of evidence rises, or falls, from each to the next. Ties go to fewer bins,
    then to lower ends.
    """
    n = len(n0)
    sums = np.vstack([np.zeros(2), np.cumsum(np.array([n0, n1], float).T, axis=0)])
    count = sums[None, :, :] - sums[:, None, :]  # class counts of fine bins i to j - 1
    share0, share1 = count[:, :, 0] / max(total0, 1), count[:, :, 1] / max(total1, 1)
    both = (count > 0).all(axis=2) & np.triu(np.ones((n + 1, n + 1), bool), 1)
    woe = np.where(both, np.log(np.where(both, share0, 1) / np.where(both, share1, 1)), np.nan)
    value = np.where(both, (share0 - share1) * np.where(both, woe, 0), -np.inf)
    best_value, best = (value[0, n] if both[0, n] else 0.0), [n]
    for sign in (1, -1):
        # rest[i, j]: best value of all bins from i on if the first one ends at j; follow: where the second one ends
        rest = np.full((n + 1, n + 1), -np.inf)
        rest[:, n] = value[:, n]
        follows = []
        for bins in range(2, most + 1):
            longer, follow = np.full((n + 1, n + 1), -np.inf), np.zeros((n + 1, n + 1), int)
            for j in range(1, n):
                for i in range(j):
                    if both[i, j]:
                        then = np.where(sign * (woe[j] - woe[i, j]) > 0, rest[j], -np.inf)
                        top = then.max()
                        if top > -np.inf:
                            follow[i, j] = int(np.argmax(then >= top - EQUAL))
                            longer[i, j] = value[i, j] + top
            rest = longer
            follows.append(follow)
            top = rest[0].max()
            if top == -np.inf or top < best_value - EQUAL:
                continue
            ends = [int(np.argmax(rest[0] >= top - EQUAL))]
            start = 0
            for follow in reversed(follows):
                start, end = ends[-1], int(follow[start, ends[-1]])
                ends.append(end)
            if top > best_value + EQUAL or (len(ends), ends) < (len(best), best):
                best_value, best = max(top, best_value), ends
    return best


def target_guided_bins(df: DataFrame, features: Sequence[str], positive, fine: int = 20, most: int = 5) -> DataFrame:
    """Up to ``most`` bins per feature that separate the rows where ``positive`` holds from the others.

    Fine bins lie between the distinct 0, 1/``fine``, ..., 1 quantiles, closed on
    the right, the minimum in the first. Returns ``feature``, ``bin`` (from 1 by
    value; 0 for nulls, if any), ``upper`` edge, class counts ``n0`` and ``n1``,
    ``woe`` = ln(share of class 0 / share of class 1), null where a class is
    absent, ``iv_part`` and the feature's ``iv``.
    """
    features = list(features)
    edges = exact_quantiles(df, features, [i / fine for i in range(fine + 1)])
    edges = {f: sorted({v for v in edges[f] if v is not None}) for f in features}

    def place(f: str):
        if not edges[f]:
            return F.lit(0)
        return F.coalesce(bin_from_edges(F.nanvl(col(f).cast("double"), F.lit(None)), F.array(*map(F.lit, edges[f]))), F.lit(0))

    cells = F.array(*[F.struct(F.lit(f).alias("feature"), place(f).alias("fine")) for f in features])
    counts = (df.select(positive.cast("int").alias("y"), F.inline(cells)).groupBy("feature", "fine")
              .agg(F.count_if(F.col("y") == 0).alias("n0"), F.count_if(F.col("y") == 1).alias("n1")))

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("fine")
        name, total = rows["feature"].iloc[0], rows[["n0", "n1"]].sum()
        known, bins = rows[rows["fine"] > 0], []
        if len(known) < len(rows):
            bins.append((0, None, *rows.loc[rows["fine"] == 0, ["n0", "n1"]].iloc[0]))
        start = 0
        for i, end in enumerate(best_division(known["n0"], known["n1"], *total, most) if len(known) else []):
            part = known.iloc[start:end]
            at = min(int(part["fine"].iloc[-1]), len(edges[name]) - 1)
            bins.append((i + 1, edges[name][at], *part[["n0", "n1"]].sum()))
            start = end
        out = pd.DataFrame(bins, columns=["bin", "upper", "n0", "n1"])
        p0, p1 = out["n0"] / max(total["n0"], 1), out["n1"] / max(total["n1"], 1)
        both = (out["n0"] > 0) & (out["n1"] > 0)
        out["woe"] = np.log(p0.where(both) / p1.where(both))
        out["iv_part"] = ((p0 - p1) * out["woe"]).fillna(0.0)
        return out.assign(feature=name, iv=out["iv_part"].sum())[["feature", "bin", "upper", "n0", "n1", "woe", "iv_part", "iv"]]

    found = counts.groupBy("feature").applyInPandas(
        divide, "feature string, bin int, upper double, n0 bigint, n1 bigint, woe double, iv_part double, iv double")
    return found.withColumns({c: F.nanvl(c, F.lit(None)) for c in ("upper", "woe")})
