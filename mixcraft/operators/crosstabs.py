"""Joint counts of every pair of variables."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixcraft.functions.bins import bin_from_edges
from mixcraft.functions.columns import col
from mixcraft.operators.quantiles import exact_quantiles


def bivariate_tables(df: DataFrame, numeric: Sequence[str], classes: Sequence[str], bins: int = 10) -> DataFrame:
    """How often each two levels of each two variables occur together: x, y, x_level, y_level, n and share of the x level.

    A numeric variable's levels are its quantile bins ('1', '2', ...), a class
    variable's its values; null is a level of its own. Equal combinations of all
    levels are counted first, so what is dealt out to the pairs is the number of
    combinations, not of rows.
    """
    edges = exact_quantiles(df, list(numeric), [i / bins for i in range(bins + 1)]) if numeric else {}
    level = {}
    for c in numeric:
        cuts = sorted({v for v in edges[c] if v is not None})
        level[c] = bin_from_edges(col(c), F.array(*map(F.lit, cuts))).cast("string") if cuts else F.lit(None).cast("string")
    level |= {c: col(c).cast("string") for c in classes}
    names = [f"v{i}" for i in range(len(level))]
    combined = df.select(*[e.alias(n) for n, e in zip(names, level.values())]).groupBy(*names).agg(F.count("*").alias("n"))
    pairs = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"v{i}").alias("x_level"),
                               F.col(f"v{j}").alias("y_level")) for (i, x), (j, y) in combinations(enumerate(level), 2)])
    counts = combined.select("n", F.inline(pairs)).groupBy("x", "y", "x_level", "y_level").agg(F.sum("n").alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("x", "y", "x_level")))
