"""Seeded, repeatable pseudo-random numbers from row keys.

A row's draw depends only on the seed and its key, so reruns, retries after a
lost executor and repartitioning all give the same assignment.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPAN = 1 << 53


def seeded_unit(seed: int, *cols: Column) -> Column:
    """A uniform draw in [0, 1) from ``xxhash64(seed, *cols)``."""
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return F.pmod(h, F.lit(_SPAN)).cast("double") / F.lit(float(_SPAN))


def seeded_bucket(seed: int, n: int, *cols: Column) -> Column:
    """An integer in 0..n-1 from the seeded hash."""
    return F.pmod(F.xxhash64(F.lit(int(seed) + 7919), *cols), F.lit(n)).cast("int")
