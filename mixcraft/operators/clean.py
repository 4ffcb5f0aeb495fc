"""Cleaning operators: strings, missing values, coalescing, de-duplication, collapsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixcraft.functions.columns import col, double_columns, string_columns
from mixcraft.functions.stats import finite
from mixcraft.functions.text import squish


def clean_strings(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Trim, collapse inner white space and turn empty strings into null (all string columns by default)."""
    cols = list(cols) if cols is not None else string_columns(df)
    return df.withColumns({c: squish(col(c)) for c in cols}) if cols else df


def normalize_missing(df: DataFrame, cols: Sequence[str] | None = None,
                      tokens: Sequence[str] = (), fill: float | None = None) -> DataFrame:
    """NaN and +-inf become null in floating columns; listed string tokens become null.

    ``fill`` then replaces remaining nulls in those floating columns.
    """
    dcols = list(cols) if cols is not None else double_columns(df)
    out = df.withColumns({c: finite(col(c)) for c in dcols}) if dcols else df
    if tokens:
        scols = string_columns(out)
        out = out.withColumns({c: F.when(~col(c).isin(list(tokens)), col(c)) for c in scols})
    if fill is not None and dcols:
        out = out.fillna(fill, subset=dcols)
    return out


def coalesce_columns(df: DataFrame, target: str, sources: Sequence[str], drop: bool = True) -> DataFrame:
    """``target`` takes the first non-null of ``sources``; the other sources are dropped."""
    out = df.withColumn(target, F.coalesce(*[col(s) for s in sources]))
    extra = [s for s in sources if s != target]
    return out.drop(*extra) if drop else out


def dedup_keep(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
               keep: str = "first") -> DataFrame:
    """One row per key: the first (or last) row by ``order``; null keys compare equal.

    Written as ``min``/``max`` of a struct led by the order columns, so Spark
    runs it as a partially aggregated hash aggregate: a hot key is combined on
    the map side instead of being sorted inside a single task.
    ``order`` must make rows unique within a key for a deterministic result.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(*[o.alias(f"__order{i}") for i, o in enumerate(order_cols)],
                      *[col(c).alias(c) for c in rest])
    pick = F.min(packed) if keep == "first" else F.max(packed)
    out = df.groupBy(*[col(k) for k in keys]).agg(pick.alias("__pick"))
    return out.select(*[col(c) for c in df.columns if c in keys],
                      *[F.col("__pick").getField(c).alias(c) for c in rest]).select(*[col(c) for c in df.columns])


def latest_versions(df: DataFrame, versioned: Sequence[str]) -> DataFrame:
    """One row per line: the version that is largest in the ``versioned`` columns, compared in order, null lowest.

    The other columns identify a line. Each task keeps one version per line
    before the shuffle, so a line that was sent many times costs no more than any other.
    """
    line = [c for c in df.columns if c not in versioned]
    latest = F.max(F.struct(*[col(c) for c in versioned])).alias("_latest")
    return df.groupBy(*[col(c) for c in line]).agg(latest).select(*[col(c) for c in line], "_latest.*").select(
        *[col(c) for c in df.columns])


def collapse_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, each other column taking its largest non-null value."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    return (df.groupBy(*[col(k) for k in keys]).agg(*[F.max(col(c)).alias(c) for c in rest])
            .select(*[col(c) for c in df.columns]))


def negate(pred: Column) -> Column:
    """Negation that keeps rows where ``pred`` is null, as pandas boolean masks do."""
    return ~F.coalesce(pred, F.lit(False))


def is_double(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def append_rows(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing from a frame become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def first_and_last(df: DataFrame, by: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest and the ``n`` with the largest value of ``by``, with their place.

    ``end`` is "lowest" or "highest" and ``rank`` counts from 1 at that end. Equal values are
    ordered by the other columns, rows without a value take no part. Each task keeps
    ``n`` rows at most, so the table is never sorted as a whole.
    """
    rest, rows = [c for c in df.columns if c != by], df.filter(col(by).isNotNull())
    ends = []
    for name, value in (("lowest", col(by).asc()), ("highest", col(by).desc())):
        order = [value, *[col(c).asc_nulls_last() for c in rest]]
        ends.append(rows.orderBy(*order).limit(n).select(
            F.lit(name).alias("end"), F.row_number().over(Window.orderBy(*order)).alias("rank"), *[col(c) for c in df.columns]))
    return append_rows(*ends)


def align_outer(left: DataFrame, right: DataFrame, on: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Full outer join on ``on`` that coalesces the key columns and any other shared column (left first).

    With ``null_safe`` null keys match each other, as pandas merges do.
    """
    on = list(on)
    shared = [c for c in left.columns if c in right.columns and c not in on]
    la = left.select(*[col(c).alias(f"__l_{c}") for c in left.columns])
    ra = right.select(*[col(c).alias(f"__r_{c}") for c in right.columns])
    cond = None
    for k in on:
        e = F.col(f"__l_{k}").eqNullSafe(F.col(f"__r_{k}")) if null_safe else F.col(f"__l_{k}") == F.col(f"__r_{k}")
        cond = e if cond is None else cond & e
    j = la.join(ra, cond, "full")
    keep = [F.coalesce(F.col(f"__l_{c}"), F.col(f"__r_{c}")).alias(c) for c in on + shared]
    keep += [F.col(f"__l_{c}").alias(c) for c in left.columns if c not in on and c not in shared]
    keep += [F.col(f"__r_{c}").alias(c) for c in right.columns if c not in on and c not in shared]
    return j.select(*keep)
