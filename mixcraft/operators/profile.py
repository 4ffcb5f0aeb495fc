"""Profiling tables.

Per-column statistics are fused into one aggregate wherever possible, so the
number of scans does not grow with the number of columns. Multi-column
profiles unpivot to a long (column, value) form and aggregate once by
column; grouped variants add the group key and overall rows come from
grouping sets in the same aggregate.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

import numpy as np

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixcraft.functions.bins import bin_from_edges
from mixcraft.functions.columns import col
from mixcraft.functions.stats import finite, pair_count, pearson, present


def melt(df: DataFrame, keys: Sequence[str], cols: Sequence[str], cast: str | None = "double",
         name: str = "column", value: str = "value") -> DataFrame:
    """Long form (keys..., column, value) with Spark's native ``unpivot``."""
    src = df.select(*[col(k) for k in keys], *[(col(c).cast(cast) if cast else col(c)).alias(c) for c in cols])
    return src.unpivot([col(k) for k in keys], [col(c) for c in cols], name, value)


# ---------------------------------------------------------------------------
# Numeric profiles

NUMERIC_PROBS = [0.1, 0.25, 0.5, 0.75, 0.9]


def numeric_profile(df: DataFrame, cols: Sequence[str], group: str | None, time: str | None) -> DataFrame:
    """Per column (and per group plus overall): counts, moments, percentiles, zeros, missing, date range."""
    keys = ([group] if group else []) + ([time] if time else [])
    long = melt(df, keys, cols).withColumn("value", present(F.col("value")))
    v = F.col("value")
    aggs = [
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.count_if(v.isNull()).alias("n_missing"), F.count(F.lit(1)).alias("__rows"),
        F.count_if(v == 0).alias("n_zero"),
    ]
    if time:
        aggs += [F.min(F.when(v.isNotNull(), col(time))).alias("first_week"),
                 F.max(F.when(v.isNotNull(), col(time))).alias("last_week")]
    from mixcraft.operators.quantiles import grouped_quantiles

    if group:
        agg = long.groupingSets([[col(group), F.col("column")], [F.col("column")]], col(group), F.col("column")).agg(
            *aggs, (F.grouping(col(group)) == 1).alias("__all"))
        # each value counts in its group and overall
        none = F.lit(None).cast(long.schema[group].dataType)
        both = F.array(*[F.struct(F.lit(o).alias("overall"), g.alias("g")) for o, g in ((False, col(group)), (True, none))])
        q = grouped_quantiles(long.select("column", "value", F.inline(both)), ["overall", "g", "column"], v, NUMERIC_PROBS)
        q = q.select(F.col("overall").alias("__o"), F.col("g").alias("__g"), F.col("column").alias("__c"), "__q")
        agg = agg.join(q, (F.col("__all") == F.col("__o")) & col(group).eqNullSafe(F.col("__g"))
                       & (F.col("column") == F.col("__c")), "left")
    else:
        agg = long.groupBy("column").agg(*aggs)
        q = grouped_quantiles(long, ["column"], v, NUMERIC_PROBS).select(F.col("column").alias("__c"), "__q")
        agg = agg.join(q, F.col("column") == F.col("__c"), "left")
    out = agg.select(
        *([col(group)] if group else []), "column", F.col("n").cast("bigint"), "mean", "std", "min",
        *[F.col("__q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(NUMERIC_PROBS)], "max",
        F.col("n_missing").cast("bigint"), (F.col("n_missing") / F.col("__rows")).alias("missing_frac"),
        F.col("n_zero").cast("bigint"), *(["first_week", "last_week"] if time else []))
    return out


def segmented_profile(df: DataFrame, segment: str, cols: Sequence[str]) -> DataFrame:
    """Per segment and column: n, n_missing, mean, sample std, min, median, max."""
    from mixcraft.operators.quantiles import grouped_quantiles

    long = melt(df, [segment], cols).withColumnRenamed(segment, "segment")
    v = F.col("value")
    stats = long.groupBy("segment", "column").agg(
        F.count(v).cast("bigint").alias("n"), F.count_if(v.isNull()).cast("bigint").alias("n_missing"),
        F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"))
    med = grouped_quantiles(long, ["segment", "column"], v, [0.5]).select(
        F.col("segment").alias("__s"), F.col("column").alias("__c"), F.col("__q")[0].alias("median"))
    j = stats.join(med, F.col("segment").eqNullSafe(F.col("__s")) & (F.col("column") == F.col("__c")), "left")
    return j.select("segment", "column", "n", "n_missing", "mean", "std", "min", "median", "max")


def bivariate_summary(df: DataFrame, level: str, value: str) -> DataFrame:
    """Box statistics of ``value`` within each level."""
    from mixcraft.operators.quantiles import grouped_quantiles

    v = col(value)
    stats = df.groupBy(col(level)).agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.min(v).alias("min"),
                                       F.max(v).alias("max"), F.avg(v).alias("mean"))
    q = grouped_quantiles(df, [level], v, [0.25, 0.5, 0.75]).select(col(level).alias("__l"), "__q")
    j = stats.join(q, col(level).eqNullSafe(F.col("__l")), "left")
    return j.select(col(level), "n", "min", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
                    F.col("__q")[2].alias("q3"), "max", "mean")


def time_series_profile(df: DataFrame, by: str, time: str, group: str, sums: Sequence[str],
                        means: Sequence[str], unit: str = "month") -> DataFrame:
    """Per ``by`` and period: distinct series, sums and means (nulls ignored)."""
    period = F.to_date(F.date_trunc(unit, col(time).cast("timestamp")))
    return df.groupBy(col(by), period.alias(unit)).agg(
        F.count_distinct(col(group)).cast("bigint").alias("n_groups"),
        *[F.sum(col(c)).alias(c) for c in sums], *[F.avg(col(c)).alias(c) for c in means])


# ---------------------------------------------------------------------------
# String-column profiles


def _long_strings(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return melt(df, [], cols, cast="string")


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, value, n) for every value (null included) of every column: one shuffle."""
    return _long_strings(df, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def categorical_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Missing share, level count (null is a level) and all tied most frequent non-null levels."""
    counts = value_counts(df, cols)
    per = counts.groupBy("column").agg(
        F.sum("n").alias("__rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_missing"),
        F.count(F.lit(1)).alias("n_levels"), F.max(F.when(F.col("value").isNotNull(), F.col("n"))).alias("mode_count"))
    modes = (counts.join(per.select("column", "mode_count"), "column")
             .filter(F.col("value").isNotNull() & (F.col("n") == F.col("mode_count")))
             .groupBy("column").agg(F.sort_array(F.collect_list("value")).alias("modes")))
    return per.join(modes, "column", "left").select(
        "column", F.col("n_missing").cast("bigint"), (F.col("n_missing") / F.col("__rows")).alias("missing_frac"),
        F.col("n_levels").cast("bigint"), F.coalesce(F.col("modes"), F.array().cast("array<string>")).alias("modes"),
        F.col("mode_count").cast("bigint"))


def top_k_per_key(df: DataFrame, key: str, order: Sequence[Column], k: int, buckets: int = 64,
                  rank_name: str = "rank") -> DataFrame:
    """The first k rows per ``key`` by ``order``, without ranking a whole key in one task.

    Rows are first ranked inside (key, hash bucket of the row) and only the
    top k of each bucket survive; the final ranking per key then sees at most
    k x ``buckets`` rows. ``order`` must be a total order for a stable result.
    """
    bucket = F.pmod(F.xxhash64(*[c for c in df.columns if c != key]), F.lit(buckets))
    inner = Window.partitionBy(F.col(key), F.col("__bucket")).orderBy(*order)
    cand = (df.withColumn("__bucket", bucket).withColumn("__r", F.row_number().over(inner))
            .filter(F.col("__r") <= k).drop("__bucket", "__r"))
    outer = Window.partitionBy(F.col(key)).orderBy(*order)
    return cand.withColumn(rank_name, F.row_number().over(outer)).filter(F.col(rank_name) <= k)


def frequency_table(df: DataFrame, cols: Sequence[str], k: int = 10) -> DataFrame:
    """Top-k values per column by count (ties: value ascending, null first), with shares."""
    counts = value_counts(df, cols)
    totals = df.agg(F.count(F.lit(1)).alias("__rows"))
    top = top_k_per_key(counts, "column", [F.col("n").desc(), F.col("value").asc_nulls_first()], k)
    return top.crossJoin(F.broadcast(totals)).select(
        "column", "value", F.col("n").cast("bigint"), (F.col("n") / F.col("__rows")).alias("share"),
        F.col("rank").cast("int"))


def variable_summary(df: DataFrame, k: int = 5) -> DataFrame:
    """Per column: type name, distinct non-null count and the k smallest distinct values (string order)."""
    cols = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    distinct = _long_strings(df, cols).filter(F.col("value").isNotNull()).distinct()
    counts = distinct.groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct"))
    smallest = top_k_per_key(distinct, "column", [F.col("value").asc()], k).groupBy("column").agg(
        F.sort_array(F.collect_list("value")).alias("samples"))
    type_map = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(types[c]))])
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return names.join(counts, "column", "left").join(smallest, "column", "left").select(
        "column", type_map[F.col("column")].alias("data_type"),
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
        F.coalesce(F.col("samples"), F.array().cast("array<string>")).alias("samples"))


# ---------------------------------------------------------------------------
# Table health


def _missing_expr(f: T.StructField) -> Column:
    c = col(f.name)
    if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return c.isNull()


def missing_summary(df: DataFrame) -> DataFrame:
    """Missing count and percentage per column (null, or NaN/inf in floating columns); one scan."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(_missing_expr(f)).alias(f"m{i}") for i, f in enumerate(fields)])
    items = F.array(*[F.struct(F.lit(f.name).alias("column"), F.col(f"m{i}").cast("bigint").alias("n_missing"))
                      for i, f in enumerate(fields)])
    return wide.select("__rows", F.explode(items).alias("e")).select(
        "e.column", "e.n_missing", F.try_divide(F.col("e.n_missing") * 100.0, F.col("__rows")).alias("missing_pct"))


def _column_signatures(df: DataFrame) -> list[int]:
    """One number per column from one scan; columns equal on every row have equal numbers.

    Each value is hashed together with a digest of its whole row, so the order of
    the rows doesn't matter while the row that a value stands in does. 24 bits of
    each hash enter the sum, which keeps it exact for up to 10^12 rows.
    """
    fields = df.schema.fields
    if not fields:
        return []
    rows = df.select(*[col(f.name).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = rows.withColumn("digest", F.xxhash64(*rows.columns))
    found = rows.agg(*[F.sum(F.shiftright(F.xxhash64("digest", f"c{i}"), 40)).alias(f"s{i}")
                       for i in range(len(fields))]).first()
    return [found[f"s{i}"] or 0 for i in range(len(fields))]


def equal_column_pairs(df: DataFrame) -> list[tuple[str, str]]:
    """Pairs of same-typed columns equal on every row (null-safe), in table order.

    Signatures tell which columns can be equal; a second scan compares the rows of
    these with the first column of their group, and those that differ form groups anew.
    """
    fields = df.schema.fields
    alike = defaultdict(list)
    for i, signature in enumerate(_column_signatures(df)):
        alike[fields[i].dataType.simpleString(), signature].append(i)
    open_groups, pairs = [g for g in alike.values() if len(g) > 1], []
    while open_groups:
        row = df.agg(*[F.coalesce(F.bool_and(col(fields[g[0]].name).eqNullSafe(col(fields[j].name))), F.lit(True)).alias(f"e{j}")
                       for g in open_groups for j in g[1:]]).first()
        left = []
        for first, *others in open_groups:
            equal = [first] + [j for j in others if row[f"e{j}"]]
            pairs += combinations(equal, 2)
            left.append([j for j in others if not row[f"e{j}"]])
        open_groups = [g for g in left if len(g) > 1]
    return [(fields[i].name, fields[j].name) for i, j in sorted(pairs)]


def duplicate_columns(df: DataFrame) -> DataFrame:
    """(column_a, column_b) for every pair of columns equal on every row, a before b in table order."""
    pairs = equal_column_pairs(df)
    return df.sparkSession.createDataFrame(pairs, "column_a string, column_b string")


def data_health(df: DataFrame) -> DataFrame:
    """One row: shape, numeric share, missing cells, duplicate rows and duplicate columns."""
    fields = df.schema.fields
    n_cols = len(fields)
    n_num = sum(isinstance(f.dataType, T.NumericType) for f in fields)
    missing = F.lit(0)
    for f in fields:
        missing = missing + F.count_if(_missing_expr(f) if not isinstance(f.dataType, (T.DoubleType, T.FloatType))
                                       else col(f.name).isNull() | F.isnan(col(f.name)))
    base = df.agg(F.count(F.lit(1)).alias("n_rows"), missing.alias("__missing"))
    distinct = df.distinct().agg(F.count(F.lit(1)).alias("__distinct"))
    dup_cols = {b for _, b in equal_column_pairs(df)}
    return base.crossJoin(distinct).select(
        F.col("n_rows").cast("bigint"), F.lit(n_cols).alias("n_cols"),
        F.lit(100.0 * n_num / n_cols).alias("numeric_col_pct"), F.lit(100.0 - 100.0 * n_num / n_cols).alias("other_col_pct"),
        F.try_divide(F.col("__missing") * 100.0, F.col("n_rows") * F.lit(n_cols)).alias("missing_cell_pct"),
        F.try_divide((F.col("n_rows") - F.col("__distinct")) * 100.0, F.col("n_rows")).alias("duplicate_row_pct"),
        F.lit(100.0 * len(dup_cols) / n_cols).alias("duplicate_col_pct"))


# ---------------------------------------------------------------------------
# Outliers


def outlier_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: values beyond 3 sample sd of the mean, beyond the 1.5 IQR fences, and infinities.

    Statistics (one aggregate over finite values) are bounded by the column
    count; the counting pass uses them as literals.
    """
    from mixcraft.operators.quantiles import exact_quantiles

    stats = df.agg(*[x for i, c in enumerate(cols) for x in (
        F.avg(finite(col(c))).alias(f"m{i}"), F.stddev_samp(finite(col(c))).alias(f"s{i}"))]).first().asDict()
    quartiles = exact_quantiles(df, {c: finite(col(c)) for c in cols}, [0.25, 0.75])
    for i, c in enumerate(cols):
        stats[f"q{i}"] = None if quartiles[c][0] is None else quartiles[c]
    aggs = []
    for i, c in enumerate(cols):
        x = finite(col(c))
        m, s, q = stats[f"m{i}"], stats[f"s{i}"], stats[f"q{i}"]
        sig = F.lit(False) if m is None or s is None else F.abs(x - F.lit(m)) > F.lit(3.0 * s)
        if q:
            iqr = q[1] - q[0]
            fence = (x < F.lit(q[0] - 1.5 * iqr)) | (x > F.lit(q[1] + 1.5 * iqr))
        else:
            fence = F.lit(False)
        aggs += [F.count_if(sig).alias(f"a{i}"), F.count_if(fence).alias(f"b{i}"),
                 F.count_if(F.abs(col(c)) == F.lit(float("inf"))).alias(f"c{i}")]
    wide = df.agg(*aggs)
    items = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"a{i}").cast("bigint").alias("n_sigma"),
                               F.col(f"b{i}").cast("bigint").alias("n_iqr"),
                               F.col(f"c{i}").cast("bigint").alias("n_infinite")) for i, c in enumerate(cols)])
    return wide.select(F.explode(items).alias("e")).select("e.*")


def zscore_outliers(df: DataFrame, cols: Sequence[str], group: str, time: str, threshold: float = 3.0) -> DataFrame:
    """Rows with |z| above ``threshold``, z from overall ('all') and per-group ('group') mean and sample sd.

    Statistics are aggregates joined back on (column) and (group, column);
    no window spans the whole table.
    """
    long = melt(df, [group, time], cols).filter(F.col("value").isNotNull())
    v = F.col("value")
    overall = long.groupBy("column").agg(F.avg(v).alias("__m"), F.stddev_samp(v).alias("__s"))
    grouped = long.groupBy(col(group), "column").agg(F.avg(v).alias("__m"), F.stddev_samp(v).alias("__s"))

    def flagged(stats: DataFrame, on: list[str], scope: str) -> DataFrame:
        j = long.join(stats, on=on)
        z = (v - F.col("__m")) / F.col("__s")
        return j.filter(F.col("__s").isNotNull() & (F.col("__s") != 0) & (F.abs(z) > threshold)).select(
            F.lit(scope).alias("scope"), col(group), "column", col(time), v.alias("value"), z.alias("z"))

    return flagged(F.broadcast(overall), ["column"], "all").unionByName(flagged(grouped, [group, "column"], "group"))


# ---------------------------------------------------------------------------
# Distributions


def level_densities(df: DataFrame, level: Column, cols: Sequence[str], points: int = 50) -> DataFrame:
    """Gaussian kernel density of each column within each level, on one even grid per column (bandwidth s n^(-1/5)).

    The grid spans the column's range over all levels. ``level`` has few values;
    rows without one are left out. One aggregate gets n, s, min and max. A second
    scan lets each partition add up, with NumPy, the kernel of its values at every
    grid point; Spark sums those partial rows. Rows are never multiplied by the
    grid. The density is null where a level has one value or equal values only.
    """
    import pandas as pd

    names = [f"v{i}" for i in range(len(cols))]
    data = df.select(level.cast("string").alias("level"), *[present(col(c).cast("double")).alias(v) for c, v in zip(cols, names)])
    data = data.filter("level is not null")
    stats = data.groupBy("level").agg(*[f(v).alias(f"{k}{v}") for v in names for k, f in (
        ("n", F.count), ("s", F.stddev_samp), ("lo", F.min), ("hi", F.max))]).collect()
    grids = {}
    for v in names:
        ends = [(r[f"lo{v}"], r[f"hi{v}"]) for r in stats if r[f"n{v}"]]
        if ends:
            lo, hi = min(e[0] for e in ends), max(e[1] for e in ends)
            grids[v] = np.array([lo + k * (hi - lo) / (points - 1) for k in range(points)])
    widths = {(r.level, v): r[f"s{v}"] * r[f"n{v}"] ** (-0.2) for r in stats for v in names if r[f"s{v}"]}

    def partial_sums(batches):
        sums = {key: np.zeros(points) for key in widths}
        for pdf in batches:
            for name, part in pdf.groupby("level"):
                for v in names:
                    if (name, v) not in widths:
                        continue
                    x = part[v].dropna().to_numpy(dtype=float)
                    for start in range(0, len(x), 4096):
                        u = (grids[v][None, :] - x[start:start + 4096, None]) / widths[name, v]
                        sums[name, v] += np.exp(-0.5 * u * u).sum(axis=0)
        for (name, v), total in sums.items():
            yield pd.DataFrame({"level": name, "v": v, "k": np.arange(points, dtype="int32"), "s": total})

    sums = {}
    if widths:
        sums = {(r.level, r.v, r.k): r.s for r in data.mapInPandas(partial_sums, "level string, v string, k int, s double")
                .groupBy("level", "v", "k").agg(F.sum("s").alias("s")).collect()}
    rows = []
    for r in stats:
        for c, v in zip(cols, names):
            n, h = r[f"n{v}"], widths.get((r.level, v))
            for k, x in enumerate(grids[v] if n else []):
                d = sums[r.level, v, k] / (n * h * math.sqrt(2 * math.pi)) if h else None
                rows.append((c, r.level, k, float(x), n, d))
    return df.sparkSession.createDataFrame(
        rows, "column string, level string, grid_index int, x double, n bigint, density double")


def density_table(df: DataFrame, cols: Sequence[str], points: int = 50) -> DataFrame:
    """Gaussian kernel density of each column on an even grid (see ``level_densities``)."""
    return level_densities(df, F.lit("all"), cols, points).select("column", "grid_index", "x", "density")


def percentile_levels() -> list[float]:
    """0.2..0.8 by 0.2, 1..99 by 1, 99.2..99.8 by 0.2 (107 levels, in percent)."""
    return [0.2, 0.4, 0.6, 0.8] + [float(p) for p in range(1, 100)] + [99.2, 99.4, 99.6, 99.8]


def percentile_table(df: DataFrame, cols: Sequence[str], levels: Sequence[float] | None = None) -> DataFrame:
    """Percentile curve per column (exact, linear interpolation) from one aggregate."""
    from mixcraft.operators.quantiles import exact_quantiles

    levels = list(levels or percentile_levels())
    q = exact_quantiles(df, list(cols), [p / 100.0 for p in levels])
    rows = [(c, float(p), v) for c in cols for p, v in zip(levels, q[c])]
    return df.sparkSession.createDataFrame(rows, "column string, pct double, value double")


# ---------------------------------------------------------------------------
# Associations


def correlation_pairs(df: DataFrame, cols: Sequence[str], high: float = 0.6) -> DataFrame:
    """Pearson correlation of every unordered pair (table order), pairwise complete, from one moments scan."""
    from mixcraft.operators.moments import cross_moments

    r = cross_moments(df, cols).correlation()
    rows = []
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            v = None if np.isnan(r[i, j]) else float(r[i, j])
            rows.append((cols[i], cols[j], v, None if v is None else abs(v), None if v is None else abs(v) > high))
    return df.sparkSession.createDataFrame(
        rows, "column_a string, column_b string, corr double, abs_corr double, high boolean")


def covariance_top_pairs(df: DataFrame, cols: Sequence[str], k: int = 50) -> DataFrame:
    """The k pairs with the largest |corr|, with sample covariance; ties by table order.

    Pairs use rows where both values are present (null and NaN are missing).
    """
    from mixcraft.operators.moments import cross_moments

    m = cross_moments(df, cols)
    r, c = m.correlation(), m.covariance(ddof=1)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    pairs.sort(key=lambda ij: (np.isnan(r[ij]), -abs(r[ij]) if not np.isnan(r[ij]) else 0.0, ij[0], ij[1]))
    rows = [(rank, cols[i], cols[j], None if np.isnan(c[i, j]) else float(c[i, j]),
             None if np.isnan(r[i, j]) else float(r[i, j])) for rank, (i, j) in enumerate(pairs[:k], start=1)]
    return df.sparkSession.createDataFrame(rows, "rank int, column_a string, column_b string, covariance double, corr double")


def target_correlation(df: DataFrame, cols: Sequence[str], target: str, group: str) -> DataFrame:
    """Pearson with the target per group and overall (group null), with the pair count."""
    long = melt(df, [group, target], cols)
    v, y = F.col("value"), col(target)
    agg = long.groupingSets([[col(group), F.col("column")], [F.col("column")]], col(group), F.col("column")).agg(
        pair_count(v, y).cast("bigint").alias("n"), pearson(v, y).alias("corr"))
    return agg.select(col(group), "column", "n", "corr")


def correlation_ratio(df: DataFrame, category: str, cols: Sequence[str]) -> DataFrame:
    """eta = sqrt(SS_between / SS_total) of each column across levels (0 when SS_between is 0)."""
    long = melt(df, [category], cols).filter(F.col("value").isNotNull())
    v = F.col("value")
    levels = long.groupBy("column", col(category)).agg(F.count(v).alias("__n"), F.avg(v).alias("__m"))
    overall = long.groupBy("column").agg(F.avg(v).alias("__mu"), (F.var_pop(v) * F.count(v)).alias("__sst"))
    ssb = levels.join(overall, "column").groupBy("column").agg(
        F.sum(F.col("__n") * F.pow(F.col("__m") - F.col("__mu"), 2)).alias("__ssb"), F.first("__sst").alias("__sst"))
    eta = F.when(F.col("__ssb") == 0, F.lit(0.0)).otherwise(F.sqrt(F.try_divide(F.col("__ssb"), F.col("__sst"))))
    return ssb.select("column", F.least(eta, F.lit(1.0)).alias("eta"))


def normality_rank(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Skewness, kurtosis (non-excess) and the Jarque-Bera statistic; rank 1 is the most normal."""
    long = melt(df, [], cols).filter(F.col("value").isNotNull())
    v = F.col("value")
    agg = long.groupBy("column").agg(F.count(v).alias("n"), F.skewness(v).alias("__s"), F.kurtosis(v).alias("__k"),
                                     F.var_pop(v).alias("__var"))
    const = F.col("__var") == 0
    s = F.when(~const, F.col("__s"))
    k = F.when(~const, F.col("__k") + 3.0)
    jb = F.col("n") / 6.0 * (F.pow(s, 2) + F.pow(k - 3.0, 2) / 4.0)
    out = agg.select("column", F.col("n").cast("bigint"), s.alias("skewness"), k.alias("kurtosis"), jb.alias("jb"))
    return out.withColumn("rank", F.row_number().over(Window.orderBy(F.col("jb").asc_nulls_last(), "column")).cast("int"))


def information_scores(df: DataFrame, features: Sequence[str], target: str, n_bins: int = 10) -> DataFrame:
    """Correlation and mutual information (decile bins of feature and target) of each feature with the target.

    Edges come from one aggregate of exact percentiles; joint bin counts from
    one grouped aggregate over an unpivoted (feature, bin, target bin) table.
    """
    from mixcraft.operators.quantiles import exact_quantiles

    probs = [i / n_bins for i in range(n_bins + 1)]
    y = col(target)
    exprs = {}
    for i, f in enumerate(features):
        exprs[f"ef{i}"] = col(f)
        exprs[f"et{i}"] = F.when(col(f).isNotNull(), y)
    q = exact_quantiles(df, exprs, probs)
    corr = df.agg(*[pearson(col(f), y).alias(f"r{i}") for i, f in enumerate(features)]).first()
    edges = {**{k: [v for v in vals if v is not None] for k, vals in q.items()}, **corr.asDict()}

    def dedup(a):
        return sorted(set(a or []))

    items = []
    for i, f in enumerate(features):
        ef = F.array(*[F.lit(float(e)) for e in dedup(edges[f"ef{i}"])])
        et = F.array(*[F.lit(float(e)) for e in dedup(edges[f"et{i}"])])
        items.append(F.when(col(f).isNotNull() & y.isNotNull(), F.struct(
            F.lit(f).alias("feature"), bin_from_edges(col(f), ef).alias("bf"), bin_from_edges(y, et).alias("bt"))))
    long = df.select(F.explode(F.array(*items)).alias("e")).filter(F.col("e").isNotNull()).select("e.*")
    joint = long.groupBy("feature", "bf", "bt").agg(F.count(F.lit(1)).alias("n"))
    wf = Window.partitionBy("feature")
    j = joint.select("feature", "bf", "bt", "n", F.sum("n").over(wf).alias("__tot"),
                     F.sum("n").over(Window.partitionBy("feature", "bf")).alias("__na"),
                     F.sum("n").over(Window.partitionBy("feature", "bt")).alias("__nb"))
    p = F.col("n") / F.col("__tot")
    mi = j.groupBy("feature").agg(F.sum(p * F.ln(p / ((F.col("__na") / F.col("__tot")) * (F.col("__nb") / F.col("__tot"))))).alias("mutual_info"))
    corr = df.sparkSession.createDataFrame([(f, edges[f"r{i}"]) for i, f in enumerate(features)],
                                           "feature string, corr double")
    return corr.join(mi, "feature", "left").select("feature", "corr", "mutual_info")
