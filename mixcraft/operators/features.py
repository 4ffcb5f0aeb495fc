"""Feature transformers: each one fits statistics on training rows and applies them to any table.

Fitted state is small (bounded by the number of columns, or by the number of
levels for encoders) and is stored through Spark so it can live on any
shared file system.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcraft.functions.bins import right_closed_bins
from mixcraft.functions.columns import col
from mixcraft.functions.stats import pearson
from mixcraft.operators.joins import lookup_join


# ---------------------------------------------------------------------------
# Small JSON state stored through Spark


def save_json(spark: SparkSession, obj: dict, path: str) -> None:
    """Write one JSON document to ``path`` (a folder) through Spark's writers."""
    spark.createDataFrame([(json.dumps(obj),)], "value string").coalesce(1).write.mode("overwrite").text(path)


def load_json(spark: SparkSession, path: str) -> dict:
    rows = spark.read.text(path).collect()
    return json.loads("".join(r.value for r in rows))


# ---------------------------------------------------------------------------
# Scalar statistics


def medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact medians (linear interpolation) of several columns."""
    from mixcraft.operators.quantiles import exact_quantiles

    if not cols:
        return {}
    return {c: v[0] for c, v in exact_quantiles(df, list(cols), [0.5]).items()}


def modes(df: DataFrame, cols: Sequence[str]) -> dict[str, object]:
    """Most frequent non-null value per column, the smallest one on ties."""
    out = {}
    for c in cols:
        r = (df.filter(col(c).isNotNull()).groupBy(col(c).alias("v")).agg(F.count(F.lit(1)).alias("n"))
             .orderBy(F.col("n").desc(), F.col("v").asc()).limit(1).collect())
        out[c] = r[0]["v"] if r else None
    return out


def impute(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls by fitted constants (medians or modes)."""
    return df.withColumns({c: F.coalesce(col(c), F.lit(v)) for c, v in values.items() if v is not None})


@dataclass
class ScaleStats:
    mean: dict[str, float | None]
    std: dict[str, float | None]


def fit_standard_scale(df: DataFrame, cols: Sequence[str]) -> ScaleStats:
    """Means and population standard deviations (nulls ignored)."""
    row = df.agg(*[F.avg(col(c)).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(col(c)).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    return ScaleStats({c: row[f"m{i}"] for i, c in enumerate(cols)}, {c: row[f"s{i}"] for i, c in enumerate(cols)})


def standard_scale(df: DataFrame, stats: ScaleStats) -> DataFrame:
    """(x - mean) / population sd; a constant column maps to 0; nulls stay null."""
    out = {}
    for c, m in stats.mean.items():
        s = stats.std[c]
        if m is None:
            continue
        out[c] = F.when(col(c).isNull(), F.lit(None).cast("double")).otherwise(
            F.lit(0.0) if not s else (col(c) - F.lit(m)) / F.lit(s))
    return df.withColumns(out)


def fit_minmax(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    row = df.agg(*[F.min(col(c)).alias(f"lo{i}") for i, c in enumerate(cols)],
                 *[F.max(col(c)).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(cols)}


def minmax_scale(df: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]],
                 low: float = 0.0, high: float = 1.0) -> DataFrame:
    """Map the fitted [lo, hi] onto [low, high]; no clipping; a constant column maps to ``low``."""
    out = {}
    for c, (lo, hi) in bounds.items():
        if lo is None or hi is None:
            out[c] = F.lit(None).cast("double")
        elif hi == lo:
            out[c] = F.when(col(c).isNotNull(), F.lit(float(low)))
        else:
            out[c] = F.lit(float(low)) + (col(c) - F.lit(float(lo))) / F.lit(float(hi - lo)) * F.lit(float(high - low))
    return df.withColumns(out)


def log1p_safe(x: Column) -> Column:
    """ln(1 + x), null where x is null or x <= -1."""
    return F.when(x > F.lit(-1.0), F.log1p(x))


def log_transform(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: log1p_safe(col(c)) for c in cols})


def inverse_log_transform(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """exp(v) - 1, the exact inverse of ``log_transform``."""
    return df.withColumns({c: F.expm1(col(c)) for c in cols})


def one_hot(df: DataFrame, column: str, levels: Sequence[str], prefix: str | None = None,
            namer=None) -> DataFrame:
    """One 0/1 integer column per fitted level; unseen values and null give all zeros."""
    prefix = prefix if prefix is not None else f"{column}_"
    namer = namer or (lambda v: f"{prefix}{v}")
    return df.withColumns({namer(v): (col(column) == F.lit(v)).cast("int") for v in levels}).withColumns(
        {namer(v): F.coalesce(col(namer(v)), F.lit(0)) for v in levels})


def fit_clip_bounds(df: DataFrame, cols: Sequence[str], method: str = "mean", k: float = 3.0,
                    lower_q: float = 0.01, upper_q: float = 0.99) -> dict[str, tuple[float | None, float | None]]:
    """Outlier bounds: mean +- k population sd, or the (lower_q, upper_q) percentiles."""
    if method == "mean":
        row = df.agg(*[F.avg(col(c)).alias(f"m{i}") for i, c in enumerate(cols)],
                     *[F.stddev_pop(col(c)).alias(f"s{i}") for i, c in enumerate(cols)]).first()
        out = {}
        for i, c in enumerate(cols):
            m, s = row[f"m{i}"], row[f"s{i}"]
            out[c] = (None, None) if m is None else (m - k * (s or 0.0), m + k * (s or 0.0))
        return out
    from mixcraft.operators.quantiles import exact_quantiles

    q = exact_quantiles(df, list(cols), [lower_q, upper_q])
    return {c: (q[c][0], q[c][1]) for c in cols}


def treat_outliers(df: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]],
                   action: str = "cap", replacement: Mapping[str, float] | None = None) -> DataFrame:
    """Cap to the bounds, drop rows outside them, or replace outside values (e.g. by the mean).

    Nulls stay null and are never dropped.
    """
    if action == "cap":
        out = {}
        for c, (lo, hi) in bounds.items():
            e = col(c)
            if lo is not None:
                e = F.when(e < F.lit(lo), F.lit(lo)).otherwise(e)
            if hi is not None:
                e = F.when(e > F.lit(hi), F.lit(hi)).otherwise(e)
            out[c] = e
        return df.withColumns(out)
    outside = F.lit(False)
    for c, (lo, hi) in bounds.items():
        cond = F.lit(False)
        if lo is not None:
            cond = cond | (col(c) < F.lit(lo))
        if hi is not None:
            cond = cond | (col(c) > F.lit(hi))
        if action == "drop":
            outside = outside | F.coalesce(cond, F.lit(False))
    if action == "drop":
        return df.filter(~outside)
    if action == "replace":
        rep = replacement or {}
        exprs = {}
        for c, (lo, hi) in bounds.items():
            cond = F.lit(False)
            if lo is not None:
                cond = cond | (col(c) < F.lit(lo))
            if hi is not None:
                cond = cond | (col(c) > F.lit(hi))
            exprs[c] = F.when(F.coalesce(cond, F.lit(False)), F.lit(rep.get(c))).otherwise(col(c))
        return df.withColumns(exprs)
    raise ValueError(f"unknown action {action!r}")


def ratio_features(df: DataFrame, rooms: str = "total_rooms", bedrooms: str = "total_bedrooms",
                   population: str = "population", households: str = "households",
                   add_bedrooms_per_room: bool = True) -> DataFrame:
    """rooms/households, population/households and optionally bedrooms/rooms; null on a zero divisor."""
    out = {"rooms_per_household": F.try_divide(col(rooms), col(households)),
           "population_per_household": F.try_divide(col(population), col(households))}
    if add_bedrooms_per_room:
        out["bedrooms_per_room"] = F.try_divide(col(bedrooms), col(rooms))
    return df.withColumns(out)


def drop_ratio_features(df: DataFrame) -> DataFrame:
    """Inverse of ``ratio_features``: remove the added columns."""
    return df.drop("rooms_per_household", "population_per_household", "bedrooms_per_room")


# ---------------------------------------------------------------------------
# Target encoding


def fit_target_encoding(df: DataFrame, cols: Sequence[str], target: str) -> tuple[DataFrame, float]:
    """Per (column, level): train row count and target mean, as one long table; plus the prior mean.

    The long table is built with one unpivot and one partially aggregated
    group-by, so all columns are fitted in a single shuffle.
    """
    prior = df.agg(F.avg(col(target))).first()[0]
    items = F.array(*[F.struct(F.lit(c).alias("column"), col(c).cast("string").alias("level")) for c in cols])
    long = df.select(F.explode(items).alias("__e"), col(target).alias("__y")).select("__e.*", "__y")
    table = (long.filter(F.col("level").isNotNull()).groupBy("column", "level")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("__y").alias("mean")))
    return table, prior


def apply_target_encoding(df: DataFrame, table: DataFrame, prior: float, cols: Mapping[str, str]) -> DataFrame:
    """Smoothed means ``lam*m + (1-lam)*prior`` with ``lam = 1/(1+exp(-(n-1)))`` (Micci-Barreca 2001).

    Levels seen once, unseen levels and null get the prior. ``cols`` maps each
    input column to its output name. Columns with few levels are encoded where the
    rows are; rows move only for a column with very many levels, and these come first.
    """
    weight = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col("n") - 1)))
    known = table.filter("n > 1").select(
        "column", F.col("level").alias("__level"),
        (weight * F.col("mean") + (F.lit(1.0) - weight) * F.lit(prior)).alias("__enc"))
    sizes = dict(known.groupBy("column").count().collect())  # one row per encoded column
    out = df
    for c in sorted(cols, key=lambda c: -sizes.get(c, 0)):
        levels = known.filter(F.col("column") == c).drop("column")
        out = lookup_join(out.withColumn("__level", col(c).cast("string")), levels, "__level", "left", sizes.get(c, 0))
        out = out.withColumn(cols[c], F.coalesce("__enc", F.lit(prior))).drop("__level", "__enc")
    return out.select(*[col(c) for c in df.columns], *[col(c) for c in cols.values() if c not in df.columns])


# ---------------------------------------------------------------------------
# Housing preparation


HOUSING_NUMERIC = ["longitude", "latitude", "housing_median_age", "total_rooms", "total_bedrooms",
                   "population", "households", "median_income"]
HOUSING_RATIOS = ["rooms_per_household", "population_per_household", "bedrooms_per_room"]
# Income band edges: (0, 1.5], (1.5, 3], (3, 4.5], (4.5, 6], (6, inf).
INCOME_EDGES = [0.0, 1.5, 3.0, 4.5, 6.0, float("inf")]


def income_band(x: Column) -> Column:
    return right_closed_bins(x, INCOME_EDGES)


def level_column_name(prefix: str, level: str) -> str:
    """'op_' plus the level in lower case with spaces as underscores."""
    return prefix + level.lower().replace(" ", "_")


@dataclass
class HousingPreparation:
    """Fitted housing preparation: medians, scale statistics and location levels."""

    medians: dict[str, float | None]
    mean: dict[str, float | None]
    std: dict[str, float | None]
    levels: list[str]
    category: str = "ocean_proximity"
    prefix: str = "op_"
    numeric: list[str] = field(default_factory=lambda: list(HOUSING_NUMERIC))

    @classmethod
    def fit(cls, df: DataFrame, levels: Sequence[str] | None = None) -> "HousingPreparation":
        med = medians(df, HOUSING_NUMERIC)
        filled = ratio_features(impute(df, med))
        stats = fit_standard_scale(filled, HOUSING_NUMERIC + HOUSING_RATIOS)
        if levels is None:
            levels = [r[0] for r in df.select("ocean_proximity").distinct().filter(
                F.col("ocean_proximity").isNotNull()).orderBy("ocean_proximity").collect()]
        return cls(med, stats.mean, stats.std, list(levels))

    def transform(self, df: DataFrame) -> DataFrame:
        out = ratio_features(impute(df, self.medians))
        out = standard_scale(out, ScaleStats(self.mean, self.std))
        out = one_hot(out, self.category, self.levels, namer=lambda v: level_column_name(self.prefix, v))
        return out

    def save(self, spark: SparkSession, path: str) -> None:
        save_json(spark, asdict(self), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "HousingPreparation":
        return cls(**load_json(spark, path))


# ---------------------------------------------------------------------------
# Weight of evidence, automatic binning and feature selection


def quantile_edges(df: DataFrame, column: str, n_bins: int = 10) -> list[float]:
    """Distinct quantile edges 0, 1/n, ..., 1 (linear interpolation)."""
    from mixcraft.operators.quantiles import exact_quantiles

    probs = [i / n_bins for i in range(n_bins + 1)]
    return sorted({v for v in exact_quantiles(df, {column: col(column).cast("double")}, probs)[column] if v is not None})


def woe_table(df: DataFrame, level: Column, target: str) -> DataFrame:
    """Per level: n0, n1, woe = ln(p0/p1) (null when a class is absent) and iv_part.

    The class totals are a one-row aggregate joined to the level counts.
    """
    y = col(target)
    counts = df.groupBy(level.alias("level")).agg(F.count_if(y == 0).alias("n0"), F.count_if(y == 1).alias("n1"))
    totals = df.agg(F.count_if(y == 0).alias("t0"), F.count_if(y == 1).alias("t1"))
    t = counts.crossJoin(F.broadcast(totals))
    p0 = F.try_divide(F.col("n0"), F.col("t0"))
    p1 = F.try_divide(F.col("n1"), F.col("t1"))
    woe = F.when((F.col("n0") > 0) & (F.col("n1") > 0), F.ln(p0 / p1))
    return t.select("level", F.col("n0").cast("bigint"), F.col("n1").cast("bigint"), woe.alias("woe"),
                    F.coalesce((p0 - p1) * woe, F.lit(0.0)).alias("iv_part"))


def rank_features(scores: DataFrame, score: str = "score", name: str = "feature", k: int | None = None) -> DataFrame:
    """Rank by score descending (nulls last, ties by name); keep ranks 1..k."""
    from pyspark.sql import Window

    ranked = scores.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col(score).desc_nulls_last(), F.col(name).asc())).cast("int"))
    return ranked.filter(F.col("rank") <= k) if k else ranked


def correlation_scores(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """|Pearson| of each feature with the target, one aggregate pass."""
    row = df.agg(*[pearson(col(f), col(target)).alias(f"r{i}") for i, f in enumerate(features)])
    items = F.array(*[F.struct(F.lit(f).alias("feature"), F.abs(F.col(f"r{i}")).alias("score"))
                      for i, f in enumerate(features)])
    return row.select(F.explode(items).alias("e")).select("e.*")
