"""Window and time-series features.

Row order is never implicit: every operator takes explicit group and order
columns. Panel windows are partitioned by the series key; a series holds one
row per period, so each window partition is bounded by the length of the
calendar, not by the data volume.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixcraft.functions.columns import col
from mixcraft.functions.stats import pearson


def _window(group: Sequence[str], order: Sequence[str]):
    return Window.partitionBy(*[col(g) for g in group]).orderBy(*[col(o) for o in order])


# ---------------------------------------------------------------------------
# Customer history


def customer_history(df: DataFrame, customer: str, date: str, tiebreak: Sequence[str],
                     row_id: Sequence[str], first_flag: str = "first_time_customer",
                     gap_name: str = "days_since_last_purchase") -> DataFrame:
    """First-purchase flag and days since the customer's previous row.

    ``first_flag`` is 1 on every row dated on the customer's earliest date.
    ``gap_name`` is the day difference to the previous row when a customer's
    rows are ordered by (date, *tiebreak, *row_id): only the first row of a
    date can differ from its predecessor's date, so the gap is the distance to
    the customer's previous distinct date on that row, and 0 on the others.

    This avoids a row-level window per customer (a hot customer would be
    sorted inside one task). Instead: one partially aggregated pass over
    (customer, date), a window over the distinct dates of each customer (bounded
    by the calendar), and an equi-join back. ``row_id`` must make rows unique
    so that exactly one row per date carries the gap. Null customers form one
    group of their own.
    """
    order = F.struct(*[col(c) for c in tiebreak], *[col(c) for c in row_id])
    days = df.groupBy(col(customer).alias("__c"), col(date).alias("__d")).agg(F.min(order).alias("__first"))
    per_cust = Window.partitionBy("__c")
    w = per_cust.orderBy("__d")
    days = days.select(
        "__c", "__d", "__first",
        F.coalesce(F.datediff("__d", F.lag("__d").over(w)), F.lit(0)).alias("__gap"),
        (F.col("__d") == F.min("__d").over(per_cust)).cast("int").alias("__is_first"),
    )
    cond = col(customer).eqNullSafe(F.col("__c")) & col(date).eqNullSafe(F.col("__d"))
    out = df.join(days, on=cond, how="left")
    return out.withColumns({
        first_flag: F.coalesce(F.col("__is_first"), F.lit(0)).cast("int"),
        gap_name: F.when(order.eqNullSafe(F.col("__first")), F.col("__gap")).otherwise(F.lit(0)).cast("int"),
    }).drop("__c", "__d", "__first", "__gap", "__is_first")


# ---------------------------------------------------------------------------
# Panel features (wide output; see ``melt_features`` for the long form)


def fill_gaps(df: DataFrame, group: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Backward fill, then forward fill, within each group; values never cross groups."""
    w = _window(group, order)
    ahead = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    behind = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.coalesce(F.first(col(c), ignorenulls=True).over(ahead),
                                         F.last(col(c), ignorenulls=True).over(behind)) for c in cols})


def trend_index(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "trend") -> DataFrame:
    """Row number 1..n within each group in time order (missing periods are skipped)."""
    return df.withColumn(name, F.row_number().over(_window(group, order)).cast("int"))


def seasonality_index(df: DataFrame, target: str, date: str,
                      names: tuple[str, str] = ("s_index_weekly", "s_index_monthly")) -> DataFrame:
    """Mean target per ISO week and per calendar month, each over the overall mean.

    The period tables have at most 53 and 12 rows, so they are broadcast.
    """
    y = col(target)
    overall = df.agg(F.avg(y).alias("__all"))
    weekly = df.groupBy(F.weekofyear(col(date)).alias("__wk")).agg(F.avg(y).alias("__wk_mean"))
    monthly = df.groupBy(F.month(col(date)).alias("__mo")).agg(F.avg(y).alias("__mo_mean"))
    out = (df.withColumns({"__wk": F.weekofyear(col(date)), "__mo": F.month(col(date))})
           .join(F.broadcast(weekly), "__wk", "left").join(F.broadcast(monthly), "__mo", "left")
           .crossJoin(F.broadcast(overall)))
    return out.withColumns({
        names[0]: F.try_divide(F.col("__wk_mean"), F.col("__all")),
        names[1]: F.try_divide(F.col("__mo_mean"), F.col("__all")),
    }).drop("__wk", "__mo", "__wk_mean", "__mo_mean", "__all")


def lag_features(df: DataFrame, group: Sequence[str], order: Sequence[str], cols: Sequence[str],
                 lags: Sequence[int]) -> DataFrame:
    """``{c}_lag_{k}``: the value k rows earlier in the group; nulls and missing rows give 0."""
    w = _window(group, order)
    return df.withColumns({f"{c}_lag_{k}": F.coalesce(F.lag(col(c), k).over(w), F.lit(0.0))
                           for c in cols for k in lags})


def stocking_lag(df: DataFrame, group: Sequence[str], order: Sequence[str], cols: Sequence[str],
                 windows: Sequence[int]) -> DataFrame:
    """``{c}_stock_{w}``: current value plus the non-null values of the previous w-1 rows.

    Null when the current value is null; w = 1 is the value itself.
    """
    base = _window(group, order)
    out = {}
    for c in cols:
        for k in windows:
            if k <= 1:
                out[f"{c}_stock_{k}"] = col(c)
            else:
                prev = F.sum(col(c)).over(base.rowsBetween(1 - k, -1))
                out[f"{c}_stock_{k}"] = F.when(col(c).isNotNull(), col(c) + F.coalesce(prev, F.lit(0.0)))
    return df.withColumns(out)


def adstock_decay(half_life: float) -> float:
    """Per-period retention d = 0.5^(1/h)."""
    return 0.5 ** (1.0 / half_life)


def adstock(df: DataFrame, group: Sequence[str], order: Sequence[str], cols: Sequence[str],
            half_lives: Sequence[float]) -> DataFrame:
    """``{c}_{h}_adstock``: y_t = x_t + d * y_(t-1) from 0, per group in time order; nulls count 0.

    Within a stretch of rows, y is a running sum of x_s * d^(-s) scaled by d^t.
    Stretches are so short that d^(-s) stays in double range. What a stretch
    starts with follows from the last values of all earlier ones, of which a
    series has one per 500 shortest half-lives.
    """
    size = max(1, int(500 * min(half_lives)))
    out = (df.withColumn("__t", F.row_number().over(_window(group, order)) - 1)
           .withColumn("__part", F.floor(F.col("__t") / size)).withColumn("__at", F.col("__t") % size))
    keys = [col(g) for g in group]
    inside = Window.partitionBy(*keys, "__part").orderBy("__at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    names = {f"{c}_{_fmt(h)}_adstock": (c, adstock_decay(h)) for c in cols for h in half_lives}
    at = F.col("__at").cast("double")
    out = out.withColumns({f"__{name}": F.pow(F.lit(d), at) * F.sum(
        F.coalesce(col(c), F.lit(0.0)) * F.pow(F.lit(d), -at)).over(inside) for name, (c, d) in names.items()})

    earlier = Window.partitionBy(*keys).orderBy("__part").rangeBetween(Window.unboundedPreceding, -1)

    def carried(name: str, d: float) -> Column:
        ends = F.collect_list(F.when(F.col("__at") == size - 1, F.col(f"__{name}"))).over(earlier)
        return F.aggregate(ends, F.lit(0.0), lambda y, end: y * F.lit(d ** size) + end)

    out = out.withColumns({name: F.col(f"__{name}") + F.pow(F.lit(d), at + 1) * carried(name, d)
                           for name, (_, d) in names.items()})
    return out.drop("__t", "__part", "__at", *[f"__{name}" for name in names])


def _fmt(v: float) -> str:
    return str(int(v)) if float(v).is_integer() else str(v)


def s_curve(df: DataFrame, group: Sequence[str], cols: Sequence[str], betas: Mapping[str, float],
            quantile: float = 0.9, suffix: str = "S_") -> DataFrame:
    """Saturation ``alpha * (1 - exp(-beta x))`` with alpha the group's 90th percentile (2 decimals).

    Adds ``{suffix}{c}`` and ``{suffix}{c}_alpha``. The per-group alphas are a
    small aggregate joined back on the group key.
    """
    alphas = df.groupBy(*[col(g) for g in group]).agg(
        *[F.bround(F.percentile(col(c), quantile), 2).alias(f"{suffix}{c}_alpha") for c in cols])
    out = df.join(alphas, on=list(group), how="left")
    return out.withColumns({f"{suffix}{c}": -F.col(f"{suffix}{c}_alpha") * F.expm1(-F.lit(betas[c]) * col(c))
                            for c in cols})


def logistic_curve_expr(x: Column, beta: float) -> Column:
    """1 / (1 + exp(-beta x)) for positive x, otherwise x unchanged."""
    return F.when(x > 0, F.lit(1.0) / (F.lit(1.0) + F.exp(-F.lit(beta) * x))).otherwise(x)


def melt_features(df: DataFrame, keys: Sequence[str], spec: Sequence[tuple[str, str, object]],
                  names: tuple[str, str, str] = ("column", "param", "value"),
                  param_type: str = "int") -> DataFrame:
    """Long form of generated columns: ``spec`` holds (source column, label, parameter) triples."""
    items = [F.struct(F.lit(label).alias(names[0]), F.lit(param).cast(param_type).alias(names[1]),
                      col(src).cast("double").alias(names[2])) for src, label, param in spec]
    return df.select(*[col(k) for k in keys], F.explode(F.array(*items)).alias("__m")).select(
        *[col(k) for k in keys], "__m.*")


def grouped_correlations(df: DataFrame, group: Sequence[str], target: str,
                         candidates: Sequence[tuple[str, dict]]) -> DataFrame:
    """Pearson correlation of ``target`` with each candidate column, per group, in one aggregate.

    ``candidates`` holds (column, labels) pairs; labels become output columns.
    """
    y = col(target)
    aggs = [pearson(col(c), y).alias(f"__r{i}") for i, (c, _) in enumerate(candidates)]
    wide = df.groupBy(*[col(g) for g in group]).agg(*aggs)
    label_keys = list(candidates[0][1].keys())
    items = [F.struct(*[F.lit(lab[k]).alias(k) for k in label_keys], F.col(f"__r{i}").alias("corr"))
             for i, (_, lab) in enumerate(candidates)]
    return wide.select(*[col(g) for g in group], F.explode(F.array(*items)).alias("__m")).select(
        *[col(g) for g in group], "__m.*")


def best_by_rank(df: DataFrame, keys: Sequence[str], score: str, order_col: str) -> DataFrame:
    """Row with the highest ``score`` per key (nulls last); ties go to the smallest ``order_col``.

    A ``max_by`` over a struct keeps this a partially aggregated hash
    aggregate rather than a per-key sort.
    """
    rank_key = F.struct(F.col(score).isNotNull().alias("__has"), F.col(score).alias("__s"),
                        (-F.col(order_col)).alias("__o"))
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[col(c) for c in rest])
    out = df.groupBy(*[col(k) for k in keys]).agg(F.max_by(packed, rank_key).alias("__p"))
    return out.select(*[col(k) for k in keys], *[F.col("__p").getField(c).alias(c) for c in rest])
