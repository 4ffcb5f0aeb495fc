"""The best form of each media variable per group: raw, carried over, lagged or saturating."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixcraft.functions.columns import col
from mixcraft.functions.stats import pearson
from mixcraft.operators import timeseries

#: Correlations that differ by less count as equal.
EQUAL = 1e-9


def candidate_forms(column: str, half_lives: Sequence[int], lags: Sequence[int]) -> list[tuple[str, int, str]]:
    """(form, parameter, column that holds it), simplest first."""
    return [("raw", 0, column), *[("adstock", h, f"{column}_{h}_adstock") for h in half_lives],
            *[("lag", k, f"{column}_lag_{k}") for k in lags], ("s_curve", 0, f"S_{column}"),
            *[("s_curve_adstock", h, f"S_{column}_{h}_adstock") for h in half_lives]]


def with_forms(df: DataFrame, group: str, order: str, columns: Sequence[str], half_lives: Sequence[int],
               lags: Sequence[int], betas: Mapping[str, float]) -> DataFrame:
    """Add every candidate form of each column; nulls count as 0."""
    out = df.fillna(0.0, subset=list(columns))
    out = timeseries.adstock(out, [group], [order], columns, half_lives)
    out = timeseries.lag_features(out, [group], [order], columns, lags)
    curved = {name: betas[c] for c in columns for name in (c, *[f"{c}_{h}_adstock" for h in half_lives])}
    return timeseries.s_curve(out, [group], list(curved), curved)


def best_forms(forms: DataFrame, group: str, target: str, columns: Sequence[str], half_lives: Sequence[int],
               lags: Sequence[int]) -> DataFrame:
    """Per group and column the form that correlates best with ``target``: ``transformation``, ``parameter``, ``corr``.

    The highest signed correlation wins, the simplest form among equals; raw
    if no form has a correlation.
    """
    spec = {c: candidate_forms(c, half_lives, lags) for c in columns}
    wide = forms.groupBy(group).agg(*[F.array(*[pearson(col(at), col(target)) for _, _, at in spec[c]]).alias(f"r_{c}")
                                      for c in columns])

    def winner(c: str) -> Column:
        top = F.array_max(f"r_{c}")
        options = F.array(*[F.struct(F.lit(form).alias("transformation"), F.lit(p).alias("parameter"),
                                     F.col(f"r_{c}")[i].alias("corr")) for i, (form, p, _) in enumerate(spec[c])])
        near = F.filter(options, lambda o: top.isNull() | (o["corr"] >= top - EQUAL))
        return F.struct(F.lit(c).alias("column"), near[0].alias("best"))

    return (wide.select(group, F.explode(F.array(*map(winner, columns))).alias("w"))
            .select(group, "w.column", "w.best.transformation", "w.best.parameter", "w.best.corr"))


def chosen_series(forms: DataFrame, choice: DataFrame, group: str, order: str, columns: Sequence[str],
                  half_lives: Sequence[int], lags: Sequence[int]) -> DataFrame:
    """The series of each column in its group's chosen form, one row per input row and column."""
    def value(c: str) -> Column:
        series = F.map_from_arrays(F.array(*[F.lit(f"{form} {p}") for form, p, _ in candidate_forms(c, half_lives, lags)]),
                                   F.array(*[col(at) for _, _, at in candidate_forms(c, half_lives, lags)]))
        return F.struct(F.lit(c).alias("column"), series.alias("series"))

    per_group = choice.groupBy(group).agg(F.map_from_entries(F.collect_list(F.struct(
        "column", F.struct("transformation", "parameter", "corr")))).alias("chosen"))
    long = (forms.join(per_group, group)
            .select(group, order, "chosen", F.explode(F.array(*map(value, columns))).alias("v"))
            .withColumn("form", F.col("chosen")[F.col("v.column")]))
    return long.select(group, order, "v.column", "form.transformation", "form.parameter", "form.corr",
                       F.col("v.series")[F.concat_ws(" ", "form.transformation", F.col("form.parameter").cast("string"))].alias("value"))
