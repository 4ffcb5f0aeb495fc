"""Marketing-mix attribution: predictions, contributions, roll-ups, ROI and response curves.

The coefficient table is reduced to literals (fixed effects, bounded by the
number of model terms) and a one-row-per-group table of group effects, which
is joined on the group key. Every per-row contribution is then a row-local
expression over one wide row, so the decomposition needs no shuffle; roll-ups
aggregate the wide rows once and unpivot the small result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixcraft.functions.columns import col
from mixcraft.functions.dates import quarter_label, week_label, year_label

# Model variables of the weekly mix panel: base (in decomposition order) and media.
BASE_TERMS = ["acv_distribution", "avg_price", "promo_depth", "holiday_flag"]
IMPACT_TERMS = ["tv", "radio", "social", "display", "search"]
GLOBAL_INTERCEPT = "global_intercept"
GROUP_INTERCEPT = "group_intercept"
PREDICTED = "Predicted_sales"


@dataclass
class Coefficients:
    """Fixed effects as literals plus a per-group effects table."""

    intercept: float
    fixed: dict[str, float]
    groups: DataFrame  # group key, __u, __g_<term> ...
    group_col: str

    def beta(self, term: str) -> Column:
        """Per-row slope: fixed beta plus the row's group slope (0 if none)."""
        if term not in self.fixed:
            return F.lit(0.0)
        return F.lit(float(self.fixed.get(term, 0.0))) + F.coalesce(F.col(f"__g_{term}"), F.lit(0.0))


def resolve_coefficients(coefs: DataFrame, columns: Sequence[str], group_col: str = "ppg_item",
                         term_col: str = "term", beta_col: str = "beta") -> Coefficients:
    """Split a long (term, group, beta) table into fixed literals and a wide group table.

    Repeated (group, term) rows are copies and count once. Terms that name no
    column of ``columns`` are ignored.
    """
    dedup = coefs.groupBy(col(term_col).alias("term"), col(group_col).alias("grp")).agg(
        F.max(col(beta_col)).alias("beta"))
    names = set(columns)
    fixed_rows = dedup.filter(F.col("grp").isNull() & (F.col("term").isin(sorted(names)) |
                                                      (F.col("term") == GLOBAL_INTERCEPT))).collect()
    fixed = {r.term: float(r.beta) for r in fixed_rows}
    intercept = fixed.pop(GLOBAL_INTERCEPT, 0.0)
    # a term may have group slopes only; its fixed part is then 0
    for row in dedup.filter(F.col("grp").isNotNull() & F.col("term").isin(sorted(names))).select("term").distinct().collect():
        fixed.setdefault(row.term, 0.0)
    terms = sorted(fixed)
    pivot_values = [GROUP_INTERCEPT] + terms
    g = (dedup.filter(F.col("grp").isNotNull() & F.col("term").isin(pivot_values))
         .groupBy("grp").pivot("term", pivot_values).agg(F.first("beta")))
    g = g.select(F.col("grp").alias(f"__grp"), F.col(GROUP_INTERCEPT).alias("__u"),
                 *[F.col(t).alias(f"__g_{t}") for t in terms])
    return Coefficients(intercept, fixed, g, group_col)


def with_group_effects(df: DataFrame, coefs: Coefficients) -> DataFrame:
    """Attach the group effects; rows of groups without effects get nulls (treated as 0)."""
    return df.join(coefs.groups, col(coefs.group_col) == F.col("__grp"), "left").drop("__grp")


def _x(name: str) -> Column:
    return F.coalesce(col(name), F.lit(0.0))


def linear_predictor(coefs: Coefficients) -> Column:
    """eta = b0 + u + sum_t (fixed_t + group_t) * x_t, null x counting as 0."""
    e = F.lit(coefs.intercept) + F.coalesce(F.col("__u"), F.lit(0.0))
    for t in sorted(coefs.fixed):
        e = e + coefs.beta(t) * _x(t)
    return e


def _drop_effects(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("__g_") or c == "__u"])


def predict(panel: DataFrame, coefs: Coefficients) -> DataFrame:
    """Adds ``eta`` and ``predicted_units`` = exp(eta)."""
    out = with_group_effects(panel, coefs)
    out = out.withColumn("eta", linear_predictor(coefs)).withColumn("predicted_units", F.exp("eta"))
    return _drop_effects(out)


def contribution_label(var: str, kind: str) -> str:
    return f"{var}_contribution_{kind}"


def decompose_wide(panel: DataFrame, coefs: Coefficients, base: Sequence[str] = BASE_TERMS,
                   impact: Sequence[str] = IMPACT_TERMS) -> tuple[DataFrame, list[str]]:
    """Per-row contributions as columns; returns the frame and the ordered term labels.

    b = b0 + sum base beta x; m = sum impact beta x; P = exp(b + m + u).
    raw_j = exp(b+m) - exp(b+m - beta_j x_j); gap = P - exp(b) - sum raw;
    impact_j = raw_j + gap |raw_j| / sum |raw| (raw_j when that sum is 0);
    intercept = exp(b0); base_k = exp(t_k) - exp(t_(k-1)) with t_0 = b0 and
    t_k = t_(k-1) + beta_k x_k, so base parts depend on the configured order.
    """
    df = with_group_effects(panel, coefs)
    xb = {v: coefs.beta(v) * _x(v) for v in list(base) + list(impact)}
    df = df.withColumns({f"__xb_{v}": e for v, e in xb.items()})
    b = F.lit(coefs.intercept)
    for v in base:
        b = b + F.col(f"__xb_{v}")
    m = F.lit(0.0)
    for v in impact:
        m = m + F.col(f"__xb_{v}")
    df = df.withColumns({"__b": b, "__m": m, "__uu": F.coalesce(F.col("__u"), F.lit(0.0))})
    df = df.withColumn(PREDICTED, F.exp(F.col("__b") + F.col("__m") + F.col("__uu")))
    df = df.withColumns({f"__raw_{v}": F.exp(F.col("__b") + F.col("__m"))
                         - F.exp(F.col("__b") + F.col("__m") - F.col(f"__xb_{v}")) for v in impact})
    sum_raw = F.lit(0.0)
    sum_abs = F.lit(0.0)
    for v in impact:
        sum_raw = sum_raw + F.col(f"__raw_{v}")
        sum_abs = sum_abs + F.abs(F.col(f"__raw_{v}"))
    df = df.withColumns({"__gap": F.col(PREDICTED) - F.exp(F.col("__b")) - sum_raw, "__sabs": sum_abs})
    labels = ["intercept"]
    out = {"intercept": F.lit(math.exp(coefs.intercept))}
    t_prev = F.lit(coefs.intercept)
    for v in base:
        t_k = t_prev + F.col(f"__xb_{v}")
        out[contribution_label(v, "base")] = F.exp(t_k) - F.exp(t_prev)
        labels.append(contribution_label(v, "base"))
        t_prev = t_k
    for v in impact:
        raw = F.col(f"__raw_{v}")
        out[contribution_label(v, "impact")] = F.when(
            F.col("__sabs") > 0, raw + F.col("__gap") * F.abs(raw) / F.col("__sabs")).otherwise(raw)
        labels.append(contribution_label(v, "impact"))
    df = df.withColumns(out)
    scratch = [c for c in df.columns if c.startswith("__")]
    return df.drop(*scratch), labels


def unpivot_terms(df: DataFrame, keys: Sequence[str], labels: Sequence[str],
                  names: tuple[str, str] = ("term", "contribution")) -> DataFrame:
    """Long form (keys..., term, value) of the given term columns."""
    items = F.array(*[F.struct(F.lit(t).alias(names[0]), col(t).cast("double").alias(names[1])) for t in labels])
    return df.select(*[col(k) for k in keys], F.explode(items).alias("__t")).select(*[col(k) for k in keys], "__t.*")


def rollup_periods(wide: DataFrame, group: str, date: str, labels: Sequence[str]) -> DataFrame:
    """Contributions summed by week, quarter and year per group and term, with shares of P.

    The three grains are one aggregate over the wide rows (each row feeds three
    period keys); shares divide by the summed prediction of the same period,
    computed in the same pass, so no join or window is needed.
    """
    grains = F.array(
        F.struct(F.lit("week").alias("grain"), week_label(col(date)).alias("period")),
        F.struct(F.lit("quarter").alias("grain"), quarter_label(col(date)).alias("period")),
        F.struct(F.lit("year").alias("grain"), year_label(col(date)).alias("period")),
    )
    exploded = wide.select(col(group), F.explode(grains).alias("__p"), *[col(t) for t in labels], col(PREDICTED))
    agg = exploded.groupBy(F.col("__p.grain").alias("grain"), col(group), F.col("__p.period").alias("period")).agg(
        *[F.sum(col(t)).alias(t) for t in labels], F.sum(col(PREDICTED)).alias("__pred"))
    items = F.array(*[F.struct(F.lit(t).alias("term"), col(t).alias("contribution")) for t in labels])
    long = agg.select("grain", col(group), "period", "__pred", F.explode(items).alias("__t"))
    return long.select("grain", col(group), "period", "__t.term", "__t.contribution",
                       F.col("__pred").alias("predicted"),
                       F.try_divide(F.col("__t.contribution"), F.col("__pred")).alias("share"))


def value_by_year(wide: DataFrame, group: str, date: str, price: str, labels: Sequence[str]) -> DataFrame:
    """Units and dollars (units x the row's price) per group, year and term, with shares."""
    pr = col(price)
    agg = wide.groupBy(col(group), F.year(col(date)).alias("year")).agg(
        *[F.sum(col(t)).alias(f"u_{i}") for i, t in enumerate(labels)],
        *[F.sum(col(t) * pr).alias(f"d_{i}") for i, t in enumerate(labels)],
        F.sum(col(PREDICTED)).alias("__p"), F.sum(col(PREDICTED) * pr).alias("__pd"))
    items = F.array(*[F.struct(F.lit(t).alias("term"), F.col(f"u_{i}").alias("units"),
                               F.col(f"d_{i}").alias("dollars")) for i, t in enumerate(labels)])
    long = agg.select(col(group), F.col("year").cast("int"), "__p", "__pd", F.explode(items).alias("__t"))
    return long.select(col(group), "year", "__t.term", "__t.units", "__t.dollars",
                       F.try_divide(F.col("__t.units"), F.col("__p")).alias("unit_share"),
                       F.try_divide(F.col("__t.dollars"), F.col("__pd")).alias("dollar_share"))


def channel_sales(wide: DataFrame, group: str, date: str, units: str, sales: str,
                  impact: Sequence[str] = IMPACT_TERMS) -> DataFrame:
    """Dollars driven by each channel: sum of impact units x (sales / units) per group and year.

    Rows without a usable price (null sales or units, or zero units) are skipped.
    """
    price = F.when(col(units).isNotNull() & col(sales).isNotNull() & (col(units) != 0),
                   col(sales) / col(units))
    priced = wide.withColumn("__price", price).filter(F.col("__price").isNotNull())
    agg = priced.groupBy(col(group), F.year(col(date)).cast("int").alias("year")).agg(
        *[F.sum(col(contribution_label(v, "impact")) * F.col("__price")).alias(v) for v in impact])
    items = F.array(*[F.struct(F.lit(v).alias("channel"), F.col(v).alias("sales")) for v in impact])
    return agg.select(col(group), "year", F.explode(items).alias("__c")).select(col(group), "year", "__c.*")


def spend_column_for(channel: str, spend_columns: Sequence[str]) -> str | None:
    """The spend column of exactly the channel's name, else the first whose prefix before '_' matches."""
    if channel in spend_columns:
        return channel
    for c in spend_columns:
        if c.split("_", 1)[0] == channel:
            return c
    return None


def channel_spend(spend: DataFrame, group: str, date: str, channels: Sequence[str] = IMPACT_TERMS) -> DataFrame:
    """Spend per group, year and channel (nulls ignored, 0 when all are null)."""
    cols = [c for c in spend.columns if c not in (group, date)]
    mapping = {ch: spend_column_for(ch, cols) for ch in channels}
    used = {ch: c for ch, c in mapping.items() if c is not None}
    agg = spend.groupBy(col(group), F.year(col(date)).cast("int").alias("year")).agg(
        *[F.coalesce(F.sum(col(c)), F.lit(0.0)).alias(f"s_{ch}") for ch, c in used.items()])
    items = F.array(*[F.struct(F.lit(ch).alias("channel"), F.col(f"s_{ch}").alias("spend")) for ch in used])
    return agg.select(col(group), "year", F.explode(items).alias("__c")).select(col(group), "year", "__c.*")


def channel_roi(sales: DataFrame, spend: DataFrame, group: str) -> DataFrame:
    """ROI, sales and spend shares within the group and year, and efficiency."""
    j = sales.join(spend, on=[group, "year", "channel"], how="inner")
    w = Window.partitionBy(col(group), F.col("year"))
    sales_share = F.try_divide(F.col("sales"), F.sum("sales").over(w))
    spend_share = F.try_divide(F.col("spend"), F.sum("spend").over(w))
    return j.select(col(group), "year", "channel", "sales", "spend",
                    F.try_divide(F.col("sales"), F.col("spend")).alias("roi"),
                    sales_share.alias("sales_share"), spend_share.alias("spend_share")).withColumn(
        "efficiency", F.try_divide(F.col("sales_share"), F.col("spend_share")))


def returns_by_period(wide: DataFrame, spend: DataFrame, date: str, units: str, sales: str,
                      channels: Sequence[str] = IMPACT_TERMS) -> DataFrame:
    """Sales, spend, return and efficiency of each channel per month, quarter and year and over all time.

    Both tables are summed per day first, so the levels are built from a
    calendar's worth of rows. A period counts if either table has a row in it;
    sums without values are 0, and ratios with a zero divisor null.
    """
    columns = [c for c in spend.columns if c != date]
    paid = {ch: spend_column_for(ch, columns) for ch in channels}
    price = F.when(col(units) != 0, col(sales) / col(units))
    none = F.lit(None).cast("double")
    won = wide.groupBy(col(date).alias("day")).agg(
        *[F.sum(col(contribution_label(ch, "impact")) * price).alias(f"sales_{ch}") for ch in channels])
    cost = spend.groupBy(col(date).alias("day")).agg(
        *[(F.sum(col(c)) if c else F.max(none)).alias(f"spend_{ch}") for ch, c in paid.items()])
    days = won.join(cost, "day", "full")
    day = F.col("day")
    year = F.year(day).cast("string")
    levels = F.array(*[F.struct(F.lit(name).alias("level"), label.alias("period")) for name, label in (
        ("Monthly", F.concat_ws("-", year, F.month(day))), ("Quarterly", F.concat(year, F.lit("-Q"), F.quarter(day))),
        ("Yearly", year), ("Overall", F.lit("Overall")))])
    items = F.array(*[F.struct(F.lit(ch).alias("channel"), F.col(f"sales_{ch}").alias("sales"), F.col(f"spend_{ch}").alias("spend"))
                      for ch in channels])
    sums = (days.select(items.alias("items"), F.inline(levels)).select("level", "period", F.inline("items"))
            .groupBy("level", "period", "channel")
            .agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("sales", "spend")]))
    period = Window.partitionBy("level", "period")
    return sums.withColumns({
        "roi": F.try_divide("sales", "spend"), "sales_share": F.try_divide(F.col("sales"), F.sum("sales").over(period)),
        "spend_share": F.try_divide(F.col("spend"), F.sum("spend").over(period))}).withColumn(
        "efficiency", F.try_divide("sales_share", "spend_share"))


def response_curves(sales: DataFrame, spend: DataFrame, betas: Mapping[str, float],
                    n_steps: int = 30, start: float = -0.9, step: float = 0.1) -> DataFrame:
    """Projected sales of the latest year at spend multipliers m = start + step * i.

    new_spend = spend (1 + m); new_sales = sales (exp(beta (1 + m)) - 1), the
    semi-log response curve.
    """
    latest = sales.agg(F.max("year").alias("__y"))
    s = sales.join(F.broadcast(latest), F.col("year") == F.col("__y")).groupBy("channel", "year").agg(
        F.sum("sales").alias("sales"))
    p = spend.join(F.broadcast(latest), F.col("year") == F.col("__y")).groupBy("channel").agg(
        F.sum("spend").alias("spend"))
    beta_map = F.create_map(*[x for ch, b in betas.items() for x in (F.lit(ch), F.lit(float(b)))])
    base = s.join(p, "channel", "left").withColumn("__beta", beta_map[F.col("channel")])
    return _projected(base, n_steps, start, step).select(
        "channel", "multiplier", "year", "spend", "sales", "new_spend", "new_sales")


def _projected(base: DataFrame, n_steps: int, start: float, step: float) -> DataFrame:
    """Each row of spend, sales and slope ``__beta`` at every multiplier."""
    grid = base.withColumn("__i", F.explode(F.sequence(F.lit(0), F.lit(n_steps - 1))))
    grid = grid.withColumn("multiplier", F.round(F.lit(start) + F.lit(step) * F.col("__i"), 2))
    level = F.lit(1.0) + F.col("multiplier")
    return grid.withColumns({"year": F.col("year").cast("int"), "new_spend": F.col("spend") * level,
                             "new_sales": F.col("sales") * F.expm1(F.col("__beta") * level)})


def group_response_curves(sales: DataFrame, spend: DataFrame, coefs: Coefficients, channels: Sequence[str] = IMPACT_TERMS,
                          n_steps: int = 30, start: float = -0.9, step: float = 0.1) -> DataFrame:
    """The response curves of each group, from its own spend, sales and slope in the latest year of any group.

    Without spend there is nothing to scale, so the projected sales are null.
    """
    group = coefs.group_col
    latest = sales.agg(F.max("year").alias("__y"))
    base = sales.join(F.broadcast(latest), F.col("year") == F.col("__y")).join(spend, [group, "year", "channel"], "left")
    base = with_group_effects(base, coefs)
    slope = F.coalesce(*[F.when(F.col("channel") == ch, coefs.beta(ch)) for ch in channels], F.lit(0.0))
    grid = _projected(base.withColumn("__beta", slope), n_steps, start, step)
    return grid.select(group, "channel", "multiplier", "year", F.col("__beta").alias("beta"), "spend", "sales", "new_spend",
                       F.when(F.col("spend") != 0, F.col("new_sales")).alias("new_sales"))


def reconcile_spend(panel: DataFrame, spend: DataFrame, group: str, date: str,
                    channels: Sequence[str] = IMPACT_TERMS) -> DataFrame:
    """Weeks per group and channel with exposure, spend, both or neither, and the dollars spent without exposure.

    Both tables hold one row per group and week. A value counts as present when it is above 0.
    """
    columns = [c for c in spend.columns if c not in (group, date)]
    paid = {ch: spend_column_for(ch, columns) for ch in channels}
    left = panel.select(group, date, F.lit(True).alias("__p"), *[col(ch).alias(f"__x_{ch}") for ch in channels])
    right = spend.select(group, date, *[(col(c) if c else F.lit(None).cast("double")).alias(f"__s_{ch}") for ch, c in paid.items()])
    weeks = left.join(right, [group, date], "full")
    aggs = [F.count_if(F.col("__p").isNull()).alias("weeks_no_panel_row")]
    items = []
    for ch in channels:
        x, s = (F.coalesce(F.col(f"__{side}_{ch}") > 0, F.lit(False)) for side in "xs")
        measures = {"weeks_both": F.count_if(x & s), "weeks_exposure_only": F.count_if(x & ~s),
                    "weeks_spend_only": F.count_if(~x & s), "weeks_neither": F.count_if(~x & ~s),
                    "unmatched_spend": F.coalesce(F.sum(F.when(~x & s, F.col(f"__s_{ch}"))), F.lit(0.0))}
        aggs += [e.alias(f"{m}_{ch}") for m, e in measures.items()]
        items.append(F.struct(F.lit(ch).alias("channel"), *[F.col(f"{m}_{ch}").alias(m) for m in measures]))
    return weeks.groupBy(group).agg(*aggs).select(group, "weeks_no_panel_row", F.explode(F.array(*items)).alias("c")).select(
        group, "c.channel", "c.weeks_both", "c.weeks_exposure_only", "c.weeks_spend_only", "c.weeks_neither",
        "weeks_no_panel_row", "c.unmatched_spend")


# ---------------------------------------------------------------------------
# Baselines


def parse_rule(rule: str | None) -> tuple[str, float | None]:
    """('stat', None) for Mean/Median/Mode/Min/Max, ('asis', None), or ('value', number); blank is 0."""
    text = (rule or "").strip()
    low = text.lower()
    if low in ("mean", "median", "mode", "min", "max"):
        return low, None
    if low == "as is":
        return "asis", None
    if text == "":
        return "value", 0.0
    return "value", float(text)


def baseline_constants(df: DataFrame, rules: Mapping[str, str | None]) -> dict[str, float | None]:
    """Table-wide baseline per variable (None for 'As is').

    Mean/Min/Max/Median come from one aggregate; each Mode is a distributed
    group-by with a top-1 ordered take (smallest value among ties).
    """
    parsed = {v: parse_rule(r) for v, r in rules.items()}
    aggs = []
    for v, (kind, _) in parsed.items():
        if kind == "mean":
            aggs.append(F.avg(col(v)).alias(v))
        elif kind == "min":
            aggs.append(F.min(col(v)).alias(v))
        elif kind == "max":
            aggs.append(F.max(col(v)).alias(v))
    row = df.agg(*aggs).first().asDict() if aggs else {}
    medians_of = [v for v, (kind, _) in parsed.items() if kind == "median"]
    if medians_of:
        from mixcraft.operators.quantiles import exact_quantiles

        row.update({v: q[0] for v, q in exact_quantiles(df, medians_of, [0.5]).items()})
    out: dict[str, float | None] = {}
    for v, (kind, value) in parsed.items():
        if kind in ("mean", "min", "max", "median"):
            out[v] = row.get(v)
        elif kind == "mode":
            r = (df.filter(col(v).isNotNull()).groupBy(col(v).alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
                 .orderBy(F.col("__n").desc(), F.col("__v").asc()).limit(1).collect())
            out[v] = float(r[0]["__v"]) if r else None
        elif kind == "value":
            out[v] = value
        else:
            out[v] = None
    return out


def baseline_columns(df: DataFrame, constants: Mapping[str, float | None], suffix: str = "__base") -> DataFrame:
    """Adds ``<var>__base``: the constant, or the row's own value for 'As is'."""
    return df.withColumns({f"{v}{suffix}": (col(v) if c is None else F.lit(float(c)))
                           for v, c in constants.items()})


def contribution_vs_baseline(panel: DataFrame, coefs: Coefficients, constants: Mapping[str, float | None]
                             ) -> tuple[DataFrame, list[str]]:
    """Lift over the baseline prediction split into per-variable parts (wide).

    P = exp(eta(x)), P0 = exp(eta(x0)); raw_j = P - exp(eta - b_j x_j + b_j x0_j);
    part_j = raw_j + gap |raw_j| / sum |raw| with gap = (P - P0) - sum raw.
    Variables kept 'As is' get no part.
    """
    df = baseline_columns(with_group_effects(panel, coefs), constants)
    eta = linear_predictor(coefs)
    parts = [v for v, c in constants.items() if c is not None]
    eta0 = eta
    for v in constants:
        eta0 = eta0 - coefs.beta(v) * _x(v) + coefs.beta(v) * F.coalesce(col(f"{v}__base"), F.lit(0.0))
    df = df.withColumns({"__eta": eta, "__eta0": eta0})
    df = df.withColumns({PREDICTED: F.exp("__eta"), "baseline_sales": F.exp("__eta0")})
    df = df.withColumns({f"__raw_{v}": F.col(PREDICTED) - F.exp(
        F.col("__eta") - coefs.beta(v) * _x(v) + coefs.beta(v) * F.coalesce(col(f"{v}__base"), F.lit(0.0)))
        for v in parts})
    sum_raw, sum_abs = F.lit(0.0), F.lit(0.0)
    for v in parts:
        sum_raw = sum_raw + F.col(f"__raw_{v}")
        sum_abs = sum_abs + F.abs(F.col(f"__raw_{v}"))
    df = df.withColumns({"__gap": F.col(PREDICTED) - F.col("baseline_sales") - sum_raw, "__sabs": sum_abs})
    labels = [contribution_label(v, "inc_base") for v in parts]
    df = df.withColumns({contribution_label(v, "inc_base"): F.when(
        F.col("__sabs") > 0, F.col(f"__raw_{v}") + F.col("__gap") * F.abs(F.col(f"__raw_{v}")) / F.col("__sabs"))
        .otherwise(F.col(f"__raw_{v}")) for v in parts})
    scratch = [c for c in df.columns if c.startswith("__") or c.endswith("__base")]
    return df.drop(*scratch), labels + ["baseline_sales", PREDICTED]
