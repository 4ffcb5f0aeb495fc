"""Media budgets that promise the most sales under log-log response curves.

A group's sales change by (new spend / spend) ^ elasticity of each channel.
With one price on every further dollar, each group's best plan can be found on
its own, and the price at which all plans together cost the budget gives the
best plan of all. Each pass tries many prices at once; only total spend per
price reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcraft.sources.scratch import cut_lineage

#: Prices tried in one pass, and passes; each narrows the price by that factor.
PRICES, PASSES = 256, 6


def best_factors(spend: np.ndarray, elasticity: np.ndarray, sales: np.ndarray, price: np.ndarray, low: float,
                 high: float) -> np.ndarray:
    """New spend over spend for groups (rows, padded with zero spend) and prices: group, price, channel.

    At the best plan a channel's spend is its elasticity times the group's
    sales over the price, unless a bound stops it. That leaves one unknown per
    group and price, the sales, which is found by halving.
    """
    e, s = elasticity[:, None, :], np.maximum(spend, 1e-300)[:, None, :]
    with np.errstate(divide="ignore"):
        start = np.log(sales)[:, None]
    a = start + np.log(low) * elasticity.sum(1)[:, None] + 0 * price
    b = start + np.log(high) * elasticity.sum(1)[:, None] + 0 * price

    def factors(level: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return np.clip(e * np.exp(level - np.log(price))[:, :, None] / s, low, high)

    for _ in range(60):
        middle = (a + b) / 2
        more = start + (e * np.log(factors(middle))).sum(2) > middle
        a, b = np.where(more, middle, a), np.where(more, b, middle)
    return factors(b)


def plan_budget(base: DataFrame, group: str, low: float = 0.1, high: float = 3.0) -> DataFrame:
    """Add ``new_spend`` and the group's ``new_sales`` to rows (group, ``channel``, ``spend`` > 0, ``elasticity``, ``sales``).

    Every new spend lies between ``low`` and ``high`` times the old, and their
    total doesn't exceed the old one. Channels that add nothing get the least.
    A group's elasticities are at least 0 and add up to less than 1, so that
    returns diminish; others are an error.
    """
    totals = base.agg(F.sum("spend")).first()[0]
    revenue = base.select(group, "sales").distinct().agg(F.sum("sales")).first()[0]
    names = [c for c in base.columns if c not in (group, "channel", "spend", "elasticity")]
    rows = F.sort_array(F.collect_list(F.struct("channel", "spend", "elasticity")))
    groups = cut_lineage(base.groupBy(group, *names).agg(rows.alias("plan"), F.sum("elasticity").alias("_e")))
    if not groups.filter("_e >= 1").isEmpty():
        raise ValueError("a group's elasticities add up to 1 or more")
    groups = groups.drop("_e")
    widest = groups.agg(F.max(F.size("plan"))).first()[0]
    if not widest:
        return base.withColumns({"new_spend": F.lit(0.0), "new_sales": F.lit(0.0)})

    def arrays(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        spend, elasticity = np.zeros((len(pdf), widest)), np.zeros((len(pdf), widest))
        for i, plan in enumerate(pdf["plan"]):
            for j, r in enumerate(plan):
                spend[i, j], elasticity[i, j] = r["spend"] / totals, r["elasticity"]
        return spend, elasticity, pdf["sales"].to_numpy(float) / (revenue or 1.0)

    def costs(prices: np.ndarray) -> np.ndarray:
        def cost(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(len(prices))
            for pdf in batches:
                spend, elasticity, sales = arrays(pdf)
                total += (best_factors(spend, elasticity, sales, prices, low, high) * spend[:, None, :]).sum((0, 2))
            yield pd.DataFrame({"i": np.arange(len(prices)), "cost": total})

        found = groups.mapInPandas(cost, "i int, cost double").groupBy("i").agg(F.sum("cost").alias("cost")).orderBy("i")
        return np.array([r["cost"] for r in found.collect()])

    dear, cheap = np.log(1e12), np.log(1e-12)  # shares of sales per share of spend
    for _ in range(PASSES):
        prices = np.linspace(cheap, dear, PRICES)
        fits = np.flatnonzero(costs(np.exp(prices)) <= 1.0)
        first = int(fits[0]) if len(fits) else PRICES - 1
        dear = prices[first]
        if first == 0:
            break
        cheap = prices[first - 1]
    price = np.exp(np.array([dear]))

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            spend, elasticity, sales = arrays(pdf)
            factor = best_factors(spend, elasticity, sales, price, low, high)[:, 0, :]
            pdf["factors"] = [f[:len(p)].tolist() for f, p in zip(factor, pdf["plan"])]
            pdf["new_sales"] = pdf["sales"] * np.exp((elasticity * np.log(factor)).sum(1))
            yield pdf[[group, "factors", "new_sales"]]

    kind = base.schema[group].dataType.simpleString()
    found = groups.mapInPandas(apply, f"{group} {kind}, factors array<double>, new_sales double")
    return (groups.join(found, group).select(group, *names, "new_sales", "factors", F.posexplode("plan").alias("i", "p"))
            .select(group, *names, "p.*", "new_sales", (F.col("p.spend") * F.get("factors", F.col("i"))).alias("new_spend")))
