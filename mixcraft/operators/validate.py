"""Key, join and row-rule validation.

All checks are aggregates that return one small table; only those rows reach
the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixcraft.functions.columns import col


class DuplicateKeyError(ValueError):
    """Raised when a key expected to be unique repeats."""


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "n_rows") -> DataFrame:
    """Keys occurring on two or more rows, with their row counts."""
    return (df.groupBy(*[col(k) for k in keys]).agg(F.count(F.lit(1)).alias(count_name))
            .filter(F.col(count_name) > 1))


def assert_unique_key(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` if any key repeats (one aggregate, stops at the first hit)."""
    hit = duplicate_keys(df, keys).limit(1).collect()
    if hit:
        raise DuplicateKeyError(f"key {list(keys)} repeats, e.g. {hit[0].asDict()}")


def key_presence(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct non-null keys of both sides, tagged with ``in_a`` and ``in_b``: one shuffle."""
    keys = list(keys)
    notnull = F.lit(True)
    for k in keys:
        notnull = notnull & col(k).isNotNull()
    ta = a.select(*[col(k) for k in keys]).filter(notnull).withColumns({"in_a": F.lit(1), "in_b": F.lit(0)})
    tb = b.select(*[col(k) for k in keys]).filter(notnull).withColumns({"in_a": F.lit(0), "in_b": F.lit(1)})
    return (ta.unionByName(tb).groupBy(*[col(k) for k in keys])
            .agg(F.max("in_a").alias("in_a"), F.max("in_b").alias("in_b")))


def set_analysis(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sizes of A-B, B-A, A union B and A intersect B over distinct non-null keys."""
    p = key_presence(a, b, keys)
    return p.agg(
        F.count_if((F.col("in_a") == 1) & (F.col("in_b") == 0)).alias("a_minus_b"),
        F.count_if((F.col("in_a") == 0) & (F.col("in_b") == 1)).alias("b_minus_a"),
        F.count(F.lit(1)).alias("union_size"),
        F.count_if((F.col("in_a") == 1) & (F.col("in_b") == 1)).alias("intersection_size"),
    )


def set_members(a: DataFrame, b: DataFrame, keys: Sequence[str], exceptions_only: bool = False) -> DataFrame:
    """Members with their set label: 'a_minus_b', 'b_minus_a' and (unless exceptions_only) 'intersection'."""
    p = key_presence(a, b, keys)
    label = (F.when((F.col("in_a") == 1) & (F.col("in_b") == 0), "a_minus_b")
             .when((F.col("in_a") == 0) & (F.col("in_b") == 1), "b_minus_a")
             .otherwise("intersection"))
    out = p.withColumn("set", label).drop("in_a", "in_b")
    return out.filter(F.col("set") != "intersection") if exceptions_only else out


def merge_expectations(left: DataFrame, right: DataFrame, left_key: str, right_key: str | None = None,
                       how: str = "inner", left_expr: Column | None = None,
                       right_expr: Column | None = None) -> DataFrame:
    """Pre-join diagnostics in one row.

    Key overlap counts over distinct non-null keys, whether the key types
    match, whether either side has null keys, and the warnings the join type
    implies: ``left`` warns on right-only keys, ``right`` on left-only keys,
    ``inner`` and ``outer`` on both.
    """
    right_key = right_key or left_key
    lt = left.schema[left_key].dataType
    rt = right.schema[right_key].dataType
    lk = (left_expr if left_expr is not None else col(left_key)).alias("__k")
    rk = (right_expr if right_expr is not None else col(right_key)).alias("__k")
    ls, rs = left.select(lk), right.select(rk)
    p = key_presence(ls, rs, ["__k"])
    counts = p.agg(
        F.count_if((F.col("in_a") == 1) & (F.col("in_b") == 0)).alias("left_only"),
        F.count_if((F.col("in_a") == 0) & (F.col("in_b") == 1)).alias("right_only"),
        F.count_if((F.col("in_a") == 1) & (F.col("in_b") == 1)).alias("both"),
    )
    lnull = ls.agg(F.max(F.col("__k").isNull().cast("int")).alias("l"))
    rnull = rs.agg(F.max(F.col("__k").isNull().cast("int")).alias("r"))
    warn_l = how in ("inner", "outer", "full", "right")
    warn_r = how in ("inner", "outer", "full", "left")
    # Three one-row aggregates: the cross join is between single rows.
    return counts.crossJoin(lnull).crossJoin(rnull).select(
        F.col("left_only").cast("bigint"), F.col("right_only").cast("bigint"), F.col("both").cast("bigint"),
        F.lit(lt == rt).alias("key_types_match"),
        F.coalesce(F.col("l") == 1, F.lit(False)).alias("left_key_nulls"),
        F.coalesce(F.col("r") == 1, F.lit(False)).alias("right_key_nulls"),
        ((F.col("left_only") > 0) & F.lit(warn_l)).alias("warn_left_only"),
        ((F.col("right_only") > 0) & F.lit(warn_r)).alias("warn_right_only"),
    )


def merge_info(left: DataFrame, right: DataFrame, merged: DataFrame) -> DataFrame:
    """Three rows of (table, n_rows, n_cols) for the two inputs and the joined result."""
    parts = [d.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table"), F.col("n_rows").cast("bigint"), F.lit(len(d.columns)).alias("n_cols"))
        for name, d in (("left", left), ("right", right), ("merged", merged))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def orphan_summary(fact: DataFrame, dim: DataFrame, fact_key: Column, dim_key: Column) -> DataFrame:
    """Fact rows whose key has no dimension row: row count, share and distinct orphan keys."""
    f = fact.select(fact_key.alias("__k"))
    d = dim.select(dim_key.alias("__k")).filter(F.col("__k").isNotNull()).distinct()
    tagged = f.join(d.withColumn("__hit", F.lit(1)), on="__k", how="left")
    orphan = F.col("__hit").isNull()
    return tagged.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(orphan).alias("n_orphan_lines"),
        F.count_distinct(F.when(orphan, F.col("__k"))).alias("n_orphan_skus"),
    ).select(
        F.col("n_lines").cast("bigint"), F.col("n_orphan_lines").cast("bigint"),
        F.try_divide(F.col("n_orphan_lines") * 100.0, F.col("n_lines")).alias("orphan_pct"),
        F.col("n_orphan_skus").cast("bigint"),
    )


@dataclass(frozen=True)
class RowRule:
    """A named row rule: it is evaluated where ``evaluated`` holds and passes where ``passes`` holds."""

    name: str
    evaluated: Column
    passes: Column


def check_rules(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """One row per rule: evaluated rows, failures, failure percentage and pass flag (one scan)."""
    aggs = []
    for i, r in enumerate(rules):
        aggs.append(F.count_if(r.evaluated).alias(f"e{i}"))
        aggs.append(F.count_if(r.evaluated & ~F.coalesce(r.passes, F.lit(False))).alias(f"f{i}"))
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(r.name).alias("rule"), F.col(f"e{i}").alias("n_evaluated"),
                                         F.col(f"f{i}").alias("n_failed")) for i, r in enumerate(rules)]))
    long = wide.select(stack.alias("r")).select("r.*")
    return long.select(
        "rule", F.col("n_evaluated").cast("bigint"), F.col("n_failed").cast("bigint"),
        F.try_divide(F.col("n_failed") * 100.0, F.col("n_evaluated")).alias("failed_pct"),
        (F.col("n_failed") == 0).alias("passed"),
    )
