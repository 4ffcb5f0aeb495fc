"""Column naming and schema helpers.

Column names in this domain carry data (``tv_2_adstock``) and may contain dots
or parentheses, so every name is back-tick quoted before it reaches Spark.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    """Back-tick quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """``F.col`` for a literal column name."""
    return F.col(quote(name))


def columns_of_type(df: DataFrame, kinds: type | tuple[type, ...],
                    exclude: Iterable[str] = ()) -> list[str]:
    """Names of the columns whose Spark type is an instance of ``kinds``, in table order."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, kinds) and f.name not in skip]


def double_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Floating-point columns in table order."""
    return columns_of_type(df, (T.DoubleType, T.FloatType), exclude)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Numeric columns (integers, decimals and floats) in table order."""
    return columns_of_type(df, T.NumericType, exclude)


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """String columns in table order."""
    return columns_of_type(df, T.StringType, exclude)


def select_columns(df: DataFrame, keep: Sequence[str | None] | None = None,
                   drop: Sequence[str] = ()) -> DataFrame:
    """Keep a list of columns (duplicates and ``None`` ignored, order kept) or drop a deny-list.

    An empty or missing ``keep`` keeps every column.
    """
    names = [c for c in dict.fromkeys(keep or []) if c is not None]
    if names:
        df = df.select(*[col(c) for c in names])
    deny = [c for c in drop if c in df.columns]
    return df.drop(*deny) if deny else df


def feature_target_split(df: DataFrame, target: str, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Two projections: features with the row key, and the key with the target."""
    keys = list(key)
    feats = [c for c in df.columns if c != target]
    return df.select(*[col(c) for c in feats]), df.select(*[col(c) for c in keys + [target]])


def snake_case(name: str) -> str:
    """``LedgerDate`` -> ``ledger_date``; ``Ext memorySize`` -> ``ext_memory_size``."""
    import re

    s = re.sub(r"[^0-9A-Za-z]+", "_", name.strip())
    s = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", s)
    s = re.sub(r"_+", "_", s).strip("_")
    return s.lower()


def clean_names(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename columns to snake case, then apply explicit renames; raise on a collision."""
    new = [snake_case(c) for c in df.columns]
    if renames:
        new = [renames.get(c, renames.get(n, n)) for c, n in zip(df.columns, new)]
    if len(set(new)) != len(new):
        dup = sorted({n for n in new if new.count(n) > 1})
        raise ValueError(f"column names collide after cleaning: {dup}")
    return df.toDF(*new)


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast many columns at once; under ANSI mode a bad value raises."""
    return df.withColumns({c: col(c).cast(t) for c, t in types.items()})
