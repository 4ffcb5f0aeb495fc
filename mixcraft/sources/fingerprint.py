"""Order-independent content fingerprint of a table.

Each row is encoded canonically (type-tagged, length-prefixed values, with
distinct markers for null and NaN) and hashed twice with differently seeded
64-bit xxhash (128 bits per row); the hashes are summed as exact decimals.
A sum is independent of row order and partitioning, and changes when a row
is repeated or any value changes. The work is one pass with partial
aggregation; only one row reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixcraft.functions.columns import col


def _encode(name: str, dtype: T.DataType) -> Column:
    c = col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = F.when(F.isnan(c), F.lit("nan")).otherwise(F.concat(F.lit("f"), c.cast("string")))
    elif isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        text = F.concat(F.lit("j"), F.to_json(c))
    elif isinstance(dtype, T.BinaryType):
        text = F.concat(F.lit("b"), F.hex(c))
    else:
        text = F.concat(F.lit("v"), c.cast("string"))
    # Length prefix keeps value boundaries unambiguous; '~' marks null.
    return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("~"))


# 2^63: shifts signed 64-bit hashes into the non-negative range before summing.
_OFFSET = str(1 << 63)


def _hash_sum(enc: Column, salt: str) -> Column:
    h = F.xxhash64(F.lit(salt), enc).cast("decimal(20,0)") + F.lit(_OFFSET).cast("decimal(20,0)")
    return F.sum(h.cast("decimal(38,0)"))


def table_fingerprint(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` and ``fingerprint`` (hex digest of the row multiset)."""
    enc = F.concat_ws("|", *[_encode(f.name, f.dataType) for f in df.schema.fields])
    agg = df.select(enc.alias("e")).agg(
        F.count(F.lit(1)).alias("row_count"), _hash_sum(F.col("e"), "a").alias("s1"),
        _hash_sum(F.col("e"), "b").alias("s2"))
    digest = F.sha2(F.concat_ws(":", *[F.coalesce(F.col(c).cast("string"), F.lit("0"))
                                        for c in ("row_count", "s1", "s2")]), 256)
    return agg.select(F.col("row_count").cast("bigint"), digest.alias("fingerprint"))
