"""Joins whose most common keys are spread over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key is common if it holds more than this part of one shuffle partition's even share.
COMMON_SHARE = 0.25
#: Parts per shuffle partition that the rows of a common key are dealt to, so that chance evens them out.
PARTS = 8

#: Rows of a lookup table up to which it is broadcast.
BROADCAST_ROWS = 200_000


def lookup_join(left: DataFrame, table: DataFrame, key: str, how: str = "inner", rows: int | None = None) -> DataFrame:
    """Join rows with a lookup table: a small table is sent to all tasks, a larger one joined by ``spread_join``.

    Pass the table's number of ``rows`` if it is known; else they are counted.
    """
    if (table.limit(BROADCAST_ROWS + 1).count() if rows is None else rows) <= BROADCAST_ROWS:
        return left.join(F.broadcast(table), key, how)
    return spread_join(left, table, key, how)


def common_keys(rows: DataFrame, key: str, tasks: int) -> list:
    """Values of ``key`` that may hold a noticeable part of one task's share of ``rows``.

    One pass of a frequent-items count finds them all; a few rarer ones can be
    among them. The list has at most ``tasks / COMMON_SHARE`` values. Null is
    never listed.
    """
    support = min(1.0, max(1e-4, COMMON_SHARE / tasks))
    found = rows.select(F.col(key).alias("k")).filter("k IS NOT NULL").freqItems(["k"], support).first()
    return [k for k in (found[0] or []) if k is not None] if found else []


def spread_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``left`` with a lookup table on ``key`` without gathering a common key's rows in one task.

    The rows of a common key of ``left`` are dealt to many parts by a hash of
    their other values, and the few lookup rows of these keys are repeated once
    per part; all other keys are joined as usual, in the same shuffle. ``how``
    is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The result is that
    of a plain join on ``key``; null keys match nothing and are dealt out too.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a spread join can't be of type {how}")
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    common = common_keys(left, key, tasks)
    parts = tasks * PARTS

    def is_common(at: Column) -> Column:
        return at.isin(common) if common else F.lit(False)

    dealt = F.when(F.col(key).isNull() | is_common(F.col(key)),
                   F.pmod(F.xxhash64(*_hashable(left)), F.lit(parts)).cast("int")).otherwise(0)
    repeated = F.when(is_common(F.col(key)), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    return (left.withColumn("_part", dealt)
            .join(right.withColumn("_part", F.explode(repeated)), [key, "_part"], how).drop("_part"))


def _hashable(rows: DataFrame) -> list[Column]:
    """All columns that Spark can hash."""
    return [F.col(f"`{f.name}`") for f in rows.schema.fields if "map<" not in f.dataType.simpleString()
            and f.dataType.simpleString() != "variant"]
