"""Places of rows in a sorted table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixcraft.sources.scratch import cut_lineage

#: Partition parts up to which their offsets are broadcast (about 50 bytes each).
BROADCAST_PARTS = 500_000


def numbered(rows: DataFrame, order: list, group: str | None = None, into: str = "place") -> DataFrame:
    """Add each row's place, from 0, in the given order within its group.

    The rows are sorted over all tasks by ranges of (group, order), so a large
    group is shared by many tasks; only the row counts of these parts are added
    up in one place. ``group`` has no nulls. Rows that tie in ``order`` get
    different places.
    """
    rows = rows if group else rows.withColumn("_all", F.lit(0))
    group, own = group or "_all", group is None
    sort = [F.col(group), *order]
    at = cut_lineage(rows.repartitionByRange(*sort).sortWithinPartitions(*sort)
                     .withColumn("_at", F.monotonically_increasing_id()))
    at = at.withColumn("_task", F.shiftrightunsigned("_at", 33))
    parts = at.groupBy(group, "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut_lineage(parts.select(group, "_task", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first"))
                                      .alias("_shift")))
    small = starts.count() <= BROADCAST_PARTS
    placed = at.join(F.broadcast(starts) if small else starts, [group, "_task"])
    return placed.withColumn(into, F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift", *(["_all"] if own else []))
