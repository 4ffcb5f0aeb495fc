"""Event-stream jobs: time-series profiles of the events table per event type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcraft.plans.common import read_table


def event_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event type and calendar day: events, distinct users, and the sum and mean of the event value.

    One grouped aggregate; a null event type or timestamp forms a group of its own.
    """
    events = read_table(spark, data_dir, "events")
    return events.groupBy("event_type", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_events"), F.count_distinct("user_id").cast("bigint").alias("n_users"),
        F.sum("value").alias("total_value"), F.avg("value").alias("mean_value"))
