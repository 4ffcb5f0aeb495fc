"""Weekly sales per business unit, kept current while order lines keep arriving.

Each micro-batch adds its cleaned lines to a log, by the month in which the week
of their ledger date starts. A re-sent line keeps that date, so only the months
that a batch touches can change, however late its lines are. Those months are
computed anew from the latest version of each logged line and replace what was
published.

Restarts are safe: a batch writes its own ``batch=<id>`` folders in overwrite
mode and then replaces whole months, so replaying it gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mixcraft.functions.dates import week_start_sunday
from mixcraft.operators.clean import latest_versions
from mixcraft.operators.joins import lookup_join
from mixcraft.sources import schemas
from mixcraft.streaming.incremental import ORDER_COLUMNS, cleaned_lines

#: What a later version of a line may change, in the order that decides which version is the latest.
VERSIONED = ["exported_at", "quantity", "selling_price", "selling_cost"]
WEEKLY = "business_unit string, units bigint, sales double, avg_price double, n_lines bigint, week_start date, month date"


def weekly_sales(lines: DataFrame, units: DataFrame) -> DataFrame:
    """Units, revenue, average price and lines per business unit and week; ``units`` maps each SKU to its business unit."""
    sold = lookup_join(latest_versions(lines, VERSIONED), units, "sku")
    return (sold.groupBy("business_unit", "week_start")
            .agg(F.sum("quantity").alias("units"), F.coalesce(F.sum("selling_price"), F.lit(0.0)).alias("sales"),
                 F.count("*").alias("n_lines"))
            .select("business_unit", "week_start", "units", "sales", F.try_divide("sales", "units").alias("avg_price"), "n_lines"))


def _by_month(rows: DataFrame) -> DataFrame:
    """Add the month of ``week_start`` and gather each month's rows in few files of even size."""
    return rows.withColumn("month", F.trunc("week_start", "month")).hint("rebalance", "month")


def start_live_sales(spark: SparkSession, source_dir: str, products: DataFrame, target_dir: str, checkpoint_dir: str,
                     files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream over the export files of ``source_dir``.

    ``products`` has one row per SKU. Below ``target_dir`` are written ``weekly``
    (read it with ``read_weekly``), the ``log`` of lines and the ``quarantine``
    of invalid rows with their reason. With ``available_now`` the stream ends
    once all present files are taken in.
    """
    units = products.select("sku", "business_unit")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = cleaned_lines(batch).persist()
        good = _by_month(rows.filter("reason IS NULL").select(*ORDER_COLUMNS, week_start_sunday(F.col("ledger_date")).alias("week_start")))
        good.write.mode("overwrite").partitionBy("month").parquet(f"{target_dir}/log/batch={batch_id}")
        (rows.filter("reason IS NOT NULL").select("raw.*", "reason")
         .write.mode("overwrite").parquet(f"{target_dir}/quarantine/batch={batch_id}"))
        month = F.trunc(week_start_sunday(F.col("ledger_date")), "month")
        months = [r[0] for r in rows.filter("reason IS NULL").select(month).distinct().collect()]  # bounded by the calendar
        rows.unpersist()
        if months:
            schema = ", ".join(f"{c} {t}" for c, t in good.dtypes) + ", batch bigint"
            log = batch.sparkSession.read.schema(schema).parquet(f"{target_dir}/log")
            lines = log.filter(F.col("month").isin(months)).drop("batch", "month")
            (_by_month(weekly_sales(lines, units)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{target_dir}/weekly"))

    raw = spark.readStream.schema(schemas.ORDER_LINES).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    writer = raw.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_weekly(spark: SparkSession, target_dir: str) -> DataFrame:
    """The published weeks."""
    return spark.read.schema(WEEKLY).parquet(f"{target_dir}/weekly").select(
        "business_unit", "week_start", "units", "sales", "avg_price", "n_lines")
