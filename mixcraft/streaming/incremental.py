"""Incremental, restartable load of exported order lines.

New export files are read as a stream in arrival order. Each micro-batch is
cleaned and validated exactly like the batch cleaning job; valid rows are
appended to the cleaned orders table and invalid rows to a quarantine with
their reason. A batch is compared with what the table already holds for the
export days that it touches, so an exact copy is loaded once however late it
arrives, and no line is ever too late to be loaded. The quarantine keeps every
invalid row.

Restarts are safe: the file source records its progress in the checkpoint
before a batch runs, and each batch writes its own ``batch=<id>`` folder in
overwrite mode and leaves that folder out of the comparison, so replaying a
batch after a failure rewrites the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mixcraft.functions.dates import parse_date_strict
from mixcraft.functions.stats import finite
from mixcraft.functions.text import squish
from mixcraft.sources import schemas

ORDER_COLUMNS = ["order_no", "invoice_no", "ledger_date", "sku", "customername", "quantity", "unit_cost",
                 "selling_cost", "unit_price", "selling_price", "exported_at"]
DOUBLES = ["unit_cost", "selling_cost", "unit_price", "selling_price"]


def cleaned_lines(raw: DataFrame) -> DataFrame:
    """Typed and cleaned lines with their ``raw`` values and the ``reason`` why a line is invalid, or null."""
    parsed = parse_date_strict(F.col("ledger_date"))
    reason = F.when(parsed.isNull(), F.lit("invalid ledger_date")).when(F.col("quantity").isNull(),
                                                                       F.lit("null quantity"))
    return raw.select(
        F.struct(*[F.col(c) for c in ORDER_COLUMNS]).alias("raw"), reason.alias("reason"),
        F.col("order_no"), F.col("invoice_no"), parsed.alias("ledger_date"), squish(F.col("sku")).alias("sku"),
        squish(F.col("customername")).alias("customername"), F.col("quantity"),
        *[finite(F.col(c)).alias(c) for c in DOUBLES], F.col("exported_at"))


def _loaded_before(spark: SparkSession, target_dir: str, batch_id: int, schema: str) -> DataFrame | None:
    """What other batches have loaded, or None if the table doesn't exist yet."""
    try:
        table = spark.read.schema(schema).parquet(target_dir)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return table.filter(F.col("batch") != batch_id)


def _writer(target_dir: str, quarantine_dir: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = cleaned_lines(batch).persist()
        good = (rows.filter(F.col("reason").isNull()).select(*ORDER_COLUMNS).dropDuplicates()
                .withColumn("export_day", F.to_date("exported_at")))
        schema = ", ".join(f"{c} {t}" for c, t in good.dtypes) + ", batch bigint"
        before = _loaded_before(batch.sparkSession, target_dir, batch_id, schema)
        if before is not None:
            days = good.agg(F.min("export_day").alias("a"), F.max("export_day").alias("b")).first()
            before = before.filter(F.col("export_day").between(F.lit(days["a"]), F.lit(days["b"])))
            mark = F.xxhash64(*ORDER_COLUMNS)
            old = before.select(mark.alias("_mark"), *[F.col(c).alias(f"_{c}") for c in ORDER_COLUMNS])
            same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ORDER_COLUMNS]
            good = (good.withColumn("_own", mark)
                    .join(old, reduce(lambda x, y: x & y, same, F.col("_own") == F.col("_mark")), "left_anti").drop("_own"))
        # each day's rows in few files, as every later batch has to list them
        (good.hint("rebalance", "export_day").write.mode("overwrite").partitionBy("export_day")
         .parquet(f"{target_dir}/batch={batch_id}"))
        (rows.filter(F.col("reason").isNotNull()).select("raw.*", "reason")
         .write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}"))
        rows.unpersist()

    return write_batch


def start_incremental_load(spark: SparkSession, source_dir: str, target_dir: str, quarantine_dir: str,
                           checkpoint_dir: str, files_per_batch: int = 1,
                           available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream; ``available_now`` processes everything present, then stops."""
    raw = (spark.readStream.schema(schemas.ORDER_LINES).option("maxFilesPerTrigger", files_per_batch)
           .parquet(source_dir))
    w = (raw.writeStream.foreachBatch(_writer(target_dir, quarantine_dir))
         .option("checkpointLocation", checkpoint_dir))
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def run_incremental_load(spark: SparkSession, source_dir: str, target_dir: str, quarantine_dir: str,
                         checkpoint_dir: str, **kw) -> None:
    """Process every file now present under ``source_dir`` and return when done."""
    q = start_incremental_load(spark, source_dir, target_dir, quarantine_dir, checkpoint_dir, **kw)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_loaded(spark: SparkSession, target_dir: str) -> DataFrame:
    """The cleaned orders table built by the stream (all batches)."""
    return spark.read.parquet(target_dir).select(*ORDER_COLUMNS)
