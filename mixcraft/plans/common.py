"""Table access and output locations shared by the jobs."""

from __future__ import annotations

import os
import threading
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcraft.operators.clean import collapse_rows
from mixcraft.sources.scratch import shared_root

OUTPUT_CONF = "mixcraft.output.dir"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: str | None = None,
               row_id: bool = False) -> DataFrame:
    """Scan one input table; ``row_id`` adds ``_src_file`` and ``_src_row``, a stable unique row identity.

    The identity comes from the file (hashed path) and the row's position in
    it, so it is the same on every run and on every task retry.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(table_path(data_dir, name))
    if row_id:
        df = df.select("*", F.xxhash64(F.col("_metadata.file_path")).alias("_src_file"),
                       F.col("_metadata.row_index").alias("_src_row"))
    return df


def output_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for job outputs: the ``mixcraft.output.dir`` setting, else the session's warehouse.

    Outputs of different input folders are kept apart by the folder's name.
    """
    base = spark.conf.get(OUTPUT_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    tag = os.path.basename(data_dir.rstrip("/")) or "data"
    return f"{base.rstrip('/')}/mixcraft_out/{tag}"


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{output_root(spark, data_dir)}/{name}"


def scratch_path(spark: SparkSession, data_dir: str, name: str, unique: bool = True) -> str:
    """Location of an intermediate table written only to cut lineage.

    It lives in the shared folder of ``spark.checkpoint.dir``, which every executor reaches.
    Each call gets its own folder (unless ``unique`` is off), so jobs running
    side by side on the same input never read each other's intermediates.
    """
    leaf = f"{name}/{uuid.uuid4().hex}" if unique else name
    root = shared_root(spark)
    tag = os.path.basename(data_dir.rstrip("/")) or "data"
    return f"{root.rstrip('/')}/mixcraft/{tag}/{leaf}"


_written: dict[tuple, str] = {}
_writing: dict[tuple, threading.Lock] = {}


def _files_state(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> tuple:
    """Number of files of some input tables and a digest of their names, sizes and times of change; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(
        [table_path(data_dir, t) for t in tables])
    digest = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    return tuple(files.agg(F.count("path"), F.sum(digest)).first())


def written_once(spark: SparkSession, data_dir: str, name: str, tables: Sequence[str],
                 build: Callable[[], DataFrame]) -> DataFrame:
    """The intermediate table that ``build`` makes from some input tables, written once and then read back.

    Later jobs of the same session read the written table as long as the files of
    its inputs are unchanged. A job that needs it while another one writes it waits.
    """
    key = (spark.sparkContext.applicationId, table_path(data_dir, name), _files_state(spark, data_dir, tables))
    with _writing.setdefault(key, threading.Lock()):
        if key in _written:
            try:
                return spark.read.parquet(_written[key])
            except AnalysisException:  # the shared folder has been cleared since
                del _written[key]
        path = scratch_path(spark, data_dir, name)
        build().write.parquet(path)
        _written[key] = path
        return spark.read.parquet(path)


PANEL_KEYS = ["ppg_item", "week_start"]


def collapsed_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly panel with one row per (ppg_item, week_start), each column its largest non-null value."""
    return collapse_rows(read_table(spark, data_dir, "media_panel"), PANEL_KEYS)
