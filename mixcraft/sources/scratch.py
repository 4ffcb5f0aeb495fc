"""Shared intermediate storage that survives the loss of an executor."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder that the driver and every executor reach, from ``spark.checkpoint.dir``.

    A local session without that setting gets a fresh temporary folder; on a
    cluster the setting is required, because a driver-side folder would be
    invisible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root is None:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="mixcraft-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A path of this call's own below the shared folder (not created yet)."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared folder, so that later steps never recompute it.

    Spark removes the files itself when the result is no longer referenced and
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
