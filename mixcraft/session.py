"""Session construction for command-line runs and tests.

On a cluster, pass the session that ``spark-submit`` provides instead; the
jobs read ``spark.checkpoint.dir`` and the warehouse location from it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, scratch: str | None = None,
                  app: str = "mixcraft") -> SparkSession:
    """A local session with adaptive execution on, the UI off and UTC time.

    ``scratch`` (a folder made for this run) holds the warehouse, job outputs
    and the checkpoint folder when none is configured.
    """
    b = (SparkSession.builder.master(f"local[{cores}]").appName(app)
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.driver.memory", "8g"))
    if scratch:
        b = (b.config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
             .config("spark.checkpoint.dir", f"{scratch}/checkpoints"))
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if scratch and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    return spark
