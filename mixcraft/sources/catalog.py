"""Catalog table round trip."""

from __future__ import annotations

import re
import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame


def table_name(label: str) -> str:
    """Catalog-safe name: white space becomes underscores ('mix panel weekly' -> 'mix_panel_weekly')."""
    return re.sub(r"\s+", "_", label.strip())


def save_table(df: DataFrame, label: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Save ``df`` as a managed catalog table, replacing an existing table of that name.

    A catalog that does not persist between sessions forgets its tables while
    their managed folders stay in the warehouse, and Spark refuses to create a
    managed table over such a folder. The table then gets a fresh folder beside
    it, whatever the layout of the old files, which stay untouched.
    """
    spark = df.sparkSession
    name = table_name(label)
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    try:
        w.saveAsTable(name)
    except PySparkException as err:
        if err.getCondition() != "LOCATION_ALREADY_EXISTS":
            raise
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        w.option("path", f"{warehouse}/{name}-{uuid.uuid4().hex}").saveAsTable(name)
    return name


def register_and_read(df: DataFrame, label: str, fmt: str = "parquet") -> DataFrame:
    """Save as a managed table and read it back through the catalog by name."""
    name = save_table(df, label, fmt)
    return df.sparkSession.table(name)
