"""File scans and sinks, named datasets and the layout-checked union scan."""

from __future__ import annotations

import string
import warnings
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mixcraft.functions.columns import col, string_columns

# Timestamp text layout with microseconds, so CSV round trips keep full precision.
MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


# Line breaks and the backslash itself as written in CSV text, so that one line is always one row.
ESCAPES = {"\\": "\\s", "\n": "\\n", "\r": "\\r"}
# Stands for null where a file spells nulls out; an empty field is null, a quoted empty one an empty string.
NULL_MARK = "\\N"


def _replaced(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    texts = {c: col(c) for c in string_columns(df)}
    for old, new in pairs:
        texts = {c: F.replace(e, F.lit(old), F.lit(new)) for c, e in texts.items()}
    return df.withColumns(texts) if texts else df


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: StructType | str | None = None,
             escaped: bool = True, **options) -> DataFrame:
    """Headed CSV as ``write_csv`` writes it; turn ``escaped`` off for files that use backslashes literally.

    A declared ``schema`` avoids the extra pass of type inference.
    """
    opts = {"timestampNTZFormat": MICROS, "timestampFormat": MICROS, "nullValue": NULL_MARK, "escape": '"', **options}
    reader = spark.read.option("header", True).options(**opts)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    return _replaced(df, [(new, old) for old, new in reversed(ESCAPES.items())]) if escaped else df


def read_parquet(spark: SparkSession, path: str | Sequence[str], schema: StructType | str | None = None,
                 drop_index: bool = True) -> DataFrame:
    """Parquet scan; a stored pandas ``index`` column is dropped."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    paths = [path] if isinstance(path, str) else list(path)
    df = reader.parquet(*paths)
    return df.drop("index") if drop_index and "index" in df.columns else df


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", escaped: bool = True, **options) -> None:
    """Headed CSV that keeps blanks, empty strings and nulls apart.

    With ``escaped``, line breaks inside texts are written as ``\\n`` and ``\\r`` and a
    backslash as ``\\s``, so that the files can be read in splits.
    """
    opts = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
            "timestampNTZFormat": MICROS, "timestampFormat": MICROS, "nullValue": NULL_MARK, "escape": '"', **options}
    (_replaced(df, ESCAPES.items()) if escaped else df).write.mode(mode).options(**opts).csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: Sequence[str] = ()) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_and_reload(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` (replacing earlier output) and return a scan of what was written.

    The reload cuts the lineage, so later stages and retries after a lost
    executor read the committed files instead of recomputing the plan.
    """
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


# ---------------------------------------------------------------------------
# Named datasets


@dataclass
class DatasetSpec:
    """One catalog entry: a URI template, its format and reader/writer options."""

    uri: str
    format: str | None = None
    options: dict = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()

    def resolve(self, **kw) -> str:
        fields = {f for _, f, _, _ in string.Formatter().parse(self.uri) if f}
        missing = fields - kw.keys()
        if missing:
            raise KeyError(f"URI template {self.uri!r} needs {sorted(missing)}")
        extra = set(kw) - fields
        if extra:
            warnings.warn(f"unused URI fields for {self.uri!r}: {sorted(extra)}", stacklevel=3)
        return self.uri.format(**{k: kw[k] for k in fields})

    def fmt(self) -> str:
        if self.format:
            return self.format
        for ext in ("parquet", "csv", "json", "orc"):
            if self.uri.rstrip("/").endswith("." + ext):
                return ext
        return "parquet"


class DatasetCatalog:
    """Read and write datasets by ``stage/name`` key.

    ``load`` takes a glob for a location field, so ``year="*"`` reads all years.
    """

    def __init__(self, spark: SparkSession, entries: Mapping[str, DatasetSpec | Mapping]):
        self.spark = spark
        self.entries = {k: v if isinstance(v, DatasetSpec) else DatasetSpec(**v) for k, v in entries.items()}

    def list(self, prefix: str = "") -> list[str]:
        return sorted(k for k in self.entries if k.startswith(prefix))

    def spec(self, key: str) -> DatasetSpec:
        if key not in self.entries:
            raise KeyError(f"no dataset {key!r}; known: {', '.join(self.list())}")
        return self.entries[key]

    def load(self, key: str, schema: StructType | str | None = None, **kw) -> DataFrame:
        spec = self.spec(key)
        fmt = spec.fmt()
        reader = self.spark.read.format(fmt).options(**spec.options)
        if fmt == "csv":
            reader = reader.option("header", True)
            if schema is None:
                reader = reader.option("inferSchema", True)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(spec.resolve(**kw))

    def save(self, df: DataFrame, key: str, mode: str = "overwrite", **kw) -> str:
        spec = self.spec(key)
        fmt = spec.fmt()
        w = df.write.mode(mode).format(fmt).options(**spec.options)
        if fmt == "csv":
            w = w.option("header", True)
        if spec.partition_by:
            w = w.partitionBy(*spec.partition_by)
        uri = spec.resolve(**kw)
        w.save(uri)
        return uri

    def save_split(self, df: DataFrame, key: str, field_name: str, value: Column, mode: str = "overwrite", **kw) -> None:
        """Save the rows under one location per ``value``, which fills the location field ``field_name``.

        The location ends in ``<field>={<field>}``, so one partitioned write serves all values.
        """
        spec = self.spec(key)
        parent, _, leaf = spec.uri.rstrip("/").rpartition("/")
        if leaf != f"{field_name}={{{field_name}}}":
            raise ValueError(f"the location of {key!r} doesn't end in {field_name}={{{field_name}}}: {spec.uri}")
        w = df.withColumn(field_name, value).write.mode(mode).format(spec.fmt()).options(**spec.options)
        w.partitionBy(field_name).save(DatasetSpec(parent).resolve(**kw))


# ---------------------------------------------------------------------------
# Layout-checked union scan


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> list[str]:
    """File paths under ``folder`` matching ``glob``, in name order.

    Listing goes through the ``binaryFile`` source with only the path column
    selected, so file contents are never read.
    """
    paths = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", True).load(folder).select("path").collect())
    return sorted(r.path for r in paths)


def union_scan(spark: SparkSession, folder: str, fmt: str = "parquet", glob: str | None = None,
               schema_hint: StructType | None = None, strict: bool = False) -> DataFrame:
    """Read every file of ``folder`` as one table, appending by column name.

    The layout is the column set of the first file in name order. A file with a
    different column set raises when ``strict``; otherwise it is skipped with a
    warning naming it. Files sharing a column order are read in one multi-path
    scan; different orders are aligned with ``unionByName``.
    """
    files = list_files(spark, folder, glob or f"*.{fmt}")
    if not files:
        raise FileNotFoundError(f"no {fmt} files under {folder}")

    def columns_of(path: str) -> list[str]:
        r = spark.read.format(fmt)
        if fmt == "csv":
            r = r.option("header", True)
        return r.load(path).columns

    layout = None
    groups: dict[tuple[str, ...], list[str]] = {}
    for path in files:
        cols = columns_of(path)
        if layout is None:
            layout = set(cols)
        if set(cols) != layout:
            msg = f"skipping {path}: columns {sorted(cols)} differ from the first file's {sorted(layout)}"
            if strict:
                raise ValueError(msg)
            warnings.warn(msg, stacklevel=2)
            continue
        groups.setdefault(tuple(cols), []).append(path)

    parts = []
    for _, paths in groups.items():
        r = spark.read.format(fmt)
        if fmt == "csv":
            r = r.option("header", True).option("inferSchema", schema_hint is None)
        if schema_hint is not None:
            r = r.schema(schema_hint)
        parts.append(r.load(paths))
    return reduce(lambda a, b: a.unionByName(b), parts)
