"""Feature preparations that are declared, fitted once, saved, and applied to any later batch.

Each step is a ``pyspark.ml`` stage that changes columns in place, so steps go
into a ``Pipeline`` in any order, together with Spark's own stages. Fitted
statistics are kept as stage parameters; the class means of an encoder, of
which there can be millions, are saved as a Parquet table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter,
                             MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixcraft.functions.columns import col
from mixcraft.operators.features import fit_clip_bounds, fit_standard_scale, medians
from mixcraft.operators.joins import lookup_join


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Stop with a clear message if the table lacks a declared column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"the table has no column {', '.join(missing)}")


class _OnColumns(HasInputCols):
    """A stage that works on the columns of ``inputCols``."""

    def __init__(self, columns: Sequence[str] = ()):
        super().__init__()
        self._set(inputCols=list(columns))


class ColumnNumbers(_OnColumns, Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted step whose state is a few numbers per column."""

    numbers = Param(Params._dummy(), "numbers", "fitted numbers of each column", TypeConverters.identity)

    def __init__(self, columns: Sequence[str] = (), numbers: dict[str, list[float | None]] | None = None):
        super().__init__(columns)
        self._set(numbers=numbers or {})

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.getInputCols())
        fitted = self.getOrDefault(self.numbers)
        return df.withColumns({c: self.changed(col(c).cast("double"), *fitted[c]) for c in self.getInputCols()})

    def changed(self, x: Column, *numbers: float | None) -> Column:
        raise NotImplementedError


class ColumnStep(_OnColumns, Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """A step that fits numbers per column."""

    model: type[ColumnNumbers]

    def _fit(self, df: DataFrame) -> ColumnNumbers:
        columns = self.getInputCols()
        require_columns(df, columns)
        return self.model(columns, self.measure(df, columns))

    def measure(self, df: DataFrame, columns: Sequence[str]) -> dict[str, list[float | None]]:
        raise NotImplementedError


class OutlierBounds(ColumnNumbers):
    def changed(self, x, low, high):
        return x if low is None else F.when(x < low, low).when(x > high, high).otherwise(x)


class CapOutliers(ColumnStep):
    """Move values beyond the mean plus or minus three population standard deviations to that bound."""

    model = OutlierBounds

    def measure(self, df, columns):
        return {c: list(b) for c, b in fit_clip_bounds(df, columns).items()}


class FillValues(ColumnNumbers):
    def changed(self, x, value):
        return x if value is None else F.coalesce(x, F.lit(value))


class FillMedians(ColumnStep):
    """Replace nulls by the median."""

    model = FillValues

    def measure(self, df, columns):
        return {c: [m] for c, m in medians(df, columns).items()}


class MeansAndSpreads(ColumnNumbers):
    def changed(self, x, mean, spread):
        return F.when(x.isNotNull(), (x - mean) / spread if spread else F.lit(0.0))


class Standardise(ColumnStep):
    """Subtract the mean and divide by the population standard deviation; a constant column becomes 0."""

    model = MeansAndSpreads

    def measure(self, df, columns):
        stats = fit_standard_scale(df, columns)
        return {c: [stats.mean[c], stats.std[c]] for c in columns}


class LogOnePlus(_OnColumns, Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """ln(1 + x), negative values counting as 0."""

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.getInputCols())
        return df.withColumns({c: F.log1p(F.when(col(c) < 0, 0.0).otherwise(col(c).cast("double"))) for c in self.getInputCols()})


class KeepColumns(_OnColumns, Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Keep the given columns, in this order."""

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.getInputCols())
        return df.select(*[col(c) for c in self.getInputCols()])


class _ClassMeansWriter(MLWriter):
    def __init__(self, model: "ClassMeans"):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.means.write.parquet(f"{path}/means")


class _ClassMeansReader(MLReader):
    def load(self, path: str) -> "ClassMeans":
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = ClassMeans(means=self.sparkSession.read.parquet(f"{path}/means"))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class ClassMeans(_OnColumns, Model, MLReadable, MLWritable):
    """Classes replaced by their smoothed target means; ``means`` has columns ``column``, ``level`` and ``value``."""

    prior = Param(Params._dummy(), "prior", "target mean of all rows", TypeConverters.toFloat)

    def __init__(self, columns: Sequence[str] = (), prior: float = 0.0, means: DataFrame | None = None):
        super().__init__(columns)
        self._set(prior=prior)
        self.means = means

    def write(self) -> MLWriter:
        return _ClassMeansWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ClassMeansReader()

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.getInputCols())
        names = df.columns
        for c in self.getInputCols():
            table = self.means.filter(F.col("column") == c).select(F.col("level").alias("_level"), "value")
            df = lookup_join(df.withColumn("_level", col(c).cast("string")), table, "_level", "left")
            df = df.withColumn(c, F.coalesce("value", F.lit(self.getOrDefault(self.prior)))).select(*[col(n) for n in names])
        return df


class EncodeClasses(_OnColumns, Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Replace a class of n rows and target mean m by w * m + (1 - w) * p, with p the mean of all rows.

    w = 1 / (1 + exp(1 - n)), and 0 for a single row. Null and unknown classes become p.
    """

    target = Param(Params._dummy(), "target", "column whose mean encodes a class", TypeConverters.toString)

    def __init__(self, columns: Sequence[str] = (), target: str = ""):
        super().__init__(columns)
        self._set(target=target)

    def _fit(self, df: DataFrame) -> ClassMeans:
        columns, target = self.getInputCols(), self.getOrDefault(self.target)
        require_columns(df, [*columns, target])
        prior = df.agg(F.avg(col(target))).first()[0]
        cells = F.array(*[F.struct(F.lit(c).alias("column"), col(c).cast("string").alias("level")) for c in columns])
        weight = F.when(F.col("n") > 1, 1 / (1 + F.exp(1 - F.col("n")))).otherwise(0.0)
        means = (df.select(col(target).alias("_y"), F.inline(cells)).filter("level IS NOT NULL").groupBy("column", "level")
                 .agg(F.count("_y").alias("n"), F.avg("_y").alias("mean"))
                 .select("column", "level", (weight * F.coalesce("mean", F.lit(0.0)) + (1 - weight) * F.lit(prior)).alias("value")))
        return ClassMeans(columns, prior, means)


STEPS = {"cap outliers": CapOutliers, "fill medians": FillMedians, "log": LogOnePlus, "standardise": Standardise}


def preparation(declaration: dict) -> Pipeline:
    """The pipeline of a declaration: ``groups`` of ``columns`` with their ``steps`` in order, and the columns to ``keep``.

    Steps are names of ``STEPS`` or ``encode classes``, which needs the
    declaration's ``target``. A column belongs to one group at most, so the order
    of groups doesn't matter.
    """
    stages, seen = [], set()
    for group in declaration["groups"]:
        again = seen.intersection(group["columns"])
        if again:
            raise ValueError(f"declared in two groups: {', '.join(sorted(again))}")
        seen.update(group["columns"])
        for step in group["steps"]:
            if step == "encode classes":
                stages.append(EncodeClasses(group["columns"], declaration["target"]))
            elif step in STEPS:
                stages.append(STEPS[step](group["columns"]))
            else:
                raise ValueError(f"no such step: {step}")
    return Pipeline(stages=[*stages, KeepColumns(declaration["keep"])])
