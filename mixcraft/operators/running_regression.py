"""A Bayesian regression that is kept current batch by batch.

All that the posterior needs from a batch is its row count and the sums of
products of inputs and target. These few numbers are saved per batch, so a new
batch never reads the rows of earlier ones, the order and size of batches don't
matter, and a batch that arrives again is recognised.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcraft.functions.columns import col
from mixcraft.operators.models import complete_rows, gaussian_posterior

SCHEMA = "n bigint, sums array<double>, batch string"


class RunningRegression:
    """Regression of ``target`` on an intercept and ``features``, with its state in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str, features: Sequence[str], target: str):
        self.spark, self.path, self.features, self.target = spark, path.rstrip("/"), list(features), target

    def _saved(self) -> DataFrame:
        try:
            return self.spark.read.schema(SCHEMA).parquet(self.path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], SCHEMA)

    def taken(self, batch: str) -> bool:
        """Whether a batch has been taken in."""
        return not self._saved().filter(F.col("batch") == str(batch)).isEmpty()

    def update(self, rows: DataFrame, batch: str) -> bool:
        """Take in a batch under its name; returns False, and changes nothing, if that name was taken in before.

        Rows with a null among the columns are left out. The statistics appear
        in the state only once they are complete, so a failed update can be repeated.
        """
        if self.taken(batch):
            return False
        values = [F.lit(1.0), *[col(c).cast("double") for c in [*self.features, self.target]]]
        products = [F.coalesce(F.sum(a * b), F.lit(0.0)) for i, a in enumerate(values) for b in values[i:]]
        stats = (complete_rows(rows, [*self.features, self.target])
                 .agg(F.count("*").alias("n"), F.array(*products).alias("sums")))
        # one row in one file, which the writer moves into place when it is whole
        stats.write.mode("overwrite").parquet(f"{self.path}/batch={batch}")
        return True

    def posterior(self, prior_sd: float = 5.0) -> dict:
        """``terms``, ``n`` rows so far, and posterior ``mean`` and ``sd`` per term (None while the rows are too few)."""
        k = len(self.features) + 1
        size = (k + 1) * (k + 2) // 2
        total = self._saved().agg(F.sum("n"), *[F.sum(F.col("sums")[i]) for i in range(size)]).first()
        n, terms = int(total[0] or 0), ["global_intercept", *self.features]
        if n <= k:
            return {"terms": terms, "n": n, "mean": [None] * k, "sd": [None] * k}
        gram = np.zeros((k + 1, k + 1))
        gram[np.triu_indices(k + 1)] = total[1:]
        return {"terms": terms, **gaussian_posterior(n, gram + np.triu(gram, 1).T, prior_sd=prior_sd)}
