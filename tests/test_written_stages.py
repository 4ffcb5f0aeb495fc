"""Intermediate tables are written once per state of their inputs; columns are compared by their signatures."""

from pyspark.sql import functions as F

from mixcraft.operators.profile import equal_column_pairs
from mixcraft.plans import common
from mixcraft.plans.common import table_path, written_once


def test_stage_is_rebuilt_only_when_its_input_changes(spark, tmp_path):
    folder, built = str(tmp_path), []

    def stage():
        def build():
            built.append(1)
            return spark.read.parquet(table_path(folder, "numbers")).withColumn("twice", F.col("id") * 2)
        return written_once(spark, folder, "doubled", ["numbers"], build)

    spark.range(10).write.parquet(table_path(folder, "numbers"))
    assert stage().count() == stage().count() == 10 and len(built) == 1
    spark.range(12).write.mode("append").parquet(table_path(folder, "numbers"))
    assert stage().count() == 22 and len(built) == 2


def test_stage_is_rebuilt_after_its_files_are_gone(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    spark.range(5).write.parquet(table_path(folder, "numbers"))

    def stage():
        return written_once(spark, folder, "copied", ["numbers"], lambda: spark.read.parquet(table_path(folder, "numbers")))

    assert stage().count() == 5
    monkeypatch.setattr(common, "_written", {k: f"{folder}/no-such-folder" for k in common._written})
    assert stage().count() == 5


def test_equal_columns_are_found_in_a_wide_table(spark):
    wide = spark.range(200).select(
        *[F.xxhash64("id", F.lit(i)).alias(f"c{i}") for i in range(300)],
        F.xxhash64("id", F.lit(7)).alias("again.7"), (F.lit(199) - F.col("id")).alias("down"), F.col("id").alias("up"),
        F.lit(None).cast("string").alias("n1"), F.lit(None).cast("string").alias("n2"), F.lit(None).cast("long").alias("n3"))
    wide = wide.union(wide.limit(3))  # repeated rows don't hide a difference
    assert equal_column_pairs(wide) == [("c7", "again.7"), ("n1", "n2")]


def test_equal_columns_of_odd_values(spark):
    df = spark.createDataFrame([(0.0, -0.0, None), (float("nan"), float("nan"), 1.0)], "a double, b double, c double")
    assert equal_column_pairs(df) == [("a", "b")]
    assert equal_column_pairs(df.limit(0)) == [("a", "b"), ("a", "c"), ("b", "c")]
