"""Joins on very common keys: the plain join's result, evenly spread over tasks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from mixcraft.operators.joins import spread_join


@pytest.fixture()
def lines(spark):
    key = F.when(F.col("id") % 2 == 0, "often").when(F.col("id") % 7 == 0, None).otherwise(F.col("id").cast("string"))
    return spark.range(20_000).select(key.alias("k"), "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_equals_a_plain_join(spark, lines, how):
    right = spark.createDataFrame([("often", 1), ("3", 2), ("3", 3), ("none", 4), (None, 5)], "k string, v int")
    plain, spread = lines.join(right, "k", how), spread_join(lines, right, "k", how)
    assert spread.columns == plain.columns
    assert Counter(map(tuple, spread.collect())) == Counter(map(tuple, plain.collect()))


def test_no_task_reads_twice_the_median(spark, lines):
    """Half of all rows share one key, and a seventh of the rest have none."""
    right = lines.select("k").distinct().withColumn("v", F.length("k"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        counts = sorted(r["count"] for r in spread_join(lines, right, "k", "left").groupBy(F.spark_partition_id()).count().collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(counts) == 8 and sum(counts) == 20_000
    assert counts[-1] < 2 * counts[len(counts) // 2]


def test_first_product_row_follows_file_name_and_row(spark, scratch):
    from mixcraft.plans.sales import clean_products, raw_product_master
    from mixcraft.sources import schemas

    folder = f"{scratch}/catalogue-in-parts/product_master.parquet"
    for i in range(6):  # every part lists the same SKU under another brand
        row = {c: None for c in schemas.PRODUCT_MASTER_COLUMNS} | {"sku": "S1", "brand": f"brand {i}"}
        spark.createDataFrame([row], schemas.PRODUCT_MASTER).coalesce(1).write.parquet(f"{folder}/part={5 - i}")
    rows = clean_products(raw_product_master(spark, f"{scratch}/catalogue-in-parts")).collect()
    assert [r.brand for r in rows] == ["brand 5"]
