"""Live weekly sales: any batch size, late and re-sent lines and replays end at what one pass over all lines gives."""

import os

from pyspark.sql import functions as F

from mixcraft.functions.dates import week_start_sunday
from mixcraft.operators.clean import latest_versions
from mixcraft.plans import sales
from mixcraft.plans.common import read_table
from mixcraft.sources import schemas
from mixcraft.streaming.live_sales import VERSIONED, read_weekly, start_live_sales


def test_stream_ends_at_the_whole_table(spark, data_root, scratch):
    path = os.path.join(data_root, "odd")
    lines = read_table(spark, path, "order_lines", schemas.ORDER_LINES)
    root, products = f"{scratch}/live-sales", sales.clean_product_master(spark, path)
    for i in range(3):  # lines and their later versions land in different files
        lines.filter(F.pmod(F.hash("exported_at", "quantity"), F.lit(3)) == i).coalesce(1).write.parquet(f"{root}/landing/{i}")
    current = latest_versions(sales.clean_order_lines(spark, path), VERSIONED).join(products.select("sku", "business_unit"), "sku")
    want = {(r[0], r[1]): r[2:] for r in current.groupBy("business_unit", week_start_sunday(F.col("ledger_date")).alias("w")).agg(
        F.sum("quantity"), F.round(F.coalesce(F.sum("selling_price"), F.lit(0.0)), 4), F.count("*")).collect()}
    for files, name in ((1, "single"), (2, "pairs")):
        for _ in range(2):  # the second run finds nothing new
            start_live_sales(spark, f"{root}/landing/*/*.parquet", products, f"{root}/{name}", f"{root}/{name}-progress",
                             files).awaitTermination()
        got = read_weekly(spark, f"{root}/{name}").collect()
        assert len(got) == len(want)
        assert {(r.business_unit, r.week_start): (r.units, round(r.sales, 4), r.n_lines) for r in got} == want
        kept = spark.read.parquet(f"{root}/{name}/quarantine").count()
        assert kept == lines.count() - sales.clean_order_lines(spark, path).count()
