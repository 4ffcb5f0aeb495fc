"""The corpus pipeline: each stage does what its operator says about the rows that reach it."""

import os

import corpus_pipeline
from mixcraft.llm import bpe, exact_copies, mixing, near_copies, quality
from mixcraft.plans.common import read_table


def test_stages(spark, data_root, scratch):
    path = os.path.join(data_root, "sf0.001")
    docs = read_table(spark, path, "documents")
    labels = read_table(spark, path, "labels")
    decisions = {"quality": lambda d: quality.quality_scores(d, labels).filter("score >= 0.3"),
                 "exact copies": lambda d: exact_copies.exact_copies(d).filter("kept"),
                 "near copies": lambda d: near_copies.near_copies(d).filter("kept"),
                 "mix": lambda d: mixing.mix_plan(d).selectExpr("doc_id", "explode(array_repeat(0, int(copies)))"),
                 "encode": lambda d: bpe.encoded(d)}
    assert [name for name, _ in corpus_pipeline.STAGES] == list(decisions)
    for name, stage in corpus_pipeline.STAGES:
        folder = f"{scratch}/pipeline-{name.replace(' ', '-')}"
        stage(spark, docs, path).write.parquet(folder)
        after = spark.read.parquet(folder)
        assert sorted(r[0] for r in after.select("doc_id").collect()) == sorted(r[0] for r in decisions[name](docs).select("doc_id").collect())
        if name != "encode":
            assert after.columns == docs.columns
            assert after.exceptAll(docs).count() == 0 or name == "mix"
        docs = after
    assert docs.count() > 0


def test_mix_keeps_odd_column_names(spark):
    docs = spark.createDataFrame([(1, "a b", "s", 5), (2, "c", None, 6)], "doc_id long, text string, source string, `n.chars` int")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.filter("`n.chars` > 4").count() == mixed.count() > 0
