"""The quality logit on odd rows: impossible lengths and languages that only such rows have."""

import random

from mixcraft.plans import documents


def test_negative_lengths_take_no_part(spark, scratch):
    rng = random.Random(2)
    rows = [(i, rng.choice(["de", "en"]), "web", rng.randrange(10, 4000)) for i in range(300)]
    rows += [(300, "only here", "web", -5), (301, "en", "web", -1), (302, None, "web", 9), (303, "en", "web", None)]
    folder = f"{scratch}/quality-of-odd-rows"
    spark.createDataFrame(rows, "doc_id long, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(rng.random() < 0.5)) for i in range(304)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    assert {r.term for r in documents.logit_fit(spark, folder).collect()} == {"intercept", "log_chars", "lang_en"}
    assert documents.scored_documents(spark, folder).count() == 300
