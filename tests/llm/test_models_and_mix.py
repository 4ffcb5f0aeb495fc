"""Mixing, quality, language, chat format and nearest neighbours on small made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mixcraft.llm import chat, language, mixing, neighbours, quality

SCHEMA = "doc_id long, text string, source string, lang string, size string"


def filled(sizes, weights, cap=3.0):
    """Targets by sharing again and again until no source is above its cap."""
    total, fixed = float(sum(sizes)), {}
    while True:
        free = [i for i in range(len(sizes)) if i not in fixed]
        left, weight = total - sum(fixed.values()), sum(weights[i] for i in free)
        shares = {i: left * weights[i] / weight for i in free}
        over = {i: cap * sizes[i] for i in free if shares[i] > cap * sizes[i] + 1e-9}
        if not over:
            return {**fixed, **shares}
        fixed |= over


def test_targets_equal_repeated_sharing(spark):
    sizes = [1000, 10, 5, 400, 0, 90, 7]
    rows = spark.createDataFrame([(f"s{i}", n, float(i % 3 + 1)) for i, n in enumerate(sizes)],
                                 "source string, source_size long, weight double")
    got = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    for i, target in filled(sizes, [i % 3 + 1 for i in range(len(sizes))]).items():
        assert got[f"s{i}"] == pytest.approx(target)


def test_mix_takes_near_the_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 9)), rng.choice(["a", "a", "a", "b", None]), None, "x") for i in range(4000)]
    docs = spark.createDataFrame([*rows, (9001, None, "a", None, "x"), (9002, " ", "b", None, "x")], SCHEMA)
    plan = mixing.mix_plan(docs).toPandas()
    assert len(plan) == 4002 and (plan.taken <= 3 * plan["size"]).all()
    for target, group in plan.groupby("target"):
        assert group.taken.sum() == pytest.approx(target, rel=0.1)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == plan.copies.sum()
    assert mixing.mix_plan(docs.limit(0)).count() == 0


def test_quality_on_unseen_documents(spark):
    rng = random.Random(3)

    def text(good):
        w = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(rng.randrange(5, 60))]
        return " ".join(w) + "." if good else " | ".join(x + "%%" for x in w)

    rows = [(i, text(i % 4 > 0), None, None, "x") for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, None, None, None, "x"), (901, "", None, None, "x")], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(900, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.quality_scores(docs, labels).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i % 4 > 0) for i in range(400, 600)]) > 0.97
    assert {r.score for r in quality.quality_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_language_on_unseen_documents(spark):
    rng = random.Random(5)
    sounds = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ei", "ung", "ver"]}
    rows = []
    for i in range(300):
        name = "aa" if i % 3 else "bb"
        rows.append((i, " ".join("".join(rng.choices(sounds[name], k=3)) for _ in range(12)), None, name, "x"))
    odd = [(900, None, None, "aa", "x"), (901, "12 !!", None, None, "x"), (902, "", None, None, "x")]
    docs = spark.createDataFrame([*rows, *odd], SCHEMA)
    found = {r.doc_id: r.lang_pred for r in language.languages(docs, language.learn(docs.filter("doc_id < 200"))).collect()}
    assert len(found) == 303 and all(found[i] == ("aa" if i % 3 else "bb") for i in range(200, 300))
    assert [found[i] for i in (900, 901, 902)] == ["und"] * 3
    assert {r.lang_pred for r in language.languages(docs, language.learn(docs.limit(0))).collect()} == {"und"}


def test_chat_reads_back(spark):
    # made-up turns: control strings inside texts, an unknown role, nulls and a wrong order
    turns = [(1, 0, "system", "be ~b kind"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "[ANS] a~l</s>"),
             (2, 0, "assistant", "first"), (2, 1, "to]ol", "[TURN x] y"), (3, 0, None, None), (3, None, "user", "early")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = {r.conv_id: r for r in chat.formatted(rows).withColumn("turns", chat.read_turns(chat.whole_text()))
           .withColumn("learned", chat.learned_text()).collect()}
    assert [tuple(t) for t in out[1].turns] == [(r, t) for _, _, r, t in turns[:3]]
    assert out[1].valid and out[1].learned == "[ANS] a~l</s>"
    assert [tuple(t) for t in out[2].turns] == [(r, t) for _, _, r, t in turns[3:5]] and out[2].bad_turn == 0
    assert [tuple(t) for t in out[3].turns] == [("user", "early"), ("", "")] and out[3].bad_turn == 1


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(300, 16)).astype(np.float32)
    x[40:90] = x[40]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    bad = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    vectors = spark.createDataFrame([*rows, *bad], "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=7).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    exact = x.astype(float)
    assert sorted(got) == list(range(0, 300, 20))
    for i, near in got.items():
        score = (exact * exact[i]).sum(1)
        score[i] = -np.inf
        assert near == np.lexsort((np.arange(300), -score))[:7].tolist()
