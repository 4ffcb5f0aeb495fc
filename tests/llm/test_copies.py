"""Exact copies, near copies and repeated passages against brute force over small made-up texts."""

import random
import re

from pyspark.sql import functions as F

from mixcraft.llm import exact_copies, near_copies, repeats
from mixcraft.llm.components import connected

SCHEMA = "doc_id long, text string, n long, source string, same string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, 1, None, "x") for i, t in enumerate(texts)], SCHEMA)


def words(rng, n, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def varied(seed=4):
    """Originals, copies with other blanks, copies with single words changed, odd and shared passages."""
    rng = random.Random(seed)
    base = [words(rng, n) for n in (8, 60, 200, 900)]
    texts = [None, "", " ", "one", "One", "two words", "Two\tWORDS", "one"]
    for b in base:
        texts += [" ".join(b), "\n".join(b), " ".join(b)]
        for _ in range(12):
            c = list(b)
            for _ in range(rng.randrange(1, max(2, len(c) // 12))):
                c[rng.randrange(len(c))] = "changed"
            texts.append(" ".join(c))
    shared = words(rng, 57)
    texts += [" ".join(words(rng, 20) + shared + words(rng, 30)) for _ in range(25)]
    rng.shuffle(texts)
    return texts


def test_exact_copies(spark):
    texts = varied()
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for fingerprint in (F.xxhash64, lambda c: F.length(c)):  # the second one collides on purpose
        rows = exact_copies.exact_copies(documents(spark, texts), fingerprint=fingerprint).collect()
        assert len(rows) == len(texts)
        for r in rows:
            same = [i for i, t in enumerate(norm) if t == norm[r.doc_id]]
            assert (r.keep_id, r.group_size, r.kept) == (same[0], len(same), same[0] == r.doc_id)


def test_near_copies(spark, monkeypatch):
    texts = varied()
    for size, block in ((2, near_copies.BLOCK_SHINGLES), (5, 300)):  # the second one deals groups to many blocks
        monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", block)
        sets = []
        for t in texts:
            w = split("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
            sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
        label = list(range(len(texts)))
        for _ in range(12):
            for i, a in enumerate(sets):
                for j in range(i):
                    if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                        label[i] = label[j] = min(label[i], label[j])
        rows = near_copies.near_copies(documents(spark, texts), shingle=size).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
            i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_repeated_passages(spark):
    texts = varied()
    first, want = {}, {}
    for i, t in enumerate(texts):
        w, covered = split(t), set()
        for j in range(len(w) - 49):
            if first.setdefault(tuple(w[j:j + 50]), i) < i:
                covered |= set(range(j, j + 50))
        want[i] = (len(w), len(covered), " ".join(x for j, x in enumerate(w) if j not in covered))
    rows = repeats.without_repeats(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in rows} == want


def test_no_documents(spark):
    none = documents(spark, [])
    assert exact_copies.exact_copies(none).count() == 0
    assert near_copies.near_copies(none).count() == 0
    assert repeats.without_repeats(none).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    rows = connected(links.union(spark.createDataFrame([(900, 901)], "a long, b long"))).collect()
    assert {r.node: r.component for r in rows} == {**{i: 1 for i in range(1, 201)}, 900: 900, 901: 900}


def test_rows_that_share_a_key(spark):
    """A short and a long text under one key, and rows without a key."""
    rng = random.Random(8)
    shared, more = words(rng, 80), words(rng, 300)
    rows = [(1, " ".join(shared)), (2, " ".join(more + shared)), (2, "short"), (2, " ".join(shared[:60])), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.n_words, r.n_removed, r.kept) for r in repeats.without_repeats(docs).collect())
    assert got == sorted([(80, 0, rows[0][1]), (380, 80, " ".join(more)), (1, 0, "short"), (60, 60, ""), (0, 0, "")])
    keyless = spark.createDataFrame([(None, "a"), (3, "a"), (None, "b")], "doc_id long, text string")
    assert {(r.doc_id, r.keep_id, r.kept) for r in exact_copies.exact_copies(keyless).collect()} == {
        (None, 3, False), (3, 3, True), (None, None, True)}
