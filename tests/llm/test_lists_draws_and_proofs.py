"""Address rules, drawing by likeness and the hash tree against plain Python over small tables."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mixcraft.llm import manifest, queries, target_sampling, url_rules
from mixcraft.llm.url_rules import judged_urls


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


# addresses

def plain_judge(url, rules, otherwise="allow"):
    rest = (url or "").split("://", 1)[1] if "://" in (url or "") else ""
    host = lower(re.match(r"[^/?#]*", rest)[0])
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    fits = [(len(h + p), h, p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[1] + best[2], best[3] if best else otherwise


ADDRESSES = [None, "", "net/", "http://", "://net/", "HTTP://WWW.Example.NET/EN/", "http://example.net/en/x?y#z",
             "http://example.net", "http://example.net?/en/", "https://badexample.net.org/fr/1", "http://org/fr/", "http://org/f",
             "http://a.b.c.example.com/de/", "http://example.com/de", "x://ÄÖ.net/ß", "http://net.//", "http://a..net/\n/x",
             "http://example.com/de/?u=http://example.net/en/", "http://" + "a." * 5000 + "net/" + "x" * 50_000]


def test_addresses(spark):
    pages = spark.createDataFrame([(i % 9, u, "h", None) for i, u in enumerate(ADDRESSES * 3)],
                                  "page_id int, url string, host string, rule int")
    rules = spark.createDataFrame([*queries.URL_RULES, ("net", "/", "allow"), (None, "/", "block"), ("com", "x", "block"),
                                   ("example.org", None, None)], "host string, path string, verdict string")
    got = Counter(map(tuple, judged_urls(pages, rules).collect()))
    assert got == Counter((i % 9, *plain_judge(u, queries.URL_RULES)) for i, u in enumerate(ADDRESSES * 3))
    assert {r.verdict for r in judged_urls(pages, rules.limit(0), otherwise="block").collect()} == {"block"}
    assert judged_urls(pages.limit(0), rules).count() == 0


@pytest.mark.parametrize("broadcast", [True, False])
def test_long_address_list(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(url_rules, "BROADCAST_CHARS", 0)
    monkeypatch.setattr(url_rules, "MOST_BLOCKS", 16)  # an overfull filter, so that the join has much to correct
    rules = [(f"h{i % 40}.example.com", f"/{i}/", "block") for i in range(2000)] + [("example.com", "/7", "allow")]
    urls = [f"http://www.h{i % 41}.example.com/{i}/page" for i in range(1500)] + ["http://example.com/77"] * 1500
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = judged_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    by_host = {}
    for h, p, v in rules:
        by_host.setdefault(h, []).append((h, p, v))
    assert len(got) == len(urls)
    for r in got:
        near = by_host.get(r.host.removeprefix("www."), []) + by_host["example.com"]
        assert (r.host, r.path, r.rule, r.verdict) == plain_judge(urls[r.page_id], near)


def test_page_table(spark, data_root):
    for folder in ("odd", "sf0.001"):
        pages = spark.read.parquet(f"{data_root}/{folder}/pages.parquet").select("page_id", "url").collect()
        got = queries.judge_urls(spark, f"{data_root}/{folder}").collect()
        assert Counter(map(tuple, got)) == Counter((p.page_id, *plain_judge(p.url, queries.URL_RULES)) for p in pages)


# drawing

def plain_draw(docs, target, longest=1, percent=10, least=20):
    def features(text):
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
        return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    def bucket(feature):
        return zlib.crc32(feature.encode()) % 10_000

    found = [(k, *features(t)) for k, t in docs]
    s = Counter(bucket(f) for _, _, fs in found for f in fs)
    t = Counter(bucket(f) for text in target for f in features(text)[1])
    total_s, total_t = sum(s.values()), sum(t.values())
    rows = []
    for k, n, fs in found:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (total_s + 10_000) / ((s[b] + 1) * (total_t + 10_000))))
                     for b in map(bucket, fs))
        h = int(hashlib.sha256(f"2024:{'' if k is None else k}".encode()).hexdigest()[:8], 16)
        rows.append((n, k, len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    order = sorted((r for r in rows if r[0] >= least), key=lambda r: (-r[4], -1 if r[1] is None else r[1]))
    rank = {id(r): i + 1 for i, r in enumerate(order[:len(order) * percent // 100])}
    return Counter((*r[1:], rank.get(id(r))) for r in rows)


def test_drawing(spark, monkeypatch):
    monkeypatch.setattr(target_sampling, "PIECE_BYTES", 50)
    texts = [None, "", "!?", "A a É,é\x00x\x7fy", *[f"w{i} the {'cat dog ' * (i % 13)} x{i * 7 % 5}-y" * (1 + i % 4) for i in range(150)]]
    docs = [(None if i == 7 else i // 2 * 2, t) for i, t in enumerate(texts)]
    target = ["The cat, the cat", None, "dog x1 y"]
    table = spark.createDataFrame([(k, t, "x") for k, t in docs], "doc_id long, text string, score string")
    likes = spark.createDataFrame([(t,) for t in target], "text string")
    for longest in (1, 3):
        got = target_sampling.draw_like(table, likes, longest=longest, percent=40).collect()
        assert Counter(map(tuple, got)) == plain_draw(docs, target, longest, 40)
    assert target_sampling.draw_like(table.limit(0), likes).count() == 0
    assert target_sampling.draw_like(table, likes.limit(0)).count() == len(docs)


def test_drawing_over_the_tables(spark, data_root):
    for folder in ("odd", "sf0.001"):
        docs, likes = (spark.read.parquet(f"{data_root}/{folder}/{t}.parquet") for t in ("documents", "benchmark"))
        want = plain_draw(docs.select("doc_id", "text").collect(), [r.text for r in likes.collect()])
        assert Counter(map(tuple, queries.draw_like_benchmark(spark, f"{data_root}/{folder}").collect())) == want


# hash tree

def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves, fan=16):
    """Root, and for each leaf its (left, right) steps."""
    steps, nodes = [[] for _ in leaves], [(d, [i]) for i, d in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), fan):
            run = nodes[i:i + fan]
            for j, (_, own) in enumerate(run):
                for leaf in own:
                    steps[leaf].append(("".join(d for d, _ in run[:j]), "".join(d for d, _ in run[j + 1:])))
            above.append((H(*[d for d, _ in run]), [leaf for _, own in run for leaf in own]))
        nodes = above
    return nodes[0][0], steps


def plain_manifest(rows, fan=16):
    """Rows (doc_id, source, lang, n_chars, text) to (doc_id, leaf, subroot, root, proof, folded root, verified)."""
    def digest(row):
        return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    def low(x):
        return (x is not None, x.encode() if isinstance(x, str) else x or 0)

    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    names = sorted(groups, key=low)
    for g in groups.values():
        g.sort(key=lambda r: (low(r[0]), digest(r)))
    trees = [plain_tree([digest(r) for r in groups[n]], fan) for n in names]
    root, crown = plain_tree([t[0] for t in trees], fan)
    out = []
    for name, (subroot, steps), top in zip(names, trees, crown):
        for r, own in zip(groups[name], steps):
            now = digest(r)
            if r[0] is not None and zlib.crc32(str(r[0]).encode()) % 5 == 0:
                now = digest((*r[:4], r[4] and lower(r[4])))
            for left, right in own + top:
                now = H(left, now, right)
            out.append((r[0], digest(r), subroot, root, H(*[a + b for a, b in own + top]), now, now == root))
    return Counter(out)


FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def test_document_manifest(spark, data_root):
    for folder in ("odd", "sf0.001"):
        docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select(*FIELDS)
        got = Counter(map(tuple, queries.prove_documents(spark, f"{data_root}/{folder}").collect()))
        assert got == plain_manifest([tuple(r) for r in docs.collect()])


@pytest.mark.parametrize("sizes", [[1], [2], [1, 1, 1], [3, 4, 9, 10, 28], [1, 27, 2, 1, 1, 1, 5, 1, 82]])
def test_tree_shapes(spark, sizes):
    names = [None, "", *"aäBc", "\U0001f600", "zz", "￿"]
    rows = [(100 * j + i % 50, names[j], None, i, f"T{i}") for j, n in enumerate(sizes) for i in range(n)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, lang string, n_chars int, text string, tree string")
    found = manifest.manifest(table, FIELDS, fan=3).withColumn("back", manifest.folded(F.col("leaf"), F.col("proof")))
    got = Counter((r.doc_id, r.leaf, r.subroot, r.root, H(*[s.left + s.right for s in r.proof])) for r in found.collect())
    want = Counter()
    for r, n in plain_manifest(rows, 3).items():
        want[r[:5]] += n
    assert got == want
    assert found.filter("back != root").count() == 0


def test_manifest_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, source string, text string")
    assert manifest.manifest(none, ("doc_id", "text")).count() == 0
