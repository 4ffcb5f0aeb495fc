"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are the leaves of one hash tree per group (such as a source), and the
groups' roots are the leaves of a last tree. The trees are computed by
time-forward processing. Every node has a label (tree, level, place), and a
digest is a message to its parent's label. An external priority queue ordered
by label hands a parent all its messages at once; here that queue is Spark's
shuffle by label ranges with its sort on disk, so no task holds a tree. A sweep
back from the root then hands every run of siblings the rest of its proof,
which all leaves of a run share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixcraft.llm.positions import numbered
from mixcraft.sources.scratch import cut_lineage

STEPS = "array<struct<left:string,right:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values in order; each is written as byte count, colon and text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all sibling digests of a proof, from the leaf's level up, each level left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _rise(nodes: DataFrame, fan: int) -> tuple[list[DataFrame], DataFrame]:
    """From the nodes (tree, n, place, digest, item) of the lowest level to the roots.

    ``n`` is the number of nodes of the tree at that level. Returns the runs of
    siblings of each level, and per tree its root and height.
    """
    tallest, levels, roots = nodes.agg(F.max("n")).first()[0] or 0, [], []
    while True:
        roots.append(nodes.filter("n = 1").select("tree", "digest", F.lit(len(levels)).alias("height")))
        if fan ** len(levels) >= tallest:
            break
        sent = nodes.filter("n > 1").withColumn("parent", F.floor(F.col("place") / fan))
        message = F.struct("place", "digest", *[c for c in ("item",) if c in nodes.columns])
        runs = cut_lineage(
            sent.repartitionByRange("tree", "parent").sortWithinPartitions("tree", "parent")
            .groupBy("tree", "parent").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(message)).alias("run")))
        levels.append(runs)
        nodes = runs.select("tree", F.ceil(F.col("n") / fan).alias("n"), F.col("parent").alias("place"),
                            F.sha2(F.array_join("run.digest", ""), 256).alias("digest"))
    top = roots[0]
    for more in roots[1:]:
        top = top.union(more)
    return levels, top


def _return(levels: list[DataFrame], leaves: DataFrame, tops: DataFrame) -> DataFrame:
    """From the roots (tree, height, subroot, proof) back to the leaves: ``item``, ``digest``, ``subroot`` and ``proof``."""
    def root_of(height: int) -> DataFrame:
        return tops.filter(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("place"), "subroot", "proof")

    above, reached = None, leaves.filter("n = 1").join(root_of(0).drop("place"), "tree").select("item", "digest", "subroot", "proof")
    for level in reversed(range(len(levels))):
        parents = root_of(level + 1) if above is None else root_of(level + 1).union(above)
        met = levels[level].join(parents.withColumnRenamed("place", "parent"), ["tree", "parent"])
        others = F.struct(F.array_join(F.slice("run.digest", F.lit(1), F.col("i")), "").alias("left"),
                          F.array_join(F.slice("run.digest", F.col("i") + 2, F.size("run")), "").alias("right"))
        each = (met.select("tree", "run", "subroot", "proof", F.posexplode("run").alias("i", "node"))
                .withColumn("proof", F.concat(F.array(others), "proof")))
        if level:
            above = each.select("tree", "node.place", "subroot", "proof")
        else:
            reached = reached.union(each.select("node.item", "node.digest", "subroot", "proof"))
    return reached


def manifest(docs: DataFrame, columns: tuple[str, ...], key: str = "doc_id", group: str = "source", fan: int = 16,
             carry: dict[str, Column] | None = None) -> DataFrame:
    """The hash tree over all rows: key, ``leaf``, ``subroot`` of its group, ``root`` and ``proof``, one row per input row.

    A leaf is the digest of the row's ``columns``. Within a group leaves stand
    in order of key, null first, ties by digest; groups stand in byte order,
    null first. ``fan`` neighbours share a parent. ``proof`` lists, from the
    leaf's level to the root, the digests left and right of the way up.
    ``carry`` adds small columns computed from the input row. Other columns are
    ignored; an empty table gives an empty result.
    """
    carry = carry or {}
    item = F.struct(F.col(key).alias("key"), *[c.alias(f"with_{name}") for name, c in carry.items()])
    # a null group comes before all others, the empty one included
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = cut_lineage(docs.select(tree.alias("tree"), row_digest(*[F.col(c) for c in columns]).alias("digest"), item.alias("item")))
    placed = numbered(rows, [F.col("item.key"), F.col("digest")], "tree")
    sizes = cut_lineage(placed.groupBy("tree").agg(F.max("place").alias("last")))
    leaves = cut_lineage(placed.join(sizes, "tree").select("tree", (F.col("last") + 1).alias("n"), "place", "digest", "item"))
    levels, subroots = _rise(leaves, fan)

    subroots = cut_lineage(subroots)
    groups = subroots.select(F.lit("").alias("all"), "digest", F.struct("tree", "height").alias("item"))
    crown = cut_lineage(numbered(groups, [F.col("item.tree")], "all", "place")
                        .select(F.col("all").alias("tree"), F.lit(subroots.count()).cast("long").alias("n"), "place", "digest", "item"))
    crown_levels, top = _rise(crown, fan)
    top = cut_lineage(top)
    root = top.first()
    start = top.select("tree", "height", F.lit("").alias("subroot"), F.array().cast(STEPS).alias("proof"))
    tops = _return(crown_levels, crown, start).select("item.tree", "item.height", F.col("digest").alias("subroot"), "proof")
    return (_return(levels, leaves, tops)
            .select(F.col("item.key").alias(key), F.col("digest").alias("leaf"), "subroot",
                    F.lit(root["digest"] if root else None).cast("string").alias("root"), "proof",
                    *[F.col(f"item.with_{name}").alias(name) for name in carry]))
