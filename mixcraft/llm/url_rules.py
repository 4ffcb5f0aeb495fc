"""Allow and block lists for web addresses: a blocked Bloom filter, then an exact join.

A rule is a canonical address, host and path, and fits every page of its host
and subdomains whose path starts with the rule's. A page therefore has few
addresses that could be listed: one for each combination of host depth and path
length that the rules have. The filter, 32 bytes to a block and one block to an
address, rules out nearly all that aren't listed without moving a row. Only
possible hits are joined with the list, which removes the false ones.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixcraft.operators.joins import spread_join
from mixcraft.sources.scratch import cut_lineage

#: Words of 32 bits in a block; an address sets one bit in each.
WORDS = 8
#: Bits per listed address, and the largest filter (32 MB). A fuller filter lets more false hits through to the join.
BITS, MOST_BLOCKS = 16, 1 << 20
#: Characters of all rules together up to which the list is broadcast.
BROADCAST_CHARS = 16 << 20


def lower_ascii(text: Column) -> Column:
    """A to Z as lower case; other letters stay."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (up to ``/``, ``?`` or ``#``, in lower case) and path (up to ``?`` or ``#``); empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def bloom_filter(hashes: DataFrame, count: int) -> np.ndarray:
    """Blocks (rows of ``WORDS`` 32-bit words) that hold the hashes of column ``h``; each task sends its own blocks only."""
    blocks = 1
    while blocks < min(MOST_BLOCKS, count * BITS // (32 * WORDS) + 1):
        blocks *= 2
    bits = [F.bit_or(F.expr(f"shiftleft(1, cast(shiftrightunsigned(h, {24 + 5 * i}) & 31 AS int))")).alias(f"w{i}")
            for i in range(WORDS)]
    used = hashes.groupBy(F.col("h").bitwiseAND(F.lit(blocks - 1)).alias("block")).agg(*bits).toArrow()
    table = np.zeros((blocks, WORDS), np.uint32)
    for i in range(WORDS):
        table[used["block"].to_numpy(), i] = used[f"w{i}"].to_numpy().view(np.uint32)
    return table


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the filter may hold: all that it does hold, and a few others."""
    h = hashes.view(np.uint64)
    block = (h & np.uint64(len(table) - 1)).astype(np.int64)
    found = np.ones(len(h), bool)
    for i in range(WORDS):
        found &= (table[block, i] >> ((h >> np.uint64(24 + 5 * i)) & np.uint64(31)).astype(np.uint32)) & 1 == 1
    return found


def judged_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
                otherwise: str = "allow") -> DataFrame:
    """The verdict of the longest rule that fits each page's address.

    ``rules`` has columns ``host``, ``path`` and ``verdict``; of equally long
    fitting rules the one with the longer host wins, and of two verdicts for
    one rule the later in the alphabet (``block``). Left out are rules with a
    null host or verdict and those that no address can fit; a null path is empty. Returns one row per input row:
    key, ``host``, ``path``, ``rule`` (host and path of the rule, or null) and
    ``verdict``, which is ``otherwise`` for pages that no rule fits. Null and
    malformed addresses have an empty host and path. Other columns are ignored.
    """
    path = F.coalesce("path", F.lit(""))
    listed = cut_lineage(
        rules.filter(F.col("verdict").isNotNull() & ~F.col("host").rlike("[/?#]") & path.rlike("^(/|$)"))
        .select(F.concat(lower_ascii(F.col("host")), path).alias("rule"), F.size(F.split("host", r"\.")).alias("labels"),
                F.length(path).alias("length"), "verdict")
        .groupBy("rule").agg(*[F.max(c).alias(c) for c in ("labels", "length", "verdict")]))
    host, path = host_and_path(F.col(url))
    found = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    size = listed.agg(F.count("*"), F.sum(F.length("rule"))).first()
    if not size[0]:
        return found.select(F.col("key").alias(key), "host", "path", F.lit(None).cast("string").alias("rule"),
                            F.lit(otherwise).alias("verdict"))
    table = bloom_filter(listed.select(F.xxhash64("rule").alias("h")), size[0])

    def probe(hashes: pa.Array) -> pa.Array:
        flat = may_hold(table, hashes.flatten().to_numpy())
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(hashes.value_lengths().to_numpy())), pa.int32()),
                                        pa.array(flat))

    probe.__annotations__ = {"hashes": pa.Array, "return": pa.Array}
    # the host depths and path lengths of the rules: a few dozen, and never more than addresses are long
    shapes = F.array(*[F.struct(F.lit(r[0]).alias("labels"), F.lit(r[1]).alias("length"))
                       for r in listed.select("labels", "length").distinct().orderBy("labels", "length").collect()])
    depth = F.size(F.split("host", r"\."))
    fitting = F.filter(shapes, lambda s: (s["labels"] <= depth) & (s["length"] <= F.length("path")))
    names = F.transform(fitting, lambda s: F.struct(
        F.concat(F.call_function("substring_index", F.col("host"), F.lit("."), -s["labels"]),
                 F.call_function("left", F.col("path"), s["length"])).alias("rule"), s["labels"].alias("labels")))
    possible = (found.withColumn("names", names)
                .withColumn("passed", F.arrow_udf(probe, "array<boolean>")(F.transform("names", lambda n: F.xxhash64(n["rule"]))))
                .select("key", "host", "path", F.filter("names", lambda n, i: F.get("passed", i)).alias("hits")))
    clear = possible.filter(F.size("hits") == 0).select(
        "key", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    hits = (possible.filter(F.size("hits") > 0).select("key", "host", "path", F.posexplode("hits").alias("i", "hit"))
            .select("key", "host", "path", "i", "hit.rule", "hit.labels"))
    exact = listed.select("rule", "verdict")
    joined = (hits.join(F.broadcast(exact), "rule", "left") if size[1] <= BROADCAST_CHARS
              else spread_join(hits, exact, "rule", "left"))
    # equal rows are judged once and counted
    best = F.max(F.when(F.col("verdict").isNotNull(), F.struct(F.length("rule").alias("size"), "labels", "rule", "verdict")))
    settled = (joined.groupBy("key", "host", "path").agg(best.alias("best"), F.sum((F.col("i") == 0).cast("int")).alias("n"))
               .select("key", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
                       F.explode(F.array_repeat(F.lit(0), F.col("n").cast("int"))).alias("copy")).drop("copy"))
    return clear.unionByName(settled).withColumnRenamed("key", key)
