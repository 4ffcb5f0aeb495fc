"""Nearest neighbours by inner product, as a join of matrix blocks.

Queries and candidates are dealt into blocks, and each pair of blocks is one
group of a Spark cogroup. Inside, vectors are rounded to int8 with a scale of
their own. The integer products bound every true inner product from both
sides, because the rounding errors are known, so pairs whose upper bound is
below the k-th best lower bound can't be among the nearest. The others are
computed in double precision and kept in a heap per query. The result is exact.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK, CANDIDATE_BLOCK, TILE = 4096, 8192, 256


def rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows as int8 with scales, the lengths of the rounded rows and the lengths of what rounding lost."""
    scale = np.abs(x).max(1) / 127
    small = np.rint(x / scale[:, None]).astype(np.int8)
    back = small * scale[:, None]
    return small, scale, np.linalg.norm(back, axis=1), np.linalg.norm(x - back, axis=1)


def block_nearest(q_ids: np.ndarray, q: np.ndarray, c_ids: np.ndarray, c: np.ndarray, k: int):
    """The k nearest candidates of each query within a pair of blocks: lists of (query, candidate, score)."""
    qs, q_scale, q_len, q_err = rounded(q)
    cs, c_scale, c_len, c_err = rounded(c)
    exact = np.float32 if q.shape[1] * 127 ** 2 < 1 << 24 else np.float64  # holds the integer products exactly
    cs = cs.T.astype(exact)
    out: list[tuple[int, int, float]] = []
    for i in range(0, len(q), TILE):
        part = slice(i, i + TILE)
        about = (qs[part].astype(exact) @ cs).astype(np.float64) * q_scale[part, None] * c_scale
        # x.y - x'.y' = (x - x').y + x'.(y - y'), and |y| <= |y'| + |y - y'|
        off = (q_err[part, None] * (c_len + c_err) + q_len[part, None] * c_err) * (1 + 1e-9) + 1e-300
        about[q_ids[part, None] == c_ids] = -np.inf
        low = about - off
        least = np.partition(low, -k, axis=1)[:, -k] if len(c) > k else np.full(len(low), -np.inf)
        row, col = np.nonzero((about + off >= least[:, None]) & (about > -np.inf))
        score = np.concatenate([(q[i + row[a:a + 65536]] * c[col[a:a + 65536]]).sum(1)
                                for a in range(0, len(row), 65536)] or [np.zeros(0)])
        ends = np.searchsorted(row, np.arange(len(low) + 1))
        for r in range(len(low)):
            a, b = ends[r], ends[r + 1]
            best = heapq.nsmallest(k, zip((-score[a:b]).tolist(), c_ids[col[a:b]].tolist()))
            out += [(int(q_ids[i + r]), who, -negative) for negative, who in best]
    return out


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Returns ``query_id``, ``rank`` (from 1), the candidate's key and ``score`` in
    double precision; ties go to the smaller key; a query is never its own
    neighbour. Vectors that are null, zero or hold a null, NaN or infinity take
    no part, and vectors are only compared with those of equal length.
    """
    def usable(df: DataFrame) -> DataFrame:
        whole = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
        bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return whole.filter(F.col("v").isNotNull() & ~bad & F.exists("v", lambda x: x != 0))

    q, c = usable(queries), usable(vectors)
    nq, nc = (max(1, -(-df.count() // size)) for df, size in ((q, QUERY_BLOCK), (c, CANDIDATE_BLOCK)))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Deal rows into ``n_own`` blocks and repeat each for every block of the other side."""
        return (df.withColumn("d", F.size("v")).withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))).select("qb", "cb", "d", "id", "v"))

    def matrix(t: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = t["v"].combine_chunks()
        return t["id"].to_numpy(), flat.flatten().to_numpy(zero_copy_only=False).reshape(len(t), -1)

    def join(left: pa.Table, right: pa.Table) -> pa.Table:
        found = block_nearest(*matrix(left), *matrix(right), k) if len(left) and len(right) else []
        return pa.table([pa.array(x, t) for x, t in zip(zip(*found) if found else [[], [], []],
                                                       (pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "id", "score"])

    tiles = (dealt(q, "qb", nq, "cb", nc).groupBy("qb", "cb", "d")
             .cogroup(dealt(c, "cb", nc, "qb", nq).groupBy("qb", "cb", "d"))
             .applyInArrow(join, "query_id long, id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (tiles.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
