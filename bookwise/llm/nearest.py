"""Nearest vectors by a block matrix join in 8-bit integers.

Queries and vectors are cut into blocks, and each pair of blocks is one task's
matrix product.  Products of 8-bit codes give every cosine with a bound on its
rounding error.  A vector whose upper bound lies below a query's k-th best
lower bound cannot be among the k nearest; the others are computed again from
the original components and kept in heaps, first of a tile, then of a query.
The answer is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwise.llm.blocks import group_starts, whole_groups
from bookwise.llm.embedding_dedup import matrix, usable

QUERIES = 1_024  # queries in a tile
VECTORS = 4_096  # vectors in a tile


def _codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Norms, 8-bit codes, their scales, and how far each coded unit vector is from the true one."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    unit = vectors / norms[:, None]
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return norms, codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def _tile(k: int):
    def run(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy(zero_copy_only=False).astype(bool)
        ids, vectors = table["id"].to_numpy(), matrix(table["vector"])
        (norm_a, code_a, scale_a, off_a), (norm_b, code_b, scale_b, off_b) = _codes(vectors[asks]), _codes(vectors[~asks])
        a, b, ids_a, ids_b = vectors[asks], vectors[~asks], ids[asks], ids[~asks]
        exact = np.float32 if vectors.shape[1] <= 1_000 else np.float64  # whole numbers below 2 ** 24 stay whole
        about = (code_a.astype(exact) @ code_b.astype(exact).T).astype(np.float64) * scale_a[:, None] * scale_b
        error = off_a[:, None] + (1 + off_a[:, None]) * off_b + 1e-9
        other = ids_a[:, None] != ids_b
        low = np.where(other, about - error, -np.inf)
        bar = np.partition(low, -k, axis=1)[:, -k] if len(b) > k else np.full(len(a), -np.inf)
        survives = other & (about + error >= bar[:, None])
        out = []
        for i in range(len(a)):
            near = np.flatnonzero(survives[i])
            scores = np.einsum("ij,j->i", b[near], a[i]) / (norm_b[near] * norm_a[i])
            out += [(ids_a[i], v, s) for s, v in heapq.nsmallest(k, zip((-scores).tolist(), ids_b[near].tolist()))]
        query, found, score = zip(*out) if out else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(found, pa.int64()),
                         "score": -np.array(score, dtype=np.float64)})
    return run


def _merge(k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["query_id"]):
            query, found, score = (table[c].to_numpy() for c in ("query_id", "vec_id", "score"))
            out = []
            ends = group_starts(query)
            for a, b in zip(ends[:-1], ends[1:]):
                best = heapq.nsmallest(k, zip((-score[a:b]).tolist(), found[a:b].tolist()))
                out += [(query[a], rank, v, -s) for rank, (s, v) in enumerate(best, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.float64()))], names=["query_id", "rank", "vec_id", "score"])
    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest cosine to each query, nearest first.

    Both tables need ``id`` (long) and ``vector``; other columns are ignored.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine
    in double precision.  Ties go to the smaller ``vec_id``; a query does not
    find its own id; with fewer candidates all are returned.  Vectors that are
    null or zero, or hold null or infinite components, take no part, and only
    vectors of equal length are compared.  Repeated queries answer once;
    repeated candidates each count.
    """
    def usable_rows(df):
        return (df.where(F.col(id).isNotNull() & usable(F.col(vector)))
                .select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"), F.size(vector).alias("dim")))

    rows, asks = usable_rows(vectors), usable_rows(queries).dropDuplicates(["id"])
    n_rows, n_asks = -(-rows.count() // VECTORS) or 1, -(-asks.count() // QUERIES) or 1
    place = F.xxhash64("id", "vector")  # of the row alone: a task that runs again puts each row where it was
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.withColumn("row_block", F.pmod(place, F.lit(n_rows)).cast("int")).withColumn("ask_block", every(n_asks))
    asks = asks.withColumn("ask_block", F.pmod(F.xxhash64("id"), F.lit(n_asks)).cast("int")).withColumn("row_block", every(n_rows))
    tiles = rows.withColumn("asks", F.lit(False)).unionByName(asks.withColumn("asks", F.lit(True)))
    best = tiles.groupBy("dim", "ask_block", "row_block").applyInArrow(_tile(k), "query_id long, vec_id long, score double")
    return (best.repartition("query_id").sortWithinPartitions("query_id")
            .mapInArrow(_merge(k), "query_id long, rank int, vec_id long, score double"))
