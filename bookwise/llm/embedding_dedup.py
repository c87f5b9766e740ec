"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction on the unit sphere; a vector passes it if their inner
product exceeds a threshold, that is, if it lies in the cap around it.  Close
vectors share caps, distant ones hardly ever do.  Directions are random
product codes: after a random rotation, a direction is one random codeword for
each block of coordinates, so its inner product is a sum over blocks and all
directions a vector exceeds are listed without trying every one.  Directions of
one code resemble each other, so a pair that misses one misses many; several
codes with rotations of their own make that rare.

Vectors meet in the filters they share and are verified there by their exact
cosine.  A pair that shares several filters counts in the first of them only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwise.llm.blocks import group_starts, merge_labels, pair_tiles, whole_groups
from bookwise.llm.components import connected_components
from bookwise.sources.storage import materialize

TILE = 2_000  # vectors compared with each other at a time
SHARED = 24  # filters that a pair at the threshold shares on average
CROWD = 200  # unrelated vectors in a filter: wide caps need fewer filters for each vector
CODES = 16  # independent product codes
ANGLES = np.linspace(0, np.pi, 20_001)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, and every component a finite number."""
    infinite = F.lit(float("inf"))
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _within_angle(dim: int) -> np.ndarray:
    """The share of a sphere within each of ANGLES of a point on it."""
    ring = np.sin(ANGLES) ** max(dim - 2, 0)
    return np.cumsum(ring) / ring.sum()


class CapFilters:
    """The filters for ``count`` vectors of ``dim`` components and a least cosine.

    The threshold leaves about CROWD unrelated vectors in a filter, or more in
    few dimensions, where a cap is at least as wide as linked vectors are apart.
    There are enough directions that a pair at the least cosine shares SHARED.
    """

    def __init__(self, count: int, dim: int, cosine: float, seed: int = 7):
        within = _within_angle(dim)
        last = max(1, np.searchsorted(within, min(0.3, CROWD / max(count, 1))), np.searchsorted(ANGLES, np.arccos(min(cosine, 1))))
        self.least = np.cos(ANGLES[last])
        # A direction at each angle from one vector also passes the other if its remaining part points there enough.
        angle, ring = ANGLES[1:last + 1], np.diff(within[:last + 1])
        lacks = (self.least - cosine * np.cos(angle)) / (max(1e-9, 1 - cosine * cosine) ** 0.5 * np.sin(angle))
        both = ring @ np.interp(np.arccos(np.clip(lacks, -1, 1)), ANGLES, _within_angle(dim - 1))
        self.blocks = 2 if dim >= 8 else 1  # blocks of few components have too few directions
        self.words = max(2, int(np.ceil((SHARED / CODES / both) ** (1 / self.blocks))))
        random = np.random.default_rng(seed)
        self.codes = [self._code(random, dim) for _ in range(CODES)]

    def _code(self, random: np.random.Generator, dim: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """A rotation and the codewords of each block."""
        turn = np.linalg.qr(random.normal(size=(dim, dim)))[0]
        words = [random.normal(size=(self.words, len(part))) for part in np.array_split(np.arange(dim), self.blocks)]
        return turn, [w / np.linalg.norm(w, axis=1, keepdims=True) * (w.shape[1] / dim) ** 0.5 for w in words]

    def passed(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers, ascending, and the filters that each row passes, ascending within it."""
        rows, filters = zip(*(self._passed(unit, *code) for code in self.codes))
        filters = np.concatenate([f + k * self.words ** self.blocks for k, f in enumerate(filters)])
        rows = np.concatenate(rows)
        order = np.argsort(rows, kind="stable")
        return rows[order], filters[order]

    def _passed(self, unit: np.ndarray, turn: np.ndarray, code: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        turned = np.array_split(unit @ turn, np.cumsum([c.shape[1] for c in code])[:-1], axis=1)
        products = [part @ words.T for part, words in zip(turned, code)]
        most = np.cumsum([p.max(axis=1) for p in products[::-1]], axis=0)[::-1]  # that the blocks from here on can add
        row, filters, total = np.arange(len(unit)), np.zeros(len(unit), dtype=np.int64), np.zeros(len(unit))
        for k, product in enumerate(products):
            rest = most[k + 1] if k + 1 < len(products) else np.zeros(len(unit))
            part, word = np.nonzero(total[:, None] + product[row] + rest[row, None] >= self.least)
            total, filters = total[part] + product[row[part], word], filters[part] * self.words + word
            row = row[part]
        return row, filters


def _decode(count: int, dim: int, cosine: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caps = CapFilters(count, dim, cosine)
        for batch in batches:
            for start in range(0, batch.num_rows, 1_000):
                part = batch.slice(start, 1_000)
                vectors = matrix(part.column("vector"))
                row, filters = caps.passed(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
                ends = np.searchsorted(row, np.arange(len(part) + 1))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(filters))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("vector"), lists], names=["id", "vector", "filters"])
    return run


def _seen_before(filters: list[np.ndarray], now: int) -> np.ndarray:
    """Which pairs of rows also share a filter below ``now``."""
    row = np.repeat(np.arange(len(filters)), [len(f) for f in filters])
    flat = np.concatenate(filters)
    row, flat = row[flat < now], flat[flat < now]
    _, column, times = np.unique(flat, return_inverse=True, return_counts=True)
    often = times > 1
    place = np.cumsum(often) - 1
    use = often[column]
    has = np.zeros((len(filters), int(often.sum())), dtype=np.float32)
    has[row[use], place[column[use]]] = 1
    return has @ has.T > 0


def _verify(cosine: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["filter", "tile_a", "tile_b"], 20_000):
            ids, now, tile_a, tile_b, chunk = (table[c].to_numpy() for c in ("id", "filter", "tile_a", "tile_b", "chunk"))
            unit = matrix(table["vector"])
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            column = table["filters"].combine_chunks()
            flat, ends = column.values.to_numpy(), column.offsets.to_numpy()
            out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            tiles = group_starts(now, tile_a, tile_b)
            for a, b in zip(tiles[:-1], tiles[1:]):
                if b - a < 2:
                    continue
                near = unit[a:b] @ unit[a:b].T >= cosine
                if tile_a[a] != tile_b[a]:
                    near &= chunk[a:b, None] != chunk[None, a:b]
                np.fill_diagonal(near, False)
                rows = np.flatnonzero(near.any(axis=1))
                if not len(rows):
                    continue
                near = near[np.ix_(rows, rows)] & ~_seen_before([flat[ends[a + r]:ends[a + r + 1]] for r in rows], now[a])
                labels = np.arange(len(rows))
                merge_labels(labels, *np.nonzero(np.triu(near)))
                out.append((ids[a + rows], near.sum(axis=1), ids[a + rows[labels]]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*out)], names=["a", "links", "b"])
    return run


def link_near_vectors(vectors: DataFrame, cosine: float = 0.9, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and name each vector's group.

    Returns one row per ``id``: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable by links, itself
    included) and ``kept`` (whether that is its own).  Vectors that are null or
    zero, or hold null or infinite components, link with nothing; so do vectors
    of different lengths.  Rows that repeat an id count once, with the smallest
    of their vectors.  Rows without an id are left out; other columns are
    ignored.  The search may miss a pair close to the threshold with a small
    probability; it never links a pair below it.
    """
    rows = (vectors.where(F.col(id).isNotNull())
            .select(F.col(id).cast("long").alias("id"), F.when(usable(F.col(vector)), F.col(vector)).alias("vector"))
            .groupBy("id").agg(F.min("vector").alias("vector")))
    rows = materialize(rows)
    sizes = {r["dim"]: r["count"] for r in rows.where("vector is not null").groupBy(F.size("vector").alias("dim")).count().collect()}
    schema = f"id long, vector {dict(rows.dtypes)['vector']}, filters array<long>"
    found = None
    for dim, count in sorted(sizes.items()):
        listed = rows.where(F.size("vector") == dim).mapInArrow(_decode(count, dim, cosine), schema)
        each = listed.select("id", "vector", "filters", F.posexplode("filters").alias("place", "filter"))
        each = each.select("id", "vector", F.slice("filters", 1, F.col("place")).alias("filters"), "filter")  # the earlier ones
        keys = ["filter", "tile_a", "tile_b"]
        tiles = pair_tiles(each, ["filter"], TILE, F.xxhash64("id")).repartition(*keys).sortWithinPartitions(*keys)
        part = tiles.mapInArrow(_verify(cosine), "a long, links long, b long")
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = materialize(found)
    roots = connected_components(found.select("a", "b"))
    smallest = roots.groupBy("root").agg(F.min("node").alias("component_id"))
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("n_links"))
    groups = roots.join(smallest, "root").select(F.col("node").alias("id"), "component_id")
    own = F.coalesce("component_id", "id")
    return (rows.select("id").join(links, "id", "left").join(groups, "id", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    own.alias("component_id"), (own == F.col("id")).alias("kept")))
