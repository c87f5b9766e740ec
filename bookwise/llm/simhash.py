"""Near-duplicate texts by 64-bit fingerprints, searched with BK-trees.

A fingerprint summarises all word shingles of a text, so texts that differ in
few words differ in few bits.  Fingerprints within ``distance`` bits of each
other are linked, and linked documents form a group.

Two fingerprints that differ in at most ``distance`` bits agree on all but
``distance`` of any equal blocks of bits.  Fingerprints are therefore dealt to
shards by the blocks they share, one shard for each choice of blocks, and no
link is lost.  Each shard builds a BK-tree: a child hangs from its parent by
their Hamming distance, and a search for everything within r bits follows, at
a node d bits away, only the edges from d - r to d + r.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwise.llm.blocks import group_starts, merge_labels, pair_tiles, whole_groups
from bookwise.llm.components import connected_components
from bookwise.sources.storage import materialize

SHARD = 5_000  # fingerprints in a tree, and searched in it, at a time
SEARCHES = 2_000_000  # (fingerprint, node) pairs held at a time


def fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit fingerprint of one text.

    A bit is set if it is set in over half of the shingles' XXH64 values.
    """
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, 42) for g in grams), dtype=">u8")
    total = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65_536):
        total += np.unpackbits(hashes[start:start + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * total > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and signed 64-bit ``bits`` of each text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits, pa.int64())], names=["doc_id", "bits"])

    return (docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, bits long"))


class Forest:
    """BK-trees over fingerprints, one for each run of equal ``shard`` values, built level by level."""

    def __init__(self, bits: np.ndarray, shard: np.ndarray):
        self.bits = bits
        starts = group_starts(shard)
        self.roots = np.repeat(starts[:-1], np.diff(starts))  # of each fingerprint's own tree
        left = np.setdiff1d(np.arange(len(bits)), starts[:-1])
        at, edges, children = self.roots[left], [], []
        while len(left):
            edge = at * 65 + np.bitwise_count(bits[left] ^ bits[at])
            order = np.argsort(edge, kind="stable")
            left, edge = left[order], edge[order]
            runs = group_starts(edge)
            child = left[runs[:-1]]  # the first to come takes the edge, the others go below it
            edges.append(edge[runs[:-1]])
            children.append(child)
            below = np.ones(len(left), dtype=bool)
            below[runs[:-1]] = False
            at, left = np.repeat(child, np.diff(runs))[below], left[below]
        edges, children = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (edges, children))
        order = np.argsort(edges)
        self.edges, self.children = edges[order], children[order]

    def within(self, queries: np.ndarray, shard_roots: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query number, node) at most ``distance`` bits apart."""
        waiting = [(np.arange(len(queries)), shard_roots)]
        while waiting:
            query, node = waiting.pop()
            if len(query) > SEARCHES:
                half = len(query) // 2
                waiting += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            apart = np.bitwise_count(queries[query] ^ self.bits[node]).astype(np.int64)
            near = apart <= distance
            yield query[near], node[near]
            low = np.searchsorted(self.edges, node * 65 + np.maximum(apart - distance, 0))
            many = np.searchsorted(self.edges, node * 65 + np.minimum(apart + distance, 64), side="right") - low
            if many.any():
                first = np.repeat(low - np.append(0, np.cumsum(many)[:-1]), many)
                waiting.append((np.repeat(query, many), self.children[first + np.arange(len(first))]))


def _links(distance: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["choice", "part", "tile_a", "tile_b"], 20_000):
            bits, choice, part, tile_a, tile_b, chunk = (
                table[c].to_numpy() for c in ("bits", "choice", "part", "tile_a", "tile_b", "chunk"))
            tiles = group_starts(choice, part, tile_a, tile_b)
            tile = np.repeat(np.arange(len(tiles) - 1), np.diff(tiles))
            inner = np.flatnonzero(chunk == tile_a)
            asked = np.flatnonzero(chunk == tile_b)
            tree = Forest(bits[inner].view(np.uint64), tile[inner])
            has = np.searchsorted(tile[inner], tile[asked])
            has[has == len(inner)] = 0
            asked, has = (x[tile[inner][has] == tile[asked]] for x in (asked, has)) if len(inner) else (asked[:0], has[:0])
            labels = np.arange(len(bits))
            for query, node in tree.within(bits[asked].view(np.uint64), tree.roots[has], distance):
                merge_labels(labels, asked[query], inner[node])
            linked = np.flatnonzero(labels != np.arange(len(bits)))
            yield pa.RecordBatch.from_arrays([pa.array(bits[linked]), pa.array(bits[labels[linked]])], names=["a", "b"])
    return run


def near_fingerprints(bits: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits of each other.

    ``bits`` has one row for each distinct fingerprint.  Links that close a
    circle within a shard are left out, so a dense group sends few rows.  The
    number of blocks follows the number of fingerprints, to keep shards small;
    it changes only the work, never the links.
    """
    count, blocks = bits.count(), distance + 1
    while blocks < 2 * distance and count / 2 ** (64 * (blocks - distance) / blocks) > 64:
        blocks += 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = []
    for choice in combinations(range(blocks), blocks - distance):
        mask = sum(((1 << edges[k + 1]) - 1) ^ ((1 << edges[k]) - 1) for k in choice)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    parts = F.array(*[F.struct(F.lit(k).alias("choice"), F.col("bits").bitwiseAND(F.lit(m)).alias("part"))
                      for k, m in enumerate(masks)])
    rows = bits.select("bits", F.explode(parts).alias("_p")).select("bits", "_p.choice", "_p.part")
    keys = ["choice", "part", "tile_a", "tile_b"]
    tiles = pair_tiles(rows, ["choice", "part"], SHARD, F.xxhash64("bits"))
    return tiles.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_links(distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest ``doc_id`` of the group, its own if it
    has no partner.  Texts without words, nulls included, have fingerprint zero
    and are linked like any other.  Rows without a ``doc_id`` are left out.
    """
    marked = materialize(fingerprints(docs, shingle))
    distinct = materialize(marked.groupBy("bits").agg(F.min("doc_id").alias("least")))
    roots = connected_components(near_fingerprints(distinct.select("bits"), distance))
    grouped = materialize(distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left")
                          .select("bits", "least", F.coalesce("root", "bits").alias("root")))
    smallest = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    by_bits = grouped.join(smallest, "root").select("bits", "component_id")
    return marked.join(by_bits, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The documents with the smallest id of their near-duplicate group, with all their columns.

    Rows that repeat a ``doc_id`` count as copies of each other: one stays.
    """
    kept = (near_duplicates(docs, shingle, distance).where(F.col("doc_id") == F.col("component_id"))
            .select(F.col("doc_id").alias("_kept")).distinct())
    return docs.join(kept, F.col("doc_id") == F.col("_kept"), "left_semi").dropDuplicates(["doc_id"])
