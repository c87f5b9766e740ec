"""Helpers shared by the corpus operators: whole groups from sorted partitions,
pair tiles of bounded size, local labelling of links, and hashing with NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIXER = np.uint64(0xBF58476D1CE4E5B9)


def mix(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """A 64-bit fingerprint of the pair (a, b), element by element."""
    h = a * GOLDEN
    h += b
    h ^= h >> np.uint64(29)
    h *= MIXER
    h ^= h >> np.uint64(32)
    return h


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str], rows: int = 100_000) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that never split a group.

    The partition must be sorted by ``keys``.  What is held at a time is
    ``rows`` rows and one group, so groups need a size bound.
    """
    held: list[pa.RecordBatch] = []
    count, wanted = 0, rows
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < wanted:
            continue
        table = pa.Table.from_batches(held)
        last = None
        for key in keys:
            same = pc.equal(table[key], table[key][-1])
            last = same if last is None else pc.and_(last, same)
        cut = count - pc.sum(last).as_py()
        if cut:
            yield table.slice(0, cut).combine_chunks()
            table = table.slice(cut)
        held, count = table.to_batches(), table.num_rows
        wanted = max(rows, 2 * count)
    if count:
        yield pa.Table.from_batches(held).combine_chunks()


def group_starts(*keys: np.ndarray) -> np.ndarray:
    """First index of each run of equal keys, with the length at the end."""
    n = len(keys[0])
    new = np.zeros(n, dtype=bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.append(np.flatnonzero(new), n)


def pair_tiles(rows: DataFrame, keys: list[str], size: int, spread: Column) -> DataFrame:
    """Split the pairs within each group of ``keys`` into tiles of bounded size.

    A group of at most ``size`` rows is one tile (0, 0).  A larger group is cut
    by the hash ``spread`` into chunks of about ``size`` rows, and each pair of
    chunks (``tile_a`` <= ``tile_b``) is a tile, so no task ever holds a whole
    large group and no pair is lost.  Adds ``tile_a``, ``tile_b`` and ``chunk``.
    """
    large = (rows.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") > size)
             .select(*keys, F.ceil(F.col("_n") / size).cast("int").alias("_chunks")))
    chunks = F.coalesce("_chunks", F.lit(1))
    tiles = F.transform(F.sequence(F.lit(0), chunks - 1), lambda other: F.struct(
        F.least("chunk", other).alias("tile_a"), F.greatest("chunk", other).alias("tile_b")))
    return (rows.join(large, keys, "left").withColumn("chunk", F.pmod(spread, chunks).cast("int"))
            .withColumn("_tile", F.explode(tiles)).select(*rows.columns, "chunk", "_tile.tile_a", "_tile.tile_b"))


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of positions a[i] and b[i] in place; a label is a group's smallest position."""
    while len(a):
        la, lb = labels[a], labels[b]
        apart = la != lb
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        if not len(a):
            break
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while True:
            up = labels[labels]
            if np.array_equal(up, labels):
                break
            labels[:] = up


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column in one array, and each row's offsets (nulls are empty)."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]] if len(column) else data[:0], offsets - offsets[0]


def sized_slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes in each, and join smaller ones.

    A single longer text stays whole.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit - size, side="right")))
            held.append(batch.slice(start, stop - start))
            size += int(ends[stop - 1] - before)
            start = stop
            if size >= limit * 0.9 or start < batch.num_rows:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held, size = [], 0
    if held and sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
