"""Remove passages that an earlier document already holds, byte for byte.

Every byte covered by a ``span``-byte string that also starts in a document
with a smaller id goes.  Equal strings are found as in a suffix array built by
bucket-pointer refinement, over the suffixes that matter:

1. Each text samples suffixes by content: the smallest q-gram hash in every
   ``span``-byte string.  Equal strings sample equal places, so one suffix in
   about fifteen is enough.  Their first ``Q`` bytes are the initial buckets;
   a bucket that stays within one document is finished.
2. The suffixes left are sent with their surroundings, at most
   ``2 * span - Q`` bytes.  Buckets are refined by sorting on the bucket
   identifiers at later offsets: an identifier for 16 bytes pairs those of 8,
   one for 32 pairs those of 16, one for ``span`` bytes pairs two of 32.  After
   each sort, buckets within one document are finished.
3. What is left are equal strings and the documents they start in; each text
   is cut where a smaller id holds the string.

Exact copies of a whole text are set aside first: all of their strings start in
the first of them.  Repeats inside one batch of documents are settled there, so a passage found in
a third of all documents sends one row a batch, not one a document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwise.llm.blocks import group_starts, mix, shuffle_partitions, sized_slices, text_bytes
from bookwise.sources.storage import materialize

Q = 20  # bytes in an initial bucket; two 16-byte identifiers must fit in any window
BUCKETS = "bucket int, base long, docs binary, keys binary"
RANGES = "doc_id long, digest long, ranges binary"


def _words(data: np.ndarray) -> np.ndarray:
    """The 8 bytes that start at each position, as one number; the last 7 positions are left out."""
    if len(data) < 8:
        return np.zeros(0, dtype=np.uint64)
    return np.ascontiguousarray(np.lib.stride_tricks.as_strided(data, (len(data) - 7, 8), (1, 1))).view(np.uint64)[:, 0]


def _anchors(data: np.ndarray, offsets: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Sampled positions, in order, and a 64-bit key of the Q bytes that follow each."""
    if len(data) < span:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    words = _words(data)
    grams = mix(mix(words[:-12], words[8:-4]), words[12:])
    low = np.maximum((grams >> np.uint64(32)).astype(np.uint32), np.uint32(1))  # 0 marks places without a window
    width = span - Q + 1
    least, have = low, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    starts = np.zeros(len(data) + 1, dtype=np.int8)  # windows may not cross the end of a text
    long = np.diff(offsets) >= span
    np.add.at(starts, offsets[:-1][long], 1)
    np.add.at(starts, offsets[1:][long] - span + 1, -1)
    valid = np.cumsum(starts[:len(least)], dtype=np.int8) > 0
    least = np.where(valid, least, 0)
    most = np.concatenate([np.zeros(width - 1, dtype=np.uint32), least, np.zeros(width - 1, dtype=np.uint32)])
    have = 1
    while have < width:
        step = min(have, width - have)
        most = np.maximum(most[:-step], most[step:])
        have += step
    at = np.flatnonzero((most == low) & (most > 0))
    return at, grams[at] * np.uint64(0xD6E8FEB86659FD93) ^ grams[at] >> np.uint64(31)


def _narrow(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max()) if len(values) else 0))


def _pack(values: np.ndarray) -> bytes:
    """Unsigned numbers in as few bytes each as the largest needs; the first byte says how many."""
    values = _narrow(values)
    return bytes([values.dtype.itemsize]) + values.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=f"u{data[0]}", offset=1)


def _by_bucket(bucket: np.ndarray, count: int) -> Iterator[tuple[int, slice]]:
    """Slices of equal buckets, for rows sorted by bucket."""
    ends = np.searchsorted(bucket, np.arange(count + 1))
    for k in np.flatnonzero(np.diff(ends)):
        yield int(k), slice(ends[k], ends[k + 1])


def _initial_buckets(buckets: int, span: int):
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            ids = batch.column("doc_id").to_numpy()
            at, keys = _anchors(data, offsets, span)
            docs = ids[np.searchsorted(offsets, at, side="right") - 1]
            bucket = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
            keys = keys.astype(np.uint32)
            order = np.lexsort((docs, keys, bucket))
            bucket, keys, docs = bucket[order], keys[order], docs[order]
            new = np.ones(len(keys), dtype=bool)
            new[1:] = (keys[1:] != keys[:-1]) | (bucket[1:] != bucket[:-1]) | (docs[1:] != docs[:-1])
            bucket, keys, docs = bucket[new], keys[new], docs[new]
            rows = [(k, int(docs[s].min()), docs[s], keys[s]) for k, s in _by_bucket(bucket, buckets)]
            yield pa.RecordBatch.from_arrays([
                pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.int64()),
                pa.array([_pack((r[2] - r[1]).astype(np.uint64)) for r in rows], pa.binary()),
                pa.array([r[3].tobytes() for r in rows], pa.binary())], names=["bucket", "base", "docs", "keys"])
    return send


def _shared_buckets(table: pa.Table) -> pa.Table:
    """Per document, the keys of its buckets that other documents share."""
    docs = np.concatenate([_unpack(d).astype(np.int64) + b for d, b in zip(table["docs"].to_pylist(), table["base"].to_pylist())])
    keys = np.frombuffer(b"".join(table["keys"].to_pylist()), dtype=np.uint32)
    order = np.argsort(keys, kind="stable")
    docs, keys = docs[order], keys[order]
    ends = group_starts(keys)
    sizes = np.diff(ends)
    if len(sizes):
        shared = np.repeat(np.minimum.reduceat(docs, ends[:-1]) != np.maximum.reduceat(docs, ends[:-1]), sizes)
        docs, keys = docs[shared], keys[shared]
    order = np.argsort(docs, kind="stable")
    docs, keys = docs[order], keys[order]
    ends = group_starts(docs)
    return pa.table({"doc_id": pa.array(docs[ends[:-1]], pa.int64()),
                     "keys": pa.array([keys[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())})


def _windows(around: np.ndarray, span: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket identifiers of the strings of 32, then of ``span`` bytes at each start in each row."""
    width = around.shape[1] - span + 1
    words = np.ascontiguousarray(np.lib.stride_tricks.as_strided(
        around, (len(around), around.shape[1] - 7, 8), (*around.strides, 1))).view(np.uint64)[:, :, 0]
    of16 = mix(words[:, :-8], words[:, 8:])
    of32 = mix(of16[:, :-16], of16[:, 16:])
    yield of32[:, :width]
    yield mix(of32[:, :width], of32[:, span - 32:span - 32 + width])


def _surroundings(buckets: int, span: int):
    """Send each suffix in a shared bucket with the bytes around it; settle repeats within the batch."""
    left = span - Q
    width = left + span

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_slices(batches, "text", 4 << 20):
            data, offsets = text_bytes(batch.column("text"))
            ids, digests = batch.column("doc_id").to_numpy(), batch.column("digest").to_numpy()
            at, keys = _anchors(data, offsets, span)
            row = np.searchsorted(offsets, at, side="right") - 1
            shared = np.zeros(len(at), dtype=bool)
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
            for i, lists in enumerate(batch.column("shared").to_pylist()):
                if lists:
                    part = slice(ends[i], ends[i + 1])
                    shared[part] = np.isin(keys[part].astype(np.uint32), np.frombuffer(b"".join(lists), dtype=np.uint32))
            at, row, keys = at[shared], row[shared], keys[shared]
            padded = np.concatenate([np.zeros(left, dtype=np.uint8), data, np.zeros(span, dtype=np.uint8)])
            around = np.lib.stride_tricks.as_strided(padded, (len(data) + 1, width), (1, 1))[at]
            before = np.minimum(at - offsets[row], left)
            after = np.minimum(offsets[row + 1] - at, span)
            place = np.arange(width)
            around = np.where((place >= left - before[:, None]) & (place < left + after[:, None]), around, 0)
            docs, pos = ids[row], at - offsets[row]
            whole = mix(keys, before.astype(np.uint64) * np.uint64(256) + after.astype(np.uint64))
            for k in range(0, width - 7, 8):
                whole = mix(whole, np.ascontiguousarray(around[:, k:k + 8]).view(np.uint64)[:, 0])
            whole = mix(whole, np.ascontiguousarray(around[:, -8:]).view(np.uint64)[:, 0])
            order = np.lexsort((docs, whole))
            groups = group_starts(whole[order])
            first = np.empty(len(at), dtype=np.int64)
            first[order] = np.repeat(docs[order][groups[:-1]], np.diff(groups))
            known = first < docs  # an earlier document here has the same bytes around the same suffix
            rows = {"bucket": [], "ids": [], "digests": [], "counts": [], "pos": [], "before": [], "after": [], "around": []}

            def add(bucket, s):
                rows["bucket"].append(bucket)
                runs = group_starts(row[s])
                where = row[s][runs[:-1]]
                rows["ids"].append(ids[where].tobytes())
                rows["digests"].append(digests[where].tobytes())
                rows["counts"].append(_pack(np.diff(runs).astype(np.uint64)))
                rows["pos"].append(_pack(pos[s].astype(np.uint64)))
                rows["before"].append(before[s].astype(np.uint8).tobytes())
                rows["after"].append(after[s].astype(np.uint8).tobytes())
                rows["around"].append(b"" if bucket < 0 else around[s].tobytes())

            bucket = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
            bucket[known] = buckets
            order = np.argsort(bucket, kind="stable")
            for k, s in _by_bucket(bucket[order], buckets + 1):
                add(-1 - int(ids[0] % buckets) if k == buckets else k, order[s])
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows["bucket"], pa.int32())] + [pa.array(v, pa.binary()) for k, v in rows.items() if k != "bucket"],
                names=list(rows))
    return send


def _joined(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Union of half-open ranges, as sorted rows (start, end)."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    return np.stack([starts[new], reach[np.append(new[1:], len(starts)) - 1]], axis=1)


def _refine(span: int):
    left = span - Q

    def refine(table: pa.Table) -> pa.Table:
        """Ranges of each document whose strings start in a document with a smaller id."""
        counts = [_unpack(c).astype(np.int64) for c in table["counts"].to_pylist()]
        each = np.concatenate(counts)
        ids = np.repeat(np.frombuffer(b"".join(table["ids"].to_pylist()), dtype=np.int64), each)
        digests = np.repeat(np.frombuffer(b"".join(table["digests"].to_pylist()), dtype=np.int64), each)
        pos = np.concatenate([_unpack(p).astype(np.int64) for p in table["pos"].to_pylist()])
        before, after = (np.frombuffer(b"".join(table[k].to_pylist()), dtype=np.uint8).astype(np.int64) for k in ("before", "after"))
        if table["bucket"][0].as_py() < 0:  # settled where it was found: every string around the suffix goes
            row, start, end = np.arange(len(pos)), pos - before, pos + after
            fits = end - start >= span
        else:
            around = np.frombuffer(b"".join(table["around"].to_pylist()), dtype=np.uint8).reshape(len(pos), left + span)
            places = np.arange(left + 1)
            open_ = (places >= left - before[:, None]) & (places + span <= left + after[:, None])
            for identifiers in _windows(around, span):
                row, place = np.nonzero(open_)
                value = identifiers[row, place]
                order = np.argsort(value, kind="stable")
                groups = group_starts(value[order])
                docs = ids[row[order]]
                if not len(docs):
                    break
                first = np.repeat(np.minimum.reduceat(docs, groups[:-1]), np.diff(groups))
                last = np.repeat(np.maximum.reduceat(docs, groups[:-1]), np.diff(groups))
                done = order[first == last]
                open_[row[done], place[done]] = False
            found = order[first < docs] if len(row) else np.zeros(0, dtype=np.int64)
            row = row[found]
            start = pos[row] + place[found] - left
            end = start + span
            fits = np.ones(len(row), dtype=bool)
        row, start, end = row[fits], start[fits], end[fits]
        order = np.lexsort((digests[row], ids[row]))
        row, start, end = row[order], start[order], end[order]
        groups = group_starts(ids[row], digests[row])
        return pa.table({
            "doc_id": pa.array(ids[row[groups[:-1]]], pa.int64()), "digest": pa.array(digests[row[groups[:-1]]], pa.int64()),
            "ranges": pa.array([_joined(start[a:b], end[a:b]).tobytes() for a, b in zip(groups[:-1], groups[1:])], pa.binary())})
    return refine


def _cut(batches: Iterable[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        for text, digest, found in zip(batch.column("text"), batch.column("digest").to_pylist(), batch.column("found").to_pylist()):
            text = (text.as_py() or "").encode()
            mine = [f["ranges"] for f in found or () if f["digest"] == digest]
            kept, removed, spans, at = [], 0, 0, 0
            if None in mine and len(text) >= span:  # a copy of a whole earlier text
                removed, spans, at = len(text), 1, len(text)
            elif mine := [m for m in mine if m]:
                all_ = np.frombuffer(b"".join(mine), dtype=np.int64).reshape(-1, 2)
                for start, end in _joined(all_[:, 0], all_[:, 1]).tolist():
                    kept.append(text[at:start])
                    removed, spans, at = removed + end - start, spans + 1, end
            kept.append(text[at:])
            for key, value in (("n_bytes", len(text)), ("n_removed", removed), ("n_spans", spans), ("kept", b"".join(kept))):
                out[key].append(value)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id")] + [pa.array(out[k], pa.int64()) for k in ("n_bytes", "n_removed", "n_spans")]
            + [pa.array(out["kept"], pa.binary()), pa.array([hashlib.sha256(k).hexdigest() for k in out["kept"]], pa.string())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])


def _whole_copies(texts: DataFrame) -> DataFrame:
    """``doc_id`` and ``digest`` of the texts that a smaller id has too."""
    each = texts.select("doc_id", "digest", F.crc32("text").alias("check"))
    several = materialize(each.groupBy("digest", "check").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                          .where("first < last").drop("last"))
    return materialize(each.join(several, ["digest", "check"]).where(F.col("doc_id") > F.col("first")).select("doc_id", "digest"))


def remove_repeated_passages(docs: DataFrame, span: int = 50) -> DataFrame:
    """Cut from each text what an earlier document already says in ``span`` or more equal bytes.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs removed), ``kept`` (the remaining bytes, which may split a
    character) and ``kept_sha256``.  Null and empty texts give zeros and the
    digest of nothing.  Rows without a ``doc_id`` have no place in the order and
    are left out.  Rows that repeat a ``doc_id`` are not earlier than each
    other; each gives a row.  ``span`` is at least 36 and at most 200.
    """
    if not 36 <= span <= 200:
        raise ValueError("span must be from 36 to 200 bytes")
    buckets = 4 * shuffle_partitions(docs)
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("digest"))
    copies = _whole_copies(texts)
    firsts = (texts.join(copies.groupBy("doc_id").agg(F.collect_set("digest").alias("copied")), "doc_id", "left")
              .where(~F.coalesce(F.array_contains("copied", F.col("digest")), F.lit(False))))
    shared = (firsts.select("doc_id", "text").mapInArrow(_initial_buckets(buckets, span), BUCKETS).groupBy("bucket")
              .applyInArrow(_shared_buckets, "doc_id long, keys binary").groupBy("doc_id").agg(F.collect_list("keys").alias("shared")))
    parts = "bucket int, ids binary, digests binary, counts binary, pos binary, before binary, after binary, around binary"
    ranges = (texts.join(shared, "doc_id").select("doc_id", "text", "digest", "shared").mapInArrow(_surroundings(buckets, span), parts)
              .groupBy("bucket").applyInArrow(_refine(span), RANGES))
    found = (ranges.union(copies.withColumn("ranges", F.lit(None).cast("binary"))).groupBy("doc_id")
             .agg(F.collect_list(F.struct("digest", "ranges")).alias("found")))
    return (texts.join(found, "doc_id", "left").select("doc_id", "text", "digest", "found")
            .mapInArrow(partial(_cut, span=span), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"))
