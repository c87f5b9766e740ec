"""Choose documents that read like a target by importance resampling.

Two generative models count hashed words and word pairs: one over target
texts, one over all raw text.  The log of their ratio for a document is its
importance weight.  Adding Gumbel noise to the weights and taking the k largest
draws k documents without replacement, each in proportion to its weight.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwise.llm.blocks import mix, sized_slices, text_bytes
from bookwise.sources.storage import materialize

BITS = 14  # of a hashed word or word pair
SLICE = 2 << 20  # bytes of text hashed at a time
PRIME = 0x100000001B3
PRIOR = 10  # sightings of each n-gram that both models start with, so that rare ones weigh little


def _powers(base: int, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(count, base % 2**64, dtype=np.uint64)))


def hashed_ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every word and every pair of neighbouring words.

    Words are runs of bytes other than ASCII white space, in lower case.  A
    word's hash is a difference of running sums, so no word is cut out.
    """
    space = (data == 32) | ((data >= 9) & (data <= 13))
    letter = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64)
    new = np.ones(len(data) + 1, dtype=bool)
    new[1:-1] = space[:-1]
    new[offsets] = True
    starts = np.flatnonzero(new[:-1] & ~space)
    stop = np.append(space, True)
    stop[offsets] = True
    stops = np.flatnonzero(stop)
    ends = stops[np.searchsorted(stops, starts, side="right")]
    sums = np.append(np.uint64(0), np.cumsum((letter + np.uint64(1)) * _powers(PRIME, len(data))[:-1], dtype=np.uint64))
    words = (sums[ends] - sums[starts]) * _powers(pow(PRIME, -1, 2**64), len(data))[starts]
    row = np.searchsorted(offsets, starts, side="right") - 1
    pair = np.flatnonzero(row[1:] == row[:-1])
    grams = np.concatenate([mix(words, np.uint64(1)), mix(words[pair], words[pair + 1])])
    return np.concatenate([row, row[pair]]), (grams >> np.uint64(64 - BITS)).astype(np.int64)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << BITS), dtype=np.int64)
    for batch in sized_slices(batches, "text", SLICE):
        row, gram = hashed_ngrams(*text_bytes(batch.column("text")))
        target = batch.column("target").to_numpy(zero_copy_only=False).astype(bool)
        counts[0] += np.bincount(gram, minlength=1 << BITS)
        counts[1] += np.bincount(gram[target[row]], minlength=1 << BITS)
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])], names=["gram", "raw", "target"])


def examples(ids: DataFrame, most: int) -> DataFrame:
    """At most ``most`` distinct ids, those with the smallest hashes."""
    return ids.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def fit_counts(docs: DataFrame, targets: DataFrame) -> np.ndarray:
    """How often each hashed n-gram occurs in target texts (first row) and in all texts (second row).

    ``targets`` holds a bounded number of ids of target documents.
    """
    chosen = targets.withColumn("target", F.lit(True))
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
    counted = marked.select("text", F.coalesce("target", F.lit(False)).alias("target")).mapInArrow(_count, "gram long, raw long, target long")
    counts = np.zeros((2, 1 << BITS))
    for r in counted.groupBy("gram").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw")).collect():
        counts[:, r["gram"]] = r["target"], r["raw"]
    return counts


def log_weight(text: Column, counts: np.ndarray, counted: bool = False) -> Column:
    """Log importance weight of a text: the sum of its n-grams' log ratios; zero for one without words.

    For texts that were ``counted`` among the targets, their own n-grams are
    taken out of the target counts first, so that they weigh what they would
    if the model had not seen them.
    """
    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        target, raw = counts
        share = target.sum() / max(raw.sum(), 1)
        ratio = np.log((target + PRIOR) / (raw * share + PRIOR))
        out = [np.zeros(0)]
        for batch in sized_slices([pa.RecordBatch.from_arrays([texts], names=["text"])], "text", SLICE):
            row, gram = hashed_ngrams(*text_bytes(batch.column("text")))
            weights = ratio[gram]
            if counted:
                length = np.bincount(row, minlength=batch.num_rows)
                _, same, times = np.unique((row << BITS) + gram, return_inverse=True, return_counts=True)
                others = (target.sum() - length[row]) / max(raw.sum(), 1)
                weights = np.log((np.maximum(target[gram] - times[same], 0) + PRIOR) / (raw[gram] * np.maximum(others, 0) + PRIOR))
            out.append(np.bincount(row, weights=weights, minlength=batch.num_rows))
        return pa.array(np.concatenate(out))
    return weigh(text)


def gumbel(*key: Column, seed: int) -> Column:
    """Standard Gumbel noise that depends only on the key."""
    uniform = (F.pmod(F.xxhash64(*key, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, k: int) -> float:
    """The k-th largest of the column ``key``, found by counting in ever narrower ranges."""
    low, high = values.agg(F.min("key"), F.max("key")).first()
    while True:
        width = (high - low) / 4_096
        if width <= abs(high) * 1e-15 + 1e-300:
            return low
        place = F.least(F.floor((F.col("key") - low) / width), F.lit(4_095))
        counts = {r["p"]: (r["n"], r["least"], r["most"]) for r in values.where(F.col("key").between(low, high)).groupBy(
            place.alias("p")).agg(F.count("*").alias("n"), F.min("key").alias("least"), F.max("key").alias("most")).collect()}
        for p in sorted(counts, reverse=True):
            n, least, most = counts[p]
            if n >= k:
                break
            k -= n
        if n == k or least == most:
            return least
        low, high = least, most


def separating_weight(good: np.ndarray, bad: np.ndarray, cost: float = 5.0) -> float:
    """The log weight to draw from: losing a share of the good costs ``cost`` times letting in that share of the bad."""
    cuts = np.unique(np.concatenate([good, bad, [0.0]]))
    lost = np.searchsorted(np.sort(good), cuts) / max(len(good), 1)
    let_in = 1 - np.searchsorted(np.sort(bad), cuts) / max(len(bad), 1)
    return float(cuts[np.argmin(cost * lost + let_in)]) if len(good) and len(bad) else 0.0


def resample(docs: DataFrame, targets: DataFrame, rejects: DataFrame, k: int | None = None,
             most: int = 20_000, seed: int = 0) -> DataFrame:
    """Draw ``k`` documents that read like the targets: their rows as ``row``, with ``log_weight``.

    ``docs`` needs ``doc_id`` and ``text``; ``row`` keeps all its columns.
    ``targets`` and ``rejects`` hold ids of labelled documents, of which at most
    ``most`` each are used.  Without ``k``, as many are drawn as have a weight
    that labelled targets have and labelled rejects don't, where each target is
    judged as if the model had not seen it.  Texts without words
    weigh 1.  Documents tied with the last one drawn are drawn too.  With no
    target among the documents, or ``k`` or fewer documents, all are returned.
    """
    targets, rejects = materialize(examples(targets, most)), materialize(examples(rejects, most))
    counts = fit_counts(docs, targets)
    weighed = docs.select(F.struct(*docs.columns).alias("row"), log_weight(F.col("text"), counts).alias("log_weight"))
    weighed = weighed.withColumn("key", F.col("log_weight") + gumbel(F.col("row.doc_id"), seed=seed))
    keys = materialize(weighed.select("row.doc_id", "log_weight", "key"))
    if k is None:
        good = docs.select("doc_id", "text").join(F.broadcast(targets), "doc_id").select(log_weight(F.col("text"), counts, counted=True))
        bad = keys.join(F.broadcast(rejects), "doc_id").select("log_weight")
        known = [np.array([r[0] for r in weights.limit(2 * most).collect()]) for weights in (good, bad)]
        k = keys.where(F.col("log_weight") >= separating_weight(*known)).count()
    if k >= keys.count():
        return weighed.drop("key")
    least = kth_largest(keys, k) if k else float("inf")
    return weighed.where(F.col("key") >= least).drop("key")
