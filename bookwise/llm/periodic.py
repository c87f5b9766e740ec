"""Find passages that repeat themselves at once, such as looping text.

A run is a stretch of consecutive words with smallest period q (words q apart
are the same) that holds at least ``repeats`` periods and ``shortest`` words,
and that no neighbouring word extends.  Runs are found by seed and extend:

* A run overlaps its own copy, q words on, in at least
  ``max(shortest - q, (repeats - 1) * q)`` words.  Word sequences of that
  length are therefore the seeds for periods from q on, and each run has one.
* For periods up to about half a seed's length, the next place of the same
  seed is exactly one period away: a nearer one would give the run a smaller
  period.  So only neighbouring places are paired, never all of them, and
  longer periods take longer seeds.
* A pair is extended along its lag as far as the words agree.  A table of the
  furthest word covered for each lag skips all other seeds of the same run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwise.llm.blocks import mix, sized_slices
from bookwise.llm.words import Words

BLANKS = b" \t\n\x0b\x0c\r"
INSIDE = ~np.isin(np.arange(256), list(BLANKS))
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements of two equally long arrays agree before the first that differs."""
    at, step, size = 0, 64, len(a)
    while at < size:
        differ = a[at:at + step] != b[at:at + step]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return size


class Grams:
    """Hashes of word sequences of any length, from running sums."""

    def __init__(self, ids: np.ndarray):
        size = len(ids)
        powers, inverse = (np.full(size + 1, b, dtype=np.uint64) for b in (BASE, pow(BASE, -1, 2**64)))
        powers[0] = inverse[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self.inverse = np.multiply.accumulate(inverse)
        self.sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(mix(ids.astype(np.uint64), np.uint64(1)) * powers[:-1], out=self.sums[1:])

    def at(self, places: np.ndarray, size: int) -> np.ndarray:
        return (self.sums[places + size] - self.sums[places]) * self.inverse[places]


def scales(longest: int, repeats: int, shortest: int) -> Iterator[tuple[int, int, int]]:
    """(smallest period, largest period, seed length) up to the period ``longest``."""
    low = 1
    while low <= longest:
        size = max(shortest - low, (repeats - 1) * low)
        high = max(low, (size + 1) // 2)
        yield low, high, size
        low = high + 1


def find_runs(ids: np.ndarray, rows: np.ndarray, repeats: int, shortest: int) -> np.ndarray:
    """Runs (row, start, length, period), ordered so, of numbered words; ``rows`` holds each row's first word."""
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    ends = rows[1:][row]
    grams = Grams(ids)
    places, seeds = np.arange(len(ids)), []
    longest = int(np.diff(rows).max(initial=0)) // repeats
    for low, high, size in scales(longest, repeats, shortest):
        places = places[places + size <= ends[places]]
        key = mix(grams.at(places, size), row[places].astype(np.uint64))
        order = np.argsort(key)
        same = key[order[1:]] == key[order[:-1]]
        again = np.zeros(len(places), dtype=bool)  # sequences that occur twice in their row
        again[order[1:][same]] = again[order[:-1][same]] = True
        places, key = places[again], key[again]
        order = np.lexsort((places, key))
        here, there = places[order[:-1]], places[order[1:]]
        lag = there - here
        pair = (key[order[1:]] == key[order[:-1]]) & (lag >= low) & (lag <= high)
        seeds.append(np.stack([here[pair], lag[pair]]))
        places = np.sort(places)
    runs: list[tuple[int, int, int, int]] = []
    covered: dict[int, int] = {}
    place, lag = np.concatenate(seeds, axis=1) if seeds else np.zeros((2, 0), dtype=np.int64)
    order = np.argsort(place, kind="stable")
    for at, q in zip(place[order].tolist(), lag[order].tolist()):
        if at < covered.get(q, 0):
            continue
        first, last = int(rows[row[at]]), int(ends[at])
        begin = at - agreement(ids[first:at][::-1], ids[first + q:at + q][::-1])
        end = at + agreement(ids[at:last - q], ids[at + q:last])
        covered[q] = end
        if end + q - begin >= max(shortest, repeats * q):
            runs.append((int(row[at]), begin - first, end + q - begin, q))
    return np.array(sorted(runs, key=lambda r: (r[0], r[1], r[3])), dtype=np.int64).reshape(-1, 4)


def periodic_runs(docs: DataFrame, repeats: int = 4, shortest: int = 6) -> DataFrame:
    """The runs of each text, and the text with one period of each run.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words
    are split at ASCII white space.  Returns a row for each row given, repeated
    ones too: ``doc_id``, ``n_words``, ``runs`` (array of ``start`` word from
    0, ``length`` and ``period``, by start and period) and ``collapsed``: all
    words, joined by one space, but those that a run holds after its first
    period.  Null and empty texts have no words, no runs and an empty
    ``collapsed``.  ``repeats`` must be 3 or more.  A text is worked on whole,
    in one task, whatever its length.
    """
    if repeats < 3:
        raise ValueError("runs need at least three periods")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_slices(batches, "text"):
            words = Words(batch.column("text"), INSIDE)
            ids = words.array().dictionary_encode().indices.to_numpy()
            found = find_runs(ids, words.rows, repeats, shortest)
            begin = words.rows[found[:, 0]] + found[:, 1]
            edges = np.zeros(len(ids) + 1, dtype=np.int64)
            np.add.at(edges, begin + found[:, 3], 1)
            np.add.at(edges, begin + found[:, 2], -1)
            kept = np.cumsum(edges[:-1]) == 0
            runs = pa.StructArray.from_arrays([pa.array(found[:, k]) for k in (1, 2, 3)], fields=list(RUN_TYPE))
            of_rows = np.searchsorted(found[:, 0], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.rows)), pa.ListArray.from_arrays(pa.array(of_rows), runs),
                 words.joined(kept).cast(pa.string())], names=["doc_id", "n_words", "runs", "collapsed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
