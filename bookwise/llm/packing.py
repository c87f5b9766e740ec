"""Pack tokenized documents into as few fixed-length sequences as possible.

Minimum bin slack: a sequence starts with the longest piece left and is filled
with the combination of pieces that leaves the least room.  The combination is
found by subset-sum dynamic programming on a bit set, where bit s says that
some combination of the lengths tried so far adds up to s.

Only lengths matter for this, and there are at most ``capacity`` of them.  So
the plan is made from a table of lengths and counts, whose size does not grow
with the corpus, and a combination is repeated for as long as its pieces last.
The plan then says for the n-th piece of each length where it goes, and every
piece looks up its own place.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from bookwise.sources.storage import materialize

KNOWN_WORDS = 600_000  # words whose ids a Python worker remembers at a time
SIGNS = ".,;:!?#$%&*|"  # may stand behind a word and never join it


class WordTokens(dict):
    """Token ids of texts for a tokenizer that splits at white space and ignores case.

    Remembers the ids of each blank-separated word as little-endian 32-bit
    numbers, so a text is tokenized by looking up its words.  A new word of
    Latin letters is looked up in lower case and without the signs behind it,
    which are tokens of their own; a new stem goes straight to the tokenizer's
    model.  All other words take the whole way through the tokenizer.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.stems: dict[str, bytes] = {}
        latin = [chr(c) for c in range(0x100) if chr(c).isalpha() and chr(c).islower() and chr(c) not in "ªº"]
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in latin}  # as the model spells them

    def __call__(self, text: str) -> bytes:
        if len(self) > KNOWN_WORDS:
            self.clear()
        if len(self.stems) > KNOWN_WORDS:
            self.stems.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(SIGNS)
        if stem.isalpha() and max(stem) < "\u0100" and "ª" not in stem and "º" not in stem:
            low = stem.lower()
            ids = self.stems.get(low)
            if ids is None:
                ids = self.stems[low] = array("I", [t.id for t in self.model.tokenize(low.translate(self.letters))]).tobytes()
            if len(stem) < len(word):
                ids += self[word[len(stem):]]
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids


@lru_cache(maxsize=1)
def word_tokens(tokenizer: str) -> WordTokens:
    """One for each Python worker, so that tasks share what it remembers."""
    return WordTokens(tokenizer)


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens, numbered by length within its partition."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, seen = word_tokens(tokenizer), TaskContext.get().partitionId(), Counter()
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = tokens(text.as_py() or "") + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start:start + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc_id, piece, start // 4, length, zlib.crc32(own), part, seen[length]))
                    seen[length] += 1
            if rows:
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
                types = [pa.int64(), pa.int32()] + [pa.int64()] * 3 + [pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long")


def fullest(counts: dict[int, int], room: int) -> Counter:
    """The lengths that fill ``room`` best, each at most as often as it is there."""
    reach, steps, mask = 1, [], (2 << room) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left and not reach >> room:
            copies = min(copies, left)
            steps.append((length, copies, reach))
            reach |= (reach << length * copies) & mask
            left, copies = left - copies, copies * 2
        if reach >> room:
            break
    at, chosen = reach.bit_length() - 1, Counter()
    for length, copies, before in reversed(steps):
        if not before >> at & 1:
            chosen[length] += copies
            at -= length * copies
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the n-th piece of each length goes.

    Rows (length, first n, pieces of this length a sequence, first sequence,
    offset of the first of them), sorted; a row holds up to the next one of its
    length.
    """
    left, used, sequences, rows = {n: c for n, c in counts.items() if c}, Counter(), 0, []
    while left:
        longest = max(left)
        rest = {n: c - (n == longest) for n, c in left.items() if c > (n == longest)}
        chosen = fullest(rest, capacity - longest)
        chosen[longest] += 1
        times = min(left[n] // k for n, k in chosen.items())
        offset = 0
        for length, k in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], k, sequences, offset))
            used[length] += k * times
            offset += k * length
            left[length] -= k * times
            if not left[length]:
                del left[length]
        sequences += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def _place(plan: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (plan[:, 0] << 44) + plan[:, 1]
        for batch in batches:
            length, nth = batch.column("length").to_numpy(), batch.column("nth").to_numpy()
            _, first, each, sequence, offset = plan[np.searchsorted(keys, (length << 44) + nth, side="right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
                + [pa.array(sequence + (nth - first) // each), pa.array(offset + (nth - first) % each * length)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Tokenize documents, end each with ``end_id`` and place them in sequences of ``capacity`` tokens.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    ``tokenizer_file`` is a word-level tokenizer that the driver can read.
    Only documents longer than ``capacity`` are cut.  Returns one row per piece:
    ``doc_id``, ``piece`` from 0, ``start`` (the document's tokens before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset`` within the sequence, without gaps.  A null or
    empty text is a document of one token.  Every row is packed, repeated ids
    and null ids too.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    pieces = materialize(cut_pieces(docs, tokenizer, end_id, capacity))
    counts = pieces.groupBy("part", "length").agg((F.max("nth") + 1).alias("count"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    placed = pieces.join(starts, ["part", "length"]).withColumn("nth", F.col("nth") + F.col("before")).drop("part", "before")
    return placed.mapInArrow(_place(plan_sequences(totals, capacity)),
                             "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
