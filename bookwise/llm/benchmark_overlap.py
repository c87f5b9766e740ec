"""Find documents that hold passages of benchmark items, by winnowing.

Texts are compared by sequences of ``gram`` words.  Of each window of such
sequences only the one with the smallest hash is kept, so a passage of
``window`` words that two texts share always leaves a common fingerprint,
though most sequences are never looked up.  A hit is extended to all places of
a shared passage around it, and these are compared word by word.

The fingerprints of all items are marked in a bit table of fixed size, which
goes to every task.  It only spares the join the texts that can't match: what it
lets through by chance is sorted out by the comparison of words.  So neither
the broadcast nor a task grows with the benchmark or with the documents, and of
the documents only the passages around hits are moved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookwise.llm.blocks import mix, sized_slices
from bookwise.llm.words import Words
from bookwise.sources.storage import materialize

BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((BYTES >= ord("A")) & (BYTES <= ord("Z")), BYTES + 32, BYTES).astype(np.uint8)
# Words are made of digits, letters and all characters beyond ASCII.
INSIDE = ((BYTES >= ord("0")) & (BYTES <= ord("9"))) | ((LOWER >= ord("a")) & (LOWER <= ord("z"))) | (BYTES >= 128)
NONE = np.uint64(2**64 - 1)


def word_hashes(words: Words) -> np.ndarray:
    coded = words.array().dictionary_encode()
    known = np.fromiter((xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()), dtype=np.uint64)
    return known[coded.indices.to_numpy()]


def sequence_hashes(hashes: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each place on."""
    total = np.full(len(places), size, dtype=np.uint64)
    for k in range(size):
        total = mix(total, hashes[places + k])
    return total


def winnow(hashes: np.ndarray, ends: np.ndarray, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the sequences of ``gram`` words that are the smallest of some ``window`` in a row.

    ``ends`` is the end of the text that each word belongs to.
    """
    places = np.arange(len(hashes))
    whole = places + gram <= ends
    sequences = np.full(len(hashes), NONE)
    sequences[whole] = sequence_hashes(hashes, places[whole], gram)
    padded = np.concatenate([np.full(window - 1, NONE), sequences, np.full(window - 1, NONE)])
    least = np.lib.stride_tricks.sliding_window_view(padded, window).min(axis=1)
    chosen = whole & (np.lib.stride_tricks.sliding_window_view(least, window).max(axis=1) == sequences)
    return places[chosen], sequences[chosen]


def parts(size: int, gram: int) -> tuple[int, int]:
    """Words in a fingerprint and fingerprints in a window, for passages of ``size`` words."""
    return min(gram, size), size - min(gram, size) + 1


def item_passages(items: DataFrame, window: int, gram: int, bits: int) -> DataFrame:
    """Each item's passages, with their length, and the marks that their fingerprints set."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_slices(batches, "text", 1 << 20):
            words = Words(batch.column("text"), INSIDE, LOWER)
            hashes, texts = word_hashes(words), words.array().to_pylist()
            sizes = np.minimum(np.diff(words.rows), window)
            row = words.row_of_each()
            ends = words.rows[1:][row]
            starts = np.flatnonzero(np.arange(len(row)) + sizes[row] <= ends)
            passages = [b" ".join(texts[s:s + n]).decode() for s, n in zip(starts.tolist(), sizes[row[starts]].tolist())]
            marks = np.zeros((len(texts), 2), dtype=np.int64) - 1  # of a fingerprint and of the passage that start here
            for size in np.unique(sizes[sizes > 0]).tolist():
                mine = sizes[row] == size
                at, found = winnow(hashes, ends, *parts(size, gram))
                marks[at[mine[at]], 0] = slots(found[mine[at]], size, bits)
                own = starts[mine[starts]]
                marks[own, 1] = slots(sequence_hashes(hashes, own, size), size, bits)
            # Fingerprints may start where no passage does, near an item's end.
            text = np.full(len(texts), None, dtype=object)
            text[starts] = passages
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(row)), pa.array(sizes[row].astype(np.int32)), pa.array(text, pa.string()),
                 pa.array(marks[:, 0]), pa.array(marks[:, 1])], names=["item_id", "size", "passage", "mark", "passage_mark"])

    id_type = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"item_id {id_type}, size int, passage string, mark long, passage_mark long")


def slots(hashes: np.ndarray, size: int, bits: int) -> np.ndarray:
    """The bit that stands for each hash among passages of one length."""
    return (mix(hashes, np.uint64(size)) >> np.uint64(64 - bits)).astype(np.int64)


def bit_table(passages: DataFrame, bits: int) -> np.ndarray:
    """All marks in a table of 2 ** ``bits`` bits."""
    marks = passages.select(F.explode(F.array("mark", "passage_mark")).alias("mark")).where("mark >= 0")
    filled = marks.groupBy(F.shiftright("mark", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(mark & 63 as int))")).alias("flags")).toArrow()  # at most 2 ** (bits - 6) rows
    table = np.zeros(1 << max(0, bits - 6), dtype=np.uint64)
    table[filled["at"].to_numpy()] = filled["flags"].to_numpy().view(np.uint64)
    return table


def likely_passages(sizes: list[int], gram: int, bits: int, table) -> Callable:
    """Count the words of each text and cut out the stretches whose passages are all marked."""
    def marked(found: np.ndarray) -> np.ndarray:
        return (table.value[found >> 6] >> (found & 63).astype(np.uint64)) & np.uint64(1) == 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_slices(batches, "text"):
            words = Words(batch.column("text"), INSIDE, LOWER)
            hashes, letters = word_hashes(words), words.array()
            row = words.row_of_each()
            ends = words.rows[1:][row]
            stretches = []  # row, first word, size of its passages, text
            for size in sizes:
                count, span = parts(size, gram)
                at, found = winnow(hashes, ends, count, span)
                at = at[marked(slots(found, size, bits))]
                starts = np.unique(at[:, None] - np.arange(span))
                starts = starts[starts >= 0]
                starts = starts[starts + size <= ends[starts]]
                starts = starts[marked(slots(sequence_hashes(hashes, starts, size), size, bits))]
                runs = np.append(np.flatnonzero(np.diff(starts, prepend=-2) != 1), len(starts))
                for low, high in zip(runs[:-1], runs[1:]):
                    first, last = int(starts[low]), int(starts[high - 1])
                    while first <= last:  # a run of passages may cross into the next text
                        end = min(last, int(ends[first]) - size)
                        text = b" ".join(letters[first:end + size].to_pylist()).decode()
                        stretches.append((int(row[first]), first - int(words.rows[row[first]]), size, text))
                        first = end + 1
            stretches.sort()
            of_rows = np.searchsorted([s[0] for s in stretches], np.arange(batch.num_rows + 1)).astype(np.int32)
            found = pa.StructArray.from_arrays([pa.array([s[k] for s in stretches], t) for k, t in ((1, pa.int64()), (2, pa.int32()), (3, pa.string()))],
                                               names=["start", "size", "text"])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(words.rows)), pa.ListArray.from_arrays(pa.array(of_rows), found)],
                                             names=["doc_id", "n_words", "stretches"])
    return run


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 10, gram: int = 5, bits: int = 26) -> DataFrame:
    """The passages of benchmark items that each document holds.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored.  Words are runs of digits, letters and
    characters beyond ASCII, with A to Z in lower case.  A passage is any
    ``window`` words in a row of an item, or all words of a shorter one.
    Returns a row for each row of ``docs``, repeated ones too: ``doc_id``,
    ``n_words``, ``spans`` (array of ``start`` and ``end`` word of the maximal
    stretches that passages cover, from 0, ``end`` excluded) and ``item_ids``
    (array of all items with such a passage, in ascending order).  Both are
    empty where nothing is found.  Null texts have no words.

    ``bits`` sets the size of the bit table, 8 MB by default.  With far more
    than ten million passages in the benchmark more of the texts passes it, and
    the search slows down; the result stays the same.
    """
    passages = materialize(item_passages(items, window, gram, bits))
    sizes = sorted(r.size for r in passages.select("size").distinct().collect())  # at most ``window`` of them
    table = docs.sparkSession.sparkContext.broadcast(bit_table(passages, bits))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    read = materialize(
        docs.select("doc_id", F.col("text").cast("string").alias("text"))
        .mapInArrow(likely_passages(sizes, gram, bits, table), f"doc_id {id_type}, n_words long, stretches array<struct<start: long, size: int, text: string>>")
        .withColumn("row", F.monotonically_increasing_id()))

    # Passages of the same items form one class, so that a document names each set of items once.
    known = passages.where(F.col("passage").isNotNull()).select("item_id", "passage").distinct()
    item = F.xxhash64("item_id")
    known_class = known.groupBy("passage").agg(F.struct(F.count("*"), F.bit_xor(item), F.min(item), F.max(item)).alias("class"))
    members = known.join(known_class.groupBy("class").agg(F.min("passage").alias("passage")), "passage").select("class", "item_id")

    cut = read.select("row", F.explode("stretches").alias("s")).select("row", "s.start", "s.size", F.split("s.text", " ").alias("words"))
    places = F.transform(F.sequence(F.lit(0), F.size("words") - F.col("size")), lambda k: F.struct(
        (F.col("start") + k).alias("start"), F.array_join(F.slice("words", k + 1, F.col("size")), " ").alias("passage")))
    hits = materialize(cut.select("row", "size", F.explode(places).alias("p")).select("row", "p.start", (F.col("p.start") + F.col("size")).alias("end"), "p.passage")
                       .join(known_class, "passage").select("row", "start", "end", "class"))

    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    fresh = F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True))
    spans = (hits.withColumn("fresh", fresh).withColumn("span", F.count_if("fresh").over(upto))
             .groupBy("row", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
             .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")))
    held = (hits.select("row", "class").distinct().join(members, "class")
            .groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    return (read.join(spans, "row", "left").join(held, "row", "left").select(
        "doc_id", "n_words", F.coalesce("spans", F.array().cast("array<struct<start: long, end: long>>")).alias("spans"),
        F.coalesce("item_ids", F.array().cast(held.schema["item_ids"].dataType)).alias("item_ids")))
