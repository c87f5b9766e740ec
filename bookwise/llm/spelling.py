"""Group spelling variants: words one letter apart, led by the more frequent one.

Words are arranged in a trie by how often each letter occurs in them: the first
level counts the first letter group, the next level the second, and so on.  One
inserted, deleted or replaced letter changes these counts by at most one too
many and one too few, so a search goes down the trie with a budget of one
surplus and one deficit and leaves each branch that would exceed it.  Words at
the leaves it reaches are verified by their edit distance.

The upper half of the levels deals the trie to tasks.  A word goes to the
branch of its own counts and, its surplus spent, to those with one letter less.
Two words within the budget meet in exactly one branch, where the search goes
on with what is left of their budgets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwise.llm.blocks import group_starts, mix, pair_tiles, whole_groups
from bookwise.sources.storage import materialize

WORD = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GROUPS = 32  # letters that agree in their last five bits are counted together: a to z stay apart
UPPER_LEVELS = 16
LEAF = 64  # words of a branch that are compared without going further down
BRANCH = 50_000  # words of a branch that a task holds at a time
HELD = 20_000  # words of smaller branches that it searches together
COMPARED = 50_000  # pairs of words that it compares, or sends on, at once


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and its number ``n`` in all of ``text``: runs of Latin letters with A to Z in lower case."""
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(WORD), 0)
    return texts.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def letter_counts(words: pa.Array) -> np.ndarray:
    """How often each letter group occurs in each word (one row a word)."""
    texts = words.to_pylist()
    letters = np.frombuffer("".join(texts).encode("latin-1"), dtype=np.uint8) % GROUPS
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    return np.bincount(row * GROUPS + letters, minlength=len(texts) * GROUPS).astype(np.int32).reshape(-1, GROUPS)


def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send each word to the branches where it may meet another; ``spent`` is the group that gave a letter, or -1."""
    for batch in batches:
        upper = letter_counts(batch.column("word"))[:, :UPPER_LEVELS].astype(np.uint64)
        word, group = np.nonzero(upper)
        word, group = np.append(np.arange(len(upper)), word), np.append(np.full(len(upper), -1), group)
        counts = upper[word]
        less = np.flatnonzero(group >= 0)
        counts[less, group[less]] -= np.uint64(1)
        branch = np.zeros(len(word), dtype=np.uint64)
        for level in range(UPPER_LEVELS):
            branch = mix(branch, counts[:, level])
        yield pa.RecordBatch.from_arrays(
            [pa.array(branch.view(np.int64)), pa.array(group.astype(np.int32)),
             *(batch.column(c).take(pa.array(word)) for c in ("word", "n"))], names=["branch", "spent", "word", "n"])


def search(tree: np.ndarray, asked: np.ndarray, surplus: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row of ``asked``, row of ``tree``) whose counts differ by at most ``surplus`` too many and one too few.

    The rows of ``tree`` are sorted, so the words below a node are neighbours.
    """
    def descend(low: int, high: int, level: int, who: np.ndarray, more: np.ndarray, less: np.ndarray):
        if high - low <= LEAF or level == tree.shape[1]:
            step = max(1, COMPARED // (high - low))
            for k in range(0, len(who), step):
                apart = asked[who[k:k + step], None, level:] - tree[None, low:high, level:]
                near = ((np.maximum(apart, 0).sum(axis=2) <= more[k:k + step, None])
                        & (np.maximum(-apart, 0).sum(axis=2) <= less[k:k + step, None]))
                query, node = np.nonzero(near)
                yield who[k:k + step][query], node + low
            return
        children = group_starts(tree[low:high, level])
        for first, last in zip(children[:-1] + low, children[1:] + low):
            apart = asked[who, level] - tree[first, level]
            more_left, less_left = more - np.maximum(apart, 0), less - np.maximum(-apart, 0)
            alive = (more_left >= 0) & (less_left >= 0)
            if alive.any():
                yield from descend(first, last, level + 1, who[alive], more_left[alive], less_left[alive])

    if len(tree) and len(asked):
        yield from descend(0, len(tree), 0, np.arange(len(asked)), surplus, np.ones(len(asked), dtype=np.int32))


def paired(columns: list[pa.Array], a: list[np.ndarray], b: list[np.ndarray]) -> pa.RecordBatch:
    """The words and their numbers in rows ``a`` beside those in rows ``b``."""
    rows = pa.array(np.concatenate(a)), pa.array(np.concatenate(b))
    return pa.RecordBatch.from_arrays([column.take(r) for r in rows for column in columns], names=["a", "a_n", "b", "b_n"])


def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of words whose letter counts stay within the budget."""
    for table in whole_groups(batches, ["branch", "tile_a", "tile_b"], HELD):
        branch, spent, tile_a, tile_b, chunk = (table[c].to_numpy() for c in ("branch", "spent", "tile_a", "tile_b", "chunk"))
        starts = group_starts(branch, tile_a, tile_b)
        several = np.flatnonzero(np.diff(starts) > 1)
        columns = [table[c].combine_chunks() for c in ("word", "n")]
        counts = letter_counts(columns[0])[:, UPPER_LEVELS:]
        left, right, held = [], [], 0
        for low, high in zip(starts[several].tolist(), starts[several + 1].tolist()):
            inner = low + np.flatnonzero(chunk[low:high] == tile_a[low])
            outer = low + np.flatnonzero(chunk[low:high] == tile_b[low])
            inner = inner[np.lexsort(counts[inner].T[::-1])]
            for query, node in search(counts[inner], counts[outer], 1 - (spent[outer] >= 0).astype(np.int32)):
                a, b = outer[query], inner[node]
                short = np.maximum(counts[b] - counts[a], 0).sum(axis=1) + (spent[b] >= 0)
                fits = (short <= 1) & ((spent[a] != spent[b]) | (spent[a] < 0))
                if tile_a[low] == tile_b[low]:
                    fits &= a < b  # both words asked
                left.append(a[fits])
                right.append(b[fits])
                held += len(left[-1])
                if held >= COMPARED:
                    yield paired(columns, left, right)
                    left, right, held = [], [], 0
        if held:
            yield paired(columns, left, right)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words (``a``, ``b`` with their ``a_n``, ``b_n``) exactly one edit apart, each pair once.

    ``words`` has distinct ``word`` values of Latin letters and their ``n``.
    """
    dealt = words.select("word", F.col("n").cast("long").alias("n")).mapInArrow(deal, "branch long, spent int, word string, n long")
    keys = ["branch", "tile_a", "tile_b"]
    tiles = pair_tiles(dealt, ["branch"], BRANCH, F.xxhash64("word"))
    pairs = (tiles.repartition(*keys).sortWithinPartitions(*keys)
             .mapInArrow(meet, "a string, a_n long, b string, b_n long"))
    return pairs.where(F.levenshtein("a", "b", 1) == 1)


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to its ``form``, that one's form, and so on; returns ``word`` and the last as ``root``.

    Each pass doubles the steps taken.  Forms must not lead in a circle.
    """
    reached = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        step = materialize(reached.join(onward, F.col("root") == F.col("_at"), "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")))
        reached = step.select("word", "root")
        if not step.where("moved").limit(1).count():
            return reached


def spelling_variants(texts: DataFrame, letters: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """Words with their more frequent spelling.

    ``texts`` needs a column ``text``; other columns are ignored, null and
    empty texts hold no words, and repeated rows count again.  Words are runs
    of Latin letters, A to Z in lower case, with at least ``letters`` letters
    and ``least`` occurrences.  Returns a row for each: ``word``, ``n``,
    ``n_near`` (words one edit away), ``form`` (the most frequent of these, the
    first in code-point order among equals, if it is at least ``ratio`` times
    as frequent; else null), ``form_n``, and ``root``, where following forms
    ends: the word itself if it has none.  ``ratio`` must be over 1.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its variant")
    words = materialize(word_counts(texts).where((F.length("word") >= letters) & (F.col("n") >= least)))
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                             F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))))
    best = (near_words(words).select(both.alias("_p")).groupBy("_p.word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("_p.near_n"), F.col("_p.near"))).alias("_best")))
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("_best.near").alias("_near"), (-F.col("_best.col1")).alias("_near_n"))
    leads = F.col("_near_n") >= ratio * F.col("n")
    found = materialize(found.select("word", "n", "n_near", F.when(leads, F.col("_near")).alias("form"), F.when(leads, F.col("_near_n")).alias("form_n")))
    roots = last_forms(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
