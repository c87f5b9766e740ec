"""Benchmark passages, spelling variants and periodic runs against brute force, on made-up words."""

import random
import re
from collections import Counter, defaultdict
from itertools import islice, permutations

import numpy as np
import pyarrow as pa
import pytest

from bookwise.llm.benchmark_overlap import benchmark_overlap
from bookwise.llm.periodic import periodic_runs
from bookwise.llm.spelling import meet, spelling_variants


def jumble(r, n, words):
    return " ".join(r.choices(words, k=n))


def test_benchmark_passages_as_by_brute_force(spark, docs):
    r = random.Random(11)
    alphabet = ["A", "b", "é", "d!", "7", "x-y"]
    long = jumble(r, 30_000, [*alphabet, *"cdefghij"])
    items = [jumble(r, r.choice([0, 3, 6, 7, 9, 10, 12, 15]), alphabet) for _ in range(50)]
    items += [None, "", " - ", "Only", items[0], items[1], " ".join(long.split()[20_000:20_040])]
    texts = [jumble(r, r.randint(0, 250), alphabet) for _ in range(60)] + [None, "", "only", "?!", long, long]

    def split(text):
        return re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    known = defaultdict(set)
    for i, text in enumerate(items):
        w = split(text)
        for k in range(max(0, len(w) - 9) or bool(w)):
            known[tuple(w[k:k + 10])].add(i)
    want = []
    for i, text in enumerate(texts):
        w, hit, held = split(text), set(), set()
        for size in {len(k) for k in known}:
            for k in range(len(w) - size + 1):
                found = known.get(tuple(w[k:k + size]), ())
                held.update(found)
                hit.update(range(k, k + size) if found else ())
        want.append((i, len(w), sorted(hit), sorted(held)))

    table = docs(texts, row=texts, start=texts, passage=texts)  # names that the search uses itself
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string").selectExpr("*", "text AS mark")
    for bits in (26, 6):  # a full bit table lets everything through to the comparison
        got = benchmark_overlap(table.union(table), bench, bits=bits).collect()
        flat = sorted((g.doc_id, g.n_words, [w for s in g.spans for w in range(s.start, s.end)], g.item_ids) for g in got)
        assert flat == sorted(want + want)
    assert all(a.end < b.start for g in got for a, b in zip(g.spans, g.spans[1:]))
    assert benchmark_overlap(docs([]), bench).count() == 0
    assert [g.spans for g in benchmark_overlap(docs(["b"]), bench.limit(0)).collect()] == [[]]


def test_spelling_variants_as_by_brute_force(docs):
    r = random.Random(12)
    stems = ["anagram", "nagaram", "señorita", "élite", "elite", "aaaaaa", "z" * 3_000, *("".join(r.choices("abcé", k=r.randint(4, 7))) for _ in range(150))]
    texts = [None, "", "42 --"]
    for stem in stems:
        for _ in range(4):
            k = r.randrange(len(stem))
            edited = r.choice([stem[:k] + stem[k + 1:], stem[:k] + r.choice("abé") + stem[k:], stem[:k] + r.choice("abcÉ") + stem[k + 1:]])
            texts += [f"{edited}, {stem.upper() if stem.isascii() else stem}!"] * r.randint(1, 4)
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a != b and len(b) - len(a) <= 1 and a[k + (len(a) == len(b)):] == b[k + 1:]

    around = {w: sorted((v for v in counts if near(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: near_[0] if near_ and counts[near_[0]] >= 2 * counts[w] else None for w, near_ in around.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    got = spelling_variants(docs(texts, word=texts, n=texts)).collect()
    assert {g.word: (g.form, g.root, g.n, g.n_near, g.form_n) for g in got} == {
        w: (form[w], root(w), n, len(around[w]), counts.get(form[w])) for w, n in counts.items()}
    assert len(got) == len(counts) and any(form[f] for f in form.values() if f)
    assert spelling_variants(docs([])).count() == 0


def test_spelling_search_sends_pairs_on_in_bounded_batches():
    words = ["".join(p) for p in islice(permutations("bookwise"), 1_500)]  # all have the same letters
    n, same = len(words), np.zeros(len(words), dtype=np.int32)
    branch = pa.RecordBatch.from_pydict({"branch": same.astype(np.int64), "spent": same - 1, "word": words, "n": same.astype(np.int64),
                                         "chunk": same, "tile_a": same, "tile_b": same})
    sizes = [found.num_rows for found in meet([branch])]
    assert sum(sizes) == n * (n - 1) // 2 and max(sizes) <= 100_000


def runs_of(w, repeats=4, shortest=6):
    found = []
    for q in range(1, len(w) // repeats + 1):
        k = 0
        while k + q < len(w):
            end = k
            while end + q < len(w) and w[end] == w[end + q]:
                end += 1
            size = end + q - k
            smaller = any(w[k:end + q - p] == w[k + p:end + q] for p in range(1, q))
            if size >= max(shortest, repeats * q) and not smaller:
                found.append((k, size, q))
            k = end + 1
    return sorted(found, key=lambda f: (f[0], f[2]))


def test_periodic_runs_as_by_brute_force(docs):
    r = random.Random(13)
    texts = [None, "", " \t", "a a\x0ba  a a\na", "a\x1fa a\xa0a"]
    for _ in range(300):
        w = r.choices("ab" if r.random() < .5 else "abcd", k=r.randint(1, 70))
        start, period = r.randrange(len(w)), r.randint(1, 20)
        texts.append(" ".join(w[:start] + (w[start:start + period] * len(w))[:len(w) - start]))
    texts += [jumble(r, 900, [str(k) for k in range(500)]) + " once more" * 40_000] * 2
    table = docs(texts, runs=texts, n_words=texts)
    for g in periodic_runs(table).collect():
        w = re.findall(r"[^ \t-\r]+", texts[g.doc_id] or "")
        found = [tuple(run) for run in g.runs]
        assert g.n_words == len(w)
        assert found == (runs_of(w) if len(w) < 1_000 else [(900, 80_000, 2)])
        gone = {k for start, size, q in found for k in range(start + q, start + size)}
        assert g.collapsed == " ".join(x for k, x in enumerate(w) if k not in gone)
    assert periodic_runs(table.union(table)).count() == 2 * len(texts)
    assert periodic_runs(docs([])).count() == 0
    with pytest.raises(ValueError):
        periodic_runs(table, repeats=2)
