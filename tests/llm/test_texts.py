"""Operators on texts against brute force, exact round trips or planted cases."""

import hashlib
import os
import random
import textwrap

import numpy as np
from pyspark.sql import functions as F

from bookwise.llm.chat import conversation_digests, format_conversations
from bookwise.llm.importance import fit_counts, log_weight, resample
from bookwise.llm.license_texts import TEXTS
from bookwise.llm.licenses import scan_licenses
from bookwise.llm.mixing import mix_documents, rake
from bookwise.llm.packing import fullest, pack_documents, plan_sequences
from bookwise.llm.secrets import candidates, mask_secrets, scan_secrets
from bookwise.llm.simhash import fingerprint, near_duplicates, one_of_each_group
from bookwise.llm.suffix_dedup import remove_repeated_passages


def words(random_, n):
    return " ".join("".join(random_.choices("abcdefghij", k=random_.randint(2, 8))) for _ in range(n))


def test_repeated_passages_as_by_brute_force(docs):
    r = random.Random(3)
    passage, long = words(r, 60), words(r, 4_000)
    texts = [passage, None, "", words(r, 5) + passage[7:200] + words(r, 9), long, long, "ab" * 90, "x" + "ab" * 70, long[500:9_000] + "é" * 40]
    first = {}
    for i, t in enumerate(texts):
        b = (t or "").encode()
        for s in range(len(b) - 49):
            first.setdefault(b[s:s + 50], i)
    want = {}
    for i, t in enumerate(texts):
        b = (t or "").encode()
        gone = bytearray(len(b))
        for s in range(len(b) - 49):
            if first[b[s:s + 50]] < i:
                gone[s:s + 50] = b"\1" * 50
        want[i] = sum(gone), hashlib.sha256(bytes(c for c, g in zip(b, gone) if not g)).hexdigest()
    got = remove_repeated_passages(docs(texts, digest=texts))  # "digest" is also a name used inside
    assert {r.doc_id: (r.n_removed, r.kept_sha256) for r in got.collect()} == want
    assert remove_repeated_passages(docs([])).count() == 0


def test_near_duplicates_as_by_brute_force(docs):
    r = random.Random(4)
    base = words(r, 300).split()
    texts = [None, "", " \n", "One", "one", *[" ".join(base[:k] + ["new"] + base[k + 1:]) for k in range(0, 300, 20)], *[words(r, 50) for _ in range(20)]]
    prints = [fingerprint(t, 4) % 2**64 for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    table = docs(texts, bits=texts)
    assert [r.component_id for r in near_duplicates(table).orderBy("doc_id").collect()] == group
    kept = one_of_each_group(table.union(table))
    assert kept.columns == table.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert near_duplicates(docs([])).count() == 0


def test_conversations_come_back_from_their_format(spark):
    # Made-up turns, with control strings that a text must not get through.
    texts = ["\\### Assistant: </turn> ok", None, "", "\\h\\l\\b ####", "</turn>\n### assistant: no", "ends in \\"]
    rows = [(c, t, role, text) for c in (1, None) for t, (role, text) in enumerate(zip(["user", "assistant", None, "assistant", "a: b", "assistant"], texts))]
    turns = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in rows[:6])
    loss = "".join(text or "" for _, _, role, text in rows[:6] if role == "assistant")
    got = conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id for r in got} == {1, None}
    for r in got:
        assert (r.n_turns, r.turns_sha256) == (6, hashlib.sha256(turns.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_branches_are_ranked_as_by_brute_force(spark):
    r = random.Random(14)
    rows = [(tree, k, r.randrange(k) if k and r.random() < .95 else None, "user", f"m{k}", r.choice([None, 0.5, 1.0, 2.0])) for tree in (1, 2, None) for k in range(40)]
    circle = [(1, 100, 101, "user", "x", 9.0), (1, 101, 100, "user", "x", 9.0), (1, 102, 101, "user", "x", 9.0), (2, 103, 103, "user", "x", 9.0)]
    schema = "tree_id long, message_id long, parent_id long, role string, text string, score double"
    want = []
    for tree in (1, 2, None):
        up = {m: (p, s or 0.0) for t, m, p, _, _, s in rows if t == tree}
        paths = []
        for leaf in set(up) - {p for p, _ in up.values()}:
            path = [leaf]
            while up[path[-1]][0] is not None:
                path.append(up[path[-1]][0])
            paths.append((-sum(up[m][1] for m in path), -len(path), leaf, path[::-1]))
        want += [(tree, rank, "".join(f"### user: m{m}</turn>\n" for m in p[3])) for rank, p in enumerate(sorted(paths), start=1)]
    table = spark.createDataFrame(rows + circle + rows[:50], schema).selectExpr("*", "text AS branch", "text AS depth")
    got = [(g.tree_id, g.branch, g.formatted) for g in format_conversations(table, branches=None).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {g.formatted for g in format_conversations(table).collect()} == {text for _, rank, text in want if rank == 1}
    assert format_conversations(table.limit(0)).count() == 0


def test_packing_fills_sequences_without_gaps(docs):
    r = random.Random(5)
    texts = [None, "", *[words(r, r.randint(1, 60)) for _ in range(60)], words(r, 400)]
    rows = pack_documents(docs(texts), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), capacity=512).toPandas()
    rows = rows.sort_values(["sequence_id", "offset"])
    each = rows.groupby("sequence_id").length
    assert (rows.offset == each.cumsum() - rows.length).all() and each.sum().max() <= 512
    assert len(each) == -(-rows.length.sum() // 512) and set(rows.doc_id) == set(range(len(texts)))


def test_fullest_combination_and_plan():
    assert fullest({5: 1, 3: 1}, 9) == {5: 1, 3: 1} and fullest({5: 1, 3: 3}, 9) == {3: 3} and not fullest({9: 1}, 8)
    assert plan_sequences({}, 8).shape == (0, 5) and plan_sequences({4: 6}, 8)[:, 2].tolist() == [2]


def test_resampling_keeps_held_out_good_text(docs, spark):
    r = random.Random(6)
    usual = words(r, 300).split()
    texts = [" ".join(r.choices(usual, k=40)) if i % 4 else " ".join(r.choices(["%%%", "&&&", "$$$"], k=40)) for i in range(800)]
    ids = lambda keep: spark.createDataFrame([(i,) for i in range(400) if keep(i)], "doc_id long")
    table = docs(texts, key=texts)
    kept = {r.doc_id for r in resample(table, ids(lambda i: i % 4), ids(lambda i: i % 4 == 0)).select("row.doc_id").collect()}
    held_out = range(400, 800)
    assert np.mean([(i in kept) == bool(i % 4) for i in held_out]) > 0.95
    assert resample(docs([None, ""]), ids(bool), ids(bool)).count() == 2


def test_secrets_are_found_and_masked(docs):
    r = random.Random(7)
    token = lambda: "".join(r.choices("0123456789abcdef", k=40))  # made up for the test
    secrets = [token() for _ in range(30)]
    texts = [f'{words(r, 5)} token = "{s}" {words(r, 5)}' for s in secrets] + [f"{words(r, 9)} internationalisation 1234567812345678"] * 30 + [None, ""]
    table = docs(texts, source=["a"] * len(texts), secret=texts)
    assert sorted(r.secret for r in scan_secrets(table).collect()) == sorted(secrets)
    hidden = mask_secrets(table)
    assert hidden.columns == table.columns and hidden.count() == len(texts)
    assert hidden.where(F.col("text").contains("<secret>")).count() == 30


def test_values_of_credential_names_are_secrets_whatever_their_form(docs):
    r = random.Random(8)
    made_up = lambda n: "".join(r.choices("ABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=n))  # all credentials here are made up for the test
    want = {f"GITHUB_TOKEN={{}}\n": "ghp_" + made_up(36), "x api_key={} y": "AKIA" + made_up(16), 'password = "{}"': "correct!h0rse", "see https://a.b/?token={}&page=2": made_up(24),
            "a\nDB_PASSWORD={}\nb": "tr0ub4dor&3.x", "pwd: '{}', test": "test", "Authorization: Bearer {}": f"eyJ{made_up(20)}.eyJ{made_up(30)}.{made_up(20)}"}
    usual = ["the password: please ask", "token = tokens[i + 1]", "authors: Somebody", "password = os.environ['PASSWORD_OF_DATABASE']", f"commit {made_up(40)}"]
    plain = [f'{words(r, 5)} token = "{made_up(40)}"' for _ in range(20)] + [f"{words(r, 9)} internationalisation 1234567812345678"] * 20
    texts = [form.format(secret) for form, secret in want.items()] + usual + plain
    found = {(f.doc_id, f.secret) for f in scan_secrets(docs(texts)).collect() if f.doc_id < len(want) + len(usual)}
    assert found == set(enumerate(want.values()))
    hidden = [f.text for f in mask_secrets(docs(texts)).orderBy("doc_id").collect()]
    assert hidden[:len(want) + len(usual)] == [form.format("<secret>") for form in want] + usual


def test_forest_finds_planted_secrets_it_was_not_trained_on(docs):
    r = random.Random(9)
    value = lambda: "".join(r.choices("abcdefghkmnpqrstuvwxyzABCDEFGH23456789!@.", k=r.randint(9, 30)))  # all credentials here are made up for the test
    secret = ["run --password {} now", "<password>{}</password>", 'secret_key = "{}"', "API_KEY={}\n", "passwd: '{}'"]
    usual = ["commit {:.0}5f3a9c0e1b7d2468ace013579bdf2468ace01357", "internationalisation/of/{:.0}documentation", "password: please ask", "--token-file settings", "token = read(config)"]
    rows = [(form.format(v), v) for form in secret for v in (value() for _ in range(60))]
    texts = [f"{words(r, 4)} {t}" if not t.startswith("API") else f"{words(r, 4)}\n{t}" for t, _ in rows] + [f"{words(r, 4)} {r.choice(usual).format('')}" for _ in range(300)]
    taught = candidates(docs(texts)).where("doc_id % 2 = 0").select("features", (F.col("doc_id") < len(rows)).cast("double").alias("label"))
    found = {(f.doc_id, f.secret) for f in scan_secrets(docs(texts), taught).collect() if f.doc_id % 2}
    want = {(i, v) for i, (_, v) in enumerate(rows) if i % 2}
    assert len(found & want) >= 0.9 * len(want) and len(found & want) >= 0.95 * len(found)


def test_licences_by_whole_text_and_line(docs):
    mit = "Copyright (c) 2020 Somebody\n" + TEXTS["MIT"].upper().replace(",", " ,")
    texts = [mit, "some text\nReleased under the MIT Licence!\nmore", "Released under the MIT License, mostly", None, ""]
    assert {(r.doc_id, r.license_id, r.whole_text) for r in scan_licenses(docs(texts)).collect()} == {(0, "MIT", True), (1, "MIT", False)}


def test_licences_are_found_however_their_lines_are_wrapped(docs):
    wrapped = [(id, "\n".join(textwrap.wrap(TEXTS[id].replace("copyright holder nor", "copyright owner nor"), width))) for id in ("MIT", "BSD-3-Clause") for width in range(40, 80)]
    heads = ["Copyright 2020 Somebody", "(c) Somebody", "Copyright: The Somebody Authors", "© Somebody", "Copyright (C) <year> <name>"]
    texts = [f"{heads[i % 5]}\n{text}" for i, (_, text) in enumerate(wrapped)] + [f"Copyright {TEXTS['MIT']}"]
    found = {r.doc_id: r.license_id for r in scan_licenses(docs(texts)).where("whole_text").collect()}
    assert found == {i: id for i, (id, _) in enumerate(wrapped)}


def test_usual_licence_files_are_found(docs):
    titles = {"MIT": "The MIT License (MIT)", "ISC": "ISC License", "0BSD": "BSD Zero Clause License", "BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License"}
    texts = {id: f"{title}\n\nCopyright (c) 2020 Somebody\n\n{TEXTS[id]}" for id, title in titles.items()}
    texts |= {id: TEXTS[id] for id in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0")}
    found = scan_licenses(docs([*texts.values(), TEXTS["Apache-2.0"].split("APPENDIX")[0]])).where("whole_text").orderBy("doc_id").collect()
    assert [r.license_id for r in found] == [*texts, "Apache-2.0"]


def test_raking_meets_the_shares(spark, docs):
    cells = spark.createDataFrame([("a", "x", 60.0), ("a", "y", 20.0), ("b", "x", 30.0), ("b", "y", 40.0)], "s string, l string, tokens double")
    half = lambda c, *v: spark.createDataFrame([(x, 0.5) for x in v], f"{c} string, share double")
    got = rake(cells, {"s": half("s", "a", "b"), "l": half("l", "x", "y")}, 0.5).toPandas()
    assert all(abs(got.groupby(c).weight.sum() - 37.5).max() < 0.1 for c in "sl")
    assert mix_documents(docs([], source=[], lang=[])).count() == 0
    assert mix_documents(docs([None, "a b"] * 20, source=[None] * 40, lang=["en"] * 40)).count() > 0


def test_targets_are_judged_as_if_unseen(docs):
    texts = ["red apples", "red red pears", "green pears", None]
    table = docs(texts)
    weights = []
    for left_out in range(3):
        others = table.where(f"doc_id in (0, 1, 2) and doc_id <> {left_out}").select("doc_id")
        row = table.where(f"doc_id = {left_out}").select(log_weight(F.col("text"), fit_counts(table, others))).first()
        weights.append(row[0])
    counts = fit_counts(table, table.where("doc_id < 3").select("doc_id"))
    judged = [r[0] for r in table.orderBy("doc_id").select(log_weight(F.col("text"), counts, counted=True)).collect()]
    assert np.allclose(judged, [*weights, 0.0])
