"""Find credentials in texts: a random forest picks them from candidates.

Candidates are all long tokens and all values given to a credential's name, be
it by a sign, as an option of a command or within a tag.

The forest looks at a candidate's length and alphabet, at how often its
characters change kind, at how much of it is made of dictionary words, at the
path of its document and at the words beside it.  It is trained from labelled
findings.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookwise.sources.storage import materialize

# 16 characters or more; "=" only pads the end, so that NAME=value is not one token.
CANDIDATE = re.compile(r"[A-Za-z0-9_+/-]{16,}={0,2}|[A-Za-z0-9_+/-]{15}=|[A-Za-z0-9_+/-]{14}==")
NEAR = 40  # characters beside a candidate that count as its surroundings
FINDINGS = "doc_id long, text_id long, start long, secret string, before string, after string, features array<double>"
MASK = "<secret>"

NAMES = (r"(?:token|secret|pass(?:w|phrase|code|key|_|\b)|pwd|(?:api|access|account|signing|encryption|master)[ _-]?key|private|credential"
         r"|auth(?!ors?\b)|bearer)")
CREDENTIAL = re.compile(f"(?i){NAMES}")
# A credential's name as a tag or as an option of a command, before its value.
TAGGED = re.compile(rf"(?i)(?:<[\w.:-]*{NAMES}[\w.-]*>|(?<![\w-])--?[\w-]*{NAMES}[\w-]*[ \t]+[\"']?)([^\s<>\"'-][^\s<>\"']*)")
# What may stand between a credential's name and the sign that assigns it, and the value: quoted, or up to a space or the next assignment.
NAMED = re.compile(rf"(?i){NAMES}[\w.-]*[\"'\])]*[ \t]*(?::[ \t]*\w*[ \t]*)?$")
VALUE = re.compile(r"""(?i)>?[ \t]*(?:(?:bearer|basic|token)[ \t]+)?"""
                   r"""(?:"((?:\\.|[^"\\\n])+)"|'((?:\\.|[^'\\\n])+)'|([^\s"'=](?:(?![,;&][\w.-]{1,40}[=:])\S)*))""")
OPENED = re.compile(rf"(?i)(?:<[\w.:-]*{NAMES}[\w.-]*>|(?<![\w-])--?[\w-]*{NAMES}[\w-]*[ \t]+)[\"']?$")
NAMED_END = re.compile(rf"(?i){NAMES}[\w.-]*[\"'\])]*\s*(?::\s*\w+\s*)?(?::=|=>|[=:])\s*(?:(?:bearer|basic|token)\s+)?[\"']?$")
EXPRESSION = re.compile(r"^[$<{%]|^[A-Za-z_]\w*(?:(?:\.|->|::)\w+)*[(\[]|^[A-Za-z_]+(?:(?:\.|->|::)[A-Za-z_]+)+$")
BENIGN = re.compile(r"(?i)(commit|sha-?\d+|md5|hash|checksum|digest|uuid|card|phone|isbn|example)")
FIXTURE = re.compile(r"(?i)(test|example|sample|fixture|mock|doc)")
PREFIX = re.compile(r"(AKIA|ASIA|gh[pousr]_|sk_live_|sk-|xox[abprs]-|AIza|glpat-|eyJ)")
# Frequent words and word parts of English, German, French and Spanish, for the share of a candidate that reads as words.
PARTS = re.compile("|".join(sorted(
    "the and ing tion ent ion her for tha nth int ere ate ver ter all ith hat est ers his ort ous com con pro ess ment able "
    "sch ich ein und der die cht den ung gen ten end heit keit lich ver ber eit auf mit nicht "
    "que les des est ent eau aux our eur ell oir ais leur pour dans ouv eux "
    "ado ada ción los las del por con ar er ir os as mente que una para".split(), key=lambda w: (-len(w), w))), re.IGNORECASE)


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def describe(token: str, before: str, after: str, path: str) -> list[float]:
    """The forest's features of one candidate."""
    size = len(token)
    kinds = [_kind(c) for c in token]
    counts = Counter(token)
    entropy = -sum(n / size * math.log2(n / size) for n in counts.values())
    return [
        float(size), entropy, len(counts) / size, *(kinds.count(k) / size for k in range(4)),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / size,
        sum(len(m) for m in PARTS.findall(token)) / size,
        float(set(token.lower()) <= set("0123456789abcdef")), float(PREFIX.match(token) is not None),
        float(CREDENTIAL.search(before) is not None), float(BENIGN.search(before) is not None),
        float(before.rstrip().endswith(("=", ":"))), float(before.rstrip("\"'").rstrip().endswith(("=", ":")) and before[-1:] in ("'", '"')),
        float(after[:1] in ("'", '"') and after != ""), float(FIXTURE.search(path) is not None),
        float(OPENED.search(before) is not None),
        float(after[:1] in ("", "\n")), float(after[:1] == " " and after[1:2].isalpha()), float(token.isalpha()), float(NAMED_END.search(before) is not None),
        float(EXPRESSION.search(token) is not None),
    ]


def _places(text: str) -> list[tuple[int, int]]:
    """Start and end of each candidate; one may lie within another."""
    found = {m.span() for m in CANDIDATE.finditer(text)}
    for sign in re.finditer("[=:]", text):
        value = NAMED.search(text[max(0, sign.start() - NEAR):sign.start()]) and VALUE.match(text, sign.end())
        if value:
            start, end = value.span(value.lastindex)
            if value.lastindex == 3:  # without quotes, the sentence or bracket around it may end here too
                end = start + len(text[start:end].rstrip("\"',;.)]}"))
            if start < end:
                found.add((start, end))
    found.update(m.span(1) for m in TAGGED.finditer(text))
    return sorted(found)


def _find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        ids = zip(batch.column("doc_id").to_pylist(), batch.column("text_id").to_pylist())
        for (doc_id, text_id), text, path in zip(ids, batch.column("text"), batch.column("path").to_pylist()):
            text = text.as_py() or ""
            for start, end in _places(text):
                token, before, after = text[start:end], text[max(0, start - NEAR):start], text[end:end + NEAR]
                rows.append((doc_id, text_id, start, token, before, after, describe(token, before, after, path or "")))
        if rows:
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.list_(pa.float64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             names=["doc_id", "text_id", "start", "secret", "before", "after", "features"])


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Every run of 16 or more token characters and every value of a credential's name, with its place, surroundings and features.

    ``text_id`` tells the texts of rows that repeat a ``doc_id`` apart.
    """
    where = F.col(path).cast("string") if path in docs.columns else F.lit("")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_id"), "text", where.alias("path"))
    return docs.mapInArrow(_find, FINDINGS)


def plain_label() -> Column:
    """1 for a finding that is a secret without doubt, 0 for one that is none, and null for the others.

    A random value assigned to a credential is one, and so is a token with an
    issuer's prefix, and a password in quotes or alone on its line, but not a
    placeholder, an expression or the next word of a sentence.  Other plain
    words and plain numbers are none, and neither is anything introduced as a checksum or an example.
    """
    secret, before, after = F.col("secret"), F.col("before"), F.col("after")
    sign = r"""["'\])]*\s*(:\s*\w+\s*)?(:=|=>|[=:])\s*((bearer|basic|token)\s+)?["']?$"""
    assigned = before.rlike(rf"(?i)(token|secret|passw|pwd|key)[\w-]*{sign}")
    credential = before.rlike(rf"(?i)(token|secret|credentials?|(api|access|private|signing|encryption|master)[ _-]?key){sign}")
    password = before.rlike(rf"(?i)(passw(or)?d|passphrase|pwd|(?<![a-z])pass){sign}")
    quoted = before.rlike("[\"']$") & after.rlike("^[\"']")
    alone = before.rlike(r"(^|\n)[ \t]*[\w.-]+(=|:[ \t]+)$") & after.rlike(r"^\s*(\n|$)")
    mixed = secret.rlike("[0-9]") & secret.rlike("[A-Za-z]")
    placeholder = secret.rlike(r"(?i)^([$<{%]|[*x.]+$|your|change|example|passw|pwd|token|secret|(null|none|nil|true|false|str|string|text|required|optional)$)")
    expression = ~quoted & secret.rlike(r"^[A-Za-z_]\w*((\.|->|::)\w+)*[(\[]|^[A-Za-z_]+((\.|->|::)[A-Za-z_]+)+$")
    prose = ~quoted & secret.rlike(r"^\p{L}+$") & after.rlike(r"^ \p{L}+([ .,;]|$)")
    value = ~placeholder & ~expression & ~secret.rlike(r"\s")
    opened = before.rlike(OPENED.pattern)
    long, issued = F.length(secret) >= 20, secret.rlike(f"^{PREFIX.pattern}")
    return (F.when(before.rlike(r"(?i)(checksum|commit|md5|sha-?256|example)\W*$"), 0.0)
            .when(mixed & long & (issued | (quoted & assigned)), 1.0)
            .when(value & mixed & (credential | opened) & (F.length(secret) >= 8), 1.0)
            .when(value & opened & before.rlike(">$") & after.rlike("^</"), 1.0)
            .when(value & password & (quoted | alone | (mixed & (F.length(secret) >= 6))), 1.0)
            .when((password | credential | opened) & (placeholder | expression | prose), 0.0)
            .when(~password & ~credential & ~opened & ~issued & (~secret.rlike("[0-9]") | ~secret.rlike("[A-Za-z]")), 0.0))


def plain_labels(found: DataFrame) -> DataFrame:
    """The findings that leave no doubt, with their ``label``."""
    return found.withColumn("label", plain_label()).where("label is not null")


def train_filter(labelled: DataFrame, most: int = 20_000, trees: int = 20) -> RandomForestClassificationModel | None:
    """Fit the forest to at most ``most`` labelled findings of each kind (``features``, ``label``).

    Those with the smallest hashes are used.  None if there is only one kind.
    """
    rows = labelled.select("features", F.col("label").cast("double").alias("label"))
    parts = [rows.where(F.col("label") == k).orderBy(F.xxhash64("features")).limit(most) for k in (0.0, 1.0)]
    rows = materialize(parts[0].union(parts[1]))
    if rows.select("label").distinct().count() < 2:
        return None
    # Every tree sees all rows, so that a form of which there are few findings is learnt too; the trees differ by their features.
    forest = RandomForestClassifier(numTrees=trees, maxDepth=16, seed=1, featuresCol="vector", labelCol="label", bootstrap=False,
                                    featureSubsetStrategy="onethird", maxBins=256)
    return forest.fit(rows.select(array_to_vector("features").alias("vector"), "label"))


def _judge(docs: DataFrame, labelled: DataFrame | None, least: float, path: str) -> DataFrame:
    """The accepted candidates, without those inside a longer accepted one."""
    found = materialize(candidates(docs, path))
    forest = train_filter(plain_labels(found) if labelled is None else labelled)
    if forest is None:
        judged = found.withColumn("chance", plain_label())
    else:
        judged = forest.transform(found.withColumn("vector", array_to_vector("features")))
        judged = judged.withColumn("chance", vector_to_array("probability")[1])
    kept = judged.where(F.col("chance") >= least).select(
        "doc_id", "text_id", "start", "secret", F.col("chance").alias("probability"), (F.col("start") + F.length("secret")).alias("end"))
    # Sorted by start, the longer first; equal places are rows that repeat a document, and all stay.
    longer = Window.partitionBy("doc_id", "text_id").orderBy(F.col("start") * 2**31 - F.col("end")).rangeBetween(Window.unboundedPreceding, -1)
    return kept.withColumn("reached", F.max("end").over(longer)).where("reached is null or reached < end").drop("reached")


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None, least: float = 0.5, path: str = "source") -> DataFrame:
    """The secrets in each document: ``doc_id``, ``start`` (characters before it), ``secret`` and ``probability``.

    ``docs`` needs ``doc_id`` and ``text``; the column ``path`` is used if it is
    there.  ``labelled`` has ``features`` (from ``candidates``) and ``label``;
    without it, the forest learns from the findings in ``docs`` that leave no
    doubt.  It judges all candidates.  If what it could learn from is of one kind
    only, the candidates labelled 1 are returned.  Null and empty texts hold no
    secret; rows that repeat a ``doc_id`` each give their own.
    """
    return _judge(docs, labelled, least, path).select("doc_id", "start", "secret", "probability")


def masked(text: Column, secrets: Column) -> Column:
    """A text with its ``secrets`` replaced by a mask.

    ``secrets`` is null or an array of ``start``, ``end`` and ``secret``, sorted.
    Long ones are masked wherever they are repeated, short ones only in their
    place, as they may also be usual words.
    """
    def hide(done: Column, s: Column) -> Column:
        plain = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        return F.struct(F.concat(done["text"], plain, F.lit(MASK)).alias("text"), F.greatest(done["at"], s["end"]).alias("at"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    in_place = F.aggregate(secrets, start, hide, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    repeated = F.array_sort(F.array_distinct(F.filter(secrets["secret"], lambda s: F.length(s) >= 16)), lambda a, b: F.length(b) - F.length(a))
    return F.coalesce(F.aggregate(repeated, in_place, lambda t, secret: F.replace(t, secret, F.lit(MASK))), text)


def mask_secrets(docs: DataFrame, labelled: DataFrame | None = None, path: str = "source") -> DataFrame:
    """``docs`` with all their rows and columns, and the secrets in ``text`` masked."""
    place = F.struct(F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end"), "secret")
    found = (_judge(docs, labelled, 0.5, path).groupBy(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text_id"))
             .agg(F.sort_array(F.collect_set(place)).alias("_secrets")))
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_text_id")), "left")
    return joined.select(*[masked(F.col("text"), F.col("_secrets")).alias("text") if c == "text" else F.col(c) for c in docs.columns])
