"""Find texts that are a known licence or licence notice, word for word.

A text is brought to a canonical form (lower case, one spelling, no
punctuation, no copyright lines), and the digest of the whole form is looked up
among the digests of known licences.  Each document is looked up as a whole and
line by line, so a notice is found inside other text; similar texts are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwise.llm.license_texts import NAMES, NOTICES, TEXTS, copies

# Spellings that mean the same in a licence, after punctuation is gone.
SAME = {"licence": "license", "sub license": "sublicense", "non commercial": "noncommercial", "non infringement": "noninfringement",
        "authorisation": "authorization", "favour": "favor", "merchantibility": "merchantability", "copyright owner": "copyright holder",
        "https": "http", "under the ": "under ", "and or ": "or "}
# A statement goes on with a sign, a year, a blank to fill in or a holder's name; a licence's sentence that wraps before "copyright" doesn't.
_NO_NAME = ("notice|holder|owner|law|licen[sc]e|statement|interest|disclaimer|claim|act|treat(?:y|ie)|protection|material|work|permission|doctrine|"
            "ownership|patent|including|resulting|software|program|and|or|in|on|of|to|for|is|are|as|with|under|also|that|which|you|if|the|any|all|no")
COPYRIGHT = (r"^\W*(?:©|(?i:all rights reserved)|(?i:copyright\b|\(c\))[\s:,]*"
             rf"(?:(?i:\(c\)|©|copyright\b)|\d{{4}}|[\[<{{]|(?i:(?:by|the)\s+)*(?!(?i:(?:{_NO_NAME})s?\b))\p{{Lu}}))")


def usual_spelling(words: Column) -> Column:
    for spelling, usual in SAME.items():
        words = F.replace(words, F.lit(spelling), F.lit(usual))
    return words


def canonical(line: Column) -> Column:
    """One line in canonical form; empty for a copyright line or null."""
    words = usual_spelling(F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " ")))
    return F.when(line.rlike(COPYRIGHT), "").otherwise(F.coalesce(words, F.lit("")))


def canonical_lines(text: Column) -> Column:
    return F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), r"\r\n|[\r\n]"), canonical), lambda line: line != "")


def whole(lines: Column) -> Column:
    """The lines as one; expressions that a line break parted get their usual spelling too."""
    return usual_spelling(F.array_join(lines, " "))


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license_id`` and ``digest`` of every licence text and notice known; a few hundred rows."""
    rows = [(id, text) for id in TEXTS for text in copies(id)]
    rows += [(id, notice.format(the + name)) for id, names in NAMES.items() for name in names for notice in NOTICES for the in ("", "the ")]
    rows += [(id, f"SPDX-License-Identifier: {id}") for id in NAMES]
    texts = spark.createDataFrame(rows, "license_id string, text string")
    return texts.select("license_id", F.sha2(whole(canonical_lines(F.col("text"))), 256).alias("digest")).distinct()


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The known licences and notices in each document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``known`` has ``license_id`` and ``digest`` (of the canonical form) and
    defaults to ``known_licenses``.  Returns a row for each document and
    licence found: ``doc_id``, ``license_id``, ``whole_text`` (whether the
    document is nothing else) and ``n_lines`` that say it (0 if only the whole
    text does).  Null and empty texts have no licence; rows that repeat a
    ``doc_id`` are counted together.
    """
    known = F.broadcast(known_licenses(docs.sparkSession)) if known is None else known  # a list of fixed size
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    digests = F.transform("lines", lambda line: F.struct(F.sha2(line, 256).alias("digest"), F.lit(False).alias("whole_text")))
    text = F.array(F.struct(F.sha2(whole(F.col("lines")), 256).alias("digest"), F.lit(True).alias("whole_text")))
    each = lines.where(F.size("lines") > 0).select("doc_id", F.explode(F.concat(text, digests)).alias("_d")).select("doc_id", "_d.*")
    return (each.join(known, "digest").groupBy("doc_id", "license_id")
            .agg(F.max("whole_text").alias("whole_text"), F.count_if(~F.col("whole_text")).alias("n_lines")))
