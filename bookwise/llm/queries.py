"""Each operator applied to the corpus tables of a source folder.

Every function takes ``(spark, source_dir)`` and reads
``documents``, ``embeddings``, ``labels`` or ``benchmark`` there, whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwise.llm.benchmark_overlap import benchmark_overlap
from bookwise.llm.embedding_dedup import link_near_vectors
from bookwise.llm.importance import resample
from bookwise.llm.licenses import scan_licenses
from bookwise.llm.mixing import mix_documents
from bookwise.llm.nearest import nearest_vectors
from bookwise.llm.packing import pack_documents
from bookwise.llm.secrets import scan_secrets
from bookwise.llm.simhash import near_duplicates
from bookwise.llm.suffix_dedup import remove_repeated_passages
from bookwise.sources.tables import read_table


def tokenizer_file() -> str:
    """The word tokenizer in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_labels(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Ids of documents labelled good and of those labelled bad."""
    labels = read_table(spark, source_dir, "labels", ["doc_id", "quality"])
    return labels.where("quality = 1").select("doc_id"), labels.where("quality = 0").select("doc_id")


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known licences and notices in each document."""
    return scan_licenses(read_table(spark, source_dir, "documents", ["doc_id", "text"]))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier ones."""
    return remove_repeated_passages(read_table(spark, source_dir, "documents", ["doc_id", "text"])).drop("kept")


def nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth."""
    vectors = read_table(spark, source_dir, "embeddings", ["vec_id", "embedding"])
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def quality_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that read like those labelled good, with their log importance weight."""
    docs = read_table(spark, source_dir, "documents", ["doc_id", "text"])
    return resample(docs, *quality_labels(spark, source_dir)).select("row.doc_id", "log_weight")


def near_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.9."""
    return link_near_vectors(read_table(spark, source_dir, "embeddings", ["vec_id", "embedding"]))


def near_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word shingles differ in at most 4 bits."""
    return near_duplicates(read_table(spark, source_dir, "documents", ["doc_id", "text"]), shingle=4, distance=4)


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in each document, by place, length and digest, not in the clear."""
    found = scan_secrets(read_table(spark, source_dir, "documents", ["doc_id", "text", "source"]))
    return found.select("doc_id", "start", F.length("secret").alias("length"), F.sha2("secret", 256).alias("secret_sha256"), "probability")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, source_dir, "documents", ["doc_id", "text"]), tokenizer_file())


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents drawn so that small sources, languages and topics gain weight."""
    docs = read_table(spark, source_dir, "documents", ["doc_id", "text", "lang", "source"])
    return mix_documents(docs).select("row.doc_id", "row.source", "row.lang", "probability")


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents with passages of ten words from the benchmark, how many of their words these cover, and of which items."""
    found = benchmark_overlap(read_table(spark, source_dir, "documents", ["doc_id", "text"]),
                              read_table(spark, source_dir, "benchmark", ["item_id", "text"]))
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s.end - s.start)
    names = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", covered.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
