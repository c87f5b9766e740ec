"""Turn raw documents into training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, source_dir)``,
works on all that the step before it kept, and is written before the next one
reads it; all but the last return documents with their columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwise.llm.importance import resample
from bookwise.llm.mixing import mix_documents
from bookwise.llm.packing import pack_documents
from bookwise.llm.queries import quality_labels, tokenizer_file
from bookwise.llm.secrets import mask_secrets
from bookwise.llm.simhash import one_of_each_group
from bookwise.session import checkpoint_dir
from bookwise.sources.storage import warehouse_root
from bookwise.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that don't read like those labelled good."""
    return resample(docs, *quality_labels(spark, source_dir)).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs, shingle=4, distance=4)


def hide_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask credentials in the texts, and count the characters anew."""
    hidden = mask_secrets(docs)
    return hidden.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else hidden


def balance(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Draw documents so that small sources, languages and topics gain weight."""
    return mix_documents(docs).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place the documents in sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [("quality", keep_good_text), ("near copies", drop_near_copies), ("secrets", hide_secrets),
          ("mixture", balance), ("packing", pack)]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is a Parquet table in the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark, warehouse_root(spark, source_dir) + '/_checkpoints')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
