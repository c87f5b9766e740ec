"""Grow the reservation dimension from the reservation feed, with keys that never change.

The feed arrives in ``load_seq`` order, and the first row of each reservation
decides.  Every micro-batch adds the reservations it is the first to bring as a
folder of its own, numbered on from the last key; a batch that is replayed after
a stop writes its folder again with the same keys.  Reservations whose first row
has no status are stored without a key, so that a later row can't bring them in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwise.operators.relational import assign_dense_keys
from bookwise.sources import storage
from bookwise.streaming import feed
from bookwise.streaming.fact_append import first_arrivals


def add_reservations(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Store the new reservations of one micro-batch."""
    spark = batch.sparkSession
    arrived = storage.materialize(first_arrivals(batch))
    last_key = 0
    if batch_id > 0 and storage.path_exists(spark, table_dir):
        before = spark.read.parquet(table_dir).where(F.col("batch") < batch_id)
        # Only what the batch brings is moved; of the dimension, the ids are read.
        known = before.join(arrived.select("id_reservation"), "id_reservation", "left_semi").select("id_reservation")
        arrived = arrived.join(known, "id_reservation", "left_anti")
        last_key = before.agg(F.max("reservation_sk")).first()[0] or 0
    named = assign_dense_keys(arrived.where("status IS NOT NULL"), "reservation_sk", ["load_seq", "id_reservation"], start=last_key + 1)
    nameless = arrived.where("status IS NULL").withColumn("reservation_sk", F.lit(None).cast("bigint"))
    named.unionByName(nameless).write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch={batch_id}")


def current_dimension(spark: SparkSession, table_dir: str) -> DataFrame:
    """The dimension as it stands: ``reservation_sk``, ``bk_reservation`` and ``status``."""
    return (spark.read.parquet(table_dir).where("reservation_sk IS NOT NULL")
            .select("reservation_sk", F.col("id_reservation").alias("bk_reservation"), "status"))


def run_stream(spark: SparkSession, feed_dir: str, table_dir: str, checkpoint: str, schema, files_per_batch: int = 1) -> None:
    """Take in every file now in the feed and stop; the next run goes on from ``checkpoint``."""
    (feed.reservation_stream(spark, feed_dir, schema, files_per_batch).writeStream
     .foreachBatch(lambda batch, batch_id: add_reservations(batch, batch_id, table_dir))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
