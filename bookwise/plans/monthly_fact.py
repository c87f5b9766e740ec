"""The reservation fact kept by reservation month; a load rewrites only the months it touches.

The table is an ordinary Parquet folder partitioned by ``reservation_month``.
A load first writes the merged rows of its months to a log below the table and
then swaps these partitions in.  If it is stopped in between, the next load
finds the log entry without its mark and finishes it, so no month is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwise.plans.warehouse import FACT_COLUMNS, FACT_KEYS, collapse_to_grain
from bookwise.sources import storage

MONTH = "reservation_month"


def _log(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/_loads"


def _swap_in(spark: SparkSession, table_dir: str) -> None:
    """Replace the months of the last logged load, unless that is done already."""
    entry = storage.current_snapshot(spark, _log(table_dir))
    if entry is None or storage.path_exists(spark, f"{entry}/_applied"):
        return
    (spark.read.parquet(entry).repartitionByRange(MONTH, "reservation_sk").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(table_dir))
    storage.mark(spark, f"{entry}/_applied")


def read_months(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored fact with ``reservation_month`` and ``last_load``."""
    rows = spark.read.parquet(table_dir)
    return rows.select(*FACT_COLUMNS, F.col(MONTH).cast("date").alias(MONTH), "last_load")


def merge_months(fact_rows: DataFrame, table_dir: str, load: int) -> None:
    """Merge fact rows into the table: one row for each ten-key combination, each measure its maximum.

    Only months that ``fact_rows`` has are read and written; ``load`` is noted
    on all their rows.  Merging the same rows again changes nothing.
    """
    spark = fact_rows.sparkSession
    _swap_in(spark, table_dir)
    month = F.trunc(F.to_date(F.col("reservation_date_fk").cast("string"), "yyyyMMdd"), "month")
    rows = storage.materialize(fact_rows.select(*FACT_COLUMNS, month.alias(MONTH)))
    touched = [r[0] for r in rows.select(MONTH).distinct().collect()]  # calendar months
    if not touched:
        return
    if storage.current_snapshot(spark, _log(table_dir)) is not None:
        rows = rows.unionByName(read_months(spark, table_dir).where(F.col(MONTH).isin(touched)).drop("last_load"))
    merged = collapse_to_grain(rows, keys=(*FACT_KEYS, MONTH))
    storage.write_table(merged.withColumn("last_load", F.lit(load)), _log(table_dir))
    _swap_in(spark, table_dir)
