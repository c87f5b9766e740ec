"""Quality reports over the source sheets and constraint checks over the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwise.operators import quality
from bookwise.plans.warehouse import FACT_KEYS, Warehouse
from bookwise.sources import storage
from bookwise.sources.tables import SOURCE_TABLES, Sources


def _tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    src = Sources(spark, source_dir)
    return {t: src.table(t) for t in SOURCE_TABLES}


def run_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completeness, uniqueness and date validity of every source table, with a 95% pass flag."""
    return quality.quality_report(_tables(spark, source_dir))


def run_missing_value_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing-value count and percent per column of every source table."""
    return quality.missing_report(_tables(spark, source_dir))


# Each dimension's surrogate and business key; dim_date's key is both.
DIM_KEYS = {
    "dim_date": ("date_id", "date_id"),
    "dim_beneficiary": ("SK_beneficiary", "id_beneficiary"),
    "dim_provider": ("sk_provider", "bk_provider"),
    "dim_category": ("category_id", "category_bkey"),
    "dim_service": ("service_key", "service_bkey"),
    "dim_event": ("event_sk", "bk_event"),
    "dim_reservation": ("reservation_sk", "bk_reservation"),
    "dim_evaluation": ("SK_evaluation", "id_evaluation"),
    "dim_complaint": ("id_complaint", "bk_complaint"),
    "dim_competitor": ("sk_competitor", "bk_competitor"),
}

# Fact key -> (dimension, its key column).
FACT_REFERENCES = {
    "reservation_sk": ("dim_reservation", "reservation_sk"), "service_key": ("dim_service", "service_key"),
    "event_sk": ("dim_event", "event_sk"), "sk_provider": ("dim_provider", "sk_provider"),
    "category_id": ("dim_category", "category_id"), "sk_evaluation": ("dim_evaluation", "SK_evaluation"),
    "sk_beneficiary": ("dim_beneficiary", "SK_beneficiary"), "id_complaint": ("dim_complaint", "id_complaint"),
    "reservation_date_fk": ("dim_date", "date_id"), "date_event_fk": ("dim_date", "date_id"),
}


def _as_rows(one_row: DataFrame, checks: list[tuple[str, str, str, str]]) -> DataFrame:
    """Turn one aggregated row into check rows: (table, column, kind, field of the count)."""
    structs = [F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.lit(k).alias("kind"),
                        F.col(field).cast("bigint").alias("violations")) for t, c, k, field in checks]
    return one_row.select(F.explode(F.array(*structs)).alias("_c")).select("_c.*")


def _duplicates(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Rows whose non-NULL value occurs more than once, as a one-row count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).agg(F.coalesce(F.sum("_n"), F.lit(0)).alias(alias)))


def check_constraints(dims: dict[str, DataFrame], fact: DataFrame, fact_name: str = "fact_reservations") -> DataFrame:
    """Violations of key, NOT NULL and foreign-key constraints, one row per check
    (checks without violations are listed with 0).

    Each table's NOT NULL checks share one aggregation; uniqueness is one
    grouped count per key column; foreign keys are anti joins against the
    distinct parent keys.
    """
    parts: list[DataFrame] = []
    for name, (sk, bk) in DIM_KEYS.items():
        df = dims[name]
        cols = [sk] if sk == bk else [sk, bk]
        nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)])
        parts.append(_as_rows(nulls, [(name, c, "not_null", f"_null_{i}") for i, c in enumerate(cols)]))
        for i, c in enumerate(cols):
            parts.append(_as_rows(_duplicates(df, c, "_dup"), [(name, c, "unique", "_dup")]))
    nulls = fact.agg(*[F.count_if(F.col(k).isNull()).alias(f"_null_{i}") for i, k in enumerate(FACT_KEYS)])
    parts.append(_as_rows(nulls, [(fact_name, k, "not_null", f"_null_{i}") for i, k in enumerate(FACT_KEYS)]))
    for key in FACT_KEYS:
        dim_name, dim_key = FACT_REFERENCES[key]
        parents = dims[dim_name].select(F.col(dim_key).alias("_pk")).distinct()
        orphans = (fact.where(F.col(key).isNotNull()).join(parents, F.col(key) == F.col("_pk"), "left_anti")
                   .agg(F.count(F.lit(1)).alias("_orphans")))
        parts.append(_as_rows(orphans, [(fact_name, key, "foreign_key", "_orphans")]))
    return reduce(DataFrame.unionByName, parts)


def run_check_warehouse_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse, then report its constraint violations as a table.

    Checks read the written tables, so each one is a short scan rather than a
    rebuild of the star schema.
    """
    wh = Warehouse.persisted(spark, source_dir)
    dims = {"dim_date": wh.dim_date(), "dim_beneficiary": wh.dim_beneficiary(),
            "dim_provider": wh.dim_provider(), "dim_category": wh.dim_category(),
            "dim_service": wh.dim_service(), "dim_event": wh.dim_event(),
            "dim_reservation": wh.dim_reservation(), "dim_evaluation": wh.dim_evaluation(),
            "dim_complaint": wh.dim_complaint(), "dim_competitor": wh.dim_competitor()}
    result = check_constraints(dims, wh.fact())
    path = storage.warehouse_root(spark, source_dir) + "/constraint_violations"
    return spark.read.parquet(storage.write_table(result, path))
