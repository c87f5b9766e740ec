"""Typed schemas of the staging and star tables, and an empty warehouse.

Staging tables are all text plus ``_ord``; the star schema carries BIGINT
surrogate keys, INT date keys and measures, and timestamps for parsed dates.
Constraints (keys, NOT NULL, foreign keys) are checked as data by
``plans.quality.check_constraints`` rather than enforced by storage.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from bookwise.sources import storage
from bookwise.sources.tables import SOURCE_COLUMNS


def staging_schema(sheet: str) -> StructType:
    cols = [c for c in SOURCE_COLUMNS[sheet] if c != "load_seq"]
    return StructType.fromDDL(", ".join(f"`{c}` STRING" for c in cols) + ", _ord BIGINT")


STAR_SCHEMAS: dict[str, str] = {
    "dim_date": "date_id INT, date DATE, month STRING, year INT, quarter INT, semester INT, day STRING",
    "dim_beneficiary": ("SK_beneficiary BIGINT, id_beneficiary BIGINT, first_name STRING, last_name STRING, "
                        "email STRING, phone STRING"),
    "dim_provider": ("sk_provider BIGINT, bk_provider BIGINT, name_provider STRING, service_type STRING, "
                     "email STRING, phone STRING, city STRING"),
    "dim_category": "category_id BIGINT, category_bkey BIGINT, category_name STRING, subcategory_name STRING",
    "dim_service": "service_key BIGINT, service_bkey BIGINT, title STRING, description STRING",
    "dim_event": "event_sk BIGINT, bk_event BIGINT, title STRING, event_date TIMESTAMP, type STRING",
    "dim_reservation": "reservation_sk BIGINT, bk_reservation BIGINT, status STRING",
    "dim_evaluation": "SK_evaluation BIGINT, id_evaluation BIGINT, comment STRING",
    "dim_complaint": "id_complaint BIGINT, bk_complaint BIGINT, subject STRING, description STRING, status STRING",
    "dim_competitor": ("sk_competitor BIGINT, bk_competitor STRING, brand_name STRING, top_features STRING, "
                       "brand_description STRING"),
    "dim_reviews": "reviews_sk BIGINT, bk_reviews STRING, username STRING, title STRING, description STRING",
    "dim_location": ("id_local BIGINT, Code_Postal STRING, Local STRING, Ville STRING, Adresse_Complete STRING, "
                     "Pays STRING"),
    "dim_saison": "sk_saison BIGINT, idSaison BIGINT, event_date TIMESTAMP, saison STRING, weather_description STRING",
    "fact_reservations": ("reservation_sk BIGINT, service_key BIGINT, event_sk BIGINT, sk_provider BIGINT, "
                          "category_id BIGINT, sk_evaluation BIGINT, sk_beneficiary BIGINT, id_complaint BIGINT, "
                          "reservation_date_fk INT, date_event_fk INT, budget INT, price INT, rating INT, "
                          "final_price INT, visitors INT, reservations INT, marketing_spend INT, "
                          "new_beneficiaries INT"),
}


def create_warehouse(spark: SparkSession, root: str) -> list[str]:
    """Write an empty table for every staging sheet and star table that does
    not exist yet; returns the tables created."""
    created = []
    tables = {f"staging/{s}": staging_schema(s) for s in SOURCE_COLUMNS}
    tables.update({name: StructType.fromDDL(ddl) for name, ddl in STAR_SCHEMAS.items()})
    for name, schema in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        if storage.read_current(spark, path) is None:
            storage.create_table(spark, schema, path)
            created.append(name)
    return created
