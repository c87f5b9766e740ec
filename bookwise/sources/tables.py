"""Source tables of the booking marketplace, as the staging loads receive them.

Each sheet is one Parquet table ``<source_dir>/<name>.parquet``.  Text stays
text (money, counters, ratings and dates arrive as strings); every table has
``load_seq``, its arrival order.  Readers select columns early so the Parquet
scan only reads what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The twelve source sheets and their columns, in sheet order.
SOURCE_COLUMNS: dict[str, tuple[str, ...]] = {
    "reservations": ("id_reservation", "id_service", "id_event", "reservation_date",
                     "status", "final_price", "loaded_at", "load_seq"),
    "evaluations": ("id_evaluation", "id_reservation", "rating", "comment", "load_seq"),
    "event_plans": ("id_event", "title", "event_date", "budget", "type",
                    "id_beneficiary", "load_seq"),
    "beneficiaries": ("id_beneficiary", "first_name", "last_name", "email", "phone",
                      "load_seq"),
    "complaints": ("id_complaint", "description", "status", "id_beneficiary",
                   "id_provider", "subject", "load_seq"),
    "services": ("id_service", "price", "description", "id_provider", "id_subcategory",
                 "title", "load_seq"),
    "providers": ("id_provider", "name", "service_type", "email", "phone", "city",
                  "load_seq"),
    "competitors": ("brand_id", "bk_competitor", "brand_name", "rating_stars",
                    "top_features", "brand_description", "value_money",
                    "starting_price", "functionality", "load_seq"),
    "categories": ("id_category", "category_name", "load_seq"),
    "subcategories": ("id_subcategory", "name", "id_category", "load_seq"),
    "marketing_months": ("id", "month", "marketing_spend", "new_beneficiaries",
                         "load_seq"),
    "site_visits": ("id", "date", "visitors", "reservations", "load_seq"),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_COLUMNS)

ORDER = "load_seq"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str,
               columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Read one source table, optionally projecting columns at the scan."""
    df = spark.read.parquet(table_path(source_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


class Sources:
    """Lazy accessor for the source tables of one source folder.

    ``Sources(spark, path).reservations`` reads that table once per access; the
    plan is lazy, so nothing is scanned until an action runs.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str, columns=None) -> DataFrame:
        return read_table(self.spark, self.source_dir, name, columns)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_COLUMNS:
            return self.table(name)
        raise AttributeError(name)
