"""Cancellation marts: per-fact-row events, monthly aggregates and features,
the notebook's 48-bucket sample, category rates and summaries.

Rates come from the reservation status text: ``cancelled`` matches
case-insensitively without trimming; ``confirmed`` and ``pending`` match
exactly.  Monthly frames are tiny (one row per month), so their keyless
windows are cheap; everything fact-sized is a partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwise.functions import is_q4, parse_int, status_flag
from bookwise.operators import stats
from bookwise.operators import timeseries as ts
from bookwise.operators.quantiles import exact_percentiles
from bookwise.operators.relational import assign_dense_keys, latest_per_key
from bookwise.plans.warehouse import Warehouse
from bookwise.sources import delimited, storage
from bookwise.sources.tables import Sources

FEATURES = ["total_reservations", "avg_price", "std_price", "price_range", "month_num", "quarter", "is_q4",
            "cancel_rate_lag1", "cancel_rate_lag2"]
TARGET = "cancellation_rate"


def impute_median(df: DataFrame, col: str) -> DataFrame:
    """Replace NULLs of ``col`` by its exact median over the frame (mean of the
    two middle values when the count is even)."""
    median = exact_percentiles(df, [col], [0.5])[col][0]
    return df if median is None else df.withColumn(col, F.coalesce(F.col(col), F.lit(median)))


def cancellation_events(fact: DataFrame, dim_reservation: DataFrame, dim_event: DataFrame,
                        dim_category: DataFrame) -> DataFrame:
    """One row per fact row with status, price, event date, category and the
    cancelled flag; rows without an event date drop, repeats stay."""
    f = (fact.select("reservation_sk", "event_sk", "category_id", "price")
         .join(dim_reservation.select("reservation_sk", "status"), "reservation_sk", "left")
         .join(dim_event.select("event_sk", "event_date"), "event_sk", "left")
         .join(dim_category.select("category_id", F.col("category_name").alias("category")), "category_id", "inner")
         .where(F.col("event_date").isNotNull()))
    f = f.select("status", F.col("price").cast("double").alias("price"), "event_date", "category",
                 status_flag("status", "cancelled").alias("cancelled"))
    # Materialised before the median pass so the fact is resolved once.
    return impute_median(storage.materialize(f), "price")


def monthly_cancellations(events: DataFrame) -> DataFrame:
    """Per event month: non-NULL status count, cancelled sum and price
    statistics; densified over the month range with every NULL as 0."""
    m = events.groupBy(F.trunc("event_date", "month").cast("date").alias("month")).agg(
        F.count("status").cast("double").alias("total_reservations"),
        F.sum("cancelled").cast("double").alias("cancelled_count"),
        F.avg("price").alias("avg_price"), F.stddev_samp("price").alias("std_price"),
        F.max("price").cast("double").alias("max_price"), F.min("price").cast("double").alias("min_price"))
    return ts.fill_gaps(m, "month", step="month")


def cancellation_features(monthly: DataFrame) -> DataFrame:
    """Monthly model matrix: rate (0 for an empty month), price range, calendar
    fields and two rate lags (0 before the start)."""
    rate = F.coalesce(F.try_divide(F.col("cancelled_count"), F.col("total_reservations")), F.lit(0.0))
    df = monthly.withColumns({
        "cancellation_rate": F.when(F.col("total_reservations") == 0, F.lit(0.0)).otherwise(rate),
        "price_range": F.col("max_price") - F.col("min_price"),
        "month_num": F.month("month"), "quarter": F.quarter("month"), "is_q4": is_q4("month")})
    return df.withColumns({
        "cancel_rate_lag1": ts.lag("cancellation_rate", 1, "month", fill=0.0),
        "cancel_rate_lag2": ts.lag("cancellation_rate", 2, "month", fill=0.0)})


def rate_by_category(events: DataFrame) -> DataFrame:
    """Mean cancelled flag per event month and category (NULL statuses count as
    not cancelled) and the row count."""
    return events.groupBy(F.trunc("event_date", "month").cast("date").alias("month"), "category").agg(
        F.avg("cancelled").alias("actual_rate"), F.count(F.lit(1)).alias("rows"))


def rate_summary(features: DataFrame) -> DataFrame:
    q = F.percentile(F.col(TARGET), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    out = features.agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"),
                       F.count(F.lit(1)).alias("months"), F.avg(TARGET).alias("mean_rate"),
                       F.stddev_samp(TARGET).alias("std_rate"), F.min(TARGET).alias("min_rate"),
                       q.alias("_q"), F.max(TARGET).alias("max_rate"))
    return out.select("first_month", "last_month", "months", "mean_rate", "std_rate", "min_rate",
                      F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
                      "max_rate")


# --------------------------------------------------------------------------
# The notebook sample: reservation extracts cut into ordered buckets.

EXTRACT_COLUMNS = {
    "reservations": ("id_reservation", "id_service", "status", "load_seq"),
    "services": ("id_service", "title", "description", "price", "load_seq"),
    "events": ("id_event", "id_beneficiary", "title", "event_date", "type", "load_seq"),
}


def bucket_rows(reservations: DataFrame, services: DataFrame) -> DataFrame:
    """First row per reservation id with a non-NULL status, its service's last
    price (trimmed integer text, NULL when blank; NULLs take the median), and
    the cancelled/confirmed/pending flags."""
    first = (reservations.groupBy("id_reservation")
             .agg(F.min_by(F.struct("id_service", "status", "load_seq"), F.col("load_seq")).alias("_r"))
             .select("id_reservation", "_r.*").where(F.col("status").isNotNull()))
    svc = latest_per_key(services.select("id_service", "price", "load_seq"), "id_service") \
        .select("id_service", parse_int("price", dtype="bigint").cast("double").alias("price"))
    rows = storage.materialize(first.join(svc, "id_service", "left"))
    rows = impute_median(rows, "price")
    return rows.withColumns({"cancelled": status_flag("status", "cancelled"),
                             "confirmed": status_flag("status", "confirmed", case_sensitive=True),
                             "pending": status_flag("status", "pending", case_sensitive=True)})


def cancellation_buckets(rows: DataFrame, n: int = 48) -> DataFrame:
    """Index rows by arrival, cut into ``n`` buckets of ``count // n`` rows (the
    last takes the rest), aggregate, add pseudo-calendar fields and rate lags,
    and drop rows with any NULL (the lag warm-up and single-row buckets)."""
    rows = storage.materialize(rows)
    total = rows.count()
    size = max(1, total // n)
    indexed = assign_dense_keys(rows, "_idx", ["load_seq", "id_reservation"], start=0)
    b = F.least(F.floor(F.col("_idx") / F.lit(size)), F.lit(n - 1)).cast("int")
    agg = indexed.groupBy(b.alias("bucket")).agg(
        F.count(F.lit(1)).alias("total_reservations"), F.sum("cancelled").cast("bigint").alias("cancelled"),
        F.sum("confirmed").cast("bigint").alias("confirmed"), F.sum("pending").cast("bigint").alias("pending"),
        F.avg("price").alias("avg_price"), F.stddev_samp("price").alias("std_price"),
        F.max("price").alias("max_price"), F.min("price").alias("min_price"))
    m12 = F.col("bucket") % 12
    df = agg.withColumns({
        "cancellation_rate": F.col("cancelled") / F.col("total_reservations"),
        "confirmation_rate": F.col("confirmed") / F.col("total_reservations"),
        "price_range": F.col("max_price") - F.col("min_price"),
        "month_num": (m12 + 1).cast("int"),
        "quarter": (F.floor(m12 / 3) + 1).cast("int"),
        "is_q4": F.when(m12 + 1 >= 10, 1).otherwise(0).cast("int")})
    df = df.withColumns({"cancel_rate_lag1": ts.lag("cancellation_rate", 1, "bucket"),
                         "cancel_rate_lag2": ts.lag("cancellation_rate", 2, "bucket")})
    cols = ["bucket", "total_reservations", "cancelled", "confirmed", "pending", "avg_price", "std_price",
            "max_price", "min_price", "cancellation_rate", "confirmation_rate", "price_range", "month_num",
            "quarter", "is_q4", "cancel_rate_lag1", "cancel_rate_lag2"]
    return df.select(*cols).dropna()


def export_extracts(src: Sources, folder: str) -> dict[str, DataFrame]:
    """Write the three analysis extracts as headerless comma-separated files and
    read them back with declared column names, as the notebook consumes them."""
    tables = {"reservations": src.table("reservations", list(EXTRACT_COLUMNS["reservations"])),
              "services": src.table("services", list(EXTRACT_COLUMNS["services"])),
              "events": src.table("event_plans", list(EXTRACT_COLUMNS["events"]))}
    schemas = {"reservations": "id_reservation BIGINT, id_service BIGINT, status STRING, load_seq BIGINT",
               "services": "id_service BIGINT, title STRING, description STRING, price STRING, load_seq BIGINT",
               "events": ("id_event BIGINT, id_beneficiary BIGINT, title STRING, event_date STRING, "
                          "type STRING, load_seq BIGINT")}
    out = {}
    for name, df in tables.items():
        path = f"{folder}/{name}_extract"
        delimited.write_delimited(df, path, sep=",", header=False)
        out[name] = delimited.read_delimited(src.spark, path, schemas[name], sep=",", header=False)
    return out


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.for_reports(spark, source_dir)
    return cancellation_events(wh.fact(), wh.dim_reservation(), wh.dim_event(), wh.dim_category())


def run_cancellation_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with status, price, event date, category and cancelled flag."""
    return _events(spark, source_dir)


def run_monthly_cancellations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cancellation aggregates by event month, densified with zeros."""
    return storage.materialize(monthly_cancellations(_events(spark, source_dir)), source_dir)


def run_cancellation_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly feature matrix of the cancellation model."""
    return cancellation_features(run_monthly_cancellations(spark, source_dir))


def run_cancellation_rate_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual cancellation rate per event month and category."""
    return rate_by_category(_events(spark, source_dir))


def run_cancellation_rate_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Description of the monthly cancellation rate and its period."""
    return rate_summary(run_cancellation_features(spark, source_dir))


def run_cancellation_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 48-bucket sample, read from headerless delimited extracts."""
    folder = storage.new_version(spark, storage.warehouse_root(spark, source_dir) + "/extracts")
    ex = export_extracts(Sources(spark, source_dir), folder)
    return cancellation_buckets(bucket_rows(ex["reservations"], ex["services"]))


def run_cancellation_rate_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bucket cancellation rate in 15 equal-width bins."""
    return stats.equal_width_histogram(run_cancellation_buckets(spark, source_dir), TARGET, 15)


def run_cancellation_correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of the bucket features and the rate."""
    return stats.correlation_matrix(run_cancellation_buckets(spark, source_dir), FEATURES + [TARGET])
