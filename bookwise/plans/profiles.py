"""Business profiles straight from the source sheets: status frequencies,
the provider scorecard, event-type behaviour, type codes, and approximate
price quartiles and distinct bookers that stay cheap at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwise.functions import is_blank, parse_int, parse_java_date, status_flag
from bookwise.operators import stats
from bookwise.operators.relational import earliest_per_key, latest_per_key
from bookwise.sources.tables import Sources


def status_counts(reservations: DataFrame) -> DataFrame:
    """Rows per exact status text (NULLs excluded), share, and distinct statuses."""
    return stats.value_counts(reservations.select("status"), "status")


def provider_scorecard(providers: DataFrame, services: DataFrame, reservations: DataFrame,
                       evaluations: DataFrame, complaints: DataFrame) -> DataFrame:
    """Per provider: distinct reservations of its services (status and service
    from each reservation's last row), cancelled share, mean rating of those
    reservations' evaluations, and distinct complaints naming it.

    All reductions are partial aggregates keyed by id, so a provider holding
    a large share of bookings is combined map-side before the shuffle.
    """
    prov = providers.select("id_provider").distinct()
    svc = latest_per_key(services.select("id_service", "id_provider", "load_seq"), "id_service") \
        .select("id_service", F.col("id_provider").alias("_provider"))
    res = latest_per_key(reservations.select("id_reservation", "id_service", "status", "load_seq"),
                         "id_reservation").drop("load_seq")
    res = res.join(svc, "id_service", "inner")
    bookings = res.groupBy("_provider").agg(
        F.count(F.lit(1)).alias("bookings"), F.avg(status_flag("status", "cancelled")).alias("cancelled_share"))
    ev = latest_per_key(evaluations.select("id_evaluation", "id_reservation", "rating", "load_seq"),
                        "id_evaluation").select("id_reservation", parse_int("rating").alias("_rating"))
    ratings = (ev.join(res.select("id_reservation", "_provider"), "id_reservation", "inner")
                 .groupBy("_provider").agg(F.avg("_rating").alias("avg_rating")))
    comp = complaints.groupBy(F.col("id_provider").alias("_provider")).agg(
        F.count_distinct("id_complaint").alias("complaints"))
    out = (prov.join(bookings, prov["id_provider"] == bookings["_provider"], "left").drop("_provider")
               .join(ratings, prov["id_provider"] == ratings["_provider"], "left").drop("_provider")
               .join(comp, prov["id_provider"] == comp["_provider"], "left").drop("_provider"))
    return out.select("id_provider", F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
                      "cancelled_share", "avg_rating",
                      F.coalesce("complaints", F.lit(0)).cast("bigint").alias("complaints"))


def event_type_profile(event_plans: DataFrame) -> DataFrame:
    """Per event type (NULL its own group), over each event's last row: events,
    distinct planners, mean parsed budget, and the share of blank budgets."""
    ev = latest_per_key(event_plans.select("id_event", "type", "id_beneficiary", "budget", "load_seq"), "id_event")
    return ev.groupBy("type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("id_beneficiary").alias("beneficiaries"),
        F.avg(parse_int("budget", dtype="bigint")).alias("avg_budget"),
        F.avg(is_blank("budget").cast("double")).alias("missing_budget_share"))


def encode_types(event_plans: DataFrame) -> DataFrame:
    """0-based ordinal code per distinct type in code-point order; NULL is 'nan'.

    The distinct types are a small categorical set, so numbering them in one
    sorted window is cheap.
    """
    from pyspark.sql import Window
    types = event_plans.select(F.coalesce(F.col("type"), F.lit("nan")).alias("type")).distinct()
    return types.select("type", (F.row_number().over(Window.orderBy("type")) - 1).cast("int").alias("code"))


def service_category_names(services: DataFrame, subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """Category name per service id: the service's last row, its subcategory's
    last row, then the first row of that category id."""
    svc = latest_per_key(services.select("id_service", "id_subcategory", "load_seq"), "id_service").drop("load_seq")
    sub = latest_per_key(subcategories.select("id_subcategory", "id_category", "load_seq"),
                         "id_subcategory").drop("load_seq")
    cat = earliest_per_key(categories.select("id_category", "category_name", "load_seq"),
                           "id_category").drop("load_seq")
    return (svc.join(sub, svc["id_subcategory"].eqNullSafe(sub["id_subcategory"]), "left")
               .drop(sub["id_subcategory"])
               .join(cat, "id_category", "left")
               .select("id_service", F.col("category_name").alias("category")))


def approx_price_quartiles(reservations: DataFrame, svc_categories: DataFrame,
                           accuracy: int = 10000) -> DataFrame:
    """Exact row count and approximate final-price quartiles per category
    (rank error at most ``1 / accuracy`` of the group's rows).  Every
    reservation row counts once, re-sent rows included."""
    rows = reservations.select("id_service", parse_int("final_price", dtype="bigint").alias("final_price")) \
        .join(svc_categories, "id_service", "left")
    q = F.percentile_approx("final_price", [0.25, 0.5, 0.75], accuracy)
    out = rows.groupBy("category").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select("category", "rows", F.col("_q")[0].cast("bigint").alias("p25"),
                      F.col("_q")[1].cast("bigint").alias("p50"), F.col("_q")[2].cast("bigint").alias("p75"))


def approx_bookers_by_month(reservations: DataFrame, event_plans: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per booking month: exact bookings and HyperLogLog++ estimate of distinct
    beneficiaries (relative standard deviation ``rsd``)."""
    ev = latest_per_key(event_plans.select("id_event", "id_beneficiary", "load_seq"), "id_event").drop("load_seq")
    r = reservations.select("id_event", F.trunc(F.to_date(parse_java_date("reservation_date")), "month")
                            .cast("date").alias("month")).where(F.col("month").isNotNull())
    return (r.join(ev, "id_event", "inner").groupBy("month")
             .agg(F.count(F.lit(1)).alias("bookings"),
                  F.approx_count_distinct("id_beneficiary", rsd).cast("bigint").alias("approx_bookers")))


def run_status_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency of each reservation status text as loaded."""
    return status_counts(Sources(spark, source_dir).table("reservations", ["status"]))


def run_provider_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provider scorecard: bookings, cancelled share, mean rating, complaints."""
    s = Sources(spark, source_dir)
    return provider_scorecard(s.providers, s.services, s.reservations, s.evaluations, s.complaints)


def run_event_type_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events, planners, budget level and missing budgets per event type."""
    return event_type_profile(Sources(spark, source_dir).event_plans)


def run_encode_event_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordinal codes of event types, missing types as 'nan'."""
    return encode_types(Sources(spark, source_dir).table("event_plans", ["type"]))


def run_approx_demand_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate final-price quartiles per category."""
    s = Sources(spark, source_dir)
    return approx_price_quartiles(s.table("reservations", ["id_service", "final_price"]),
                                  service_category_names(s.services, s.subcategories, s.categories))


def run_approx_distinct_bookers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct beneficiaries booking per month."""
    s = Sources(spark, source_dir)
    return approx_bookers_by_month(s.table("reservations", ["id_event", "reservation_date"]), s.event_plans)
