"""Review, location and season dimensions, review imputers, and the first
fact layout that looks up the season of each event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwise.functions import parse_int, parse_java_date
from bookwise.operators import impute
from bookwise.operators import regression as rg
from bookwise.operators.relational import latest_per_key, latest_values, with_computed
from bookwise.plans import dimensions as dims
from bookwise.plans.warehouse import Warehouse
from bookwise.sources import storage
from bookwise.sources.tables import Sources, read_table


def load_dimension(spark: SparkSession, rows: DataFrame, spec: dims.DimSpec, target_dir: str | None) -> DataFrame:
    return dims.store_dimension(spark, rows, spec, target_dir)


def review_title_mode(reviews: DataFrame) -> DataFrame:
    """First row per review key; a NULL title takes the most frequent title."""
    first = dims.per_key_rows(reviews.where(F.col("bk_reviews").isNotNull()), "bk_reviews",
                              first={"title": F.col("title")})
    filled = impute.impute_mode(first, "title")
    return filled.join(first.select("bk_reviews", F.col("title").isNull().alias("imputed")), "bk_reviews") \
        .select("bk_reviews", "title", "imputed")


def review_numbers(reviews: DataFrame) -> DataFrame:
    first = dims.per_key_rows(reviews.where(F.col("bk_reviews").isNotNull()), "bk_reviews", first={
        "title": F.col("title"), "description": F.col("description"), "rating": F.col("rating_platform")})
    return first.select("bk_reviews", F.length("title").cast("double").alias("title_length"),
                        F.length("description").cast("double").alias("description_length"),
                        parse_int("rating").cast("double").alias("rating"))


def chained_imputation(df: DataFrame, id_col: str, cols: list[str], rounds: int = 10, tol: float = 1e-3,
                       source_dir: str | None = None) -> DataFrame:
    """Chained equations: start from means, then regress each incomplete column
    on the others (least squares) and refill its missing cells, round-robin,
    until the largest relative change falls below ``tol``."""
    means = df.agg(*[F.avg(c).alias(c) for c in cols]).first().asDict()
    cur = df.select(id_col, *cols, *[F.col(c).isNull().alias(f"_m_{c}") for c in cols]).withColumns(
        {c: F.coalesce(F.col(c), F.lit(means[c] or 0.0)) for c in cols})
    cur = storage.materialize(cur, source_dir)
    targets = [c for c in cols if df.where(F.col(c).isNull()).limit(1).count()]
    for _ in range(rounds):
        nxt = cur
        for c in targets:
            others = [o for o in cols if o != c]
            coef = rg.fit_least_squares(nxt.where(~F.col(f"_m_{c}")), others, c)
            nxt = nxt.withColumn(c, F.when(F.col(f"_m_{c}"), rg.linear_predict(coef, others)).otherwise(F.col(c)))
        nxt = storage.materialize(nxt, source_dir)
        deltas = nxt.alias("n").join(cur.alias("o"), id_col).agg(*[
            F.max(F.abs(F.col(f"n.{c}") - F.col(f"o.{c}")) / (F.abs(F.col(f"o.{c}")) + 1e-9)).alias(c)
            for c in targets]).first() if targets else None
        cur = nxt
        if deltas is None or max((deltas[c] or 0.0) for c in targets) < tol:
            break
    return cur


def season_of_day(season: DataFrame) -> DataFrame:
    """The season key of each day: of several rows for a day, the one that arrived last."""
    return latest_per_key(season.select(F.to_date("event_date").alias("_e_day"), "sk_saison", "load_seq"), "_e_day").drop("load_seq")


def build_fact_seasonal(src: Sources, d: dict[str, DataFrame], season: DataFrame) -> DataFrame:
    """First fact layout: nine inner lookups per reservation row -- reservation,
    event and service keys, the event and service rows, evaluation,
    beneficiary and complaint keys, and the season of the event day -- with
    price, budget and final price (blank as 0).  Business keys are matched to
    business keys."""
    # Each side is resolved to one row per key first, so reservation rows move once for each side.
    svc = latest_values(src.table("services", ["id_service", "price", "load_seq"]), "id_service", {"price": parse_int("price", blank=0)})
    svc = svc.join(d["service"].select(F.col("service_bkey").alias("id_service"), "service_key"), "id_service")
    ev = latest_values(src.table("event_plans", ["id_event", "budget", "id_beneficiary", "event_date", "load_seq"]), "id_event", {
        "_e_day": F.to_date(parse_java_date("event_date")), "budget": parse_int("budget", blank=0), "id_beneficiary": F.col("id_beneficiary")})
    ev = ev.join(d["event"].select(F.col("bk_event").alias("id_event"), "event_sk"), "id_event").join(season_of_day(season), "_e_day")
    comp = latest_values(src.table("complaints", ["id_beneficiary", "id_complaint", "load_seq"]), "id_beneficiary",
                         {"bk_complaint": F.col("id_complaint")})
    comp = comp.join(d["complaint"].select("bk_complaint", "id_complaint"), "bk_complaint").drop("bk_complaint")
    ev = ev.join(d["beneficiary"].select("id_beneficiary", F.col("SK_beneficiary").alias("sk_beneficiary")).join(comp, "id_beneficiary"),
                 "id_beneficiary")
    evals = latest_values(src.table("evaluations", ["id_reservation", "id_evaluation", "load_seq"]), "id_reservation",
                          {"id_evaluation": F.col("id_evaluation")})
    evals = evals.join(d["evaluation"].select("id_evaluation", F.col("SK_evaluation").alias("sk_evaluation")),
                       "id_evaluation").drop("id_evaluation")
    keys = d["reservation"].select(F.col("bk_reservation").alias("id_reservation"), "reservation_sk")
    r = with_computed(src.table("reservations", ["id_reservation", "id_service", "id_event", "final_price"]), _paid=parse_int("final_price", blank=0))
    f = (r.drop("final_price").join(svc, "id_service").join(ev, "id_event")
         .join(evals, "id_reservation").join(keys, "id_reservation"))
    return f.select("reservation_sk", "event_sk", "service_key", "sk_evaluation", "sk_beneficiary", "id_complaint",
                    "sk_saison", "price", "budget", F.col("_paid").alias("final_price"))


# --------------------------------------------------------------------------
# Sheets under the names that the dimensions use, and the jobs over them.

def review_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "reviews").select(
        F.col("id_review").cast("string").alias("bk_reviews"), "username", "title",
        F.col("rating").alias("rating_platform"), "description", "load_seq")


def location_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "locations").select(
        F.col("postal_code").alias("Code_Postal"), F.col("place").alias("Local"), F.col("city").alias("Ville"),
        F.col("address").alias("Adresse_Complete"), F.col("country").alias("Pays"), "load_seq")


def season_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "seasons").select(
        F.col("id_season").alias("idSaison"), "event_date", F.col("season").alias("saison"), "weather_description", "load_seq")


def run_load_dim_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review dimension: quotes stripped from titles, blank descriptions defaulted."""
    rows = dims.review_rows(review_sheet(spark, source_dir))
    return load_dimension(spark, rows, dims.REVIEWS, storage.warehouse_root(spark, source_dir))


def run_load_dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location dimension, one row per postal code."""
    rows = dims.location_rows(location_sheet(spark, source_dir))
    return load_dimension(spark, rows, dims.LOCATION, storage.warehouse_root(spark, source_dir))


def run_load_dim_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season dimension with parsed dates."""
    rows = dims.season_rows(season_sheet(spark, source_dir))
    return load_dimension(spark, rows, dims.SEASON, storage.warehouse_root(spark, source_dir))


def run_impute_review_title_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing review titles filled with the most frequent one."""
    return review_title_mode(review_sheet(spark, source_dir))


def run_impute_review_chained(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing text lengths and ratings of reviews filled by chained regressions."""
    cols = ["title_length", "description_length", "rating"]
    out = chained_imputation(review_numbers(review_sheet(spark, source_dir)), "bk_reviews", cols, source_dir=source_dir)
    return out.select("bk_reviews", *cols, F.greatest(*[F.col(f"_m_{c}") for c in cols]).alias("imputed"))


def run_load_fact_seasonal(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first fact layout, with the season of each event's day."""
    wh = Warehouse(spark, source_dir)
    sheet = season_sheet(spark, source_dir)
    arrived = sheet.groupBy("idSaison").agg(F.max("load_seq").alias("load_seq"))
    season = dims.number_dimension(dims.season_rows(sheet), dims.SEASON).join(arrived, "idSaison")
    return build_fact_seasonal(wh.src, wh.dimensions(), season)
