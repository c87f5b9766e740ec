"""Reports on bookings: revenue, cancellations, marketing return, customers, seasons and what is booked together.

Each reservation, event and service counts once, with its last-arriving row.
A booking is cancelled if its status reads ``cancelled`` in any case; prices
are integer text, and any other text counts as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookwise.functions import parse_int, parse_java_date
from bookwise.operators.relational import latest_per_key
from bookwise.plans import dimensions as dims
from bookwise.sources.tables import Sources

CANCELLED = "coalesce(lower(status) = 'cancelled', false)"


def bookings(src: Sources, *columns: str) -> DataFrame:
    """One row per reservation: ``columns``, ``cancelled`` and ``paid``."""
    rows = latest_per_key(src.table("reservations", sorted({"id_reservation", "status", "final_price", "load_seq", *columns})),
                          "id_reservation")
    return rows.select(*columns, F.expr(CANCELLED).alias("cancelled"), F.coalesce(parse_int("final_price", dtype="bigint"), F.lit(0)).alias("paid"))


def last_rows(src: Sources, table: str, key: str, *columns: str) -> DataFrame:
    return latest_per_key(src.table(table, [key, *columns, "load_seq"]), key).drop("load_seq")


def month_of(date) -> Column:
    return F.trunc(parse_java_date(date).cast("date"), "month")


def revenue(cancelled: bool = False) -> Column:
    kept = F.col("cancelled") if cancelled else ~F.col("cancelled")
    return F.coalesce(F.sum(F.when(kept, F.col("paid"))), F.lit(0)).cast("bigint")


def cancelled_share() -> Column:
    return F.avg(F.col("cancelled").cast("double"))


def run_cancellation_rate_by_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cancellation share per provider, and whether it rose since the provider's month before."""
    src = Sources(spark, source_dir)
    events = last_rows(src, "event_plans", "id_event", "event_date").select("id_event", month_of("event_date").alias("month"))
    each = (bookings(src, "id_service", "id_event").join(last_rows(src, "services", "id_service", "id_provider"), "id_service")
            .join(events.where("month is not null"), "id_event").groupBy("id_provider", "month")
            .agg(F.count("*").alias("bookings"), F.count_if("cancelled").alias("cancelled"), cancelled_share().alias("cancelled_share")))
    before = F.lag("cancelled_share").over(Window.partitionBy("id_provider").orderBy("month"))
    return each.withColumn("previous_share", before).withColumn(
        "rising", F.coalesce(F.col("cancelled_share") > F.col("previous_share"), F.lit(False)))


def run_revenue_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per category, revenue lost to cancellations, and the change since the month before."""
    src = Sources(spark, source_dir)
    names = dims.category_rows(src.categories, src.subcategories).select(
        F.col("category_bkey").alias("id_category"), F.col("category_name").alias("category"))
    # Services get their category first, so that reservations are joined once.
    services = (last_rows(src, "services", "id_service", "id_subcategory")
                .join(last_rows(src, "subcategories", "id_subcategory", "id_category"), "id_subcategory", "left")
                .join(names, "id_category", "left").select("id_service", "category"))
    each = (bookings(src, "id_service", "reservation_date").withColumn("month", month_of("reservation_date"))
            .join(services, "id_service", "left").groupBy("month", "category")
            .agg(F.count("*").alias("bookings"), revenue().alias("revenue"), revenue(cancelled=True).alias("lost_revenue")))
    own = Window.partitionBy("category").orderBy("month")
    adjacent = F.lag("month").over(own) == F.add_months("month", -1)
    return each.withColumn("revenue_change", F.when(adjacent, F.col("revenue") - F.lag("revenue").over(own)))


def run_marketing_return_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per unit of marketing spend and the cost of each new beneficiary, by month."""
    src = Sources(spark, source_dir)
    number = lambda c: F.max(F.coalesce(parse_int(c, dtype="bigint"), F.lit(0))).alias(c)
    months = (src.marketing_months.groupBy(F.to_date(F.concat("month", F.lit("-01"))).alias("month"))
              .agg(number("marketing_spend"), number("new_beneficiaries")))
    sales = (bookings(src, "reservation_date").where("not cancelled").groupBy(month_of("reservation_date").alias("month"))
             .agg(F.count("*").alias("bookings"), F.sum("paid").alias("revenue")))
    ratio = lambda a, b: F.col(a) / F.nullif(F.col(b), F.lit(0))
    return (months.join(sales, "month", "left").fillna(0, ["bookings", "revenue"])
            .withColumn("return_on_spend", ratio("revenue", "marketing_spend"))
            .withColumn("cost_per_beneficiary", ratio("marketing_spend", "new_beneficiaries")))


def run_beneficiary_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events, favourite event type, budget, bookings, cancellations and spending of each beneficiary."""
    src = Sources(spark, source_dir)
    events = last_rows(src, "event_plans", "id_event", "id_beneficiary", "type", "budget", "event_date")
    types = (events.where("type is not null").groupBy("id_beneficiary", "type").agg(F.count("*").alias("n"))
             .groupBy("id_beneficiary").agg(F.min(F.struct((-F.col("n")).alias("n"), "type"))["type"].alias("favourite_type")))
    plans = events.groupBy("id_beneficiary").agg(
        F.count("*").alias("events"), F.sum(parse_int("budget", dtype="bigint")).alias("total_budget"),
        F.max(parse_java_date("event_date").cast("date")).alias("last_event"))
    booked = (bookings(src, "id_event").join(events.select("id_event", "id_beneficiary"), "id_event").groupBy("id_beneficiary")
              .agg(F.count("*").alias("bookings"), cancelled_share().alias("cancelled_share"), revenue().alias("spent")))
    return (src.table("beneficiaries", ["id_beneficiary"]).distinct().join(plans, "id_beneficiary", "left")
            .join(types, "id_beneficiary", "left").join(booked, "id_beneficiary", "left").fillna(0, ["events", "bookings", "spent"])
            .select("id_beneficiary", "events", "favourite_type", "total_budget", "last_event", "bookings", "cancelled_share", "spent"))


def run_seasonal_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events, bookings, cancellations and revenue by season and weather of the event day."""
    src = Sources(spark, source_dir)
    tidy = lambda c: F.lower(F.trim(c))
    days = latest_per_key(src.table("seasons", ["event_date", "season", "weather_description", "load_seq"]), "event_date").select(
        F.to_date("event_date").alias("day"), tidy("season").alias("season"), tidy("weather_description").alias("weather"))
    events = last_rows(src, "event_plans", "id_event", "event_date").select(
        "id_event", parse_java_date("event_date").cast("date").alias("day")).join(days, "day")
    booked = bookings(src, "id_event").groupBy("id_event").agg(
        F.count("*").alias("bookings"), F.count_if("cancelled").alias("cancelled"), revenue().alias("revenue"))
    return events.join(booked, "id_event", "left").groupBy("season", "weather").agg(
        F.countDistinct("day").alias("event_days"), F.count("*").alias("events"),
        F.coalesce(F.sum("bookings"), F.lit(0)).alias("bookings"), (F.sum("cancelled") / F.sum("bookings")).alias("cancelled_share"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))


def run_subcategories_booked_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of subcategories booked for the same event, with confidence and lift.

    A basket holds each subcategory once, so its pairs are bounded by the list
    of subcategories, however often an event is booked.
    """
    src = Sources(spark, source_dir)
    services = last_rows(src, "services", "id_service", "id_subcategory").where("id_subcategory is not null")
    baskets = (bookings(src, "id_service", "id_event").where("not cancelled").join(services, "id_service")
               .groupBy("id_event").agg(F.collect_set("id_subcategory").alias("basket")))
    firsts = baskets.select("basket", F.explode("basket").alias("id_subcategory"))
    count = firsts.groupBy("id_subcategory").agg(F.count("*").alias("events_first"))
    pairs = (firsts.select("id_subcategory", F.explode("basket").alias("other_subcategory"))
             .where("id_subcategory <> other_subcategory").groupBy("id_subcategory", "other_subcategory").agg(F.count("*").alias("events_both")))
    other = count.select(F.col("id_subcategory").alias("other_subcategory"), F.col("events_first").alias("_other"))
    confidence = F.col("events_both") / F.col("events_first")
    return pairs.join(count, "id_subcategory").join(other, "other_subcategory").select(
        "id_subcategory", "other_subcategory", "events_both", "events_first", confidence.alias("confidence"),
        (confidence / (F.col("_other") / F.lit(baskets.count()))).alias("lift"))
