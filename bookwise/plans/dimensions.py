"""Dimension builders and the stable-key merge used by every dimension load.

A dimension row is assembled per business key from the key's arriving rows:
some attributes come from the last-arriving row (they follow updates), some
are *frozen* and come from the first row (set on insert only).  Surrogate keys
are dense, numbered by the arrival of each key's first row, and never change
once assigned: a merge keeps the keys of ids already in the target and
numbers new ids after the current maximum.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwise.functions import default_if_blank, parse_java_date
from bookwise.operators.relational import assign_dense_keys, require_not_null
from bookwise.sources import storage

ORDER = "load_seq"
FIRST = "_first_seq"


@dataclass(frozen=True)
class DimSpec:
    """How one dimension is keyed and which attributes it keeps."""
    name: str
    key: str                      # business key column in the dimension
    sk: str                       # surrogate key column
    columns: tuple[str, ...]      # output column order
    frozen: tuple[str, ...] = field(default_factory=tuple)
    mode: str = "upsert"          # 'upsert' keeps keys; 'replace' rebuilds
    long_texts: bool = False      # has free text of any length


def per_key_rows(df: DataFrame, key: str, last: dict[str, object] | None = None,
                 first: dict[str, object] | None = None, order: str = ORDER) -> DataFrame:
    """One row per ``key`` with attributes from the last- and first-arriving rows.

    ``last``/``first`` map output names to Column expressions evaluated on the
    source row.  The first row's ``order`` value is kept as ``_first_seq``,
    which numbers surrogate keys.  A single ``groupBy`` with partial
    aggregation does all of it.
    """
    last = last or {}
    first = first or {}
    aggs = [F.min(F.col(order)).alias(FIRST)]
    if last:
        aggs.append(F.max_by(F.struct(*[F.col(c) if isinstance(c, str) else c.alias(n)
                                         for n, c in last.items()]), F.col(order)).alias("_last"))
    if first:
        aggs.append(F.min_by(F.struct(*[F.col(c) if isinstance(c, str) else c.alias(n)
                                         for n, c in first.items()]), F.col(order)).alias("_firstrow"))
    out = df.groupBy(F.col(key)).agg(*aggs)
    cols = [F.col(key), F.col(FIRST)]
    cols += [F.col("_last")[(c if isinstance(c, str) else n)].alias(n) for n, c in last.items()]
    cols += [F.col("_firstrow")[(c if isinstance(c, str) else n)].alias(n) for n, c in first.items()]
    return out.select(*cols)


def number_dimension(incoming: DataFrame, spec: DimSpec) -> DataFrame:
    """A new dimension from ``incoming`` (one row per key, with ``_first_seq``)."""
    return assign_dense_keys(incoming, spec.sk, [FIRST, spec.key], start=1).select(*spec.columns)


def number_texts(incoming: DataFrame, spec: DimSpec) -> DataFrame:
    """The same as ``number_dimension``, for writing whole rows with long texts.

    The keys are numbered without the texts and then join these where they
    already lie, so that the texts are shuffled once.
    """
    keys = number_dimension(incoming, DimSpec(spec.name, spec.key, spec.sk, (spec.sk, spec.key)))
    keyless = F.col(spec.key).isNull()  # one row at most, which an equi-join leaves out
    rest = incoming.where(keyless).crossJoin(keys.where(keyless).select(spec.sk))
    return incoming.join(keys, spec.key).select(*spec.columns).unionByName(rest.select(*spec.columns))


def changed_rows(incoming: DataFrame, existing: DataFrame, spec: DimSpec) -> DataFrame:
    """The rows that an insert-or-update of ``incoming`` (one row per key, with
    ``_first_seq``) adds to ``existing`` or changes in it.

    * keys in both: surrogate key and frozen columns from the target, other
      attributes from the incoming row -- an incoming NULL overwrites (a
      presence marker decides, not ``coalesce``);
    * new keys get surrogate keys after the target's maximum, numbered by the
      arrival of their first row.
    """
    attrs = [c for c in spec.columns if c not in (spec.key, spec.sk)]
    follows = [c for c in attrs if c not in spec.frozen]
    old = existing.select(spec.key, spec.sk, *[F.col(c).alias(f"_old_{c}") for c in attrs])
    rows = incoming.select(spec.key, FIRST, *attrs).join(old, spec.key, "left")
    known = F.col(spec.sk).isNotNull()
    differs = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in follows], F.lit(False))
    kept = rows.where(known & differs).select(*[
        F.col(f"_old_{c}").alias(c) if c in spec.frozen else F.col(c) for c in spec.columns])
    last = existing.agg(F.max(spec.sk)).first()[0] or 0
    fresh = assign_dense_keys(rows.where(~known).drop(spec.sk), spec.sk, [FIRST, spec.key], start=int(last) + 1)
    return kept.unionByName(fresh.select(*spec.columns))


def store_dimension(spark: SparkSession, incoming: DataFrame, spec: DimSpec,
                    target_dir: str | None) -> DataFrame:
    """Merge into the table under ``target_dir`` and return it as it is then.

    Without a target the fresh dimension is returned as a lazy plan.  Keys of
    existing ids never change, and only changed rows are written, so a load
    costs what it brings; rerunning one writes nothing.
    """
    if target_dir is None:
        return number_dimension(incoming, spec)
    table = f"{target_dir.rstrip('/')}/{spec.name}"
    existing = storage.read_current(spark, table) if spec.mode == "upsert" else None
    if existing is None:
        number = number_texts if spec.long_texts else number_dimension
        path = storage.write_table(number(incoming, spec), table)
    else:
        path = storage.write_changes(changed_rows(incoming, existing, spec), table, spec.key)
    return storage.read_version(spark, path)


# --------------------------------------------------------------------------
# Dimension specs and their incoming rows.

BENEFICIARY = DimSpec("dim_beneficiary", "id_beneficiary", "SK_beneficiary",
                      ("SK_beneficiary", "id_beneficiary", "first_name", "last_name", "email", "phone"))
PROVIDER = DimSpec("dim_provider", "bk_provider", "sk_provider",
                   ("sk_provider", "bk_provider", "name_provider", "service_type", "email", "phone", "city"))
CATEGORY = DimSpec("dim_category", "category_bkey", "category_id",
                   ("category_id", "category_bkey", "category_name", "subcategory_name"))
SERVICE = DimSpec("dim_service", "service_bkey", "service_key",
                  ("service_key", "service_bkey", "title", "description"), frozen=("title",))
EVENT = DimSpec("dim_event", "bk_event", "event_sk", ("event_sk", "bk_event", "title", "event_date", "type"))
RESERVATION = DimSpec("dim_reservation", "bk_reservation", "reservation_sk",
                      ("reservation_sk", "bk_reservation", "status"), mode="replace")
EVALUATION = DimSpec("dim_evaluation", "id_evaluation", "SK_evaluation",
                     ("SK_evaluation", "id_evaluation", "comment"), mode="replace", long_texts=True)
COMPLAINT = DimSpec("dim_complaint", "bk_complaint", "id_complaint",
                    ("id_complaint", "bk_complaint", "subject", "description", "status"), long_texts=True)
COMPETITOR = DimSpec("dim_competitor", "bk_competitor", "sk_competitor",
                     ("sk_competitor", "bk_competitor", "brand_name", "top_features", "brand_description"))


def beneficiary_rows(beneficiaries: DataFrame) -> DataFrame:
    """Attributes from the id's last row; blank names and contacts become 'Unknown'."""
    return per_key_rows(beneficiaries, "id_beneficiary", last={
        c: default_if_blank(F.col(c), "Unknown") for c in ("first_name", "last_name", "email", "phone")})


def provider_rows(providers: DataFrame) -> DataFrame:
    """Attributes from the id's last row; a NULL email becomes 'unknown', blanks are kept."""
    rows = per_key_rows(providers, "id_provider", last={
        "name_provider": F.col("name"), "service_type": F.col("service_type"),
        "email": F.coalesce(F.col("email"), F.lit("unknown")), "phone": F.col("phone"),
        "city": F.col("city")})
    return rows.withColumnRenamed("id_provider", "bk_provider")


def category_rows(categories: DataFrame, subcategories: DataFrame) -> DataFrame:
    """One row per category with the name of its last-arriving kept subcategory.

    Categories drop NULL ids or names and keep their first row per id;
    subcategories drop NULL id, name or category and keep their first row per
    (subcategory, category).  Subcategories of unknown categories are ignored.
    """
    cats = per_key_rows(require_not_null(categories, ["id_category", "category_name"]),
                        "id_category", first={"category_name": F.col("category_name")})
    subs = require_not_null(subcategories, ["id_subcategory", "name", "id_category"])
    subs = (subs.groupBy("id_subcategory", "id_category")
                .agg(F.min_by(F.struct("name", ORDER), F.col(ORDER)).alias("_r"))
                .select("id_category", F.col("_r.name").alias("name"), F.col(f"_r.{ORDER}").alias(ORDER)))
    last_sub = subs.groupBy("id_category").agg(
        F.max_by(F.col("name"), F.col(ORDER)).alias("subcategory_name"))
    return (cats.join(last_sub, "id_category", "left")
                .select(F.col("id_category").alias("category_bkey"), FIRST, "category_name",
                        "subcategory_name"))


def service_rows(services: DataFrame) -> DataFrame:
    """Description from the last row; title frozen from the first row (even NULL)."""
    rows = per_key_rows(services, "id_service", last={"description": F.col("description")},
                        first={"title": F.col("title")})
    return rows.withColumnRenamed("id_service", "service_bkey")


def event_rows(event_plans: DataFrame) -> DataFrame:
    rows = per_key_rows(event_plans, "id_event", last={
        "title": F.col("title"), "event_date": parse_java_date(F.col("event_date")),
        "type": F.col("type")})
    return rows.withColumnRenamed("id_event", "bk_event")


def reservation_rows(reservations: DataFrame) -> DataFrame:
    """First row per reservation id, then dropped when that row's status is NULL."""
    # The presence of a status is an aggregate of its own: a job that needs only keys then never moves the texts.
    rows = reservations.groupBy(F.col("id_reservation").alias("bk_reservation")).agg(
        F.min(ORDER).alias(FIRST), F.min_by("status", ORDER).alias("status"),
        F.min_by(F.col("status").isNotNull(), F.col(ORDER)).alias("_named"))
    return rows.where("_named").drop("_named")


def evaluation_rows(evaluations: DataFrame) -> DataFrame:
    return per_key_rows(evaluations, "id_evaluation", last={"comment": F.col("comment")})


def complaint_rows(complaints: DataFrame) -> DataFrame:
    rows = per_key_rows(complaints, "id_complaint", first={
        "subject": F.coalesce(F.col("subject"), F.lit("unknown")),
        "description": F.col("description"), "status": F.col("status")})
    return rows.withColumnRenamed("id_complaint", "bk_complaint")


def competitor_rows(competitors: DataFrame) -> DataFrame:
    """First row per business key (case-sensitive), NULL keys dropped; bound by name."""
    return per_key_rows(require_not_null(competitors, ["bk_competitor"]), "bk_competitor", first={
        "brand_name": F.col("brand_name"), "top_features": F.col("top_features"),
        "brand_description": F.col("brand_description")})


def dim_date(spark: SparkSession, start: str = "2022-01-01", days: int = 1826) -> DataFrame:
    """Calendar dimension: one row per day from ``start`` for ``days`` days.

    ``date_id`` is the ``yyyyMMdd`` integer, ``month`` is ``yyyy-MM`` text and
    ``day`` the English weekday name.  Its size is the ``days`` parameter, so
    it is safe to broadcast.
    """
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    return (spark.range(days).select(d.alias("date"))
            .select((F.year("date") * 10000 + F.month("date") * 100 + F.dayofmonth("date")).cast("int").alias("date_id"),
                    F.col("date"), F.date_format("date", "yyyy-MM").alias("month"),
                    F.year("date").alias("year"), F.quarter("date").alias("quarter"),
                    F.when(F.month("date") <= 6, 1).otherwise(2).alias("semester"),
                    F.date_format("date", "EEEE").alias("day")))


DATE_SPEC = DimSpec("dim_date", "date_id", "date_id",
                    ("date_id", "date", "month", "year", "quarter", "semester", "day"))


def store_dim_date(spark: SparkSession, dates: DataFrame, target_dir: str | None) -> DataFrame:
    """Upsert the calendar on ``date_id``: existing days are refreshed, new days added."""
    if target_dir is None:
        return dates
    table = f"{target_dir.rstrip('/')}/dim_date"
    existing = storage.read_current(spark, table)
    if existing is not None:
        dates = existing.join(dates.select("date_id"), "date_id", "left_anti").unionByName(dates)
    path = storage.write_snapshot(dates, table)
    return spark.read.parquet(path)


REVIEWS = DimSpec("dim_reviews", "bk_reviews", "reviews_sk",
                  ("reviews_sk", "bk_reviews", "username", "title", "description"))
LOCATION = DimSpec("dim_location", "Code_Postal", "id_local",
                   ("id_local", "Code_Postal", "Local", "Ville", "Adresse_Complete", "Pays"))
SEASON = DimSpec("dim_saison", "idSaison", "sk_saison",
                 ("sk_saison", "idSaison", "event_date", "saison", "weather_description"))


def review_rows(reviews: DataFrame) -> DataFrame:
    """First row per review key (NULL keys dropped): quotes stripped from the
    title (NULL becomes 'Unknown'), blank descriptions become 'Unknown'."""
    from bookwise.functions import strip_quotes
    return per_key_rows(require_not_null(reviews, ["bk_reviews"]), "bk_reviews", first={
        "username": F.col("username"), "title": strip_quotes(F.col("title"), "Unknown"),
        "description": default_if_blank(F.col("description"), "Unknown")})


def location_rows(locations: DataFrame) -> DataFrame:
    """One row per postal code with the five columns of its last row."""
    return per_key_rows(require_not_null(locations, ["Code_Postal"]), "Code_Postal", last={
        c: F.col(c) for c in ("Local", "Ville", "Adresse_Complete", "Pays")})


def season_rows(seasons: DataFrame) -> DataFrame:
    """One row per season id: ISO event date parsed to a timestamp, season name and weather."""
    from bookwise.functions import parse_any_date
    return per_key_rows(require_not_null(seasons, ["idSaison"]), "idSaison", last={
        "event_date": parse_any_date(F.col("event_date")), "saison": F.col("saison"),
        "weather_description": F.col("weather_description")})
