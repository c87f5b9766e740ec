"""The star schema: ten dimensions and the reservation fact.

``Warehouse`` builds every table from one source folder.  With a target
folder it writes each dimension as a new snapshot merged into the previous
one (stable surrogate keys, insert-or-update) and the fact as a Parquet table;
without one it returns lazy plans, which is what the analytic extracts use.

The fact resolves eighteen lookups per reservation row and collapses to the
ten-key grain, taking the maximum of each measure.  Quirks of the source
process that we keep on purpose:

* inner lookups drop reservations with no evaluation, whose event's
  beneficiary never complained, or whose dates fall outside the calendar;
* ``visitors`` and ``reservations`` are site-wide counters for the *event*
  day and the marketing figures are monthly totals; each is copied onto
  every fact row, so sums of them are not booking counts;
* a month sent twice in the marketing sheet joins twice and the maximum
  spend survives the collapse.

Date lookups compare calendar days, not the full timestamp text, so bookings
made at a time other than midnight still find their day.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwise.functions import date_key, java_trim, parse_int, parse_java_date
from bookwise.operators.relational import latest_values, with_computed
from bookwise.plans import dimensions as dims
from bookwise.sources import schemas, storage
from bookwise.sources.tables import Sources, table_path

FACT_KEYS = ("reservation_sk", "service_key", "event_sk", "sk_provider", "category_id",
             "sk_evaluation", "sk_beneficiary", "id_complaint", "reservation_date_fk", "date_event_fk")
FACT_MEASURES = ("budget", "price", "rating", "final_price", "visitors", "reservations",
                 "marketing_spend", "new_beneficiaries")
FACT_COLUMNS = FACT_KEYS + FACT_MEASURES
STORED_KEYS = ("id_reservation", *FACT_KEYS[1:])  # the grain while reservations go by their ids
FACT_SHEETS = ("reservations", "evaluations", "services", "providers", "subcategories", "categories", "event_plans",
               "beneficiaries", "complaints", "site_visits", "marketing_months")
FACT_BUILD = 1  # raise it when the rules of the fact change, so that stored facts are built anew
SHARED_DIMENSIONS = ("reservation", "event")  # large, and read by reports beside the fact

LOADED_TABLES = ("dim_beneficiary", "dim_provider", "dim_category", "dim_service", "dim_event", "dim_reservation",
                 "dim_evaluation", "dim_complaint", "dim_competitor", "fact_reservations")


def fact_lookups(src: Sources, d: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """What a reservation row looks up: by day, by service, by event and by reservation id.

    ``d`` holds the dimensions service, event, provider, category, evaluation,
    beneficiary, complaint and date.  Each lookup has one row per key.
    """
    # Calendar lookups: days and months are bounded by the date dimension.
    days = d["date"].select(F.col("date_id"), F.col("date").alias("_day"))
    visits = latest_values(
        with_computed(src.table("site_visits", ["date", "visitors", "reservations", "load_seq"]),
                      _day=F.to_date(parse_java_date("date"))),
        "_day", {"visitors": parse_int("visitors", blank=0), "reservations": parse_int("reservations", blank=0)})
    event_days = days.join(visits, "_day", "inner").withColumnRenamed("date_id", "date_event_fk")
    # Every marketing row of the reservation's month counts: the keyless lookup of
    # the source process, narrowed to the equi-join it is filtered to.
    months = src.table("marketing_months", ["month", "marketing_spend", "new_beneficiaries"]).groupBy(
        java_trim("month").alias("_month")).agg(
        F.max(parse_int("marketing_spend", blank=0)).alias("marketing_spend"),
        F.max(parse_int("new_beneficiaries", blank=0)).alias("new_beneficiaries"))
    booking_days = (days.withColumn("_month", F.date_format("_day", "yyyy-MM")).join(months, "_month", "inner")
                    .drop("_month").withColumnRenamed("date_id", "reservation_date_fk"))

    # Service side, one row per service.
    svc = latest_values(src.table("services", ["id_service", "price", "id_provider", "id_subcategory", "load_seq"]),
                        "id_service", {"price": parse_int("price", blank=0), "_id_provider": F.col("id_provider"),
                                       "_id_subcategory": F.col("id_subcategory")})
    svc = svc.join(d["service"].select(F.col("service_bkey").alias("id_service"), "service_key"), "id_service", "inner")
    svc = svc.join(d["provider"].select(F.col("bk_provider").alias("_id_provider"), "sk_provider"),
                   "_id_provider", "inner")
    subs = latest_values(src.table("subcategories", ["id_subcategory", "id_category", "load_seq"]),
                         "id_subcategory", {"_sub_category": F.col("id_category")})
    subs = subs.withColumnRenamed("id_subcategory", "_sub_id")
    svc = svc.join(subs, svc["_id_subcategory"].eqNullSafe(subs["_sub_id"]), "left")
    cat = d["category"].select(F.col("category_bkey").alias("_cat_bkey"), "category_id")
    svc = svc.join(cat, svc["_sub_category"].eqNullSafe(cat["_cat_bkey"]), "left").select(
        "id_service", "service_key", "sk_provider", "category_id", "price")

    # Event side, one row per event.
    ev = latest_values(src.table("event_plans", ["id_event", "event_date", "budget", "id_beneficiary", "load_seq"]),
                       "id_event", {"_day": F.to_date(parse_java_date("event_date")), "budget": parse_int("budget", blank=0),
                                    "_id_beneficiary": F.col("id_beneficiary")})
    ev = ev.join(F.broadcast(event_days), "_day", "inner").drop("_day")
    ev = ev.join(d["event"].select(F.col("bk_event").alias("id_event"), "event_sk"), "id_event", "inner")
    comp = latest_values(src.table("complaints", ["id_complaint", "id_beneficiary", "load_seq"]),
                         "id_beneficiary", {"_bk_complaint": F.col("id_complaint")})
    comp = comp.join(d["complaint"].select(F.col("bk_complaint").alias("_bk_complaint"), "id_complaint"),
                     "_bk_complaint", "inner").select(F.col("id_beneficiary").alias("_id_beneficiary"), "id_complaint")
    owners = d["beneficiary"].select(F.col("id_beneficiary").alias("_id_beneficiary"),
                                     F.col("SK_beneficiary").alias("sk_beneficiary"))
    ev = ev.join(owners.join(comp, "_id_beneficiary", "inner"), "_id_beneficiary", "inner").drop("_id_beneficiary")

    # Evaluation side, one row per reservation id.
    evals = latest_values(src.table("evaluations", ["id_evaluation", "id_reservation", "rating", "load_seq"]),
                          "id_reservation", {"_id_evaluation": F.col("id_evaluation"), "rating": parse_int("rating", blank=0)})
    eval_dim = d["evaluation"].select(F.col("id_evaluation").alias("_id_evaluation"), F.col("SK_evaluation").alias("sk_evaluation"))
    rated = evals.join(eval_dim, "_id_evaluation", "inner").drop("_id_evaluation")
    return {"day": booking_days, "service": svc, "event": ev, "evaluation": rated}


def resolve_reservations(reservations: DataFrame, lookups: dict[str, DataFrame], key: str = "id_reservation") -> DataFrame:
    """Fact rows of reservation rows, one per key combination, with ``key`` in place of the reservation's key.

    All keys follow from a row's reservation, service, event and day, and of
    the measures only the final price can differ between rows that share these.
    So rows collapse while they hold little more than that, and the wide rows
    that come out of the lookups need no grouping.
    """
    r = reservations.select("id_reservation", "id_service", "id_event", "reservation_date", "final_price")
    r = with_computed(r, _day=F.to_date(parse_java_date("reservation_date")), _paid=parse_int("final_price", blank=0)).select(
        "id_reservation", "id_service", "id_event", "_day", F.col("_paid").alias("final_price"))
    rated = r.join(lookups["evaluation"], "id_reservation", "inner")
    grain = ["id_reservation", "id_service", "id_event", "_day"]
    # The join left the rows in place by reservation id, which the collapse goes on from.
    rows = rated.groupBy(*grain).agg(*[F.max(c).alias(c) for c in rated.columns if c not in grain])
    return (rows.join(lookups["event"], "id_event", "inner").join(lookups["service"], "id_service", "inner")
            .join(F.broadcast(lookups["day"]), "_day", "inner").select(key, *FACT_COLUMNS[1:]))


def build_fact(src: Sources, d: dict[str, DataFrame], reservations: DataFrame | None = None) -> DataFrame:
    """Resolve the ten dimension keys and eight measures per reservation row,
    one row per distinct key combination (MAX per measure).

    ``d`` holds the dimensions of ``fact_lookups`` and the reservation
    dimension.  ``reservations`` replaces the reservation sheet.
    """
    lookups = fact_lookups(src, d)
    keys = d["reservation"].select(F.col("bk_reservation").alias("id_reservation"), "reservation_sk")
    lookups["evaluation"] = lookups["evaluation"].join(keys, "id_reservation", "inner")
    rows = resolve_reservations(reservations if reservations is not None else src.table("reservations"), lookups, "reservation_sk")
    return rows.select(*FACT_COLUMNS)


def collapse_to_grain(rows: DataFrame, keys=FACT_KEYS, measures=FACT_MEASURES) -> DataFrame:
    """One row per distinct key combination, each measure its maximum."""
    return rows.groupBy(*keys).agg(*[F.max(m).alias(m) for m in measures]).select(*keys, *measures)


class Warehouse:
    """Builds (and optionally writes) the star schema of one source folder.

    ``target_dir=None`` keeps everything lazy; otherwise each dimension is
    merged into its current snapshot under ``target_dir`` and the fact is
    written to ``<target_dir>/fact_reservations``.  Tables are built once per
    instance.  With ``reuse_fact`` the fact and the large dimensions beside it
    are stored under a fingerprint of the sheets they are built from and read
    from there until one of them changes.
    """

    def __init__(self, spark: SparkSession, source_dir: str, target_dir: str | None = None,
                 calendar_start: str = "2022-01-01", calendar_days: int = 1826, reuse_fact: bool = False):
        self.reuse_fact = reuse_fact
        self.spark = spark
        self.src = Sources(spark, source_dir)
        self.target_dir = target_dir
        self.calendar = (calendar_start, calendar_days)
        self._built: dict[str, DataFrame] = {}
        self._sheets_state: str | None = None

    @classmethod
    def persisted(cls, spark: SparkSession, source_dir: str, **kw) -> "Warehouse":
        """A warehouse writing under the session's warehouse folder for this source."""
        return cls(spark, source_dir, storage.warehouse_root(spark, source_dir), **kw)

    @classmethod
    def for_reports(cls, spark: SparkSession, source_dir: str) -> "Warehouse":
        """A warehouse that only reads: all reports on the same sheets share one stored fact and its large dimensions.

        The other dimensions stay lazy.  Surrogate keys follow from the sheets alone, so they match the stored fact.
        """
        return cls(spark, source_dir, reuse_fact=True)

    def _shared(self, name: str, make) -> DataFrame:
        """A table that all reports on the same sheets share; the first one to need it stores it."""
        if self._sheets_state is None:
            sheets = [table_path(self.src.source_dir, sheet) for sheet in FACT_SHEETS]
            self._sheets_state = storage.files_fingerprint(self.spark, sheets)
        root = f"{storage.warehouse_root(self.spark, self.src.source_dir)}/shared_facts"
        path = f"{root}/{FACT_BUILD}-{'-'.join(map(str, self.calendar))}-{self._sheets_state}/{name}"
        if storage.current_snapshot(self.spark, path) is None:
            storage.write_table(make(), path)
        return storage.read_current(self.spark, path)

    def _shared_fact(self) -> DataFrame:
        d = self.dimensions()
        # The largest dimension that no report reads: its keys are enough.
        keys = self._shared("evaluation_keys", lambda: d["evaluation"].select("SK_evaluation", "id_evaluation"))
        return build_fact(self.src, d | {"evaluation": keys})

    def _dim(self, name: str, spec: dims.DimSpec, make) -> DataFrame:
        if name not in self._built and self.reuse_fact and self.target_dir is None and name in SHARED_DIMENSIONS:
            self._built[name] = self._shared(spec.name, lambda: dims.number_dimension(make(), spec))
        if name not in self._built:
            self._built[name] = dims.store_dimension(self.spark, make(), spec, self.target_dir)
        return self._built[name]

    def dim_date(self) -> DataFrame:
        if "date" not in self._built:
            self._built["date"] = dims.store_dim_date(
                self.spark, dims.dim_date(self.spark, *self.calendar), self.target_dir)
        return self._built["date"]

    def dim_beneficiary(self):
        return self._dim("beneficiary", dims.BENEFICIARY,
                         lambda: dims.beneficiary_rows(self.src.beneficiaries))

    def dim_provider(self):
        return self._dim("provider", dims.PROVIDER, lambda: dims.provider_rows(self.src.providers))

    def dim_category(self):
        return self._dim("category", dims.CATEGORY,
                         lambda: dims.category_rows(self.src.categories, self.src.subcategories))

    def dim_service(self):
        return self._dim("service", dims.SERVICE, lambda: dims.service_rows(self.src.services))

    def dim_event(self):
        return self._dim("event", dims.EVENT, lambda: dims.event_rows(self.src.event_plans))

    def dim_reservation(self):
        return self._dim("reservation", dims.RESERVATION,
                         lambda: dims.reservation_rows(
                             self.src.table("reservations", ["id_reservation", "status", "load_seq"])))

    def dim_evaluation(self):
        return self._dim("evaluation", dims.EVALUATION,
                         lambda: dims.evaluation_rows(
                             self.src.table("evaluations", ["id_evaluation", "comment", "load_seq"])))

    def dim_complaint(self):
        return self._dim("complaint", dims.COMPLAINT, lambda: dims.complaint_rows(self.src.complaints))

    def dim_competitor(self):
        return self._dim("competitor", dims.COMPETITOR, lambda: dims.competitor_rows(self.src.competitors))

    def lookup_dimensions(self) -> dict[str, DataFrame]:
        """The dimensions that a reservation row is looked up in, without its own."""
        return {"service": self.dim_service(), "event": self.dim_event(), "provider": self.dim_provider(),
                "category": self.dim_category(), "evaluation": self.dim_evaluation(),
                "beneficiary": self.dim_beneficiary(), "complaint": self.dim_complaint(),
                "date": self.dim_date()}

    def dimensions(self) -> dict[str, DataFrame]:
        return {"reservation": self.dim_reservation()} | self.lookup_dimensions()

    def fact(self, mode: str = "overwrite") -> DataFrame:
        """The reservation fact; written (``overwrite`` or ``append``) when a target is set."""
        if "fact" not in self._built and self.reuse_fact and self.target_dir is None:
            self._built["fact"] = self._shared("fact_reservations", self._shared_fact)
        if "fact" not in self._built:
            fact = build_fact(self.src, self.dimensions())
            if self.target_dir is not None:
                path = f"{self.target_dir.rstrip('/')}/fact_reservations"
                written = storage.write_table(fact, path, mode=mode)
                fact = self.spark.read.parquet(written) if mode == "overwrite" else storage.read_current(self.spark, path)
                fact = fact.select(*FACT_COLUMNS)
            self._built["fact"] = fact
        return self._built["fact"]


# --------------------------------------------------------------------------
# Load jobs over a source folder.  Each writes under the session's warehouse
# folder for that source (see ``storage.warehouse_root``) and returns the
# table as written.

def run_load_dim_beneficiary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Beneficiary dimension: blank contacts defaulted, stable keys, upsert."""
    return Warehouse.persisted(spark, source_dir).dim_beneficiary()


def run_load_dim_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provider dimension: missing emails defaulted, stable keys, upsert."""
    return Warehouse.persisted(spark, source_dir).dim_provider()


def run_load_dim_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category dimension: one row per category with its last subcategory."""
    return Warehouse.persisted(spark, source_dir).dim_category()


def run_load_dim_service(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service dimension: first title ever loaded is kept (set on insert only)."""
    return Warehouse.persisted(spark, source_dir).dim_service()


def run_load_dim_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event dimension with event dates parsed from Java date text."""
    return Warehouse.persisted(spark, source_dir).dim_event()


def run_load_dim_reservation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reservation dimension, rebuilt each run: first row per id, NULL status dropped."""
    return Warehouse.persisted(spark, source_dir).dim_reservation()


def run_load_dim_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluation dimension, rebuilt each run, comments and their NULLs kept."""
    return Warehouse.persisted(spark, source_dir).dim_evaluation()


def run_load_dim_complaint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complaint dimension: first row per complaint, missing subjects defaulted."""
    return Warehouse.persisted(spark, source_dir).dim_complaint()


def run_load_dim_competitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Competitor dimension: first row per business key, bound by column name."""
    return Warehouse.persisted(spark, source_dir).dim_competitor()


def run_load_fact_reservations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every dimension, then build and write the reservation fact."""
    return Warehouse.persisted(spark, source_dir).fact(mode="overwrite")


def fact_keys_v2(src: Sources, d: dict[str, DataFrame]) -> DataFrame:
    """Earlier fact layout: three inner key lookups per reservation row, no
    collapse, so re-sent reservation rows stay (``load_seq`` tells them apart)."""
    r = src.table("reservations", ["load_seq", "id_reservation", "id_event", "id_service"])
    r = r.join(d["reservation"].select(F.col("bk_reservation").alias("id_reservation"), "reservation_sk"),
               "id_reservation", "inner")
    r = r.join(d["event"].select(F.col("bk_event").alias("id_event"), "event_sk"), "id_event", "inner")
    r = r.join(d["service"].select(F.col("service_bkey").alias("id_service"), "service_key"),
               "id_service", "inner")
    return r.select("load_seq", "reservation_sk", "event_sk", "service_key")


def run_load_fact_keys_v2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve reservation, event and service keys per reservation row and append
    them to the key-only fact table."""
    wh = Warehouse.persisted(spark, source_dir)
    rows = fact_keys_v2(wh.src, {"reservation": wh.dim_reservation(), "event": wh.dim_event(),
                                 "service": wh.dim_service()})
    path = f"{wh.target_dir}/fact_keys_v2"
    # Append load: a run adds its rows; the returned frame is this run's rows.
    return spark.read.parquet(storage.write_table(rows, path, mode="append"))


def run_load_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dimension, 2022-01-01 for 1,826 days, upserted on ``date_id``."""
    return Warehouse.persisted(spark, source_dir).dim_date()


def run_create_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create a new, empty warehouse, let the loads fill its tables, and count the values of each column."""
    root = f"{storage.warehouse_root(spark, source_dir)}/created-{uuid.uuid4().hex[:12]}"
    schemas.create_warehouse(spark, root)
    wh = Warehouse(spark, source_dir, root)
    wh.dim_competitor()
    wh.fact()
    counts = []
    for name in LOADED_TABLES:
        columns = [c.split(" ") for c in schemas.STAR_SCHEMAS[name].split(", ")]
        found = F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.lit(k).alias("position"),
                                   F.lit(kind).alias("data_type"), F.count("*").alias("rows"), F.count(column).alias("filled"))
                          for k, (column, kind) in enumerate(columns, start=1)])
        counts.append(storage.read_current(spark, f"{root}/{name}").agg(found.alias("found")).select(F.inline("found")))
    return reduce(DataFrame.unionByName, counts)
