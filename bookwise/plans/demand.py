"""Demand marts: daily reservation demand from the fact, densified series and
the regressors the forecasters use.

Column semantics follow the warehouse: ``y`` is the sum of the fact's
``reservations`` measure (a site-wide counter of the event day copied onto
each fact row), summed by reservation day.  Aggregations run as partial
(map-side) aggregates; the day-level windows that follow operate on a few
thousand rows per series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwise.functions import is_weekend, key_to_date, weekday0
from bookwise.operators import timeseries as ts
from bookwise.plans.warehouse import Warehouse
from bookwise.sources import storage


def _with_ds(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("reservation_date_fk").isNotNull()) \
               .withColumn("ds", key_to_date("reservation_date_fk"))


def demand_by_category_id(fact: DataFrame) -> DataFrame:
    """Per (day, category key) for rows with ``reservations > 0``: sums of
    reservations, marketing, visitors and new beneficiaries; mean rating and
    final price.  A NULL category key forms its own group."""
    f = _with_ds(fact).where(F.col("reservations") > 0)
    return (f.groupBy("ds", "category_id")
             .agg(F.sum("reservations").cast("bigint").alias("y"),
                  F.sum("marketing_spend").cast("bigint").alias("marketing_spend"),
                  F.sum("visitors").cast("bigint").alias("visitors"),
                  F.sum("new_beneficiaries").cast("bigint").alias("new_beneficiaries"),
                  F.avg("rating").alias("avg_rating"), F.avg("final_price").alias("avg_price")))


def demand_by_category(fact: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Per (day, category name): fact joined to the category dimension (rows
    without a category drop), reservations, marketing and visitors summed."""
    cats = dim_category.select("category_id", F.col("category_name").alias("category"))
    f = _with_ds(fact).join(cats, "category_id", "inner")
    return (f.groupBy("ds", "category")
             .agg(F.sum("reservations").cast("bigint").alias("y"),
                  F.sum("marketing_spend").cast("bigint").alias("marketing_spend"),
                  F.sum("visitors").cast("bigint").alias("visitors")))


def demand_by_day(fact: DataFrame) -> DataFrame:
    """Global daily sums, no category join (rows without a category count)."""
    return (_with_ds(fact).groupBy("ds")
            .agg(F.sum("reservations").cast("bigint").alias("y"),
                 F.sum("marketing_spend").cast("bigint").alias("marketing_spend"),
                 F.sum("visitors").cast("bigint").alias("visitors")))


def filled_daily_demand(by_category: DataFrame) -> DataFrame:
    """Roll per-category demand up to days and densify from the first to the
    last day, zero-filling missing days (values as DOUBLE)."""
    daily = by_category.groupBy("ds").agg(*[F.sum(c).cast("double").alias(c)
                                            for c in ("y", "marketing_spend", "visitors")])
    return ts.fill_gaps(daily, "ds")


def compact_features(filled: DataFrame, keys=None) -> DataFrame:
    """Three forecast regressors: marketing lagged 7 rows (0 before the start),
    trailing 7-row visitor mean, weekend flag.  All rows kept."""
    return filled.withColumns({
        "marketing_lag7": ts.lag("marketing_spend", 7, "ds", keys, fill=0),
        "visitors_roll7": ts.rolling_mean("visitors", 7, "ds", keys),
        "is_weekend": is_weekend("ds"),
    })


def category_features(by_category: DataFrame) -> DataFrame:
    """Per category: densify its own range (zeros), then the compact features."""
    dense = ts.fill_gaps(by_category.select("category", "ds", "y", "marketing_spend", "visitors"),
                         "ds", keys="category")
    out = compact_features(dense, keys="category")
    return out.select("category", "ds", "y", "marketing_spend", "visitors",
                      F.col("marketing_lag7").cast("bigint").alias("marketing_lag7"),
                      "visitors_roll7", F.col("is_weekend").cast("int").alias("is_weekend"))


FULL_FEATURES = ("ds", "y", "marketing_spend", "visitors", "new_beneficiaries", "avg_rating", "avg_price",
                 "marketing_lag7", "marketing_lag14", "marketing_roll14", "visitors_roll7",
                 "visitors_roll14", "dow", "month", "week_of_year", "is_weekend", "quarter", "y_lag7",
                 "y_lag14", "y_roll7", "marketing_lag7_norm", "marketing_roll14_norm",
                 "visitors_roll7_norm")


def full_features(daily: DataFrame, keys=None, densify: bool = True, warmup: int = 7) -> DataFrame:
    """The full notebook feature set on a daily frame with y, marketing_spend,
    visitors, new_beneficiaries, avg_rating and avg_price.

    Lags are NULL before the start; rolling means allow partial windows;
    ``y_roll7`` is the mean of the previous 7 rows.  Three regressors are
    min-max scaled per series before the first ``warmup`` rows are dropped.
    """
    k = ts._keys(keys)
    df = daily
    if densify:
        df = ts.fill_gaps(df, "ds", k)
    df = df.withColumns({
        "marketing_lag7": ts.lag("marketing_spend", 7, "ds", k),
        "marketing_lag14": ts.lag("marketing_spend", 14, "ds", k),
        "marketing_roll14": ts.rolling_mean("marketing_spend", 14, "ds", k),
        "visitors_roll7": ts.rolling_mean("visitors", 7, "ds", k),
        "visitors_roll14": ts.rolling_mean("visitors", 14, "ds", k),
        "dow": weekday0("ds"),
        "month": F.month("ds"),
        "week_of_year": F.weekofyear("ds"),
        "is_weekend": is_weekend("ds"),
        "quarter": F.quarter("ds"),
        "y_lag7": ts.lag("y", 7, "ds", k),
        "y_lag14": ts.lag("y", 14, "ds", k),
        "y_roll7": ts.rolling_mean("y", 7, "ds", k, shift=1),
    })
    df = ts.minmax_scale(df, ["marketing_lag7", "marketing_roll14", "visitors_roll7"], k)
    df = ts.drop_first_rows(df, warmup, "ds", k)
    return df.select(*k, *FULL_FEATURES)


def daily_for_full_features(by_category_id: DataFrame) -> DataFrame:
    """Roll the per-category-key extract up to days: sums of sums and
    unweighted means of the group means."""
    return (by_category_id.groupBy("ds")
            .agg(F.sum("y").cast("double").alias("y"),
                 F.sum("marketing_spend").cast("double").alias("marketing_spend"),
                 F.sum("visitors").cast("double").alias("visitors"),
                 F.sum("new_beneficiaries").cast("double").alias("new_beneficiaries"),
                 F.avg("avg_rating").alias("avg_rating"), F.avg("avg_price").alias("avg_price")))


# --------------------------------------------------------------------------
# Jobs over a source folder.

def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse.for_reports(spark, source_dir)


def run_daily_demand_by_category_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily demand extract per category key, with mean rating and price."""
    return demand_by_category_id(_wh(spark, source_dir).fact())


def run_daily_demand_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily demand per category name."""
    wh = _wh(spark, source_dir)
    return demand_by_category(wh.fact(), wh.dim_category())


def run_daily_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Global daily demand from the fact."""
    return demand_by_day(_wh(spark, source_dir).fact())


def daily_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-category daily demand, materialised once: the series jobs below read
    it more than once (range bounds, gap filling, windows), and it is a small
    day-level aggregate of the fact."""
    return storage.materialize(run_daily_demand_by_category(spark, source_dir), source_dir)


def daily_by_category_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-category-key daily demand, materialised once (see ``daily_by_category``)."""
    return storage.materialize(run_daily_demand_by_category_id(spark, source_dir), source_dir)


def run_daily_demand_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense daily demand series, zero-filled."""
    return filled_daily_demand(daily_by_category(spark, source_dir))


def run_demand_features_compact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense daily series with the three tuned-forecast regressors."""
    return compact_features(run_daily_demand_filled(spark, source_dir))


def run_category_demand_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-category dense daily demand with lag, rolling and weekend features."""
    return category_features(daily_by_category(spark, source_dir))


def run_demand_features_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full notebook feature set of the global daily series."""
    return full_features(daily_for_full_features(daily_by_category_id(spark, source_dir)))
