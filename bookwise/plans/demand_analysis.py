"""Analyses of the daily demand series: audits, gaps, summaries, profiles,
correlations, the holdout split, cross-validation cutoffs and the choice of
categories long enough to model on their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookwise.functions import weekday0
from bookwise.operators import stats
from bookwise.operators import timeseries as ts
from bookwise.plans import demand


def series_audit(by_category: DataFrame) -> DataFrame:
    """Per category: first and last day, days in range, days with data, missing
    days and observed zero-demand days."""
    out = by_category.groupBy("category").agg(
        F.min("ds").alias("first_day"), F.max("ds").alias("last_day"),
        F.count_distinct("ds").alias("days_with_data"),
        F.count_if(F.col("y") == 0).alias("zero_days"))
    in_range = (F.datediff("last_day", "first_day") + 1).cast("int")
    return out.select("category", "first_day", "last_day", in_range.alias("days_in_range"),
                      "days_with_data", (in_range - F.col("days_with_data")).cast("bigint").alias("missing_days"),
                      F.col("zero_days").cast("bigint").alias("zero_days"))


def weekday_profile(filled: DataFrame) -> DataFrame:
    """Mean daily demand by weekday (Monday 0) and by calendar month."""
    wd = filled.groupBy(weekday0("ds").alias("value")).agg(
        F.avg("y").alias("mean_y"), F.count(F.lit(1)).alias("days")).withColumn("grouping", F.lit("weekday"))
    mo = filled.groupBy(F.month("ds").alias("value")).agg(
        F.avg("y").alias("mean_y"), F.count(F.lit(1)).alias("days")).withColumn("grouping", F.lit("month"))
    return wd.unionByName(mo).select("grouping", F.col("value").cast("int"), "mean_y", "days")


def holdout_split(features: DataFrame, days: int = 30) -> DataFrame:
    """``test`` for the last ``days`` days (ds > max - days), ``train`` before."""
    last = features.agg(F.max("ds")).first()[0]
    return features.select("ds", "y", F.when(F.col("ds") > F.date_sub(F.lit(last), days), "test")
                           .otherwise("train").alias("split"))


def cv_cutoffs(filled: DataFrame, initial: int = 365, period: int = 90, horizon: int = 30) -> DataFrame:
    """Rolling-origin cutoffs ``M - horizon, M - horizon - period, ...`` while at
    least ``initial`` days of history remain, with the training size and the
    horizon window of each."""
    lo, hi = filled.agg(F.min("ds"), F.max("ds")).first()
    spark = filled.sparkSession
    if lo is None:
        return spark.createDataFrame([], "cutoff DATE, train_rows BIGINT, horizon_start DATE, horizon_end DATE")
    span = (hi - lo).days
    steps = max(0, (span - horizon - initial) // period + 1) if span - horizon >= initial else 0
    cut = spark.range(steps).select(F.date_sub(F.lit(hi), F.lit(horizon) + F.col("id").cast("int") * period)
                                    .alias("cutoff"))
    # Running row count per day, joined on the cutoff day (an equi-join).
    running = filled.select("ds", F.count(F.lit(1)).over(Window.orderBy("ds").rowsBetween(
        Window.unboundedPreceding, 0)).alias("train_rows"))
    return (cut.join(running, cut["cutoff"] == running["ds"], "left")
            .select("cutoff", F.coalesce("train_rows", F.lit(0)).cast("bigint").alias("train_rows"),
                    F.date_add("cutoff", 1).alias("horizon_start"),
                    F.date_add("cutoff", horizon).alias("horizon_end")))


def eligible_categories(by_category_id: DataFrame, min_days: int = 60) -> DataFrame:
    """Category keys with at least ``min_days`` distinct observed days."""
    out = by_category_id.where(F.col("category_id").isNotNull()).groupBy("category_id").agg(
        F.count_distinct("ds").alias("observed_days"), F.min("ds").alias("first_day"),
        F.max("ds").alias("last_day"))
    return out.where(F.col("observed_days") >= min_days)


FULL_NUMERIC = [c for c in demand.FULL_FEATURES if c not in ("ds", "y")]


def run_demand_series_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit of each category's daily demand series."""
    return series_audit(demand.daily_by_category(spark, source_dir))


def run_missing_demand_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar days inside each category's range without a demand row."""
    return ts.missing_steps(demand.daily_by_category(spark, source_dir), "ds", "category") \
        .select("category", "ds")


def run_describe_daily_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary statistics of the dense daily series and its regressors."""
    return stats.describe(demand.run_daily_demand_filled(spark, source_dir), ["y", "marketing_spend", "visitors"])


def run_demand_weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean daily demand by weekday and by month."""
    return weekday_profile(demand.run_daily_demand_filled(spark, source_dir))


def run_demand_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of each full feature with demand."""
    return stats.correlate_with(demand.run_demand_features_full(spark, source_dir), FULL_NUMERIC, "y")


def run_demand_holdout_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last 30 days marked as holdout."""
    return holdout_split(demand.run_demand_features_compact(spark, source_dir))


def run_forecast_cv_cutoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rolling-origin cross-validation cutoffs (initial 365, period 90, horizon 30)."""
    return cv_cutoffs(demand.run_daily_demand_filled(spark, source_dir))


def run_eligible_category_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories with at least 60 observed days."""
    return eligible_categories(demand.run_daily_demand_by_category_id(spark, source_dir))
