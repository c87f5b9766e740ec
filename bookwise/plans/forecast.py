"""Demand forecasting jobs: backtest, refit and 30-day forecast of the daily
series, its KPI and series tables, decomposition, rolling-origin validation,
grid search, per-category models, the dashboard document and publication.

All fits run through ``forecaster.forecast_groups``: a grouped
``applyInPandas`` where each group is one (series, cutoff, settings) fit.
The daily series under them is materialised once per job, so the star schema
is not rebuilt for every branch.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookwise.functions import clip_lower, is_weekend
from bookwise.operators import forecaster as fc
from bookwise.operators import metrics
from bookwise.operators import timeseries as ts
from bookwise.plans import demand, demand_analysis
from bookwise.plans.warehouse import Warehouse
from bookwise.sources import delimited, storage

REGRESSORS = ["marketing_lag7", "visitors_roll7", "is_weekend"]
CATEGORY_REGRESSORS = ["marketing_lag7_norm", "marketing_roll14_norm", "visitors_roll7_norm", "is_weekend"]
HORIZON = 30
GRID_CHANGEPOINT = (0.001, 0.05, 0.1, 0.5)
GRID_SEASONALITY = (0.01, 0.1, 1.0, 10.0)
GRID_MODE = ("additive", "multiplicative")
FAILED_SCORE = 1e9

KPI_SCHEMA = "Visual_Type STRING, Name STRING, Value DOUBLE, Status STRING"


def _tag_last_rows(df: DataFrame, n: int, time: str = "ds", keys=None) -> DataFrame:
    k = ts._keys(keys)
    w = (Window.partitionBy(*k) if k else Window.partitionBy()).orderBy(F.col(time).desc())
    return df.withColumn("_from_end", F.row_number().over(w))


def backtest_input(features: DataFrame, days: int = HORIZON) -> DataFrame:
    """Training rows and the last ``days`` rows to predict from their actual regressors."""
    tagged = _tag_last_rows(features, days)
    return tagged.withColumn("_role", F.when(F.col("_from_end") <= days, "predict").otherwise("train")) \
        .drop("_from_end").withColumn("series", F.lit("all"))


def future_input(features: DataFrame, regressors: list[str], horizon: int = HORIZON, keys=None,
                 window: int = 30) -> DataFrame:
    """History (train) plus ``horizon`` future days per series; future regressors
    are the mean of the series' last ``window`` rows, the weekend flag exact."""
    k = ts._keys(keys) or ["series"]
    base = features if keys else features.withColumn("series", F.lit("all"))
    tagged = _tag_last_rows(base, window, keys=k)
    tail = tagged.where(F.col("_from_end") <= window).groupBy(*k).agg(
        F.max("ds").alias("_last"), *[F.avg(r).alias(r) for r in regressors if r != "is_weekend"])
    fut = tail.select(*k, F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon))).alias("ds"),
                      *[r for r in regressors if r != "is_weekend"])
    fut = fut.withColumn("is_weekend", is_weekend("ds").cast("double")) if "is_weekend" in regressors else fut
    hist = base.select(*k, "ds", F.col("y").cast("double").alias("y"),
                       *[F.col(r).cast("double").alias(r) for r in regressors]).withColumn("_role", F.lit("train"))
    fut = fut.select(*k, "ds", F.lit(None).cast("double").alias("y"),
                     *[F.col(r).cast("double").alias(r) for r in regressors]).withColumn("_role", F.lit("predict"))
    return hist.unionByName(fut)


def _model_input(df: DataFrame, regressors: list[str], keys: list[str]) -> DataFrame:
    return df.select(*keys, "ds", F.col("y").cast("double").alias("y"),
                     *[F.col(r).cast("double").alias(r) for r in regressors], "_role")


def backtest(features: DataFrame, settings: fc.ForecastSettings = fc.TUNED, days: int = HORIZON) -> DataFrame:
    """Fit all but the last ``days`` rows and predict them (clipped at 0)."""
    inp = _model_input(backtest_input(features, days), REGRESSORS, ["series"])
    out = fc.forecast_groups(inp, ["series"], REGRESSORS, settings)
    return out.where(F.col("_role") == "predict").select(
        "ds", "y", clip_lower("yhat", 0.0).alias("yhat"),
        F.abs(F.col("y") - clip_lower("yhat", 0.0)).alias("abs_error"))


def final_forecast(features: DataFrame, settings: fc.ForecastSettings = fc.TUNED,
                   horizon: int = HORIZON) -> DataFrame:
    """Refit on all history and predict history plus ``horizon`` future days."""
    inp = _model_input(future_input(features, REGRESSORS, horizon), REGRESSORS, ["series"])
    return fc.forecast_groups(inp, ["series"], REGRESSORS, settings).drop("series")


def volume_scores(bt: DataFrame, n_rows: int, min_rows: int = 60) -> tuple[float, float]:
    """(accuracy, mape) from total volumes: ``v = |sum y - sum yhat| / sum y``."""
    if n_rows <= min_rows:
        return 0.0, 100.0
    sy, sp = bt.agg(F.sum("y"), F.sum("yhat")).first()
    sy, sp = float(sy or 0.0), float(sp or 0.0)
    if sy == 0:
        return (100.0, 0.0) if sp == 0 else (0.0, 100.0)
    v = abs(sy - sp) / sy
    return max(0.0, 100.0 * (1 - v)), min(100.0 * v, 100.0)


def forecast_kpis(features: DataFrame, settings: fc.ForecastSettings = fc.TUNED) -> DataFrame:
    """Four KPI rows: 30-day clipped total, trend vs last month, volume accuracy and MAPE."""
    spark = features.sparkSession
    n = features.count()
    if n == 0:
        return spark.createDataFrame([], KPI_SCHEMA)
    acc, mape = volume_scores(backtest(features, settings), n) if n > 60 else (0.0, 100.0)
    fut = final_forecast(features, settings).where(F.col("_role") == "predict") \
        .select(clip_lower("yhat", 0.0).alias("p"))
    total, fmean = fut.agg(F.sum("p"), F.avg("p")).first()
    last = features.agg(F.max("ds")).first()[0]
    base = features.where(F.col("ds") >= F.date_sub(F.lit(last), 30)).agg(F.avg("y")).first()[0] or 0.0
    trend = ((fmean - base) / base * 100.0) if base > 0 and fmean is not None else 0.0
    rows = [("KPI", "Total Forecasted Reservations", float(round(total or 0.0)), "Next 30 Days"),
            ("KPI", "Trend vs Last Month", round(trend, 2), "Growth/Decline"),
            ("Indicator", "Model Accuracy (Tuned)", round(acc, 2), "Optimized Model"),
            ("Indicator", "MAPE (Risk Margin)", round(mape, 2), "Confidence Margin")]
    return spark.createDataFrame(rows, KPI_SCHEMA)


def forecast_series(final: DataFrame, by_category: DataFrame) -> DataFrame:
    """Global forecast (bounds clipped at 0) left-joined to per-category actuals;
    dates without a category row are labelled 'Forecast/Total'."""
    f = final.select(F.col("ds").alias("Date"), clip_lower("yhat", 0.0).alias("Prediction"),
                     clip_lower("yhat_lower", 0.0).alias("Lower_Bound"),
                     clip_lower("yhat_upper", 0.0).alias("Upper_Bound"))
    a = by_category.select(F.col("ds").alias("Date"), F.col("category").alias("Category"),
                           F.col("y").cast("bigint").alias("Actual"))
    return f.join(a, "Date", "left").select(
        "Date", "Prediction", "Lower_Bound", "Upper_Bound",
        F.coalesce("Category", F.lit("Forecast/Total")).alias("Category"), "Actual")


def history_table(final: DataFrame, last_ds) -> DataFrame:
    """Rounded forecast labelled fitted or future, with the actual demand for fitted days."""
    fitted = F.col("ds") <= F.lit(last_ds)
    return final.select("ds", F.bround("yhat", 2).alias("yhat"),
                        clip_lower(F.bround("yhat_lower", 2), 0.0).alias("yhat_lower"),
                        F.bround("yhat_upper", 2).alias("yhat_upper"),
                        F.when(fitted, "fitted").otherwise("future").alias("kind"),
                        F.when(fitted, F.col("y")).alias("y"))


def components(final: DataFrame) -> DataFrame:
    return final.select("ds", "trend", "weekly", "yearly", "regressors", "yhat")


# --------------------------------------------------------------------------
# Rolling-origin validation and grid search.

def cutoff_dates(filled: DataFrame, initial: int = 365, period: int = 90, horizon: int = HORIZON) -> list:
    return [r["cutoff"] for r in demand_analysis.cv_cutoffs(filled, initial, period, horizon)
            .select("cutoff").collect()]


def cv_input(features: DataFrame, cutoffs: list, horizon: int = HORIZON) -> DataFrame:
    """Each row copied to every cutoff whose training or horizon window holds it
    (a generator over a short literal list, not a join)."""
    cuts = F.array(*[F.lit(c) for c in cutoffs])
    rows = features.withColumn("cutoff", F.explode(F.filter(cuts, lambda c: F.col("ds") <= F.date_add(c, horizon))))
    return rows.withColumn("_role", F.when(F.col("ds") <= F.col("cutoff"), "train").otherwise("predict"))


def horizon_metrics(pred: DataFrame, keys=None) -> DataFrame:
    """MAE, RMSE and MAPE (a fraction, over y > 0 only) per days ahead."""
    k = ts._keys(keys)
    e = F.col("y") - F.col("yhat")
    return (pred.withColumn("horizon_days", F.datediff("ds", "cutoff"))
                .groupBy(*k, "horizon_days")
                .agg(F.count(F.lit(1)).alias("points"), F.avg(F.abs(e)).alias("mae"),
                     F.sqrt(F.avg(e * e)).alias("rmse"),
                     F.count_if(F.isnan("yhat") | F.col("yhat").isNull()).alias("failed"),
                     F.avg(F.when(F.col("y") > 0, F.abs(e) / F.col("y"))).alias("mape")))


def cross_validate(features: DataFrame, cutoffs: list, settings: fc.ForecastSettings = fc.TUNED) -> DataFrame:
    spark = features.sparkSession
    if not cutoffs:
        return spark.createDataFrame([], "horizon_days INT, points BIGINT, mae DOUBLE, rmse DOUBLE, mape DOUBLE")
    inp = _model_input(cv_input(features, cutoffs), REGRESSORS, ["cutoff"])
    out = fc.forecast_groups(inp, ["cutoff"], REGRESSORS, settings).where(F.col("_role") == "predict")
    return horizon_metrics(out).select(F.col("horizon_days").cast("int"), "points", "mae", "rmse", "mape")


def tune(features: DataFrame, cutoffs: list) -> DataFrame:
    """Score the 32-candidate grid by rolling-origin validation in one grouped job."""
    spark = features.sparkSession
    grid = [(cp, sp, m) for cp in GRID_CHANGEPOINT for sp in GRID_SEASONALITY for m in GRID_MODE]
    cand = spark.createDataFrame([(i, cp, sp, m) for i, (cp, sp, m) in enumerate(grid)],
                                 "position INT, changepoint_prior DOUBLE, seasonality_prior DOUBLE, mode STRING")
    if cutoffs:
        rows = cv_input(features, cutoffs)
        keys = ["position", "changepoint_prior", "seasonality_prior", "mode", "cutoff"]
        # The grid is a 32-entry literal: every daily row is copied once per candidate.
        lit_grid = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(cp).alias("changepoint_prior"),
                                      F.lit(sp).alias("seasonality_prior"), F.lit(m).alias("mode"))
                             for i, (cp, sp, m) in enumerate(grid)])
        inp = rows.withColumn("_cand", F.explode(lit_grid)).select("*", "_cand.*").drop("_cand")
        inp = _model_input(inp, REGRESSORS, keys)
        out = fc.forecast_groups(inp, keys, REGRESSORS, setting_cols=True).where(F.col("_role") == "predict")
        per_h = horizon_metrics(out, ["position"]).groupBy("position").agg(
            F.sum("failed").alias("_bad"),
            F.avg("mape").alias("_mape"), F.avg("rmse").alias("_rmse"),
            F.count_if(F.col("mape").isNull()).alias("_nomape"), F.count(F.lit(1)).alias("_h"))
        scored = cand.join(per_h, "position", "left")
        score = (F.when(F.col("_h").isNull() | (F.col("_bad") > 0) | F.isnan(F.coalesce("_rmse", F.lit(0.0))),
                        F.lit(FAILED_SCORE))
                  .when(F.col("_nomape") == 0, F.col("_mape")).otherwise(F.col("_rmse")))
    else:
        scored, score = cand, F.lit(FAILED_SCORE)
    scored = scored.withColumn("score", score.cast("double"))
    best = Window.orderBy(F.col("score").asc(), F.col("position").asc())
    return scored.withColumn("is_best", F.row_number().over(best) == 1).orderBy("position").select(
        "changepoint_prior", "seasonality_prior", "mode", "score", "is_best")


# --------------------------------------------------------------------------
# Per-category models.

def category_features(by_category_id: DataFrame, eligible: DataFrame) -> DataFrame:
    rows = by_category_id.join(eligible.select("category_id"), "category_id", "inner")
    return demand.full_features(rows.select("category_id", "ds", *[F.col(c).cast("double").alias(c) for c in (
        "y", "marketing_spend", "visitors", "new_beneficiaries", "avg_rating", "avg_price")]),
        keys="category_id", densify=False)


def forecast_categories(feats: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """One multiplicative model per category (parallel groups), history plus future rows."""
    inp = _model_input(future_input(feats, CATEGORY_REGRESSORS, horizon, keys=["category_id"]),
                       CATEGORY_REGRESSORS, ["category_id"])
    return fc.forecast_groups(inp, ["category_id"], CATEGORY_REGRESSORS, fc.NOTEBOOK)


def holdout_accuracy(predicted: DataFrame, model: str, keys: list[str]) -> DataFrame:
    """Totals, mean absolute error and volume accuracy of held-out days (``ds``, ``y``, ``yhat``) per group."""
    return predicted.groupBy(*keys).agg(
        F.min("ds").alias("holdout_start"), F.max("ds").alias("holdout_end"), F.sum("y").alias("actual_total"),
        F.sum("yhat").alias("predicted_total"), F.avg(F.abs(F.col("y") - F.col("yhat"))).alias("mae"), metrics.volume_scores()[0],
        F.count("*").alias("_days")).where("_days > 0").select(
        F.lit(model).alias("model"), F.col(keys[0]) if keys else F.lit(None).cast("bigint").alias("category_id"), "holdout_start",
        "holdout_end", "actual_total", "predicted_total", "mae", "volume_accuracy")


def category_backtest(feats: DataFrame, days: int = HORIZON) -> DataFrame:
    """Each category's last ``days`` rows, predicted by a model that is fitted without them."""
    tagged = _tag_last_rows(feats, days, keys=["category_id"])
    role = F.when(F.col("_from_end") <= days, "predict").otherwise("train")
    inp = _model_input(tagged.withColumn("_role", role), CATEGORY_REGRESSORS, ["category_id"])
    return (fc.forecast_groups(inp, ["category_id"], CATEGORY_REGRESSORS, fc.NOTEBOOK).where("_role = 'predict'")
            .select("category_id", "ds", "y", clip_lower("yhat", 0.0).alias("yhat")))


def category_future(fits: DataFrame) -> DataFrame:
    return fits.where(F.col("_role") == "predict").select(
        "category_id", "ds", clip_lower("yhat", 0.0).alias("yhat"), clip_lower("yhat_lower", 0.0).alias("yhat_lower"),
        clip_lower("yhat_upper", 0.0).alias("yhat_upper"))


def category_metrics(fits: DataFrame, last_rows: int = 30) -> DataFrame:
    """In-sample MAE and MAPE (percent, over y > 0; 0 when undefined) on each
    category's last ``last_rows`` history rows."""
    hist = _tag_last_rows(fits.where(F.col("_role") == "train"), last_rows, keys=["category_id"]) \
        .where(F.col("_from_end") <= last_rows)
    e = F.abs(F.col("y") - F.col("yhat"))
    return hist.groupBy("category_id").agg(
        F.avg(e).alias("mae"),
        F.coalesce(F.avg(F.when(F.col("y") > 0, e / F.col("y"))) * 100.0, F.lit(0.0)).alias("mape"))


# --------------------------------------------------------------------------
# Jobs.

class _Inputs:
    """The daily frames one forecasting job needs, built once and materialised."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark, self.source_dir = spark, source_dir
        self.wh = Warehouse.for_reports(spark, source_dir)
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, make):
        if name not in self._cache:
            self._cache[name] = storage.materialize(make(), self.source_dir)
        return self._cache[name]

    def by_category(self):
        return self._get("by_category", lambda: demand.demand_by_category(self.wh.fact(), self.wh.dim_category()))

    def by_category_id(self):
        return self._get("by_category_id", lambda: demand.demand_by_category_id(self.wh.fact()))

    def filled(self):
        return self._get("filled", lambda: demand.filled_daily_demand(self.by_category()))

    def compact(self):
        return self._get("compact", lambda: demand.compact_features(self.filled()))


def run_forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit on all but the last 30 days and score the holdout (empty for 60 rows or fewer)."""
    feats = _Inputs(spark, source_dir).compact()
    if feats.count() <= 60:
        return spark.createDataFrame([], "ds DATE, y DOUBLE, yhat DOUBLE, abs_error DOUBLE")
    return backtest(feats)


def run_forecast_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backtest, refit and forecast 30 days; four KPI rows, which replace the published table."""
    kpis = forecast_kpis(_Inputs(spark, source_dir).compact())
    path = storage.write_table(kpis, storage.warehouse_root(spark, source_dir) + "/published/forecast_kpis")
    return spark.read.parquet(path)


def run_forecast_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Global forecast with bounds beside per-category actuals."""
    inp = _Inputs(spark, source_dir)
    return forecast_series(final_forecast(inp.compact()), inp.by_category())


def run_forecast_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trend, weekly, yearly and regressor parts of the final daily model."""
    return components(final_forecast(_Inputs(spark, source_dir).compact()))


def run_forecast_history_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rounded forecast labelled fitted or future, beside actual demand."""
    feats = _Inputs(spark, source_dir).compact()
    last = feats.agg(F.max("ds")).first()[0]
    return history_table(final_forecast(feats), last)


def run_forecast_cv_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error by days ahead over rolling-origin cutoffs."""
    inp = _Inputs(spark, source_dir)
    return cross_validate(inp.compact(), cutoff_dates(inp.filled()))


def run_tune_forecaster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grid search of 32 settings by rolling-origin validation, fits in parallel."""
    inp = _Inputs(spark, source_dir)
    return tune(inp.compact(), cutoff_dates(inp.filled()))


def run_forecast_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """30-day forecasts from one model per eligible category; its in-sample errors go to a metrics table."""
    inp = _Inputs(spark, source_dir)
    feats = category_features(inp.by_category_id(), demand_analysis.eligible_categories(inp.by_category_id()))
    fits = storage.materialize(forecast_categories(feats), source_dir)
    storage.write_table(category_metrics(fits), storage.warehouse_root(spark, source_dir) + "/category_model_metrics")
    return category_future(fits)


def run_forecast_accuracy_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well each category's model, and the one for all bookings, predicts the last 30 days without having seen them."""
    inp = _Inputs(spark, source_dir)
    feats = category_features(inp.by_category_id(), demand_analysis.eligible_categories(inp.by_category_id()))
    every = holdout_accuracy(category_backtest(feats), "category", ["category_id"])
    return every.unionByName(holdout_accuracy(backtest(inp.compact()), "global", [])) if inp.compact().count() > 60 else every


def dashboard_document(features_full: DataFrame, history: DataFrame, bt: DataFrame) -> DataFrame:
    """One row: last 90 history points, future points, holdout points and holdout metrics.

    The three sources are tagged and unioned, and one aggregation builds all
    four fields (each array is bounded: 90, horizon and holdout points).
    """
    hist = _tag_last_rows(features_full, 90).where(F.col("_from_end") <= 90).select(
        F.lit("h").alias("_part"), "ds", F.col("y").cast("double").alias("y"),
        F.lit(None).cast("double").alias("yhat"), F.lit(None).cast("double").alias("yhat_lower"),
        F.lit(None).cast("double").alias("yhat_upper"))
    fut = history.where(F.col("kind") == "future").select(
        F.lit("f").alias("_part"), "ds", F.lit(None).cast("double").alias("y"), "yhat", "yhat_lower", "yhat_upper")
    hold = bt.select(F.lit("o").alias("_part"), "ds", "y", "yhat", F.lit(None).cast("double").alias("yhat_lower"),
                     F.lit(None).cast("double").alias("yhat_upper"))
    rows = hist.unionByName(fut).unionByName(hold)
    part = F.col("_part")
    e = F.when(part == "o", F.col("y") - F.col("yhat"))
    return rows.agg(
        F.sort_array(F.collect_list(F.when(part == "h", F.struct("ds", "y")))).alias("history"),
        F.sort_array(F.collect_list(F.when(part == "f", F.struct("ds", "yhat", "yhat_lower", "yhat_upper"))))
        .alias("future"),
        F.sort_array(F.collect_list(F.when(part == "o", F.struct("ds", "y", "yhat")))).alias("holdout"),
        F.struct(F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
                 (F.avg(F.abs(e) / (F.col("y") + F.lit(1e-9))) * 100.0).alias("mape")).alias("metrics"))


def run_forecast_dashboard_document(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nested dashboard document, also written as JSON."""
    inp = _Inputs(spark, source_dir)
    feats = inp.compact()
    full = demand.full_features(demand.daily_for_full_features(inp.by_category_id()))
    last = feats.agg(F.max("ds")).first()[0]
    hist = history_table(final_forecast(feats), last)
    bt = backtest(feats) if feats.count() > 60 else spark.createDataFrame(
        [], "ds DATE, y DOUBLE, yhat DOUBLE, abs_error DOUBLE")
    doc = storage.materialize(dashboard_document(full, hist, bt), source_dir)
    doc.coalesce(1).write.json(storage.new_version(spark, storage.warehouse_root(spark, source_dir) + "/dashboard_document"))
    return doc


def run_publish_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the global and per-category forecast and metrics tables (Parquet
    plus comma-separated copies with a header), metrics stamped with run time."""
    inp = _Inputs(spark, source_dir)
    feats = inp.compact()
    last = feats.agg(F.max("ds")).first()[0]
    run_at = datetime.now(timezone.utc).replace(tzinfo=None)
    glob = history_table(final_forecast(feats), last)
    bt = backtest(feats) if feats.count() > 60 else None
    e = F.col("y") - F.col("yhat")
    if bt is not None:
        mglob = bt.agg(F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
                       (F.avg(F.abs(e) / (F.col("y") + F.lit(1e-9))) * 100.0).alias("mape"))
    else:
        mglob = spark.createDataFrame([(None, None, None)], "mae DOUBLE, rmse DOUBLE, mape DOUBLE")
    mglob = mglob.withColumn("run_at", F.lit(run_at))
    feats_c = category_features(inp.by_category_id(), demand_analysis.eligible_categories(inp.by_category_id()))
    fits = storage.materialize(forecast_categories(feats_c), source_dir)
    tables = {"forecast_global": glob, "forecast_by_category": category_future(fits),
              "metrics_global": mglob,
              "metrics_by_category": category_metrics(fits).withColumn("run_at", F.lit(run_at))}
    root = storage.warehouse_root(spark, source_dir) + "/published"
    out = []
    for name, df in tables.items():
        written = spark.read.parquet(storage.write_table(df, f"{root}/{name}"))
        delimited.write_delimited(written, storage.new_version(spark, f"{root}/{name}_csv"), sep=",", header=True)
        out.append((name, written.count()))
    return spark.createDataFrame(out, "table_name STRING, rows BIGINT")


# --------------------------------------------------------------------------
# The basic dashboard preset: multiplicative model, WAPE accuracy and MAPE
# over non-zero days, unclipped totals.

BASIC_KPI_SCHEMA = "Name STRING, Value STRING, Status STRING"


def basic_scores(bt: DataFrame | None) -> tuple[float, float]:
    """(accuracy, mape) of the basic preset; series too short to backtest give (100, 0)."""
    if bt is None:
        return 100.0, 0.0
    from bookwise.operators import metrics
    r = bt.agg(metrics.wape_accuracy(), metrics.mape_nonzero(empty_zero_only=True)).first()
    return float(r["accuracy"]), float(r["mape"])


def forecast_kpis_basic(features: DataFrame) -> DataFrame:
    spark = features.sparkSession
    n = features.count()
    if n == 0:
        return spark.createDataFrame([], BASIC_KPI_SCHEMA)
    acc, mape = basic_scores(backtest(features, fc.BASIC) if n > 60 else None)
    total = final_forecast(features, fc.BASIC).where(F.col("_role") == "predict").agg(F.sum("yhat")).first()[0]
    rows = [("Forecasted Reservations", str(float(round(total or 0.0))), "Next 30 Days"),
            ("Model Accuracy", f"{round(acc, 1)}%", "Confidence"),
            ("MAPE Risk", f"{round(mape, 1)}%", "Error Margin")]
    return spark.createDataFrame(rows, BASIC_KPI_SCHEMA)


def forecast_series_basic(final: DataFrame, by_category: DataFrame) -> DataFrame:
    """Unclipped global forecast beside per-category actuals ('Total Forecast' when unmatched)."""
    f = final.select(F.col("ds").alias("Date"), F.col("yhat").alias("Prediction"),
                     F.col("yhat_lower").alias("Lower"), F.col("yhat_upper").alias("Upper"))
    a = by_category.select(F.col("ds").alias("Date"), F.col("category").alias("Category"),
                           F.col("y").cast("bigint").alias("Actual"))
    return f.join(a, "Date", "left").select("Date", "Prediction", "Lower", "Upper",
                                            F.coalesce("Category", F.lit("Total Forecast")).alias("Category"),
                                            "Actual")


def run_forecast_kpis_basic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Basic dashboard KPIs: 30-day total, WAPE accuracy and non-zero MAPE as text."""
    return forecast_kpis_basic(_Inputs(spark, source_dir).compact())


def run_forecast_series_basic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Basic dashboard series: unclipped forecast with bounds beside category actuals."""
    inp = _Inputs(spark, source_dir)
    return forecast_series_basic(final_forecast(inp.compact(), fc.BASIC), inp.by_category())
