"""What must hold for every forecast and risk report, on the small sheets."""

import json
import math

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from bookwise.plans import demand, forecast


@pytest.fixture(scope="module")
def source():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def days(spark, source):
    return {r.ds: r.y for r in demand.run_demand_features_compact(spark, source).collect()}


def test_kpis_add_up(spark, source):
    rows = {r.Name: r for r in forecast.run_forecast_kpis(spark, source).collect()}
    accuracy, mape = rows["Model Accuracy (Tuned)"].Value, rows["MAPE (Risk Margin)"].Value
    assert len(rows) == 4 and math.isclose(accuracy + mape, 100, abs_tol=0.011) and 0 <= accuracy <= 100
    assert rows["Total Forecasted Reservations"].Value >= 0


def test_series_covers_history_and_thirty_days(spark, source, days):
    series = forecast.run_forecast_series(spark, source).collect()
    assert all(0 <= r.Lower_Bound <= r.Prediction <= r.Upper_Bound for r in series)
    future = [r.Date for r in series if r.Date > max(days)]
    assert len(future) == len(set(future)) == 30 and {r.Date for r in series} >= set(days)
    known = {(r.ds, r.category): r.y for r in demand.run_daily_demand_by_category(spark, source).collect()}
    assert {(r.Date, r.Category): r.Actual for r in series if r.Actual is not None} == known


def test_components_and_history_agree(spark, source, days):
    parts = {r.ds: r for r in forecast.run_forecast_components(spark, source).collect()}
    assert all(math.isclose(r.yhat, r.trend + r.weekly + r.yearly + r.regressors, rel_tol=1e-6, abs_tol=1e-9) for r in parts.values())
    weekly = {}
    for ds, r in parts.items():
        weekly.setdefault(ds.weekday(), set()).add(r.weekly)
    assert all(max(v) - min(v) < 1e-6 for v in weekly.values())
    history = forecast.run_forecast_history_table(spark, source).collect()
    assert {r.ds: r.y for r in history if r.kind == "fitted"} == days
    assert all(abs(r.yhat - parts[r.ds].yhat) <= 0.0051 and r.yhat_lower >= 0 and (r.kind == "fitted") == (r.y is not None) for r in history)


def test_backtest_beats_the_mean_and_never_sees_the_holdout(spark):
    days = spark.range(500).select(F.date_add(F.lit("2022-01-01").cast("date"), F.col("id").cast("int")).alias("ds"))
    planted = days.select("ds", (20 + 15 * (F.dayofweek("ds") == 6).cast("int") + F.pmod(F.xxhash64("ds"), F.lit(3))).cast("double").alias("y"),
                          *[F.lit(0.0).alias(c) for c in ("marketing_lag7", "visitors_roll7")], F.dayofweek("ds").isin(1, 7).cast("double").alias("is_weekend"))
    found = forecast.backtest(planted).collect()
    mean = planted.orderBy("ds").limit(470).agg(F.avg("y")).first()[0]
    assert len(found) == 30
    assert sum(r.abs_error for r in found) < 0.3 * sum(abs(r.y - mean) for r in found)
    last = planted.agg(F.max("ds")).first()[0]
    hidden = planted.withColumn("y", F.when(F.datediff(F.lit(last), "ds") < 30, F.lit(999.0)).otherwise(F.col("y")))
    assert [r.yhat for r in forecast.backtest(hidden).orderBy("ds").collect()] == [r.yhat for r in forecast.backtest(planted).orderBy("ds").collect()]


def test_cross_validation_and_tuning(spark, source, days):
    cv = forecast.run_forecast_cv_metrics(spark, source).collect()
    assert [r.horizon_days for r in sorted(cv)] == list(range(1, 31)) and len({r.points for r in cv}) == 1
    assert all(r.rmse >= r.mae >= 0 for r in cv)
    grid = forecast.run_tune_forecaster(spark, source).collect()
    best = [r for r in grid if r.is_best]
    assert len(grid) == 32 and len(best) == 1 and best[0].score == min(r.score for r in grid)


def test_category_forecasts_and_their_accuracy(spark, source):
    ahead = forecast.run_forecast_by_category(spark, source).collect()
    assert all(0 <= r.yhat_lower <= r.yhat <= r.yhat_upper for r in ahead)
    categories = {r.category_id for r in ahead}
    assert len(ahead) == 30 * len(categories)
    scores = forecast.run_forecast_accuracy_by_category(spark, source).collect()
    assert {r.category_id for r in scores if r.model == "category"} == categories
    assert [r.category_id for r in scores if r.model == "global"] == [None]
    for r in scores:
        assert r.mae >= abs(r.actual_total - r.predicted_total) / 30 - 1e-9
        assert math.isclose(r.volume_accuracy, max(0, 100 * (1 - abs(r.actual_total - r.predicted_total) / r.actual_total)))


def test_published_tables_and_document(spark, source, days):
    rows = {r.table_name: r.rows for r in forecast.run_publish_forecast(spark, source).collect()}
    assert rows["forecast_global"] == len(days) + 30 and rows["metrics_global"] == 1
    assert rows["forecast_by_category"] == 30 * rows["metrics_by_category"]
    document = json.loads(forecast.run_forecast_dashboard_document(spark, source).toJSON().first())
    assert [len(document[k]) for k in ("history", "future", "holdout")] == [90, 30, 30]
    error = [abs(h["y"] - h["yhat"]) for h in document["holdout"]]
    assert math.isclose(document["metrics"]["mae"], sum(error) / 30)
