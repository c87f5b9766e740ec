"""Evaluation metrics as single native aggregations over ``(y, yhat)`` rows.

Each builder returns a Column aggregate, so a metric per series is
``df.groupBy(keys).agg(mae("y", "yhat"), ...)`` and runs as a partial
aggregation.  Three MAPE definitions and two accuracy definitions are used by
different reports, so each has its own name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _e(y: str, yhat: str) -> Column:
    return F.col(y) - F.col(yhat)


def mae(y: str = "y", yhat: str = "yhat") -> Column:
    return F.avg(F.abs(_e(y, yhat))).alias("mae")


def rmse(y: str = "y", yhat: str = "yhat") -> Column:
    e = _e(y, yhat)
    return F.sqrt(F.avg(e * e)).alias("rmse")


def r2(y: str = "y", yhat: str = "yhat") -> Column:
    """``1 - SSE / SST``; a constant target gives 1 when predicted exactly, else 0."""
    e = _e(y, yhat)
    sse, sst = F.sum(e * e), F.var_pop(y) * F.count(F.col(y))
    return F.when(sst > 0, 1 - sse / sst).when(sse == 0, 1.0).otherwise(0.0).alias("r2")


def mape_epsilon(y: str = "y", yhat: str = "yhat", eps: float = 1e-9) -> Column:
    """``100 * mean(|e| / (y + eps))`` over every row (large on zero days)."""
    return (F.avg(F.abs(_e(y, yhat)) / (F.col(y) + F.lit(eps))) * 100.0).alias("mape")


def mape_nonzero(y: str = "y", yhat: str = "yhat", empty_zero_only: bool = False) -> Column:
    """Percent MAPE over ``y > 0``.  With no such row: 0 when predictions sum to
    0, else 100; with ``empty_zero_only`` always 0."""
    m = F.avg(F.when(F.col(y) > 0, F.abs(_e(y, yhat)) / F.col(y))) * 100.0
    fallback = F.lit(0.0) if empty_zero_only else F.when(F.sum(yhat) == 0, 0.0).otherwise(100.0)
    return F.coalesce(m, fallback).alias("mape")


def mape_fraction(y: str = "y", yhat: str = "yhat") -> Column:
    """MAPE as a fraction over ``y > 0`` (NULL when there is none)."""
    return F.avg(F.when(F.col(y) > 0, F.abs(_e(y, yhat)) / F.col(y))).alias("mape")


def wape_accuracy(y: str = "y", yhat: str = "yhat") -> Column:
    """``max(0, 100 * (1 - sum|e| / sum y))``; zero actuals: 100 if predictions sum to 0, else 0."""
    sy, sp, se = F.sum(y), F.sum(yhat), F.sum(F.abs(_e(y, yhat)))
    return (F.when(sy == 0, F.when(sp == 0, 100.0).otherwise(0.0))
            .otherwise(F.greatest(F.lit(0.0), 100.0 * (1 - se / sy)))).alias("accuracy")


def volume_scores(y: str = "y", yhat: str = "yhat") -> list[Column]:
    """Accuracy and MAPE of total volume: with ``v = |sum y - sum yhat| / sum y``,
    ``max(0, 100 (1 - v))`` and ``min(100 v, 100)``; zero actuals give (100, 0)
    when predictions sum to 0, else (0, 100)."""
    sy, sp = F.sum(y), F.sum(yhat)
    v = F.abs(sy - sp) / sy
    acc = F.when(sy == 0, F.when(sp == 0, 100.0).otherwise(0.0)).otherwise(F.greatest(F.lit(0.0), 100 * (1 - v)))
    mape = F.when(sy == 0, F.when(sp == 0, 0.0).otherwise(100.0)).otherwise(F.least(100 * v, F.lit(100.0)))
    return [acc.alias("volume_accuracy"), mape.alias("volume_mape")]


def trend_vs_last_month(history_mean: float | None, forecast_mean: float | None) -> float:
    """Percent change from the recent mean to the forecast mean; 0 when the base is not positive."""
    if not history_mean or history_mean <= 0 or forecast_mean is None:
        return 0.0
    return (forecast_mean - history_mean) / history_mean * 100.0
