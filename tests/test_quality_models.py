import math

import numpy as np
import pandas as pd

from bookwise.operators import forecaster as fc
from bookwise.operators import impute, quality


def test_quality_scores_fixture(spark):
    # Made-up rows: a duplicate, a missing date and an unparseable date.
    df = spark.createDataFrame([(1, "2022-01-01"), (1, "2022-01-01"), (2, None), (3, "bad")],
                               "id long, event_date string")
    r = quality.quality_scores(df, "t", exclude=()).first()
    assert (r.completeness, r.uniqueness, r.validity, r.overall) == (87.5, 75.0, 50.0, 70.83)


def test_missing_values(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "x"), (4, None)], "id long, v string")
    rows = {r.column_name: (r.missing, r.pct) for r in quality.missing_values(df, "t").collect()}
    assert rows == {"id": (0, 0.0), "v": (2, 50.0)}


def test_knn_fixture(spark):
    df = spark.createDataFrame([("d1", 1, 1.0, 10.0), ("d2", 2, 3.0, 40.0), ("r", 3, 0.0, None)],
                               "id string, load_seq long, x double, t double")
    out = {r.id: (r.t, r.imputed) for r in impute.knn_impute(df, "id", "load_seq", "t", ["x"], k=2).collect()}
    assert math.isclose(out["r"][0], 17.5, rel_tol=1e-9) and out["r"][1] is True
    assert out["d1"] == (10.0, False)


def test_knn_zero_distance_uses_plain_mean(spark):
    df = spark.createDataFrame([("d1", 1, 1.0, 10.0), ("d2", 2, 1.0, 20.0), ("d3", 3, 2.0, 99.0),
                                ("r", 4, 1.0, None), ("lonely", 5, None, None)],
                               "id string, load_seq long, x double, t double")
    out = {r.id: r.t for r in impute.knn_impute(df, "id", "load_seq", "t", ["x"], k=3).collect()}
    assert out["r"] == 15.0
    assert math.isclose(out["lonely"], (10 + 20 + 99) / 3)


def test_forecaster_recovers_weekly_pattern_and_components_add_up():
    rng = np.random.default_rng(0)
    ds = pd.date_range("2022-01-01", periods=400, freq="D")
    y = 30 + np.array([0, 0, 0, 0, 4, 9, 7])[ds.dayofweek] + rng.normal(0, 0.5, 400)
    pdf = pd.DataFrame({"ds": ds.date, "y": y, "is_weekend": (ds.dayofweek >= 5).astype(float),
                        "_role": np.where(np.arange(400) < 370, "train", "predict")})
    out = fc.fit_predict(pdf, ["is_weekend"], fc.TUNED)
    test = out[out._role == "predict"]
    assert np.mean(np.abs(test.y - test.yhat)) < np.mean(np.abs(test.y - y[:370].mean()))
    assert np.allclose(out.yhat, out.trend + out.weekly + out.yearly + out.regressors, rtol=1e-9)
    assert (out.yhat_lower <= out.yhat).all() and (out.yhat <= out.yhat_upper).all()
