import datetime as dt
import math

import numpy as np

from bookwise.operators import stats
from bookwise.operators import timeseries as ts
from bookwise.plans import demand_analysis


def _series(spark, rows):
    return spark.createDataFrame(rows, "ds date, y double")


def test_fill_gaps_and_rolling(spark):
    df = _series(spark, [(dt.date(2022, 1, 1), 4.0), (dt.date(2022, 1, 3), 8.0)])
    filled = ts.fill_gaps(df, "ds").orderBy("ds")
    assert [r.y for r in filled.collect()] == [4.0, 0.0, 8.0]
    out = filled.select(ts.rolling_mean("y", 7, "ds").alias("m"), ts.rolling_mean("y", 7, "ds", shift=1).alias("s"))
    rows = out.collect()
    assert [r.m for r in rows] == [4.0, 2.0, 4.0]
    assert [r.s for r in rows] == [None, 4.0, 2.0]
    assert [tuple(r) for r in ts.missing_steps(df, "ds").collect()] == [(dt.date(2022, 1, 2),)]


def test_series_audit(spark):
    df = spark.createDataFrame([("a", dt.date(2022, 1, 1), 4), ("a", dt.date(2022, 1, 3), 0)],
                               "category string, ds date, y long")
    r = demand_analysis.series_audit(df).first()
    assert (r.days_in_range, r.days_with_data, r.missing_days, r.zero_days) == (3, 2, 1, 1)


def test_cv_cutoffs_example(spark):
    start = dt.date(2020, 1, 1)
    df = _series(spark, [(start + dt.timedelta(days=i), 1.0) for i in range(500)])
    cuts = demand_analysis.cv_cutoffs(df).orderBy("cutoff").collect()
    assert [(r.cutoff - start).days for r in cuts] == [379, 469]
    assert [r.train_rows for r in cuts] == [380, 470]


def test_describe_matches_numpy(spark):
    rng = np.random.default_rng(1)
    vals = rng.normal(10, 3, 101)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "y double")
    r = stats.describe(df, ["y"]).first()
    assert r["count"] == 101
    assert math.isclose(r["std"], float(np.std(vals, ddof=1)), rel_tol=1e-9)
    for q, name in ((25, "q25"), (50, "q50"), (75, "q75")):
        assert math.isclose(r[name], float(np.percentile(vals, q)), rel_tol=1e-9)


def test_correlation_guards(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 5.9, 5.0), (None, 1.0, 5.0)],
                               "a double, b double, c double")
    r = {(x.a, x.b): x.r for x in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    expect = float(np.corrcoef([1, 2, 3], [2.0, 4.1, 5.9])[0, 1])
    assert math.isclose(r[("a", "b")], expect, rel_tol=1e-9) and r[("a", "b")] == r[("b", "a")]
    assert r[("a", "a")] == 1.0 and r[("a", "c")] is None and r[("c", "c")] is None


def test_histogram_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10]], "v double")
    rows = stats.equal_width_histogram(df, "v", 5).orderBy("bin").collect()
    assert [r.rows for r in rows] == [2, 2, 2, 2, 3]
    same = stats.equal_width_histogram(spark.createDataFrame([(2.0,), (2.0,)], "v double"), "v", 3).collect()
    assert sorted((r.bin, r.rows, r.lower, r.upper) for r in same) == [(0, 2, 2.0, 2.0), (1, 0, 2.0, 2.0),
                                                                       (2, 0, 2.0, 2.0)]
