"""Quantiles by narrowing ranges equal those that hold all values at once."""

import math
import random

import pytest
from pyspark.sql import functions as F

from bookwise.operators.quantiles import exact_percentiles

SHARES = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]


@pytest.mark.parametrize("sortable", [1, 40, 50_000])
def test_equal_to_percentile(spark, sortable):
    pick = random.Random(3)
    rows = [(pick.gauss(0, 1), float(pick.choice([1, 1, 1, 2, 9])), pick.expovariate(1) ** 9, None if i % 3 else i * 1.0, None)
            for i in range(5_001)]
    names = ["normal", "ties", "skewed", "gaps", "none"]
    df = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names)).repartition(3)
    want = df.agg(*[F.percentile(n, F.array(*map(F.lit, SHARES))) for n in names]).first()
    found = exact_percentiles(df, names, SHARES, sortable)
    assert [found[n] for n in names[:-1]] == [list(w) for w in want[:-1]]
    assert found["none"] == [None] * len(SHARES)


def test_not_a_number_comes_last(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,), (float("-inf"),), (None,)], "x double")
    low, middle, high = exact_percentiles(df, ["x"], [0.0, 0.5, 1.0], 1)["x"]
    assert (low, middle) == (float("-inf"), 1.0) and math.isnan(high)
    assert exact_percentiles(df.limit(0), ["x"], [0.5]) == {"x": [None]}
