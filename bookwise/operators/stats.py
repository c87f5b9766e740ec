"""Descriptive statistics as single native aggregations.

Quantiles are exact (linear interpolation at ``p * (n - 1)``, see
``quantiles``) where a result must be, and use ``percentile_approx`` where an
approximate answer with a bounded rank error is the point.  Correlations
are computed over complete pairs and guarded: a constant side or fewer than
two pairs gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwise.operators.quantiles import exact_percentiles
from bookwise.sources.storage import materialize


def describe(df: DataFrame, cols: list[str], name_col: str = "column_name") -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per column, one row per column."""
    df = materialize(df.select(*[F.col(c).cast("double").alias(c) for c in cols]))
    quartiles = exact_percentiles(df, cols, [0.25, 0.5, 0.75])
    found = []
    for c in cols:
        q25, q50, q75 = (F.lit(q).cast("double") for q in quartiles[c])
        found.append(F.struct(
            F.lit(c).alias(name_col), F.count(c).alias("count"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"),
            F.min(c).alias("min"), q25.alias("q25"), q50.alias("q50"), q75.alias("q75"), F.max(c).alias("max")))
    return df.agg(F.array(*found).alias("_found")).select(F.inline("_found"))


def pair_stats(a: str, b: str, prefix: str) -> list[Column]:
    """Aggregates for a guarded Pearson correlation of ``a`` and ``b`` over complete pairs."""
    x = F.when(F.col(b).isNotNull(), F.col(a).cast("double"))
    y = F.when(F.col(a).isNotNull(), F.col(b).cast("double"))
    return [F.covar_samp(x, y).alias(f"{prefix}_cov"), F.stddev_samp(x).alias(f"{prefix}_sx"),
            F.stddev_samp(y).alias(f"{prefix}_sy"), F.count(x).alias(f"{prefix}_n")]


def pearson_from(prefix: str, same: bool = False) -> Column:
    cov, sx, sy, n = (F.col(f"{prefix}_{s}") for s in ("cov", "sx", "sy", "n"))
    ok = (n >= 2) & (sx > 0) & (sy > 0)
    r = F.least(F.greatest(F.try_divide(cov, sx * sy), F.lit(-1.0)), F.lit(1.0))
    return F.when(ok, F.lit(1.0) if same else r)


def correlate_with(df: DataFrame, cols: list[str], target: str) -> DataFrame:
    """Pearson r of each column with ``target``: one row ``(feature, r, n)`` per column."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += pair_stats(c, target, f"p{i}")
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("feature"), pearson_from(f"p{i}").alias("r"),
                     F.col(f"p{i}_n").cast("bigint").alias("n")) for i, c in enumerate(cols)]
    return one.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Long-form Pearson matrix ``(a, b, r)`` over every ordered pair, diagonal included."""
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            aggs += pair_stats(a, b, f"c{i}_{j}")
            pairs.append((i, j))
    one = df.agg(*aggs)
    rows = []
    for i, j in pairs:
        r = pearson_from(f"c{i}_{j}", same=(i == j))
        rows.append(F.struct(F.lit(cols[i]).alias("a"), F.lit(cols[j]).alias("b"), r.alias("r")))
        if i != j:
            rows.append(F.struct(F.lit(cols[j]).alias("a"), F.lit(cols[i]).alias("b"), r.alias("r")))
    return one.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def equal_width_histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max; bin ``i`` is
    ``[lower, upper)`` and the last bin also holds the max.  Empty bins are
    listed.  With min = max every value lands in bin 0 and all bounds equal min.
    """
    spark = df.sparkSession
    vals = df.select(F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    lo, hi = vals.agg(F.min("_v"), F.max("_v")).first()
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"),
                           F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("rows"))
    width = (hi - lo) / bins
    if width == 0:
        b = F.lit(0)
    else:
        b = F.least(F.floor((F.col("_v") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = vals.select(b.alias("bin")).groupBy("bin").count()
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                    F.when(F.col("bin") == bins - 1, F.lit(hi))
                     .otherwise(F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("rows")))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each non-NULL value, its share, and the number of distinct values."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    # Two scalars over the grouped counts; they enter the plan as literals.
    total, distinct = counts.agg(F.sum("rows"), F.count(F.lit(1))).first()
    return counts.select(col, "rows", F.try_divide(F.col("rows"), F.lit(total)).cast("double").alias("share"),
                         F.lit(distinct).cast("bigint").alias("distinct_statuses"))
