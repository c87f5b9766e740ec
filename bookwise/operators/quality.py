"""Data-quality measures as one aggregation per table.

Completeness, uniqueness and date validity are computed in a single pass
over each table (partial aggregates; whole-row uniqueness needs one shuffle
of the distinct rows).  Reports are long tables that union cheaply.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwise.functions import parse_any_date

DATE_KEYWORDS = ("date", "time")


def date_columns(columns: list[str], keywords=DATE_KEYWORDS) -> list[str]:
    return [c for c in columns if any(k in c.lower() for k in keywords)]


def quality_scores(df: DataFrame, table: str, exclude=("load_seq",)) -> DataFrame:
    """One row: completeness, uniqueness and validity (percent, half-even to 2
    decimals) and their rounded mean ``overall``.

    * completeness = non-NULL cells / cells;
    * uniqueness = distinct whole rows / rows (NULLs equal each other; 100 for
      an empty table);
    * validity = parseable date cells / cells of date-named columns (NULL is
      invalid; 100 without such columns or rows).
    """
    cols = [c for c in df.columns if c not in exclude]
    dcols = date_columns(cols)
    ncols = len(cols)
    filled = reduce(lambda a, b: a + b, [F.count(F.col(c)) for c in cols])
    aggs = [F.count(F.lit(1)).alias("_rows"), filled.alias("_filled"),
            F.count_distinct(F.struct(*[F.col(c) for c in cols])).alias("_distinct")]
    if dcols:
        valid = reduce(lambda a, b: a + b, [
            F.count(parse_any_date(F.col(c)) if dict(df.dtypes)[c] == "string" else F.col(c)) for c in dcols])
        aggs.append(valid.alias("_valid"))
    one = df.select(*cols).agg(*aggs)
    rows = F.col("_rows")
    completeness = F.bround(F.try_divide(F.col("_filled") * 100.0, rows * ncols), 2)
    uniqueness = F.bround(F.when(rows == 0, F.lit(100.0)).otherwise(F.col("_distinct") * 100.0 / rows), 2)
    if dcols:
        validity = F.bround(F.when(rows == 0, F.lit(100.0))
                            .otherwise(F.col("_valid") * 100.0 / (rows * len(dcols))), 2)
    else:
        validity = F.lit(100.0)
    scored = one.select(F.lit(table).alias("table_name"), completeness.cast("double").alias("completeness"),
                        uniqueness.cast("double").alias("uniqueness"), validity.cast("double").alias("validity"))
    overall = F.bround((F.col("completeness") + F.col("uniqueness") + F.col("validity")) / 3.0, 2)
    return scored.withColumn("overall", overall)


def quality_report(tables: dict[str, DataFrame], threshold: float = 95.0) -> DataFrame:
    """Scores per table plus an ``ALL`` row whose overall is the mean of the
    table overalls; ``passed`` is overall >= threshold."""
    per = reduce(DataFrame.unionByName, [quality_scores(df, name) for name, df in tables.items()])
    # Exact decimal mean, so a half-even tie rounds the same on every engine.
    total = per.agg(F.bround(F.avg(F.col("overall").cast("decimal(10,2)")), 2).alias("overall")).select(
        F.lit("ALL").alias("table_name"), F.lit(None).cast("double").alias("completeness"),
        F.lit(None).cast("double").alias("uniqueness"), F.lit(None).cast("double").alias("validity"),
        F.col("overall").cast("double").alias("overall"))
    return per.unionByName(total).withColumn("passed", F.col("overall") >= F.lit(threshold))


def missing_values(df: DataFrame, table: str) -> DataFrame:
    """NULL count and percent (half-even, 2 decimals) per column; empty text is not missing."""
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_m{i}")
                                                     for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"_m{i}").cast("bigint").alias("missing"),
                     F.bround(F.try_divide(F.col(f"_m{i}") * 100.0, F.col("_rows")), 2).cast("double").alias("pct"))
            for i, c in enumerate(cols)]
    return one.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def missing_report(tables: dict[str, DataFrame]) -> DataFrame:
    per = reduce(DataFrame.unionByName, [missing_values(df, n) for n, df in tables.items()])
    return per.orderBy(F.col("table_name").asc(), F.col("pct").desc_nulls_last(), F.col("column_name"))
