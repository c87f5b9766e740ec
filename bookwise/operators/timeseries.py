"""Time-series operators over long frames ``(keys..., time, values...)``.

Windows are partitioned by the series keys, so many series spread over the
cluster; a keyless window runs in one task and is only used on daily or
monthly aggregates (a few thousand rows), never on fact rows.  Row-based
frames mean "days" only after ``fill_gaps`` has made the series dense.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(keys) -> list[str]:
    if keys is None:
        return []
    return [keys] if isinstance(keys, str) else list(keys)


def series_window(time: str, keys=None):
    k = _keys(keys)
    return (Window.partitionBy(*k) if k else Window.partitionBy()).orderBy(F.col(time))


def spine(df: DataFrame, time: str, keys=None, step: str = "day") -> DataFrame:
    """Every ``step`` (day or month) from each series' first to last time value."""
    k = _keys(keys)
    interval = F.expr("INTERVAL 1 DAY") if step == "day" else F.expr("INTERVAL 1 MONTH")
    bounds = df.groupBy(*k).agg(F.min(time).alias("_lo"), F.max(time).alias("_hi"))
    return bounds.select(*k, F.explode(F.sequence("_lo", "_hi", interval)).alias(time))


def fill_gaps(df: DataFrame, time: str, keys=None, step: str = "day",
              fill: dict[str, object] | None = None, fill_all_nulls: bool = True) -> DataFrame:
    """Densify each series over its own range; missing rows and (by default)
    every NULL of the value columns become 0.

    ``fill`` overrides the fill value per column.
    """
    k = _keys(keys)
    values = [c for c in df.columns if c not in k and c != time]
    dense = spine(df, time, k, step).join(df, [*k, time], "left")
    fill = fill or {}
    if fill_all_nulls:
        dense = dense.withColumns({c: F.coalesce(F.col(c), F.lit(fill.get(c, 0)).cast(df.schema[c].dataType))
                                   for c in values})
    return dense.select(*k, time, *values)


def missing_steps(df: DataFrame, time: str, keys=None, step: str = "day") -> DataFrame:
    """Calendar steps inside each series' range that have no row (spine EXCEPT observed)."""
    k = _keys(keys)
    return spine(df, time, k, step).join(df.select(*k, time).distinct(), [*k, time], "left_anti")


def lag(c: str, n: int, time: str, keys=None, fill=None) -> Column:
    """Value ``n`` rows earlier in the series; ``fill`` (or NULL) before the start."""
    e = F.lag(F.col(c), n).over(series_window(time, keys))
    return e if fill is None else F.coalesce(e, F.lit(fill))


def rolling_mean(c: str, n: int, time: str, keys=None, shift: int = 0) -> Column:
    """Trailing mean of ``n`` rows ending ``shift`` rows back; partial windows allowed.

    ``shift=0`` includes the current row; ``shift=1`` is the mean of the
    previous ``n`` rows (NULL on the first row).
    """
    w = series_window(time, keys).rowsBetween(-(n - 1) - shift, -shift)
    return F.avg(F.col(c)).over(w)


def minmax_scale(df: DataFrame, cols, keys=None, eps: float = 1e-9, suffix: str = "_norm") -> DataFrame:
    """``(x - min) / (max - min + eps)`` with min and max per series, NULLs ignored."""
    k = _keys(keys)
    w = Window.partitionBy(*k) if k else Window.partitionBy()
    return df.withColumns({
        f"{c}{suffix}": (F.col(c) - F.min(c).over(w)) / (F.max(c).over(w) - F.min(c).over(w) + F.lit(eps))
        for c in cols})


def drop_first_rows(df: DataFrame, n: int, time: str, keys=None) -> DataFrame:
    """Drop each series' first ``n`` rows (feature warm-up)."""
    return (df.withColumn("_pos", F.row_number().over(series_window(time, keys)))
              .where(F.col("_pos") > n).drop("_pos"))
