"""Order-aware relational operators: dedupe, unique-match lookups, dense keys.

Arrival order is data here: "first row per id", "last duplicate wins" and
surrogate-key numbering all depend on it, so every operator takes the order
column explicitly (``load_seq`` for the source sheets).

Design notes for scale:
* Per-key reductions use ``min_by``/``max_by`` over a struct inside a
  ``groupBy``; Spark aggregates partially before the shuffle, so a key that
  holds a third of all rows is combined map-side instead of landing whole on
  one reducer (a ``row_number`` window would sort every row of that key in one
  task).
* Lookups reduce the lookup side to one row per key first, so a join can
  never fan out, and use null-safe equality so NULL keys match each other.
* Dense keys avoid a global single-partition window: rows are split into
  fixed-width ranges of the order value, numbered within each range in
  parallel, and shifted by the sizes of the preceding ranges (a table with
  one row per range, so its size is bounded by the number of ranges).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = "load_seq"


def _cols(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _reduce_per_key(df: DataFrame, keys, order: str, pick) -> DataFrame:
    keys = _cols(keys)
    rest = [c for c in df.columns if c not in keys]
    if order not in rest:
        raise ValueError(f"order column {order!r} must be a non-key column")
    packed = F.struct(*[F.col(c) for c in rest])
    return (df.groupBy(*keys)
              .agg(pick(packed, F.col(order)).alias("_row"))
              .select(*keys, *[F.col("_row")[c].alias(c) for c in rest]))


def latest_per_key(df: DataFrame, keys, order: str = ORDER) -> DataFrame:
    """One row per key: the row that arrived last (highest ``order``)."""
    return _reduce_per_key(df, keys, order, F.max_by)


def earliest_per_key(df: DataFrame, keys, order: str = ORDER) -> DataFrame:
    """One row per key: the row that arrived first (lowest ``order``)."""
    return _reduce_per_key(df, keys, order, F.min_by)


def dedupe(df: DataFrame, keys, order: str = ORDER, keep: str = "first",
           case_sensitive: bool = True) -> DataFrame:
    """Keep the first (or last) arriving row per key.

    With ``case_sensitive=False`` string keys are compared lower-cased; the kept
    row keeps its original spelling.
    """
    keys = _cols(keys)
    if case_sensitive:
        pick = earliest_per_key if keep == "first" else latest_per_key
        return pick(df, keys, order).select(*df.columns)
    probe = [f"_k{i}" for i in range(len(keys))]
    lowered = df.withColumns({p: F.lower(F.col(k)) for p, k in zip(probe, keys)})
    pick = earliest_per_key if keep == "first" else latest_per_key
    return pick(lowered, probe, order).select(*df.columns)


def latest_values(df: DataFrame, key: str, cols: dict[str, object], order: str = ORDER) -> DataFrame:
    """``cols`` (output name -> column) of the last-arriving row per ``key``.

    Numbers and dates are aggregated by hash, where whole rows would first be sorted.
    """
    return df.groupBy(key).agg(*[F.max_by(c, F.col(order)).alias(n) for n, c in cols.items()])


def with_computed(df: DataFrame, **cols) -> DataFrame:
    """Add columns that are computed one time per row.

    A join on a column lets the optimizer check it for NULL right at the scan,
    which would otherwise repeat the whole expression there.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))


def require_not_null(df: DataFrame, cols) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL; empty strings pass."""
    return df.dropna(subset=_cols(cols))


def lookup(df: DataFrame, dim: DataFrame, left_on, right_on=None, how: str = "inner",
           order: str | None = ORDER, select: dict[str, str] | None = None) -> DataFrame:
    """Unique-match lookup: never fans out, the last-arriving duplicate wins,
    NULL keys match each other, misses are dropped (``inner``) or kept with NULLs
    (``left``).

    ``select`` maps lookup columns to output names; only those are carried.
    When ``order`` is None the lookup side must already be unique per key.
    """
    left_on = _cols(left_on)
    right_on = _cols(right_on) if right_on is not None else left_on
    select = select or {c: c for c in dim.columns if c not in right_on and c != order}
    rkeys = [f"_lk{i}" for i in range(len(right_on))]
    side = dim.select(*[F.col(c).alias(k) for c, k in zip(right_on, rkeys)],
                      *[F.col(c) for c in select], *([F.col(order)] if order and order not in select else []))
    if order is not None:
        side = latest_per_key(side, rkeys, order)
    side = side.select(*rkeys, *[F.col(c).alias(n) for c, n in select.items()])
    cond = reduce(lambda a, b: a & b,
                  [df[l].eqNullSafe(side[r]) for l, r in zip(left_on, rkeys)])
    return df.join(side, cond, how).drop(*rkeys)


def assign_dense_keys(df: DataFrame, key: str, order_by, start: int = 1,
                      width: int = 1 << 17) -> DataFrame:
    """Number rows ``start, start+1, ...`` densely in ``order_by`` order.

    ``order_by`` must be unique (add tie-breaking columns otherwise) and its
    first column numeric.  Rows fall into ranges ``floor(first / width)`` of
    the first order column; every range is numbered by its own task and then
    shifted by the row counts of all earlier ranges.  For an arrival sequence
    such as ``load_seq`` a range holds at most ``width`` rows, so no task grows
    with the data; the table of range sizes has one row per non-empty range
    and the adaptive planner broadcasts it only when it is small.  Everything
    stays lazy: no driver round trip, and a recomputed partition gets the
    same numbers because ranges are a pure function of the value.
    """
    order = _cols(order_by)
    # Never NULL, so that the join below finds the rows already placed by range.
    bucket = F.coalesce(F.floor(F.col(order[0]) / F.lit(width)).cast("bigint"), F.lit(-(1 << 63)))
    w = Window.partitionBy("_range").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    numbered = df.withColumn("_range", bucket).withColumn("_local", F.row_number().over(w))
    # Counted on the numbered rows: where only the keys are used, both sides read one shuffle.
    sizes = numbered.groupBy("_range").agg(F.max("_local").alias("_n"))
    offsets = sizes.select(
        F.col("_range").alias("_orange"),
        F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (numbered.join(offsets, numbered["_range"] == offsets["_orange"])
            .withColumn(key, (F.col("_offset") + F.col("_local") + F.lit(start - 1)).cast("bigint"))
            .drop("_range", "_orange", "_local", "_offset"))


def ordinal_buckets(df: DataFrame, order_by, n: int = 48, name: str = "bucket") -> DataFrame:
    """Cut rows into ``n`` ordered buckets of ``total // n`` rows; the last bucket
    takes the remainder (unlike ``ntile``).  Bucket size is at least 1.
    """
    total = df.count()
    size = max(1, total // n)
    indexed = assign_dense_keys(df, "_idx", order_by, start=0)
    return indexed.withColumn(
        name, F.least(F.floor(F.col("_idx") / F.lit(size)), F.lit(n - 1)).cast("int")
    ).drop("_idx")


def best_by(df: DataFrame, score: str, position: str, keys=None, highest: bool = True,
            flag: str = "is_best") -> DataFrame:
    """Mark exactly one row per group: best ``score``, ties to the lowest ``position``.

    NULL or NaN scores never win unless every score in the group is such, in
    which case the first position wins.
    """
    keys = _cols(keys) if keys else []
    s = F.col(score)
    valid = s.isNotNull() & ~F.isnan(s)
    rank_score = F.when(valid, s if highest else -s)
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    ordered = w.orderBy(rank_score.desc_nulls_last(), F.col(position).asc())
    return df.withColumn(flag, F.row_number().over(ordered) == 1)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def sort_nulls_last(df: DataFrame, cols, ascending=True) -> DataFrame:
    cols = _cols(cols)
    asc = [ascending] * len(cols) if isinstance(ascending, bool) else list(ascending)
    return df.orderBy(*[F.col(c).asc_nulls_last() if a else F.col(c).desc_nulls_last()
                        for c, a in zip(cols, asc)])


def tail_per_key(df: DataFrame, n: int, order: str, keys=None) -> DataFrame:
    """Last ``n`` rows in ``order`` (per key when given)."""
    keys = _cols(keys) if keys else []
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
