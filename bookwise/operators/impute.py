"""Imputers: constants, medians, modes, z-scores, nearest neighbours, and
model-based fills (random forests, a text classifier, chained equations).

Every imputer keeps observed values and marks what it filled.  Statistics
(means, standard deviations, medians) are single aggregations whose scalars
enter the plan as literals; model fits use MLlib on the rows that hold the
value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookwise.sources.storage import materialize


def impute_constant(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """NULL becomes the constant; blank text is kept."""
    return df.fillna(values)


def impute_mode(df: DataFrame, col: str) -> DataFrame:
    """NULL becomes the most frequent value (ties to the smallest value)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.col("_n").desc(), F.col(col).asc()).limit(1).first()
    return df if top is None else df.withColumn(col, F.coalesce(F.col(col), F.lit(top[col])))


def standardize(df: DataFrame, cols: list[str], prefix: str = "z_") -> tuple[DataFrame, dict[str, tuple[float, float]]]:
    """Z-scores with the mean and population std of non-NULL values; a
    constant (or empty) column scales by 1.  Returns the frame and the
    statistics needed to undo the scaling."""
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    st = {}
    for i, c in enumerate(cols):
        mean = row[f"m{i}"] if row[f"m{i}"] is not None else 0.0
        sd = row[f"s{i}"]
        st[c] = (float(mean), float(sd) if sd else 1.0)
    out = df.withColumns({f"{prefix}{c}": (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in st.items()})
    return out, st


def unstandardize(col, stats: tuple[float, float]):
    mean, sd = stats
    return col * F.lit(sd) + F.lit(mean)


def top_k_per_group(df: DataFrame, keys: list[str], order: list[str], k: int, salts: int = 64) -> DataFrame:
    """The ``k`` first rows per group in ``order``, in two stages: first within
    ``(group, salt)`` so a huge group is cut into ``salts`` sorted pieces, then
    over the at most ``k * salts`` survivors of each group."""
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(salts))
    staged = df.withColumn("_salt", salt)
    o = [F.col(c).asc_nulls_last() for c in order]
    w1 = Window.partitionBy(*keys, "_salt").orderBy(*o)
    w2 = Window.partitionBy(*keys).orderBy(*o)
    first = staged.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    return first.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= k).drop("_r")


FEW_DONORS = 200  # one cell holds them all


def close_pairs(waiting: DataFrame, donors: DataFrame, features: list[str], grown: int) -> DataFrame:
    """Rows of ``waiting`` with the donors in their own grid cell and those around it.

    ``_has`` on both sides is the donor's set of known coordinates, ``_shared``
    those that both rows know, and ``_width`` the first width of the cells of
    these two sets.  As cells belong to both sets, a pair is made only once.
    """
    spark, width, absent = waiting.sparkSession, F.col("_width") * grown, F.lit(None).cast("long")

    def placed(df: DataFrame, prefix: str) -> DataFrame:
        return df.withColumns({f"_c{i}": F.when(F.col("_shared").bitwiseAND(F.lit(1 << i)) > 0, F.floor(F.col(prefix + f) / width))
                               for i, f in enumerate(features)})

    here, cells = placed(waiting, ""), [f"_c{i}" for i in range(len(features))]
    for c in cells:
        here = here.withColumn(c, F.explode(F.when(F.col(c).isNull(), F.array(absent)).otherwise(F.sequence(F.col(c) - 1, F.col(c) + 1))))
    cell = F.xxhash64("_has", "_shared", *[F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in cells])  # an equal key; cells are compared below
    # Few bytes make many pairs, so the number of tasks must not follow from the bytes.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    here, there = [df.withColumn("_cell", cell).repartition(tasks, "_cell") for df in (here, placed(donors, "_d_"))]
    same = reduce(lambda a, b: a & b, [F.col(f"h.{c}").eqNullSafe(F.col(f"t.{c}")) for c in ("_has", "_shared", *cells)])
    return here.alias("h").join(there.alias("t"), "_cell").where(same).select(
        *features, "h._has", "h._width", *[f"_d_{f}" for f in features], "_d_order", "_d_target")


def nearest_donors(asked: DataFrame, donors: DataFrame, features: list[str], k: int) -> DataFrame:
    """The ``k`` nearest rows of ``donors`` (``_d_<feature>``, ``_d_order``, ``_d_target``) for each row of ``asked``.

    Donors that know the same coordinates are searched together, in a grid
    over those that the asking row knows too.  Whatever a row does not see in
    its own cell and those around it is more than a cell's width away, so it is
    done once its k-th nearest is closer than that.  The others look again in
    cells four times as wide, until one covers everything.  Every distance is
    the one over the coordinates present in both rows, scaled up to all columns.
    """
    n_cols = len(features) + 1
    every = asked.select(*features).union(donors.select(*[f"_d_{f}" for f in features]))
    span = max([float(s) for s in every.agg(*[F.max(f) - F.min(f) for f in features]).first() if s is not None] + [0.0]) or 1.0

    def known(prefix: str) -> Column:
        return reduce(lambda a, b: a + b, [F.when(F.col(prefix + f).isNotNull(), 1 << i).otherwise(0) for i, f in enumerate(features)])

    donors = donors.withColumn("_known", known("_d_"))
    counts = {r["_known"]: r["count"] for r in donors.where("_known > 0").groupBy("_known").count().collect()} or {1: 0}
    widths = [(has, shared, span if n <= FEW_DONORS else span * (2 * k / n) ** (1 / shared.bit_count()))
              for has, n in counts.items() for shared in range(1, has + 1) if shared & has == shared]
    sets = F.inline(F.array(*[F.struct(F.lit(h).alias("_has"), F.lit(s).alias("_shared"), F.lit(w).alias("_width")) for h, s, w in widths]))
    donors = donors.select("*", sets).where("_has = _known")
    waiting = asked.select(*features).distinct().withColumn("_known", known("")).select("*", sets).where("_has & _known = _shared").drop("_known")

    group = F.xxhash64(*[F.coalesce(F.col(f).cast("string"), F.lit("-")) for f in features])

    def first(df: DataFrame, *keys: str) -> DataFrame:
        w = Window.partitionBy("_g", *features, *keys).orderBy("_d", "_d_order")
        return df.withColumn("_g", group).withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)

    found, grown = [], 1
    while True:
        pairs = close_pairs(waiting, donors, features, grown)
        both = [F.col(f).isNotNull() & F.col(f"_d_{f}").isNotNull() for f in features]
        p = reduce(lambda a, b: a + b, [c.cast("int") for c in both])
        squares = reduce(lambda a, b: a + b, [F.when(c, (F.col(f) - F.col(f"_d_{f}")) ** 2).otherwise(0.0) for c, f in zip(both, features)])
        ranked = first(pairs.select(*features, "_has", "_width", F.sqrt(F.lit(float(n_cols)) / p * squares).alias("_d"), "_d_order", "_d_target"), "_has")
        columns = [*features, "_has", "_d", "_d_order", "_d_target"]
        if min(w for _, _, w in widths) * grown >= span:
            found.append(ranked.select(*columns))
            break
        w = Window.partitionBy("_g", *features, "_has")
        seen = (F.count("*").over(w) == k) & (F.max("_d").over(w) <= F.col("_width") * grown)
        sure = materialize(ranked.withColumn("_sure", seen | (F.col("_width") * grown >= span)).where("_sure").select(*columns))
        found.append(sure)
        done = sure.select(*[F.col(c).alias(f"_s_{c}") for c in (*features, "_has")]).distinct()
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in (*features, "_has")])
        waiting = materialize(waiting.where(F.col("_width") * grown < span).join(done, same, "left_anti"))
        if waiting.isEmpty():
            break
        grown *= 4
    return first(reduce(DataFrame.unionByName, found)).drop("_g", "_has")


def knn_impute(df: DataFrame, id_col: str, order_col: str, target: str, features: list[str],
               k: int = 5) -> DataFrame:
    """Fill NULL ``target`` values from the ``k`` nearest donors (rows with a target).

    Columns must already be standardised.  Distance uses the coordinates
    present in both rows: ``d = sqrt(n_cols / P * sum of squared differences)``
    with ``n_cols`` counting the target too; donors sharing no coordinate are
    unusable.  Neighbours are ordered by distance, then arrival.  If a
    neighbour is at distance 0 the estimate is the plain mean of those at 0,
    otherwise the ``1/d``-weighted mean; with no usable donor, the target's
    mean.  Returns ``id_col``, the filled target and ``imputed``.

    Candidates are searched per distinct feature profile, and donors are
    reduced to the ``k`` earliest per profile, as no other donor of that
    profile can be chosen (see ``nearest_donors``).
    """
    donors = df.where(F.col(target).isNotNull())
    recips = df.where(F.col(target).isNull())
    fill_mean = donors.agg(F.avg(target)).first()[0]
    dprof = top_k_per_group(donors.select(*features, order_col, target), features, [order_col], k)
    dprof = dprof.select(*[F.col(f).alias(f"_d_{f}") for f in features], F.col(order_col).alias("_d_order"),
                         F.col(target).alias("_d_target"))
    nearest = nearest_donors(recips, dprof, features, k)
    est = nearest.groupBy(*features).agg(
        F.count_if(F.col("_d") == 0).alias("_zeros"),
        F.avg(F.when(F.col("_d") == 0, F.col("_d_target"))).alias("_zero_mean"),
        F.try_divide(F.sum(F.try_divide(F.col("_d_target"), F.col("_d"))),
                     F.sum(F.try_divide(F.lit(1.0), F.col("_d")))).alias("_wmean"))
    est = est.select(*features, F.when(F.col("_zeros") > 0, F.col("_zero_mean")).otherwise(F.col("_wmean"))
                     .alias("_est"))
    cond = reduce(lambda a, b: a & b, [recips[f].eqNullSafe(est[f]) for f in features])
    filled = recips.join(est, cond, "left").select(
        recips[id_col], F.coalesce(F.col("_est"), F.lit(fill_mean)).alias(target), F.lit(True).alias("imputed"))
    kept = donors.select(id_col, target, F.lit(False).alias("imputed"))
    return kept.unionByName(filled)
