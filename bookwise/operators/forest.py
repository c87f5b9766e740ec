"""Random forests over grouped rows, and missing values filled by them.

Rows that agree in all columns form one cell with a count, so a tree costs as
much as there are cells, however many rows lie behind them.  A bootstrap sample
of the rows is a random count for each cell.  Each task grows some of the trees.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwise.operators import ship_by_value
from bookwise.sources import storage


def tree_estimates(x: np.ndarray, y: np.ndarray, weight: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Grow a full regression tree on weighted cells and estimate ``y`` for the rows of ``asked``.

    All nodes of a level are split together, each where the squared error falls
    most.  Growth ends at nodes without error, or whose cells agree in ``x``.
    """
    out = np.zeros(len(asked))
    node, at, todo = np.zeros(len(x), dtype=np.int64), np.zeros(len(asked), dtype=np.int64), np.arange(len(asked))
    while len(todo):
        nodes = node.max() + 1
        total, squares, count = (np.bincount(node, v, nodes) for v in (weight * y, weight * y * y, weight))
        best, feature, cut = np.full(nodes, -np.inf), np.full(nodes, -1), np.zeros(nodes)
        for f in range(x.shape[1]):
            order = np.lexsort((x[:, f], node))
            n, v = node[order], x[order, f]
            left_count = np.cumsum(weight[order]) - np.append(0, np.cumsum(count))[n]
            left_total = np.cumsum((weight * y)[order]) - np.append(0, np.cumsum(total))[n]
            k = np.flatnonzero((n[1:] == n[:-1]) & (v[1:] > v[:-1]))
            n, left_count, left_total = n[k], left_count[k], left_total[k]
            gain = left_total**2 / left_count + (total[n] - left_total)**2 / (count[n] - left_count)
            ranked = np.lexsort((gain, n))
            top = ranked[np.flatnonzero(np.diff(n[ranked], append=-1))]
            top = top[gain[top] > best[n[top]]]
            best[n[top]], feature[n[top]] = gain[top], f
            cut[n[top]] = (v[k[top]] + v[k[top] + 1]) / 2
        split = (feature >= 0) & (squares - total**2 / count > 1e-9 * squares)
        ended = ~split[at]
        out[todo[ended]] = (total / count)[at[ended]]
        todo, at = todo[~ended], at[~ended]
        child = 2 * (np.cumsum(split) - 1)
        at = child[at] + (asked[todo, feature[at]] > cut[at])
        grows = split[node]
        x, y, weight, node = x[grows], y[grows], weight[grows], node[grows]
        node = child[node] + (x[np.arange(len(x)), feature[node]] > cut[node])
    return out


def forest_estimates(spark: SparkSession, x: np.ndarray, y: np.ndarray, count: np.ndarray, asked: np.ndarray,
                     trees: int = 100, seed: int = 42) -> np.ndarray:
    """Mean estimate of ``trees`` trees, each grown on its own bootstrap sample of the rows behind the cells."""
    data = spark.sparkContext.broadcast((x, y, count, asked))

    def grow(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        x, y, count, asked = data.value
        for batch in batches:
            for tree in batch["id"]:
                drawn = np.random.default_rng([seed, tree]).poisson(count).astype(float)
                if not drawn.any():
                    drawn = count.astype(float)
                own = drawn > 0
                yield pd.DataFrame({"cell": np.arange(len(asked)), "estimate": tree_estimates(x[own], y[own], drawn[own], asked)})

    ship_by_value(__name__)
    tasks = min(trees, spark.sparkContext.defaultParallelism)
    mean = (spark.range(0, trees, 1, tasks).mapInPandas(grow, "cell long, estimate double")
            .groupBy("cell").agg(F.avg("estimate").alias("estimate")).toPandas().set_index("cell")["estimate"])
    return mean.reindex(np.arange(len(asked))).to_numpy()


def coarse(col: str, digits: int = 2) -> Column:
    """The value rounded to its leading ``digits``."""
    unit = F.pow(F.lit(10.0), F.floor(F.log10(F.abs(F.col(col)))) - (digits - 1))
    return F.when(F.col(col) == 0, F.lit(0.0)).otherwise(F.round(F.col(col) / unit) * unit)


def iterative_forest(df: DataFrame, id_col: str, cols: list[str], source_dir: str | None = None, trees: int = 100,
                     max_rounds: int = 10, seed: int = 42, rounded: tuple[str, ...] = ()) -> DataFrame:
    """Fill missing numbers by forests on the other columns, round after round.

    Missing values start as column means.  Each round refits one forest for
    each column that has some, those with fewest first, and predicts them
    anew.  It stops when the relative change no longer shrinks, or after
    ``max_rounds``.  Returns ``id_col``, ``cols`` and a flag ``_m_<column>``
    for each that marks filled values; observed values stay as they are.

    Rows are grouped into cells by ``cols`` first.  Columns with many distinct
    values belong into ``rounded``: these are grouped by their leading two
    digits and keep their mean.  The cells, not the rows, are what the driver
    and each task hold.
    """
    spark = df.sparkSession
    keys = {f"_k_{c}": coarse(c) if c in rounded else F.col(c).cast("double") for c in cols}
    keyed = df.select(id_col, *cols, *[k.alias(name) for name, k in keys.items()])
    cells = keyed.groupBy(*keys).agg(F.count("*").alias("_count"), *[F.avg(c).alias(c) for c in cols]).orderBy(*keys).toPandas()
    count = cells["_count"].to_numpy()
    missing = {c: cells[c].isna().to_numpy() for c in cols}
    targets = sorted((c for c in cols if missing[c].any() and not missing[c].all()), key=lambda c: count[missing[c]].sum())
    now = {c: cells[c].to_numpy(dtype=float) for c in cols}
    for c in cols:
        known = ~missing[c]
        now[c] = np.where(known, now[c], np.average(now[c][known], weights=count[known]) if known.any() else 0.0)

    def stored(values: dict[str, np.ndarray]) -> DataFrame:
        rows = cells[list(keys)].assign(**{f"_v_{c}": values[c] for c in cols}).astype(object)
        schema = ", ".join(f"`{c}` double" for c in rows.columns)
        return storage.materialize(spark.createDataFrame(rows.where(rows.notna(), None).values.tolist(), schema), source_dir)

    best, last_change = stored(now), float("inf")
    for _ in range(max_rounds if targets else 0):
        new = dict(now)
        for c in targets:
            others = np.column_stack([new[o] for o in cols if o != c])
            known = ~missing[c]
            new[c] = new[c].copy()
            new[c][~known] = forest_estimates(spark, others[known], new[c][known], count[known], others[~known], trees, seed)
        moved, size = (sum((count * v(c) ** 2)[missing[c]].sum() for c in targets) for v in (lambda c: new[c] - now[c], lambda c: new[c]))
        change = moved / size if size else 0.0
        if change >= last_change:
            break
        best, now, last_change = stored(new), new, change
    same = reduce(lambda a, b: a & b, [F.col(f"rows.{k}").eqNullSafe(F.col(f"cells.{k}")) for k in keys])
    return keyed.alias("rows").join(best.alias("cells"), same, "left").select(
        id_col, *[F.coalesce(F.col(c), F.col(f"_v_{c}")).alias(c) for c in cols], *[F.col(c).isNull().alias(f"_m_{c}") for c in cols])
