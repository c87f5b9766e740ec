"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwise.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node that has an edge; linked nodes share a root.

    ``edges`` has long columns ``a`` and ``b``.  In each round every node joins
    the neighbour (or itself) with the smallest hash, and the edges are
    rewritten between the joined nodes.  The number of nodes shrinks by a
    constant factor a round, chains included, because hashes order them at
    random.  Nothing is collected; hubs only meet partial minima and joins
    that adaptive execution can split.  Self-links and repeated edges are fine;
    an empty table gives an empty result.
    """
    edges = materialize(edges.where(F.col("a") != F.col("b"))
                        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    roots = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        rank = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("id"))
        to = both.groupBy(F.col("a").alias("node")).agg(F.min(rank("b")).alias("_n"))
        to = materialize(to.select("node", F.least(F.col("_n"), rank("node"))["id"].alias("root")))
        if roots is None:
            roots = to
        else:
            step = to.select(F.col("node").alias("root"), F.col("root").alias("_up"))
            roots = materialize(roots.join(step, "root", "left").select("node", F.coalesce("_up", "root").alias("root")))
        a, b = (to.select(F.col("node").alias(c), F.col("root").alias(f"_{c}")) for c in "ab")
        edges = edges.join(a, "a").join(b, "b").where(F.col("_a") != F.col("_b"))
        edges = materialize(edges.select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) if roots is None else roots
