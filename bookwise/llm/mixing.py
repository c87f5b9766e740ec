"""Mix sources, languages and topics to target shares by iterative proportional fitting.

Token weights are summed for each combination of source, language and topic.
Raking scales them in turn until every source, every language and every topic
has its target share.  A combination's weight over its tokens is the
probability with which each of its documents is drawn.  Only DataFrame
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookwise.sources.storage import materialize

SMALL = 100_000  # combinations that may be broadcast or kept in one partition; more are shuffled
SWEEPS = 5  # over all margins between two looks at how far the weights have come
MISSING = "\0"  # stands for null, which is a value of its own


def words(text: Column) -> Column:
    """Tokens of a text, counted by the white space between them; at least 1."""
    text = F.trim(F.coalesce(text, F.lit("")))
    gaps = sum((F.length(text) - F.length(F.replace(text, F.lit(c), F.lit("")))) for c in (" ", "\n"))
    return (gaps + 1).cast("double")


def layout(text: Column) -> Column:
    """The topic of a text that carries none: what kind of page it is."""
    return (F.when(text.contains(" | "), "table").when(text.contains("@") | text.contains("http"), "contact")
            .when(F.length(text) < 500, "note").otherwise("article"))


def settled(cells: DataFrame) -> DataFrame:
    """The table, written; a short one in one partition, where grouping and joining it need no shuffle."""
    cells = materialize(cells)
    if cells.count() > SMALL:
        return cells
    return materialize(cells.coalesce(1))


def tempered_shares(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """Target shares in proportion to the present ones to a power: below 1, small groups gain."""
    each = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), power).alias("size"))
    total = each.agg(F.sum("size")).first()[0] or 1.0
    return each.select(margin, (F.col("size") / total).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep: float, rounds: int = 50, error: float = 1e-3) -> DataFrame:
    """``cells`` with ``weight``: tokens to keep, at most those there are, with the target shares.

    ``cells`` has a column for each key of ``targets`` and ``tokens``; each
    target table has that column and ``share``.  A value without a target gets
    nothing.  Ends when no weight moves by more than ``error`` of itself, or
    after ``rounds``: targets that the tokens cannot meet are met as far as
    they go.
    """
    total, few = cells.agg(F.coalesce(F.sum("tokens"), F.lit(0.0)) * keep, F.count("*") <= SMALL).first()
    for margin, shares in targets.items():
        cells = cells.join(shares.withColumnRenamed("share", f"_{margin}"), margin, "left")
    cells = cells.fillna(0.0, [f"_{m}" for m in targets]).withColumn("weight", F.col("tokens") * keep)
    cells = materialize(cells)
    for _ in range(0, rounds, SWEEPS):
        now = cells.coalesce(1) if few else cells  # a short table needs no shuffle in one partition
        for _ in range(SWEEPS):
            now = now.withColumn("_before", F.col("weight"))
            for margin in targets:
                has = F.nullif(F.sum("weight").over(Window.partitionBy(margin)), F.lit(0.0))
                wanted = F.col("weight") * F.coalesce(F.col(f"_{margin}") * total / has, F.lit(0.0))
                now = now.withColumn("weight", F.least("tokens", wanted))
        cells = materialize(now)
        moved = cells.agg(F.max(F.abs(F.col("weight") - F.col("_before")) / F.greatest("_before", F.lit(1e-9)))).first()[0]
        cells = cells.drop("_before")
        if moved is None or moved <= error:
            break
    return cells.drop(*[f"_{m}" for m in targets])


def mix_to_shares(docs: DataFrame, margins: dict[str, Column], tokens: Column, power: float = 0.8, keep: float = 0.8,
                  seed: int = 0, targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """Draw documents so that tokens have the target share of every margin.

    ``margins`` names the columns that the shares hold for.  ``targets`` gives
    tables of value and ``share`` by margin; for others, present shares are
    tempered by ``power``.  About ``keep`` of all tokens are drawn.  Returns
    the drawn documents, with all their columns, as ``row``, and their
    ``probability``.  Nulls in a margin are a value of their own.  A document
    is drawn by a hash of its id and text, so repeated rows share their fate.
    """
    cuts = {m: F.coalesce(c.cast("string"), F.lit(MISSING)).alias(f"_{m}") for m, c in margins.items()}
    marked = docs.select(F.struct(*docs.columns).alias("row"), *cuts.values(), tokens.alias("_tokens"))
    cells = marked.groupBy(*[F.col(f"_{m}").alias(m) for m in margins]).agg(F.sum("_tokens").alias("tokens"))
    cells = settled(cells)
    shares = {m: (targets or {}).get(m) or tempered_shares(cells, m, power) for m in margins}
    rates = materialize(rake(cells, shares, keep).select(
        *[F.col(m).alias(f"_{m}") for m in margins], (F.col("weight") / F.col("tokens")).alias("probability")))
    rates = F.broadcast(rates) if rates.count() <= SMALL else rates
    chance = (F.pmod(F.xxhash64("row.doc_id", "row.text", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = marked.drop("_tokens").join(rates, [f"_{m}" for m in margins]).where(chance < F.col("probability"))
    return drawn.select("row", "probability")


def mix_documents(docs: DataFrame, power: float = 0.8, keep: float = 0.8, seed: int = 0) -> DataFrame:
    """``mix_to_shares`` for documents with ``source``, ``lang`` and ``text``; the topic is the text's layout."""
    text = F.col("text")
    return mix_to_shares(docs, {"source": F.col("source"), "lang": F.col("lang"), "topic": layout(text)}, words(text), power, keep, seed)
