"""Format reply trees as conversations for training.

Messages answer messages, so a thread is a tree.  Self-joins that double the
distance to the ancestor each time reach the root of every message in a number
of rounds that grows with the logarithm of the depth, and add up each branch's
score on the way.  The branches of each tree are ranked by score, and the chosen
ones walked back with the same jumps and written as one text each.  Only
DataFrame functions are used.

Format: ``### role: text</turn>`` and a new line for each turn.  Inside roles and
texts, backslashes and the signs that begin control strings are written as
``\\b``, ``\\h`` (#) and ``\\l`` (<), so no text can end its turn or open another,
and ``unescaped`` gives every text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookwise.sources.storage import materialize

OPEN, MIDDLE, CLOSE = "### ", ": ", "</turn>\n"


def escaped(text: Column) -> Column:
    """A text without control strings; null becomes empty."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\b"))
    text = F.regexp_replace(text, "#(?=##)", r"\\h")
    return F.replace(text, F.lit("</turn>"), F.lit("\\l/turn>"))


def unescaped(text: Column) -> Column:
    for code, sign in (("\\h", "#"), ("\\l", "<"), ("\\b", "\\")):
        text = F.replace(text, F.lit(code), F.lit(sign))
    return text


def thread(turns: DataFrame, conversation: str, order: list[str]) -> DataFrame:
    """Turns in a row as a reply tree: each turn answers the one before it."""
    number = F.row_number().over(Window.partitionBy(conversation).orderBy(*order))
    return (turns.withColumn("message_id", number.cast("long"))
            .withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1)))


def ranked_branches(messages: DataFrame, most: int | None = 1) -> DataFrame:
    """The messages on each tree's ``most`` best branches, or on all: ``tree_id``, ``branch``, ``message_id`` and ``depth`` (root 0).

    ``messages`` has ``tree_id``, ``message_id`` (once in its tree),
    ``parent_id`` and ``score``.  A branch is a root-to-leaf path.  Number 1 has
    the largest sum of scores; among equals the longer comes first, then the
    one with the smaller leaf id.  Messages whose ancestors go round in a circle
    reach no root and are left out.
    """
    ids = messages.select("tree_id", F.col("message_id").alias("up"), F.lit(True).alias("known"))
    jump = materialize(messages.join(ids.withColumnRenamed("up", "parent_id"), ["tree_id", "parent_id"], "left").select(
        "tree_id", F.col("message_id").alias("id"), F.when(F.col("known"), F.col("parent_id")).alias("up"),
        F.coalesce("score", F.lit(0.0)).alias("total"), F.lit(1).alias("steps")))
    jumps, partitions = [], int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    enough = jump.count().bit_length() + 1  # doublings that reach past any line of ancestors
    while len(jumps) < enough and not jump.where("up is not null").isEmpty():
        jumps.append(jump.where("up is not null").select("tree_id", "id", "up"))
        above = jump.select("tree_id", F.col("id").alias("up"), F.col("up").alias("_up"), F.col("total").alias("_total"),
                            F.col("steps").alias("_steps"))
        further = jump.where("up is not null").join(above, ["tree_id", "up"]).select(
            "tree_id", "id", F.col("_up").alias("up"), (F.col("total") + F.col("_total")).alias("total"),
            (F.col("steps") + F.col("_steps")).alias("steps") if len(jumps) < 31 else F.col("steps"))
        jump = materialize(jump.where("up is null").union(further).coalesce(partitions))  # those at the root stay as they are
    parents = jumps[0].select("tree_id", F.col("up").alias("id")).distinct() if jumps else None
    rooted = jump.where("up is null")
    leaves = rooted.join(parents, ["tree_id", "id"], "left_anti") if jumps else rooted
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("total"), F.desc("steps"), "id"))
    path = leaves.select("tree_id", rank.alias("branch"), "id", (F.col("steps") - 1).alias("depth"))
    path = materialize(path if most is None else path.where(F.col("branch") <= most))
    for k in range(len(jumps) - 1, -1, -1):
        up = path.join(jumps[k], ["tree_id", "id"]).select("tree_id", "branch", F.col("up").alias("id"), (F.col("depth") - 2 ** k).alias("depth"))
        path = materialize(path.union(up))
    return path.withColumnRenamed("id", "message_id")


def format_conversations(messages: DataFrame, learn: str = "assistant", branches: int | None = 1) -> DataFrame:
    """One formatted conversation for each of the best ``branches`` of a reply tree, or for all of them (None).

    ``messages`` needs ``tree_id``, ``message_id`` (long, unique in its tree),
    ``parent_id`` (null or unknown: a root), ``role``, ``text`` and ``score``
    (null: 0); other columns are ignored.  Returns ``tree_id``, ``branch`` (its
    rank by the sum of scores, from 1), ``formatted`` and ``loss_spans``, the first character (from 1) and length of each text by
    the role ``learn``.  Null roles and texts are empty.  Messages without a
    ``message_id`` are left out; null is a tree of its own.  Of rows that repeat
    a message one stays, the first by parent, role, text and score.  Messages
    that answer each other in a circle, or one in such a circle, are left out.
    """
    messages = messages.where("message_id is not null").select(
        F.struct(F.col("tree_id")).alias("tree_id"), "message_id", "parent_id", "role", "text", F.col("score").cast("double").alias("score"))
    fields = ["parent_id", "role", "text", "score"]
    messages = messages.groupBy("tree_id", "message_id").agg(F.min(F.struct(*fields)).alias("_m")).select("tree_id", "message_id", "_m.*")
    path = ranked_branches(messages.drop("role", "text"), branches)
    text = escaped(F.col("text"))
    head = F.concat(F.lit(OPEN), F.replace(escaped(F.col("role")), F.lit(":"), F.lit("\\c")), F.lit(MIDDLE))
    turns = messages.join(path, ["tree_id", "message_id"]).select(
        "tree_id", "branch", "depth", F.concat(head, text, F.lit(CLOSE)).alias("turn"), F.length(head).alias("_head"),
        F.length(text).alias("length"), F.coalesce(F.col("role") == learn, F.lit(False)).alias("learn"))
    before = F.sum(F.length("turn")).over(Window.partitionBy("tree_id", "branch").orderBy("depth")) - F.length("turn")
    turns = turns.withColumn("start", (before + F.col("_head") + 1).cast("int"))
    whole = turns.groupBy("tree_id", "branch").agg(F.array_sort(F.collect_list(F.struct("depth", "turn", "start", "length", "learn"))).alias("turns"))
    return whole.select("tree_id.tree_id", "branch", F.array_join("turns.turn", "").alias("formatted"), F.transform(
        F.filter("turns", lambda t: t.learn), lambda t: F.struct(t.start.alias("start"), t.length.alias("length"))).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    turns = F.filter(F.split(formatted, CLOSE), lambda t: t != "")
    def turn(t):
        middle = F.instr(t, MIDDLE)
        role = F.replace(F.substring(t, F.lit(len(OPEN) + 1), middle - len(OPEN) - 1), F.lit("\\c"), F.lit(":"))
        return F.struct(unescaped(role).alias("role"), unescaped(F.substring(t, middle + len(MIDDLE), F.length(t))).alias("text"))
    return F.transform(turns, turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the result.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Returns
    ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, new line, text, new
    line for each turn), ``loss_chars`` and ``loss_sha256`` (all text to learn
    from) and ``formatted_chars``.  Rows that repeat a turn are turns of their
    own.
    """
    messages = thread(turns.select("conv_id", "turn", "role", "text"), "conv_id", ["turn", "role", "text"])
    whole = format_conversations(messages.withColumnRenamed("conv_id", "tree_id").withColumn("score", F.lit(0.0)))
    read = whole.select(
        F.col("tree_id").alias("conv_id"), "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s.start, s.length))), "").alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
