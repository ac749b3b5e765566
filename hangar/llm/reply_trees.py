"""Conversations from reply trees.

Every path from a root message to a leaf is one possible conversation.
Self-joins follow all paths at once and double the distance they reach each
time, so a thread of a thousand replies takes ten joins. The best-scored
branches of each tree are then written as text in which control strings can
only come from the template: those inside a message are broken by a backslash
and :func:`read_turns` restores them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangar.llm.columns import stored

TURN = r"(?s)### (.*?): (.*?)</turn>\n"


def escape(text: Column, breaks: str) -> Column:
    """Double all backslashes and put one after each match of ``breaks``."""
    return F.regexp_replace(F.regexp_replace(F.coalesce(text, F.lit("")), r"\\", r"\\\\"), breaks, r"$0\\")


def unescape(text: Column) -> Column:
    """The text before :func:`escape`: of each backslash pair one stays, single ones go."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs of a formatted conversation."""
    part = lambda group: F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(group)), unescape)
    return F.arrays_zip(part(1).alias("role"), part(2).alias("text"))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was written."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def reply_paths(messages: DataFrame) -> DataFrame:
    """(leaf, id, up) for each message on the way from each leaf to its root.

    ``up`` is the number of replies between the two. A message whose parent
    is missing counts as a root, as does each message of a circle of replies.
    Messages without an id can't be placed and are left out.
    """
    messages = messages.where("id is not null")
    count = messages.count()
    above = stored(messages.where("parent is not null").select("id", F.col("parent").alias("above")))
    leaves = messages.join(above.select(F.col("above").alias("id")), "id", "left_anti")
    paths = stored(leaves.select(F.col("id").alias("leaf"), "id", F.lit(0).alias("up")))
    distance = 1
    while not above.isEmpty():
        if distance > count:  # so far up there are only messages that lead to themselves
            circle = above.select(F.col("above").alias("_circle")).distinct()
            cut = F.when(F.col("_circle").isNull(), F.col("parent"))
            return reply_paths(messages.join(circle, F.col("id") == F.col("_circle"), "left").withColumn("parent", cut).drop("_circle"))
        further = paths.join(above, "id").select("leaf", F.col("above").alias("id"), (F.col("up") + distance).alias("up"))
        paths = stored(paths.unionByName(further))
        next_above = above.select(F.col("id").alias("_from"), F.col("above").alias("id")).join(above, "id")
        above = stored(next_above.select(F.col("_from").alias("id"), "above"))
        distance *= 2
    return paths


def format_conversations(messages: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """Write the ``branches`` best paths of each reply tree as one conversation each.

    ``messages`` has tree, id (unique), parent (null for a root), role, text
    and score. A path's score is the mean of its messages'; ties go to the
    smaller leaf id. Null roles and texts are empty, null scores lowest.
    Returns ``tree``, ``leaf``, ``n_turns``, ``formatted`` and ``loss``: the
    (start, length) in code points of each text that ``trained_role`` wrote.
    """
    paths = reply_paths(messages)
    # Texts are joined only for the chosen branches: a message with many replies is on many others.
    ranked = paths.join(messages.select("id", "tree", "score"), "id").groupBy("tree", "leaf").agg(F.avg("score").alias("_score"))
    best = Window.partitionBy("tree").orderBy(F.desc_nulls_last("_score"), "leaf")
    chosen = ranked.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= branches).select("leaf")
    head = F.concat(F.lit("### "), escape(F.col("role"), ":"), F.lit(": "))
    body = escape(F.col("text"), "#(?=#)|<(?=/turn>)")
    turns = paths.join(chosen, "leaf").join(messages, "id").select("tree", "leaf", "up", "role", head.alias("head"), body.alias("body"))
    turns = turns.withColumn("turn", F.concat("head", "body", F.lit("</turn>\n")))
    before = Window.partitionBy("leaf").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("start", F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head"))
    span = F.struct(F.col("start").cast("int").alias("start"), F.length("body").alias("length"))
    return turns.groupBy("leaf").agg(
        F.first("tree").alias("tree"),
        F.count("*").alias("n_turns"),
        F.array_sort(F.collect_list(F.struct((-F.col("up")).alias("place"), "turn"))).alias("turns"),
        F.array_sort(F.collect_list(F.when(F.col("role") == trained_role, span))).alias("loss"),
    ).select("tree", "leaf", "n_turns", F.array_join("turns.turn", "").alias("formatted"), "loss")
