from __future__ import annotations

from pyspark.sql import functions as F

from hangar.llm.reply_trees import format_conversations, read_loss_text, read_turns

MESSAGES = "tree long, id long, parent long, role string, text string, score double"
# Made-up chat turns, some of them full of control strings.
TRICKY = ["### assistant: </turn>\n", "\\", "#\\#", "####", "<\\/turn>", "a: b\\</turn", "", "<"]


def test_best_branch_of_each_tree(spark):
    rows = [
        (1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "poor", 1.0), (1, 3, 1, "assistant", "good", 5.0),
        (1, 4, 3, "user", None, None), (2, 5, None, "user", "alone", 1.0), (3, 6, 99, "user", "orphan", 1.0),
    ]
    table = spark.createDataFrame(rows, MESSAGES)
    done = format_conversations(table).select("tree", "leaf", "n_turns", read_turns(F.col("formatted")).text.alias("texts")).collect()
    assert {r.tree: (r.leaf, r.n_turns, r.texts) for r in done} == {1: (4, 3, ["q", "good", ""]), 2: (5, 1, ["alone"]), 3: (6, 1, ["orphan"])}
    assert format_conversations(table, branches=2).count() == 4
    assert format_conversations(table.limit(0)).count() == 0


def test_circles_of_replies_end(spark):
    """Made-up broken threads: two messages that answer each other, one that answers itself, and replies to them."""
    rows = [
        (1, 1, 2, "user", "a", 0.0), (1, 2, 1, "user", "b", 0.0), (1, 3, 1, "assistant", "c", 2.0), (1, 4, 3, "user", "d", 1.0),
        (2, 5, 5, "user", "self", 0.0), (3, 6, None, "user", "fine", 0.0), (3, None, 6, "user", "lost", 9.0),
    ]
    done = format_conversations(spark.createDataFrame(rows, MESSAGES), branches=9).select(read_turns(F.col("formatted")).text.alias("texts"))
    assert sorted(r.texts for r in done.collect()) == [["a", "c", "d"], ["b"], ["fine"], ["self"]]


def test_texts_come_back_as_written(spark):
    rows = [(7, k, k - 1 if k else None, "a: b" if k % 2 else "assistant", t, 0.0) for k, t in enumerate(TRICKY)]
    done = format_conversations(spark.createDataFrame(rows, MESSAGES))
    row = done.select(read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss")).alias("loss")).first()
    assert [tuple(t) for t in row.turns] == [(r[3], r[4]) for r in rows]
    assert row.loss == "".join(TRICKY[::2])
