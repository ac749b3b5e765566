"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar.llm.columns import stored

#: A node asked for by more than one row in this many is looked up by broadcast; there are fewer such nodes than this.
HUBS = 1000


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (columns a, b), the smallest node it is connected to.

    Returns ``node`` and ``component``. In each round a node takes the
    smallest of its neighbours' labels and of its own label's label, so long
    chains shorten by powers of two. No task gets all links of a node with
    very many, nor all nodes of a very large component.
    """
    both = stored(
        links.select(F.col("a").alias("node"), F.col("b").alias("other"))
        .unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
        .distinct()
    )
    labels = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")))
    asked = both.count() + labels.count()
    while True:
        asks = both.withColumn("_old", F.lit(None).cast("long")).unionByName(
            labels.select("node", F.col("component").alias("other"), F.col("component").alias("_old"))
        )
        moved = stored(
            look_up(asks, labels.select(F.col("node").alias("other"), F.col("component").alias("_label")), asked)
            .groupBy("node")
            .agg(F.max("_old").alias("_old"), F.min("_label").alias("component"))
        )
        labels = moved.drop("_old")
        if moved.where("component <> _old").isEmpty():
            return labels


def look_up(asks: DataFrame, labels: DataFrame, asked: int) -> DataFrame:
    """``asks`` (``asked`` rows) with the label of ``other``, whatever share of them asks for one node."""
    hubs = asks.groupBy("other").count().where(F.col("count") > asked / HUBS).drop("count")
    hubs = F.broadcast(stored(labels.join(F.broadcast(hubs), "other")))
    return asks.join(hubs, "other").unionByName(
        asks.join(hubs.select("other"), "other", "left_anti").join(labels, "other")
    )
