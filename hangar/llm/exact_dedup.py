"""Exact duplicates by a tree merge of sorted digest runs.

Every input partition forms a run of text digests. In each round ``fan_in``
neighbouring runs exchange their entries and merge: the entries are sorted by
digest, and of equal ones the smallest document and the summed count remain.
After log(partitions) rounds one run is left, itself spread over all tasks by
digest. A text copied into a third of all rows arrives at a merge at most
``fan_in`` times, however many copies there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangar.llm.columns import free_name, SPACES, stored, whole_text


def normal_text() -> Column:
    """The text with each run of white space replaced by one space."""
    return F.regexp_replace(whole_text(), SPACES, " ")


def merge_runs(entries: DataFrame, runs: int, fan_in: int) -> DataFrame:
    """One row per (digest, n_bytes) of ``entries``: its smallest ``first`` and all ``copies``.

    ``entries`` holds run (from 0 to ``runs`` - 1), digest, n_bytes, first
    and copies. Texts count as equal only if digest and length both agree.
    """
    while True:
        entries = entries.groupBy("run", "digest", "n_bytes").agg(
            F.min("first").alias("first"), F.sum("copies").alias("copies")
        )
        if runs <= 1:
            return entries.drop("run")
        runs = -(-runs // fan_in)
        entries = entries.withColumn("run", F.floor(F.col("run") / fan_in))


def find_copies(docs: DataFrame, fan_in: int = 16) -> DataFrame:
    """For each document, which row stays for its text.

    Returns one row per input row: ``doc_id``, ``keep_id`` (smallest doc_id
    among equal texts), ``group_size``, ``kept`` and ``text_sha256`` of the
    text with white-space runs made single spaces. Null texts are empty
    texts and equal to each other. Where rows repeat both doc_id and text,
    exactly one of them is kept. A null doc_id counts as the largest. An empty table gives an empty result.
    """
    text = normal_text()
    digests = stored(
        docs.select(
            "doc_id",
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.octet_length(text).alias("n_bytes"),
            F.spark_partition_id().cast("long").alias("run"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    runs = (digests.agg(F.max("run")).first()[0] or 0) + 1
    entries = digests.select(
        "run", "digest", "n_bytes", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row").alias("first"), F.lit(1).alias("copies")
    )
    merged = merge_runs(entries.withColumn("run", F.floor(F.col("run") / fan_in)), -(-runs // fan_in), fan_in)
    return digests.join(merged, ["digest", "n_bytes"]).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, fan_in: int = 16) -> DataFrame:
    """``docs`` with one row for each distinct text, columns unchanged."""
    own = free_name(docs, "_digest")
    kept = find_copies(docs, fan_in).where("kept").select(
        F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_digest")
    )
    marked = docs.withColumn(own, F.sha2(normal_text(), 256))
    same = marked["doc_id"].eqNullSafe(kept["_kept_id"]) & (marked[own] == kept["_kept_digest"])
    # Rows that repeat both doc_id and text all match; the join has already sorted them together.
    return marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", own]).drop(own)
