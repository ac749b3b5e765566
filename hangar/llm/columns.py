"""Column expressions and helpers that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangar.session import checkpoint_dir

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(text: Column | None = None) -> Column:
    """The text, or an empty one where it is null."""
    return F.coalesce(F.col("text") if text is None else text, F.lit(""))


def word_count(text: Column | None = None) -> Column:
    """Number of words of a text as a long; 0 for a null text."""
    return F.regexp_count(whole_text(text), F.lit(WORD)).cast("long")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one where ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder.

    A lost executor then never makes two readers of it see different rows.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def keep_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, columns unchanged; a null one can be, too."""
    wanted = ids.select(F.col("doc_id").alias("_wanted_doc_id"))
    return docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["_wanted_doc_id"]), "left_semi")


def number_rows(
    df: DataFrame, group: list[str], order: list[str], name: str, slots: int = 4096
) -> DataFrame:
    """Add ``name``: each row's 1-based position within its group.

    A group of any size is dealt by the hash of ``order`` over ``slots``
    slots, numbered slot by slot and shifted by what earlier slots hold, so
    no task receives a whole group. Rows that are equal in ``order`` are
    numbered next to each other. ``group`` columns must not be null.
    """
    dealt = df.withColumn("_slot", F.pmod(F.xxhash64(*order), F.lit(slots)).cast("int"))
    before = Window.partitionBy(*group).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(*group, "_slot")
        .agg(F.count("*").alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    within = Window.partitionBy(*group, "_slot").orderBy(*order)
    return (
        dealt.withColumn("_rank", F.row_number().over(within))
        .join(offsets, [*group, "_slot"])
        .withColumn(name, F.col("_rank") + F.col("_offset"))
        .drop("_slot", "_rank", "_offset")
    )
