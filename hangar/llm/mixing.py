"""Mixing sources to target weights by entropy balancing.

Document rates should stay as close as possible (in relative entropy) to
"every document once" while each source reaches its target number of words.
The optimum tilts each rate exponentially in the document's length; with a
ceiling of ``limit`` copies it becomes a logistic curve with one multiplier
per source. The multipliers solve the convex dual problem by Newton steps,
each one an aggregation over the (source, length) histogram of the corpus.
The rates are then rounded into whole copies.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangar.llm.columns import number_rows, stored, word_count

FAR = 1e6  # multipliers are searched between -FAR and FAR


def source_targets(
    totals: DataFrame, weights: Sequence[float], share: float, limit: float
) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take ``weights`` in turn and
    split ``share`` times the whole corpus by them. No target exceeds
    ``limit`` times its source; what is cut off is split again by weight
    among the others. Sorted by how early they hit that ceiling, the sources
    up to some place are full and the rest take words at one common rate.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    rows = (
        totals.withColumn("weight", F.get(turn, F.pmod(place, F.lit(len(weights)))))
        .withColumn("most", F.col("source_size") * F.lit(float(limit)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
    )
    by_ceiling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    earlier = by_ceiling.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ceiling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rows = rows.withColumn(
        "rate",
        (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(earlier), F.lit(0.0)))
        / F.sum("weight").over(onward),
    ).withColumn("open", F.col("rate") <= F.col("full_at"))
    common = F.min_by(F.when(F.col("open"), F.col("rate")), F.when(F.col("open"), F.col("full_at"))).over(everything)
    return rows.withColumn(
        "target", F.least(F.col("most"), F.coalesce(common, F.lit(float("inf"))) * F.col("weight"))
    ).select("source", "source_size", "most", "target")


def tilted_rate(multiplier: Column, size: Column, mean: Column, limit: float) -> Column:
    """Copies of a document of ``size`` words; 1 at multiplier 0, below ``limit`` always."""
    return F.lit(limit) / (1 + (limit - 1) * F.exp(-multiplier * size / mean))


def solve_multipliers(
    histogram: DataFrame, targets: DataFrame, limit: float, tolerance: float = 1e-7, most_steps: int = 60
) -> DataFrame:
    """One multiplier per source key, so that rates times words meet the targets.

    ``histogram`` has key, size and n. A Newton step that leaves the interval
    known to hold the solution is replaced by halving that interval.
    """
    state = stored(
        targets.select(
            "key", "target", "mean",
            F.lit(0.0).alias("multiplier"), F.lit(-FAR).alias("low"), F.lit(FAR).alias("high"),
            F.lit(False).alias("done"),
        )
    )
    for _ in range(most_steps):
        rate = tilted_rate(F.col("multiplier"), F.col("size"), F.col("mean"), limit)
        words = F.col("n") * F.col("size")
        sums = (
            histogram.join(state, "key")
            .groupBy("key")
            .agg(
                F.sum(words * rate).alias("reached"),
                F.sum(words * rate * (1 - rate / limit) * F.col("size") / F.col("mean")).alias("slope"),
            )
        )
        gap = F.col("target") - F.col("reached")
        low = F.when(gap > 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("high")).otherwise(F.col("multiplier"))
        newton = F.col("multiplier") + F.try_divide(gap, F.col("slope"))
        stepped = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        done = F.abs(gap) <= tolerance * F.col("target")
        state = stored(
            state.join(sums, "key").select(
                "key", "target", "mean",
                F.when(done, F.col("multiplier")).otherwise(stepped).alias("multiplier"),
                low.alias("low"), high.alias("high"), done.alias("done"),
            )
        )
        if state.where(~F.col("done")).isEmpty():
            break
    # Sums of floating-point numbers vary in their last digits between runs.
    return state.select("key", F.round("multiplier", 6).alias("multiplier"))


def round_to_copies(lengths: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for one source: ``base`` for each document, one more for ``extra`` of them.

    Takes one row per document length. From the longest to the shortest, the
    words that rounding adds or drops are carried on to the next length, so
    the source ends within about one short document of its target.
    """
    lengths = lengths.sort_values("size", ascending=False)
    carried, extras = 0.0, []
    for size, n, rate in zip(lengths["size"], lengths["n"], lengths["rate"], strict=True):
        due = n * (rate - int(rate)) + carried / size
        extra = min(max(round(due), 0), n if rate < lengths["limit"].iat[0] else 0)
        extras.append(extra)
        carried = (due - extra) * size
    return lengths.assign(base=lengths["rate"].astype("int64"), extra=extras)[["key", "size", "n", "base", "extra"]]


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, limit: int = 2
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``doc_id``, ``size`` (words), the words of
    its source (``source_size``), that source's ``target``, ``copies`` (0 to
    ``limit``) and ``taken`` (``copies`` times ``size``). A null source is a
    source of its own; documents without words are never copied. Repeated
    rows are mixed one by one. The result depends only on the rows.
    """
    sized = stored(
        docs.select(
            "doc_id", "source", word_count().alias("size"),
            F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
        )
    )
    histogram = stored(sized.groupBy("key", "source", "size").agg(F.count("*").alias("n")))
    totals = histogram.groupBy("key", "source").agg(
        F.sum(F.col("n") * F.col("size")).alias("source_size"),
        F.sum(F.when(F.col("size") > 0, F.col("n"))).alias("n"),
    )
    targets = stored(
        source_targets(totals, weights, share, limit).join(
            totals.select(
                "key", F.col("source").alias("_source"), (F.col("source_size") / F.col("n")).alias("mean")
            ),
            F.col("source").eqNullSafe(F.col("_source")),
        ).drop("_source")
    )
    # A source whose target is its ceiling has no finite multiplier: everything is taken ``limit`` times.
    full = F.col("target") >= F.col("most") * (1 - 1e-9)
    filled = histogram.where("size > 0").drop("source")
    multipliers = solve_multipliers(filled, targets.where(~full), float(limit))
    rates = (
        filled.join(targets.select("key", "mean"), "key")
        .join(multipliers, "key", "left")
        .select(
            "key", "size", "n", F.lit(float(limit)).alias("limit"),
            F.when(F.col("multiplier").isNull(), F.lit(float(limit)))
            .otherwise(F.round(tilted_rate(F.col("multiplier"), F.col("size"), F.col("mean"), float(limit)), 6))
            .alias("rate"),
        )
    )
    # One group is one source's distinct document lengths, not its documents.
    copies = rates.groupBy("key").applyInPandas(
        round_to_copies, "key string, size long, n long, base long, extra long"
    )
    numbered = number_rows(sized, ["key", "size"], ["doc_id"], "_place")
    due = lambda place: F.floor(place * F.col("extra") / F.col("n"))
    taken = F.col("base") + due(F.col("_place")) - due(F.col("_place") - 1)
    return (
        numbered.join(copies, ["key", "size"], "left")
        .join(targets.select("key", "source_size", "target"), "key")
        .select(
            "doc_id", "size", "source_size", "target",
            F.coalesce(taken, F.lit(0)).cast("long").alias("copies"),
            F.coalesce(taken * F.col("size"), F.lit(0)).cast("long").alias("taken"),
        )
    )


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row as often as :func:`mix_sources` takes it, columns unchanged.

    Rows that share a doc_id are all taken as often as the one taken most.
    """
    copies = (
        mix_sources(docs, **options).groupBy("doc_id").agg(F.max("copies").cast("int").alias("_times"))
        .where("_times > 0").withColumnRenamed("doc_id", "_mixed_id")
    )
    # The rows themselves travel as one column, so none of their names can clash.
    whole = docs.select("doc_id", F.struct("*").alias("_row"))
    times = F.explode(F.array_repeat(F.lit(0), F.col("_times"))).alias("_copy")
    return whole.join(copies, whole["doc_id"].eqNullSafe(copies["_mixed_id"])).select("_row", times).select("_row.*")
