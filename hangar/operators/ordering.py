"""Global positions, running totals and exact quantiles without a single partition.

Spark evaluates ``row_number() OVER (ORDER BY ...)`` without a partition
clause in one task, which does not survive a large input. :func:`ordered_scan`
computes the same numbers in parallel, entirely in the JVM:

1. range-partition the rows on the ordering and sort each partition (Spark
   samples the key to balance the ranges);
2. in the same stage, tag each row with its partition and its position in
   that partition (``monotonically_increasing_id`` minus the partition's
   offset in that id);
3. cut the lineage with a reliable checkpoint, so every later use sees the
   very same partitions;
4. total each partition (one row per partition), prefix-sum those totals
   and broadcast them back: that table has at most as many rows as there are
   range partitions, a bound fixed by the caller. Running sums within a
   partition are a window over that partition only.

The ordering must be total (unique keys) when positions are reported, so the
numbering does not depend on the partitioning. Quantiles only read values,
which ties do not change.

:func:`numbered_rows` is for wide rows. It counts the rows of small groups
first, so each row's partition and that partition's
first number are known before the rows move: they are neither sampled nor
stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hangar.operators.scalars import with_scalars
from hangar.session import checkpoint_dir, shuffle_partitions
from hangar.sources.tables import write_table

_PID = "_scan_partition"
_POS = "_scan_local_position"
_INTEGRAL = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the reliable checkpoint folder and read it from there.

    For small derived tables (per-aircraft rollups) that several passes read:
    the flights behind them are then scanned once instead of once per pass.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


#: Rows that a task takes up at once where each row stays in memory, such as when lines are told apart.
ROWS_PER_TASK = 500_000


def deal_out(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys``, with as many partitions for its ``rows`` as keep each one small."""
    return df.repartition(max(shuffle_partitions(df.sparkSession), -(-rows // ROWS_PER_TASK)), *keys)


#: Groups whose places are broadcast to the rows that :func:`numbered_rows` numbers.
GROUP_BROADCAST_ROWS = 500_000

def numbered_rows(
    df: DataFrame, order: Sequence[str], position: str = "position", leading: int = 3, largest: int = ROWS_PER_TASK
) -> DataFrame | None:
    """Add a 1-based ``position`` in the order of the columns ``order``, NULLs first.

    Rows that agree in the ``leading`` first of these columns are a group. None
    if a group has more than ``largest`` rows, which one task should not sort,
    or if there are too many groups to broadcast.
    """
    keys = {f"_key{k}": F.col(f"`{c}`") for k, c in enumerate(order[:leading])}
    groups = materialize(df.groupBy(*[c.alias(k) for k, c in keys.items()]).agg(F.count("*").alias("_n")))
    found, most, rows = groups.agg(F.count("*"), F.max("_n"), F.sum("_n")).first()
    if not found or found > GROUP_BROADCAST_ROWS or most > largest:
        return None
    n_parts = max(shuffle_partitions(df.sparkSession), -(-rows // ROWS_PER_TASK))
    in_order = Window.orderBy(*keys)
    before = F.coalesce(F.sum("_n").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = (
        groups.select(*keys, F.row_number().over(in_order).alias("_rank"), before.alias("_before"))
        .withColumn("_part", F.floor(F.col("_before") * n_parts / rows).cast("int"))
        .withColumn("_start", F.min("_before").over(Window.partitionBy("_part")))
    )
    at = reduce(Column.__and__, [c.eqNullSafe(F.col(k)) for k, c in keys.items()])
    dealt = (
        df.join(F.broadcast(places), at)
        .select(*[F.col(f"`{c}`") for c in df.columns], "_part", "_start", "_rank")
        .repartitionById(n_parts, F.col("_part"))
        .sortWithinPartitions("_rank", *[F.col(f"`{c}`") for c in order[leading:]])
    )
    local = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    return dealt.select(*[F.col(f"`{c}`") for c in df.columns], (F.col("_start") + local + 1).alias(position))


def ordered_scan(
    df: DataFrame,
    order_by: Sequence[Column],
    sums: Sequence[str] = (),
    position: str = "position",
    partitions: int | None = None,
    store: str | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` and inclusive running sums in a global order.

    ``sums`` names numeric columns of ``df``; each gets a running total column
    ``running_<name>`` (NULL counts as 0). The result is backed by a reliable
    checkpoint in the session's checkpoint folder, or by a Parquet table at
    ``store``, which replaces an earlier one: wide rows take a fraction of the
    disk there, and later reads take only the columns they need.
    """
    spark = df.sparkSession
    n_parts = partitions or shuffle_partitions(spark)
    sorted_parts = df.repartitionByRange(n_parts, *order_by).sortWithinPartitions(*order_by)
    pid = F.spark_partition_id().cast("bigint")
    tagged = sorted_parts.select(
        "*",
        pid.alias(_PID),
        (F.monotonically_increasing_id() - F.shiftleft(pid, 33) + 1).alias(_POS),
    )
    if store:
        write_table(tagged, store)
        local = spark.read.parquet(store)
    else:
        local = materialize(tagged)

    run_cols = []
    if sums:
        within = Window.partitionBy(_PID).orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0)
        for name in sums:
            target = "bigint" if isinstance(df.schema[name].dataType, _INTEGRAL) else "double"
            value = F.coalesce(F.col(name).cast(target), F.lit(0).cast(target))
            local = local.withColumn(f"_run_{name}", F.sum(value).over(within))
            run_cols.append(name)

    totals = local.groupBy(_PID).agg(
        F.max(_POS).alias("_n"),
        *[F.max_by(f"_run_{n}", _POS).alias(f"_t_{n}") for n in run_cols],
    )
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PID,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_off_{n}") for n in run_cols],
    )
    # One row per range partition: bounded by n_parts, so it is broadcast.
    joined = local.join(F.broadcast(offsets), _PID)
    return joined.select(
        *[F.col(f"`{f.name}`") for f in df.schema.fields],
        (F.col(_POS) + F.col("_off")).alias(position),
        *[(F.col(f"_run_{n}") + F.col(f"_off_{n}")).alias(f"running_{n}") for n in run_cols],
    )


def exact_quantiles(
    df: DataFrame, value: str, quantiles: dict[str, float]
) -> DataFrame:
    """One row holding exact quantiles of ``value``, linear between ranks.

    For quantile q over n non-NULL values sorted ascending, the result is the
    value at 0-based position h = q*(n-1), interpolated linearly between the
    values at floor(h) and ceil(h). NULL when there are no values.
    """
    values = df.select(F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    scanned = ordered_scan(values, [F.col("_v").asc()], position="_p")
    positions = scanned.agg(F.count("*").alias("_n")).select(
        *[
            ((F.col("_n") - 1).cast("double") * F.lit(float(q))).alias(f"_h_{name}")
            for name, q in quantiles.items()
        ]
    )
    ranked = with_scalars(scanned, positions)
    picks = []
    for name in quantiles:
        h = F.col(f"_h_{name}")
        lo = F.max(F.when(F.col("_p") == F.floor(h) + 1, F.col("_v"))).cast("double")
        hi = F.max(F.when(F.col("_p") == F.ceil(h) + 1, F.col("_v"))).cast("double")
        picks.append((lo + F.first(h - F.floor(h)) * (hi - lo)).alias(name))
    return ranked.agg(*picks)


def kth_smallest(df: DataFrame, value: str, rank: Column) -> DataFrame:
    """One row: ``_n`` (non-NULL values), ``_k`` (``rank``, 1-based) and ``value``.

    ``rank`` is an expression over ``_n``; ``value`` is NULL when no value
    holds that rank.
    """
    values = df.select(F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    scanned = ordered_scan(values, [F.col("_v").asc()], position="_p")
    wanted = scanned.agg(F.count("*").alias("_n")).select("_n", rank.alias("_k"))
    picked = with_scalars(scanned, wanted).agg(
        F.max(F.when(F.col("_p") == F.col("_k"), F.col("_v"))).alias("value")
    )
    return with_scalars(wanted, picked)
