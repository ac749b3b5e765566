"""Attaching one-row results (totals, limits, means) to every row of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row result to every row of ``df``.

    ``one_row`` (a global aggregate) becomes a scalar subquery: Spark runs
    it once, fails if it ever yields more than one row, and hands its value
    to every task as a constant, so no join is planned.
    """
    names = one_row.columns
    packed = one_row.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_v")).scalar()
    return df.withColumn("_scalars", packed).select(
        *[F.col(f"`{c}`") for c in df.columns],
        *[F.col("_scalars").getField(c).alias(c) for c in names],
    )
