"""Loading archives that may land again under the same name.

A corrected month replaces the whole earlier archive. Nothing is deleted for
that: every load adds its lines under a name of its own, and a log then says
which load holds each archive's latest landing. Lines of a load that never
reached the log, because it was stopped, are not read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hangar.operators.audit import checked_broadcast
from hangar.operators.ordering import materialize
from hangar.sources.archives import decode_paths
from hangar.sources.tables import RAW_COLUMNS, path_exists

#: Landings that are broadcast to the lines; with more, lines and landings are joined by a shuffle.
LANDING_BROADCAST_ROWS = 200_000

LOG_SCHEMA = "archive string, modificationTime timestamp, length long, load string, number long"


def _archive(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def _log(spark: SparkSession, bronze: str) -> DataFrame:
    if not path_exists(spark, f"{bronze}/log"):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(f"{bronze}/log")


def _latest(log: DataFrame) -> DataFrame:
    """The last log entry of each archive."""
    last = F.max_by(F.struct("modificationTime", "length", "load"), "number").alias("last")
    return log.groupBy("archive").agg(last).select("archive", "last.*")


def load_landed_archives(spark: SparkSession, landing: str, bronze: str, pattern: str = "*.zip") -> int:
    """Load archives that are new or have changed; returns how many there were.

    An archive has changed if its file time or size differs from its last
    load. One load runs at a time.
    """
    log = _log(spark, bronze)
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(landing)
        .select("path", _archive(F.col("path")).alias("archive"), "modificationTime", "length")
    )
    load = f"load-{uuid.uuid4().hex}"
    # Written before any line is read, so that lines and log name the same landings.
    files.join(_latest(log), ["archive", "modificationTime", "length"], "left_anti").write.parquet(f"{bronze}/found/{load}")
    found = spark.read.parquet(f"{bronze}/found/{load}")
    count = found.count()
    if count:
        # One task per archive: their names alone would all fit in one.
        decode_paths(found.coalesce(1).repartition(count)).write.parquet(f"{bronze}/lines/load={load}")
        number = (log.agg(F.max("number")).first()[0] or 0) + 1
        entries = found.select("archive", "modificationTime", "length", F.lit(load).alias("load"), F.lit(number).cast("long").alias("number"))
        entries.write.mode("append").parquet(f"{bronze}/log")
    return count


def read_landed_archives(spark: SparkSession, bronze: str) -> DataFrame:
    """The lines of every archive as it landed last."""
    lines = spark.read.parquet(f"{bronze}/lines")
    current = _latest(_log(spark, bronze)).select("archive", "load")
    return (
        lines.withColumn("archive", F.substring_index("source_file", "/", 1))
        .join(current, ["archive", "load"], "left_semi")
        .drop("archive", "load")
    )


def reissue_changes(spark: SparkSession, bronze: str) -> DataFrame:
    """What the latest landing of each archive that landed again changed in its lines.

    One row per distinct line of the last two landings, with the number of
    its copies that were ``kept``, ``removed`` and ``added``. Lines are equal
    when all columns are, NULLs included. Copies are counted per landing in
    one aggregation, so the two landings are never joined.
    """
    latest_first = Window.partitionBy("archive").orderBy(F.desc("number"))
    landings = _log(spark, bronze).withColumn("landing", F.row_number().over(latest_first)).where("landing <= 2")
    again = landings.where("landing = 2").select("archive")
    compared = materialize(landings.join(again, "archive").select("archive", "load", "landing"))
    lines = spark.read.parquet(f"{bronze}/lines").withColumn("archive", F.substring_index("source_file", "/", 1))
    counted = (
        lines.join(checked_broadcast(compared, LANDING_BROADCAST_ROWS), ["archive", "load"])
        .groupBy(*RAW_COLUMNS)
        .agg(F.count_if(F.col("landing") == 2).alias("_before"), F.count_if(F.col("landing") == 1).alias("_after"))
        .withColumn("kept", F.least("_before", "_after"))
    )
    return counted.select(*RAW_COLUMNS, "kept", (F.col("_before") - F.col("kept")).alias("removed"), (F.col("_after") - F.col("kept")).alias("added"))
