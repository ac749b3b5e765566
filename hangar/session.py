"""Session helpers: the settings the jobs are tuned for, and the checkpoint folder.

Jobs that number rows globally cut their lineage with a reliable checkpoint
so a lost executor cannot make two parts of one plan see different numbers.
The checkpoint folder must be shared storage named by the cluster in
``spark.checkpoint.dir``; it is read from the session, never invented here.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs rely on. Adaptive execution coalesces small shuffle
# partitions, turns joins whose runtime side is small into broadcast joins
# and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Checkpoints go when the tables that use them do.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


_fallback: Callable[[], str] | None = None


def use_checkpoint_fallback(provider: Callable[[], str] | None) -> None:
    """Register who supplies a checkpoint folder when a session names none.

    Meant for local runs and tests; on a cluster ``spark.checkpoint.dir``
    names shared storage and the provider is never called.
    """
    global _fallback
    _fallback = provider


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``
    from the configuration, else the registered fallback provider. Raises
    when none names one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured and _fallback is not None:
        configured = _fallback()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs "
            "that assign global positions"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within this block, each query's shuffle files go as soon as it has ended.

    Otherwise they stay until the driver happens to collect its garbage, so a
    long run of writes keeps those of every write on disk.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's configured shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
