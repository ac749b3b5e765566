"""Parquet tables in and out.

Input tables live as ``<folder>/<name>.parquet``. Reads name only the
columns a job needs, so the Parquet scan prunes the rest; filters written on
the returned DataFrame reach the scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# The 23 flight columns of a published flight file, in the publisher's
# record layout order (the order of the bronze and raw tables).
FLIGHT_COLUMNS = (
    "FlightDate",
    "Reporting_Airline",
    "DOT_ID_Reporting_Airline",
    "IATA_CODE_Reporting_Airline",
    "Tail_Number",
    "Flight_Number_Reporting_Airline",
    "Origin",
    "OriginCityName",
    "OriginStateName",
    "Dest",
    "DestCityName",
    "DestStateName",
    "DepDelay",
    "ArrDelay",
    "Cancelled",
    "Diverted",
    "AirTime",
    "Distance",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
)

# Raw flight records as landed: the source member plus the flight columns.
RAW_COLUMNS = ("source_file",) + FLIGHT_COLUMNS

MASTER_COLUMNS = (
    "n_number",
    "serial_number",
    "mfr_mdl_code",
    "eng_mfr_mdl",
    "year_mfr",
    "type_registrant",
    "name",
    "city",
    "state",
    "status_code",
    "cert_issue_date",
    "last_action_date",
    "expiration_date",
    "type_aircraft",
    "type_engine",
    "mode_s_code_hex",
)

MODEL_COLUMNS = (
    "code",
    "mfr",
    "model",
    "type_acft",
    "type_eng",
    "ac_cat",
    "build_cert_ind",
    "no_eng",
    "no_seats",
    "ac_weight",
    "speed",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _located(spark: SparkSession, path: str):
    """Spark's own view of a path: its file system and the path as that system's object."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str | None) -> bool:
    if not path:
        return False
    fs, hpath = _located(spark, path)
    return bool(fs.exists(hpath))


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, for readers outside the JVM."""
    fs, hpath = _located(spark, path)
    return fs.makeQualified(hpath).toString()


def read_table(
    spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, pruned to ``columns`` when given."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def read_parquet(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] | None = None
) -> None:
    """Write Snappy Parquet, replacing earlier output at ``path``."""
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
