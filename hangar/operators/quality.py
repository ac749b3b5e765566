"""Data-quality audits of raw flight records before they are loaded.

Each audit is one grouped aggregation over the raw text. Per-file audits
first collapse rows to (file, value) counts with partial aggregation, so a
very large file adds only its distinct values to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hangar.functions import (
    DEFAULT_RATES,
    MEASURE_COLUMNS,
    Rates,
    delay_cost,
    is_fractional,
    is_iso_date,
    lenient_int,
    maintenance_liability,
    registry_key,
    standardize_tail,
    strict_date,
)
from hangar.operators.ordering import deal_out


def _measures_long(raw: DataFrame) -> DataFrame:
    """(column, raw) pairs of the eleven measure columns, one per row and column."""
    return raw.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(c).alias("raw"))
                    for c in MEASURE_COLUMNS
                ]
            )
        )
    )


def lenient_integer_parse(raw: DataFrame) -> DataFrame:
    """Each distinct raw value of each measure column and its lenient integer."""
    return (
        _measures_long(raw)
        .distinct()
        .select("column", "raw", lenient_int("raw").alias("value"))
    )


def raw_field_profile(raw: DataFrame) -> DataFrame:
    """Rows, NULLs, blanks, unparseable and fractional values per measure column.

    All counts come from one aggregation over the raw rows.
    """
    aggs = []
    for c in MEASURE_COLUMNS:
        v = F.col(c)
        blank = v.isNotNull() & (F.trim(v) == "")
        aggs += [
            F.count_if(v.isNull()).alias(f"{c}__nulls"),
            F.count_if(blank).alias(f"{c}__blanks"),
            F.count_if(v.isNotNull() & ~blank & lenient_int(v).isNull()).alias(
                f"{c}__unparseable"
            ),
            F.count_if(is_fractional(v)).alias(f"{c}__fractional"),
        ]
    one = raw.agg(F.count("*").alias("_rows"), *aggs)
    return one.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        F.col("_rows").alias("rows"),
                        F.col(f"{c}__nulls").alias("nulls"),
                        F.col(f"{c}__blanks").alias("blanks"),
                        F.col(f"{c}__unparseable").alias("unparseable"),
                        F.col(f"{c}__fractional").alias("fractional"),
                    )
                    for c in MEASURE_COLUMNS
                ]
            )
        )
    )


def flight_date_check(raw: DataFrame) -> DataFrame:
    """Rows and date range; any malformed FlightDate fails the job, naming it."""
    dates = raw.select(strict_date("FlightDate").alias("d"))
    return dates.agg(
        F.count("*").alias("rows"),
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
        F.count_distinct("d").alias("distinct_dates"),
    )


def tail_standardization(raw: DataFrame) -> DataFrame:
    """Each distinct raw tail with its fact form, audit key and direct key."""
    tails = raw.select("Tail_Number").distinct()
    fact = standardize_tail("Tail_Number")
    return tails.select(
        F.col("Tail_Number").alias("raw"),
        fact.alias("fact_tail"),
        registry_key(fact).alias("audit_key"),
        registry_key("Tail_Number").alias("raw_key"),
    )


def flight_pricing(raw: DataFrame, rates: Rates = DEFAULT_RATES) -> DataFrame:
    """Every flight line with its maintenance liability and delay cost."""
    air = lenient_int("AirTime")
    cancelled = lenient_int("Cancelled")
    arr = lenient_int("ArrDelay")
    return raw.select(
        "source_file",
        "FlightDate",
        "Tail_Number",
        "AirTime",
        "Cancelled",
        "ArrDelay",
        maintenance_liability(air, cancelled, rates).alias("MRL_Liability"),
        delay_cost(arr, rates).alias("Estimated_Cost"),
    )


def late_report_audit(raw: DataFrame) -> DataFrame:
    """Per source file: rows dated before the file's reporting month.

    Rows are first counted per (file, date); the per-file figures are then
    taken from those few hundred rows per file.
    """
    per_day = raw.groupBy("source_file", strict_date("FlightDate").alias("d")).agg(
        F.count("*").alias("n")
    )
    w = Window.partitionBy("source_file")
    marked = per_day.withColumn("reporting_month", F.trunc(F.max("d").over(w), "month"))
    return marked.groupBy("source_file", "reporting_month").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(
            F.sum(F.when(F.col("d") < F.col("reporting_month"), F.col("n"))), F.lit(0)
        )
        .cast("bigint")
        .alias("late_rows"),
        F.min("d").alias("earliest_date"),
    )


def repeated_line_audit(raw: DataFrame) -> DataFrame:
    """Per source file: lines, distinct lines and repeated lines.

    Lines are dealt out before they are told apart, so a task holds a bounded number of them.
    """
    per_line = deal_out(raw, raw.count(), *raw.columns).groupBy(*raw.columns).agg(F.count("*").alias("_n"))
    return per_line.groupBy("source_file").agg(
        F.sum("_n").cast("bigint").alias("lines"),
        F.count("*").alias("distinct_lines"),
    ).select(
        "source_file",
        "lines",
        "distinct_lines",
        (F.col("lines") - F.col("distinct_lines")).alias("repeated_lines"),
    )


def quarantine_reason(raw: DataFrame):
    """The first failed check of a raw line, or NULL for a good line."""
    reason = F.when(~is_iso_date("FlightDate"), F.lit("FlightDate"))
    for c in MEASURE_COLUMNS:
        v = F.col(c)
        bad = v.isNotNull() & (F.trim(v) != "") & lenient_int(v).isNull()
        reason = reason.when(bad, F.lit(c))
    return reason


def quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (good, bad); bad lines carry the failed check as ``reason``.

    The reason is produced by a one-element generator: filters on a generated
    column stay above the generator, so the checks run once per line instead
    of once in the filter and again in the projection.
    """
    marked = raw.select("*", F.explode(F.array(quarantine_reason(raw))).alias("reason"))
    good = marked.where(F.col("reason").isNull()).drop("reason")
    bad = marked.where(F.col("reason").isNotNull())
    return good, bad


def airport_labels(raw: DataFrame) -> DataFrame:
    """(AirportCode, City, State) of each row, once as origin and once as destination."""
    return raw.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("Origin").alias("AirportCode"),
                    F.col("OriginCityName").alias("City"),
                    F.col("OriginStateName").alias("State"),
                ),
                F.struct(
                    F.col("Dest").alias("AirportCode"),
                    F.col("DestCityName").alias("City"),
                    F.col("DestStateName").alias("State"),
                ),
            )
        )
    )


def airport_label_conflicts(raw: DataFrame) -> DataFrame:
    """Labels of airport codes seen under two or more (City, State) labels."""
    labels = (
        airport_labels(raw)
        .groupBy("AirportCode", "City", "State")
        .agg(F.count("*").alias("rows"))
        .where(F.col("AirportCode").isNotNull())
    )
    w = Window.partitionBy("AirportCode")
    return (
        labels.withColumn("_variants", F.count("*").over(w))
        .where(F.col("_variants") >= 2)
        .drop("_variants")
    )


def airline_code_conflicts(raw: DataFrame) -> DataFrame:
    """Carrier codes used with two or more (DOT id, IATA code) pairs, and when."""
    combos = (
        raw.where(F.col("Reporting_Airline").isNotNull())
        .groupBy(
            "Reporting_Airline", "DOT_ID_Reporting_Airline", "IATA_CODE_Reporting_Airline"
        )
        .agg(
            F.count("*").alias("rows"),
            F.min(strict_date("FlightDate")).alias("first_date"),
            F.max(strict_date("FlightDate")).alias("last_date"),
        )
    )
    w = Window.partitionBy("Reporting_Airline")
    return (
        combos.withColumn("_variants", F.count("*").over(w))
        .where(F.col("_variants") >= 2)
        .drop("_variants")
    )
