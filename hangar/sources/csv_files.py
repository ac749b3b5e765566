"""Folders of headed CSV files whose columns drift between files.

One Spark CSV read over files with different headers aligns fields by
position and silently swaps values. Here the folder is read once by
position, and each line then takes its fields by the places that its own
file's header gives the wanted columns. Headers are read on the executors,
one line per file; only the largest number of columns reaches the driver.
"""

from __future__ import annotations

import csv as pycsv
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hangar.operators.audit import checked_broadcast
from hangar.operators.ordering import materialize
from hangar.sources.archives import _open_archive
from hangar.sources.tables import FLIGHT_COLUMNS

#: Files whose headers are broadcast to the lines; with more, lines and headers are joined by a shuffle.
FILE_BROADCAST_ROWS = 200_000


def header_places(spark: SparkSession, folder: str, columns: Sequence[str], pattern: str = "*.csv") -> DataFrame:
    """Per file of ``folder``: ``file``, its number of columns (``width``) and the ``places`` of ``columns``, from 0; NULL if absent."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths, places = [], []
            for path in batch.column(1).to_pylist():
                with _open_archive(path) as handle:
                    names = next(pycsv.reader([handle.readline().decode("utf-8-sig").rstrip("\r\n")]), [])
                widths.append(len(names))
                places.append([names.index(c) if c in names else None for c in columns])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(widths, pa.int32()), pa.array(places, pa.list_(pa.int32()))], ["file", "width", "places"]
            )

    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return files.select(F.col("_metadata.file_path").alias("file"), "path").mapInArrow(read, "file string, width int, places array<int>")


def read_csv_by_header(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] = FLIGHT_COLUMNS,
    pattern: str = "*.csv",
) -> DataFrame:
    """All data lines of the folder's CSV files as text, columns matched by name.

    A column missing from a file is NULL, an empty field is NULL and all
    other text is kept as is. Quoted fields may hold commas and doubled
    quotes.
    """
    headers = materialize(header_places(spark, folder, columns, pattern))
    width = headers.agg(F.max("width")).first()[0]
    if not width:
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    by_place = T.StructType([T.StructField(f"_c{k}", T.StringType()) for k in range(width)])
    lines = (
        spark.read.schema(by_place).option("pathGlobFilter", pattern)
        .csv(folder, header=True, escape='"', enforceSchema=True)
        .select(F.col("_metadata.file_path").alias("file"), F.array(*by_place.names).alias("fields"))
    )
    return lines.join(checked_broadcast(headers, FILE_BROADCAST_ROWS), "file").select(
        *[F.get("fields", F.col("places")[k]).alias(c) for k, c in enumerate(columns)]
    )
