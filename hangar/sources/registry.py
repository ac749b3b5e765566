"""Aircraft registry text files: the master file and the model catalogue.

Both are comma-separated text with padded header names. Values keep their
padding and leading zeros; only empty fields become NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from hangar.operators.audit import enrich_registry


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a registry text file as strings.

    Headers such as ``MFR MDL CODE`` become ``mfr_mdl_code``: lower case, with
    one underscore for each run of other characters.
    """
    df = spark.read.csv(
        path,
        header=True,
        inferSchema=False,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return df.toDF(*[re.sub("[^a-z0-9]+", "_", name.lower()).strip("_") for name in df.columns])


def load_registry(spark: SparkSession, master_path: str, models_path: str) -> DataFrame:
    """Master lines with their model details attached by trimmed model code."""
    return enrich_registry(
        read_registry_csv(spark, master_path), read_registry_csv(spark, models_path)
    )
