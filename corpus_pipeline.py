"""From raw documents to training batches, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it keeps;
the last one returns training batches. :func:`run` writes each stage's result
as Parquet into the cluster's shared checkpoint folder and reads it again, so
a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hangar.llm.exact_dedup import drop_copies
from hangar.llm.jobs import read
from hangar.llm.mixing import repeat_documents
from hangar.llm.near_dedup import drop_near_copies
from hangar.llm.packing import pack_documents
from hangar.llm.quality import drop_low_quality
from hangar.session import checkpoint_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that the quality classifier rejects."""
    return drop_low_quality(docs, read(spark, folder, "labels"))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, 80 % in common."""
    return drop_near_copies(docs, words=5, percent=80)


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that each source reaches its target weight."""
    return repeat_documents(docs)


def pack_into_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every remaining document in training batches with the least padding."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("exact duplicates", keep_one_of_equal_texts),
    ("near duplicates", keep_one_of_near_copies),
    ("source mix", mix_to_targets),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the training batches."""
    docs = read(spark, folder, "documents")
    written = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{number}")
        docs = spark.read.parquet(f"{written}/{number}")
    return docs
