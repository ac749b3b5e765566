"""Each operator over a folder of tables (``<folder>/<table>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar.llm.clusters import cluster_vectors
from hangar.llm.exact_dedup import find_copies
from hangar.llm.likelihood import score_documents
from hangar.llm.mixing import mix_sources
from hangar.llm.near_dedup import group_near_copies
from hangar.llm.packing import pack_documents
from hangar.llm.phrases import mine_phrases
from hangar.llm.pieces import encode_documents
from hangar.llm.quality import score_quality
from hangar.llm.repeated_text import cut_repeats


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in training batches with the least padding."""
    return pack_documents(read(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of target weights takes each document."""
    return mix_sources(read(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts and the document that stays for each."""
    return find_copies(read(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal texts and the document that stays for each."""
    return group_near_copies(read(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each text is of good quality."""
    return score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each text under a subword model of the corpus."""
    return score_documents(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each text without the passages that occur before."""
    return cut_repeats(read(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's cluster and its distance from the cluster's centroid."""
    return cluster_vectors(read(spark, folder, "embeddings"))


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each text's piece ids and of the text decoded from them."""
    done = encode_documents(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return done.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def strong_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return mine_phrases(read(spark, folder, "documents"))
