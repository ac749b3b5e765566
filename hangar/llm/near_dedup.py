"""Near duplicates by HyperMinHash sketches.

A document is the set of its distinct word shingles. Each of the sketch's
buckets has its own hash function and keeps that function's minimum over the
set in 16 bits: the count of leading zeros and the next ten bits. Equal
registers are as likely as the sets are alike, so documents that agree in a
whole band of registers are candidates. Candidates whose registers, corrected
for chance collisions, suggest too little likeness are dropped; the others
are confirmed on their full sets.

Documents with equal sets form a class and only its first document is
compared. Within a band's bucket every class is compared with the bucket's
first one. Where that leaves a bucket in several unconnected parts, an exact
join on rare shingles (:func:`rest_of_buckets`) finds the links between them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hangar.llm.columns import keep_documents, stored, whole_text
from hangar.llm.components import connected_components
from hangar.llm.text_arrays import LOWER, SubstringHashes, mix, text_blocks, word_spans

BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
_SEEDS = np.random.default_rng(7).integers(1, 2**63, (REGISTERS + 64, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Registers may suggest this much less likeness than there is: five standard deviations at 0.8.
SLACK = 5 * (0.8 * 0.2 / REGISTERS) ** 0.5


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of ``words`` words, as sorted 64-bit hashes.

    Letters A to Z count as a to z. A text with fewer words is one shingle.
    """
    for block in text_blocks(texts):
        starts, ends, first = word_spans(block)
        hashes = SubstringHashes(LOWER[block.data]).of(starts, ends)
        joined = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            joined += hashes[k : k + len(joined)] * _SEEDS[k]
        joined = mix(joined)
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= words:
                yield np.unique(joined[a : b - words + 1])
            elif b > a:
                yield mix(np.sum(hashes[a:b] * _SEEDS[: b - a, 0], keepdims=True, dtype=np.uint64) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of compressed registers for each non-empty set."""
    values, firsts = np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((len(sets), REGISTERS), np.uint16)
    for k in range(REGISTERS):
        least = np.minimum.reduceat(values * _SEEDS[64 + k], firsts)
        fraction, exponent = np.frexp(least.astype(np.float64))
        out[:, k] = ((64 - exponent) << 10) + np.minimum(1023, (fraction * 2 - 1) * 1024).astype(np.int64) * (least > 0)
    return out


def sketch(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to (doc_id, n_shingles, set_id, registers); no registers for an empty set."""
    for batch in batches:
        sizes, ids, rows, waiting = [], [], [], []

        def flush():
            rows.extend(r.tobytes() for r in registers(waiting)) if waiting else None
            waiting.clear()

        for own in shingle_sets(batch.column(1), words):
            sizes.append(len(own))
            ids.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
            if len(own):
                waiting.append(own)
                if len(waiting) == 256:
                    flush()
        flush()
        filled = iter(rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
             pa.array([next(filled) if n else None for n in sizes], pa.binary())],
            ["doc_id", "n_shingles", "set_id", "registers"],
        )


def band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, registers) to one (id, key) for each band."""
    for batch in batches:
        table = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, BANDS, ROWS)
        keys = (table.astype(np.uint64) * _SEEDS[:ROWS, 0]).sum(2, dtype=np.uint64)
        keys = mix(keys + np.arange(BANDS, dtype=np.uint64) * _SEEDS[ROWS, 0])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(np.repeat(np.arange(len(table)), BANDS))), pa.array(keys.reshape(-1).view(np.int64))],
            ["id", "key"],
        )


def likeness(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, n_a, n_b, registers_a, registers_b) to (a, b, estimate) of the Jaccard similarity.

    Two unrelated sets agree in a register by chance when both minima fall
    into the same cell; a cell is 2**-10 of its power of two, on average
    0.7213 * 2**-10 of its value.
    """
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in (4, 5))
        n, m = (batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in (2, 3))
        chance = 0.7213 / 1024 * n * m / (n + m) ** 2
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(((a == b).mean(1) - chance) / (1 - chance))], ["a", "b", "estimate"]
        )


def full_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``id`` and its ``shingles`` for each document of ``ids``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                sets = [s.view(np.int64) for s in shingle_sets(part.column(1), words)]
                offsets = np.cumsum([0] + [len(s) for s in sets])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(sets)))],
                    ["id", "shingles"],
                )

    texts = docs.select(F.col("doc_id").alias("id"), whole_text().alias("text"))
    return texts.join(ids, "id", "left_semi").mapInArrow(compute, "id long, shingles array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets are alike enough."""
    shared = F.size(F.array_intersect("_a", "_b"))
    union = F.size("_a") + F.size("_b") - shared
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("_b")), "b")
        .where(100 * shared >= percent * union)
        .select("a", "b")
    )


def group_near_copies(docs: DataFrame, words: int = 4, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets have at least ``percent`` % in common.

    Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest doc_id that links lead to, itself included)
    and ``kept`` (whether that is its own). Null, empty and blank texts have
    no shingles and no links. Rows that repeat a doc_id count as linked.
    Rows without one can't be named by a link: they have no component and are kept.
    """
    sketches = stored(
        docs.select("doc_id", whole_text().alias("text")).mapInArrow(
            lambda batches: sketch(batches, words), "doc_id long, n_shingles long, set_id binary, registers binary"
        )
    )
    classes = stored(
        sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(
            F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("registers").alias("registers")
        )
    )
    bands = stored(classes.select("id", "registers").mapInArrow(band_keys, "id long, key long"))
    heads = bands.groupBy("key").agg(F.min("id").alias("a"), F.count("*").alias("_n")).where("_n > 1")
    shared = stored(bands.join(heads, "key").select("key", "a", "id", "_n"))
    sets = stored(full_sets(docs, shared.select("id").distinct(), words))
    pairs = shared.where("id > a").select("a", F.col("id").alias("b")).distinct()
    links = stored(confirmed(likely(pairs, classes, percent), sets, percent))
    parts = connected_components(links)
    more = stored(rest_of_buckets(shared, parts, sets, percent))
    if not more.isEmpty():
        parts = connected_components(links.unionByName(more))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "id", "doc_id"))
    return sketches.join(classes.select("set_id", "id"), "set_id", "left").join(
        parts.select(F.col("node").alias("id"), "component"), "id", "left"
    ).select(
        "doc_id", "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` that their registers do not rule out."""
    side = lambda c: classes.select(F.col("id").alias(c), F.col("n").alias(f"n_{c}"), F.col("registers").alias(f"registers_{c}"))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where("100 * least(n_a, n_b) >= %d * greatest(n_a, n_b)" % percent)
        .select("a", "b", "n_a", "n_b", "registers_a", "registers_b")
        .mapInArrow(likeness, "a long, b long, estimate double")
        .where(F.col("estimate") >= percent / 100 - SLACK)
        .select("a", "b")
    )


def rest_of_buckets(shared: DataFrame, parts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links between documents of one bucket that are still in different parts.

    Shingles are put in one order, rare ones first. Two sets that are alike
    enough have a common shingle near the start of both: among the first
    ``n - ceil(p * n / 100) + 1`` of the larger one and, since the overlap is
    at least ``2p / (100 + p)`` of the smaller one, among still fewer of that.
    A passage common to very many documents comes late in each of them, so
    this finds every link without comparing all who share the passage.
    """
    placed = shared.join(
        parts.select(F.col("node").alias("id"), "component"), "id", "left"
    ).withColumn("part", F.coalesce("component", "id"))
    mixed = placed.where("_n > 2").groupBy("key").agg(F.min("part").alias("_low"), F.max("part").alias("_high"))
    members = stored(
        placed.join(mixed.where("_low < _high"), "key", "left_semi").select("id", "part").distinct()
    )
    shingles = sets.join(members, "id").select("id", "part", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = shingles.groupBy("shingle").agg(F.count("*").alias("_uses")).where("_uses > 1")
    rare_first = Window.partitionBy("id").orderBy("_uses", "shingle")
    ranked = (
        shingles.join(common, "shingle", "left")
        .withColumn("_uses", F.coalesce("_uses", F.lit(1)))
        .withColumn("k", F.row_number().over(rare_first))
        .where((F.col("_uses") > 1) & (F.col("k") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1))
    )
    ranked = stored(ranked.select("shingle", "id", "part", "n", "k"))
    return confirmed(pairs_across_parts(ranked, percent), sets, percent)


def pairs_across_parts(ranked: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different parts that share a shingle early enough in both.

    For each shingle, only documents outside its largest part are compared
    with all that have it. So a large group of near copies that share a
    shingle with one outsider costs one comparison each, and comparisons
    within a part are never more than those between parts.
    """
    largest = (
        ranked.groupBy("shingle", "part").agg(F.count("*").alias("_n"))
        .groupBy("shingle").agg(F.max_by("part", F.struct("_n", "part")).alias("largest"), F.count("*").alias("_parts"))
        .where("_parts > 1").drop("_parts")
    )
    ranked = stored(ranked.join(largest, "shingle"))
    side = lambda df, c: df.select("shingle", *[F.col(x).alias(f"{c}_{x}") for x in ("id", "part", "n", "k")])
    # The first one of a pair is the one with the smaller set.
    is_first = F.struct("x_n", "x_id") < F.struct("y_n", "y_id")
    first = lambda c: F.when(is_first, F.col(f"x_{c}")).otherwise(F.col(f"y_{c}"))
    second = lambda c: F.when(is_first, F.col(f"y_{c}")).otherwise(F.col(f"x_{c}"))
    fewer = F.col("a_n") - F.ceil(F.col("a_n") * (2 * percent) / (100 + percent)) + 1
    overlap = 1 + F.least(F.col("a_n") - F.col("a_k"), F.col("b_n") - F.col("b_k"))
    return (
        side(ranked.where("part <> largest"), "x").join(side(ranked, "y"), "shingle").where("x_part <> y_part")
        .select(*[first(c).alias(f"a_{c}") for c in ("id", "n", "k")], *[second(c).alias(f"b_{c}") for c in ("id", "n", "k")])
        .where(F.col("a_k") <= fewer)
        .where(100 * F.col("a_n") >= percent * F.col("b_n"))
        .where((100 + percent) * overlap >= percent * (F.col("a_n") + F.col("b_n")))
        .select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
        .distinct()
    )


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the first document of each group of near copies, columns unchanged."""
    return keep_documents(docs, group_near_copies(docs, words, percent).where("kept").select("doc_id").distinct())
