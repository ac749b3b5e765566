"""Text quality by a convolutional network over bytes, written in numpy.

A text is cut into overlapping chunks that cover all of it. Learned filters
slide over each chunk's bytes and each keeps its strongest response; a text's
probability comes from the mean and the maximum of these over its chunks. The
network is fitted on the whole texts of a bounded sample of labelled
documents; scoring is one pass over the table without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from hangar.llm.columns import free_name, stored, whole_text
from hangar.llm.text_arrays import text_blocks

CHUNK, OVERLAP, STRIDE = 256, 16, 2
WIDTH, DEPTH, FILTERS = 8, 4, 32
PLACES = (CHUNK - WIDTH) // STRIDE + 1


class Network(NamedTuple):
    """``bytes_`` embeds a byte, ``filters`` respond to WIDTH of them, ``output`` weighs the pooled responses."""

    bytes_: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray


def chunks(data: np.ndarray) -> np.ndarray:
    """Overlapping chunks that cover ``data``, one per row; the last is padded with zeros."""
    step = CHUNK - OVERLAP
    count = max(1, -(-(len(data) - OVERLAP) // step))
    padded = np.zeros(count * step + OVERLAP, np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::step]


def respond(net: Network, rows: np.ndarray) -> np.ndarray:
    """Each filter's response at each place of each chunk."""
    embedded = net.bytes_[rows].reshape(len(rows), -1)
    seen = np.lib.stride_tricks.sliding_window_view(embedded, WIDTH * DEPTH, axis=1)[:, :: STRIDE * DEPTH]
    return (np.ascontiguousarray(seen).reshape(-1, WIDTH * DEPTH) @ net.filters).reshape(len(rows), PLACES, FILTERS)


def pool(net: Network, rows: np.ndarray) -> np.ndarray:
    """Max-pooled filter responses, one row per chunk."""
    parts = [np.maximum(respond(net, rows[k : k + 128]).max(1) + net.bias, 0) for k in range(0, len(rows), 128)]
    return np.concatenate(parts)


def strongest(net: Network, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's strongest response in each chunk, and its place."""
    responses = respond(net, rows)
    where = responses.argmax(1)
    return np.take_along_axis(responses, where[:, None], 1)[:, 0] + net.bias, where


def combine(pooled: np.ndarray, firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mean and maximum of each text's chunks."""
    return np.hstack([np.add.reduceat(pooled, firsts) / counts[:, None], np.maximum.reduceat(pooled, firsts)])


def probability(net: Network, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ net.output + net.offset, -30, 30)))


def fit(texts: list[np.ndarray], labels: np.ndarray, least_steps: int = 900, batch: int = 64, rate: float = 0.01) -> Network:
    """Fit the network to each text's chunks and its label (0 or 1) by Adam on the log loss.

    Passes over the examples until ``least_steps`` batches are done.
    """
    random = np.random.default_rng(0)
    net = Network(
        random.normal(0, 0.5, (256, DEPTH)).astype(np.float32),
        random.normal(0, (WIDTH * DEPTH) ** -0.5, (WIDTH * DEPTH, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32), np.zeros(2 * FILTERS, np.float32), np.zeros(1, np.float32),
    )
    if len(labels) == 0:
        return net
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net]
    steps, epochs = 0, -(-least_steps * batch // len(labels))
    for epoch in range(epochs):
        order = random.permutation(len(labels))
        for k in range(0, len(order), batch):
            own = order[k : k + batch]
            counts = np.array([len(texts[i]) for i in own])
            firsts = np.cumsum(counts) - counts
            parts = list(_joined([texts[i] for i in own], 128))
            raw, where = (np.concatenate(x) for x in zip(*[strongest(net, rows) for rows in parts], strict=True))
            pooled = np.maximum(raw, 0)
            features = combine(pooled, firsts, counts)
            wrong = (probability(net, features) - labels[own]).astype(np.float32) / len(own)
            # Back through the pooling: a chunk counts for the mean, and for the maximum if it holds it.
            text = np.repeat(np.arange(len(own)), counts)
            top = pooled == features[text, FILTERS:]
            back = wrong[text, None] * (net.output[:FILTERS] / counts[text, None] + net.output[FILTERS:] * top) * (raw > 0)
            to_embedding, to_filters, start = np.zeros((256, DEPTH)), np.zeros((WIDTH * DEPTH, FILTERS)), 0
            for rows in parts:
                chunk = slice(start, start := start + len(rows))
                at = (where[chunk, :, None] * STRIDE + np.arange(WIDTH)).reshape(len(rows), -1)
                seen = np.take_along_axis(rows, at, 1).reshape(len(rows), FILTERS, WIDTH)
                to_bytes = (back[chunk, :, None] * net.filters.T).reshape(-1, DEPTH)
                to_embedding += np.stack([np.bincount(seen.ravel(), to_bytes[:, d], 256) for d in range(DEPTH)], 1)
                to_filters += np.einsum("cf,cfw->wf", back[chunk], net.bytes_[seen].reshape(len(rows), FILTERS, -1))
            gradients = (to_embedding, to_filters, back.sum(0), features.T @ wrong, wrong.sum(keepdims=True))
            steps += 1
            pace = rate * min(1.0, 2 * (1 - epoch / epochs)) * (1 - 0.999**steps) ** 0.5 / (1 - 0.9**steps)
            for p, g, (m, v) in zip(net, gradients, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= pace * m / (np.sqrt(v) + 1e-8)
    return net


def learn(docs: DataFrame, labels: DataFrame, most_examples: int = 4000, most_bytes: int = 64 << 20, least_steps: int = 900) -> Network:
    """Fit to ``labels`` (doc_id, label).

    Uses at most ``most_examples`` labelled documents, those with the least
    hash of their id, as far as their texts together have ``most_bytes``
    bytes. A document is used as a whole or, where it doesn't fit any more,
    not at all, so what reaches the driver is bounded. Rows with a null label
    are left out.
    """
    labels = labels.where("label is not null")
    # Far more rows than needed have a hash below this, so that few of each partition are sorted.
    share = 2**32 * 4 * most_examples // max(labels.count(), 1)
    place = F.xxhash64("doc_id")
    chosen = labels.where(F.shiftrightunsigned(place, 32) < share).orderBy(place, "doc_id", "label").limit(most_examples)
    texts = stored(
        docs.select("doc_id", whole_text().cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
        .select("doc_id", F.col("label").cast("int").alias("label"), "text", place.alias("place"), F.length("text").alias("n"), F.monotonically_increasing_id().alias("row"))
    )
    used, size = [], 0
    for r in sorted(texts.select("place", "doc_id", "label", "n", "row").collect()):
        if size + r["n"] <= most_bytes:
            used.append(r["row"])
            size += r["n"]
    rows = texts.where(F.col("row").isin(used)).select("doc_id", "label", "text").collect() if used else []
    rows.sort(key=lambda r: (r["doc_id"], r["label"], bytes(r["text"])))
    return fit([chunks(np.frombuffer(r["text"], np.uint8)) for r in rows], np.array([r["label"] for r in rows]), least_steps)


def score_texts(batches: Iterator[pa.RecordBatch], net: Network, text: int, name: str) -> Iterator[pa.RecordBatch]:
    """Append each row's score as the column ``name``; ``text`` is the place of the text column."""
    for batch in batches:
        scores = []
        for block in text_blocks(batch.column(text)):
            rows = [chunks(block.data[a:b]) for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True)]
            counts = np.array([len(r) for r in rows])
            pooled = np.concatenate([pool(net, part) for part in _joined(rows)])
            scores.append(probability(net, combine(pooled, np.cumsum(counts) - counts, counts)))
        column = pa.array(np.concatenate(scores).astype(float) if scores else [], pa.float64())
        yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, name])


def _joined(rows: list[np.ndarray], most: int = 1024) -> Iterator[np.ndarray]:
    """The chunks of many texts in arrays of about ``most``; a long text's chunks are not copied at once."""
    waiting: list[np.ndarray] = []
    for own in rows:
        for k in range(0, len(own), most):
            waiting.append(own[k : k + most])
            if sum(map(len, waiting)) >= most:
                yield np.concatenate(waiting)
                waiting = []
    if waiting:
        yield np.concatenate(waiting)


def with_quality(docs: DataFrame, net: Network, score: str) -> DataFrame:
    """``docs`` with the column ``score``, the probability that a text is of good quality.

    Null and empty texts get the score of a text without bytes; all other
    columns pass through unread.
    """
    place = docs.columns.index("text")
    schema = StructType([*docs.schema.fields, StructField(score, DoubleType())])
    return docs.mapInArrow(lambda batches: score_texts(batches, net, place, score), schema)


def held_out(doc_id: Column | None = None) -> Column:
    """Whether a document is kept from training: a fifth of all, by the checksum of its id."""
    doc_id = F.col("doc_id") if doc_id is None else doc_id
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def learn_quality(docs: DataFrame, labels: DataFrame, **bounds) -> Network:
    """The network for ``labels.quality``, without the documents that :func:`held_out` names."""
    return learn(docs, labels.where(~held_out()).select("doc_id", F.col("quality").alias("label")), **bounds)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) of every row."""
    scored = with_quality(docs.select("doc_id", "text"), learn_quality(docs, labels), "_score")
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("_score").alias("score"),
        (F.col("_score") >= threshold).cast("int").alias("predicted"),
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, columns unchanged."""
    score = free_name(docs, "_score")
    return with_quality(docs, learn_quality(docs, labels), score).where(F.col(score) >= threshold).drop(score)
