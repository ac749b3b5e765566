"""Packing documents into training batches by optimal length buckets.

Sequences in a batch are padded to their bucket's boundary. Dynamic
programming over the histogram of all sequence lengths finds the boundaries
with the least padding; each bucket's sequences then fill batches of a fixed
token budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar.llm.columns import number_rows, whole_text, word_count
from hangar.llm.text_arrays import text_blocks, word_spans


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` upper bounds for sorted ``lengths`` that pad the least in total.

    ``cost[j]`` is the least padded size of the first j lengths with the
    buckets used so far. A further bucket over lengths i to j - 1 pads all of
    them to the longest, lengths[j - 1]; the lengths themselves are the same
    in every solution, so the padded size can stand in for the padding.
    """
    n = len(lengths)
    if not n:
        return []
    seen = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    cost = np.full(n + 1, np.inf)
    cost[0] = 0.0
    cuts = []
    for _ in range(min(buckets, n)):
        best, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        best[0] = 0.0
        for j in range(1, n + 1):
            padded = cost[:j] + lengths[j - 1] * (seen[j] - seen[:j])
            cut[j] = int(np.argmin(padded))
            best[j] = padded[cut[j]]
        cost = best
        cuts.append(cut)
    bounds, j = [], n
    for cut in reversed(cuts):
        if j:
            bounds.append(int(lengths[j - 1]))
            j = cut[j]
    return bounds[::-1]


def cut_texts(batches: Iterator[pa.RecordBatch], most_words: int) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to (doc_id, piece, n_tokens, text) of at most ``most_words`` words each.

    The pieces of a text, joined in order, are the text.
    """
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            starts, _, first_word = word_spans(block)
            words = np.diff(first_word)
            pieces = np.maximum(1, -(-words // most_words))
            text = np.repeat(np.arange(len(words)), pieces)
            piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            # A piece begins at its first word; the text's first piece at the text's start.
            begin = np.where(
                piece > 0, np.append(starts, 0)[(first_word[text] + piece * most_words) * (piece > 0)], block.offsets[text]
            )
            bounds = np.append(begin, len(block.data))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(block.first, block.last - block.first).take(pa.array(text)),
                    pa.array(piece, pa.int32()),
                    pa.array(np.minimum(most_words, words[text] - piece * most_words) + 1, pa.int64()),
                    pa.LargeStringArray.from_buffers(
                        len(text), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(block.data))
                    ).cast(pa.string()),
                ],
                ["doc_id", "piece", "n_tokens", "text"],
            )


def pack_documents(
    docs: DataFrame, most_tokens: int = 2048, buckets: int = 16, budget: int = 65536
) -> DataFrame:
    """Place every document in a batch.

    A sequence is a document's words and one end token. Longer documents are
    cut between words into pieces of at most ``most_tokens``; no text is lost.
    Returns ``bucket`` (tokens that its sequences are padded to), ``batch``
    and ``place`` (numbers from 0 within bucket and batch), ``doc_id``,
    ``piece``, ``n_tokens`` and ``text``. A batch holds as many sequences as
    fit ``budget`` when padded (at least one); only a bucket's last batch is
    smaller. Empty and null texts are sequences of one token, and repeated
    rows are packed one by one.
    """
    most_words = most_tokens - 1
    words = F.col("words")
    full = F.floor(F.greatest(words - 1, F.lit(0)) / most_words)
    parts = F.array(
        F.struct(F.lit(most_tokens).cast("long").alias("n_tokens"), full.alias("n")),
        F.struct((words - full * most_words + 1).alias("n_tokens"), F.lit(1).cast("long").alias("n")),
    )
    # At most one row for each length up to most_tokens reaches the driver.
    histogram = (
        docs.select(word_count().alias("words")).select(F.inline(parts)).where("n > 0").groupBy("n_tokens").agg(F.sum("n").alias("n")).collect()
    )
    counts = dict(sorted((row["n_tokens"], row["n"]) for row in histogram))
    bounds = best_boundaries(np.array(list(counts), dtype=np.int64), np.array(list(counts.values())), buckets)
    pieces = docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        lambda batches: cut_texts(batches, most_words),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, n_tokens long, text string",
    )
    bound = F.array_min(F.filter(F.array(*[F.lit(b) for b in bounds or [most_tokens]]), lambda b: b >= F.col("n_tokens")))
    placed = number_rows(pieces.withColumn("bucket", bound), ["bucket"], ["doc_id", "piece"], "_place")
    size = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.col("bucket")))
    return placed.select(
        "bucket",
        F.floor((F.col("_place") - 1) / size).alias("batch"),
        ((F.col("_place") - 1) % size).cast("int").alias("place"),
        "doc_id", "piece", "n_tokens", "text",
    )
