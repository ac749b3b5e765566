"""Removal of passages that occur before, by a depth-limited radix sort of suffixes.

Only the first ``width`` bytes of a suffix matter, and only groups of equal
ones. The sort goes by most significant digit and drops a suffix as soon as
its group is settled:

1. The first digit of a suffix is the substring of ``KEY`` bytes with the
   least hash among those in its first ``width`` bytes. Neighbouring suffixes
   share it, so one row stands for a run of them (about 40).
2. The second digit is all text that the run's suffixes reach. Of runs equal
   in both digits all but the earliest are repeats; a first digit that occurs
   in one text only leaves nothing to sort.
3. What is left are runs that agree in part, at the edges of passages. They
   are cut into shorter runs, first of ``PART`` suffixes and then of one, and
   sorted again by the text that all suffixes of a run share.

Equal groups of the last digits are exactly the repeated windows. Repeats
within one batch are settled before the shuffle, so a passage that very many
documents share adds few rows to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar.llm.columns import whole_text
from hangar.llm.text_arrays import SubstringHashes, mix, text_blocks

KEY, PART = 24, 8
_PLACE = np.uint64((1 << 30) - 1)
UNNAMED = -(2**63)  # stands for a null doc_id
ROWS = "digit long, rest long, doc_id long, start int, n int, lead int, known boolean"
FOUND = "digit long, doc_id long, start int, n int, lead int, open boolean"


def least_in(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours, by doubling."""
    out, span = values, 1
    while span < width:
        step = min(span, width - span)
        out = np.minimum(out[:-step], out[step:])
        span += step
    return out


def suffix_runs(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Runs of suffixes with one first digit: text, start, n, lead, digit and rest.

    ``lead`` is how far after the start the digit's substring begins.
    Together the runs hold each start in each text that ``width`` bytes follow.
    """
    hashes = SubstringHashes(data)
    keys = hashes.windows(KEY)
    if len(keys) < width - KEY + 1:
        return [np.zeros(0, t) for t in (int, int, int, int, np.uint64, np.uint64)]
    # Ties go to the leftmost, which is the same place in equal strings.
    marked = (keys & ~_PLACE) | np.arange(len(keys), dtype=np.uint64)
    anchor = (least_in(marked, width - KEY + 1) & _PLACE).astype(np.int64)
    last = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    valid = np.zeros(len(data) + 2, np.int8)
    np.add.at(valid, offsets[:-1], 1)
    np.add.at(valid, last, -1)
    at = np.flatnonzero(np.cumsum(valid[: len(anchor)]))
    text = np.searchsorted(offsets, at, "right") - 1
    new = np.ones(len(at), bool)
    new[1:] = (anchor[at[1:]] != anchor[at[:-1]]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    n = np.diff(np.append(first, len(at)))
    start, middle = at[first], anchor[at[first]]
    return [text[first], start - offsets[text[first]], n, middle - start, keys[middle], reach(hashes, start, n, middle, width)]


def reach(hashes: SubstringHashes, start: np.ndarray, n: np.ndarray, middle: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all text that runs of ``n`` suffixes cover, and of where ``middle`` lies in it."""
    return hashes.of(start, start + n - 1 + width) + mix(((middle - start) * 1000 + n).astype(np.uint64))


def settle_batch(digit, rest, doc, start, n, lead) -> pa.RecordBatch:
    """Rows for the next pass; repeats of an earlier row of this batch are already ``known``.

    Rows of one text must follow each other by start. Known runs that touch
    become one row, dealt by document instead of by digit.
    """
    order = np.lexsort((start, doc, rest, digit))
    same = np.zeros(len(order), bool)
    same[1:] = (digit[order[1:]] == digit[order[:-1]]) & (rest[order[1:]] == rest[order[:-1]])
    earliest = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))] if len(order) else order
    known = np.zeros(len(order), bool)
    known[order] = same & ((doc[order] != doc[earliest]) | (start[order] != start[earliest]))
    joins = np.zeros(len(order), bool)
    joins[1:] = known[1:] & known[:-1] & (doc[1:] == doc[:-1]) & (start[1:] == start[:-1] + n[:-1])
    first = np.flatnonzero(~joins)
    n = np.add.reduceat(n, first) if len(first) else n
    digit = np.where(known, mix(doc.astype(np.uint64)), digit)
    return pa.RecordBatch.from_arrays(
        [pa.array(digit[first].view(np.int64)), pa.array(rest[first].view(np.int64)), pa.array(doc[first], pa.int64()),
         pa.array(start[first], pa.int32()), pa.array(n, pa.int32()), pa.array(lead[first], pa.int32()), pa.array(known[first])],
        ["digit", "rest", "doc_id", "start", "n", "lead", "known"],
    )


def all_runs(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to the runs of suffixes of every text."""
    for batch in batches:
        ids, parts = batch.column(0).to_numpy(), []
        for block in text_blocks(batch.column(1)):
            text, start, n, lead, digit, rest = suffix_runs(block.data, block.offsets, width)
            parts.append((digit, rest, ids[block.first + text], start, n, lead))
        if parts:
            yield settle_batch(*map(np.concatenate, zip(*parts, strict=True)))


def shorter_runs(batches: Iterator[pa.RecordBatch], width: int, part: int) -> Iterator[pa.RecordBatch]:
    """(doc_id, text, runs) to the runs cut into ones of at most ``part`` suffixes.

    The cuts lie at multiples of ``part`` before the first digit's substring,
    so equal suffixes come into corresponding runs. The new digit is the text
    that all suffixes between two such cuts have in common.
    """
    for batch in batches:
        batch = batch.filter(batch.column(2).is_valid())
        parts = []
        for doc, text, runs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            digit, start, n, lead = np.array(sorted((r["start"], r["digit"], r["n"], r["lead"]) for r in runs)).T[[1, 0, 2, 3]]
            middle = start + lead
            high = lead // part
            pieces = high - (lead - n + 1) // part + 1
            run = np.repeat(np.arange(len(start)), pieces)
            cut = middle[run] - part * (high[run] - np.arange(len(run)) + np.repeat(np.cumsum(pieces) - pieces, pieces))
            first, last = np.maximum(start[run], cut - part + 1), np.minimum((start + n - 1)[run], cut)
            hashes = SubstringHashes(np.frombuffer(text.encode(), np.uint8))
            count = last - first + 1
            rest = reach(hashes, first, count, middle[run], width) + mix(digit.view(np.uint64))[run]
            parts.append((hashes.of(cut, cut - part + 1 + width), rest, np.full(len(run), doc), first, count, middle[run] - first))
        if parts:
            yield settle_batch(*map(np.concatenate, zip(*parts, strict=True)))


def settle_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One pass over rows sorted by digit, rest, doc_id and start.

    Returns the repeats, and as ``open`` the first row for each ``rest`` where
    a digit has several. Of the digit at hand only its first and its latest
    such row are remembered between batches, however large the group is.
    """
    carried = None
    for batch in batches:
        digit, rest, doc, start, n, lead, known = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        decided = [a[known] for a in (digit, doc, start, n, lead)]
        rows = [a[~known] for a in (digit, rest, doc, start, n, lead)] + [np.zeros((~known).sum(), bool)]
        if carried is not None:
            rows = [np.concatenate(x) for x in zip(carried, rows, strict=True)]
        digit, rest, doc, start, n, lead, told = rows
        if len(digit):
            group, part = np.ones(len(digit), bool), np.ones(len(digit), bool)
            group[1:] = digit[1:] != digit[:-1]
            part[1:] = group[1:] | (rest[1:] != rest[:-1])
            firsts = np.flatnonzero(group)
            several = np.repeat(np.add.reduceat(part.astype(int), firsts) > 1, np.diff(np.append(firsts, len(digit))))
            earliest = np.maximum.accumulate(np.where(part, np.arange(len(digit)), 0))
            repeat = ~part & ((doc != doc[earliest]) | (start != start[earliest]))
            opened = part & several & ~told
            told = told | opened
            keep = np.unique([firsts[-1], earliest[-1]])
            carried = [a[keep] for a in (digit, rest, doc, start, n, lead, told)]
            out = repeat | opened
            decided = [np.concatenate([d, a[out]]) for d, a in zip(decided, (digit, doc, start, n, lead), strict=True)]
            flags = np.concatenate([np.zeros(known.sum(), bool), opened[out]])
        else:
            flags = np.zeros(known.sum(), bool)
        yield pa.RecordBatch.from_arrays([*map(pa.array, decided), pa.array(flags)], ["digit", "doc_id", "start", "n", "lead", "open"])


def cut(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """(doc_id, text, spans) to the sizes and the digest of what stays."""
    for batch in batches:
        out = []
        for doc, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data = np.frombuffer(text.encode(), np.uint8)
            gone = np.zeros(len(data) + 1, bool)
            if spans:
                start, n = (np.array([s[k] for s in spans]) for k in ("start", "n"))
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, np.minimum(start, len(data)), 1)
                np.add.at(edges, np.minimum(start + n - 1 + width, len(data)), -1)
                gone[:-1] = np.cumsum(edges[:-1]) > 0
            runs = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
            kept = data[~gone[:-1]].tobytes()
            out.append((doc, len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
        columns = list(zip(*out, strict=True)) or [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )


def cut_repeats(docs: DataFrame, width: int = 100) -> DataFrame:
    """Remove every byte covered by a ``width``-byte string that also starts earlier.

    Earlier means in a document with a smaller doc_id, or further left in the
    same one; strings never cross documents and are judged on the texts as
    they came. Returns one row per input row: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (unbroken removed stretches) and
    ``kept_sha256`` of the remaining bytes. Null texts are empty. Rows that
    repeat a doc_id count as one document. A null doc_id is the smallest.
    """
    texts = docs.select(F.coalesce("doc_id", F.lit(UNNAMED)).alias("doc_id"), whole_text().alias("text"))
    in_order = lambda df: df.repartition("digit").sortWithinPartitions("digit", "rest", "doc_id", "start")
    found = in_order(texts.mapInArrow(lambda b: all_runs(b, width), ROWS)).mapInArrow(settle_sorted, FOUND)
    # All joins with the texts are outer ones, so that they read the same shuffle of them.
    dealt = texts.repartition("doc_id")
    repeats = found.where("not open")
    for part in (PART, 1):
        unsettled = found.where("open").groupBy("doc_id").agg(F.collect_list(F.struct("digit", "start", "n", "lead")).alias("runs"))
        cut_runs = dealt.join(unsettled, "doc_id", "left").select("doc_id", "text", "runs")
        found = in_order(cut_runs.mapInArrow(lambda b, part=part: shorter_runs(b, width, part), ROWS)).mapInArrow(settle_sorted, FOUND)
        repeats = repeats.unionByName(found.where("not open"))
    spans = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    return dealt.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        lambda b: cut(b, width), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    ).withColumn("doc_id", F.nullif("doc_id", F.lit(UNNAMED)))
