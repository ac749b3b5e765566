"""Phrases whose words occur together more often than apart, for each language.

Every word starts a path: itself and up to two words after it in the same
piece of text. A shard of the corpus sorts its paths and builds a weighted
acyclic automaton from them, in which paths share the arcs of their common
start, so a phrase's count is the summed weight of all paths under it.
Automata are cut into ranges of two-word starts, and those of one range are
united and their weights added. What remains are the frequent phrases of two
and three words; composing a phrase's parts with the same counts is a join.

Words are known by 64-bit hashes within the automata.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangar.llm.columns import stored, whole_text
from hangar.llm.text_arrays import LOWER, SubstringHashes, mix, text_blocks, word_spans

ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
GAPS = ENDS_PIECE | np.isin(np.arange(256), list(b" \t"))
#: Words of a shard; three of its word numbers fit into one 64-bit key.
SHARD = 2_000_000
#: Paths that a union keeps before it adds up equal ones.
WAITING = 16_000_000
NONE = 0  # there is no further word in the piece

Paths = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    """The texts of each language of a (lang, text) batch."""
    for lang in batch.column(0).unique():
        yield lang.as_py(), batch.column(1).filter(pc.equal(batch.column(0), lang))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, text) to (lang, word, hash, n), once or more for each word."""
    for batch in batches:
        for lang, texts in by_language(batch):
            for block in text_blocks(texts):
                data = LOWER[block.data]
                starts, ends, _ = word_spans(block, GAPS)
                hashes, at, n = np.unique(word_hashes(data, starts, ends), return_index=True, return_counts=True)
                text = data.tobytes()
                words = [text[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(n), pa.string()), pa.array(words, pa.binary()).cast(pa.string()), pa.array(hashes.view(np.int64)), pa.array(n)],
                    ["lang", "word", "hash", "n"],
                )


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.maximum(SubstringHashes(data).of(starts, ends), np.uint64(NONE + 1))


def word_paths(texts: pa.Array) -> Iterator[np.ndarray]:
    """For a block of texts, each word that has a next one in its piece: both, and the third or NONE."""
    for block in text_blocks(texts):
        data = LOWER[block.data]
        starts, ends, firsts = word_spans(block, GAPS)
        stops = np.append(0, np.cumsum(ENDS_PIECE[data]))
        joined = np.zeros(len(starts) + 2, bool)
        joined[: max(len(starts) - 1, 0)] = stops[starts[1:]] == stops[ends[:-1]]
        joined[firsts[1:] - 1] = False  # a text's last word
        words = np.append(word_hashes(data, starts, ends), np.zeros(2, np.uint64))
        at = np.flatnonzero(joined)
        yield np.stack([words[at], words[at + 1], words[at + 2] * joined[at + 1]])


def build(paths: Paths) -> bytes:
    """The automaton of sorted paths: each adds only the arcs after its common start with the one before."""
    first, second, third, n = paths
    new = np.ones(len(n), bool)
    new[1:] = first[1:] != first[:-1]
    heads = np.flatnonzero(new)
    new[1:] |= second[1:] != second[:-1]
    pairs = np.flatnonzero(new)
    leaving = np.diff(np.append(np.searchsorted(pairs, heads), len(pairs)))
    parts = [[len(heads), len(pairs), len(n)], first[heads], leaving, second[pairs], np.diff(np.append(pairs, len(n))), third, n]
    return np.concatenate([np.asarray(p).astype(np.int64, copy=False) for p in parts]).tobytes()


def paths_of(automaton: bytes) -> Paths:
    """All paths of an automaton and their weights, in their order."""
    numbers = np.frombuffer(automaton, np.int64)
    a, b, c = numbers[:3]
    first, leaving, second, below, third, n = np.split(numbers[3:], np.cumsum([a, a, b, b, c]))
    return np.repeat(np.repeat(first, leaving), below), np.repeat(second, below), third, n


def ranges_of(first: np.ndarray, second: np.ndarray, ranges: int) -> np.ndarray:
    """The range that a path's first two words belong to."""
    start = mix(first * np.uint64(3) + mix(second))
    return ((start >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def shard_automata(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """(lang, text) to the automata (lang, range, automaton) of shards of the rows."""
    waiting: dict[str, list[np.ndarray]] = defaultdict(list)

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, parts in waiting.items():
            words = np.concatenate(parts, 1)
            for start in range(0, words.shape[1], SHARD):
                own = words[:, start : start + SHARD]
                known = np.unique(np.append(own.ravel(), np.uint64(NONE)))
                first, second, third = (np.searchsorted(known, w) for w in own)
                keys, n = np.unique((first << 42) | (second << 21) | third, return_counts=True)
                first, second, third = (known[(keys >> shift) & ((1 << 21) - 1)] for shift in (42, 21, 0))
                place = ranges_of(first, second, ranges)
                order = np.argsort(place, kind="stable")
                found, cuts = np.unique(place[order], return_index=True)
                for r, at in zip(found.tolist(), np.split(order, cuts[1:]), strict=True):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang], pa.string()), pa.array([r]), pa.array([build((first[at], second[at], third[at], n[at]))])],
                        ["lang", "range", "automaton"],
                    )
        waiting.clear()

    size = 0
    for batch in batches:
        for lang, texts in by_language(batch):
            for words in word_paths(texts):
                waiting[lang].append(words)
                size += words.shape[1]
                if size >= SHARD:
                    yield from flush()
                    size = 0
    yield from flush()


def added_up(paths: list[Paths]) -> Paths:
    """Sorted paths, each once, with their summed weights."""
    first, second, third, n = (np.concatenate(column) for column in zip(*paths, strict=True))
    order = np.lexsort((third, second, first))
    first, second, third, n = first[order], second[order], third[order], n[order]
    new = np.ones(len(n), bool)
    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1]) | (third[1:] != third[:-1])
    at = np.flatnonzero(new)
    return first[at], second[at], third[at], np.add.reduceat(n, at) if len(at) else n


def frequent_starts(paths: Paths, least: int) -> Paths:
    """Without paths whose first two words can't occur ``least`` times: their hash cell as a whole doesn't."""
    cell = (mix((paths[0] * 3 + paths[1]).view(np.uint64)) >> np.uint64(42)).astype(np.int64)
    enough = np.bincount(cell, paths[3], 1 << 22)[cell] >= least
    return tuple(column[enough] for column in paths)


def unite(automata: Iterator[bytes], least: int) -> tuple[Paths, Paths]:
    """Phrases of two words (the third is NONE) and of three that occur ``least`` times in all the automata."""
    waiting, size = [], 0
    for automaton in automata:
        waiting.append(paths_of(automaton))
        size += len(waiting[-1][3])
        if size > WAITING:
            waiting = [added_up(waiting)]
            size = len(waiting[0][3]) // 2  # so that sums of ever more paths aren't repeated each time
    together = tuple(np.concatenate(column) for column in zip(*waiting, strict=True))
    first, second, third, n = threes = added_up([frequent_starts(together, least)])
    twos = added_up([(first, second, np.zeros_like(third), n)])
    often = lambda paths, also: tuple(column[(paths[3] >= least) & also] for column in paths)
    return often(twos, True), often(threes, third != NONE)


def unite_range(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The (lang, range, automaton) rows of one range to its frequent phrases (lang, first, second, third, n)."""
    langs = []

    def automata() -> Iterator[bytes]:
        for batch in batches:
            langs.append(batch.column(0)[0])
            yield from (blob.as_buffer() for blob in batch.column(2))

    for columns in unite(automata(), least):
        yield pa.RecordBatch.from_arrays(
            [pa.array([langs[0].as_py()] * len(columns[3]), pa.string()), *map(pa.array, columns)], ["lang", "first", "second", "third", "n"]
        )


def frequent_phrases(texts: DataFrame, ranges: int, least: int) -> DataFrame:
    """``first``, ``second``, ``third`` (hashes; 0: none) and ``n`` of phrases in ``texts`` (lang, text)."""

    def united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return unite_range(batches, least)

    united.__annotations__ = {"batches": Iterator[pa.RecordBatch], "return": Iterator[pa.RecordBatch]}
    shards = texts.mapInArrow(lambda b: shard_automata(b, ranges), "lang string, range long, automaton binary")
    return shards.groupBy("lang", "range").applyInArrow(united, "lang string, first long, second long, third long, n long")


def cut_score(a: str, left: str, right: str) -> Column:
    """floor(1000000 * a * a / (left * right)) without rounding, for counts below 10**16."""
    exact = lambda c: f"cast({c} as decimal(16, 0))"
    return F.expr(f"cast(cast(1000000 as decimal(7, 0)) * ({exact(a)} * {exact(a)}) div ({exact(left)} * {exact(right)}) as long)")


def best_of_each_language(df: DataFrame, order: list[Column], most: int, slots: int = 64) -> DataFrame:
    """``df`` with ``rank``, up to ``most``; only the best of each slot of a language meet in one task."""
    slot = F.pmod(F.xxhash64("phrase"), F.lit(slots))
    for group in (["lang", slot], ["lang"]):
        df = df.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= most)
    return df


def mine_phrases(docs: DataFrame, least: int = 10, inside: int = 50, most: int = 2000, words_per_range: int = 4_000_000) -> DataFrame:
    """The ``most`` strongest phrases of two or three words in each language.

    Letters A to Z count as a to z. Texts end pieces at ``.,;:!?`` and line
    breaks; words lie between spaces and tabs. A phrase of at least ``least``
    occurrences (``a``) is cut after its first word or words; ``l`` and ``r``
    are the occurrences of both parts, and the score is
    floor(1000000 * a * a / (l * r)). The weakest cut counts, the first of
    several. Phrases within a longer one with at least ``inside`` % of their
    occurrences are dropped. Returns ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (all words of the language) and ``score``. A null text
    counts as an empty one, and a null language as ``und``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), whole_text().alias("text"))
    counted = texts.mapInArrow(count_words, "lang string, word string, hash long, n long")
    words = stored(counted.groupBy("lang", "word").agg(F.first("hash").alias("hash"), F.sum("n").alias("n")))
    sizes = stored(words.groupBy("lang").agg(F.sum("n").alias("n")))
    ranges = 1 + (sizes.agg(F.sum("n")).first()[0] or 0) // words_per_range
    phrases = stored(frequent_phrases(texts, ranges, least))

    def word(name: str) -> DataFrame:
        return words.where(F.col("n") >= least).select("lang", F.col("hash").alias(name), F.col("word").alias(f"{name}_word"), F.col("n").alias(f"{name}_n"))

    twos = stored(
        phrases.where(F.col("third") == NONE).select("lang", "first", "second", "n")
        .join(word("first"), ["lang", "first"]).join(word("second"), ["lang", "second"])
    )
    # A phrase of three words is composed of the two that begin and end it.
    begin = twos.withColumnRenamed("n", "begin_n")
    end = twos.select(
        "lang", F.col("first").alias("second"), F.col("second").alias("third"), F.col("n").alias("end_n"),
        F.col("second_word").alias("third_word"), F.col("second_n").alias("third_n"),
    )
    threes = phrases.where(F.col("third") != NONE)
    cut = lambda k, left, right: F.struct(
        cut_score("n", left, right).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r")
    )
    long = (
        threes.join(begin, ["lang", "first", "second"]).join(end, ["lang", "second", "third"])
        .select(
            "lang", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), F.col("n").alias("a"),
            F.least(cut(1, "first_n", "end_n"), cut(2, "begin_n", "third_n")).alias("cut"),
        )
    )
    around = (
        threes.select("lang", "first", "second", "n")
        .unionByName(threes.select("lang", F.col("second").alias("first"), F.col("third").alias("second"), "n"))
        .groupBy("lang", "first", "second").agg(F.max("n").alias("longer_n"))
    )
    short = (
        twos.join(around, ["lang", "first", "second"], "left")
        .where(F.coalesce(100 * F.col("longer_n") < inside * F.col("n"), F.lit(True)))
        .select("lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), F.col("n").alias("a"), cut(1, "first_n", "second_n").alias("cut"))
    )
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    return best_of_each_language(short.unionByName(long), order, most).join(F.broadcast(sizes), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
