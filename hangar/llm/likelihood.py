"""Document likelihood over all segmentations into subword pieces.

An existing piece vocabulary spans a lattice over each word: every way to cut
it into pieces is a path, and the word's probability is the sum over all
paths, by a forward recursion in log space. The most frequent training words
are pieces as well, so a known word with a new ending costs little more than
the ending. The file's order of pieces gives their first weights;
expectation-maximisation over the training words then fits them. Words seen
in training have one more arc that spans the whole word and is weighted by
its count, separately for each language. A document is a mixture over the
languages, so no language label is needed to score it.

Each distinct word is scored once. The most frequent words' scores, at most
``frequent`` of them, travel with the code; the other words are joined.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangar.llm.columns import SPACES, stored, whole_text
from hangar.llm.text_arrays import LOWER, SubstringHashes, text_blocks, word_spans

START = "▁"  # marks the beginning of a word in the vocabulary
UPPER, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Pieces(NamedTuple):
    """Hashes of all pieces, sorted, with their log weights; ``maybe`` rules out most other strings."""

    hashes: np.ndarray
    weights: np.ndarray
    longest: int
    maybe: np.ndarray


def hash_strings(strings: list[bytes]) -> np.ndarray:
    ends = np.cumsum([len(s) for s in strings])
    return SubstringHashes(np.frombuffer(b"".join(strings), np.uint8)).of(np.append(0, ends[:-1]), ends)


def read_pieces(path: str) -> Pieces:
    """Pieces of a sentencepiece file in lower case, and every single byte."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = (model.id_to_piece(i) for i in range(model.get_piece_size()) if not model.is_control(i) and not model.is_byte(i))
    lower = (t.translate(str.maketrans(UPPER, SMALL)) for t in texts if t and START not in t[1:])
    strings = list(dict.fromkeys([*(t.encode() for t in lower), *(bytes([b]) for b in range(256))]))
    hashes = hash_strings(strings)
    order = np.argsort(hashes)
    weights = -np.log(np.arange(len(strings)) + 2.0)
    maybe = np.zeros(1 << 20, bool)
    maybe[hashes >> np.uint64(44)] = True
    return Pieces(hashes[order], (weights - np.log(np.exp(weights).sum()))[order], max(map(len, strings)), maybe)


def add_words(pieces: Pieces, words: list[str]) -> Pieces:
    """``pieces`` and those words that are no longer than its longest one, which start with the least weight."""
    strings = [s for w in words if len(s := (START + w).encode()) <= pieces.longest]
    hashes = np.setdiff1d(hash_strings(strings), pieces.hashes) if strings else np.zeros(0, np.uint64)
    every = np.concatenate([pieces.hashes, hashes])
    weights = np.concatenate([pieces.weights, np.full(len(hashes), pieces.weights.min())])
    order = np.argsort(every)
    maybe = pieces.maybe.copy()
    maybe[hashes >> np.uint64(44)] = True
    return Pieces(every[order], (weights - np.log(np.exp(weights).sum()))[order], pieces.longest, maybe)


def lattice(words: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the marked words: which piece ends at each place, for each length (-1: none).

    Returns the pieces [place, length - 1], and first and last place of each
    word; place 0 of a word is before its first byte.
    """
    data = [(START + w).encode() for w in words]
    lengths = np.array([len(d) for d in data])
    text = np.frombuffer(b"".join(data), np.uint8)
    first = np.cumsum(lengths) - lengths + np.arange(len(words))
    hashes = SubstringHashes(text)
    depth = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)  # bytes before, in the word
    ends_at = np.full((len(text) + len(words), pieces.longest), -1, np.int32)
    place = np.arange(len(text)) + np.repeat(np.arange(len(words)), lengths) + 1
    for length in range(1, pieces.longest + 1):
        found = hashes.windows(length)
        at = np.flatnonzero(pieces.maybe[found >> np.uint64(44)] & (depth[length - 1 :] >= length - 1))
        rank = np.minimum(np.searchsorted(pieces.hashes, found[at]), len(pieces.hashes) - 1)
        hit = pieces.hashes[rank] == found[at]
        ends_at[place[at[hit] + length - 1], length - 1] = rank[hit]
    return ends_at, first, first + lengths


def parts(words: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lattice without pieces that are a whole word: each word is cut at least once.

    Training words are pieces, too. If one could explain itself, the weights
    would say nothing about words that are new.
    """
    ends_at, first, last = lattice(words, pieces)
    short = last - first <= pieces.longest
    ends_at[last[short], (last - first)[short] - 1] = -1
    return ends_at, first, last


def log_sum(values: np.ndarray) -> np.ndarray:
    top = values.max(1, keepdims=True)
    top[np.isinf(top)] = 0
    with np.errstate(divide="ignore"):
        return (top + np.log(np.exp(values - top).sum(1, keepdims=True)))[:, 0]


def forward(ends_at: np.ndarray, first: np.ndarray, last: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log weight of all paths from each word's start to each place."""
    with_none = np.append(weights, -np.inf)
    reached = np.full(len(ends_at), -np.inf)
    reached[first] = 0
    back = np.arange(1, ends_at.shape[1] + 1)
    for step in range(1, int((last - first).max(initial=0)) + 1):
        place = first[last - first >= step] + step
        reach = min(step, len(back))
        reached[place] = log_sum(reached[place[:, None] - back[:reach]] + with_none[ends_at[place, :reach]])
    return reached


def expected_uses(ends_at: np.ndarray, first: np.ndarray, last: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How often the words use each piece, over all paths by their weight."""
    before = forward(ends_at, first, last, weights)
    uses = np.zeros(len(weights))
    # Going back from the end, each place's share is split among the pieces that end there.
    share = np.zeros(len(ends_at))
    share[last] = 1
    with_none = np.append(weights, -np.inf)
    back = np.arange(1, ends_at.shape[1] + 1)
    for step in range(int((last - first).max(initial=0)), 0, -1):
        place = first[last - first >= step] + step
        reach = min(step, len(back))
        piece, origin = ends_at[place, :reach], place[:, None] - back[:reach]
        used = piece >= 0
        reached = np.where(np.isfinite(before[place]), before[place], 0)[:, None]  # no path leads to some places
        part = share[place, None] * np.exp(before[origin] + with_none[piece] - reached)
        uses += np.bincount(piece[used], part[used], len(weights))
        for length in range(reach):  # origins of one length are distinct places
            share[origin[:, length]] += part[:, length]
    return uses


def fit_pieces(words: DataFrame, pieces: Pieces, rounds: int) -> Pieces:
    """Weights that make the distinct training words likelier, by ``rounds`` of EM.

    Each word counts once, since the lattice has to foresee new words and
    frequent ones have arcs of their own. Each task returns one number for
    each piece it used.
    """
    for _ in range(rounds):

        def count(batches: Iterator[pa.RecordBatch], pieces: Pieces = pieces) -> Iterator[pa.RecordBatch]:
            uses = np.zeros(len(pieces.weights))
            for batch in batches:
                if len(batch):
                    uses += expected_uses(*parts(batch.column(0).to_pylist(), pieces), pieces.weights)
            used = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], ["piece", "uses"])

        sums = words.where("c > 0 and word <> ''").select("word").mapInArrow(count, "piece long, uses double")
        uses = np.full(len(pieces.weights), 0.01)
        for row in sums.groupBy("piece").agg(F.sum("uses").alias("uses")).collect():
            uses[row["piece"]] += row["uses"]
        pieces = pieces._replace(weights=np.log(np.round(uses, 2) / np.round(uses, 2).sum()))
    return pieces


class Totals(NamedTuple):
    """Training tokens and distinct tokens: of all languages, and of each."""

    n: int
    v: int
    each_n: np.ndarray
    each_v: np.ndarray


def score_words(batches: Iterator[pa.RecordBatch], pieces: Pieces, totals: Totals) -> Iterator[pa.RecordBatch]:
    """(word, c, by_language) to the word's hash, whether it is known, and its base and model log10 scores.

    The lattice gets the weight that Witten and Bell give to unseen events:
    as many events as there are distinct words. The empty word ends a text.
    """
    for batch in batches:
        words, c = batch.column(0).to_pylist(), batch.column(1).to_numpy()
        each = np.array(batch.column(2).to_pylist(), float).reshape(len(words), -1)
        ends_at, first, last = parts(words, pieces)
        # Kept as logarithms: a long unseen word's probability is far below the smallest double.
        spelled = forward(ends_at, first, last, pieces.weights)[last]
        spelled[[w == "" for w in words]] = -np.log(totals.v + 1)
        with np.errstate(divide="ignore"):
            seen, seen_each = np.log(c), np.log(each)
        overall = np.logaddexp(seen, np.log(totals.v + 1) + spelled) - np.log(totals.n + totals.v + 1)
        model = np.logaddexp(seen_each, np.log(totals.each_v + 1) + overall[:, None]) - np.log(totals.each_n + totals.each_v + 1)
        model /= np.log(10)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hash_strings([w.encode() for w in words]).view(np.int64)), pa.array((c > 0).astype(np.int64)),
             pa.array(np.log10((c + 1) / (totals.n + totals.v + 1))), pa.array(list(model), pa.list_(pa.float64()))],
            ["hash", "known", "base", "model"],
        )


def sum_texts(batches, hashes: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to each text's token count, the sums of ``values`` over its frequent tokens, and its other words.

    ``hashes`` are those of the frequent words, sorted; the other words are returned as hashes.
    """
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            starts, ends, first = word_spans(block)
            own = SubstringHashes(LOWER[block.data]).of(starts, ends)
            rank = np.minimum(np.searchsorted(hashes, own), max(len(hashes) - 1, 0))
            found = hashes[rank] == own if len(hashes) else np.zeros(len(own), bool)
            rows = np.zeros((len(found) + 1, values.shape[1]))
            rows[1:][found] = values[rank[found]]
            sums = np.cumsum(rows, 0)
            sums = sums[first[1:]] - sums[first[:-1]]
            others = np.append(0, np.cumsum(~found))[first]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, block.last - block.first), pa.array(np.diff(first)),
                 pa.array(sums[:, 0].round().astype(np.int64)), pa.array(sums[:, 1]), pa.array(list(sums[:, 2:]), pa.list_(pa.float64())),
                 pa.ListArray.from_arrays(pa.array(others, pa.int32()), pa.array(own[~found].view(np.int64)))],
                ["doc_id", "n_tokens", "known", "base", "model", "others"],
            )


def held_out(doc_id: Column | None = None) -> Column:
    """Whether a document is kept from training: a seventh of all, by the checksum of its id."""
    doc_id = F.col("doc_id") if doc_id is None else doc_id
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 7 == 2


def most_frequent(words: DataFrame, uses: str, most: int) -> Column:
    """Condition for the words of ``words`` with the greatest ``uses``, ``most`` of them or somewhat fewer.

    The limit comes from a histogram with 16 steps for each doubling, so no
    task has to sort or receive the words of others.
    """
    step = F.floor(F.log2(F.col(uses)) * 16)
    limit, found = None, 0
    for row in sorted(words.where(F.col(uses) > 0).groupBy(step.alias("step")).count().collect(), reverse=True):
        found += row["count"]
        if found > most:
            break
        limit = row["step"]
    return F.lit(False) if limit is None else (F.col(uses) > 0) & (step >= limit)


def score_documents(
    docs: DataFrame, vocabulary: str | None = None, frequent: int = 100_000, rounds: int = 2, languages: int = 8,
    word_pieces: int = 20_000,
) -> DataFrame:
    """Log10 probability of every whole text.

    ``vocabulary`` is a sentencepiece file; by default piece_bpe_32k.model in
    the folder that TOKENIZER_DIR names. Letters A to Z count as a to z; the
    tokens of a text are its words and one end. Returns one row per input
    row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (word counts plus one) and
    ``score`` (the lattice model). Null and empty texts consist of the end
    token. Each row is a text of its own, also where a doc_id is null or
    occurs again. The ``languages`` most frequent languages (at least 1) have
    word counts of their own, and all others have common ones. Up to
    ``word_pieces`` of the most frequent training words join the vocabulary.
    """
    pieces = read_pieces(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    training = docs.where(~held_out())
    lang = F.coalesce("lang", F.lit(""))
    sizes = training.groupBy(lang.alias("lang")).count().orderBy(F.desc("count"), "lang").limit(languages + 1).collect()
    names = [r["lang"] for r in sizes[:languages]] or [""]
    shares = [r["count"] for r in sizes[:languages]] or [1]
    if len(sizes) > languages:  # the other languages share one more component
        shares.append(training.count() - sum(shares))
    # A space after each word and none before the first: the empty string after the last space is the end.
    spaced = F.ltrim(F.regexp_replace(F.concat(F.translate(whole_text(), UPPER, SMALL), F.lit(" ")), SPACES, " "))
    # Worked out once for each text: -1 if held out, else its language's place in ``names`` from 1 on, or the next one.
    place = F.coalesce(F.nullif(F.array_position(F.array(*[F.lit(n) for n in names]), lang), F.lit(0)), F.lit(len(names) + 1)).cast("int")
    texts = docs.select(F.when(held_out(), -1).otherwise(place).alias("_kind"), F.split(spaced, " ").alias("_words"))
    words = stored(
        texts.select("_kind", F.explode("_words").alias("word")).groupBy("word").agg(
            F.count("*").alias("uses"), F.count(F.when(F.col("_kind") >= 0, 1)).alias("c"),
            *[F.count(F.when(F.col("_kind") == k + 1, 1)).alias(f"c{k}") for k in range(len(shares))],
        )
    )
    columns = ["c", *[f"c{k}" for k in range(len(shares))]]
    sums = words.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns], *[F.count(F.when(F.col(c) > 0, 1)).alias(f"v_{c}") for c in columns]).first()
    totals = Totals(
        sums["c"], sums["v_c"], np.array([sums[c] for c in columns[1:]], float), np.array([sums[f"v_{c}"] for c in columns[1:]], float)
    )
    known = words.where("word <> ''")
    reused = known.where(most_frequent(known, "c", word_pieces)).select("word").toPandas()["word"]
    pieces = fit_pieces(words, add_words(pieces, list(reused)), rounds)

    def scored(table: DataFrame) -> DataFrame:
        return table.select("word", "c", F.array(*columns[1:]).alias("each")).mapInArrow(
            lambda b: score_words(b, pieces, totals), "hash long, known long, base double, model array<double>"
        )

    carried = most_frequent(known, "uses", frequent)
    top = scored(known.where(carried)).toPandas()
    hashes = top["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    values = np.column_stack([top["known"], top["base"], np.array(top["model"].tolist()).reshape(len(top), len(shares))])[order]
    hashes = hashes[order]
    # Every text ends, so only an empty table lacks this word.
    end = scored(words.where("word = ''").limit(1)).first() or {"known": 0, "base": 0.0, "model": [0.0] * len(shares)}
    # The checkpoint fixes each row's number for both of its uses.
    summed = stored(
        docs.select("doc_id", whole_text().alias("text")).mapInArrow(
            lambda b: sum_texts(b, hashes, values),
            "doc_id long, n_tokens long, known long, base double, model array<double>, others array<long>",
        ).withColumn("row", F.monotonically_increasing_id())
    )
    others = summed.select("row", F.explode("others").alias("hash")).join(scored(known.where(~carried)), "hash").select(
        F.lit(None).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("n_tokens"), "known", "base", "model", "row"
    )
    each = [F.sum(F.col("model")[k]).alias(f"m{k}") for k in range(len(shares))]
    summed = summed.drop("others").unionByName(others).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n"), F.sum("known").alias("known"), F.sum("base").alias("base"), *each
    )
    # The document's probability is the languages' average, weighted by their number of training texts.
    logs = [F.col(f"m{k}") + float(end["model"][k] + np.log10(shares[k] / sum(shares))) for k in range(len(shares))]
    most = F.greatest(*logs) if len(logs) > 1 else logs[0]
    mixed = most + F.log10(sum((F.pow(F.lit(10.0), x - most) for x in logs), F.lit(0.0)))
    return summed.select(
        "doc_id", held_out().alias("held_out"), (F.col("n") + 1).alias("n_tokens"), (F.col("known") + int(end["known"])).alias("n_known"),
        F.lit(totals.n).cast("long").alias("train_tokens"), (F.col("base") + float(end["base"])).alias("base_score"), mixed.alias("score"),
    )
