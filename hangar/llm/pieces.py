"""Encoding texts as the pieces of a sentencepiece model, and back.

Byte-pair merging gives every prefix of a text one last piece. A table of
these is filled from left to right: an automaton lists the pieces that end at
a place, and the right one is the piece that merging would leave apart from
the last piece before it. The pieces are then read off backwards from the
text's end. The work grows with the text's length, also in a text without
spaces, where merging pair by pair would have to search it again and again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from hangar.llm.columns import whole_text

SPACE = "▁"  # stands for a space in the pieces
LONGEST_KEPT, MOST_KEPT = 64, 1 << 20


class Encoder(dict):
    """Ids of text segments; those of short segments are kept for the next time."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        special = lambda i: self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i) or self.model.is_byte(i)
        self.ids = {self.model.id_to_piece(i): i for i in range(size) if not special(i)}
        self.costs = {piece: -self.model.get_score(i) for piece, i in self.ids.items()}
        self.bytes_ = {self.model.id_to_piece(i): i for i in range(size) if self.model.is_byte(i)}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merge(piece) == [piece]:  # a piece that merging never makes can't be in a text
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.apart = lru_cache(1 << 20)(lambda left, right: self.merge(left + right) == [left, right])
        inside = set("".join(self.ids))
        alone = re.escape("".join(c for c in "\t\n\v\f\r" if c not in inside))
        # No piece reaches over the places where a text is cut, unless one holds a space after another character.
        joined = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.segments = re.compile("(?s:.+)" if joined else f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|[{alone}]" if alone else ""))

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by merging the best pair, the first of several, again and again."""
        parts = list(text)
        while True:
            pairs = [(self.costs[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.costs]
            if not pairs:
                return parts
            k = min(pairs)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def last_pieces(self, text: str) -> list[str]:
        """The last piece of each prefix of ``text``, by the prefix's length."""
        last = [""]
        for end, piece in self.automaton.iter(text):
            while len(last) <= end:  # no piece fits there: a character that the model doesn't know
                last.append(text[len(last) - 1])
            if len(last) == end + 1:
                before = last[end + 1 - len(piece)]
                if not before or self.apart(before, piece):
                    last.append(piece)
        last.extend(text[len(last) - 1 :])
        return last

    def __missing__(self, segment: str) -> list[int]:
        last, place, ids = self.last_pieces(segment), len(segment), []
        while place:
            piece = last[place]
            ids.append([self.ids[piece]] if piece in self.ids else self.unknown(piece))
            place -= len(piece)
        found = list(chain.from_iterable(reversed(ids)))
        if len(segment) <= LONGEST_KEPT:
            if len(self) >= MOST_KEPT:
                self.clear()
            self[segment] = found
        return found

    def unknown(self, character: str) -> list[int]:
        """Ids of a character's bytes, or the unknown piece where the model has no bytes."""
        return [self.bytes_.get(f"<0x{b:02X}>", self.model.unk_id()) for b in character.encode()] if self.bytes_ else [self.model.unk_id()]

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, self.segments.findall(self.model.normalize(text)))))


@lru_cache(2)
def encoder(model: bytes) -> Encoder:
    """One encoder for each model in a Python process."""
    return Encoder(model)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, the text's piece ``ids`` and the text ``decoded`` from them, for every row.

    ``vocabulary`` is the file of a sentencepiece model of the BPE kind; only
    the driver reads it. The ids are those of the sentencepiece library,
    without begin or end ids. A null text counts as an empty one, which has
    no ids.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary).serialized_model_proto()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model)
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                ids = [pieces.encode(text.as_py()) for text in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(map(pieces.model.decode, ids), pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    texts = docs.select("doc_id", whole_text().alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids array<int>, decoded string")
