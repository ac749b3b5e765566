"""Piece encoding against the sentencepiece library, and phrases against a count by hand."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece

from hangar.llm import phrases
from hangar.llm.pieces import Encoder, encode_documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_pieces_of_invented_texts(library):
    pick = random.Random(1)
    pieces = [library.id_to_piece(i) for i in range(259, library.get_piece_size())]
    encoder = Encoder(library.serialized_model_proto())
    strings = ["ab", "aeinost ", " ▁a\nbt\r\t\0", "é梦😀é  ", [p.replace("▁", " ") for p in pieces], pieces]
    for k in range(6000):
        text = "".join(pick.choice(strings[k % 6]) for _ in range(pick.randint(0, 40)))
        assert encoder.encode(text) == library.encode(text), repr(text)
    long = "".join(pick.choice("abcdefgh") for _ in range(200_000))  # one segment
    assert encoder.encode(long) == library.encode(long)


def test_encoded_documents(documents, texts, nothing, library):
    found = encode_documents(documents, MODEL).collect()
    assert len(found) == documents.count()
    assert all(r.ids == library.encode(texts[r.doc_id]) and r.decoded == library.decode(r.ids) for r in found)
    assert encode_documents(nothing, MODEL).count() == 0


def phrases_by_hand(rows, least, inside, most):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        often = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        hidden = {p[k : k + 2] for p, c in often.items() if len(p) == 3 for k in (0, 1) if 100 * c >= inside * f[p[k : k + 2]]}
        rows = []
        for p, a in often.items():
            if p not in hidden:
                score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.mark.parametrize("least, most", [(2, 40), (3, 2000)])
def test_phrases(spark, documents, nothing, monkeypatch, least, most):
    pick = random.Random(4)
    words = ["a", "B", "b", "cé", "d.", "e\n", "the", "the", "of", "\t", "", "!x"]
    # Made-up texts of few words, so that phrases overlap, repeat and tie.
    made = [(k, " ".join(pick.choice(words) for _ in range(pick.randint(0, 60))), pick.choice(["en", "fr", None])) for k in range(80)]
    rows = documents.select("doc_id", "text", "lang").unionByName(spark.createDataFrame(made, "doc_id long, text string, lang string"))
    found = phrases.mine_phrases(rows, least=least, most=most, words_per_range=500)
    assert sorted(map(tuple, found.collect())) == phrases_by_hand([(r.lang, r.text) for r in rows.collect()], least, 50, most)
    assert phrases.mine_phrases(nothing).count() == 0


def test_automata_add_up(monkeypatch):
    """Equal paths of many shards are added up before they fill the memory."""
    monkeypatch.setattr(phrases, "WAITING", 50)
    pick = random.Random(2)
    shards = [Counter(tuple(pick.randint(1, 3) for _ in range(3)) for _ in range(30)) for _ in range(20)]
    import numpy as np

    columns = lambda shard: [np.array(c, np.int64) for c in zip(*[(*p, n) for p, n in sorted(shard.items())], strict=True)]
    built = [phrases.build(tuple(columns(s))) for s in shards]
    twos, threes = phrases.unite(iter(built), 20)
    total = sum(shards, Counter())
    pairs = Counter()
    for p, n in total.items():
        pairs[p[:2]] += n
    assert {tuple(p): n for *p, n in zip(*threes, strict=True)} == {p: n for p, n in total.items() if n >= 20}
    assert {(a, b): n for a, b, _, n in zip(*twos, strict=True)} == {p: n for p, n in pairs.items() if n >= 20}
