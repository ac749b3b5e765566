"""Operators on documents against plain Python over the same texts."""

from __future__ import annotations

import hashlib
import math
import re
import textwrap
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from hangar.llm import exact_dedup, fingerprints, license_texts, likelihood, licenses, mixing, near_dedup, packing, quality, repeated_text

WORD = r"[^\x20\x09-\x0D]+"


def test_exact_copies(documents, texts, nothing):
    groups = defaultdict(list)
    for row in documents.collect():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row.text or "")].append(row.doc_id)
    found = exact_dedup.find_copies(documents, fan_in=2).collect()
    want = {i: (min(ids), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert len(found) == documents.count()
    assert all((r.keep_id, r.group_size, r.text_sha256) == want[r.doc_id] for r in found)
    assert sum(r.kept for r in found) == len(groups)
    left = exact_dedup.drop_copies(documents)
    assert left.columns == documents.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(min(ids) for ids in groups.values())
    assert exact_dedup.find_copies(nothing).count() == 0


def shingles(text: str, n: int = 4) -> frozenset:
    lower = text.translate(str.maketrans(likelihood.UPPER, likelihood.SMALL))
    words = re.findall(WORD, lower)
    return frozenset(tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))) if words else frozenset()


def test_near_copies(documents, texts, nothing):
    sets = {i: shingles(t) for i, t in texts.items()}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
    found = near_dedup.group_near_copies(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), label[i]) for i in sets}
    assert near_dedup.drop_near_copies(documents, 4).columns == documents.columns
    assert near_dedup.group_near_copies(nothing).count() == 0


def test_links_that_the_first_of_a_bucket_misses(spark):
    """A chain of edits: each text is near the next one, but far from the first."""
    words = [f"w{k}" for k in range(200)]
    rows = []
    for k in range(12):
        rows.append((k, " ".join(words)))
        words[k * 10 : k * 10 + 10] = [f"v{k}.{j}" for j in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.component_id for r in near_dedup.group_near_copies(docs).collect()} == {0}


def test_mix_meets_its_targets(documents, nothing):
    rows = mixing.mix_sources(documents).collect()
    source = {r.doc_id: r.source for r in documents.collect()}
    sums, targets = Counter(), {}
    for r in rows:
        assert r.taken == r.copies * r.size <= 2 * r.size
        sums[source[r.doc_id]] += r.taken
        targets[source[r.doc_id]] = r.target
        assert r.target <= 2 * r.source_size + 1e-6
    assert math.isclose(sum(targets.values()), 1.5 * sum(r.size for r in rows))
    # The 6000-word text can only be taken whole; the other sources come within a few words.
    close = [s for s in targets if abs(sums[s] - targets[s]) <= 12]
    assert len(close) >= len(targets) - 1
    again = mixing.mix_sources(documents.repartition(3)).collect()
    assert sorted(r.taken for r in again) == sorted(r.taken for r in rows)
    assert mixing.repeat_documents(documents).columns == documents.columns
    assert mixing.mix_sources(nothing).count() == 0


def test_a_document_without_an_id_is_not_lost(spark):
    """Made-up texts; the one without an id is also the only one of its kind."""
    text = lambda tag: " ".join(f"{tag}{k}" for k in range(60))
    rows = [(None, text("a"), None), (1, text("b"), None), (2, text("b"), None), (3, text("b") + " end", None), (4, None, None), (None, text("a"), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    ids = lambda df: sorted((r.doc_id or 0) for r in df.collect())
    left = exact_dedup.drop_copies(docs)
    assert ids(left) == [0, 1, 3, 4]
    assert ids(near_dedup.drop_near_copies(left)) == [0, 1, 4]
    assert 0 in ids(mixing.repeat_documents(docs, share=2.0)) and 0 in ids(packing.pack_documents(docs))
    assert {r.doc_id: r.n_removed > 0 for r in repeated_text.cut_repeats(docs).collect()} == {None: False, 1: False, 2: True, 3: True, 4: False}


def test_boundaries_are_the_best_ones():
    lengths, counts = np.array([1, 2, 5, 6, 9, 10]), np.array([5, 1, 3, 3, 1, 4])
    cost = lambda bounds: sum(n * min(b for b in bounds if b >= k) for k, n in zip(lengths, counts))
    best = min(cost((a, b, 10)) for a in lengths for b in lengths)
    assert cost(packing.best_boundaries(lengths, counts, 3)) == best


def test_packing_loses_no_text(documents, texts, nothing):
    rows = packing.pack_documents(documents.dropDuplicates(["doc_id"]), most_tokens=64, buckets=4, budget=256).collect()
    back = defaultdict(str)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        back[r.doc_id] += r.text
        assert r.n_tokens == len(re.findall(WORD, r.text)) + 1 <= r.bucket
    assert back == texts
    sizes = Counter((r.bucket, r.batch) for r in rows)
    assert all(n * bucket <= 256 for (bucket, _), n in sizes.items())
    assert len({(r.bucket, r.batch, r.place) for r in rows}) == len(rows)
    assert packing.pack_documents(nothing).count() == 0


def test_repeated_passages(documents, texts, nothing):
    seen, want = set(), {}
    for i in sorted(texts):
        data = texts[i].encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    found = repeated_text.cut_repeats(documents).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == want
    assert sum(w[1] for w in want.values()) > 1000
    assert repeated_text.cut_repeats(nothing).count() == 0


def test_likelihood_counts(documents, texts, nothing):
    docs = documents.dropDuplicates(["doc_id"])
    lower = str.maketrans(likelihood.UPPER, likelihood.SMALL)
    tokens = {i: [*re.findall(WORD, t.translate(lower)), ""] for i, t in texts.items()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(w for i, own in tokens.items() if not held[i] for w in own)
    total = sum(counts.values())
    for r in likelihood.score_documents(docs, frequent=20).collect():
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert likelihood.score_documents(nothing).count() == 0


def test_likelihood_scores_each_row(spark):
    rows = [(1, "ab cd", "x"), (1, "ab cd", "x"), (1, "ab", None), (None, "ab cd", "x"), (None, None, None)]
    found = likelihood.score_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), frequent=1)
    assert sorted((r.doc_id or 0, r.n_tokens) for r in found.collect()) == [(0, 1), (0, 3), (1, 2), (1, 3), (1, 3)]


def test_languages_beyond_the_most_frequent_have_counts(spark):
    rows = [(k, "ab cd ab" if k % 3 else "ef gh", "x" if k % 3 else "y") for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    one, two = ({r.doc_id: r.score for r in likelihood.score_documents(docs, languages=n).collect()} for n in (1, 2))
    assert all(math.isclose(one[k], two[k], rel_tol=1e-9) for k in two)


def test_lattice_sums_over_all_segmentations():
    pieces = likelihood.Pieces(
        *(lambda h, w: (np.sort(h), w[np.argsort(h)]))(
            likelihood.hash_strings([s.encode() for s in (likelihood.START, "a", "b", "ab", likelihood.START + "a")]),
            np.log([0.3, 0.2, 0.1, 0.25, 0.15]),
        ),
        longest=4, maybe=np.ones(1 << 20, bool),
    )
    places, first, last = likelihood.lattice(["ab", "a"], pieces)
    found = np.exp(likelihood.forward(places, first, last, pieces.weights)[last])
    assert np.allclose(found, [0.3 * 0.2 * 0.1 + 0.3 * 0.25 + 0.15 * 0.1, 0.3 * 0.2 + 0.15])
    uses = likelihood.expected_uses(places, first, last, pieces.weights)
    assert math.isclose(uses @ np.ones(5), 2 * 0.3 * 0.25 / found[0] + 3 * 0.006 / found[0] + 2 * 0.015 / found[0] + (2 * 0.06 + 0.15) / found[1])


def test_score_is_the_sum_over_all_segmentations(spark, monkeypatch):
    """Every way to cut each word, tried one by one, gives the operator's score."""
    strings = [likelihood.START, *"abcd", "ab", "bc", "cd", likelihood.START + "a", likelihood.START + "bc"]
    weight = {s.encode(): 1 / (k + 2) for k, s in enumerate(strings)}
    weight = {s: w / sum(weight.values()) for s, w in weight.items()}
    hashes, order = (h := likelihood.hash_strings(list(weight))), np.argsort(h)
    pieces = likelihood.Pieces(hashes[order], np.log(list(weight.values()))[order], 8, np.ones(1 << 20, bool))
    monkeypatch.setattr(likelihood, "read_pieces", lambda path: pieces)
    texts = ["abc abc abc", "abc dd", "dd ab abcd", "abcd bcd", "", "abcdd dda"]
    rows = [(k, texts[k % 6], "xy"[k % 6 % 2]) for k in range(60)] + [(900 + k, "abcc ddab abc", "x") for k in range(9)]
    held = {k: zlib.crc32(str(k).encode()) % 7 == 2 for k, _, _ in rows}
    rows = [r for r in rows if r[0] < 900 or held[r[0]]]
    assert rows[-1][0] >= 900  # words that training never saw
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")

    counts = {l: Counter(w for k, t, own in rows if not held[k] and own == l for w in [*t.split(), ""]) for l in "xy"}
    every = counts["x"] + counts["y"]
    best = [w for w, _ in every.most_common() if w][:1]
    weight |= {(likelihood.START + w).encode(): min(weight.values()) for w in best}
    total = sum(weight.values())

    def cuts(rest: bytes, whole: bytes) -> float:
        if not rest:
            return 1.0
        ends = range(1, len(rest) + 1)
        return sum(weight[rest[:n]] / total * cuts(rest[n:], whole) for n in ends if rest[:n] in weight and rest[:n] != whole)

    def word(w: str, lang: str) -> float:
        marked = (likelihood.START + w).encode()
        spelled = cuts(marked, marked) if w else 1 / (len(every) + 1)
        overall = (every[w] + (len(every) + 1) * spelled) / (every.total() + len(every) + 1)
        own = counts[lang]
        return (own[w] + (len(own) + 1) * overall) / (own.total() + len(own) + 1)

    trained = Counter(lang for k, _, lang in rows if not held[k])
    for frequent in (0, 3):
        for r in likelihood.score_documents(docs, "made up", frequent, rounds=0, word_pieces=1).collect():
            tokens = [*dict((k, t) for k, t, _ in rows)[r.doc_id].split(), ""]
            want = sum(trained[l] / trained.total() * math.prod(word(w, l) for w in tokens) for l in "xy")
            assert math.isclose(r.score, math.log10(want), rel_tol=1e-9), (r, want)


def test_long_unseen_words_pay_for_their_length():
    strings = [likelihood.START.encode(), *(bytes([b]) for b in range(256))]
    hashes = likelihood.hash_strings(strings)
    pieces = likelihood.Pieces(np.sort(hashes), np.full(257, -math.log(257)), 3, np.ones(1 << 20, bool))
    words = pa.RecordBatch.from_arrays([pa.array(["z" * 200, "z" * 4000]), pa.array([0, 0]), pa.array([[0], [0]])], ["word", "c", "each"])
    totals = likelihood.Totals(50, 9, np.array([50.0]), np.array([9.0]))
    short, long = (m[0] for m in next(likelihood.score_words(iter([words]), pieces, totals)).column(3).to_pylist())
    assert math.isclose(short - long, 3800 * math.log10(257), rel_tol=1e-9)


def test_fingerprints_feel_order_and_repetition(spark):
    words = [f"w{k}" for k in range(400)]
    moved = words[200:] + words[:200]
    rows = [("a", " ".join(words)), ("b", " ".join(words)), ("moved", " ".join(moved)), ("edited", " ".join([*words[:390], "x", *words[391:]])),
            ("thrice", " ".join(words * 3)), ("other", " ".join(reversed(words))), ("null", None), ("blank", " \n")]
    prints = {r.id: r.fingerprint for r in fingerprints.fingerprints(spark.createDataFrame(rows, "id string, text string"), ["id"]).collect()}
    like = lambda a, b: spark.range(1).select(fingerprints.likeness(F.lit(prints[a]), F.lit(prints[b]))).first()[0]
    assert prints["a"] == prints["b"] and prints["null"] == prints["blank"]
    assert like("a", "b") == like("null", "blank") == 1 and like("a", "other") == 0
    assert like("a", "edited") > 0.85 > like("a", "moved") and like("a", "thrice") < 0.6


def test_quality_on_held_out_texts(spark):
    """Made-up texts: bad ones have signs after each word."""
    pick = np.random.default_rng(1)
    text = lambda bad: " ".join("".join(pick.choice(list("aeioustrn"), 5)) + "$$$" * bad for _ in range(60))
    rows = [(k, text(k % 4 == 0), int(k % 4 != 0)) for k in range(240)]
    table = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, quality int")
    found = quality.score_quality(table, table.select("doc_id", "quality")).join(table, "doc_id")
    held = found.where("held_out and quality is not null").collect()
    assert len(held) > 20 and sum(r.predicted == r.quality for r in held) >= 0.95 * len(held)
    assert found.where("score between 0 and 1").count() == 241


def test_quality_that_shows_only_in_the_middle(spark):
    """Made-up long texts: bad ones have a few signs half-way, which no sample of their chunks would show for certain."""
    pick = np.random.default_rng(2)
    words = ["".join(pick.choice(list("aeioustrn"), 5)) for _ in range(500)]
    text = lambda n: " ".join(pick.choice(words, n))
    rows = [(k, text(500) + (" $#$#$#$#$#$#$#$#$# " if k % 2 else " ") + text(500), 1 - k % 2) for k in range(160)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int").repartition(8)
    net = quality.learn_quality(table, table.select("doc_id", "quality"), least_steps=300)
    found = quality.with_quality(table, net, "score").where(quality.held_out()).collect()
    assert len(found) > 15 and sum((r.score > 0.5) == r.quality for r in found) >= 0.9 * len(found)
    few = quality.learn(table, table.select("doc_id", F.col("quality").alias("label")), most_bytes=100)
    assert not few.output.any()  # no text fits, so nothing is learned


def test_columns_named_like_those_of_a_stage(spark):
    names = ("_score", "_digest", "_copy", "_row", "_times", "_kept_id")
    docs = spark.createDataFrame([(k, f"text {k % 3}", "s", *names) for k in range(6)], "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    for kept in (quality.drop_low_quality(docs, labels), exact_dedup.drop_copies(docs), mixing.repeat_documents(docs)):
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert rows and all(tuple(r)[3:] == names for r in rows)


def test_pairs_across_parts(spark):
    """One outsider among many near copies is compared with them; they aren't compared with each other."""
    rows = [(7, k, 0, 10, 1) for k in range(300)] + [(7, 999, 1, 10, 1), (8, 1, 0, 10, 1), (8, 2, 0, 10, 1)]
    pairs = near_dedup.pairs_across_parts(spark.createDataFrame(rows, "shingle long, id long, part long, n int, k int"), 80)
    assert sorted(map(tuple, pairs.collect())) == [(k, 999) for k in range(300)]


def test_licenses_from_notices_and_folders(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License.\nCopyright somebody"), ("a/b/c.py", "code"), ("a/b/own.py", "x\nLicensed under the Apache License, Version 2.0\ny"),
        ("a/b/d/COPYING", "Licensed under the GNU General Public License, version 3"), ("a/b/d/e/f.c", None), ("top.txt", ""), (None, None), ("a/b/c.py", "code"),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert len(found) == len(rows)
    assert {r.path: (r.license, r.inherited_from) for r in found} == {
        "a/LICENSE": ("MIT", None), "a/b/c.py": ("MIT", "a"), "a/b/own.py": ("Apache-2.0", None), "a/b/d/COPYING": ("GPL-3.0", None),
        "a/b/d/e/f.c": ("GPL-3.0", "a/b/d"), "top.txt": (None, None), "": (None, None),
    }


def test_names_of_license_files(spark):
    names = {"LICENSE": True, "licence.txt": True, "LICENSE-MIT": True, "LICENSE-APACHE-2.0.md": True, "COPYING.LESSER": True, "UNLICENSE": True,
             "licenses.py": False, "license.py": False, "noticeboard.js": False, "copying_files.c": False}
    rows = [(f"{k}/{name}", "Released under the MIT License") for k, name in enumerate(names)] + [(f"{k}/x", "code") for k in range(len(names))]
    found = {r.path: r.license for r in licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {name: found[f"{k}/x"] == "MIT" for k, name in enumerate(names)} == names


def test_files_of_one_path_have_their_own_licenses(spark):
    rows = [
        (1, None, "Released under the MIT License"), (2, None, "code"), (3, None, "Licensed under the Apache License, Version 2.0"),
        (4, "a/x.py", "Released under the ISC License"), (5, "a/x.py", None),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "id int, path string, text string")).collect()
    assert {r.id: r.license for r in found} == {1: "MIT", 2: None, 3: "Apache-2.0", 4: "ISC", 5: None}


def test_standard_texts_and_wrapped_notices(spark):
    """The copyright holder and the files are made up for the test."""
    texts = license_texts.standard_texts()
    rows = [(name, f"{name}/LICENSE", own[0]) for name, own in texts.items()]
    comment = lambda text, mark: "\n".join(f"{mark} {line}" for line in textwrap.wrap(text, 60))
    gnu = license_texts.GRANT + license_texts.NO_WARRANTY
    for name, (title, version) in license_texts.GNU.items():
        rows.append((name, f"x/{name}.c", f"/*\n{comment(gnu.format(name=title, version=version), ' *')}\n */\nint x;"))
        rows.append((name, f"x/{name}.py", comment("Copyright 2020 A. Body. " + gnu.format(name=title, version=version), "#") + "\nx = 1"))
    rows += [
        ("Apache-2.0", "x/a.go", comment("Copyright 2020 A. Body. " + license_texts.APACHE, "//") + "\npackage a"),
        ("BSD-3-Clause", "x/b.c", f"/* {texts['BSD-3-Clause'][0]} */\nint x;"),
        ("AGPL-3.0", "x/c.txt", "You may use this work under version 3 of the\nGNU Affero General Public License."),
        ("GPL-3.0", "x/d.txt", "Licensed under the GNU General Public License,\nversion 3."),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "want string, path string, text string")).collect()
    assert [(r.path, r.license) for r in found if r.license != r.want] == []
