"""Licences of files, from their own notices or from the nearest directory above.

Whole licence files and the comments of a file are compared with standard
licence texts and headers, and single sentences with short notices, by the
cosine of their TF-IDF vectors. A file without a notice takes the licence of
the closest directory above it that holds a recognised licence file.
Everything is DataFrame functions and joins; the templates are small fixed
tables.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangar.llm.columns import stored, whole_text
from hangar.llm.license_texts import standard_texts

#: Notices and opening sentences by SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License", "Licensed under the Simplified BSD License"],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License", "Licensed under the New BSD License"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Licensed under the Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0",
        "Licensed under the Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC0-1.0": ["Released under CC0 1.0 Universal Public Domain Dedication"],
    "GPL-2.0": ["Licensed under the GNU General Public License, version 2"],
    "GPL-3.0": ["Licensed under the GNU General Public License, version 3"],
    "ISC": ["Released under the ISC License"],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3"],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "MPL-2.0": ["This file is subject to the terms of the Mozilla Public License, version 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}
#: Frequent words that say nothing about a licence.
STOP_WORDS = ["a", "and", "any", "by", "in", "into", "is", "of", "the", "this", "to", "under"]
TERM = "[a-z0-9]+"
#: The usual names, alone or with licences, versions and an extension of texts: LICENSE-MIT, COPYING.LESSER, licence.txt.
LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[sc]e|copying|notice)"
    r"([-_.](mit|apache|bsd|clause|[al]?gpl|lesser|mpl|isc|cc0?|by|nc|unlicense|v?[0-9]+))*(\.(txt|text|md|rst|html?))?$"
)
#: Comments with an end mark, and lines that are no line comment (nor blank).
COMMENT = r'(?s)/\*.*?\*/|<!--.*?-->|""".*?"""'
CODE_LINE = r"(?m)^[ \t]*+(?!#|//|--|;|%|\*|\r?$)[^\n]*+\n?"
#: What a passage is, best evidence first; the first two are compared with standard texts, the last with notices.
WHOLE, BLOCK, SENTENCE = 0, 1, 2


def template_vectors(templates: dict[str, list[str]]) -> tuple[list[tuple[str, int, str, float]], dict[str, float]]:
    """Unit vectors as (licence, notice, term, weight), and each term's inverse document frequency.

    The key "" holds the value of terms that no template has.
    """
    terms = lambda text: Counter(t for t in re.findall(TERM, text.lower()) if t not in STOP_WORDS)
    counted = [(name, k, terms(text)) for name, texts in templates.items() for k, text in enumerate(texts)]
    seen = Counter(term for _, _, terms in counted for term in terms)
    rarity = {term: 1 + math.log((1 + len(counted)) / (1 + n)) for term, n in seen.items()} | {"": 1 + math.log(1 + len(counted))}
    vectors = []
    for name, k, terms in counted:
        norm = math.sqrt(sum((n * rarity[t]) ** 2 for t, n in terms.items()))
        vectors += [(name, k, t, n * rarity[t] / norm) for t, n in terms.items()]
    return vectors, rarity


def needed_terms(vectors: list[tuple[str, int, str, float]], least: float) -> list[str]:
    """Terms of which a text must have one to reach the cosine ``least`` with any template.

    Without them, what is left of each template's unit vector is shorter than
    ``least``. Long terms are taken first, as few other texts have them.
    """
    needed = set()
    for notice in {v[:2] for v in vectors}:
        left = 1.0
        for _, _, term, weight in sorted((v for v in vectors if v[:2] == notice), key=lambda v: (-len(v[2]), v[2])):
            if left < least**2:
                break
            needed.add(term)
            left -= weight**2
    return sorted(needed)


def own_licenses(rows: DataFrame, standard: dict[str, list[str]], notices: dict[str, list[str]], least: float) -> DataFrame:
    """(_row, license, cosine) of the best of each row's ``_passages``, for rows that have one."""
    spark = rows.sparkSession
    sets = {False: template_vectors(standard), True: template_vectors(notices)}
    passages = rows.select("_row", F.posexplode("_passages").alias("at", "passage")).select("_row", "at", "passage.kind", "passage.words")
    terms = passages.select("_row", "at", "kind", F.explode(F.regexp_extract_all("words", F.lit(TERM), F.lit(0))).alias("term"))
    terms = terms.where(~F.col("term").isin(STOP_WORDS))
    counts = stored(terms.groupBy("_row", "at", "kind", "term").agg(F.count("*").alias("n"))).withColumn("short", F.col("kind") == SENTENCE)
    known = spark.createDataFrame([(k, t, r) for k, (_, rarity) in sets.items() for t, r in rarity.items() if t], "short boolean, term string, rarity double")
    unknown = F.when(F.col("short"), sets[True][1][""]).otherwise(sets[False][1][""])
    weighted = counts.join(F.broadcast(known), ["short", "term"], "left").withColumn("weight", F.col("n") * F.coalesce("rarity", unknown))
    norms = weighted.groupBy("_row", "at").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    table = spark.createDataFrame([(k, *v) for k, (vectors, _) in sets.items() for v in vectors], "short boolean, license string, version int, term string, part double")
    cosines = (
        weighted.join(F.broadcast(table), ["short", "term"])
        .groupBy("_row", "at", "kind", "license", "version").agg(F.sum(F.col("weight") * F.col("part")).alias("dot"))
        .join(norms, ["_row", "at"])
        .select("_row", "kind", "license", F.round(F.col("dot") / F.col("norm"), 9).alias("cosine"))
        .where(F.col("cosine") >= least)
    )
    best = F.min(F.struct("kind", (-F.col("cosine")).alias("order"), "license"))
    return cosines.groupBy("_row").agg(best.alias("best")).select("_row", "best.license", (-F.col("best.order")).alias("cosine"))


def possible_passages(path: Column, text: Column, notices: dict[str, list[str]], least: float) -> Column:
    """Passages of a text that may name its licence, as an array of (kind, words).

    Comment marks and line breaks are no terms, so they need no removal.
    """
    needed = rf"\b({'|'.join(needed_terms(template_vectors(notices)[0], least))})\b"
    lower = F.lower(text)
    of_kind = lambda kind, found: F.transform(found, lambda s: F.struct(F.lit(kind).alias("kind"), s.alias("words")))
    whole = F.when(path.rlike(LICENSE_FILE), F.array(lower)).otherwise(F.array().cast("array<string>"))
    comments = F.concat(F.regexp_extract_all(lower, F.lit(COMMENT), F.lit(0)), F.split(lower, CODE_LINE))
    # A line or sentence at a time, so that a notice stands out in a long text; and sentences that wrap over lines.
    lines = F.filter(F.split(lower, r"\n|(?<=[.;])\s+"), lambda s: s.rlike(needed))
    wrapped = F.filter(F.split(lower, r"(?<=\.)\s+|\n[^a-z0-9\n]*\n"), lambda s: s.contains("\n") & s.rlike(needed))
    legal = lambda s: s.rlike("licen[sc]e|copyright|public domain")
    return F.concat(
        of_kind(WHOLE, whole), of_kind(BLOCK, F.filter(F.concat(comments, wrapped), legal)), of_kind(SENTENCE, F.concat(lines, wrapped))
    )


def directory(path: Column) -> Column:
    """All before the last slash; empty at the top."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licenses(files: DataFrame, templates: dict[str, list[str]] | None = None, least: float = 0.7) -> DataFrame:
    """Add ``license``, ``cosine`` and ``inherited_from`` to each row of ``files`` (path, text and others).

    A file's own notice counts first, then the nearest directory above (or
    its own) with a recognised licence file; that directory is given in
    ``inherited_from``. Files without either have nulls. Where notices or
    licence files tie, the more alike one and then the first name in
    alphabetical order counts. Null paths lie at the top. The text is dropped.
    ``templates`` are notices by licence that replace all built-in ones,
    standard texts included.
    """
    notices = templates or TEMPLATES
    others = [F.col(f"`{c}`") for c in files.columns if c not in ("text", "license", "cosine", "inherited_from", "path")]
    # Several files can have one path, so each row is a file of its own. The checkpoint fixes its number.
    rows = stored(
        files.select(
            F.coalesce("path", F.lit("")).alias("path"), *others, F.monotonically_increasing_id().alias("_row"),
            possible_passages(F.coalesce("path", F.lit("")), whole_text(), notices, least).alias("_passages"),
        )
    )
    own = stored(own_licenses(rows, {} if templates else standard_texts(), notices, least))
    holders = rows.where(F.col("path").rlike(LICENSE_FILE)).select("_row", directory(F.col("path")).alias("above")).join(own, "_row").groupBy("above").agg(
        F.min(F.struct((-F.col("cosine")).alias("order"), "license")).alias("best")
    )
    parts = F.split("folder", "/")
    folders = rows.select(directory(F.col("path")).alias("folder")).distinct()
    steps = folders.select(
        "folder",
        F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))).alias("above"),
    )
    nearest = steps.join(holders, "above").groupBy("folder").agg(
        F.max_by(F.struct("above", "best.license"), F.length("above")).alias("found")
    )
    return (
        rows.select("_row", "path", *others, directory(F.col("path")).alias("_folder"))
        .join(own.select("_row", F.col("license").alias("_own"), F.col("cosine").alias("_cosine")), "_row", "left")
        .join(nearest.select(F.col("folder").alias("_folder"), "found"), "_folder", "left")
        .select(
            "path", *others, F.coalesce("_own", "found.license").alias("license"), F.col("_cosine").alias("cosine"),
            F.when(F.col("_own").isNull(), F.col("found.above")).alias("inherited_from"),
        )
    )
