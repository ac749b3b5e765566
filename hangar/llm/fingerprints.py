"""Order MinHash fingerprints, sensitive to edit distance.

A text's k-mers are its runs of ``K`` words, each numbered by how often it
occurred before, so repeating a passage changes the fingerprint. A hash deals
the numbered k-mers to slots and the least one of each slot is selected.
Neighbouring slots form a tuple whose members are put back in the order that
they have in the text before the tuple is hashed: moving words around changes
it, as does replacing them. The share of equal tuples estimates how alike two
texts are.

Everything is DataFrame functions. Once the texts are dealt by key, all
later steps work within that partitioning, without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangar.llm.columns import SPACES, whole_text

TUPLES, MEMBERS = 32, 2
DIGITS = 8  # hexadecimal digits of one tuple in a fingerprint
NONE = "-" * DIGITS  # a tuple without members, in short texts


def fingerprints(texts: DataFrame, keys: list[str], dealt: bool = False) -> DataFrame:
    """``keys`` and the ``fingerprint`` of ``text`` for each row of ``texts``.

    ``dealt`` says that the rows are already partitioned by some of ``keys``.
    Null, empty and blank texts have the fingerprint of a single empty word.
    Rows with equal keys count as one text; null keys are equal.
    """
    rows = texts.select(*keys, whole_text().alias("text"))
    if not dealt:
        rows = rows.repartition(*keys)
    words = rows.select(*keys, F.split(F.btrim("text", F.lit(" \t\n\x0b\x0c\r")), SPACES).alias("words"))
    # The last k-mer is shorter, so that a single word has one too.
    kmer = lambda word, at: F.xxhash64(word, F.get(F.col("words"), at + 1))
    kmers = words.select(*keys, F.posexplode(F.transform("words", kmer)).alias("at", "kmer"))
    occurrence = F.row_number().over(Window.partitionBy(*keys, "kmer").orderBy("at"))
    numbered = kmers.select(*keys, "at", F.xxhash64("kmer", occurrence).alias("rank"))
    selected = numbered.groupBy(*keys, F.pmod("rank", F.lit(TUPLES * MEMBERS)).alias("slot")).agg(
        F.min_by("at", "rank").alias("at"), F.min("rank").alias("rank")
    )
    tuples = selected.groupBy(*keys, F.floor(F.col("slot") / MEMBERS).cast("int").alias("tuple")).agg(
        F.xxhash64(F.min_by("rank", "at"), F.max_by("rank", "at")).alias("hash")
    )
    digits = F.right(F.lpad(F.hex("hash"), 16, "0"), F.lit(DIGITS))
    found = F.map_from_entries(F.collect_list(F.struct("tuple", F.lower(digits))))
    return tuples.groupBy(*keys).agg(found.alias("_found")).select(
        *keys,
        F.array_join(
            F.transform(F.sequence(F.lit(0), F.lit(TUPLES - 1)), lambda i: F.coalesce(F.col("_found")[i], F.lit(NONE))), ""
        ).alias("fingerprint"),
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of equal tuples among those that either fingerprint has: 0 to 1."""
    part = lambda text, i: F.substr(text, i * DIGITS + 1, F.lit(DIGITS))
    places = F.sequence(F.lit(0), F.lit(TUPLES - 1))
    either = F.filter(places, lambda i: (part(a, i) != NONE) | (part(b, i) != NONE))
    return F.size(F.filter(either, lambda i: part(a, i) == part(b, i))) / F.size(either)
