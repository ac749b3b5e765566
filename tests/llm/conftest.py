"""Documents with the awkward cases that every operator has to take."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, kept string, component string"


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up texts: copies, near copies, a shared passage, nulls, blanks, repeated rows and a long text.

    ``kept`` and ``component`` are further columns with names that operators use themselves.
    """
    pick = random.Random(5)
    word = lambda: "".join(pick.choice(["ta", "Ri", "mo", "é", "ku", "s."]) for _ in range(pick.randint(1, 4)))
    words = [word() for _ in range(300)]
    text = lambda n: " ".join(pick.choice(words) for _ in range(n))
    base, passage = text(120), text(40)
    texts = [text(pick.randint(1, 90)) for _ in range(30)]
    texts += [base, base, base.replace(" ", "  \n"), base + " end", "start " + base]
    texts += [f"{text(9)} {passage} {text(12)}" for _ in range(5)] + ["ab " * 90, text(6000), None, "", " \t\n", None, "one"]
    rows = [(k * 3, t, None if k % 7 == 0 else "xy"[k % 2], None if k % 5 == 0 else f"s{k % 3}", None, "x", "y") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], DOCUMENTS).repartition(5).cache()


@pytest.fixture(scope="session")
def texts(documents):
    return {r.doc_id: r.text or "" for r in documents.collect()}


@pytest.fixture()
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)
