"""Made-up documents for the corpus operators, odd rows included."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, `keep id` int, row int"
SPACES = " \t\n\v\f\r"


def make_docs(spark, rows):
    """A documents table from (id, text) or (id, text, source), with columns whose names operators use too."""
    full = [(r[0], r[1], None, r[2] if len(r) > 2 else "web", None, "x", 1, 2) for r in rows]
    return spark.createDataFrame(full, DOCS)


def made_up_texts(seed: int = 11, n: int = 60) -> list[tuple[int, str | None]]:
    """Texts of few words, so that passages, copies and near copies are common."""
    rng = random.Random(seed)
    vocabulary = ["alpha", "Beta", "gamma,", "délta", "e", "ZETA", "x\x1fy", "naïve", "#1", "word"]
    base = [[rng.choice(vocabulary) + str(rng.randrange(30)) for _ in range(rng.choice([3, 25, 60, 120]))] for _ in range(8)]
    rows: list[tuple[int, str | None]] = [(900, None), (901, ""), (902, SPACES), (903, "one"), (904, "ONE"), (905, "one two three four")]
    for i in range(n):
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            words[rng.randrange(len(words))] = f"new{rng.randrange(1000)}"
        if rng.random() < 0.3:
            words = list(rng.choice(base)) + words
        rows.append((i, "".join(w + rng.choice([" ", "\n", "\t", "  "]) for w in words)))
    rows.append((5, rows[11][1]))                       # an id that occurs twice
    rows.append((950, " ".join(["la"] * 300)))          # one word over and over
    rows.append((951, " ".join(f"w{i}" for i in range(60_000))))   # a very long text
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="session")
def texts():
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    return make_docs(spark, texts).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_docs(spark, [])
