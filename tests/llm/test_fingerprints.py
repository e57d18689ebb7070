"""Fingerprints against plain sets of paragraphs."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from leakproof.llm import fingerprints
from tests.llm.conftest import made_up_texts


def pieces(text):
    return {p for p in re.split(r"[\r\n]+|(?<=[.!?])[ \t]+", text or "") if p}


@pytest.fixture(scope="module")
def versions(spark):
    # Made-up versions: a few lines changed, all of them, none, and texts of thousands of lines.
    rng = random.Random(3)
    texts = [t for _, t in made_up_texts()] + ["A b. C d! E? f", "\n\n. .", "same\n" * 50, "\n".join(f"line {i}" for i in range(3000))]
    rows = []
    for i, text in enumerate(texts):
        changed = re.sub(r"\w+", lambda m: m[0] if rng.random() > 0.02 else f"new{rng.randrange(99)}", text or "")
        rows.append((i, text, changed, texts[(i + 1) % len(texts)]))
    df = spark.createDataFrame(rows, "row bigint, text string, changed string, other string").repartition(4)
    digests = df.select("*", *[fingerprints.paragraphs(F.col(c)).alias(f"{c} digests") for c in ("text", "changed", "other")])
    return rows, digests.cache()


def test_likeness_is_the_share_of_common_paragraphs(versions):
    rows, df = versions
    got = {r.row: r for r in fingerprints.compare(df, "text digests", {"near": "changed digests", "far": "other digests"}).collect()}
    assert len(got) == len(rows)
    for i, text, changed, other in rows:
        for there, name in ((changed, "near"), (other, "far")):
            a, b = pieces(text), pieces(there)
            assert got[i][name] == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)


def test_differing_paragraphs_are_recovered(versions):
    rows, df = versions
    pairs = df.select(F.col("row").alias("pair"), F.col("text digests").alias("a"), F.col("changed digests").alias("b"))
    sides = {r.pair: (set(r.a), set(r.b)) for r in pairs.collect()}
    got = {r.pair: r for r in fingerprints.differences(pairs).collect()}
    for i, (a, b) in sides.items():
        if a == b:
            assert i not in got
        else:
            assert (got[i].only_a, got[i].only_b) == (len(a - b), len(b - a)) and sorted(got[i].digests) == sorted(a ^ b)


def test_crowded_cells_are_tried_again_larger(versions, monkeypatch):
    rows, df = versions
    # One cell a table for every eight paragraphs can't be taken apart.
    monkeypatch.setattr(fingerprints, "ROUNDS", 1)
    pairs = df.filter("row % 7 = 0").select(F.col("row").alias("pair"), F.col("text digests").alias("a"), F.col("other digests").alias("b"))
    got = {r.pair: r.only_a + r.only_b for r in fingerprints.differences(pairs, digests=False).collect()}
    assert got == {r.pair: len(set(r.a) ^ set(r.b)) for r in pairs.collect() if set(r.a) != set(r.b)}


def test_fingerprints_hold_each_paragraph_in_three_cells(versions):
    rows, df = versions
    got = df.join(fingerprints.fingerprints(df, {"print": "text digests", "other print": "other digests"}), "row").collect()
    assert len(got) == len(rows)
    by_set = {}
    for r in got:
        cells = [(int(i), int(n), int(d, 16)) for i, n, d, _ in (c.split(".") for c in r.print.split(",") if c)]
        for t in range(fingerprints.TABLES):
            held, xor, want = 0, 0, 0
            for i, n, d in cells:
                if i // fingerprints.CELLS == t:
                    held, xor = held + n, xor ^ d
            for d in r["text digests"]:
                want ^= d & 0xFFFFFFFF
            assert held == len(r["text digests"]) and xor == want
        for side, name in (("text digests", "print"), ("other digests", "other print")):
            assert by_set.setdefault(frozenset(r[side]), r[name]) == r[name]
    assert len(set(by_set.values())) == len(by_set)


def test_empty_table(spark):
    none = spark.createDataFrame([], "row bigint, a array<int>, b array<int>")
    assert fingerprints.compare(none, "a", {"near": "b"}).count() == 0
    assert fingerprints.fingerprints(none, {"print": "a"}).count() == 0
