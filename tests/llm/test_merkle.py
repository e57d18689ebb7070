"""The hash manifest against a plain recursive one."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from leakproof.llm import merkle
from tests.llm.conftest import make_docs


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc_id, source, text):
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    return digest("".join(map(value, (doc_id, source, None, None, text))))


def tree(nodes):
    """The root, and for each leaf the siblings on its way up as one text."""
    paths, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run = nodes[k // 16 * 16:k // 16 * 16 + 16]
            paths[i] += "".join(run[:k % 16] + run[k % 16 + 1:])
            at[i] = k // 16
        nodes = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(rows):
    """By (doc_id, leaf): subroot and digest of the path; and the root."""
    key = lambda s: (s is not None, (s or "").encode())
    by_source = {s: sorted((i, leaf(i, s, t)) for i, t, o in rows if o == s) for s in sorted({r[2] for r in rows}, key=key)}
    trees = [tree([x for _, x in leaves]) for leaves in by_source.values()]
    root, above = tree([r for r, _ in trees])
    out = {}
    for leaves, (subroot, paths), up in zip(by_source.values(), trees, above):
        out |= {pair: (subroot, digest(path + up)) for pair, path in zip(leaves, paths)}
    return out, root


@pytest.fixture(scope="module")
def rows():
    # Made-up sources: several blocks, a lone document, none at all, and names that only bytes put in order.
    some = [(7 * i, f"Text {i}", "big") for i in range(9000)] + [(100_000 + i, "é" * (i % 5), "\U0001f600") for i in range(17)]
    return some + [(200_000, None, "￮"), (200_001, "", None), (200_002, "x", None), (200_003, "x", "")]


@pytest.mark.parametrize("n_leaves", [1, 2, 16, 17, 256, 257, 4096])
def test_addresses_fill_a_block_without_gaps(n_leaves):
    rows = merkle._height(n_leaves)
    assert merkle.FAN ** (rows - 1) >= n_leaves
    places = np.concatenate([merkle.address(rows, d, np.arange(merkle.FAN**d)) for d in range(rows)])
    assert sorted(places.tolist()) == list(range(merkle.size(rows)))


def test_unchanged_rows_lead_to_the_root(spark, rows):
    docs = make_docs(spark, rows).repartition(6)
    want, root = expected(rows)
    got = merkle.check(docs, merkle.build(docs)).withColumn("path", merkle.path_digest(F.col("path"))).collect()
    assert {(r.doc_id, r.leaf): (r.subroot, r.path) for r in got} == want and len(got) == len(rows)
    assert all(r.root == r.folded_root == root and r.verified for r in got)


def test_changed_and_unknown_rows_are_found(spark, rows):
    manifest = merkle.build(make_docs(spark, rows))
    now = [(i, "changed" if i % 35 == 0 else t, s) for i, t, s in rows] + [(300_000, "new", "big"), (0, "moved", "other")]
    got = merkle.check(make_docs(spark, now), manifest).collect()
    assert len(got) == len(now)
    for r in got:
        known = r.doc_id != 300_000 and r.leaf is not None
        assert r.verified == (known and r.doc_id % 35 != 0) and (r.root is None) == (r.leaf is None) == (r.folded_root is None)
    assert sum(r.leaf is None for r in got) == 2


def test_repeated_rows_and_ids(spark):
    rows = [(1, "a", "s")] * 40 + [(1, "b", "s"), (1, None, "t"), (2, "a", "s")]
    docs = make_docs(spark, rows)
    got = merkle.check(docs, merkle.build(docs)).collect()
    assert len(got) == len(rows) and all(r.verified for r in got)


def test_empty_tables(spark, no_docs):
    manifest = merkle.build(no_docs)
    assert manifest.root is None and merkle.check(no_docs, manifest).count() == 0
    assert [r.verified for r in merkle.check(make_docs(spark, [(1, "a")]), manifest).collect()] == [False]
