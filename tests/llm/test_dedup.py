"""Exact and near deduplication and repeated passages against brute force."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa

import corpus_pipeline
from leakproof.llm import components, exact_dedup, near_dedup, repeats
from tests.llm.conftest import SPACES, make_docs


def bare(text):
    return (text or "").translate({ord(c): None for c in SPACES})


def test_exact_duplicates_match_brute_force(docs, texts):
    groups = defaultdict(list)
    for i, text in texts:
        groups[bare(text)].append((-len(text or ""), i))
    want = sorted((i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g)
    for counters in (2, 1024):     # few counters leave most digests to the ordinary shuffle
        assert sorted(map(tuple, exact_dedup.exact_duplicates(docs, counters).collect())) == want


def test_dropping_copies_keeps_all_columns_and_one_row_each(docs, texts):
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(bare(r.text) for r in left.collect()) == sorted({bare(t) for _, t in texts})


def test_a_text_that_most_rows_hold_is_judged_by_its_longest_original(spark):
    rows = [(i, "a b") for i in range(500)] + [(700, "a  b"), (600, "a  b"), (600, "a  b"), (None, "a  b")]
    docs = make_docs(spark, rows)
    assert {(r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(docs).collect()} == {(600, 504)}
    assert [r.doc_id for r in exact_dedup.drop_exact_duplicates(docs).collect()] == [600]


def test_misra_gries_counts_are_never_too_high_and_close():
    values = ["hot"] * 400 + [str(i % 300) for i in range(600)]
    batches = [pa.RecordBatch.from_pydict({"d": values[i::7]}) for i in range(7)]
    out = next(exact_dedup.misra_gries(iter(batches), 10)).to_pydict()
    found = dict(zip(out["text_sha256"], out["found"]))
    assert len(found) <= 10 and 400 - 1000 / 11 <= found["hot"] <= 400 and sum(out["rows"]) == 1000


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_groups(texts, similarity=85):
    """Groups by comparing all pairs; rows of one id are one document."""
    sets = [(i, shingles(t)) for i, t in texts]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= similarity * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return sorted((i, len(s), find(i), find(i) == i) for i, s in sets)


def test_near_duplicates_match_all_pairs(docs, texts):
    want = near_groups(texts)
    assert len({w[2] for w in want}) < len(want)
    assert sorted(map(tuple, near_dedup.near_duplicates(docs).collect())) == want


def test_the_corpus_drops_near_copies_from_80_percent_up(spark):
    # Made-up texts of 100 words. Two changed words leave 86 of 106 runs in common, three leave 81 of 111.
    rows = []
    for i in range(0, 60, 3):
        words = [f"w{i}x{n}" for n in range(100)]
        two = [*words[:30], "new", *words[31:60], "new", *words[61:]]
        three = ["other" if n in (20, 50, 80) else w for n, w in enumerate(words)]
        rows += [(i, " ".join(words)), (i + 1, " ".join(two)), (i + 2, " ".join(three))]
    docs = make_docs(spark, rows)
    want = near_groups(rows, 80)
    assert {w[0] % 3 for w in want if w[3]} == {0, 2} and all(w[3] for w in near_groups(rows, 85))
    assert sorted(map(tuple, near_dedup.near_duplicates(docs, similarity=80).collect())) == want
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(r.doc_id for r in left.collect()) == [w[0] for w in want if w[3]]


def test_few_pairs_at_the_limit_miss_every_bucket():
    for similarity in (50, 80, 85, 100):
        assert (1 - (similarity / 100) ** near_dedup.ROWS) ** near_dedup.n_bands(similarity) <= near_dedup.MISSED


def test_clusters_cut_into_blocks_lose_no_link(docs, texts):
    assert sorted(map(tuple, near_dedup.near_duplicates(docs, cluster_shingles=200).collect())) == near_groups(texts)


def test_rows_without_id_stand_alone(spark):
    docs = make_docs(spark, [(None, "a b c d e f"), (3, "a b c d e f"), (7, "A b c d e f"), (None, None)])
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()), key=str)
    assert got == [(3, 3, True), (7, 3, False), (None, None, True), (None, None, True)]
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == 3


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(300, 340)] + [(7, 7)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**{i: 100 for i in range(101, 161)}, **{i: 300 for i in range(301, 340)}, 500: 300}


def without_repeats(texts, window=20):
    rows = defaultdict(list)
    for i, text in texts:
        rows[i].append((text or "").encode().split())
    seen, out = set(), []
    for i in sorted(rows):
        own = set()
        for words in rows[i]:
            gone, here = np.zeros(len(words), bool), set()
            for a in range(len(words) - window + 1):
                run = tuple(words[a:a + window])
                if run in seen or run in here:
                    gone[a:a + window] = True
                here.add(run)
            own |= here
            out.append((i, b" ".join(w for w, g in zip(words, gone) if not g).decode(), len(words), int(gone.sum())))
        seen |= own
    return sorted(out)


def test_repeated_passages_match_brute_force(docs, texts):
    want = without_repeats(texts)
    assert sum(w[3] for w in want) > 0
    # With so few cells that nearly every window is taken for repeated, the result is the same.
    for cells in (1 << 10, repeats.CELLS):
        assert sorted(map(tuple, repeats.remove_repeats(docs, cells).collect())) == want


def test_passages_of_rows_without_an_id(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    rows = [(None, f"{passage} own{i}") for i in range(200)] + [(None, passage)] * 3 + [(None, None)]
    got = repeats.remove_repeats(make_docs(spark, rows), cells=1 << 20).collect()
    # The passage stays once, in whichever row comes first.
    assert len(got) == len(rows) and sorted(r["n_removed"] for r in got) == [0, 0] + [30] * 202
    again = repeats.remove_repeats(make_docs(spark, rows[::-1]).repartition(7), cells=1 << 20).collect()
    assert sorted(r["text"] for r in got) == sorted(r["text"] for r in again)


def test_empty_tables(no_docs):
    assert exact_dedup.exact_duplicates(no_docs).count() == 0
    assert exact_dedup.drop_exact_duplicates(no_docs).count() == 0
    assert near_dedup.near_duplicates(no_docs).count() == 0
    assert near_dedup.drop_near_duplicates(no_docs).count() == 0
    assert repeats.remove_repeats(no_docs).count() == 0
