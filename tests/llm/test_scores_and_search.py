"""Held-out accuracy of the classifiers, recall of the search, URL rules and the chat round trip."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from leakproof.llm import chat, neighbours, quality, toxicity, url_rules
from tests.llm.conftest import make_docs


@pytest.fixture(scope="module")
def judged(spark):
    """Made-up texts: toxic ones hold an invented insult or a form of it, poor ones are shouted or repeat words."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice(["ka", "lo", "mi", "ter", "an"]) for _ in range(3)) for _ in range(300)]
    rows, labels = [], []
    for i in range(1200):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(5, 60))]
        toxic, good = int(i % 6 == 0), int(i % 5 != 0)
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["Blorgh!", "snarf" + rng.choice(["ling", "ed", "ish"])])
        if not good:
            words = [w.upper() + "!!" for w in words] if i % 2 else [w for w in words for _ in range(4)]
        rows.append((i, " ".join(words)))
        labels.append((i, good, toxic, "x"))
    rows += [(2000, None), (2001, ""), (2002, " \n"), (None, "Blorgh!"), (2003, "kalomi " * 50_000)]
    return make_docs(spark, rows).repartition(3), spark.createDataFrame(labels + [(3000, None, None, "x")], "doc_id bigint, quality int, toxic int, text string")


@pytest.mark.parametrize("run, label", [(toxicity.toxicity_scores, 2), (quality.quality_scores, 1)])
def test_held_out_rows_are_scored_right(judged, run, label):
    docs, labels = judged
    truth = {r[0]: r[label] for r in labels.collect()}
    rows = run(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows if r.doc_id is not None)
    right = [r.predicted == truth[r.doc_id] for r in rows if r.held_out and truth.get(r.doc_id) is not None]
    assert len(right) > 150 and np.mean(right) > 0.97


def test_dropping_toxic_rows_agrees_with_the_scores(judged):
    docs, labels = judged
    left = toxicity.drop_toxic(docs, labels)
    assert left.columns == docs.columns
    clean = [r.doc_id for r in toxicity.toxicity_scores(docs, labels).collect() if not r.predicted]
    assert sorted(r.doc_id for r in left.collect()) == sorted(clean)


def test_without_labels_or_rows(judged, no_docs):
    docs, labels = judged
    none = labels.limit(0)
    assert {r.predicted for r in toxicity.toxicity_scores(docs, none).collect()} == {0}
    assert len({r.score for r in quality.quality_scores(docs, none).collect()}) == 1
    assert toxicity.toxicity_scores(no_docs, labels).count() == 0 and quality.quality_scores(no_docs, labels).count() == 0


def test_correlated_voters_count_once():
    rng = np.random.default_rng(2)
    truth = rng.random(4000) < 0.3
    vote = lambda accuracy: np.where(rng.random(4000) < accuracy, truth, ~truth)
    poor = vote(0.7)
    votes = np.column_stack([vote(0.9), vote(0.9), *[poor] * 6]).astype(float)
    found = toxicity.label_model(votes, truth.astype(int))
    assert ((found > 0.5) == truth).mean() > 0.95


def brute(vectors, k):
    ids, x = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors], float)
    for q in np.flatnonzero(ids % 100 == 0):
        far = np.sqrt(((x - x[q]) ** 2).sum(1))
        others = np.flatnonzero(ids != ids[q])
        best = others[np.lexsort((ids[others], far[others]))[:k]]
        yield from ((int(ids[q]), n + 1, int(ids[b]), far[b]) for n, b in enumerate(best))


def test_small_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(3)
    good = [(i, rng.normal(size=4).round(1).tolist()) for i in range(1, 900)] + [(1000 + i, [1.0, 2.0, 3.0, 4.0]) for i in range(301)]
    odd = [(2000, None), (2100, [0.0] * 4), (2200, [1.0, None, 1.0, 1.0]), (2300, [float("nan")] * 4), (2400, [float("inf"), 1.0, 1.0, 1.0]), (None, [1.0] * 4), (2500, [1.0, 2.0])]
    df = spark.createDataFrame([(i, v, 0) for i, v in good + odd], "vec_id bigint, embedding array<double>, score int")
    got = sorted(map(tuple, neighbours.nearest(df, df.vec_id % 100 == 0).collect()))
    assert got == [(a, b, c, pytest.approx(d)) for a, b, c, d in sorted(brute(good, 10))]
    few = neighbours.nearest(df.filter("vec_id in (100, 101, 102)"), df.vec_id % 100 == 0).collect()
    assert len(few) == 2 and neighbours.nearest(df.limit(0), df.vec_id % 100 == 0).count() == 0


def test_repeated_rows_take_no_neighbours_place(spark):
    rng = np.random.default_rng(6)
    vectors = [(i, rng.normal(size=4).tolist()) for i in range(1, 150)] + [(200 + i, [1.0, 2.0, 3.0, 4.0]) for i in range(30)]
    rows = vectors + [v for v in vectors if v[0] in (100, 101, 200, 201)] * 20
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = sorted(map(tuple, neighbours.nearest(df, df.vec_id % 100 == 0).collect()))
    assert got == [(a, b, c, pytest.approx(d)) for a, b, c, d in sorted(brute(vectors, 10))]


def test_recall_of_the_forest_is_measured_on_random_directions(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(12_000, 32)))]
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in neighbours.nearest(df, df.vec_id % 100 == 0).collect()}
    want = {(a, c) for a, _, c, _ in brute(vectors, 10)}
    assert len(got & want) / len(want) >= 0.9


def test_longest_fitting_rule_decides(spark):
    rules = [("allow", "org/"), ("block", "a.org/x"), ("allow", "a.org/x/y"), ("block", "a.org/x/y"), ("block", "com/")]
    want = {
        "http://A.ORG/x1?q#f": ("a.org", "/x1", "a.org/x", "block"), "https://b.a.org/x/y/z": ("b.a.org", "/x/y/z", "a.org/x/y", "block"),
        "ftp://ba.org/x": ("ba.org", "/x", "org/", "allow"), "http://a.org": ("a.org", "", None, "allow"), "http://a.org?/x": ("a.org", "", None, "allow"),
        "a.org/x": ("", "", None, "allow"), None: ("", "", None, "allow"), "x://com/://org/": ("com", "/://org/", "com/", "block"), "http://É.com/": ("É.com", "/", "com/", "block"),
    }
    pages = spark.createDataFrame([(i, u, "h", 1) for i, u in enumerate(want)], "page_id bigint, url string, host string, rule int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(want.values()))
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_equal_digests_are_told_apart_by_their_strings(monkeypatch, tmp_path):
    monkeypatch.setattr(url_rules.xxhash, "xxh64_intdigest", lambda s: 7)
    (tmp_path / "i").write_bytes(url_rules.build_index([("block", "a/"), ("allow", "b/"), ("block", "c/")]))
    index = url_rules.RuleIndex(str(tmp_path / "i"))
    assert [index.string(r) if r >= 0 else None for r in index.find([b"b/", b"c/", b"d/"])] == [b"b/", b"c/", None]


def test_conversations_are_read_back_and_only_assistants_are_learned(spark):
    # Made-up turns that try to forge the template's marks.
    rng = random.Random(8)
    part = ["#", "###", "### Assistant: ", "<", "</turn>", " </turn>\n", "\\", "\\h", "b", "l", "c", ":", " ", "é"]
    rows = [(i, t, rng.choice(["user", "assistant", "system", "to:ol#", None]), "".join(rng.choices(part, k=rng.randrange(9))) or None, 1) for i in range(150) for t in range(4)]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, formatted int").repartition(3)
    done = chat.format_conversations(df)
    for r in done.select("conv_id", "formatted", "segments", chat.read_turns(done.formatted).alias("turns"), chat.learned_text(done.segments).alias("learned")).collect():
        own = [(role or "", text or "") for i, _, role, text, _ in rows if i == r.conv_id]
        assert [tuple(t) for t in r.turns] == own
        assert r.learned == "".join(text for role, text in own if role == "assistant")
        assert r.formatted == "".join(s.text for s in r.segments)
    assert chat.format_conversations(df.limit(0)).count() == 0


@pytest.mark.parametrize("roles, wrong", [("sua", None), ("ua", None), ("uaua", None), ("au", 1), ("uua", 2), ("usa", 2), ("u", 2), ("ux", 2)])
def test_first_turn_out_of_order(spark, roles, wrong):
    names = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}
    df = spark.createDataFrame([(1, i, names[r], "t") for i, r in enumerate(roles)], "conv_id bigint, turn bigint, role string, text string")
    assert chat.format_conversations(df).first().wrong_turn == wrong
