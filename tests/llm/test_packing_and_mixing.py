"""Packing round trip and the source mix's promises."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from leakproof.llm import mixing, packing
from leakproof.llm.queries import ranks_path
from tests.llm.conftest import make_docs


def test_pieces_put_together_are_the_tokenised_documents(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = sorted(tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for _, t in texts)
    pieces = sorted(packing.pack(docs, ranks_path(), length=64).collect(), key=lambda p: (p.sequence_id, p.offset))
    end, got = 0, []
    for p in pieces:
        assert p.sequence_id * 64 + p.offset == end and p.offset + p.length <= 64
        end += p.length
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        if p.start == 0:
            got.append([])
        assert len(got[-1]) == p.start
        got[-1] += ids
        assert p.start + p.length <= p.doc_tokens
    assert sorted(got) == want


def test_copies_in_a_row_are_encoded_once_and_packed_each(monkeypatch):
    from types import SimpleNamespace

    import pyarrow as pa

    encoded = []

    class Counting(packing.ByteTokenizer):
        def encode(self, text):
            encoded.append(text)
            return super().encode(text)

    monkeypatch.setattr(packing, "ByteTokenizer", Counting)
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    rows = pa.record_batch([pa.array([1, 1, 2, 3]), pa.array(["one two", "one two", None, "one two"])], names=["doc_id", "text"])
    with open(ranks_path(), "rb") as f:
        out = list(packing._tokenise(iter([rows]), f.read(), 1))[0].to_pydict()
    assert encoded == ["one two", "", "one two"]
    assert out["doc_id"] == [1, 1, 2, 3] and out["doc_tokens"] == [3, 3, 1, 3] and out["at"] == [0, 3, 6, 7]
    assert out["ids"][0] == out["ids"][1] == out["ids"][3]


@pytest.mark.parametrize("n_words, size", [(70, 128), (3, 4)])
def test_last_sequence_is_padded_unless_a_power_of_two(spark, n_words, size):
    docs = make_docs(spark, [(1, " ".join(["the"] * n_words))])
    rows = packing.sequences(packing.pack(docs, ranks_path(), length=128), length=128, pad_id=9).collect()
    ids = np.frombuffer(rows[0].ids, "<u4")
    assert len(rows) == 1 and len(ids) == size and (ids[rows[0].n_tokens:] == 9).all() and rows[0].n_tokens == n_words + 1


def size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def shared_out(sizes, share=1.5):
    """Targets by handing what full sources leave to the others, again and again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full = {}
    while True:
        rest = [s for s in names if s not in full]
        left = share * sum(sizes.values()) - sum(full.values())
        target = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = {s: 2 * sizes[s] for s in rest if target[s] > 2 * sizes[s]}
        if not over:
            return target | full
        full |= over


@pytest.fixture(scope="module")
def sources(spark):
    # Made-up sources: one holds most rows, one a single document, one has no name, one no words.
    rows = [(i, "w " * (i % 90), "big") for i in range(3000)] + [(5000 + 3 * i + j, "w " * 40, s) for i in range(300) for j, s in enumerate(("é", "a", None))]
    return make_docs(spark, rows + [(9000, "w " * 2000, "single"), (9001, None, "none"), (9002, " ", "none")])


def test_sources_come_near_their_targets(sources):
    sizes = defaultdict(int)
    for r in sources.collect():
        sizes[r.source] += size(r.text)
    want, taken = shared_out(sizes), defaultdict(int)
    rows = mixing.mix(sources).select("row.source", "doc_id", "size", "source_size", "target", "taken").collect()
    assert len(rows) == sources.count()
    for r in rows:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source] and 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    for s in want:
        assert abs(taken[s] - want[s]) <= mixing.BLOCK_WORDS * 2


def test_tiny_sources_keep_their_share(spark):
    # Made-up hosts with one short page each, beside a large one.
    rows = [(i, "w " * (1 + i % 40), f"host{i:03}") for i in range(300)] + [(1000 + i, "w " * 50, "large") for i in range(400)]
    want = shared_out({s: sum(size(t) for _, t, o in rows if o == s) for s in {r[2] for r in rows}})
    taken = defaultdict(int)
    for r in mixing.mix(make_docs(spark, rows)).select("row.source", "taken").collect():
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)


def test_mix_is_reproducible_and_its_texts_have_the_words_taken(sources):
    plan = lambda df: sorted((r.doc_id, r.taken) for r in mixing.mix(df).select("doc_id", "taken").collect())
    assert plan(sources) == plan(sources.repartition(7))
    mixed = mixing.mixed(sources)
    assert mixed.columns == sources.columns
    words = defaultdict(int)
    for r in mixed.collect():
        words[r.doc_id] += size(r.text)
    assert {i: n for i, n in plan(sources) if n} == dict(words)


def test_mix_of_rows_without_an_id_or_with_a_repeated_one(spark):
    rows = [(None if i % 2 else 7, f"{'w ' * 400}{i}", "s") for i in range(600)]
    runs = [mixing.mixed(make_docs(spark, some).repartition(n), weights=(1,), share=0.5) for some, n in ((rows, 3), (rows[::-1], 5))]
    first, second = (sorted(r["text"] for r in run.collect()) for run in runs)
    assert first == second and sum(size(t) for t in first) == pytest.approx(600 * 401 / 2, rel=0.01)


def test_apportionment_gives_the_highest_quotients(spark):
    claims = [("x", i, c) for i, c in enumerate([5300, 2400, 2300, 1, 0])] + [("y", i, c) for i, c in enumerate([10, 10, 10])]
    seats = {"x": 37, "y": 4}
    df = spark.createDataFrame([(g, i, float(c), seats[g]) for g, i, c in claims], "g string, i int, claim double, seats bigint")
    got = {(r.g, r.i): r.quota for r in mixing.apportion(df, ["g"], "claim", "seats", ["i"]).collect()}
    want = defaultdict(int)
    for g, n in seats.items():
        for _ in range(n):
            best = max(((c / (2 * want[g, i] + 1), -i) for h, i, c in claims if h == g))
            want[g, -best[1]] += 1
    assert got == {(g, i): want[g, i] for g, i, _ in claims}


def test_empty_tables(no_docs):
    assert packing.pack(no_docs, ranks_path()).count() == 0
    assert mixing.mix(no_docs).count() == 0 and mixing.mixed(no_docs).count() == 0


def test_very_long_white_space_has_the_tokenizers_ids(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    long = 2_000_000
    texts = [" " * long + "a", "x" + "\n" * long, "a \n" + "\u3000" * 150_000 + "\n" * 150_000 + "b" + " " * 150_000 + "'s\x1f", " " * 150_000]
    rows = packing.pack(make_docs(spark, list(enumerate(texts))), ranks_path(), length=1 << 23).orderBy("doc_id", "start").collect()
    got = [np.concatenate([np.frombuffer(r.ids, "<u4") for r in rows if r.doc_id == i]).tolist() for i in range(len(texts))]
    assert got == [tokenizer.encode(t, add_special_tokens=False).ids + [1] for t in texts]
