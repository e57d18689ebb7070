"""Token alignment against a plain count of all links."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from leakproof.llm import alignment
from leakproof.llm.queries import pieces_path, ranks_path
from tests.llm.conftest import make_docs


def byte_of():
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@pytest.fixture(scope="module")
def sides():
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b, code = sentencepiece.SentencePieceProcessor(model_file=pieces_path()), byte_of()

    def both(text):
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        bytes_a = [bytes(code[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b.id_to_piece(i)) for i in ids_b)]
        return list(zip(ids_a, bytes_a)), list(zip(ids_b, bytes_b))

    return both


def expected(texts, both):
    groups = []
    for text in texts:
        a, b = both(text) if text else ([], [])
        whole = (" " + (text or "")).encode()
        if b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            a, b = [], []
        out, at_a, at_b, left, right = [], 0, 0, [], []
        a, b = a[::-1], b[::-1]
        while a or b:
            if at_a <= at_b:
                i, x = a.pop()
                at_a += len(x)
                left.append(i)
            else:
                i, x = b.pop()
                at_b += len(x)
                right.append(i)
            if at_a == at_b:
                out.append((left, right))
                left, right = [], []
        groups.append(out)
    links = [Counter((i, j) for left, right in g for i in left for j in right) for g in groups]
    count = Counter(pair for c in links for pair in c)
    best = defaultdict(int)
    for (i, _), n in count.items():
        best[i] = max(best[i], n)
    join = lambda ids: ",".join(map(str, ids))
    return [(sum(len(x) for x, _ in g), sum(len(x) for _, x in g), len(g), sum(c.values()), sum(n for p, n in c.items() if count[p] == best[p[0]]),
             sum(n * count[p] for p, n in c.items()), hashlib.sha256(";".join(f"{join(x)}|{join(y)}" for x, y in g).encode()).hexdigest() if g else "")
            for g, c in zip(groups, links)]


@pytest.mark.parametrize("small", [False, True])
def test_figures_are_those_of_all_links(spark, texts, sides, monkeypatch, small):
    if small:  # many runs, several rounds of merging
        for name, value in (("RUN_LINKS", 300), ("FAN_IN", 3), ("CHUNK_RUNS", 2), ("_SLICE_CHARS", 700), ("_LINKS", 1 << 10)):
            monkeypatch.setattr(alignment, name, value)
    more = ["<|endoftext|> </s><s>", "a▁b", " lead  and trail ", "\t\n\n x", "日本語のテキスト。naïve ﬁ", "\U0001f469‍\U0001f680" * 300, "ab" * 5000, "\x00\x1f", "กำ" * 40]
    rows = [(i, t) for i, t in texts if len(t or "") < 20_000] + list(enumerate(more, 2000)) + [(2000, more[0])]
    got = alignment.align(make_docs(spark, rows).repartition(3), ranks_path(), pieces_path()).collect()
    names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert sorted((r.doc_id, *(r[n] for n in names)) for r in got) == sorted((i, *x) for (i, _), x in zip(rows, expected([t for _, t in rows], sides)))


def test_numbers_survive_packing():
    for values in ([], [0], [1, 2**40, 255, 256], list(range(1000))):
        assert alignment._unpacked(alignment._packed(np.array(values, np.int64))).tolist() == values


def test_tables_without_tokens(spark, no_docs):
    assert alignment.align(no_docs, ranks_path(), pieces_path()).count() == 0
    rows = alignment.align(make_docs(spark, [(1, None), (2, "")]), ranks_path(), pieces_path()).collect()
    assert sorted((r.doc_id, r.n_a, r.n_links, r.count_sum, r.groups_sha256) for r in rows) == [(1, 0, 0, 0, ""), (2, 0, 0, 0, "")]
