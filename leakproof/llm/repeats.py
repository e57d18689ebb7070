"""Removes passages that have already occurred earlier in the corpus.

A window is ``WINDOW`` consecutive words of one text.  Every word covered by a window whose words
also start earlier (in a smaller ``doc_id``, or further up in the same text) is removed, so the
first occurrence of each passage stays.

Most windows occur once and need no exact comparison.  A count-min sketch finds them: each window
is counted by its anchor, the run of ``ANCHOR`` words inside it with the smallest hash.  Equal
windows have equal anchors in the same place, so an anchor is seen at least as often as any of its
windows, while a text has only about one anchor per six words.  The tasks' sketches are merged on
the executors, and what is broadcast is one bit per cell, "seen more than once", whose size is fixed
by ``CELLS`` alone.  A second pass groups the windows that may repeat by 128 bits of their words'
hashes, exactly, and finds the first document of each.  A fuller sketch lets more windows through to
that step; it never loses one.

Defined results: a null text has no words; documents without an id come after all others, in an order
that their texts decide; rows that repeat an id count as one document, so neither loses words to the
other; an empty table gives an empty result.  Other columns are never looked at, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakproof.llm.ordering import placed
from leakproof.llm.words import Texts, Words, mix, runs, slices, whole_runs, words

WINDOW = 20
ANCHOR = 10
# Cells of each of the sketch's two rows: 16 MB a row as bits.  About 8 cells for each anchor keep nearly all
# windows that occur once out of the second pass; give larger corpora a larger ``cells``, as memory allows.
CELLS = 1 << 27
_PART = 1 << 20       # cells that one task merges
_BLOCK = 1 << 16      # cells whose numbers fit into two bytes
_FLUSH = 1 << 22      # anchors held before a task writes its sketch so far
_NO_ID = 1 << 62      # rows without an id are numbered from here


def _smallest(x: np.ndarray, n: int) -> np.ndarray:
    """The minimum of every ``n`` consecutive values."""
    width = 1
    while width * 2 <= n:
        x = np.minimum(x[:-width], x[width:])
        width *= 2
    return np.minimum(x[:len(x) - (n - width)], x[n - width:])


def _anchors(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first word of each window, its anchor's first word, and the hashes of all possible anchors."""
    inside = np.flatnonzero(whole_runs(found, WINDOW))
    if not len(inside):
        return inside, inside, np.empty(0, np.uint64)
    hashes = runs(found.hash, ANCHOR)
    place = np.uint64(2**32 - 1)
    # Of equal hashes the first wins, so that a window repeated a few words on has an anchor of its own.
    ranked = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
    return inside, (_smallest(ranked, WINDOW - ANCHOR + 1) & place).astype(np.int64)[inside], hashes


def _cells(hashes: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    most = np.uint64(cells - 1)
    return hashes & most, (hashes >> np.uint64(32)) & most


def _count(batches: Iterator[pa.RecordBatch], cells: int) -> Iterator[pa.RecordBatch]:
    """The task's sketch, as the cells it has touched: once, or twice for two anchors and more."""
    held: list[np.ndarray] = []

    def sketch() -> pa.RecordBatch:
        seen = np.concatenate(held) if held else np.empty(0, np.uint64)
        part, block, values = [], [], []
        for row, touched in enumerate(_cells(seen, cells)):
            touched = np.sort(touched)
            third = np.zeros(len(touched), bool)
            third[2:] = touched[2:] == touched[:-2]
            touched = touched[~third]
            blocks, first = np.unique(touched // np.uint64(_BLOCK), return_index=True)
            for b, cut in zip(blocks.tolist(), np.split((touched % np.uint64(_BLOCK)).astype("<u2"), first[1:])):
                part.append((row * cells + b * _BLOCK) // _PART)
                block.append((row * cells + b * _BLOCK) % _PART)
                values.append(cut.tobytes())
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(block, pa.int32()), pa.array(values, pa.binary())],
                                          names=["part", "block", "cells"])

    for batch in batches:
        for texts in slices(batch.column(0)):
            _, anchors, hashes = _anchors(words(texts))
            if len(anchors):
                held.append(hashes[anchors[np.append(True, anchors[1:] != anchors[:-1])]])
            if sum(map(len, held)) > _FLUSH:
                yield sketch()
    yield sketch()


def _merge(part: pd.DataFrame) -> pd.DataFrame:
    cells = np.concatenate([np.frombuffer(c, "<u2").astype(np.int64) + b for b, c in zip(part["block"], part["cells"])])
    counts = np.bincount(cells, minlength=_PART)
    return pd.DataFrame({"part": part["part"].iloc[:1], "repeated": [np.packbits(counts > 1, bitorder="little").tobytes()]})


def repeated_cells(docs: DataFrame, cells: int = CELLS) -> np.ndarray:
    """The merged sketch: for each cell of both rows a bit that says whether it was touched more than once."""
    sketches = docs.select("text").mapInArrow(lambda batches: _count(batches, cells), "part int, block int, cells binary")
    merged = sketches.groupBy("part").applyInPandas(_merge, "part int, repeated binary")
    bits = np.zeros(max(2 * cells, _PART) // 8, np.uint8)
    for part, repeated in merged.toLocalIterator():
        at = part * (_PART // 8)
        bits[at:at + _PART // 8] = np.frombuffer(repeated, np.uint8)[:len(bits) - at]
    return bits


def _maybe_repeated(found: Words, bits: np.ndarray, cells: int) -> np.ndarray:
    """The first word of each window that the sketch takes for repeated."""
    starts, anchors, hashes = _anchors(found)
    if not len(starts):
        return starts
    first, second = _cells(hashes[anchors], cells)
    second = second + np.uint64(cells)
    bit = lambda at: (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1)
    return starts[(bit(first) & bit(second)).astype(bool)]


def _windows(batches: Iterator[pa.RecordBatch], sketch: Broadcast, cells: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for texts in slices(batch.column(1)):
            found = words(texts)
            starts = _maybe_repeated(found, sketch.value, cells)
            if len(starts):
                owner = np.searchsorted(found.first, starts, "right") - 1 + texts.first
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs(found.hash, WINDOW)[starts].view(np.int64)),
                     pa.array(runs(mix(found.hash + np.uint64(1)), WINDOW)[starts].view(np.int64)), pa.array(ids[owner])],
                    names=["a", "b", "doc"])


def _cut_text(texts: Texts, found: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    start, end, owner = found.start[kept], found.end[kept], found.text_of()[kept]
    edge = np.zeros(len(texts.data) + 1, np.int8)
    edge[start] += 1
    edge[end] -= 1
    chosen = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    # White space follows every word but a text's last.
    gap = end[:-1][owner[1:] == owner[:-1]]
    chosen[gap] = True
    data = texts.data.copy()
    data[gap] = ord(" ")
    before = np.concatenate([[0], np.cumsum(chosen)])[texts.starts]
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(before.astype(np.int64)), pa.py_buffer(data[chosen])]).cast(pa.string())


def _remove(batches: Iterator[pa.RecordBatch], sketch: Broadcast, cells: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column("text")):
            rows = batch.slice(texts.first, len(texts))
            found = words(texts)
            gone = np.zeros(len(found.hash) + 1, np.int32)
            starts = _maybe_repeated(found, sketch.value, cells)
            if len(starts):
                owner = np.searchsorted(found.first, starts, "right") - 1
                seen = runs(found.hash, WINDOW)[starts] ^ mix(owner.astype(np.uint64))
                firsts = rows.column("firsts")
                sizes = firsts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                mine = firsts.flatten().to_numpy(zero_copy_only=False).view(np.uint64) ^ mix(np.repeat(np.arange(len(texts)), sizes).astype(np.uint64))
                windows, at = np.unique(seen, return_index=True)
                starts = np.delete(starts, at[np.isin(windows, mine)])
                gone[starts] += 1
                gone[starts + WINDOW] -= 1
            kept = np.cumsum(gone[:-1]) == 0
            count = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[found.first])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), _cut_text(texts, found, kept), pa.array(np.diff(found.first)), pa.array(count(~kept).astype(np.int64))],
                names=["doc_id", "text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, cells: int = CELLS) -> DataFrame:
    """doc_id, the text that is left with single spaces between its words, n_words and n_removed.

    ``cells`` is a power of two, at most 2**32.
    """
    # Rows of equal text may take each other's places, as their results are the same taken together.
    unknown = placed(docs.filter("doc_id is null").select("doc_id", "text", F.xxhash64("text").alias("order"), F.monotonically_increasing_id().alias("row")), "order", "row")
    docs = docs.filter("doc_id is not null").select("doc_id", "text", F.col("doc_id").cast("bigint").alias("doc")) \
        .unionByName(unknown.select("doc_id", "text", (F.col("place") + _NO_ID).alias("doc")))
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, cells))
    firsts = docs.select("doc", "text").mapInArrow(lambda batches: _windows(batches, sketch, cells), "a bigint, b bigint, doc bigint") \
        .groupBy("a", "b").agg(F.min("doc").alias("doc")) \
        .groupBy("doc").agg(F.collect_list("a").alias("firsts"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(firsts, "doc", "left").select("doc_id", "text", "firsts").mapInArrow(
        lambda batches: _remove(batches, sketch, cells), f"doc_id {kind}, text string, n_words bigint, n_removed bigint")
