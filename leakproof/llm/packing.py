"""Packs documents into fixed-length token sequences by concatenating and cutting.

All documents form one long stream of token ids, and sequence ``i`` is simply its ``i``-th window.
Where a document lies in the stream is a prefix sum in two passes: each task numbers the tokens it
has made itself, then the tasks' totals, one row each, are summed up and shift every document to
its place.  Documents that cross a window's edge are cut there into pieces; nothing else is, and
only the last sequence can be short.

Defined results: a null or empty text is a document of the end token alone; rows that repeat an id
are separate documents; a table without rows has no pieces.  Texts of any length are cut as often
as needed.  Strings that look like special tokens are ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leakproof.llm.storage import written
from leakproof.llm.tokens import ByteTokenizer


def _tokenise(batches: Iterator[pa.RecordBatch], ranks: bytes, end_id: int) -> Iterator[pa.RecordBatch]:
    tokenizer, part, at = ByteTokenizer(ranks), TaskContext.get().partitionId(), 0
    dtype = np.uint16 if tokenizer.n_vocab <= 65536 else np.uint32
    for batch in batches:
        # A few hundred texts at a time, so that ids of long documents don't pile up.
        for i in range(0, batch.num_rows, 256):
            rows = batch.slice(i, 256)
            # A mix of sources holds the copies of a document one after the other; they are encoded once.
            ids = []
            for text, copies in groupby(text or "" for text in rows.column(1).to_pylist()):
                ids += [np.append(tokenizer.encode(text), end_id).astype(dtype)] * len(list(copies))
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(sizes),
                 pa.array(np.full(len(ids), part, np.int32)), pa.array(at + np.cumsum(sizes) - sizes)],
                names=["doc_id", "ids", "doc_tokens", "part", "at"])
            at += int(sizes.sum())


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 256):
            doc, start, size, total, sequence, offset, ids = ([] for _ in range(7))
            for row in batch.slice(i, 256).to_pylist():
                n, at = row["doc_tokens"], row["at"]
                tokens = np.frombuffer(row["ids"], f"<u{len(row['ids']) // n}").astype("<u4").tobytes()
                edges = [0, *range(length - at % length, n, length), n]
                for a, b in zip(edges, edges[1:]):
                    doc.append(row["doc_id"])
                    start.append(a)
                    size.append(b - a)
                    total.append(n)
                    sequence.append((at + a) // length)
                    offset.append((at + a) % length)
                    ids.append(tokens[4 * a:4 * b])
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, batch.schema.field("doc_id").type), *(pa.array(x, pa.int64()) for x in (start, size, total, sequence, offset)),
                 pa.array(ids, pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def pack(docs: DataFrame, ranks_path: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """The pieces of all sequences.

    ``ranks_path`` is a file of base64 tokens and their ranks, read once where the job is started.
    Each piece has its document's id, the number of that document's tokens before it (``start``)
    and in it (``length``), the document's total with its end token (``doc_tokens``), the sequence
    it belongs to, its ``offset`` there, and its token ids as little-endian 32-bit integers.
    """
    with open(ranks_path, "rb") as f:
        ranks = f.read()
    kind = docs.schema["doc_id"].dataType.simpleString()
    tokens = written(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _tokenise(batches, ranks, end_id),
        f"doc_id {kind}, ids binary, doc_tokens bigint, part int, at bigint"), "token-ids")
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("shift"))
    placed = tokens.join(F.broadcast(shifts), "part").select(
        "doc_id", "ids", "doc_tokens", (F.col("at") + F.col("shift")).alias("at"))
    return placed.mapInArrow(
        lambda batches: _cut(batches, length),
        f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary")


def sequences(pieces: DataFrame, length: int = 2048, pad_id: int = 0) -> DataFrame:
    """The sequences themselves: sequence_id, n_tokens, and ids padded to ``length``.

    A sequence whose number of tokens is a power of two stays as it is.
    """
    joined = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    padded = F.rpad(ids, F.lit(4 * length), F.lit(pad_id.to_bytes(4, "little")))
    return joined.select("sequence_id", "n_tokens", F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"))
