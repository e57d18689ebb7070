"""Rows packed for fits that go over them again and again.

Tasks pack the feature vectors into blocks, which hold only the entries that differ from a vector shared by the
block's rows.  So centred TF-IDF features take no more room than plain ones.  The blocks are kept by the executors,
and each pass is a short job that moves one sum per task.  A table of a few megabytes is fitted within one task.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1024
ONE_TASK_BYTES = 4 << 20    # blocks that are fitted within one task; with more, each task takes that much at least
MOST_BYTES = 64 << 20       # of one task's blocks


class Block:
    """A matrix of few entries besides ``base``, a row that is added to all others."""

    def __init__(self, rows: int, base: np.ndarray, row: np.ndarray, col: np.ndarray, value: np.ndarray) -> None:
        self.rows, self.base, self.row, self.col, self.value = rows, base, row, col, value

    def __matmul__(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * w[self.col], self.rows) + self.base @ w

    @property
    def T(self) -> Turned:
        return Turned(self)

    def __array__(self, dtype=None, copy=None) -> np.ndarray:
        full = np.tile(self.base, (self.rows, 1))
        full[self.row, self.col] += self.value
        return full


class Turned:
    """A block's transpose."""

    def __init__(self, block: Block) -> None:
        self.block = block

    def __matmul__(self, d: np.ndarray) -> np.ndarray:
        b = self.block
        return np.bincount(b.col, b.value * d[b.row], len(b.base)) + b.base * d.sum()


def _matrix(vectors: pa.StructArray) -> Block | np.ndarray:
    """Spark's vectors as a matrix, which is a numpy array if most entries differ from row to row."""
    kind, size, indices, values = vectors.flatten()
    dense, n = kind.to_numpy() == 1, len(vectors)
    filled = values.value_lengths().to_numpy()
    p = int(filled[dense][0] if dense.any() else size[0].as_py())
    value, row = values.flatten().to_numpy(), np.repeat(np.arange(n, dtype=np.int32), filled)
    col = np.empty(len(value), np.int32)
    col[dense[row]] = np.tile(np.arange(p, dtype=np.int32), int(dense.sum()))
    col[~dense[row]] = indices.flatten().to_numpy()
    base = np.zeros(p)
    if dense.any():
        full = np.zeros((n, p))
        full[row, col] = value
        base = np.partition(full, n // 2, axis=0)[n // 2]
        row, col = (x.astype(np.int32) for x in np.nonzero(full != base))
        value = full[row, col] - base[col]
    block = Block(n, base, row, col, value)
    return np.asarray(block) if 4 * len(value) > n * p else block


def matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Block | np.ndarray, np.ndarray]]:
    """Features and targets of up to ``BLOCK_ROWS`` rows at a time, from batches of a vector and a number."""
    for batch in batches:
        for i in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(i, BLOCK_ROWS)
            yield _matrix(part.column(0)), part.column(1).to_numpy(zero_copy_only=False)


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pair in matrices(batches):
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(pair)], pa.binary())], names=["block"])


def _summed(blocks: Iterable[bytes], term: Callable, arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Gradient and loss, one after the other, over some blocks."""
    total = np.zeros(len(arrays[-1]) + 1)
    for block in blocks:
        X, y = pickle.loads(block)
        loss, gradient = term(X, y, *arrays)
        total += np.append(gradient, loss)
    return total


def over_rows(train: DataFrame, features: str, label: str, terms: Sequence[Callable], solve: Callable):
    """What ``solve(total)`` returns, where ``total(i, *arrays)`` is a pass over all rows.

    A pass adds up the loss and gradient that ``terms[i](X, y, *arrays)`` gives for blocks of rows; the
    gradient is as long as the last array.
    """
    from leakproof.models import linalg

    packed = train.select(F.col(features).alias("x"), F.col(label).cast("double").alias("y")).mapInArrow(_pack, "block binary") \
        .rdd.map(lambda row: bytes(row[0])).persist(StorageLevel.MEMORY_AND_DISK)
    size = packed.map(len).sum()
    cores = train.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, min(cores, math.ceil(size / ONE_TASK_BYTES)), math.ceil(size / MOST_BYTES))
    trace = linalg.notes().trace

    if tasks == 1:
        def run(blocks: Iterable[bytes]) -> Iterator[tuple]:
            held, notes = list(blocks), linalg.new_notes(trace)

            def total(number: int, *arrays: np.ndarray) -> tuple[float, np.ndarray]:
                added = _summed(held, terms[number], arrays)
                return float(added[-1]), added[:-1]

            yield solve(total), notes

        result, notes = packed.coalesce(1).mapPartitions(run).collect()[0]
        packed.unpersist()
        for warning in notes.warnings:
            linalg.not_converged(warning)
        linalg.iterated(notes.losses, notes.n_iter)
        return result

    dealt = packed.repartition(tasks).persist(StorageLevel.MEMORY_AND_DISK)

    def total(number: int, *arrays: np.ndarray) -> tuple[float, np.ndarray]:
        term = terms[number]
        added = dealt.mapPartitions(lambda blocks: [_summed(blocks, term, arrays)]).reduce(np.add)
        return float(added[-1]), added[:-1]

    try:
        dealt.count()
        packed.unpersist()
        return solve(total)
    finally:
        dealt.unpersist()
