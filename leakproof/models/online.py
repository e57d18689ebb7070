"""Linear models fitted by stochastic passes over the rows: SGD and passive-aggressive regression.

A pass works through mini-batches with numpy, on the features other than zero.
After each pass the tasks average their weights by rows (parameter mixing), and
all go on from the average.  Rows that fit the memory of a few tasks are read
once: a single job makes all passes, and its tasks exchange weights as a barrier
stage.  Larger tables, and those on clusters with dynamic allocation, which
barrier stages don't support, are streamed again in a job for each pass.
"""

from __future__ import annotations

import base64
import math

import numpy as np
import pandas as pd
from pyspark import BarrierTaskContext, TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakproof.models.linalg import LinearScorer, iterated, not_converged
from leakproof.session import cut_lineage

SEED = 42
BATCH = 16                # rows of a mini-batch
TASK_BYTES = 64 << 20     # rows that one task holds before it shares them with others
MAX_TASKS = 32            # that exchange weights, each with all others
PATIENCE = 5              # passes without a better loss before a fit ends


def _mini_batches(pdf: pd.DataFrame) -> list[tuple]:
    """Row numbers, feature numbers and values of all entries other than zero, and the targets, of each mini-batch."""
    X, y = np.vstack(pdf["__x"].to_numpy()), pdf["__y"].to_numpy()
    out = []
    for i in range(0, len(y), BATCH):
        part = X[i:i + BATCH]
        row, col = np.nonzero(part)
        out.append((row.astype(np.int32), col.astype(np.int32), part[row, col], y[i:i + BATCH].copy()))
    return out


def _one_pass(chunks, params: np.ndarray, step, steps: int, number: int) -> tuple[np.ndarray, int]:
    """Parameters after a pass from ``params``, the row count and the sum of losses as one array, and the steps so far.

    The parameters are multiplied by the row count, so that the arrays of all tasks can be added up.
    """
    w, b, p = params[:-1].copy(), params[-1], len(params) - 1
    order = np.random.default_rng(SEED + number)
    rows, loss = 0, 0.0
    with np.errstate(over="ignore", invalid="ignore"):
        for chunk in chunks:
            for i in order.permutation(len(chunk)):
                row, col, value, y = chunk[i]
                n, steps = len(y), steps + 1
                residual = y - b - np.bincount(row, value * w[col], n)
                losses, pull, shrink = step(residual, np.bincount(row, value * value, n) + 1.0, w, steps)
                w += np.bincount(col, value * pull[row], p) / n - shrink
                b += pull.mean()
                rows, loss = rows + n, loss + float(losses.sum())
        return np.concatenate([rows * w, [rows * b, rows, loss]]), steps


def _ended(losses: list[float], tol: float) -> bool:
    """Whether the last passes didn't improve on the best loss before them, or the weights grew beyond all bounds."""
    if losses and not math.isfinite(losses[-1]):
        return True
    return len(losses) > PATIENCE and min(losses[-PATIENCE:]) > min(losses[:-PATIENCE]) - tol


def _all_passes(data: DataFrame, tasks: int, p: int, step, max_passes: int, tol: float) -> tuple[np.ndarray, list[float]]:
    """All passes in one job of ``tasks`` tasks, which hold their rows."""
    def run(frames):
        chunks = [_mini_batches(pdf) for pdf in frames if len(pdf)]
        params, steps, losses = np.zeros(p + 1), 0, []
        while len(losses) < max_passes and not _ended(losses, tol):
            total, steps = _one_pass(chunks, params, step, steps, len(losses))
            if tasks > 1:
                told = BarrierTaskContext.get().allGather(base64.b64encode(np.append(total, steps).tobytes()).decode())
                every = np.array([np.frombuffer(base64.b64decode(t)) for t in told])
                total, steps = every[:, :-1].sum(0), int(every[:, -1].max())
            if total[-2] == 0:
                break
            params = total[:-2] / total[-2]
            losses.append(float(total[-1] / total[-2]))
        if TaskContext.get().partitionId() == 0:
            yield pd.DataFrame({"params": [params.tolist()], "losses": [losses]})

    # Sorted by hash, rows come in an order that neither their source nor a lost executor changes.
    spread = data.repartition(tasks).sortWithinPartitions(F.xxhash64("__x", "__y"))
    fitted = spread.mapInPandas(run, "params array<double>, losses array<double>", barrier=tasks > 1).collect()[0]
    return np.array(fitted["params"]), fitted["losses"]


def _pass_by_pass(data: DataFrame, p: int, step, max_passes: int, tol: float) -> tuple[np.ndarray, list[float]]:
    """A job for each pass, whose tasks hold one Arrow batch at a time."""
    data = cut_lineage(data.sortWithinPartitions(F.xxhash64("__x", "__y")))
    params, steps, losses = np.zeros(p + 1), 0, []
    while len(losses) < max_passes and not _ended(losses, tol):
        def run(frames, params=params, steps=steps, number=len(losses)):
            total, after = _one_pass((_mini_batches(pdf) for pdf in frames if len(pdf)), params, step, steps, number)
            yield pd.DataFrame({"total": [total.tolist()], "steps": [after]})

        total, steps = data.mapInPandas(run, "total array<double>, steps long") \
            .agg(Summarizer.sum(array_to_vector(F.col("total"))), F.max("steps")).first()
        total = total.toArray()
        if total[-2] == 0:
            break
        params = total[:-2] / total[-2]
        losses.append(float(total[-1] / total[-2]))
    return params, losses


def _fit(train: DataFrame, features: str, label: str, step, max_passes: int, tol: float) -> LinearScorer:
    """``step(residuals, squared norms, weights, number)`` gives the losses, each row's pull and what the weights shrink by."""
    filled = train.select(Summarizer.numNonZeros(F.col(features))).first()[0].toArray()
    data = train.select(vector_to_array(F.col(features)).alias("__x"), F.col(label).cast("double").alias("__y"))
    tasks = max(1, math.ceil(16 * filled.sum() / TASK_BYTES))
    spark = train.sparkSession
    # Barrier stages wait until all their tasks can start, so they take half of the cores at most.
    room = min(MAX_TASKS, spark.sparkContext.defaultParallelism // 2)
    if spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true":
        room = 1
    if tasks <= max(1, room):
        params, losses = _all_passes(data, tasks, len(filled), step, max_passes, tol)
    else:
        params, losses = _pass_by_pass(data, len(filled), step, max_passes, tol)
    if not np.all(np.isfinite(params)):
        raise FloatingPointError("weights diverged")
    if not _ended(losses, tol):
        not_converged(f"stopped after {max_passes} passes over the rows")
    iterated(losses)
    return LinearScorer(params[:-1], params[-1], features)


def sgd_regressor(train, label, st, features="scaled", alpha=1e-4, l1_ratio=0.15, eta0=0.01, power_t=0.25,
                  max_epochs=2000, tol=1e-3):
    """Squared loss with an elastic-net penalty, inverse-scaling learning rate.

    A mini-batch's step is the sum of its rows' steps, shortened where it would overshoot their targets.
    """
    def step(residual, square, w, number):
        rate = min(eta0 / number ** power_t * len(residual), 1.0 / square.mean())
        return 0.5 * residual * residual, rate * residual, rate * alpha * ((1 - l1_ratio) * w + l1_ratio * np.sign(w))

    return _fit(train, features, label, step, max_epochs, tol)


def passive_aggressive(train, label, st, features="scaled", C=1.0, epsilon=0.1, max_epochs=1000, tol=1e-3):
    """PA-I updates on the epsilon-insensitive loss, averaged over each mini-batch."""
    def step(residual, square, w, number):
        loss = np.maximum(0.0, np.abs(residual) - epsilon)
        return loss, np.sign(residual) * np.minimum(C, loss / square), 0.0

    return _fit(train, features, label, step, max_epochs, tol)
