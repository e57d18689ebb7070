"""Distributed building blocks for models Spark ML does not ship.

* ``centred_gram``: X'X, X'y and y'y of centred data.  Up to
  ``MAX_GRAM_FEATURES`` features, X'X is a matrix that tasks
  sum up over their rows; beyond, it is a ``RowsProduct``, which multiplies by a vector in
  one pass over the rows and never forms a p x p matrix.
* ``LinearScorer``: intercept + x.w as a JVM expression over the feature vector.
* ``gradient_sum``: loss and gradient of a per-row loss summed over the rows by
  ``mapInPandas`` partials and one aggregate, for full-batch optimisers.
* ``lbfgs``: a small driver-side L-BFGS over those distributed gradients.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakproof.models.passes import matrices

# Largest feature count whose dense p x p matrix is built on the driver (512 MB).
MAX_GRAM_FEATURES = 8192


class RowsProduct:
    """Centred X'X as an operator: ``self @ v`` is one distributed pass."""

    def __init__(self, data: DataFrame, n: int, mean: np.ndarray):
        self.data, self.n, self.mean = data, n, mean

    def __matmul__(self, v: np.ndarray) -> np.ndarray:
        _, product = gradient_sum(self.data, len(v), lambda X, y, p: (0.0, X.T @ (X @ p)), v)
        return product - self.n * self.mean * (self.mean @ v)


def solve_shifted(xtx, shift: float, b: np.ndarray, tol: float = 1e-10) -> np.ndarray:
    """(X'X + shift I)^-1 b: directly for a matrix, by conjugate gradients for a ``RowsProduct``.

    Started at zero, conjugate gradients give the minimum-norm solution where X'X is singular.
    """
    if isinstance(xtx, np.ndarray):
        return np.linalg.solve(xtx + shift * np.eye(len(b)), b)
    x, r = np.zeros_like(b), b.copy()
    d, rr = r.copy(), float(r @ r)
    stop = tol * tol * rr
    for _ in range(len(b)):
        if rr <= stop:
            break
        ad = xtx @ d + shift * d
        step = rr / float(d @ ad)
        x += step * d
        r -= step * ad
        rr, before = float(r @ r), rr
        d = r + rr / before * d
    return x


def largest_eigenvalue(xtx, p: int, rounds: int = 50) -> float:
    """Of a matrix exactly; of a ``RowsProduct`` by power iteration, a little above the last estimate."""
    if isinstance(xtx, np.ndarray):
        return float(np.linalg.eigvalsh(xtx).max(initial=0.0))
    v, size = np.random.default_rng(0).normal(size=p), 0.0
    for _ in range(rounds):
        v = xtx @ (v / max(np.linalg.norm(v), 1e-300))
        size, before = float(np.linalg.norm(v)), size
        if abs(size - before) <= 1e-3 * size:
            break
    return 1.05 * size


@dataclass
class FitNotes:
    """What a fit tells about itself: why it ended early, how many iterations it took, and the training loss after each.

    Losses that would take a job of their own are only measured if ``trace`` is set.
    """

    trace: bool = False
    warnings: list[str] = field(default_factory=list)
    n_iter: int | None = None
    losses: list[float] = field(default_factory=list)


_THREAD = threading.local()


def new_notes(trace: bool = False) -> FitNotes:
    """Notes for the next fit of this thread."""
    _THREAD.notes = FitNotes(trace)
    return _THREAD.notes


def notes() -> FitNotes:
    """Those of the fit running in this thread."""
    return getattr(_THREAD, "notes", None) or new_notes()


def not_converged(text: str) -> None:
    """Notes that the running fit stopped before it converged."""
    notes().warnings.append(text)


def iterated(losses: list[float], n_iter: int | None = None) -> None:
    """Notes the iterations of the running fit and the loss after each."""
    notes().losses, notes().n_iter = [float(x) for x in losses], len(losses) if n_iter is None else n_iter


def not_iterative() -> None:
    """Notes that the running fit only combines others, whose iterations aren't its own."""
    notes().losses, notes().n_iter = [], None


AT_ONCE = 3    # fits of one ensemble at a time, as each has buffers of its own


def together(*fits: Callable[[], Transformer]) -> list[Transformer]:
    """Runs independent fits at the same time, as parts of the running one: under its job tags, with its warnings."""
    def one(fit: Callable[[], Transformer]) -> tuple[Transformer, list[str]]:
        told = new_notes()
        return fit(), told.warnings

    with ThreadPoolExecutor(AT_ONCE) as pool:
        done = [f.result() for f in [pool.submit(inheritable_thread_target(one), fit) for fit in fits]]
    for _, warnings in done:
        notes().warnings.extend(warnings)
    return [model for model, _ in done]


@dataclass
class Gram:
    n: int
    x_mean: np.ndarray
    y_mean: float
    xtx: np.ndarray | RowsProduct   # centred X'X
    xty: np.ndarray   # centred X'y
    yty: float        # centred y'y


def centred_gram(df: DataFrame, features: str, label: str) -> Gram:
    p = df.select(F.col(features)).first()[0].size
    # Vectors from outside an ML stage carry no size metadata; the assembler needs it.
    sized = VectorSizeHint(inputCol=features, size=int(p), handleInvalid="error").transform(df)
    both = VectorAssembler(inputCols=[features, label], outputCol="__xy", handleInvalid="keep").transform(sized)
    stats = both.select(Summarizer.metrics("mean", "variance", "count").summary(F.col("__xy")).alias("s")) \
        .select("s.mean", "s.variance", "s.count").first()
    n = int(stats["count"])
    mean = stats["mean"].toArray()
    if p + 1 > MAX_GRAM_FEATURES:
        data = df.select(vector_to_array(F.col(features)).alias("__x"), F.col(label).cast("double").alias("__y"))
        _, xty = gradient_sum(data, p, lambda X, y, _: (0.0, X.T @ y), np.zeros(p))
        yty = float(stats["variance"].toArray()[p]) * (n - 1)
        return Gram(n, mean[:p], float(mean[p]), RowsProduct(data, n, mean[:p]), xty - n * mean[:p] * mean[p], yty)
    def products(batches):
        total = np.zeros((p + 1, p + 1))
        for X, y in matrices(batches):
            off = np.column_stack([np.asarray(X), y]) - mean
            total += off.T @ off
        for i in range(0, p + 1, 64):
            part = total[i:i + 64]
            yield pa.RecordBatch.from_arrays([pa.array(range(i, i + len(part)), pa.int32()), pa.array(list(part), pa.list_(pa.float64()))], names=["i", "row"])

    # Each task sums up its rows' products; the tasks' matrices are added row by row before they get here.
    summed = df.select(F.col(features).alias("x"), F.col(label).cast("double").alias("y")).mapInArrow(products, "i int, row array<double>") \
        .groupBy("i").agg(vector_to_array(Summarizer.sum(array_to_vector(F.col("row")))).alias("row")).toArrow()
    cov = np.empty((p + 1, p + 1))
    cov[summed["i"].to_numpy()] = summed["row"].combine_chunks().flatten().to_numpy().reshape(-1, p + 1)
    return Gram(n=n, x_mean=mean[:p], y_mean=float(mean[p]), xtx=cov[:p, :p], xty=cov[:p, p], yty=float(cov[p, p]))


class LinearScorer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """prediction = intercept + features . weights, evaluated in the JVM.

    Weights and intercept are ML params, so a pipeline ending in this stage
    saves and loads with Spark ML persistence.
    """

    weights = Param(Params._dummy(), "weights", "coefficients in feature order", TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "constant term", TypeConverters.toFloat)
    features = Param(Params._dummy(), "features", "input vector column", TypeConverters.toString)
    output = Param(Params._dummy(), "output", "prediction column", TypeConverters.toString)

    def __init__(self, weights=None, intercept: float = 0.0, features: str = "features",
                 output: str = "prediction"):
        super().__init__()
        w = [] if weights is None else [float(v) for v in np.asarray(weights, dtype=float)]
        self._set(weights=w, intercept=float(intercept), features=features, output=output)

    def _transform(self, df: DataFrame) -> DataFrame:
        # One constant; an expression for each weight would take Spark seconds to plan.
        w = F.from_json(F.lit(json.dumps(self.getOrDefault(self.weights))), "array<double>")
        x = vector_to_array(F.col(self.getOrDefault(self.features)))
        dot = F.aggregate(F.zip_with(x, w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
        return df.withColumn(self.getOrDefault(self.output), F.lit(self.getOrDefault(self.intercept)) + dot)


def gradient_sum(data: DataFrame, p: int, loss_grad, params: np.ndarray) -> tuple[float, np.ndarray]:
    """Sum of a per-row loss and its gradient over the rows, one job.

    ``loss_grad(X, y, params) -> (loss, grad)`` runs on numpy batches inside the
    tasks; each task emits one partial row and the partials are summed in one
    aggregate, so only a length-(p+1) vector per task is moved.
    """
    def partial(it):
        total = 0.0
        grad = np.zeros(len(params))
        for pdf in it:
            if len(pdf) == 0:
                continue
            X = np.vstack(pdf["__x"].to_numpy())
            y = pdf["__y"].to_numpy()
            lo, g = loss_grad(X, y, params)
            total += lo
            grad += g
        yield pd.DataFrame({"loss": [total], "grad": [grad.tolist()]})

    parts = data.mapInPandas(partial, "loss double, grad array<double>")
    total = parts.agg(F.sum("loss"), Summarizer.sum(array_to_vector(F.col("grad")))).first()
    return float(total[0] or 0.0), total[1].toArray()


def lbfgs(fun, x0: np.ndarray, max_iter: int = 200, tol: float = 1e-7, memory: int = 10):
    """Minimise ``fun(x) -> (f, g)`` with L-BFGS and a backtracking Armijo line search."""
    x = x0.copy()
    f, g = fun(x)
    s_list, y_list, losses = [], [], []
    it = 0
    for it in range(1, max_iter + 1):
        q = g.copy()
        alphas = []
        for s, yv in reversed(list(zip(s_list, y_list))):
            rho = 1.0 / max(yv @ s, 1e-300)
            a = rho * (s @ q)
            alphas.append((a, rho, s, yv))
            q -= a * yv
        if s_list:
            s, yv = s_list[-1], y_list[-1]
            q *= (s @ yv) / max(yv @ yv, 1e-300)
        for a, rho, s, yv in reversed(alphas):
            b = rho * (yv @ q)
            q += (a - b) * s
        d = -q
        if g @ d >= 0:
            d = -g
        step = 1.0
        while True:
            xn = x + step * d
            fn, gn = fun(xn)
            if fn <= f + 1e-4 * step * (g @ d) or step < 1e-10:
                break
            step *= 0.5
        s_new, y_new = xn - x, gn - g
        if y_new @ s_new > 1e-12:
            s_list.append(s_new)
            y_list.append(y_new)
            if len(s_list) > memory:
                s_list.pop(0)
                y_list.pop(0)
        converged = abs(f - fn) <= tol * max(1.0, abs(f))
        x, f, g = xn, fn, gn
        losses.append(f)
        if converged or np.linalg.norm(g) < 1e-10:
            break
    else:
        not_converged(f"L-BFGS stopped after {max_iter} iterations")
    iterated(losses)
    return x, f, it
