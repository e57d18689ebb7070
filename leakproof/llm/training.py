"""What the classifiers share: labelled rows to learn from, and scores for all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakproof.llm.words import Texts, slices

# The most labelled rows that a model learns from.
SAMPLE_ROWS = 20_000
HELD_OUT_FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by its id alone."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text`` and ``label`` of up to ``rows`` documents that have a label and aren't held out.

    The sample is drawn by a hash of the ids, so it doesn't depend on how the tables are stored.  Its
    size is bounded, so it is broadcast to where the texts are.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")) \
        .filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def distinct_features(owner: np.ndarray, feature: np.ndarray, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct features, as texts and features in order."""
    pairs = np.unique(owner.astype(np.int64) * n_features + feature.astype(np.int64))
    return pairs // n_features, pairs % n_features


def collect_features(sample: DataFrame, features: Callable[[Texts], tuple[np.ndarray, np.ndarray]]) -> tuple[list[np.ndarray], np.ndarray]:
    """The sample's feature numbers, row by row, and its labels.  Texts stay where they are."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                owner, found = features(texts)
                cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([found[a:b].astype("<u4").tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                     batch.column("label").slice(texts.first, len(texts))], names=["features", "label"])

    rows = sample.mapInArrow(find, "features binary, label int").toArrow()
    # Sorted, so that a model doesn't depend on the order in which tasks end.
    pairs = sorted(zip(rows["features"].to_pylist(), rows["label"].to_pylist()))
    return [np.frombuffer(f, "<u4").astype(np.int64) for f, _ in pairs], np.array([y for _, y in pairs], np.int64)


def scored(docs: DataFrame, score: Callable[[Texts], np.ndarray], threshold: float) -> DataFrame:
    """doc_id, held_out, score and predicted for every row."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(texts.first, len(texts)), pa.array(score(texts), pa.float64())],
                                                 names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def logistic(rows: list[np.ndarray], target: np.ndarray, n_features: int, penalty: float, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on indicators, for targets between 0 and 1.

    Accelerated gradient steps, each feature's scaled by how many rows have it.
    """
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = np.concatenate(rows) if rows else np.empty(0, np.int64)
    most = max((len(r) for r in rows), default=0) + 1
    rate = 4 / most / (np.bincount(feature, minlength=n_features) + 4 * penalty)
    weights = ahead = np.zeros(n_features)
    bias = ahead_bias = float(np.log((target.sum() + 0.5) / (len(target) - target.sum() + 1.5)))
    for step in range(steps):
        off = sigmoid(ahead_bias + np.bincount(owner, ahead[feature], len(rows))) - target
        new = ahead - rate * (np.bincount(feature, off[owner], n_features) + penalty * ahead)
        new_bias = ahead_bias - 4 / most * off.mean() if len(rows) else bias
        push = step / (step + 3)
        ahead, ahead_bias = new + push * (new - weights), new_bias + push * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, bias
