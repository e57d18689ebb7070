"""Boosted regression trees over binned, sparse features.

Fitting puts each feature's values into bins between their quantiles.  Tasks keep, for blocks of rows, only the
entries that aren't zero, so a level of a tree costs what the rows hold and not rows times features.  Each
level is one pass: tasks sum up targets by node and bin, the sums of a node are added in one place, which
finds its best split, and only the splits reach Spark's driver.  What is left of a row's target, or its weight, is
worked out from the trees since it was last stored.  A table of up to 32 MB is fitted within one task.
"""

from __future__ import annotations

import math
import pickle
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, RDD, StorageLevel
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakproof.models import linalg

ONE_TASK_BYTES = 32 << 20    # of rows that are fitted within one task; more are dealt to several tasks
STORED_EVERY = 5             # trees after which the rows' targets and weights are stored anew
PART = 1 << 16               # entries that are summed up at once, so that small arrays stay in the processor's cache
SCORED_ROWS = 1024
NO_SPLIT = sys.float_info.max    # a threshold that no value exceeds


def _entries(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Row, feature and value of all entries besides zeros, and the vectors' length."""
    kind, size, indices, values = vectors.flatten()
    dense, filled = kind.to_numpy() == 1, values.value_lengths().to_numpy()
    value, row = values.flatten().to_numpy(), np.repeat(np.arange(len(vectors)), filled)
    p = int(filled[dense][0] if dense.any() else size[0].as_py())
    feature = np.empty(len(value), np.int64)
    feature[dense[row]] = np.tile(np.arange(p), int(dense.sum()))
    feature[~dense[row]] = indices.flatten().to_numpy()
    held = value != 0
    return row[held], feature[held], value[held], p


@dataclass
class Bins:
    """All features' bins, one after the other: ``upper`` is a bin's largest value, ``zero`` the bin of zeros."""

    features: np.ndarray    # those that aren't always zero
    first: np.ndarray       # their first bins, and the number of all bins
    zero: np.ndarray
    upper: np.ndarray

    def of(self, feature: np.ndarray, value: np.ndarray) -> np.ndarray:
        order = np.argsort(feature, kind="stable")
        ends = np.searchsorted(feature[order], self.features, "right")
        found, start = np.empty(len(value), np.int32), 0
        for i, end in enumerate(ends):
            part = order[start:end]
            found[part] = self.first[i] + np.searchsorted(self.upper[self.first[i]:self.first[i + 1] - 1], value[part])
            start = end
        return found


def _bins(train: DataFrame, features: str, most: int) -> Bins:
    def nonzero(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, feature, value, _ = _entries(batch.column(0))
                yield pa.RecordBatch.from_arrays([pa.array(feature), pa.array(value)], names=["feature", "value"])

    steps = [i / (most - 2) for i in range(most - 1)]    # zeros have a bin of their own
    found = train.select(features).mapInArrow(nonzero, "feature long, value double").groupBy("feature") \
        .agg(F.percentile_approx("value", steps, 8 * most).alias("at")).orderBy("feature").toArrow()
    levels = [np.unique(np.append(x, 0.0)) for x in found["at"].to_pylist()]
    first = np.cumsum([0, *map(len, levels)])
    upper = [np.append((x[1:] + x[:-1]) / 2, NO_SPLIT) for x in levels]
    return Bins(found["feature"].to_numpy(), first, first[:-1] + [int(np.searchsorted(x, 0.0)) for x in levels],
                np.concatenate([*upper, np.empty(0)]))


@dataclass
class Rows:
    """A block of rows: its entries ordered by bin, and each row's target and weight."""

    bin: np.ndarray
    row: np.ndarray
    target: np.ndarray
    weight: np.ndarray
    key: int    # seeds the choice of rows
    joined: tuple[tuple[int, int], ...] = ()    # keys and numbers of rows of the blocks that this one was made from

    def drawn(self, draw: Callable[[np.random.Generator, int], np.ndarray], *seed: int) -> np.ndarray:
        """A random number for each row, whichever blocks lie together: ``draw`` gives those of one block."""
        return np.concatenate([draw(np.random.default_rng([*seed, key]), n) for key, n in self.joined or [(self.key, len(self.target))]])


def whole(blocks: Iterable[Rows]) -> Rows:
    """All blocks as one."""
    blocks = list(blocks)
    first = np.cumsum([0, *(len(b.target) for b in blocks)])
    at = np.concatenate([b.bin for b in blocks])
    row = np.concatenate([b.row + np.int32(i) for b, i in zip(blocks, first)])
    order = np.argsort(at, kind="stable")
    return Rows(at[order], row[order], np.concatenate([b.target for b in blocks]), np.concatenate([b.weight for b in blocks]), blocks[0].key,
                tuple((b.key, len(b.target)) for b in blocks))


@dataclass
class Tree:
    """A full binary tree.  ``levels`` has a split for each node: bin, and its feature's first, zero and last bin.

    Rows in bins above the split's go right; a node without a split, whose bin is -1, sends all rows left.
    """

    levels: list[np.ndarray]
    values: np.ndarray


def _nodes(rows: Rows, levels: list[np.ndarray]) -> np.ndarray:
    """The node that each row reaches."""
    node = np.zeros(len(rows.target), np.int64)
    for level in levels:
        right = np.zeros(len(node), bool)
        at, first, zero, last = level.T
        above = at >= zero    # then rows without an entry stay left
        # Numbers of another type would make numpy convert all entries.
        ends = np.searchsorted(rows.bin, np.where(above, (at + 1, last + 1), (first, at + 1)).astype(rows.bin.dtype))
        for v, (split, above, a, b) in enumerate(zip((at >= 0).tolist(), above.tolist(), *ends.tolist())):
            if not split:
                continue
            if not above:
                right[node == v] = True
            moved = rows.row[a:b]
            right[moved[node[moved] == v]] = above
        node = 2 * node + right
    return node


def _sums(blocks: Iterable[Rows], known: list, follow: Callable, levels: list[np.ndarray], number: int, rate: float, bins: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each node of the next level: weighted targets and weights by bin, and in all as the last entry."""
    nodes = 2 ** len(levels)
    total = np.zeros((2, nodes, bins + 1))
    for rows in blocks:
        rows = follow(rows, known)
        weight = rows.weight
        if rate < 1:
            weight = weight * (rows.drawn(np.random.Generator.random, number) < rate)
        node = _nodes(rows, levels)
        equal = (weight == 1).all()    # then counting is enough
        sums = weight * rows.target, weight
        for i in range(0, len(rows.bin), PART):
            row, at = rows.row[i:i + PART].astype(np.intp), rows.bin[i:i + PART]
            # Entries are ordered by bin, so few bins are counted here, and their nodes lie side by side.
            start, end = int(at[0]), int(at[-1]) + 1
            cell = (at - start) * nodes + node[row]
            for part, x in zip(total, sums):
                part[:, start:end] += np.bincount(cell, None if equal and x is weight else x[row], (end - start) * nodes).reshape(-1, nodes).T
        for part, x in zip(total, sums):
            part[:, -1] += np.bincount(node, x, nodes)
    for v in range(nodes):
        yield v, total[:, v]


def _best_split(sums: np.ndarray, bins: Bins, allowed: np.ndarray, leaf: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The split that lowers the squared error most, and the mean targets of its two sides, which weigh at least ``leaf``."""
    total, cells = sums[:, -1:], sums[:, :-1].copy()
    mean = total[0, 0] / total[1, 0] if total[1, 0] > 0 else 0.0
    none = np.array([-1, 0, 0, 0]), np.array([mean, mean])
    if not cells.size or total[1, 0] <= 0:
        return none
    starts = bins.first[:-1]
    cells[:, bins.zero] += total - np.add.reduceat(cells, starts, axis=1)
    # Most bins hold no row of a small node; each feature has one that does.
    used = np.flatnonzero(cells[1])
    cells, starts = cells[:, used], np.searchsorted(used, starts)
    widths = np.diff(starts, append=len(used))
    left = np.cumsum(cells, axis=1)
    left -= np.repeat(left[:, starts] - cells[:, starts], widths, axis=1)
    right = total - left
    # Sums that should be zero are a little off.
    least = max(1e-9 * total[1, 0], leaf - 0.5)
    fits = (left[1] > least) & (right[1] > least)
    if not allowed.all():
        fits &= np.repeat(allowed, widths)
    fits[starts + widths - 1] = False
    if not fits.any():
        return none
    with np.errstate(divide="ignore", invalid="ignore"):    # where a side is empty
        gain = right[1] * left[1] / total[1, 0] * (left[0] / left[1] - right[0] / right[1]) ** 2
    gain[~fits] = -np.inf
    best = int(np.argmax(gain))
    if gain[best] <= 1e-14 * total[1, 0] * max(mean * mean, 1e-12):
        return none
    at = int(used[best])
    i = int(np.searchsorted(bins.first, at, "right")) - 1
    return np.array([at, bins.first[i], bins.zero[i], bins.first[i + 1] - 1]), np.array([left[0, best] / left[1, best], right[0, best] / right[1, best]])


@dataclass
class Passes:
    """Passes over rows that lie in one task, or over those of all tasks."""

    rows: list[Rows] | RDD
    bins: Bins
    shared: object    # returns the bins within tasks
    follow: Callable    # rows after some trees
    known: list    # trees since the rows were stored

    def tree(self, depth: int, number: int, rate: float = 1.0, subset: float = 1.0) -> Tree:
        """The next tree, on a share of the rows and features."""
        random = np.random.default_rng([number, 1])
        allowed = random.random(len(self.bins.features)) < subset
        count, follow, known, shared = len(self.bins.upper), self.follow, self.known, self.shared
        levels: list[np.ndarray] = []
        for _ in range(depth):
            now = list(levels)
            if isinstance(self.rows, list):
                found = [(v, _best_split(x, self.bins, allowed)) for v, x in _sums(self.rows, known, follow, now, number, rate, count)]
            else:
                found = self.rows.mapPartitions(lambda rows: _sums(rows, known, follow, now, number, rate, count)) \
                    .reduceByKey(np.add, min(2 ** len(now), self.rows.getNumPartitions())) \
                    .mapValues(lambda x: _best_split(x, shared.value, allowed)).collect()
            found = [x for _, x in sorted(found, key=lambda x: x[0])]
            levels.append(np.array([split for split, _ in found]))
        return Tree(levels, np.concatenate([sides for _, sides in found]))

    def total(self, measure: Callable[[Rows], np.ndarray], add: Callable) -> np.ndarray:
        """``measure`` of each block, put together by ``add``."""
        follow, known = self.follow, self.known
        if isinstance(self.rows, list):
            out = None
            for rows in self.rows:
                x = measure(follow(rows, known))
                out = x if out is None else add(out, x)
            return out
        return self.rows.map(lambda rows: measure(follow(rows, known))).reduce(add)

    def learn(self, step) -> None:
        """Goes on from the rows as they are after ``step``."""
        self.known = [*self.known, step]
        follow, known = self.follow, self.known
        if isinstance(self.rows, list):
            self.rows, self.known = [follow(rows, known) for rows in self.rows], []
        elif len(known) == STORED_EVERY:
            before, self.rows, self.known = self.rows, self.rows.map(lambda rows: follow(rows, known)).persist(StorageLevel.MEMORY_AND_DISK), []
            self.rows.count()
            before.unpersist()


def packed_rows(train: DataFrame, features: str, label: str, most_bins: int) -> tuple[Bins, Broadcast, RDD[bytes], int]:
    """The bins, the bins for tasks, the rows in pickled blocks and the blocks' bytes."""
    bins = _bins(train, features, most_bins)
    shared = train.sparkSession.sparkContext.broadcast(bins)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            row, feature, value, _ = _entries(batch.column(0))
            target = batch.column(1).to_numpy(zero_copy_only=False).astype(float)
            if not np.isfinite(target).all():
                raise ValueError(f"{label} is null or not finite in some fitting rows")
            at = shared.value.of(feature, value)
            order = np.argsort(at, kind="stable")
            block = Rows(at[order], row[order].astype(np.int32), target, np.ones(len(target)), zlib.crc32(target.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block)], pa.binary())], names=["block"])

    packed = train.select(F.col(features).alias("x"), F.col(label).cast("double").alias("y")).mapInArrow(pack, "block binary") \
        .rdd.map(lambda r: bytes(r[0])).persist(StorageLevel.MEMORY_AND_DISK)
    size = packed.map(len).sum()
    if not size:
        raise ValueError("no fitting rows")
    return bins, shared, packed, size


def dealt_rows(packed: RDD[bytes], size: int) -> RDD[Rows]:
    """The rows dealt to as many tasks as there are cores, or more for very large tables, as one block each."""
    tasks = max(min(packed.context.defaultParallelism, math.ceil(4 * size / ONE_TASK_BYTES)), math.ceil(size / (4 * ONE_TASK_BYTES)))

    def join(blocks: Iterable[bytes]) -> list[Rows]:
        held = [pickle.loads(b) for b in blocks]
        return [whole(held)] if held else []

    dealt = packed.repartition(tasks).mapPartitions(join).persist(StorageLevel.MEMORY_AND_DISK)
    dealt.count()
    packed.unpersist()
    return dealt


def _over_rows(train: DataFrame, features: str, label: str, most_bins: int, follow: Callable, solve: Callable[[Passes], tuple]) -> tuple:
    """The bins, and what ``solve`` returns for passes over the rows."""
    bins, shared, packed, size = packed_rows(train, features, label, most_bins)
    if size <= ONE_TASK_BYTES:
        trace = linalg.notes().trace

        def run(blocks: Iterable[bytes]) -> Iterator[tuple]:
            notes = linalg.new_notes(trace)
            yield solve(Passes([pickle.loads(b) for b in blocks], shared.value, shared, follow, [])), notes

        result, notes = packed.coalesce(1).mapPartitions(run).collect()[0]
        packed.unpersist()
        linalg.iterated(notes.losses, notes.n_iter)
        return bins, result
    passes = Passes(dealt_rows(packed, size), bins, shared, follow, [])
    try:
        return bins, solve(passes)
    finally:
        passes.rows.unpersist()


class TreeScorer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """prediction = start + sum of the trees' values times their weights, or their weighted median."""

    split = Param(Params._dummy(), "split", "feature of each inner node, tree by tree and level by level", TypeConverters.toListInt)
    threshold = Param(Params._dummy(), "threshold", "largest value that goes left", TypeConverters.toListFloat)
    leaves = Param(Params._dummy(), "leaves", "values of the leaves, tree by tree", TypeConverters.toListFloat)
    weights = Param(Params._dummy(), "weights", "weight of each tree", TypeConverters.toListFloat)
    start = Param(Params._dummy(), "start", "what is added to the trees' sum", TypeConverters.toFloat)
    median = Param(Params._dummy(), "median", "whether the trees' median counts", TypeConverters.toBoolean)
    features = Param(Params._dummy(), "features", "input vector column", TypeConverters.toString)

    def __init__(self, bins: Bins | None = None, trees: list[Tree] = (), weights: list[float] = (), start: float = 0.0, median: bool = False, features: str = "features"):
        super().__init__()
        splits = np.concatenate([np.concatenate(t.levels) for t in trees])[:, 0] if trees else np.empty(0, int)
        split, threshold = np.zeros(len(splits), int), np.full(len(splits), NO_SPLIT)
        if (splits >= 0).any():
            at = splits[splits >= 0]
            split[splits >= 0] = bins.features[np.searchsorted(bins.first, at, "right") - 1]
            threshold[splits >= 0] = bins.upper[at]
        self._set(split=split.tolist(), threshold=threshold.tolist(), leaves=[float(x) for t in trees for x in t.values],
                  weights=[float(w) for w in weights], start=float(start), median=median, features=features)

    def first(self, trees: int) -> TreeScorer:
        """The model of the first trees only."""
        get, whole = self.getOrDefault, len(self.getOrDefault(self.weights))
        out = self.copy()
        for p in (self.split, self.threshold, self.leaves, self.weights):
            out._set(**{p.name: get(p)[:len(get(p)) // whole * trees]})
        return out

    def member_values(self) -> Callable[[pa.StructArray], Iterator[np.ndarray]]:
        """A function that gives each tree's weighted value (or, for a median, its plain one) for some rows at a time."""
        get = self.getOrDefault
        weights, count = np.array(get(self.weights)), len(get(self.weights))
        split, threshold, leaves = (np.array(get(p)).reshape(count, -1) for p in (self.split, self.threshold, self.leaves))
        inner, scale = split.shape[1], 1.0 if get(self.median) else weights
        split, threshold, leaves = split.ravel(), threshold.ravel(), leaves.ravel()
        depth = (inner + 1).bit_length() - 1

        def values(vectors: pa.StructArray) -> Iterator[np.ndarray]:
            for i in range(0, len(vectors), SCORED_ROWS):
                part = vectors.slice(i, SCORED_ROWS)
                row, feature, value, p = _entries(part)
                X = np.zeros((len(part), p))
                X[row, feature] = np.nan_to_num(value, nan=np.inf, posinf=np.inf)
                node, base = np.zeros((len(part), count), np.int64), np.arange(count) * inner
                for _ in range(depth):
                    at = base + node
                    node = 2 * node + 1 + ((np.take_along_axis(X, split[at], 1) > threshold[at]) & (threshold[at] < NO_SPLIT))
                yield leaves[np.arange(count) * (inner + 1) + node - inner] * scale

        return values

    def _transform(self, df: DataFrame) -> DataFrame:
        values, start, weights, median = self.member_values(), *(self.getOrDefault(p) for p in (self.start, self.weights, self.median))
        weights = np.array(weights)

        def summed(members: np.ndarray) -> np.ndarray:
            if not median:
                return start + members.sum(axis=1)
            order = np.argsort(members, axis=1, kind="stable")
            at = np.argmax(np.cumsum(weights[order], axis=1) >= 0.5 * weights.sum() * (1 - 1e-12), axis=1)
            return members[np.arange(len(members)), order[np.arange(len(members)), at]]

        @F.arrow_udf("double")
        def score(vectors: pa.Array) -> pa.Array:
            return pa.array(np.concatenate([np.empty(0), *map(summed, values(vectors))]))

        return df.withColumn("prediction", score(F.col(self.getOrDefault(self.features))))


def errors_by_round(model: TreeScorer, rows: DataFrame, label: str) -> list[float]:
    """Root mean squared error of the first tree, the first two trees and so on, from one pass."""
    values, start = model.member_values(), model.getOrDefault(model.start)

    def squares(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = 0.0, 0
        for batch in batches:
            target, at = batch.column(1).to_numpy(zero_copy_only=False), 0
            for members in values(batch.column(0)):
                off = start + np.cumsum(members, axis=1) - target[at:at + len(members), None]
                total, n, at = total + (off * off).sum(axis=0), n + len(members), at + len(members)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total), pa.array([n] * len(total))], names=["round", "squares", "n"])

    summed = rows.select(F.col(model.getOrDefault(model.features)), F.col(label).cast("double")).mapInArrow(squares, "round long, squares double, n long") \
        .groupBy("round").agg(F.sqrt(F.sum("squares") / F.sum("n")).alias("error")).orderBy("round").collect()
    return [r["error"] for r in summed]


def boosted_trees(train: DataFrame, label: str, mean: float, features: str, rounds: int, step: float, depth: int,
                  rate: float = 1.0, subset: float = 1.0, bins: int = 32, seed: int = 42) -> TreeScorer:
    """The target's mean plus trees, each fitted to what is left of the target and added with the same step."""
    def follow(rows: Rows, trees: list[Tree | float]) -> Rows:
        left = rows.target
        for tree in trees:
            left = left - (tree if isinstance(tree, float) else step * tree.values[_nodes(rows, tree.levels)])
        return replace(rows, target=left)

    def solve(passes: Passes) -> list[Tree]:
        trees, losses = [], []
        passes.learn(mean)
        for r in range(rounds):
            trees.append(passes.tree(depth, seed + r, rate, subset))
            passes.learn(trees[-1])
            if linalg.notes().trace:
                squares, n = passes.total(lambda rows: np.array([rows.target @ rows.target, len(rows.target)]), np.add)
                losses.append(squares / n)
        linalg.iterated(losses, rounds)
        return trees

    found, trees = _over_rows(train, features, label, bins, follow, solve)
    return TreeScorer(found, trees, [step] * len(trees), mean, features=features)


def reweighted_trees(train: DataFrame, label: str, features: str, rounds: int, learning_rate: float, depth: int, bins: int = 32) -> TreeScorer:
    """AdaBoost.R2 with linear loss: each tree's rows weigh more the worse the last trees did on them."""
    def errors(rows: Rows, tree: Tree) -> np.ndarray:
        return np.abs(tree.values[_nodes(rows, tree.levels)] - rows.target)

    def follow(rows: Rows, steps: list[tuple[Tree, float, float]]) -> Rows:
        weight = rows.weight
        for tree, beta, worst in steps:
            weight = weight * beta ** ((1.0 - errors(rows, tree) / worst) * learning_rate)
        return replace(rows, weight=weight)

    def solve(passes: Passes) -> tuple[list[Tree], list[float]]:
        trees, weights, losses = [], [], []
        for r in range(rounds):
            tree = passes.tree(depth, r)

            def measure(rows: Rows, tree: Tree = tree) -> np.ndarray:
                e = errors(rows, tree)
                return np.array([e.max(), rows.weight @ e, rows.weight.sum()])

            worst, error, total = passes.total(measure, lambda a, b: np.array([max(a[0], b[0]), a[1] + b[1], a[2] + b[2]]))
            loss = error / worst / total if worst else 0.0
            if loss >= 0.5 and trees:
                break
            beta = max(loss / (1.0 - loss), 1e-12) if loss < 0.5 else 1.0
            trees.append(tree)
            losses.append(loss)
            weights.append(learning_rate * np.log(1.0 / beta) if 0 < loss < 0.5 else 1.0)
            if not worst or loss >= 0.5:
                break
            passes.learn((tree, beta, worst))
        linalg.iterated(losses)
        return trees, weights

    found, (trees, weights) = _over_rows(train, features, label, bins, follow, solve)
    return TreeScorer(found, trees, weights, median=True, features=features)
