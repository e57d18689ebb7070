"""Single regression trees and forests over binned, sparse features.

Each tree takes the rows in its own random sample and is grown level by level: the entries that aren't zero stay ordered
by node and bin, so a level costs a few passes over them, however many nodes it has.  A table of up to 32 MB goes to all
tasks, and each grows some of the trees; large nodes keep their sums by bin there, and only the smaller of two children
is summed up, as the other one has the rest.  In a larger table, tasks sum up the rows of the large nodes by bin to
split these; the rows of a node that has become small enough then meet in one task, which grows the rest below it.
"""

from __future__ import annotations

import base64
import io
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakproof.models import boosting
from leakproof.models.boosting import Bins, Rows, whole

TREES_AT_ONCE = 16    # whose rows are dealt to tasks together when the table is large
PART = 1 << 17        # entries that are summed up at once
LARGE = 1 << 15       # entries from which a node keeps its sums by bin
SCORED_ROWS = 4096    # at a time
STEPS = 4             # that all rows take down a tree before those in leaves are left out
SMALLEST_GAIN = 1e-12    # in the squared error of a target of unit variance; less is rounding


@dataclass(frozen=True)
class Growth:
    """How trees grow: ``leaf`` is a leaf's least number of rows, ``subset`` the share of features that a node tries."""

    depth: int
    leaf: int = 1
    subset: float = 1.0
    bootstrap: bool = True
    seed: int = 42

    def weights(self, tree: int, rows: Rows) -> np.ndarray:
        """How often each row is in the tree's sample."""
        if not self.bootstrap:
            return np.ones(len(rows.target))
        return rows.drawn(lambda random, n: random.poisson(1.0, n), self.seed, tree).astype(float)


@dataclass
class Grown:
    """A tree's nodes, level by level: the last bin that goes left, or -1 for a leaf, and the leaves' values.

    The next level has the left children of all split nodes in order, then their right children.
    """

    at: np.ndarray
    values: np.ndarray

    def children(self, roots: int = 1) -> np.ndarray:
        """Each node's left and right child; a leaf's are the leaf itself.  Several trees may lie side by side."""
        own = np.arange(len(self.at))
        child = np.stack([own, own])
        start, end = 0, roots
        while start < end:
            split = start + np.flatnonzero(self.at[start:end] >= 0)
            child[0, split] = end + np.arange(len(split))
            child[1, split] = end + len(split) + np.arange(len(split))
            start, end = end, end + 2 * len(split)
        return child


def _splits(at: np.ndarray, row: np.ndarray, node: np.ndarray, sums: np.ndarray, total: np.ndarray, bins: Bins, feature: np.ndarray,
            growth: Growth, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """The best split of each node, or -1, and the range of entries of its feature.

    ``at``, ``row`` and ``node`` belong to entries ordered by node and bin, ``sums`` to rows and ``total`` to nodes.  Real
    parts are weighted targets, imaginary ones weights.
    """
    best = np.full(len(total), -1)
    ranges = np.zeros((2, len(total)), np.int64)
    ends = np.flatnonzero(np.append((at[1:] != at[:-1]) | (node[1:] != node[:-1]), True))
    starts, cell = np.append(0, ends[:-1] + 1), at[ends]
    below = np.empty(len(ends), complex)
    targets, weights = sums.real.copy(), sums.imag.copy()
    parts = np.unique(np.searchsorted(starts, np.arange(0, len(at), PART)))
    for a, b in zip(parts, [*parts[1:], len(starts)]):    # small arrays stay in the processor's cache
        inside = row[starts[a]:ends[b - 1] + 1].astype(np.intp)
        below.real[a:b] = np.add.reduceat(targets[inside], starts[a:b] - starts[a])
        below.imag[a:b] = np.add.reduceat(weights[inside], starts[a:b] - starts[a])
    np.cumsum(below, out=below)
    f, v = feature[cell], node[ends]
    last = np.flatnonzero(np.append((f[1:] != f[:-1]) | (v[1:] != v[:-1]), True))
    first = np.append(0, last[:-1] + 1)
    f, v, cells = f[last], v[last], last - first + 1
    before = np.append(0, below[last[:-1]])
    absent = total[v] - (below[last] - before)    # rows whose value is zero
    zero = bins.zero[f]
    reached = cell >= np.repeat(zero, cells)
    negative = cells - np.add.reduceat(reached, first, dtype=np.int64)
    left = below - np.repeat(before, cells) + np.repeat(absent, cells) * reached
    # Zeros also end a side where no entry shares their bin.
    left_zero = absent + np.where(negative > 0, below[first + np.maximum(negative, 1) - 1] - before, 0)
    shared = cell[np.minimum(first + negative, last)] == zero

    def gains(left: np.ndarray, whole: np.ndarray) -> np.ndarray:
        n, all_n = left.imag, whole.imag
        fits = (n >= growth.leaf) & (all_n - n >= growth.leaf)
        off = left.real - n * (whole.real / all_n)
        return np.where(fits, off * off * all_n / np.where(fits, n * (all_n - n), 1.0), 0.0)

    gain = gains(left, np.repeat(total[v], cells))
    gain_zero = np.where(shared, 0.0, gains(left_zero, total[v]))
    top = np.maximum(np.maximum.reduceat(gain, first), gain_zero)
    useful = np.flatnonzero(top > SMALLEST_GAIN)
    if growth.subset < 1 and len(useful):
        # A node tries further features when none of its own splits it.
        drawn, least = random.random(len(useful)), np.full(len(total), np.inf)
        np.minimum.at(least, v[useful], drawn)
        useful = useful[drawn <= np.maximum(growth.subset, least[v[useful]])]
    if not len(useful):
        return best, ranges
    order = useful[np.lexsort((-top[useful], v[useful]))]
    won = order[np.append(True, v[order][1:] != v[order][:-1])]
    for g in won[gain_zero[won] < top[won]]:
        best[v[g]] = cell[first[g] + np.argmax(gain[first[g]:last[g] + 1])]
    zeros = won[gain_zero[won] == top[won]]
    best[v[zeros]] = zero[zeros]
    ranges[:, v[won]] = np.where(first[won] > 0, ends[first[won] - 1] + 1, 0), ends[last[won]] + 1
    return best, ranges


def grown(rows: Rows, weight: np.ndarray, bins: Bins, growth: Growth, random: np.random.Generator, depth: int | np.ndarray,
          root: np.ndarray | None = None) -> Grown:
    """A tree of at most ``depth`` levels of splits on rows that lie in one task.

    With ``root``, which has each row's tree or -1 for none, several trees grow side by side, each to its own depth.
    """
    feature = np.repeat(np.arange(len(bins.features)), np.diff(bins.first))
    inside = weight > 0
    if not inside.any():
        return Grown(np.array([-1]), np.array([rows.target.mean()]))
    mean = np.average(rows.target, weights=weight)
    scale = np.sqrt(np.average((rows.target - mean) ** 2, weights=weight)) or 1.0
    target = (rows.target - mean) / scale
    sums = weight * target + 1j * weight
    left = np.atleast_1d(depth)
    node, nodes = np.zeros(len(target), np.int32) if root is None else root.astype(np.int32), len(left)
    inside &= node >= 0
    members, held = np.flatnonzero(inside), inside[rows.row]
    at, row = rows.bin[held], rows.row[held]
    if nodes > 1:
        order = np.argsort(node[row].astype(np.min_scalar_type(nodes)), kind="stable")
        at, row = at[order], row[order]
    levels, values = [], []
    while nodes:
        own, w = node[members], weight[members]
        total = np.bincount(own, sums.real[members], nodes) + 1j * np.bincount(own, w, nodes)
        center = total.real / total.imag
        spread = np.bincount(own, w * (target[members] - center[own]) ** 2, nodes)
        open_ = (total.imag >= 2 * growth.leaf) & (spread > SMALLEST_GAIN) & (left > 0)
        best, ranges = np.full(nodes, -1), None
        of_entry = node[row]
        if not open_.all():
            keep = open_[of_entry]
            at, row, of_entry = at[keep], row[keep], of_entry[keep]
        if len(at):
            best, ranges = _splits(at, row, of_entry, sums, total, bins, feature, growth, random)
        split = best >= 0
        levels.append(best)
        values.append(center[~split] * scale + mean)
        count = int(split.sum())
        if not count:
            break
        right = np.zeros(nodes, bool)
        right[split] = bins.zero[feature[best[split]]] > best[split]
        right = right[node]
        start, size = ranges[0, split], (ranges[1] - ranges[0])[split]
        of_feature = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
        right[row[of_feature]] = at[of_feature] > np.repeat(best[split], size)
        members = members[split[own]]
        # 0 goes left, 1 right, and 2 stays in a leaf.
        side = np.where(split[node], right, 2).astype(np.int8)[row]
        a, b = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        at, row = np.concatenate([at[a], at[b]]), np.concatenate([row[a], row[b]])
        node = ((np.cumsum(split) - 1)[node] + count * right).astype(np.int32)
        nodes, left = 2 * count, np.tile(left[split] - 1, 2)
    return Grown(np.concatenate(levels).astype(np.int32), np.concatenate(values))


def _reached(rows: Rows, top: list[tuple[int, int]], bins: Bins) -> np.ndarray:
    """The node of ``top`` that each row ends in; nodes are pairs of the split and the left child, with the right one after it."""
    node = np.zeros(len(rows.target), np.int64)
    for v, (at, child) in enumerate(top):
        if at < 0:
            continue
        i = int(np.searchsorted(bins.first, at, "right")) - 1
        a, b = np.searchsorted(rows.bin, bins.first[i:i + 2])
        right = np.full(len(node), bins.zero[i] > at)
        right[rows.row[a:b]] = rows.bin[a:b] > at
        node = np.where(node == v, child + right, node)
    return node


def _split_large(x: np.ndarray, tree: int, node: int, bins: Bins, growth: Growth) -> tuple[int, float, float, float]:
    """Split, weights of both sides and mean target of a node whose sums by bin are ``x``."""
    allowed = np.random.default_rng([growth.seed, tree, node]).random(len(bins.features)) < growth.subset
    (at, first, zero, last), _ = boosting._best_split(x, bins, allowed, growth.leaf)
    if at < 0 and growth.subset < 1:
        (at, first, zero, last), _ = boosting._best_split(x, bins, ~allowed, growth.leaf)
    whole = x[1, -1]
    left = x[1, first:at + 1].sum() + (whole - x[1, first:last + 1].sum() if at >= zero else 0.0)
    return int(at), left, whole - left, x[0, -1] / whole


def _joined(top: list[tuple[int, int]], below: Iterable[tuple[list[int], Grown]]) -> Grown:
    """One tree of the top nodes and the trees below some of them."""
    at, child, value, first = [np.array([a for a, _ in top])], [np.array([[c, c + 1] for _, c in top]).T], [np.zeros(len(top))], len(top)
    for v, tree in below:
        values = np.zeros(len(tree.at))
        values[tree.at < 0] = tree.values
        children, roots = tree.children(len(v)) + first, slice(len(v))
        # The top nodes themselves become the roots of the trees below them.
        at[0][v], child[0][:, v], value[0][v] = tree.at[roots], children[:, roots], values[roots]
        at, child, value, first = [*at, tree.at], [*child, children], [*value, values], first + len(values)
    at, child, value = np.concatenate(at), np.concatenate(child, axis=1), np.concatenate(value)
    level, splits, leaves = np.zeros(1, np.int64), [], []
    while len(level):
        split = at[level] >= 0
        splits.append(at[level])
        leaves.append(value[level[~split]])
        level = child[:, level[split]].ravel()
    return Grown(np.concatenate(splits).astype(np.int32), np.concatenate(leaves))


class RowEntries:
    """The bins of each row's entries, one row after the other."""

    def __init__(self, rows: Rows) -> None:
        self.bin = rows.bin[np.argsort(rows.row, kind="stable")]
        self.count = np.bincount(rows.row, minlength=len(rows.target))
        self.first = np.cumsum(self.count) - self.count

    def sums(self, members: np.ndarray, target: np.ndarray, weight: np.ndarray, bins: int) -> np.ndarray:
        """Weighted targets and weights of some rows by bin, and in all as the last entry."""
        count = self.count[members]
        at = self.bin[np.repeat(self.first[members] - np.cumsum(count) + count, count) + np.arange(count.sum())]
        parts = weight[members] * target[members], weight[members]
        return np.array([np.append(np.bincount(at, np.repeat(x, count), bins), x.sum()) for x in parts])


def grown_whole(rows: Rows, entries: RowEntries, bins: Bins, growth: Growth, tree: int) -> Grown:
    """A tree on rows that lie in one task."""
    weight, random = growth.weights(tree, rows), np.random.default_rng([growth.seed, tree, 0])
    members = np.flatnonzero(weight > 0)
    if entries.count[members].sum() < LARGE:
        return grown(rows, weight, bins, growth, random, growth.depth)
    top, below, root, depths, roots = [(-1, 0)], [], np.full(len(weight), -1), [], []
    # Targets around zero lose the least when sums are subtracted.
    mean = np.average(rows.target, weights=weight)
    target = rows.target - mean
    open_ = [(0, members, entries.sums(members, target, weight, len(bins.upper)), growth.depth)]
    while open_:
        v, members, sums, depth = open_.pop()
        if sums is None or not depth:
            root[members] = len(roots)
            roots.append(v)
            depths.append(depth)
            continue
        at, *_, center = _split_large(sums, tree, v, bins, growth)
        if at < 0:
            below.append(([v], Grown(np.array([-1]), np.array([center + mean]))))
            continue
        i = int(np.searchsorted(bins.first, at, "right")) - 1
        a, b = np.searchsorted(rows.bin, bins.first[i:i + 2].astype(rows.bin.dtype))
        right = np.full(len(weight), bins.zero[i] > at)
        right[rows.row[a:b]] = rows.bin[a:b] > at
        right = right[members]
        sides = [members[~right], members[right]]
        size = [int(entries.count[side].sum()) for side in sides]
        less, found = int(size[1] < size[0]), [None, None]
        if max(size) >= LARGE:
            found[less] = entries.sums(sides[less], target, weight, len(bins.upper))
            found[1 - less] = sums - found[less]
        top[v] = at, len(top)
        open_ += [(len(top) + k, sides[k], found[k] if size[k] >= LARGE else None, depth - 1) for k in (0, 1)]
        top += [(-1, 0), (-1, 0)]
    if roots:
        below.append((roots, grown(rows, weight, bins, growth, random, np.array(depths), root)))
    return _joined(top, below)


# ------------------------------------------------- tables too large for one task

def _grow_dealt(dealt: RDD[Rows], numbers: list[int], bins: Bins, shared, growth: Growth) -> list[Grown]:
    """Trees on rows that are dealt to several tasks."""
    most, room = boosting.ONE_TASK_BYTES // 8, max(1, boosting.ONE_TASK_BYTES // (16 * len(bins.upper) + 16))
    count, entries = dealt.map(lambda rows: np.array([len(rows.target), len(rows.bin)])).reduce(np.add)
    tops = {t: [(-1, 0)] for t in numbers}
    depth = {(t, 0): 0 for t in numbers}
    final: dict[tuple[int, int], float] = {}
    large = list(depth)
    while large:
        now, large = large[:room], large[room:]
        tree_tops = {t: tops[t] for t, _ in now}

        def sums(blocks: Iterable[Rows], now=now, tree_tops=tree_tops) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
            found, cells = {key: np.zeros((2, len(shared.value.upper) + 1)) for key in now}, len(shared.value.upper)
            for rows in blocks:
                for t, top in tree_tops.items():
                    weight, node = growth.weights(t, rows), _reached(rows, top, shared.value)
                    for v in (v for tree, v in now if tree == t):
                        inside = weight * (node == v)
                        for part, x in zip(found[t, v], (inside * rows.target, inside)):
                            part[:-1] += np.bincount(rows.bin, x[rows.row], cells)
                            part[-1] += x.sum()
            yield from found.items()

        splits = dealt.mapPartitions(sums).reduceByKey(np.add, min(len(now), dealt.getNumPartitions())) \
            .map(lambda x: (x[0], _split_large(x[1], *x[0], shared.value, growth))).collect()
        for (t, v), (at, left, right, mean) in sorted(splits):
            if at < 0:
                final[t, v] = mean
                continue
            child = len(tops[t])
            tops[t][v] = at, child
            tops[t] += [(-1, 0), (-1, 0)]
            for side, weight in enumerate((left, right)):
                depth[t, child + side] = depth[t, v] + 1
                if weight * entries / count > most and depth[t, v] + 1 < growth.depth:
                    large.append((t, child + side))
    parts = [(t, v) for t, top in tops.items() for v, (at, _) in enumerate(top) if at < 0 and (t, v) not in final]
    place = {part: i for i, part in enumerate(parts)}

    def deal(rows: Rows) -> Iterator[tuple[int, Rows]]:
        for t, top in tops.items():
            weight, node = growth.weights(t, rows), _reached(rows, top, shared.value)
            for v in np.unique(node[weight > 0]).tolist():
                if (t, v) in place:
                    inside = (node == v) & (weight > 0)
                    held = inside[rows.row]
                    number = (np.cumsum(inside) - 1).astype(np.int32)
                    yield place[t, v], Rows(rows.bin[held], number[rows.row[held]], rows.target[inside], weight[inside], rows.key)

    def finish(part: tuple[int, Iterable[Rows]]) -> tuple[int, Grown]:
        (t, v), rows = parts[part[0]], whole(part[1])
        return part[0], grown(rows, rows.weight, shared.value, growth, np.random.default_rng([growth.seed, t, v]), growth.depth - depth[t, v])

    below: dict[int, dict[int, Grown]] = {t: {} for t in numbers}
    for i, tree in dealt.flatMap(deal).groupByKey(len(parts), int).map(finish).collect() if parts else []:
        below[parts[i][0]][parts[i][1]] = tree
    for (t, v), mean in final.items():
        below[t][v] = Grown(np.array([-1]), np.array([mean]))
    return [_joined(tops[t], [([v], tree) for v, tree in below[t].items()]) for t in numbers]


def forest(train: DataFrame, label: str, features: str, trees: int, growth: Growth, most_bins: int = 32) -> ForestScorer:
    """The mean of ``trees`` trees, each grown on its own sample of the rows."""
    bins, shared, packed, size = boosting.packed_rows(train, features, label, most_bins)
    sc = train.sparkSession.sparkContext
    if size <= boosting.ONE_TASK_BYTES:
        held = sc.broadcast(packed.collect())
        packed.unpersist()

        def grow(numbers: Iterable[int]) -> Iterator[tuple[int, Grown]]:
            rows = whole(map(pickle.loads, held.value))
            entries = RowEntries(rows)
            for t in numbers:
                yield t, grown_whole(rows, entries, shared.value, growth, t)

        found = sc.parallelize(range(trees), min(trees, 4 * sc.defaultParallelism)).mapPartitions(grow).collect()
        held.unpersist()
        return ForestScorer(bins, [tree for _, tree in sorted(found, key=lambda x: x[0])], features)
    dealt = boosting.dealt_rows(packed, size)
    try:
        done: list[Grown] = []
        for first in range(0, trees, TREES_AT_ONCE):
            done += _grow_dealt(dealt, list(range(first, min(trees, first + TREES_AT_ONCE))), bins, shared, growth)
        return ForestScorer(bins, done, features)
    finally:
        dealt.unpersist()


def _add_values(x: np.ndarray, total: np.ndarray, inner: np.ndarray, split: np.ndarray, cut: np.ndarray, child: np.ndarray, values: np.ndarray) -> None:
    """Adds a tree's value to the total of each row, whose bins are in ``x`` feature by feature."""
    row = np.arange(len(total))
    node = np.zeros(len(total), np.int64)
    while len(row):
        for _ in range(STEPS):    # a leaf's children are the leaf itself
            node = child.take(2 * node + (x.take(split.take(node) + row) > cut.take(node)))
        moving = inner.take(node)
        total[row[~moving]] += values[node[~moving]]
        row, node = row[moving], node[moving]


class ForestScorer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """prediction = mean of the trees' values."""

    model = Param(Params._dummy(), "model", "bins and trees as numpy arrays, in base64", TypeConverters.toString)
    features = Param(Params._dummy(), "features", "input vector column", TypeConverters.toString)

    def __init__(self, bins: Bins | None = None, trees: list[Grown] = (), features: str = "features"):
        super().__init__()
        if bins is not None:
            file = io.BytesIO()
            np.savez(file, features=bins.features, first=bins.first, zero=bins.zero, upper=bins.upper, at=np.concatenate([t.at for t in trees]),
                     values=np.concatenate([t.values for t in trees]), nodes=[len(t.at) for t in trees], leaves=[len(t.values) for t in trees])
            self._set(model=base64.b64encode(file.getvalue()).decode())
        self._set(features=features)

    def trees(self) -> tuple[Bins, list[Grown]]:
        x = np.load(io.BytesIO(base64.b64decode(self.getOrDefault(self.model))))
        parts = (np.split(x[a], np.cumsum(x[n])[:-1]) for a, n in (("at", "nodes"), ("values", "leaves")))
        return Bins(x["features"], x["first"], x["zero"], x["upper"]), [Grown(*tree) for tree in zip(*parts)]

    def _transform(self, df: DataFrame) -> DataFrame:
        model = df.sparkSession.sparkContext.broadcast(self.trees())

        @F.arrow_udf("double")
        def score(vectors: pa.Array) -> pa.Array:
            bins, trees = model.value
            row, feature, value, _ = boosting._entries(vectors)
            known = np.isin(feature, bins.features)
            row, feature, value = row[known], feature[known], value[known]
            column = np.searchsorted(bins.features, feature)
            value, zero = bins.of(feature, value) - bins.first[column], bins.zero - bins.first[:-1]
            parts = []
            for i in range(0, len(vectors), SCORED_ROWS):
                n, (a, b) = min(SCORED_ROWS, len(vectors) - i), np.searchsorted(row, (i, i + SCORED_ROWS))
                # Rows of one node all need the same feature, so its values lie side by side.
                x = np.repeat(zero.astype(np.int16), n)
                x[column[a:b] * n + row[a:b] - i] = value[a:b]
                parts.append((x, np.zeros(n)))
            of_bin = np.repeat(np.arange(len(bins.features)), np.diff(bins.first))
            for tree in trees:
                inner = tree.at >= 0
                split, cut = np.zeros(len(inner), np.int64), np.zeros(len(inner), np.int16)
                split[inner] = of_bin[tree.at[inner]]
                cut[inner] = tree.at[inner] - bins.first[split[inner]]
                child, values = tree.children().T.ravel(), np.zeros(len(inner))
                values[~inner] = tree.values
                for x, total in parts:
                    _add_values(x, total, inner, split * len(total), cut, child, values)
            return pa.array(np.concatenate([np.empty(0), *(total for _, total in parts)]) / len(trees))

        return df.withColumn("prediction", score(F.col(self.getOrDefault(self.features))))
