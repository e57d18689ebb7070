"""Near-duplicate documents by circulant MinHash, confirmed by exact Jaccard similarity.

A document's set holds its distinct runs of ``SHINGLE`` words, with A to Z in lower case.  Documents
are linked when the sets' intersection is at least ``similarity`` percent of their union, and a
group is everything that links connect.

1. Signatures.  One permutation scatters the shingles; a second one, shifted circularly by one more
   place for each coordinate, gives all coordinates.  Bands of coordinates are hashed to buckets.
2. Documents with equal sets are one class, so that copies, however many, are compared once.
3. Classes that share a bucket are candidates, joined to the bucket's first one only.  No pairs of a
   bucket are listed: connected candidates form a cluster, and each class's set is sent once to the
   task that has its cluster.  There, a search from document to document finds the links that connect
   them and compares each set only with those not yet reached.
4. A cluster with more shingles than ``CLUSTER_SHINGLES`` is cut into blocks, and each pair of blocks
   is a task of its own, so memory stays bounded and no link is lost.

The lower the limit, the more bands of ``ROWS`` coordinates there are: a pair just at the limit misses
every bucket with a chance of at most ``MISSED``, and more similar ones far more rarely.

Defined results: a text of fewer than ``SHINGLE`` words has one shingle, all of it; a null or blank
one has none and is linked with nothing.  Rows that repeat an id are one document.  Rows without an
id stand alone: their component is null and they are kept.  An empty table gives an empty result.
Other columns are never looked at, whatever their names.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakproof.llm.components import connected_components
from leakproof.llm.storage import written
from leakproof.llm.words import Texts, mix, runs, slices, whole_runs, words

SHINGLE = 5
SIMILARITY = 85
ROWS = 7
MISSED = 1 / 200_000
CLUSTER_SHINGLES = 4_000_000


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, one text after the other, and where each text's begin."""
    found = words(texts, lower=True)
    n_words = np.diff(found.first)
    values = runs(found.hash, SHINGLE)[whole_runs(found, SHINGLE)]
    sizes = np.maximum(n_words - SHINGLE + 1, 0)
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE))
    if len(short):
        whole = np.empty(len(short), np.uint64)
        for n in range(1, SHINGLE):
            those = n_words[short] == n
            whole[those] = runs(found.hash, n)[found.first[:-1][short[those]]]
        values = np.insert(values, np.cumsum(sizes)[short], whole)
        sizes[short] = 1
    edges = np.concatenate([[0], np.cumsum(sizes)])
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if b - a > 1:
            values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[edges[:-1][sizes > 0]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[edges]


def n_bands(similarity: int) -> int:
    """How many bands it takes to miss a pair of that similarity, in percent, no more often than ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log1p(-(min(similarity, 99) / 100) ** ROWS))


def band_hashes(values: np.ndarray, first: np.ndarray, bands: int, rows: int = ROWS) -> np.ndarray:
    """One row of ``bands`` hashes for each non-empty set; set ``i`` begins at ``first[i]``."""
    # The first permutation.  Each coordinate's minimum is over the second one, shifted by one place more.
    place = (mix(values) >> np.uint64(32)).astype(np.uint32)
    moved, high = np.empty_like(place), np.empty_like(place)
    out = np.empty((len(first), bands), np.uint64)
    for band in range(bands):
        held = np.full(len(first), band + 1, np.uint64)
        for row in range(rows):
            np.add(place, np.uint32(band * rows + row), out=moved)
            moved *= np.uint32(0x85EBCA6B)
            np.right_shift(moved, np.uint32(15), out=high)
            moved ^= high
            moved *= np.uint32(0xC2B2AE35)
            held = mix(held + np.minimum.reduceat(moved, first))
        out[:, band] = held
    return out


def _sign(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(1)):
            values, edges = shingle_sets(texts)
            sizes = np.diff(edges)
            some = sizes > 0
            a, b = np.zeros((2, len(texts)), np.uint64)
            bands = np.empty((0, n), np.uint64)
            if some.any():
                first = edges[:-1][some]
                a[some] = np.add.reduceat(mix(values), first)
                b[some] = np.add.reduceat(mix(values ^ np.uint64(0x5851F42D4C957F2D)), first)
                bands = band_hashes(values, first, n)
            offsets = np.concatenate([[0], np.cumsum(some * n)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.first, len(texts)), pa.array(sizes), pa.array(a.view(np.int64)), pa.array(b.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.reshape(-1).view(np.int64)))],
                names=["doc_id", "n_shingles", "a", "b", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column("text")):
            values, edges = shingle_sets(texts)
            rows = batch.slice(texts.first, len(texts))
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in ("doc_id", "cluster", "blocks")), pa.array([values[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())],
                names=["doc_id", "cluster", "blocks", "shingles"])


def links(sets: list[np.ndarray], similarity: int = SIMILARITY) -> Iterator[tuple[int, int]]:
    """Links between similar sets that connect all that similar pairs connect, one fewer than sets in each group."""
    sizes = np.array([len(s) for s in sets])
    _, shared, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    edges = np.concatenate([[0], np.cumsum(sizes)])
    order = np.argsort(shared, kind="stable")
    holders, values = owner[order], shared[order]     # who holds each shingle, by shingle
    begin = np.concatenate([[0], np.cumsum(counts)])
    left = np.ones(len(sets), bool)
    n_left = n_held = len(sets)
    for root in range(len(sets)):
        if not left[root]:
            continue
        left[root] = False
        n_left -= 1
        reached = [root]
        while reached and n_left:
            if n_left * 2 < n_held:    # forget those reached already
                holders, values, n_held = holders[keep := left[holders]], values[keep], n_left
                begin = np.concatenate([[0], np.cumsum(np.bincount(values, minlength=len(counts)))])
            one = reached.pop()
            own = shared[edges[one]:edges[one + 1]]
            lengths = begin[own + 1] - begin[own]
            at = np.repeat(begin[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            common = np.bincount(holders[at], minlength=len(sets))
            near = np.flatnonzero(left & (100 * common >= similarity * (sizes[one] + sizes - common)))
            left[near] = False
            n_left -= len(near)
            reached += near.tolist()
            yield from ((one, other) for other in near.tolist())


def _link(cluster: pd.DataFrame, similarity: int) -> pd.DataFrame:
    ids = cluster["doc_id"].to_numpy()
    found = list(links([np.frombuffer(s, np.uint64) for s in cluster["shingles"]], similarity))
    return pd.DataFrame({"a": ids[[a for a, _ in found]], "b": ids[[b for _, b in found]]}, dtype="int64")


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY, cluster_shingles: int = CLUSTER_SHINGLES) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest id in the document's group; the document that has it is kept.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    bands = n_bands(similarity)
    signed = written(docs.mapInArrow(
        lambda batches: _sign(batches, bands), "doc_id bigint, n_shingles bigint, a bigint, b bigint, bands array<bigint>"), "signatures")
    known = signed.filter("n_shingles > 0 and doc_id is not null")
    classes = written(known.groupBy("a", "b").agg(F.min("doc_id").alias("first")), "equal-sets")

    firsts = known.join(classes.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).filter("hub <> last")
    clusters = connected_components(banded.join(buckets, "band").select("doc_id", "hub"))

    members = clusters.unionByName(clusters.select(F.col("component").alias("node"), "component")).distinct()
    members = members.join(firsts.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / cluster_shingles).cast("int").alias("blocks"))
    members = members.join(sizes, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"), "blocks").distinct()
    sets = docs.join(members, "doc_id").mapInArrow(_sets, "doc_id bigint, cluster bigint, blocks int, shingles binary")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    paired = sets.select("*", block.alias("block")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    found = paired.groupBy("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")) \
        .applyInPandas(lambda cluster: _link(cluster, similarity), "a bigint, b bigint")
    # Classes that share an id are one document.
    same = known.join(classes, ["a", "b"]).filter("doc_id <> first").select("doc_id", "first")
    again = same.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").toDF("a", "b")
    groups = connected_components(found.unionByName(again))

    grouped = signed.select("doc_id", "n_shingles", "a", "b").join(classes, ["a", "b"], "left") \
        .join(groups.withColumnRenamed("node", "first"), "first", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", F.when(F.col("n_shingles") > 0, F.col("first")), "doc_id"))
    return grouped.select("doc_id", "n_shingles", component.alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns as they were."""
    return docs.join(near_duplicates(docs, similarity).filter("not kept").select("doc_id"), "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])
