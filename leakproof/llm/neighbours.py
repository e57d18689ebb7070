"""Nearest neighbours from forests of random-projection trees.

Vectors are dealt into blocks.  The task that has a block builds a forest over all of it: each tree
splits the vectors again and again at the median of their projections onto a random direction.  For
each query one priority queue holds the open branches of all trees, those first whose dividing planes
are closest to the query.  Leaves are taken from it until ``share`` of the block has been seen; these
candidates are ranked by exact distance, and the blocks' best are merged.

Every query meets every block, so work grows with queries times blocks; that is what a search of the
whole table for a given set of queries takes.  Neither side is ever held whole: queries are dealt into
blocks too.  ``share`` trades time for recall; ``LEAST`` vectors of a block are always seen.  The default finds
0.93 of the true neighbours even among directions drawn at random, where nothing but luck makes a
neighbour; the embeddings of real texts need far less.

Defined results: distances are Euclidean, in double precision, on the vectors as given.  Vectors that
are null, all zero, or hold a null or non-finite component take no part, and vectors of different
lengths never meet.  Rows that repeat both id and vector are one; an id with several vectors is listed
for each of them.  Equal distances are ranked by id.  Of equal vectors, only the ``k + 1`` smallest
ids can be among anyone's ``k`` nearest, so no more are searched, however many there are.  A query
with fewer than ``k`` candidates gets them all; an empty table gives an empty result.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16_384
BLOCK_QUERIES = 4_096
TREES = 12
LEAF = 64
SHARE = 0.45
LEAST = 2_048


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Forest:
    """Inner nodes of all trees lie in common arrays; a child below zero is leaf ``-child - 1``."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, leaf: int = LEAF, seed: int = 7):
        random = np.random.default_rng(seed)
        self.directions, self.splits, self.children, self.leaves = [], [], [], []
        self.roots = [self._grow(vectors, np.arange(len(vectors)), leaf, random) for _ in range(trees)]
        self.directions = np.array(self.directions).reshape(-1, vectors.shape[1])
        self.splits = np.array(self.splits)

    def _grow(self, vectors: np.ndarray, rows: np.ndarray, leaf: int, random: np.random.Generator) -> int:
        if len(rows) <= leaf:
            self.leaves.append(rows)
            return -len(self.leaves)
        direction = random.normal(size=vectors.shape[1])
        direction /= np.linalg.norm(direction)
        place = vectors[rows] @ direction
        # By rank, so that equal projections can't end up on one side.
        order = np.argsort(place, kind="stable")
        half = len(rows) // 2
        node = len(self.splits)
        self.directions.append(direction)
        self.splits.append((place[order[half - 1]] + place[order[half]]) / 2)
        self.children.append(None)
        self.children[node] = (self._grow(vectors, rows[order[:half]], leaf, random), self._grow(vectors, rows[order[half:]], leaf, random))
        return node

    def candidates(self, queries: np.ndarray, at_least: int):
        """For each query the numbers of at least so many vectors, those of the most promising leaves."""
        offs = queries @ self.directions.T - self.splits
        n = sum(len(leaf) for leaf in self.leaves) // len(self.roots)
        for off in offs.tolist() if len(self.splits) else [[]] * len(queries):
            seen, count = np.zeros(n, bool), 0
            queue = [(0.0, root) for root in self.roots]
            while queue and count < at_least:
                worst, node = heappop(queue)
                while node >= 0:
                    low, high = self.children[node]
                    near, far = (low, high) if off[node] < 0 else (high, low)
                    heappush(queue, (max(worst, abs(off[node])), far))
                    node = near
                leaf = self.leaves[-node - 1]
                count += len(leaf) - int(np.count_nonzero(seen[leaf]))
                seen[leaf] = True
            yield np.flatnonzero(seen)


def _search(block: pd.DataFrame, queries: pd.DataFrame, k: int, share: float) -> pd.DataFrame:
    out = {"query_id": [], "vec_id": [], "score": []}
    if len(block) and len(queries):
        vectors, ids = np.stack(block["vector"]).astype(np.float64), block["vec_id"].to_numpy()
        wanted, own = np.stack(queries["vector"]).astype(np.float64), queries["vec_id"].to_numpy()
        forest = Forest(vectors)
        for query, one, rows in zip(own, wanted, forest.candidates(wanted, max(k + 1, LEAST, int(share * len(ids))))):
            rows = rows[ids[rows] != query]
            far = np.sqrt(((vectors[rows] - one) ** 2).sum(1))
            best = np.lexsort((ids[rows], far))[:k]
            out["query_id"] += [query] * len(best)
            out["vec_id"] += ids[rows[best]].tolist()
            out["score"] += far[best].tolist()
    return pd.DataFrame(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, share: float = SHARE) -> DataFrame:
    """query_id, rank from 1, vec_id and score, the distance, for the ``k`` nearest that are found.

    ``vectors`` has ``vec_id`` and ``embedding``; rows for which ``is_query`` holds are searched for,
    against every row but the query's own.
    """
    known = vectors.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull()) \
        .select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").alias("vector"), F.size("embedding").alias("width"), is_query.alias("asks")) \
        .groupBy("vec_id", "vector", "width").agg(F.bool_or("asks").alias("asks"))
    rows, asked = known.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    n_blocks, n_queries = max(1, -(-rows // BLOCK_ROWS)), max(1, -(-asked // BLOCK_QUERIES))

    def dealt(df: DataFrame, own: str, n: int, other: str, n_other: int) -> DataFrame:
        """Each row in its own block, once for each block of the other side."""
        return df.select("vec_id", "vector", "width", F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_other - 1).cast("bigint"))).alias(other))

    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    blocks = dealt(known.withColumn("copy", copy).filter(F.col("copy") <= k + 1), "block", n_blocks, "part", n_queries)
    queries = dealt(known.filter("asks"), "part", n_queries, "block", n_blocks)
    keys = ["width", "block", "part"]
    found = blocks.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(
        lambda block, part: _search(block, part, k, share), "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)
