"""A manifest of hashes that shows which rows of a dataset have changed.

Every row is a leaf, the SHA-256 of its fields.  The rows of a source, in the order of their ids,
are the leaves of one tree, whose nodes are the hash of up to ``FAN`` children's hashes; the
sources' roots are the leaves of a last tree, whose root stands for the whole dataset.  A row is
checked against that root alone, with the hashes of its siblings on the way up.

Trees are stored in blocks of ``ROWS`` rows of nodes, up to 4,096 leaves, each worked on by itself.
The roots of a tree's blocks are the leaves of its next round of blocks, until one is left.  Within
a block nodes lie in van Emde Boas order: the upper half of the rows comes first, then each subtree
below it, and each of these parts is laid out in the same way.  So a path from leaf to root touches
few stretches of memory whatever their size, and addresses follow from the node's place alone.

Defined results: null fields are hashed as ``-``, so they differ from empty ones; rows without a
source form a source of their own, which comes first; rows that share source and id are separate
leaves in the order of their hashes, and are compared in that order (where one has changed, others
of the same id may be reported too); an empty table has no leaves, and every row checked against it
is unknown.  Only the five columns of ``FIELDS`` count.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakproof.llm.ordering import placed
from leakproof.llm.storage import written

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN = 16
ROWS = 4
LEAVES = FAN ** (ROWS - 1)
DIGEST = 64
PATH = "array<struct<before string, after string>>"


@dataclass
class Manifest:
    """``leaves``: source, doc_id, copy, leaf, tree and place there.  ``sources``: each tree's number, root and number
    of leaves.  ``blocks`` and ``top_blocks``: the rounds of stored blocks.  ``root``: the dataset's hash, or None."""

    leaves: DataFrame
    sources: DataFrame
    blocks: list[DataFrame]
    top_blocks: list[DataFrame]
    root: str | None


def leaf_hash() -> Column:
    """The hash of a row's fields, each led by its length in bytes."""
    def field(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, FIELDS)), 256)


def size(rows: int) -> int:
    """Nodes of a full tree of ``rows`` rows."""
    return (FAN**rows - 1) // (FAN - 1)


def address(rows: int, depth: int, place: np.ndarray) -> np.ndarray:
    """Where nodes of row ``depth`` (the root's is 0) lie in a block of ``rows`` rows."""
    if rows == 1:
        return np.zeros_like(place)
    top = rows // 2
    if depth < top:
        return address(top, depth, place)
    below = FAN ** (depth - top)
    return size(top) + place // below * size(rows - top) + address(rows - top, depth - top, place % below)


def _height(n: int) -> int:
    """Rows of the blocks of a tree with ``n`` leaves: all of them if there are several, else no more than needed."""
    rows = 1
    while rows < ROWS and FAN ** (rows - 1) < n:
        rows += 1
    return rows


def _build(key: tuple[pa.Scalar, ...], leaves: pa.Table) -> pa.Table:
    """One block: its nodes, from the leaves up."""
    leaves = leaves.sort_by("place")
    n = leaves.column("n")[0].as_py()
    rows = _height(n)
    nodes = np.zeros((size(rows), DIGEST), np.uint8)
    row = "".join(leaves.column("digest").to_pylist()).encode()
    for depth in range(rows - 1, -1, -1):
        nodes[address(rows, depth, np.arange(len(row) // DIGEST))] = np.frombuffer(row, np.uint8).reshape(-1, DIGEST)
        if depth:
            row = "".join(hashlib.sha256(row[i:i + FAN * DIGEST]).hexdigest() for i in range(0, len(row), FAN * DIGEST)).encode()
    return pa.table({"tree": [key[0].as_py()], "block": [key[1].as_py()], "n": [n], "digest": [row.decode()], "nodes": [nodes.tobytes()]},
                    schema=pa.schema({"tree": pa.int64(), "block": pa.int64(), "n": pa.int64(), "digest": pa.string(), "nodes": pa.binary()}))


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """The rounds of blocks over ``tree``, ``n`` (the tree's leaves), ``place`` and ``digest``."""
    rounds, largest = [], leaves.agg(F.max("n")).first()[0] or 0
    while True:
        rounds.append(written(
            leaves.withColumn("block", F.floor(F.col("place") / LEAVES)).groupBy("tree", "block")
            .applyInArrow(_build, "tree bigint, block bigint, n bigint, digest string, nodes binary"), "hash-blocks"))
        if largest <= LEAVES:
            return rounds
        largest = -(-largest // LEAVES)
        leaves = _block_roots(rounds[-1])


def _block_roots(blocks: DataFrame) -> DataFrame:
    """The leaves of the next round: roots of the blocks of trees that have several."""
    return blocks.filter(F.col("n") > LEAVES).select(
        "tree", F.ceil(F.col("n") / LEAVES).alias("n"), F.col("block").alias("place"), "digest")


def _roots(rounds: list[DataFrame]) -> DataFrame:
    done = [blocks.filter(F.col("n") <= LEAVES).select("tree", "digest") for blocks in rounds]
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def _leaves(docs: DataFrame) -> DataFrame:
    # An order of strings by bytes, with the missing source first.
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source")
    return docs.select(source, "doc_id", leaf_hash().alias("leaf"))


def _copy() -> Column:
    return F.row_number().over(Window.partitionBy("source", "doc_id").orderBy("leaf")).alias("copy")


def build(docs: DataFrame) -> Manifest:
    """The manifest of ``docs``, stored in the shared work folder."""
    # Rows that are equal in everything can still go to different tasks.
    in_order = placed(written(_leaves(docs).withColumn("row", F.monotonically_increasing_id()), "leaves"), "source", "doc_id", "leaf", "row").drop("row")
    sources = placed(in_order.groupBy("source").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")), "source") \
        .withColumnRenamed("place", "tree")
    leaves = in_order.join(sources, "source").select("source", "doc_id", "leaf", "tree", "n", (F.col("place") - F.col("first")).alias("place"))
    blocks = _grow(leaves.withColumnRenamed("leaf", "digest").drop("source", "doc_id"))
    sources = written(sources.join(_roots(blocks), "tree").select("tree", "source", "n", F.col("digest").alias("subroot")), "source-roots")
    n_sources = sources.count()
    top_blocks = _grow(sources.select(F.lit(0).cast("bigint").alias("tree"), F.lit(n_sources).cast("bigint").alias("n"),
                                      F.col("tree").alias("place"), F.col("subroot").alias("digest")))
    root = _roots(top_blocks).first()
    return Manifest(leaves, sources, blocks, top_blocks, root and root["digest"])


def _siblings(block: pa.Table, wanted: pa.Table) -> pa.Table:
    """``wanted`` with the path of each of its leaves: what stands beside it in the block, then the block's own path."""
    n, number = block.column("n")[0].as_py(), block.column("block")[0].as_py()
    rows = _height(n)
    nodes = np.frombuffer(block.column("nodes")[0].as_buffer(), np.uint8).reshape(-1, DIGEST)
    above = block.column("path")[0].as_py()
    at = wanted.column("place").to_numpy() - number * LEAVES
    there = min(n - number * LEAVES, LEAVES)
    before, after = [], []
    for depth in range(rows - 1, 0, -1):
        nodes_at, own = np.unique(at, return_inverse=True)
        texts = {run: nodes[address(rows, depth, np.arange(run * FAN, min(run * FAN + FAN, there)))].tobytes().decode() for run in np.unique(nodes_at // FAN).tolist()}
        sides = [(text[:DIGEST * k], text[DIGEST * (k + 1):]) for text, k in zip((texts[i // FAN] for i in nodes_at.tolist()), (nodes_at % FAN).tolist())]
        before.append([sides[i][0] for i in own.tolist()])
        after.append([sides[i][1] for i in own.tolist()])
        at, there = at // FAN, -(-there // FAN)
    for step in above:
        before.append([step["before"]] * len(wanted))
        after.append([step["after"]] * len(wanted))
    flat = lambda steps: pa.array([x for path in zip(*steps) for x in path], pa.string())
    ends = pa.array(np.arange(len(wanted) + 1, dtype=np.int32) * len(before))
    steps = pa.StructArray.from_arrays([flat(before), flat(after)], names=["before", "after"])
    return wanted.append_column("path", pa.ListArray.from_arrays(ends, steps))


def _paths(rounds: list[DataFrame], wanted: DataFrame, above: DataFrame) -> DataFrame:
    """``wanted`` (tree, place and more) with the path to the root; ``above`` has what follows after each tree's own root."""
    found = None
    for i in reversed(range(len(rounds))):
        last = rounds[i].filter(F.col("n") <= LEAVES).join(above, "tree")
        blocks = last if found is None else last.unionByName(
            rounds[i].join(found.select("tree", F.col("place").alias("block"), "path"), ["tree", "block"]))
        asked = (wanted if i == 0 else _block_roots(rounds[i - 1]).select("tree", "place")).withColumn("block", F.floor(F.col("place") / LEAVES))
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in asked.schema) + f", path {PATH}"
        columns = [f.name for f in asked.schema] + ["path"]

        def joined(block: pa.Table, rows: pa.Table) -> pa.Table:
            if len(block) and len(rows):
                return _siblings(block, rows).select(columns)
            return rows.slice(0, 0).append_column("path", pa.array([], pa.list_(pa.struct({"before": pa.string(), "after": pa.string()}))))

        found = blocks.groupBy("tree", "block").cogroup(asked.groupBy("tree", "block")).applyInArrow(joined, schema)
    return found.drop("block")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def check(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """One row for each of ``docs``: whether it is, unchanged, a row of the manifest's dataset.

    Returns doc_id, the recorded ``leaf``, ``subroot`` (of its source) and ``root``, ``path`` (the hashes
    before and after it in each run of siblings, from leaf to root), ``folded_root``, which the row as it
    is now leads to, and ``verified``.  Rows whose source and id the manifest doesn't know have nulls there.
    """
    above = manifest.sources.sparkSession.range(1).select(F.col("id").alias("tree"), F.array().cast(PATH).alias("path"))
    sources = _paths(manifest.top_blocks, manifest.sources.select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("place"), "subroot"), above) \
        .select(F.col("place").alias("tree"), "subroot", "path")
    sources = written(sources, "source-paths")
    now = _leaves(docs).select("source", "doc_id", F.col("leaf").alias("now"), _copy())
    recorded = manifest.leaves.select("source", "doc_id", "leaf", "tree", "place", _copy())
    pairs = written(now.join(recorded, ["source", "doc_id", "copy"], "left").drop("source", "copy"), "compared-leaves")
    proved = _paths(manifest.blocks, pairs.filter("tree is not null"), sources.select("tree", "path")) \
        .join(sources.select("tree", "subroot"), "tree")
    unknown = pairs.filter("tree is null").select("*", F.lit(None).cast(PATH).alias("path"), F.lit(None).cast("string").alias("subroot"))
    root = F.lit(manifest.root)
    return proved.unionByName(unknown).withColumn("folded_root", fold(F.col("now"), F.col("path"))) \
        .select("doc_id", "leaf", "subroot", F.when(F.col("leaf").isNotNull(), root).alias("root"), "path", "folded_root",
                F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"))


def path_digest(path: Column) -> Column:
    """One hash of all siblings on a path, in its order."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
