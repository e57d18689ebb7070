"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakproof.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for nodes that aren't that one.

    ``edges`` has two bigint columns, in either direction and with repeats.  Each round links, for
    every node, first its larger neighbours and then its smaller ones to the smallest it knows.  That
    keeps components whole and turns each into a star around its smallest node in a logarithmic
    number of rounds.  Every round is two aggregates and two joins over the edges, written to the
    shared work folder; the driver only sees a count and a checksum.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    now = written(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
                  .filter("node <> component").distinct(), "graph")
    state = None
    while True:
        both = now.unionByName(now.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.least("node", F.min("component")).alias("least"))
        larger = both.join(least, "node").filter("component > node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        least = larger.groupBy("node").agg(F.min("component").alias("least"))
        smaller = larger.join(least, "node").select(F.col("component").alias("node"), F.col("least").alias("component")) \
            .unionByName(least.select("node", F.col("least").alias("component"))).filter("node <> component")
        now = written(smaller.distinct(), "graph")
        before, state = state, now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return now
