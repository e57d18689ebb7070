"""Exact deduplication that splits off the heavy hitters.

Two texts are equal when they are identical after every ASCII white-space character is deleted.
A text that a large share of all rows repeats would put all of them into one task if rows were
simply shuffled by digest.  So the frequent digests are found first with Misra-Gries counters, the
row that stays is settled for each of them by an ordinary aggregate, and those few winners are
broadcast: copies of frequent texts are judged where they are read.  All other rows are shuffled
by digest, where no group can be large any more.

Defined results: a null text counts as empty, and all empty texts are equal.  Of equal texts the
longest original stays, then the smallest ``doc_id``; rows without an id come last.  Rows that
repeat both id and text are one document: ``exact_duplicates`` marks each of them alike and
``drop_exact_duplicates`` leaves one.  An empty table gives an empty result.  Other columns are
never looked at, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakproof.llm.storage import written

# Counters of each task, and so the most digests that are ever broadcast.
COUNTERS = 1024
WHITE_SPACE = " \t\n\v\f\r"


def normalised(text: Column) -> Column:
    """The text without ASCII white space; a null is an empty text."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _digests(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        F.sha2(normalised(F.col("text")), 256).alias("text_sha256"),
        F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
    )


def misra_gries(batches: Iterator[pa.RecordBatch], counters: int) -> Iterator[pa.RecordBatch]:
    """The task's ``counters`` candidates for frequent digests, with counts that are never too high.

    When more digests than counters are at hand, the largest count that doesn't fit is taken from
    all.  Each value taken off one digest is so taken off ``counters`` others too, which keeps every
    count within ``rows / (counters + 1)`` of the truth.
    """
    held: dict[str, int] = {}
    rows = 0
    for batch in batches:
        rows += batch.num_rows
        for x in batch.column(0).value_counts().to_pylist():
            held[x["values"]] = held.get(x["values"], 0) + x["counts"]
        if len(held) > counters:
            off = int(np.partition(np.fromiter(held.values(), np.int64, len(held)), -counters - 1)[-counters - 1])
            held = {k: v - off for k, v in held.items() if v > off}
    yield pa.RecordBatch.from_pydict(
        {"text_sha256": pa.array(held.keys(), pa.string()), "found": pa.array(held.values(), pa.int64()),
         "rows": pa.array([rows] + [0] * (len(held) - 1) if held else [], pa.int64())})


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Every digest that more than ``2 / (counters + 1)`` of all rows hold, and at most ``counters`` in all.

    A digest of that frequency keeps more than ``rows / (counters + 1)`` when the tasks' counts are
    added up, and since all counts together are at most ``rows``, no more than ``counters`` digests
    can keep so much.
    """
    found = digests.select("text_sha256").mapInArrow(
        lambda batches: misra_gries(batches, counters), "text_sha256 string, found bigint, rows bigint")
    found = written(found, "frequent-digests")
    total = found.agg(F.sum("rows")).first()[0] or 0
    return (found.groupBy("text_sha256").agg(F.sum("found").alias("found"))
            .filter(F.col("found") > total / (counters + 1)).select("text_sha256"))


def _first() -> list[Column]:
    return [F.col("n_chars").desc(), F.col("doc_id").asc_nulls_last()]


def _winners(digests: DataFrame, counters: int) -> DataFrame:
    """For each frequent digest the row that stays and the number of rows: at most ``counters`` rows."""
    frequent = F.broadcast(frequent_digests(digests, counters))
    longest = digests.join(frequent, "text_sha256").groupBy("text_sha256", "n_chars").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n"))
    best = longest.groupBy("text_sha256").agg(
        F.max_by("doc_id", "n_chars").alias("keep_id"), F.max("n_chars").alias("keep_chars"), F.sum("n").alias("group_size"))
    return F.broadcast(written(best, "frequent-winners"))


def exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256."""
    digests = written(_digests(docs), "text-digests")
    winners = _winners(digests, counters)
    heavy = digests.join(winners, "text_sha256")
    same = Window.partitionBy("text_sha256")
    light = digests.join(winners, "text_sha256", "left_anti").select(
        "*",
        F.first("doc_id").over(same.orderBy(*_first())).alias("keep_id"),
        F.count(F.lit(1)).over(same).alias("group_size"),
    )
    out = ["doc_id", "keep_id", "group_size", "text_sha256"]
    return heavy.select(*out).unionByName(light.select(*out)).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were.

    Copies of frequent texts go before anything is shuffled; the rest is shuffled once.
    """
    winners = _winners(written(_digests(docs), "text-digests"), counters)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, "doc_id", F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
                       F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))
    beaten = F.col("keep_chars").isNotNull() & ~(
        F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("n_chars") == F.col("keep_chars")))
    rows = rows.join(winners, "text_sha256", "left").filter(~beaten)
    rank = F.row_number().over(Window.partitionBy("text_sha256").orderBy(*_first()))
    return rows.withColumn("rank", rank).filter("rank = 1").select("row.*")
