"""Numbers the rows of a table in a given order, whatever its size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leakproof.llm.storage import written


def placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place``, their number from 0 in the given order.

    Tasks get ranges of the order and number their own rows; their totals, one row a task, shift them.
    """
    sorted_rows = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "sorted-rows")
    part = F.shiftright("at", 33).alias("part")
    totals = sorted_rows.groupBy(part).agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shifts = totals.select("part", F.coalesce(before, F.lit(0)).alias("shift"))
    return sorted_rows.select("*", part).join(F.broadcast(shifts), "part") \
        .withColumn("place", F.col("shift") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))).drop("part", "shift", "at")
