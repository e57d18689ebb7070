"""Bounded top-k aggregates and distributed sorted ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakproof.session import cut_lineage

# Sub-groups a group is spread over before its k smallest values are merged.
SPREAD = 256


def smallest_k(df: DataFrame, groups: list[str], value: Column, k: int, distinct: bool = False,
               name: str = "examples") -> DataFrame:
    """Per group, an array of the k smallest values (ascending), nulls ignored.

    Memory stays bounded: a group is spread over ``SPREAD`` sub-groups, each
    keeps its k smallest values through a (spillable) window sort, and only
    those ``k * SPREAD`` candidates per group are collected and merged.  Which
    sub-group a value lands in does not change the answer.
    """
    v = df.select(*groups, value.alias("__v")).filter(F.col("__v").isNotNull())
    if distinct:
        v = v.distinct()
        spread = F.abs(F.hash(F.col("__v"))) % SPREAD
    else:
        spread = F.floor(F.rand(17) * SPREAD)
    w = Window.partitionBy(*groups, "__s").orderBy("__v")
    cands = v.withColumn("__s", spread).withColumn("__i", F.row_number().over(w)).filter(F.col("__i") <= k)
    merged = cands.groupBy(*groups).agg(F.collect_list("__v").alias("__all"))
    return merged.select(*groups, F.slice(F.array_sort(F.col("__all")), 1, k).alias(name))


def sorted_rank(df: DataFrame, order: list[str], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Global 1-based rank by ``order`` without a single-partition window.

    Rows are range-partitioned on the order columns (partition i holds smaller
    keys than partition i+1), ranked inside each partition, and shifted by the
    row counts of the partitions before them (a table of one row per
    partition).  Range bounds come from a sample, and another read of the plan
    may draw other bounds, so the partitioned rows are written once with their
    partition number and both steps read those.
    """
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = cut_lineage(df.repartitionByRange(n, *order).withColumn("__pid", F.spark_partition_id()))
    sizes = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__c"))
    offsets = sizes.select("__pid", F.coalesce(
        F.sum("__c").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    ).alias("__off"))
    within = Window.partitionBy("__pid").orderBy(*order)
    ranked = ranged.withColumn("__within", F.row_number().over(within)).join(F.broadcast(offsets), "__pid")
    return ranked.withColumn(rank_col, F.col("__within") + F.col("__off")).drop("__pid", "__within", "__off")
