"""Reproducible hashed ranks without a single-partition window.

Rows are ordered by the lower-case hex SHA-256 of ``key + ':' + seed`` and then
by the key.  A plain ``row_number() over (order by ...)`` would pull every row
into one task, so the rank is built in three distributed steps:

1. every row gets a bucket: the first ``BUCKET_DIGITS`` hex digits of its hash;
2. rows are counted per (group, bucket) and a running offset is taken over that
   small table (at most ``16 ** BUCKET_DIGITS`` rows per group, whatever the
   data size), which is then joined back;
3. ``row_number`` within each (group, bucket) plus the bucket's offset is the
   rank.

Hashes are uniform, so buckets are even and no task sees more than about
``rows / 16 ** BUCKET_DIGITS`` rows, even when one group holds most of the data.
The result is the same under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hex digits of the hash that form a bucket: 65,536 buckets, so the
# offset table stays below 65,536 rows per group at any data size.
BUCKET_DIGITS = 4


def rank_hash(key: Column, seed: int) -> Column:
    return F.sha2(F.concat(key.cast("string"), F.lit(f":{seed}")), 256)


def hashed_rank(df: DataFrame, key: str, seed: int = 42, groups: tuple[str, ...] = (),
                rank_col: str = "rank", total_col: str | None = None,
                limit: int | None = None, hash_key: bool = True) -> DataFrame:
    """Add ``rank_col`` (1-based) ordering rows by hash of ``key`` within ``groups``.

    With ``hash_key=False`` the key itself must be a uniform hex string (for
    example a SHA-256 signature) and rows are ordered by it directly.

    ``total_col`` adds the group's row count.  ``limit`` keeps only rows whose
    rank is at most ``limit``; buckets that cannot reach it are dropped before
    the ranking step, so a top-k costs one pass over the data.
    """
    groups = tuple(groups)
    h = "__rank_hash"
    b = "__rank_bucket"
    order_value = rank_hash(F.col(key), seed) if hash_key else F.lower(F.col(key).cast("string"))
    hashed = df.withColumn(h, order_value).withColumn(b, F.substring(F.col(h), 1, BUCKET_DIGITS))
    counts = hashed.groupBy(*groups, b).agg(F.count(F.lit(1)).alias("__bucket_rows"))
    ordered = Window.partitionBy(*groups).orderBy(b) if groups else Window.orderBy(b)
    offsets = counts.withColumn(
        "__bucket_offset",
        F.coalesce(F.sum("__bucket_rows").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    if total_col:
        whole = Window.partitionBy(*groups) if groups else Window.partitionBy()
        offsets = offsets.withColumn(total_col, F.sum("__bucket_rows").over(whole))
    if limit is not None:
        offsets = offsets.filter(F.col("__bucket_offset") < limit)
    offsets = offsets.drop("__bucket_rows")
    joined = hashed.join(offsets, [*groups, b], "inner")
    within = Window.partitionBy(*groups, b).orderBy(F.col(h), F.col(key))
    ranked = joined.withColumn(rank_col, F.row_number().over(within) + F.col("__bucket_offset"))
    if limit is not None:
        ranked = ranked.filter(F.col(rank_col) <= limit)
    return ranked.drop(h, b, "__bucket_offset")


def fold_of_rank(rank: Column, n: Column, k: Column) -> Column:
    """Fold 1..k of a 1-based rank so that the first ``n mod k`` folds hold one row more."""
    q = F.floor(n / k)
    rem = n - q * k
    big = rem * (q + 1)
    return F.when(rank <= big, F.ceil(rank / (q + 1))).otherwise(rem + F.ceil((rank - big) / q)).cast("int")
