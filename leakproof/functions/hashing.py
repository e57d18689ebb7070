"""Content fingerprints: input signatures and order-free table digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakproof.functions.text import UNIT_SEP


def sha256_hex(c: Column) -> Column:
    return F.sha2(c, 256)


def joined_signature(parts: list[Column], null_as: str | None = None) -> Column:
    """SHA-256 of the parts joined by U+241F.  ``null_as`` writes nulls as that text."""
    if null_as is not None:
        parts = [F.coalesce(p.cast("string"), F.lit(null_as)) for p in parts]
        return sha256_hex(F.concat_ws(UNIT_SEP, *parts))
    return sha256_hex(F.concat_ws(UNIT_SEP, *[p.cast("string") for p in parts]))


def digest_text(c: Column, dtype: str) -> Column:
    """Text form of one value inside a row digest: doubles as round(x*1e6) integers, null as ''."""
    if dtype in ("double", "float"):
        text = F.round(c * F.lit(1e6)).cast("bigint").cast("string")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def row_digest(df: DataFrame, columns: list[str]) -> Column:
    types = dict(df.dtypes)
    return sha256_hex(F.concat_ws(UNIT_SEP, *[digest_text(F.col(c), types[c]) for c in columns]))


def order_free_digest(df: DataFrame, digest: Column) -> DataFrame:
    """One row: row count and the sum of each row digest's first 15 hex digits.

    A sum does not depend on row order or partitioning and needs no global sort
    or driver-side collect; partial sums combine map-side.
    """
    prefix = F.conv(F.substring(digest, 1, 15), 16, 10).cast("decimal(38,0)")
    return df.select(prefix.alias("__p")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("__p"), F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("digest_sum"),
    )
