"""JSON Lines for the prepared table: nulls and non-ASCII kept, typed read-back, trip report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FAILURE = T.ArrayType(T.StructType([T.StructField("smiles", T.StringType()), T.StructField("error", T.StringType())]))
_STRINGS = T.ArrayType(T.StringType())

# Declared schema of the prepared token table.
PREPARED_SCHEMA = T.StructType([
    T.StructField("material_id", T.StringType()),
    T.StructField("node_smiles_list", _STRINGS),
    T.StructField("linker_smiles_list", _STRINGS),
    T.StructField("node_selfies_list", _STRINGS),
    T.StructField("linker_selfies_list", _STRINGS),
    T.StructField("node_tokens", _STRINGS),
    T.StructField("linker_tokens", _STRINGS),
    T.StructField("node_relaxed_count", T.IntegerType()),
    T.StructField("node_failed_count", T.IntegerType()),
    T.StructField("linker_relaxed_count", T.IntegerType()),
    T.StructField("linker_failed_count", T.IntegerType()),
    T.StructField("node_failures", _FAILURE),
    T.StructField("linker_failures", _FAILURE),
    T.StructField("selfies_encoding_ok", T.BooleanType()),
    T.StructField("node_token_text", T.StringType()),
    T.StructField("linker_token_text", T.StringType()),
    T.StructField("point_group", T.StringType()),
    T.StructField("topology", T.StringType()),
    T.StructField("topology_missing", T.IntegerType()),
    T.StructField("density", T.DoubleType()),
    T.StructField("pld", T.DoubleType()),
    T.StructField("lcd", T.DoubleType()),
])


def write_jsonl(df: DataFrame, path: str) -> None:
    """One JSON object per line, null fields written, UTF-8 text left as is."""
    df.write.option("ignoreNullFields", "false").json(path)


def roundtrip_report(written: DataFrame, read: DataFrame) -> DataFrame:
    """Per column: type read back, whether it equals the written type, row counts and differing rows.

    Rows carry no unique key, so each column is compared as a multiset of
    canonical JSON values: a value written more often than read back counts as
    a differing row.  The comparison is a distributed aggregate, not a collect.
    """
    cols = written.columns
    types_w = {f.name: f.dataType for f in written.schema.fields}
    types_r = {f.name: f.dataType for f in read.schema.fields}

    def long(df: DataFrame, sign: int) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.to_json(F.struct(F.col(c).alias("v"))).alias("value"))
            for c in cols])).alias("__u")).select("__u.*", F.lit(sign).alias("__s"))

    both = long(written, 1).unionByName(long(read, -1))
    per_value = both.groupBy("column_name", "value").agg(F.sum("__s").alias("__d"))
    differing = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("__d") > 0, F.col("__d")).otherwise(0)).cast("bigint").alias("differing_rows"))
    counts = written.agg(F.count(F.lit(1)).alias("w")).collect()[0]["w"], read.agg(F.count(F.lit(1)).alias("r")).collect()[0]["r"]
    spark = written.sparkSession
    meta = spark.createDataFrame(
        [(c, i, types_r[c].simpleString() if c in types_r else None,
          c in types_r and types_r[c] == types_w[c]) for i, c in enumerate(cols)],
        "column_name string, __o int, type_read string, same_type boolean")
    return meta.join(differing, "column_name", "left").orderBy("__o").select(
        "column_name", "type_read", "same_type", F.lit(counts[0]).cast("bigint").alias("rows_written"),
        F.lit(counts[1]).cast("bigint").alias("rows_read"),
        F.coalesce(F.col("differing_rows"), F.lit(0)).cast("bigint").alias("differing_rows"))
