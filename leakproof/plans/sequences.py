"""Token-table jobs and the inputs of the sequence model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.operators import tokens as TK
from leakproof.plans.quality import benchmark_rows, materialized_benchmark, prepared
from leakproof.session import cut_lineage, fresh_path


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return benchmark_rows(spark, data_dir).filter(F.col("split") == "train")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token per side."""
    return TK.token_counts(prepared(spark, data_dir))


def vocab_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary sizes per side, of both, and shared."""
    return TK.vocab_union(TK.token_counts(prepared(spark, data_dir)))


def top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent tokens per side."""
    return TK.top_tokens(TK.token_counts(prepared(spark, data_dir)))


def bracket_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bracket tokens of every encoded string."""
    return TK.bracket_token_rows(prepared(spark, data_dir))


def build_vocab(spark: SparkSession, data_dir: str, min_freq: int = 1) -> DataFrame:
    """Sequence vocabulary fitted on train rows."""
    return TK.build_vocab(spark, _train(spark, data_dir), min_freq)


def length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train token-length statistics and the chosen sequence lengths."""
    return TK.length_stats(_train(spark, data_dir))


def chosen_lengths(stats: DataFrame) -> dict[str, int]:
    """The two chosen lengths as driver-side parameters (two numbers)."""
    return {r["side"]: int(r["chosen_length"]) for r in stats.select("side", "chosen_length").collect()}


def numericalize_and_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids padded to the chosen lengths, with masks.

    The vocabulary, the lengths and the ids are three passes over the rows, so
    the benchmark table is written once and read back by split.
    """
    rows = materialized_benchmark(spark, data_dir)
    train = rows.filter(F.col("split") == "train")
    vocab = TK.build_vocab(spark, train)
    lengths = chosen_lengths(TK.length_stats(train))
    return TK.numericalize_and_pad(rows, vocab, lengths).select(
        "material_id", "node_ids", "node_mask", "linker_ids", "linker_mask")


def category_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train-vocabulary indices of the categoricals, unseen as 0."""
    rows = materialized_benchmark(spark, data_dir)
    train = rows.filter(F.col("split") == "train")
    return TK.encode_categories(rows, train).select("material_id", "point_group_id", "topology_id")


def sequence_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full sequence-model input rows, written partitioned by split."""
    rows = materialized_benchmark(spark, data_dir)
    train = rows.filter(F.col("split") == "train")
    vocab = TK.build_vocab(spark, train)
    lengths = chosen_lengths(TK.length_stats(train))
    seq = TK.numericalize_and_pad(TK.encode_categories(rows, train), vocab, lengths).select(
        "material_id", "split", "node_ids", "node_mask", "linker_ids", "linker_mask", "point_group_id",
        "topology_id", F.col("topology_missing").cast("float").alias("topology_missing"), "density", "pld", "lcd")
    out = fresh_path(spark, "sequence_rows")
    seq.write.partitionBy("split").parquet(out)
    return spark.read.parquet(out).select(
        "material_id", "split", "node_ids", "node_mask", "linker_ids", "linker_mask", "point_group_id",
        "topology_id", "topology_missing", "density", "pld", "lcd")


def token_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per side and token: rows holding it in train, validation and test, and their shares of each split.

    A token in held-out rows but in no train row (``unseen_in_train``) has no
    fitted weight or embedding; a large gap between ``train_share`` and
    ``heldout_share`` marks drift between the splits.  Each row counts a token
    once; counts combine map-side, and the three split sizes are one small
    aggregate brought to the driver.
    """
    rows = materialized_benchmark(spark, data_dir).filter(F.col("split").isin("train", "validation", "test"))
    sizes = {r["split"]: r["n"] for r in rows.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_train = sizes.get("train", 0)
    n_held = sizes.get("validation", 0) + sizes.get("test", 0)
    long = rows.select("split", F.explode(F.array(*[
        F.struct(F.lit(side).alias("side"), F.array_distinct(F.col(col)).alias("tokens"))
        for side, col in TK.SIDES.items()])).alias("s")) \
        .select("split", "s.side", F.explode("s.tokens").alias("token")).filter(F.col("token").isNotNull())
    counts = long.groupBy("side", "token").agg(
        *[F.count(F.when(F.col("split") == sp, True)).alias(f"{sp}_rows") for sp in ("train", "validation", "test")])
    held = F.col("validation_rows") + F.col("test_rows")
    share = lambda c, n: (F.col(c) / F.lit(n)) if n else F.lit(None).cast("double")
    return counts.select(
        "side", "token", "train_rows", "validation_rows", "test_rows",
        share("train_rows", n_train).alias("train_share"),
        ((held / F.lit(n_held)) if n_held else F.lit(None).cast("double")).alias("heldout_share"),
        ((F.col("train_rows") == 0) & (held > 0)).alias("unseen_in_train"))


# Reference SQL (DuckDB) for token_counts; the tests compare the job with it.
TOKEN_COUNTS_SQL = """
SELECT side, token, count(*) AS n FROM (
  SELECT 'node' AS side, unnest(node_tokens) AS token FROM material_prepared
  UNION ALL
  SELECT 'linker' AS side, unnest(linker_tokens) AS token FROM material_prepared
) WHERE token IS NOT NULL
GROUP BY side, token
"""
