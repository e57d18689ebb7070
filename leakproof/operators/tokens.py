"""Token tables: counts, vocabularies, failures, sequence-model inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakproof.functions.quantiles import exact_percentiles
from leakproof.functions.text import MOL_SEP, bracket_tokens, parse_list_literal
from leakproof.functions.topk import smallest_k, sorted_rank

SIDES = {"node": "node_tokens", "linker": "linker_tokens"}

# Special ids of the sequence vocabulary, in id order.
SPECIAL_TOKENS = ["<PAD>", "<UNK>", MOL_SEP]
PAD_ID, UNK_ID = 0, 1

# Length caps of the padded sequences per side.
LENGTH_CAPS = {"node": 64, "linker": 256}


def side_tokens(df: DataFrame, with_pos: bool = False, id_cols=("material_id",)) -> DataFrame:
    """(side, token[, pos]) rows for every item of both token lists (null items kept)."""
    parts = []
    for side, col in SIDES.items():
        gen = F.posexplode(col).alias("pos", "token") if with_pos else F.explode(col).alias("token")
        parts.append(df.select(*id_cols, F.lit(side).alias("side"), gen))
    return parts[0].unionByName(parts[1])


def token_counts(prepared: DataFrame) -> DataFrame:
    return side_tokens(prepared).filter(F.col("token").isNotNull()) \
        .groupBy("side", "token").agg(F.count(F.lit(1)).alias("n"))


def vocab_union(counts: DataFrame) -> DataFrame:
    """Distinct tokens per side, of both sides, and those on both sides."""
    per_token = counts.groupBy("token").agg(
        F.max((F.col("side") == "node").cast("int")).alias("in_node"),
        F.max((F.col("side") == "linker").cast("int")).alias("in_linker"))
    row = per_token.agg(F.sum("in_node").alias("node"), F.sum("in_linker").alias("linker"),
                        F.count(F.lit(1)).alias("union"),
                        F.count_if((F.col("in_node") == 1) & (F.col("in_linker") == 1)).alias("shared"))
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("scope"), F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias("n_tokens"),
                 F.col("shared").cast("bigint").alias("n_shared")) for s in ("node", "linker", "union")])))


def top_tokens(counts: DataFrame, k: int = 20) -> DataFrame:
    # Ranks one row per distinct token of a side: the vocabulary, not the data.
    w = Window.partitionBy("side").orderBy(F.col("n").desc(), F.col("token").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k) \
        .select("side", "rank", "token", "n")


def failure_rows(prepared: DataFrame) -> DataFrame:
    parts = []
    for side in ("node", "linker"):
        parts.append(prepared.select("material_id", F.lit(side).alias("input_type"),
                                     F.posexplode(f"{side}_failures").alias("pos", "f"))
                     .select("material_id", "input_type", (F.col("pos") + 1).cast("int").alias("position"),
                             F.col("f.smiles").alias("smiles"), F.col("f.error").alias("error")))
    return parts[0].unionByName(parts[1])


def failure_counts(failures: DataFrame, k: int = 10) -> DataFrame:
    by_side = failures.groupBy("input_type").agg(F.count(F.lit(1)).alias("n_failures")).select(
        F.lit("input_type").alias("grouping"), F.col("input_type").alias("key"), "n_failures")
    errors = failures.groupBy("error").agg(F.count(F.lit(1)).alias("n_failures"))
    # One row per distinct error text.
    w = Window.orderBy(F.col("n_failures").desc(), F.col("error").asc_nulls_first())
    top = errors.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= k).select(
        F.lit("error").alias("grouping"), F.col("error").alias("key"), "n_failures")
    return by_side.unionByName(top)


def relaxed_examples(prepared: DataFrame, k: int = 10) -> DataFrame:
    cols = ["material_id", "node_relaxed_count", "linker_relaxed_count", "node_smiles_list", "linker_smiles_list"]
    relaxed = prepared.filter((F.col("node_relaxed_count") > 0) | (F.col("linker_relaxed_count") > 0)).dropDuplicates()
    ids = smallest_k(relaxed.withColumn("__g", F.lit(1)), ["__g"], F.col("material_id"), k, distinct=True, name="ids") \
        .select(F.explode("ids").alias("material_id"))
    # At most k ids.
    return relaxed.join(F.broadcast(ids), "material_id", "left_semi").select(*cols)


def bracket_token_rows(prepared: DataFrame) -> DataFrame:
    parts = []
    for side in ("node", "linker"):
        parts.append(prepared.select("material_id", F.lit(side).alias("side"),
                                     F.posexplode(f"{side}_selfies_list").alias("pos", "s"))
                     .select("material_id", "side", (F.col("pos") + 1).cast("int").alias("position"),
                             bracket_tokens(F.col("s")).alias("tokens")))
    return parts[0].unionByName(parts[1])


def parse_structure_lists(raw: DataFrame) -> DataFrame:
    return raw.select("material_id", parse_list_literal(F.col("info_smiles_nodes")).alias("node_smiles_list"),
                      parse_list_literal(F.col("info_smiles_linkers")).alias("linker_smiles_list"))


def build_vocab(spark: SparkSession, train: DataFrame, min_freq: int = 1) -> DataFrame:
    """Specials first (0, 1, 2), then tokens with at least ``min_freq`` train occurrences by code point."""
    counts = side_tokens(train).filter(F.col("token").isNotNull()).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    regular = counts.filter((F.col("n") >= min_freq) & ~F.col("token").isin(SPECIAL_TOKENS))
    ranked = sorted_rank(regular, ["token"], "__r").select(
        "token", (F.col("__r") + len(SPECIAL_TOKENS) - 1).cast("int").alias("token_id"), "n")
    specials = spark.createDataFrame([(t, i) for i, t in enumerate(SPECIAL_TOKENS)], "token string, token_id int")
    specials = specials.join(counts, "token", "left").select(
        "token", "token_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
    return specials.unionByName(ranked)


def category_vocab(train: DataFrame, column: str, start: int) -> DataFrame:
    """Distinct train values of a column by code point, numbered from ``start``."""
    values = train.select(F.col(column).alias("value")).filter(F.col("value").isNotNull()).distinct()
    return sorted_rank(values, ["value"], "__r").select(
        "value", (F.col("__r") + start - 1).cast("int").alias("index"))


def with_token_ids(rows: DataFrame, tokens: str, vocab: DataFrame, length: int) -> DataFrame:
    """Adds ``__ids``: the vocabulary's id of each of a list's first ``length`` tokens, ``UNK_ID`` for others.

    Each distinct list is looked up once, by a join of its tokens with the vocabulary, which may
    be of any size.
    """
    keyed = rows.withColumn("__list", F.slice(tokens, 1, length)).withColumn("__key", F.sha2(F.to_json("__list"), 256))
    lists = keyed.filter(F.size("__list") > 0).groupBy("__key").agg(F.first("__list").alias("list"))
    known = vocab.select("token", "token_id")
    ids = lists.select("__key", F.posexplode("list").alias("at", "token")).join(known, "token", "left").groupBy("__key").agg(
        F.sort_array(F.collect_list(F.struct("at", F.coalesce("token_id", F.lit(UNK_ID)).alias("id"))))["id"].alias("__ids"))
    none = F.when(F.size("__list") == 0, F.array().cast("array<int>"))
    return keyed.join(ids, "__key", "left").withColumn("__ids", F.coalesce("__ids", none)).drop("__key", "__list")


def pad_ids(ids: Column, length: int) -> Column:
    return F.slice(F.concat(ids, F.array_repeat(F.lit(PAD_ID), length)), 1, length)


def pad_mask(ids: Column, length: int) -> Column:
    return F.transform(F.sequence(F.lit(1), F.lit(length)), lambda i: i <= F.size(ids))


def numericalize_and_pad(rows: DataFrame, vocab: DataFrame, lengths: dict[str, int]) -> DataFrame:
    out = rows
    for side, col in SIDES.items():
        ids = F.col("__ids")
        out = with_token_ids(out, col, vocab, lengths[side]).withColumn(f"{side}_ids", pad_ids(ids, lengths[side])) \
            .withColumn(f"{side}_mask", pad_mask(ids, lengths[side])).drop("__ids")
    return out


def length_stats(train: DataFrame) -> DataFrame:
    """count, mean, median, p99, max of token counts per side, and the chosen padded length."""
    if train.isEmpty():
        raise ValueError("no train rows to take token lengths from")
    long = train.select(F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.size(c).cast("double").alias("len"))
                                            for s, c in SIDES.items()])).alias("__u")).select("__u.*")
    basic = long.groupBy("side").agg(F.count(F.lit(1)).alias("count"), F.avg("len").alias("mean"),
                                     F.max("len").cast("bigint").alias("max"))
    q = exact_percentiles(long, ["side"], "len", {"median": 0.5, "p99": 0.99}).drop("n")
    caps = F.when(F.col("side") == "node", F.lit(LENGTH_CAPS["node"])).otherwise(F.lit(LENGTH_CAPS["linker"]))
    out = basic.join(q, "side")
    chosen = F.greatest(F.lit(1), F.least(F.ceil(F.col("p99")), caps)).cast("int")
    return out.select("side", "count", "mean", "median", "p99", "max", chosen.alias("chosen_length"))


def encode_categories(rows: DataFrame, train: DataFrame, columns=("point_group", "topology")) -> DataFrame:
    """Per column, the 1-based index of the value in the train vocabulary, 0 if unseen."""
    out = rows
    for c in columns:
        vocab = category_vocab(train, c, 1).select(F.col("value").alias(c), F.col("index").alias(f"{c}_id"))
        out = out.join(vocab, c, "left").withColumn(f"{c}_id", F.coalesce(F.col(f"{c}_id"), F.lit(0)).cast("int"))
    return out
