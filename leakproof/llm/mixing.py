"""Mixes sources of documents to target weights.

Each source gets a target in words.  Targets are turned into whole numbers of equal blocks by the
Sainte-Laguë method: the next block goes to the source with the highest quotient
``target / (2 * blocks so far + 1)``.  A block is one word, so that the smallest source keeps its
share too; the work doesn't grow with the number of blocks.  A source's documents are dealt into
shards, so that one source with a large share of all rows is still worked on by many tasks, and the
source's blocks are apportioned to its shards in the same way.  Within a shard, documents stand in
an order drawn from the seed, and the shard's quota of blocks is read off from there, going round to
the start where it ends.  So a document is taken once, twice, in part or not at all.

Only DataFrame functions are used.  The seed and the rows alone decide the result.

Defined results: a null text has no words and is never taken; documents without a source form a
source of their own, which comes last; an empty table gives an empty mix; rows that repeat an id
are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakproof.llm.storage import written

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 1
SHARD_WORDS = 1 << 16    # words of a shard; of a source with more than the square of it, the root of its size


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def apportion(claims: DataFrame, within: list[str], claim: str, seats: str, order: list[str]) -> DataFrame:
    """Adds ``quota``: how many of a group's ``seats`` each row gets for its ``claim`` by Sainte-Laguë.

    With ``m`` rows, ``S`` seats and claims adding up to ``V``, the last seat's divisor lies between
    ``V / (S + m / 2)`` and ``V / (S - m / 2)``.  A row's quota is its claim over that divisor,
    rounded, so all seats but about one or two a row are settled beforehand, and only quotients of
    the contested ones are ranked.  Equal quotients go by ``order``.
    """
    group = Window.partitionBy(*within)
    v, m, s = F.sum(claim).over(group), F.count(F.lit(1)).over(group), F.col(seats)
    share = F.when(v > 0, F.col(claim) / v).otherwise(0.0)
    bounds = claims.withColumn("sure", F.greatest(F.lit(0), F.floor(share * (s - m / 2) - 0.5)).cast("bigint")) \
        .withColumn("most", F.ceil(share * (s + m / 2) + 0.5).cast("bigint"))
    contested = bounds.withColumn("seat", F.explode(F.sequence("sure", "most"))) \
        .withColumn("open", F.col(seats) - F.sum(F.when(F.col("seat") == F.col("sure"), F.col("sure")).otherwise(0)).over(group)) \
        .withColumn("quotient", F.col(claim) / (2 * F.col("seat") + 1))
    rank = F.row_number().over(group.orderBy(F.desc("quotient"), *order, "seat"))
    won = contested.withColumn("won", ((rank <= F.col("open")) & (F.col("quotient") > 0)).cast("bigint"))
    return won.groupBy(*claims.columns).agg((F.first("sure") + F.sum("won")).alias("quota"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most_copies: int) -> DataFrame:
    """For each source its rank, size and target in words.

    ``share`` times all words is divided by weight.  A target above ``most_copies`` times the
    source's size stops there, and what is left over goes to the others by weight.  That is the same
    as one common level of words per weight at which every source is full or not: sources fill up in
    the order of their size per weight, so the level follows from running sums in that order.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    ranked = sources.select("*", rank.alias("rank"), weight.alias("weight"))
    full = F.col("source_size") * most_copies
    order = Window.orderBy(full / F.col("weight"), "rank")
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - F.coalesce(
        F.sum(full).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) / \
        F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("level", level)
    # The first source, in that order, that isn't full sets the level of all after it.
    common = F.min(F.when(F.col("level") * F.col("weight") < full, F.struct(full / F.col("weight"), "rank", "level"))).over(everything)["level"]
    return levels.withColumn("target", F.least(full.cast("double"), F.coalesce(common * F.col("weight"), full.cast("double")))) \
        .select("source", "rank", "source_size", "n_docs", "target")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most_copies: int = 2,
        block_words: int = BLOCK_WORDS, seed: int = 17) -> DataFrame:
    """One row per document: its columns in ``row``, size, source_size, target, and what is taken.

    ``weights`` are given to the sources in code-point order, again and again.  ``taken`` counts the
    words the mix takes from the document, repeats included; ``copies`` is how often it is taken
    whole, and ``spans`` lists what is taken besides, as first word (from 0) and number of words.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    # Rows without an id are told apart by their texts.
    draw = F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.lit(seed))).otherwise(F.xxhash64("doc_id", F.lit(seed)))
    sizes = written(docs.select("source", draw.alias("draw"), word_count(F.col("text")).alias("size")), "document-sizes")
    targets = written(source_targets(sizes, weights, share, most_copies), "source-targets") \
        .withColumn("shards", F.least(F.ceil(F.col("source_size") / F.greatest(F.lit(float(SHARD_WORDS)), F.sqrt("source_size"))), F.col("n_docs")).cast("bigint")) \
        .withColumn("shards", F.greatest(F.lit(1), "shards"))

    blocks = targets.withColumn("all", F.lit(0)).withColumn(
        "seats", F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("bigint"))
    blocks = apportion(blocks, ["all"], "target", "seats", ["rank"]).select("rank", F.col("quota").alias("source_blocks"))
    shard = F.pmod(F.shiftright("draw", 20), F.col("shards")).alias("shard")
    shards = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])) \
        .groupBy("rank", shard).agg(F.sum("size").alias("shard_size")).join(blocks, "rank")
    quotas = written(apportion(shards, ["rank"], "shard_size", "source_blocks", ["shard"]), "shard-quotas") \
        .select("rank", "shard", "shard_size", F.least(F.col("quota") * block_words, F.col("shard_size") * most_copies).alias("quota"))

    dealt = docs.select(row, F.col("source").alias("source"), "doc_id", draw.alias("draw"), word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("tie"))
    dealt = dealt.join(targets, dealt["source"].eqNullSafe(targets["source"])) \
        .select("row", "doc_id", "draw", "size", "tie", "rank", "source_size", "target", shard)
    placed = dealt.join(quotas, ["rank", "shard"])
    # The order within a shard is the draw's; what comes before a document is a running sum.
    line = Window.partitionBy("rank", "shard").orderBy("draw", "size", "tie")
    placed = placed.withColumn("begin", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("quota") / F.col("shard_size"))).otherwise(0).cast("bigint")
    # The quota starts at a block drawn for the shard.
    n_blocks = F.greatest(F.lit(1), F.floor(F.col("shard_size") / block_words))
    opening = F.pmod(F.xxhash64("rank", "shard", F.lit(seed)), n_blocks) * block_words
    placed = placed.withColumn("copies", F.when(F.col("size") > 0, rounds).otherwise(0)) \
        .withColumn("left", F.col("quota") - rounds * F.col("shard_size")).withColumn("open", opening)

    def covered(open_at: Column) -> Column:
        a, b = F.greatest(F.col("begin"), open_at), F.least(F.col("begin") + F.col("size"), open_at + F.col("left"))
        return F.struct((a - F.col("begin")).alias("first"), F.greatest(b - a, F.lit(0)).alias("n"))

    spans = F.filter(F.array(covered(F.col("open")), covered(F.col("open") - F.col("shard_size"))), lambda x: x["n"] > 0)
    taken = F.col("copies") * F.col("size") + F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, x: n + x["n"])
    return placed.withColumn("spans", spans).select("row", "doc_id", "size", "source_size", "target", taken.alias("taken"), "copies", "spans")


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` as the mix takes them: rows left out, repeated or cut to the part taken.

    The columns are those of ``docs``.  A part keeps the text's own white space between its words.
    """
    taken = mix(docs, **settings)
    words = F.split("row.text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    whole = F.struct(F.lit(0).cast("bigint").alias("first"), F.col("size").alias("n"))
    parts = taken.withColumn("part", F.explode(F.concat(F.array_repeat(whole, F.col("copies").cast("int")), F.col("spans"))))
    # White space before the first word makes a first item without a word.
    lead = F.when(F.col("row.text").rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    cut = F.array_join(F.slice(words, (F.col("part.first") + 1 + lead).cast("int"), F.col("part.n").cast("int")), "")
    text = F.when(F.col("part.n") == F.col("size"), F.col("row.text")).otherwise(cut)
    return parts.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
