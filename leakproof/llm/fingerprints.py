"""Fingerprints of documents that tell how much of a text has changed, and which paragraphs.

A text is cut into paragraphs at line breaks and after sentences, and each gets a 32-bit digest.
An invertible Bloom lookup table holds them: each digest is added to one cell in each of three
tables, and a cell keeps how many it holds, the xor of the digests, and the xor of a check of each.
Cells of two versions are subtracted from each other, so what both have in common cancels out.
A cell that then holds a single digest gives it away; taking it out of its other cells frees more,
until nothing is left.  What has been found are the paragraphs that only one of the versions has.

A fingerprint is the table at its smallest size.  Two texts are compared at the size that their
paragraphs may need, and pairs that can't be taken apart at that size are tried again at four times
of it.  Each pair's cells stay in one task, so the rounds of peeling move no data.

Only DataFrame functions are used.  Defined results: null texts are empty; an empty text has no
paragraphs, and two such texts are wholly alike; repeated paragraphs count once, and their order
doesn't matter; an empty table gives an empty result.  Other columns are passed on, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakproof.llm.storage import written

BREAK = r"[\r\n]+|(?<=[.!?])[ \t]+"
TABLES = 3
CELLS = 16
ROUNDS = 7
TASK_CELLS = 1 << 18    # cells that one task peels, so that they stay in memory


def paragraphs(text: Column) -> Column:
    """The distinct digests of a text's paragraphs."""
    found = F.filter(F.split(F.coalesce(text, F.lit("")), BREAK), lambda p: p != "")
    return F.array_distinct(F.transform(found, lambda p: F.hash(p)))


def _cell(digest: Column, table: int, cells: Column) -> Column:
    return cells * table + F.xxhash64(digest, F.lit(table)).bitwiseAND(cells - 1)


def _check(digest: Column) -> Column:
    return F.hash(digest, F.lit(TABLES))


def _tasks(rows: DataFrame, size: Column) -> int:
    """How many tasks share the cells of ``size`` digests a row."""
    return 1 + (rows.agg(F.sum(size.cast("bigint"))).first()[0] or 0) * TABLES // TASK_CELLS


def fingerprints(versions: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``row`` and a fingerprint for each of the columns of digests that ``texts`` names.

    It lists the cells in use, each as its number, how many paragraphs it holds, and the xor of their digests and checks.
    """
    n_tasks = _tasks(versions, sum((F.size(c) for c in texts.values()), F.lit(0)))
    sides = F.array(*[F.struct(F.lit(i).alias("side"), F.col(c).alias("digests")) for i, c in enumerate(texts.values())])
    rows = versions.select("row", sides.alias("sides")).repartition(n_tasks, "row").select("row", F.explode("sides").alias("x")) \
        .select("row", "x.side", F.explode_outer("x.digests").alias("digest"))
    cells = rows.select("row", "side", "digest", F.explode(F.array(*[_cell(F.col("digest"), t, F.lit(CELLS).cast("bigint")) for t in range(TABLES)])).alias("cell")) \
        .groupBy("row", "side", "cell").agg(F.count("digest").alias("n"), F.bit_xor("digest").alias("digest"), F.bit_xor(_check(F.col("digest"))).alias("check"))
    as_hex = lambda c: F.lower(F.hex(F.col(c).cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))))
    text = F.concat_ws(".", "cell", "n", as_hex("digest"), as_hex("check"))
    listed = [F.sort_array(F.collect_list(F.when((F.col("side") == i) & (F.col("n") > 0), F.struct("cell", text.alias("text"))))).alias(name) for i, name in enumerate(texts)]
    return cells.groupBy("row").agg(*listed).select("row", *[F.array_join(F.col(name)["text"], ",").alias(name) for name in texts])


def _subtracted(pairs: DataFrame) -> DataFrame:
    """The cells in which two versions differ: a's paragraphs count up, b's count down, shared ones cancel."""
    def counted(side: str, n: int) -> Column:
        return F.transform(side, lambda d: F.struct(d.alias("digest"), F.lit(n).alias("n")))

    signed = F.concat(counted("a", 1), counted("b", -1))
    rows = pairs.select("pair", "cells", F.explode(signed).alias("x")).select("pair", "cells", "x.*")
    rows = rows.select("pair", "cells", "n", "digest", _check(F.col("digest")).alias("check"),
                       F.explode(F.array(*[_cell(F.col("digest"), t, F.col("cells")) for t in range(TABLES)])).alias("cell"))
    return _summed(rows.withColumn("found", F.lit(False)))


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("pair", "cells", "cell", "found").agg(
        F.sum("n").alias("n"), F.bit_xor("digest").alias("digest"), F.bit_xor("check").alias("check")).filter("n <> 0 or digest <> 0 or check <> 0")


def _peeled(rows: DataFrame) -> DataFrame:
    """One round: digests alone in a cell leave all their cells and are kept as found, in a cell of their own."""
    n, digest, check = F.col("n"), F.col("digest"), F.col("check")
    row = lambda cell, found, by, n: F.struct(cell.alias("cell"), F.lit(found).alias("found") if isinstance(found, bool) else found.alias("found"),
                                              by.alias("by"), n.alias("n"), digest.alias("digest"), check.alias("check"))
    itself = row(F.col("cell"), F.col("found"), F.lit(None).cast("int"), n)
    gone = [row(_cell(digest, t, F.col("cells")), False, digest, -n) for t in range(TABLES)]
    kept = row(-1 - digest.cast("bigint") - 2**31, True, digest, n)
    alone = ~F.col("found") & (F.abs(n) == 1) & (check == _check(digest))
    moved = rows.select("pair", "cells", F.explode(F.when(alone, F.array(itself, kept, *gone)).otherwise(F.array(itself))).alias("x")).select("pair", "cells", "x.*")
    # A digest that is alone in several cells leaves only once.
    once = moved.groupBy("pair", "cells", "cell", "found", "by").agg(*[F.max(c).alias(c) for c in ("n", "digest", "check")])
    return _summed(once)


def differences(pairs: DataFrame, digests: bool = True) -> DataFrame:
    """How many paragraphs only one text of each pair has.

    ``pairs`` has a unique bigint ``pair`` and two arrays of digests, ``a`` and ``b``.  Returns ``pair``,
    ``only_a``, ``only_b`` and, if asked for, the ``digests`` themselves; pairs without differences are left out.
    """
    room = F.greatest(F.lit(CELLS), F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(F.lit(1), F.size("a") + F.size("b")) / 2))))
    pairs, done = pairs.withColumn("cells", room.cast("bigint")), None
    counts = [F.count_if(F.col("found") & (F.col("n") > 0)).alias("only_a"), F.count_if(F.col("found") & (F.col("n") < 0)).alias("only_b")]
    if digests:
        counts.append(F.collect_list(F.when(F.col("found"), F.col("digest"))).alias("digests"))
    while True:
        rows = _subtracted(pairs.repartition(_tasks(pairs, F.size("a") + F.size("b")), "pair"))
        for _ in range(ROUNDS):
            rows = _peeled(rows)
        result = written(rows.groupBy("pair").agg(F.bool_or(~F.col("found")).alias("stuck"), *counts), "paragraph-differences")
        solved = result.filter(~F.col("stuck")).drop("stuck")
        done = solved if done is None else done.unionByName(solved)
        stuck = result.filter("stuck").select("pair")
        if stuck.isEmpty():
            return done
        pairs = written(pairs.join(stuck, "pair", "left_semi").withColumn("cells", F.col("cells") * 4), "open-pairs")


def compare(versions: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """``row`` and the likeness (0 to 1) of one text to others: shared paragraphs over all paragraphs of both.

    ``versions`` has a unique bigint ``row``, the digests of the text's paragraphs in the column ``text``, and
    those of other texts in the columns that ``others`` names for each new column.
    """
    sides = F.array(*[F.struct((F.col("row") * len(others) + i).alias("pair"), F.col(text).alias("a"), F.col(other).alias("b")) for i, other in enumerate(others.values())])
    found = differences(versions.select(F.explode(sides).alias("x")).select("x.*"), digests=False)
    differing = [F.sum(F.when(F.col("pair") % len(others) == i, F.col("only_a") + F.col("only_b"))).alias(f"apart{i}") for i in range(len(others))]
    sizes = versions.select("row", *[(F.size(text) + F.size(other)).alias(f"both{i}") for i, other in enumerate(others.values())])
    rows = sizes.join(found.groupBy(F.floor(F.col("pair") / len(others)).alias("row")).agg(*differing), "row", "left")

    def likeness(i: int) -> Column:
        both, apart = F.col(f"both{i}"), F.coalesce(f"apart{i}", F.lit(0))
        return F.when(both == 0, 1.0).otherwise((both - apart) / (both + apart))

    return rows.select("row", *[likeness(i).alias(name) for i, name in enumerate(others)])
