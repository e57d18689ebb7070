"""Encoding structure strings into bracket tokens with a pluggable tri-state encoder.

An encoder maps one structure string to ``(status, encoded, error)`` where
status is ``strict``, ``relaxed`` or ``failed``.  The Spark job around it:

1. explode each material's parsed list into (material, side, position, item);
2. encode only the **distinct** items, in an Arrow-batched pandas UDF (a
   memoised codec: a string shared by many materials is encoded once);
3. join the codes back, and rebuild per (material, side) the ordered list of
   successes, the token list with ``<MOL_SEP>`` between successful items, the
   relaxed/failed counts and the failures.

The default encoder below is a small grammar of our own for SMILES-like
strings (atoms, bracket atoms, bonds, branches, ring labels); any other codec
with the same signature can be passed in.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakproof.functions.text import MOL_SEP, bracket_tokens

Encoder = Callable[[str], tuple[str, str | None, str | None]]

_TOKEN = re.compile(r"\[[^\[\]]+\]|Br|Cl|[BCNOPSFIbcnops]|[=#\-/\\:~]|\(|\)|%\d\d|\d|\.")
_BOND_PREFIX = {"=": "=", "#": "#"}


def bracket_grammar_encoder(smiles: str) -> tuple[str, str | None, str | None]:
    """Encode a SMILES-like string as bracket tokens.

    strict: every character belongs to a token, branches balance and every
    ring label closes; relaxed: the same but with an unclosed ring label;
    failed: unknown characters or unbalanced branches (with the reason).
    """
    if smiles is None or smiles.strip() == "":
        return "failed", None, "empty structure string"
    pieces = _TOKEN.findall(smiles)
    if "".join(pieces) != smiles:
        return "failed", None, "unrecognised characters"
    depth = 0
    rings: dict[str, int] = {}
    out: list[str] = []
    bond = ""
    for p in pieces:
        if p == "(":
            depth += 1
            out.append("[Branch]")
        elif p == ")":
            depth -= 1
            if depth < 0:
                return "failed", None, "unbalanced branch"
        elif p in _BOND_PREFIX:
            bond = _BOND_PREFIX[p]
        elif p in ("-", "/", "\\", ":", "~"):
            continue
        elif p[0].isdigit() or p[0] == "%":
            rings[p] = rings.get(p, 0) + 1
            out.append("[Ring]")
        elif p == ".":
            out.append(".")
        else:
            atom = p[1:-1] if p.startswith("[") else p
            out.append(f"[{bond}{atom}]")
            bond = ""
    if depth != 0:
        return "failed", None, "unbalanced branch"
    status = "strict" if all(v % 2 == 0 for v in rings.values()) else "relaxed"
    return status, "".join(out), None


def encode_items(items: DataFrame, encoder: Encoder = bracket_grammar_encoder) -> DataFrame:
    """(item, status, encoded, error) for distinct items, through an Arrow-batched pandas UDF."""
    @F.pandas_udf("struct<status:string,encoded:string,error:string>")
    def codec(s: pd.Series) -> pd.DataFrame:
        res = [encoder(v) for v in s]
        return pd.DataFrame(res, columns=["status", "encoded", "error"])

    distinct = items.select("item").distinct()
    return distinct.select("item", codec(F.col("item")).alias("c")).select("item", "c.*")


def stored_encodings(prepared: DataFrame) -> DataFrame:
    """What a prepared table knows about its structure strings: (item, status, encoded, error), one row per string.

    The strings of a row that didn't fail stand in the order of its encodings.  Rows where the two
    don't match in number tell nothing.  Of several results for a string a success is taken, the
    smallest encoding; ``status`` is ``relaxed`` only where all of a row's strings were.
    """
    sides = []
    for side in ("node", "linker"):
        failures, encoded, relaxed = F.col(f"{side}_failures"), F.col(f"{side}_selfies_list"), F.col(f"{side}_relaxed_count")
        good = F.filter(f"{side}_smiles_list", lambda item: ~F.coalesce(F.array_contains(F.transform(failures, lambda f: f["smiles"]), item), F.lit(False)))
        status = F.when((relaxed > 0) & (relaxed == F.size(good)), "relaxed").otherwise("strict")
        known = F.when(F.size(good) == F.size(encoded), F.zip_with(good, encoded, lambda item, code: F.struct(
            item.alias("item"), F.struct(F.lit(0).alias("failed"), code.alias("encoded"), status.alias("status"), F.lit(None).cast("string").alias("error")).alias("result"))))
        failed = F.transform(failures, lambda f: F.struct(f["smiles"].alias("item"), F.struct(
            F.lit(1).alias("failed"), F.lit(None).cast("string").alias("encoded"), F.lit("failed").alias("status"), f["error"].alias("error")).alias("result")))
        sides += [F.coalesce(known, F.array()), F.coalesce(failed, F.array())]
    each = prepared.select(F.explode(F.concat(*sides)).alias("x")).select("x.*").filter(F.col("item").isNotNull())
    return each.groupBy("item").agg(F.min("result").alias("result")).select("item", "result.status", "result.encoded", "result.error")


def encode_collection(lists: DataFrame, encoder: Encoder = bracket_grammar_encoder, codes: DataFrame | None = None) -> DataFrame:
    """Per row (material_id, side, items): encodings, tokens with separators, counts, failures.

    ``lists`` has columns material_id, side and items (array<string>, possibly
    empty).  Output: material_id, side, selfies_list, tokens, relaxed_count,
    failed_count, failures.  ``codes``, as ``encode_items`` gives them, are used
    instead of encoding the items again.
    """
    exploded = lists.select("material_id", "side", F.posexplode_outer("items").alias("pos", "item"))
    if codes is None:
        codes = encode_items(exploded.filter(F.col("item").isNotNull()), encoder)
    joined = exploded.join(codes, "item", "left")
    ok = F.col("status").isin("strict", "relaxed")
    per_item = F.struct(F.col("pos"), ok.alias("ok"), F.col("encoded"), F.col("item"), F.col("error"))
    grouped = joined.groupBy("material_id", "side").agg(
        F.array_sort(F.collect_list(F.when(F.col("item").isNotNull(), per_item))).alias("__items"),
        F.count_if(F.col("status") == "relaxed").cast("int").alias("relaxed_count"),
        F.count_if(F.col("status") == "failed").cast("int").alias("failed_count"))
    good = F.filter("__items", lambda s: s["ok"])
    encoded = F.transform(good, lambda s: s["encoded"])
    # Separator only between successful items.
    token_lists = F.transform(encoded, lambda e, i: F.when(i == 0, bracket_tokens(e))
                              .otherwise(F.concat(F.array(F.lit(MOL_SEP)), bracket_tokens(e))))
    failures = F.transform(F.filter("__items", lambda s: ~s["ok"]),
                           lambda s: F.struct(s["item"].alias("smiles"), s["error"].alias("error")))
    return grouped.select("material_id", "side", encoded.alias("selfies_list"), F.flatten(token_lists).alias("tokens"),
                          "relaxed_count", "failed_count", failures.alias("failures"))
