"""Column expressions for missing text, token items and structure-string lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trimmed, lower-cased values that stand for a missing categorical or text input.
MISSING_TEXT_VALUES = ["", "nan", "none", "null", "-1"]

# Trimmed, lower-cased token items that make a token list invalid.
BAD_TOKEN_VALUES = ["", "nan", "none", "null"]

# Trimmed, lower-cased items dropped when a structure-string list is parsed.
DROPPED_LIST_ITEMS = ["", "none", "nan"]

# Sentinels written where an input is missing.
MISSING_POINT_GROUP = "__MISSING_POINT_GROUP__"
MISSING_TOPOLOGY = "__MISSING_TOPOLOGY__"
MISSING_NODE_SMILES = "__MISSING_NODE_SMILES__"
MISSING_LINKER_SMILES = "__MISSING_LINKER_SMILES__"

# Token that separates the encodings of two structure strings in one list.
MOL_SEP = "<MOL_SEP>"

# Separator (U+241F) between the parts of an input signature or row digest.
UNIT_SEP = "␟"


def trimmed(c: Column) -> Column:
    """Without white space of any kind at both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def is_missing_text(c: Column) -> Column:
    """Null, or a value whose trimmed lower-case form is a missing marker."""
    return c.isNull() | F.lower(trimmed(c)).isin(MISSING_TEXT_VALUES)


def is_bad_token(x: Column) -> Column:
    """A token item that is null, blank or a null-like word in any case."""
    return x.isNull() | F.lower(trimmed(x)).isin(BAD_TOKEN_VALUES)


def has_bad_token(tokens: Column) -> Column:
    return F.exists(tokens, is_bad_token)


def is_missing_number(c: Column) -> Column:
    """Null or NaN."""
    return c.isNull() | F.isnan(c)


# A whole bracketed list of quoted strings with backslash escapes; a comma may follow the last.
STRING_LIST = (r"""(?s)^\[\s*(?:(?:'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+")\s*(?:,\s*(?=['"\]])|(?=\])))*+\]$""")


def parse_list_literal(c: Column) -> Column:
    """Parse a cell holding a list literal, bare text or nothing into a clean array.

    Null or blank gives an empty array.  A bracketed literal whose items are
    single- or double-quoted strings, comma separated (backslash escapes
    honoured), gives its items.  Anything else, tuple literals included, is one
    item.  Items are trimmed; empty and none/nan items are dropped.
    """
    trimmed = F.trim(c)
    looks_like_list = trimmed.rlike(STRING_LIST)
    # from_json reads only the first list and unquoted numbers too, so the form of the whole is checked first.
    parsed = F.from_json(
        F.regexp_replace(trimmed, r",\s*\]$", "]"), "array<string>", {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true"}
    )
    items = (
        F.when(c.isNull() | (trimmed == ""), F.array().cast("array<string>"))
        .when(looks_like_list & parsed.isNotNull(), parsed)
        .otherwise(F.array(c))
    )
    cleaned = F.transform(items, lambda x: F.trim(x))
    return F.filter(cleaned, lambda x: x.isNotNull() & ~F.lower(x).isin(DROPPED_LIST_ITEMS))


BRACKET_TOKEN_PATTERN = r"(\[[^\]]*\]|\.)"


def bracket_tokens(c: Column) -> Column:
    """Bracket tokens ``[...]`` and single dots of an encoded string, left to right."""
    return F.regexp_extract_all(c, F.lit(BRACKET_TOKEN_PATTERN), 1)
