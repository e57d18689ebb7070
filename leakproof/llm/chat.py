"""Formats conversations as training text, with a flag on each part that counts for the loss.

A template says, for each role, how its turns begin, whether they are learned, and after which roles
it may speak.  Those last lists are the transitions of a finite-state machine whose state is the
role that spoke last; it runs over each conversation and finds the first turn out of order.

The template's control strings can't be forged: where a text holds one, its first character is
written as a backslash code, and so is every backslash, so that texts are read back as they were.

Only DataFrame functions are used.  A conversation becomes one string, so its turns are gathered,
but never more than one conversation's.

Defined results: turns are ordered by ``turn``, null last, then by role and text; rows that repeat
a turn are turns of their own; a null text is empty; a role that the template lacks, or null, is
written out by name, is never learned and is always out of order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Role:
    name: str
    header: str
    learned: bool
    after: tuple[str, ...]    # roles that may speak before it; "" is the start


@dataclass(frozen=True)
class Template:
    roles: tuple[Role, ...]
    mark: str                 # begins every header, and nothing else
    other: str                # header of any other role, up to its name
    name_end: str             # ends every header
    turn_end: str
    last: tuple[str, ...]     # roles that may end a conversation


TEMPLATE = Template(
    roles=(
        Role("system", "### System: ", False, ("",)),
        Role("user", "### User: ", False, ("", "system", "assistant")),
        Role("assistant", "### Assistant: ", True, ("user",)),
    ),
    mark="###", other="### Role ", name_end=": ", turn_end=" </turn>\n", last=("assistant",),
)

# Codes of the escaped characters.  The backslash comes first when writing and last when reading.
_CODES = (("\\", "\\b"), ("#", "\\h"), ("<", "\\l"), (":", "\\c"))


def _escape(text: Column, template: Template) -> Column:
    """The text with a code for each backslash and for the first character of each control string."""
    text = F.replace(text, F.lit("\\"), F.lit("\\b"))
    for control in (template.mark, template.turn_end.strip()):
        code = dict(_CODES)[control[0]]
        text = F.regexp_replace(text, f"{re.escape(control[0])}(?={re.escape(control[1:])})", code.replace("\\", "\\\\"))
    return text


def _unescape(text: Column) -> Column:
    for char, code in reversed(_CODES):
        text = F.replace(text, F.lit(code), F.lit(char))
    return text


def _by_role(role: Column, choices: dict[str, object], other: Column) -> Column:
    out = other
    for name, value in choices.items():
        out = F.when(role == name, F.lit(value)).otherwise(out)
    return out


def format_conversations(rows: DataFrame, template: Template = TEMPLATE) -> DataFrame:
    """One row per conversation: conv_id, formatted, segments and wrong_turn.

    ``segments`` holds the consecutive parts of ``formatted``, each with ``loss``: true for the text
    of learned turns and nothing else.  ``wrong_turn`` is the number, from 1, of the first turn that
    is out of order, one past the last if the conversation stops too early, and null if all is well.
    """
    said = F.struct(F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1)).alias("turn"),
                    F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("turns"))

    def parts(turn: Column) -> Column:
        named = F.concat(F.lit(template.other), F.replace(_escape(turn["role"], template), F.lit(":"), F.lit("\\c")), F.lit(template.name_end))
        header = _by_role(turn["role"], {r.name: r.header for r in template.roles}, named)
        learned = _by_role(turn["role"], {r.name: r.learned for r in template.roles}, F.lit(False))
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(part(header, F.lit(False)), part(_escape(turn["text"], template), learned), part(F.lit(template.turn_end), F.lit(False)))

    # The machine's state: the last role, the turns so far, and the first one out of order.
    state = F.struct(F.lit("").alias("role"), F.lit(0).alias("n"), F.lit(None).cast("int").alias("wrong"))

    def step(now: Column, turn: Column) -> Column:
        allowed = F.lit(False)
        for r in template.roles:
            allowed = allowed | ((turn["role"] == r.name) & now["role"].isin(*r.after))
        return F.struct(turn["role"].alias("role"), (now["n"] + 1).alias("n"),
                        F.coalesce(now["wrong"], F.when(~allowed, now["n"] + 1)).alias("wrong"))

    def finish(now: Column) -> Column:
        return F.coalesce(now["wrong"], F.when(~now["role"].isin(*template.last), now["n"] + 1))

    segments = turns.select("conv_id", F.flatten(F.transform("turns", parts)).alias("segments"),
                            F.aggregate("turns", state, step, finish).alias("wrong_turn"))
    return segments.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments", "wrong_turn")


def read_turns(formatted: Column, template: Template = TEMPLATE) -> Column:
    """The turns of a formatted conversation as an array of role and text."""
    turns = F.split(formatted, re.escape(template.turn_end))
    turns = F.slice(turns, F.lit(1), F.size(turns) - 1)   # nothing follows the last end mark
    headers = {r.header: r.name for r in template.roles}

    def read(turn: Column) -> Column:
        length = F.locate(template.name_end, turn) + len(template.name_end) - 1
        header = F.substring(turn, F.lit(1), length)
        named = _unescape(F.substring(header, F.lit(len(template.other) + 1), length - len(template.other) - len(template.name_end)))
        return F.struct(_by_role(header, headers, named).alias("role"),
                        _unescape(F.substring(turn, length + 1, F.length(turn))).alias("text"))

    return F.transform(turns, read)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before it was formatted."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: _unescape(s["text"])), "")


def formatted_digests(rows: DataFrame) -> DataFrame:
    """Formats conversations and describes each by what can be read back from the result."""
    done = format_conversations(rows)
    read = done.select("conv_id", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"), "wrong_turn")
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars", "wrong_turn")
