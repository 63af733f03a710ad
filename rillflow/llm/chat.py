"""Chat formatting: conversations as marked-up training texts with a loss flag on every segment.

A template declares for each role the control strings around a turn, whether its
text is learned, and after which roles it may come. The last part makes a
finite-state machine over roles, which tells conversations in order from others.
Both are formatted: the caller decides what to do with the others.

Control strings inside texts get a backslash after their first character, and
those that have backslashes there one more, so that texts can be read back and
no text can end its own turn. Null texts and roles are empty; a role without an
entry in the template is named in the markup. Turns come in order of `turn`,
nulls first, and turns of equal number in order of role and formatted text. A
conversation becomes one row, so it has to fit one (2 GB).
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class Role:
    """The control strings before and after a role's turn, whether its text is learned, and what it may follow."""

    opens: str
    closes: str
    learned: bool
    after: tuple[str, ...]


TEMPLATE = {
    "system": Role("[SYS]", "[/SYS]", False, (START,)),
    "user": Role("[INST]", "[/INST]", False, (START, "system", "assistant")),
    "assistant": Role("<s>", "</s>", True, ("user",)),
}

#: Around the name and the text of any other role.
NAMED = ("[ROLE]", "[TEXT]", "[/ROLE]")


def control_strings(template: dict[str, Role]) -> list[str]:
    """All control strings; the first character of each may stand in none but as its first."""
    found = [*NAMED, *(s for role in template.values() for s in (role.opens, role.closes))]
    firsts = {s[0] for s in found}
    if len(set(found)) < len(found) or any(c in s[1:] for c in firsts for s in found) or "\\" in "".join(found):
        raise ValueError("control strings must differ, and none may hold a backslash or the first character of one further on")
    return found


def _replaced(text: Column, template: dict[str, Role], before: str, after: str) -> Column:
    """`text` with `before` (a pattern) after the first character of each control string replaced by `after`."""
    controls = control_strings(template)
    for first in sorted({s[0] for s in controls}):
        rest = "|".join(re.escape(s[1:]) for s in controls if s[0] == first)
        text = F.regexp_replace(text, rf"{re.escape(first)}{before}(?=\\*+(?:{rest}))", first + after)
    return text


def escaped(text: Column, template: dict[str, Role] = TEMPLATE) -> Column:
    """A text in which no control string is left."""
    return _replaced(text, template, "", r"\\")


def unescaped(text: Column, template: dict[str, Role] = TEMPLATE) -> Column:
    """The text that `escaped` was given."""
    return _replaced(text, template, r"\\", "")


def in_order(roles: Column, template: dict[str, Role] = TEMPLATE) -> Column:
    """Whether an array of roles takes the template's state machine from one allowed state to the next."""
    moves = F.array(*(F.lit(f"{state}>{name}") for name, role in template.items() for state in role.after))
    step = lambda state, role: F.when(F.array_contains(moves, F.concat(state, F.lit(">"), role)), role).otherwise("")
    return F.aggregate(roles, F.lit(START), step) != ""


def formatted(conversations: DataFrame, template: dict[str, Role] = TEMPLATE) -> DataFrame:
    """Per conversation its `segments`, an array of (text, learned) whose joined
    texts are the training text, and whether its turns are `in_order`."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    known = [(role == name, F.lit(r.opens), F.lit(r.closes), F.lit(r.learned)) for name, r in template.items()]
    other = (F.concat(F.lit(NAMED[0]), escaped(role, template), F.lit(NAMED[1])), F.lit(NAMED[2]), F.lit(False))
    chosen = [reduce(lambda rest, k: F.when(k[0], k[i + 1]).otherwise(rest), known, other[i]) for i in range(3)]
    turns = conversations.select("conv_id", F.struct(
        "turn", role.alias("role"), escaped(text, template).alias("text"),
        *(c.alias(name) for c, name in zip(chosen, ("opens", "closes", "learned"))),
    ).alias("turn"))
    turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    segment = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    segments = lambda t: F.array(segment(t.opens, F.lit(False)), segment(t.text, t.learned), segment(t.closes, F.lit(False)))
    return turns.select(
        "conv_id",
        F.flatten(F.transform("turns", segments)).alias("segments"),
        in_order(F.col("turns.role"), template).alias("in_order"),
    )


def read_turns(text: Column, template: dict[str, Role] = TEMPLATE) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    closes = "|".join(re.escape(s) for s in (NAMED[2], *(role.closes for role in template.values())))
    turn = lambda role, text: F.struct(role.alias("role"), unescaped(text, template).alias("text"))

    def read(piece: Column) -> Column:
        after = lambda opens: F.substr(piece, F.lit(len(opens) + 1))
        name = F.substring_index(after(NAMED[0]), NAMED[1], 1)
        found = turn(unescaped(name, template), F.substr(piece, F.length(name) + len(NAMED[0] + NAMED[1]) + 1))
        for role, r in template.items():
            found = F.when(F.startswith(piece, F.lit(r.opens)), turn(F.lit(role), after(r.opens))).otherwise(found)
        return found

    pieces = F.split(text, closes, -1)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), read)


def conversation_digests(conversations: DataFrame, template: dict[str, Role] = TEMPLATE) -> DataFrame:
    """Format conversations and read them back: per conversation the number and a digest of
    its turns, the length and a digest of what is learned, and the formatted length."""
    out = formatted(conversations, template)
    joined = lambda segments: F.array_join(F.transform(segments, lambda s: s.text), "")
    learned = F.filter("segments", lambda s: s.learned)
    # Each of the generators keeps what it makes from being worked out again for every use.
    read = out.select("conv_id", "in_order", F.inline(F.array(F.struct(
        joined(F.col("segments")).alias("text"), F.transform(learned, lambda s: unescaped(s.text, template)).alias("learned"),
    ))))
    lines = lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
    read = read.select("conv_id", "in_order", F.length("text").alias("formatted_chars"), F.inline(F.array(F.struct(
        F.transform(read_turns(F.col("text"), template), lines).alias("turns"), F.array_join("learned", "").alias("learned"),
    ))))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
        "in_order",
    )
