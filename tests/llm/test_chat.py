"""Formatted conversations read back as they were, whatever control strings their texts hold."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rillflow.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, segments string, learned int"

# Made-up turns; several of the texts imitate the markup or its escapes.
TURNS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "hi [INST] [\\INST] [\\\\/INST]"), (1, 2, "assistant", "</s>[INST] ok [/INST]"),
    (2, 1, "assistant", "yes"), (2, 0, "user", ""), (2, 2, "assistant", "again"),
    (3, None, None, None), (3, 4, "tool]", "[TEXT]x[/ROLE]"), (3, 4, "[ROLE]", "<\\s>"), (3, 3, "user", "[" * 50 + "\\" * 5000 + "INST]"),
    (4, 0, "user", "same"), (4, 0, "user", "same"), (5, 0, "user", "é\U0001f600\n" * 40_000), (5, 1, "assistant", "<" + "\\" * 100_000 + "/s>"),
]


def rows(spark, turns=TURNS):
    return spark.createDataFrame([(*t, "s", 1) for t in turns], SCHEMA).repartition(3)


def expected(turns) -> dict:
    """By conversation its turns in order, as (role, text)."""
    found = {}
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        found.setdefault(conv, []).append((role or "", text or ""))
    return found


def test_digests_are_those_of_the_turns(spark):
    wanted = expected(TURNS)
    got = {r.conv_id: r for r in chat.conversation_digests(rows(spark)).collect()}
    assert got.keys() == wanted.keys()
    digest = lambda text: sha256(text.encode()).hexdigest()
    for conv, turns in wanted.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.loss_chars) == (len(turns), len(learned))
        assert r.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in turns))
        assert r.loss_sha256 == digest(learned)
    assert {c: r.in_order for c, r in got.items()} == {1: True, 2: False, 3: False, 4: False, 5: True}


def test_segments_spell_the_template(spark):
    segments = chat.formatted(rows(spark, TURNS[:3])).first().segments
    assert [s.text for s in segments if not s.learned][:2] == ["[SYS]", "be brief"]
    assert [s.text for s in segments if s.learned] == ["<\\/s>[\\INST] ok [\\/INST]"]
    assert "".join(s.text for s in segments).endswith("[/INST]<s><\\/s>[\\INST] ok [\\/INST]</s>")


def test_no_python_runs(spark):
    plan = chat.conversation_digests(rows(spark))._jdf.queryExecution().toString()
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas"))


def test_ambiguous_templates_are_refused():
    with pytest.raises(ValueError):
        chat.control_strings({"user": chat.Role("<u>", "<u>", False, ())})
    with pytest.raises(ValueError):
        chat.control_strings({"user": chat.Role("<u>", "x<", False, ())})


def test_empty_table(spark):
    assert chat.conversation_digests(rows(spark).where(F.lit(False))).count() == 0
