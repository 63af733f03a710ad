"""The trie equals one built turn by turn from rebuilt conversations."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from zlib import crc32

import pytest

from rillflow.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, depth string, words int"


def made_up(seed: int = 3) -> list[tuple]:
    """Made-up conversations with few different turns, so that many begin alike; ids 40 to 59 lack their base."""
    rng = random.Random(seed)
    rows = []
    for conv in [*range(0, 40), *range(41, 60), 100, 101, 1000]:
        if rng.random() < 0.3 and rows:
            copied = [r for r in rows if r[0] == rng.choice(rows)[0]]
            rows += [(conv, *r[1:]) for r in copied]
        for turn in range(rng.randint(1, 6)):
            rows.append((conv, turn, "user" if turn % 2 == 0 else "assistant", rng.choice(["a b", "a  b c", "ok\x0b", ""])))
    odd = [(7, None, None, None), (7, None, "", "x"), (9, 1, "user", "a b"), (9, 1, "user", "a b"), (21, 5000, "user", "far"), (21, 2500, "user", "off")]
    return rows + odd + [(2000, t, "user", f"{t % 3} x") for t in range(3500)]


def expected(rows: list[tuple]) -> set[tuple]:
    convs = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        convs.setdefault(conv, []).append((role or "", text or ""))
    rebuilt = {}
    for c, turns in convs.items():
        h = crc32(str(c).encode()) % 4
        rebuilt[c] = [*convs.get(c - c % 20, [])[:h], *turns[h:]]
    # Nodes by number; each has its children by the turn that leads there.
    children, parents, members, ends, words = [{}], [None], [[]], [[]], [0]
    for c in sorted(rebuilt):
        at = 0
        members[0].append(c)
        for turn in rebuilt[c]:
            if turn not in children[at]:
                children[at][turn] = len(children)
                parents.append(at)
                for values, value in ((children, {}), (members, []), (ends, []), (words, len(re.findall(r"[^\x20\x09-\x0D]+", turn[1])))):
                    values.append(value)
            at = children[at][turn]
            members[at].append(c)
        ends[at].append(c)
    saved = [(len(m) - 1) * w for m, w in zip(members, words)]
    leaves, depth = [int(not c) for c in children], [0] * len(children)
    for i in range(1, len(children)):
        depth[i] = depth[parents[i]] + 1
    for i in range(len(children) - 1, 0, -1):
        saved[parents[i]] += saved[i]
        leaves[parents[i]] += leaves[i]
    return {
        (members[i][0], depth[i], members[parents[i]][0] if i else None, len(members[i]), len(children[i]), leaves[i], saved[i],
         sha256(",".join(map(str, ends[i])).encode()).hexdigest())
        for i in range(len(children))
    }


def write(spark, rows, folder) -> str:
    spark.createDataFrame([(*r, "d", 1) for r in rows], SCHEMA).repartition(3).write.parquet(f"{folder}/conversations.parquet")
    return str(folder)


def test_trie_of_made_up_conversations(spark, tmp_path):
    rows = made_up()
    got = [tuple(r) for r in prefixes.conversation_trie(spark, write(spark, rows, tmp_path)).collect()]
    wanted = expected(rows)
    assert len(got) == len(wanted)
    assert set(got) == wanted


def test_colliding_fingerprints_are_made_anew(spark, tmp_path, monkeypatch):
    """With one hash for all turns at first, prefixes collide until another is taken."""
    rows, tried = made_up()[:60], []
    honest = prefixes.fingerprinted_turns

    def poor_at_first(conversations, seed):
        tried.append(seed)
        found = honest(conversations, seed)
        return found if seed else found.withColumns({f: found["position"] for f in prefixes.F_COLUMNS})

    monkeypatch.setattr(prefixes, "fingerprinted_turns", poor_at_first)
    got = {tuple(r) for r in prefixes.conversation_trie(spark, write(spark, rows, tmp_path)).collect()}
    assert got == expected(rows)
    assert tried == [0, 3]


@pytest.mark.parametrize("rows", [[], [(1, 0, "user", "x")]])
def test_small_tables(spark, tmp_path, rows):
    got = {tuple(r) for r in prefixes.conversation_trie(spark, write(spark, rows, tmp_path)).collect()}
    assert got == (expected(rows) if rows else set())
