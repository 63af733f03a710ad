"""Collocations equal those counted phrase by phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rillflow.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, words int"


def made_up(seed: int = 5) -> list[tuple[str | None, str | None]]:
    """Made-up (text, lang) rows: few different words, set phrases, odd blanks, and empty texts."""
    rng = random.Random(seed)
    vocabulary = ["a", "B", "ca", "Éa", "é", "\x1cx", "a b", "日本", "-"]
    phrases = ["new york city", "out of the box", "a a a a"]
    rows = []
    for i in range(400):
        words = [rng.choice(phrases) if rng.random() < 0.2 else rng.choice(vocabulary) for _ in range(rng.randint(0, 30))]
        text = "".join(w + rng.choice([" "] * 8 + ["  ", "\t", ". ", "\n", ",", "\x0b"]) for w in words)
        rows.append((text, rng.choice(["en", "en", "fr", None, "und"])))
    return rows + [(None, "en"), ("", None), (" ", "de"), (" ".join(["long text"] * 9000), "fr")] + rows[:20]


def expected(rows, least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            found[()] += len(words)
            found.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in candidates.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if not any(len(q) > len(p) and 100 * b >= 80 * a and inside(q) for q, b in candidates.items()):
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, f[()], -score))
    return sorted(out)


def documents(spark, rows):
    return spark.createDataFrame([(i, *r, "p", 1) for i, r in enumerate(rows)], SCHEMA).repartition(3)


@pytest.mark.parametrize("bits", [20, 15])
def test_phrases_match_a_plain_count(spark, bits):
    """Also where the bit map lets many rare phrases through."""
    rows = made_up()
    got = collocations.collocations(documents(spark, rows), least=12, top=25, bits=bits)
    wanted = expected(rows, 12, 25)
    assert len({r[0] for r in wanted}) == 3
    assert sorted(tuple(r) for r in got.collect()) == wanted


def test_parts_of_a_text_are_hashed_alike(monkeypatch):
    text = [b"one two, three  four five\tsix. seven eight nine"]
    whole = collocations.Block("en", text)
    monkeypatch.setattr(collocations, "PART", 3)
    cut = collocations.Block("en", text)
    for n in range(1, 5):
        for a, b in zip(whole.grams(n), cut.grams(n)):
            assert np.array_equal(a, b)
    assert whole.phrases(whole.grams(3)[0], 3) == [b"three four five", b"four five six", b"seven eight nine"]


def test_colliding_fingerprints_are_told_apart():
    block = collocations.Block("en", [b"a b a b a c  d\tc", b"a b"])
    firsts, prints = block.grams(2)
    right = dict(zip(*block.counted(firsts, prints, 2)))
    assert right == {b"a b": 3, b"b a": 2, b"a c": 1, b"c d": 1, b"d c": 1}
    assert dict(zip(*block.counted(firsts, np.zeros_like(prints), 2))) == right
    poor = collocations.Block("en", [b"a b a b a c  d\tc", b"a b"])
    poor.hashes = np.zeros_like(poor.hashes)
    assert np.array_equal(poor.words, block.words)


def test_longest_runs_are_counted_without_their_fingerprints():
    """Only both of their parts have to be in the bit map; shorter runs are looked up themselves."""
    block = collocations.Block("en", [b"a b c d. b c d e. a b"])
    frequent = np.zeros(1 << 17, np.uint8)
    first = {n: dict(zip(block.phrases(firsts, n), prints)) for n in (1, 2, 3) for firsts, prints in [block.grams(n)]}
    for prints in (*first[1].values(), *first[2].values(), first[3][b"a b c"], first[3][b"b c d"]):
        slot = int(prints) % (8 * len(frequent))
        frequent[slot >> 3] |= 1 << (slot & 7)
    assert [n for n, _, _ in collocations.promising(block, frequent)] == [3]
    found = {n: block.phrases(firsts, n) for n, firsts, _ in collocations.likely(block, frequent)}
    assert found[2] == [b"a b", b"b c", b"c d", b"b c", b"c d", b"d e", b"a b"]
    assert (found[3], found[4]) == ([b"a b c", b"b c d", b"b c d"], [b"a b c d"])
    assert [len(firsts) for _, firsts, _ in collocations.likely(collocations.Block("en", []), frequent)] == [0] * 4


def test_blocks_hold_every_text_once():
    rows = made_up()
    batch = pa.RecordBatch.from_arrays([pa.array([lang or "und" for _, lang in rows]), pa.array([text for text, _ in rows])], ["lang", "text"])
    counted = lambda size: sum((Counter({b.lang: len(b.starts)}) for b in collocations.blocks([batch], size)), Counter())
    assert counted(700) == counted(10**9)
    assert len(list(collocations.blocks([batch], 700))) > 20


def test_scores_beyond_64_bits(spark, monkeypatch):
    """Counts so large that the score's product passes 64 bits."""
    huge = 1 << 50
    table = spark.createDataFrame([("en", "a b", 2, huge), ("en", "a", 1, huge), ("en", "b", 1, 2 * huge), ("en", "", 0, 3 * huge)], "lang string, phrase string, words int, times long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: table)
    assert tuple(collocations.collocations(None).first()) == ("en", 1, "a b", huge, huge, 2 * huge, 3 * huge, 666_666)


def test_empty_table(spark):
    assert collocations.collocations(documents(spark, [])).count() == 0
