"""Repeated byte strings and phrases against counting every window."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from rillflow.llm import phrases, repeats, stored, suffixes
from rillflow.session import path_exists, work_dir
from tests.llm.rows import documents, texts, write


def slow_bytes(values: list[str | None], length: int) -> list[list[bool]]:
    raws = [(v or "").encode() for v in values]
    seen = Counter(r[i : i + length] for r in raws for i in range(len(r) - length + 1))
    masks = []
    for raw in raws:
        mask = [False] * len(raw)
        for i in range(len(raw) - length + 1):
            if seen[raw[i : i + length]] > 1:
                mask[i : i + length] = [True] * length
        masks.append(mask)
    return masks


def slow_phrases(rows: list[tuple[int, str | None]], length: int) -> list[list[str]]:
    cut = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first: dict[tuple, int] = {}
    for doc_id, words in cut:
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            first[window] = min(doc_id, first.get(window, doc_id))
    kept = []
    for doc_id, words in cut:
        gone = {j for i in range(len(words) - length + 1) if first[tuple(words[i : i + length])] < doc_id for j in range(i, i + length)}
        kept.append([w for j, w in enumerate(words) if j not in gone])
    return kept


def test_byte_strings_match_counting(spark, tmp_path):
    values = texts()
    rows = suffixes.repeated_text_removed(spark, write(spark, values, tmp_path)).collect()
    assert len(rows) == len(values)
    masks = slow_bytes(values, 400)
    for row in rows:
        raw, mask = (values[row.doc_id] or "").encode(), masks[row.doc_id]
        kept = bytes(b for b, gone in zip(raw, mask) if not gone)
        runs = sum(1 for a, b in zip([False, *mask], mask) if b and not a)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(raw), sum(mask), runs)
        assert row.kept_sha256 == sha256(kept).hexdigest()


@pytest.mark.parametrize("length, block", [(30, 1 << 20), (31, 64)])
def test_short_strings_and_small_blocks(spark, monkeypatch, length, block):
    monkeypatch.setattr(repeats, "BLOCK", block)
    values = texts(3)[:-1]
    found = suffixes.repeated_bytes(documents(spark, values), length).collect()
    masks = slow_bytes(values, length)
    for row in found:
        mask = [False] * len(masks[row.doc_id])
        for start, end in repeats.covered_runs(row.spans):
            mask[start:end] = [True] * (end - start)
        assert mask == masks[row.doc_id]


@pytest.mark.parametrize("length, seed", [(13, 7), (5, 8)])
def test_phrases_match_counting(spark, monkeypatch, length, seed):
    monkeypatch.setattr(phrases, "SHARD", 2000)
    values = texts(seed)
    ids = list(np.random.default_rng(seed).permutation(len(values)).tolist())
    rows = {r.doc_id: r for r in phrases.cut_phrases(documents(spark, values, ids), length).collect()}
    expected = dict(zip(ids, slow_phrases(list(zip(ids, values)), length)))
    assert {i: r.kept for i, r in rows.items()} == {i: " ".join(k) for i, k in expected.items()}
    assert all(r.n_words - r.n_removed == len(expected[i]) for i, r in rows.items())


def test_words_across_the_seam_of_two_known_phrases_stay(spark):
    x, y = [f"x{i}" for i in range(1, 21)], [f"y{i}" for i in range(1, 21)]
    values = [" ".join(words) for words in (x, y, [*x, *y, "z", *x[13:], *y[:6]])]
    kept = {r.doc_id: r.kept for r in phrases.cut_phrases(documents(spark, values, [1, 2, 5]), 13).collect()}
    assert kept == {1: values[0], 2: values[1], 5: " ".join(["z", *x[13:], *y[:6]])}


def test_null_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(200))
    docs = documents(spark, [text] * 4, [4, 4, None, 2])
    other = documents(spark, [f"own {text}"], [4])
    cut = sorted((r.doc_id or 0, r.n_removed) for r in phrases.cut_phrases(docs.union(other)).collect())
    assert cut == [(0, 0), (2, 0), (4, 200), (4, 200), (4, 200)]
    spans = suffixes.repeated_bytes(docs).collect()
    assert [repeats.covered_runs(r.spans) for r in spans] == [[(0, len(text))]] * 4


def test_steps_leave_only_their_last_table(spark, monkeypatch):
    made = []
    monkeypatch.setattr(stored, "work_dir", lambda spark, name: made.append(work_dir(spark, name)) or made[-1])
    rows = suffixes.repeated_bytes(documents(spark, texts()), 30).collect()
    assert any(r.spans for r in rows)
    assert [path for path in made if path_exists(spark, path)] == made[-1:]


def test_no_step_joins_twice(spark, monkeypatch):
    """Places, stretches and texts are each shuffled for one join in a step."""
    joins = []

    def write_parquet(table, path, write=stored.write_parquet):
        joins.append(table._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return write(table, path)

    monkeypatch.setattr(stored, "write_parquet", write_parquet)
    assert any(r.spans for r in suffixes.repeated_bytes(documents(spark, texts()), 30).collect())
    assert max(joins) == 1


def test_empty_table(spark, tmp_path):
    folder = write(spark, [], tmp_path)
    assert suffixes.repeated_text_removed(spark, folder).count() == 0
    assert phrases.repeated_phrases_removed(spark, folder).count() == 0
