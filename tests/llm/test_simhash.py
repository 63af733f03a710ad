"""SimHash groups against all pairs compared one by one."""

from __future__ import annotations

import re

import pytest
import xxhash
from pyspark.sql import functions as F

from rillflow.llm import simhash
from rillflow.llm.components import component_roots
from tests.llm.rows import documents, texts, write


def slow_fingerprint(text: str | None, k: int) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [words[i : i + k] for i in range(len(words) - k + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and group[a] > group[b]:
                    group[a] = group[b]
                    changed = True
    return group


def test_groups_match_all_pairs(spark, tmp_path):
    values = texts()
    rows = simhash.near_duplicates(spark, write(spark, values, tmp_path)).collect()
    prints = {i: slow_fingerprint(t, 3) for i, t in enumerate(values)}
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in rows} == slow_groups(prints, 2)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_links_connect_every_close_pair(spark, max_bits):
    prints = [0, 1, 3, 7, 15, 1 << 63, 3 << 62, 7 << 60, 0xFF00, 0xFF01, 0xFFFF0000]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    roots = {r.node: r.root for r in component_roots(simhash.linked_fingerprints(table, max_bits)).collect()}
    expected = slow_groups({p: p & (1 << 64) - 1 for p in signed}, max_bits)
    assert {p: roots.get(p, p) for p in signed} == expected


def test_long_chain_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(200)] + [(5, 4), (5, 5), (900, 901)]
    roots = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(1, 201)}, 901: 900}


def test_null_and_repeated_ids(spark):
    docs = documents(spark, ["a b c d", "a b c d", None, "", "z y x w"], [7, 7, None, 3, None])
    rows = simhash.near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in rows) == [(-1, -1), (-1, 3), (3, 3), (7, 7), (7, 7)]


def test_empty_table(spark, tmp_path):
    assert simhash.near_duplicates(spark, write(spark, [], tmp_path)).count() == 0


def test_blocks_of_shingles_add_up(monkeypatch):
    long = texts()[-1]
    expected = simhash.text_fingerprint(long, 3)
    monkeypatch.setattr(simhash, "BLOCK", 100)
    assert simhash.text_fingerprint(long, 3) == expected


def test_index_is_never_broadcast(spark):
    prints = spark.range(1000).select(F.xxhash64("id").alias("fingerprint"))
    links = simhash.linked_fingerprints(prints, 2)
    assert links.count() == 0
    assert "BroadcastExchange" not in links._jdf.queryExecution().toString()
