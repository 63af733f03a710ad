"""Benchmark hits against a scan of every window."""

from __future__ import annotations

import re
from hashlib import sha256

from rillflow.llm import contamination
from tests.llm.rows import documents, texts, write


def words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def slow(text: str | None, items: list[tuple[int, str | None]]) -> tuple[int, int, list[str]]:
    found, hit, names = words(text), set(), set()
    for item_id, item in items:
        own = words(item)
        n = min(13, len(own))
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(found) - n + 1):
            if n and tuple(found[i : i + n]) in windows:
                hit |= {*range(i, i + n)}
                names.add(str(item_id))
    return len(found), len(hit), sorted(names)


def test_hits_match_a_full_scan(spark, tmp_path):
    values = texts()[:-1] + ["ÉCOLE Über-Maß x1 y2", "école über maß X1 Y2", "É é"]
    long, copied = values[10], values[22]
    items = [(1, long), (2, copied), (2, copied), (30, "A"), (4, None), (5, "?!"), (6, "Über maß X1"), (7, f"no {copied}"), (8, "É"), (9, "a a")]
    folder = write(spark, values, tmp_path)
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = contamination.benchmark_contamination(spark, folder).collect()
    assert len(rows) == len(values)
    for row in rows:
        n, hit, names = slow(values[row.doc_id], items)
        assert (row.n_words, row.n_hit, row.n_items) == (n, hit, len(names))
        assert row.items_sha256 == sha256(",".join(names).encode()).hexdigest()
        assert row.contaminated == (hit > 0 and 20 * hit >= n)
    assert any(r.contaminated for r in rows)


def test_null_and_repeated_rows(spark):
    docs = documents(spark, ["p q r", "p q r", "s", "p q r"], [1, 1, 1, None])
    items = spark.createDataFrame([(None, "p q"), (3, "q r")], "item_id long, text string")
    rows = contamination.contamination(docs, items).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, tuple(r["items"])) for r in rows) == [
        (0, 3, 3, ("3",)), (1, 1, 0, ()), (1, 3, 3, ("3",)), (1, 3, 3, ("3",)),
    ]


def test_empty_tables(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    docs = documents(spark, ["p q r", None])
    assert [r.n_hit for r in contamination.contamination(docs, items).collect()] == [0, 0]
    assert contamination.contamination(docs.where("false"), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
