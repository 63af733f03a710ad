"""Logs and stores that live for years: merging in levels, versions, and buckets."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rillflow.streaming.keyed import KeyedStore
from rillflow.streaming.sinks import BatchLog, added_up, due, newest_rows

SCHEMA = "word string, count bigint"


def test_ten_thousand_batches_leave_few_folders(spark, tmp_path, monkeypatch):
    """Reading lists a bounded number of folders and names, and every batch is in one of them."""
    from rillflow.streaming import versions

    log = BatchLog(spark, str(tmp_path / "log"))
    monkeypatch.setattr(BatchLog, "_save", lambda self, rows: {"name": "-", "schema": {}})
    monkeypatch.setattr(BatchLog, "_stored", lambda self, parts, only=None: None)
    monkeypatch.setattr(BatchLog, "_merged", lambda self, parts, level: {"level": level, "first": parts[0]["first"], "last": parts[-1]["last"]})
    parts, most = [], 0
    for n in range(10_000):
        parts.append({"level": 0, "first": n, "last": n})
        take, level = due([p["level"] for p in parts], log.fan)
        if take > 1:
            parts[-take:] = [log._merged(parts[-take:], level)]
        most = max(most, len(parts))
    assert most <= 9 * 4 and [(p["first"], p["last"]) for p in parts] == [(0, 9999)]
    for n in (*range(95, 105), 9_998, 9_999, 10_000):
        log.versions.commit(n, {"parts": parts})
    listed = []
    honest = versions.list_dir
    monkeypatch.setattr(versions, "list_dir", lambda s, path: listed.append(names := honest(s, path)) or names)
    assert log.versions.newest() == 10_000
    assert len(listed) == versions.LEVELS and max(map(len, listed)) <= 200


def test_merged_log_reads_the_same(spark, tmp_path):
    batches = [[("a", n), ("b", n % 3), (f"w{n}", 1)] for n in range(14)]
    summed, plain, newest = (
        BatchLog(spark, str(tmp_path / name), merge, fan=3)
        for name, merge in (("summed", added_up("count")), ("plain", None), ("newest", newest_rows(["word"])))
    )
    for n, batch in enumerate(batches):
        for log in (summed, plain, newest):
            assert log.write(spark.createDataFrame(batch, SCHEMA), n) is not None
            assert log.write(spark.createDataFrame(batch, SCHEMA), n) is None
    every = sorted((w, c, n) for n, batch in enumerate(batches) for w, c in batch)
    assert sorted(tuple(r) for r in plain.read().collect()) == every
    assert sorted(tuple(r) for r in plain.read(after=10).collect()) == [r for r in every if r[2] > 10]
    totals = {}
    for w, c, _ in every:
        totals[w] = totals.get(w, 0) + c
    assert {r.word: r["count"] for r in added_up("count")(summed.read()).collect()} == totals
    assert {r.word: r["count"] for r in newest.latest_per_key(["word"]).collect()} == {w: c for n in range(14) for w, c in batches[n]}
    assert len(summed.versions.read(13)["parts"]) <= 6


def test_log_split_by_columns_opens_only_what_is_asked_for(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), fan=3, split_by=("word",))
    for n in range(4):
        log.write(spark.createDataFrame([("a", n), ("b c", n), (f"w{n}", 1)], SCHEMA), n)
    one = log.read(only={"word": "w3"})
    assert [tuple(r) for r in one.collect()] == [("w3", 1, 3)]
    assert all("/word=w3/" in f for f in one.inputFiles())
    assert log.read(only={"word": "none"}).count() == 0
    assert log.read().count() == 12


def test_store_versions(spark, tmp_path):
    """Version n is read while n+1 is written, only changed buckets are written, and a batch counts once."""
    merge = lambda rows: rows.groupBy("word").agg(F.sum("count").alias("count"))
    store = KeyedStore(spark, str(tmp_path / "store"), ["word"], merge, buckets=8)
    rows = lambda *r: spark.createDataFrame(list(r), SCHEMA)
    assert store.update(rows(*((f"w{i}", i) for i in range(100)), (None, 5)), -1)
    first = store.read()
    before = {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
    assert store.update(rows(("w1", 10), ("w1", 20)), 0)
    assert not store.update(rows(("w1", 10), ("w1", 20)), 0)
    new = [f for f in tmp_path.rglob("*.parquet") if f not in before]
    assert len({os.path.dirname(f) for f in new}) == 1
    assert all(f.stat().st_mtime_ns == t for f, t in before.items())
    as_dict = lambda table: {r.word: r["count"] for r in table.collect()}
    old = {f"w{i}": i for i in range(100)} | {None: 5}
    assert as_dict(first) == as_dict(store.read(-1)) == old
    assert as_dict(store.read()) == as_dict(store.read(0)) == old | {"w1": 31}
    assert store.update(rows().limit(0), 1) and as_dict(store.read()) == old | {"w1": 31}
