"""Live feeds hand on each item once, over several runs, retries and files that land again."""

from __future__ import annotations

import os
import shutil
import threading
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rillflow.operators import orders as O
from rillflow.plans import feeds, terminals, words
from rillflow.plans.common import JobFolder
from rillflow.sources.landing import read_landed
from rillflow.sources.tables import ARRIVED_LINE, TOPIC_RECORD, read_table
from rillflow.streaming.runner import EVERY
from rillflow.streaming.versions import Versions
from tests import rowwise as R
from tests.compare import assert_same, spark_rows

HOUR = 3_600_000


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    root = request.getfixturevalue(request.param)
    return root, R.load(root, "terminal_records")


def ts(us):
    return ("ts", us)


def land(spark, root, folder, parts=3):
    """Land a table's records one part after another, each with some that landed before; yields after each."""
    records = read_table(spark, root, "terminal_records").withColumn("part", F.expr(f"ntile({parts}) over (order by timestamp)")).persist()
    for part in range(1, parts + 1):
        again = (F.col("part") == part - 1) & (F.col("offset") % 3 == 0)
        records.where((F.col("part") == part) | again).drop("part").coalesce(1).write.mode("append").parquet(folder)
        yield read_landed(spark, folder, TOPIC_RECORD)
    records.unpersist()


# ------------------------------------------------------------------ messages


def messages_of(recs):
    found = defaultdict(list)
    for r in R.valid_logs(recs, None):
        found[r["serial_num"], r["terminal_id"], r["online"], r["time_ms"]].append((r["timestamp"], r["topic"], r["partition"], r["offset"], r["server_ip"]))
    return found


def test_dedup(spark, case):
    root, recs = case
    want = Counter()
    for key, copies in messages_of(recs).items():
        at, topic, partition, offset, server = min(copies)
        want[(*key, server, topic, partition, offset, ts(at), len(copies))] += 1
    assert_same(spark_rows(terminals.dedup_terminal_records(spark, root)), want, "messages")


def test_messages_are_passed_on_once_over_several_runs(spark, sf001, tmp_path):
    folder = JobFolder(spark, "dedup", str(tmp_path / "job"))
    for n, stream in enumerate(land(spark, sf001, str(tmp_path / "landing"))):
        passed, _, _ = terminals.run_dedup(stream, folder)
        assert "copies" not in passed.read().columns
        newest = passed.read(after=n - 1).count()
        assert 0 < newest < passed.read().count() or n == 0
    keys = Counter(tuple(r) for r in passed.read().select("serial_num", "terminal_id", "online", "time_ms").collect())
    assert keys == Counter(messages_of(R.load(sf001, "terminal_records")).keys())


# --------------------------------------------------------------- clean topic


def test_clean_topic(spark, case):
    root, recs = case
    rows = feeds.clean_terminal_topic(spark, root, partitions=3).collect()
    want = {bytes(r["value"]) for r in R.valid_logs(recs, None)}
    assert len(rows) == len(want) and {bytes(r.value) for r in rows} == want
    assert_whole_offsets(rows, 3)


def assert_whole_offsets(rows, partitions):
    found = defaultdict(list)
    for r in rows:
        found[r.partition].append(r.offset)
    assert all(sorted(offsets) == list(range(len(offsets))) for offsets in found.values())
    assert len(found) <= partitions


def test_offsets_stay_whole_after_a_failed_write(spark, sf001, tmp_path, monkeypatch):
    """The second run is stopped after it has written its rows and before these count."""
    folder = JobFolder(spark, "clean", str(tmp_path / "job"))
    commit = Versions.commit
    for n, stream in enumerate(land(spark, sf001, str(tmp_path / "landing"))):
        if n == 1:
            monkeypatch.setattr(Versions, "commit", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
            with pytest.raises(Exception, match="stopped"):
                feeds.run_clean_topic(stream, folder, partitions=4)
            monkeypatch.setattr(Versions, "commit", commit)
        log, _ = feeds.run_clean_topic(stream, folder, partitions=4)
    rows = log.read()
    assert set(TOPIC_RECORD.names) <= set(rows.columns)
    rows = rows.collect()
    assert len(rows) == len({bytes(r["value"]) for r in R.valid_logs(R.load(sf001, "terminal_records"), None)})
    assert_whole_offsets(rows, 4)


# ------------------------------------------------------------------- archive


def contents_of(recs):
    found = defaultdict(dict)
    for r in recs:
        found[r["topic"], ts(r["timestamp"] // (HOUR * 1000) * HOUR * 1000), r["partition"]][r["offset"]] = len(r["value"] or b"")
    return Counter((*k, len(v), min(v), max(v), sum(v.values())) for k, v in found.items())


def test_archive(spark, case):
    root, recs = case
    assert_same(spark_rows(feeds.topic_archive(spark, root)), contents_of(recs), "archive")


def test_files_that_land_again_are_archived_once(spark, sf001, tmp_path):
    folder, landing = JobFolder(spark, "archive", str(tmp_path / "job")), tmp_path / "landing"
    for stream in land(spark, sf001, str(landing)):
        archive, ranges, _ = feeds.run_archive(stream, folder)
    file = next(landing.glob("part-*.parquet"))
    shutil.copy(file, landing / "part-again.parquet")
    feeds.run_archive(read_landed(spark, str(landing), TOPIC_RECORD), folder)
    recs = R.load(sf001, "terminal_records")
    assert_same(spark_rows(feeds.topics.hourly_contents(archive.read())), contents_of(recs), "archive")
    hour = archive.read(only={"topic": "term-log", "hour": "2026-03-02-01"})
    assert hour.count() == sum(r["topic"] == "term-log" and R.micros_hour(r["timestamp"]) == 1 for r in recs)
    # All offsets of a partition that has no gaps are one range.
    offsets = {(r["topic"], r["partition"], r["offset"]) for r in recs}
    gaps = sum((t, p, o + 1) not in offsets for t, p, o in offsets)
    assert ranges.read().count() == gaps


# ------------------------------------------------------------------ sessions


def revisions_of(recs):
    found = defaultdict(list)
    for r in R.valid_logs(recs):
        if r["online"] in ("1", "0"):
            found[r["terminal_id"], r["serial_num"]].append((R.batch_end(r["timestamp"], 5), r["online"], r["time_ms"]))
    want = Counter()
    for key, records in found.items():
        last, n = None, 0
        for end in sorted({r[0] for r in records}):
            known = [r for r in records if r[0] <= end]
            starts, ends, times = ([r[2] for r in known if r[1] in flag] for flag in ("1", "0", "10"))
            if starts and ends and (now := (min(starts), max(ends), max(times) - min(times))) != last:
                last, n = now, n + 1
                want[(*key, n, ts(end), *now)] += 1
    return want


def test_session_feed(spark, case):
    root, recs = case
    assert_same(spark_rows(feeds.completed_session_feed(spark, root)), revisions_of(recs), "sessions")


def test_sessions_are_handed_on_while_the_stream_runs(spark, sf001, tmp_path):
    """Each revision comes once over several runs, and the last ones are the sessions of the whole stream."""
    folder, seen = JobFolder(spark, "feed", str(tmp_path / "job")), []
    for stream in land(spark, sf001, str(tmp_path / "landing")):
        log, _ = feeds.run_session_feed(stream, folder)
        seen.append(log.read().count())
    assert 0 < seen[0] < seen[1] < seen[2]
    want = revisions_of(R.load(sf001, "terminal_records"))
    assert seen[2] == sum(want.values())
    assert_same(spark_rows(feeds.read_sessions(log)), want, "sessions")
    final = spark_rows(feeds.read_sessions(log).groupBy("terminal_id", "serial_num").agg(F.max_by("duration_ms", "revision")))
    whole = terminals.cross_batch_sessions(spark, sf001).where("duration_ms is not null")
    assert_same(final, spark_rows(whole.select("terminal_id", "serial_num", "duration_ms")), "final")


def test_records_read_out_of_order_correct_sessions(spark, tmp_path):
    """A made-up session: its records are read newest first, so that a revision goes."""
    folder, landing = JobFolder(spark, "feed", str(tmp_path / "job")), str(tmp_path / "landing")
    line = "serialNum:s,terminatedId:t,time:{},online:{},serverIp:h"
    rows = [(30, 100, 1), (30, 500, 0), (50, 50, 1), (10, 50, 1)]
    for n, (at, time_ms, online) in enumerate(rows):
        row = spark.createDataFrame([(line.format(time_ms, online).encode(), n)], "value binary, offset bigint")
        row.select(
            F.lit(None).cast("binary").alias("key"), "value", F.lit("term-log").alias("topic"), F.lit(0).alias("partition"), "offset",
            F.timestamp_seconds(F.lit(at)).alias("timestamp"), F.lit(0).alias("timestampType"),
        ).write.mode("append").parquet(landing)
        log, _ = feeds.run_session_feed(read_landed(spark, landing, TOPIC_RECORD), folder)
        if n == 2:
            assert feeds.read_sessions(log).count() == 2
    assert spark_rows(feeds.read_sessions(log)) == Counter({("t", "s", 1, ts(35_000_000), 50, 500, 450): 1})


def test_availability(spark, case):
    root, recs = case
    hours = {r["timestamp"] // (HOUR * 1000) * HOUR for r in recs if r["topic"] == "term-log"}
    spans = defaultdict(list)
    for (_, terminal, _), s in R.sessions(R.valid_logs(recs)).items():
        spans[terminal] += [(s["start_ms"], s["end_ms"])] if s["has_online"] and s["has_offline"] else []
    want = Counter()
    for terminal, sessions in spans.items():
        for hour in hours:
            at, connected, longest = hour, 0, 0
            for start, end in sorted(sessions) + [(hour + HOUR, hour + HOUR)]:
                start, end = max(start, hour), min(end, hour + HOUR)
                if start < end or start == hour + HOUR:
                    longest = max(longest, start - at)
                    connected += max(0, end - max(start, at))
                    at = max(at, end)
            want[terminal, ts(hour * 1000), connected, longest] += 1
    assert_same(spark_rows(terminals.terminal_availability(spark, root)), want, "availability")


# -------------------------------------------------------------------- orders


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_order_intake(spark, request, name):
    root = request.getfixturevalue(name)
    lines, first = defaultdict(lambda: [0] * 6), {}
    number = lambda t: int(t) if R.INT.fullmatch(t) and -(2**31) <= int(t) < 2**31 else None
    for r in R.load(root, "order_lines"):
        words_ = R.words(r["value"])
        at = lines[R.batch_end(r["arrival_ts"], 3)]
        at[0] += 1
        if len(words_) == 4 and None not in (numbers := [number(t) for t in words_[2:]]):
            key = (*words_[:2], *numbers)
            first[key] = min(first.get(key, (1 << 62, 0)), (r["arrival_ts"], r["seq"]))
        else:
            at[3] += 1
    for (*_, quantity, amount), (arrival, _) in first.items():
        at = lines[R.batch_end(arrival, 3)]
        at[1], at[4], at[5] = at[1] + 1, at[4] + quantity, at[5] + amount
    want = Counter((ts(end), n, orders, n - orders - rejected, rejected, q, a) for end, (n, orders, _, rejected, q, a) in lines.items())
    assert_same(spark_rows(feeds.order_intake(spark, root)), want, "balance")


def test_an_output_that_failed_catches_up_alone(spark, sf001, tmp_path, monkeypatch):
    folder, landing = JobFolder(spark, "intake", str(tmp_path / "job")), str(tmp_path / "landing")
    lines = read_table(spark, sf001, "order_lines")
    run = lambda: feeds.run_order_intake(spark, read_landed(spark, landing, ARRIVED_LINE), folder)
    count = lambda name: spark.read.schema(feeds.PARSED_LINE).parquet(folder.sub(name)).count()
    lines.where("seq % 2 = 0").write.parquet(landing)
    with monkeypatch.context() as broken:
        broken.setattr(O, "order_totals", lambda *_: (_ for _ in ()).throw(OSError("store is away")))
        with pytest.raises(Exception, match="store is away"):
            run()
    assert count("lines") == lines.where("seq % 2 = 0").count() and count("orders") > 0
    lines.where("seq % 2 != 0").write.mode("append").parquet(landing)
    totals = run()
    orders = O.valid_orders(lines).dropDuplicates(O.ORDER_KEY)
    assert count("lines") == lines.count() and count("orders") == orders.count()
    assert count("rejects") == O.rejected_orders(lines).count()
    got = totals.read().groupBy("product_id").agg(F.sum("quantity"), F.sum("amount"))
    assert_same(spark_rows(got), spark_rows(O.order_totals(orders, [])), "totals")


# --------------------------------------------------------- until it is stopped


def test_text_files_are_counted_while_a_job_runs(spark, tmp_path):
    """A job over a folder of text files goes on until stopped and returns what it has by then."""
    folder = tmp_path / "text_lines.txt"
    folder.mkdir()
    (folder / "a").write_text("one two\ntwo\n")
    found = []
    spark.conf.set(EVERY, "1 second")
    try:
        job = threading.Thread(target=lambda: found.append(words.socket_word_count(spark, str(tmp_path), console_rows=0)))
        job.start()
        while not spark.streams.active:
            time.sleep(0.1)
        query = spark.streams.active[0]
        query.processAllAvailable()
        (folder / "b").write_text("two three")
        query.processAllAvailable()
        assert query.isActive
        query.stop()
        job.join(60)
    finally:
        spark.conf.unset(EVERY)
    counts = {r.word: r["count"] for r in found[0].groupBy("word").agg(F.sum("count").alias("count")).collect()}
    assert counts == {"one": 1, "two": 3, "three": 1}


@pytest.mark.parametrize("job, table", [
    (terminals.terminal_availability, "terminal_records"),
    (feeds.clean_terminal_topic, "terminal_records"),
    (feeds.completed_session_feed, "terminal_records"),
    (feeds.topic_archive, "terminal_records"),
    (feeds.order_intake, "order_lines"),
])
def test_empty_tables(spark, sf001, tmp_path, job, table):
    name = f"{table}.parquet"
    spark.read.parquet(f"{sf001}/{name}").limit(0).write.parquet(f"{tmp_path}/{name}")
    assert job(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("job", [terminals.dedup_terminal_records, feeds.topic_archive, feeds.completed_session_feed])
def test_backlog_is_read_in_bounded_batches(spark, sf001, tmp_path, monkeypatch, job):
    read_table(spark, sf001, "terminal_records").repartition(3).write.parquet(str(tmp_path / "terminal_records.parquet"))
    for module in (terminals, feeds):
        monkeypatch.setattr(module, "BACKLOG_BYTES", 1)
    rows = spark_rows(job(spark, str(tmp_path), out=str(tmp_path / "out")))
    assert len([f for f in os.listdir(tmp_path / "out" / "checkpoint" / "commits") if f.isdigit()]) >= 3
    assert_same(rows, spark_rows(job(spark, sf001)), job.__name__)
