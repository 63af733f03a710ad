"""Streams give the rows of the whole table in whatever order files arrive,
and odd or missing input stops no job."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from rillflow.operators import terminals as T
from rillflow.plans import events, terminals, words
from rillflow.sources.tables import SCHEMAS, read_table, stream_table

CASES = {
    "terminal_records": (terminals.terminal_connection_stats, terminals.comma_field_counts),
    "text_lines": (words.socket_word_count, words.window_word_count, words.sliding_word_count),
}


@pytest.mark.parametrize("table", CASES)
def test_newest_file_first_one_per_trigger(spark, sf001, tmp_path, monkeypatch, table):
    time_col = "timestamp" if table == "terminal_records" else "arrival_ts"
    rows = read_table(spark, sf001, table).where(F.minute(time_col) < 20)
    folder = tmp_path / "in" / f"{table}.parquet"
    for part in (2, 1, 0):
        rows.where(F.floor(F.minute(time_col) / 7) == part).coalesce(1).write.mode("append").parquet(str(folder))
        time.sleep(1.1)  # files are taken by their time of change
    whole = tmp_path / "whole"
    rows.coalesce(1).write.parquet(str(whole / f"{table}.parquet"))
    module = terminals if table == "terminal_records" else words
    for job in CASES[table]:
        expected = sorted(map(str, job(spark, str(whole)).collect()))
        monkeypatch.setattr(module, "stream_table", lambda s, r, n: stream_table(s, r, n, max_files_per_trigger=1))
        assert sorted(map(str, job(spark, str(tmp_path / "in")).collect())) == expected
        monkeypatch.undo()


def log_table(spark, lines: list[str | None], folder) -> str:
    rows = [(None, None if v is None else v.encode(), "term-log", 0, i) for i, v in enumerate(lines)]
    table = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    table = table.withColumn("timestamp", F.timestamp_seconds(F.lit(1_770_000_000) + F.col("offset")))
    columns = [F.col(f.name).cast(f.dataType) for f in SCHEMAS["terminal_records"] if f.name in table.columns]
    table.select(*columns, F.lit(0).alias("timestampType")).write.parquet(f"{folder}/terminal_records.parquet")
    return str(folder)


JOBS = [
    terminals.terminal_connection_stats, terminals.comma_field_counts, terminals.topic_preview,
    terminals.cross_batch_sessions, terminals.dedup_terminal_records, terminals.terminal_session_totals,
    terminals.terminal_stats_event_time, terminals.terminal_hourly_usage, terminals.session_duration_quantiles,
    terminals.terminal_reconnect_chains, terminals.session_gap_distribution, terminals.concurrent_sessions_peak,
]


@pytest.mark.parametrize("case", ["empty", "malformed", "extreme"])
def test_odd_log_tables(spark, tmp_path, case):
    line = "serialNum:{},terminatedId:t,time:{},online:{},serverIp:1.2.3.4"
    least, most = -(1 << 63), (1 << 63) - 1
    lines = {
        "empty": [],
        "malformed": ["a,b", None, ""],
        "extreme": [line.format(s, t, o) for s, a, z in (("a", least, most), ("b", most, most), ("c", least, least), ("d", 0, most))
                    for t, o in ((a, 1), (z, 0))],
    }[case]
    root = log_table(spark, lines, tmp_path)
    for job in JOBS:
        rows = job(spark, root).collect()
        assert case == "extreme" or not rows or job in (terminals.comma_field_counts, terminals.topic_preview)


def test_event_previews_of_no_events(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["agent_events"]).write.parquet(f"{tmp_path}/agent_events.parquet")
    assert events.pushed_event_preview(spark, str(tmp_path)).count() == 0


def test_long_malformed_line_is_rejected_at_once(spark):
    values = ["a:b," * 5000 + "\n", "a:b,c:d,e:f,g:h,i:j:k,l", "a:b:x,c:,:f,g:h,:", "a:b,c:d,e:f,g:h"]
    table = spark.createDataFrame([(v.encode(),) for v in values], "value binary")
    began = time.time()
    rows = T.extract_terminal_logs(table).collect()
    assert time.time() - began < 10
    assert [r.reject_reason for r in rows] == ["format", None, None, "format"]
    assert (rows[2].serial_num, rows[2].terminal_id, rows[2].time) == ("b:x", "", "f")


def test_console_shows_every_arrival_batch(spark, sf001, capsys):
    batches = {str(r.batch_end) for r in terminals.topic_preview(spark, sf001).select("batch_end").distinct().collect()}
    shown = {line.removeprefix("batch_end ") for line in capsys.readouterr().out.splitlines() if line.startswith("batch_end ")}
    assert shown == batches
