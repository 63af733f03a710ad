"""Streaming behaviour: rate-limited landing folders, folders as tables, and empty logs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rillflow.operators.batches import first_rows_per_batch
from rillflow.operators.events import decode_event_bodies
from rillflow.plans.recovery import arrival_cuts
from rillflow.plans.terminals import publish_lines
from rillflow.sources.landing import read_landed
from rillflow.sources.tables import AGENT_EVENT, SPREAD, TOPIC_RECORD, read_table
from rillflow.streaming.jobs import per_batch_to_log, stream_micro_batches
from rillflow.streaming.sinks import BatchLog


def land(df, folder, parts, time_col):
    """Write `df` into `folder` as `parts` files, one after another in
    arrival order (a file stream takes files in the order they appear)."""
    cuts = [None, *arrival_cuts(df, time_col, parts), None]
    us = F.unix_micros(time_col)
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        part = df
        if lo is not None:
            part = part.where(us >= lo)
        if hi is not None:
            part = part.where(us < hi)
        part.coalesce(1).write.mode("append").parquet(folder)
    return len([f for f in os.listdir(folder) if f.endswith(".parquet")])


def test_polled_landing_folder_keeps_rows(spark, sf001, tmp_path):
    events = read_table(spark, sf001, "agent_events")
    files = land(events, str(tmp_path / "landing"), 4, "arrival_ts")
    log = BatchLog(spark, str(tmp_path / "preview"))

    def preview(batch):
        d = decode_event_bodies(batch).withColumn("batch_end", F.window("arrival_ts", "5 seconds").end)
        return first_rows_per_batch(d, 10, "batch_end", ["arrival_ts", "agent", "value"])

    stream = read_landed(spark, str(tmp_path / "landing"), AGENT_EVENT, max_files_per_trigger=1)
    q = stream_micro_batches(stream, per_batch_to_log(log, preview), str(tmp_path / "ck"))
    assert q.lastProgress["batchId"] == files - 1
    got = first_rows_per_batch(log.read(), 10, "batch_end", ["arrival_ts", "agent", "value"])
    sizes = events.groupBy(F.window("arrival_ts", "5 seconds").end.alias("batch_end")).count()
    per_batch = got.groupBy("batch_end").count().withColumnRenamed("count", "got")
    joined = sizes.join(per_batch, "batch_end", "left").collect()
    assert all(r["got"] == min(10, r["count"]) for r in joined)


def test_table_folder_streams_whole(spark, sf001, tmp_path):
    from rillflow.sources.tables import stream_table

    root = tmp_path / "tables"
    lines = read_table(spark, sf001, "order_lines")
    lines.repartition(3).write.parquet(str(root / "order_lines.parquet"))
    log = BatchLog(spark, str(tmp_path / "copy"))
    stream_micro_batches(stream_table(spark, str(root), "order_lines"),
                         per_batch_to_log(log, lambda b: b), str(tmp_path / "ck"))
    assert sorted(log.read().drop("batch_id").collect()) == sorted(lines.collect())


def test_empty_log_reads_with_hint(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "never"))
    hint = spark.createDataFrame([], "word string, count bigint")
    empty = log.read(hint)
    assert empty.columns == ["word", "count", "batch_id"] and empty.count() == 0
    assert not log.applied(0)


def test_published_lines_are_numbered_on(spark, tmp_path):
    """Made-up lines, published in two goes; some are equal."""
    folder = str(tmp_path / "topic")
    for go in (0, 1):
        publish_lines(spark.range(50).selectExpr(f"concat('line ', id % 40 + {go}) as value"), folder, partitions=3)
    rows = spark.read.parquet(folder)
    assert rows.columns == TOPIC_RECORD.names and rows.count() == 100
    for r in rows.groupBy("partition").agg(F.sort_array(F.collect_list("offset")).alias("offsets")).collect():
        assert r.offsets == list(range(len(r.offsets)))


def test_rows_of_one_file_are_spread(spark, sf001):
    tasks = lambda rows: rows.select(F.spark_partition_id()).distinct().count()
    lines = read_table(spark, sf001, "order_lines")
    assert tasks(lines) == 1
    spark.conf.set(SPREAD, "3")
    try:
        dealt = read_table(spark, sf001, "order_lines")
        assert tasks(dealt) == 3 and sorted(dealt.collect()) == sorted(lines.collect())
    finally:
        spark.conf.unset(SPREAD)
