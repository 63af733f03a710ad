"""Terminal connection-log jobs over topic records (``terminal_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillflow.functions.text import decode_utf8
from rillflow.operators import terminals as T
from rillflow.operators import topics
from rillflow.operators.batches import first_rows_per_batch, floor_time
from rillflow.plans.common import JobFolder, write_by_status
from rillflow.plans.recovery import deliver_in_parts
from rillflow.session import path_exists
from rillflow.sources.landing import read_landed
from rillflow.sources.tables import BACKLOG_BYTES, SCHEMAS, read_table, stream_table
from rillflow.sources.topic import LOG_TOPIC, topic_records
from rillflow.streaming.jobs import per_batch_to_log, stream_micro_batches, stream_updates
from rillflow.streaming.keyed import KeyedStore
from rillflow.streaming.sinks import BatchLog, added_up, newest_rows

RECORDS = "terminal_records"


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RECORDS)


def _valid_logs(spark: SparkSession, root: str, topic: str | None = LOG_TOPIC) -> DataFrame:
    return T.valid_terminal_logs(_records(spark, root), topic)


def _whole_stream_sessions(spark: SparkSession, root: str) -> DataFrame:
    return T.whole_stream_sessions(_valid_logs(spark, root))


# ---------------------------------------------------------------- decoding


def decoded_topic_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record of either topic with key and value as text."""
    return topics.decode_records(_records(spark, root))


def comma_fields(spark: SparkSession, root: str) -> DataFrame:
    """Raw comma fields of each log value, in order."""
    recs = topic_records(_records(spark, root))
    return topics.explode_fields(recs, ["partition", "offset"])


def parsed_terminal_logs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed log rows or reject reasons for every record of both topics,
    written as a valid table and a reject table."""
    folder = JobFolder(spark, "terminal_log_parse", out)
    parsed = T.parse_terminal_logs(_records(spark, root)).select(
        "topic", "partition", "offset", F.col("timestamp").alias("arrival_ts"),
        *T.LOG_COLUMNS, "reject_reason",
    )
    return write_by_status(parsed, folder.sub("logs"))


def extracted_terminal_logs(spark: SparkSession, root: str) -> DataFrame:
    """Terminal, serial, time and flag by whole-line pattern, as text."""
    ex = T.extract_terminal_logs(_records(spark, root))
    return ex.select(
        "topic", "partition", "offset", "serial_num", "terminal_id", "time", "online", "reject_reason"
    )


# ------------------------------------------------------- per arrival batch


def _preview_rows(batch: DataFrame, interval: str) -> DataFrame:
    # Rows are chosen on raw columns, so only the kept ones are decoded.
    raw = batch.select(
        F.window("timestamp", interval).end.alias("batch_end"),
        "timestamp", "partition", "offset", "key", "value",
    )
    kept = first_rows_per_batch(raw, 10, "batch_end", ["timestamp", "partition", "offset"])
    return kept.withColumn("key", decode_utf8("key")).withColumn("value", decode_utf8("value"))


def topic_preview(spark: SparkSession, root: str, out: str | None = None, console_rows: int = 10) -> DataFrame:
    """Per 10 s arrival batch of the log topic, up to ten decoded records,
    shown on the console as each micro-batch completes."""
    folder = JobFolder(spark, "topic_record_preview", out)
    log = BatchLog(spark, folder.sub("preview"))
    stream = topic_records(stream_table(spark, root, RECORDS))
    handler = per_batch_to_log(log, lambda b: _preview_rows(b, "10 seconds"), console_rows, "preview")
    stream_micro_batches(stream, handler, folder.sub("checkpoint"))
    shown = log.read(_preview_rows(topic_records(_records(spark, root)), "10 seconds"))
    rows = first_rows_per_batch(shown, 10, "batch_end", ["timestamp", "partition", "offset"])
    return rows.select("batch_end", "partition", "offset", "key", "value")


def _field_counts(df: DataFrame) -> DataFrame:
    return topics.batch_field_count(topic_records(df), "5 seconds")


def comma_field_counts(spark: SparkSession, root: str, out: str | None = None, console_rows: int = 10) -> DataFrame:
    """Per 5 s arrival batch, occurrences of each whole comma field, stored
    per micro-batch and added up when read."""
    folder = JobFolder(spark, "comma_field_count", out)
    log = BatchLog(spark, folder.sub("counts"), added_up("count"))
    handler = per_batch_to_log(log, _field_counts, console_rows, "field counts")
    stream_micro_batches(stream_table(spark, root, RECORDS), handler, folder.sub("checkpoint"))
    return added_up("count")(log.read(_field_counts(_records(spark, root))))


def _batch_sessions(df: DataFrame) -> DataFrame:
    return T.record_partials(T.valid_terminal_logs(df), [F.window("timestamp", "5 seconds").end.alias("batch_end")])


def stats_log(spark: SparkSession, folder: JobFolder) -> BatchLog:
    """The log of sessions per arrival batch."""
    return BatchLog(spark, folder.sub("stats"), lambda rows: T.merge_session_partials(rows, ["batch_end"]))


def run_terminal_stats(spark: SparkSession, source: DataFrame, folder: JobFolder) -> BatchLog:
    """The 5 s terminal statistics stream: each micro-batch stores what its
    records say about the sessions of every arrival batch. No state is kept and
    no record is too late, whatever the order of arrival."""
    log = stats_log(spark, folder)
    stream_micro_batches(source, per_batch_to_log(log, _batch_sessions), folder.sub("checkpoint"))
    return log


def finish_terminal_stats(spark: SparkSession, log: BatchLog, batch_source: DataFrame) -> DataFrame:
    """The statistics of all that a run stored; `batch_source` gives the columns when nothing was."""
    partials = log.read(_batch_sessions(batch_source))
    sessions = T.finish_sessions(T.merge_session_partials(partials, ["batch_end"]))
    return T.terminal_stats(sessions, ["batch_end"])


def terminal_connection_stats(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per 5 s arrival batch and terminal: connections opened and closed and
    their paired duration, from raw log records read as a stream."""
    folder = JobFolder(spark, "terminal_connection_stats", out)
    log = run_terminal_stats(spark, stream_table(spark, root, RECORDS), folder)
    return finish_terminal_stats(spark, log, _records(spark, root))


def terminal_connection_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per 5 s arrival batch, one row per terminal and serial pairing its
    online and offline records."""
    logs = _valid_logs(spark, root).withColumn("batch_end", F.window("timestamp", "5 seconds").end)
    s = T.connection_sessions(logs, ["batch_end"])
    return s.select("batch_end", "terminal_id", "serial_num", "has_online", "has_offline", "duration_ms")


def first_record_per_terminal(spark: SparkSession, root: str) -> DataFrame:
    """Per 10 s arrival batch, the earliest delivered matching record of each terminal."""
    ex = T.extract_terminal_logs(topic_records(_records(spark, root))).where(
        F.col("reject_reason").isNull()
    )
    return T.first_per_terminal(ex, "10 seconds")


# ------------------------------------------------------ over the whole stream


def cross_batch_sessions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sessions pairing start and end records whenever they arrive.

    The stream keeps no state: each micro-batch stores mergeable session
    partials, so no record is ever dropped as late, and reading merges them.
    """
    folder = JobFolder(spark, "cross_batch_sessions", out)
    log = BatchLog(spark, folder.sub("partials"), lambda rows: T.merge_session_partials(rows, []))
    partials = lambda records: T.record_partials(T.valid_terminal_logs(records), [])
    stream_micro_batches(stream_table(spark, root, RECORDS), per_batch_to_log(log, partials), folder.sub("checkpoint"))
    stored = log.read(partials(_records(spark, root)))
    merged = T.finish_sessions(T.merge_session_partials(stored, []))
    return merged.select(
        "terminal_id", "serial_num", "has_online", "has_offline", "start_ms", "end_ms", "duration_ms"
    )


def terminal_session_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per terminal over the whole stream: sessions, paired, unpaired and connected time."""
    return T.session_totals(_whole_stream_sessions(spark, root))


def unpaired_session_records(spark: SparkSession, root: str) -> DataFrame:
    """Sessions over the whole stream missing a start or an end record, with record count and first arrival."""
    s = _whole_stream_sessions(spark, root)
    return s.where((F.col("has_online") == 0) | (F.col("has_offline") == 0)).select(
        "terminal_id", "serial_num", "has_online", "has_offline", "records", "first_arrival"
    )


def late_terminal_records(spark: SparkSession, root: str) -> DataFrame:
    """Valid log records that arrived more than 15 minutes after the time they carry."""
    late = T.late_records(_valid_logs(spark, root))
    return late.select(
        "topic", "partition", "offset", "terminal_id", "serial_num", "online", "time_ms",
        F.col("timestamp").alias("arrival_ts"), "lateness_ms",
    )


def terminal_stats_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Terminal statistics per 5-minute window of the times the records carry; late records count."""
    return T.event_time_stats(_valid_logs(spark, root))


def run_dedup(source: DataFrame, folder: JobFolder, every: str | None = None) -> tuple[BatchLog, BatchLog, StreamingQuery]:
    """Pass each log message of a stream of topic records on once.

    The stream's state knows every message, so copies are recognised however late they arrive.
    Returns the messages, each logged by the micro-batch that read its first copy; the copies counted
    so far, by message; and the query. See `stream_micro_batches` for `every`."""
    spark = source.sparkSession
    passed, counted = BatchLog(spark, folder.sub("messages")), BatchLog(spark, folder.sub("copies"), newest_rows(T.MESSAGE_KEY))

    def handle(changed: DataFrame, batch_id: int) -> None:
        changed.persist()
        try:
            passed.write(T.first_copies(changed.where("first_read = last_read")).drop("copies"), batch_id)
            counted.write(changed.select(*T.MESSAGE_KEY, "first", "copies"), batch_id)
        finally:
            changed.unpersist()

    messages = lambda records: T.message_state(T.valid_terminal_logs(records, None))
    return passed, counted, stream_updates(source, messages, handle, folder.sub("checkpoint"), every)


def dedup_terminal_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each log message once, from both topics, with its first copy and the number of copies."""
    source = stream_table(spark, root, RECORDS, max_bytes_per_trigger=BACKLOG_BYTES)
    _, counted, _ = run_dedup(source, JobFolder(spark, "dedup_terminal_records", out))
    return T.first_copies(counted.latest_per_key(T.MESSAGE_KEY))


def terminal_availability(spark: SparkSession, root: str) -> DataFrame:
    """Per terminal and hour: time connected, overlapping connections counted once, and the longest time offline."""
    return T.availability(_valid_logs(spark, root), topic_records(_records(spark, root)))


def duplicate_terminal_messages(spark: SparkSession, root: str) -> DataFrame:
    """Log values (exact bytes) delivered more than once, on one topic or across both."""
    return topics.repeated_values(_records(spark, root))


def serial_terminal_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Serial numbers reported by more than one terminal id."""
    return (
        _valid_logs(spark, root)
        .groupBy("serial_num")
        .agg(F.count_distinct("terminal_id").alias("terminals"), F.count(F.lit(1)).alias("records"))
        .where(F.col("terminals") >= 2)
    )


def terminal_hourly_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per terminal and UTC hour of session start: paired sessions and connected time."""
    p = T.paired_sessions(_whole_stream_sessions(spark, root))
    return p.groupBy("terminal_id", T.hour_of_ms("start_ms").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("duration_ms").cast("bigint").alias("connected_ms")
    )


def server_connection_load(spark: SparkSession, root: str) -> DataFrame:
    """Per server address and arrival minute: connection starts and distinct terminals starting them."""
    starts = _valid_logs(spark, root).where(F.col("online") == "1")
    return starts.groupBy(floor_time("timestamp", 60).alias("minute_start"), "server_ip").agg(
        F.count(F.lit(1)).alias("online_records"), F.count_distinct("terminal_id").alias("terminals")
    )


def server_open_connections(spark: SparkSession, root: str) -> DataFrame:
    """Per server and minute: terminal connections it holds open when the minute begins."""
    return T.open_per_minute(_valid_logs(spark, root), topic_records(_records(spark, root)))


def board_store(spark: SparkSession, path: str) -> KeyedStore:
    """The live board: for each terminal its sessions that have not ended yet, and one row
    for the rest, which only says when the terminal was last heard."""

    def merge(rows: DataFrame) -> DataFrame:
        now = rows.select(F.unix_millis(F.max("last_arrival"))).scalar()
        over = F.coalesce(F.col("last_end") <= now, F.lit(False))
        going = lambda c: F.when(~over, F.col(c)).alias(c)
        merged = T.merge_status_partials(rows)
        return T.merge_status_partials(merged.select("terminal_id", *map(going, ("serial_num", "first_start", "last_end")), "last_arrival"))

    return KeyedStore(spark, path, ["terminal_id"], merge)


def run_live_status(source: DataFrame, folder: JobFolder, every: str | None = None) -> tuple[KeyedStore, StreamingQuery]:
    """Keep a board of all terminals from a stream of topic records.

    The stream's state knows every session, so that records may correct it however late;
    each micro-batch hands on the sessions that it changed, and only their terminals'
    part of the board is written anew. Returns the board, which `read_board` shows,
    and the query; see `stream_micro_batches` for `every`."""
    board = board_store(source.sparkSession, folder.sub("board"))
    sessions = lambda records: T.status_partials(topic_records(records))
    return board, stream_updates(source, sessions, board.update, folder.sub("checkpoint"), every)


def read_board(board: KeyedStore, batch_id: int | None = None) -> DataFrame:
    """Per terminal: connections open at the newest arrival, since when, and when it was last heard."""
    return T.terminal_board(board.read(batch_id))


def live_terminal_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per terminal: connections open now, since when, and when it was last heard."""
    board, _ = run_live_status(stream_table(spark, root, RECORDS), JobFolder(spark, "live_terminal_status", out))
    return read_board(board)


def concurrent_sessions_peak(spark: SparkSession, root: str) -> DataFrame:
    """Per terminal, the most paired sessions open at one instant and when that first happened."""
    return T.concurrency_peak(T.paired_sessions(_whole_stream_sessions(spark, root)))


def session_duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Paired sessions counted by whole minutes of duration."""
    p = T.paired_sessions(_whole_stream_sessions(spark, root))
    return p.groupBy(F.floor(F.col("duration_ms") / 60000).cast("bigint").alias("minute")).agg(
        F.count(F.lit(1)).alias("sessions")
    )


def session_duration_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per UTC hour of session start: paired sessions and approximate 50th, 90th and 99th percentile durations."""
    p = T.paired_sessions(_whole_stream_sessions(spark, root))
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    return p.groupBy(T.hour_of_ms("start_ms").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("q")
    ).select(
        "hour_start", "sessions",
        F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"), F.col("q")[2].alias("p99_ms"),
    )


def distinct_terminals_per_minute(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct terminals sending valid records per arrival minute."""
    return _valid_logs(spark, root).groupBy(
        floor_time("timestamp", 60).alias("minute_start")
    ).agg(F.approx_count_distinct("terminal_id", rsd).alias("terminals"))


def terminal_reconnect_chains(spark: SparkSession, root: str) -> DataFrame:
    """Per terminal, paired sessions merged into chains where each starts within a minute of the chain's end."""
    return T.reconnect_chains(T.paired_sessions(_whole_stream_sessions(spark, root)))


def topic_partition_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: records, offset range and gaps, time range and null values."""
    return topics.partition_progress(_records(spark, root))


def latest_offset_preview(spark: SparkSession, root: str, subscribed_at: str | None = None) -> DataFrame:
    """Per 10 s batch, up to ten records a consumer receives when it
    subscribes to the log topic from the latest offsets at `subscribed_at`
    (default: one hour after the topic's first record)."""
    recs = topic_records(_records(spark, root))
    if subscribed_at is None:
        # One small aggregate to the driver; as a literal it is pushed into both scans.
        first_us = recs.select(F.unix_micros(F.min("timestamp"))).first()[0]
        start = F.timestamp_micros(F.lit((first_us or 0) + 3_600_000_000))
    else:
        start = F.lit(subscribed_at).cast("timestamp")
    received = topics.records_after_latest(recs, start)
    return _preview_rows(received, "10 seconds").select("batch_end", "partition", "offset", "key", "value")


# ------------------------------------------------- recorded session export


def session_log_lines(spark: SparkSession, root: str, out: str | None = None, server_ip: str = "192.0.2.1") -> DataFrame:
    """Recorded sessions as start and end log lines, published as topic
    records (null key, UTF-8 value) to the topic folder."""
    folder = JobFolder(spark, "session_log_export", out)
    lines = T.sessions_to_log_lines(read_table(spark, root, "terminal_sessions"), server_ip)
    publish_lines(lines, folder.sub("topic"))
    return lines.select("serial_num", "online", "time_ms", "value")


def publish_lines(
    lines: DataFrame, topic_folder: str, topic: str = LOG_TOPIC, servers: str | None = None, partitions: int = 8
) -> None:
    """Publish lines as topic records without a key: to Kafka when `servers` is given,
    otherwise to a topic folder that a file stream can follow. There each partition's
    offsets go on where the lines published before end; one job at a time may publish."""
    spark = lines.sparkSession
    values = lines.select(F.encode("value", "UTF-8").alias("value"))
    if servers:
        values.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
        return
    following = {}
    if path_exists(spark, topic_folder):
        before = spark.read.schema(SCHEMAS[RECORDS]).parquet(topic_folder).where(F.col("topic") == topic)
        following = {r.partition: r.last + 1 for r in before.groupBy("partition").agg(F.max("offset").alias("last")).collect()}
    values = values.persist()
    try:
        chunks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        rows, _ = topics.numbered(values, following, partitions, chunks)
        topics.topic_records_of(rows, topic).write.mode("append").parquet(topic_folder)
    finally:
        values.unpersist()


def exported_session_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export recorded sessions as log lines, read them back as a stream and
    total connected time per terminal."""
    folder = JobFolder(spark, "exported_session_totals", out)
    lines = T.sessions_to_log_lines(read_table(spark, root, "terminal_sessions"))
    publish_lines(lines, folder.sub("topic"))
    stream = read_landed(spark, folder.sub("topic"), SCHEMAS[RECORDS])
    log = BatchLog(spark, folder.sub("partials"), lambda rows: T.merge_session_partials(rows, []))
    partials = lambda records: T.record_partials(T.read_back_log_lines(records), [])
    stream_micro_batches(stream, per_batch_to_log(log, partials), folder.sub("checkpoint"))
    stored = log.read(partials(spark.read.schema(SCHEMAS[RECORDS]).parquet(folder.sub("topic"))))
    sessions = T.finish_sessions(T.merge_session_partials(stored, []))
    return T.session_totals(sessions).select("terminal_id", "sessions", "paired", "connected_ms")


def terminal_stats_restart(spark: SparkSession, root: str, out: str | None = None, deliveries: int = 3) -> DataFrame:
    """The 5 s terminal statistics stream fed in several deliveries, stopped
    after each and restarted from its checkpoint; every batch emitted once."""
    folder = JobFolder(spark, "terminal_stats_restart", out)

    def run(stream: DataFrame) -> None:
        run_terminal_stats(spark, stream, folder)

    records = _records(spark, root)
    deliver_in_parts(spark, records, "timestamp", folder.sub("landing"), SCHEMAS[RECORDS], run, deliveries)
    return finish_terminal_stats(spark, stats_log(spark, folder), records)


# DuckDB SQL stating the results of the jobs that need no text decoding.
TOPIC_PARTITION_PROGRESS_SQL = """
SELECT topic, partition, count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM terminal_records GROUP BY ALL
"""

DUPLICATE_TERMINAL_MESSAGES_SQL = """
SELECT value, count(*) AS deliveries, count(DISTINCT topic) AS topics,
       min(timestamp) AS first_arrival, max(timestamp) AS last_arrival
FROM terminal_records WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value HAVING count(*) >= 2
"""


def terminal_log_quality_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival minute of the log topic: records received, valid ones and
    rejects per reason, to watch sender health next to the statistics."""
    parsed = T.parse_terminal_logs(topic_records(_records(spark, root)))
    reason = F.col("reject_reason")
    return parsed.groupBy(floor_time("timestamp", 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(reason.isNull()).alias("valid"),
        F.count_if(reason == "arity").alias("arity"),
        F.count_if(reason == "format").alias("format"),
        F.count_if(reason == "number").alias("number"),
    )


def topic_lag_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Per log-topic partition and arrival minute: valid records and the
    least and greatest delay between the time a line carries and its arrival
    (negative when a sender dates a record ahead)."""
    logs = _valid_logs(spark, root)
    lag = F.try_subtract(F.unix_millis("timestamp"), F.col("time_ms"))
    return logs.groupBy("partition", floor_time("timestamp", 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.min(lag).alias("min_lag_ms"),
        F.max(lag).alias("max_lag_ms"),
    )


def session_gap_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per terminal, how long it stayed idle between connections: paired
    sessions over the whole stream in start order, each gap (a start minus
    the latest earlier end, when positive) counted by whole minutes."""
    return T.idle_gap_histogram(T.paired_sessions(_whole_stream_sessions(spark, root)))


# DuckDB SQL stating the results of the session-export jobs (string tables only).
SESSION_LOG_LINES_SQL = """
SELECT serial_num, 1 AS online, start_ms AS time_ms,
       'serialNum:' || serial_num || ',terminatedId:' || terminal_id || ',time:' || start_ms
       || ',online:1,serverIp:192.0.2.1' AS value
FROM terminal_sessions WHERE terminal_id IS NOT NULL
UNION ALL
SELECT serial_num, 0, start_ms + duration_ms,
       'serialNum:' || serial_num || ',terminatedId:' || terminal_id || ',time:' || (start_ms + duration_ms)
       || ',online:0,serverIp:192.0.2.1'
FROM terminal_sessions WHERE terminal_id IS NOT NULL AND duration_ms IS NOT NULL
"""

EXPORTED_SESSION_TOTALS_SQL = """
WITH readable AS (
  SELECT * FROM terminal_sessions
  WHERE terminal_id IS NOT NULL AND serial_num <> '' AND terminal_id <> ''
    AND NOT regexp_matches(serial_num, '[,:]') AND NOT regexp_matches(terminal_id, '[,:]')
)
SELECT terminal_id, count(*) AS sessions, count(duration_ms) AS paired,
       CAST(coalesce(sum(abs(duration_ms)), 0) AS BIGINT) AS connected_ms
FROM readable GROUP BY terminal_id
"""
