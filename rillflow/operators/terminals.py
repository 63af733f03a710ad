"""Terminal connection logs: parsing, sessions and per-terminal statistics.

A log line reads ``serialNum:S,terminatedId:T,time:MS,online:F,serverIp:IP``.
Fields are positional: labels are ignored and each value is the text between
the field's first and second ``:``. A session is the set of valid records
sharing (terminal_id, serial_num); an ``online`` of ``1`` marks its start and
``0`` its end.

Session aggregates are kept as mergeable partials (flags OR-ed, times min/max
and counts summed) so the same code pairs records inside one batch, across a
whole table, or across micro-batches of a stream merged later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.functions.text import INTEGER_TEXT, decode_utf8, split_fields
from rillflow.operators.batches import with_earlier
from rillflow.operators.records import emit_once
from rillflow.session import checkpoint_root

LOG_COLUMNS = ("serial_num", "terminal_id", "time_ms", "online", "server_ip")

# Whole-line pattern of a log record: five ``label:value`` pairs, none with a
# line terminator. A label ends at its first ':' and a value, but the last, at
# its next ','; nothing is tried twice, so a long line is rejected in one pass.
# Line terminators are looked for once, ahead of the rest: classes of several
# characters take Java's matcher many times as long as those of one.
LOG_LINE_PATTERN = r"(?=.*+\z)" + r"[^:]*+:([^,]*+)," * 4 + r"[^:]*+:.*+"


def _labelled_value(field: Column) -> Column:
    # Text between the first and the second ':'; null without any ':'.
    return F.when(
        F.instr(field, ":") > 0, F.substring_index(F.substring_index(field, ":", 2), ":", -1)
    )


def parse_terminal_logs(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the typed log columns and ``reject_reason`` to topic records.

    ``arity``: not exactly five comma fields; ``format``: a field without ``:``
    or with an empty value; ``number``: a time that is not a 64-bit integer.
    The first failing rule wins; rejected rows have null parsed columns.
    """
    fields = split_fields(decode_utf8(value_col))
    staged = records.withColumn("_fields", fields)
    raw = [_labelled_value(F.get(F.col("_fields"), i)) for i in range(5)]
    staged = staged.select("*", *[r.alias(f"_{name}") for r, name in zip(raw, LOG_COLUMNS)])
    time_num = F.when(F.col("_time_ms").rlike(INTEGER_TEXT), F.col("_time_ms").try_cast("bigint"))
    format_ok = F.lit(True)
    for name in LOG_COLUMNS:
        c = F.col(f"_{name}")
        format_ok = format_ok & c.isNotNull() & (F.length(c) > 0)
    reason = (
        F.when(F.size("_fields") != 5, F.lit("arity"))
        .when(~format_ok, F.lit("format"))
        .when(time_num.isNull(), F.lit("number"))
    )
    staged = staged.withColumn("reject_reason", reason).withColumn("_time_num", time_num)
    ok = F.col("reject_reason").isNull()
    parsed = F.struct(
        F.when(ok, F.col("_serial_num")).alias("serial_num"),
        F.when(ok, F.col("_terminal_id")).alias("terminal_id"),
        F.when(ok, F.col("_time_num")).alias("time_ms"),
        F.when(ok, F.col("_online")).alias("online"),
        F.when(ok, F.col("_server_ip")).alias("server_ip"),
        F.col("reject_reason"),
    )
    return emit_once(staged, records.columns, parsed)


def valid_terminal_logs(records: DataFrame, topic: str | None = "term-log") -> DataFrame:
    """Parsed records of `topic` (all topics when None) that pass every rule."""
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    return parse_terminal_logs(records).where(F.col("reject_reason").isNull())


def extract_terminal_logs(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Whole-line pattern extraction; groups 1-4 stay text and may be empty.

    Null or non-matching values (four fields, a trailing line break) get
    ``reject_reason = 'format'`` and null groups. Extra fields still match.
    """
    # Each line is matched once: the match rewrites it as its groups, one on each
    # line. Only text without line breaks matches, so four lines out of one are a match.
    anchored = r"\A" + LOG_LINE_PATTERN + r"\z"
    staged = records.withColumn("_text", decode_utf8(value_col))
    staged = staged.withColumn("_groups", F.split(F.regexp_replace("_text", anchored, "$1\n$2\n$3\n$4"), "\n"))
    one_line = ~F.contains("_text", F.lit("\n"))
    staged = staged.withColumn("_ok", F.coalesce(one_line & (F.size("_groups") == 4), F.lit(False)))
    names = ("serial_num", "terminal_id", "time", "online")
    groups = [F.when(F.col("_ok"), F.get("_groups", F.lit(i))).alias(name) for i, name in enumerate(names)]
    reason = F.when(~F.col("_ok"), F.lit("format")).alias("reject_reason")
    return emit_once(staged, records.columns, F.struct(*groups, reason))


def first_per_terminal(extracted: DataFrame, interval: str = "10 seconds") -> DataFrame:
    """Per arrival batch, one extracted record per terminal: the earliest
    delivered by (timestamp, partition, offset)."""
    order = F.struct("timestamp", "partition", "offset")
    return (
        extracted.groupBy(F.window("timestamp", interval).end.alias("batch_end"), "terminal_id")
        .agg(F.min_by(F.struct("serial_num", "time", "online"), order).alias("r"))
        .select("batch_end", "terminal_id", "r.serial_num", "r.time", "r.online")
    )


# ---------------------------------------------------------------------------
# Sessions


def _flag_time() -> Column:
    return F.when(F.col("online").isin("1", "0"), F.col("time_ms"))


def session_partials(logs: DataFrame, by: list[str | Column]) -> DataFrame:
    """Mergeable per-session partial aggregates of valid logs, grouped by
    `by` + (terminal_id, serial_num)."""
    return logs.groupBy(*by, "terminal_id", "serial_num").agg(*_partial_aggs(raw=True))


def _partial_aggs(raw: bool) -> list[Column]:
    if raw:
        is_on = (F.col("online") == "1").cast("int")
        is_off = (F.col("online") == "0").cast("int")
        return [
            F.max(is_on).alias("has_online"),
            F.max(is_off).alias("has_offline"),
            F.min(_flag_time()).alias("t_min"),
            F.max(_flag_time()).alias("t_max"),
            F.min(F.when(F.col("online") == "1", F.col("time_ms"))).alias("start_ms"),
            F.max(F.when(F.col("online") == "0", F.col("time_ms"))).alias("end_ms"),
            F.count(F.lit(1)).alias("records"),
            F.min("timestamp").alias("first_arrival"),
        ]
    return [
        F.max("has_online").alias("has_online"),
        F.max("has_offline").alias("has_offline"),
        F.min("t_min").alias("t_min"),
        F.max("t_max").alias("t_max"),
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        F.sum("records").alias("records"),
        F.min("first_arrival").alias("first_arrival"),
    ]


def record_partials(logs: DataFrame, by: list[str | Column]) -> DataFrame:
    """Each valid log as a partial of its session, like those of `session_partials`. Nothing is
    grouped or shuffled, which suits what is merged later anyway."""
    on, off = F.col("online") == "1", F.col("online") == "0"
    return logs.select(
        *by, "terminal_id", "serial_num",
        on.cast("int").alias("has_online"), off.cast("int").alias("has_offline"),
        _flag_time().alias("t_min"), _flag_time().alias("t_max"),
        F.when(on, F.col("time_ms")).alias("start_ms"), F.when(off, F.col("time_ms")).alias("end_ms"),
        F.lit(1).cast("bigint").alias("records"), F.col("timestamp").alias("first_arrival"),
    )


def merge_session_partials(partials: DataFrame, by: list[str | Column]) -> DataFrame:
    """Combine partials of the same session (e.g. from several micro-batches)."""
    return partials.groupBy(*by, "terminal_id", "serial_num").agg(*_partial_aggs(raw=False))


def finish_sessions(partials: DataFrame) -> DataFrame:
    """Add ``duration_ms``: max minus min time of the session's 1/0 records
    when it has both flags, else null."""
    paired = (F.col("has_online") == 1) & (F.col("has_offline") == 1)
    return partials.withColumn(
        "duration_ms", F.when(paired, F.try_subtract(F.col("t_max"), F.col("t_min")))
    )


def connection_sessions(logs: DataFrame, by: list[str | Column]) -> DataFrame:
    """Sessions of valid logs within each group of `by` (e.g. an arrival batch)."""
    return finish_sessions(session_partials(logs, by))


def _total(column: str) -> Column:
    """Sum of a bigint column, 0 without values; null if it is no bigint itself."""
    return F.coalesce(F.sum(F.col(column).cast("decimal(38,0)")), F.lit(0)).try_cast("bigint")


def terminal_stats(sessions: DataFrame, by: list[str | Column]) -> DataFrame:
    """Per `by` + terminal: sessions with an online and with an offline record,
    and the sum of paired durations (0 when none)."""
    return sessions.groupBy(*by, "terminal_id").agg(
        F.sum("has_online").cast("bigint").alias("online_count"),
        F.sum("has_offline").cast("bigint").alias("offline_count"),
        _total("duration_ms").alias("duration_ms"),
    )


def batch_terminal_stats(logs: DataFrame, interval: str = "5 seconds") -> DataFrame:
    """Per arrival batch and terminal: connections opened, closed and their
    paired duration. Both aggregations group by the batch window struct so
    that on a stream the watermark closes batches in append mode."""
    batch = F.window("timestamp", interval).alias("batch")
    sessions = connection_sessions(logs, [batch])
    stats = terminal_stats(sessions, ["batch"])
    return stats.select(
        F.col("batch.end").alias("batch_end"),
        "terminal_id",
        "online_count",
        "offline_count",
        "duration_ms",
    )


def whole_stream_sessions(logs: DataFrame) -> DataFrame:
    """Sessions over the whole stream, whatever their arrival batches."""
    return connection_sessions(logs, [])


def paired_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions with both an online and an offline record."""
    return sessions.where((F.col("has_online") == 1) & (F.col("has_offline") == 1))


def session_totals(sessions: DataFrame) -> DataFrame:
    """Per terminal: sessions seen, paired, unpaired and connected time."""
    paired = ((F.col("has_online") == 1) & (F.col("has_offline") == 1)).cast("int")
    return sessions.groupBy("terminal_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(paired).cast("bigint").alias("paired"),
        F.sum(1 - paired).cast("bigint").alias("unpaired"),
        _total("duration_ms").alias("connected_ms"),
    )


def ms_to_timestamp(ms: str | Column) -> Column:
    """Epoch milliseconds to a timestamp; null when out of range."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_micros(F.try_multiply(ms, F.lit(1000)))


def floor_ms(ms: str | Column, unit_ms: int) -> Column:
    """Largest multiple of `unit_ms` not above `ms`, in exact integer arithmetic."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.try_subtract(ms, F.pmod(ms, F.lit(unit_ms)))


def hour_of_ms(ms: str | Column) -> Column:
    """The UTC hour holding an epoch-millisecond instant."""
    return ms_to_timestamp(floor_ms(ms, 3_600_000))


def event_time_stats(logs: DataFrame, window_ms: int = 300_000) -> DataFrame:
    """Terminal statistics per window of the times the records carry (late
    records included): sessions within a window, then per terminal."""
    end_ms = F.try_add(floor_ms("time_ms", window_ms), F.lit(window_ms))
    keyed = logs.withColumn("window_end", ms_to_timestamp(end_ms))
    return terminal_stats(connection_sessions(keyed, ["window_end"]), ["window_end"])


def late_records(logs: DataFrame, max_delay_ms: int = 900_000) -> DataFrame:
    """Valid records whose arrival exceeds the time they carry by more than
    `max_delay_ms`; records dated ahead are never late."""
    lateness = F.try_subtract(F.unix_millis("timestamp"), F.col("time_ms"))
    return logs.withColumn("lateness_ms", lateness).where(F.col("lateness_ms") > max_delay_ms)


def status_partials(records: DataFrame) -> DataFrame:
    """Per session of some topic records its first start, last end and last
    arrival; mergeable. Invalid records make up one row without a session."""
    return parse_terminal_logs(records).groupBy("terminal_id", "serial_num").agg(
        F.min(F.when(F.col("online") == "1", F.col("time_ms"))).alias("first_start"),
        F.max(F.when(F.col("online") == "0", F.col("time_ms"))).alias("last_end"),
        F.max("timestamp").alias("last_arrival"),
    )


def merge_status_partials(partials: DataFrame) -> DataFrame:
    """Combine status partials of the same sessions."""
    return partials.groupBy("terminal_id", "serial_num").agg(
        F.min("first_start").alias("first_start"), F.max("last_end").alias("last_end"), F.max("last_arrival").alias("last_arrival")
    )


def terminal_board(partials: DataFrame) -> DataFrame:
    """Per terminal: sessions open at the newest arrival, the earliest start
    among them, and when the terminal was last heard."""
    now = partials.select(F.unix_millis(F.max("last_arrival"))).scalar()
    ended = F.coalesce(F.col("last_end") <= now, F.lit(False))
    sessions = merge_status_partials(partials.where("terminal_id is not null"))
    sessions = sessions.withColumn("since", F.when((F.col("first_start") <= now) & ~ended, F.col("first_start")))
    return sessions.groupBy("terminal_id").agg(
        F.count("since").alias("open_sessions"), F.min("since").alias("open_since_ms"), F.max("last_arrival").alias("last_arrival")
    )


def open_per_minute(logs: DataFrame, records: DataFrame) -> DataFrame:
    """Per server and minute in which the topic received `records`: paired
    sessions of the valid `logs` open when the minute begins, if any.

    Sessions are added up to one change per server and minute first; a server's
    running count is kept over these changes only.
    """
    start = F.when(F.col("online") == "1", F.struct("time_ms", "timestamp", "partition", "offset"))
    sessions = logs.groupBy("terminal_id", "serial_num").agg(
        F.min_by("server_ip", start).alias("server_ip"),
        F.min(start).getField("time_ms").alias("start_ms"),
        F.max(F.when(F.col("online") == "0", F.col("time_ms"))).alias("end_ms"),
    ).where("start_ms < end_ms")
    minutes = records.select(F.expr("unix_seconds(timestamp) - pmod(unix_seconds(timestamp), 60)").alias("second"))
    minutes = minutes.where("second is not null").select(F.expr("second div 60").alias("minute")).distinct()
    first, last = (minutes.select(f("minute")).scalar() for f in (F.min, F.max))

    def boundary(ms: str) -> Column:
        # The first minute that begins at or after an instant, within the topic's time.
        minute = F.expr(f"{ms} div 60000 + if({ms} % 60000 > 0, 1, 0)")
        return F.least(F.greatest(minute, first), last + 1)

    change = lambda at, d: F.struct(boundary(at).alias("minute"), F.lit(d).alias("change"))
    changes = sessions.select("server_ip", F.inline(F.array(change("start_ms", 1), change("end_ms", -1))))
    changes = changes.groupBy("server_ip", "minute").agg(F.sum("change").alias("change")).where("change != 0")
    by_time = Window.partitionBy("server_ip").orderBy("minute")
    spans = changes.select(
        "server_ip", "minute", F.lead("minute").over(by_time).alias("until"), F.sum("change").over(by_time).alias("open_sessions")
    ).where("open_sessions > 0")
    each = spans.select("server_ip", "open_sessions", F.explode(F.sequence("minute", F.col("until") - 1)).alias("minute"))
    return each.join(minutes, "minute", "left_semi").select(
        F.timestamp_seconds(F.col("minute") * 60).alias("minute_start"), "server_ip", "open_sessions"
    )


MESSAGE_KEY = ["serial_num", "terminal_id", "online", "time_ms"]


def message_state(logs: DataFrame) -> DataFrame:
    """Per distinct message: its first copy by (timestamp, topic, partition, offset), its
    number of copies, and when copies were first and last read.

    As a stream's state in update mode, this hands on the messages that a micro-batch
    has copies of; those first and last read at the same moment are new."""
    order = F.struct("timestamp", "topic", "partition", "offset")
    first = F.struct("timestamp", "topic", "partition", "offset", "server_ip")
    # In a stream this is the start of the micro-batch, also when that is run again.
    return logs.withColumn("read_at", F.current_timestamp()).groupBy(*MESSAGE_KEY).agg(
        F.min_by(first, order).alias("first"), F.count(F.lit(1)).alias("copies"),
        F.min("read_at").alias("first_read"), F.max("read_at").alias("last_read"),
    )


def first_copies(messages: DataFrame) -> DataFrame:
    """Messages with the place and arrival of their first copy."""
    place = [F.col(f"first.{c}").alias(c) for c in ("server_ip", "topic", "partition", "offset")]
    return messages.select(*MESSAGE_KEY, *place, F.col("first.timestamp").alias("first_arrival"), "copies")


SESSION = ["terminal_id", "serial_num"]


def session_revisions(records: DataFrame) -> DataFrame:
    """What was known of each session after each arrival batch that completed or corrected it.

    `records` are 1 and 0 records with their ``batch_end``. A session is complete once its least
    start and greatest end are known; its rows are numbered by ``revision`` from 1."""
    on = lambda flag: F.when(F.col("online") == flag, F.col("time_ms"))
    batches = records.groupBy(*SESSION, "batch_end").agg(
        F.min(on("1")).alias("start_ms"), F.max(on("0")).alias("end_ms"), F.min("time_ms").alias("least"), F.max("time_ms").alias("most")
    )
    by_time = Window.partitionBy(*SESSION).orderBy("batch_end")
    known = batches.select(
        *SESSION, "batch_end", F.min("start_ms").over(by_time).alias("start_ms"), F.max("end_ms").over(by_time).alias("end_ms"),
        F.try_subtract(F.max("most").over(by_time), F.min("least").over(by_time)).alias("duration_ms"),
    ).where("start_ms is not null and end_ms is not null and duration_ms is not null")
    values = F.struct("start_ms", "end_ms", "duration_ms")
    changed = known.withColumn("same", F.coalesce(F.lag(values).over(by_time) == values, F.lit(False))).where("not same")
    return changed.select(
        *SESSION, F.row_number().over(by_time).cast("bigint").alias("revision"), "batch_end", "start_ms", "end_ms", "duration_ms"
    )


def availability(logs: DataFrame, records: DataFrame) -> DataFrame:
    """Per terminal of the valid `logs` and UTC hour in which the topic received `records`: how
    long any of its sessions connected it, and its longest time without one.

    Sessions are cut at full hours and overlaps found by the greatest end of those before,
    by stretches of a minute first, so that no task holds a busy terminal's hour.
    """
    hours = records.where("timestamp is not null").select((F.floor(F.unix_seconds("timestamp") / 3600) * HOUR_MS).alias("hour")).distinct()
    first, last = (hours.select(f("hour")).scalar() for f in (F.min, F.max))
    on = lambda flag: F.when(F.col("online") == flag, F.col("time_ms"))
    sessions = logs.groupBy(*SESSION).agg(F.min(on("1")).alias("start"), F.max(on("0")).alias("end"))
    within = sessions.where("start < end").select(
        "terminal_id", F.greatest("start", first).alias("start"), F.least("end", last + HOUR_MS).alias("end")
    ).where("start < end")
    parts = within.select("*", F.explode(F.sequence(
        F.col("start") - F.col("start") % HOUR_MS, F.col("end") - 1, F.lit(HOUR_MS).cast("bigint")
    )).alias("hour"))
    slot = F.struct("terminal_id", "hour")
    parts = parts.groupBy(slot.alias("slot"), F.greatest("start", "hour").alias("start")).agg(
        F.max(F.least("end", F.col("hour") + HOUR_MS)).alias("end")
    )
    parts = with_earlier(parts, "slot", "start", 60_000, before=(F.max, "end"))
    gap = F.greatest(F.col("start") - F.coalesce("before", "slot.hour"), F.lit(0))
    spans = parts.withColumn("gap", gap).groupBy("slot").agg(
        F.sum("gap").alias("gaps"), F.max("gap").alias("longest"), F.max("end").alias("end")
    )
    after = F.col("slot.hour") + HOUR_MS - F.col("end")
    spans = spans.select(
        "slot.terminal_id", "slot.hour", (HOUR_MS - F.col("gaps") - after).alias("connected_ms"), F.greatest("longest", after).alias("longest_offline_ms")
    )
    # The result has a row for every terminal and hour.
    all_hours = hours.agg(F.collect_list("hour")).scalar()
    every = logs.select("terminal_id").distinct().select("terminal_id", F.explode(all_hours).alias("hour"))
    return every.join(spans, ["terminal_id", "hour"], "left").select(
        "terminal_id", ms_to_timestamp("hour").alias("hour_start"), F.coalesce("connected_ms", F.lit(0)).cast("bigint").alias("connected_ms"),
        F.coalesce("longest_offline_ms", F.lit(HOUR_MS)).cast("bigint").alias("longest_offline_ms"),
    )


def read_back_log_lines(records: DataFrame) -> DataFrame:
    """Valid log lines whose serial and terminal fields hold exactly one ':'
    (a value containing ':' cannot be read back by position)."""
    fields = split_fields(decode_utf8("value"))
    def one_colon(i: int) -> Column:
        return F.size(F.split(F.get(fields, i), ":")) == 2

    strict = records.where(one_colon(0) & one_colon(1))
    return parse_terminal_logs(strict).where(F.col("reject_reason").isNull())


# ---------------------------------------------------------------------------
# Timeline scans that must not put one terminal into one task.
#
# A hot terminal may hold a large share of all sessions. Both scans below cut
# each terminal's timeline into buckets of `bucket_ms` (one second by default,
# so even a terminal with a third of all sessions spreads over many tasks). The
# buckets of an hour are stitched together next, and the hours of a terminal
# last: one small row for each.

HOUR_MS = 3_600_000


def _highest(parts: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Join parts of a timeline, each with its net change, its highest count above
    the count it begins with, and when that is first reached, to one per `keys`."""
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    level = F.coalesce(F.sum("net").over(earlier), F.lit(0)) + F.col("peak")
    return parts.withColumn("peak", level).groupBy(*keys).agg(
        F.sum("net").alias("net"),
        F.max("peak").alias("peak"),
        F.min_by("peak_from_ms", F.struct(-F.col("peak"), F.col(order))).alias("peak_from_ms"),
    )


def concurrency_peak(sessions: DataFrame, bucket_ms: int = 1_000) -> DataFrame:
    """Per terminal, the most sessions open at one instant and the earliest
    instant it is reached. A session is open over [start_ms, end_ms); only
    sessions with end_ms > start_ms count.

    Edges (+1 at start, -1 at end) are hashed once by (terminal, bucket) and
    added up per instant, then joined to buckets, hours and terminals.
    """
    open_ = sessions.where(F.col("end_ms") > F.col("start_ms"))
    edges = open_.select(
        "terminal_id", F.explode(F.array(
            F.struct(F.col("start_ms").alias("t"), F.lit(1).alias("d")),
            F.struct(F.col("end_ms").alias("t"), F.lit(-1).alias("d")),
        )).alias("e")
    ).select("terminal_id", F.col("e.t").alias("t"), F.col("e.d").alias("d"))
    edges = edges.withColumn("bucket", F.floor(F.col("t") / bucket_ms)).repartition("terminal_id", "bucket")
    hour = F.floor(F.col("bucket") / (HOUR_MS // bucket_ms))
    steps = edges.groupBy("terminal_id", "bucket", "t").agg(F.sum("d").alias("net")).select(
        "*", hour.alias("hour"), F.col("net").alias("peak"), F.col("t").alias("peak_from_ms")
    )
    buckets = _highest(steps, ["terminal_id", "hour", "bucket"], "t")
    hours = _highest(buckets, ["terminal_id", "hour"], "bucket")
    return _highest(hours, ["terminal_id"], "hour").select("terminal_id", F.col("peak").cast("bigint"), "peak_from_ms")


_SESSION_ORDER = ["start_ms", "end_ms", "serial_num"]


def with_prior_end(sessions: DataFrame, bucket_ms: int = 1_000) -> DataFrame:
    """Sessions with end_ms >= start_ms, each with ``prev_end``: the greatest
    end_ms of the terminal's earlier sessions in (start_ms, end_ms,
    serial_num) order, null for the first. Also returns ``bucket``.

    The running maximum is computed per (terminal, bucket of start_ms) and
    stitched over the buckets of an hour, then over hours.
    """
    s = sessions.where(F.col("end_ms") >= F.col("start_ms")).select(
        "terminal_id", "serial_num", "start_ms", "end_ms"
    ).withColumn("bucket", F.floor(F.col("start_ms") / bucket_ms))
    # One hash exchange by (terminal, bucket) serves the in-bucket windows,
    # the bucket summaries and the joins back onto the sessions. The sessions
    # feed several branches, so they are checkpointed once to the shared
    # checkpoint folder instead of being recomputed from the raw records by
    # each branch (and a lost executor does not send the job back to them).
    checkpoint_root(sessions.sparkSession)
    s = s.repartition("terminal_id", "bucket").checkpoint()
    before_in_bucket = Window.partitionBy("terminal_id", "bucket").orderBy(*_SESSION_ORDER).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_end = s.groupBy("terminal_id", "bucket").agg(F.max("end_ms").alias("bucket_max_end"))
    bucket_end = with_earlier(bucket_end, "terminal_id", "bucket", HOUR_MS // bucket_ms, prior_end=(F.max, "bucket_max_end"))
    s = s.join(bucket_end.select("terminal_id", "bucket", "prior_end"), ["terminal_id", "bucket"])
    return s.withColumn(
        "prev_end", F.greatest(F.max("end_ms").over(before_in_bucket), F.col("prior_end"))
    ).drop("prior_end")


def reconnect_chains(
    sessions: DataFrame, gap_ms: int = 60_000, bucket_ms: int = 1_000
) -> DataFrame:
    """Per terminal, in order of start_ms, merge sessions whose start is at
    most `gap_ms` after the greatest end so far into one chain.

    A session opens a new chain when its start exceeds gap_ms plus the
    greatest end_ms of all earlier sessions; chain_start_ms is then the last
    opening start at or before each session, a running maximum. Both running
    maxima are computed per time bucket and stitched over hours.
    """
    s = with_prior_end(sessions, bucket_ms).withColumn(
        "opens",
        F.col("prev_end").isNull() | (F.col("start_ms").cast("decimal(20,0)") - F.col("prev_end") > gap_ms),
    )
    opener = F.when(F.col("opens"), F.col("start_ms"))
    upto_in_bucket = Window.partitionBy("terminal_id", "bucket").orderBy(*_SESSION_ORDER).rowsBetween(
        Window.unboundedPreceding, 0
    )
    bucket_open = s.groupBy("terminal_id", "bucket").agg(F.max(opener).alias("bucket_last_open"))
    bucket_open = with_earlier(bucket_open, "terminal_id", "bucket", HOUR_MS // bucket_ms, prior_open=(F.max, "bucket_last_open"))
    s = s.join(bucket_open.select("terminal_id", "bucket", "prior_open"), ["terminal_id", "bucket"])
    s = s.withColumn(
        "chain_start_ms", F.greatest(F.max(opener).over(upto_in_bucket), F.col("prior_open"))
    )
    return s.groupBy("terminal_id", "chain_start_ms").agg(
        F.max("end_ms").alias("chain_end_ms"), F.count(F.lit(1)).alias("sessions")
    )


def idle_gap_histogram(sessions: DataFrame, bucket_ms: int = 1_000) -> DataFrame:
    """Per terminal, idle gaps counted by whole minutes: a gap is a session's
    start minus the greatest end of the terminal's earlier sessions, when
    positive (overlapping or touching sessions leave no gap)."""
    s = with_prior_end(sessions, bucket_ms).where(F.col("start_ms") > F.col("prev_end"))
    minute = F.floor((F.col("start_ms").cast("decimal(20,0)") - F.col("prev_end")) / 60000).cast("bigint")
    return s.groupBy("terminal_id", minute.alias("gap_minute")).agg(F.count(F.lit(1)).alias("gaps"))


# ---------------------------------------------------------------------------
# Export of recorded sessions as log lines


def sessions_to_log_lines(sessions: DataFrame, server_ip: str = "192.0.2.1") -> DataFrame:
    """A start line (online 1 at start_ms) for each session with a terminal,
    and an end line (online 0 at start_ms + duration_ms) when the duration is
    known, even if not later. Returns ``serial_num, terminal_id, online, time_ms, value``."""
    s = sessions.where(F.col("terminal_id").isNotNull())
    start = F.struct(F.lit(1).alias("online"), F.col("start_ms").alias("time_ms"))
    end = F.struct(
        F.lit(0).alias("online"), (F.col("start_ms") + F.col("duration_ms")).alias("time_ms")
    )
    lines = s.select(
        "serial_num",
        "terminal_id",
        F.explode(
            F.when(F.col("duration_ms").isNull(), F.array(start)).otherwise(F.array(start, end))
        ).alias("l"),
    ).select("serial_num", "terminal_id", "l.online", "l.time_ms")
    value = F.concat(
        F.lit("serialNum:"), F.col("serial_num"),
        F.lit(",terminatedId:"), F.col("terminal_id"),
        F.lit(",time:"), F.col("time_ms").cast("string"),
        F.lit(",online:"), F.col("online").cast("string"),
        F.lit(",serverIp:"), F.lit(server_ip),
    )
    return lines.withColumn("value", value)
