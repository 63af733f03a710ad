"""Live feeds that other jobs take in: clean topics, archives, sessions and orders, each item once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillflow.operators import orders as O
from rillflow.operators import terminals as T
from rillflow.operators import topics
from rillflow.plans.common import JobFolder
from rillflow.session import make_dir
from rillflow.sources.tables import BACKLOG_BYTES, stream_table
from rillflow.streaming.jobs import per_batch_to_log, stream_micro_batches, stream_updates
from rillflow.streaming.keyed import KeyedStore
from rillflow.streaming.runner import run_each
from rillflow.streaming.sinks import BatchLog, added_up, newest_rows

RECORDS = "terminal_records"

# -------------------------------------------------------------- clean topic


def publish(log: BatchLog, values: DataFrame, batch_id: int, topic: str, partitions: int = 8) -> None:
    """Append a micro-batch's binary ``value`` rows to a published topic: a log in the form of
    topic records, whose offsets go on where the batch before ended."""
    values = values.persist()
    try:
        following = {int(p): offset for p, offset in log.notes().items()}
        chunks = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows, following = topics.numbered(values, following, partitions, chunks)
        log.write(topics.topic_records_of(rows, topic), batch_id, following)
    finally:
        values.unpersist()


def run_clean_topic(
    source: DataFrame, folder: JobFolder, topic: str = "term-log-clean", partitions: int = 8, every: str | None = None
) -> tuple[BatchLog, StreamingQuery]:
    """Publish each valid message of a stream of topic records once, when its first copy is
    read; see `stream_micro_batches` for `every`. The state holds a digest of each message."""
    log = BatchLog(source.sparkSession, folder.sub("topic"))
    values = T.valid_terminal_logs(source, None).select("value", F.sha2("value", 256).alias("digest"))
    new = values.dropDuplicates(["digest"]).select("value")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not log.applied(batch_id):
            publish(log, batch, batch_id, topic, partitions)

    return log, stream_micro_batches(new, handle, folder.sub("checkpoint"), every)


def clean_terminal_topic(spark: SparkSession, root: str, out: str | None = None, partitions: int = 8) -> DataFrame:
    """Terminal logs republished as a clean topic: every valid message once, with its place there."""
    folder = JobFolder(spark, "clean_terminal_topic", out)
    log, _ = run_clean_topic(stream_table(spark, root, RECORDS), folder, partitions=partitions)
    return log.read(spark.createDataFrame([], "value binary, partition int, offset bigint")).select("value", "partition", "offset")


# ------------------------------------------------------------------ archive


def run_archive(source: DataFrame, folder: JobFolder, every: str | None = None) -> tuple[BatchLog, KeyedStore, StreamingQuery]:
    """Archive a stream of topic records, each once however often its file lands.

    Which records are there already follows from the ranges of offsets archived so far, a few rows
    for each partition. Returns the archive, laid out by topic and hour, and these ranges;
    ``archive.read(only={"topic": "term-log", "hour": "2026-03-02-01"})`` opens one hour of one
    topic. See `stream_micro_batches` for `every`."""
    spark = source.sparkSession
    archive = BatchLog(spark, folder.sub("archive"), split_by=("topic", "hour"))
    ranges = KeyedStore(spark, folder.sub("offsets"), topics.BLOCK_KEY, topics.joined_ranges)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not archive.applied(batch_id):
            new = batch.dropDuplicates(["topic", "partition", "offset"]).select("*", topics.hour_name("timestamp"), topics.offset_block())
            known = ranges.near(new)
            if known is not None:
                here = [new[c] == known[c] for c in topics.BLOCK_KEY]
                new = new.join(known, [*here, new["offset"].between(known["first"], known["last"])], "left_anti")
            archive.write(new.drop("block"), batch_id)
        # Also after a stop between the two writes.
        ranges.update(topics.offset_ranges(archive.read(after=batch_id - 1)), batch_id)

    return archive, ranges, stream_micro_batches(source, handle, folder.sub("checkpoint"), every)


def topic_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Both log topics archived as they arrive, and what the archive holds of each topic, hour and partition."""
    source = stream_table(spark, root, RECORDS, max_bytes_per_trigger=BACKLOG_BYTES)
    archive, _, _ = run_archive(source, JobFolder(spark, "topic_archive", out))
    return topics.hourly_contents(archive.read(spark.createDataFrame([], source.schema)))


# ----------------------------------------------------------------- sessions


def run_session_feed(source: DataFrame, folder: JobFolder, every: str | None = None) -> tuple[BatchLog, StreamingQuery]:
    """Hand on each terminal session when an arrival batch completes it, and again when a later
    one corrects it; see `stream_micro_batches` for `every`.

    The stream's state holds the few records of every session, so none is too late."""
    log = BatchLog(source.sparkSession, folder.sub("sessions"), newest_rows([*T.SESSION, "revision"]))

    def sessions(records: DataFrame) -> DataFrame:
        logs = T.valid_terminal_logs(records).where(F.col("online").isin("1", "0"))
        record = F.struct(F.window("timestamp", "5 seconds").end.alias("batch_end"), "online", "time_ms", F.current_timestamp().alias("read_at"))
        return logs.select(*T.SESSION, record.alias("record")).groupBy(*T.SESSION).agg(F.collect_set("record").alias("records"))

    def handle(changed: DataFrame, batch_id: int) -> None:
        changed.persist()
        try:
            newest = F.array_max("records.read_at")
            records = changed.select(*T.SESSION, newest.alias("newest"), F.inline("records"))
            rows = T.session_revisions(records)
            # What was handed on before follows from the records before.
            new = rows.join(T.session_revisions(records.where("read_at < newest")), rows.columns, "left_anti")
            of = rows.groupBy(*T.SESSION).agg(F.max("revision").alias("revisions"))
            log.write(new.join(of, T.SESSION), batch_id)
        finally:
            changed.unpersist()

    return log, stream_updates(source, sessions, handle, folder.sub("checkpoint"), every)


def read_sessions(log: BatchLog) -> DataFrame:
    """The sessions handed on, by revision. Where records were read out of order, later rows replace earlier ones."""
    rows = log.read()
    newest = rows.groupBy(*T.SESSION).agg(F.max_by("revisions", "batch_id").alias("most"))
    rows = newest_rows([*T.SESSION, "revision"])(rows).join(newest, T.SESSION).where("revision <= most")
    return rows.select(*T.SESSION, "revision", "batch_end", "start_ms", "end_ms", "duration_ms")


def completed_session_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Terminal sessions as each arrival batch completed or corrected them."""
    source = stream_table(spark, root, RECORDS, max_bytes_per_trigger=BACKLOG_BYTES)
    log, _ = run_session_feed(source, JobFolder(spark, "completed_session_feed", out))
    return read_sessions(log)


# ------------------------------------------------------------------- orders

PARSED_LINE = "seq bigint, arrival_ts timestamp, value string, order_id string, product_id string, quantity int, amount int, reject_reason string"


def run_order_intake(spark: SparkSession, source: DataFrame, folder: JobFolder) -> BatchLog:
    """Take in a stream of order lines once, and keep four outputs from it.

    The lines are parsed to a table, ``lines``. From there, ``orders`` gets each order once,
    ``rejects`` what cannot be read, and the log that is returned quantity and amount per product.
    Each is a stream of its own with its own checkpoint: one that fails catches up alone."""
    totals = BatchLog(spark, folder.sub("totals"), added_up("quantity", "amount"))
    for name in ("lines", "orders", "rejects"):
        make_dir(spark, folder.sub(name))
    follow = lambda name: spark.readStream.schema(PARSED_LINE).parquet(folder.sub(name))
    table = lambda rows, name: rows.writeStream.format("parquet").option("path", folder.sub(name))
    columns = [c.split()[0] for c in PARSED_LINE.split(", ")]
    streams = {
        "lines": lambda: table(O.parse_orders(source).select(columns), "lines"),
        "orders": lambda: table(follow("lines").where("reject_reason is null").dropDuplicates(O.ORDER_KEY), "orders"),
        "rejects": lambda: table(follow("lines").where("reject_reason is not null"), "rejects"),
        "totals": lambda: follow("orders").writeStream.foreachBatch(per_batch_to_log(totals, lambda orders: O.order_totals(orders, []))),
    }
    run_each(spark, [(writer, folder.sub(f"checkpoint-{name}")) for name, writer in streams.items()])
    return totals


def order_intake(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The order feed taken in once for all outputs, and per 3 s arrival batch how many lines
    were orders, re-sent copies and rejects, with the orders' quantity and amount."""
    folder = JobFolder(spark, "order_intake", out)
    run_order_intake(spark, stream_table(spark, root, "order_lines"), folder)
    return O.intake_balance(spark.read.schema(PARSED_LINE).parquet(folder.sub("lines")))
