"""Agent-event jobs over event bodies landed by log agents (``agent_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.text import decode_utf8
from rillflow.operators import events as E
from rillflow.operators import words as W
from rillflow.operators.batches import first_rows_per_batch
from rillflow.plans.common import JobFolder
from rillflow.sources.tables import read_table, stream_table
from rillflow.streaming.jobs import per_batch_to_log, stream_micro_batches
from rillflow.streaming.sinks import BatchLog

EVENTS = "agent_events"
_ORDER = ["arrival_ts", "agent", "body"]


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EVENTS)


def decoded_events(spark: SparkSession, root: str) -> DataFrame:
    """Every landed event, identical rows kept, with its body decoded as UTF-8."""
    return E.decode_event_bodies(_events(spark, root))


def _preview(batch: DataFrame, interval: str) -> DataFrame:
    # Rows are chosen on the raw body, so only the kept ones are decoded.
    raw = batch.select("arrival_ts", "agent", "body", F.window("arrival_ts", interval).end.alias("batch_end"))
    kept = first_rows_per_batch(raw, 10, "batch_end", _ORDER)
    return kept.select("batch_end", "arrival_ts", "agent", decode_utf8("body").alias("value"), "body")


def _event_preview(spark: SparkSession, root: str, name: str, interval: str, max_files: int | None, out: str | None, console_rows: int) -> DataFrame:
    folder = JobFolder(spark, name, out)
    log = BatchLog(spark, folder.sub("preview"))
    stream = stream_table(spark, root, EVENTS, max_files_per_trigger=max_files)
    handler = per_batch_to_log(log, lambda b: _preview(b, interval), console_rows, "events")
    stream_micro_batches(stream, handler, folder.sub("checkpoint"))
    rows = first_rows_per_batch(log.read(_preview(read_table(spark, root, EVENTS), interval)), 10, "batch_end", _ORDER)
    return rows.select("batch_end", "arrival_ts", "agent", "value")


def pushed_event_preview(spark: SparkSession, root: str, out: str | None = None, console_rows: int = 10) -> DataFrame:
    """Per 3 s arrival batch of pushed events, up to ten decoded bodies."""
    return _event_preview(spark, root, "pushed_event_preview", "3 seconds", None, out, console_rows)


def polled_event_preview(spark: SparkSession, root: str, out: str | None = None, console_rows: int = 10, max_files: int = 1) -> DataFrame:
    """Per 5 s arrival batch of events polled at the consumer's pace (at most
    `max_files` landed files per trigger), up to ten decoded bodies."""
    return _event_preview(spark, root, "polled_event_preview", "5 seconds", max_files, out, console_rows)


def agent_event_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct landed event with the number of times it landed."""
    return E.collapse_redeliveries(_events(spark, root))


def event_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Words over all event bodies, each redelivered event counted once."""
    decoded = E.decode_event_bodies(E.distinct_events(_events(spark, root)))
    return W.word_count(W.explode_words(decoded, keep=[]), [])


# DuckDB SQL stating the result of the delivery-collapsing job.
AGENT_EVENT_DEDUP_SQL = """
SELECT arrival_ts, agent, body, count(*) AS deliveries FROM agent_events GROUP BY ALL
"""
