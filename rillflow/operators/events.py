"""Agent events landed by log agents: decoding, duplicate deliveries, words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.functions.text import decode_utf8


def decode_event_bodies(events: DataFrame) -> DataFrame:
    """``arrival_ts, agent, value`` with the body decoded as UTF-8."""
    return events.select("arrival_ts", "agent", decode_utf8("body").alias("value"))


def collapse_redeliveries(events: DataFrame) -> DataFrame:
    """One row per identical (arrival_ts, agent, body) with its delivery count."""
    return events.groupBy("arrival_ts", "agent", "body").agg(
        F.count(F.lit(1)).alias("deliveries")
    )


def distinct_events(events: DataFrame) -> DataFrame:
    """Each identical (arrival_ts, agent, body) delivery once."""
    return events.select("arrival_ts", "agent", "body").dropDuplicates()
