"""Starting streams: over what is there, or until stopped.

By default a stream processes everything present and stops, leaving its
checkpoint ready for the next run. With the session setting EVERY, such as
``5 seconds``, the same jobs start a micro-batch at that interval and go on until
somebody stops the query or interrupts the program; then they return what they
have so far.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
#: Session settings: the interval of jobs that run until stopped, and the number of
#: partitions of a stream's state, which its checkpoint keeps (default: the cores at hand).
EVERY = "rillflow.every"
STATE_PARTITIONS = "rillflow.state.partitions"


def _start(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start with the set number of state partitions; the stream takes its own copy of the setting."""
    partitions = spark.conf.get(STATE_PARTITIONS, None) or spark.sparkContext.defaultParallelism
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(partitions))
    try:
        return writer.option("checkpointLocation", checkpoint).start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def run_available(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Run `writer` over the available input, or, with the setting EVERY, until it is stopped."""
    every = spark.conf.get(EVERY, None)
    query = _start(spark, writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True), checkpoint)
    try:
        query.awaitTermination()
    except KeyboardInterrupt:
        if not every:
            raise
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def run_every(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str) -> StreamingQuery:
    """Start `writer` with a micro-batch every `interval`; it runs until the returned query is stopped."""
    return _start(spark, writer.trigger(processingTime=interval), checkpoint)


def run_each(spark: SparkSession, streams: list[tuple[Callable[[], DataStreamWriter], str]]) -> None:
    """Run several streams, given as functions that make their writers and checkpoints, one after
    another or, with the setting EVERY, side by side.

    A stream that fails holds up no other. Its error is raised when all are through, and the next
    run takes it up where its own checkpoint stands."""
    every = spark.conf.get(EVERY, None)
    failed: list[Exception] = []

    def attempt(step: Callable[[], object]) -> object:
        try:
            return step()
        except Exception as error:  # raised below
            failed.append(error)

    if every:
        queries = [attempt(lambda: run_every(spark, writer(), checkpoint, every)) for writer, checkpoint in streams]
        try:
            for query in filter(None, queries):
                attempt(query.awaitTermination)
        except KeyboardInterrupt:
            for query in filter(None, queries):
                query.stop()
    else:
        for writer, checkpoint in streams:
            attempt(lambda: run_available(spark, writer(), checkpoint))
    if failed:
        raise failed[0]
