"""Generic streaming jobs: every one checkpoints to its own folder and writes
through ``foreachBatch`` into a `BatchLog`, so a restart resumes where the
last completed batch ended and a redelivered batch is applied once.

* `stream_updates` — stateful aggregation in update mode (running totals):
  each batch emits the keys it changed with their new values.
* `stream_micro_batches` — a stateless handler per micro-batch (partial
  aggregates, deltas, previews), merged when the log is read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rillflow.streaming.runner import run_available, run_every
from rillflow.streaming.sinks import BatchLog, show_batch


def stream_updates(
    source: DataFrame,
    compute: Callable[[DataFrame], DataFrame],
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Run a stateful aggregation in update mode; `handle` gets the keys that each
    micro-batch changed, with their new values. See `stream_micro_batches` for `every`."""
    writer = compute(source).writeStream.outputMode("update").foreachBatch(handle)
    if every:
        return run_every(source.sparkSession, writer, checkpoint, every)
    return run_available(source.sparkSession, writer, checkpoint)


def stream_micro_batches(
    source: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Run `handle` on every micro-batch of `source` until the available input is
    processed; or, with an interval `every`, start a micro-batch each time it
    has passed and return the running query, which goes on until stopped."""
    writer = source.writeStream.outputMode("append").foreachBatch(handle)
    if every:
        return run_every(source.sparkSession, writer, checkpoint, every)
    return run_available(source.sparkSession, writer, checkpoint)


def per_batch_to_log(
    log: BatchLog,
    transform: Callable[[DataFrame], DataFrame],
    console_rows: int = 0,
    label: str | None = None,
) -> Callable[[DataFrame, int], None]:
    """Handler that applies `transform` to each micro-batch and logs the result once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The batch is computed once, by the write; the console view reads
        # back what was stored rather than re-running a stateful plan.
        stored = log.write(transform(batch), batch_id)
        if stored is not None and console_rows:
            show_batch(stored.drop("batch_id"), console_rows, f"{label or 'batch'} {batch_id}")

    return handle
