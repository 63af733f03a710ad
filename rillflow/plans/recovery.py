"""Stop-and-restart runs of streaming jobs.

A landing folder receives the input in consecutive deliveries, split by
arrival time; after each delivery the job runs until it has processed
everything available and stops, then resumes from its checkpoint on the
next delivery. Optionally every micro-batch is handed to the sink twice, as
an at-least-once transport would after a failure. The sinks must still
apply every batch exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def arrival_cuts(df: DataFrame, time_col: str, deliveries: int) -> list[int]:
    """Epoch-microsecond boundaries splitting `df` into deliveries of about
    equal size (approximate quantiles: one small row to the driver)."""
    if deliveries <= 1:
        return []
    qs = [i / deliveries for i in range(1, deliveries)]
    row = df.select(F.percentile_approx(F.unix_micros(time_col), qs, 1000)).first()[0]
    return sorted(set(row or []))


def deliver_in_parts(
    spark: SparkSession,
    table: DataFrame,
    time_col: str,
    landing: str,
    schema: T.StructType,
    run: Callable[[DataFrame], None],
    deliveries: int = 2,
) -> int:
    """Land `table` in `deliveries` parts by arrival time; after each part,
    run the job once over the landing folder as a stream. Returns the number
    of runs (each one a stop followed by a restart from the checkpoint)."""
    cuts = arrival_cuts(table, time_col, deliveries)
    bounds = [None, *cuts, None]
    micros = F.unix_micros(time_col)
    runs = 0
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        part = table
        if lo is not None:
            part = part.where(micros >= lo)
        if hi is not None:
            part = part.where(micros < hi)
        part.write.mode("append").parquet(landing)
        run(spark.readStream.schema(schema).parquet(landing))
        runs += 1
    return runs


def delivered_twice(handle: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Hand every micro-batch to `handle` twice, as a redelivering transport would."""

    def twice(batch: DataFrame, batch_id: int) -> None:
        handle(batch, batch_id)
        handle(batch, batch_id)

    return twice
