"""Arrival batches, sliding windows and per-batch previews.

A batch of interval `d` is the half-open span ``[end - d, end)`` with `end` a
multiple of `d` since the epoch, labelled by its end. On a stream, grouping by
the ``window`` struct keeps the event-time watermark attached to the key, which
is what lets Spark evict closed batches from state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def batch_window(time_col: str | Column, interval: str) -> Column:
    """Tumbling window struct (start, end) of the arrival batch."""
    return F.window(time_col, interval)


def assign_batches(
    df: DataFrame, interval: str, time_col: str = "arrival_ts", name: str = "batch_end"
) -> DataFrame:
    """Add the end of the tumbling arrival batch holding `time_col`."""
    return df.withColumn(name, F.window(time_col, interval).end)


def floor_time(time_col: str | Column, seconds: int) -> Column:
    """Start of the `seconds`-long span since the epoch holding `time_col`
    (a UTC minute or hour whatever the session time zone)."""
    us = F.unix_micros(F.col(time_col) if isinstance(time_col, str) else time_col)
    return F.timestamp_micros(us - F.pmod(us, F.lit(seconds * 1_000_000)))


def interval_seconds(interval: str) -> int:
    """Seconds in an interval written like ``'5 seconds'``, ``'15 minutes'`` or ``'1 hour'``."""
    number, unit = interval.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}
    return int(number) * scale[unit]


def sliding_start_offset(width: str, slide: str) -> str:
    """Offset that makes windows *end* on multiples of `slide` since the epoch
    (a 60 s / 9 s window starts at 3 s past a multiple of 9 s)."""
    w, s = interval_seconds(width), interval_seconds(slide)
    return f"{(-w) % s} seconds"


def sliding_window(time_col: str | Column, width: str, slide: str) -> Column:
    """Sliding window struct whose ends are multiples of `slide` since the epoch."""
    return F.window(time_col, width, slide, sliding_start_offset(width, slide))


def pane_window_ends(
    df: DataFrame,
    time_col: str,
    width: str,
    slide: str,
    keys: list[str],
    measure: str = "count",
) -> DataFrame:
    """Sliding-window sums of a whole number, computed from panes, for batch input.

    Rows are first summed per pane of gcd(width, slide) seconds. Each pane then
    adds its sum where the first window with it ends and takes it off again
    after the last one, so that a running sum gives all windows, however many
    hold a pane. Sums run within stretches of time, so that no task holds the
    whole history of a key. Returns ``window_end, *keys, measure``.
    """
    from math import gcd

    w, s = interval_seconds(width), interval_seconds(slide)
    p = gcd(w, s)
    pane_us = p * 1_000_000
    panes = df.groupBy(
        F.floor(F.unix_micros(F.col(time_col)) / pane_us).cast("bigint").alias("_pane"), *keys
    ).agg(F.sum(measure).alias(measure))
    # Window [e - w, e) holds pane [q*p, (q+1)*p) when (q+1)*p <= e <= q*p + w,
    # with e a multiple of s.
    first_end = F.ceil(((F.col("_pane") + 1) * p) / s) * s
    last_end = F.floor((F.col("_pane") * p + w) / s) * s
    stretch = s * (1 + 50 * w // s)
    touched = F.sequence(F.floor(first_end / stretch), F.floor(last_end / stretch))
    panes = panes.select(*keys, measure, first_end.alias("_first"), last_end.alias("_last"), F.explode(touched).alias("_stretch"))
    start = F.greatest("_first", F.col("_stretch") * stretch)
    stop = F.least(F.col("_last") + s, (F.col("_stretch") + 1) * stretch)
    steps = F.array(
        F.struct(start.alias("_at"), F.col(measure).alias("_change"), F.lit(1).alias("_opened")),
        F.struct(stop.alias("_at"), (-F.col(measure)).alias("_change"), F.lit(-1).alias("_opened")),
    )
    so_far = Window.partitionBy(*keys, "_stretch").orderBy("_at")
    sums = panes.select(*keys, "_stretch", F.inline(steps)).select(
        *keys,
        "_at",
        F.lead("_at").over(so_far).alias("_next"),
        F.sum("_change").over(so_far).alias(measure),
        F.sum("_opened").over(so_far).alias("_panes"),
    )
    # Of several changes at one time, the last one stands for all.
    sums = sums.where((F.col("_panes") > 0) & (F.col("_next") > F.col("_at")))
    ends = F.sequence("_at", F.col("_next") - s, F.lit(s).cast("bigint"))
    return sums.select(F.explode(ends).alias("_end_s"), *keys, measure).select(
        F.timestamp_seconds("_end_s").alias("window_end"), *keys, measure
    )


def first_rows_per_batch(
    df: DataFrame, n: int, batch_col: str, order_cols: list[str | Column]
) -> DataFrame:
    """Up to `n` rows of each batch, the first ones by `order_cols` (batch input).

    ``row_number() <= n`` is planned as a window group limit, so every
    partition keeps at most `n` rows per batch before the shuffle.
    """
    w = Window.partitionBy(batch_col).orderBy(*order_cols)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def with_earlier(rows: DataFrame, key: str, order: str, span: int, **measures: tuple[Callable, str]) -> DataFrame:
    """Add a column for each of `measures`, name=(function, column): the sum or
    maximum of the column over the rows of equal `key` with a smaller `order`, a
    number; null for the first.

    Rows are compared within stretches of `span` in `order`, and then only one
    row for each stretch, so that no task holds the whole history of a key.
    """
    rows = rows.withColumn("_stretch", F.floor(F.col(order) / span))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    near = before(Window.partitionBy(key, "_stretch").orderBy(order))
    far = before(Window.partitionBy(key).orderBy("_stretch"))
    whole = rows.groupBy(key, "_stretch").agg(*(f(column).alias(name) for name, (f, column) in measures.items()))
    whole = whole.select(key, "_stretch", *(f(name).over(far).alias(f"_{name}") for name, (f, _) in measures.items()))
    rows = rows.select("*", *(f(column).over(near).alias(name) for name, (f, column) in measures.items()))

    def joined(name: str, f: Callable) -> Column:
        if f is F.max:
            return F.greatest(name, f"_{name}")
        return F.coalesce(F.col(name) + F.col(f"_{name}"), name, f"_{name}")

    rows = rows.join(whole, [key, "_stretch"])
    rows = rows.withColumns({name: joined(name, f) for name, (f, _) in measures.items()})
    return rows.drop("_stretch", *(f"_{name}" for name in measures))
