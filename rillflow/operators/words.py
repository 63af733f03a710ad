"""Word tokens and word counts per arrival batch and over sliding windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.functions.text import split_words
from rillflow.operators.batches import floor_time, interval_seconds, pane_window_ends, sliding_window


def explode_words(lines: DataFrame, keep: list[str] | None = None, drop_empty: bool = False) -> DataFrame:
    """One row per word of each line (``pos`` is 1-based), keeping `keep` columns."""
    keep = keep if keep is not None else [c for c in lines.columns if c != "value"]
    out = lines.select(*keep, F.posexplode(split_words("value")).alias("pos", "word"))
    out = out.withColumn("pos", (F.col("pos") + 1).cast("int"))
    if drop_empty:
        out = out.where(F.length("word") > 0)
    return out


def word_count(words: DataFrame, by: list[str | Column]) -> DataFrame:
    """Occurrences of each word per `by`."""
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def batch_word_count(lines: DataFrame, interval: str = "15 seconds") -> DataFrame:
    """Per arrival batch and word; groups by the window struct (stream-ready)."""
    words = explode_words(lines, keep=["arrival_ts"])
    c = word_count(words, [F.window("arrival_ts", interval).alias("batch")])
    return c.select(F.col("batch.end").alias("batch_end"), "word", "count")


def sliding_word_count_stream(lines: DataFrame, width: str, slide: str) -> DataFrame:
    """Sliding-window counts, windows ending on multiples of `slide`; works on
    streams. Words are first counted per pane of gcd(width, slide), then each
    pane's counts are added to the windows holding it (``window_time`` keeps
    the watermark on the pane), so state grows with distinct words per pane
    rather than with every occurrence copied into every window."""
    from math import gcd

    pane = f"{gcd(interval_seconds(width), interval_seconds(slide))} seconds"
    words = explode_words(lines, keep=["arrival_ts"])
    panes = words.groupBy(F.window("arrival_ts", pane).alias("pane"), "word").agg(
        F.count(F.lit(1)).alias("n")
    )
    windows = panes.groupBy(
        sliding_window(F.window_time("pane"), width, slide).alias("w"), "word"
    ).agg(F.sum("n").alias("count"))
    return windows.select(F.col("w.end").alias("window_end"), "word", F.col("count").cast("bigint"))


def sliding_word_count_batch(lines: DataFrame, width: str, slide: str) -> DataFrame:
    """The same counts for batch input, computed through panes so each word
    occurrence is counted once per pane rather than copied into every window."""
    words = explode_words(lines, keep=["arrival_ts"]).withColumn("count", F.lit(1))
    out = pane_window_ends(words, "arrival_ts", width, slide, ["word"], "count")
    return out.select("window_end", "word", F.col("count").cast("bigint").alias("count"))


def top_words(counts: DataFrame, window_col: str, n: int = 10) -> DataFrame:
    """Rank words per window by count desc, then word; keep ranks 1..n."""
    w = Window.partitionBy(window_col).orderBy(F.col("count").desc(), F.col("word").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(window_col, "rank", "word", "count")
    )


def rising_words(counts: DataFrame, n: int = 10) -> DataFrame:
    """Of counts per (minute_start, word), the `n` words of each minute whose
    count rose most over the minute before, ties by word."""
    zero = F.lit(0).cast("bigint")
    next_minute = F.timestamp_micros(F.unix_micros("minute_start") + 60_000_000)
    own = counts.select("minute_start", "word", "count", zero.alias("previous_count"))
    before = counts.select(next_minute.alias("minute_start"), "word", zero.alias("count"), F.col("count").alias("previous_count"))
    both = own.union(before).groupBy("minute_start", "word").agg(
        F.sum("count").alias("count"), F.sum("previous_count").alias("previous_count")
    )
    rise = F.col("count") - F.col("previous_count")
    w = Window.partitionBy("minute_start").orderBy(rise.desc(), F.col("word").asc())
    ranked = both.where(rise > 0).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("minute_start", "rank", "word", "count", "previous_count")


def heavy_hitters(words: DataFrame, share: float = 0.001) -> DataFrame:
    """Words whose count is at least `share` of all word occurrences.

    Counts are exact (partial aggregation bounds the shuffle by the number of
    distinct words per partition); the total is a scalar subquery over the
    counts, evaluated once and sharing their exchange, so the text is read
    once and no row funnels through a single task.
    """
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.select(F.sum("est_count")).scalar()
    return counts.where(F.col("est_count") >= F.lit(share) * total)


def distinct_words_per_minute(words: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per arrival minute: word occurrences (exact) and distinct words (HyperLogLog++, relative error `rsd`)."""
    return words.groupBy(floor_time("arrival_ts", 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("words"),
        F.approx_count_distinct("word", rsd).alias("distinct_words"),
    )
