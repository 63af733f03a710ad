"""Word-count jobs over socket text lines (``text_lines``) and the stored
word totals (``word_totals``)."""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillflow.operators import stores as S
from rillflow.operators import words as W
from rillflow.operators.batches import floor_time, interval_seconds, pane_window_ends
from rillflow.plans.common import JobFolder
from rillflow.plans.recovery import delivered_twice, deliver_in_parts
from rillflow.sources.tables import SCHEMAS, read_table, stream_table
from rillflow.streaming.jobs import per_batch_to_log, stream_micro_batches
from rillflow.streaming.sinks import BatchLog, added_up

LINES = "text_lines"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LINES)


def word_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every word of every line with its 1-based position."""
    return W.explode_words(_lines(spark, root), keep=["seq"])


# ------------------------------------------------------ per arrival batch


def _batch_counts(df: DataFrame) -> DataFrame:
    return W.batch_word_count(df, "15 seconds")


def socket_word_count(spark: SparkSession, root: str, out: str | None = None, console_rows: int = 10) -> DataFrame:
    """Per 15 s arrival batch, the count of each word; each micro-batch shows
    its counts per arrival batch on the console. Counts are stored per
    micro-batch and added up when read, so lines may arrive in any order."""
    folder = JobFolder(spark, "socket_word_count", out)
    log = BatchLog(spark, folder.sub("counts"), added_up("count"))
    handler = per_batch_to_log(log, _batch_counts, console_rows, "word counts")
    stream_micro_batches(stream_table(spark, root, LINES), handler, folder.sub("checkpoint"))
    return added_up("count")(log.read(_batch_counts(_lines(spark, root))))


def _minute_counts(lines: DataFrame) -> DataFrame:
    words = W.explode_words(lines, keep=["arrival_ts"], drop_empty=True)
    return W.word_count(words, [floor_time("arrival_ts", 60).alias("minute_start")])


def run_trending(source: DataFrame, log: BatchLog, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Store the word counts per minute of a stream of lines; see `stream_micro_batches` for `every`."""
    return stream_micro_batches(source, per_batch_to_log(log, _minute_counts), checkpoint, every)


def read_trending(log: BatchLog, lines: DataFrame, n: int = 10) -> DataFrame:
    """Each minute's rising words of all that was stored; `lines` gives the columns when nothing was."""
    return W.rising_words(added_up("count")(log.read(_minute_counts(lines))), n)


def trending_words(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """For each minute, the ten words whose count rose most over the minute before."""
    folder = JobFolder(spark, "trending_words", out)
    log = BatchLog(spark, folder.sub("counts"), added_up("count"))
    run_trending(stream_table(spark, root, LINES), log, folder.sub("checkpoint"))
    return read_trending(log, _lines(spark, root))


# --------------------------------------------------------- sliding windows


class SlidingCount:
    """Word counts over windows of `width`, one ending every `slide`.

    The stream stores counts per pane (the stretch that both lengths are
    multiples of) and micro-batch; reading adds them up to windows. No state is
    kept and no line is too late."""

    def __init__(self, width: str, slide: str):
        self.width, self.slide = width, slide

    def panes(self, lines: DataFrame) -> DataFrame:
        pane = gcd(interval_seconds(self.width), interval_seconds(self.slide))
        words = W.explode_words(lines, keep=["arrival_ts"])
        return W.word_count(words, [floor_time("arrival_ts", pane).alias("arrival_ts")])

    def run(self, stream: DataFrame, log: BatchLog, checkpoint: str) -> None:
        stream_micro_batches(stream, per_batch_to_log(log, self.panes), checkpoint)

    def read(self, log: BatchLog, lines: DataFrame) -> DataFrame:
        """The windows of all that was stored; `lines` gives the columns when nothing was."""
        counts = pane_window_ends(log.read(self.panes(lines)), "arrival_ts", self.width, self.slide, ["word"], "count")
        return counts.select("window_end", "word", F.col("count").cast("bigint").alias("count"))


def _sliding(spark: SparkSession, root: str, name: str, width: str, slide: str, out: str | None) -> DataFrame:
    folder = JobFolder(spark, name, out)
    job = SlidingCount(width, slide)
    log = BatchLog(spark, folder.sub("counts"), added_up("count"))
    job.run(stream_table(spark, root, LINES), log, folder.sub("checkpoint"))
    return job.read(log, _lines(spark, root))


def window_word_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Counts over the last minute, refreshed every 3 s."""
    return _sliding(spark, root, "window_word_count", "60 seconds", "3 seconds", out)


def sliding_word_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Counts over the last minute, emitted every 9 s."""
    return _sliding(spark, root, "sliding_word_count", "60 seconds", "9 seconds", out)


def sliding_word_count_restart(spark: SparkSession, root: str, out: str | None = None, deliveries: int = 3) -> DataFrame:
    """The 60 s / 9 s count fed in several deliveries, stopped after each and
    restarted from its checkpoint; every window is emitted once."""
    folder = JobFolder(spark, "sliding_word_count_restart", out)
    job = SlidingCount("60 seconds", "9 seconds")
    log = BatchLog(spark, folder.sub("counts"), added_up("count"))

    def run(stream: DataFrame) -> None:
        job.run(stream, log, folder.sub("checkpoint"))

    deliver_in_parts(spark, _lines(spark, root), "arrival_ts", folder.sub("landing"), SCHEMAS[LINES], run, deliveries)
    return job.read(log, _lines(spark, root))


def top_words_per_window(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The `n` most frequent non-empty words per 15-minute arrival window."""
    words = W.explode_words(_lines(spark, root), keep=["arrival_ts"], drop_empty=True)
    counts = W.word_count(words, [F.window("arrival_ts", "15 minutes").start.alias("window_start")])
    return W.top_words(counts, "window_start", n)


def heavy_hitter_words(spark: SparkSession, root: str, share: float = 0.001) -> DataFrame:
    """Words making up at least `share` of all non-empty word occurrences, with their counts."""
    words = W.explode_words(_lines(spark, root), keep=[], drop_empty=True)
    return W.heavy_hitters(words, share)


def distinct_words_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival minute: non-empty words and the approximate number of distinct ones."""
    words = W.explode_words(_lines(spark, root), keep=["arrival_ts"], drop_empty=True)
    return W.distinct_words_per_minute(words)


# ------------------------------------------------------------- SQL store


def _word_deltas(batch: DataFrame) -> DataFrame:
    return W.word_count(W.explode_words(batch, keep=[]), [])


def _word_store(spark: SparkSession, root: str, log: BatchLog) -> DataFrame:
    stored = read_table(spark, root, "word_totals")
    deltas = log.read(_word_deltas(_lines(spark, root)))
    return S.merge_totals(stored, deltas, "word", ["count"])


def word_totals_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each micro-batch's word counts added to the stored word totals, each applied once."""
    folder = JobFolder(spark, "word_totals_upsert", out)
    log = BatchLog(spark, folder.sub("deltas"), added_up("count"))
    stream_micro_batches(stream_table(spark, root, LINES), per_batch_to_log(log, _word_deltas), folder.sub("checkpoint"))
    return _word_store(spark, root, log)


def word_totals_upsert_replay(spark: SparkSession, root: str, out: str | None = None, deliveries: int = 3) -> DataFrame:
    """The word-store merge with every batch delivered twice and restarts
    from the checkpoint between deliveries."""
    folder = JobFolder(spark, "word_totals_upsert_replay", out)
    log = BatchLog(spark, folder.sub("deltas"), added_up("count"))
    handler = delivered_twice(per_batch_to_log(log, _word_deltas))

    def run(stream: DataFrame) -> None:
        stream_micro_batches(stream, handler, folder.sub("checkpoint"))

    deliver_in_parts(spark, _lines(spark, root), "arrival_ts", folder.sub("landing"), SCHEMAS[LINES], run, deliveries)
    return _word_store(spark, root, log)


def stored_word_totals(spark: SparkSession, root: str) -> DataFrame:
    """The stored word totals folded to one row per exact word, with its stored copies."""
    return S.fold_stored_totals(read_table(spark, root, "word_totals"), "word", ["count"])


# ---------------------------------------------------------------------------
# DuckDB SQL stating the results of the jobs above, over the tables registered
# as views under their names. Tests compare each job with its statement.

TEXT_WORDS_SQL = r"""
WITH _stripped AS (
  SELECT seq, arrival_ts, value, regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') AS s
  FROM text_lines
), _tokens AS (
  SELECT seq, arrival_ts,
         CASE WHEN length(value) > 0 AND s = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(s, '[ \t\n\x0B\f\r]+') END AS t
  FROM _stripped
), words AS (
  SELECT seq, arrival_ts, unnest(t) AS word, generate_subscripts(t, 1) AS pos FROM _tokens
)
"""

WORD_TOKENS_SQL = TEXT_WORDS_SQL + "SELECT seq, CAST(pos AS INTEGER) AS pos, word FROM words"

SOCKET_WORD_COUNT_SQL = TEXT_WORDS_SQL + """
SELECT to_timestamp((epoch_us(arrival_ts) // 15000000 + 1) * 15) AS batch_end, word, count(*) AS count
FROM words GROUP BY ALL
"""

WINDOW_WORD_COUNT_SQL = TEXT_WORDS_SQL + """
SELECT to_timestamp(k * 3) AS window_end, word, count(*) AS count
FROM (SELECT word, unnest(generate_series(epoch_us(arrival_ts) // 3000000 + 1,
                                          (epoch_us(arrival_ts) + 60000000) // 3000000)) AS k FROM words)
GROUP BY ALL
"""

SLIDING_WORD_COUNT_SQL = TEXT_WORDS_SQL + """
SELECT to_timestamp(k * 9) AS window_end, word, count(*) AS count
FROM (SELECT word, unnest(generate_series(epoch_us(arrival_ts) // 9000000 + 1,
                                          (epoch_us(arrival_ts) + 60000000) // 9000000)) AS k FROM words)
GROUP BY ALL
"""

WORD_STORE_AFTER_STREAM_SQL = TEXT_WORDS_SQL + """
SELECT word, CAST(sum(c) AS BIGINT) AS count FROM (
  SELECT word, coalesce(count, 0) AS c FROM word_totals
  UNION ALL
  SELECT word, 1 FROM words
) GROUP BY word
"""

STORED_WORD_TOTALS_SQL = """
SELECT word, CAST(sum(count) AS BIGINT) AS count, count(*) AS copies FROM word_totals GROUP BY word
"""

TOP_WORDS_PER_WINDOW_SQL = TEXT_WORDS_SQL + """
, c AS (
  SELECT to_timestamp(epoch_us(arrival_ts) // 900000000 * 900) AS window_start, word, count(*) AS count
  FROM words WHERE word <> '' GROUP BY ALL
), r AS (
  SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word) AS INTEGER) AS rank,
         word, count FROM c
)
SELECT * FROM r WHERE rank <= 10
"""

TRENDING_WORDS_SQL = TEXT_WORDS_SQL + """
, c AS (
  SELECT epoch_us(arrival_ts) // 60000000 AS minute, word, count(*) AS count FROM words WHERE word <> '' GROUP BY ALL
), r AS (
  SELECT c.minute, c.word, c.count, coalesce(p.count, 0) AS previous_count
  FROM c LEFT JOIN c AS p ON p.word = c.word AND p.minute = c.minute - 1
), k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY minute ORDER BY count - previous_count DESC, word) AS INTEGER) AS rank
  FROM r WHERE count > previous_count
)
SELECT to_timestamp(minute * 60) AS minute_start, rank, word, count, previous_count FROM k WHERE rank <= 10
"""
