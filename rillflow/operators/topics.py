"""Topic records: decoding, comma fields and delivery bookkeeping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.functions.text import decode_utf8, split_fields
from rillflow.operators.batches import floor_time


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value as text (UTF-8, bad bytes as U+FFFD), with position."""
    return records.select(
        "topic",
        "partition",
        "offset",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
    )


def explode_fields(records: DataFrame, keep: list[str]) -> DataFrame:
    """One row per raw comma field of the decoded value, ``pos`` 1-based."""
    out = records.select(
        *keep, F.posexplode(split_fields(decode_utf8("value"))).alias("pos", "field")
    )
    return out.withColumn("pos", (F.col("pos") + 1).cast("int"))


def field_count(records: DataFrame, by: list[str | Column]) -> DataFrame:
    """Occurrences of each whole comma field per `by`, repeats within one value included."""
    fields = records.select(
        *by, F.explode(split_fields(decode_utf8("value"))).alias("field")
    )
    return fields.groupBy(*by, "field").agg(F.count(F.lit(1)).alias("count"))


def batch_field_count(records: DataFrame, interval: str = "5 seconds") -> DataFrame:
    """Comma-field counts per arrival batch, grouped by the window struct (stream-ready)."""
    c = field_count(records.withColumn("batch", F.window("timestamp", interval)), ["batch"])
    return c.select(F.col("batch.end").alias("batch_end"), "field", "count")


def partition_progress(records: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range, gaps, time range, null values."""
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("missing"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )


def repeated_values(records: DataFrame) -> DataFrame:
    """Values (exact bytes) delivered at least twice, on one or both topics."""
    return (
        records.where(F.col("value").isNotNull() & (F.octet_length("value") > 0))
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("topic").alias("topics"),
            F.min("timestamp").alias("first_arrival"),
            F.max("timestamp").alias("last_arrival"),
        )
        .where(F.col("deliveries") >= 2)
    )


def records_after_latest(records: DataFrame, start_ts: Column) -> DataFrame:
    """Records a consumer receives when it subscribes at `start_ts` from the
    latest offsets: per partition, those past the last offset that had
    arrived before it subscribed."""
    seen = records.where(F.col("timestamp") < start_ts).groupBy("topic", "partition").agg(
        F.max("offset").alias("_latest")
    )
    # One row per topic partition: a size bound set by the topic's layout,
    # not by the data volume. Broadcasting it keeps a partition that holds a
    # large share of all records from landing in one join task.
    joined = records.join(F.broadcast(seen), ["topic", "partition"], "left")
    return joined.where(
        F.col("_latest").isNull() & (F.col("timestamp") >= start_ts)
        | (F.col("offset") > F.col("_latest"))
    ).drop("_latest")


def numbered(values: DataFrame, next_offsets: dict[int, int], partitions: int, chunks: int) -> tuple[DataFrame, dict[int, int]]:
    """Deal rows with a binary ``value`` to topic partitions and number them there from
    `next_offsets` on, without gaps. Returns the rows and the offsets that follow.

    Each partition is dealt in `chunks`, which are counted first; a row's offset is the count of
    the chunks before and its place in its own. Both follow from the values alone, so a
    task that is run again gives the same offsets. The driver gets one count for each chunk.
    """
    dealt = values.withColumn("_hash", F.xxhash64("value"))
    place = F.pmod("_hash", F.lit(partitions * chunks))
    dealt = dealt.withColumns({"partition": (place % partitions).cast("int"), "_chunk": F.floor(place / partitions).cast("int")}).drop("_hash")
    starts, following = [], dict(next_offsets)
    for row in sorted(dealt.groupBy("partition", "_chunk").count().collect()):
        starts.append((row["partition"], row["_chunk"], following.get(row["partition"], 0)))
        following[row["partition"]] = starts[-1][2] + row["count"]
    known = values.sparkSession.createDataFrame(starts, "partition int, _chunk int, _start bigint")
    within = F.row_number().over(Window.partitionBy("partition", "_chunk").orderBy("value"))
    rows = dealt.withColumn("_place", within).join(F.broadcast(known), ["partition", "_chunk"])
    return rows.withColumn("offset", F.col("_start") + F.col("_place") - 1).drop("_chunk", "_start", "_place"), following


def topic_records_of(values: DataFrame, topic: str) -> DataFrame:
    """Numbered values in the form of topic records without a key, arriving now."""
    return values.select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit(topic).alias("topic"), "partition", "offset",
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )


#: Offsets in one block of a partition; ranges of offsets never reach across blocks.
OFFSET_BLOCK = 100_000
BLOCK_KEY = ["topic", "partition", "block"]


def offset_block() -> Column:
    """The block that a record's offset lies in."""
    return F.floor(F.col("offset") / OFFSET_BLOCK).alias("block")


def hour_name(time: str) -> Column:
    """The UTC hour of a timestamp, like ``2026-03-02-01``, whatever the session's time zone."""
    hours = F.floor(F.unix_seconds(time) / 3600)
    day = F.date_from_unix_date(F.floor(hours / 24).cast("int")).cast("string")
    return F.concat(day, F.lit("-"), F.lpad(F.pmod(hours, F.lit(24)).cast("string"), 2, "0")).alias("hour")


def offset_ranges(records: DataFrame) -> DataFrame:
    """The ranges of offsets that some records cover, by topic, partition and block."""
    return joined_ranges(records.select("topic", "partition", offset_block(), F.col("offset").alias("first"), F.col("offset").alias("last")))


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges of offsets with those that touch or overlap made one."""
    by_first = Window.partitionBy(*BLOCK_KEY).orderBy("first", "last")
    reached = F.max("last").over(by_first.rowsBetween(Window.unboundedPreceding, -1))
    begins = (F.col("first") > F.coalesce(reached, F.lit(-2)) + 1).cast("int")
    runs = ranges.select("*", begins.alias("begins")).withColumn("run", F.sum("begins").over(by_first))
    return runs.groupBy(*BLOCK_KEY, "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def hourly_contents(archived: DataFrame) -> DataFrame:
    """Per topic, UTC hour and partition: archived records, their offsets and the bytes of their values."""
    return archived.groupBy("topic", floor_time("timestamp", 3600).alias("hour_start"), "partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
    )
