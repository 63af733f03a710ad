"""Explicit schemas of the raw message tables and the stores, and their readers.

Tables live as ``<root>/<name>.parquet``. Batch readers read them with the
schema below, which skips a scan for it; a column that a file lacks reads as
nulls. The streaming reader replays the same file as a file stream, which is how a
landing folder of topic or socket captures is consumed.

Line tables may also be folders ``<root>/<name>.txt`` of text files, to which
others keep adding. A line arrives when its file was last changed and has no
``seq``.

One file is read by few tasks, and what is computed from its rows stays there. The
session setting SPREAD, off by default, deals the rows of message tables to so many
tasks first. That costs a shuffle of them and pays only for tables of few files.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.session import is_dir

SPREAD = "rillflow.spread"

#: Bytes of files that one micro-batch takes from a long backlog, where a job keeps state.
BACKLOG_BYTES = 64 << 20

TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

ARRIVED_LINE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

AGENT_EVENT = T.StructType(
    [
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("agent", T.StringType()),
        T.StructField("body", T.BinaryType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "terminal_records": TOPIC_RECORD,
    "order_lines": ARRIVED_LINE,
    "text_lines": ARRIVED_LINE,
    "agent_events": AGENT_EVENT,
    "terminal_sessions": T.StructType(
        [
            T.StructField("serial_num", T.StringType()),
            T.StructField("terminal_id", T.StringType()),
            T.StructField("start_ms", T.LongType()),
            T.StructField("duration_ms", T.LongType()),
        ]
    ),
    "word_totals": T.StructType(
        [T.StructField("word", T.StringType()), T.StructField("count", T.IntegerType())]
    ),
    "product_totals": T.StructType(
        [
            T.StructField("product_id", T.StringType()),
            T.StructField("account_num", T.IntegerType()),
            T.StructField("amount_num", T.IntegerType()),
        ]
    ),
    "product_cells": T.StructType(
        [
            T.StructField("row_key", T.BinaryType()),
            T.StructField("family", T.StringType()),
            T.StructField("qualifier", T.StringType()),
            T.StructField("value", T.BinaryType()),
            T.StructField("version_ms", T.LongType()),
        ]
    ),
}


def table_path(root: str, name: str) -> str:
    """Path of table `name` under `root`."""
    return posixpath.join(root, f"{name}.parquet")


def text_folder(spark: SparkSession, root: str, name: str) -> str | None:
    """The folder of text files that serves as line table `name`, if there is one."""
    path = posixpath.join(root, f"{name}.txt")
    return path if SCHEMAS.get(name) is ARRIVED_LINE and is_dir(spark, path) else None


def arrived_lines(text: DataFrame) -> DataFrame:
    """Lines read from text files in the form of a line table."""
    arrival = F.col("_metadata.file_modification_time")
    return text.select(F.lit(None).cast("bigint").alias("seq"), arrival.alias("arrival_ts"), "value")


def spread(rows: DataFrame) -> DataFrame:
    """The rows, dealt to as many tasks as the session setting SPREAD says, if it is set."""
    tasks = rows.sparkSession.conf.get(SPREAD, None)
    return rows.repartition(int(tasks)) if tasks else rows


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table under `root` with its declared schema."""
    if folder := text_folder(spark, root, name):
        return arrived_lines(spark.read.text(folder))
    if name not in SCHEMAS:
        return spark.read.parquet(table_path(root, name))
    return spread(spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name)))


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Replay a table file (or a folder of such files) as a file stream, at most so many
    files or bytes of files (but one file at least) in a micro-batch.

    A file stream source watches a folder, so a single ``name.parquet`` file is
    selected from its folder by name; a folder ``name.parquet/`` is read whole.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if folder := text_folder(spark, root, name):
        return arrived_lines(reader.text(folder))
    reader = reader.schema(SCHEMAS[name])
    path = table_path(root, name)
    if is_dir(spark, path):
        return spread(reader.parquet(path))
    return spread(reader.option("pathGlobFilter", f"{name}.parquet").parquet(root))
