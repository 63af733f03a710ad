"""Landing folders and sockets.

Log agents push events into a landing folder (or the consumer polls them at
its own pace); both are file streams with an explicit schema, the polled form
bounded by `max_files_per_trigger`. Socket text lines carry their arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_landed(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream every new file in `folder`; at most `max_files_per_trigger` per batch."""
    reader = spark.readStream.schema(schema).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def read_text_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited UTF-8 lines from a TCP socket as ``value, arrival_ts``.

    A socket carries no sequence number, so no ``seq`` column is made up.
    The socket source is not replayable and serves one partition; for
    production prefer a topic or a landing folder with the same columns.
    """
    lines = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .option("includeTimestamp", True)
        .load()
    )
    return lines.select(F.col("value"), F.col("timestamp").alias("arrival_ts"))
