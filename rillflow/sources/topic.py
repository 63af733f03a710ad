"""Topic (Kafka) records: live subscription and record-shaped tables.

Both give the columns of Spark's Kafka source: key, value, topic, partition,
offset, timestamp, timestampType.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_TOPIC = "term-log"
REPLAY_TOPIC = "term-log-replay"


def read_topic_stream(
    spark: SparkSession,
    servers: str,
    topics: str | list[str],
    starting_offsets: str = "earliest",
    extra_options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to topics; `starting_offsets` is ``earliest`` or ``latest``.

    Needs the spark-sql-kafka connector on the classpath.
    """
    if not isinstance(topics, str):
        topics = ",".join(topics)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def topic_records(records: DataFrame, topic: str | None = LOG_TOPIC) -> DataFrame:
    """Records of one topic; ``None`` keeps every topic."""
    if topic is None:
        return records
    return records.where(F.col("topic") == topic)
