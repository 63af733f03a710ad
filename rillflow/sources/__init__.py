"""Readers for the message streams and the stores, in batch and streaming form."""

from rillflow.sources.tables import SCHEMAS, read_table, stream_table
from rillflow.sources.topic import read_topic_stream, topic_records
from rillflow.sources.landing import read_landed, read_text_socket

__all__ = [
    "SCHEMAS",
    "read_table",
    "stream_table",
    "read_topic_stream",
    "topic_records",
    "read_landed",
    "read_text_socket",
]
