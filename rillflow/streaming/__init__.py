"""Structured Streaming jobs, their runner, and the log and store that they write."""

from rillflow.streaming.keyed import KeyedStore
from rillflow.streaming.runner import run_available, run_every
from rillflow.streaming.sinks import BatchLog

__all__ = ["BatchLog", "KeyedStore", "run_available", "run_every"]
