"""Helpers for parsed record tables: emitting parsed fields and acting on rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def emit_once(staged: DataFrame, keep: list[str], parsed: Column) -> DataFrame:
    """Select `keep` plus the fields of the struct `parsed` through a one-row
    generator. Filters on the parsed fields then stay above the parse instead
    of being pushed into it and copying the tokenising expression into every
    predicate."""
    return staged.select(*keep, F.inline(F.array(parsed)))


class MalformedRecords(ValueError):
    """Raised by `filter_malformed` with ``on_error='fail'``."""


def filter_malformed(parsed: DataFrame, on_error: str = "drop") -> DataFrame:
    """Valid rows of a parsed table (``reject_reason`` null).

    ``drop`` leaves rejected rows out (they stay available as the complement,
    the quarantine table); ``fail`` raises when any row was rejected, which
    runs one bounded job (``limit(1)``) over the rejects.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    if on_error == "fail":
        bad = parsed.where(F.col("reject_reason").isNotNull()).limit(1).collect()
        if bad:
            raise MalformedRecords(f"malformed record: {bad[0].asDict()}")
    return parsed.where(F.col("reject_reason").isNull())
