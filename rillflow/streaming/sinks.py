"""Idempotent micro-batch output.

``BatchLog`` stores what each micro-batch emits in a folder of its own and then
makes a version that names all live folders. Readers take only what the newest
version names, so they never see half a batch, and nothing that they read is
ever rewritten. A batch delivered again (after a failure, or by a retried
``foreachBatch``) is skipped if a version has it; so each is applied once.

A log that runs for years stays quick to read: whenever ten folders of one size
have gathered, they are merged to one of the next size. After n batches there
are at most nine folders for each digit of n. What merging does to the rows is
up to the log's owner: add up counts, keep the newest row of each key, or
nothing. Folders that were merged are named by no newer version; they stay in
place for readers of older ones.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.session import path_exists
from rillflow.streaming.versions import Versions


def due(levels: list[int], fan: int) -> tuple[int, int]:
    """How many of the last folders to merge, and the level of the merged one, so
    that fewer than `fan` folders of each level stay. Levels never rise along the list."""
    take, level = 1, levels[-1]
    while levels[: len(levels) - take][-(fan - 1) :] == [level] * (fan - 1):
        take, level = take + fan - 1, level + 1
    return take, level


class BatchLog:
    """The rows of all micro-batches of a job, each with its ``batch_id``.

    `merge` maps logged rows to fewer rows of the same meaning; rows that it returns without a
    ``batch_id`` get the last one that they may come from. `split_by` names columns to lay
    rows out by, so that `read(only=...)` lists and opens nothing else.
    """

    def __init__(
        self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame] | None = None,
        fan: int = 10, split_by: tuple[str, ...] = (),
    ):
        self.spark, self.path, self.merge, self.fan, self.split_by = spark, path, merge, fan, split_by
        self.data_path = posixpath.join(path, "data")
        self.versions = Versions(spark, posixpath.join(path, "versions"))

    def applied(self, batch_id: int) -> bool:
        """Whether a batch is stored. Batches come in order of their ids, so later ones tell as well."""
        newest = self.versions.newest()
        return newest is not None and newest >= batch_id

    def notes(self) -> dict[str, Any]:
        """What the newest batch's writer noted down."""
        return self.versions.read(self.versions.newest()).get("notes", {})

    def write(self, df: DataFrame, batch_id: int, notes: dict[str, Any] | None = None) -> DataFrame | None:
        """Store one micro-batch's rows, and `notes` (small JSON values) with them. Returns
        the rows as stored; None when the batch was applied before."""
        newest = self.versions.newest()
        if newest is not None and newest >= batch_id:
            return None
        parts = self.versions.read(newest).get("parts", [])
        parts.append({"level": 0, "first": batch_id, "last": batch_id} | self._save(df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))))
        stored = self._stored(parts[-1:])
        take, level = due([part["level"] for part in parts], self.fan)
        if take > 1:
            parts[-take:] = [self._merged(parts[-take:], level)]
        self.versions.commit(batch_id, {"parts": parts, "notes": notes or {}})
        return stored

    def _save(self, rows: DataFrame) -> dict[str, Any]:
        """Write rows to a new folder; returns its name and columns."""
        name = uuid.uuid4().hex
        rows.write.partitionBy(*self.split_by).parquet(posixpath.join(self.data_path, f"part={name}"))
        return {"name": name, "schema": rows.schema.jsonValue()}

    def _merged(self, parts: list[dict], level: int) -> dict[str, Any]:
        rows = self._stored(parts)
        rows = self.merge(rows) if self.merge else rows
        if "batch_id" not in rows.columns:
            rows = rows.withColumn("batch_id", F.lit(parts[-1]["last"]).cast("bigint"))
        return {"level": level, "first": parts[0]["first"], "last": parts[-1]["last"]} | self._save(rows)

    def _stored(self, parts: list[dict], only: dict[str, str] | None = None) -> DataFrame:
        inside = [f"{name}={value}" for name, value in (only or {}).items()]
        paths = [posixpath.join(self.data_path, f"part={part['name']}", *inside) for part in parts]
        schema = T.StructType.fromJson(parts[-1]["schema"])
        if only:
            paths = [path for path in paths if path_exists(self.spark, path)]
            if not paths:
                return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", self.data_path).parquet(*paths)
        return rows.select(*schema.names)

    def read(self, schema_hint: DataFrame | None = None, after: int = -1, only: dict[str, str] | None = None) -> DataFrame:
        """All stored rows with their ``batch_id``, of batches later than `after`. `only` gives values
        for the first of the columns that the log is split by. Empty with `schema_hint`'s columns
        when nothing was written yet."""
        parts = self.versions.read(self.versions.newest()).get("parts", [])
        if parts:
            live = [part for part in parts if part["last"] > after] or parts[-1:]
            rows = self._stored(live, only)
            return rows if after < 0 else rows.where(F.col("batch_id") > after)
        if schema_hint is None:
            raise ValueError(f"nothing was stored in {self.path} yet, and no columns are given")
        return schema_hint.limit(0).withColumn("batch_id", F.lit(0).cast("bigint"))

    def latest_per_key(self, keys: list[str], schema_hint: DataFrame | None = None) -> DataFrame:
        """The row of each key from its newest batch (update-mode outputs)."""
        return newest_rows(keys)(self.read(schema_hint)).drop("batch_id")


def newest_rows(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Merging for logs of update-mode outputs: of each key the row of its newest batch."""

    def merge(log: DataFrame) -> DataFrame:
        values = [c for c in log.columns if c not in keys]
        newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
        return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    return merge


def added_up(*measures: str) -> Callable[[DataFrame], DataFrame]:
    """Merging for logs of counts: sums for each combination of the other columns."""
    return lambda log: log.groupBy(*(c for c in log.columns if c not in (*measures, "batch_id"))).agg(
        *(F.sum(m).cast(log.schema[m].dataType).alias(m) for m in measures)
    )


def show_batch(df: DataFrame, rows: int, label: str | None = None) -> None:
    """Print the first rows of a micro-batch result on the console: of every
    arrival batch in it, if it has a ``batch_end``."""
    if label:
        print(label)
    if "batch_end" not in df.columns:
        df.show(rows, truncate=False)
        return
    values = [c for c in df.columns if c != "batch_end"]
    place = F.row_number().over(Window.partitionBy("batch_end").orderBy(*values))
    # Dealt by range, the ranked rows are in order without a second shuffle.
    dealt = df.select("batch_end", *values).repartitionByRange("batch_end").sortWithinPartitions("batch_end", *values)
    shown = dealt.withColumn("_place", place).where(F.col("_place") <= rows).drop("_place")
    last = None
    for batch_end, *rest in shown.toLocalIterator():  # one partition at a time
        if batch_end != last:
            last = batch_end
            print(f"batch_end {last}")
        print("  " + " | ".join(map(str, rest)))
