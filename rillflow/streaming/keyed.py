"""A store of rows by key that every micro-batch brings to a new version.

Keys are dealt to buckets by hash. A batch reads the buckets that its keys fall
into, merges its rows into theirs, writes these buckets anew and makes a version
that names them next to all others. So the work follows the batch and not the
store's history, earlier versions stay readable while new ones are written, and
a batch that is delivered again makes no version.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.streaming.versions import Versions


class KeyedStore:
    """`merge` maps rows of stored and new meaning to what is stored of them: sums, the newest
    row of a key, merged partials. `buckets` is fixed for the life of a store: take so many that one
    bucket's rows are quickly rewritten."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], merge: Callable[[DataFrame], DataFrame], buckets: int = 64):
        self.spark, self.path, self.keys, self.merge, self.buckets = spark, path, keys, merge, buckets
        self.data_path = posixpath.join(path, "data")
        self.versions = Versions(spark, posixpath.join(path, "versions"))

    def update(self, changes: DataFrame, batch_id: int, notes: dict[str, Any] | None = None) -> bool:
        """Make the version of a batch, with `notes` (small JSON values); False when there is one
        already. Rows given before any stream runs have batch_id -1."""
        newest = self.versions.newest()
        if newest is not None and newest > batch_id:
            return False
        content = self.versions.read(newest)
        held = content.get("buckets", {})
        changes = changes.withColumn("bucket", F.pmod(F.hash(*self.keys), F.lit(self.buckets))).persist()
        try:
            touched = {str(r.bucket) for r in changes.select("bucket").distinct().collect()}
            names = {b: name for b, name in held.items() if b in touched}
            rows = changes.drop("bucket")
            if names:
                rows = rows.unionByName(self._stored(names, content["schema"]))
            rows = self.merge(rows)
            name = uuid.uuid4().hex
            dealt = rows.withColumn("bucket", F.pmod(F.hash(*self.keys), F.lit(self.buckets))).repartition("bucket")
            dealt.write.partitionBy("bucket").parquet(posixpath.join(self.data_path, f"part={name}"))
        finally:
            changes.unpersist()
        content = {"buckets": held | dict.fromkeys(touched, name), "schema": rows.schema.jsonValue(), "notes": notes or {}}
        self.versions.commit(batch_id + 1, content)
        return True

    def _stored(self, names: dict[str, str], schema: dict) -> DataFrame:
        paths = [posixpath.join(self.data_path, f"part={name}", f"bucket={bucket}") for bucket, name in names.items()]
        kind = T.StructType.fromJson(schema)
        return self.spark.read.schema(kind).option("basePath", self.data_path).parquet(*paths).select(*kind.names)

    def near(self, rows: DataFrame) -> DataFrame | None:
        """The stored rows of all buckets that the keys of `rows` fall into; None if there are none."""
        content = self.versions.read(self.versions.newest())
        touched = rows.select(F.pmod(F.hash(*self.keys), F.lit(self.buckets)).alias("bucket")).distinct().collect()
        names = {str(r.bucket): content["buckets"][str(r.bucket)] for r in touched if str(r.bucket) in content.get("buckets", {})}
        return self._stored(names, content["schema"]) if names else None

    def notes(self) -> dict[str, Any]:
        """What the newest version's writer noted down."""
        return self.versions.read(self.versions.newest()).get("notes", {})

    def read(self, batch_id: int | None = None) -> DataFrame:
        """The store as it was after a batch; by default, after the newest one."""
        content = self.versions.read(self.versions.newest() if batch_id is None else batch_id + 1)
        if not content:
            raise ValueError(f"{self.path} has no version" + (f" of batch {batch_id}" if batch_id is not None else " yet"))
        if not content["buckets"]:
            return self.spark.createDataFrame([], T.StructType.fromJson(content["schema"]))
        return self._stored(content["buckets"], content["schema"])
