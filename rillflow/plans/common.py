"""Helpers shared by the job plans."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.session import work_dir


class JobFolder:
    """Checkpoint and output folders of one job run, under the shared
    checkpoint root."""

    def __init__(self, spark: SparkSession, name: str, path: str | None = None):
        self.spark = spark
        self.path = path or work_dir(spark, name)

    def sub(self, name: str) -> str:
        return posixpath.join(self.path, name)


def write_by_status(parsed: DataFrame, path: str) -> DataFrame:
    """Write parsed rows in one pass as two tables, ``status=valid`` and
    ``status=rejected``, and return them read back. An existing `path` is
    never replaced."""
    status = F.when(F.col("reject_reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    parsed.withColumn("status", status).write.mode("errorifexists").partitionBy("status").parquet(path)
    return parsed.sparkSession.read.parquet(path).drop("status")
