"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillflow.session import remove_dir, work_dir

#: Removes a query's shuffle files from the executors' disks once it has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_parquet(table: DataFrame, path: str) -> DataFrame:
    """The table, written as compressed Parquet and read from there, its shuffle files removed."""
    spark = table.sparkSession
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        table.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(table.schema).parquet(path)


def stored(table: DataFrame, name: str) -> DataFrame:
    """The table, written once to a new folder of the session's shared checkpoint
    folder, so that no lost executor takes it along, and read from there."""
    return write_parquet(table, work_dir(table.sparkSession, name))


class Steps:
    """Tables of a job in several steps, each stored like `stored` does it, that can
    be dropped when all that reads them is stored itself."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.paths: dict[str, str] = {}

    def store(self, table: DataFrame, name: str) -> DataFrame:
        self.paths[name] = work_dir(self.spark, name)
        return write_parquet(table, self.paths[name])

    def drop(self, *names: str) -> None:
        """Remove the files of these tables, which this object wrote."""
        for name in names:
            remove_dir(self.spark, self.paths.pop(name))
