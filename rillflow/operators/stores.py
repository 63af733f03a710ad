"""Stored totals: SQL-style totals tables and the wide-column product store.

The SQL stores have no key, so a word or product may be stored more than
once; readers fold them into one row per exact key. The wide-column store
keeps versioned cells per (row_key, family, qualifier); the newest version
wins and totals are 4-byte big-endian integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.functions.cells import int32_from_bytes, int32_to_bytes
from rillflow.functions.text import decode_utf8

TOTALS_FAMILY = "i"
PRODUCT_QUALIFIERS = ("productId", "accountNum", "amountNum")


def fold_stored_totals(stored: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """One row per exact key: each measure sums the non-null stored values
    (null if all are null); ``copies`` counts stored rows."""
    return stored.groupBy(key).agg(
        *[F.sum(m).cast("bigint").alias(m) for m in measures],
        F.count(F.lit(1)).alias("copies"),
    )


def merge_totals(
    stored: DataFrame, delta: DataFrame, key: str, measures: list[str]
) -> DataFrame:
    """Add delta totals to stored totals, inserting unseen keys and keeping
    stored keys the delta does not touch. Nulls count as 0.

    Expressed as a union and one aggregation: a single shuffle on `key` with
    partial sums on both sides, so a hot key is combined map-side.
    """
    cols = [key, *measures]
    both = stored.select(*cols).unionByName(delta.select(*cols))
    return both.groupBy(key).agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in measures]
    )


def latest_cells(cells: DataFrame, family: str = TOTALS_FAMILY) -> DataFrame:
    """Newest version of each (row_key, qualifier) cell of `family`."""
    return (
        cells.where(F.col("family") == family)
        .groupBy("row_key", "qualifier")
        .agg(F.max_by("value", "version_ms").alias("value"))
    )


def decode_product_cells(cells: DataFrame) -> DataFrame:
    """One totals row per product row key having a family-'i' cell:
    ``product_id, quantity INT, amount INT``; wrong lengths or missing cells give null."""
    latest = latest_cells(cells)
    return latest.groupBy("row_key").agg(
        F.max(F.when(F.col("qualifier") == "accountNum", int32_from_bytes(F.col("value")))).alias("quantity"),
        F.max(F.when(F.col("qualifier") == "amountNum", int32_from_bytes(F.col("value")))).alias("amount"),
    ).select(decode_utf8("row_key").alias("product_id"), "quantity", "amount")


def encode_product_cells(totals: DataFrame) -> DataFrame:
    """Three cells per product whose totals both fit 32 bits: the id as UTF-8
    bytes and the two totals as 4-byte big-endian integers."""
    fits = int32_to_bytes(F.col("quantity")).isNotNull() & int32_to_bytes(F.col("amount")).isNotNull()
    ok = totals.where(fits)
    row_key = F.encode(F.col("product_id"), "UTF-8")
    cells = ok.select(
        row_key.alias("row_key"),
        F.lit(TOTALS_FAMILY).alias("family"),
        F.explode(
            F.array(
                F.struct(F.lit("productId").alias("qualifier"), row_key.alias("value")),
                F.struct(F.lit("accountNum").alias("qualifier"), int32_to_bytes(F.col("quantity")).alias("value")),
                F.struct(F.lit("amountNum").alias("qualifier"), int32_to_bytes(F.col("amount")).alias("value")),
            )
        ).alias("c"),
    )
    return cells.select("row_key", "family", "c.qualifier", "c.value")


def latest_batch_store(stored: DataFrame, batch_totals: DataFrame) -> DataFrame:
    """Store as written batch by batch with replacement: each product with
    lines holds the totals of its last batch; others keep stored values."""
    last = batch_totals.groupBy("product_id").agg(
        F.max_by(F.struct("quantity", "amount"), "batch_end").alias("t")
    ).select("product_id", F.col("t.quantity").alias("quantity"), F.col("t.amount").alias("amount"))
    kept = stored.select(
        "product_id", F.col("quantity").cast("bigint"), F.col("amount").cast("bigint")
    ).join(last.select("product_id"), "product_id", "left_anti")
    return kept.unionByName(last)


def reconcile_products(sql_side: DataFrame, cell_side: DataFrame) -> DataFrame:
    """Products on one side only, or on both with a differing value (null equals null)."""
    s = sql_side.select(
        "product_id",
        F.col("account_num").cast("bigint").alias("sql_quantity"),
        F.col("amount_num").cast("bigint").alias("sql_amount"),
        F.lit(True).alias("_in_sql"),
    )
    c = cell_side.select(
        "product_id",
        F.col("quantity").cast("bigint").alias("cell_quantity"),
        F.col("amount").cast("bigint").alias("cell_amount"),
        F.lit(True).alias("_in_cells"),
    )
    j = s.join(c, "product_id", "full")
    status = (
        F.when(F.col("_in_cells").isNull(), F.lit("only_sql"))
        .when(F.col("_in_sql").isNull(), F.lit("only_cells"))
        .when(
            ~(F.col("sql_quantity").eqNullSafe(F.col("cell_quantity")))
            | ~(F.col("sql_amount").eqNullSafe(F.col("cell_amount"))),
            F.lit("differ"),
        )
    )
    return j.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "product_id", "sql_quantity", "sql_amount", "cell_quantity", "cell_amount", "status"
    )


def write_totals_jdbc(totals: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "overwrite") -> None:
    """Publish resolved totals to a SQL table through Spark's JDBC writer."""
    totals.write.jdbc(url, table, mode=mode, properties=properties)


def read_totals_jdbc(
    spark,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read stored totals from a SQL table through Spark's JDBC reader.

    With a numeric `partition_column` and bounds the table is read by
    `num_partitions` parallel range queries; filters on the result are pushed
    into each query's WHERE clause."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
        numPartitions=num_partitions, properties=properties,
    )
