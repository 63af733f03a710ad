"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Codes are cut into segments, each with an index by its value. A search looks
up, segment by segment, the values that differ in 0 bits, then 1, then 2 and so
on. After radius r every code with fewer than segments * (r + 1) differing bits
has been met, so a query is done as soon as its k-th neighbour is that close.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.session import checkpoint_root
from rillflow.sources.tables import table_path

SEGMENTS, BITS = 4, 16


@lru_cache(maxsize=4)
def directions(size: int) -> np.ndarray:
    """64 random directions for vectors of `size` components, the same in every process."""
    return np.random.RandomState(size).standard_normal((size, 64))


def sign_code(vector: Column) -> Column:
    """64-bit code of a vector: the signs of its components or, if it has more
    than 64, of its projections on 64 fixed random directions, so that every
    component counts. Null for a null vector."""

    @F.arrow_udf("bigint")
    def code(vectors: pa.Array) -> pa.Array:
        sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        values = vectors.flatten().fill_null(0).to_numpy(zero_copy_only=False)
        starts = np.cumsum(sizes) - sizes
        codes = np.zeros(len(vectors), np.int64)
        for size in np.unique(sizes[sizes > 0]).tolist():
            rows = np.flatnonzero(sizes == size)
            parts = values[starts[rows][:, None] + np.arange(size)]
            signs = parts if size <= 64 else parts.astype(np.float64) @ directions(size)
            bits = np.zeros((len(rows), 64), bool)
            bits[:, 64 - signs.shape[1] :] = ~(signs <= 0)  # as in SQL, NaN is above zero
            codes[rows] = np.packbits(bits, axis=1).view(">i8")[:, 0]
        return pa.array(codes, mask=vectors.is_null().to_numpy(zero_copy_only=False))

    return code(vector)


def segment_values(code: Column) -> Column:
    """Array of (segment, value) of a code."""
    parts = [F.shiftrightunsigned(code, BITS * s).bitwiseAND(F.lit((1 << BITS) - 1)) for s in range(SEGMENTS)]
    return F.array(*(F.struct(F.lit(s).alias("segment"), p.alias("value")) for s, p in enumerate(parts)))


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Rows (query_id, rank, neighbor_id, distance): for each of `queries` (id,
    code) the `k` nearest other rows of `codes` (id, code), ties by id.

    Ids are unique. Rows without an id or a code take no part; a table of fewer
    than k + 1 rows gives as many neighbours as it has.
    """
    checkpoint_root(codes.sparkSession)
    codes, queries = (t.select("id", "code").where("id is not null and code is not null") for t in (codes, queries))
    # Of equal codes, the k + 1 smallest ids suffice for any query.
    by_id = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    members = codes.withColumn("place", by_id).where(F.col("place") <= k + 1).drop("place").checkpoint()
    distinct = members.groupBy("code").agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
    index = distinct.select("code", "first_id", "n", F.inline(segment_values(F.col("code")))).checkpoint()
    active = queries.select(F.col("code").alias("query")).distinct().withColumn("found", F.lit(0).cast("long")).checkpoint()
    met, done = None, []
    for radius in range(BITS + 1):
        masks = [sum(1 << b for b in bits) for bits in combinations(range(BITS), radius)]
        probes = active.select("query", F.inline(segment_values(F.col("query"))))
        probes = probes.select("query", "segment", "value", F.explode(F.lit(masks)).alias("mask"))
        probes = probes.withColumn("value", F.col("value").bitwiseXOR(F.col("mask").cast("long"))).drop("mask")
        new = probes.join(index, ["segment", "value"]).select("query", "code", "first_id", "n").distinct()
        new = new.withColumn("distance", F.bit_count(F.col("query").bitwiseXOR(F.col("code"))))
        seen = new if met is None else met.join(active, "query", "left_semi").union(new).distinct()
        nearest = Window.partitionBy("query").orderBy("distance", "first_id")
        met = seen.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1).drop("place").checkpoint()
        done.append(met)
        sure = F.sum(F.when(F.col("distance") < SEGMENTS * (radius + 1), F.col("n")).otherwise(0))
        covered = met.groupBy("query").agg(sure.alias("sure")).where(F.col("sure") > k).select("query")
        active = active.join(covered, "query", "left_anti").checkpoint()
        if active.isEmpty():
            break
    # A query's last round has all that the rounds before it found.
    rounds = [rows.withColumn("round", F.lit(i)) for i, rows in enumerate(done)]
    found = reduce(DataFrame.union, rounds)
    found = found.join(found.groupBy("query").agg(F.max("round").alias("round")), ["query", "round"])
    pairs = queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).join(found, "query")
    pairs = pairs.select("query_id", "code", "distance")
    pairs = pairs.join(members, "code").where("id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias("neighbor_id"), "distance")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours, by differing signs, of every hundredth embedding among all of them."""
    table = spark.read.parquet(table_path(root, "embeddings"))
    # As an array's element, the code is computed once for both the filter and the result.
    codes = table.select(F.col("vec_id").alias("id"), F.explode(F.array(sign_code(F.col("embedding")))).alias("code"))
    return nearest_codes(codes, codes.where("id % 100 = 0"), 10)
