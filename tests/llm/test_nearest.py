"""Nearest codes against comparing all."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rillflow.llm import nearest


def slow(codes: dict[int, int], query: int, k: int) -> list[tuple[int, int]]:
    mask = (1 << 64) - 1
    ranked = sorted((((codes[query] ^ c) & mask).bit_count(), i) for i, c in codes.items() if i != query)
    return [(i, d) for d, i in ranked[:k]]


@pytest.mark.parametrize("k", [1, 7])
def test_neighbours_match_comparing_all(spark, k):
    rng = random.Random(k)
    base = [rng.getrandbits(63) for _ in range(40)]
    near = [b ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for b in base for _ in range(4)]
    codes = dict(enumerate([*base, *near, *[base[0]] * 30, -1, 0, -base[1]]))
    table = spark.createDataFrame(list(codes.items()), "id long, code long")
    rows = nearest.nearest_codes(table, table.where("id % 10 = 0"), k).collect()
    for query in range(0, len(codes), 10):
        own = sorted((r.rank, r.neighbor_id, r.distance) for r in rows if r.query_id == query)
        assert [(i, d) for _, i, d in own] == slow(codes, query, k)


def test_small_tables_and_nulls(spark):
    table = spark.createDataFrame([(0, 5), (1, -5), (2, None), (None, 5)], "id long, code long")
    rows = nearest.nearest_codes(table, table, 3).collect()
    assert sorted((r.query_id, r.neighbor_id) for r in rows) == [(0, 1), (1, 0)]
    assert nearest.nearest_codes(table.where("false"), table.where("false"), 3).count() == 0


def test_sign_code(spark):
    vectors = spark.createDataFrame([([1.0, -1.0, 0.5],), ([],), (None,)], "v array<float>")
    assert [r[0] for r in vectors.select(nearest.sign_code(F.col("v"))).collect()] == [5, 0, None]


def test_sign_code_of_full_width_keeps_each_sign(spark):
    vector = [float("nan"), None, -0.0, *[1.0, -1.0] * 30, 2.0]
    code = spark.createDataFrame([(vector,)], "v array<float>").select(nearest.sign_code(F.col("v"))).first()[0]
    assert f"{code & (1 << 64) - 1:064b}" == "100" + "10" * 30 + "1"


def test_all_components_of_long_vectors_count(spark):
    rng = random.Random(5)
    start, one, other = ([rng.gauss(0, 1) for _ in range(n)] for n in (64, 236, 236))
    near = [x + rng.gauss(0, 0.1) for x in one]
    rows = [(i, [*start, *rest]) for i, rest in enumerate((one, other, near, [-x for x in one]))]
    codes = spark.createDataFrame(rows, "id long, v array<double>").select("id", nearest.sign_code(F.col("v")).alias("code"))
    found = nearest.nearest_codes(codes, codes.where("id = 0"), 3).collect()
    assert [r.neighbor_id for r in sorted(found, key=lambda r: r.rank)] == [2, 1, 3]
