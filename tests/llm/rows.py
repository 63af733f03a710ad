"""Small document tables that tests build: odd rows, copies and long texts."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, secrets string, n_words string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(n)]


def texts(seed: int = 7) -> list[str | None]:
    """Made-up texts: null, empty and blank ones, copies, near copies, shared passages, a long text."""
    rng = random.Random(seed)
    passage, other = " ".join(words(rng, 40)), " ".join(words(rng, 60))
    plain = [" ".join(words(rng, rng.randint(1, 80))) for _ in range(20)]
    near = [other.replace(" ", "  ", i) + f" {'x' * i}" for i in range(4)]
    mixed = [f"{a}\n{passage} {b}" for a, b in zip(plain[:5], plain[5:])]
    odd = [None, "", " \t\n", "\x00 \x1c", "1234 !?", "É Ü 日本語 \U0001f600", "a", "a a a a", "ab " * 400, "x" * 5000]
    return [*plain, plain[3], plain[3], other, *near, *mixed, passage, *odd, None, " ".join(words(rng, 20_000))]


def documents(spark, values: list[str | None], ids: list[int | None] | None = None):
    """A documents table whose other columns clash with names that operators use."""
    ids = list(range(len(values))) if ids is None else ids
    return spark.createDataFrame([(i, t, None, "s", "n") for i, t in zip(ids, values)], SCHEMA).repartition(3)


def write(spark, values, folder, ids=None) -> str:
    documents(spark, values, ids).write.parquet(f"{folder}/documents.parquet")
    return str(folder)
