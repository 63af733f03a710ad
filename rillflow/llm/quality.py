"""Text quality by a generalised additive model with pairwise interactions.

A text's score is a sum of looked-up numbers: one for the bin that each of its
features falls into and one for some pairs of bins. The lookup tables are
learned by boosting in turns: each step fits a tree of a few leaves, over one
feature or one pair, to what is still unexplained and adds a part of it.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.language import held_out
from rillflow.sources.tables import table_path

FEATURES = (
    "log_words", "word_bytes", "upper", "digits", "symbols", "sentence_marks", "other_bytes",
    "distinct_words", "distinct_lines", "line_words", "top_symbol",
)

_UPPER, _LOWER, _DIGIT = (np.arange(ord(a), ord(z) + 1) for a, z in ("AZ", "az", "09"))
_MARKS = np.frombuffer(b".,;:?'\"-()", np.uint8)
_SYMBOLS = np.array([b for b in range(33, 127) if not chr(b).isalnum() and b not in _MARKS])


def text_features(text: str | None) -> list[float]:
    """Counts and shares that tell prose from lists, shouting, repetition and symbol noise."""
    raw = (text or "").encode()
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines = raw.split(), raw.split(b"\n")
    upper, digits, symbols = (counts[x].sum() for x in (_UPPER, _DIGIT, _SYMBOLS))
    n, visible = max(1, len(words)), max(1, len(raw) - counts[:33].sum())
    return [
        np.log1p(len(words)), visible / n, upper / visible, digits / visible, symbols / visible,
        counts[_MARKS].sum() / visible, counts[128:].sum() / visible, len(set(words)) / n,
        len(set(lines)) / len(lines), len(words) / len(lines), counts[_SYMBOLS].max() / visible,
    ]


def feature_array(text: Column) -> Column:
    """FEATURES of a text column as array<double>; null counts as empty."""

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return measured(text)


def _split(gain: np.ndarray, weight: np.ndarray) -> int:
    """Where to cut ordered bins so that the two sums explain most; 0 for nowhere."""
    left, size = np.cumsum(gain)[:-1], np.cumsum(weight)[:-1]
    right, rest = gain.sum() - left, weight.sum() - size
    better = left**2 / (size + 1) + right**2 / (rest + 1) - gain.sum() ** 2 / (weight.sum() + 1)
    return int(better.argmax()) + 1 if len(better) and better.max() > 0 else 0


def shallow_tree(gain: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values for ordered bins: at most 2 ** depth leaves."""
    if depth and (cut := _split(gain, weight)):
        return np.concatenate([shallow_tree(g, w, depth - 1) for g, w in zip(np.split(gain, [cut]), np.split(weight, [cut]))])
    return np.full(len(gain), gain.sum() / (weight.sum() + 1))


def pair_tree(gain: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Values for a grid of bins: a cut of its rows, then one cut of the columns on either side."""
    cut = _split(gain.sum(axis=1), weight.sum(axis=1))
    sides = [(g, w) for g, w in zip(np.split(gain, [cut]), np.split(weight, [cut])) if len(g)]
    return np.concatenate([np.tile(shallow_tree(g.sum(axis=0), w.sum(axis=0), 1), (len(g), 1)) for g, w in sides])


class AdditiveModel:
    """Bin edges by feature, a table by feature, and a table by chosen pair of features."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 150, pairs: int = 6, rate: float = 0.2):
        self.edges = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) for x in rows.T]
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.base = float(np.log(share / (1 - share)))
        placed = self.binned(rows)
        total = np.full(len(rows), self.base)

        def residual(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return np.bincount(at, labels - p, size), np.bincount(at, p * (1 - p), size)

        for _ in range(rounds):
            for k, table in enumerate(self.tables):
                step = rate * shallow_tree(*residual(placed[k], len(table)))
                table += step
                total += step[placed[k]]
        grids = {}
        for a, b in combinations(range(len(self.tables)), 2):
            shape = len(self.tables[a]), len(self.tables[b])
            at = placed[a] * shape[1] + placed[b]
            gain, weight = (x.reshape(shape) for x in residual(at, shape[0] * shape[1]))
            grids[a, b] = at, shape, float((pair_tree(gain, weight) * gain).sum())
        for pair in sorted(grids, key=lambda p: -grids[p][2])[:pairs]:
            self.pairs[pair] = np.zeros(grids[pair][1])
        for _ in range(rounds // 3):
            for pair, table in self.pairs.items():
                at, shape, _ = grids[pair]
                step = rate * pair_tree(*(x.reshape(shape) for x in residual(at, table.size)))
                table += step
                total += step.ravel()[at]

    def binned(self, rows: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, x, side="right") for e, x in zip(self.edges, rows.T)]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        placed = self.binned(rows)
        total = self.base + sum(table[at] for table, at in zip(self.tables, placed))
        total = total + sum(table[placed[a], placed[b]] for (a, b), table in self.pairs.items())
        return 1 / (1 + np.exp(-total))


def fit(docs: DataFrame, labels: DataFrame, label: str, sample_rows: int = 20_000) -> AdditiveModel | None:
    """A model of column `label` (0 or 1) of `labels`, from at most `sample_rows`
    labelled documents, picked by a hash of doc_id; None if there is none."""
    sample = labels.select("doc_id", F.col(label).alias("_label")).where("doc_id is not null and _label in (0, 1)")
    sample = sample.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    # Broadcast: `sample_rows` bounds the size.
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = known.select("_label", feature_array(F.col("text")).alias("x")).limit(sample_rows).collect()
    if not rows:
        return None
    return AdditiveModel(np.array([r.x for r in rows]), np.array([r["_label"] for r in rows], float))


def scored(text: Column, model: AdditiveModel | None) -> Column:
    """Score (0 to 1, higher is better) of a text column; 0.5 without a model."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = np.array([text_features(t.as_py()) for t in texts]).reshape(-1, len(FEATURES))
        return pa.array(model.score(rows) if model else np.full(len(rows), 0.5), pa.float64())

    return score(text)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, by a model that a quarter of the labelled ones is kept from."""
    docs = spark.read.parquet(table_path(root, "documents"))
    labels = spark.read.parquet(table_path(root, "labels"))
    model = fit(docs, labels.where(~held_out(2, 4)), "quality")
    quality = docs.select("doc_id", held_out(2, 4).alias("held_out"), scored(F.col("text"), model).alias("score"))
    return quality.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
