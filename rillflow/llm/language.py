"""Language identification word by word with a linear-chain conditional random field.

Every word is scored for every language by its affixes, character n-grams and
itself as a lexicon entry. Learned transition weights say how likely the
language changes between neighbouring words, and forward-backward turns both
into the probability of each language at each word, so texts that switch
languages are labelled part by part. A text's language is the one with the
largest share of its words.
"""

from __future__ import annotations

import re
import uuid
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.llm.slices import slices
from rillflow.llm.worker import kept
from rillflow.sources.tables import table_path

UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")

#: Weights a language; features are hashed into so many places.
FEATURES = 1 << 16
#: Words whose scores a worker keeps, and words in one block of texts; both bound memory only.
CACHED_WORDS = 300_000
BLOCK = 200_000


def features(word: str) -> list[int]:
    """Places of a word's features: affixes of up to 3 characters, n-grams of 2 and 3, and the whole word."""
    w = f"^{word}$".encode()
    parts = [w, w[:2], w[:3], w[:4], w[-2:], w[-3:], w[-4:]]
    parts += [b"." + w[i : i + 2] for i in range(len(w) - 1)]
    parts += [b"." + w[i : i + 3] for i in range(len(w) - 2)]
    return [crc32(p) % FEATURES for p in parts]


def marginals(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over texts side by side, longest first.

    `scores` is (position, text, language), `moves` the exponentials of the
    transition weights. Returns the languages' probabilities in the same shape,
    and the expected number of each transition.
    """
    potential = np.exp(scores - scores.max(axis=2, keepdims=True))
    active = np.searchsorted(-lengths, -np.arange(len(scores)), side="left")
    ahead = potential.copy()
    ahead[0] /= ahead[0].sum(axis=1, keepdims=True)
    for t in range(1, len(scores)):
        n = active[t]
        row = (ahead[t - 1, :n] @ moves) * potential[t, :n]
        ahead[t, :n] = row / row.sum(axis=1, keepdims=True)
    behind = np.ones_like(potential)
    expected = np.zeros_like(moves)
    for t in range(len(scores) - 2, -1, -1):
        n = active[t + 1]
        later = potential[t + 1, :n] * behind[t + 1, :n]
        row = later @ moves.T
        norm = (ahead[t, :n] * row).sum(axis=1, keepdims=True)
        expected += (ahead[t, :n] / norm).T @ later * moves
        behind[t, :n] = row / row.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both / both.sum(axis=2, keepdims=True), expected


class LanguageModel:
    """Feature weights (place, language) and transition weights (language, language)."""

    def __init__(self, labels: list[str]):
        self.labels = labels
        self.weights = np.zeros((FEATURES, len(labels)), np.float32)
        self.transitions = np.zeros((len(labels), len(labels)))
        self.name = uuid.uuid4().hex

    def word_scores(self, words: list[str]) -> np.ndarray:
        """The languages' scores of each word by itself."""
        found = [features(w) for w in words]
        starts = np.cumsum([0, *map(len, found[:-1])])
        return np.add.reduceat(self.weights[np.concatenate(found)], starts, axis=0) if found else np.empty((0, len(self.labels)))

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The language of each text and its share of the words, from 0 to 1."""
        out: list[tuple[str, float]] = [(UNDETERMINED, 0.0)] * len(texts)
        if not self.labels:
            return out
        known = worker_cache(self.name)
        cut = [WORD.findall(t.lower()) if t and any(map(str.isalpha, t)) else [] for t in texts]
        order = sorted((i for i, words in enumerate(cut) if words), key=lambda i: -len(cut[i]))
        while order:
            # Texts of like length, with their padding, make up a block.
            longest = len(cut[order[0]])
            block, order = order[: max(1, BLOCK // longest)], order[max(1, BLOCK // longest) :]
            self._predict_block(block, cut, known, out)
        return out

    def _predict_block(self, block: list[int], cut: list[list[str]], known: dict, out: list) -> None:
        new = {w for i in block for w in cut[i] if w not in known[0]}
        if len(known[0]) + len(new) > CACHED_WORDS:
            known[0].clear()
            known[1] = np.empty((0, len(self.labels)), np.float32)
            new = {w for i in block for w in cut[i]}
        if new:
            words = list(new)
            known[0].update(zip(words, range(len(known[0]), len(known[0]) + len(words))))
            known[1] = np.concatenate([known[1].reshape(-1, len(self.labels)), self.word_scores(words)])
        lengths = np.array([len(cut[i]) for i in block])
        scores = np.zeros((lengths[0], len(block), len(self.labels)), np.float32)
        for k, i in enumerate(block):
            scores[: lengths[k], k] = known[1][np.fromiter(map(known[0].__getitem__, cut[i]), np.int64, lengths[k])]
        probable, _ = marginals(scores, lengths, np.exp(self.transitions).astype(np.float32))
        probable *= (np.arange(len(scores))[:, None] < lengths)[:, :, None]
        shares = probable.sum(axis=0, dtype=np.float64) / lengths[:, None]
        for i, share in zip(block, shares):
            out[i] = (self.labels[int(share.argmax())], min(1.0, float(share.max())))


def worker_cache(model: str) -> list:
    """Places and scores of the words that a Python worker has met with a model."""
    return kept(("language", model), lambda: [{}, np.empty((0, 0), np.float32)])


def train(rows: list[tuple[str, str]], steps: int = 240, seed: int = 1) -> LanguageModel:
    """Fit a model to (text, language) rows.

    The texts are cut into parts of a few words to a few dozen, shuffled and
    joined, so that the chain sees changes of language and learns transitions.
    """
    labels = sorted({lang for _, lang in rows})
    model = LanguageModel(labels)
    rng = np.random.default_rng(seed)
    parts = []
    for text, lang in rows:
        words, at = WORD.findall(text.lower()), 0
        while at < len(words):
            size = int(rng.integers(5, 60))
            parts.append((words[at : at + size], labels.index(lang)))
            at += size
    if not parts:
        return LanguageModel([])
    rng.shuffle(parts)
    places: dict[str, int] = {}
    words = np.array([places.setdefault(w, len(places)) for part, _ in parts for w in part])
    truth = np.repeat([label for _, label in parts], [len(part) for part, _ in parts])
    vocabulary = [np.array(features(w)) for w in places]
    length, width = 64, 64
    moved = [np.full_like(model.weights, 1e-3), np.full_like(model.transitions, 1e-3)]
    for _ in range(steps):
        starts = rng.integers(0, max(1, len(words) - length), width)
        at = (starts + np.arange(length)[:, None]) % len(words)
        batch, target = words[at], np.eye(len(labels))[truth[at]]
        found = [vocabulary[w] for w in batch.ravel()]
        sizes = np.array([len(f) for f in found])
        flat = np.concatenate(found)
        scores = np.add.reduceat(model.weights[flat], np.cumsum([0, *sizes[:-1]]), axis=0).reshape(length, width, -1)
        probable, expected = marginals(scores, np.full(width, length), np.exp(model.transitions))
        error = np.repeat((target - probable).reshape(-1, len(labels)), sizes, axis=0)
        slope = np.stack([np.bincount(flat, error[:, k], FEATURES) for k in range(len(labels))], axis=1) / width
        seen = np.einsum("tbi,tbj->ij", target[:-1], target[1:])
        slopes = [slope - 1e-4 * model.weights, (seen - expected) / width - 1e-3 * model.transitions]
        for value, total, s in zip((model.weights, model.transitions), moved, slopes):
            total += s * s
            value += 0.2 * s / np.sqrt(total)
    return model


def fit(labelled: DataFrame, language_texts: int = 750) -> LanguageModel:
    """A model of the values of `lang`, from at most `language_texts` different
    texts of each, picked by a hash: neither copies nor common languages crowd out the rest."""
    rows = labelled.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("hash"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    picked = rows.select("lang", "hash").distinct().withColumn("place", place).where(F.col("place") <= language_texts)
    sample = rows.join(F.broadcast(picked.drop("place")), ["lang", "hash"]).groupBy("hash", "lang").agg(F.min("text").alias("text"))
    return train([(r.text, r.lang) for r in sample.orderBy("hash", "lang").collect()])


def predicted(text: Column, model: LanguageModel) -> Column:
    """Struct (lang_pred, score) of a text column; `und` and 0 for null texts and those without a letter."""

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [x for part in slices(texts) for x in model.predict(part)]
        return pa.StructArray.from_arrays(
            [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())],
            ["lang_pred", "score"],
        )

    return predict(text)


def held_out(part: int, of: int) -> Column:
    """Whether a document is kept from training: the CRC-32 of its doc_id as text leaves remainder `part`."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of == part, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that a third of them is kept from."""
    docs = spark.read.parquet(table_path(root, "documents"))
    model = fit(docs.where(~held_out(1, 3)))
    docs = docs.select("doc_id", held_out(1, 3).alias("held_out"), "text")
    return docs.select("doc_id", "held_out", F.inline(F.array(predicted(F.col("text"), model))))
