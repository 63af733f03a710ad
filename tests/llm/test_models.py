"""Held-out accuracy of the learned models, and odd input."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillflow.llm import language, quality
from tests.conftest import data_dir
from tests.llm.rows import documents, texts


def test_language_of_held_out_documents(spark):
    root = data_dir("sf0.01")
    found = language.document_languages(spark, root)
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").where("held_out and lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows) > 0
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_texts(spark):
    model = language.train([("the cat and the dog", "en"), ("le chat et le chien", "fr")] * 5, steps=20)
    rows = documents(spark, texts()).select("text", F.inline(F.array(language.predicted(F.col("text"), model)))).collect()
    for row in rows:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
    assert language.fit(documents(spark, texts())).predict(["words", None]) == [("und", 0.0)] * 2


def test_rare_language_is_learned_beside_a_common_one_and_copies(spark):
    common = spark.range(30_000).select(F.concat(F.lit("the cat and the dog "), "id").alias("text"), F.lit("en").alias("lang"))
    copies = spark.range(5_000).select(F.lit("der Hund und die Katze").alias("text"), F.lit("de").alias("lang"))
    rare = spark.createDataFrame([("le chat et le chien", "fr"), ("un chien sans chat", "fr")], "text string, lang string")
    model = language.fit(common.union(copies).union(rare))
    assert [lang for lang, _ in model.predict(["the dog", "die Katze", "le chien"])] == ["en", "de", "fr"]


def test_code_switched_text_is_labelled_in_part():
    english, french = "the cat and the dog went home", "le chat et le chien sont partis"
    model = language.train([(english, "en"), (french, "fr")] * 30, steps=60)
    (mixed, share), (pure, sure) = model.predict([f"{english} {english} {french}", english])
    assert (mixed, pure) == ("en", "en") and 0.5 < share < 0.8 < sure


def test_marginals_sum_over_all_labellings():
    rng = np.random.default_rng(3)
    scores, moves = rng.normal(size=(4, 2, 3)), np.exp(rng.normal(size=(3, 3)))
    lengths = np.array([4, 2])
    found, _ = language.marginals(scores, lengths, moves)
    for text, length in enumerate(lengths):
        total = np.zeros((length, 3))
        for path in itertools.product(range(3), repeat=int(length)):
            weight = np.exp(sum(scores[t, text, s] for t, s in enumerate(path)))
            weight *= np.prod([moves[a, b] for a, b in zip(path, path[1:])])
            for t, s in enumerate(path):
                total[t, s] += weight
        assert np.allclose(found[:length, text], total / total.sum(axis=1, keepdims=True))


def test_quality_of_held_out_documents(spark):
    root = data_dir("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    rows = quality.document_quality(spark, root).join(labels, "doc_id").where("held_out").collect()
    for label in (0, 1):
        own = [r.predicted == label for r in rows if r.quality == label]
        assert sum(own) >= 0.9 * len(own) > 0


def test_quality_of_odd_texts_and_without_labels(spark):
    docs = documents(spark, texts())
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    for model in (quality.fit(docs, labels, "quality"), quality.fit(docs, labels.where("false"), "quality")):
        scores = [r[0] for r in docs.select(quality.scored(F.col("text"), model)).collect()]
        assert len(scores) == len(texts()) and all(0 <= s <= 1 for s in scores)


@pytest.mark.parametrize("rows", [1, 50])
def test_additive_model_learns_an_interaction(rows):
    rng = np.random.default_rng(0)
    x = rng.random((40 * rows, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.AdditiveModel(x, y, bins=8)
    assert ((model.score(x) > 0.5) == y).mean() > 0.9
