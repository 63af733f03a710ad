"""The corpus pipeline over a small table with a case for every stage. Credentials are made up."""

from __future__ import annotations

import pyarrow as pa

import corpus_pipeline
from rillflow.llm import bpe
from tests.llm.rows import texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_decision_takes_effect(spark, tmp_path):
    plain = [t for t in texts() if t and len(t.split()) > 30][:6]
    item = " ".join(f"item{i}" for i in range(20))
    values = [
        *plain, plain[0], None, "", "123 !?", f"{item} and a little more text", "my password = hunter2hunter2 stays here", "é"
    ]
    rows = [(i, t, "xx", "s", len(t or "")) for i, t in enumerate(values)] + [(11, values[11], "xx", "s", 1)]
    spark.createDataFrame(rows, SCHEMA).repartition(2).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(kept) == [*range(len(set(plain))), 11, 12]
    text = lambda row: bpe.decoded(pa.array([row.token_ids], pa.list_(pa.int32())), bpe.tokenizer_path())[0].as_py()
    assert text(kept[11]) == "my [SECRET] stays here"
    assert text(kept[1]) == plain[1]


def test_groups_that_share_an_id_or_have_none_keep_one_document_each(spark, tmp_path):
    first, second, third, fourth = [t for t in texts() if t and len(t.split()) > 30][:4]
    values = [(None, first), (None, first), (None, second), (7, third), (7, fourth), (8, fourth)]
    docs = spark.createDataFrame([(i, t, "xx", "s", len(t)) for i, t in values], SCHEMA)
    kept = corpus_pipeline.without_near_copies(spark, docs, str(tmp_path)).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(None, first), (None, second), (7, third), (7, fourth)}
    assert len(kept) == 4


def test_unlabelled_corpus_keeps_every_text_with_a_letter(spark, tmp_path):
    values = ["plain words", "é", "日本語", "7 a", None, "", "123 !?"]
    docs = spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in enumerate(values)], SCHEMA)
    kept = corpus_pipeline.known_language(spark, docs, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in kept) == [0, 1, 2, 3]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
