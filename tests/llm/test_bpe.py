"""Token ids equal those of the tokenizers library, and decoding gives the text back."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rillflow.llm import bpe
from tests.llm.rows import documents, texts, write

ODD = ["a<|endoftext|>b  <|endoftext|>", "it's  we'll'", " " * 300 + "x", "a \n b ", "\r\n\r\n", " lead", "ß" * 700]


def test_digests_match_the_tokenizers_library(spark, tmp_path):
    values = texts() + ODD
    library = Tokenizer.from_file(bpe.tokenizer_path())
    rows = bpe.token_digests(spark, write(spark, values, tmp_path)).collect()
    assert len(rows) == len(values)
    for row in rows:
        ids = library.encode(values[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha256(",".join(map(str, ids)).encode()).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row.decoded_sha256 == sha256(decoded.encode()).hexdigest()


def test_columns_round_trip(spark):
    path = bpe.tokenizer_path()
    docs = documents(spark, texts()).withColumn("ids", bpe.encode(F.col("text"), path))
    back = docs.select("text", bpe.decode(F.col("ids"), path).alias("back")).collect()
    assert all(r.back == (r.text or "") for r in back)


def test_full_cache_changes_nothing(monkeypatch):
    encoder = bpe.BytePairs(bpe.tokenizer_path())
    expected = [x.tolist() for x in encoder.encode_all(texts())]
    monkeypatch.setattr(bpe, "CACHED_CHUNKS", 10)
    monkeypatch.setattr(bpe, "GROUP_CHUNKS", 50)
    small = bpe.BytePairs(bpe.tokenizer_path())
    assert [x.tolist() for x in small.encode_all(texts())] == expected


def test_empty_table(spark, tmp_path):
    assert bpe.token_digests(spark, write(spark, [], tmp_path)).count() == 0
