"""Removal of repeated byte strings, found by hashes in three passes.

Windows of `length` bytes are grouped by their anchor, the run of bytes in them
with the least hash, so that equal windows meet wherever they stand. Neighbours
with one anchor are then compared as a whole, and window by window only where
they differ. What is alone in its group leaves early; the groups that remain
are the repeated strings, but for collisions of hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.repeats import covered_runs, mixed, repeated_spans, with_spans
from rillflow.sources.tables import table_path

KEY = ["doc_id", "text_hash"]

_BYTES = mixed(np.arange(1, 257, dtype=np.uint64), np.arange(257, 513, dtype=np.uint64))


def byte_tokens(text: str | None) -> np.ndarray:
    """A 64-bit number for each UTF-8 byte."""
    return _BYTES[np.frombuffer((text or "").encode(), np.uint8)]


def repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """The doc_id and text of each row with `text_hash` and `spans`: an array of
    (first, end), whose union is all bytes covered by a string of `length`
    bytes that also starts elsewhere, in the same text or another.

    Null texts count as empty. A repeated row is a text of its own. `spans` is
    null where nothing recurs.
    """
    docs = docs.select("doc_id", "text", F.hash("text").alias("text_hash"))
    gram = max(1, length // 2)
    return with_spans(docs, repeated_spans(docs, byte_tokens, length, gram, lambda n, earliest: n > 1, KEY), KEY)


def without_spans(text: Column, spans: Column) -> Column:
    """Struct (n_bytes, n_removed, n_spans, kept): the UTF-8 bytes of a text outside its spans, with counts."""
    kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    @F.arrow_udf("struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, spans):
            raw, runs = (text.as_py() or "").encode(), covered_runs(found.as_py())
            ends = [0, *(end for _, end in runs)]
            kept = b"".join(raw[a:z] for a, z in zip(ends, [*(start for start, _ in runs), len(raw)]))
            out.append({"n_bytes": len(raw), "n_removed": len(raw) - len(kept), "n_spans": len(runs), "kept": kept})
        return pa.array(out, kind)

    return cut(text, spans)


def repeated_text_removed(spark: SparkSession, root: str) -> DataFrame:
    """Per document how many bytes lie in 400-byte strings that recur in the corpus, and a digest of the rest."""
    docs = spark.read.parquet(table_path(root, "documents"))
    cut = without_spans(F.col("text"), F.col("spans"))
    kept = repeated_bytes(docs, 400).select("doc_id", F.inline(F.array(cut)))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
