"""Removal of phrases that an earlier document has already.

Hashes of windows of words, compared over the whole corpus, say which words of
each document an earlier one has. The documents then come in groups; a group's
recurring passages are compiled into an Aho-Corasick automaton of bounded size,
which marks them in the texts of the same group.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.repeats import covered_runs, repeated_spans, with_spans
from rillflow.sources.tables import table_path

KEY = ["doc_id", "text_hash"]

#: Characters of passages in one automaton.
SHARD = 500_000


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: what lies between ASCII white space."""
    return (text or "").encode().split()


def word_tokens(text: str | None) -> np.ndarray:
    """A 64-bit number for each word."""
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words_of(text))), np.uint64)


def passages(words: list[str], spans: list[dict] | None, length: int) -> Iterator[str]:
    """Recurring windows of `length` words that together cover all words of `spans`.

    Every window within one span recurs. One that begins in a span and ends in
    the next may not, so the places where windows start are joined, not the words.
    """
    starts = [{"first": s["first"], "end": s["end"] - length + 1} for s in spans or ()]
    for start, end in covered_runs(starts):
        for first in {*range(start, end, length), end - 1}:
            yield f" {' '.join(words[first : first + length])} "


def removed_words(group: list[tuple[int, list[str], list[dict] | None]], length: int) -> list[np.ndarray]:
    """For each document (doc_id, words, spans) of a group, a mask of the words to remove."""
    found: dict[str, int] = {}
    for doc_id, words, spans in group:
        for passage in passages(words, spans, length) if spans else ():
            found[passage] = min(doc_id, found.get(passage, doc_id))
    automaton = ahocorasick.Automaton()
    for passage, doc_id in found.items():
        automaton.add_word(passage, doc_id)
    automaton.make_automaton()
    masks = []
    for doc_id, words, _ in group:
        mask = np.zeros(len(words), bool)
        if found and doc_id is not None and len(words) >= length:
            ends = np.cumsum([len(w) + 1 for w in words])  # where the blank after each word stands
            for end, known_from in automaton.iter(f" {' '.join(words)} "):
                # An earlier document than `known_from` has the passage.
                if known_from <= doc_id:
                    last = int(np.searchsorted(ends, end))
                    mask[last - length + 1 : last + 1] = True
        masks.append(mask)
    return masks


def cut_phrases(docs: DataFrame, length: int = 13) -> DataFrame:
    """Rows (doc_id, n_words, n_removed, kept): the words of each text that no
    window of `length` words covers whose words also start in a document with a
    smaller doc_id, joined by one blank.

    Null texts have no words. Rows with equal doc_ids are no earlier documents
    of each other; a row without doc_id keeps all its words.
    """

    @F.arrow_udf("struct<n_words:long,n_removed:long,kept:string>")
    def cut(ids: pa.Array, texts: pa.Array, spans: pa.Array) -> pa.Array:
        out: list[dict] = []
        group: list[tuple] = []

        def flush() -> None:
            for (_, words, _), mask in zip(group, removed_words(group, length)):
                kept = " ".join([w for w, gone in zip(words, mask.tolist()) if not gone])
                out.append({"n_words": len(words), "n_removed": int(mask.sum()), "kept": kept})
            group.clear()

        size = 0
        for doc_id, text, found in zip(ids, texts, spans):
            words, runs = b" ".join(words_of(text.as_py())).decode().split(" "), found.as_py()
            words = words if words != [""] else []
            group.append((doc_id.as_py(), words, runs))
            size += len(text.as_py()) if runs else 0
            if size > SHARD:
                flush()
                size = 0
        flush()
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))

    docs = docs.select("doc_id", "text", F.hash("text").alias("text_hash"))
    named = docs.where("doc_id is not null")
    spans = repeated_spans(named, word_tokens, length, max(1, 2 * length // 5), lambda n, earliest: earliest < F.col("doc_id"), KEY)
    return with_spans(docs, spans, KEY).select("doc_id", F.inline(F.array(cut("doc_id", "text", "spans"))))


def repeated_phrases_removed(spark: SparkSession, root: str) -> DataFrame:
    """Per document the words left once passages of 13 words that an earlier document has are removed."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return cut_phrases(docs, 13).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
