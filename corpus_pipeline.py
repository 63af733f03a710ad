"""Raw documents to training tokens, in five stages.

Each stage takes what the one before it kept, as a written table: texts in no
known language go, one document of each group of near copies stays, documents
that contain benchmark items go, secrets are blotted out, and what is left is
tokenized. All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm import bpe, contamination, language, secret_scan, simhash
from rillflow.session import work_dir
from rillflow.sources.tables import table_path

#: Least share of a text's words that its language must have.
LANGUAGE_SHARE = 1 / 3


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with a language, also those that switch between two: null texts,
    texts without letters and those of which no language has a third go.

    The languages are learned from the documents' own labels. Where these teach
    none, as in an unlabelled corpus, every text with a letter stays."""
    model = language.fit(docs)
    if not model.labels:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = docs.withColumn("_language", language.predicted(F.col("text"), model))
    clear = (F.col("_language.lang_pred") != language.UNDETERMINED) & (F.col("_language.score") >= LANGUAGE_SHARE)
    return judged.where(clear).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest doc_id; one of several equal rows."""
    keyed = docs.select("*", F.xxhash64("text").alias("_hash"), F.coalesce("doc_id", F.lit(-(1 << 63))).alias("_id"))
    groups = simhash.near_duplicate_groups(docs, shingle=3, max_bits=2)
    # Rows that share a doc_id, or have none, may be in several groups; the text's hash tells them apart.
    first = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"))
    first = first.select(F.coalesce("first.doc_id", F.lit(-(1 << 63))).alias("_id"), F.col("first.text_hash").alias("_hash"))
    return keyed.join(first, ["_id", "_hash"], "left_semi").dropDuplicates(["_id", "_hash"]).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which less than a twentieth of the words lies in windows of benchmark items."""
    items = spark.read.parquet(table_path(root, "benchmark"))
    judged = contamination.contamination(docs, items).where("contaminated")
    found = judged.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return docs.join(found, same, "left_anti")


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a mark in place of each secret and n_chars to match."""
    clean = docs.withColumn("text", secret_scan.redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document's token ids, with their number and the decoded text's length as a check."""
    path = bpe.tokenizer_path()
    both = docs.select("doc_id", "lang", "source", bpe.round_trip(F.col("text"), path).alias("both"))
    both = both.select("doc_id", "lang", "source", F.col("both.ids").alias("token_ids"), F.length("both.text").cast("long").alias("n_chars"))
    return both.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), "n_chars")


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", without_near_copies),
    ("decontamination", without_benchmarks),
    ("secret_scan", without_secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the `documents` table in a folder; each is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
