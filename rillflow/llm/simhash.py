"""Near-duplicate documents by SimHash fingerprints of their word shingles.

Texts that differ in little have fingerprints that differ in few bits. Two
fingerprints at most r bits apart both turn into some third value when at
most half of r bits are changed in each. So every fingerprint enters an index
under each value of the small Hamming ball around it, and all that meet under
a value are linked to the smallest one there. No value has more
fingerprints than a ball has members, so groups of any size, of exact or near
copies, need work in proportion to their size and never all pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.components import component_roots
from rillflow.session import checkpoint_root
from rillflow.sources.tables import table_path

#: Shingles whose bits are counted at once; bounds the memory for long texts.
BLOCK = 65_536


def text_fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash, as a signed integer; zero for a text without words."""
    words = (text or "").encode().lower().split()
    n = max(1, len(words) - shingle + 1) if words else 0
    ones = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        stop = min(n, start + BLOCK)
        runs = zip(*(words[start + i : stop + i] for i in range(shingle))) if len(words) >= shingle else [words]
        digests = b"".join([xxhash.xxh64_digest(b" ".join(run), 42) for run in runs])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """SimHash (bigint) over the XXH64 of each run of `shingle` words, of a
    text column. Words lie between ASCII white space; A-Z are lower-cased."""

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return prints(text)


def ball(radius: int) -> list[int]:
    """All 64-bit masks (signed) with at most `radius` bits set."""
    masks = (sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct values of column `fingerprint` at most `max_bits` bits apart.

    The index has dozens of entries for each fingerprint, which Spark's estimates leave out. So the
    fingerprints are dealt to all tasks first, and the index is never broadcast."""
    wide, narrow = ball((max_bits + 1) // 2), max_bits // 2
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = prints.select("fingerprint").repartition(tasks)
    entries = dealt.select("fingerprint", F.explode(F.lit(wide)).alias("mask")).select(
        F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"),
        F.col("fingerprint").alias("a"),
        (F.bit_count("mask") <= narrow).alias("near"),
    )
    met = entries.groupBy("value").agg(F.min(F.expr("if(near, a, null)")).alias("b"), F.count("*").alias("n"))
    met = met.where("n > 1 and b is not null").select("value", "b")
    pairs = entries.hint("merge").join(met, "value").where("a != b")
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Each row's doc_id, text_hash, fingerprint (bigint), root and component_id:
    the smallest fingerprint and the smallest doc_id that links of at most
    `max_bits` differing bits reach. `text_hash` tells rows that share a doc_id
    apart, `root` groups that share a component_id.

    Null, empty and blank texts have no words and form one group (fingerprint
    zero). Repeated rows are returned as often as they come; a null doc_id
    belongs to its text's group and is its id only if the group has no other.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text"), shingle).alias("fingerprint")
    ).checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = component_roots(linked_fingerprints(first, max_bits)).withColumnRenamed("node", "fingerprint")
    member = first.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    ids = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(member.join(ids, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash over 3-word shingles and the group it
    forms with all documents reachable over fingerprints 2 or fewer bits apart."""
    docs = spark.read.parquet(table_path(root, "documents"))
    groups = near_duplicate_groups(docs, shingle=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
