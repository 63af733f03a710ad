"""Benchmark items that occur in training documents, by a prefix-filtered set join.

Items are cut into windows of their words. A text can only contain a window if
it contains the window's rarest word, so only that word is looked up, at its
place in the window; the length of the text bounds where the window can lie,
and the whole window is compared last. All of it is built from DataFrame and
SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.session import checkpoint_root
from rillflow.sources.tables import table_path

#: What stands between words, before A-Z are lower-cased.
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Rare words are looked up by hash in a table of at most so many rows, which is
#: therefore small enough to broadcast whatever the size of the benchmark.
SLOTS = 1 << 18


def words(text: Column) -> Column:
    """The words of a text, in their own case."""
    return F.array_remove(F.split(text, BREAK), "")


def lowered(text: Column) -> Column:
    """A text with A-Z, and no other letters, in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def slot(word: Column) -> Column:
    return F.pmod(F.xxhash64(F.lower(word)), F.lit(SLOTS))


def item_windows(items: DataFrame, length: int) -> DataFrame:
    """Rows (item_id, window): all runs of `length` words of each item, or all its words if it has fewer."""
    items = items.select("item_id", words(lowered(F.col("text"))).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    items = items.select("item_id", "words", F.explode(starts).alias("start"))
    return items.select("item_id", F.array_join(F.slice("words", F.col("start"), length), " ").alias("window")).distinct()


def rarest_words(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Rows (slot, places): for each slot that a window's rarest word falls into,
    the distinct (offset, size) of that word in its window and of the window."""
    counts = docs.select(F.explode(words(F.col("text"))).alias("word")).groupBy(F.lower("word").alias("word")).count()
    parts = F.split("window", " ")
    placed = windows.select("window", F.size(parts).alias("size"), F.posexplode(parts).alias("offset", "part"))
    placed = placed.withColumn("word", F.lower("part")).join(counts, "word", "left")
    rank = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "offset", "size")
    rarest = placed.groupBy("window").agg(F.min(rank).alias("rarest"))
    places = F.collect_set(F.struct("rarest.offset", "rarest.size")).alias("places")
    return rarest.groupBy(slot(F.col("rarest.word")).alias("slot")).agg(places)


def item_hits(docs: DataFrame, items: DataFrame, length: int = 13) -> DataFrame:
    """Per row of `docs` that contains windows of `items`: its doc_id, the
    `text_hash` that tells rows of one doc_id apart, `spans`, an array of the
    (start, end) of the found windows in words, and `items`, their item_ids as text."""
    checkpoint_root(docs.sparkSession)
    owned = item_windows(items, length).checkpoint()
    rules = rarest_words(docs, owned.select("window").distinct())
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    placed = texts.select("doc_id", "text_hash", F.posexplode(words(F.col("text"))).alias("at", "word"))
    # Broadcast: SLOTS bounds the rows, and the window length what each one holds.
    near = placed.withColumn("slot", slot(F.col("word"))).join(F.broadcast(rules), "slot")
    near = near.select("doc_id", "text_hash", "at", F.inline("places")).where("at >= offset")
    near = near.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.collect_set(F.struct((F.col("at") - F.col("offset")).alias("start"), "size")).alias("places")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    near = texts.join(near, same).select("doc_id", "text_hash", words(F.col("text")).alias("words"), "places")
    fitting = F.filter("places", lambda p: p["start"] + p["size"] <= F.size("words"))
    windows = F.transform(
        fitting,
        lambda p: F.struct(
            p["start"].alias("start"),
            (p["start"] + p["size"]).alias("end"),
            lowered(F.array_join(F.slice("words", p["start"] + 1, p["size"]), " ")).alias("window"),
        ),
    )
    near = near.select("doc_id", "text_hash", F.inline(windows))
    return near.join(owned, "window").groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"), F.collect_set(F.col("item_id").cast("string")).alias("items")
    )


def covered(spans: Column) -> Column:
    """How many places an array of overlapping (start, end) covers."""
    return F.reduce(
        F.array_sort(spans),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda s, x: F.struct(
            F.greatest(s["end"], x["end"]).alias("end"),
            (s["n"] + F.greatest(x["end"] - F.greatest(s["end"], x["start"]), F.lit(0))).alias("n"),
        ),
        lambda s: s["n"],
    )


def contamination(docs: DataFrame, items: DataFrame, length: int = 13, share: int = 20) -> DataFrame:
    """Per row of `docs`: doc_id, text_hash, n_words, n_hit (words inside any
    occurrence of a window), n_items, items (sorted) and contaminated: hit words
    are at least one in `share`.

    Null, empty and wordless texts and items have no windows. Repeated rows are
    judged alike; an item_id that is null counts for words but is not listed.
    """
    hits = item_hits(docs, items, length)
    size = F.size(words(F.coalesce("text", F.lit("")))).cast("long")
    sizes = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), size.alias("n_words"))
    same = sizes.doc_id.eqNullSafe(hits.doc_id) & (sizes.text_hash == hits.text_hash)
    found = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce(covered(F.col("spans")), F.lit(0).cast("long"))
    judged = sizes.join(hits, same, "left").select(
        sizes.doc_id, sizes.text_hash, "n_words", n_hit.alias("n_hit"),
        F.size(found).cast("long").alias("n_items"), F.sort_array(found).alias("items"),
    )
    return judged.withColumn("contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words")))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document how many of its words lie in 13-word windows of benchmark items, and of which items."""
    docs, items = (spark.read.parquet(table_path(root, name)) for name in ("documents", "benchmark"))
    return contamination(docs, items).select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated"
    )
