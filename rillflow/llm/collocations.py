"""Phrases of two to four words that recur and whose words belong together.

Every n-gram of a text gets a Rabin-Karp fingerprint: prefix sums of a polynomial,
first over bytes and then over words, give the hash of any run by one subtraction,
for a whole block of texts at once in numpy. Shuffles add up fingerprints, not
texts, in two rounds: words and pairs, then runs of three frequent words, as a
phrase is never more frequent than its parts. What is frequent is kept as a bit
map of fixed size. It lets some rare phrases through and drops no frequent one.
Runs of four words need no round of their own: few are rare whose parts of three
words are both frequent.

Last, what passes the bit map keeps a pointer to one occurrence in its block of
texts. All others of equal fingerprint are compared with it word by word, the
phrase is read there, and blocks are added up by phrase: collisions of
fingerprints can cost time, but change no count.

Null texts are empty, a null language is `und`, repeated rows count again, and an
empty table gives no phrases.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.llm.stored import stored
from rillflow.sources.tables import table_path

LONGEST = 4
UNKNOWN = "und"

#: Odd numbers, so that they have inverses modulo 2^64: the points of the polynomials over bytes and over words.
BYTE_POINT, WORD_POINT = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
#: Bits of a fingerprint that are dropped: 48 are enough for trillions of phrases, and shuffles are smaller.
UNSENT = np.uint64(16)
#: Bytes of text in one block, and bytes hashed at once. They bound memory only.
BLOCK, PART = 4_000_000, 1_000_000

#: What a byte is: part of a word (0), a blank between words (1), or the end of a piece (2).
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = 1
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = 2


@lru_cache(maxsize=8)
def powers(point: int, n: int) -> np.ndarray:
    """The first n powers of a number modulo 2^64."""
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, point % (1 << 64), np.uint64)]), dtype=np.uint64)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, point: int) -> np.ndarray:
    """The polynomial of each run values[start:end], the same wherever the run stands."""
    size = 1 << max(20, len(values).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(point, size)[: len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * powers(pow(point, -1, 1 << 64), size)[starts]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes with all bits depending on all others."""
    for shift, factor in ((np.uint64(32), np.uint64(0xD6E8FEB86659FD93)), (np.uint64(29), np.uint64(0x94D049BB133111EB))):
        hashes = (hashes ^ (hashes >> shift)) * factor
    return hashes ^ (hashes >> np.uint64(32))


class Block:
    """The words of some texts of one language: where they stand, their pieces and their hashes."""

    def __init__(self, lang: str, texts: list[bytes]):
        self.lang = lang
        self.text = b"\n".join(texts).lower()  # of bytes: A to Z only
        parts, at, self.breaks = [], 0, 0
        while at < len(self.text):
            # A part ends where a word does.
            end = at + PART
            while end < len(self.text) and KINDS[self.text[end]] == 0:
                end += 1
            parts.append(self._words(at, min(end, len(self.text))))
            at = end
        columns = zip(*parts or [[np.empty(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64)]])
        self.starts, self.ends, self.pieces, self.hashes = map(np.concatenate, columns)

    def _words(self, at: int, end: int) -> tuple[np.ndarray, ...]:
        raw = np.frombuffer(self.text, np.uint8, end - at, at)
        kinds = KINDS[raw]
        inside = np.concatenate([[False], kinds == 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        pieces = self.breaks + np.cumsum(kinds == 2)
        self.breaks = int(pieces[-1])
        hashes = run_hashes(raw.astype(np.uint64) + np.uint64(1), starts, ends, BYTE_POINT)
        return starts + at, ends + at, pieces[starts], mixed(hashes + (ends - starts).astype(np.uint64))

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word of every run of n words within a piece, and the runs' fingerprints."""
        firsts = np.arange(max(0, len(self.starts) - n + 1))
        firsts = firsts[self.pieces[firsts] == self.pieces[firsts + n - 1]]
        salt = np.frombuffer(self.lang.encode() + bytes([n]), np.uint8).astype(np.uint64)
        language = run_hashes(salt + np.uint64(1), np.zeros(1, np.int64), np.full(1, len(salt)), BYTE_POINT)
        return firsts, mixed(run_hashes(self.hashes, firsts, firsts + n, WORD_POINT) + mixed(language)) >> UNSENT

    @cached_property
    def words(self) -> np.ndarray:
        """By word, where in the block the same word stands first; equal hashes are checked against the text."""
        _, first, group = np.unique(self.hashes, return_index=True, return_inverse=True)
        first = first[group]
        raw, lengths = np.frombuffer(self.text, np.uint8), self.ends - self.starts
        if (lengths == lengths[first]).all():
            # Every byte of every word, and how far it is from the same byte of the first such word.
            at = np.flatnonzero(KINDS[raw] == 0)
            if (raw[at] == raw[at - np.repeat(self.starts - self.starts[first], lengths)]).all():
                return first
        seen: dict[bytes, int] = {}
        return np.array([seen.setdefault(self.text[s:e], i) for i, (s, e) in enumerate(zip(self.starts, self.ends))])

    @cached_property
    def spaced(self) -> np.ndarray:
        """Whether just one space stands after each word but the last."""
        raw = np.frombuffer(self.text, np.uint8)
        return (self.starts[1:] - self.ends[:-1] == 1) & (raw[self.ends[:-1]] == ord(" "))

    def phrases(self, firsts: np.ndarray, n: int) -> list[bytes]:
        """The n words from each of `firsts` on, joined by single spaces."""
        found = [self.text[s:e] for s, e in zip(self.starts[firsts].tolist(), self.ends[firsts + n - 1].tolist())]
        plain = np.logical_and.reduce([np.ones(len(firsts), bool), *(self.spaced[firsts + i] for i in range(n - 1))])
        for i in np.flatnonzero(~plain).tolist():
            found[i] = b" ".join(found[i].split())
        return found

    def counted(self, firsts: np.ndarray, prints: np.ndarray, n: int) -> tuple[list[bytes], list[int]]:
        """The different phrases of n words that begin at `firsts`, and how often each does.

        One occurrence stands for each fingerprint once all others prove to have the same words."""
        _, pointer, group, times = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
        pointer = firsts[pointer]
        if all((self.words[firsts + i] == self.words[pointer[group] + i]).all() for i in range(n)):
            return self.phrases(pointer, n), times.tolist()
        each = Counter(self.phrases(firsts, n))
        return list(each), list(each.values())


def blocks(batches: Iterator[pa.RecordBatch], size: int = BLOCK) -> Iterator[Block]:
    """Texts gathered by language, about `size` bytes at a time."""
    held: dict[str, list[bytes]] = {}
    taken = 0
    for batch in batches:
        langs, texts = batch.columns
        for lang, text in zip(langs, texts.cast(pa.binary())):
            if text.is_valid:
                held.setdefault(lang.as_py(), []).append(text.as_py())
                taken += len(held[lang.as_py()][-1]) + 1
            if taken > size:
                yield from (Block(*item) for item in held.items())
                held, taken = {}, 0
    yield from (Block(*item) for item in held.items())


def has(frequent: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Which fingerprints are in a bit map: all that were put in, and few others while it is sparse."""
    slots = (prints & np.uint64(8 * len(frequent) - 1)).astype(np.int64)
    return (frequent[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def frequent_prints(
    docs: DataFrame, chosen: Callable[[Block], Iterator[np.ndarray]], least: int, bits: int
) -> np.ndarray:
    """A bit map of 2**bits bits with the fingerprints that `chosen` gives for blocks of texts at least `least` times in all."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            for prints in chosen(block):
                found, times = np.unique(prints, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["print", "times"])

    counted = docs.mapInArrow(counts, "print long, times long").groupBy("print").agg(F.sum("times").alias("times"))
    slot = F.col("print").bitwiseAND((1 << bits) - 1)
    bucket = 1 << 15  # the bits of one map that Spark builds
    maps = counted.where(F.col("times") >= least).groupBy(F.floor(slot / bucket).alias("bucket")).agg(
        F.bitmap_construct_agg(slot % bucket).alias("map")
    )
    out = np.zeros((1 << bits) // 8, np.uint8)
    for row in maps.toLocalIterator():
        out[row.bucket * bucket // 8 :][: len(row.map)] = np.frombuffer(row.map, np.uint8)
    return out


def phrase_counts(documents: DataFrame, least: int = 30, bits: int = 26) -> DataFrame:
    """All runs of one to four words that occur at least `least` times in a language: lang,
    phrase, words (their number) and times; and, with words = 0, the number of all words.

    The bit map of 2**bits bits is the only thing sent to every task (8 MB). For
    corpora with over some ten million frequent phrases, more bits save time.
    """
    lang, text = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)), F.col("text").cast("string")
    docs = documents.select(lang.alias("lang"), text.alias("text"))
    spark = documents.sparkSession

    def short(block: Block) -> Iterator[np.ndarray]:
        return (block.grams(n)[1] for n in (1, 2))

    pairs = frequent_prints(docs, short, least, bits)
    known = spark.sparkContext.broadcast(pairs)
    longer = frequent_prints(docs, lambda block: (prints for _, _, prints in promising(block, known.value)), least, bits)
    passing = spark.sparkContext.broadcast(pairs | longer)

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("lang", pa.string()), ("phrase", pa.binary()), ("words", pa.int32()), ("times", pa.int64())])
        for block in blocks(batches):
            found, words, times = [b""], [0], [len(block.starts)]
            for n, firsts, prints in likely(block, passing.value):
                different, each = block.counted(firsts, prints, n)
                found += different
                words += [n] * len(different)
                times += each
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(([block.lang] * len(found), found, words, times), schema.types)], schema=schema)

    counted = docs.mapInArrow(phrases, "lang string, phrase binary, words int, times long")
    counted = counted.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "words").agg(F.sum("times").alias("times"))
    return counted.where((F.col("times") >= least) | (F.col("words") == 0))


def promising(block: Block, frequent: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of three words and more, but for the longest, all of whose pairs are frequent: their length, first words and fingerprints."""
    firsts, prints = block.grams(2)
    pairs = np.zeros(len(block.starts), bool)
    pairs[firsts] = has(frequent, prints)
    for n in range(3, LONGEST):
        firsts, prints = block.grams(n)
        good = np.logical_and.reduce([pairs[firsts + i] for i in range(n - 1)])
        yield n, firsts[good], prints[good]


def likely(block: Block, frequent: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """All runs that may be frequent, in the form of `promising`: those in the bit map, and the longest whose two parts of a word less are."""
    parts = np.ones(len(block.starts), bool)
    for n in range(1, LONGEST + 1):
        firsts, prints = block.grams(n)
        good = parts[firsts] & parts[firsts + min(n - 1, 1)]
        firsts, prints = firsts[good], prints[good]
        if n < LONGEST:
            passed = has(frequent, prints)
            firsts, prints = firsts[passed], prints[passed]
        yield n, firsts, prints
        parts = np.zeros(len(block.starts), bool)
        parts[firsts] = True


def part(phrase: Column, first: Column, n: Column) -> Column:
    """Some words of a phrase, counted from 1."""
    return F.array_join(F.slice(F.split(phrase, " "), first, n), " ")


def collocations(documents: DataFrame, least: int = 30, top: int = 2000, inside: int = 80, bits: int = 26) -> DataFrame:
    """Per language the `top` phrases of two to four words whose parts occur mostly together.

    A phrase with a occurrences is cut into two parts with l and r occurrences where
    2,000,000 * a / (l + r) is least; that is its score. Phrases that are part of a longer one
    in at least `inside` percent of their occurrences are left out, whether or not that one stays.
    """
    counts = stored(phrase_counts(documents, least, bits), "phrases")
    phrases = counts.where("words > 0")
    long = phrases.where("words > 1").withColumnRenamed("times", "a")

    cuts = long.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("*", part(F.col("phrase"), F.lit(1), F.col("k")).alias("left"), part(F.col("phrase"), F.col("k") + 1, F.col("words")).alias("right"))
    side = lambda name, times: phrases.select("lang", F.col("phrase").alias(name), F.col("times").alias(times))
    cuts = cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"])
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = cuts.withColumn("score", F.expr("cast(a as decimal(19,0)) * 2000000 div (cast(l as decimal(19,0)) + r)"))
    scored = cuts.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # All runs of two words and more inside longer phrases, with the most frequent of these.
    runs = F.expr("""flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), i -> struct(i, n))))""")
    around = long.where("words > 2").select("lang", "phrase", "a", F.explode(runs).alias("run"))
    around = around.groupBy("lang", part(F.col("phrase"), F.col("run.i"), F.col("run.n")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left")
    kept = kept.where(F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * inside))

    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = kept.withColumn("rank", place).where(F.col("rank") <= top)
    words = counts.where("words = 0").select("lang", F.col("times").alias("n"))
    return best.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score")
    )


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The first 2,000 collocations of each language in the documents of a folder."""
    return collocations(spark.read.parquet(table_path(root, "documents")))
