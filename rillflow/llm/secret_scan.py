"""Secrets in texts: known shapes and strings of high entropy.

Three patterns find assigned passwords and tokens, access keys and long hex
strings. Other long runs of key characters are candidates: a window slides over
each, the Shannon entropy of its characters is kept up by counting what enters
and leaves, and a candidate whose highest entropy reaches the limit of its
character class is reported, unless an allow-listed shape explains it. All of
it is built from SQL functions, and the time it takes grows with the text's
length, however many secrets there are and however long they are.

Null texts count as empty ones. Spans are in code points, end exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.sources.tables import table_path

#: (kind, pattern, group whose length counts, least length), in report order.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16),
)

WINDOW = 20
KEY_CHARACTER = r"[A-Za-z0-9+/_=-]"
CANDIDATE = rf"(?<!{KEY_CHARACTER}){KEY_CHARACTER}{{{WINDOW},}}"

#: Character classes of candidates, most special first: alphabet (a pattern) and
#: the least entropy, in bits a character, of a window that gives one away.
CLASSES = (("[0-9a-f]+|[0-9A-F]+", 3.0), ("[A-Za-z0-9]+", 3.7), (f"{KEY_CHARACTER}+", 3.9))

#: Shapes that look random and are no secrets: letters only (words, names),
#: digits only, UUIDs, and paths or names of several words. Hex strings have a
#: pattern of their own.
ALLOWED = (
    "[A-Za-z]+|[0-9]+",
    "[0-9a-f]{16,}",
    "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    "[A-Za-z]*[/_=-][A-Za-z/_=-]*[0-9]{0,4}",
)

NO_SPANS = "cast(array() as array<struct<start:int,order:int,end:int,kind:string,found:string>>)"

#: Values in one block of a running fold, and characters in one block of a text that is cut up.
BLOCK = 500


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is worked out once, also where lambda functions inside use it again."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """All states of a fold over an array, from the first value's on.

    An array is copied to grow, so states are gathered in blocks, and then the blocks."""
    last = lambda states: F.element_at(states, -1)
    add = lambda states, value: F.concat(states, F.array(step(last(states), value)))
    # Each block begins with the last state of the one before.
    fold = lambda done, at: F.concat(done, F.array(F.reduce(F.slice(values, at, F.lit(BLOCK)), F.array(last(last(done))), add)))
    blocks = F.reduce(F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK)), F.array(F.array(start)), fold)
    return F.flatten(F.transform(blocks, lambda states: F.slice(states, F.lit(2), F.greatest(F.size(states) - 1, F.lit(0)))))


def spans(text: Column, kind: str, order: int, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Array of (start, order, end, kind, found) for the pattern's matches whose
    `group` has at least `least` characters; matches are leftmost and do not overlap."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    # The text between matches has one piece more than there are matches.
    gaps = F.slice(F.transform(F.split(text, pattern, -1), F.length), F.lit(1), F.size(found))
    matches = F.arrays_zip(found.alias("found"), F.transform(counted, F.length).alias("size"), gaps.alias("gap"))

    def placed(matches: Column) -> Column:
        ends = running(matches, F.lit(0), lambda end, m: end + m["gap"] + F.length(m["found"]))
        span = lambda m, end: F.struct(
            (end - F.length(m["found"])).alias("start"), F.lit(order).alias("order"), end.alias("end"),
            F.lit(kind).alias("kind"), m["found"].alias("found"), m["size"].alias("size"),
        )
        kept = F.filter(F.zip_with(matches, ends, span), lambda s: s["size"] >= least)
        return F.transform(kept, lambda s: F.struct(*(s[c].alias(c) for c in ("start", "order", "end", "kind", "found"))))

    return F.when(text.rlike(pattern), bound(matches, placed)).otherwise(F.expr(NO_SPANS))


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits a character, of any `window` characters in a row.

    The state holds the window and the sum of c * log2(c) over the counts c of its
    characters; each step changes the sum by the counts of the character that enters
    and the one that leaves. A shorter value is one window.
    """
    weight = lambda n: n * math.log2(n) if n else 0.0
    gains = F.array(*(F.lit(weight(n + 1) - weight(n)) for n in range(window + 1)))
    count = lambda text, char: F.length(text) - F.length(F.replace(text, char, F.lit("")))
    gain = lambda text, char: F.get(gains, count(text, char))
    state = lambda text, total, least: F.struct(text.alias("text"), total.alias("total"), least.alias("least"))

    def enter(s: Column, char: Column) -> Column:
        return state(F.concat(s["text"], char), s["total"] + gain(s["text"], char), F.lit(0.0))

    def move(s: Column, char: Column) -> Column:
        rest = F.substring(s["text"], 2, window)
        return state(F.concat(rest, char), s["total"] - gain(rest, F.substring(s["text"], 1, 1)) + gain(rest, char), F.least(s["least"], s["total"]))

    def most(chars: Column) -> Column:
        first = F.reduce(F.slice(chars, 1, window), state(F.lit(""), F.lit(0.0), F.lit(0.0)), enter, lambda s: state(s["text"], s["total"], s["total"]))
        size = F.least(F.size(chars), F.lit(window))
        rest = F.slice(chars, F.lit(window + 1), F.greatest(F.size(chars) - window, F.lit(0)))
        return F.reduce(rest, first, move, lambda s: F.log2(size) - F.least(s["least"], s["total"]) / size)

    return bound(F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0)), most)


def high_entropy(value: Column) -> Column:
    """Whether a candidate string looks random for its character class and no allow-listed shape explains it."""
    least = F.lit(None).cast("double")
    for alphabet, bits in reversed(CLASSES):
        least = F.when(value.rlike(f"^({alphabet})$"), bits).otherwise(least)
    allowed = F.lit(False)
    for shape in ALLOWED:
        allowed = allowed | value.rlike(f"^({shape})$")
    return ~allowed & (window_entropy(value) >= least)


def secret_spans(text: Column) -> Column:
    """All secrets of a text column, by start and kind: array of (start, order, end, kind, found)."""
    text = F.coalesce(text, F.lit(""))
    known = [spans(text, kind, i, pattern, group, least) for i, (kind, pattern, group, least) in enumerate(PATTERNS)]
    random = F.filter(spans(text, "entropy", len(PATTERNS), CANDIDATE, 0, WINDOW), lambda s: high_entropy(s["found"]))
    return F.array_sort(F.concat(*known, random))


def redacted(text: Column, mark: str = "[SECRET]") -> Column:
    """The text with `mark` in place of each secret; overlapping ones are one. Null stays null."""

    def piece(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK).cast("int")
        near = F.array_join(F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1), "")
        return F.substring(near, start - first * BLOCK + 1, end - start)

    def cut(found: Column) -> Column:
        ends = running(found, F.lit(0), lambda end, s: F.greatest(end, s["end"]))
        before = F.concat(F.array(F.lit(0)), F.slice(ends, F.lit(1), F.size(ends) - 1))
        gaps = F.filter(F.zip_with(found, before, lambda s, at: F.struct(at.alias("at"), s["start"].alias("to"))), lambda g: g["at"] <= g["to"])
        whole = lambda blocks: F.concat(
            F.array_join(F.transform(gaps, lambda g: F.concat(piece(blocks, g["at"], g["to"]), F.lit(mark))), ""),
            piece(blocks, F.element_at(ends, -1), F.length(text)),
        )
        return bound(F.regexp_extract_all(text, F.lit("(?s).{1,%d}" % BLOCK), F.lit(0)), whole)

    return F.when(text.isNotNull(), bound(secret_spans(text), lambda found: F.when(F.size(found) == 0, text).otherwise(cut(found))))


def find_secrets(docs: DataFrame) -> DataFrame:
    """The rows of `docs` with a column `secrets` (replaced if there is one): see secret_spans."""
    return docs.withColumn("secrets", secret_spans(F.col("text")))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document the number of secrets of each known shape, a digest of their places, and all spans found."""
    docs = spark.read.parquet(table_path(root, "documents"))
    found = find_secrets(docs).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    places = lambda kept: F.array_join(F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind, *_ in PATTERNS),
        F.sha2(places(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
    )
