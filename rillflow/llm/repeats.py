"""Runs of tokens that occur again elsewhere in a corpus, exactly and without all pairs.

A window is `length` tokens in a row. Each window is put under its anchor: the
run of `gram` tokens in it with the least hash. Equal windows have equal
anchors, so windows need comparing only where an anchor recurs, and the
neighbouring windows under one anchor form a stretch that is compared whole
first. Only stretches that recur in part are taken apart, into blocks of windows
and then, where a block's core recurs, into single ones.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.llm.stored import Steps

#: Tokens hashed at once; longer texts are handled in overlapping blocks of it.
BLOCK = 1 << 20

POSITION = np.uint64((1 << 24) - 1)
STRETCH = pa.struct([("gram", pa.int64()), ("stretch", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])
PIECE = pa.struct([("part", pa.int64()), ("core", pa.int64()), ("offset", pa.int64()), ("windows", pa.list_(pa.int64()))])


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of each pair of 64-bit numbers."""
    out = a * np.uint64(0x9E3779B97F4A7C15) + b
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    return out


def run_hashes(tokens: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """For each of the ascending lengths, the hashes of all runs of so many tokens."""
    out, size, runs = [], 1, tokens
    for length in lengths:
        while 2 * size <= length:
            runs, size = mixed(runs[:-size], runs[size:]), 2 * size
        out.append(mixed(runs[: len(tokens) - length + 1], runs[length - size :]))
    return out


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` values in a row."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def stretches(tokens: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """All windows of a token array by anchor: arrays of the anchor's hash, the
    hash of the stretch of its windows, and the stretch's first and last window."""
    parts = []
    for at in range(0, max(1, len(tokens) - length + 1), BLOCK):
        block = tokens[at : at + BLOCK + length - 1]
        if len(block) < length:
            break
        grams, windows = run_hashes(block, gram, length)
        places = np.arange(len(grams), dtype=np.uint64)
        anchors = sliding_least(grams & ~POSITION | places, length - gram + 1) & POSITION
        first = np.flatnonzero(np.diff(anchors, prepend=anchors[:1] + np.uint64(1)))
        last = np.append(first[1:], len(anchors)) - 1
        whole = mixed(mixed(windows[first], windows[last]), (last - first).astype(np.uint64))
        parts.append((grams[anchors[first].astype(np.int64)], whole, first + at, last + at))
    if not parts:
        return tuple(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    return tuple(map(np.concatenate, zip(*parts)))


def taken_apart(tokens: np.ndarray, length: int, gram: int, parts: list[dict]) -> tuple[np.ndarray, ...]:
    """The windows of some stretches (dicts with gram, first and last) in blocks of neighbours.

    Blocks are counted from the anchor, so that equal windows lie in blocks of equal
    number. Arrays, for each block: the stretch's index, the hash of the core (the
    tokens that all windows of such a block have in common), the first window's
    offset in the stretch and the number of windows; then all windows' hashes.
    """
    if len(tokens) > BLOCK and len(parts) > 1:
        each = [taken_apart(tokens, length, gram, [p]) for p in parts]
        index = np.repeat(np.arange(len(parts)), [len(e[0]) for e in each])
        return index, *(np.concatenate(column) for column in list(zip(*each))[1:])
    first, last = (np.array([p[name] for p in parts]) for name in ("first", "last"))
    if len(tokens) > BLOCK:
        tokens, first, last = tokens[first[0] : last[0] + length], first - first, last - first
    width = core_width(length, gram)
    grams, cores, windows = run_hashes(tokens, gram, length - width + 1, length)
    anchor = np.array([
        z + np.argmax(grams[z : a + length - gram + 1].view(np.int64) == p["gram"]) for a, z, p in zip(first, last, parts)
    ])
    nearest, farthest = (anchor - last) // width, (anchor - first) // width
    sizes = farthest - nearest + 1
    part = np.repeat(np.arange(len(parts)), sizes)
    step = np.arange(len(part)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    core = anchor[part] - (farthest[part] - step) * width  # also the block's last window, if the stretch reaches it
    start = np.maximum(first[part], core - width + 1)
    counts = np.minimum(last[part], core) + 1 - start
    return part, cores[core], start - first[part], counts, np.concatenate([windows[a : z + 1] for a, z in zip(first, last)])


def core_width(length: int, gram: int) -> int:
    """Windows in a block: about the root of the most that one anchor can have."""
    return max(1, int((length - gram + 1) ** 0.5))


def lists(sizes: list[int] | np.ndarray, values: pa.Array) -> pa.Array:
    """The values in lists of these sizes."""
    return pa.ListArray.from_arrays(np.cumsum([0, *sizes], dtype=np.int32), values)


def joined(columns: list[np.ndarray]) -> pa.Array:
    """One array of 64-bit integers from several."""
    return pa.array(np.concatenate([np.empty(0, np.int64), *(c.view(np.int64) for c in columns)]))


def covered_runs(spans: list[dict] | None) -> list[tuple[int, int]]:
    """The maximal runs (start, end) that overlapping or touching spans {first, end} cover."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["first"], s["end"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def runs_of(offsets: Column, first: Column, length: int) -> Column:
    """Spans (first, end) of windows with these ascending offsets from `first`, one for each run of neighbours."""
    starts = F.filter(offsets, lambda x, i: ~F.get(offsets, i - 1).eqNullSafe(x - 1))
    ends = F.filter(offsets, lambda x, i: ~F.get(offsets, i + 1).eqNullSafe(x + 1))
    return F.zip_with(starts, ends, lambda a, z: F.struct((first + a).alias("first"), (first + z + length).alias("end")))


def repeated_spans(
    docs: DataFrame,
    tokens: Callable[[str | None], np.ndarray],
    length: int,
    gram: int,
    recurs: Callable[[Column, Column], Column],
    key: list[str],
) -> DataFrame:
    """Per row of `docs` with repeated windows, its `key` columns and `spans`: an
    array of (first, end) whose union the repeated windows cover. Every window
    within one span is repeated.

    `docs` has the key columns, which name a row, and `text`. `recurs` decides by
    the number of places of a window and the least doc_id that has it; it may
    compare these with the row's own column doc_id.
    """

    @F.arrow_udf("array<struct<gram:long,stretch:long,first:long,last:long>>")
    def by_anchor(texts: pa.Array) -> pa.Array:
        rows = [stretches(tokens(t.as_py()), length, gram) for t in texts]
        columns = [joined([r[i] for r in rows]) for i in range(4)]
        return lists([len(r[0]) for r in rows], pa.StructArray.from_arrays(columns, fields=list(STRETCH)))

    @F.arrow_udf("array<struct<part:long,core:long,offset:long,windows:array<long>>>")
    def pieces(texts: pa.Array, parts: pa.Array) -> pa.Array:
        rows = [taken_apart(tokens(t.as_py()), length, gram, p.as_py()) for t, p in zip(texts, parts)]
        part, core, offset, counts, windows = (joined([r[i] for r in rows]) for i in range(5))
        columns = [part, core, offset, lists(counts.to_numpy(), windows)]
        return lists([len(r[0]) for r in rows], pa.StructArray.from_arrays(columns, fields=list(PIECE)))

    steps = Steps(docs.sparkSession)
    count, least = F.count("*").alias("n"), F.min("doc_id").alias("earliest")
    by_count = recurs(F.col("n"), F.col("earliest"))
    places = steps.store(docs.select(*key, F.inline(by_anchor("text"))), "anchors")
    # What is counted by anchor or stretch is stored before all places join it: Spark splits
    # the join of a very common anchor over tasks only where both sides are as they were shuffled.
    known = steps.store(places.groupBy("gram").agg(F.count("*").alias("among")).where("among > 1"), "known-anchors")
    # Most anchors stand in one place only; all that follows is without them.
    places = steps.store(places.join(known, "gram"), "recurring-anchors")
    steps.drop("anchors", "known-anchors")
    place = F.min(F.struct(*key, "first", "last")).alias("place")
    kinds = steps.store(places.groupBy("gram", "stretch").agg(count, least, place, F.max("among").alias("among")), "stretches")

    # Different stretches under one anchor, which each have fewer places than the
    # anchor, may share some of their windows. One place of each such stretch is
    # taken apart, first into blocks: only those whose core another stretch has
    # too can hold a shared window.
    part = F.struct("gram", "stretch", "n", "earliest", "place.first", "place.last")
    parts = kinds.where("n < among").groupBy(*(F.col(f"place.{c}").alias(f"_{c}") for c in key)).agg(F.collect_list(part).alias("parts"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    blocks = docs.join(parts, same).select("parts", F.inline(pieces("text", "parts")))
    blocks = blocks.select(F.inline(F.array(F.col("parts")[F.col("part").cast("int")])), "core", "offset", "windows")
    blocks = steps.store(blocks.drop("first", "last"), "blocks")
    # Rows that are equal in all key columns give equal stretches; these don't count as shared.
    shared = F.min("stretch") != F.max("stretch")
    cores = blocks.groupBy("gram", "core").agg(shared.alias("shared")).where("shared").select("gram", "core")
    single = blocks.join(cores, ["gram", "core"]).select("gram", "stretch", "n", "earliest", "offset", F.posexplode("windows"))
    single = single.select("gram", "stretch", "n", "earliest", (F.col("offset") + F.col("pos")).alias("offset"), F.col("col").alias("window"))
    single = steps.store(single, "windows")
    steps.drop("blocks")
    met = single.groupBy("gram", "window").agg(F.sum("n").alias("times"), F.min("earliest").alias("first_id"), shared.alias("shared"))
    found = single.join(met.where("shared"), ["gram", "window"])
    # A stretch has fewer windows than `length`, so these arrays are short.
    window = F.struct("offset", F.col("times").alias("n"), F.col("first_id").alias("earliest"))
    found = found.groupBy("gram", "stretch", "n", "earliest").agg(F.sort_array(F.collect_set(window)).alias("found"))

    # All places are joined once, with the stretches that recur as a whole (`found` is null) and those that share windows.
    again = kinds.where("n > 1").select("gram", "stretch", "n", "earliest").unionByName(found, allowMissingColumns=True)
    again = steps.store(again, "recurring-stretches")
    offsets = F.transform(F.filter("found", lambda w: recurs(w["n"], w["earliest"])), lambda w: w["offset"])
    as_whole = F.col("found").isNull()
    covered = places.join(again, ["gram", "stretch"]).where(F.when(as_whole, by_count).otherwise(~by_count & (F.size(offsets) > 0)))
    whole = F.array(F.struct("first", (F.col("last") + length).alias("end")))
    covered = covered.select(*key, F.when(as_whole, whole).otherwise(runs_of(offsets, F.col("first"), length)).alias("spans"))
    spans = covered.groupBy(*key).agg(F.flatten(F.collect_list("spans")).alias("spans"))
    spans = steps.store(spans, "spans")
    steps.drop("recurring-anchors", "stretches", "windows", "recurring-stretches")
    return spans


def with_spans(docs: DataFrame, spans: DataFrame, key: list[str]) -> DataFrame:
    """`docs` with the column `spans` of the rows that have some."""
    spans = spans.select("spans", *(F.col(c).alias(f"_{c}") for c in key))
    return docs.join(spans, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key], "left").drop(*(f"_{c}" for c in key))
