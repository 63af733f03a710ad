"""Prefix trie of conversations, for caching and sharing what many of them begin with.

Conversations are rebuilt: each takes its first turns from the base conversation
of its group and the rest from its own. No rebuilt text is ever made. A run of
turns has a fingerprint, the polynomial of its turns' hashes, and fingerprints
of runs that follow one another combine to that of the whole. So the stored
fingerprints of the original conversations give those of every rebuilt prefix.

Prefixes of equal depth and fingerprint are one node of the trie. Every member
of a node refers to the original turn that its prefix ends in, and these turns
are compared as texts: by induction over depth, equal last turns prove equal
prefixes. Should fingerprints ever collide, they are made anew from other hashes.

Turns come in order of `turn`, nulls first, then role and text; null roles and
texts are empty, and repeated rows count as turns. An empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.llm.stored import stored
from rillflow.operators.batches import with_earlier
from rillflow.sources.tables import table_path

#: The largest primes below 2^31: products of two remainders fit 64 bits.
PRIMES = (2147483647, 2147483629, 2147483587)
#: The point at which the polynomials are taken.
POINT = 1_000_003
WORD = r"[^\x20\x09-\x0D]+"
#: Turn numbers in one stretch: runs are fingerprinted by stretch first, so that no task holds a long conversation.
STRETCH = 1000
#: Most turns taken from a base conversation.
MOST_SHARED = 3

F_COLUMNS = [f"f{j}" for j in range(len(PRIMES))]
NODE = ["depth", "high", "low"]


def power(exponent: Column, prime: int) -> Column:
    """POINT to the power of a number from 0 to 2^31 - 1, modulo a prime."""
    bits = ((F.shiftright(exponent, k).bitwiseAND(1) == 1, pow(POINT, 1 << k, prime)) for k in range(31))
    return reduce(lambda value, bit: value * F.when(bit[0], bit[1]).otherwise(1) % prime, bits, F.lit(1).cast("long"))


def fingerprinted_turns(conversations: DataFrame, seed: int) -> DataFrame:
    """Every turn with its position from 1, its words, and the fingerprint of its conversation up to it."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"),
        F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(1 << 62))).alias("stretch"),
    )
    here = Window.partitionBy("conv_id", "stretch").orderBy("turn", "role", "text")
    turns = turns.select("*", F.row_number().over(here).cast("long").alias("place"))
    hashes = [F.pmod(F.xxhash64(F.lit(seed + j), "role", "text"), F.lit(p)) * power(F.col("place"), p) % p for j, p in enumerate(PRIMES)]
    turns = turns.select("*", *(h.alias(f) for h, f in zip(hashes, F_COLUMNS)))
    turns = turns.withColumns({f: F.sum(f).over(here.rowsBetween(Window.unboundedPreceding, 0)) % p for f, p in zip(F_COLUMNS, PRIMES)})
    turns = stored(turns.withColumn("words", F.regexp_count("text", F.lit(WORD)).cast("long")), "turns")

    # Join the stretches of a conversation: each is moved by the number of turns before it.
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    stretches = turns.groupBy("conv_id", "stretch").agg(F.max("place").alias("n"), *(F.max_by(f, "place").alias(f) for f in F_COLUMNS))
    stretches = stretches.withColumn("skipped", earlier("n"))
    stretches = stretches.withColumns({f: F.col(f) * power(F.col("skipped"), p) % p for f, p in zip(F_COLUMNS, PRIMES)})
    stretches = stretches.select("conv_id", "stretch", "skipped", *((earlier(f) % p).alias(f"before_{f}") for f, p in zip(F_COLUMNS, PRIMES)))
    whole = turns.join(stretches, ["conv_id", "stretch"])
    moved = lambda f, p: (F.col(f"before_{f}") + F.col(f) * power(F.col("skipped"), p) % p) % p
    return whole.select(
        "conv_id", (F.col("place") + F.col("skipped")).alias("position"), "role", "text", "words",
        *(moved(f, p).alias(f) for f, p in zip(F_COLUMNS, PRIMES)),
    )


def rebuilt_prefixes(turns: DataFrame, base: Column, shared: Column) -> DataFrame:
    """Every prefix of every rebuilt conversation, from the empty one on.

    A conversation gets the first `shared` turns, at most MOST_SHARED, of conversation
    `base` and its own after as many. Each row has the prefix's fingerprint, whether it is
    the whole conversation, and a reference (from_conv, position) to its last turn.
    """
    first = F.struct("position", "words", *F_COLUMNS)
    convs = turns.groupBy("conv_id").agg(
        F.max("position").alias("n"), F.sort_array(F.collect_list(F.when(F.col("position") <= MOST_SHARED, first))).alias("first")
    )
    convs = stored(convs, "conversations")
    convs = convs.withColumns({"base": base, "shared": shared})
    bases = convs.select(F.col("conv_id").alias("base"), F.col("first").alias("head"))
    convs = convs.join(bases, "base", "left").withColumn("head", F.slice(F.coalesce("head", F.array().cast(bases.schema["head"].dataType)), 1, F.col("shared")))
    convs = convs.withColumn("kept", F.size("head"))
    convs = convs.withColumn("length", F.col("kept") + F.greatest(F.col("n") - F.col("shared"), F.lit(0)))

    def row(depth: Column, source: Column, position: Column, words: Column, prints: list[Column]) -> list[Column]:
        high, low = prints[0] * (1 << 31) + prints[1], prints[2]
        return [
            "conv_id", depth.cast("long").alias("depth"), high.alias("high"), low.alias("low"), (depth == F.col("length")).alias("whole"),
            source.alias("from_conv"), position.alias("position"), words.alias("words"),
        ]

    nothing = F.lit(0).cast("long")
    roots = convs.select(*row(nothing, F.lit(None).cast("long"), F.lit(None).cast("long"), nothing, [nothing] * 3))
    heads = convs.select("conv_id", "length", "base", F.explode("head").alias("t"))
    heads = heads.select(*row(F.col("t.position"), F.col("base"), F.col("t.position"), F.col("t.words"), [F.col(f"t.{f}") for f in F_COLUMNS]))

    # Own turns: take the fingerprint of those left out away, and move the rest to follow the head.
    last = lambda run, f: F.coalesce(F.try_element_at(run, F.lit(-1))[f], nothing)
    joints = convs.where(F.col("n") > F.col("shared")).select(
        "conv_id", "length", "shared", "kept",
        *(last(F.slice("first", 1, F.col("shared")), f).alias(f"skip_{f}") for f in F_COLUMNS),
        *(last(F.col("head"), f).alias(f"head_{f}") for f in F_COLUMNS),
    )
    own = turns.drop("role", "text").join(joints, "conv_id").where(F.col("position") > F.col("shared"))

    def joined(f: str, p: int) -> Column:
        back = F.element_at(F.array(*(F.lit(pow(POINT, -k, p)) for k in range(MOST_SHARED + 1))), (F.col("shared") - F.col("kept") + 1).cast("int"))
        return (F.col(f"head_{f}") + (F.col(f) - F.col(f"skip_{f}") + p) % p * back) % p

    depth = F.col("position") - F.col("shared") + F.col("kept")
    own = own.select(*row(depth, F.col("conv_id"), F.col("position"), F.col("words"), [joined(f, p) for f, p in zip(F_COLUMNS, PRIMES)]))
    return roots.unionByName(heads).unionByName(own)


def collide(prefixes: DataFrame, turns: DataFrame) -> bool:
    """Whether any node has members whose last turns differ in role or text."""
    refs = prefixes.where("depth > 0").select(*NODE, F.struct("from_conv", "position").alias("ref")).distinct()
    nodes = refs.groupBy(*NODE).agg(F.min("ref").alias("example"), F.max("ref").alias("other")).where("example != other")
    pairs = refs.join(nodes.select(*NODE, "example"), NODE).select("ref", "example").where("ref != example").distinct()
    texts = turns.select(F.struct(F.col("conv_id").alias("from_conv"), "position").alias("ref"), F.struct("role", "text").alias("said"))
    pairs = pairs.join(texts, "ref").join(texts.toDF("example", "wanted"), "example")
    return not pairs.where("said != wanted").isEmpty()


def end_digests(prefixes: DataFrame) -> DataFrame:
    """Per node in which conversations end, the SHA-256 of their ids, ascending and joined by commas.

    A node's ids are read in order by one task, which holds one batch of them at a time."""
    ends = prefixes.where("whole").select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, conv in zip(*(column.to_pylist() for column in batch.columns)):
                if key != node:
                    if node:
                        done.append([*node, digest.hexdigest()])
                    node, digest = key, hashlib.sha256(str(conv).encode())
                else:
                    digest.update(b",%d" % conv)
            yield from packed(done)
        yield from packed([[*node, digest.hexdigest()]] if node else [])

    def packed(rows: list[list]) -> Iterator[pa.RecordBatch]:
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], [*NODE, "ends_sha256"])

    return ends.mapInArrow(digests, "depth long, high long, low long, ends_sha256 string")


def prefix_trie(conversations: DataFrame, base: Column, shared: Column, hashes: Callable[[], Iterator[int]] = count) -> DataFrame:
    """One row for each node of the trie of rebuilt conversations; see `rebuilt_prefixes` for
    `base` and `shared`, columns over conv_id.

    A node belongs to its smallest member, and so do all nodes further down that
    conversation: a chain. Sums over subtrees are sums of whole chains over a node's members,
    and of the rest of its own chain, so no path is ever followed.
    """
    for seed in hashes():
        turns = stored(fingerprinted_turns(conversations, len(PRIMES) * seed), "fingerprints")
        prefixes = stored(rebuilt_prefixes(turns, base, shared), "prefixes")
        if not collide(prefixes, turns):
            break

    nodes = prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("whole").alias("ends"), F.max("words").alias("words")
    )
    nodes = nodes.select(
        *NODE, "conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
        (F.col("ends") == F.col("n_convs")).cast("long").alias("leaf"), (-F.col("depth")).alias("height"),
    )
    nodes = stored(nodes, "nodes")
    chains = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("top"), F.max("depth").alias("bottom"), F.sum("saved").alias("chain_saved"), F.sum("leaf").alias("chain_leaves")
    )
    members = prefixes.select(*NODE, "conv_id").join(chains, "conv_id")
    below = F.col("depth") + 1
    sums = members.groupBy(*NODE).agg(
        F.sum("chain_saved").alias("all_saved"), F.sum("chain_leaves").alias("n_leaves"),
        F.count_if((F.col("top") <= below) & (F.col("bottom") >= below)).alias("n_children"),
    )
    # The node above each chain's first one names the chain that it hangs on.
    hangs = members.where(F.col("depth") == F.col("top") - 1).select(*NODE, F.col("conv_id").alias("chain"), "top")
    hangs = hangs.join(nodes.select(*NODE, F.col("conv_id").alias("above")), NODE).select(F.col("chain").alias("conv_id"), F.col("top").alias("depth"), "above")

    nodes = with_earlier(nodes, "conv_id", "height", STRETCH, deeper=(F.sum, "saved"))
    # Of a node's own chain, what lies above the node is none of its subtree.
    own = F.col("saved") + F.coalesce("deeper", F.lit(0))
    chain = chains.select("conv_id", "chain_saved")
    found = nodes.join(sums, NODE).join(chain, "conv_id").join(hangs, ["conv_id", "depth"], "left").join(end_digests(prefixes), NODE, "left")
    return found.select(
        "conv_id", "depth",
        F.when(F.col("depth") > 0, F.coalesce("above", "conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves",
        (F.col("all_saved") - F.col("chain_saved") + own).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )


def conversation_trie(spark: SparkSession, root: str) -> DataFrame:
    """The trie of a folder's conversations: groups of twenty share the first of them, of
    which a conversation takes none to three turns, by the checksum of its id."""
    conversations = spark.read.parquet(table_path(root, "conversations"))
    conv = F.col("conv_id")
    return prefix_trie(conversations, conv - conv % 20, F.crc32(conv.cast("string")) % (MOST_SHARED + 1))
