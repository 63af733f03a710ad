"""Byte-pair encoding and decoding of text columns.

A text is cut into words the way byte-level tokenizers cut it. The distinct
words of many texts form a trie, which is walked depth first: the encoding of
a prefix ends in exactly one token, and what precedes that token is the
encoding of a shorter prefix, so one token per trie node is all that has to be
found, and words that begin alike share the work. Sorted words are the trie in
depth-first order, so only the path to the current word is held.

Null texts encode as empty ones. The special tokens that the tokenizer file
declares are recognised in texts, as the tokenizers library does by default.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.slices import slices
from rillflow.llm.worker import kept
from rillflow.sources.tables import table_path

WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Distinct chunks of text kept with their tokens, and chunks encoded as one group. They bound
#: memory only; every word is encoded alike.
CACHED_CHUNKS = 300_000
GROUP_CHUNKS = 200_000

#: Stands for the token before a word's first one.
NOTHING = -1

#: Finds a space next to other white space or at the end.
LONE_SPACES = re.compile(r" (?:(?<=\s )|(?=\s|$))").search


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary:
    itself if Latin-1 prints it, else the next character from U+0100 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class State(dict):
    """What matters of the bytes read so far: the longest end of them that begins a token.

    Maps the next byte to the next state. `tokens` are all tokens that the bytes end in, as
    (id, length, Fits), longest first; `shorter` is the state without the first bytes.
    """

    __slots__ = ("tokens", "shorter")

    def __missing__(self, byte: int) -> State:
        self[byte] = state = self.shorter[byte]
        return state


class Fits(dict):
    """By token before: whether one given token follows it in an encoding. Found when first asked for."""

    __slots__ = ("token", "follows")

    def __init__(self, token: int, follows: Callable[[int, int], bool]):
        self.token, self.follows = token, follows

    def __missing__(self, before: int) -> bool:
        self[before] = fits = before == NOTHING or self.follows(before, self.token)
        return fits


def suffix_states(ids: dict[bytes, int], fits: dict[int, Fits]) -> State:
    """The state before the first byte, for a vocabulary that has every single byte."""
    start = State()
    begun = {b"": start}
    # Shorter ones come first, so that the ends of a state's bytes have their states already.
    for prefix in sorted({token[:n] for token in ids for n in range(1, len(token) + 1)}, key=len):
        before = begun[prefix[:-1]]
        state = begun[prefix] = State()
        state.shorter = before.shorter[prefix[-1]] if len(prefix) > 1 else start
        own = ((ids[prefix], len(prefix), fits[ids[prefix]]),) if prefix in ids else ()
        state.tokens = own + (state.shorter.tokens if len(prefix) > 1 else ())
        before[prefix[-1]] = state
    return start


def read_vocabulary(path: str) -> tuple[dict, dict[bytes, int], Callable[[str], bytes]]:
    """A vocabulary file's content, its tokens' bytes with their ids, and what turns written tokens to bytes."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    symbols = byte_symbols()
    raw = lambda token: bytes(symbols[c] for c in token)
    return spec, {raw(token): i for token, i in spec["model"]["vocab"].items()}, raw


@lru_cache(maxsize=2)
def token_bytes(path: str) -> dict[int, bytes]:
    """The bytes of every token of a vocabulary file: all that decoding needs."""
    spec, ids, _ = read_vocabulary(path)
    return {i: t for t, i in ids.items()} | {t["id"]: t["content"].encode() for t in spec["added_tokens"]}


class BytePairs:
    """Encoder of one vocabulary file in the tokenizers library's format."""

    def __init__(self, path: str):
        spec, self.ids, raw = read_vocabulary(path)
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {(self.ids[raw(a)], self.ids[raw(b)]): rank for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        known = token_bytes(path)
        made = {known[a] + known[b]: (a, b) for a, b in reversed(self.ranks)}
        #: By token, the two tokens that merge into it.
        self.halves = {self.ids[token]: pair for token, pair in made.items()}
        self.fits = {i: Fits(i, self.follows) for i in self.ids.values()}
        self.start = suffix_states(self.ids, self.fits)
        self.packed = {i: np.int32(i).tobytes() for i in known}
        self.word = regex.compile(WORD)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        #: Tokens of known chunks, as packed 32-bit integers.
        self.chunks: dict[str, bytes] = {}
        self.edges: tuple[dict[int, list], dict[int, list]] = ({}, {})

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one side (0 left, 1 right) of `token` while it is being
        merged, each with the rank of the merge that ends it."""
        if token not in self.edges[side]:
            out, part, end = [], token, len(self.ranks)
            while part in self.halves:
                out.append((part, end))
                end = self.ranks[self.halves[part]]
                part = self.halves[part][side]
            self.edges[side][token] = [*out, (part, end)]
        return self.edges[side][token]

    def follows(self, before: int, token: int) -> bool:
        """Whether encoding the bytes of the two tokens gives just these two: no merge across
        their border comes first."""
        ranks, right = self.ranks, self.edge(token, 0)
        for a, a_ends in self.edge(before, 1):
            for b, b_ends in right:
                if (a, b) in ranks and (rank := ranks[a, b]) < a_ends and rank <= b_ends:
                    return False
        return True

    def unwind(self, last: list[tuple[int, int, Fits]]) -> bytes:
        """The packed tokens of a word from the last tokens, with their lengths, of its prefixes."""
        out, depth = [], len(last) - 1
        while depth:
            token, n, _ = last[depth]
            out.append(self.packed[token])
            depth -= n
        return b"".join(reversed(out))

    def encode_words(self, words: set[str]) -> None:
        """Put the tokens of each word in the cache, found depth first over the words' trie."""
        if sum(map(len, self.fits.values())) > 2 * CACHED_CHUNKS:
            for fits in self.fits.values():
                fits.clear()
        path = b""
        # By number of the path's first bytes: their state, and the token that ends their encoding.
        states, last = [self.start], [(NOTHING, 0, None)]
        for word in sorted(words):
            raw = word.encode()
            shared = min(len(path), len(raw))
            while path[:shared] != raw[:shared]:
                shared -= 1
            del states[shared + 1 :], last[shared + 1 :]
            state = states[shared]
            for depth, byte in enumerate(raw[shared:], shared + 1):
                state = state[byte]
                states.append(state)
                for ending in state.tokens:
                    _, n, fits = ending
                    if fits[last[depth - n][0]]:
                        last.append(ending)
                        break
            path = raw
            self.chunks[word] = self.unwind(last)

    def learn(self, chunks: set[str]) -> None:
        """Have the tokens of chunks, which may hold several words each, in the cache."""
        if len(self.chunks) + len(chunks) > CACHED_CHUNKS:
            self.chunks = {c: self.chunks[c] for c in chunks.intersection(self.chunks)}
        words, several = set(), {}
        for chunk in chunks.difference(self.chunks):
            # Letters after at most one space are a word.
            if chunk[chunk[0] == " " :].isalpha() or len(parts := self.word.findall(chunk)) == 1:
                words.add(chunk)
            else:
                several[chunk] = parts
        words.update(chain.from_iterable(several.values()))
        self.encode_words(words.difference(self.chunks))
        for chunk, parts in several.items():
            self.chunks[chunk] = b"".join(map(self.chunks.__getitem__, parts))
        for text, token in self.special.items():
            self.chunks[text] = self.packed[token]

    def encode_all(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; the new words of each group of texts share a trie."""
        out: list[np.ndarray] = []
        group: list[list[str]] = []
        size = 0
        for text in texts:
            group.append(self.cut(text or ""))
            size += len(group[-1])
            if size > GROUP_CHUNKS:
                out += self.encode_group(group)
                group, size = [], 0
        return out + self.encode_group(group)

    def encode_group(self, group: list[list[str]]) -> list[np.ndarray]:
        self.learn(set(chain.from_iterable(group)))
        return [np.frombuffer(b"".join(map(self.chunks.__getitem__, cut)), np.int32) for cut in group]

    def cut(self, text: str) -> list[str]:
        """Chunks that can be encoded apart: cut before each space that stands between two other characters."""
        if self.specials and self.specials.search(text):
            parts = self.specials.split(text)
            return [c for part in parts for c in ([part] if part in self.special else self.cut(part))]
        if not text:
            return []
        if LONE_SPACES(text):
            return self.word.findall(text)
        first, *rest = text.split(" ")
        return [first, *map(" ".__add__, rest)] if first else self.word.findall(text)


def byte_pairs(path: str) -> BytePairs:
    """One encoder per Python worker, which keeps its words for later tasks."""
    return kept(("bpe", path), lambda: BytePairs(path))


def encoded(texts: pa.Array, tokenizer: str) -> pa.Array:
    """Token ids of an array of texts."""
    ids = [x for part in slices(texts) for x in byte_pairs(tokenizer).encode_all(part)]
    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *ids]))


def decoded(ids: pa.Array, tokenizer: str) -> pa.Array:
    """Texts of an array of lists of token ids."""
    known = token_bytes(tokenizer)
    text = lambda tokens: b"".join(map(known.__getitem__, tokens.to_numpy().tolist())).decode("utf-8", "replace")
    return pa.array((text(x.values) if x.is_valid else "" for x in ids), pa.string())


def encode(text: Column, tokenizer: str) -> Column:
    """Token ids (array<int>) of a text column by the vocabulary file at path `tokenizer`."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return encoded(texts, tokenizer)

    # Deterministic functions are run again for every use of their result.
    return ids.asNondeterministic()(text)


def decode(ids: Column, tokenizer: str) -> Column:
    """Text of a column of token ids (array<int>; null: empty), special tokens included."""

    @F.arrow_udf("string")
    def texts(ids: pa.Array) -> pa.Array:
        return decoded(ids, tokenizer)

    return texts(ids)


def round_trip(text: Column, tokenizer: str) -> Column:
    """Struct (ids, text) of a text column: its token ids and the text that these decode to,
    by the same Python workers."""

    @F.arrow_udf("struct<ids:array<int>,text:string>")
    def both(texts: pa.Array) -> pa.Array:
        ids = encoded(texts, tokenizer)
        return pa.StructArray.from_arrays([ids, decoded(ids, tokenizer)], ["ids", "text"])

    return both.asNondeterministic()(text)


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document its number of tokens, and digests of its token ids and of the text decoded from them."""
    path = tokenizer_path()
    docs = spark.read.parquet(table_path(root, "documents"))
    both = docs.select("doc_id", round_trip(F.col("text"), path).alias("both"))
    return both.select(
        "doc_id",
        F.size("both.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("both.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("both.text", 256).alias("decoded_sha256"),
    )
