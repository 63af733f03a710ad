"""Columns of texts taken a few megabytes at a time, as Python objects take many times a text's own memory."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text in one slice. They bound memory only.
SLICE = 1_000_000


def slices(texts: pa.Array, size: int = SLICE) -> Iterator[list[str | None]]:
    """The texts in order, in lists that end once they hold `size` bytes; a longer text is not cut."""
    ends = pc.cumulative_sum(pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())).to_numpy()
    at = 0
    while at < len(texts):
        end = int(ends.searchsorted((ends[at - 1] if at else 0) + size)) + 1
        yield texts.slice(at, end - at).to_pylist()
        at = end
