"""Fixed-width integer codecs used by the wide-column product store."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def int32_to_bytes(c: Column) -> Column:
    """A 32-bit signed integer as 4 big-endian two's-complement bytes
    (5 -> 00000005, 300 -> 0000012C, -1 -> FFFFFFFF). Null for values
    outside the 32-bit range."""
    v = c.cast("bigint")
    in_range = (v >= -_TWO_31) & (v < _TWO_31)
    return F.when(in_range, F.unhex(F.lpad(F.hex(v.bitwiseAND(F.lit(_TWO_32 - 1))), 8, "0")))


def int32_from_bytes(c: Column) -> Column:
    """4 big-endian two's-complement bytes back to an int; any other length gives null."""
    unsigned = F.conv(F.hex(c), 16, 10).cast("bigint")
    signed = F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned)
    return F.when(F.octet_length(c) == 4, signed.cast("int"))
