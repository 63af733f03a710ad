"""Column expressions shared by the operators: decoding, splitting, integer codecs."""

from rillflow.functions.text import (
    BLANK_CLASS,
    INTEGER_TEXT,
    decode_utf8,
    integer_or_null,
    split_fields,
    split_words,
)
from rillflow.functions.cells import int32_from_bytes, int32_to_bytes

__all__ = [
    "BLANK_CLASS",
    "INTEGER_TEXT",
    "decode_utf8",
    "integer_or_null",
    "split_fields",
    "split_words",
    "int32_from_bytes",
    "int32_to_bytes",
]
