"""Text decoding and tokenising expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII blanks that separate words and order fields:
# space, tab, line feed, vertical tab, form feed and carriage return.
# No-break spaces and other Unicode spaces stay inside words.
BLANK_CLASS = r"[ \t\n\x0B\f\r]"

# A signed decimal integer in ASCII digits, matched against the whole text.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

def _empty() -> Column:
    return F.array().cast("array<string>")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: str | Column) -> Column:
    """Binary (or string) to text as UTF-8; each maximal ill-formed byte
    sequence becomes one U+FFFD. Null stays null, empty stays empty."""
    return F.make_valid_utf8(_col(c).cast("string"))


def _split_dropping_trailing(value: Column, split_regex: str, trailing_regex: str) -> Column:
    # Tokenising as messages were tokenised at the source: a leading separator
    # yields an empty first token, trailing separators yield nothing, an empty
    # text yields one empty token and a text of separators only yields none.
    stripped = F.regexp_replace(value, trailing_regex, "")
    return (
        F.when(value.isNull(), _empty())
        .when((F.length(value) > 0) & (F.length(stripped) == 0), _empty())
        .otherwise(F.split(stripped, split_regex))
    )


def split_words(c: str | Column) -> Column:
    """Words of a text, split at runs of the six ASCII blanks."""
    return _split_dropping_trailing(_col(c), BLANK_CLASS + "+", BLANK_CLASS + r"+\z")


def split_fields(c: str | Column, separator: str = ",") -> Column:
    """Fields of a text split at every single separator, without trimming or
    quoting; trailing empty fields are dropped. `separator` is one literal character."""
    sep = "\\" + separator if separator in r".$|()[]{}^?*+\\" else separator
    return _split_dropping_trailing(_col(c), sep, f"(?:{sep})+\\z")


def integer_or_null(c: str | Column, type_name: str = "bigint") -> Column:
    """The integer written as ``[+-]?[0-9]+`` when it fits `type_name`, else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))
