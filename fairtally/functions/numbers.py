"""Strict number parsing for raw text lines.

Spark's own ``cast`` trims white space (``"12\\r"`` becomes 12) and rejects
non-ASCII digits, so parsing here validates the exact text with a regular
expression first and only then casts.

Stream items: an optional ``+``/``-`` followed by Unicode decimal digits
(general category Nd), each worth its digit value, inside the signed 64-bit
range. Point coordinates: an ASCII decimal number with optional sign, fraction
and exponent whose double value is finite.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decimal_digits() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value."""
    digits = [chr(c) for c in range(sys.maxunicode + 1)
              if unicodedata.category(chr(c)) == "Nd"]
    return "".join(digits), "".join(str(unicodedata.decimal(d)) for d in digits)


UNICODE_DIGITS, ASCII_VALUES = _decimal_digits()

# An ASCII integer numeral once other digit scripts are mapped to ASCII.
ASCII_INTEGER = r"\A[+-]?[0-9]+\z"

# A decimal number: sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def ascii_digits(text: Column) -> Column:
    """Map every Unicode decimal digit of ``text`` to its ASCII digit.

    Most lines are ASCII, as long in bytes as in characters, and stay as they are.
    """
    return F.when(F.octet_length(text) == F.length(text), text).otherwise(
        F.translate(text, UNICODE_DIGITS, ASCII_VALUES))


def integer_reason(text: Column) -> Column:
    """Why ``text`` is not a signed 64-bit integer, or null when it is one.

    'empty' for the empty string, 'not_integer' when it is not a sign and
    digits, 'out_of_range' for a numeral outside [-2^63, 2^63-1].
    """
    mapped = ascii_digits(text)
    return (
        F.when(text.isNull() | (F.length(text) == 0), F.lit("empty"))
        .when(~mapped.rlike(ASCII_INTEGER), F.lit("not_integer"))
        .when(mapped.try_cast("bigint").isNull(), F.lit("out_of_range"))
    )


def integer_value(text: Column) -> Column:
    """The 64-bit value of a valid integer line, else null."""
    mapped = ascii_digits(text)
    return F.when(mapped.rlike(ASCII_INTEGER), mapped.try_cast("bigint"))


def trim_blanks(text: Column) -> Column:
    """Remove surrounding spaces and tabs only."""
    return F.regexp_replace(text, r"\A[ \t]+|[ \t]+\z", "")
