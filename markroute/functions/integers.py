"""Strict parsing of strings as 32-bit integers.

A valid integer is an optional ASCII sign followed by decimal digits from any script in Unicode's
Basic Multilingual Plane. Spark's cast is not sufficient: it accepts surrounding whitespace and rejects
non-ASCII digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_DIGITS = "".join(char for char in map(chr, range(0x10000)) if char.isdecimal())
ASCII_EQUIVALENTS = "".join(str(int(digit)) for digit in DECIMAL_DIGITS)

# Anchor with \z because $ would allow a trailing newline.
_INTEGER_PATTERN = r"\A[+-]?[\p{Nd}&&[\x{0}-\x{FFFF}]]++\z"


def parse_int(text: Column) -> Column:
    """Parse a string as a 32-bit integer, returning null if it is invalid or overflows."""
    # Fast path: 90% of message bodies are a single ASCII digit and can skip the regex.
    is_single_ascii_digit = (F.octet_length(text) == 1) & text.between("0", "9")
    ascii_text = F.translate(text, DECIMAL_DIGITS, ASCII_EQUIVALENTS)
    return (
        F.when(is_single_ascii_digit, text)
        .when(text.rlike(_INTEGER_PATTERN), ascii_text)
        .try_cast("int")
    )


def parse_error_reason(text: Column, parsed: Column) -> Column:
    """Return the reason :func:`parse_int` failed, if it did: ``null_payload``, ``overflow`` or ``not_integer``."""
    reason = (
        F.when(text.isNull(), "null_payload")
        .when(text.rlike(_INTEGER_PATTERN), "overflow")
        .otherwise("not_integer")
    )
    return F.when(parsed.isNull(), reason)


def repair_int_text(text: Column) -> Column:
    """Fix harmless formatting errors: strip whitespace, enclosing quotes, then a zero fraction, once each."""
    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    unquoted = F.regexp_replace(trimmed, r'(?s)\A"(.*)"\z', "$1")
    return F.regexp_replace(unquoted, r"\.0++\z", "")
