"""Tokenizing and strict number parsing of raw text lines.

A token is a run of characters that are not white space.  Numbers are parsed
strictly: an integer is an optional sign and digits that fit the stated width,
a decimal number is an optional sign, digits with an optional fraction and an
optional exponent.  Anything else, such as ``12.5`` for an id, ``n/a`` or an
ISO date for a time, yields NULL so the caller can quarantine the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of one token: a run of non-white-space characters.
TOKEN_PATTERN = r"\S+"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Characters trimmed before a line counts as blank: space, tab, carriage return.
BLANK_CHARS = " \t\r"

_INT_TYPES = {32: "int", 64: "bigint"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: Column | str) -> Column:
    """Array of the white-space separated tokens of a line."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), 0)


def is_blank(line: Column | str) -> Column:
    """True when the line is empty after trimming spaces, tabs and CRs."""
    return F.trim(_col(line), F.lit(BLANK_CHARS)) == F.lit("")


def parse_int(token: Column, bits: int = 64) -> Column:
    """Strictly parsed integer of the given width, NULL when invalid."""
    target = _INT_TYPES[bits]
    return F.when(token.rlike(INTEGER_PATTERN), token.try_cast(target))


def parse_decimal(token: Column) -> Column:
    """Strictly parsed decimal number as a double, NULL when invalid."""
    return F.when(token.rlike(DECIMAL_PATTERN), token.try_cast("double"))
