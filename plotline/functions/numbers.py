"""Strict parsing of numbers written as text in the release files.

A value parses when, after trimming blanks, it is an optional sign followed by digits, with an
optional fraction of digits for decimal fields. Thousands separators, full-width digits and
words do not parse; the cleaner sets such rows aside instead of guessing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _trimmed(c: Column) -> Column:
    return F.trim(c)


def is_decimal_text(c: Column) -> Column:
    """True when the text is a plain decimal number (null stays null)."""
    return _trimmed(c).rlike(DECIMAL_PATTERN)


def is_integer_text(c: Column) -> Column:
    """True when the text is a plain whole number (null stays null)."""
    return _trimmed(c).rlike(INTEGER_PATTERN)


def parse_decimal(c: Column) -> Column:
    """The text as a double, or null when it is missing or does not parse."""
    return F.when(is_decimal_text(c), _trimmed(c).try_cast("double"))


def parse_integer(c: Column) -> Column:
    """The text as a bigint, or null when it is missing, fractional, too large or unparsable."""
    return F.when(is_integer_text(c), _trimmed(c).try_cast("bigint"))
