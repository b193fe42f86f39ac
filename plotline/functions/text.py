"""Settling free text that was typed by hand: full-width characters and white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-width forms stand at a fixed distance from their ASCII characters.
FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F)))
ASCII = "".join(chr(ord(c) - 0xFEE0) for c in FULL_WIDTH)
# Characters with the Unicode property White_Space.
WHITE_SPACE = r"[\u0009-\u000D\u0020\u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+"


def half_width(text: Column) -> Column:
    """The text with full-width letters, digits and signs in ASCII."""
    return F.translate(text, FULL_WIDTH, ASCII)


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(text, WHITE_SPACE, "")


def stripped(text: Column) -> Column:
    """The text without white space at its ends."""
    return F.regexp_replace(text, rf"^{WHITE_SPACE}|{WHITE_SPACE}\z", "")
