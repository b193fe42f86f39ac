"""Text fields: missing-value tokens, building form, yes/no flags and zoning labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plotline.schema import MISSING_TOKENS


def null_missing_tokens(c: Column) -> Column:
    """Null when the raw text is exactly one of the missing-value tokens (case-sensitive)."""
    return F.when(~c.isin(MISSING_TOKENS), c)


def building_type_label(c: Column) -> Column:
    """Text before the first ASCII '(' (full-width brackets are not cut); null stays null."""
    return F.substring_index(c, "(", 1)


def yes_no_flag(c: Column) -> Column:
    """'有' is true, '無' is false, anything else (blanks, other text, null) is null."""
    return F.when(c == "有", F.lit(True)).when(c == "無", F.lit(False))


ZONING_MARKER = "其他:"
SPECIAL_LABEL = "特"


def zoning_text(c: Column) -> Column:
    """Text after the last '其他:' marker, the whole value without one; null becomes '特'."""
    return F.coalesce(F.substring_index(c, ZONING_MARKER, -1), F.lit(SPECIAL_LABEL))
