"""Floor counts written in Chinese numerals, read as integers with Spark built-ins.

The rule reads characters left to right: a digit 零 to 九 sets the pending number, a unit
十, 百, 千, 萬 or 億 adds pending × unit to the total (a bare 十 counts as 1 × 10) and
clears the pending number, and every other character (Arabic digits included) is ignored.
The result is total + pending. Without a loop this is: drop ignored characters, pick the
tokens "digit? unit" and a final lone digit, and sum their values. The last of adjacent
digits wins because only the digit right before a unit, or at the very end, forms a token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = "零一二三四五六七八九"
UNITS = {"十": 10, "百": 100, "千": 1000, "萬": 10_000, "億": 100_000_000}

_KEEP = "[^" + DIGITS + "".join(UNITS) + "]"
_TOKEN = "[" + DIGITS[1:] + "]?[" + "".join(UNITS) + "]|[" + DIGITS + "]$"
_INT_MAX = 2**31 - 1


def _digit_value(ch: Column) -> Column:
    # 0 for 零 and for anything that is not a digit
    return F.instr(F.lit(DIGITS[1:]), ch).cast("bigint")


def _unit_value(ch: Column) -> Column:
    expr = None
    for name, value in UNITS.items():
        expr = (F.when(ch == name, F.lit(value)) if expr is None
                else expr.when(ch == name, F.lit(value)))
    return expr.otherwise(F.lit(0)).cast("bigint")


def _token_value(tok: Column) -> Column:
    first = F.substring(tok, 1, 1)
    second = F.substring(tok, 2, 1)
    return (
        F.when(F.length(tok) == 2, _digit_value(first) * _unit_value(second))
        .when(tok == "十", F.lit(10).cast("bigint"))
        .when(_unit_value(tok) > 0, F.lit(0).cast("bigint"))
        .otherwise(_digit_value(tok))
    )


def chinese_count(c: Column, strip: str = "層") -> Column:
    """Integer value of a count in Chinese numerals such as 二十三層; null gives 0.

    Values beyond the integer range are capped at its maximum.
    """
    kept = F.regexp_replace(F.regexp_replace(c, strip, ""), _KEEP, "")
    tokens = F.regexp_extract_all(kept, F.lit(_TOKEN), 0)
    total = F.aggregate(tokens, F.lit(0).cast("bigint"), lambda acc, t: acc + _token_value(t))
    # least() skips nulls, so the missing case is settled before the cap
    return F.least(F.coalesce(total, F.lit(0).cast("bigint")), F.lit(_INT_MAX)).cast("int")
