"""Calendar and unit conversions: ROC years, square metres to ping, unit prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plotline.functions.numbers import parse_decimal, parse_integer

# One square metre is 0.3025 ping. The price factor 3.30579 is the published rounding of
# 1 / 0.3025 and is kept as written so unit prices match the releases' own arithmetic.
SQM_TO_PING = 0.3025
PRICE_SQM_TO_PING = 3.30579

ROC_OFFSET = 1911


def to_roc_year(year: Column) -> Column:
    """A year above 1000 is Gregorian and becomes ROC; 1000 or below is already ROC."""
    return F.when(year > 1000, year - ROC_OFFSET).otherwise(year)


def to_gregorian_year(year: Column) -> Column:
    """A year of 1000 or below is ROC and becomes Gregorian; larger years are kept."""
    return F.when(year > 1000, year).otherwise(year + ROC_OFFSET)


def price_per_ping(price_per_sqm_text: Column) -> Column:
    """Unit price per m² (text) to unit price per ping (double)."""
    return parse_decimal(price_per_sqm_text) * F.lit(PRICE_SQM_TO_PING)


def area_to_ping(sqm_text: Column) -> Column:
    """Area in m² (text) to ping (double)."""
    return parse_decimal(sqm_text) * F.lit(SQM_TO_PING)


def parking_unit_price(parking_price_text: Column, parking_ping: Column) -> Column:
    """Parking price per whole ping: the divisor is the parking area truncated toward zero.

    Null when either input is missing or the truncated area is 0.
    """
    price = parse_integer(parking_price_text)
    whole_ping = parking_ping.try_cast("bigint")
    return F.when(whole_ping != 0, price.cast("double") / whole_ping.cast("double"))
