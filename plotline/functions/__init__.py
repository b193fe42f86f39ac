"""Column expressions for the release fields: parsing, unit conversion, labels and bands.

Every function maps Columns to a Column built from Spark SQL built-ins, so it runs inside
whole-stage code generation on the executors; none of them calls back into Python.
"""

from plotline.functions.numbers import (
    is_decimal_text,
    is_integer_text,
    parse_decimal,
    parse_integer,
)
from plotline.functions.units import (
    PRICE_SQM_TO_PING,
    SQM_TO_PING,
    area_to_ping,
    parking_unit_price,
    price_per_ping,
    to_gregorian_year,
    to_roc_year,
)
from plotline.functions.labels import (
    building_type_label,
    null_missing_tokens,
    yes_no_flag,
    zoning_text,
)
from plotline.functions.numerals import chinese_count
from plotline.functions.dates import building_age, roc_date, roc_date_quarter
from plotline.functions.bands import capped_band
from plotline.functions.text import half_width, stripped, without_white_space

__all__ = [
    "PRICE_SQM_TO_PING", "SQM_TO_PING", "area_to_ping", "building_age", "building_type_label",
    "capped_band", "chinese_count", "half_width", "is_decimal_text", "is_integer_text",
    "null_missing_tokens", "parking_unit_price", "parse_decimal", "parse_integer", "price_per_ping",
    "roc_date", "roc_date_quarter", "stripped", "to_gregorian_year", "to_roc_year",
    "without_white_space", "yes_no_flag", "zoning_text",
]
