"""Rows whose numbers do not parse are set aside, naming the failing columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotline.functions import is_decimal_text, is_integer_text

# Checked columns in report order, and whether a fraction is allowed.
NUMERIC_CHECKS = [
    ("price_per_sqm", False),
    ("land_sqm_total", False),
    ("land_sqm", False),
    ("building_sqm_total", False),
    ("building_sqm", False),
    ("parking_sqm_paren", False),
    ("parking_sqm_total", False),
    ("parking_sqm", False),
    ("total_price", True),
    ("parking_price", True),
    ("rooms", True),
    ("halls", True),
    ("baths", True),
]


def failed_columns() -> F.Column:
    """Names of the checked columns whose non-null value does not parse, in check order."""
    checks = []
    for name, whole in NUMERIC_CHECKS:
        ok = is_integer_text(F.col(name)) if whole else is_decimal_text(F.col(name))
        checks.append(F.when(F.col(name).isNotNull() & ~ok, F.lit(name)))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def with_failures(loaded: DataFrame) -> DataFrame:
    """Loaded rows without a remark, with `failed_columns` added."""
    return loaded.where(F.col("remark").isNull()).withColumn("failed_columns", failed_columns())


def quarantine_rows(loaded: DataFrame) -> DataFrame:
    """Loaded rows without a remark that have at least one unparsable number."""
    return with_failures(loaded).where(F.size("failed_columns") > 0)


def kept_rows(loaded: DataFrame) -> DataFrame:
    """Loaded rows without a remark whose numbers all parse: the input of the cleaner."""
    return with_failures(loaded).where(F.size("failed_columns") == 0).drop("failed_columns")
