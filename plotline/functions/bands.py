"""Capped bands for ages and layout counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def capped_band(value: Column, width: int, n_bands: int = 10) -> Column:
    """0 for null or negative values, else floor(value / width) * width, capped at n_bands * width."""
    v = F.coalesce(value.cast("bigint"), F.lit(0).cast("bigint"))
    banded = F.floor(v / F.lit(width)) * F.lit(width)
    return (
        F.when(v < 0, F.lit(0))
        .otherwise(F.least(banded, F.lit(n_bands * width).cast("bigint")))
        .cast("int")
    )
