"""Profiles of the category columns: distinct values, distinct counts and drift per quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotline.schema import PROFILED_COLUMNS


def _long_values(df: DataFrame, columns: list[str], keys: list[str]) -> DataFrame:
    """(keys..., column, value) with the value as text; booleans as 'true' or 'false'."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns
    ])
    return df.select(*keys, F.inline(pairs))


def distinct_values(clean: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (column, distinct value); null is a value of its own."""
    return _long_values(clean, list(columns or PROFILED_COLUMNS), []).distinct()


def distinct_counts(clean: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct values per column, counting null as one value when present."""
    return (
        distinct_values(clean, columns)
        .groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct"))
    )


def category_drift(clean: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per quarter and column: distinct values (null counted once) and rows with null."""
    per_value = (
        _long_values(clean, list(columns or PROFILED_COLUMNS), ["year", "season"])
        .groupBy("year", "season", "column", "value")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_value.groupBy("year", "season", "column").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("n_null"),
    )


def approx_distinct_counts(clean: DataFrame, columns: list[str] | None = None,
                           rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Estimated distinct values per column (null counted as one value when present).

    One pass of HyperLogLog++ sketches (relative standard deviation `rsd`, combined
    map-side). Columns whose estimate is under `exact_below` are then counted exactly, which
    for such low cardinality is a small aggregation, so small counts are exact.
    """
    columns = list(columns or PROFILED_COLUMNS)
    row = clean.agg(*[
        F.approx_count_distinct(c, rsd).alias(f"_a_{i}") for i, c in enumerate(columns)
    ], *[
        F.max(F.col(c).isNull().cast("int")).alias(f"_n_{i}") for i, c in enumerate(columns)
    ]).first()
    estimates = {}
    small = []
    for i, c in enumerate(columns):
        est = (row[f"_a_{i}"] or 0) + (row[f"_n_{i}"] or 0)
        estimates[c] = est
        if est < exact_below:
            small.append(c)
    spark = clean.sparkSession
    if small:
        for r in distinct_counts(clean, small).collect():
            estimates[r["column"]] = r["n_distinct"]
    return spark.createDataFrame([(c, int(estimates[c])) for c in columns],
                                 "column string, n_distinct bigint")
