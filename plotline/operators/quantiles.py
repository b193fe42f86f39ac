"""Exact and approximate quantiles of a measure, computed on the cluster.

Exact quantiles use linear interpolation between order statistics: with n non-null values
sorted ascending, q falls at h = (n - 1) q, between x[floor(h)] and x[floor(h) + 1].

Each distinct value is counted once. The counts are dealt out by ranges of values and stored with
the number of their range. Summing each range shows which one holds a wanted rank, and only there
are values ranked. Range sums and the wanted values are all that reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType
from pyspark.sql.window import Window

from plotline.session import stored

APPROX_ACCURACY = 10_000


def order_statistics(counts: DataFrame, ranks: list[int]) -> dict[int, float]:
    """Values at 0-based `ranks` of a column given as stored (part, v, c).

    `c` is how often the value `v` occurs, and `part` numbers ranges of successive values.
    """
    sums = counts.groupBy("part").agg(F.sum("c").alias("n"), F.min("v").alias("least")).orderBy("least").collect()
    wanted, below = [], 0
    for r in sums:
        wanted += [(r["part"], rank, rank - below) for rank in set(ranks) if below <= rank < below + r["n"]]
        below += r["n"]
    upto = F.sum("c").over(Window.partitionBy("part").orderBy("v"))
    ranked = counts.where(F.col("part").isin([part for part, _, _ in wanted])).withColumn("upto", upto)
    places = counts.sparkSession.createDataFrame(wanted, "part int, rank long, place long")
    found = ranked.join(F.broadcast(places), "part").where((F.col("upto") > F.col("place")) & (F.col("upto") - F.col("c") <= F.col("place")))
    return {r["rank"]: r["v"] for r in found.select("rank", "v").collect()}


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Stored (part, v, c) of the non-null values of `column`, for `order_statistics`."""
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    counted = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    return stored(counted.repartitionByRange("v").withColumn("part", F.spark_partition_id()), "value-counts")


def exact_quantiles(df: DataFrame, column: str, probs: list[float]) -> tuple[list, int]:
    """Interpolated quantiles of the non-null values of `column`, and their count."""
    counts = value_counts(df, column)
    n = int(counts.agg(F.sum("c")).first()[0] or 0)
    if n == 0:
        return [None for _ in probs], 0
    lower = [math.floor((n - 1) * q) for q in probs]
    found = order_statistics(counts, [*lower, *(min(i + 1, n - 1) for i in lower)])
    out = []
    for q, i in zip(probs, lower):
        x0, x1 = found[i], found[min(i + 1, n - 1)]
        out.append(x0 + ((n - 1) * q - i) * (x1 - x0))
    return out, n


BOUNDS_SCHEMA = StructType([
    StructField("p05", DoubleType()), StructField("p95", DoubleType()), StructField("n", LongType()),
])


def quantile_bounds(spark: SparkSession, df: DataFrame, column: str = "building_ping",
                    low: float = 0.05, high: float = 0.95) -> DataFrame:
    """One row: exact interpolated low and high quantiles of `column` and the value count."""
    (p_lo, p_hi), n = exact_quantiles(df, column, [low, high])
    return spark.createDataFrame([(p_lo, p_hi, n)], BOUNDS_SCHEMA)


def trim_between(df: DataFrame, column: str, lo: float | None, hi: float | None) -> DataFrame:
    """Rows with lo < column < hi (strict; nulls and missing bounds fail)."""
    if lo is None or hi is None:
        return df.where(F.lit(False))
    return df.where((F.col(column) > F.lit(lo)) & (F.col(column) < F.lit(hi)))


def quantile_trim(df: DataFrame, column: str = "building_ping", low: float = 0.05,
                  high: float = 0.95) -> DataFrame:
    """Rows strictly inside the exact low/high quantile band of the whole input."""
    (p_lo, p_hi), _ = exact_quantiles(df, column, [low, high])
    return trim_between(df, column, p_lo, p_hi)


def approx_quantile_bounds(df: DataFrame, column: str = "building_ping", low: float = 0.05,
                           high: float = 0.95, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One row: approximate low and high quantiles (rank error about 1 / accuracy) and exact n."""
    v = F.col(column).cast("double")
    return df.where(v.isNotNull()).agg(
        F.percentile_approx(v, [low, high], accuracy).alias("_p"),
        F.count(F.lit(1)).alias("n"),
    ).select(F.col("_p")[0].alias("p05"), F.col("_p")[1].alias("p95"), "n")


def approx_group_median(df: DataFrame, keys: list[str], column: str = "price_per_ping",
                        accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate median of `column` per group, with the exact count of its values."""
    v = F.col(column).cast("double")
    return df.where(v.isNotNull()).groupBy(*keys).agg(
        F.percentile_approx(v, 0.5, accuracy).alias("median_price"),
        F.count(F.lit(1)).alias("n"),
    )
