"""Equal-width histograms of a measure per district over each district's own range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotline.session import broadcast_if_small, stored


def group_histogram(df: DataFrame, measure: str = "building_ping", by: str = "district",
                    bins: int = 120, upper_limit: float | None = 2_000_000) -> DataFrame:
    """One row per group and bin: lower and upper edges and the count of values.

    Values below `upper_limit` (nulls excluded) are binned. A group's range is its least and
    greatest value, widened by 0.5 each way when they are equal. Bins are half-open except the
    last, which includes the maximum. Every bin appears, with count 0 when empty. Ranges come
    from one aggregation, which is stored and broadcast after a check of its size; bin counts are
    combined map-side. So the values of a dominant district are never gathered in one task.
    """
    v = F.col(measure).cast("double")
    # inside a struct a missing group joins with itself
    values = df.select(F.struct(F.col(by).alias("key")).alias("_g"), v.alias("_v")).where(F.col("_v").isNotNull())
    if upper_limit is not None:
        values = values.where(F.col("_v") < F.lit(upper_limit))
    ranges = values.groupBy("_g").agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    ranges = broadcast_if_small(stored(ranges.select(
        "_g",
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"),
    ), "ranges"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    binned = values.join(ranges, "_g", "inner").select(
        "_g",
        F.least(F.floor((F.col("_v") - F.col("_lo")) / width), F.lit(bins - 1)).cast("int").alias("_b"),
    )
    counts = binned.groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("_g", "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("_b"))
    return (
        grid.join(counts, ["_g", "_b"], "left")
        .select(
            F.col("_g.key").alias(by),
            F.col("_b").alias("bin"),
            (F.col("_lo") + F.col("_b") * width).alias("lower"),
            (F.col("_lo") + (F.col("_b") + 1) * width).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )
