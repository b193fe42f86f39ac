"""Label frequencies per kind and quarter, and the rare-label collapse to '特'.

Zoning labels seen fewer than 100 times and material spellings seen fewer than 50 times in
their (kind, year, season) become '特'. The counts come from one aggregation over the kept
rows (partial aggregation before the shuffle, so a dominant label never lands whole in one
task). The resulting label table has one row per (quarter, label). It is stored once, its size is
checked, and it is broadcast to the transactions, which stay where they are. A label table too
large for that meets them in a shuffle join with skew splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotline.functions import zoning_text
from plotline.functions.labels import SPECIAL_LABEL
from plotline.schema import PERIOD_KEYS
from plotline.session import broadcast_if_small, stored

ZONING_THRESHOLD = 100
MATERIAL_THRESHOLD = 50
THRESHOLDS = {"zoning": ZONING_THRESHOLD, "material": MATERIAL_THRESHOLD}


def label_counts(kept: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """n per (kind, year, season, column, value) for zoning text, raw material and the raw
    `extra` columns, non-null values only, from one aggregation."""
    pairs = [
        F.struct(F.lit("zoning").alias("column"), zoning_text(F.col("zoning")).alias("value")),
        F.struct(F.lit("material").alias("column"), F.col("material").alias("value")),
    ] + [F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in (extra or [])]
    return (
        kept.select(*PERIOD_KEYS, F.inline(F.array(*pairs)))
        .where(F.col("value").isNotNull())
        .groupBy(*PERIOD_KEYS, "column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def stored_label_counts(kept: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """`label_counts`, stored and ready to be joined with the rows several times."""
    return broadcast_if_small(stored(label_counts(kept, extra), "label-counts"))


def category_counts(kept: DataFrame) -> DataFrame:
    """n per (kind, year, season, column, value) for zoning text and raw material, nulls skipped."""
    return label_counts(kept)


def rare_label_report(counts: DataFrame, zoning_threshold: int = ZONING_THRESHOLD,
                      material_threshold: int = MATERIAL_THRESHOLD) -> DataFrame:
    """Counted labels below their column's threshold, which the collapse turns into '特'."""
    limit = (F.when(F.col("column") == "zoning", F.lit(zoning_threshold))
             .when(F.col("column") == "material", F.lit(material_threshold)))
    return counts.where(F.col("n") < limit).select(*PERIOD_KEYS, "column", "value", "n")


def collapsed_labels(counts: DataFrame, column: str, threshold: int) -> DataFrame:
    """(kind, year, season, value, collapsed) for one counted column."""
    return (
        counts.where(F.col("column") == column)
        .select(*PERIOD_KEYS, "value",
                F.when(F.col("n") < threshold, F.lit(SPECIAL_LABEL))
                .otherwise(F.col("value")).alias("collapsed"))
    )


def collapse_rare(df: DataFrame, counts: DataFrame, column: str, value_col: str,
                  out: str, threshold: int) -> DataFrame:
    """Add `out`: `value_col` with labels rare in their quarter replaced by '特'; null stays null."""
    labels = collapsed_labels(counts, column, threshold).withColumnsRenamed(
        {k: f"_rl_{k}" for k in PERIOD_KEYS + ["value", "collapsed"]})
    cond = [F.col(k) == F.col(f"_rl_{k}") for k in PERIOD_KEYS] + [
        F.col(value_col) == F.col("_rl_value")]
    joined = df.join(labels, cond, "left")
    return joined.withColumn(out, F.col("_rl_collapsed")).drop(
        *[f"_rl_{k}" for k in PERIOD_KEYS + ["value", "collapsed"]])
