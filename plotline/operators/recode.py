"""Category dictionaries (zoning, parking, material) applied as joins with the rules table.

The rules table has columns dictionary, raw_value (null for the rule that applies to a missing
value) and label. Joins use null-safe equality so the null rule matches missing values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotline.session import broadcast_if_small


def rules_for(recode_rules: DataFrame, dictionary: str) -> DataFrame:
    """(raw_value, label) of one dictionary, one row per raw value."""
    return (
        recode_rules.where(F.col("dictionary") == dictionary)
        .groupBy("raw_value").agg(F.min("label").alias("label"))
    )


def recode(df: DataFrame, column: str, recode_rules: DataFrame, dictionary: str,
           out: str, keep_unlisted: bool) -> DataFrame:
    """Add `out`: the dictionary label of `column` (null-safe match).

    Unlisted values become null, or stay unchanged when `keep_unlisted`.
    """
    rules = broadcast_if_small(
        rules_for(recode_rules, dictionary)
        .withColumnRenamed("raw_value", "_rule_raw").withColumnRenamed("label", "_rule_label")
    )
    joined = df.join(rules, F.col(column).eqNullSafe(F.col("_rule_raw")), "left")
    label = F.col("_rule_label")
    if keep_unlisted:
        label = F.coalesce(label, F.col(column))
    return joined.withColumn(out, label).drop("_rule_raw", "_rule_label")
