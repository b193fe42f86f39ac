"""Exports of the clean history and the segment summary, and their typed reloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from plotline.operators.summary import ordered_summary
from plotline.schema import CLEAN_SCHEMA, PERIOD_KEYS, SEGMENT_KEYS, SEGMENT_MEASURES


def write_quarter_json(clean: DataFrame, path: str) -> None:
    """One JSON-lines folder per kind and quarter; only the quarters written are replaced.

    Rows are gathered by quarter first, large quarters in several even parts, so each has few files.
    """
    (clean.hint("rebalance", *PERIOD_KEYS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("ignoreNullFields", "false")
     .partitionBy(*PERIOD_KEYS)
     .json(path))


def read_quarter_json(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the per-quarter JSON folders, with kind, year and season from the folder names."""
    return (spark.read.schema(CLEAN_SCHEMA).option("mode", "FAILFAST").json(path)
            .select(*[f.name for f in CLEAN_SCHEMA]))


def write_history_json(clean: DataFrame, path: str) -> None:
    """All quarters as one JSON-lines dataset, replacing the previous dataset whole.

    Every record carries all fields (nulls as JSON null); text is written as UTF-8.
    """
    clean.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_history_json(spark: SparkSession, path: str) -> DataFrame:
    """The JSON history typed by the clean schema, without inference.

    A field absent from a record reads as null; a record that does not fit the schema fails
    the job instead of loading as nulls.
    """
    return spark.read.schema(CLEAN_SCHEMA).option("mode", "FAILFAST").json(path)


_KEY_TYPES = {
    "year": IntegerType(), "season": IntegerType(), "age_band": IntegerType(),
    "floors": IntegerType(), "rooms": IntegerType(), "halls": IntegerType(),
    "baths": IntegerType(), "has_management": BooleanType(), "has_partition": BooleanType(),
}
SUMMARY_SCHEMA = StructType(
    [StructField(k, _KEY_TYPES.get(k, StringType())) for k in SEGMENT_KEYS]
    + [StructField(m, DoubleType()) for m in SEGMENT_MEASURES]
    + [StructField("count", LongType())]
)


def write_summary_csv(summary: DataFrame, path: str) -> None:
    """The summary as headed CSV without an index column, rows in ascending key order.

    Every part file has its own header line, as readers of a CSV folder expect.

    Leading and trailing blanks are kept (the CSV writer trims them by default), since labels
    compare exactly.
    """
    (ordered_summary(summary)
     .write.mode("overwrite").option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def read_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    """The exported summary read back with its declared types."""
    return (spark.read.schema(SUMMARY_SCHEMA).option("header", "true").option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "FAILFAST").csv(path))



