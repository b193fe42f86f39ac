"""Release CSV files whose header order and spelling change between releases.

A multi-file CSV read binds columns by position, which silently swaps values when files order
their headers differently. So files are read by position, all those with equally many columns in
one scan, and each row then takes its values from the places that its file's header gives them. A
name missing from a header reads as null.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from plotline.schema import HEADER_NAMES, RAW_COLUMNS
from plotline.session import broadcast_if_small

# Never present in release files; lets a quoted "" read as an empty string and an empty
# unquoted field read as null.
_NULL_SENTINEL = "\u0001"
BOM = "\ufeff"


def header_to_columns(header: list[str]) -> list[str]:
    """Raw column names for a CSV header (byte-order mark removed, unknown names kept apart)."""
    out = []
    for i, name in enumerate(header):
        name = name.lstrip(BOM) if i == 0 else name
        out.append(HEADER_NAMES.get(name.strip(), f"_unlisted_{i}"))
    return out


def present_files(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """(source_path) of the files under `root` matching `pattern`, listed without reading them."""
    root_uri = _qualified(spark, root)
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(root)
        .select(_relative(F.col("path"), root_uri).alias("source_path"))
    )


def _qualified(spark: SparkSession, root: str) -> str:
    """`root` with a URI scheme, as Spark reports file paths."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root.rstrip("/"))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _relative(path: F.Column, root_uri: str) -> F.Column:
    """Path below the root folder, independent of 'file:/x' or 'file:///x' spelling."""
    tail = root_uri.split(":", 1)[1].lstrip("/") if ":" in root_uri else root_uri.lstrip("/")
    return F.regexp_extract(path, "^[a-zA-Z][a-zA-Z0-9+.-]*:/*" + _regex_escape(tail) + "/(.*)$", 1)


def _regex_escape(s: str) -> str:
    import re
    return re.escape(s)


def read_release_csvs(spark: SparkSession, root: str, release_files: DataFrame) -> DataFrame:
    """Raw rows (source_path and the raw text columns) of every readable listed CSV under `root`.

    Files absent under `root` are skipped. A malformed file fails the read.
    """
    root = root.rstrip("/")
    present = present_files(spark, root)
    listed = (release_files.where(F.col("readable"))
              .select("source_path", "header")
              .join(present, "source_path", "inner"))
    # One row per listed file: the read plan needs the file names and their places on the driver.
    widths: dict[int, list[tuple[str, list[int | None]]]] = defaultdict(list)
    for row in listed.collect():
        names = header_to_columns(row["header"])
        widths[len(names)].append((row["source_path"], [names.index(c) if c in names else None for c in RAW_COLUMNS]))
    root_uri = _qualified(spark, root)
    out = spark.createDataFrame([], StructType([StructField(c, StringType()) for c in ["source_path", *RAW_COLUMNS]]))
    for width, files in sorted(widths.items()):
        fields = [f"_{i}" for i in range(width)]
        values = (
            spark.read.schema(StructType([StructField(f, StringType()) for f in fields]))
            .option("header", "true")
            .option("multiLine", "true")
            .option("escape", '"')
            .option("nullValue", _NULL_SENTINEL)
            .option("mode", "FAILFAST")
            .csv([f"{root}/{path}" for path in sorted({path for path, _ in files})])
            .select(_relative(F.col("_metadata.file_path"), root_uri).alias("source_path"), F.array(*fields).alias("values"))
        )
        places = broadcast_if_small(spark.createDataFrame(files, "source_path string, places array<int>"))
        out = out.union(values.join(places, "source_path").select(
            "source_path", *[F.get("values", F.get("places", F.lit(i))).alias(c) for i, c in enumerate(RAW_COLUMNS)]))
    return out
