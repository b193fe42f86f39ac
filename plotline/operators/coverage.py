"""Which city files of every quarter loaded, were empty or unreadable, or never arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotline.operators.revisions import quarter_number
from plotline.schema import KINDS
from plotline.sources.release_rows import FILE_PATTERN, active_cities, file_of, is_release_folder, period_columns


def listed_files(release_files: DataFrame) -> DataFrame:
    """Every listed file of a valid release folder: year, season, kind, city_code, readable.

    Kind and city are null where the file name isn't that of a city file. A file listed twice counts
    once, as readable if one of its entries is.
    """
    path = F.col("source_path")
    year, season = period_columns(path)
    name = F.when(file_of(path).rlike(FILE_PATTERN), file_of(path))
    files = release_files.where(is_release_folder(path)).groupBy("source_path").agg(F.max(F.coalesce("readable", F.lit(False))).alias("readable"))
    return files.select(year.alias("year"), season.alias("season"), F.regexp_extract(name, FILE_PATTERN, 2).alias("kind"),
                        F.regexp_extract(name, FILE_PATTERN, 1).alias("city_code"), "readable")


def release_coverage(loaded: DataFrame, release_files: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per kind, quarter and active city, from the first to the last listed quarter.

    The calendar has no gaps, so files that never arrived show up as 'missing'.
    """
    files = listed_files(release_files)
    quarter = quarter_number(F.col("year"), F.col("season"))
    first, last = files.agg(F.min(quarter), F.max(quarter)).first()
    quarters = F.array() if first is None else F.sequence(F.lit(first), F.lit(last))
    slots = (active_cities(cities).withColumn("kind", F.explode(F.array(*map(F.lit, KINDS))))
             .withColumn("quarter", F.explode(quarters.cast("array<int>")))
             .select("kind", F.floor(F.col("quarter") / 4).cast("int").alias("year"), (F.col("quarter") % 4 + 1).cast("int").alias("season"),
                     "city_code", "city"))
    key = ["kind", "year", "season", "city_code"]
    counts = files.groupBy(*key).agg(F.count(F.lit(1)).alias("n_files"), F.count_if(~F.col("readable")).alias("n_unreadable"))
    rows = loaded.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
    found = slots.join(counts, key, "left").join(rows, key, "left").fillna(0, ["n_files", "n_unreadable", "n_rows"])
    status = (F.when(F.col("n_rows") > 0, "loaded").when(F.col("n_files") > F.col("n_unreadable"), "empty")
              .when(F.col("n_files") > 0, "unreadable").otherwise("missing"))
    return found.select(*key, "city", "n_files", "n_unreadable", "n_rows", status.alias("status"))
