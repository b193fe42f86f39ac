"""Select and tag the loadable data rows of the quarterly releases.

A raw row carries the path of its release file, `{folder}/{city code}_lvr_land_{kind}.csv`.
The folder names the release (`real_estate{ROC year}{season}`). Only files of folders whose
name starts with `real`, of the three transaction kinds, of active cities and listed as
readable are loaded. All path parsing happens on the small table of listed files, and the
raw rows meet it in one broadcast hash join on `source_path`, so the large table is never
regex-parsed or shuffled for loading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotline.functions import null_missing_tokens, to_gregorian_year
from plotline.schema import LOADED_COLUMNS, RAW_COLUMNS
from plotline.session import broadcast_if_small

FOLDER_PATTERN = r"([0-9]{2,3})([1-4])$"
FILE_PATTERN = r"^([a-z])_lvr_land_([abc])\.csv$"
SUBHEADER_PATTERN = r"[A-Za-z]"


def folder_of(path: F.Column) -> F.Column:
    """The part of a path before its last '/' (empty when there is none)."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def file_of(path: F.Column) -> F.Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def period_columns(path: F.Column) -> tuple[F.Column, F.Column]:
    """(year, season) of a release path: Gregorian year and quarter from the folder name.

    Null when the folder does not end in a two- or three-digit ROC year and a season 1-4.
    """
    folder = folder_of(path)
    matches = folder.rlike(FOLDER_PATTERN)
    roc = F.regexp_extract(folder, FOLDER_PATTERN, 1).try_cast("int")
    season = F.regexp_extract(folder, FOLDER_PATTERN, 2).try_cast("int")
    return (
        F.when(matches, to_gregorian_year(roc)).cast("int"),
        F.when(matches, season).cast("int"),
    )


def is_release_folder(path: F.Column) -> F.Column:
    folder = folder_of(path)
    return folder.startswith("real") & folder.rlike(FOLDER_PATTERN)


def active_cities(cities: DataFrame) -> DataFrame:
    """city_code and city of the cities whose files are loaded."""
    return (cities.where(F.col("active")).groupBy("code").agg(F.min("name").alias("city"))
            .withColumnRenamed("code", "city_code"))


def loadable_files(release_files: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per loadable listed file: source_path, kind, city_code, city, year, season.

    Works on the release listing only (thousands of rows), never on the data rows.
    """
    listed = release_files.where(F.col("readable")).select("source_path").dropDuplicates()
    path = F.col("source_path")
    year, season = period_columns(path)
    files = (
        listed.where(is_release_folder(path) & file_of(path).rlike(FILE_PATTERN))
        .select(
            "source_path",
            F.regexp_extract(file_of(path), FILE_PATTERN, 2).alias("kind"),
            F.regexp_extract(file_of(path), FILE_PATTERN, 1).alias("city_code"),
            year.alias("year"),
            season.alias("season"),
        )
    )
    return files.join(active_cities(cities), "city_code", "inner")


def null_tokens_all(raw: DataFrame) -> DataFrame:
    """Every raw text value equal to a missing-value token becomes null."""
    return raw.withColumns({c: null_missing_tokens(F.col(c)) for c in RAW_COLUMNS})


def is_subheader(total_price: F.Column, rooms: F.Column) -> F.Column:
    """The English sub-header line: both total price and room count contain an ASCII letter."""
    return (
        total_price.isNotNull() & rooms.isNotNull()
        & total_price.rlike(SUBHEADER_PATTERN) & rooms.rlike(SUBHEADER_PATTERN)
    )


def drop_subheaders(raw: DataFrame) -> DataFrame:
    """Drop each file's English sub-header line (raw values already token-nulled or not)."""
    tp = null_missing_tokens(F.col("total_price"))
    rooms = null_missing_tokens(F.col("rooms"))
    return raw.where(~F.coalesce(is_subheader(tp, rooms), F.lit(False)))


def load_release_rows(raw: DataFrame, release_files: DataFrame, cities: DataFrame) -> DataFrame:
    """Loadable data rows of all releases, tagged with kind, city and release period.

    Missing-value tokens become null and sub-header lines are dropped; other text is kept as
    written. One output row per kept input row, so repeated rows stay repeated.
    """
    files = broadcast_if_small(loadable_files(release_files, cities))
    rows = raw.where(F.col("source_path").startswith("real")).join(files, "source_path", "inner")
    rows = null_tokens_all(rows)
    rows = rows.where(~F.coalesce(is_subheader(F.col("total_price"), F.col("rooms")), F.lit(False)))
    return rows.select(*LOADED_COLUMNS)


def kind_scan(raw: DataFrame, kind: str = "a") -> DataFrame:
    """Raw rows of one kind's per-city files in every folder whose name starts with 'real'."""
    if kind not in ("a", "b", "c"):
        raise ValueError(f"unknown transaction kind {kind!r}; expected 'a', 'b' or 'c'")
    path = F.col("source_path")
    pattern = rf"^[a-z]_lvr_land_{kind}\.csv$"
    return raw.where(path.startswith("real") & folder_of(path).startswith("real")
                     & file_of(path).rlike(pattern))


def city_lookup(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """city_code (first letter of the file name) and city for rows of active, listed cities."""
    tagged = raw.withColumn("city_code", F.substring(file_of(F.col("source_path")), 1, 1))
    return tagged.join(broadcast_if_small(active_cities(cities)), "city_code", "inner")


def quarter_range_scan(loaded: DataFrame, start: int, end: int) -> DataFrame:
    """Loaded rows of release years start <= year < end; years above 1000 are Gregorian, else ROC."""
    lo = start if start > 1000 else start + 1911
    hi = end if end > 1000 else end + 1911
    return loaded.where((F.col("year") >= lo) & (F.col("year") < hi))
