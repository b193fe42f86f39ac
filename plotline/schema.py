"""Column names and schemas of the raw release rows and the clean transaction table."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Raw columns of a release data line, in the order of the staged raw table.
RAW_COLUMNS = [
    "district", "deal_target", "address", "land_sqm_total", "land_sqm", "zoning",
    "nonurban_zoning", "nonurban_use", "deal_date", "deal_count", "floor_moved", "floors",
    "building_type", "main_use", "material", "completed", "building_sqm_total", "building_sqm",
    "rooms", "halls", "baths", "has_partition", "has_management", "elevator", "total_price",
    "price_per_sqm", "parking_type", "parking_sqm_paren", "parking_sqm_total", "parking_sqm",
    "parking_price", "remark", "serial_no",
]

RAW_SCHEMA = StructType(
    [StructField("source_path", StringType(), False)]
    + [StructField(c, StringType(), True) for c in RAW_COLUMNS]
)

# Release CSV header names and the column each one fills. The three area columns have
# several spellings across releases; each spelling keeps its own column and the cleaner
# takes the first filled one per row.
HEADER_NAMES = {
    "鄉鎮市區": "district",
    "交易標的": "deal_target",
    "土地位置建物門牌": "address",
    "土地移轉總面積平方公尺": "land_sqm_total",
    "土地面積平方公尺": "land_sqm",
    "都市土地使用分區": "zoning",
    "非都市土地使用分區": "nonurban_zoning",
    "非都市土地使用編定": "nonurban_use",
    "交易年月日": "deal_date",
    "交易筆棟數": "deal_count",
    "移轉層次": "floor_moved",
    "總樓層數": "floors",
    "建物型態": "building_type",
    "主要用途": "main_use",
    "主要建材": "material",
    "建築完成年月": "completed",
    "建物移轉總面積平方公尺": "building_sqm_total",
    "建物總面積平方公尺": "building_sqm",
    "建物現況格局-房": "rooms",
    "建物現況格局-廳": "halls",
    "建物現況格局-衛": "baths",
    "建物現況格局-隔間": "has_partition",
    "有無管理組織": "has_management",
    "電梯": "elevator",
    "總價元": "total_price",
    "單價元平方公尺": "price_per_sqm",
    "車位類別": "parking_type",
    "車位移轉總面積(平方公尺)": "parking_sqm_paren",
    "車位移轉總面積平方公尺": "parking_sqm_total",
    "車位面積平方公尺": "parking_sqm",
    "車位總價元": "parking_price",
    "備註": "remark",
    "編號": "serial_no",
}

# Area columns by spelling, in the order the cleaner prefers them.
AREA_ALIASES = {
    "land_sqm_any": ["land_sqm_total", "land_sqm"],
    "building_sqm_any": ["building_sqm_total", "building_sqm"],
    "parking_sqm_any": ["parking_sqm_paren", "parking_sqm_total", "parking_sqm"],
}

# Text that the release files use for a missing value (the usual CSV reader defaults).
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Transaction kinds: file-name letter and the name used in release documentation.
KINDS = {"a": "中古屋", "b": "新成屋", "c": "租賃屋"}

LOADED_COLUMNS = ["kind", "city_code", "city", "year", "season", "source_path"] + RAW_COLUMNS

CLEAN_SCHEMA = StructType([
    StructField("year", IntegerType()),
    StructField("season", IntegerType()),
    StructField("city", StringType()),
    StructField("district", StringType()),
    StructField("land_type", StringType()),
    StructField("price_per_ping", DoubleType()),
    StructField("address", StringType()),
    StructField("serial_no", StringType()),
    StructField("building_type", StringType()),
    StructField("age_band", IntegerType()),
    StructField("material", StringType()),
    StructField("has_management", BooleanType()),
    StructField("floors", IntegerType()),
    StructField("rooms", IntegerType()),
    StructField("halls", IntegerType()),
    StructField("baths", IntegerType()),
    StructField("has_partition", BooleanType()),
    StructField("land_ping", DoubleType()),
    StructField("building_ping", DoubleType()),
    StructField("total_price", LongType()),
    StructField("parking_ping", DoubleType()),
    StructField("parking_price", LongType()),
    StructField("parking_type", StringType()),
    StructField("parking_price_per_ping", DoubleType()),
    StructField("kind", StringType()),
    StructField("main_use", StringType()),
])

CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

# The fifteen market-segment keys and the four averaged measures of the segment summary.
SEGMENT_KEYS = [
    "year", "season", "city", "district", "land_type", "building_type", "age_band", "material",
    "has_management", "floors", "rooms", "halls", "baths", "has_partition", "parking_type",
]
SEGMENT_MEASURES = ["price_per_ping", "land_ping", "building_ping", "total_price"]

# Category columns profiled for distinct values.
PROFILED_COLUMNS = [
    "land_type", "building_type", "age_band", "material", "has_management", "floors", "rooms",
    "halls", "baths", "has_partition", "parking_type",
]

PERIOD_KEYS = ["kind", "year", "season"]
