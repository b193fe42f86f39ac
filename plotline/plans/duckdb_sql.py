"""Plain SQL (DuckDB dialect) stating what several jobs return, over the input tables as views.

Each constant is a complete query over views named deal_rows, release_files, cities and
recode_rules. They are written row by row and with window counts, independently of the
Spark plans, and the tests compare the jobs with them.
"""

from __future__ import annotations

from plotline.schema import MISSING_TOKENS, RAW_COLUMNS, SEGMENT_KEYS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_NULLED = ",\n    ".join(
    f"CASE WHEN d.{c} IN ({_TOKENS}) THEN NULL ELSE d.{c} END AS {c}" for c in RAW_COLUMNS)

# Loadable rows of every release, tagged with kind, city and period.
LOADED_ROWS_SQL = f"""
WITH listed AS (
  SELECT DISTINCT source_path,
         regexp_extract(source_path, '^(.*)/[^/]*$', 1) AS folder,
         regexp_extract(source_path, '[^/]*$', 0) AS file
  FROM release_files WHERE readable
), files AS (
  SELECT source_path,
         regexp_extract(file, '^([a-z])_lvr_land_([abc])\\.csv$', 2) AS kind,
         regexp_extract(file, '^([a-z])_lvr_land_([abc])\\.csv$', 1) AS city_code,
         CAST(regexp_extract(folder, '([0-9]{{2,3}})([1-4])$', 1) AS INTEGER) + 1911 AS year,
         CAST(regexp_extract(folder, '([0-9]{{2,3}})([1-4])$', 2) AS INTEGER) AS season
  FROM listed
  WHERE starts_with(folder, 'real') AND regexp_matches(folder, '([0-9]{{2,3}})([1-4])$')
    AND regexp_matches(file, '^([a-z])_lvr_land_([abc])\\.csv$')
), active AS (
  SELECT code, min(name) AS name FROM cities WHERE active GROUP BY code
), nulled AS (
  SELECT f.kind, f.city_code, a.name AS city, f.year, f.season, d.source_path,
    {_NULLED}
  FROM deal_rows d JOIN files f ON d.source_path = f.source_path
  JOIN active a ON a.code = f.city_code
)
SELECT * FROM nulled
WHERE NOT coalesce(total_price IS NOT NULL AND rooms IS NOT NULL
                   AND regexp_matches(total_price, '[A-Za-z]')
                   AND regexp_matches(rooms, '[A-Za-z]'), false)
"""

_DEC = "'^[+-]?[0-9]+(\\.[0-9]+)?$'"
_INT = "'^[+-]?[0-9]+$'"
_CHECKS = [
    ("price_per_sqm", _DEC), ("land_sqm_total", _DEC), ("land_sqm", _DEC),
    ("building_sqm_total", _DEC), ("building_sqm", _DEC), ("parking_sqm_paren", _DEC),
    ("parking_sqm_total", _DEC), ("parking_sqm", _DEC), ("total_price", _INT),
    ("parking_price", _INT), ("rooms", _INT), ("halls", _INT), ("baths", _INT),
]
_FAILED = " AND ".join(f"({c} IS NULL OR regexp_matches(trim({c}), {p}))" for c, p in _CHECKS)
_FAILED_LIST = ", ".join(
    f"CASE WHEN {c} IS NOT NULL AND NOT regexp_matches(trim({c}), {p}) THEN '{c}' END"
    for c, p in _CHECKS)

# Loaded rows without a remark whose numbers do not all parse, with the failing columns.
QUARANTINE_ROWS_SQL = f"""
WITH loaded AS ({LOADED_ROWS_SQL})
SELECT *, list_filter([{_FAILED_LIST}], lambda x: x IS NOT NULL) AS failed_columns
FROM loaded WHERE remark IS NULL AND NOT ({_FAILED})
"""

_DIGITS = "一二三四五六七八九"
_FLOOR_TOKENS = (
    "regexp_extract_all(regexp_replace(regexp_replace(coalesce(floors, ''), '層', '', 'g'), "
    "'[^零一二三四五六七八九十百千萬億]', '', 'g'), "
    "'[一二三四五六七八九]?[十百千萬億]|[零一二三四五六七八九]$')"
)
_UNIT = ("CASE {u} WHEN '十' THEN 10 WHEN '百' THEN 100 WHEN '千' THEN 1000 "
         "WHEN '萬' THEN 10000 WHEN '億' THEN 100000000 ELSE 0 END")
_TOKEN_VALUE = (
    f"CASE WHEN length(t) = 2 THEN instr('{_DIGITS}', t[1]) * "
    + _UNIT.format(u="t[2]")
    + f" WHEN t = '十' THEN 10 WHEN ({_UNIT.format(u='t')}) > 0 THEN 0 "
    f"ELSE instr('{_DIGITS}', t) END"
)
_FLOOR_COUNT = f"coalesce(list_sum(list_transform({_FLOOR_TOKENS}, lambda t: {_TOKEN_VALUE})), 0)"


def _band(expr: str, width: int) -> str:
    return (f"CAST(CASE WHEN ({expr}) IS NULL OR ({expr}) < 0 THEN 0 "
            f"ELSE least((({expr}) // {width}) * {width}, {10 * width}) END AS INTEGER)")


_AGE = ("CASE WHEN regexp_matches(CASE WHEN length(completed) > 4 THEN "
        "left(completed, length(completed) - 4) ELSE '' END, '^[+-]?[0-9]+$') "
        "THEN 2024 - 1911 - CAST(left(completed, length(completed) - 4) AS INTEGER) ELSE -1 END")

# The clean transaction table of all kinds (as_of_year 2024).
CLEAN_ROWS_SQL = f"""
WITH loaded AS ({LOADED_ROWS_SQL}),
kept AS (
  SELECT *, coalesce(CASE WHEN contains(zoning, '其他:') THEN string_split(zoning, '其他:')[-1]
                          ELSE zoning END, '特') AS zoning_text
  FROM loaded WHERE remark IS NULL AND {_FAILED}
), counted AS (
  SELECT *,
    count(*) OVER (PARTITION BY kind, year, season, zoning_text) AS zoning_n,
    count(material) OVER (PARTITION BY kind, year, season, material) AS material_n
  FROM kept
), collapsed AS (
  SELECT *,
    CASE WHEN zoning_n < 100 THEN '特' ELSE zoning_text END AS zoning_c,
    CASE WHEN material IS NULL THEN NULL WHEN material_n < 50 THEN '特' ELSE material END AS material_c,
    CAST(trim(parking_price) AS BIGINT) AS parking_price_n,
    CAST(coalesce(parking_sqm_paren, parking_sqm_total, parking_sqm) AS DOUBLE) * 0.3025 AS parking_ping_n
  FROM counted
)
SELECT
  CAST(year AS INTEGER) AS year, CAST(season AS INTEGER) AS season, city, district,
  zr.label AS land_type,
  CAST(trim(price_per_sqm) AS DOUBLE) * 3.30579 AS price_per_ping,
  address, serial_no,
  CASE WHEN building_type IS NULL THEN NULL ELSE split_part(building_type, '(', 1) END AS building_type,
  {_band(_AGE, 10)} AS age_band,
  coalesce(mr.label, material_c) AS material,
  CASE WHEN has_management = '有' THEN true WHEN has_management = '無' THEN false END AS has_management,
  {_band(_FLOOR_COUNT, 1)} AS floors,
  {_band("CAST(trim(rooms) AS BIGINT)", 1)} AS rooms,
  {_band("CAST(trim(halls) AS BIGINT)", 1)} AS halls,
  {_band("CAST(trim(baths) AS BIGINT)", 1)} AS baths,
  CASE WHEN has_partition = '有' THEN true WHEN has_partition = '無' THEN false END AS has_partition,
  CAST(trim(coalesce(land_sqm_total, land_sqm)) AS DOUBLE) * 0.3025 AS land_ping,
  CAST(trim(coalesce(building_sqm_total, building_sqm)) AS DOUBLE) * 0.3025 AS building_ping,
  CAST(trim(total_price) AS BIGINT) AS total_price,
  parking_ping_n AS parking_ping,
  parking_price_n AS parking_price,
  pr.label AS parking_type,
  CASE WHEN trunc(parking_ping_n) <> 0 THEN parking_price_n / trunc(parking_ping_n) END
    AS parking_price_per_ping,
  kind, main_use
FROM collapsed
LEFT JOIN (SELECT raw_value, min(label) AS label FROM recode_rules WHERE dictionary = 'zoning'
           GROUP BY raw_value) zr ON zr.raw_value = zoning_c
LEFT JOIN (SELECT raw_value, min(label) AS label FROM recode_rules WHERE dictionary = 'material'
           GROUP BY raw_value) mr ON mr.raw_value IS NOT DISTINCT FROM material_c
LEFT JOIN (SELECT raw_value, min(label) AS label FROM recode_rules WHERE dictionary = 'parking'
           GROUP BY raw_value) pr ON pr.raw_value IS NOT DISTINCT FROM parking_type
"""

RESALE_HISTORY_SQL = f"SELECT * FROM ({CLEAN_ROWS_SQL}) WHERE kind = 'a'"

_KEYS = ", ".join(SEGMENT_KEYS)
_KEYS_NOT_NULL = " AND ".join(f"{k} IS NOT NULL" for k in SEGMENT_KEYS)

# Means and counts per market segment of the resale history.
SEGMENT_SUMMARY_SQL = f"""
SELECT {_KEYS},
  avg(price_per_ping) AS price_per_ping, avg(land_ping) AS land_ping,
  avg(building_ping) AS building_ping, avg(CAST(total_price AS DOUBLE)) AS total_price,
  count(*) AS count
FROM ({RESALE_HISTORY_SQL}) WHERE {_KEYS_NOT_NULL}
GROUP BY {_KEYS}
"""

# Loaded, remark, rejected and clean row counts per kind and quarter.
LOAD_REPORT_SQL = f"""
WITH loaded AS ({LOADED_ROWS_SQL})
SELECT kind, year, season, count(*) AS n_rows,
  count(remark) AS n_remark,
  count(*) FILTER (WHERE remark IS NULL AND NOT ({_FAILED})) AS n_rejected,
  count(*) FILTER (WHERE remark IS NULL AND {_FAILED}) AS n_clean
FROM loaded GROUP BY kind, year, season
"""

# Interpolated 5th and 95th percentiles of resale building area.
QUANTILE_BOUNDS_SQL = f"""
SELECT quantile_cont(building_ping, 0.05) AS p05, quantile_cont(building_ping, 0.95) AS p95,
       count(building_ping) AS n
FROM ({RESALE_HISTORY_SQL})
"""

# Trimmed yearly residential mean building area per district.
DISTRICT_TREND_SQL = f"""
WITH h AS ({RESALE_HISTORY_SQL}),
b AS (SELECT quantile_cont(building_ping, 0.05) AS lo, quantile_cont(building_ping, 0.95) AS hi FROM h)
SELECT district, year, avg(building_ping) AS mean_value
FROM h, b
WHERE main_use = '住家用' AND building_ping > lo AND building_ping < hi AND year >= 2012
GROUP BY district, year
"""

# Mean building area per district and year, without filters.
DISTRICT_YEAR_MEAN_SQL = f"""
SELECT district, year, avg(building_ping) AS mean_value, count(building_ping) AS n
FROM ({RESALE_HISTORY_SQL}) WHERE building_ping IS NOT NULL GROUP BY district, year
"""

_PROFILED = ["land_type", "building_type", "age_band", "material", "has_management", "floors",
             "rooms", "halls", "baths", "has_partition", "parking_type"]
_UNION = " UNION ".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value FROM h" for c in _PROFILED)

# Distinct values of the profiled columns (null included) of the resale history.
DISTINCT_VALUES_SQL = f"""
WITH h AS ({RESALE_HISTORY_SQL})
SELECT DISTINCT "column", value FROM ({_UNION})
"""

# Number of distinct values per profiled column, null counted once.
DISTINCT_COUNTS_SQL = f"""
SELECT "column", count(*) AS n_distinct FROM ({DISTINCT_VALUES_SQL}) GROUP BY "column"
"""

# Label counts per kind and quarter behind the rare-label rules.
CATEGORY_COUNTS_SQL = f"""
WITH loaded AS ({LOADED_ROWS_SQL}),
kept AS (
  SELECT kind, year, season,
         coalesce(CASE WHEN contains(zoning, '其他:') THEN string_split(zoning, '其他:')[-1]
                       ELSE zoning END, '特') AS zoning_text, material
  FROM loaded WHERE remark IS NULL AND {_FAILED}
)
SELECT kind, year, season, 'zoning' AS "column", zoning_text AS value, count(*) AS n
FROM kept GROUP BY ALL
UNION ALL
SELECT kind, year, season, 'material', material, count(*) FROM kept
WHERE material IS NOT NULL GROUP BY ALL
"""

# Rows per raw file, distinct full rows and repeats.
REPEATED_ROW_REPORT_SQL = """
SELECT source_path, sum(c) AS n_rows, count(*) AS n_distinct, sum(c) - count(*) AS n_repeated
FROM (SELECT source_path, count(*) AS c FROM deal_rows GROUP BY ALL_COLUMNS_PLACEHOLDER)
GROUP BY source_path
""".replace("ALL_COLUMNS_PLACEHOLDER", ", ".join(["source_path"] + RAW_COLUMNS))

# Deal counts and mean prices per kind, quarter and city.
QUARTERLY_CITY_STATS_SQL = f"""
SELECT kind, year, season, city, count(*) AS n, count(price_per_ping) AS n_with_price,
  avg(price_per_ping) AS mean_price_per_ping, avg(CAST(total_price AS DOUBLE)) AS mean_total_price
FROM ({CLEAN_ROWS_SQL}) GROUP BY kind, year, season, city
"""

# Latest release per serial number of the resale files (key columns only).
LATEST_DEAL_QUARTER_SQL = f"""
SELECT serial_no, max(year * 10 + season) // 10 AS year, max(year * 10 + season) % 10 AS season
FROM ({LOADED_ROWS_SQL}) WHERE kind = 'a' AND serial_no IS NOT NULL GROUP BY serial_no
"""


def _dec(c: str) -> str:
    return f"CASE WHEN regexp_matches(trim({c}), {_DEC}) THEN CAST(trim({c}) AS DOUBLE) END"


def _int(c: str) -> str:
    return f"CASE WHEN regexp_matches(trim({c}), {_INT}) THEN TRY_CAST(trim({c}) AS BIGINT) END"


_ZONING_TEXT = ("coalesce(CASE WHEN contains(zoning, '其他:') THEN string_split(zoning, '其他:')[-1] "
                "ELSE zoning END, '特')")
_LOADED = f"({LOADED_ROWS_SQL})"
_KEPT = f"(SELECT * FROM {_LOADED} WHERE remark IS NULL AND {_FAILED})"
_FOLDER = "regexp_extract(source_path, '^(.*)/[^/]*$', 1)"
_FILE = "regexp_extract(source_path, '[^/]*$', 0)"

# Release calendar of the listed releases.
ROC_YEAR_SQL = """
SELECT DISTINCT release,
  CAST(regexp_extract(release, '([0-9]{2,3})([1-4])$', 1) AS INTEGER) AS roc_year,
  CAST(regexp_extract(release, '([0-9]{2,3})([1-4])$', 1) AS INTEGER) + 1911 AS year,
  CAST(regexp_extract(release, '([0-9]{2,3})([1-4])$', 2) AS INTEGER) AS season
FROM release_files WHERE regexp_matches(release, '([0-9]{2,3})([1-4])$')
"""

# Release year and season of every raw row.
PERIOD_FROM_PATH_SQL = f"""
SELECT source_path, serial_no,
  CASE WHEN regexp_matches({_FOLDER}, '([0-9]{{2,3}})([1-4])$')
       THEN CAST(regexp_extract({_FOLDER}, '([0-9]{{2,3}})([1-4])$', 1) AS INTEGER) + 1911 END AS year,
  CASE WHEN regexp_matches({_FOLDER}, '([0-9]{{2,3}})([1-4])$')
       THEN CAST(regexp_extract({_FOLDER}, '([0-9]{{2,3}})([1-4])$', 2) AS INTEGER) END AS season
FROM deal_rows
"""

# City of every raw row of an active city code.
CITY_LOOKUP_SQL = f"""
SELECT d.source_path, d.serial_no, c.code AS city_code, c.name AS city
FROM deal_rows d JOIN (SELECT code, min(name) AS name FROM cities WHERE active GROUP BY code) c
  ON c.code = left({_FILE.replace('source_path', 'd.source_path')}, 1)
"""

# Raw resale rows of per-city files in folders starting with 'real'.
KIND_SCAN_SQL = f"""
SELECT * FROM deal_rows
WHERE starts_with({_FOLDER}, 'real') AND regexp_matches({_FILE}, '^[a-z]_lvr_land_a\\.csv$')
"""

# Raw rows without sub-header lines.
SUBHEADER_SKIP_SQL = f"""
SELECT * FROM deal_rows
WHERE NOT coalesce(
  CASE WHEN total_price IN ({_TOKENS}) THEN NULL ELSE total_price END IS NOT NULL
  AND CASE WHEN rooms IN ({_TOKENS}) THEN NULL ELSE rooms END IS NOT NULL
  AND regexp_matches(total_price, '[A-Za-z]') AND regexp_matches(rooms, '[A-Za-z]'), false)
"""

# Loaded rows without a remark.
REMARK_FILTER_SQL = f"SELECT * FROM {_LOADED} WHERE remark IS NULL"

# Loaded rows of the release years 2013 and 2014.
QUARTER_RANGE_SCAN_SQL = f"SELECT * FROM {_LOADED} WHERE year >= 2013 AND year < 2015"

# First filled area spelling per loaded row.
COLUMN_FALLBACK_SQL = f"""
SELECT source_path, serial_no, coalesce(land_sqm_total, land_sqm) AS land_sqm_any,
  coalesce(building_sqm_total, building_sqm) AS building_sqm_any,
  coalesce(parking_sqm_paren, parking_sqm_total, parking_sqm) AS parking_sqm_any
FROM {_LOADED}
"""

# Unit price per ping per loaded row.
PRICE_PER_PING_SQL = f"""
SELECT source_path, serial_no, price_per_sqm, {_dec('price_per_sqm')} * 3.30579 AS price_per_ping
FROM {_LOADED}
"""

# Areas in ping per loaded row.
AREA_TO_PING_SQL = f"""
SELECT source_path, serial_no,
  {_dec('coalesce(land_sqm_total, land_sqm)')} * 0.3025 AS land_ping,
  {_dec('coalesce(building_sqm_total, building_sqm)')} * 0.3025 AS building_ping,
  {_dec('coalesce(parking_sqm_paren, parking_sqm_total, parking_sqm)')} * 0.3025 AS parking_ping
FROM {_LOADED}
"""

# Parking price per whole ping per loaded row.
PARKING_UNIT_PRICE_SQL = f"""
SELECT source_path, serial_no,
  CASE WHEN trunc(pp) <> 0 THEN CAST(price AS DOUBLE) / trunc(pp) END AS parking_price_per_ping
FROM (SELECT source_path, serial_no, {_int('parking_price')} AS price,
        {_dec('coalesce(parking_sqm_paren, parking_sqm_total, parking_sqm)')} * 0.3025 AS pp
      FROM {_LOADED})
"""

# Building age at 2024 per loaded row.
BUILDING_AGE_SQL = f"SELECT source_path, serial_no, completed, {_AGE} AS age FROM {_LOADED}"

# Building form before the first ASCII bracket per loaded row.
BUILDING_TYPE_LABEL_SQL = f"""
SELECT source_path, serial_no, building_type, split_part(building_type, '(', 1) AS label
FROM {_LOADED}
"""

# Yes/no flags per loaded row.
YES_NO_FLAGS_SQL = f"""
SELECT source_path, serial_no,
  CASE WHEN has_partition = '有' THEN true WHEN has_partition = '無' THEN false END AS has_partition,
  CASE WHEN has_management = '有' THEN true WHEN has_management = '無' THEN false END AS has_management
FROM {_LOADED}
"""

# Floor count read from Chinese numerals per loaded row.
FLOOR_COUNT_SQL = f"SELECT source_path, serial_no, floors, {_FLOOR_COUNT} AS floor_count FROM {_LOADED}"

# Zoning label per loaded row.
ZONING_TEXT_SQL = f"SELECT source_path, serial_no, zoning, {_ZONING_TEXT} AS zoning_text FROM {_LOADED}"

_RULES = "(SELECT raw_value, min(label) AS label FROM recode_rules WHERE dictionary = '{d}' GROUP BY raw_value)"

# Land type from the zoning dictionary per loaded row.
LAND_TYPE_RECODE_SQL = f"""
SELECT source_path, serial_no, zt AS zoning_text, r.label AS land_type
FROM (SELECT source_path, serial_no, {_ZONING_TEXT} AS zt FROM {_LOADED}) l
LEFT JOIN {_RULES.format(d='zoning')} r ON r.raw_value = zt
"""

# Parking label per loaded row.
PARKING_TYPE_RECODE_SQL = f"""
SELECT source_path, serial_no, parking_type, r.label AS parking_label
FROM {_LOADED} l LEFT JOIN {_RULES.format(d='parking')} r
  ON r.raw_value IS NOT DISTINCT FROM l.parking_type
"""

# Material label per loaded row.
MATERIAL_RECODE_SQL = f"""
SELECT source_path, serial_no, material, coalesce(r.label, material) AS material_label
FROM {_LOADED} l LEFT JOIN {_RULES.format(d='material')} r
  ON r.raw_value IS NOT DISTINCT FROM l.material
"""

# Bands of age and layout counts per kept row.
CAPPED_BANDS_SQL = f"""
SELECT source_path, serial_no, {_band(_AGE, 10)} AS age_band, {_band(_FLOOR_COUNT, 1)} AS floors,
  {_band("CAST(trim(rooms) AS BIGINT)", 1)} AS rooms, {_band("CAST(trim(halls) AS BIGINT)", 1)} AS halls,
  {_band("CAST(trim(baths) AS BIGINT)", 1)} AS baths
FROM {_KEPT}
"""

# Zoning labels after the rare-label collapse per kept row.
RARE_ZONING_COLLAPSE_SQL = f"""
SELECT source_path, serial_no, kind, year, season, zoning_text,
  CASE WHEN count(*) OVER (PARTITION BY kind, year, season, zoning_text) < 100 THEN '特'
       ELSE zoning_text END AS zoning_collapsed
FROM (SELECT *, {_ZONING_TEXT} AS zoning_text FROM {_KEPT})
"""

# Material spellings after the rare-label collapse per kept row.
RARE_MATERIAL_COLLAPSE_SQL = f"""
SELECT source_path, serial_no, kind, year, season, material,
  CASE WHEN material IS NULL THEN NULL
       WHEN count(*) OVER (PARTITION BY kind, year, season, material) < 50 THEN '特'
       ELSE material END AS material_collapsed
FROM {_KEPT}
"""

# Labels that the rare-label rules turn into 特.
RARE_LABEL_REPORT_SQL = f"""
SELECT * FROM ({CATEGORY_COUNTS_SQL})
WHERE n < CASE WHEN "column" = 'zoning' THEN 100 ELSE 50 END
"""

_RESALE = f"({RESALE_HISTORY_SQL})"
_ALL = f"({CLEAN_ROWS_SQL})"

# Residential resale rows from 2012 on.
RESIDENTIAL_FILTER_SQL = f"SELECT * FROM {_RESALE} WHERE main_use = '住家用' AND year >= 2012"

# Resale rows below 2,000,000 ping of building area.
UPPER_BOUND_FILTER_SQL = f"SELECT * FROM {_RESALE} WHERE building_ping < 2000000"

# Resale rows strictly inside the 5th-95th percentile band of building area.
QUANTILE_TRIM_SQL = f"""
WITH h AS {_RESALE},
b AS (SELECT quantile_cont(building_ping, 0.05) AS lo, quantile_cont(building_ping, 0.95) AS hi FROM h)
SELECT h.* FROM h, b WHERE building_ping > lo AND building_ping < hi
"""


def _trend(measure: str, keys: str, with_n: bool) -> str:
    n = ", count(*) AS n" if with_n else ""
    return f"""
WITH h AS {_RESALE},
b AS (SELECT quantile_cont({measure}, 0.05) AS lo, quantile_cont({measure}, 0.95) AS hi FROM h)
SELECT {keys}, year, avg({measure}) AS mean_value{n}
FROM h, b
WHERE main_use = '住家用' AND {measure} > lo AND {measure} < hi AND year >= 2012
GROUP BY {keys}, year
"""


# Trimmed residential price-per-ping trend per district.
PRICE_PER_PING_TREND_SQL = _trend("price_per_ping", "district", False)
# Trimmed residential building-area trend per city and district.
CITY_DISTRICT_TREND_SQL = _trend("building_ping", "city, district", True)

# Segment means and counts with kind as a key.
SEGMENT_SUMMARY_BY_KIND_SQL = f"""
SELECT kind, {_KEYS},
  avg(price_per_ping) AS price_per_ping, avg(land_ping) AS land_ping,
  avg(building_ping) AS building_ping, avg(CAST(total_price AS DOUBLE)) AS total_price,
  count(*) AS count
FROM {_ALL} WHERE {_KEYS_NOT_NULL}
GROUP BY kind, {_KEYS}
"""

_CLEAN_NAMES = ["year", "season", "city", "district", "land_type", "price_per_ping", "address",
                "serial_no", "building_type", "age_band", "material", "has_management", "floors",
                "rooms", "halls", "baths", "has_partition", "land_ping", "building_ping",
                "total_price", "parking_ping", "parking_price", "parking_type",
                "parking_price_per_ping", "kind", "main_use"]

# Non-null values per clean column, kind and quarter.
COLUMN_FILL_REPORT_SQL = "WITH h AS " + _ALL + "\n" + " UNION ALL ".join(
    f"SELECT kind, year, season, '{c}' AS \"column\", count({c}) AS non_null, count(*) AS n_rows "
    f"FROM h GROUP BY kind, year, season" for c in _CLEAN_NAMES)

# Distinct values and null rows per quarter and profiled column.
CATEGORY_DRIFT_SQL = "WITH h AS " + _RESALE + "\n" + " UNION ALL ".join(
    f"SELECT year, season, '{c}' AS \"column\", count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL "
    f"THEN 1 ELSE 0 END) AS n_distinct, count(*) - count({c}) AS n_null FROM h GROUP BY year, season"
    for c in _PROFILED)

# Rows per kind, release and publication lag in quarters.
LATE_REGISTRATION_REPORT_SQL = f"""
SELECT kind, year, season,
  CAST(year * 4 + season - 1 - CASE WHEN regexp_matches(deal_date, '^[0-9]{{5,}}$')
       AND CAST(substr(deal_date, length(deal_date) - 3, 2) AS INTEGER) BETWEEN 1 AND 12
       THEN (CAST(left(deal_date, length(deal_date) - 4) AS INTEGER) + 1911) * 4
            + (CAST(substr(deal_date, length(deal_date) - 3, 2) AS INTEGER) - 1) // 3 END AS INTEGER) AS lag,
  count(*) AS n
FROM {_LOADED} GROUP BY ALL
"""

# Year-over-year change of mean price per ping per city and district.
YOY_DISTRICT_CHANGE_SQL = f"""
WITH m AS (SELECT city, district, year, avg(price_per_ping) AS mean_price FROM {_RESALE}
           WHERE price_per_ping IS NOT NULL GROUP BY ALL)
SELECT a.city, a.district, a.year, a.mean_price, b.mean_price AS prev_mean,
  CASE WHEN b.mean_price <> 0 THEN (a.mean_price - b.mean_price) / b.mean_price END AS pct_change
FROM m a LEFT JOIN m b ON a.city IS NOT DISTINCT FROM b.city AND a.district IS NOT DISTINCT FROM b.district AND b.year = a.year - 1
"""

# Three most expensive districts per city and year.
TOP_DISTRICTS_BY_PRICE_SQL = f"""
SELECT city, year, CAST(rank AS INTEGER) AS rank, district, mean_price, n FROM (
  SELECT *, row_number() OVER (PARTITION BY city, year ORDER BY mean_price DESC, district) AS rank
  FROM (SELECT city, year, district, avg(price_per_ping) AS mean_price, count(*) AS n
        FROM {_RESALE} WHERE price_per_ping IS NOT NULL GROUP BY ALL))
WHERE rank <= 3
"""

# Gross rental yield per city, district and year.
RENT_TO_PRICE_RATIO_SQL = f"""
SELECT city, district, year, rent_per_ping, price_per_ping, 12 * rent_per_ping / price_per_ping AS gross_yield
FROM (SELECT city, district, year,
        avg(CASE WHEN kind = 'c' AND building_ping > 0 THEN total_price / building_ping END) AS rent_per_ping,
        avg(CASE WHEN kind = 'a' THEN price_per_ping END) AS price_per_ping
      FROM {_ALL} WHERE kind IN ('a', 'c') GROUP BY ALL)
WHERE rent_per_ping IS NOT NULL AND price_per_ping > 0
"""

# Every raw floor label of the resale files with its value and count.
FLOOR_LABEL_AUDIT_SQL = f"""
SELECT floors, {_FLOOR_COUNT} AS floor_count, count(*) AS n
FROM {_LOADED} WHERE kind = 'a' GROUP BY floors
"""

# Histogram of building area per district, 120 bins over each district's range.
DISTRICT_HISTOGRAM_SQL = f"""
WITH v AS (SELECT district, building_ping AS x FROM {_RESALE}
           WHERE building_ping IS NOT NULL AND building_ping < 2000000),
r AS (SELECT district,
        CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
        CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v GROUP BY district),
c AS (SELECT v.district, least(CAST(floor((x - lo) / ((hi - lo) / 120)) AS INTEGER), 119) AS bin,
        count(*) AS n FROM v JOIN r ON v.district IS NOT DISTINCT FROM r.district GROUP BY ALL),
g AS (SELECT district, lo, hi, unnest(range(120)) AS bin FROM r)
SELECT g.district, CAST(g.bin AS INTEGER) AS bin, lo + g.bin * ((hi - lo) / 120) AS lower,
  lo + (g.bin + 1) * ((hi - lo) / 120) AS upper, coalesce(c.n, 0) AS count
FROM g LEFT JOIN c ON c.district IS NOT DISTINCT FROM g.district AND c.bin = g.bin
"""

# Value counts per district and year, the n of the approximate median.
DISTRICT_YEAR_COUNTS_SQL = f"""
SELECT district, year, count(*) AS n FROM {_RESALE}
WHERE price_per_ping IS NOT NULL GROUP BY ALL
"""

# Header layouts per release.
HEADER_DRIFT_REPORT_SQL = """
WITH f AS (
  SELECT release, has_bom,
         list_transform(header, lambda h, i: CASE WHEN i = 1 THEN regexp_replace(h, '^\\x{FEFF}', '') ELSE h END) AS ord
  FROM release_files
), s AS (SELECT *, list_sort(list_distinct(ord)) AS cols FROM f),
o AS (SELECT release, cols, ord, count(*) AS n, count(*) FILTER (WHERE has_bom) AS bom FROM s GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY release, cols ORDER BY n DESC, array_to_string(ord, ',')) AS rk FROM o)
SELECT release, cols AS columns, sum(n) AS n_files, sum(bom) AS n_bom,
       coalesce(sum(n) FILTER (WHERE rk > 1), 0) AS n_reordered
FROM r GROUP BY release, cols
"""

# Rows set aside per kind, quarter and unparsable column.
QUARANTINE_SUMMARY_SQL = f"""
SELECT kind, year, season, col AS "column", count(*) AS n_rows
FROM (SELECT kind, year, season, unnest(failed_columns) AS col FROM ({QUARANTINE_ROWS_SQL}))
GROUP BY ALL
"""

# Presale over resale mean price per ping per city, district and year, where both sides exist.
NEW_BUILD_PREMIUM_SQL = f"""
WITH p AS (SELECT city, district, year, avg(price_per_ping) AS presale_price, count(*) AS n_presale
           FROM {_ALL} WHERE kind = 'b' AND price_per_ping IS NOT NULL GROUP BY ALL),
r AS (SELECT city, district, year, avg(price_per_ping) AS resale_price, count(*) AS n_resale
      FROM {_ALL} WHERE kind = 'a' AND price_per_ping IS NOT NULL GROUP BY ALL)
SELECT p.city, p.district, p.year, presale_price, n_presale, resale_price, n_resale,
  presale_price / resale_price AS premium
FROM p JOIN r ON p.city = r.city AND p.district IS NOT DISTINCT FROM r.district AND p.year = r.year
WHERE resale_price > 0
"""

# Quarterly mean price per ping per district, its ratio to the previous quarter with data and
# its index against the district's first quarter with data (= 100).
DISTRICT_PRICE_INDEX_SQL = f"""
WITH m AS (SELECT city, district, year, season, avg(price_per_ping) AS mean_price, count(*) AS n
           FROM {_RESALE} WHERE price_per_ping IS NOT NULL GROUP BY ALL),
b AS (SELECT city, district, arg_min(mean_price, year * 10 + season) AS base_mean FROM m GROUP BY ALL),
l AS (SELECT *, lag(mean_price) OVER (PARTITION BY city, district ORDER BY year, season) AS prev FROM m)
SELECT l.city, l.district, l.year, l.season, l.mean_price, l.n,
  CASE WHEN prev <> 0 THEN mean_price / prev END AS link,
  CASE WHEN base_mean <> 0 THEN 100 * mean_price / base_mean END AS price_index
FROM l JOIN b ON l.city = b.city AND l.district IS NOT DISTINCT FROM b.district
"""

# Mix-adjusted quarterly index per district: each quarter linked to the district's previous
# quarter over the (building type, age band) cells priced in both, weighted by the previous
# counts; no shared cell carries the index; 100 in the first quarter.
MIX_ADJUSTED_INDEX_SQL = f"""
WITH c AS (SELECT city, district, building_type, age_band, year, season, year * 4 + season - 1 AS q,
             avg(price_per_ping) AS mean_price, count(*) AS n
           FROM {_RESALE} WHERE price_per_ping IS NOT NULL GROUP BY ALL),
dq AS (SELECT city, district, year, season, q, count(*) AS n_cells,
         lag(q) OVER (PARTITION BY city, district ORDER BY q) AS prev_q
       FROM c GROUP BY city, district, year, season, q),
m AS (SELECT dq.city, dq.district, dq.q, count(*) AS matched_cells,
        sum(p.n * t.mean_price) AS num, sum(p.n * p.mean_price) AS den
      FROM dq
      JOIN c t ON t.city = dq.city AND t.district IS NOT DISTINCT FROM dq.district AND t.q = dq.q
      JOIN c p ON p.city = dq.city AND p.district IS NOT DISTINCT FROM dq.district AND p.q = dq.prev_q
        AND p.building_type IS NOT DISTINCT FROM t.building_type AND p.age_band IS NOT DISTINCT FROM t.age_band
      GROUP BY dq.city, dq.district, dq.q),
l AS (SELECT dq.*, coalesce(m.matched_cells, 0) AS matched_cells,
        CASE WHEN num > 0 AND den > 0 THEN num / den END AS link
      FROM dq LEFT JOIN m ON m.city = dq.city AND m.district IS NOT DISTINCT FROM dq.district AND m.q = dq.q)
SELECT city, district, year, season, n_cells, matched_cells, link,
  100 * exp(sum(coalesce(ln(link), 0)) OVER (PARTITION BY city, district ORDER BY q
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS price_index
FROM l
"""

# Resale deals and traded value per district and quarter, with the share of the city's deals.
DISTRICT_ACTIVITY_SQL = f"""
WITH d AS (SELECT city, district, year, season, count(*) AS deals, sum(total_price) AS total_value
           FROM {_RESALE} GROUP BY ALL),
c AS (SELECT city, year, season, count(*) AS city_deals FROM {_RESALE} GROUP BY ALL)
SELECT d.city, d.district, d.year, d.season, deals, total_value, deals / city_deals AS city_share
FROM d JOIN c ON d.city = c.city AND d.year = c.year AND d.season = c.season
"""

_RELEASED = "year * 4 + season - 1"
_TRADED = (
    "CASE WHEN regexp_matches(deal_date, '^[0-9]{5,}$') "
    "AND CAST(substr(deal_date, length(deal_date) - 3, 2) AS INTEGER) BETWEEN 1 AND 12 "
    "THEN (CAST(left(deal_date, length(deal_date) - 4) AS INTEGER) + 1911) * 4 "
    "+ (CAST(substr(deal_date, length(deal_date) - 3, 2) AS INTEGER) - 1) // 3 END")

# Deal count and mean prices of each trade quarter as of each release, from all rows up to then.
PRICE_REVISIONS_SQL = f"""
WITH d AS (SELECT serial_no, {_RELEASED} AS released, {_TRADED} AS traded, {_int("total_price")} AS price,
             {_dec("price_per_sqm")} * 3.30579 AS unit
           FROM {_KEPT} WHERE kind = 'a'),
v AS (SELECT * FROM d WHERE serial_no IS NOT NULL AND price IS NOT NULL AND traded IS NOT NULL),
r AS (SELECT DISTINCT released AS as_of FROM v),
s AS (SELECT as_of, v.*, row_number() OVER (PARTITION BY as_of, serial_no
        ORDER BY released DESC, price DESC, unit DESC NULLS LAST, traded DESC) AS newest
      FROM r JOIN v ON released <= as_of)
SELECT CAST(as_of // 4 AS INTEGER) AS year, CAST(as_of % 4 + 1 AS INTEGER) AS season, CAST(traded // 4 AS INTEGER) AS trade_year,
  CAST(traded % 4 + 1 AS INTEGER) AS trade_season, count(*) AS n_deals, avg(price) AS mean_total_price, avg(unit) AS mean_price_per_ping
FROM s WHERE newest = 1 GROUP BY as_of, traded
"""

# Each priced resale deal with its comparables of the four quarters before, found deal by deal.
DEAL_VALUATION_SQL = f"""
WITH d AS (SELECT row_number() OVER () AS id, {_RELEASED} AS released, * FROM {_RESALE} WHERE price_per_ping > 0),
c AS (SELECT a.id, count(*) AS n, avg(b.price_per_ping) AS expected FROM d a JOIN d b
      ON a.city = b.city AND a.district = b.district AND a.building_type = b.building_type AND a.age_band = b.age_band
      AND b.released BETWEEN a.released - 4 AND a.released - 1 AND coalesce(a.serial_no <> b.serial_no, true)
      GROUP BY a.id)
SELECT year, season, city, district, building_type, age_band, serial_no, price_per_ping, coalesce(n, 0) AS n_comparables,
  expected AS expected_price_per_ping, price_per_ping / expected AS price_ratio
FROM d LEFT JOIN c ON c.id = d.id
"""

_SPACE = "[\\x{09}-\\x{0D}\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
_WIDE = "".join(map(chr, range(0xFF01, 0xFF5F)))
_NARROW = "".join(map(chr, range(0x21, 0x7F))).replace("'", "''")

# Successive resales of a property, known by city and settled address.
REPEAT_SALES_SQL = f"""
WITH d AS (SELECT city, regexp_replace(translate(address, '{_WIDE}', '{_NARROW}'), '{_SPACE}', '', 'g') AS property,
             CASE WHEN regexp_matches(deal_date, '^[0-9]{{5,}}$') THEN TRY_CAST(
               lpad(CAST(CAST(left(deal_date, length(deal_date) - 4) AS INTEGER) + 1911 AS VARCHAR), 4, '0') || '-'
               || substr(deal_date, length(deal_date) - 3, 2) || '-' || right(deal_date, 2) AS DATE) END AS sold,
             {_RELEASED} AS released, {_int("total_price")} AS price
           FROM {_KEPT} WHERE kind = 'a' AND {_dec("coalesce(building_sqm_total, building_sqm)")} > 0),
s AS (SELECT city, property, sold, arg_max(price, released * 1e15::DECIMAL(38, 0) + price) AS price FROM d
      WHERE property <> '' AND sold IS NOT NULL AND price > 0 GROUP BY ALL),
p AS (SELECT *, lag(sold) OVER w AS prev_sold, lag(price) OVER w AS prev_price FROM s WINDOW w AS (PARTITION BY city, property ORDER BY sold))
SELECT city, property, prev_sold AS prev_date, sold AS sale_date, CAST(sold - prev_sold AS INTEGER) AS days, prev_price, price,
  price / prev_price AS price_ratio
FROM p WHERE prev_sold IS NOT NULL
"""

# Files and rows of every kind, quarter and active city, over a calendar without gaps.
RELEASE_COVERAGE_SQL = f"""
WITH f AS (SELECT regexp_extract(source_path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(source_path, '[^/]*$', 0) AS file, readable
           FROM release_files),
v AS (SELECT (CAST(regexp_extract(folder, '([0-9]{{2,3}})([1-4])$', 1) AS INTEGER) + 1911) * 4
        + CAST(regexp_extract(folder, '([0-9]{{2,3}})([1-4])$', 2) AS INTEGER) - 1 AS quarter, file, readable
      FROM f WHERE starts_with(folder, 'real') AND regexp_matches(folder, '([0-9]{{2,3}})([1-4])$')),
slots AS (SELECT kind, quarter, code, name FROM (VALUES ('a'), ('b'), ('c')) k(kind),
          (SELECT unnest(range(min(quarter), max(quarter) + 1)) AS quarter FROM v),
          (SELECT code, min(name) AS name FROM cities WHERE active GROUP BY code)),
r AS (SELECT kind, {_RELEASED} AS quarter, city_code, count(*) AS n FROM {_LOADED} GROUP BY ALL),
c AS (SELECT s.kind, s.quarter, s.code, s.name, count(v.file) AS n_files, count(*) FILTER (WHERE NOT v.readable) AS n_unreadable
      FROM slots s LEFT JOIN v ON v.quarter = s.quarter AND v.file = s.code || '_lvr_land_' || s.kind || '.csv' GROUP BY ALL)
SELECT c.kind, CAST(c.quarter // 4 AS INTEGER) AS year, CAST(c.quarter % 4 + 1 AS INTEGER) AS season, code AS city_code, name AS city,
  n_files, n_unreadable, coalesce(r.n, 0) AS n_rows,
  CASE WHEN r.n > 0 THEN 'loaded' WHEN n_files > n_unreadable THEN 'empty' WHEN n_files > 0 THEN 'unreadable' ELSE 'missing' END AS status
FROM c LEFT JOIN r ON r.kind = c.kind AND r.quarter = c.quarter AND r.city_code = c.code
"""

# Resale deals with each remark reason, and their mean ratio to the normal price of their place and year.
REMARK_PRICE_EFFECT_SQL = f"""
WITH m AS (SELECT city, district, year, avg(price_per_ping) AS normal FROM {_RESALE} WHERE price_per_ping > 0 GROUP BY ALL),
d AS (SELECT row_number() OVER () AS id, city, district, year, {_dec("price_per_sqm")} * 3.30579 AS price, remark
      FROM {_LOADED} WHERE kind = 'a' AND remark IS NOT NULL),
r AS (SELECT DISTINCT id, city, district, year, price,
        regexp_replace(regexp_replace(part, '^{_SPACE}+', ''), '{_SPACE}+$', '') AS reason
      FROM (SELECT *, unnest(regexp_split_to_array(remark, '[。；]')) AS part FROM d))
SELECT reason, count(*) AS n_deals, count(CASE WHEN price > 0 THEN price / normal END) AS n_compared,
  avg(CASE WHEN price > 0 THEN price / normal END) AS mean_ratio
FROM r LEFT JOIN m ON m.city = r.city AND m.district = r.district AND m.year = r.year
WHERE reason <> '' GROUP BY reason
"""

# Rows of the four standing reports and the history rows behind each.
HISTORY_REPORTS_SQL = f"""
WITH h AS ({RESALE_HISTORY_SQL}),
b AS (SELECT quantile_cont(building_ping, 0.05) AS lo, quantile_cont(building_ping, 0.95) AS hi FROM h)
SELECT 'distinct_values' AS report, (SELECT count(*) FROM ({DISTINCT_VALUES_SQL})) AS n_rows, (SELECT count(*) FROM h) AS n_deals
UNION ALL SELECT 'segment_summary', count(*), coalesce(sum("count"), 0) FROM ({SEGMENT_SUMMARY_SQL})
UNION ALL SELECT 'district_trend', (SELECT count(*) FROM ({DISTRICT_TREND_SQL})),
  (SELECT count(*) FROM h, b WHERE main_use = '住家用' AND building_ping > lo AND building_ping < hi AND year >= 2012)
UNION ALL SELECT 'district_histogram', count(*), coalesce(sum("count"), 0) FROM ({DISTRICT_HISTOGRAM_SQL})
"""
