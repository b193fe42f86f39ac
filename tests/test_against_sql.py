"""Jobs compared with plain SQL over the same tables (DuckDB), at the small and medium scale."""

from __future__ import annotations

import pytest

from plotline.plans import duckdb_sql as sql
from plotline.plans import jobs
from plotline.schema import (
    CLEAN_COLUMNS,
    LOADED_COLUMNS,
    RAW_COLUMNS,
    SEGMENT_KEYS,
    SEGMENT_MEASURES,
)
from tests.compare import assert_same_rows
from tests.conftest import duck_views, sf_dir

ID = ["source_path", "serial_no"]

CASES = [
    ("load_release_rows", sql.LOADED_ROWS_SQL, LOADED_COLUMNS),
    ("quarantine_rows", sql.QUARANTINE_ROWS_SQL, LOADED_COLUMNS + ["failed_columns"]),
    ("clean_transactions", sql.CLEAN_ROWS_SQL, CLEAN_COLUMNS),
    ("segment_summary", sql.SEGMENT_SUMMARY_SQL, SEGMENT_KEYS + SEGMENT_MEASURES + ["count"]),
    ("load_report", sql.LOAD_REPORT_SQL,
     ["kind", "year", "season", "n_rows", "n_remark", "n_rejected", "n_clean"]),
    ("quantile_bounds", sql.QUANTILE_BOUNDS_SQL, ["p05", "p95", "n"]),
    ("district_trend", sql.DISTRICT_TREND_SQL, ["district", "year", "mean_value"]),
    ("district_year_mean", sql.DISTRICT_YEAR_MEAN_SQL, ["district", "year", "mean_value", "n"]),
    ("distinct_values", sql.DISTINCT_VALUES_SQL, ["column", "value"]),
    ("distinct_counts", sql.DISTINCT_COUNTS_SQL, ["column", "n_distinct"]),
    ("category_counts", sql.CATEGORY_COUNTS_SQL, ["kind", "year", "season", "column", "value", "n"]),
    ("repeated_row_report", sql.REPEATED_ROW_REPORT_SQL,
     ["source_path", "n_rows", "n_distinct", "n_repeated"]),
    ("quarterly_city_stats", sql.QUARTERLY_CITY_STATS_SQL,
     ["kind", "year", "season", "city", "n", "n_with_price", "mean_price_per_ping",
      "mean_total_price"]),
    ("latest_deal_version", sql.LATEST_DEAL_QUARTER_SQL, ["serial_no", "year", "season"]),
    ("roc_year", sql.ROC_YEAR_SQL, ["release", "roc_year", "year", "season"]),
    ("period_from_path", sql.PERIOD_FROM_PATH_SQL, ["source_path", "serial_no", "year", "season"]),
    ("city_lookup", sql.CITY_LOOKUP_SQL, ["source_path", "serial_no", "city_code", "city"]),
    ("kind_scan", sql.KIND_SCAN_SQL, ["source_path"] + RAW_COLUMNS),
    ("subheader_skip", sql.SUBHEADER_SKIP_SQL, ["source_path"] + RAW_COLUMNS),
    ("remark_filter", sql.REMARK_FILTER_SQL, LOADED_COLUMNS),
    ("quarter_range_scan", sql.QUARTER_RANGE_SCAN_SQL, LOADED_COLUMNS),
    ("column_fallback", sql.COLUMN_FALLBACK_SQL, ID + ["land_sqm_any", "building_sqm_any",
                                                      "parking_sqm_any"]),
    ("price_per_ping", sql.PRICE_PER_PING_SQL, ID + ["price_per_sqm", "price_per_ping"]),
    ("area_to_ping", sql.AREA_TO_PING_SQL, ID + ["land_ping", "building_ping", "parking_ping"]),
    ("parking_unit_price", sql.PARKING_UNIT_PRICE_SQL, ID + ["parking_price_per_ping"]),
    ("building_age", sql.BUILDING_AGE_SQL, ID + ["completed", "age"]),
    ("building_type_label", sql.BUILDING_TYPE_LABEL_SQL, ID + ["building_type", "label"]),
    ("yes_no_flags", sql.YES_NO_FLAGS_SQL, ID + ["has_partition", "has_management"]),
    ("floor_count", sql.FLOOR_COUNT_SQL, ID + ["floors", "floor_count"]),
    ("zoning_text", sql.ZONING_TEXT_SQL, ID + ["zoning", "zoning_text"]),
    ("land_type_recode", sql.LAND_TYPE_RECODE_SQL, ID + ["zoning_text", "land_type"]),
    ("parking_type_recode", sql.PARKING_TYPE_RECODE_SQL, ID + ["parking_type", "parking_label"]),
    ("material_recode", sql.MATERIAL_RECODE_SQL, ID + ["material", "material_label"]),
    ("capped_bands", sql.CAPPED_BANDS_SQL, ID + ["age_band", "floors", "rooms", "halls", "baths"]),
    ("rare_zoning_collapse", sql.RARE_ZONING_COLLAPSE_SQL,
     ID + ["kind", "year", "season", "zoning_text", "zoning_collapsed"]),
    ("rare_material_collapse", sql.RARE_MATERIAL_COLLAPSE_SQL,
     ID + ["kind", "year", "season", "material", "material_collapsed"]),
    ("rare_label_report", sql.RARE_LABEL_REPORT_SQL,
     ["kind", "year", "season", "column", "value", "n"]),
    ("residential_filter", sql.RESIDENTIAL_FILTER_SQL, CLEAN_COLUMNS),
    ("upper_bound_filter", sql.UPPER_BOUND_FILTER_SQL, CLEAN_COLUMNS),
    ("quantile_trim", sql.QUANTILE_TRIM_SQL, CLEAN_COLUMNS),
    ("price_per_ping_trend", sql.PRICE_PER_PING_TREND_SQL, ["district", "year", "mean_value"]),
    ("city_district_trend", sql.CITY_DISTRICT_TREND_SQL,
     ["city", "district", "year", "mean_value", "n"]),
    ("segment_summary_by_kind", sql.SEGMENT_SUMMARY_BY_KIND_SQL,
     ["kind"] + SEGMENT_KEYS + SEGMENT_MEASURES + ["count"]),
    ("column_fill_report", sql.COLUMN_FILL_REPORT_SQL,
     ["kind", "year", "season", "column", "non_null", "n_rows"]),
    ("category_drift", sql.CATEGORY_DRIFT_SQL, ["year", "season", "column", "n_distinct", "n_null"]),
    ("late_registration_report", sql.LATE_REGISTRATION_REPORT_SQL,
     ["kind", "year", "season", "lag", "n"]),
    ("yoy_district_change", sql.YOY_DISTRICT_CHANGE_SQL,
     ["city", "district", "year", "mean_price", "prev_mean", "pct_change"]),
    ("top_districts_by_price", sql.TOP_DISTRICTS_BY_PRICE_SQL,
     ["city", "year", "rank", "district", "mean_price", "n"]),
    ("rent_to_price_ratio", sql.RENT_TO_PRICE_RATIO_SQL,
     ["city", "district", "year", "rent_per_ping", "price_per_ping", "gross_yield"]),
    ("new_build_premium", sql.NEW_BUILD_PREMIUM_SQL,
     ["city", "district", "year", "presale_price", "n_presale", "resale_price", "n_resale",
      "premium"]),
    ("district_price_index", sql.DISTRICT_PRICE_INDEX_SQL,
     ["city", "district", "year", "season", "mean_price", "n", "link", "price_index"]),
    ("mix_adjusted_index", sql.MIX_ADJUSTED_INDEX_SQL,
     ["city", "district", "year", "season", "n_cells", "matched_cells", "link", "price_index"]),
    ("district_activity", sql.DISTRICT_ACTIVITY_SQL,
     ["city", "district", "year", "season", "deals", "total_value", "city_share"]),
    ("floor_label_audit", sql.FLOOR_LABEL_AUDIT_SQL, ["floors", "floor_count", "n"]),
    ("district_histogram", sql.DISTRICT_HISTOGRAM_SQL, ["district", "bin", "lower", "upper", "count"]),
    ("quarantine_summary", sql.QUARANTINE_SUMMARY_SQL,
     ["kind", "year", "season", "column", "n_rows"]),
    ("price_revisions", sql.PRICE_REVISIONS_SQL,
     ["year", "season", "trade_year", "trade_season", "n_deals", "mean_total_price", "mean_price_per_ping"]),
    ("deal_valuation", sql.DEAL_VALUATION_SQL,
     ["year", "season", "city", "district", "building_type", "age_band", "serial_no", "price_per_ping",
      "n_comparables", "expected_price_per_ping", "price_ratio"]),
    ("repeat_sales", sql.REPEAT_SALES_SQL,
     ["city", "property", "prev_date", "sale_date", "days", "prev_price", "price", "price_ratio"]),
    ("release_coverage", sql.RELEASE_COVERAGE_SQL,
     ["kind", "year", "season", "city_code", "city", "n_files", "n_unreadable", "n_rows", "status"]),
    ("remark_price_effect", sql.REMARK_PRICE_EFFECT_SQL, ["reason", "n_deals", "n_compared", "mean_ratio"]),
    ("history_reports", sql.HISTORY_REPORTS_SQL, ["report", "n_rows", "n_deals"]),
    ("header_drift_report", sql.HEADER_DRIFT_REPORT_SQL,
     ["release", "columns", "n_files", "n_bom", "n_reordered"]),
]


def _select(columns):
    return ", ".join(f'"{c}"' for c in columns)


@pytest.mark.parametrize("sf", ["0.001", "0.01"])
@pytest.mark.parametrize("name,query,columns", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, sf, name, query, columns):
    folder = sf_dir(data_root, sf)
    want = duck_views(folder).sql(f"SELECT {_select(columns)} FROM ({query})").fetchall()
    got = getattr(jobs, name)(spark, folder)
    assert_same_rows(got, want, columns)


def test_odd_tables_match_sql(spark, data_root):
    """The small copy with nulls, repeated rows and repeated keys."""
    folder = f"{data_root.rstrip('/')}/odd"
    con = duck_views(folder)
    for name, query, columns in CASES:
        want = con.sql(f"SELECT {_select(columns)} FROM ({query})").fetchall()
        assert_same_rows(getattr(jobs, name)(spark, folder), want, columns)
