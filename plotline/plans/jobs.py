"""Runnable jobs: each takes a SparkSession and the folder of stored input tables.

Every job reads `deal_rows`, `release_files`, `cities` and `recode_rules` (or a subset) from the
folder and returns a DataFrame. Jobs that write (history builds, reloads, exports) write under
a fresh folder inside the cluster's shared checkpoint folder and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotline import functions as fn
from plotline.operators import audits, coverage, histograms, price_model as _price_model, profiles, quantiles, rare_labels, remarks, resales, revisions, summary, trends, valuations
from plotline.operators.cleaning import DEFAULT_AS_OF_YEAR, column_fallback as _fallback
from plotline.operators.cleaning import clean_transactions as _clean
from plotline.operators.cleaning import with_measures
from plotline.operators.quarantine import kept_rows, quarantine_rows as _quarantine
from plotline.operators.recode import recode
from plotline.plans import exports, history, reports
from plotline.plans.inputs import clean_history, loaded_rows, read_release_tables
from plotline.schema import RAW_COLUMNS
from plotline.session import read_table, run_dir
from plotline.sources import release_rows

AS_OF = DEFAULT_AS_OF_YEAR
ID_COLUMNS = ["source_path", "serial_no"]


def _loaded(spark: SparkSession, sf_dir: str, kind: str | None = None) -> DataFrame:
    return loaded_rows(read_release_tables(spark, sf_dir), kind)


def _resale(spark: SparkSession, sf_dir: str) -> DataFrame:
    return clean_history(read_release_tables(spark, sf_dir), "a", AS_OF)


def _all_kinds(spark: SparkSession, sf_dir: str) -> DataFrame:
    return clean_history(read_release_tables(spark, sf_dir), None, AS_OF)


def _kept(spark: SparkSession, sf_dir: str) -> DataFrame:
    return kept_rows(_loaded(spark, sf_dir))


# ---- release calendar and scans -------------------------------------------------------------

def roc_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each listed release with its ROC year, Gregorian year and season."""
    releases = read_table(spark, sf_dir, "release_files").select("release").distinct()
    pat = release_rows.FOLDER_PATTERN
    roc = F.regexp_extract("release", pat, 1).cast("int")
    return releases.where(F.col("release").rlike(pat)).select(
        "release", roc.alias("roc_year"), fn.to_gregorian_year(roc).cast("int").alias("year"),
        F.regexp_extract("release", pat, 2).cast("int").alias("season"))


def load_release_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loadable data rows of all releases, tagged with kind, city and period."""
    return _loaded(spark, sf_dir)


def kind_scan(spark: SparkSession, sf_dir: str, kind: str = "a") -> DataFrame:
    """Raw rows of one kind's files in release folders."""
    return release_rows.kind_scan(read_table(spark, sf_dir, "deal_rows"), kind)


def subheader_skip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw rows without each file's English sub-header line."""
    return release_rows.drop_subheaders(read_table(spark, sf_dir, "deal_rows"))


def period_from_path(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Release year and season of every raw row, from its folder name."""
    raw = read_table(spark, sf_dir, "deal_rows")
    year, season = release_rows.period_columns(F.col("source_path"))
    return raw.select(*ID_COLUMNS, year.alias("year"), season.alias("season"))


def city_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """City of every raw row of an active city code."""
    raw = read_table(spark, sf_dir, "deal_rows")
    return release_rows.city_lookup(raw, read_table(spark, sf_dir, "cities")).select(
        *ID_COLUMNS, "city_code", "city")


def quarter_range_scan(spark: SparkSession, sf_dir: str, start: int = 102,
                       end: int = 104) -> DataFrame:
    """Loaded rows of release years in [start, end), ROC or Gregorian."""
    return release_rows.quarter_range_scan(_loaded(spark, sf_dir), start, end)


def remark_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loaded rows without a remark."""
    return _loaded(spark, sf_dir).where(F.col("remark").isNull())


def column_fallback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First filled spelling of each area column per loaded row."""
    return _fallback(_loaded(spark, sf_dir)).select(
        *ID_COLUMNS, "land_sqm_any", "building_sqm_any", "parking_sqm_any")


# ---- per-row conversions ----------------------------------------------------------------------

def price_per_ping(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _loaded(spark, sf_dir).select(
        *ID_COLUMNS, "price_per_sqm", fn.price_per_ping(F.col("price_per_sqm")).alias("price_per_ping"))


def area_to_ping(spark: SparkSession, sf_dir: str) -> DataFrame:
    return with_measures(_loaded(spark, sf_dir)).select(
        *ID_COLUMNS, "land_ping", "building_ping", "parking_ping")


def parking_unit_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = with_measures(_loaded(spark, sf_dir))
    return df.select(*ID_COLUMNS, fn.parking_unit_price(F.col("parking_price"), F.col("parking_ping"))
                     .alias("parking_price_per_ping"))


def building_age(spark: SparkSession, sf_dir: str, as_of_year: int = AS_OF) -> DataFrame:
    return _loaded(spark, sf_dir).select(
        *ID_COLUMNS, "completed", fn.building_age(F.col("completed"), as_of_year).alias("age"))


def building_type_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _loaded(spark, sf_dir).select(
        *ID_COLUMNS, "building_type", fn.building_type_label(F.col("building_type")).alias("label"))


def yes_no_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _loaded(spark, sf_dir).select(
        *ID_COLUMNS, fn.yes_no_flag(F.col("has_partition")).alias("has_partition"),
        fn.yes_no_flag(F.col("has_management")).alias("has_management"))


def floor_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _loaded(spark, sf_dir).select(
        *ID_COLUMNS, "floors", fn.chinese_count(F.col("floors")).alias("floor_count"))


def zoning_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _loaded(spark, sf_dir).select(
        *ID_COLUMNS, "zoning", fn.zoning_text(F.col("zoning")).alias("zoning_text"))


def land_type_recode(spark: SparkSession, sf_dir: str) -> DataFrame:
    rules = read_table(spark, sf_dir, "recode_rules")
    df = _loaded(spark, sf_dir).withColumn("zoning_text", fn.zoning_text(F.col("zoning")))
    return recode(df, "zoning_text", rules, "zoning", "land_type", keep_unlisted=False).select(
        *ID_COLUMNS, "zoning_text", "land_type")


def parking_type_recode(spark: SparkSession, sf_dir: str) -> DataFrame:
    rules = read_table(spark, sf_dir, "recode_rules")
    return recode(_loaded(spark, sf_dir), "parking_type", rules, "parking", "parking_label",
                  keep_unlisted=False).select(*ID_COLUMNS, "parking_type", "parking_label")


def material_recode(spark: SparkSession, sf_dir: str) -> DataFrame:
    rules = read_table(spark, sf_dir, "recode_rules")
    return recode(_loaded(spark, sf_dir), "material", rules, "material", "material_label",
                  keep_unlisted=True).select(*ID_COLUMNS, "material", "material_label")


def capped_bands(spark: SparkSession, sf_dir: str, as_of_year: int = AS_OF) -> DataFrame:
    df = _kept(spark, sf_dir)
    return df.select(
        *ID_COLUMNS,
        fn.capped_band(fn.building_age(F.col("completed"), as_of_year), 10).alias("age_band"),
        fn.capped_band(fn.chinese_count(F.col("floors")), 1).alias("floors"),
        *[fn.capped_band(fn.parse_integer(F.col(c)), 1).alias(c) for c in ("rooms", "halls", "baths")],
    )


# ---- rare labels --------------------------------------------------------------------------

def category_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rare_labels.category_counts(_kept(spark, sf_dir))


def rare_label_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rare_labels.rare_label_report(rare_labels.category_counts(_kept(spark, sf_dir)))


def rare_zoning_collapse(spark: SparkSession, sf_dir: str) -> DataFrame:
    kept = _kept(spark, sf_dir).withColumn("zoning_text", fn.zoning_text(F.col("zoning")))
    counts = rare_labels.stored_label_counts(kept)
    out = rare_labels.collapse_rare(kept, counts, "zoning", "zoning_text", "zoning_collapsed",
                                    rare_labels.ZONING_THRESHOLD)
    return out.select(*ID_COLUMNS, "kind", "year", "season", "zoning_text", "zoning_collapsed")


def rare_material_collapse(spark: SparkSession, sf_dir: str) -> DataFrame:
    kept = _kept(spark, sf_dir)
    counts = rare_labels.stored_label_counts(kept)
    out = rare_labels.collapse_rare(kept, counts, "material", "material", "material_collapsed",
                                    rare_labels.MATERIAL_THRESHOLD)
    return out.select(*ID_COLUMNS, "kind", "year", "season", "material", "material_collapsed")


# ---- cleaning -------------------------------------------------------------------------------

def quarantine_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _quarantine(_loaded(spark, sf_dir))


def clean_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    tables = read_release_tables(spark, sf_dir)
    return _clean(loaded_rows(tables), tables.recode_rules, AS_OF)


def clean_quarter(spark: SparkSession, sf_dir: str, release: str = "real_estate1121",
                  kind: str = "a") -> DataFrame:
    return history.clean_quarter(read_release_tables(spark, sf_dir), release, kind, AS_OF)


def build_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and store the resale history; returns the stored clean table."""
    paths = history.HistoryPaths.under(run_dir(spark, "history"))
    return history.build_history(spark, read_release_tables(spark, sf_dir), paths, "a", AS_OF)


def build_history_all_kinds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and store the history of all three kinds in one run."""
    paths = history.HistoryPaths.under(run_dir(spark, "history-all"))
    return history.build_history(spark, read_release_tables(spark, sf_dir), paths, None, AS_OF)


def reload_quarter(spark: SparkSession, sf_dir: str, release: str = "real_estate1121",
                   kind: str = "a") -> DataFrame:
    """Build the resale history, then reclean one release into it."""
    tables = read_release_tables(spark, sf_dir)
    paths = history.HistoryPaths.under(run_dir(spark, "reload"))
    history.build_history(spark, tables, paths, kind, AS_OF)
    return history.reload_quarter(spark, tables, paths, release, kind, AS_OF)


def quarantine_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows set aside per kind, quarter and unparsable column."""
    return audits.quarantine_summary(_quarantine(_loaded(spark, sf_dir)))


def load_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audits.load_report(_loaded(spark, sf_dir))


def column_fill_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audits.column_fill_report(_all_kinds(spark, sf_dir))


# ---- summaries and profiles -----------------------------------------------------------------

def segment_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summary.segment_summary(_resale(spark, sf_dir))


def segment_summary_by_kind(spark: SparkSession, sf_dir: str) -> DataFrame:
    from plotline.schema import SEGMENT_KEYS
    return summary.segment_summary(_all_kinds(spark, sf_dir), keys=["kind"] + SEGMENT_KEYS)


def quarterly_city_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summary.quarterly_city_stats(_all_kinds(spark, sf_dir))


def distinct_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiles.distinct_values(_resale(spark, sf_dir))


def distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiles.distinct_counts(_resale(spark, sf_dir))


def category_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiles.category_drift(_resale(spark, sf_dir))


def approx_distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiles.approx_distinct_counts(_resale(spark, sf_dir))


# ---- trends, quantiles and histograms -------------------------------------------------------

def quantile_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quantiles.quantile_bounds(spark, _resale(spark, sf_dir), "building_ping")


def approx_quantile_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quantiles.approx_quantile_bounds(_resale(spark, sf_dir), "building_ping")


def approx_district_median(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quantiles.approx_group_median(_resale(spark, sf_dir), ["district", "year"])


def quantile_trim(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quantiles.quantile_trim(_resale(spark, sf_dir), "building_ping")


def residential_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trends.residential_filter(_resale(spark, sf_dir))


def upper_bound_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trends.upper_bound_filter(_resale(spark, sf_dir))


def district_year_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trends.group_year_mean(_resale(spark, sf_dir), "building_ping", ("district",))


def district_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trends.trimmed_trend(_resale(spark, sf_dir), "building_ping", ("district",)).drop("n")


def price_per_ping_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trends.trimmed_trend(_resale(spark, sf_dir), "price_per_ping", ("district",)).drop("n")


def city_district_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trends.trimmed_trend(_resale(spark, sf_dir), "building_ping", ("city", "district"))


def trend_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    clean = _resale(spark, sf_dir)
    trend = trends.trimmed_trend(clean, "building_ping", ("district",))
    return trends.trend_pivot(trend, clean)


def district_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    return histograms.group_histogram(_resale(spark, sf_dir), "building_ping", "district")


def price_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    return histograms.group_histogram(_resale(spark, sf_dir), "price_per_ping", "district")


def yoy_district_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trends.yoy_change(_resale(spark, sf_dir))


def top_districts_by_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trends.top_districts(_resale(spark, sf_dir), 3)


def rent_to_price_ratio(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trends.rent_to_price_ratio(_all_kinds(spark, sf_dir))


def new_build_premium(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trends.new_build_premium(_all_kinds(spark, sf_dir))


def district_price_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trends.district_price_index(_resale(spark, sf_dir))


def mix_adjusted_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trends.mix_adjusted_index(_resale(spark, sf_dir))


def district_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trends.district_activity(_resale(spark, sf_dir))


# ---- deals over time ------------------------------------------------------------------------

def price_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal count and mean prices of each trade quarter, as of each release."""
    return revisions.price_revisions(_loaded(spark, sf_dir, "a"))


def deal_valuation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each resale deal beside the mean price of similar deals released in the year before it."""
    return valuations.deal_valuation(_resale(spark, sf_dir))


def price_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and store the price model, and estimate the homes of the latest year with it."""
    return _price_model.estimate_latest_year(_resale(spark, sf_dir), run_dir(spark, "price-model"))


def repeat_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Successive resales of the same property."""
    return resales.repeat_sales(_loaded(spark, sf_dir, "a"))


def remark_price_effect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per remark reason: how far resale deals with it depart from normal prices."""
    tables = read_release_tables(spark, sf_dir)
    return remarks.remark_price_effect(loaded_rows(tables, "a"), clean_history(tables, "a", AS_OF))


def history_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the resale history, write the standing reports from it and reconcile them with it."""
    root = run_dir(spark, "history-reports")
    history.write_quarters(_resale(spark, sf_dir), f"{root}/clean")
    return reports.write_history_reports(history.read_clean_table(spark, f"{root}/clean"), f"{root}/reports")


# ---- audits ---------------------------------------------------------------------------------

def latest_deal_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audits.latest_deal_version(_loaded(spark, sf_dir, "a"))


def release_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per kind, quarter and city: files listed and unreadable, rows loaded, and what that amounts to."""
    tables = read_release_tables(spark, sf_dir)
    return coverage.release_coverage(loaded_rows(tables), tables.release_files, tables.cities)


def repeated_row_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audits.repeated_row_report(read_table(spark, sf_dir, "deal_rows"))


def late_registration_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audits.late_registration_report(_loaded(spark, sf_dir))


def header_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audits.header_drift_report(read_table(spark, sf_dir, "release_files"))


def floor_label_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audits.floor_label_audit(_loaded(spark, sf_dir, "a"))


# ---- exports --------------------------------------------------------------------------------

def quarter_json_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = run_dir(spark, "quarter-json")
    exports.write_quarter_json(_resale(spark, sf_dir), out)
    return exports.read_quarter_json(spark, out)


def history_json_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = run_dir(spark, "history-json")
    exports.write_history_json(_resale(spark, sf_dir), out)
    return exports.read_history_json(spark, out)


def history_json_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = run_dir(spark, "history-json")
    exports.write_history_json(_resale(spark, sf_dir), out)
    return exports.read_history_json(spark, out)


def summary_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = run_dir(spark, "summary-csv")
    exports.write_summary_csv(summary.segment_summary(_resale(spark, sf_dir)), out)
    return exports.read_summary_csv(spark, out)
