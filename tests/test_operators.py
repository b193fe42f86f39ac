"""Operators on small made-up rows, checked against brute-force computations."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from plotline.operators import audits, histograms, profiles, quantiles, rare_labels, trends
from plotline.operators.recode import recode
from plotline.schema import RAW_COLUMNS, RAW_SCHEMA
from tests.conftest import sf_dir


def interpolated(values, q):
    xs = sorted(values)
    h = (len(xs) - 1) * q
    i = math.floor(h)
    j = min(i + 1, len(xs) - 1)
    return xs[i] + (h - i) * (xs[j] - xs[i])


def test_quantile_examples(spark):
    df = spark.createDataFrame([(float(v),) for v in range(10, 101, 10)], "building_ping double")
    row = quantiles.quantile_bounds(spark, df).first()
    assert (row.p05, row.p95, row.n) == (pytest.approx(14.5), pytest.approx(95.5), 10)
    assert quantiles.quantile_trim(df).count() == 8
    df = spark.createDataFrame([(float(v),) for v in range(10, 211, 10)], "building_ping double")
    row = quantiles.quantile_bounds(spark, df).first()
    assert (row.p05, row.p95) == (pytest.approx(20.0), pytest.approx(200.0))
    assert quantiles.quantile_trim(df).count() == 17


def test_quantile_empty(spark):
    df = spark.createDataFrame([(None,)], "building_ping double")
    row = quantiles.quantile_bounds(spark, df).first()
    assert (row.p05, row.p95, row.n) == (None, None, 0)


def test_order_statistics_match_sorting_with_a_dominant_value(spark):
    rng = random.Random(7)
    values = [float(rng.randint(0, 3000)) for _ in range(3000)] + [77.0] * 5000 + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "x double")
    xs = sorted(x for x in values if x is not None)
    ranks = [0, 149, 150, 1500, 5600, 7998, 7999]
    assert quantiles.order_statistics(quantiles.value_counts(df, "x"), ranks) == {r: xs[r] for r in ranks}


def test_rows_without_a_district_are_binned_and_compared(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("A", 2.0)], "district string, building_ping double")
    bins = histograms.group_histogram(df).groupBy("district").agg(F.sum("count").alias("n")).collect()
    assert {r.district: r.n for r in bins} == {None: 2, "A": 1}
    sales = spark.createDataFrame([("x", None, 2012, 10.0), ("x", None, 2013, 15.0)], "city string, district string, year int, price_per_ping double")
    change = {r.year: (r.prev_mean, r.pct_change) for r in trends.yoy_change(sales).collect()}
    assert change == {2012: (None, None), 2013: (10.0, 0.5)}


def test_histogram_edges(spark):
    df = spark.createDataFrame(
        [("A", 0.0), ("A", 60.0), ("A", 120.0), ("B", 5.0), ("C", 2_000_000.0), ("C", None)],
        "district string, building_ping double")
    out = histograms.group_histogram(df).where(F.col("count") > 0).collect()
    got = sorted((r.district, r.bin, r["count"]) for r in out)
    assert got == [("A", 0, 1), ("A", 60, 1), ("A", 119, 1), ("B", 60, 1)]
    b = histograms.group_histogram(df).where("district = 'B' and bin = 0").first()
    assert (b.lower, b.upper) == (pytest.approx(4.5), pytest.approx(4.5 + 1 / 120))
    per_district = histograms.group_histogram(df).groupBy("district").count().collect()
    assert sorted(r.district for r in per_district) == ["A", "B"]
    assert all(r["count"] == 120 for r in per_district)


def test_histogram_counts_sum_to_rows(spark):
    rng = random.Random(3)
    rows = [(rng.choice("PQR"), rng.uniform(0, 50)) for _ in range(500)]
    df = spark.createDataFrame(rows, "district string, building_ping double")
    got = {r.district: r.n for r in histograms.group_histogram(df).groupBy("district")
           .agg(F.sum("count").alias("n")).collect()}
    want = {}
    for d, _ in rows:
        want[d] = want.get(d, 0) + 1
    assert got == want


def test_distinct_counts_null_is_a_value(spark):
    df = spark.createDataFrame([("RC",), ("RC",), (None,)], "material string")
    out = profiles.distinct_counts(df, ["material"]).first()
    assert out.n_distinct == 2
    approx = profiles.approx_distinct_counts(df, ["material"]).first()
    assert approx.n_distinct == 2


def _kept(spark, rows):
    return spark.createDataFrame(rows, "kind string, year int, season int, zoning string, material string")


def test_rare_zoning_threshold(spark):
    rows = ([("a", 2023, 1, "商", "RC")] * 99 + [("a", 2023, 1, "住", "RC")] * 100
            + [("a", 2023, 2, "工", None)] * 60 + [("a", 2023, 3, "工", None)] * 60)
    kept = _kept(spark, rows).withColumn("zoning_text", F.col("zoning"))
    counts = rare_labels.category_counts(kept)
    out = rare_labels.collapse_rare(kept, counts, "zoning", "zoning_text", "z", 100)
    got = {(r.season, r.zoning_text, r.z) for r in out.collect()}
    assert got == {(1, "商", "特"), (1, "住", "住"), (2, "工", "特"), (3, "工", "特")}


def test_rare_material_before_merge(spark):
    rules = spark.createDataFrame(
        [("material", "ＲＣ造", "RC"), ("material", None, "SC")],
        "dictionary string, raw_value string, label string")
    rows = [("a", 2023, 1, "住", "ＲＣ造")] * 49 + [("a", 2023, 2, "住", "ＲＣ造")] * 50 + [
        ("a", 2023, 2, "住", None)] + [("a", 2023, 2, "住", "加強磚造")] * 50
    kept = _kept(spark, rows)
    counts = rare_labels.category_counts(kept)
    out = rare_labels.collapse_rare(kept, counts, "material", "material", "mc", 50)
    out = recode(out, "mc", rules, "material", "label", keep_unlisted=True)
    got = {(r.season, r.material, r.label) for r in out.collect()}
    assert got == {(1, "ＲＣ造", "特"), (2, "ＲＣ造", "RC"), (2, None, "SC"), (2, "加強磚造", "加強磚造")}


def test_parking_recode(spark):
    rules = spark.createDataFrame(
        [("parking", "坡道平面", "平面"), ("parking", None, "無車位")],
        "dictionary string, raw_value string, label string")
    df = spark.createDataFrame([("坡道平面",), ("未知",), (None,)], "parking_type string")
    out = recode(df, "parking_type", rules, "parking", "p", keep_unlisted=False).collect()
    assert sorted((r.parking_type or "", r.p or "") for r in out) == [
        ("", "無車位"), ("坡道平面", "平面"), ("未知", "")]


PRICED = ("city string, district string, building_type string, age_band int, year int, "
          "season int, price_per_ping double, kind string")


def _index_rows(df, *cols):
    return {(r.district, r.year, r.season): tuple(r[c] for c in cols) for r in df.collect()}


def test_mix_adjusted_index_holds_mix_fixed(spark):
    from plotline.operators.trends import district_price_index, mix_adjusted_index
    rows = [
        # 2020 Q1: cell A twice at 100, cell B once at 300.
        ("X", "D", "A", 0, 2020, 1, 100.0, "a"), ("X", "D", "A", 0, 2020, 1, 100.0, "a"),
        ("X", "D", "B", 10, 2020, 1, 300.0, "a"),
        # 2020 Q2: both cells up 10 %, but sales move to the dearer cell B.
        ("X", "D", "A", 0, 2020, 2, 110.0, "a"),
        *[("X", "D", "B", 10, 2020, 2, 330.0, "a")] * 4,
        ("X", "D", "B", 10, 2020, 2, None, "a"),
        # 2020 Q4 (Q3 has no sale): only cell C, which Q2 lacks; 2021 Q1: cell C up 10 %.
        ("X", "D", "C", 20, 2020, 4, 500.0, "a"),
        ("X", "D", "C", 20, 2021, 1, 550.0, "a"),
        # A district left blank is still one district.
        ("X", None, "A", 0, 2020, 1, 200.0, "a"), ("X", None, "A", 0, 2020, 2, 220.0, "a"),
    ]
    df = spark.createDataFrame(rows, PRICED)
    got = _index_rows(mix_adjusted_index(df), "matched_cells", "link", "price_index")
    assert got[("D", 2020, 1)] == (0, None, pytest.approx(100.0))
    assert got[("D", 2020, 2)] == (2, pytest.approx(1.1), pytest.approx(110.0))
    assert got[("D", 2020, 4)] == (0, None, pytest.approx(110.0))
    assert got[("D", 2021, 1)] == (1, pytest.approx(1.1), pytest.approx(121.0))
    assert got[(None, 2020, 2)] == (1, pytest.approx(1.1), pytest.approx(110.0))
    plain = _index_rows(district_price_index(df), "mean_price", "price_index")
    assert plain[("D", 2020, 2)] == (pytest.approx(286.0), pytest.approx(100 * 286.0 / (500 / 3)))
    assert plain[("D", 2021, 1)] == (pytest.approx(550.0), pytest.approx(100 * 550.0 / (500 / 3)))


def test_new_build_premium_needs_both_kinds(spark):
    from plotline.operators.trends import new_build_premium
    rows = [
        ("X", "D", "A", 0, 2020, 1, 150.0, "b"), ("X", "D", "A", 0, 2020, 2, 250.0, "b"),
        ("X", "D", "A", 0, 2020, 1, 100.0, "a"), ("X", "D", "A", 0, 2020, 3, None, "a"),
        ("X", "D", "A", 0, 2020, 1, 80.0, "c"),
        ("X", "E", "A", 0, 2020, 1, 150.0, "b"),
        ("X", "F", "A", 0, 2020, 1, 0.0, "a"), ("X", "F", "A", 0, 2020, 1, 90.0, "b"),
    ]
    got = {(r.district, r.year): r for r in new_build_premium(spark.createDataFrame(rows, PRICED)).collect()}
    assert set(got) == {("D", 2020)}
    r = got[("D", 2020)]
    assert (r.n_presale, r.n_resale) == (2, 1)
    assert r.premium == pytest.approx(2.0)


def test_cleaning_leaves_wide_rows_where_they_are(spark, data_root):
    """Even where Spark may not guess that a table is small, label counts are broadcast."""
    from plotline.plans.inputs import loaded_rows, read_release_tables
    from plotline.operators.cleaning import clean_transactions

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tables = read_release_tables(spark, sf_dir(data_root, "0.001"))
        plan = clean_transactions(loaded_rows(tables), tables.recode_rules)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("deal_rows.parquet") == 1
    # only the listing of release files meets the cities in a shuffle
    assert plan.count("SortMergeJoin") == plan.count("SortMergeJoin [city_code") == 1


def test_trend_pivot_has_a_column_for_every_district(spark):
    from plotline.operators.trends import trend_pivot

    trend = spark.createDataFrame([("東區", 2013, 4.0), ("東區", 2012, 3.0), ("西區", 2013, 5.0)], "district string, year int, mean_value double")
    names = spark.createDataFrame([("東區",), ("西區",), ("南區",), (None,), ("東區",)], "district string")
    got = trend_pivot(trend, names)
    assert got.columns == ["year", "南區", "東區", "西區"]
    assert [tuple(r) for r in got.collect()] == [(2012, None, 3.0, None), (2013, None, 4.0, 5.0)]
    assert trend_pivot(trend.limit(0), names).count() == 0


def test_repeated_rows_meet_by_digest(spark):
    """Equal values in other columns make other rows, and the text of rows isn't shuffled."""
    deals = [{"district": "東區"}, {"district": "東區"}, {"address": "東區"}, {"district": "東", "address": "區"}, {"district": ""}, {}, {}]
    raw = spark.createDataFrame([("f", *[deal.get(c) for c in RAW_COLUMNS]) for deal in deals], RAW_SCHEMA)
    report = audits.repeated_row_report(raw)
    assert [tuple(r) for r in report.collect()] == [("f", 7, 5, 2)]
    keys = re.findall(r"hashpartitioning\((.*?)\)", report._jdf.queryExecution().executedPlan().toString())
    assert keys and not any("address" in key for key in keys)
