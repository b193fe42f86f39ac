"""Revisions, valuations, repeat sales, remarks and coverage on small made-up deals."""

from __future__ import annotations

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from plotline.operators.coverage import release_coverage
from plotline.operators.remarks import remark_price_effect
from plotline.operators.resales import repeat_sales
from plotline.operators.revisions import price_revisions
from plotline.operators.valuations import deal_valuation
from plotline.plans.reports import REPORTS, write_history_reports
from plotline.schema import CLEAN_SCHEMA, LOADED_COLUMNS


def loaded_rows(spark, rows: list[dict]):
    """Loaded rows with the given text columns; the rest is null or a plain default."""
    base = dict.fromkeys(LOADED_COLUMNS) | {"kind": "a", "city_code": "a", "city": "台北市", "source_path": "x", "building_sqm": "100", "deal_date": "1100105"}
    types = {"year": "int", "season": "int"}
    return spark.createDataFrame([tuple((base | row)[c] for c in LOADED_COLUMNS) for row in rows],
                                 ", ".join(f"{c} {types.get(c, 'string')}" for c in LOADED_COLUMNS))


def clean_rows(spark, rows: list[dict]):
    names = [f.name for f in CLEAN_SCHEMA]
    base = dict.fromkeys(names) | {"season": 1, "city": "台北市", "district": "東區", "building_type": "公寓", "age_band": 10, "kind": "a"}
    return spark.createDataFrame([tuple((base | row)[c] for c in names) for row in rows], CLEAN_SCHEMA)


def version(year, season, serial, price, traded="1100105", unit=None, **more):
    return {"year": year, "season": season, "serial_no": serial, "total_price": str(price), "deal_date": traded, "price_per_sqm": unit} | more


REISSUES = [
    version(2021, 1, "A", 100, unit="10"), version(2021, 1, "A", 100, unit="10"),  # an exact repeat
    version(2021, 1, "B", 300), version(2021, 2, "B", 500, "1100401"),  # moves to another trade quarter
    version(2021, 3, "A", 90, unit="20"), version(2021, 3, "C", 7, "1090101"),  # a correction and a late deal
    version(2021, 3, "D", 7, remark="親友"), version(2021, 3, "E", "1,200"), version(2021, 3, "F", 7, "1101301"), version(2021, 3, None, 7)]


def test_revisions_follow_corrections(spark):
    got = {tuple(r)[:4]: tuple(r)[4:] for r in price_revisions(loaded_rows(spark, REISSUES)).collect()}
    unit = 3.30579
    assert got == {
        (2021, 1, 2021, 1): (2, 200.0, pytest.approx(10 * unit)),
        (2021, 2, 2021, 1): (1, 100.0, pytest.approx(10 * unit)), (2021, 2, 2021, 2): (1, 500.0, None),
        (2021, 3, 2021, 1): (1, 90.0, pytest.approx(20 * unit)), (2021, 3, 2021, 2): (1, 500.0, None), (2021, 3, 2020, 1): (1, 7.0, None)}


def test_later_releases_leave_earlier_states(spark):
    before = price_revisions(loaded_rows(spark, REISSUES[:4])).collect()
    after = price_revisions(loaded_rows(spark, REISSUES)).where("season < 3").collect()
    assert sorted(before, key=str) == sorted(after, key=str)
    assert price_revisions(loaded_rows(spark, REISSUES).limit(0)).collect() == []


def test_a_deal_is_not_valued_by_its_earlier_version(spark):
    deals = clean_rows(spark, [
        {"year": 2020, "serial_no": "A", "price_per_ping": 10.0}, {"year": 2020, "serial_no": "B", "price_per_ping": 30.0},
        {"year": 2020, "serial_no": None, "price_per_ping": 50.0}, {"year": 2019, "season": 4, "serial_no": "Z", "price_per_ping": 1e12},
        {"year": 2021, "serial_no": "A", "price_per_ping": 80.0}, {"year": 2021, "serial_no": "C", "price_per_ping": 60.0},
        {"year": 2021, "serial_no": None, "price_per_ping": 60.0}, {"year": 2021, "serial_no": "D", "price_per_ping": 60.0, "district": None},
        {"year": 2020, "season": 4, "serial_no": "Y", "district": "西區", "price_per_ping": 5.0}, {"year": 2021, "serial_no": "Y", "district": "西區", "price_per_ping": 5.0}])
    got = {(r.serial_no, r.district): (r.n_comparables, r.expected_price_per_ping, r.price_ratio) for r in deal_valuation(deals).where("year = 2021").collect()}
    assert got == {("A", "東區"): (2, 40.0, 2.0), ("C", "東區"): (3, 30.0, 2.0), (None, "東區"): (3, 30.0, 2.0), ("D", None): (0, None, None), ("Y", "西區"): (0, None, None)}


def test_repeat_sales_settle_addresses_and_corrections(spark):
    rows = [version(2021, 1, "A", 100, "1090229", address="中山路１２號３樓"), version(2021, 2, "A", 120, "1090229", address="中山路12號 3樓"),
            version(2021, 2, "B", 180, "1100301", address="中山路12號　3樓"), version(2021, 2, "C", 999, "1100231", address="中山路12號3樓"),
            version(2021, 2, "D", 999, "1100401", address="  "), version(2021, 2, "E", 999, "1100401", address="中山路12號3樓", building_sqm="0"),
            version(2021, 2, "F", 240, "1100401", address="中山路12號3樓"), version(2021, 2, "G", 50, "1100401", address="中山路12號3樓", city="高雄市")]
    got = [tuple(r) for r in repeat_sales(loaded_rows(spark, rows)).orderBy("sale_date").collect()]
    leap, march, april = datetime.date(2020, 2, 29), datetime.date(2021, 3, 1), datetime.date(2021, 4, 1)
    assert got == [("台北市", "中山路12號3樓", leap, march, 366, 120, 180, 1.5), ("台北市", "中山路12號3樓", march, april, 31, 180, 240, 240 / 180)]


def test_remark_reasons_are_compared_with_normal_prices(spark):
    rows = [version(2021, 1, "A", 1, district="東區", unit="10", remark="親友交易； 急售。親友交易。"), version(2021, 1, "B", 1, district="東區", unit="30", remark="急售"),
            version(2021, 1, "C", 1, district=None, unit="30", remark="急售"), version(2021, 1, "D", 1, district="東區", unit="bad", remark="。；")]
    clean = clean_rows(spark, [{"year": 2021, "price_per_ping": 3.30579 * x} for x in (10.0, 30.0)] + [{"year": 2021, "price_per_ping": 0.0}])
    got = {r.reason: tuple(r)[1:] for r in remark_price_effect(loaded_rows(spark, rows), clean).collect()}
    assert got == {"親友交易": (1, 1, pytest.approx(0.5)), "急售": (3, 2, pytest.approx(1.0))}


def test_coverage_shows_files_that_never_arrived(spark):
    files = spark.createDataFrame([
        ("real_estate1101/a_lvr_land_a.csv", True), ("real_estate1101/b_lvr_land_a.csv", True), ("real_estate1103/a_lvr_land_a.csv", False),
        ("copy_real_estate1104/a_lvr_land_a.csv", True), ("real_estate1103/notes.txt", True)], "source_path string, readable boolean")
    cities = spark.createDataFrame([("a", "台北市", True), ("b", "台中市", True), ("l", "台南縣", False)], "code string, name string, active boolean")
    got = release_coverage(loaded_rows(spark, [version(2021, 1, "A", 1)] * 2), files, cities)
    assert got.count() == 3 * 3 * 2
    seen = {(r.season, r.city_code): (r.n_files, r.n_unreadable, r.n_rows, r.status) for r in got.where("kind = 'a'").collect()}
    assert seen == {(1, "a"): (1, 0, 2, "loaded"), (1, "b"): (1, 0, 0, "empty"), (2, "a"): (0, 0, 0, "missing"), (2, "b"): (0, 0, 0, "missing"),
                    (3, "a"): (1, 1, 0, "unreadable"), (3, "b"): (0, 0, 0, "missing")}
    assert release_coverage(loaded_rows(spark, []), files.limit(0), cities).count() == 0


def test_reports_replace_earlier_ones(spark):
    root = tempfile.mkdtemp(prefix="plotline-reports-")
    history = clean_rows(spark, [{"year": 2013, "building_ping": float(x), "main_use": "住家用"} for x in range(1, 21)])
    write_history_reports(history, root)
    got = {r.report: (r.n_rows, r.n_deals) for r in write_history_reports(history.where(F.col("building_ping") > 10), root).collect()}
    assert got == {"distinct_values": (11, 10), "segment_summary": (0, 0), "district_trend": (1, 8), "district_histogram": (120, 10)}
    assert {name: spark.read.parquet(f"{root}/{name}").count() for name in REPORTS} == {name: n for name, (n, _) in got.items()}
    assert {tuple(r) for r in write_history_reports(history.limit(0), root).collect()} == {("distinct_values", 0, 0), ("segment_summary", 0, 0), ("district_trend", 0, 0), ("district_histogram", 0, 0)}
