"""Release CSV files whose headers differ."""

from __future__ import annotations

from plotline.sources.csv_files import read_release_csvs


def test_files_with_different_headers_are_read_in_one_scan(spark, tmp_path):
    headers = {"a.csv": ["鄉鎮市區", "總價元"], "b.csv": ["\ufeff總價元", "鄉鎮市區"], "c.csv": ["?", "總價元"], "d.csv": ["總價元"], "e.csv": ["總價元"]}
    lines = {"a.csv": '"東,區",1\n', "b.csv": '2,"西\n""區"\n', "c.csv": "x,3\n", "d.csv": "4\n"}
    for name, text in lines.items():
        (tmp_path / name).write_text(",".join(headers[name]) + "\n" + text, encoding="utf-8")
    (tmp_path / "unlisted.csv").write_text("1,2,3\n")
    listing = spark.createDataFrame([(name, header, True) for name, header in headers.items()], "source_path string, header array<string>, readable boolean")
    got = read_release_csvs(spark, str(tmp_path), listing)
    assert {(r.source_path, r.district, r.total_price) for r in got.collect()} == {
        ("a.csv", "東,區", "1"), ("b.csv", '西\n"區', "2"), ("c.csv", None, "3"), ("d.csv", None, "4")}
    assert got._jdf.queryExecution().optimizedPlan().toString().count("] csv") == 2  # one for each number of columns
