"""Intake of release archives, some of which the test damages on purpose."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import functions as F

from plotline.plans.intake import IntakePaths, take_in_archives
from plotline.sources.archives import unpack_archives

HEADER = "鄉鎮市區,總價元,建物現況格局-房\n"
SUBHEADER = "district,total price NTD,rooms\n"


def archive(members: dict[str, str]) -> bytearray:
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as out:
        for name, text in members.items():
            out.writestr(name, text)
    return bytearray(file.getvalue())


def test_broken_archives_and_members_are_skipped(spark, tmp_path):
    rows = HEADER + SUBHEADER + "東區,100,2\n西區,200,3\n"
    whole = archive({"a_lvr_land_a.csv": rows, "b_lvr_land_a.csv": rows, "readme.txt": "x", "c_lvr_land_a.csv": ""})
    corrupt, locked, ragged, no_directory = (archive({"a_lvr_land_a.csv": rows, "b_lvr_land_a.csv": rows}) for _ in range(4))
    corrupt[corrupt.index("200".encode())] ^= 1
    for mark, flags in ((b"PK\3\4", 6), (b"PK\1\2", 8)):  # the first member claims to be encrypted
        locked[locked.index(mark) + flags] |= 1
    ragged = archive({"a_lvr_land_a.csv": rows + "a,b,c,d,e\n", "b_lvr_land_a.csv": rows})
    no_directory[no_directory.index(b"PK\1\2")] = 0
    files = {"1101": whole, "1102": corrupt, "1103": locked, "1104": ragged, "1111": no_directory, "1112": whole[:len(whole) // 2], "1113": b""}
    (tmp_path / "in").mkdir()
    for release, content in {**files}.items():
        (tmp_path / "in" / f"real_estate{release}.zip").write_bytes(content)
    (tmp_path / "in" / "copy_real_estate1101.zip").write_bytes(whole)
    listed = [(f"{folder}real_estate{r}/{city}_lvr_land_a.csv", True) for r in files for city in "abc" for folder in ("", "copy_")]
    listing = spark.createDataFrame(listed, "source_path string, readable boolean")
    cities = spark.createDataFrame([(c, c.upper(), True) for c in "abc"], "code string, name string, active boolean")
    paths = IntakePaths.under(str(tmp_path / "out"))
    got = {r.release.replace("real_estate", ""): tuple(r)[1:] for r in take_in_archives(spark, str(tmp_path / "in"), listing, cities, paths).collect()}
    broken = ("broken", None, None, 0)
    assert got == {"1101": ("loaded", 3, 0, 4), "1102": ("loaded", 2, 1, 2), "1103": ("loaded", 2, 1, 2), "1104": ("loaded", 2, 1, 2),
                   "1111": broken, "1112": broken, "1113": broken, "copy_1101": ("loaded", 3, 0, 0)}
    loaded = spark.read.parquet(paths.loaded)
    assert loaded.count() == 10 and {(r.district, r.total_price, r.rooms) for r in loaded.collect()} == {("東區", "100", "2"), ("西區", "200", "3")}
    skipped = {(r.release[11:], r.member): r.error for r in spark.read.parquet(paths.skipped).collect()}
    assert set(skipped) == {(r, "a_lvr_land_a.csv") for r in ("1102", "1103", "1104")} | {(r, None) for r in ("1111", "1112", "1113")}
    assert all(skipped.values())


def test_members_of_one_archive_are_unpacked_by_several_tasks(spark, tmp_path):
    rows = HEADER + "東區,100,2\n"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a b%20東.zip").write_bytes(archive({f"{i}.csv": rows for i in range(40)}))
    got = unpack_archives(spark, str(tmp_path / "in")).withColumn("task", F.spark_partition_id()).collect()
    assert {(r.source_path, r.district) for r in got if r.source_path} == {(f"a b%20東/{i}.csv", "東區") for i in range(40)}
    assert len(got) == 81 and len({r.task for r in got}) > 1
