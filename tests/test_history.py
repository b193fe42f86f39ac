"""History builds, quarter reloads and exports, as file round trips in fresh folders."""

from __future__ import annotations

import dataclasses
import os
import tempfile
from plotline.plans import exports
from plotline.plans.inputs import clean_history, read_release_tables
from tests.conftest import sf_dir


def _files(folder):
    out = {}
    for root, _dirs, files in os.walk(folder):
        for f in files:
            p = os.path.join(root, f)
            out[p] = os.stat(p).st_mtime_ns
    return out


def test_json_reload_fails_on_bad_records(spark):
    out = tempfile.mkdtemp(prefix="plotline-bad-")
    # a made-up record whose year is not a number
    with open(os.path.join(out, "part.json"), "w", encoding="utf-8") as fh:
        fh.write('{"year": "not a year", "season": 1}\n')
    import pytest
    with pytest.raises(Exception):
        exports.read_history_json(spark, out).collect()


def _rejected(spark, paths):
    rows = spark.read.parquet(paths.quarantine).groupBy("year", "season").count().collect()
    return {(r["year"], r["season"]): r["count"] for r in rows}


def test_exports_write_few_files_and_leave_other_quarters(spark, data_root):
    clean = clean_history(read_release_tables(spark, sf_dir(data_root, "0.001")), "a")
    out = tempfile.mkdtemp(prefix="plotline-json-")
    exports.write_quarter_json(clean, out)
    before = {p: t for p, t in _files(out).items() if p.endswith(".json")}
    quarters = {os.path.dirname(p) for p in before}
    assert len(before) == len(quarters) > 40
    exports.write_quarter_json(clean.where("year = 2015 and season = 2"), out)
    changed = {os.path.dirname(p) for p, t in _files(out).items() if p.endswith(".json") and before.get(p) != t}
    assert [os.path.relpath(p, out) for p in changed] == ["kind=a/year=2015/season=2"]
