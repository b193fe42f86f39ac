"""Multiset comparison of a Spark DataFrame with rows from DuckDB, doubles within tolerance."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("~",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", str(v))


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df: DataFrame, rows: list[tuple], columns: list[str] | None = None,
                     rel: float = 1e-9) -> None:
    """The DataFrame's rows equal `rows` as a multiset (doubles within `rel`)."""
    cols = columns or df.columns
    got = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    want = [tuple(r) for r in rows]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    def key(t):
        return tuple(_norm(x) for x in t)

    got.sort(key=key)
    want.sort(key=key)
    for g, w in zip(got, want):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"{g} != {w}"
