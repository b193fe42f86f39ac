"""Ranked search on small made-up texts, against a plain restatement of the weights."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from plotline.llm.ranked_search import best_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return [t.translate(LOWER) for t in re.findall("[0-9A-Za-z\x80-\U0010ffff]+", text or "")]


def expected(docs: list[tuple], queries: list[tuple], top: int) -> set[tuple]:
    counted = [(doc, c, sum(c.values())) for doc, text in docs if (c := Counter(terms(text)))]
    n, length = len(counted), sum(size for *_, size in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    wanted = defaultdict(set)
    for query, text in queries:
        wanted[query] |= set(terms(text))
    best = set()
    for query, asked in wanted.items():
        scores = [(-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * (10 + 90 * size * n // length)))
                        for t in asked if t in c), doc is None, doc or 0) for doc, c, size in counted]
        best |= {(query, rank + 1, None if none else doc, -score) for rank, (score, none, doc) in enumerate(sorted(x for x in scores if x[0] < 0)[:top])}
    return best


@pytest.mark.parametrize("limits", [{}, {"shard": 7, "owners": 4, "top": 3}, {"pass_bytes": 200, "owners": 1}])
def test_search_equals_brute_force(spark, limits):
    rng = random.Random(5)
    words = [f"W{i}é" for i in range(60)]
    docs = [(i, "-".join(rng.choices(words, [1 / (k + 1) for k in range(60)], k=rng.randint(1, 40)))) for i in range(120)]
    docs += [(200 + i, docs[0][1]) for i in range(15)]  # equal texts are ties
    docs += [(300, None), (301, ""), (302, "... !"), (303, "w1É w1é " * 40_000), (None, docs[1][1]), (304, "other words only")]
    queries = [(i, " ".join(rng.sample(words, 6))) for i in range(20)] + [(30, None), (31, "unknown"), (32, docs[0][1]), (1, "w5é w59é"), (2, docs[3][1])]
    frame = spark.createDataFrame([(d, t, 1, "x") for d, t in docs], "doc_id long, text string, query int, term string").repartition(3)
    got = [tuple(r) for r in best_documents(frame, spark.createDataFrame(queries, "item long, text string"), "item", **limits).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(docs, queries, limits.get("top", 10))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = docs.withColumnRenamed("doc_id", "item")
    assert best_documents(docs.limit(0), queries, "item").collect() == []
    assert best_documents(docs, queries.limit(0), "item").collect() == []
