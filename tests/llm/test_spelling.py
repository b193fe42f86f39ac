"""Spelling variants on small made-up words, against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from plotline.llm.spelling import group_spelling_variants, near_words, spelling_variants

WORDS = "word string, n long"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts: dict[str, int], ratio: int = 10) -> dict[str, tuple]:
    near = {word: [] for word in counts}
    for a, b in combinations(counts, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word
    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def made_up_counts(seed: int) -> dict[str, int]:
    """Words of few letters, so that many are near each other, with an accented letter and chains of forms."""
    rng = random.Random(seed)
    words = {"".join(rng.choices("abé", k=rng.randint(7, 8))) for _ in range(900)}
    return {word: rng.choice([2, 3, 25, 250, 2500, 40_000]) for word in sorted(words)}


@pytest.mark.parametrize("seed,block", [(1, 4096), (2, 20)])
def test_variants_equal_brute_force(spark, seed, block, monkeypatch):
    counts = made_up_counts(seed)
    rows = spark.createDataFrame(list(counts.items()), WORDS)
    want = expected(counts)
    if block == 20:  # large blocks are cut into parts
        got = {r.word: r.n_near for r in near_words(rows, block).collect()}
        assert got == {w: x[3] for w, x in want.items() if x[3]}
    else:
        got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(rows).collect()}
        assert got == want
        assert any(f and want[f][0] for f, *_ in want.values())


def test_documents_with_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "Received " * 30, "x"), (1, "Received " * 30, "x"), (2, "recieved received, RECEIVEDS receiveds 12", None), (3, None, None), (None, "", ""),
         (4, "été " * 50_000 + "receved receved", "long")], "doc_id long, text string, word string")
    got = {r.word: (r.form, r.n) for r in group_spelling_variants(docs).collect()}
    assert got == {"received": (None, 61), "receiveds": ("received", 2), "receved": ("received", 2)}
    assert group_spelling_variants(docs.limit(0)).collect() == []
