"""The language model on small made-up texts, against plain counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from plotline.llm import language_model as lm


def test_base_scores_equal_plain_counts(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 30))) for _ in range(50)] + [None, "", "A b\tC", "new words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = Counter(t for text in texts[:50] for t in [*text.split(), "\n"])
    total, kinds = sum(counts.values()), len(counts)
    for part_bytes in (1 << 20, 1):
        got = {r.doc_id: r for r in lm.language_scores(docs, lm.train_language_model(docs.where("doc_id < 50"), part_bytes)).collect()}
        for i, text in enumerate(texts):
            tokens = [*(text or "").lower().split(), "\n"]
            assert (got[i].n_tokens, got[i].n_known) == (len(tokens), sum(t in counts for t in tokens))
            assert got[i].base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in tokens))
            assert got[i].score < 0


def test_probabilities_after_a_word_sum_to_one_at_most(spark):
    """Four words follow x 1,024 times each, the rest of the vocabulary never does."""
    texts = [f"x {w}" for w in "abcd" for _ in range(1024)] + [f"w{i}" for i in range(3000)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    model = lm.train_language_model(docs)
    part = model.part(0, model.n_shards)
    words = [b"x", b"a", b"b", b"c", b"d", lm.END, *(b"w%d" % i for i in range(3000))]
    hashes, before = lm.word_hashes(words), lm.word_hashes([b"x"])[0]
    levels = part.levels(lm.mixed(before * lm.SPREAD + hashes))
    counts = part.of_words(hashes)
    likely = lm.chances(model.tokens, model.vocabulary, counts, np.full(len(counts), 4096), levels)
    assert 0.9 < likely.sum() <= 1 and likely[1:5].min() > 0.15


def test_repeated_pairs_are_looked_up_once(monkeypatch):
    counts = lm.Counts(1, 0, np.zeros(0, np.uint64), np.zeros(0, np.int64), np.array([0, 64]), np.zeros(8, np.uint8))
    looked_up, probe = [], lm._probe
    monkeypatch.setattr(lm, "_probe", lambda hashes, *rest: looked_up.append(len(hashes)) or probe(hashes, *rest))
    assert counts.levels(np.array([7, 5] * 100, np.uint64)).tolist() == [0] * 200
    assert looked_up[0] == 2
