"""Personal data on made-up texts: the patterns against plain regular expressions, the trees on held-out rows."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from plotline.llm import personal_data as personal

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    found = []
    for kind, (name, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            valid = {"email": True, "ip": name != "ip" or all(int(x) < 256 for x in m[0].split(".")),
                     "card": 12 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0, "phone": 9 <= len(digits) <= 15}
            if valid[name]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def prose(seed: int) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(45)]
    return " ".join([*words[:20], "at", *words[20:], str(rng.randint(1, 3000))])


@pytest.fixture(scope="module")
def detector():
    return personal.fit([prose(i) for i in range(400)])


def test_patterns_equal_plain_expressions():
    rng = random.Random(4)
    texts = ["".join(rng.choices("a1.@+- (5)_9%é", k=60)) for _ in range(5000)]
    texts += ["mail a.b@c.de_x@y.org", "4111 1111 1111 1111", "+1 (743) 555-3824", "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.004", ""]
    assert [personal.pattern_spans(t) for t in texts] == [plain_spans(t) for t in texts]


def test_trees_on_held_out_rows(detector):
    rows, labels = personal.training_rows([prose(i) for i in range(1000, 2000)], 9)
    found = detector.trees(rows) >= detector.thresholds[rows[:, 0].astype(int)]
    assert labels[found].mean() > 0.93 and found[labels == 1].mean() > 0.9
    assert not np.isfinite(detector.thresholds[:4]).any()


def test_finds_beyond_the_patterns(detector):
    text = "please call 0171 5550123 or write to anna (at) example (dot) org before 2024-05-17 about order 12345678901"
    found = [text[a:b] for a, _, b in detector.spans([text])[0]]
    assert found == ["0171 5550123", "anna (at) example (dot) org"]
    assert detector.spans([prose(5000 + i) for i in range(300)]) == [[]] * 300


def test_documents_with_odd_rows(spark, detector):
    long = "1" * 100_000 + " " + "a" * 100_000 + "@ " + "1. " * 50_000 + " x@y.org"
    rows = [(1, "a@b.org, a@b.org", "k"), (1, "a@b.org, a@b.org", "k"), (2, None, None), (None, "", ""), (3, long, "long")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    got = {r.doc_id: [(x.kind, x.start, x.end) for x in r.found] for r in personal.personal_spans(docs, detector).collect()}
    assert got == {1: [("email", 0, 7), ("email", 9, 16)], 2: [], None: [], 3: [("email", len(long) - 7, len(long))]}
    clean = personal.without_personal_data(docs, detector).collect()
    assert [r.text for r in clean][:4] == ["[email], [email]"] * 2 + [None, ""] and clean[4].text.endswith(" [email]") and clean[0].found == "k"
    assert personal.personal_spans(docs.limit(0), personal.train_detector(docs.limit(0))).collect() == []


def test_digest_of_documents(spark, tmp_path):
    texts = {1: "+1 (743) 555-3824 a@b.org 10.0.0.1 4111 1111 1111 1111", 2: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in personal.scan_documents(spark, str(tmp_path)).collect():
        spans = plain_spans(texts[row.doc_id] or "")
        joined = ",".join(f"{personal.KINDS[kind]}:{a}:{b}" for a, kind, b in spans)
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(sum(kind == k for _, kind, _ in spans) for k in range(4))
        assert row.base_sha256 == sha256(joined.encode()).hexdigest() and row.spans == joined
