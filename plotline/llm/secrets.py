r"""Secrets in texts: fixed patterns, and a linear-chain conditional random field for the rest.

The patterns find assigned passwords and tokens, access keys and long hexadecimal strings. The
field tags each token of a text as the beginning or inside of a secret or as outside, from the
token's shape, its neighbours and traits of the whole text; the best tags are found by Viterbi's
method. It is trained here on stretches of the corpus into which made-up secrets are planted, so it
also finds keys that are introduced in other ways than the patterns know. Its finds are added where
they don't overlap those of the patterns.

A null text is the empty text and has no secrets. Positions count code points, ends are exclusive.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotline.llm.words import WordTable, change_rows, map_texts, sampled_stretches
from plotline.session import read_table

KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_ASSIGNED = 12
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

TOKEN = re.compile(r"[\w+/.-]+|[^\w\s+/.-]+")
BEGIN, INSIDE, OUTSIDE = range(3)
BUCKETS = 1 << 13
# Texts from which stretches are taken for training, at most, and the length of a stretch.
TRAIN_TEXTS = 1500
STRETCH = 48
STEPS = 80
RATE = 0.3
# What is shorter is no secret.
LEAST_LEARNED = 12
BARRED = -1e9


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the patterns find, in order."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _features(token: str) -> list[str]:
    """Traits of one token: its word if it may be a name, its character classes and its length."""
    digits = sum(c.isdigit() for c in token)
    upper = sum(c.isupper() for c in token)
    lower = sum(c.islower() for c in token)
    turns = sum(a.isdigit() != b.isdigit() for a, b in pairwise(token))
    kinds = "".join(mark for mark, n in zip("dUl", (digits, upper, lower)) if n)
    size = min(len(token).bit_length(), 7)
    traits = [f"class {kinds}", f"class {kinds} size {size}", f"turns {min(turns, 6)} size {size}",
              f"case {min(upper, 4)} {min(lower, 4)}", f"ascii {token.isascii()} {kinds}"]
    if len(token) <= 12 and not digits:
        traits.append(f"word {token.lower()}")
    if digits and not (upper or lower):
        traits.append(f"number {size}")
    return traits


def _buckets(token: str) -> list[int]:
    return [crc32(x.encode()) % BUCKETS for x in _features(token)]


def _text_trait(text: str) -> int:
    """Which of four shares of code-like punctuation a whole text has."""
    return int(np.digitize(sum(text.count(mark) for mark in "={}<>;_") / max(len(text), 1), (0.001, 0.01, 0.04)))


@dataclass
class SecretTagger:
    """Weights by bucket and tag for a token itself and as its right and left neighbour."""

    weights: np.ndarray  # (own | previous | next, bucket, tag)
    by_text: np.ndarray  # (trait, tag)
    moves: np.ndarray  # (from, to)

    def viterbi(self, scores: np.ndarray) -> np.ndarray:
        """Best tags for one text's (token, tag) scores; a secret can't begin inside."""
        best, back = scores[0].copy(), np.zeros(scores.shape, np.int8)
        best[INSIDE] = BARRED
        for t in range(1, len(scores)):
            reach = best[:, None] + self.moves
            back[t] = reach.argmax(axis=0)
            best = reach.max(axis=0) + scores[t]
        tags = np.empty(len(scores), np.int8)
        tags[-1] = best.argmax()
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = back[t, tags[t]]
        return tags

    def tags(self, scores: np.ndarray) -> np.ndarray:
        """What `viterbi` gives for the whole text, faster.

        A run of tokens is a secret only if its tags gain something over OUTSIDE. A bound on that gain is found
        for every token, over all runs that hold it, and the method runs where the bound isn't negative.
        """
        stay = self.moves[OUTSIDE, OUTSIDE]
        gains = scores[:, :OUTSIDE].max(axis=1) - scores[:, OUTSIDE]
        gains[1:] += self.moves[:, :OUTSIDE].max() - stay
        sums = np.append(0, np.cumsum(gains))
        most = np.maximum.accumulate(sums[:0:-1])[::-1] - np.minimum.accumulate(sums[:-1])
        may = most + max(self.moves[:OUTSIDE, OUTSIDE].max() - stay, 0) > -1e-6
        tags = np.full(len(scores), OUTSIDE, np.int8)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], may, [False]])))
        for start, end in edges.reshape(-1, 2):
            first, last = max(start - 1, 0), min(end + 1, len(scores))
            part = scores[first:last].copy()
            part[:start - first, :OUTSIDE] = BARRED
            part[end - first:, :OUTSIDE] = BARRED
            tags[first:last] = self.viterbi(part)
        return tags


class Finder:
    """Finds secrets in texts; remembers the scores of the tokens it has met."""

    def __init__(self, tagger: SecretTagger):
        self.tagger = tagger
        self.table = WordTable(self._scores, limit=200_000)

    def _scores(self, token: str) -> bytes:
        return self.tagger.weights[:, _buckets(token)].sum(axis=1).tobytes()

    def learned_spans(self, text: str) -> list[tuple[int, int]]:
        """Secrets by the field, which reads every token of the text."""
        tokens = TOKEN.findall(text)
        if not tokens:
            return []
        table = np.frombuffer(b"".join(map(self.table.__getitem__, tokens)), np.float32).reshape(-1, 3, 3)
        scores = table[:, 0] + self.tagger.by_text[_text_trait(text)].astype(float)
        scores[1:] += table[:-1, 1]
        scores[:-1] += table[1:, 2]
        tags = self.tagger.tags(scores)
        if (tags == OUTSIDE).all():
            return []
        found: list[list[int]] = []
        for tag, m in zip(tags.tolist(), TOKEN.finditer(text)):
            if tag == BEGIN:
                found.append([m.start(), m.end()])
            elif tag == INSIDE:
                found[-1][1] = m.end()
        return [(a, b) for a, b in found if b - a >= LEAST_LEARNED]

    def __call__(self, text: str) -> list[tuple[int, int, int]]:
        """(start, kind, end) of all secrets in order; kinds are places in KINDS."""
        base = pattern_spans(text)
        added = [(a, 3, b) for a, b in self.learned_spans(text) if all(b <= x or y <= a for x, _, y in base)]
        return sorted(base + added)


def _planted(rng: np.random.Generator) -> tuple[list[str], list[int]]:
    """A made-up secret with the words that introduce it, as tokens and tags."""
    def chars(alphabet: str, low: int, high: int) -> str:
        return "".join(rng.choice(list(alphabet), int(rng.integers(low, high))))
    letters, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    mixed = letters + letters.upper() + digits
    value = [chars("0123456789abcdef", 32, 65), chars(mixed, 20, 45), "AKIA" + chars(letters.upper() + digits, 16, 17),
             "ghp_" + chars(mixed, 36, 37), chars(mixed + "+/", 24, 60), chars(mixed + "-_", 16, 40)][int(rng.integers(6))]
    name = str(rng.choice(["password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "key", "auth", "bearer",
                           "credential", "access_key", "client_secret", "private_key"]))
    name = [name, name.upper(), name.capitalize()][int(rng.integers(3))]
    before = [[name, '="'], [name, "=", '"'], [name, ":"], [name], [name, "=", "'"], []][int(rng.integers(6))]
    end, tag = ("==", INSIDE) if rng.random() < 0.2 else ('"', OUTSIDE)
    return [*before, value, end], [*[OUTSIDE] * len(before), BEGIN, tag]


def _decoy(rng: np.random.Generator) -> list[str]:
    """Tokens that look a little like secrets but aren't: numbers, dates, addresses and long words."""
    n = int(rng.integers(10**6, 10**12))
    return [[str(n)], [f"2021-{n % 12 + 1:02}-{n % 28 + 1:02}T{n % 24:02}", ":", "15"], ["www.example.com/page/" + str(n % 10**5)],
            [f"user.{n % 999}", "@", f"mail{n % 9}.example.com"], [f"+{n % 99}", "(", str(n % 999), ")", "555-0100"],
            ["token", "of", "thanks"], ["password", "policy"], ["src/main/java/module.py"]][int(rng.integers(8))]


def _training_rows(stretches: list[str], rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rows, STRETCH, tokens' features) as token numbers, tags and text traits."""
    rows, tags, traits = [], [], []
    for stretch in stretches:
        tokens = TOKEN.findall(stretch)[:STRETCH]
        marks = [OUTSIDE] * len(tokens)
        for start, _, end in pattern_spans(stretch):
            secret = [i for i, m in zip(range(STRETCH), TOKEN.finditer(stretch))
                      if start <= m.start() < end and len(m[0]) >= LEAST_LEARNED]
            for i in secret[-1:]:
                marks[i] = BEGIN
        for what in ("secret", "decoy"):
            if rng.random() < 0.5:
                new, its = _planted(rng) if what == "secret" else (x := _decoy(rng), [OUTSIDE] * len(x))
                at = int(rng.integers(0, max(min(len(tokens), STRETCH - len(new)), 1)))
                tokens[at:at], marks[at:at] = new, its
        rows.append((tokens + [""] * STRETCH)[:STRETCH])
        tags.append((marks + [OUTSIDE] * STRETCH)[:STRETCH])
        traits.append(_text_trait(stretch))
    return np.array(rows, dtype=object), np.array(tags), np.array(traits)


def fit(stretches: list[str], seed: int = 1) -> SecretTagger:
    """Train the field by the likelihood of the tags of `stretches` with planted secrets."""
    rng = np.random.default_rng(seed)
    stretches = (stretches or [""]) * max(1, 400 // max(len(stretches), 1))
    rows, tags, traits = _training_rows(stretches, rng)
    names, numbers = np.unique(rows.astype(str), return_inverse=True)
    numbers = numbers.reshape(rows.shape)
    buckets = [_buckets(str(x)) for x in names]
    owner, bucket = np.repeat(np.arange(len(names)), [len(b) for b in buckets]), np.concatenate(buckets)
    params = [np.zeros((3, BUCKETS, 3)), np.zeros((4, 3)), np.zeros((3, 3))]
    squares = [np.full(p.shape, 1e-3) for p in params]
    n, size = numbers.shape
    hot = np.eye(3)[tags]
    barred = np.zeros((3, 3))
    barred[OUTSIDE, INSIDE] = -1e9

    def by_name(values: np.ndarray) -> np.ndarray:
        """Sums over places for each distinct token."""
        return np.stack([np.bincount(numbers.ravel(), values[:, :, k].ravel(), len(names)) for k in range(3)], axis=1)

    for _ in range(STEPS):
        table = np.stack([np.stack([np.bincount(owner, w[bucket, k], len(names)) for k in range(3)], axis=1) for w in params[0]])
        scores = table[0][numbers] + params[1][traits][:, None]
        scores[:, 1:] += table[1][numbers[:, :-1]]
        scores[:, :-1] += table[2][numbers[:, 1:]]
        scores[:, 0, INSIDE] = -1e9
        moves = np.exp(params[2] + barred)
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        ahead, behind = np.empty_like(scores), np.ones_like(scores)
        ahead[:, 0] = scores[:, 0] / scores[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, size):
            now = (ahead[:, t - 1] @ moves) * scores[:, t]
            ahead[:, t] = now / now.sum(axis=1, keepdims=True)
        change = -sum(hot[:, t - 1].T @ hot[:, t] for t in range(1, size))
        for t in range(size - 1, 0, -1):
            right = scores[:, t] * behind[:, t]
            pair = ahead[:, t - 1, :, None] * moves * right[:, None]
            change += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            now = right @ moves.T
            behind[:, t - 1] = now / now.sum(axis=1, keepdims=True)
        likely = ahead * behind
        error = likely / likely.sum(axis=2, keepdims=True) - hot
        before, after = np.zeros_like(error), np.zeros_like(error)
        before[:, :-1], after[:, 1:] = error[:, 1:], error[:, :-1]
        grads = [np.stack([np.stack([np.bincount(bucket, by_name(e)[owner, k], BUCKETS) for k in range(3)], axis=1)
                           for e in (error, before, after)]),
                 np.stack([error[traits == i].sum(axis=(0, 1)) for i in range(4)]), change]
        for p, s, g in zip(params, squares, grads):
            g = g / n + 1e-5 * p
            s += g ** 2
            p -= RATE * g / np.sqrt(s)
    return SecretTagger(params[0].astype(np.float32), params[1].astype(np.float32), params[2] + barred)


def train_tagger(docs: DataFrame, most: int = TRAIN_TEXTS) -> SecretTagger:
    """Train on one stretch from each of up to `most` texts, chosen by a hash of the text."""
    return fit(sampled_stretches(docs, most, 500))


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [text or "" for text in batch["text"].to_pylist()]


def secret_spans(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """doc_id and its secrets as (kind, start, end), in order, for every row of `docs`."""
    finders: list[Finder] = []

    def make(batch: pa.RecordBatch) -> dict:
        if not finders:
            finders.append(Finder(tagger))
        return {"doc_id": batch["doc_id"], "secrets": pa.array(
            [[{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in finders[0](text)] for text in _texts(batch)],
            pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))}
    schema = "doc_id long, secrets array<struct<kind:string,start:bigint,end:bigint>>"
    return map_texts(docs.select("doc_id", "text"), make, schema)


def redacted(text: str, spans: list[tuple[int, int, int]], mark: str) -> str:
    """`text` with `mark` in place of each span; spans that touch or overlap give one mark."""
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def without_secrets(docs: DataFrame, tagger: SecretTagger, mark: str = "[secret]") -> DataFrame:
    """`docs` with secrets replaced in `text`; `n_chars`, if there is one, follows the new text."""
    finders: list[Finder] = []

    def clean(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not finders:
            finders.append(Finder(tagger))
        texts = [x if x is None else redacted(x, finders[0](x), mark) for x in batch["text"].to_pylist()]
        at = batch.schema.get_field_index("text")
        return batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
    found = change_rows(docs, clean)
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else found


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the patterns' finds, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = secret_spans(docs, train_tagger(docs))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start.cast("string"), x.end.cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda x: x.kind == kind)).cast("long")
    base = F.filter("secrets", lambda x: x.kind != KINDS[3])
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def redact_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """`docs` with their secrets replaced, by a tagger trained on stretches of the same documents."""
    return without_secrets(docs, train_tagger(docs))
