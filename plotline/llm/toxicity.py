"""Toxicity scores from a convolutional text classifier that is trained here, in numpy.

A word's vector is the sum of hashed vectors of the word and of its first letters, so compounds of
a known insult are recognised. Filters over one, two and three successive words give one value
each, the largest in the text; a linear layer turns these into a probability. The vectors start
from the class log-odds of the training words, and all layers are then trained together.

Part of the training rows is held back to calibrate the probability and, for each language, the
threshold above which a document is rejected. Only the text is an input of the score.

A null text is the empty text, which gets a score too. Equal texts have equal scores. Labels that
are null are not used; without labels of both classes every score is the share of label 1.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotline.llm.words import WordTable, as_bytes, change_rows, map_texts
from plotline.session import read_table

# Labelled documents that the classifier is trained on, at most.
TRAIN_DOCS = 6000
BUCKETS = 1 << 16
DIMS = 12
FILTERS = 12
WIDTHS = (1, 2, 3)
PREFIXES = (4, 5)
PARTS = 1 + len(PREFIXES)
# Updates of the weights, however many rows there are to learn from.
STEPS = 800
BATCH = 32
RATE = 0.05
DEFAULT_THRESHOLD = 0.3
# Fewer held-back documents of a language than this don't set a threshold of their own.
LEAST_FOR_THRESHOLD = 40
# Lower-case letters, digits and bytes above 127 make words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def _bucket(part: str) -> int:
    value = 2166136261
    for byte in part.encode():
        value = (value ^ byte) * 16777619 & 0xFFFFFFFF
    return (value ^ value >> 16) & (BUCKETS - 1)


def word_parts(word: bytes) -> tuple[int, ...]:
    """Buckets of a word and of its first letters; short words repeat the whole word."""
    text = word.decode(errors="replace")
    return (_bucket(text), *(_bucket(f"{text[:n]}-" if len(text) > n else text) for n in PREFIXES))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def _word_vectors(vectors: np.ndarray, parts: np.ndarray) -> np.ndarray:
    return sum(vectors[parts[:, i]] for i in range(PARTS))


def _responses(vectors: np.ndarray, kernels: list[np.ndarray]) -> np.ndarray:
    """Each word's share in every filter, by its place in the filter."""
    return np.concatenate([vectors @ k for kernel in kernels for k in kernel], axis=1)


@dataclass
class ToxicityModel:
    vectors: np.ndarray
    kernels: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    base: float
    slope: float = 1.0
    shift: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def pooled(self, responses: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Largest value of each filter in each text.

        Texts lie one after the other in `responses`, with rows of zeros between them.
        """
        best, column = [], 0
        for width in WIDTHS:
            n = len(responses) - width + 1
            total = responses[:n, column:column + FILTERS].copy()
            for place in range(1, width):
                left = column + place * FILTERS
                total += responses[place:place + n, left:left + FILTERS]
            for place in range(1, width):  # these would reach into the next text
                total[starts[1:] - place] = -np.inf
            best.append(np.maximum.reduceat(total, starts))
            column += width * FILTERS
        return np.concatenate(best, axis=1)

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        logit = np.maximum(pooled + self.bias, 0) @ self.out + self.base
        return 1 / (1 + np.exp(-np.clip(self.slope * logit + self.shift, -30, 30)))


def _laid_out(lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """First row of each text when texts are followed by rows of zeros, and the number of rows."""
    ends = np.cumsum(lengths + max(WIDTHS))
    return np.concatenate([[0], ends[:-1]]).astype(int), int(ends[-1]) if len(ends) else 0


class Scorer:
    """Scores texts; remembers the filter responses of the words it has met."""

    def __init__(self, model: ToxicityModel, limit: int = 200_000):
        self.model = model
        self.limit = limit
        self.forget()

    def forget(self) -> None:
        self.new: list[tuple[int, ...]] = []
        self.rows = WordTable(self._add, limit=1 << 62)
        self.known = np.zeros((1, sum(WIDTHS) * FILTERS), np.float32)

    def _add(self, word: bytes) -> int:
        self.new.append(word_parts(word))
        return len(self.known) + len(self.new) - 1

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        if len(self.rows) > self.limit:
            self.forget()
        split = [words_of(text) for text in texts]
        starts, n = _laid_out(np.array([len(words) for words in split]))
        rows = np.zeros(n, np.int64)
        for start, words in zip(starts, split):
            rows[start:start + len(words)] = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        if self.new:
            vectors = _word_vectors(self.model.vectors, np.array(self.new))
            self.known = np.concatenate([self.known, _responses(vectors, self.model.kernels)])
            self.new = []
        return self.model.probability(self.model.pooled(self.known[rows], starts))


def _log_odds(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Smoothed log-odds of label 1 for each bucket, by the texts that hold it."""
    counts = np.zeros((2, BUCKETS))
    for parts, label in zip(texts, labels):
        counts[int(label), np.unique(parts)] += 1
    share = (counts + 0.5) / (np.bincount(labels, minlength=2)[:, None] + 1)
    return np.log(share[1] / share[0]).astype(np.float32)


def fit(texts: list[np.ndarray], labels: np.ndarray, seed: int = 1) -> ToxicityModel:
    """Train on texts given as (words, PARTS) arrays of buckets, with labels 0 and 1."""
    rng = np.random.default_rng(seed)
    model = ToxicityModel(
        rng.normal(0, 0.05, (BUCKETS, DIMS)).astype(np.float32),
        [rng.normal(0, 0.2, (width, DIMS, FILTERS)).astype(np.float32) for width in WIDTHS],
        np.zeros(len(WIDTHS) * FILTERS, np.float32), np.full(len(WIDTHS) * FILTERS, 0.1, np.float32), 0.0)
    share = float(np.mean(labels)) if len(labels) else 0.0
    model.base = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    if not 0 < share < 1:
        model.out[:] = 0
        return model
    model.vectors[:, 0] = _log_odds(texts, labels) / PARTS
    for kernel in model.kernels:
        kernel[:, 0] = np.abs(kernel[:, 0])
    params = [model.vectors, *model.kernels, model.bias, model.out]
    squares = [np.full(p.shape, 1e-2, np.float32) for p in params]

    def step(i: int, grad: np.ndarray, at=slice(None)) -> None:
        squares[i][at] += grad ** 2
        params[i][at] -= RATE * grad / np.sqrt(squares[i][at])

    for _ in range(max(STEPS * BATCH // len(texts), 1)):
        order = rng.permutation(len(texts))
        for chosen in np.array_split(order, max(len(order) // BATCH, 1)):
            lengths = np.array([len(texts[i]) for i in chosen])
            starts, n = _laid_out(lengths)
            parts, real = np.zeros((n, PARTS), np.int64), np.zeros((n, 1), np.float32)
            for start, i in zip(starts, chosen):
                parts[start:start + len(texts[i])] = texts[i]
                real[start:start + len(texts[i])] = 1
            x = _word_vectors(model.vectors, parts) * real
            best, pooled = [], []
            for width, kernel in zip(WIDTHS, model.kernels):
                last = n - width + 1
                total = sum(kernel[o].T @ x[o:last + o].T for o in range(width))
                ends = np.append(starts[1:] - width + 1, last)
                best.append(np.array([a + total[:, a:b].argmax(axis=1) for a, b in zip(starts, ends)]))
                pooled.append(total[np.arange(FILTERS), best[-1]])
            hidden = np.maximum(np.concatenate(pooled, axis=1) + model.bias, 0)
            p = 1 / (1 + np.exp(-np.clip(hidden @ model.out + model.base, -30, 30)))
            error = ((p - labels[chosen]) / len(chosen)).astype(np.float32)
            back = error[:, None] * model.out * (hidden > 0)
            dx = np.zeros_like(x)
            for w, width in enumerate(WIDTHS):
                kernel, own = model.kernels[w], back[:, w * FILTERS:(w + 1) * FILTERS]
                grad = np.empty_like(kernel)
                for o in range(width):
                    grad[o] = np.einsum("bf,bfd->df", own, x[best[w] + o])
                    np.add.at(dx, best[w] + o, own[:, :, None] * kernel[o].T[None])
                step(1 + w, grad)
            step(len(params) - 2, back.sum(axis=0))
            step(len(params) - 1, error @ hidden)
            model.base -= RATE * float(error.sum())
            hit = np.nonzero((dx != 0).any(axis=1) & (real[:, 0] > 0))[0]
            rows, place = np.unique(parts[hit], return_inverse=True)
            grad = np.zeros((len(rows), DIMS), np.float32)
            np.add.at(grad, place.reshape(-1), np.repeat(dx[hit], PARTS, axis=0))
            step(0, grad, rows)
    return model


def _raw_logit(model: ToxicityModel, texts: list[np.ndarray]) -> np.ndarray:
    out = []
    for parts in texts:
        padded = np.zeros((len(parts) + max(WIDTHS), DIMS), np.float32)
        padded[:len(parts)] = _word_vectors(model.vectors, parts)
        pooled = model.pooled(_responses(padded, model.kernels), np.array([0]))
        out.append(float((np.maximum(pooled + model.bias, 0) @ model.out)[0] + model.base))
    return np.array(out)


def calibrate(model: ToxicityModel, texts: list[np.ndarray], labels: np.ndarray, langs: list[str]) -> None:
    """Fit the probability's slope and shift, and a threshold per language, on held-back rows."""
    if len(set(labels.tolist())) < 2:
        return
    logit = _raw_logit(model, texts)
    scale = max(float(np.abs(logit).mean()), 1e-6)
    # smoothed targets keep the slope finite when the classes are parted cleanly
    n1, n0 = labels.sum(), (1 - labels).sum()
    target = np.where(labels == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    a, b = 1.0, 0.0
    for _ in range(50):
        z = logit / scale
        p = 1 / (1 + np.exp(-np.clip(a * z + b, -30, 30)))
        w = p * (1 - p) + 1e-9
        hessian = np.array([[(w * z * z).sum() + 1e-3, (w * z).sum()], [(w * z).sum(), w.sum() + 1e-3]])
        move = np.linalg.solve(hessian, [((p - target) * z).sum(), (p - target).sum()])
        a, b = a - np.clip(move[0], -1, 1), b - np.clip(move[1], -1, 1)
    model.slope, model.shift = max(a, 1e-3) / scale, b
    p = 1 / (1 + np.exp(-np.clip(model.slope * logit + model.shift, -30, 30)))
    for lang in {x for x in langs if x is not None}:
        own = np.array([x == lang for x in langs])
        if own.sum() >= LEAST_FOR_THRESHOLD and labels[own].any():
            steps = np.linspace(0.1, 0.9, 17)
            right = [((p[own] >= t) == (labels[own] == 1)).sum() for t in steps]
            best = steps[np.array(right) == max(right)]
            model.thresholds[lang] = float(best[np.abs(best - DEFAULT_THRESHOLD).argmin()])


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAIN_DOCS) -> ToxicityModel:
    """Train on up to `most` documents of `docs` (doc_id, text, lang) that `labels` (doc_id, toxic) marks.

    The documents are chosen by a hash of their id. A quarter of them is held back for calibration.
    """
    chosen = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "toxic").limit(most)
    rows = docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id")

    def make(batch: pa.RecordBatch) -> dict:
        table = WordTable(word_parts)
        parts = [np.array([table[w] for w in words_of(text)], np.uint16).tobytes() for text in as_bytes(batch["text"])]
        return {"doc_id": batch["doc_id"], "lang": batch["lang"], "toxic": batch["toxic"], "parts": pa.array(parts, pa.binary())}
    found = sorted(map_texts(rows, make, "doc_id long, lang string, toxic int, parts binary").collect(),
                   key=lambda r: (r.doc_id, bytes(r.parts)))
    texts = [np.frombuffer(r.parts, np.uint16).reshape(-1, PARTS).astype(np.int64) for r in found]
    marks = np.array([min(max(r.toxic, 0), 1) for r in found], np.int64)
    back = np.random.default_rng(0).random(len(found)) < 0.25
    pick = lambda which: ([t for t, x in zip(texts, which) if x], marks[which])
    model = fit(*pick(~back))
    calibrate(model, *pick(back), [r.lang for r, x in zip(found, back) if x])
    return model


def toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) for every row of `docs`."""
    scorers: list[Scorer] = []

    def make(batch: pa.RecordBatch) -> dict:
        if not scorers:
            scorers.append(Scorer(model))
        return {"doc_id": batch["doc_id"], "score": pa.array(scorers[0](as_bytes(batch["text"])).astype(float))}
    return map_texts(docs.select("doc_id", "text"), make, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`docs` without the documents whose score reaches the threshold of their language."""
    scorers: list[Scorer] = []

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not scorers:
            scorers.append(Scorer(model))
        limits = np.array([model.thresholds.get(x, DEFAULT_THRESHOLD) for x in batch["lang"].to_pylist()])
        return batch.filter(pa.array(scorers[0](as_bytes(batch["text"])) < limits))
    return change_rows(docs, keep)


def _learnt_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels whose document is not held out for measuring the classifier."""
    labels = read_table(spark, folder, "labels")
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out from training."""
    docs = read_table(spark, folder, "documents")
    scores = toxicity(docs, train_toxicity(docs, _learnt_labels(spark, folder)))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"))


def remove_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """`docs` without toxic ones, by a classifier trained on the folder's labels."""
    return without_toxic(docs, train_toxicity(docs, _learnt_labels(spark, folder)))
