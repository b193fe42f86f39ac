"""Passages that repeat across documents, found by sliding runs of sentences.

A sentence ends with a full stop, question or exclamation mark or with its line. Longer ones are cut:
every `MOST_WORDS` successive words hold a cut, after the word of the lowest hash if no sentence ends
among them. Equal passages are therefore cut alike wherever they begin.

From each sentence on, and back from each sentence end, the shortest run of sentences with
`LEAST_WORDS` words or more is hashed. The runs of all documents meet by their hash. Every run but
the first of its kind, by document id and place, is repeated, and the sentences that it covers are
removed. Rows without an id, or with one that different texts share, come last, by a hash of their
text. Where a passage begins or ends inside a sentence, the part of it before its first or after
its last cut stays.

Letters A-Z count as a-z, and any white space parts words. Null texts stay null, empty ones stay
empty. Rows with the same id and text are treated alike: repeats are judged between different rows.
Very long texts are handled one at a time; columns besides doc_id and text are ignored.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from plotline.llm.words import ASCII_LOWER, WordTable, as_bytes, few_keys, map_texts, mixed, text_key
from plotline.session import read_table, stored

LEAST_WORDS = 30
MOST_WORDS = 12
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LINE_END = np.uint64(1)
# Added to the order of texts that their id doesn't put in order.
LAST = 1 << 62


def _hash_with_end(word: bytes) -> int:
    """Hash of a word, whose lowest bit says whether a sentence ends with it."""
    return xxh64_intdigest(word) & ~1 | (word.rstrip(b"\"')]")[-1:] in (b".", b"!", b"?"))


HASHES = WordTable(_hash_with_end)


class Powers:
    """Powers of an odd number modulo 2 ** 64, as many as the longest text needed so far."""

    def __init__(self, base: int):
        self.base = base
        self.known = np.ones(1, np.uint64)

    def __call__(self, n: int) -> np.ndarray:
        while len(self.known) < n:
            self.known = np.append(self.known, self.known * np.uint64(pow(self.base, len(self.known), 1 << 64)))
        return self.known[:n]


UP, DOWN = Powers(BASE), Powers(INVERSE)


def run_hashes(words: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the runs from each `first` word up to the `last`, which is not in it."""
    sums = np.append(np.uint64(0), np.cumsum(words * UP(len(words))))
    return mixed((sums[last] - sums[first]) * DOWN(len(words))[first])


def sentence_ends(words: np.ndarray, line_ends: np.ndarray) -> np.ndarray:
    """Where the sentences of a text end, given its word hashes and the ends of its lines."""
    ends_here = (words & LINE_END).astype(bool)
    ends_here[line_ends - 1] = True
    order = np.where(ends_here, np.uint64(0), words)
    lowest = np.lib.stride_tricks.sliding_window_view(order, MOST_WORDS).argmin(axis=1)
    ends_here[lowest + np.arange(len(lowest))] = True
    return np.flatnonzero(ends_here) + 1


def sentence_runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and end word of the runs of sentences of a text."""
    lines = [line.split() for line in text.translate(ASCII_LOWER).split(b"\n")]
    line_ends = np.cumsum([len(line) for line in lines])
    n = int(line_ends[-1])
    if n < LEAST_WORDS:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = np.fromiter((HASHES[w] for line in lines for w in line), np.uint64, n)
    ends = sentence_ends(words, np.unique(line_ends[line_ends > 0]))
    starts = np.append(0, ends[:-1])
    on = np.searchsorted(ends, starts + LEAST_WORDS)
    back = np.searchsorted(starts, ends - LEAST_WORDS, "right") - 1
    sentence = np.arange(len(ends))
    runs = np.unique(np.append(sentence[on < len(ends)] * len(ends) + on[on < len(ends)],
                               back[back >= 0] * len(ends) + sentence[back >= 0]))
    first, last = starts[runs // len(ends)], ends[runs % len(ends)]
    return run_hashes(words, first, last), first, last


def in_order(docs: DataFrame) -> DataFrame:
    """order, doc_id and text of `docs`; `order` is the same for equal rows only."""
    texts = docs.select("doc_id", text_key().alias("text_hash"))
    shared = texts.where("doc_id is not null").groupBy("doc_id").agg(F.min("text_hash").alias("low"), F.max("text_hash").alias("high"))
    shared = stored(shared.where("low < high").select(F.col("doc_id").alias("shared_id")), "shared-ids")
    by_text = F.lit(LAST) + F.shiftrightunsigned(text_key(), 2)
    return docs.select("doc_id", "text").join(few_keys(shared), F.col("doc_id") == F.col("shared_id"), "left").select(
        F.when(F.col("shared_id").isNull() & F.col("doc_id").isNotNull(), F.col("doc_id")).otherwise(by_text).alias("order"), "doc_id", "text")


def text_runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and end word of the runs of a text, and whether it has the run before.

    Such a run only goes as far as it lies behind its first place.
    """
    runs, first, last = sentence_runs(text)
    _, places, kind = np.unique(runs, return_index=True, return_inverse=True)
    again = places[kind] != np.arange(len(runs))
    return runs, np.where(again, np.clip(last[places[kind]], first, last), first), last, again


def document_runs(docs: DataFrame) -> DataFrame:
    """run, order, start, n_words, again: the runs of all of `docs` (order, text)."""
    def make(batch: pa.RecordBatch) -> dict:
        found = [text_runs(text) for text in as_bytes(batch["text"])]
        row = np.repeat(np.arange(len(found)), [len(x[0]) for x in found])
        runs, starts, ends, again = map(np.concatenate, zip(*found))
        return {"run": runs.view(np.int64), "order": batch["order"].take(pa.array(row)), "start": starts.astype(np.int32),
                "n_words": (ends - starts).astype(np.int32), "again": again}
    return map_texts(docs.select("order", "text"), make, "run long, order long, start int, n_words int, again boolean")


def without_words(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int]:
    """`text` without the words from each of `starts` to its end and the white space after them; how many words went."""
    at = [m.span() for m in WORD.finditer(text)]
    gone = np.cumsum(np.bincount(starts, minlength=len(at) + 1) - np.bincount(ends, minlength=len(at) + 1)) > 0
    kept, left = [], 0
    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0))
    for start, end in zip(edges[::2], edges[1::2]):
        kept.append(text[left:at[start][0]])
        left = at[end][0] if end < len(at) else len(text)
    return b"".join([*kept, text[left:]]), int(gone.sum())


def without_repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, text without repeated passages, and n_removed (words) for every row of `docs`."""
    docs = in_order(docs)
    runs = stored(document_runs(docs), "runs")
    first = runs.groupBy("run").agg(F.min("order").alias("first"), F.count("*").alias("n")).where("n > 1").select("run", "first")
    # equal rows hold the same runs at the same places, so none of them repeats the other
    repeated = runs.join(first, "run").where("(again or order > first) and n_words > 0")
    # one number holds the first word and the end of a span
    span = F.shiftleft(F.col("start").cast("long"), 32) + F.col("start") + F.col("n_words")
    spans = repeated.groupBy("order").agg(F.collect_set(span).alias("spans"))
    rows = docs.join(spans, "order", "left")

    def cut(batch: pa.RecordBatch) -> dict:
        texts, removed = [], []
        for text, own in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spans"]):
            text, n = without_words(text, *np.divmod(own.values.to_numpy(), 1 << 32)) if own.is_valid else (text, 0)
            texts.append(text)
            removed.append(n)
        return {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.binary()).cast(pa.string()), "n_removed": pa.array(removed, pa.int64())}
    return map_texts(rows.select("doc_id", "text", "spans"), cut, "doc_id long, text string, n_removed long")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier document already has."""
    return without_repeated_spans(read_table(spark, folder, "documents"))
