"""Scores of texts by a word-pair language model whose counts lie in a Bloom filter.

The corpus is counted once. Words keep their exact counts. A pair of successive words that occurs c
times is put into the filter with each of the levels 1 to 1 + log2(c), so its count is read back,
to a factor of two, by asking for one level after the other. A pair that never occurred seems to
occur once in 2 ** -PROBES of all cases. The probability of a word after another is its pair count,
smoothed by the word's own share of the corpus. Counts are rounded down, and room is left for the pairs
that only seem to occur, so the probabilities of all words after one add up to 1 at most.

Counts and filter are cut into shards by hash. Every worker gets at most `PART_BYTES` of them at a
time; if there are more, the texts are read once for each part and what was found is kept with them.

A null text is the empty text, which is scored as the end of a text. Tokens are the words between
ASCII white space, A-Z in lower case, and one end for each text. Repeated rows are counted and
scored as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotline.llm.words import SPREAD, as_bytes, map_texts, mixed, prepare, release_memory, slices, split_words, word_hashes
from plotline.session import read_table, stored

END = b"\n"  # no word is a line break
PROBES = 8
# Text bytes whose words and pairs are counted in one shard.
SHARD_BYTES = 4 << 20
# Tokens that a task counts before it hands on what it has.
COUNTED_TOKENS = 2_000_000
# Counts and filter that a worker holds at a time.
PART_BYTES = 256 << 20
FOUND = "doc_id long, text string, counts binary, levels binary"
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"
# Weight of a word's own share of the corpus against what followed the word before it.
SMOOTHING = 2000.0


def token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, one after the other, and the place of each text's end."""
    words = [[*split_words(text), END] for text in texts]
    return word_hashes([w for own in words for w in own]), np.cumsum([len(own) for own in words]) - 1


def pair_hashes(tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; before the first one stands an end."""
    before = np.roll(tokens, 1)
    before[np.append(0, ends[:-1] + 1)] = word_hashes([END])[0]
    return mixed(before * SPREAD + tokens)


def _shard(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).astype(np.int64)


def _probe(hashes: np.ndarray, level: int, i: int, bits) -> np.ndarray:
    """Bit that the i-th probe of a level looks at, in filters of `bits` bits."""
    own = hashes * np.uint64(2 * level + 1)
    step = own >> np.uint64(17) | np.uint64(1)
    return ((own + np.uint64(i) * step) >> np.uint64(8)) % np.asarray(bits, np.uint64)


def _counted(hashes: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes and how often each occurs."""
    order = np.argsort(hashes) if weights is not None else None
    hashes = np.sort(hashes) if order is None else hashes[order]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, int)
    if weights is None:
        return hashes[first], np.diff(np.append(first, len(hashes)))
    return hashes[first], np.add.reduceat(weights[order], first) if len(first) else weights


def _blocks(docs: DataFrame, n_shards: int) -> DataFrame:
    """Counts of words and pairs by shard, as one row for each task's stretch of texts."""
    prepare(docs.sparkSession)

    def hand_on(parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        rows: list[list] = [[[], []] for _ in range(n_shards)]
        for hashes in map(np.concatenate, zip(*parts)):
            distinct, counts = _counted(hashes)
            cuts = np.searchsorted(_shard(distinct, n_shards), np.arange(n_shards + 1))
            for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
                rows[shard][0].append(distinct[a:b].tobytes())
                rows[shard][1].append(counts[a:b].astype("<u4").tobytes())
        yield pa.RecordBatch.from_pydict({
            "shard": pa.array(range(n_shards), pa.int32()),
            **{f"{what}{name}": pa.array([row[i][k] for row in rows], pa.binary())
               for k, name in enumerate(("words", "pairs")) for i, what in enumerate(("", "n_"))}})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for part in slices(batch):
                tokens, ends = token_hashes(as_bytes(part["text"]))
                parts.append((tokens, pair_hashes(tokens, ends)))
                held += len(tokens)
                if held >= COUNTED_TOKENS:
                    yield from hand_on(parts)
                    parts, held = [], 0
        if parts:
            yield from hand_on(parts)
        release_memory()
    return docs.select("text").mapInArrow(count, "shard int, words binary, n_words binary, pairs binary, n_pairs binary")


def _shard_filter(rows: pd.DataFrame) -> pd.DataFrame:
    """Merge one shard's counts and build its part of the filter."""
    def joined(column: str, kind: str) -> np.ndarray:
        return np.frombuffer(b"".join(rows[column]), kind)
    words, n_words = _counted(joined("words", "<u8"), joined("n_words", "<u4").astype(np.int64))
    pairs, n_pairs = _counted(joined("pairs", "<u8"), joined("n_pairs", "<u4").astype(np.int64))
    levels = np.frexp(n_pairs.astype(float))[1]
    size = 8 * int(np.ceil(levels.sum() * PROBES / np.log(2) / 8) + 1)
    bits = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        own = pairs[levels >= level]
        for i in range(PROBES):
            bits[_probe(own, level, i, size)] = True
    return pd.DataFrame({"shard": rows["shard"][:1], "words": [words.tobytes()], "n_words": [n_words.astype("<i8").tobytes()],
                         "filter": [np.packbits(bits).tobytes()], "tokens": [int(n_words.sum())], "vocabulary": [len(words)]})


@dataclass
class Counts:
    """Some successive shards of the counts, as the workers use them."""

    n_shards: int
    first: int
    words: np.ndarray
    n_words: np.ndarray
    starts: np.ndarray  # of each shard's filter, in bits
    filter: np.ndarray

    def of_words(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(hashes), np.int64)
        distinct, place = np.unique(hashes, return_inverse=True)
        at = np.minimum(np.searchsorted(self.words, distinct), len(self.words) - 1)
        return np.where(self.words[at] == distinct, self.n_words[at], 0)[place]

    def levels(self, pairs: np.ndarray) -> np.ndarray:
        """Level of each pair's count in the filter; 0 if it never occurred or lies in another part."""
        # in order of their hashes, repeated pairs are looked up once and successive ones in the same shard
        distinct, place = np.unique(pairs, return_inverse=True)
        out = np.zeros(len(distinct), np.uint8)
        shard = _shard(distinct, self.n_shards) - self.first
        left = np.flatnonzero((shard >= 0) & (shard < len(self.starts) - 1))
        hashes, start, bits = distinct[left], self.starts[shard[left]], np.diff(self.starts)[shard[left]].astype(np.uint64)
        level = 0
        while len(left):
            level += 1
            for i in range(PROBES):
                bit = start + _probe(hashes, level, i, bits).astype(np.int64)
                is_set = (self.filter[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1
                if not is_set.all():
                    left, hashes, start, bits = left[is_set], hashes[is_set], start[is_set], bits[is_set]
            out[left] = level
        return out[place]


@dataclass
class LanguageModel:
    shards: DataFrame
    n_shards: int
    tokens: int
    vocabulary: int
    parts: list[tuple[int, int]]  # first shard and the one after the last

    def part(self, first: int, end: int) -> Counts:
        rows = self.shards.where(F.col("shard").between(first, end - 1)).select("shard", "words", "n_words", "filter")
        found = {r.shard: r for r in rows.toLocalIterator()}
        have = [found.get(i) for i in range(first, end)]
        joined = lambda name, kind: np.frombuffer(b"".join(r[name] for r in have if r), kind)
        sizes = [8 * len(r["filter"]) if r else 0 for r in have]
        return Counts(self.n_shards, first, joined("words", "<u8"), joined("n_words", "<i8"),
                      np.append(0, np.cumsum(sizes)).astype(np.int64), joined("filter", np.uint8))


def train_language_model(docs: DataFrame, part_bytes: int = PART_BYTES) -> LanguageModel:
    """Count words and pairs of all of `docs` (text) into sharded tables and a sharded filter."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = int(size // SHARD_BYTES) + 1
    schema = "shard int, words binary, n_words binary, filter binary, tokens long, vocabulary long"
    shards = stored(_blocks(docs, n_shards).groupBy("shard").applyInPandas(_shard_filter, schema), "ngram-shards")
    held = F.octet_length("words") + F.octet_length("n_words") + F.octet_length("filter")
    parts, start, used, tokens, vocabulary = [], 0, 0, 0, 0
    for r in shards.select("shard", held.alias("size"), "tokens", "vocabulary").orderBy("shard").collect():
        if used and used + r["size"] > part_bytes:
            parts.append((start, r.shard))
            start, used = r.shard, 0
        used, tokens, vocabulary = used + r["size"], tokens + r.tokens, vocabulary + r.vocabulary
    return LanguageModel(shards, n_shards, tokens, vocabulary, [*parts, (start, n_shards)])


def chances(tokens: int, vocabulary: int, counts: np.ndarray, before: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Probability of words after others, from the counts of both and the levels of the pairs."""
    pairs = np.where(levels > 0, np.minimum(2.0 ** (levels - 1.0), np.minimum(counts, before)), 0)
    # at most so many words seem to follow a word once, though they never did: the mean and four deviations
    false = vocabulary * 2.0 ** -PROBES
    false += 4 * false ** 0.5
    trust = before / (before + false)
    pairs = np.where(levels == 1, pairs * trust, pairs)
    return (pairs + SMOOTHING * (counts + 1) / (tokens + vocabulary + 1)) / (before + SMOOTHING + false * trust)


def _scores(model_size: tuple[int, int], counts: np.ndarray, levels: np.ndarray, ends: np.ndarray) -> dict:
    """Columns of the texts whose tokens' counts and pair levels are given."""
    tokens, vocabulary = model_size
    share = (counts + 1) / (tokens + vocabulary + 1)
    before = np.roll(counts, 1)
    before[np.append(0, ends[:-1] + 1)] = counts[ends]
    likely = chances(tokens, vocabulary, counts, before, levels)
    starts = np.append(0, ends[:-1] + 1)
    return {"n_tokens": np.diff(np.append(-1, ends)), "n_known": np.add.reduceat((counts > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(np.log10(share), starts), "score": np.add.reduceat(np.log10(likely), starts)}


def language_scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every row of `docs` (doc_id, text).

    `base_score` is the log10 probability by single words, `score` that by the whole model.
    """
    spark = docs.sparkSession
    size, rows = (model.tokens, model.vocabulary), docs.select("doc_id", "text")
    for number, (first, end) in enumerate(model.parts):
        shared = spark.sparkContext.broadcast(model.part(first, end))
        last = number == len(model.parts) - 1

        def make(batch: pa.RecordBatch, shared=shared, last=last) -> dict:
            tokens, ends = token_hashes(as_bytes(batch["text"]))
            counts, levels = shared.value.of_words(tokens), shared.value.levels(pair_hashes(tokens, ends))
            if "counts" in batch.schema.names:
                counts = counts + np.frombuffer(b"".join(batch["counts"].to_pylist()), np.int64)
                levels = levels + np.frombuffer(b"".join(batch["levels"].to_pylist()), np.uint8)
            if last:
                return {"doc_id": batch["doc_id"], **_scores(size, counts, levels, ends)}
            cut = lambda values: pa.array([x.tobytes() for x in np.split(values, ends[:-1] + 1)], pa.binary())
            return {"doc_id": batch["doc_id"], "text": batch["text"], "counts": cut(counts), "levels": cut(levels)}
        # stored at once, so that the part can be released before the next one is sent
        rows = stored(map_texts(rows, make, SCORES if last else FOUND), "scores" if last else "found-counts")
        shared.destroy()
    return rows


def score_by_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of those that are not held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    return language_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
