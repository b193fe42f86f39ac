r"""Spelling variants: words that differ by one letter, and the common spelling each one stands for.

Words are blocked so that only blocks that can hold a pair one edit apart are compared. An edit lies
either in the first half of a word or behind it, so two such words have equal beginnings or equal
ends. Within a block, letters are counted per word; the product of the count matrices of words of
equal or adjacent length (a Gram matrix) gives all squared distances at once. One edit changes a
squared distance by two at most. The pairs that pass are verified letter by letter.

A word is *near* another if exactly one inserted, deleted or replaced code point turns it into the
other. Its form is the near word that occurs most often, if that is at least `RATIO` times as often.

Blocks of more than `BLOCK` words are cut into parts, and each pair of parts is a task's work of its
own, so a very common beginning holds up no single task. Texts that are null, empty or without
letters have no words; repeated rows count again; no words give an empty table. Other columns of the
documents are not read. Very long texts are only split into words; nothing depends on their order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import plotline
from plotline.session import ship_package, stored

RUNS = r"([a-zÀ-ÿ]+)"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEAST_LENGTH = 7
LEAST_COUNT = 2
RATIO = 10
# Words of one block that are multiplied at once; larger blocks are cut.
BLOCK = 4096
# Letters share this many counters; words that share one only look closer than they are.
COUNTERS = 32
# Rows of blocks that a task holds at once, unless one block has more.
ROWS_PER_STEP = 30_000
NEAR = "word string, n_near long, near_n long, near_word string"


def letter_runs(docs: DataFrame, *keep: str) -> DataFrame:
    """`run`: each run of letters in `text`, with A-Z in lower case, beside the columns `keep`."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, UPPER.lower()), F.lit(RUNS), F.lit(1))
    return docs.select(*keep, F.explode(runs).alias("run"))


def word_counts(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of the column `word`, for long enough words that occur often enough."""
    return (words.where(F.length("word") >= least_length).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count))


def _blocks(counts: DataFrame) -> DataFrame:
    """Each word with every block it belongs to.

    A block is named by the length of its shorter words, by the half of the word that all of its
    words share and by that half's letters. It also takes words that are longer by one.
    """
    sides = []
    for longer in (0, 1):
        length = F.length("word") - longer
        half = F.floor(length / 2).cast("int")
        for ending, letters in ((0, F.left("word", half)), (1, F.right("word", half))):
            sides.append(F.struct(length.cast("int").alias("length"), F.lit(ending).alias("ending"),
                                  letters.alias("half"), F.lit(longer).alias("longer")))
    return counts.select("word", "n", F.inline(F.array(*sides)))


def _cut(blocks: DataFrame, most: int) -> DataFrame:
    """`blocks` with the columns `first`, `second` and `part`: the two parts compared, and the word's own.

    A block of few words has one part. In a larger one, each word goes to all pairs of parts that
    hold its own.
    """
    key = ["length", "ending", "half"]
    large = (blocks.groupBy(*key).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > most)
             .select(*key, F.ceil(F.col("size") / most).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("word"), parts).cast("int")
    return (blocks.join(large, key, "left").withColumns({"parts": parts, "part": own})
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("word", "n", *key, "longer", "part", F.least("part", "other").alias("first"),
                    F.greatest("part", "other").alias("second")))


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words, a row for each, and the lengths."""
    codes = np.array(words, dtype=np.str_)
    return codes.view(np.uint32).reshape(len(words), -1), np.char.str_len(codes)


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    rows, places = np.nonzero(codes)
    cells = rows * COUNTERS + codes[rows, places] % COUNTERS
    return np.bincount(cells, minlength=len(codes) * COUNTERS).reshape(-1, COUNTERS).astype(np.float32)


def _close(left: np.ndarray, right: np.ndarray, counts: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of `left` and `right` whose letter counts have a squared distance of two at most."""
    found = []
    for start in range(0, len(left), 1024):
        rows = left[start:start + 1024]
        for across in range(0, len(right), BLOCK):
            columns = right[across:across + BLOCK]
            distance = squares[rows][:, None] + squares[columns] - 2 * (counts[rows] @ counts[columns].T)
            a, b = np.nonzero(distance <= 2)
            found.append((rows[a], columns[b]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (left[:0], left[:0])


def _one_edit(a: np.ndarray, b: np.ndarray, codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs of words (a not the longer) are one edit apart, and how many first letters they share."""
    width = codes.shape[1]
    same = codes[a] == codes[b]
    head = np.where(same.all(axis=1), width, same.argmin(axis=1))
    places = np.arange(1, width + 1)
    ends = [np.where(places <= sizes[x][:, None], codes[x[:, None], np.maximum(sizes[x][:, None] - places, 0)], 0) for x in (a, b)]
    same = (ends[0] == ends[1]) & (ends[0] > 0)
    tail = np.where(same.all(axis=1), width, same.argmin(axis=1))
    # a replaced letter lies between both shared stretches, an added one in the longer word only
    shared = np.minimum(head, sizes[a]) + np.minimum(tail, sizes[a])
    return np.where(sizes[a] == sizes[b], shared == sizes[a] - 1, shared >= sizes[a]), head


def _near_words(table: pa.Table) -> pa.RecordBatch:
    """For each word of whole blocks, in order of blocks: its near words there, and the most common one."""
    columns = {name: table[name].to_numpy() for name in ("n", "length", "ending", "longer", "part", "first", "second", "block")}
    words = table["word"].to_pylist()
    codes, sizes = _letters(words)
    counts = _letter_counts(codes)
    squares = (counts ** 2).sum(axis=1)
    starts = np.flatnonzero(np.append(True, columns["block"][1:] != columns["block"][:-1]))
    ends = np.append(starts[1:], len(words))
    pairs = []
    for start, end in zip(starts, ends):
        if end - start < 2:
            continue
        rows = np.arange(start, end)
        short = rows[columns["longer"][start:end] == 0]
        a, b = _close(short, rows, counts, squares)
        keep = (columns["longer"][b] == 1) | (a < b)
        if columns["first"][start] != columns["second"][start]:
            keep &= columns["part"][a] != columns["part"][b]
        pairs.append((a[keep], b[keep]))
    a, b = (np.concatenate(x) for x in zip(*pairs)) if pairs else (np.zeros(0, int), np.zeros(0, int))
    found = []
    for start in range(0, len(a), 100_000):
        x, y = a[start:start + 100_000], b[start:start + 100_000]
        near, head = _one_edit(x, y, codes, sizes)
        # pairs that share both halves are found in the block of their beginning already
        near &= (columns["ending"][x] == 0) | (head < columns["length"][x] // 2)
        found.append((x[near], y[near]))
    a, b = (np.concatenate(x) for x in zip(*found)) if found else (a, b)
    own, other = np.concatenate([a, b]), np.concatenate([b, a])
    order = np.lexsort((np.unique(np.array(words), return_inverse=True)[1][other], -columns["n"][other], own)) if len(own) else own
    own, other = own[order], other[order]
    first = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else own
    return pa.RecordBatch.from_pydict({
        "word": pa.array([words[i] for i in own[first]], pa.string()),
        "n_near": np.diff(np.append(first, len(own))).astype(np.int64),
        "near_n": columns["n"][other[first]].astype(np.int64),
        "near_word": pa.array([words[i] for i in other[first]], pa.string())})


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of blocks whose rows follow each other, for a bounded number of rows at once."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < ROWS_PER_STEP:
            continue
        table = pa.Table.from_batches(held)
        block = table["block"].to_numpy()
        # the last block may go on in the next batch
        end = int(np.flatnonzero(block != block[-1])[-1]) + 1 if (block != block[-1]).any() else 0
        held = table.slice(end).combine_chunks().to_batches()
        if end:
            yield _near_words(table.slice(0, end))
    if sum(b.num_rows for b in held):
        yield _near_words(pa.Table.from_batches(held))


def near_words(counts: DataFrame, block: int = BLOCK) -> DataFrame:
    """(word, n_near, near_n, near_word) for the words of `counts` that have near words.

    `near_word` is the most common of them, or the first in code-point order of those.
    """
    ship_package(counts.sparkSession, plotline)
    cut = _cut(_blocks(counts), block).withColumn("block", F.xxhash64("length", "ending", "half", "first", "second"))
    rows = cut.repartition("block").sortWithinPartitions("block", "length", "ending", "half").drop("half")
    found = rows.mapInArrow(_whole_blocks, NEAR)
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near_word"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.order")).alias("near_n"), "best.near_word")


def _roots(forms: DataFrame, rounds: int) -> DataFrame:
    """(word, root): the last of the forms that follow from each word; each round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(rounds):
        next_root = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(next_root, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return roots


def spelling_variants(counts: DataFrame, ratio: int = RATIO) -> DataFrame:
    """word, form, root, n, n_near and form_n for every word of `counts` (word, n).

    `root` is reached by going from form to form; a word without a form is its own root.
    """
    counts = stored(counts, "words")
    near = near_words(counts)
    common: Column = F.col("near_n") >= ratio * F.col("n")
    words = stored(counts.join(near, "word", "left").select(
        "word", F.when(common, F.col("near_word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("near_n")).alias("form_n")), "near-words")
    # counts grow by `ratio` with each step, so few steps reach the end
    steps = math.log(max(counts.agg(F.max("n")).first()[0] or 1, 2), max(ratio, 2)) + 1
    roots = _roots(words.where("form is not null"), math.ceil(math.log2(steps)))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def group_spelling_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of `docs`."""
    return spelling_variants(word_counts(letter_runs(docs).withColumnRenamed("run", "word")))
