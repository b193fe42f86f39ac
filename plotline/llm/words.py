"""Word splitting, hashing and Arrow helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import plotline
from plotline.session import ship_package

ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SPREAD = np.uint64(0x9E3779B97F4A7C15)
# Texts handled between two Arrow outputs, and their bytes; keeps a worker's buffers small.
ROWS_PER_STEP = 256
BYTES_PER_STEP = 1 << 20
# Bytes that Spark hands to a worker at once; rows alone don't bound them where texts are long.
BYTES_PER_BATCH = 4 << 20


class WordTable(dict):
    """Remembers `make(word)` for each word met, and forgets all once it holds `limit` words."""

    def __init__(self, make: Callable[[bytes], object], limit: int = 400_000):
        super().__init__()
        self.make = make
        self.limit = limit

    def __missing__(self, word: bytes):
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.make(word)
        return value


WORD_HASHES = WordTable(xxhash.xxh64_intdigest)


def split_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.translate(ASCII_LOWER).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(WORD_HASHES.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of runs of `size` words.

    Fewer words make one shingle of the whole sequence; no words make none.
    """
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    runs = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        runs = runs * SPREAD + hashes[i:len(hashes) - size + 1 + i]
    return np.unique(mixed(runs))


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a text column; null is the empty text."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Successive parts of a batch with few rows and few bytes of text each, at least one row."""
    sizes = np.ones(batch.num_rows, np.int64)
    if "text" in batch.schema.names:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    read = np.append(0, np.cumsum(sizes))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(read, read[start] + BYTES_PER_STEP, "right")) - 1
        end = max(min(end, start + ROWS_PER_STEP, batch.num_rows), start + 1)
        yield batch.slice(start, end - start)
        start = end


def prepare(spark: SparkSession) -> None:
    """Make this library and batches of bounded size available to the Python workers."""
    ship_package(spark, plotline)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_PER_BATCH)


def release_memory() -> None:
    """Give back what a worker would otherwise hold until its next task, beside jobs that need the memory."""
    WORD_HASHES.clear()
    pa.default_memory_pool().release_unused()


def change_rows(df: DataFrame, change: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """`df` after `change`, which drops rows or replaces values in small slices of it."""
    prepare(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(change, slices(batch))
        release_memory()

    return df.mapInArrow(run, df.schema)


def map_texts(df: DataFrame, make: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Run `make` over small slices of `df`, each giving the columns of `schema`.

    The function runs on the executors; nothing is kept between slices.
    """
    prepare(df.sparkSession)
    fields = StructType.fromDDL(schema).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                columns = make(part)
                yield pa.RecordBatch.from_arrays([pa.array(columns[f]) if not isinstance(
                    columns[f], pa.Array) else columns[f] for f in fields], fields)
        release_memory()

    return df.mapInArrow(run, schema)


def sampled_texts(docs: DataFrame, part: Column, most: int) -> list[str]:
    """`part` of each of up to `most` different texts, for training; texts where it is null are left out.

    Texts are chosen by their hash. A bound on it, taken from the number of rows, lets few rows through
    on every task, so what reaches the driver doesn't grow with the table.
    """
    share = min(2 * most / max(docs.count(), 1), 1)
    few = docs.select(F.xxhash64("text").alias("h"), part.alias("part")).where(
        F.col("part").isNotNull() & (F.col("h") <= int(share * (2**64 - 1)) - 2**63))
    return [r.part for r in few.groupBy("h").agg(F.min("part").alias("part")).orderBy("h").limit(most).collect()]


def sampled_stretches(docs: DataFrame, most: int, length: int) -> list[str]:
    """A stretch of `length` characters from each of up to `most` different texts, for training."""
    place = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - length, F.lit(1))).cast("int")
    return sampled_texts(docs, F.substring("text", place + 1, F.lit(length)), most)


def text_key(text: str = "text") -> Column:
    """64-bit hash that tells apart rows which share an id; null counts as the empty text."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def row_key(doc_id: str, text_hash) -> Column:
    """64-bit hash that names a document by its id and text; repeated rows share it."""
    return F.xxhash64(doc_id, text_hash)


# Rows of a few short columns that every task may get: at most about 100 MB.
FEW_ROWS = 1_000_000


def few_keys(keys: DataFrame) -> DataFrame:
    """Stored `keys`, marked for broadcast if they are few; more are joined by a shuffle.

    With few keys the texts on the other side of the join stay where they are.
    """
    return F.broadcast(keys) if keys.limit(FEW_ROWS + 1).count() <= FEW_ROWS else keys
