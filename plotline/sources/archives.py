"""Quarterly ZIP archives unpacked on the executors, with a ledger of every archive and member.

Each archive `{folder}.zip` holds the CSV files of one release folder. Tasks open archives where they lie
and read only what they need: first their lists of members, then the members, dealt evenly over the
cluster. So neither the size of an archive nor its number of members matters to a task's memory. Members
are parsed with pandas in bounded batches and bound to columns by header name. Rows and ledger entries
leave in one stream and are staged as Parquet, so archives are unpacked once.

Archives may lie in any store that pyarrow opens: shared folders, HDFS, S3, Google or Azure storage.

Nothing broken stops the job. An archive that can't be opened gives one ledger entry with its error. A
member whose bytes don't match their checksum, that is encrypted or can't be parsed, gives an entry with
its error and no rows.
"""

from __future__ import annotations

import io
import re
import tempfile
import zipfile
from collections.abc import Iterator
from typing import IO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from plotline.schema import RAW_COLUMNS
from plotline.sources.csv_files import _qualified, _relative, header_to_columns

# A row of data has a source path; a ledger entry has a release, and a member unless it is an archive's own.
UNPACKED_SCHEMA = StructType(
    [StructField("source_path", StringType())] + [StructField(c, StringType()) for c in RAW_COLUMNS]
    + [StructField(c, StringType()) for c in ("release", "member", "error")] + [StructField("n_rows", LongType())]
)
# A member by its place in an archive's directory; the archive's own row has no place, and an error if it can't be opened.
MEMBER_SCHEMA = "release string, uri string, place int, error string"
BATCH_ROWS = 20_000
# Rows of a member are held in memory up to this size, and beyond it in a file of the task.
SPOOL_BYTES = 16 << 20
READ_BYTES = 1 << 20

_ARROW_SCHEMA = pa.schema([(f.name, pa.int64() if f.name == "n_rows" else pa.string()) for f in UNPACKED_SCHEMA])


class StoreError(Exception):
    """A store failed to give a file's bytes. This says nothing about the file, so it ends the task."""


class StoredFile(io.BufferedReader):
    def read(self, *size: int) -> bytes:
        try:
            return super().read(*size)
        except OSError as exc:
            raise StoreError(str(exc)) from exc


def _batch(n: int, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in _ARROW_SCHEMA], schema=_ARROW_SCHEMA)


def _entry(release: str, member: str | None, error: str | None, n_rows: int) -> pa.RecordBatch:
    return _batch(1, release=[release], member=[member], error=[error], n_rows=[n_rows])


def _rows(path: str, file: IO[bytes]) -> Iterator[pa.RecordBatch]:
    import pandas as pd
    try:
        reader = pd.read_csv(file, dtype=str, keep_default_na=False, na_filter=False, encoding="utf-8-sig", chunksize=BATCH_ROWS)
    except pd.errors.EmptyDataError:
        return
    for chunk in reader:
        chunk.columns = header_to_columns(list(chunk.columns))
        yield _batch(len(chunk), source_path=[path] * len(chunk), **{c: chunk[c].tolist() for c in RAW_COLUMNS if c in chunk.columns})


def _member(release: str, archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[pa.RecordBatch]:
    """The rows of a member, if all of it can be read, and its ledger entry.

    Rows wait in a spooled file until the last one is read, so a member may be larger than memory.
    """
    name = info.filename.rsplit("/", 1)[-1]
    n = 0
    with tempfile.SpooledTemporaryFile(SPOOL_BYTES) as spool:
        # whatever is wrong with one member, others must load: any error becomes its ledger entry
        try:
            with pa.ipc.new_stream(spool, _ARROW_SCHEMA) as held, archive.open(info) as file:
                for batch in _rows(f"{release}/{name}", file):
                    held.write_batch(batch)
                    n += batch.num_rows
                while file.read(1 << 20):  # the checksum is verified at the end
                    pass
        except StoreError:
            raise
        except Exception as exc:
            yield _entry(release, name, f"{type(exc).__name__}: {exc}", 0)
            return
        spool.seek(0)
        yield from pa.ipc.open_stream(spool)
    yield _entry(release, name, None, n)


def _file(uri: str) -> StoredFile:
    store, path = FileSystem.from_uri(uri)
    return StoredFile(store.open_input_file(path), READ_BYTES)


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each archive and one for each of its CSV members."""
    for batch in batches:
        for release, uri in zip(batch["release"].to_pylist(), batch["uri"].to_pylist()):
            places, error, file = [None], None, _file(uri)
            try:
                with zipfile.ZipFile(file) as archive:
                    places += [i for i, m in enumerate(archive.infolist()) if not m.is_dir() and m.filename.lower().endswith(".csv")]
            except StoreError:
                raise
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
            n = len(places)
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in (
                ([release] * n, pa.string()), ([uri] * n, pa.string()), (places, pa.int32()), ([error] * n, pa.string()))], ["release", "uri", "place", "error"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            if row["place"] is None:
                yield _entry(row["release"], None, row["error"], 0)
                continue
            with zipfile.ZipFile(_file(row["uri"])) as archive:
                yield from _member(row["release"], archive, archive.infolist()[row["place"]])


def _store_uri(spark: SparkSession, path: str) -> str:
    """The address by which pyarrow opens a file that Spark has at `path`."""
    if path.startswith("viewfs:"):  # the mount points are known to Hadoop alone
        mounted = spark._jvm.org.apache.hadoop.fs.Path(path)
        path = mounted.getFileSystem(spark._jsc.hadoopConfiguration()).resolvePath(mounted).toString()
    path = re.sub("^file:/+", "file:///", re.sub("^s3a:", "s3:", path))
    return quote(path, safe="/:@")


def unpack_archives(spark: SparkSession, root: str) -> DataFrame:
    """Rows and ledger entries of the `*.zip` archives under `root`."""
    import plotline
    from plotline.session import ship_package

    ship_package(spark, plotline)
    root = root.rstrip("/")
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.zip")
        .load(root)
        .inputFiles()
    )
    paths = [unquote(path) for path in listed]
    tasks = max(len(paths), spark.sparkContext.defaultParallelism)
    archives = spark.createDataFrame([(p, _store_uri(spark, p)) for p in paths], "path string, uri string").select(
        F.regexp_replace(_relative(F.col("path"), _qualified(spark, root)), r"\.zip$", "").alias("release"), "uri")
    return archives.mapInArrow(_list_members, MEMBER_SCHEMA).repartition(tasks).mapInArrow(_unpack, UNPACKED_SCHEMA)


def ingest_archives(spark: SparkSession, root: str, staging: str) -> tuple[DataFrame, DataFrame]:
    """Unpack archives under `root` into a Parquet table at `staging`.

    Returns the raw rows and the ledger: (release, member, error, n_rows), with a null member for the
    archive itself and a null error for what could be read.
    """
    unpack_archives(spark, root).write.mode("overwrite").parquet(staging)
    staged = spark.read.schema(UNPACKED_SCHEMA).parquet(staging)
    ledger = staged.where(F.col("release").isNotNull()).select("release", "member", "error", "n_rows")
    return staged.where(F.col("source_path").isNotNull()).select("source_path", *RAW_COLUMNS), ledger


def skipped_files(ledger: DataFrame) -> DataFrame:
    """Archives (member null) and members that were skipped, each with its error."""
    return ledger.where(F.col("error").isNotNull()).select("release", "member", "error")


def intake_report(ledger: DataFrame, loaded: DataFrame) -> DataFrame:
    """One row per archive: its status, its members, those skipped, and the rows of `loaded` from it.

    Counts of members are null for an archive that could not be opened.
    """
    own = F.col("member").isNull()
    archives = ledger.groupBy("release").agg(
        F.max(own & F.col("error").isNotNull()).alias("broken"), F.count("member").alias("members"),
        F.count_if(~own & F.col("error").isNotNull()).alias("skipped"))
    rows = loaded.groupBy(F.regexp_extract("source_path", "^(.*)/[^/]*$", 1).alias("release")).agg(F.count(F.lit(1)).alias("n_rows"))
    return archives.join(rows, "release", "left").select(
        "release", F.when(F.col("broken"), "broken").otherwise("loaded").alias("status"),
        F.when(~F.col("broken"), F.col("members")).alias("n_members"), F.when(~F.col("broken"), F.col("skipped")).alias("n_skipped"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"))
