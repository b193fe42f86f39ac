"""Session helpers: the shared working folder and size-checked broadcast of small tables."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Small tables (cities, listed files, recode rules, label counts) are broadcast only up to these sizes;
# beyond them the join falls back to a shuffle join that the adaptive planner may still convert.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 128 << 20
# What a value takes in a hash table besides its text.
BYTES_PER_VALUE = 16


# Session settings the cleaning plan relies on. The rare-label collapse joins the kept rows
# with label counts taken from the same rows; both sides carry the 13-column number check and
# the missing-token rewrites of all raw columns, and inferring filters from those constraints
# costs the optimizer tens of seconds per plan while adding no useful filter. Adaptive
# execution re-plans joins and partition counts from runtime sizes and splits skewed joins.
SESSION_SETTINGS = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply SESSION_SETTINGS to the session (runtime SQL settings only)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (spark.checkpoint.dir).

    The folder is read from the session. Only when the session names none (a local run or a
    test) does this set a fresh temporary folder as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="plotline-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder path under the shared folder, unique to this run of `name`."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark `df` for broadcast when it has at most `max_rows` rows and `max_bytes` bytes.

    Use only on tables that are cheap to read. Larger tables are returned
    unchanged, so the join plans as a shuffle join instead of risking executor memory.
    """
    row = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns), F.lit(BYTES_PER_VALUE * len(df.columns)))
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(row)).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= max_bytes else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `{folder}/{name}.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# A scan with so many splits keeps enough cores busy.
SPREAD_SPLITS = 64


def spread(df: DataFrame) -> DataFrame:
    """Round-robin `df` over the cluster's cores when its scan yields fewer splits than cores.

    A file with few row groups scans in few tasks, and the per-row parsing that follows would
    then use only those cores. Inputs of `SPREAD_SPLITS` splits or more are returned unchanged, so
    the most that is ever shuffled here is that many splits.
    """
    cores = min(df.sparkSession.sparkContext.defaultParallelism, SPREAD_SPLITS)
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder under the shared folder and read it back.

    This cuts the lineage: later steps read files that every executor sees, so a lost executor
    costs no recomputation, and the optimizer knows the table's real size when it picks joins.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package) -> None:
    """Make `package` importable in the Python workers (as spark-submit --py-files would).

    The package folder is zipped once per session on the driver and added with `addPyFile`,
    which sends it to every executor whatever store the cluster's shared folder is in. Jobs call
    this before running Python code (pandas or Arrow functions) on executors.
    """
    key = (id(spark.sparkContext), package.__name__)
    if key in _SHIPPED:
        return
    parent = os.path.dirname(os.path.dirname(os.path.abspath(package.__file__)))
    base = os.path.join(tempfile.mkdtemp(prefix="plotline-py-"), package.__name__)
    spark.sparkContext.addPyFile(shutil.make_archive(base, "zip", parent, package.__name__))
    _SHIPPED.add(key)
