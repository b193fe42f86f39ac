"""Take in a folder of release archives: store their rows, and report what each archive gave."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from plotline.sources.archives import ingest_archives, intake_report, skipped_files
from plotline.sources.release_rows import load_release_rows


@dataclass(frozen=True)
class IntakePaths:
    """Where an intake writes: everything unpacked, the loaded rows, and the skipped archives and members."""
    unpacked: str
    loaded: str
    skipped: str

    @staticmethod
    def under(root: str) -> "IntakePaths":
        return IntakePaths(f"{root}/unpacked", f"{root}/loaded", f"{root}/skipped")


def take_in_archives(spark: SparkSession, root: str, release_files: DataFrame, cities: DataFrame, paths: IntakePaths) -> DataFrame:
    """Load the archives under `root`, whatever is broken among them; returns one report row per archive.

    The loaded rows and the list of skipped archives and members, with errors, are stored under `paths`.
    """
    rows, ledger = ingest_archives(spark, root, paths.unpacked)
    load_release_rows(rows, release_files, cities).write.mode("overwrite").parquet(paths.loaded)
    skipped_files(ledger).write.mode("overwrite").parquet(paths.skipped)
    return intake_report(ledger, spark.read.parquet(paths.loaded))
