"""Load and data-quality reports over raw, loaded and clean rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plotline.functions import chinese_count, roc_date_quarter
from plotline.operators.quarantine import failed_columns
from plotline.schema import CLEAN_COLUMNS, PERIOD_KEYS, RAW_COLUMNS


def load_report(loaded: DataFrame) -> DataFrame:
    """Per kind and quarter: loaded rows, rows with a remark, rows rejected as unparsable and
    clean rows (n_rows = n_remark + n_rejected + n_clean), from one aggregation."""
    remark = F.col("remark").isNotNull()
    rejected = ~remark & (F.size(failed_columns()) > 0)
    return (
        loaded.groupBy(*PERIOD_KEYS)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(remark).alias("n_remark"),
            F.count_if(rejected).alias("n_rejected"),
        )
        .withColumn("n_clean", F.col("n_rows") - F.col("n_remark") - F.col("n_rejected"))
    )


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    """Per kind, quarter and checked column: rows set aside because that column did not parse.

    A row failing several columns counts once under each of them.
    """
    return (
        quarantined.select(*PERIOD_KEYS, F.explode("failed_columns").alias("column"))
        .groupBy(*PERIOD_KEYS, "column").agg(F.count(F.lit(1)).alias("n_rows"))
    )


def column_fill_report(clean: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per kind, quarter and clean column: non-null values and the quarter's row count."""
    columns = list(columns or CLEAN_COLUMNS)
    wide = clean.groupBy(*PERIOD_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(columns)],
    )
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_nn_{i}").alias("non_null"))
        for i, c in enumerate(columns)
    ])
    return wide.select(*PERIOD_KEYS, "n_rows", F.inline(pairs)).select(
        *PERIOD_KEYS, "column", "non_null", "n_rows")


def latest_deal_version(loaded: DataFrame) -> DataFrame:
    """Per serial number, the row of the latest release (year, season).

    The greatest struct per serial is taken with an aggregate, so repeats collapse map-side.
    Among rows of the same latest quarter the greatest remaining fields win.
    """
    best = F.max(F.struct("year", "season", "source_path", "total_price", "remark"))
    return (
        loaded.where(F.col("serial_no").isNotNull())
        .groupBy("serial_no").agg(best.alias("_b"))
        .select("serial_no", "_b.year", "_b.season", "_b.source_path", "_b.total_price",
                "_b.remark")
    )


def row_digest(columns: list[str]) -> F.Column:
    """SHA-256 of the text `columns` of a row, which is the same only for rows equal in all of them.

    Every value goes in with its length, and nulls with a mark, so that no two rows give the same input.
    """
    values = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*values), 256))


def repeated_row_report(raw: DataFrame) -> DataFrame:
    """Per raw file: rows, distinct full rows and exact repeats.

    Rows are told apart by their digests, so that only these are shuffled.
    """
    per_row = raw.groupBy("source_path", row_digest(RAW_COLUMNS).alias("_row")).agg(F.count(F.lit(1)).alias("_c"))
    return (
        per_row.groupBy("source_path")
        .agg(F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct"))
    )


def late_registration_report(loaded: DataFrame) -> DataFrame:
    """Rows per kind, release and publication lag in quarters after the trade date."""
    release_q = F.col("year") * 4 + F.col("season") - 1
    lag = (release_q - roc_date_quarter(F.col("deal_date"))).cast("int")
    return loaded.groupBy(*PERIOD_KEYS, lag.alias("lag")).agg(F.count(F.lit(1)).alias("n"))


def header_drift_report(release_files: DataFrame) -> DataFrame:
    """Per release and distinct header column set: files, files with a byte-order mark and files
    whose header order differs from the set's most common order in that release."""
    names = F.transform(F.col("header"),
                        lambda h, i: F.when(i == 0, F.regexp_replace(h, "^\ufeff", "")).otherwise(h))
    files = release_files.select(
        "release", "has_bom", names.alias("order"),
    ).withColumn("columns", F.array_sort(F.array_distinct("order")))
    per_order = files.groupBy("release", "columns", "order").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("has_bom")).alias("_bom"))
    w = Window.partitionBy("release", "columns").orderBy(
        F.col("_n").desc(), F.concat_ws(",", "order"))
    ranked = per_order.withColumn("_r", F.row_number().over(w))
    return ranked.groupBy("release", "columns").agg(
        F.sum("_n").alias("n_files"),
        F.sum("_bom").alias("n_bom"),
        F.coalesce(F.sum(F.when(F.col("_r") > 1, F.col("_n"))), F.lit(0)).alias("n_reordered"),
    ).select("release", "columns", F.col("n_files").cast("bigint"), F.col("n_bom").cast("bigint"),
             F.col("n_reordered").cast("bigint"))


def floor_label_audit(loaded: DataFrame) -> DataFrame:
    """Every raw floor-count label with its parsed value and row count (parsed per label)."""
    return (
        loaded.groupBy("floors").agg(F.count(F.lit(1)).alias("n"))
        .select("floors", chinese_count(F.col("floors")).alias("floor_count"), "n")
    )
