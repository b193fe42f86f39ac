"""The four standing reports, all made from one stored history, and their reconciliation with it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotline.operators import histograms, profiles, summary, trends
from plotline.session import stored

REPORTS = ("distinct_values", "segment_summary", "district_trend", "district_histogram")


def write_history_reports(history: DataFrame, root: str) -> DataFrame:
    """Write each report of the stored `history` as a table `{root}/{report}`, in place of an earlier one.

    Returns one row per report: its rows, and the rows of the history behind it.
    """
    spark = history.sparkSession
    trend = stored(trends.trimmed_trend(history, "building_ping", ("district",)), "trend")
    tables = {
        "distinct_values": profiles.distinct_values(history),
        "segment_summary": summary.segment_summary(history),
        "district_trend": trend.drop("n"),
        "district_histogram": histograms.group_histogram(history, "building_ping", "district"),
    }
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{root}/{name}")
    written = {name: spark.read.parquet(f"{root}/{name}") for name in REPORTS}
    behind = {"distinct_values": history.agg(F.count(F.lit(1)).alias("n")), "district_trend": trend.agg(F.sum("n").alias("n")),
              **{name: written[name].agg(F.sum("count").alias("n")) for name in ("segment_summary", "district_histogram")}}
    rows = [(name, written[name].count(), behind[name].first()["n"] or 0) for name in REPORTS]
    return spark.createDataFrame(rows, "report string, n_rows long, n_deals long")
