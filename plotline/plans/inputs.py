"""The stored input tables of a release collection, read from one folder of Parquet tables.

`deal_rows` holds one row of text per data line of a release CSV file (see `plotline.schema`),
`release_files` lists every file of every release with its header and readability,
`cities` maps file-name letters to cities, and `recode_rules` holds the category dictionaries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotline.operators.cleaning import DEFAULT_AS_OF_YEAR, clean_transactions
from plotline.session import configure, read_table, spread
from plotline.sources.release_rows import load_release_rows


@dataclass(frozen=True)
class ReleaseTables:
    deal_rows: DataFrame
    release_files: DataFrame
    cities: DataFrame
    recode_rules: DataFrame


def read_release_tables(spark: SparkSession, folder: str) -> ReleaseTables:
    """The four input tables of `folder`; also applies `plotline.session.configure` to the
    session, which the cleaning plan needs to plan quickly."""
    configure(spark)
    return ReleaseTables(
        deal_rows=spread(read_table(spark, folder, "deal_rows")),
        release_files=read_table(spark, folder, "release_files"),
        cities=read_table(spark, folder, "cities"),
        recode_rules=read_table(spark, folder, "recode_rules"),
    )


def loaded_rows(tables: ReleaseTables, kind: str | None = None) -> DataFrame:
    """Loadable rows of all releases, optionally of one kind."""
    rows = load_release_rows(tables.deal_rows, tables.release_files, tables.cities)
    return rows if kind is None else rows.where(F.col("kind") == kind)


def clean_history(tables: ReleaseTables, kind: str | None = "a",
                  as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """The clean transaction table of one kind (resale by default) or of all kinds (None)."""
    return clean_transactions(loaded_rows(tables, kind), tables.recode_rules, as_of_year)
