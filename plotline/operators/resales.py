"""Successive sales of one property: how long owners held it and how its price changed.

A property is known by its city and address. Addresses are written in full-width or ASCII characters,
with or without blanks, so both are settled first. Reissued deals state the same sale again; the latest
release's price counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plotline.functions import half_width, parse_integer, roc_date, without_white_space
from plotline.operators.cleaning import with_measures
from plotline.operators.quarantine import kept_rows


def property_name(address: Column) -> Column:
    """An address in ASCII characters where there are any, without white space; null if nothing is left."""
    return F.nullif(without_white_space(half_width(address)), F.lit(""))


def sales(loaded: DataFrame) -> DataFrame:
    """One row per city, property and sale date, with the price that the latest release gives."""
    rows = with_measures(kept_rows(loaded)).where(F.col("building_ping") > 0).select(
        "city", property_name(F.col("address")).alias("property"), roc_date(F.col("deal_date")).alias("sale_date"),
        F.struct("year", "season", parse_integer(F.col("total_price")).alias("price")).alias("stated"))
    rows = rows.where("property is not null and sale_date is not null and stated.price > 0")
    return rows.groupBy("city", "property", "sale_date").agg(F.max("stated").alias("stated")).select(
        "city", "property", "sale_date", "stated.price")


def repeat_sales(loaded: DataFrame) -> DataFrame:
    """One row per two successive sales of a property.

    Sales are one per day by then, so even an address that very many deals share makes a short window.
    """
    by_date = Window.partitionBy("city", "property").orderBy("sale_date")
    pairs = sales(loaded).withColumns({"prev_date": F.lag("sale_date").over(by_date), "prev_price": F.lag("price").over(by_date)})
    return pairs.where("prev_date is not null").select(
        "city", "property", "prev_date", "sale_date", F.date_diff("sale_date", "prev_date").alias("days"),
        "prev_price", "price", (F.col("price") / F.col("prev_price")).alias("price_ratio"))
