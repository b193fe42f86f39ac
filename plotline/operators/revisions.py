"""How published figures of a trade quarter change from release to release.

Deals are registered late and reissued with corrections, so a trade quarter's deal count and mean
prices keep moving. The state as of every release follows from changes alone: a version of a deal adds
to its trade quarter in the release that brings it, and is taken off again in the release that brings
the next version. Running sums of these changes give every state; no release is compared with all
earlier rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plotline.functions import parse_integer, price_per_ping, roc_date_quarter
from plotline.operators.quarantine import kept_rows
from plotline.session import stored


def quarter_number(year: Column, season: Column) -> Column:
    """Quarters since year 0; successive quarters have successive numbers."""
    return (year * 4 + season - 1).cast("int")


def deal_versions(loaded: DataFrame) -> DataFrame:
    """One row per serial number and release quarter: the deal as that release states it.

    Columns: serial_no, released, traded (quarter numbers), price, unit_price. Of several rows in one
    release the greatest total price counts, then the greatest unit price, then the latest trade quarter.
    """
    rows = kept_rows(loaded).select(
        "serial_no", quarter_number(F.col("year"), F.col("season")).alias("released"),
        F.struct(parse_integer(F.col("total_price")).alias("price"), price_per_ping(F.col("price_per_sqm")).alias("unit_price"),
                 roc_date_quarter(F.col("deal_date")).alias("traded")).alias("deal"))
    rows = rows.where("serial_no is not null and deal.price is not null and deal.traded is not null")
    return rows.groupBy("serial_no", "released").agg(F.max("deal").alias("deal")).select("serial_no", "released", "deal.*")


def quarter_changes(versions: DataFrame) -> DataFrame:
    """What each release adds to and takes off each trade quarter: deals, price sums and priced deals.

    Prices are summed as decimals, so that what is added and taken off again leaves nothing behind.
    A serial number has at most one row per release, so its window stays small.
    """
    replaced = F.lead("released").over(Window.partitionBy("serial_no").orderBy("released"))
    states = versions.withColumn("replaced", replaced)
    both = F.array(F.struct(F.col("released").alias("at"), F.lit(1).alias("sign")),
                   F.struct(F.col("replaced").alias("at"), F.lit(-1).alias("sign")))
    changes = states.select("traded", "price", "unit_price", F.inline(both)).where("at is not null")
    sign = F.col("sign")
    return changes.groupBy("at", "traded").agg(
        F.sum(sign).alias("deals"), F.sum(F.col("price").cast("decimal(28,0)") * sign).alias("price"),
        F.sum(F.when(F.col("unit_price").isNotNull(), sign).otherwise(0)).alias("unit_deals"),
        F.sum(F.col("unit_price").cast("decimal(27,10)") * sign).alias("unit_price"))


def price_revisions(loaded: DataFrame) -> DataFrame:
    """Deal count and mean prices of every trade quarter as of every release that has rows."""
    changes = stored(quarter_changes(deal_versions(loaded)), "quarter-changes")
    # one entry per release, so the list is short
    releases = [r["at"] for r in changes.select("at").distinct().orderBy("at").collect()]
    so_far = Window.partitionBy("traded").orderBy("at")
    states = changes.select("traded", "at", F.lead("at").over(so_far).alias("until"), *[
        F.sum(c).over(so_far).alias(c) for c in ("deals", "price", "unit_deals", "unit_price")])
    at = F.filter(F.array(*map(F.lit, releases)).cast("array<int>"),
                  lambda r: (r >= F.col("at")) & (F.col("until").isNull() | (r < F.col("until"))))

    def year(quarter: str) -> Column:
        return F.floor(F.col(quarter) / 4).cast("int")

    def season(quarter: str) -> Column:
        return (F.col(quarter) % 4 + 1).cast("int")
    return states.where("deals > 0").withColumn("release", F.explode(at)).select(
        year("release").alias("year"), season("release").alias("season"),
        year("traded").alias("trade_year"), season("traded").alias("trade_season"), F.col("deals").cast("long").alias("n_deals"),
        (F.col("price").cast("double") / F.col("deals")).alias("mean_total_price"),
        F.when(F.col("unit_deals") > 0, F.col("unit_price").cast("double") / F.col("unit_deals")).alias("mean_price_per_ping"))
