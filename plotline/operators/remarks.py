"""How far deals with a remark depart from normal prices, for each reason that remarks give."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotline.functions import price_per_ping, stripped

REASON_ENDS = "[。；]"
PLACE = ["city", "district", "year"]


def reasons(remark: Column) -> Column:
    """The different reasons that a remark lists, without white space around them."""
    parts = F.transform(F.split(remark, REASON_ENDS), stripped)
    return F.array_distinct(F.filter(parts, lambda reason: reason != ""))


def remark_price_effect(remarked: DataFrame, clean: DataFrame) -> DataFrame:
    """Per reason: deals that have it, those that can be compared, and their mean ratio to normal prices.

    The normal price is the mean price per ping of clean deals in the same city, district and year. A
    deal with several reasons counts for each of them.
    """
    normal = clean.where(F.col("price_per_ping") > 0).groupBy(*PLACE).agg(F.avg("price_per_ping").alias("normal"))
    price = price_per_ping(F.col("price_per_sqm"))
    deals = remarked.where("remark is not null").select(*PLACE, F.when(price > 0, price).alias("price"), reasons(F.col("remark")).alias("reasons"))
    return (deals.join(normal, PLACE, "left")
            .select(F.explode("reasons").alias("reason"), (F.col("price") / F.col("normal")).alias("ratio"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("n_deals"), F.count("ratio").alias("n_compared"), F.avg("ratio").alias("mean_ratio")))
