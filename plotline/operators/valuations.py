"""Value each deal by similar deals released in the four quarters before it.

Similar deals share city, district, building type and age band. Their sums are taken once per segment
and quarter; a moving window over these few rows covers the four quarters. A deal's own earlier versions
must not value it, so what its serial number adds to the window is taken off. No deal is joined with
other deals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plotline.operators.revisions import quarter_number
from plotline.session import stored

SEGMENT = ["city", "district", "building_type", "age_band"]
QUARTERS = 4


def _sums_before(deals: DataFrame, keys: list[str], quarters: int, name: str) -> DataFrame:
    """For each of `keys` and quarter with deals: number and price sum of the `quarters` before it.

    Prices are summed as decimals, so that taking some off leaves exactly the others.
    """
    sums = deals.groupBy(*keys, "quarter").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("price_per_ping").cast("decimal(27,10)")).alias("price"))
    before = Window.partitionBy(*keys).orderBy("quarter").rangeBetween(-quarters, -1)
    return sums.select(*keys, "quarter", F.sum("n").over(before).alias(f"{name}_n"), F.sum("price").over(before).alias(f"{name}_price")).where(
        F.col(f"{name}_n").isNotNull())


def deal_valuation(clean: DataFrame, quarters: int = QUARTERS) -> DataFrame:
    """Every priced deal with the number and mean price of its comparables and its ratio to that mean.

    A deal without city, district or building type has no comparables. One without a serial number
    can't be told apart from others, so all of its segment count.
    """
    columns = ["year", "season", "city", "district", "building_type", "age_band", "serial_no", "price_per_ping"]
    deals = stored(clean.where(F.col("price_per_ping") > 0).select(
        *columns, quarter_number(F.col("year"), F.col("season")).alias("quarter")), "priced-deals")
    segment = _sums_before(deals, SEGMENT, quarters, "all")
    own = _sums_before(deals.where("serial_no is not null"), [*SEGMENT, "serial_no"], quarters, "own")
    valued = deals.join(segment, [*SEGMENT, "quarter"], "left").join(own, [*SEGMENT, "serial_no", "quarter"], "left")
    n = F.coalesce("all_n", F.lit(0)) - F.coalesce("own_n", F.lit(0))
    price = F.col("all_price") - F.coalesce("own_price", F.lit(0))
    expected = F.when(F.col("n_comparables") > 0, F.col("price").cast("double") / F.col("n_comparables"))
    return valued.withColumns({"n_comparables": n.cast("long"), "price": price}).select(
        *columns, "n_comparables", expected.alias("expected_price_per_ping"), (F.col("price_per_ping") / expected).alias("price_ratio"))
