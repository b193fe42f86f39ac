"""District trends: yearly means per district, trimmed at global quantiles, and derived views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plotline.operators.joins import join_null_safe
from plotline.operators.quantiles import exact_quantiles, trim_between
from plotline.session import shared_dir

RESIDENTIAL_USE = "住家用"
TREND_START_YEAR = 2012


def residential_filter(clean: DataFrame, start_year: int = TREND_START_YEAR,
                       main_use: str = RESIDENTIAL_USE) -> DataFrame:
    """Rows whose main use is exactly the residential label, from `start_year` on."""
    return clean.where((F.col("main_use") == main_use) & (F.col("year") >= start_year))


def upper_bound_filter(clean: DataFrame, column: str = "building_ping",
                       limit: float = 2_000_000) -> DataFrame:
    """Rows with column < limit (null fails)."""
    return clean.where(F.col(column) < F.lit(limit))


def group_year_mean(df: DataFrame, measure: str = "building_ping",
                    by: tuple[str, ...] = ("district",)) -> DataFrame:
    """Mean of the non-null measure and the count of those values per group and year."""
    return (
        df.where(F.col(measure).isNotNull())
        .groupBy(*by, "year")
        .agg(F.avg(measure).alias("mean_value"), F.count(F.lit(1)).alias("n"))
    )


def trimmed_trend(clean: DataFrame, measure: str = "building_ping",
                  by: tuple[str, ...] = ("district",), low: float = 0.05,
                  high: float = 0.95) -> DataFrame:
    """Yearly mean of `measure` per group over residential rows from 2012 on, strictly inside
    the low/high quantiles of the whole input (taken before any other filter)."""
    (p_lo, p_hi), _ = exact_quantiles(clean, measure, [low, high])
    kept = residential_filter(trim_between(clean, measure, p_lo, p_hi))
    return group_year_mean(kept, measure, by)


def trend_pivot(trend: DataFrame, names: DataFrame) -> DataFrame:
    """Year by district matrix: one column per name in `names` (column `district`).

    A district without a qualifying year keeps its column, filled with nulls.
    """
    values = sorted(r["district"] for r in names.select("district").distinct()
                    .where(F.col("district").isNotNull()).collect())
    return trend.groupBy("year").pivot("district", values).agg(F.first("mean_value")).orderBy("year")


def yoy_change(clean: DataFrame) -> DataFrame:
    """Mean price per ping per city, district and year with the previous year's mean and change."""
    means = (
        clean.where(F.col("price_per_ping").isNotNull())
        .groupBy("city", "district", "year")
        .agg(F.avg("price_per_ping").alias("mean_price"))
    )
    prev = means.select(
        "city", "district", (F.col("year") + 1).alias("year"), F.col("mean_price").alias("prev_mean"))
    joined = join_null_safe(means, prev, ["city", "district", "year"], "left")
    return joined.select(
        "city", "district", "year", "mean_price", "prev_mean",
        F.when(F.col("prev_mean") != 0,
               (F.col("mean_price") - F.col("prev_mean")) / F.col("prev_mean")).alias("pct_change"),
    )


def top_districts(clean: DataFrame, k: int = 3) -> DataFrame:
    """The k districts with the highest mean price per ping per city and year."""
    means = (
        clean.where(F.col("price_per_ping").isNotNull())
        .groupBy("city", "year", "district")
        .agg(F.avg("price_per_ping").alias("mean_price"), F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("city", "year").orderBy(F.col("mean_price").desc(), F.col("district"))
    return (
        means.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("city", "year", F.col("rank").cast("int"), "district", "mean_price", "n")
    )


def rent_to_price_ratio(clean_all: DataFrame) -> DataFrame:
    """Gross rental yield per city, district and release year (rents from kind c, prices from a)."""
    rent_ok = (F.col("kind") == "c") & (F.col("building_ping") > 0)
    per_ping_rent = F.when(rent_ok, F.col("total_price").cast("double") / F.col("building_ping"))
    sale_price = F.when(F.col("kind") == "a", F.col("price_per_ping"))
    g = (
        clean_all.where(F.col("kind").isin("a", "c"))
        .groupBy("city", "district", "year")
        .agg(F.avg(per_ping_rent).alias("rent_per_ping"), F.avg(sale_price).alias("price_per_ping"))
    )
    return (
        g.where(F.col("rent_per_ping").isNotNull() & (F.col("price_per_ping") > 0))
        .withColumn("gross_yield", F.lit(12.0) * F.col("rent_per_ping") / F.col("price_per_ping"))
    )


PRESALE_KIND = "b"
RESALE_KIND = "a"


def new_build_premium(clean_all: DataFrame) -> DataFrame:
    """Presale over resale mean price per ping per city, district and release year.

    One partially aggregated groupBy computes both means side by side (no join), so the
    shuffle carries one small row per key and map task. Keys where either side has no
    priced row, or the resale mean is not positive, have no ratio and are left out.
    """
    price = F.col("price_per_ping")
    presale = F.when(F.col("kind") == PRESALE_KIND, price)
    resale = F.when(F.col("kind") == RESALE_KIND, price)
    g = (
        clean_all.where(F.col("kind").isin(PRESALE_KIND, RESALE_KIND) & price.isNotNull())
        .groupBy("city", "district", "year")
        .agg(F.avg(presale).alias("presale_price"), F.count(presale).alias("n_presale"),
             F.avg(resale).alias("resale_price"), F.count(resale).alias("n_resale"))
    )
    return (
        g.where(F.col("presale_price").isNotNull() & (F.col("resale_price") > 0))
        .withColumn("premium", F.col("presale_price") / F.col("resale_price"))
    )


def district_price_index(clean: DataFrame, base: float = 100.0) -> DataFrame:
    """Quarterly price-per-ping index per city and district, chained from quarter to quarter.

    `link` is the mean over the mean of the district's previous quarter with priced rows;
    the index multiplies the links from the district's first such quarter (the base, set to
    `base`), which equals base * mean / first mean. The window runs over one row per district
    and quarter after a partial aggregation, so each window partition holds at most the number
    of released quarters, whatever the row count.
    """
    means = (
        clean.where(F.col("price_per_ping").isNotNull())
        .groupBy("city", "district", "year", "season")
        .agg(F.avg("price_per_ping").alias("mean_price"), F.count(F.lit(1)).alias("n"))
    )
    order = Window.partitionBy("city", "district").orderBy("year", "season")
    first = F.first("mean_price").over(order.rowsBetween(Window.unboundedPreceding, 0))
    prev = F.lag("mean_price").over(order)
    return means.select(
        "city", "district", "year", "season", "mean_price", "n",
        F.when(prev != 0, F.col("mean_price") / prev).alias("link"),
        F.when(first != 0, F.lit(base) * F.col("mean_price") / first).alias("price_index"),
    )


MIX_CELL = ("building_type", "age_band")


def mix_adjusted_index(clean: DataFrame, cell: tuple[str, ...] = MIX_CELL,
                       base: float = 100.0) -> DataFrame:
    """Quarterly price-per-ping index per city and district that holds the sales mix fixed.

    Rows fall into cells by `cell` (building type and age band). Each quarter is linked to
    the district's previous quarter with priced rows over the cells priced in both quarters:
    link = sum(n_prev * mean_now) / sum(n_prev * mean_prev), the previous quarter's counts
    weighting both sides. A quarter with no shared cell keeps the previous index (link null).
    The index is `base` in the district's first quarter and the running product of the links
    after it.

    Both sides of the cell join are aggregates of (district, cell, quarter), computed once, so
    the join and the windows run over a table that grows with quarters and cells, not rows.
    """
    keys = ["city", "district", *cell]
    # The cell table is read three times below; storing it in the checkpoint folder keeps the
    # cleaning plan to one pass and survives the loss of the executors that computed it.
    shared_dir(clean.sparkSession)
    cells = (
        clean.where(F.col("price_per_ping").isNotNull())
        .withColumn("q", F.col("year") * 4 + F.col("season") - 1)
        .groupBy(*keys, "year", "season", "q")
        .agg(F.avg("price_per_ping").alias("mean_price"), F.count(F.lit(1)).alias("n"))
        .checkpoint(eager=True)
    )
    district = Window.partitionBy("city", "district").orderBy("q")
    quarters = (
        cells.groupBy("city", "district", "year", "season", "q")
        .agg(F.count(F.lit(1)).alias("n_cells"))
        .withColumn("prev_q", F.lag("q").over(district))
    )
    now = join_null_safe(cells, quarters.select("city", "district", "q", "prev_q"),
                          ["city", "district", "q"], "inner")
    prev = cells.select(*[F.col(k).alias(f"prev_{k}") for k in keys], F.col("q").alias("matched_q"),
                        F.col("mean_price").alias("prev_mean"), F.col("n").alias("prev_n"))
    on = [F.col(k).eqNullSafe(F.col(f"prev_{k}")) for k in keys]
    matched = (
        now.join(prev, on + [F.col("prev_q") == F.col("matched_q")])
        .groupBy("city", "district", "q")
        .agg(F.count(F.lit(1)).alias("matched_cells"),
             F.sum(F.col("prev_n") * F.col("mean_price")).alias("num"),
             F.sum(F.col("prev_n") * F.col("prev_mean")).alias("den"))
    )
    link = F.when((F.col("num") > 0) & (F.col("den") > 0), F.col("num") / F.col("den"))
    linked = (
        join_null_safe(quarters, matched, ["city", "district", "q"], "left")
        .withColumn("link", link)
        .withColumn("matched_cells", F.coalesce(F.col("matched_cells"), F.lit(0)))
    )
    running = district.rowsBetween(Window.unboundedPreceding, 0)
    log_sum = F.sum(F.coalesce(F.log(F.col("link")), F.lit(0.0))).over(running)
    return linked.select(
        "city", "district", "year", "season", "n_cells", "matched_cells", "link",
        (F.lit(base) * F.exp(log_sum)).alias("price_index"),
    )


def district_activity(clean: DataFrame) -> DataFrame:
    """Deals, traded value and the district's share of its city's deals per quarter.

    Every row is a deal (with or without a parsed price); `total_value` sums the parsed total
    prices. The city totals come from a window over the aggregated (district, quarter) rows,
    so no second pass over the deals and no join are needed.
    """
    g = (
        clean.groupBy("city", "district", "year", "season")
        .agg(F.count(F.lit(1)).alias("deals"), F.sum("total_price").alias("total_value"))
    )
    city_deals = F.sum("deals").over(Window.partitionBy("city", "year", "season"))
    return g.withColumn("city_share", F.col("deals") / city_deals)
