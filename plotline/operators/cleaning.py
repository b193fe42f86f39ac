"""Clean loaded release rows into the typed 26-column transaction table.

Order of steps: drop rows with a remark (special deals such as sales between relatives), set
aside rows with unparsable numbers, count zoning and material labels per kind and quarter,
collapse rare labels to '特', then parse, convert units, recode categories and band ages and
layout counts. Cleaning never looks across quarters, so one release can be recleaned alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotline.functions import (
    area_to_ping,
    building_age,
    building_type_label,
    capped_band,
    chinese_count,
    parse_integer,
    price_per_ping,
    yes_no_flag,
    zoning_text,
)
from plotline.operators.quarantine import kept_rows
from plotline.operators.rare_labels import (
    MATERIAL_THRESHOLD,
    ZONING_THRESHOLD,
    collapse_rare,
    stored_label_counts,
)
from plotline.operators.recode import recode
from plotline.schema import AREA_ALIASES, CLEAN_COLUMNS, CLEAN_SCHEMA

DEFAULT_AS_OF_YEAR = 2024


def column_fallback(df: DataFrame) -> DataFrame:
    """Add land/building/parking *_sqm_any: the first filled spelling of each area, per row."""
    return df.withColumns({
        out: F.coalesce(*[F.col(c) for c in aliases]) for out, aliases in AREA_ALIASES.items()
    })


def with_measures(df: DataFrame) -> DataFrame:
    """Add price_per_ping, land_ping, building_ping, parking_ping (doubles) from the raw text."""
    df = column_fallback(df)
    return df.withColumns({
        "price_per_ping": price_per_ping(F.col("price_per_sqm")),
        "land_ping": area_to_ping(F.col("land_sqm_any")),
        "building_ping": area_to_ping(F.col("building_sqm_any")),
        "parking_ping": area_to_ping(F.col("parking_sqm_any")),
    })


def with_floor_counts(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Add floor_count: the Chinese-numeral floor label read once per distinct label.

    The label table comes from the label aggregation and is small; joining it back keeps the
    numeral reader (a higher-order function) off the per-row path. A missing label reads as 0.
    """
    labels = (
        counts.where(F.col("column") == "floors").select(F.col("value").alias("_floor_label"))
        .distinct()
        .withColumn("_floor_value", chinese_count(F.col("_floor_label")))
    )
    joined = df.join(labels, F.col("floors") == F.col("_floor_label"), "left")
    return joined.withColumn("floor_count", F.coalesce(F.col("_floor_value"), F.lit(0))).drop(
        "_floor_label", "_floor_value")


def clean_transactions(loaded: DataFrame, recode_rules: DataFrame,
                       as_of_year: int = DEFAULT_AS_OF_YEAR,
                       zoning_threshold: int = ZONING_THRESHOLD,
                       material_threshold: int = MATERIAL_THRESHOLD) -> DataFrame:
    """The clean transaction table (CLEAN_SCHEMA) from loaded rows of any kinds and quarters.

    Rare-label counts are taken per (kind, year, season) over the kept rows, so cleaning many
    quarters together equals cleaning each alone. Repeated rows stay repeated. The input is read twice:
    now for the counts, and for the rows when the result is used.
    """
    kept = kept_rows(loaded).withColumn("zoning_text", zoning_text(F.col("zoning")))
    counts = stored_label_counts(kept, ["floors"])
    df = collapse_rare(kept, counts, "zoning", "zoning_text", "zoning_collapsed", zoning_threshold)
    df = collapse_rare(df, counts, "material", "material", "material_collapsed", material_threshold)
    df = recode(df, "zoning_collapsed", recode_rules, "zoning", "land_type", keep_unlisted=False)
    df = recode(df, "material_collapsed", recode_rules, "material", "material_label",
                keep_unlisted=True)
    df = recode(df, "parking_type", recode_rules, "parking", "parking_label", keep_unlisted=False)
    df = with_floor_counts(df, counts)
    df = with_measures(df)
    total_price = parse_integer(F.col("total_price"))
    parking_price = parse_integer(F.col("parking_price"))
    whole_ping = F.col("parking_ping").try_cast("bigint")
    out = df.select(
        F.col("year").cast("int"),
        F.col("season").cast("int"),
        "city",
        "district",
        "land_type",
        "price_per_ping",
        "address",
        "serial_no",
        building_type_label(F.col("building_type")).alias("building_type"),
        capped_band(building_age(F.col("completed"), as_of_year), 10).alias("age_band"),
        F.col("material_label").alias("material"),
        yes_no_flag(F.col("has_management")).alias("has_management"),
        capped_band(F.col("floor_count"), 1).alias("floors"),
        capped_band(parse_integer(F.col("rooms")), 1).alias("rooms"),
        capped_band(parse_integer(F.col("halls")), 1).alias("halls"),
        capped_band(parse_integer(F.col("baths")), 1).alias("baths"),
        yes_no_flag(F.col("has_partition")).alias("has_partition"),
        "land_ping",
        "building_ping",
        total_price.alias("total_price"),
        "parking_ping",
        parking_price.alias("parking_price"),
        F.col("parking_label").alias("parking_type"),
        F.when(whole_ping != 0, parking_price.cast("double") / whole_ping.cast("double"))
        .alias("parking_price_per_ping"),
        "kind",
        "main_use",
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in CLEAN_SCHEMA.fields])


__all__ = ["CLEAN_COLUMNS", "DEFAULT_AS_OF_YEAR", "clean_transactions", "column_fallback",
           "with_measures"]
