"""A model of a home's price per ping, fitted on the cluster, stored, and loaded again to estimate.

The model starts from a typical price, the median of the home's district, city or the whole country,
whichever has enough deals. A robust linear regression on the logarithm then adds what building, size,
age and time change about it. Labels are hashed, so homes with missing labels or labels that training
never saw get an estimate like all others.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotline.operators.joins import join_null_safe
from plotline.session import stored

LABELS = ["city", "place", "building_type", "land_type", "material", "main_use", "parking_type", "has_management", "has_partition",
          "floors", "rooms", "halls", "baths", "age_band"]
NUMBERS = ["size", "land", "when"]
BUCKETS = 1 << 12
# Deals that a district needs for a typical price of its own.
LEAST_DEALS = 20
# Accuracy of the medians: the rank is off by one in this many.
ACCURACY = 10_000
# Estimates stay within e^30 times the typical price, so they are finite and above zero.
MOST = 30.0


def priced_homes(clean: DataFrame) -> DataFrame:
    """Clean deals with a price per ping and a building area."""
    return clean.where((F.col("price_per_ping") > 0) & (F.col("building_ping") > 0))


def typical_prices(homes: DataFrame) -> DataFrame:
    """Median price by city and district, by city (no district) and over all (no city)."""
    log = F.ln("price_per_ping")
    levels = [homes.groupBy("city", "district"), homes.groupBy("city"), homes.groupBy()]
    medians = [g.agg(F.percentile_approx(log, 0.5, ACCURACY).alias("typical"), F.count(F.lit(1)).alias("n")) for g in levels]
    by_district = medians[0].where((F.col("n") >= LEAST_DEALS) & F.col("district").isNotNull())
    return by_district.select("city", "district", "typical").union(
        medians[1].select("city", F.lit(None), "typical")).union(medians[2].select(F.lit(None), F.lit(None), "typical"))


def _with_typical(homes: DataFrame, prices: DataFrame) -> DataFrame:
    """`homes` with `typical`, the logarithm of the closest typical price, and the features of the regression."""
    overall = prices.where("city is null and district is null").agg(F.min("typical").alias("typical")).first()["typical"]
    by_city = prices.where("city is not null and district is null").select("city", F.col("typical").alias("of_city"))
    by_district = prices.where("district is not null").select("city", "district", F.col("typical").alias("of_district"))
    homes = homes.join(F.broadcast(by_city), "city", "left")
    return join_null_safe(homes, by_district, ["city", "district"], "left").withColumns({
        "typical": F.coalesce("of_district", "of_city", F.lit(overall)),
        "place": F.concat_ws("|", "city", "district"),
        "size": F.ln("building_ping"), "land": F.ln(F.greatest(F.coalesce("land_ping", F.lit(0.0)), F.lit(0.0)) + 1),
        "when": F.col("year") - 2012 + F.col("season") / 4,
    }).drop("of_city", "of_district")


def fit_price_model(homes: DataFrame, path: str) -> None:
    """Fit the model to `homes` and store it under `path`, in place of an earlier one."""
    typical_prices(homes).write.mode("overwrite").parquet(f"{path}/typical")
    rows = _with_typical(homes, homes.sparkSession.read.parquet(f"{path}/typical"))
    hasher = FeatureHasher(inputCols=LABELS + NUMBERS, outputCol="features", numFeatures=BUCKETS,
                           categoricalCols=["floors", "rooms", "halls", "baths", "age_band"])
    # the regression reads its rows several times, so labels are hashed and stored beforehand
    hashed = hasher.transform(rows.withColumn("rest", F.ln("price_per_ping") - F.col("typical")))
    hashed = stored(hashed.select("features", "rest"), "model-rows")
    # the Huber loss keeps mistyped prices from bending the model
    regression = LinearRegression(featuresCol="features", labelCol="rest", loss="huber", regParam=0.01, maxIter=60)
    PipelineModel([hasher, regression.fit(hashed)]).write().overwrite().save(f"{path}/regression")


def estimate_prices(homes: DataFrame, path: str) -> DataFrame:
    """`homes` with `estimate`, the stored model's price per ping: above zero and never null."""
    spark = homes.sparkSession
    model = PipelineModel.load(f"{path}/regression")
    rows = _with_typical(homes, spark.read.parquet(f"{path}/typical"))
    change = F.greatest(F.least(F.col("prediction"), F.lit(MOST)), F.lit(-MOST))
    return model.transform(rows).withColumn("estimate", F.exp(F.col("typical") + change)).select(*homes.columns, "estimate")


def price_errors(estimates: DataFrame) -> DataFrame:
    """Number of estimates by city, and the mean and median of |ln(estimate / price)|; a null city has all."""
    error = F.abs(F.ln(F.col("estimate") / F.col("price_per_ping")))
    measures = [F.count(F.lit(1)).alias("n"), F.avg(error).alias("mean_error"), F.percentile_approx(error, 0.5, ACCURACY).alias("median_error")]
    return estimates.groupBy("city").agg(*measures).where("city is not null").unionByName(
        estimates.agg(*measures).withColumn("city", F.lit(None).cast("string")))


def estimate_latest_year(clean: DataFrame, path: str) -> DataFrame:
    """Estimates for the homes of the latest year by a model of all earlier years.

    The model is stored under `{path}/model` and its errors under `{path}/errors`. Without earlier years
    there is nothing to learn from, and the result is empty.
    """
    homes = stored(priced_homes(clean), "priced-homes")
    first, latest = homes.agg(F.min("year"), F.max("year")).first()
    columns = ["year", "season", "city", "district", "serial_no", "price_per_ping"]
    if first == latest:
        return homes.select(*columns, F.lit(0.0).alias("estimate")).limit(0)
    fit_price_model(homes.where(F.col("year") < latest), f"{path}/model")
    estimates = estimate_prices(homes.where(F.col("year") == latest), f"{path}/model").select(*columns, "estimate")
    price_errors(estimates).write.mode("overwrite").parquet(f"{path}/errors")
    return estimates
