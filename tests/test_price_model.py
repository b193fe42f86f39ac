"""The price model on made-up homes whose prices follow a rule."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from plotline.operators import price_model
from plotline.operators.price_model import estimate_latest_year, estimate_prices
from plotline.session import stored
from tests.test_deals_over_time import clean_rows


def homes(n: int) -> list[dict]:
    rng, rows = random.Random(2), []
    for i in range(n):
        city, kind, size = rng.choice(["台北市", "高雄市"]), rng.choice(["公寓", "華廈"]), rng.uniform(5, 80)
        price = 1e5 * (3 if city == "台北市" else 1) * (1.5 if kind == "公寓" else 1) * math.exp(rng.gauss(0, 0.1))
        rows.append({"year": 2015 + i % 5, "city": city, "building_type": kind, "building_ping": size, "price_per_ping": price, "serial_no": str(i)})
    return rows


def test_estimates_beat_city_medians_and_ignore_held_out_prices(spark, tmp_path):
    rows = homes(2000)
    odd = {"year": 2019, "building_ping": 9.0, "price_per_ping": 5e5}
    rows += [odd | {"city": "新市", "district": None, "building_type": "新型", "serial_no": "new"}, odd | {"building_ping": None}, odd | {"price_per_ping": 0.0}]
    clean = clean_rows(spark, rows)
    got = {r.serial_no: r for r in estimate_latest_year(clean, f"{tmp_path}/a").collect()}
    assert len(got) == 401 and all(r.estimate > 0 and r.year == 2019 for r in got.values())
    errors = {r.city: r for r in spark.read.parquet(f"{tmp_path}/a/errors").collect()}
    assert errors[None].n == 401 and errors[None].mean_error < 0.15  # a city's median alone is off by about 0.2
    dearer = clean.withColumn("price_per_ping", F.when(F.col("year") == 2019, F.col("price_per_ping") * 7).otherwise(F.col("price_per_ping")))
    again = {r.serial_no: r.estimate for r in estimate_latest_year(dearer, f"{tmp_path}/b").collect()}
    assert again == {k: pytest.approx(r.estimate) for k, r in got.items()}
    stored = estimate_prices(clean.where("serial_no = 'new'"), f"{tmp_path}/a/model").first()
    assert stored.estimate == pytest.approx(got["new"].estimate)
    assert estimate_latest_year(clean.where("year = 2019"), f"{tmp_path}/c").collect() == []


def test_labels_are_hashed_once_before_the_regression(spark, tmp_path, monkeypatch):
    kept = []
    monkeypatch.setattr(price_model, "stored", lambda df, name: kept.append(df.columns) or stored(df, name))
    price_model.fit_price_model(clean_rows(spark, homes(100)), str(tmp_path))
    assert kept == [["features", "rest"]]
