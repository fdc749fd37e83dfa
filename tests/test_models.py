"""Learned jobs: held-out sentiment accuracy and buyer segments."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from strata.plans.delivery_model import (delivery_cases, forecast_recent_orders,
                                         predict_delivery_days)
from strata.plans.orders import customer_rfm
from strata.plans.segments import customer_segments
from strata.sources.tables import read_bronze, read_source, read_tables
from tests.conftest import data_root


def test_segments_cover_every_buyer(spark, sf_dir):
    rfm = customer_rfm(read_source(spark, sf_dir, "shop_orders"),
                       read_source(spark, sf_dir, "customers"),
                       read_bronze(spark, sf_dir, "order_payments"))
    seg = customer_segments(rfm, k=4)
    assert seg.count() == rfm.count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} == {0, 1, 2, 3}


def test_segments_tell_kinds_of_buyers_apart(spark):
    """Made-up buyers of three kinds: recent and frequent, long gone, and big spenders."""
    kinds = [(5, 20, 500.0), (900, 1, 40.0), (300, 2, 90_000.0)]
    rfm = spark.createDataFrame(
        [(f"{kind}-{i}", days + i % 7, orders, spent + i) for kind, (days, orders, spent) in enumerate(kinds)
         for i in range(40)], "customer_unique_id string, recency_days int, frequency long, monetary double")
    found = {r.customer_unique_id: r.segment for r in customer_segments(rfm, k=3).collect()}
    segments = [{s for name, s in found.items() if name.startswith(f"{kind}-")} for kind in range(3)]
    assert all(len(s) == 1 for s in segments) and len(set.union(*segments)) == 3


def test_segments_work_out_each_buyer_once(spark):
    """Buyers come out of joins and sums over all orders, so repeating that is costly."""
    worked_out = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def spent(number):
        worked_out.add(1)
        return float(number)

    rfm = spark.range(60).select(
        F.col("id").cast("string").alias("customer_unique_id"), (F.col("id") % 9).cast("int").alias("recency_days"),
        (F.col("id") % 4).alias("frequency"), spent("id").alias("monetary"))
    assert len(customer_segments(rfm, k=3).collect()) == 60 and worked_out.value == 60


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_delivery_days_beat_the_mean_of_the_zip_prefix(spark, folder, workdir):
    tables = read_tables(spark, os.path.join(data_root(), folder), "shop_orders", "customers",
                         "order_items", "sellers", "geolocation")
    cases = delivery_cases(*tables).cache()
    cutoff = cases.agg(F.max("purchased") - F.make_dt_interval(F.lit(90))).first()[0]
    known = cases.where(F.col("delivered") < cutoff)
    usual = known.agg(F.avg("days")).first()[0]
    by_zip = {r.zip: r.mean for r in known.groupBy("zip").agg(
        F.avg("days").alias("mean"), F.count("*").alias("n")).where("n >= 30").collect()}
    later = {r.order_id: r for r in cases.where(F.col("purchased") >= cutoff).collect()}
    found = forecast_recent_orders(cases, f"{workdir}/model").collect()
    assert {r.order_id for r in found} == set(later) and len(found) == len(later) > 0
    plain = sum((r.days - by_zip.get(r.zip, usual)) ** 2 for r in later.values())
    assert sum((r.days - r.predicted_days) ** 2 for r in found) <= 1.02 * plain
    # A stored model predicts for places and orders it has never seen.
    unseen = cases.limit(5).withColumn("zip", F.lit(None).cast("string")).withColumn("state", F.lit("??"))
    assert all(0 < r.predicted_days < 100 for r in predict_delivery_days(unseen, f"{workdir}/model").collect())


def test_delivery_days_without_any_earlier_order(spark, workdir):
    cases = spark.createDataFrame([("o1", "2020-01-01", "2020-01-05", 4.0)],
                                  "order_id string, purchased string, delivered string, days double") \
        .withColumns({c: F.col(c).cast("timestamp") for c in ("purchased", "delivered")})
    assert [tuple(r) for r in forecast_recent_orders(cases, f"{workdir}/model").collect()] == [("o1", 4.0, 0.0)]
