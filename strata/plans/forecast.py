"""Forecast how many orders each customer state places per day.

A state's level is the mean of its past days, where recent days weigh more, so it
follows growth without following noise. How busy each day of the week is comes
from all states together, as a small state has too few orders to tell.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.timestamps import utc_date
from strata.plans.orders import buyer_orders
from strata.session import run_folder
from strata.sources.tables import read_tables

FORECAST_DAYS = 28
# After so many days, an order counts half.
HALF_LIFE_DAYS = 28
# Orders per day of the week that speak for an even week.
EVEN_ORDERS = 200


def orders_per_day(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Current orders per customer state and UTC purchase day, days without any left out."""
    return (buyer_orders(orders, customers).where(F.col("purchased").isNotNull())
            .groupBy("state", utc_date(F.col("purchased")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_orders")))


def train_daily_orders(daily: DataFrame, until: dt.date, path: str) -> None:
    """Learn from the days before ``until`` and store under ``path`` how many orders
    each state is expected to place on each day of the week (0 is Monday)."""
    age = F.datediff(F.lit(until), "day")
    known = daily.where(age > 0).select(
        "state", "day", F.weekday("day").alias("weekday"), age.alias("age"),
        (F.col("n_orders") * F.pow(F.lit(0.5), age / HALF_LIFE_DAYS)).alias("weighted"))
    days = known.agg(F.max("age")).first()[0] or 0
    weights = [0.5 ** (age / HALF_LIFE_DAYS) for age in range(1, days + 1)]
    levels = known.groupBy("state").agg((F.sum("weighted") / F.lit(sum(weights) or 1.0)).alias("level"))
    # Days of each kind weigh differently too, so orders are compared with their own days.
    weight_of = [sum(w for age, w in enumerate(weights, 1)
                     if (until - dt.timedelta(days=age)).weekday() == weekday) for weekday in range(7)]
    even = daily.sparkSession.createDataFrame(
        [(weekday, 7 * weight / (sum(weights) or 1.0)) for weekday, weight in enumerate(weight_of)],
        "weekday int, days double")
    overall = F.lit((known.agg(F.sum("weighted")).first()[0] or 0.0) / 7)
    week = even.join(known.groupBy("weekday").agg(F.sum("weighted").alias("seen")), "weekday", "left").select(
        "weekday", ((F.coalesce("seen", F.lit(0.0)) + EVEN_ORDERS)
                    / (overall * F.col("days") + EVEN_ORDERS)).alias("busy"))
    levels.join(F.broadcast(week)).select("state", "weekday", (F.col("level") * F.col("busy")).alias("expected")) \
        .write.mode("overwrite").parquet(path)


def predict_daily_orders(days: DataFrame, path: str) -> DataFrame:
    """``days`` (``state``, ``day``) with ``predicted_orders`` of the model stored under
    ``path``; 0 for a state that it has never seen."""
    model = days.sparkSession.read.parquet(path).alias("m")
    same = F.col("d.state").eqNullSafe(F.col("m.state")) & (F.weekday("d.day") == F.col("m.weekday"))
    return days.alias("d").join(model, same, "left").select(
        "d.*", F.coalesce("m.expected", F.lit(0.0)).alias("predicted_orders"))


def daily_orders_forecast(daily: DataFrame, path: str) -> DataFrame:
    """Orders per state for the four weeks after the data ends, and for the last four
    weeks of the data as a check.

    The checked days are forecast only from orders before them. Both models are
    stored under ``path``. ``n_orders`` is NULL for days still to come.
    """
    last = daily.agg(F.max("day")).first()[0]
    states = daily.select("state").distinct()
    if last is None:
        return states.select("state", F.lit(None).cast("date").alias("day"), F.lit(0).cast("long").alias("n_orders"),
                             F.lit(0.0).alias("predicted_orders"))
    forecasts = []
    for name, first in (("checked", last - dt.timedelta(days=FORECAST_DAYS - 1)),
                        ("coming", last + dt.timedelta(days=1))):
        train_daily_orders(daily, first, f"{path}/{name}")
        until = first + dt.timedelta(days=FORECAST_DAYS - 1)
        days = states.select("state", F.explode(F.sequence(F.lit(first), F.lit(until))).alias("day"))
        forecasts.append(predict_daily_orders(days, f"{path}/{name}"))
    same = F.col("f.state").eqNullSafe(F.col("n.state")) & (F.col("f.day") == F.col("n.day"))
    seen = F.when(F.col("f.day") <= F.lit(last), F.coalesce("n.n_orders", F.lit(0)))
    return forecasts[0].unionByName(forecasts[1]).alias("f").join(daily.alias("n"), same, "left").select(
        "f.state", "f.day", seen.alias("n_orders"), "f.predicted_orders")


def daily_orders_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = run_folder(spark, "daily_orders_forecast")
    orders_per_day(*read_tables(spark, source_dir, "shop_orders", "customers")).write.parquet(f"{folder}/daily")
    return daily_orders_forecast(spark.read.parquet(f"{folder}/daily"), f"{folder}/model")
