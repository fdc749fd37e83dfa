"""Predict how many days an order takes to arrive, from what is known at purchase.

The strongest sign is where the buyer lives. Average days are kept per zip
prefix, state and overall; a place with few orders leans on the wider area
around it. A linear regression combines that with the promised delivery date,
the way from the sellers and the items.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.geo import haversine_km
from strata.operators.dedup import customers_dedup
from strata.plans.geo import zip_prefix_centroids
from strata.plans.orders import delivered_orders
from strata.plans.sales import distinct_items
from strata.session import run_folder
from strata.sources.tables import read_tables

TEST_DAYS = 90
# Orders that a wider area counts for in the average of a place within it.
LEAN = 30
SIGNS = ["place_days", "promised_days", "no_promise", "distance", "no_distance", "n_items", "freight"]


def _micros_to_days(later: str, earlier: str) -> F.Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 86_400_000_000


def delivery_cases(orders: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame,
                   geolocation: DataFrame) -> DataFrame:
    """One row per delivered order: its times and days, and the signs known at purchase.

    Orders without items or with places that have no coordinates stay, with 0 and
    a mark in place of the distance.
    """
    points = zip_prefix_centroids(geolocation)
    buyer = (customers_dedup(customers)
             .select("customer_id", F.col("customer_zip_code_prefix").alias("zip"))
             .join(points.select(F.col("zip_code_prefix").alias("zip"), F.col("lat").alias("to_lat"),
                                 F.col("lng").alias("to_lng")), "zip", "left"))
    origin = (sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("zip_code_prefix"))
              .join(points, "zip_code_prefix").select("seller_id", "lat", "lng"))
    parcels = (distinct_items(items).join(origin, "seller_id", "left").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.avg("lat").alias("from_lat"),
        F.avg("lng").alias("from_lng"), F.sum(F.nanvl("freight_value", F.lit(0.0))).alias("freight")))
    way = haversine_km(F.col("from_lat"), F.col("from_lng"), F.col("to_lat"), F.col("to_lng"))
    promised = _micros_to_days("estimated", "purchased")
    none = F.lit(0.0)
    return (delivered_orders(orders, customers).join(buyer, "customer_id")
            .join(parcels, "order_id", "left")
            .select("order_id", "purchased", "delivered", _micros_to_days("delivered", "purchased")
                    .alias("days"), "zip", "state", F.coalesce(promised, none).alias("promised_days"),
                    promised.isNull().cast("double").alias("no_promise"),
                    F.coalesce(way, none).alias("distance"), way.isNull().cast("double").alias("no_distance"),
                    F.coalesce(F.col("n_items").cast("double"), none).alias("n_items"),
                    F.coalesce("freight", none).alias("freight")))


def place_totals(cases: DataFrame) -> DataFrame:
    """Orders and their days per zip prefix."""
    return cases.groupBy("state", "zip").agg(F.count(F.lit(1)).alias("zip_n"),
                                             F.sum("days").alias("zip_sum"))


def with_place_days(cases: DataFrame, places: DataFrame, own: bool) -> DataFrame:
    """Add ``place_days``, the average days to the buyer's zip prefix, which leans on
    that of the state and of all places. With ``own``, ``cases`` are those that the
    averages come from, and each is left out of its own."""
    states = places.groupBy("state").agg(F.sum("zip_n").alias("state_n"),
                                         F.sum("zip_sum").alias("state_sum"))
    overall = places.agg(F.sum("zip_n").alias("all_n"), F.sum("zip_sum").alias("all_sum")).first()
    mean = F.lit((overall.all_sum or 0.0) / (overall.all_n or 1))
    out = (cases.alias("c").join(places.alias("p"), F.col("c.state").eqNullSafe(F.col("p.state"))
                                 & F.col("c.zip").eqNullSafe(F.col("p.zip")), "left")
           .join(states.alias("s"), F.col("c.state").eqNullSafe(F.col("s.state")), "left"))
    self_n, self_days = (F.lit(1), F.col("days")) if own else (F.lit(0), F.lit(0.0))
    for level in ("state", "zip"):
        known = F.col(f"{level}_n").isNotNull()
        mean = F.when(known, (F.col(f"{level}_sum") - self_days + LEAN * mean)
                      / (F.col(f"{level}_n") - self_n + LEAN)).otherwise(mean)
    return out.select("c.*", mean.alias("place_days"))


def train_delivery_model(cases: DataFrame, path: str) -> None:
    """Learn from delivered orders and store the averages and the regression under ``path``."""
    place_totals(cases).write.mode("overwrite").parquet(f"{path}/places")
    places = cases.sparkSession.read.parquet(f"{path}/places")
    signs = VectorAssembler(inputCols=SIGNS, outputCol="signs")
    regression = LinearRegression(featuresCol="signs", labelCol="days", predictionCol="predicted_days",
                                  regParam=0.01, solver="normal")
    regression.fit(signs.transform(with_place_days(cases, places, own=True))) \
        .write().overwrite().save(f"{path}/regression")


def predict_delivery_days(cases: DataFrame, path: str) -> DataFrame:
    """``cases`` with ``predicted_days`` of the model stored under ``path``."""
    places = cases.sparkSession.read.parquet(f"{path}/places")
    signs = VectorAssembler(inputCols=SIGNS, outputCol="signs")
    return LinearRegressionModel.load(f"{path}/regression").transform(
        signs.transform(with_place_days(cases, places, own=False)))


def forecast_recent_orders(cases: DataFrame, path: str, test_days: int = TEST_DAYS) -> DataFrame:
    """Learn from orders delivered before a cutoff, ``test_days`` before the latest
    purchase, and predict the days of those bought from then on. Without any order
    to learn from, every prediction is 0."""
    cutoff = F.lit(cases.agg(F.max("purchased")).first()[0]) - F.make_dt_interval(F.lit(test_days))
    known = cases.where(F.col("delivered") < cutoff)
    later = cases.where(F.col("purchased") >= cutoff)
    if known.isEmpty():
        return later.select("order_id", "days", F.lit(0.0).alias("predicted_days"))
    train_delivery_model(known, path)
    return predict_delivery_days(later, path).select("order_id", "days", "predicted_days")


def delivery_days_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = run_folder(spark, "delivery_days_model")
    delivery_cases(*read_tables(spark, source_dir, "shop_orders", "customers", "order_items", "sellers",
                                "geolocation")).write.parquet(f"{folder}/cases")
    return forecast_recent_orders(spark.read.parquet(f"{folder}/cases"), f"{folder}/model")
