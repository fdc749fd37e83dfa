"""Cheap full-scale estimates: distinct buyers, order value quantiles, top products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import state_code
from strata.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from strata.plans.sales import distinct_items
from strata.plans.silver import fact_orders_frame
from strata.sources.tables import read_source


def approx_distinct_buyers_by_state(customers: DataFrame) -> DataFrame:
    return customers.groupBy(state_code("customer_state").alias("state")).agg(
        approx_distinct("customer_unique_id").alias("approx_buyers"))


def approx_order_value_quantiles_by_state(fact: DataFrame) -> DataFrame:
    triples = (fact.select("order_id", "customer_state", "payment_value")
               .where(F.col("payment_value").isNotNull()).distinct())
    agg = triples.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n_orders"),
        approx_quantiles("payment_value", [0.5, 0.9, 0.99]).alias("_q"))
    return agg.select("customer_state", "n_orders", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_top_products(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    sold = distinct_items(items).where(F.col("product_id").isNotNull()).select("product_id")
    return heavy_hitters(sold, "product_id", min_share)


def approx_distinct_buyers_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_buyers_by_state(read_source(spark, source_dir, "customers"))


def approx_order_value_quantiles_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_order_value_quantiles_by_state(fact_orders_frame(spark, source_dir))


def approx_top_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_top_products(read_source(spark, source_dir, "order_items"))
