"""Streaming jobs over a source folder: each consumes the table as a stream
up to its end and returns what its sink holds afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import duckdb_sql as _sql
from strata.plans.silver import FACT_ORDERS_SQL
from strata.plans.upsert import silver_tables
from strata.schemas import ORDER_TABLES, SILVER_INPUT_COLUMNS
from strata.session import run_folder
from strata.sources.tables import read_bronze, read_tables, table_path
from strata.streaming import orders as so


def stream_orders_to_bronze_job(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_orders_to_bronze")
    stream = so.read_stream(spark, table_path(source_dir, "shop_orders"), "shop_orders")
    so.run_to_end(so.orders_to_bronze(stream, f"{folder}/bronze_orders"), f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/bronze_orders")


def stream_latest_order_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_latest_order_status")
    stream = so.read_stream(spark, table_path(source_dir, "shop_orders"), "shop_orders")
    current = silver_tables(spark, f"orders_{folder.rsplit('/', 1)[-1]}", folder).orders
    writer = stream.writeStream.foreachBatch(so.upsert_current_orders(current))
    so.run_to_end(writer, f"{folder}/checkpoint")
    return so.current_order_status(spark, current)


def stream_fact_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_fact_orders")
    static = {n: read_bronze(spark, source_dir, n, SILVER_INPUT_COLUMNS[n])
              for n in ORDER_TABLES if n != "order_items"}
    items = so.read_stream(spark, table_path(source_dir, "order_items"), "order_items") \
        .select(*SILVER_INPUT_COLUMNS["order_items"])
    writer = so.items_to_silver(items, static["shop_orders"], static["products"],
                                static["customers"], static["order_payments"],
                                f"{folder}/silver")
    so.run_to_end(writer, f"{folder}/checkpoint")
    return so.read_streamed_silver(spark, f"{folder}/silver")


def stream_revenue_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_revenue_by_state")
    so.order_states(*read_tables(spark, source_dir, "shop_orders", "customers")) \
        .write.mode("overwrite").parquet(f"{folder}/order_states")
    payments = so.read_stream(spark, table_path(source_dir, "order_payments"), "order_payments")
    agg = so.revenue_by_state_stream(payments, spark.read.parquet(f"{folder}/order_states"))
    writer = agg.writeStream.outputMode("complete").foreachBatch(
        so.overwrite_snapshot(f"{folder}/revenue"))
    so.run_to_end(writer, f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/revenue")


def stream_hourly_orders_watermarked_job(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_hourly_orders_watermarked")
    stream = so.read_stream(spark, table_path(source_dir, "shop_orders"), "shop_orders")
    writer = (so.hourly_orders(stream).writeStream.format("parquet")
              .option("path", f"{folder}/hourly").outputMode("append"))
    so.run_to_end(writer, f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/hourly")


# ---- the same results in DuckDB SQL, checked by the test suite ------------------

STREAM_ORDERS_TO_BRONZE_SQL = "SELECT DISTINCT * FROM (" + _sql.bronze_select("shop_orders") + ")"

STREAM_LATEST_ORDER_STATUS_SQL = ("WITH " + _sql.LATEST_ORDERS
                                  + "\nSELECT order_id, order_status, order_delivered_customer_date "
                                  "FROM latest")

STREAM_FACT_ORDERS_SQL = FACT_ORDERS_SQL

STREAM_REVENUE_BY_STATE_SQL = ("WITH " + _sql.LATEST_ORDERS + ",\n" + _sql.CUSTOMERS_DEDUP + ",\n"
                               + _sql.bronze_ctes("order_payments") + f"""
SELECT {_sql.state_code('c.customer_state')} AS state,
       {_sql.money_sum('p.payment_value')} AS paid_revenue, CAST(count(*) AS BIGINT) AS n_payments
FROM b_order_payments p JOIN latest l ON p.order_id = l.order_id
JOIN cust c ON l.customer_id = c.customer_id
GROUP BY ALL""")
