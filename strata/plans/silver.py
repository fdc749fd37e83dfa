"""Silver: the item-grain ``fact_orders`` table and the joins that build it.

Join plan. The order-grain inputs (orders with their customer, the
per-order payment totals) and the items all meet on ``order_id``, so one
hash partitioning by ``order_id`` serves all three joins. Items pick up their
product category first, while their rows are still narrow: a hot product only
costs a skewed partition of a four-column table there, which adaptive
execution splits (or avoids entirely by broadcasting the products table when
its measured size is under the broadcast threshold). Orders meet customers on
``customer_id`` at order grain, before any row multiplication. Payments are
summed before the join (map-side partial aggregation), which is what the
gold measure is defined on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.missing import normalize_missing
from strata.functions.money import money_sum
from strata.plans import duckdb_sql as _sql
from strata.functions.timestamps import parse_timestamp
from strata.schemas import FACT_ORDERS_COLUMNS, ORDER_TABLES, SILVER_INPUT_COLUMNS
from strata.session import run_folder
from strata.sources.tables import read_bronze, read_sources


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Sum payment values per order, naming the sum after the input column.

    Every payment row counts (repeats included); the total is NULL when all of
    an order's values are NULL. Summed exactly in cents.
    """
    return payments.groupBy("order_id").agg(money_sum("payment_value").alias("payment_value"))


def build_fact_orders(orders: DataFrame, items: DataFrame, products: DataFrame,
                      customers: DataFrame, payments: DataFrame) -> DataFrame:
    """The silver fact table: one row per order x item x product x customer.

    Inner equi-joins by exact key: NULL keys and orders lacking any partner
    drop out, repeated rows multiply. The order's payment total repeats on each
    of its item rows. ``order_date`` is the parsed purchase time (NULL when
    unparsable; the row stays).
    """
    o = orders.select("order_id", "customer_id", "order_purchase_timestamp")
    i = items.select("order_id", "product_id", "price")
    p = products.select("product_id", "product_category_name")
    c = customers.select("customer_id", "customer_city", "customer_state")
    totals = payments_per_order(payments.select("order_id", "payment_value"))

    items_with_category = i.join(p, "product_id")
    orders_with_customer = o.join(c, "customer_id")
    fact = orders_with_customer.join(items_with_category, "order_id").join(totals, "order_id")
    return fact.select(
        "order_id", "customer_id", "product_id", "price", "product_category_name",
        "customer_city", "customer_state", "payment_value",
        parse_timestamp("order_purchase_timestamp").alias("order_date"),
    )


def join_raw_payments(orders: DataFrame, items: DataFrame, products: DataFrame,
                      customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Exploration join against unaggregated payments.

    One row per item and payment pair of each order (2 items and 3 payments
    give 6 rows); no parsing, values as stored.
    """
    o = orders.select("order_id", "customer_id", "order_purchase_timestamp")
    i = items.select("order_id", "product_id", "price")
    p = products.select("product_id", "product_category_name")
    c = customers.select("customer_id", "customer_city", "customer_state")
    pay = payments.select("order_id", "payment_value")
    joined = (o.join(c, "customer_id")
              .join(i.join(p, "product_id"), "order_id")
              .join(pay, "order_id"))
    return joined.select(
        "order_id", "customer_id", "order_purchase_timestamp", "product_id", "price",
        "product_category_name", "customer_city", "customer_state", "payment_value")


def add_english_category(fact: DataFrame, category_names: DataFrame) -> DataFrame:
    """Left-join the English category name; rows without a translation keep NULL.

    The lookup is reduced to one name per category first, so no fact row can
    be multiplied even if the lookup repeats a key.
    """
    lookup = category_names.groupBy("product_category_name").agg(
        F.min("product_category_name_english").alias("product_category_name_english"))
    return fact.join(lookup, "product_category_name", "left").select(
        *FACT_ORDERS_COLUMNS, "product_category_name_english")


def bronze_order_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The five order tables as bronze holds them, narrowed to what silver reads."""
    sources = read_sources(spark, source_dir, ORDER_TABLES)
    return {name: normalize_missing(df.select(*SILVER_INPUT_COLUMNS[name]))
            for name, df in sources.items()}


def fact_orders_from_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return build_fact_orders(tables["shop_orders"], tables["order_items"], tables["products"],
                             tables["customers"], tables["order_payments"])


def fact_orders_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """fact_orders computed lazily from the source folder (no write)."""
    return fact_orders_from_tables(bronze_order_tables(spark, source_dir))


def write_silver(fact: DataFrame, path: str) -> None:
    """Replace the silver dataset: unpartitioned Parquet."""
    fact.write.mode("overwrite").parquet(path)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def fact_orders_job(spark: SparkSession, source_dir: str,
                    silver_path: str | None = None) -> DataFrame:
    """Build silver fact_orders from the sources, store it, return it read back."""
    path = silver_path or f"{run_folder(spark, 'fact_orders')}/fact_orders"
    write_silver(fact_orders_frame(spark, source_dir), path)
    return read_silver(spark, path)


def payments_per_order_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments_per_order(read_bronze(spark, source_dir, "order_payments"))


def join_raw_payments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = {name: read_bronze(spark, source_dir, name) for name in ORDER_TABLES}
    return join_raw_payments(t["shop_orders"], t["order_items"], t["products"],
                             t["customers"], t["order_payments"])


def fact_orders_english_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = fact_orders_frame(spark, source_dir)
    lookup = read_bronze(spark, source_dir, "category_names")
    return add_english_category(fact, lookup)


# ---- the same results in DuckDB SQL, checked by the test suite ------------------

FACT_ORDERS_SQL = _sql.FACT_ORDERS_CTES + "\nSELECT * FROM fact"

PAYMENTS_PER_ORDER_SQL = (
    "WITH " + _sql.bronze_ctes("order_payments") + ",\n" + _sql.PAYMENT_TOTALS
    + "\nSELECT order_id, payment_value FROM pay_totals")

JOIN_RAW_PAYMENTS_SQL = "WITH " + _sql.bronze_ctes(
    "shop_orders", "order_items", "order_payments", "customers", "products") + """
SELECT o.order_id, o.customer_id, o.order_purchase_timestamp, i.product_id, i.price,
       p.product_category_name, c.customer_city, c.customer_state, y.payment_value
FROM b_shop_orders o JOIN b_customers c ON o.customer_id = c.customer_id
JOIN b_order_items i ON o.order_id = i.order_id
JOIN b_products p ON i.product_id = p.product_id
JOIN b_order_payments y ON o.order_id = y.order_id"""

FACT_ORDERS_ENGLISH_CATEGORY_SQL = _sql.FACT_ORDERS_CTES + """,
lookup AS (SELECT product_category_name, min(product_category_name_english)
             AS product_category_name_english
           FROM (""" + _sql.bronze_select("category_names") + """) GROUP BY product_category_name)
SELECT f.*, l.product_category_name_english
FROM fact f LEFT JOIN lookup l ON f.product_category_name = l.product_category_name"""
