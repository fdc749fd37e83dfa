"""Sales analytics over items, payments and the silver fact rows.

Money is summed exactly in cents (:mod:`strata.functions.money`). The
exports guarantee that rows equal on a key are exact copies (items on
``order_id, order_item_id``; payments on ``order_id, payment_sequential``),
so "distinct rows" is a dedup on that key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.money import minor_units, money_avg, money_sum
from strata.functions.text import category_key, normal_form, state_code
from strata.functions.timestamps import utc_date, utc_month
from strata.operators.dedup import (customers_dedup, distinct_rows, latest_order_records,
                                    products_dedup)
from strata.operators.ranking import top_k_with_ties
from strata.plans import duckdb_sql as _sql
from strata.plans.silver import fact_orders_frame
from strata.sources.tables import read_bronze, read_source, read_tables

ITEM_KEY = ["order_id", "order_item_id"]
PAYMENT_KEY = ["order_id", "payment_sequential"]


def distinct_items(items: DataFrame) -> DataFrame:
    return distinct_rows(items, ITEM_KEY)


def distinct_payments(payments: DataFrame) -> DataFrame:
    return distinct_rows(payments, PAYMENT_KEY)


# ---- over the silver fact rows -------------------------------------------------

def revenue_by_state_city(fact: DataFrame) -> DataFrame:
    """Orders and item revenue per state and unified city spelling."""
    return fact.groupBy(state_code("customer_state").alias("state"),
                        normal_form("customer_city").alias("city")).agg(
        F.count_distinct("order_id").alias("n_orders"),
        money_sum("price").alias("item_revenue"))


def monthly_revenue_by_state(fact: DataFrame) -> DataFrame:
    """Monthly orders, item revenue and once-per-order paid revenue per state.

    Rows are first reduced to one per (state, month, order, order total) with
    the order's item cents; the order total is a function of the order, so
    each reduced row is one order of the group and its total counts once.
    """
    per_order = (fact.where(F.col("order_date").isNotNull())
                 .groupBy("customer_state", utc_month(F.col("order_date")).alias("month"),
                          "order_id", "payment_value")
                 .agg(F.sum(minor_units("price")).alias("_item_cents")))
    return per_order.groupBy("customer_state", "month").agg(
        F.count_distinct("order_id").alias("n_orders"),
        (F.sum("_item_cents") / 100).cast("double").alias("item_revenue"),
        money_sum("payment_value").alias("paid_revenue"))


def running_revenue_by_state(fact: DataFrame) -> DataFrame:
    """Daily item revenue per state with its running total since the first day.

    The window runs over one row per (state, day), so a state's partition
    holds at most one row per calendar day whatever the data volume.
    """
    daily = (fact.where(F.col("order_date").isNotNull())
             .groupBy("customer_state", utc_date(F.col("order_date")).alias("day"))
             .agg(F.coalesce(F.sum(minor_units("price")), F.lit(0)).alias("_cents")))
    running = Window.partitionBy("customer_state").orderBy("day") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "customer_state", "day",
        (F.col("_cents") / 100).cast("double").alias("day_revenue"),
        (F.sum("_cents").over(running) / 100).cast("double").alias("running_revenue"))


def category_revenue_share_by_state(fact: DataFrame) -> DataFrame:
    """Each category's share of item revenue within its state (NULL when the
    state's total is 0). The state total is a window over the aggregated
    (state, category) rows, one row per category."""
    per_cat = fact.groupBy("customer_state", "product_category_name").agg(
        F.coalesce(F.sum(minor_units("price")), F.lit(0)).alias("_cents"))
    state_total = F.sum("_cents").over(Window.partitionBy("customer_state"))
    return per_cat.select(
        "customer_state", "product_category_name",
        (F.col("_cents") / 100).cast("double").alias("revenue"),
        F.when(state_total != 0, F.try_divide(F.col("_cents"), state_total)).alias("share"))


def revenue_rollup_state_category(fact: DataFrame) -> DataFrame:
    """Item revenue at (state, category), state and grand-total level in one pass."""
    rolled = fact.rollup("customer_state", "product_category_name").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("n_rows"),
        money_sum("price").alias("item_revenue"))
    level = (F.when(F.col("_gid") == 0, "state_category")
             .when(F.col("_gid") == 1, "state").otherwise("total"))
    return rolled.select(level.alias("level"), "customer_state", "product_category_name",
                         F.col("n_rows").cast("bigint"), "item_revenue")


def average_order_value_by_state(fact: DataFrame) -> DataFrame:
    triples = fact.select("order_id", "customer_state", "payment_value").distinct()
    return triples.groupBy("customer_state").agg(
        F.count_distinct("order_id").alias("n_orders"),
        money_avg("payment_value").alias("avg_order_value"))


def revenue_by_english_category(fact: DataFrame, category_names: DataFrame) -> DataFrame:
    """Item rows, orders and item revenue per English category name.

    Categories without a translation (or without a category) form the NULL
    group. The lookup is reduced to one name per category, so no fact row is
    counted twice.
    """
    lookup = category_names.groupBy("product_category_name").agg(
        F.min("product_category_name_english").alias("category_english"))
    joined = fact.select("order_id", "product_category_name", "price").join(
        lookup, "product_category_name", "left")
    return joined.groupBy("category_english").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_distinct("order_id").alias("n_orders"),
        money_sum("price").alias("item_revenue"))


# ---- over items, products and sellers ------------------------------------------

def _per_key(items: DataFrame, key: str) -> DataFrame:
    """Items and cents per key, so that a join afterwards moves one row per key
    and a key with a tenth of all items is summed where its rows are."""
    return distinct_items(items).groupBy(key).agg(
        F.count(F.lit(1)).alias("_items"), F.sum(minor_units("price")).alias("_cents"))


def _money(cents: Column) -> Column:
    return (cents / F.lit(100)).cast("double")


def revenue_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Item count and revenue per normalized category.

    An item whose product has k distinct product rows counts k times, once
    under each row's category.
    """
    rows = (products.distinct().groupBy("product_id", "product_category_name")
            .agg(F.count(F.lit(1)).alias("_rows")))
    joined = _per_key(items, "product_id").join(rows, "product_id")
    return joined.groupBy(category_key("product_category_name").alias("category")).agg(
        F.sum(F.col("_items") * F.col("_rows")).alias("n_items"),
        _money(F.sum(F.col("_cents") * F.col("_rows"))).alias("item_revenue"))


def seller_revenue_ranking(items: DataFrame, sellers: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` sellers by item revenue within each seller state, ties sharing a rank."""
    per_seller = (_per_key(items, "seller_id")
                  .join(sellers.select("seller_id", "seller_state"), "seller_id")
                  .groupBy("seller_state", "seller_id")
                  .agg(F.coalesce(_money(F.sum("_cents")), F.lit(0.0)).alias("revenue"),
                       F.sum("_items").alias("n_items")))
    ranked = top_k_with_ties(per_seller, ["seller_state"], "revenue", k)
    return ranked.select("seller_state", "seller_id", "revenue", "n_items", "rank")


def top_products_per_category(items: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products of each category by items sold, ties sharing a rank."""
    per_product = (_per_key(items, "product_id")
                   .join(products_dedup(products).select("product_id", "product_category_name"),
                         "product_id")
                   .select(category_key("product_category_name").alias("category"), "product_id",
                           F.col("_items").alias("n_items"), _money(F.col("_cents")).alias("revenue")))
    ranked = top_k_with_ties(per_product, ["category"], "n_items", k)
    return ranked.select("category", "product_id", "n_items", "revenue", "rank")


def freight_share_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Share of what buyers pay per category that goes to freight."""
    priced = distinct_items(items).where(
        F.col("price").isNotNull() & ~F.isnan("price")
        & F.col("freight_value").isNotNull() & ~F.isnan("freight_value"))
    per_product = priced.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_items"), F.sum(minor_units("freight_value")).alias("_freight"),
        F.sum(minor_units("price")).alias("_price"))
    joined = per_product.join(
        products_dedup(products).select("product_id", "product_category_name"), "product_id")
    agg = joined.groupBy(category_key("product_category_name").alias("category")).agg(
        F.sum("_items").alias("n_items"), F.sum("_freight").alias("_freight"),
        F.sum("_price").alias("_price"))
    total = F.col("_freight") + F.col("_price")
    return agg.select(
        "category", "n_items",
        (F.col("_freight") / 100).cast("double").alias("freight_total"),
        (F.col("_price") / 100).cast("double").alias("price_total"),
        F.when(total != 0, F.try_divide(F.col("_freight"), total)).alias("freight_share"))


def seller_customer_state_flows(items: DataFrame, orders: DataFrame, customers: DataFrame,
                                sellers: DataFrame) -> DataFrame:
    """Items and orders from each seller state to each customer state."""
    order_customer = latest_order_records(orders).select("order_id", "customer_id")
    customer_state = customers_dedup(customers).select("customer_id", "customer_state")
    joined = (distinct_items(items).select("order_id", "seller_id")
              .join(order_customer, "order_id")
              .join(customer_state, "customer_id")
              .join(sellers.select("seller_id", "seller_state"), "seller_id"))
    return joined.groupBy(state_code("seller_state").alias("seller_state"),
                          state_code("customer_state").alias("customer_state")).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_distinct("order_id").alias("n_orders"))


def items_per_order_histogram(items: DataFrame) -> DataFrame:
    """How many orders have 1, 2, 3, ... distinct item sequence numbers."""
    per_order = (items.select("order_id", "order_item_id").distinct()
                 .groupBy("order_id").agg(F.count(F.lit(1)).alias("n_items")))
    return per_order.groupBy(F.col("n_items").cast("bigint").alias("n_items")).agg(
        F.count(F.lit(1)).alias("n_orders"))


# ---- over payments ------------------------------------------------------------

def payment_type_mix(payments: DataFrame) -> DataFrame:
    """Count and value of payments per type, with each type's share of all value.

    The grand total is a scalar subquery, evaluated once and broadcast.
    """
    p = distinct_payments(payments)
    per_type = p.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.count_distinct("order_id").alias("n_orders"),
        F.sum(minor_units("payment_value")).alias("_cents"))
    grand = p.agg(F.sum(minor_units("payment_value"))).scalar()
    return per_type.select(
        "payment_type", "n_payments", "n_orders",
        (F.col("_cents") / 100).cast("double").alias("total_value"),
        F.try_divide(F.col("_cents"), grand).alias("value_share"))


def installments_by_payment_type(payments: DataFrame) -> DataFrame:
    return distinct_payments(payments).groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("n_payments"),
        money_avg("payment_value").alias("avg_value"))


def payment_price_reconciliation(items: DataFrame, payments: DataFrame,
                                 tolerance: float = 0.005) -> DataFrame:
    """Orders whose payments do not add up to items' price plus freight, with the reason.

    Both sides are reduced to one row per order before they meet, so the
    outer join moves one row per order and side.
    """
    item_missing = (F.col("price").isNull() | F.isnan("price")
                    | F.col("freight_value").isNull() | F.isnan("freight_value"))
    item_totals = distinct_items(items).groupBy("order_id").agg(
        F.sum(minor_units("price") + minor_units("freight_value")).alias("_items"),
        F.max(item_missing.cast("int")).alias("_unpriced"))
    paid = distinct_payments(payments).groupBy("order_id").agg(
        F.sum(minor_units("payment_value")).alias("_paid"))
    both = item_totals.withColumn("_has_items", F.lit(True)).join(
        paid.withColumn("_has_pay", F.lit(True)), "order_id", "full")
    items_total = F.when(F.col("_unpriced") == 0, F.col("_items") / 100).cast("double")
    paid_total = (F.col("_paid") / 100).cast("double")
    diff = paid_total - items_total
    status = (F.when(F.col("_has_items").isNull(), "no_items")
              .when(F.col("_has_pay").isNull(), "no_payments")
              .when(items_total.isNull() | paid_total.isNull(), "unpriced")
              .when(F.abs(diff) < tolerance, "match")
              .otherwise("mismatch"))
    out = both.select("order_id", items_total.alias("items_total"),
                      paid_total.alias("paid_total"), diff.alias("diff"), status.alias("status"))
    return out.where(F.col("status") != "match")


# ---- jobs -------------------------------------------------------------------------

def revenue_by_state_city_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_state_city(fact_orders_frame(spark, source_dir))


def monthly_revenue_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_revenue_by_state(fact_orders_frame(spark, source_dir))


def running_revenue_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return running_revenue_by_state(fact_orders_frame(spark, source_dir))


def category_revenue_share_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_revenue_share_by_state(fact_orders_frame(spark, source_dir))


def revenue_rollup_state_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_rollup_state_category(fact_orders_frame(spark, source_dir))


def average_order_value_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return average_order_value_by_state(fact_orders_frame(spark, source_dir))


def revenue_by_english_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_english_category(fact_orders_frame(spark, source_dir),
                                       read_bronze(spark, source_dir, "category_names"))


def revenue_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_category(*read_tables(spark, source_dir, "order_items", "products"))


def seller_revenue_ranking_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return seller_revenue_ranking(*read_tables(spark, source_dir, "order_items", "sellers"))


def top_products_per_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_products_per_category(*read_tables(spark, source_dir, "order_items", "products"))


def freight_share_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return freight_share_by_category(*read_tables(spark, source_dir, "order_items", "products"))


def seller_customer_state_flows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = read_tables(spark, source_dir, "order_items", "shop_orders", "customers", "sellers")
    return seller_customer_state_flows(*tables)


def items_per_order_histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return items_per_order_histogram(read_source(spark, source_dir, "order_items"))


def payment_type_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_type_mix(read_source(spark, source_dir, "order_payments"))


def installments_by_payment_type_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return installments_by_payment_type(read_source(spark, source_dir, "order_payments"))


def payment_price_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = read_tables(spark, source_dir, "order_items", "order_payments")
    return payment_price_reconciliation(*tables)


# ---- the same results in DuckDB SQL, checked by the test suite ------------------

_F = _sql.FACT_ORDERS_CTES

REVENUE_BY_STATE_CITY_SQL = _F + f"""
SELECT {_sql.state_code('customer_state')} AS state, {_sql.normal_form('customer_city')} AS city,
       CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders,
       {_sql.money_sum('price')} AS item_revenue
FROM fact GROUP BY ALL"""

MONTHLY_REVENUE_BY_STATE_SQL = _F + f""",
per_order AS (
  SELECT customer_state, CAST(date_trunc('month', order_date) AS DATE) AS month, order_id,
         payment_value, sum({_sql.cents('price')}) AS item_cents
  FROM fact WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT customer_state, month, CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders,
       CAST(sum(item_cents) AS DOUBLE) / 100 AS item_revenue,
       {_sql.money_sum('payment_value')} AS paid_revenue
FROM per_order GROUP BY customer_state, month"""

RUNNING_REVENUE_BY_STATE_SQL = _F + f""",
daily AS (
  SELECT customer_state, CAST(order_date AS DATE) AS day,
         coalesce(sum({_sql.cents('price')}), 0) AS c
  FROM fact WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT customer_state, day, CAST(c AS DOUBLE) / 100 AS day_revenue,
       CAST(sum(c) OVER (PARTITION BY customer_state ORDER BY day
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 100
         AS running_revenue
FROM daily"""

CATEGORY_REVENUE_SHARE_BY_STATE_SQL = _F + f""",
per_cat AS (
  SELECT customer_state, product_category_name, coalesce(sum({_sql.cents('price')}), 0) AS c
  FROM fact GROUP BY ALL)
SELECT customer_state, product_category_name, CAST(c AS DOUBLE) / 100 AS revenue,
       CASE WHEN sum(c) OVER (PARTITION BY customer_state) <> 0
            THEN CAST(c AS DOUBLE) / sum(c) OVER (PARTITION BY customer_state) END AS share
FROM per_cat"""

REVENUE_ROLLUP_STATE_CATEGORY_SQL = _F + f"""
SELECT CASE grouping(customer_state, product_category_name)
         WHEN 0 THEN 'state_category' WHEN 1 THEN 'state' ELSE 'total' END AS level,
       customer_state, product_category_name, CAST(count(*) AS BIGINT) AS n_rows,
       {_sql.money_sum('price')} AS item_revenue
FROM fact GROUP BY ROLLUP (customer_state, product_category_name)"""

AVERAGE_ORDER_VALUE_BY_STATE_SQL = _F + f"""
SELECT customer_state, CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders,
       {_sql.money_avg('payment_value')} AS avg_order_value
FROM (SELECT DISTINCT order_id, customer_state, payment_value FROM fact)
GROUP BY customer_state"""

REVENUE_BY_CATEGORY_SQL = "WITH " + _sql.DISTINCT_ITEMS + f"""
SELECT {_sql.category_key('p.product_category_name')} AS category,
       CAST(count(*) AS BIGINT) AS n_items, {_sql.money_sum('i.price')} AS item_revenue
FROM d_items i JOIN (SELECT DISTINCT * FROM products) p
  ON i.product_id = p.product_id
GROUP BY ALL"""

SELLER_REVENUE_RANKING_SQL = "WITH " + _sql.DISTINCT_ITEMS + f""",
per_seller AS (
  SELECT s.seller_state, s.seller_id, coalesce({_sql.money_sum('i.price')}, 0) AS revenue,
         CAST(count(*) AS BIGINT) AS n_items
  FROM d_items i JOIN sellers s ON i.seller_id = s.seller_id GROUP BY ALL)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY seller_state ORDER BY revenue DESC) AS INTEGER) AS rank
  FROM per_seller) WHERE rank <= 10"""

TOP_PRODUCTS_PER_CATEGORY_SQL = "WITH " + _sql.DISTINCT_ITEMS + ",\n" + _sql.PRODUCTS_DEDUP + f""",
per_product AS (
  SELECT {_sql.category_key('p.product_category_name')} AS category, i.product_id,
         CAST(count(*) AS BIGINT) AS n_items, {_sql.money_sum('i.price')} AS revenue
  FROM d_items i JOIN prod p ON i.product_id = p.product_id GROUP BY ALL)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY n_items DESC) AS INTEGER) AS rank
  FROM per_product) WHERE rank <= 5"""

FREIGHT_SHARE_BY_CATEGORY_SQL = "WITH " + _sql.DISTINCT_ITEMS + ",\n" + _sql.PRODUCTS_DEDUP + f""",
agg AS (
  SELECT {_sql.category_key('p.product_category_name')} AS category, CAST(count(*) AS BIGINT) AS n_items,
         sum({_sql.cents('i.freight_value')}) AS f, sum({_sql.cents('i.price')}) AS pr
  FROM d_items i JOIN prod p ON i.product_id = p.product_id
  WHERE i.price IS NOT NULL AND NOT isnan(i.price)
    AND i.freight_value IS NOT NULL AND NOT isnan(i.freight_value)
  GROUP BY ALL)
SELECT category, n_items, CAST(f AS DOUBLE) / 100 AS freight_total,
       CAST(pr AS DOUBLE) / 100 AS price_total,
       CASE WHEN f + pr <> 0 THEN CAST(f AS DOUBLE) / (f + pr) END AS freight_share
FROM agg"""

SELLER_CUSTOMER_STATE_FLOWS_SQL = ("WITH " + _sql.DISTINCT_ITEMS + ",\n" + _sql.LATEST_ORDERS
                                   + ",\n" + _sql.CUSTOMERS_DEDUP + f"""
SELECT {_sql.state_code('s.seller_state')} AS seller_state,
       {_sql.state_code('c.customer_state')} AS customer_state,
       CAST(count(*) AS BIGINT) AS n_items, CAST(count(DISTINCT i.order_id) AS BIGINT) AS n_orders
FROM d_items i JOIN latest l ON i.order_id = l.order_id
JOIN cust c ON l.customer_id = c.customer_id
JOIN sellers s ON i.seller_id = s.seller_id
GROUP BY ALL""")

ITEMS_PER_ORDER_HISTOGRAM_SQL = """
SELECT n_items, CAST(count(*) AS BIGINT) AS n_orders
FROM (SELECT order_id, CAST(count(DISTINCT order_item_id) AS BIGINT) AS n_items
      FROM order_items GROUP BY order_id)
GROUP BY n_items"""

PAYMENT_TYPE_MIX_SQL = "WITH " + _sql.DISTINCT_PAYMENTS + f""",
per_type AS (
  SELECT payment_type, CAST(count(*) AS BIGINT) AS n_payments,
         CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders,
         sum({_sql.cents('payment_value')}) AS c
  FROM d_payments GROUP BY payment_type)
SELECT payment_type, n_payments, n_orders, CAST(c AS DOUBLE) / 100 AS total_value,
       CAST(c AS DOUBLE) / (SELECT sum({_sql.cents('payment_value')}) FROM d_payments) AS value_share
FROM per_type"""

INSTALLMENTS_BY_PAYMENT_TYPE_SQL = "WITH " + _sql.DISTINCT_PAYMENTS + f"""
SELECT payment_type, payment_installments, CAST(count(*) AS BIGINT) AS n_payments,
       {_sql.money_avg('payment_value')} AS avg_value
FROM d_payments GROUP BY ALL"""

PAYMENT_PRICE_RECONCILIATION_SQL = ("WITH " + _sql.DISTINCT_ITEMS + ",\n" + _sql.DISTINCT_PAYMENTS
                                    + f""",
it AS (
  SELECT order_id, sum({_sql.cents('price')} + {_sql.cents('freight_value')}) AS c,
         bool_or(price IS NULL OR isnan(price) OR freight_value IS NULL OR isnan(freight_value)) AS unpriced
  FROM d_items GROUP BY order_id),
pa AS (SELECT order_id, sum({_sql.cents('payment_value')}) AS c FROM d_payments GROUP BY order_id),
j AS (
  SELECT coalesce(it.order_id, pa.order_id) AS order_id, it.order_id IS NOT NULL AS has_items,
         pa.order_id IS NOT NULL AS has_pay,
         CASE WHEN NOT it.unpriced THEN CAST(it.c AS DOUBLE) / 100 END AS items_total,
         CAST(pa.c AS DOUBLE) / 100 AS paid_total
  FROM it FULL OUTER JOIN pa ON it.order_id = pa.order_id),
s AS (
  SELECT order_id, items_total, paid_total, paid_total - items_total AS diff,
         CASE WHEN NOT has_items THEN 'no_items' WHEN NOT has_pay THEN 'no_payments'
              WHEN items_total IS NULL OR paid_total IS NULL THEN 'unpriced'
              WHEN abs(paid_total - items_total) < 0.005 THEN 'match' ELSE 'mismatch' END AS status
  FROM j)
SELECT * FROM s WHERE status <> 'match'""")

REVENUE_BY_ENGLISH_CATEGORY_SQL = _F + """,
lookup AS (SELECT product_category_name, min(product_category_name_english) AS category_english
           FROM (""" + _sql.bronze_select("category_names") + f""") GROUP BY product_category_name)
SELECT l.category_english, CAST(count(*) AS BIGINT) AS n_items,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS n_orders,
       {_sql.money_sum('f.price')} AS item_revenue
FROM fact f LEFT JOIN lookup l ON f.product_category_name = l.product_category_name
GROUP BY l.category_english"""
