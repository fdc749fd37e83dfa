"""Tables other teams read: one row per order, one row per seller, and what silver loses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.money import minor_units, money_sum
from strata.functions.text import state_code, status_key
from strata.functions.timestamps import parse_timestamp
from strata.operators.dedup import customers_dedup, latest_order_records
from strata.plans import duckdb_sql as _sql
from strata.plans.reviews import distinct_reviews
from strata.plans.sales import distinct_items, distinct_payments
from strata.plans.silver import bronze_order_tables
from strata.session import run_folder
from strata.sources.tables import read_tables


def order_mart(orders: DataFrame, items: DataFrame, payments: DataFrame, customers: DataFrame,
               reviews: DataFrame) -> DataFrame:
    """One row per current order record with its buyer, items, payments and reviews.

    Each child table is reduced to one row per order before it is joined, so
    none multiplies another and no order drops out. Repeated child rows count
    once. Counts are 0 without rows, sums and the mean score then NULL.
    """
    current = latest_order_records(orders).select(
        "order_id", "customer_id", status_key("order_status").alias("status"),
        parse_timestamp("order_purchase_timestamp").alias("purchased_at"),
        parse_timestamp("order_delivered_customer_date").alias("delivered_at"))
    buyers = customers_dedup(customers).select(
        "customer_id", "customer_unique_id", state_code("customer_state").alias("customer_state"))
    bought = distinct_items(items).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"), money_sum("price").alias("item_value"),
        money_sum("freight_value").alias("freight_value"))
    paid = distinct_payments(payments).groupBy("order_id").agg(money_sum("payment_value").alias("paid_value"))
    judged = distinct_reviews(reviews).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("review_score").alias("avg_score"))
    return (current.join(buyers, "customer_id", "left").join(bought, "order_id", "left")
            .join(paid, "order_id", "left").join(judged, "order_id", "left")
            .select("order_id", "status", "customer_unique_id", "customer_state", "purchased_at",
                    "delivered_at", F.coalesce("n_items", F.lit(0)).alias("n_items"), "item_value",
                    "freight_value", "paid_value", F.coalesce("n_reviews", F.lit(0)).alias("n_reviews"),
                    "avg_score"))


def seller_scorecard(sellers: DataFrame, items: DataFrame, orders: DataFrame,
                     reviews: DataFrame) -> DataFrame:
    """One row per seller with sales, late deliveries and review scores.

    An order of several sellers counts in full for each; several items of one
    seller in an order count its delivery and reviews once. A seller with many
    orders is summed up in parts before the shuffle.
    """
    sold = distinct_items(items).groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum(minor_units("price")).alias("cents"))
    delivered = F.col("delivered").isNotNull() & F.col("estimated").isNotNull()
    arrived = (latest_order_records(orders).where(status_key("order_status") == "delivered")
               .select("order_id", parse_timestamp("order_delivered_customer_date").alias("delivered"),
                       parse_timestamp("order_estimated_delivery_date").alias("estimated"))
               .where(delivered)
               .select("order_id", (F.col("delivered") > F.col("estimated")).cast("long").alias("late")))
    judged = distinct_reviews(reviews).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("review_score").alias("scored"),
        F.sum("review_score").alias("scores"))

    def total(column: str) -> F.Column:
        return F.coalesce(F.sum(column), F.lit(0))

    scores = (sold.join(arrived, "order_id", "left").join(judged, "order_id", "left")
              .groupBy("seller_id").agg(
                  F.count(F.lit(1)).alias("n_orders"), F.sum("items").alias("n_items"),
                  (total("cents") / 100).cast("double").alias("revenue"),
                  F.count("late").alias("n_delivered"), total("late").alias("n_late"),
                  total("reviews").alias("n_reviews"),
                  F.try_divide(F.sum("scores"), F.sum("scored")).alias("avg_score")))
    zero = {"n_orders": 0, "n_items": 0, "revenue": 0.0, "n_delivered": 0, "n_late": 0, "n_reviews": 0}
    return (sellers.select("seller_id").join(scores, "seller_id", "left").fillna(zero)
            .select("seller_id", "n_orders", "n_items", "revenue", "n_delivered", "n_late",
                    "n_reviews", "avg_score"))


def silver_loss_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Which join keeps orders out of silver, and what that does to paid value.

    ``tables`` are the five order tables as bronze holds them. Every order id
    found in orders, items or payments gets the first outcome that applies.
    Silver holds each matched order row with each matched item row, so how often
    an order's payments repeat there is the product of both counts.
    """
    def matches(name: str, key: str) -> DataFrame:
        return tables[name].groupBy(key).agg(F.count(F.lit(1)).alias("matches"))

    none = F.lit(0).cast("long")
    counts = {"orders": none, "buyers": none, "items": none, "products": none, "payments": none,
              "cents": none}

    def part(df: DataFrame, **own: F.Column) -> DataFrame:
        return df.select("order_id", *[(own.get(c, none)).cast("long").alias(c) for c in counts])

    one, found = F.lit(1), F.coalesce("matches", none)
    seen = reduce(DataFrame.unionByName, [
        part(tables["shop_orders"].join(matches("customers", "customer_id"), "customer_id", "left"),
             orders=one, buyers=found),
        part(tables["order_items"].join(matches("products", "product_id"), "product_id", "left"),
             items=one, products=found),
        part(tables["order_payments"], payments=one, cents=minor_units("payment_value"))])
    per_order = (seen.where("order_id IS NOT NULL").groupBy("order_id")
                 .agg(*[F.sum(c).alias(c) for c in counts]))
    outcome = (F.when(F.col("orders") == 0, "no_order").when(F.col("items") == 0, "no_items")
               .when(F.col("products") == 0, "no_product").when(F.col("buyers") == 0, "no_customer")
               .when(F.col("payments") == 0, "no_payment").otherwise("in_silver"))
    in_silver = F.coalesce(F.col("cents"), none) * F.col("buyers") * F.col("products")
    return per_order.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        (F.coalesce(F.sum("cents"), none) / 100).cast("double").alias("paid_value"),
        (F.sum(in_silver) / 100).cast("double").alias("silver_value"))


def order_mart_job(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Build the order mart, store it in place of an older one, and return it read back."""
    path = path or f"{run_folder(spark, 'order_mart')}/order_mart"
    order_mart(*read_tables(spark, source_dir, "shop_orders", "order_items", "order_payments",
                            "customers", "order_reviews")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def seller_scorecard_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return seller_scorecard(*read_tables(spark, source_dir, "sellers", "order_items", "shop_orders",
                                         "order_reviews"))


def silver_loss_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_loss_report(bronze_order_tables(spark, source_dir))


# ---- the same results in DuckDB SQL, checked by the test suite ------------------

ORDER_MART_SQL = ("WITH " + ",\n".join([_sql.LATEST_ORDERS, _sql.CUSTOMERS_DEDUP, _sql.DISTINCT_ITEMS,
                                        _sql.DISTINCT_PAYMENTS, _sql.DISTINCT_REVIEWS]) + f"""
SELECT l.order_id, {_sql.category_key('l.order_status')} AS status, c.customer_unique_id,
       {_sql.state_code('c.customer_state')} AS customer_state,
       {_sql.parse_ts('l.order_purchase_timestamp')} AS purchased_at,
       {_sql.parse_ts('l.order_delivered_customer_date')} AS delivered_at,
       (SELECT count(*) FROM d_items i WHERE i.order_id = l.order_id) AS n_items,
       (SELECT {_sql.money_sum('price')} FROM d_items i WHERE i.order_id = l.order_id) AS item_value,
       (SELECT {_sql.money_sum('freight_value')} FROM d_items i WHERE i.order_id = l.order_id)
         AS freight_value,
       (SELECT {_sql.money_sum('payment_value')} FROM d_payments p WHERE p.order_id = l.order_id)
         AS paid_value,
       (SELECT count(*) FROM d_reviews r WHERE r.order_id = l.order_id) AS n_reviews,
       (SELECT avg(review_score) FROM d_reviews r WHERE r.order_id = l.order_id) AS avg_score
FROM latest l LEFT JOIN cust c ON l.customer_id = c.customer_id""")

SELLER_SCORECARD_SQL = "WITH " + ",\n".join([_sql.LATEST_ORDERS, _sql.DISTINCT_ITEMS,
                                             _sql.DISTINCT_REVIEWS]) + f""",
sold AS (SELECT DISTINCT seller_id, order_id FROM d_items),
arrived AS (
  SELECT order_id, delivered > estimated AS late FROM (
    SELECT order_id, {_sql.parse_ts('order_delivered_customer_date')} AS delivered,
           {_sql.parse_ts('order_estimated_delivery_date')} AS estimated
    FROM latest WHERE {_sql.category_key('order_status')} = 'delivered')
  WHERE delivered IS NOT NULL AND estimated IS NOT NULL),
sales AS (SELECT seller_id, count(DISTINCT order_id) AS n_orders, count(*) AS n_items,
                 coalesce({_sql.money_sum('price')}, 0) AS revenue FROM d_items GROUP BY seller_id),
deliveries AS (SELECT seller_id, count(*) AS n_delivered, count(*) FILTER (WHERE late) AS n_late
               FROM sold JOIN arrived USING (order_id) GROUP BY seller_id),
judged AS (SELECT seller_id, count(*) AS n_reviews, avg(review_score) AS avg_score
           FROM sold JOIN (SELECT DISTINCT review_id, order_id, review_score FROM d_reviews)
             USING (order_id) GROUP BY seller_id)
SELECT s.seller_id, coalesce(n_orders, 0) AS n_orders, coalesce(n_items, 0) AS n_items,
       coalesce(revenue, 0) AS revenue, coalesce(n_delivered, 0) AS n_delivered,
       coalesce(n_late, 0) AS n_late, coalesce(n_reviews, 0) AS n_reviews, avg_score
FROM sellers s LEFT JOIN sales USING (seller_id) LEFT JOIN deliveries USING (seller_id)
LEFT JOIN judged USING (seller_id)"""

SILVER_LOSS_REPORT_SQL = _sql.FACT_ORDERS_CTES + """,
ids AS (SELECT order_id FROM b_shop_orders UNION SELECT order_id FROM b_order_items
        UNION SELECT order_id FROM b_order_payments),
outcomes AS (
  SELECT order_id, CASE
    WHEN order_id NOT IN (SELECT order_id FROM b_shop_orders WHERE order_id IS NOT NULL) THEN 'no_order'
    WHEN order_id NOT IN (SELECT order_id FROM b_order_items WHERE order_id IS NOT NULL) THEN 'no_items'
    WHEN order_id NOT IN (SELECT order_id FROM b_order_items JOIN b_products USING (product_id)
                          WHERE order_id IS NOT NULL) THEN 'no_product'
    WHEN order_id NOT IN (SELECT order_id FROM b_shop_orders JOIN b_customers USING (customer_id)
                          WHERE order_id IS NOT NULL) THEN 'no_customer'
    WHEN order_id NOT IN (SELECT order_id FROM pay_totals WHERE order_id IS NOT NULL) THEN 'no_payment'
    ELSE 'in_silver' END AS outcome
  FROM ids WHERE order_id IS NOT NULL),
in_fact AS (SELECT order_id, sum(payment_value) AS value FROM fact GROUP BY order_id)
SELECT outcome, count(*) AS n_orders, round(coalesce(sum(t.payment_value), 0), 2) AS paid_value,
       round(coalesce(sum(f.value), 0), 2) AS silver_value
FROM outcomes LEFT JOIN pay_totals t USING (order_id) LEFT JOIN in_fact f USING (order_id)
GROUP BY outcome"""
