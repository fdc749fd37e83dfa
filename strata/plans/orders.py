"""Order lifecycle and buyer analytics over the current order records.

Re-sent order rows are first merged into one current record per order
(:func:`strata.operators.dedup.latest_order_records`); customer keys are
reduced to one stored version (:func:`strata.operators.dedup.customers_dedup`).
Both are one-row-per-key tables, so joins to them never multiply orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.missing import is_missing_text
from strata.functions.money import money_sum
from strata.functions.stats import integer_mean
from strata.functions.text import state_code, status_key
from strata.functions.timestamps import parse_timestamp, utc_date, utc_month
from strata.operators.dedup import customers_dedup, latest_order_records
from strata.plans import duckdb_sql as _sql
from strata.plans.silver import payments_per_order
from strata.sources.tables import read_bronze, read_source, read_tables

_MICROS_PER_DAY = 86_400_000_000


def _micros_between(later: F.Column, earlier: F.Column) -> F.Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def order_status_counts(orders: DataFrame) -> DataFrame:
    current = latest_order_records(orders)
    return current.groupBy(status_key("order_status").alias("status")).agg(
        F.count(F.lit(1)).alias("n_orders"))


def daily_orders_and_revenue(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders, distinct buyers and paid value per UTC purchase day."""
    current = latest_order_records(orders).select(
        "order_id", "customer_id", parse_timestamp("order_purchase_timestamp").alias("_ts"))
    totals = payments_per_order(payments)
    joined = current.where(F.col("_ts").isNotNull()).join(totals, "order_id", "left")
    buyer = F.when(~is_missing_text("customer_id"), F.col("customer_id"))
    return joined.groupBy(utc_date(F.col("_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_distinct(buyer).alias("n_customers"),
        money_sum("payment_value").alias("paid_value"))


def delivered_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Current delivered orders with parsed times, joined to their customer's state."""
    current = latest_order_records(orders).where(status_key("order_status") == "delivered")
    timed = current.select(
        "order_id", "customer_id",
        parse_timestamp("order_purchase_timestamp").alias("purchased"),
        parse_timestamp("order_delivered_customer_date").alias("delivered"),
        parse_timestamp("order_estimated_delivery_date").alias("estimated"),
    ).where(F.col("purchased").isNotNull() & F.col("delivered").isNotNull())
    state = customers_dedup(customers).select(
        "customer_id", state_code("customer_state").alias("state"))
    return timed.join(state, "customer_id")


def delivery_time_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    d = delivered_orders(orders, customers)
    micros = _micros_between(F.col("delivered"), F.col("purchased"))
    return d.groupBy("state").agg(F.count(F.lit(1)).alias("n_orders"),
                                  integer_mean(micros, _MICROS_PER_DAY).alias("avg_days"),
                                  (F.max(micros) / F.lit(_MICROS_PER_DAY)).alias("max_days"))


def late_delivery_rate_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    d = delivered_orders(orders, customers).where(F.col("estimated").isNotNull())
    late = (F.col("delivered") > F.col("estimated")).cast("int")
    agg = d.groupBy("state").agg(F.count(F.lit(1)).alias("n_delivered"),
                                 F.sum(late).cast("bigint").alias("n_late"))
    return agg.withColumn("late_rate", F.col("n_late") / F.col("n_delivered"))


def buyer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per current order with its buyer (person key) and normalized state."""
    current = latest_order_records(orders).select(
        "order_id", "customer_id",
        parse_timestamp("order_purchase_timestamp").alias("purchased"))
    people = customers_dedup(customers).select(
        "customer_id", "customer_unique_id", state_code("customer_state").alias("state"))
    return current.join(people, "customer_id")


def repeat_customer_rate_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    per_buyer = buyer_orders(orders, customers).groupBy("state", "customer_unique_id").agg(
        F.count_distinct("order_id").alias("_orders"))
    agg = per_buyer.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_buyers"),
        F.count_if(F.col("_orders") >= 2).alias("n_repeat"))
    return agg.withColumn("repeat_rate", F.col("n_repeat") / F.col("n_buyers"))


def customer_rfm(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per buyer.

    Recency is measured from the latest purchase over all buyers, a scalar
    subquery evaluated once.
    """
    bo = buyer_orders(orders, customers).where(F.col("purchased").isNotNull())
    with_pay = bo.join(payments_per_order(payments), "order_id", "left")
    per_buyer = with_pay.groupBy("customer_unique_id").agg(
        F.max("purchased").alias("last_purchase"),
        F.count_distinct("order_id").alias("frequency"),
        money_sum("payment_value").alias("monetary"))
    newest = bo.agg(F.max(F.unix_micros("purchased"))).scalar()
    recency = F.floor((newest - F.unix_micros("last_purchase")) / F.lit(_MICROS_PER_DAY))
    return per_buyer.select("customer_unique_id", "last_purchase",
                            recency.cast("int").alias("recency_days"),
                            "frequency", "monetary")


def monthly_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers by month of first order, and how many order in each later month."""
    months = (buyer_orders(orders, customers).where(F.col("purchased").isNotNull())
              .select("customer_unique_id", utc_month(F.col("purchased")).alias("month"))
              .distinct())
    cohorts = months.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    tagged = months.join(cohorts, "customer_unique_id")
    offset = ((F.year("month") - F.year("cohort_month")) * 12
              + F.month("month") - F.month("cohort_month"))
    active = tagged.groupBy("cohort_month", offset.cast("int").alias("month_offset")).agg(
        F.count(F.lit(1)).alias("n_buyers"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = active.join(sizes, "cohort_month")
    return out.select("cohort_month", "month_offset", "n_buyers", "cohort_size",
                      (F.col("n_buyers") / F.col("cohort_size")).alias("retention"))


def open_orders_by_day(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders still on their way, and those of them overdue, at the end of each day.

    An order is open from the day it was bought to the day before it was delivered,
    and overdue from its estimated day on. Orders that ended without a delivery time
    are left out; others without one stay open. Each order becomes a few changes of
    the state's totals, which are summed per day before the running sum, so that one
    holds a row per day and not per order. Days on which a state neither bought nor
    received anything are absent.
    """
    current = latest_order_records(orders).select(
        "customer_id", status_key("order_status").alias("status"),
        *[utc_date(parse_timestamp(column)).alias(name) for name, column in (
            ("bought", "order_purchase_timestamp"), ("delivered", "order_delivered_customer_date"),
            ("due", "order_estimated_delivery_date"))])
    ended = F.coalesce(F.col("status").isin("delivered", "canceled", "unavailable"), F.lit(False))
    states = customers_dedup(customers).select("customer_id", state_code("customer_state").alias("state"))
    counted = (current.where(F.col("bought").isNotNull() & (F.col("delivered").isNotNull() | ~ended))
               .join(states, "customer_id"))

    def change(day: F.Column, **totals: int) -> F.Column:
        return F.struct(day.alias("day"), *[F.lit(totals.get(name, 0)).alias(name) for name in (
            "n_bought", "n_delivered", "n_open", "n_overdue")])

    bought, delivered, due = F.col("bought"), F.col("delivered"), F.col("due")
    arrived, late = delivered.isNotNull(), due.isNotNull()
    # An order delivered before it was bought or due opens and closes on the same day.
    changes = F.array(
        change(bought, n_bought=1, n_open=1), change(delivered, n_delivered=1),
        change(F.when(arrived, F.greatest(delivered, bought)), n_open=-1),
        change(F.when(late, F.greatest(due, bought)), n_overdue=1),
        change(F.when(arrived & late, F.greatest(delivered, due, bought)), n_overdue=-1))
    per_day = (counted.select("state", F.inline(changes)).where(F.col("day").isNotNull())
               .groupBy("state", "day").agg(*[F.sum(c).alias(c) for c in (
                   "n_bought", "n_delivered", "n_open", "n_overdue")]))
    so_far = Window.partitionBy("state").orderBy("day")
    return per_day.select(
        "state", "day", "n_bought", "n_delivered", F.sum("n_open").over(so_far).alias("n_open"),
        F.sum("n_overdue").over(so_far).alias("n_overdue")).where("n_bought > 0 OR n_delivered > 0")


def late_handover_rate_by_seller_state(items: DataFrame, orders: DataFrame,
                                       sellers: DataFrame) -> DataFrame:
    """Share of sold items handed to the carrier after their shipping limit, per
    seller state.

    Distinct item rows meet their order's current record and their seller;
    items whose limit or carrier hand-over time does not parse are left out.
    An item is late when the hand-over is strictly after its limit.
    """
    items_d = items.dropDuplicates(["order_id", "order_item_id"]).select(
        "order_id", "seller_id", parse_timestamp("shipping_limit_date").alias("limit_ts"))
    handed = latest_order_records(orders).select(
        "order_id", parse_timestamp("order_delivered_carrier_date").alias("carrier_ts"))
    joined = (items_d.join(handed, "order_id")
              .join(sellers.select("seller_id", state_code("seller_state").alias("state")),
                    "seller_id")
              .where(F.col("limit_ts").isNotNull() & F.col("carrier_ts").isNotNull()))
    agg = joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(F.col("carrier_ts") > F.col("limit_ts")).alias("n_late"))
    return agg.withColumn("late_rate", F.col("n_late") / F.col("n_items"))


def seller_dispatch_delay_by_state(items: DataFrame, orders: DataFrame,
                                   sellers: DataFrame) -> DataFrame:
    """Hours from order approval to carrier hand-over over sold items, per
    seller state: the seller-side part of delivery time.

    Distinct item rows meet their order's current record and their seller;
    items whose approval or hand-over time does not parse are left out.
    """
    items_d = items.dropDuplicates(["order_id", "order_item_id"]).select("order_id", "seller_id")
    timed = latest_order_records(orders).select(
        "order_id", parse_timestamp("order_approved_at").alias("approved"),
        parse_timestamp("order_delivered_carrier_date").alias("handed"))
    joined = (items_d.join(timed, "order_id")
              .join(sellers.select("seller_id", state_code("seller_state").alias("state")),
                    "seller_id")
              .where(F.col("approved").isNotNull() & F.col("handed").isNotNull()))
    micros = _micros_between(F.col("handed"), F.col("approved"))
    return joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_items"),
        integer_mean(micros, 3_600_000_000).alias("avg_hours"),
        (F.max(micros) / F.lit(3_600_000_000)).alias("max_hours"))


def seller_dispatch_delay_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return seller_dispatch_delay_by_state(
        *read_tables(spark, source_dir, "order_items", "shop_orders", "sellers"))


def late_handover_rate_by_seller_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = read_tables(spark, source_dir, "order_items", "shop_orders", "sellers")
    return late_handover_rate_by_seller_state(*tables)


def order_status_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_status_counts(read_source(spark, source_dir, "shop_orders"))


def daily_orders_and_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_orders_and_revenue(read_source(spark, source_dir, "shop_orders"),
                                    read_bronze(spark, source_dir, "order_payments"))


def delivery_time_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_time_by_state(*read_tables(spark, source_dir, "shop_orders", "customers"))


def late_delivery_rate_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_delivery_rate_by_state(*read_tables(spark, source_dir, "shop_orders", "customers"))


def repeat_customer_rate_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = read_tables(spark, source_dir, "shop_orders", "customers")
    return repeat_customer_rate_by_state(*tables)


def customer_rfm_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_rfm(read_source(spark, source_dir, "shop_orders"),
                        read_source(spark, source_dir, "customers"),
                        read_bronze(spark, source_dir, "order_payments"))


def open_orders_by_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_orders_by_day(*read_tables(spark, source_dir, "shop_orders", "customers"))


def monthly_cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_cohort_retention(*read_tables(spark, source_dir, "shop_orders", "customers"))


# ---- the same results in DuckDB SQL, checked by the test suite ------------------

ORDER_STATUS_COUNTS_SQL = "WITH " + _sql.LATEST_ORDERS + f"""
SELECT {_sql.category_key('order_status')} AS status, CAST(count(*) AS BIGINT) AS n_orders
FROM latest GROUP BY ALL"""

DAILY_ORDERS_AND_REVENUE_SQL = ("WITH " + _sql.LATEST_ORDERS + ",\n"
                                + _sql.bronze_ctes("order_payments") + ",\n"
                                + _sql.PAYMENT_TOTALS + f"""
SELECT CAST({_sql.parse_ts('l.order_purchase_timestamp')} AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS n_orders,
       CAST(count(DISTINCT CASE WHEN NOT {_sql.missing('l.customer_id')} THEN l.customer_id END)
            AS BIGINT) AS n_customers,
       {_sql.money_sum('t.payment_value')} AS paid_value
FROM latest l LEFT JOIN pay_totals t ON l.order_id = t.order_id
WHERE {_sql.parse_ts('l.order_purchase_timestamp')} IS NOT NULL
GROUP BY ALL""")

_DELIVERED = ("WITH " + _sql.LATEST_ORDERS + ",\n" + _sql.CUSTOMERS_DEDUP + f""",
d AS (
  SELECT {_sql.state_code('c.customer_state')} AS state,
         {_sql.parse_ts('l.order_purchase_timestamp')} AS purchased,
         {_sql.parse_ts('l.order_delivered_customer_date')} AS delivered,
         {_sql.parse_ts('l.order_estimated_delivery_date')} AS estimated
  FROM latest l JOIN cust c ON l.customer_id = c.customer_id
  WHERE lower(trim(l.order_status)) = 'delivered'
    AND {_sql.parse_ts('l.order_purchase_timestamp')} IS NOT NULL
    AND {_sql.parse_ts('l.order_delivered_customer_date')} IS NOT NULL)""")

DELIVERY_TIME_BY_STATE_SQL = _DELIVERED + """
SELECT state, CAST(count(*) AS BIGINT) AS n_orders,
       CAST(sum(epoch_us(delivered) - epoch_us(purchased)) AS DOUBLE) / count(*) / 86400000000.0
         AS avg_days,
       max(epoch_us(delivered) - epoch_us(purchased)) / 86400000000.0 AS max_days
FROM d GROUP BY state"""

LATE_DELIVERY_RATE_BY_STATE_SQL = _DELIVERED + """
SELECT state, CAST(count(*) AS BIGINT) AS n_delivered,
       CAST(count(*) FILTER (WHERE delivered > estimated) AS BIGINT) AS n_late,
       count(*) FILTER (WHERE delivered > estimated) / count(*) AS late_rate
FROM d WHERE estimated IS NOT NULL GROUP BY state"""

_BUYER_ORDERS = ("WITH " + _sql.LATEST_ORDERS + ",\n" + _sql.CUSTOMERS_DEDUP + f""",
bo AS (
  SELECT l.order_id, c.customer_unique_id, {_sql.state_code('c.customer_state')} AS state,
         {_sql.parse_ts('l.order_purchase_timestamp')} AS purchased
  FROM latest l JOIN cust c ON l.customer_id = c.customer_id)""")

REPEAT_CUSTOMER_RATE_BY_STATE_SQL = _BUYER_ORDERS + """
SELECT state, CAST(count(*) AS BIGINT) AS n_buyers,
       CAST(count(*) FILTER (WHERE k >= 2) AS BIGINT) AS n_repeat,
       count(*) FILTER (WHERE k >= 2) / count(*) AS repeat_rate
FROM (SELECT state, customer_unique_id, count(DISTINCT order_id) AS k FROM bo GROUP BY ALL)
GROUP BY state"""

CUSTOMER_RFM_SQL = (_BUYER_ORDERS + ",\n" + _sql.bronze_ctes("order_payments") + ",\n"
                    + _sql.PAYMENT_TOTALS + f""",
per AS (
  SELECT bo.customer_unique_id, max(bo.purchased) AS last_purchase,
         CAST(count(DISTINCT bo.order_id) AS BIGINT) AS frequency,
         {_sql.money_sum('t.payment_value')} AS monetary
  FROM bo LEFT JOIN pay_totals t ON bo.order_id = t.order_id
  WHERE bo.purchased IS NOT NULL GROUP BY bo.customer_unique_id)
SELECT customer_unique_id, last_purchase,
       CAST(floor(((SELECT max(epoch_us(purchased)) FROM bo WHERE purchased IS NOT NULL)
                   - epoch_us(last_purchase)) / 86400000000.0) AS INTEGER) AS recency_days,
       frequency, monetary
FROM per""")

MONTHLY_COHORT_RETENTION_SQL = _BUYER_ORDERS + """,
m AS (SELECT DISTINCT customer_unique_id, CAST(date_trunc('month', purchased) AS DATE) AS month
      FROM bo WHERE purchased IS NOT NULL),
c AS (SELECT customer_unique_id, min(month) AS cohort_month FROM m GROUP BY ALL),
a AS (
  SELECT c.cohort_month,
         CAST((year(m.month) - year(c.cohort_month)) * 12 + month(m.month) - month(c.cohort_month)
              AS INTEGER) AS month_offset,
         CAST(count(*) AS BIGINT) AS n_buyers
  FROM m JOIN c ON m.customer_unique_id = c.customer_unique_id GROUP BY ALL),
s AS (SELECT cohort_month, CAST(count(*) AS BIGINT) AS cohort_size FROM c GROUP BY ALL)
SELECT a.cohort_month, a.month_offset, a.n_buyers, s.cohort_size,
       a.n_buyers / s.cohort_size AS retention
FROM a JOIN s ON a.cohort_month = s.cohort_month"""

LATE_HANDOVER_RATE_BY_SELLER_STATE_SQL = "WITH " + _sql.LATEST_ORDERS + ",\n" + _sql.DISTINCT_ITEMS + f""",
j AS (
  SELECT {_sql.state_code('s.seller_state')} AS state,
         {_sql.parse_ts('i.shipping_limit_date')} AS limit_ts,
         {_sql.parse_ts('l.order_delivered_carrier_date')} AS carrier_ts
  FROM d_items i JOIN latest l ON i.order_id = l.order_id
  JOIN sellers s ON i.seller_id = s.seller_id)
SELECT state, CAST(count(*) AS BIGINT) AS n_items,
       CAST(count(*) FILTER (WHERE carrier_ts > limit_ts) AS BIGINT) AS n_late,
       count(*) FILTER (WHERE carrier_ts > limit_ts) / count(*) AS late_rate
FROM j WHERE limit_ts IS NOT NULL AND carrier_ts IS NOT NULL GROUP BY state"""

SELLER_DISPATCH_DELAY_BY_STATE_SQL = "WITH " + _sql.LATEST_ORDERS + ",\n" + _sql.DISTINCT_ITEMS + f""",
j AS (
  SELECT {_sql.state_code('s.seller_state')} AS state,
         {_sql.parse_ts('l.order_approved_at')} AS approved,
         {_sql.parse_ts('l.order_delivered_carrier_date')} AS handed
  FROM d_items i JOIN latest l ON i.order_id = l.order_id
  JOIN sellers s ON i.seller_id = s.seller_id)
SELECT state, CAST(count(*) AS BIGINT) AS n_items,
       CAST(sum(epoch_us(handed) - epoch_us(approved)) AS DOUBLE) / count(*) / 3600000000.0
         AS avg_hours,
       max(epoch_us(handed) - epoch_us(approved)) / 3600000000.0 AS max_hours
FROM j WHERE approved IS NOT NULL AND handed IS NOT NULL GROUP BY state"""

OPEN_ORDERS_BY_DAY_SQL = "WITH " + _sql.LATEST_ORDERS + ",\n" + _sql.CUSTOMERS_DEDUP + f""",
o AS (
  SELECT {_sql.state_code('c.customer_state')} AS state,
         CAST({_sql.parse_ts('l.order_purchase_timestamp')} AS DATE) AS bought,
         CAST({_sql.parse_ts('l.order_delivered_customer_date')} AS DATE) AS delivered,
         CAST({_sql.parse_ts('l.order_estimated_delivery_date')} AS DATE) AS due,
         coalesce(lower(trim(l.order_status)) IN ('delivered', 'canceled', 'unavailable'), false) AS ended
  FROM latest l JOIN cust c ON l.customer_id = c.customer_id),
counted AS (SELECT * FROM o WHERE bought IS NOT NULL AND (delivered IS NOT NULL OR NOT ended)),
days AS (SELECT state, bought AS day FROM counted
         UNION SELECT state, delivered FROM counted WHERE delivered IS NOT NULL)
SELECT d.state, d.day, count(*) FILTER (WHERE bought = day) AS n_bought,
       count(*) FILTER (WHERE delivered = day) AS n_delivered,
       count(*) FILTER (WHERE bought <= day AND (delivered IS NULL OR delivered > day)) AS n_open,
       count(*) FILTER (WHERE bought <= day AND (delivered IS NULL OR delivered > day) AND due <= day)
         AS n_overdue
FROM days d JOIN counted c ON d.state IS NOT DISTINCT FROM c.state GROUP BY ALL"""
