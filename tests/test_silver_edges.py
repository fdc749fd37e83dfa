"""The silver build and gold measures on a small fixture with every edge case."""

from __future__ import annotations

import datetime as dt

from strata.functions.missing import normalize_missing
from strata.plans.silver import build_fact_orders, join_raw_payments, payments_per_order


def _tables(spark):
    orders = spark.createDataFrame([
        ("o1", "c1", "2018-01-05 10:00:00"), ("o2", "c2", "2018-02-10 23:59:59"),
        ("o3", "c1", "2018-03-01 08:00:00"), ("o4", "c2", "2018-03-02 08:00:00"),
        ("o5", "c9", "2018-03-03 08:00:00"), ("o6", "c1", "not-a-date"),
        ("o7", "c3", "2018-04-01 12:00:00"), ("o8", "c4", "2018-05-01 12:00:00"),
        ("o9", None, "2018-06-01 12:00:00"),
    ], "order_id string, customer_id string, order_purchase_timestamp string")
    items = spark.createDataFrame([
        ("o1", "p1", 40.0), ("o1", "p1", 40.0), ("o2", "p2", 25.5), ("o4", "p1", 10.0),
        ("o5", "p1", 10.0), ("o6", "p1", 15.0), ("o6", "p9", 20.0), ("o7", "p3", 5.0),
        ("o8", "p2", 7.0), ("o9", "p1", 3.0),
    ], "order_id string, product_id string, price double")
    products = spark.createDataFrame([("p1", "games"), ("p2", "books"), ("p3", "")],
                                     "product_id string, product_category_name string")
    customers = spark.createDataFrame([
        ("c1", "alpha", "SP"), ("c2", "beta", "RJ"), ("c3", "gamma", ""), ("c4", "delta", "MG"),
    ], "customer_id string, customer_city string, customer_state string")
    payments = spark.createDataFrame([
        ("o1", 60.0), ("o1", 30.0), ("o2", 30.25), ("o2", float("nan")), ("o3", 99.0),
        ("o5", 12.0), ("o6", 40.0), ("o7", 6.0), ("o8", None), ("o9", 4.0),
    ], "order_id string, payment_value double")
    return [normalize_missing(t) for t in (orders, items, products, customers, payments)]


def test_join_counts_and_raw_payment_grain(spark):
    orders, items, products, customers, payments = _tables(spark)
    assert join_raw_payments(orders, items, products, customers, payments).count() == 9
    totals = payments_per_order(payments)
    assert totals.count() == totals.select("order_id").distinct().count()
    got = {r.order_id: r.payment_value for r in totals.collect()}
    assert got["o1"] == 90.0 and got["o8"] is None


def test_fact_build_is_deterministic_on_rerun(spark):
    tables = _tables(spark)
    first = build_fact_orders(*[tables[i] for i in (0, 1, 2, 3, 4)])
    second = build_fact_orders(*[tables[i] for i in (0, 1, 2, 3, 4)])
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
