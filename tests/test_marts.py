"""Order mart, seller scorecard and loss report over a few rows worked out by hand."""

from __future__ import annotations

import os

import pytest
from strata.plans.marts import (order_mart, seller_scorecard, silver_loss_report,
                                silver_loss_report_job)
from strata.plans.silver import payments_per_order_job
from strata.schemas import source_schema


def _frame(spark, table, *rows):
    schema = source_schema(table)
    return spark.createDataFrame([row + (None,) * (len(schema) - len(row)) for row in rows], schema)


def _tables(spark):
    bought = "2019-01-01 00:00:00"
    return {
        "shop_orders": _frame(
            spark, "shop_orders",
            ("a", "c1", " Delivered ", bought, None, None, "2019-01-05 00:00:00", "2019-01-04 00:00:00"),
            ("b", "c9", "created", "junk", None, None, None, "2019-01-04 00:00:00"),
            ("c", "c1", "delivered", bought, None, None, "2019-01-03 00:00:00", "2019-01-04 00:00:00"),
            ("d", "c1", "created", bought), ("e", "c1", "created", bought)),
        "order_items": _frame(
            spark, "order_items", ("a", 1, "p1", "s1", "", 10.0, 1.0), ("a", 2, "p1", "s1", "", 5.0, 1.0),
            ("a", 2, "p1", "s1", "", 5.0, 1.0), ("a", 3, "p2", "s2", "", float("nan"), 2.0),
            ("b", 1, "p1", "s1", "", 3.0, 1.0), ("c", 1, "p9", "s1", "", None, 1.0),
            ("d", 1, "p1", "s2", "", 4.0, 0.5), ("z", 1, "p1", "s2", "", 1.0, 1.0)),
        "order_payments": _frame(
            spark, "order_payments", ("a", 1, "voucher", 1, 10.0), ("a", 2, "voucher", 1, 9.0),
            ("b", 1, "voucher", 1, 4.0), ("c", 1, "voucher", 1, 1.0), ("e", 1, "voucher", 1, 7.0),
            ("y", 1, "voucher", 1, 2.0)),
        "customers": _frame(spark, "customers", ("c1", "u1", "01", "x", "sp")),
        "products": _frame(spark, "products", ("p1", "toys"), ("p2", "books"), ("p2", "Books")),
        "order_reviews": _frame(spark, "order_reviews", ("r1", "a", 5), ("r2", "a", 2), ("r2", "a", 2),
                                ("r3", "b", 1)),
        "sellers": _frame(spark, "sellers", ("s1", "01", "x", "SP"), ("s2", "01", "x", "SP"),
                          ("s3", "01", "x", "SP")),
    }


def test_order_mart(spark):
    t = _tables(spark)
    mart = order_mart(t["shop_orders"], t["order_items"], t["order_payments"], t["customers"],
                      t["order_reviews"]).drop("purchased_at", "delivered_at")
    assert sorted(map(tuple, mart.collect())) == [
        ("a", "delivered", "u1", "SP", 3, 15.0, 4.0, 19.0, 2, 3.5),
        ("b", "created", None, None, 1, 3.0, 1.0, 4.0, 1, 1.0),
        ("c", "delivered", "u1", "SP", 1, None, 1.0, 1.0, 0, None),
        ("d", "created", "u1", "SP", 1, 4.0, 0.5, None, 0, None),
        ("e", "created", "u1", "SP", 0, None, None, 7.0, 0, None)]


def test_seller_scorecard(spark):
    t = _tables(spark)
    card = seller_scorecard(t["sellers"], t["order_items"], t["shop_orders"], t["order_reviews"])
    assert sorted(map(tuple, card.collect())) == [
        ("s1", 3, 4, 18.0, 2, 1, 3, 8 / 3), ("s2", 3, 3, 5.0, 1, 1, 2, 3.5),
        ("s3", 0, 0, 0.0, 0, 0, 0, None)]


def test_silver_loss_report(spark):
    report = {r.outcome: tuple(r)[1:] for r in silver_loss_report(_tables(spark)).collect()}
    # Order a has item rows 2 + 1 of p1 and one of p2, which has two product rows.
    assert report == {"no_order": (2, 2.0, 0.0), "no_items": (1, 7.0, 0.0), "no_product": (1, 1.0, 0.0),
                      "no_customer": (1, 4.0, 0.0), "no_payment": (1, 0.0, 0.0),
                      "in_silver": (1, 19.0, 95.0)}
