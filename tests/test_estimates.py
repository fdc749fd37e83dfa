"""Jobs without a single exact answer, checked on the real tables against
exact computations in DuckDB or plain Python."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from strata.plans import graph, sketches, silver
from strata.plans.duckdb_sql import FACT_ORDERS_CTES, parse_ts, state_code
from strata.streaming import jobs as streaming
from tests.conftest import data_root, duck

FOLDERS = ["sf0.01", "odd"]


def _folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_buyers_within_bounds(spark, folder):
    got = {r.state: r.approx_buyers for r in
           sketches.approx_distinct_buyers_by_state_job(spark, _folder(folder)).collect()}
    exact = dict(duck(_folder(folder)).sql(
        f"SELECT {state_code('customer_state')}, count(DISTINCT customer_unique_id) "
        "FROM customers GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for state, n in exact.items():
        if n < 100:
            assert got[state] == n
        else:
            assert abs(got[state] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_value_quantiles_within_rank_bounds(spark, folder):
    got = sketches.approx_order_value_quantiles_by_state_job(spark, _folder(folder)).collect()
    values = {}
    rows = duck(_folder(folder)).sql(
        FACT_ORDERS_CTES + " SELECT customer_state, payment_value FROM (SELECT DISTINCT order_id, "
        "customer_state, payment_value FROM fact WHERE payment_value IS NOT NULL)").fetchall()
    for state, value in rows:
        values.setdefault(state, []).append(value)
    assert {r.customer_state for r in got} == set(values)
    for r in got:
        ordered = sorted(values[r.customer_state])
        n = len(ordered)
        assert r.n_orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, x in enumerate(ordered) if x == v]
            assert positions, (r.customer_state, q)
            slack = max(0.01 * n, 1)
            assert any(abs(p - q * n) <= slack for p in positions), (r.customer_state, q)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_products_within_bounds(spark, folder):
    got = {r.product_id: r.approx_items for r in
           sketches.approx_top_products_job(spark, _folder(folder)).collect()}
    counts = dict(duck(_folder(folder)).sql(
        "SELECT product_id, count(*) FROM (SELECT DISTINCT * FROM order_items) "
        "WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    total = sum(counts.values())
    assert {p for p, c in counts.items() if c >= 0.01 * total} <= set(got)
    for p, est in got.items():
        assert counts[p] >= 0.005 * total and abs(est - counts[p]) <= 0.005 * total


@pytest.mark.parametrize("folder", FOLDERS)
def test_components_match_union_find(spark, folder):
    rows = duck(_folder(folder)).sql(
        "SELECT order_id, product_id FROM order_items WHERE product_id IS NOT NULL").fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for order, product in rows:
        find(product)
        if order in first:
            a, b = find(first[order]), find(product)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[order] = product
    got = {r.product_id: r.component_id for r in
           graph.co_purchase_components_job(spark, _folder(folder)).collect()}
    assert got == {p: find(p) for p in parent}


@pytest.mark.parametrize("folder", FOLDERS)
def test_hourly_counts_equal_exact_counts_of_closed_hours(spark, folder):
    got = {r.hour_start.replace(tzinfo=None): r.n_orders for r in
           streaming.stream_hourly_orders_watermarked_job(spark, _folder(folder))
           .select(F.col("hour_start").cast("timestamp_ntz").alias("hour_start"), "n_orders")
           .collect()}
    con = duck(_folder(folder))
    ts = parse_ts("order_purchase_timestamp")
    exact = dict(con.sql(
        f"WITH t AS (SELECT order_id, {ts} AS ts FROM shop_orders WHERE {ts} IS NOT NULL) "
        "SELECT date_trunc('hour', ts), count(DISTINCT order_id) FROM t "
        "WHERE date_trunc('hour', ts) + INTERVAL 1 HOUR <= "
        "(SELECT max(ts) FROM t) - INTERVAL 1 DAY GROUP BY 1").fetchall())
    assert got == exact
