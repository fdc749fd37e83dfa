"""Forecasts of orders per day, against a plain mean and on made-up weeks."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from strata.plans.forecast import daily_orders_forecast, orders_per_day, predict_daily_orders
from strata.sources.tables import read_tables
from tests.conftest import data_root

DAY = dt.timedelta(days=1)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_checked_days_against_the_mean_of_the_weeks_before(spark, folder, workdir):
    orders_per_day(*read_tables(spark, os.path.join(data_root(), folder), "shop_orders", "customers")) \
        .write.parquet(f"{workdir}/daily")
    daily = spark.read.parquet(f"{workdir}/daily")
    seen = {(r.state, r.day): r.n_orders for r in daily.collect()}
    states, last = {state for state, _ in seen}, max(day for _, day in seen)
    found = {(r.state, r.day): r for r in daily_orders_forecast(daily, f"{workdir}/model").collect()}
    assert set(found) == {(state, last + i * DAY) for state in states for i in range(-27, 29)}
    checked = [r for r in found.values() if r.day <= last]
    assert all(r.n_orders == seen.get((r.state, r.day), 0) for r in checked)
    assert all(r.n_orders is None for r in found.values() if r.day > last)
    assert all(0 <= r.predicted_orders < float("inf") for r in found.values())
    plain = {state: sum(seen.get((state, last - i * DAY), 0) for i in range(28, 84)) / 56 for state in states}
    error = sum((r.predicted_orders - r.n_orders) ** 2 for r in checked)
    assert error <= 1.1 * sum((plain[r.state] - r.n_orders) ** 2 for r in checked)


def test_days_of_the_week_new_states_and_the_checked_days(spark, workdir):
    """Made-up state A buys 500 times on Sundays and 100 times on other days; B appears in the last week."""
    first = dt.date(2021, 1, 1)
    days = [first + i * DAY for i in range(364)]
    rows = [("A", day, 500 if day.weekday() == 6 else 100) for day in days] + [("B", days[-1], 1_000)]
    daily = spark.createDataFrame(rows, "state string, day date, n_orders long")
    found = {(r.state, r.day): r for r in daily_orders_forecast(daily, f"{workdir}/model").collect()}
    for i in range(-27, 1):
        day = days[-1] + i * DAY
        assert found["A", day].predicted_orders == pytest.approx(500 if day.weekday() == 6 else 100, rel=0.25)
        assert found["B", day].predicted_orders == 0
    assert found["B", days[-1] + DAY].predicted_orders > 0
    again = predict_daily_orders(spark.createDataFrame([("A", dt.date(2022, 5, 1)), ("C", dt.date(2022, 5, 1)),
                                                        (None, dt.date(2022, 5, 1))], "state string, day date"),
                                 f"{workdir}/model/coming")
    assert {r.state: r.predicted_orders > 0 for r in again.collect()} == {"A": True, "C": False, None: False}


def test_no_orders(spark, workdir):
    daily = spark.createDataFrame([], "state string, day date, n_orders long")
    assert daily_orders_forecast(daily, f"{workdir}/model").collect() == []
