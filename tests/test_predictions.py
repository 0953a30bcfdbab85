"""Recommendations and forecasts: their rules on rows made up for the tests, and their quality on later sales."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from strata import jobs
from strata.plans import forecasts, returns


@pytest.fixture(scope="module")
def run(spark, data_root):
    return jobs.current(spark, f"{data_root}/sf0.01")


@pytest.mark.parametrize("cutoff", [None, dt.date(2023, 10, 1), dt.date(2022, 4, 1)])
def test_forecasts_beat_last_years_months(run, cutoff):
    sales, products = run.table("silver", "crm_sales_details"), run.table("silver", "crm_prd_info")
    got = forecasts.product_demand_forecast(sales, products, cutoff).collect()
    assert all(r.forecast_units >= 0 for r in got)
    start = min(r.month for r in got)
    assert start == (cutoff or dt.date(2024, 4, 1))
    known = {r[0] for r in products.select("prd_key").distinct().collect()}
    units, before = defaultdict(int), set()
    for number, day, quantity in sales.filter("sls_order_dt is not null").select("sls_prd_key", "sls_order_dt", "sls_quantity").collect():
        units[number, day.replace(day=1)] += quantity
        if day < start and number in known:
            before.add(number)
    assert {(r.product_number, r.month) for r in got} == {(n, start.replace(month=start.month + i)) for n in before for i in range(3)}
    error = sum(abs(r.forecast_units - units[r.product_number, r.month]) for r in got)
    usual = sum(abs(units[r.product_number, r.month.replace(year=r.month.year - 1)] - units[r.product_number, r.month]) for r in got)
    assert error <= usual


def test_forecasts_ignore_later_lines_and_start_small(spark):
    lines = [("p", dt.date(2024, 3, 5), 6), ("p", dt.date(2024, 4, 5), 2), ("q", dt.date(2024, 5, 1), 99), ("x", dt.date(2024, 3, 1), 1), ("p", None, 50)]
    sales = spark.createDataFrame(lines, "sls_prd_key string, sls_order_dt date, sls_quantity int")
    products = spark.createDataFrame([("p",), ("p",), ("q",)], "prd_key string")
    got = forecasts.product_demand_forecast(sales, products, dt.date(2024, 5, 1)).collect()
    assert {tuple(r) for r in got} == {("p", dt.date(2024, m, 1), 4.0) for m in (5, 6, 7)}
    assert forecasts.product_demand_forecast(sales.limit(0), products).count() == 0


@pytest.mark.parametrize("cutoff", [None, dt.date(2023, 10, 1)])
def test_return_probabilities_beat_the_mean(run, cutoff):
    fact = run.table("gold", "fact_sales")
    got = {r.customer_key: r for r in returns.customer_return_forecast(fact, cutoff).collect()}
    start = cutoff or dt.date(2024, 4, 1)
    last, back = {}, set()
    for customer, day in fact.filter("order_date is not null and customer_key is not null").select("customer_key", "order_date").collect():
        if day < start:
            last[customer] = max(day, last.get(customer, day))
        elif day < start.replace(month=(start.month + 2) % 12 + 1, year=start.year + (start.month > 9)):
            back.add(customer)
    assert {c: r.last_order_date for c, r in got.items()} == last
    assert len(back & set(last)) >= 500
    mean = len(back & set(last)) / len(last)
    error = sum((r.return_probability - (c in back)) ** 2 for c, r in got.items()) / len(last)
    assert error <= 0.97 * mean * (1 - mean)


def test_return_probabilities_use_earlier_lines_only(spark):
    rows = [(1, "a", dt.date(2024, 1, 5)), (1, "b", dt.date(2024, 3, 9)), (2, "c", dt.date(2024, 2, 1)), (3, "d", dt.date(2024, 5, 2)),
            (None, "e", dt.date(2024, 1, 1)), (4, "f", None)]
    schema = "customer_key long, order_number string, order_date date"
    day = dt.date(2024, 5, 1)
    got = returns.customer_return_forecast(spark.createDataFrame(rows, schema), day).collect()
    again = returns.customer_return_forecast(spark.createDataFrame([*rows[:3] * 3, (1, "z", day)], schema), day).collect()
    assert sorted(got) == sorted(again) and {(r[0], r[1]) for r in got} == {(1, rows[1][2]), (2, rows[2][2])}
    assert all(0 < r.return_probability < 1 for r in got)
    assert {r[2] for r in returns.customer_return_forecast(spark.createDataFrame(rows[:1], schema), dt.date(2024, 2, 1)).collect()} == {0.5}
    assert returns.customer_return_forecast(spark.createDataFrame([], schema)).count() == 0
