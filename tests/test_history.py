"""Sales attributed to product versions, customer cohorts and fulfilment times on invented rows."""

from __future__ import annotations

import datetime as dt
import decimal

from strata.plans import analytics

D = dt.date


def test_sales_meet_the_version_valid_on_their_order_date(spark):
    versions = spark.createDataFrame(
        [(1, "X-1", D(2019, 3, 1), D(2020, 2, 29), 3), (2, "X-1", D(2020, 3, 1), None, 4)],
        "prd_id long, prd_key string, prd_start_dt date, prd_end_dt date, prd_cost long",
    )
    sales = spark.createDataFrame(
        [("X-1", D(2020, 2, 29), 10, 1), ("X-1", D(2020, 3, 1), 20, 2), ("X-1", D(2019, 1, 1), 5, 1),
         ("Y-9", D(2020, 1, 1), 7, 1), ("X-1", None, 99, 9)],
        "sls_prd_key string, sls_order_dt date, sls_sales long, sls_quantity int",
    )
    for limit in (1000, 0):
        out = analytics.product_version_sales(sales, versions, broadcast_rows=limit)
        rows = {r.prd_id: (r.order_lines, r.total_sales, r.total_quantity) for r in out.collect()}
        assert rows == {1: (1, 10, 1), 2: (1, 20, 2), None: (2, 12, 2)}


def test_cohorts_count_returning_customers(spark):
    fact = spark.createDataFrame(
        [(1, D(2020, 1, 5)), (1, D(2020, 1, 20)), (1, D(2020, 3, 2)), (2, D(2020, 1, 9)), (3, D(2020, 2, 1)),
         (None, D(2020, 1, 1)), (4, None)],
        "customer_key long, order_date date",
    )
    rows = [tuple(r) for r in analytics.customer_cohorts(fact).collect()]
    assert rows == [
        ("2020-01-01", 0, 2, 2, decimal.Decimal("1.0000")),
        ("2020-01-01", 2, 1, 2, decimal.Decimal("0.5000")),
        ("2020-02-01", 0, 1, 1, decimal.Decimal("1.0000")),
    ]


def test_fulfilment_times_per_month(spark):
    sales = spark.createDataFrame(
        [(D(2020, 1, 1), D(2020, 1, 3), D(2020, 1, 2)), (D(2020, 1, 10), D(2020, 1, 9), D(2020, 1, 20)),
         (D(2020, 1, 15), None, D(2020, 1, 20)), (None, D(2020, 1, 1), None)],
        "sls_order_dt date, sls_ship_dt date, sls_due_dt date",
    )
    row = analytics.order_fulfilment_times(sales).collect()
    assert [tuple(r) for r in row] == [(2020, 1, 3, decimal.Decimal("0.50"), 2, 1, 1)]


def test_margins_use_the_cost_of_the_valid_version(spark):
    versions = spark.createDataFrame(
        [(1, "X-1", D(2019, 3, 1), D(2020, 2, 29), 10), (2, "X-1", D(2020, 3, 1), None, 12)],
        "prd_id long, prd_key string, prd_start_dt date, prd_end_dt date, prd_cost long",
    )
    sales = spark.createDataFrame(
        [("X-1", D(2020, 2, 29), 10, 1), ("X-1", D(2020, 3, 1), 20, 2), ("Y-9", D(2020, 1, 1), 7, 1)],
        "sls_prd_key string, sls_order_dt date, sls_sales long, sls_quantity int",
    )
    for limit in (1000, 0):
        rows = {
            r.prd_id: (r.total_sales, r.total_cost, r.margin, r.margin_rate)
            for r in analytics.product_margins(sales, versions, broadcast_rows=limit).collect()
        }
        assert rows == {
            1: (10, 10, 0, decimal.Decimal("0.0000")),
            2: (20, 24, -4, decimal.Decimal("-0.2000")),
            None: (7, None, None, None),
        }
