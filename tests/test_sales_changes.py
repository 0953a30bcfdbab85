"""Months restated from the change log: made-up lines, and the sums of the definition on the odd log."""

from __future__ import annotations

import datetime as dt
import os

from strata.plans import reference_sql
from strata.plans.sales_changes import sales_restatement
from tests.compare import diff, duck_connection

COLUMNS = ("chg_seq long, chg_dt int, chg_op string, sls_ord_num string, sls_line_num int, sls_prd_key string, sls_cust_id long, "
           "sls_order_dt int, sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int")


def _change(seq, day, op, order, date, amount):
    return (seq, day, op, order, 1, "p", 1, date, date, date, amount, 1, amount)


def test_lines_that_come_late_go_and_change(spark):
    log = [  # made up for the test
        _change(1, 20240105, "I", "kept", 20240105, 10),
        _change(2, 20240106, "I", "corrected", 20240106, 20), _change(3, 20240203, "U", "corrected", 20240106, 25),
        _change(4, 20240201, "I", "late", 20240131, 40),
        _change(5, 20240107, "I", "cancelled", 20240107, 80), _change(6, 20240301, "D", "cancelled", None, None),
        _change(7, 20240108, "I", "moved", 20240108, 160), _change(8, 20240209, "U", "moved", 20240208, 160),
        _change(9, 20240110, "I", "never", 20240110, 320), _change(10, 20240110, "D", "never", None, None),
        _change(12, 20240299, "U", "odd day", 20240220, 640), _change(11, 20240220, "I", "odd day", 20240220, 600),
        _change(13, 20240220, "I", "undated", None, 1280),
    ]
    rows = spark.createDataFrame([*log[::-1], *log[:5]], COLUMNS)
    got = [tuple(r) for r in sales_restatement(rows).collect()]
    assert got == [(dt.date(2024, 1, 1), 270, 40, 240, 5, 75), (dt.date(2024, 2, 1), 760, 0, 0, 40, 800)]
    assert sales_restatement(rows.limit(0)).count() == 0


def test_odd_log_matches_the_definition(spark, data_root):
    source = f"{data_root}/odd" if os.path.isdir(f"{data_root}/odd") else f"{data_root}/sf0.001"
    expected = duck_connection(source).execute(reference_sql.SALES_RESTATEMENT).fetchall()
    got = sales_restatement(spark.read.parquet(f"{source}/crm_sales_changes.parquet")).collect()
    assert expected and diff(got, expected) is None
    assert all(r.closed_sales + r.late_sales - r.withdrawn_sales + r.corrected_sales == r.current_sales for r in got)
