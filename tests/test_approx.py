"""Approximate distinct counts stay within 5% (at least 1) of the exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata import jobs
from strata.plans import analytics


def _within(estimate: int, exact: int) -> bool:
    return estimate >= 0 and abs(estimate - exact) <= max(1, 0.05 * exact)


def test_monthly_customers_estimate(spark, data_root):
    sf = f"{data_root}/sf0.01"
    exact = {(r.order_year, r.order_month): (r.total_sales, r.total_customers) for r in jobs.monthly_sales_trend(spark, sf).collect()}
    approx = {(r.order_year, r.order_month): (r.total_sales, r.approx_customers) for r in jobs.approx_monthly_customers(spark, sf).collect()}
    assert exact.keys() == approx.keys()
    for key, (sales, customers) in exact.items():
        assert approx[key][0] == sales
        assert _within(approx[key][1], customers)


def test_product_reach_estimate(spark, data_root):
    sf = f"{data_root}/sf0.01"
    fact = jobs.current(spark, sf).table("gold", "fact_sales")
    exact = {
        r.product_key: r
        for r in fact.groupBy("product_key")
        .agg(
            F.sum("sales_amount").alias("s"),
            F.count_distinct("customer_key").alias("c"),
            F.count_distinct("order_number").alias("o"),
        )
        .collect()
    }
    approx = {r.product_key: r for r in jobs.approx_product_reach(spark, sf).collect()}
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        a = approx[key]
        assert a.total_sales == e.s
        assert _within(a.approx_customers, e.c) and _within(a.approx_orders, e.o)


def test_product_reach_keeps_the_sketches_of_a_product_together(spark):
    """Half of the lines are of one product and some have none; the others are dealt by product before they are counted."""
    lines = spark.range(4000).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 300, 7)) as product_key", "id % 900 as customer_key", "concat('SO', id % 1500) as order_number",
        "cast(id % 50 as int) as sales_amount")
    got = analytics.approx_product_reach(lines)
    plain = lines.groupBy("product_key").agg(
        F.sum("sales_amount").alias("total_sales"), F.approx_count_distinct("customer_key", analytics.APPROX_RSD),
        F.approx_count_distinct("order_number", analytics.APPROX_RSD))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, map(tuple, plain.collect())))
    assert "REPARTITION_BY_NUM" in got._jdf.queryExecution().executedPlan().toString()
