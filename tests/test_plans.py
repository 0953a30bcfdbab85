"""Physical plans: pruned and pushed-down scans, no Python in the hot path,
no single-partition work over whole tables."""

from __future__ import annotations

import pytest

from strata import jobs
from strata.plans import analytics, explore, gold, reports, silver
from strata.sources import Sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def run(spark, data_root):
    return jobs.current(spark, f"{data_root}/sf0.001")


def test_silver_sales_is_one_codegen_projection(spark, data_root):
    import datetime as dt

    from strata.plans import bronze

    raw = Sources.parquet_dir(spark, f"{data_root}/sf0.001").read("crm_sales_details")
    plan = _plan(silver.silver_sales(bronze.bronze_sales(raw), dt.datetime(2024, 7, 1)))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan


def test_measures_read_only_their_columns(run):
    plan = _plan(explore.total_sales(run.table("gold", "fact_sales")))
    assert "ReadSchema: struct<sales_amount:bigint>" in plan


def test_dated_filters_reach_the_scan(run):
    plan = _plan(analytics.monthly_sales_trend(run.table("gold", "fact_sales")))
    assert "IsNotNull(order_date)" in plan
    assert "EvalPython" not in plan


def test_lookup_attributes_join_after_aggregation(run):
    plan = _plan(explore.revenue_by_category(run.table("gold", "fact_sales"), run.table("gold", "dim_products")))
    # The fact is aggregated per product key before the category join.
    assert plan.index("BroadcastHashJoin") < plan.rindex("HashAggregate")


def _scans(df, column: str) -> int:
    return sum("FileScan parquet" in line and column in line for line in _plan(df).splitlines())


def test_lookups_too_large_to_broadcast_read_their_input_once(run, monkeypatch):
    fact, customers = run.table("gold", "fact_sales"), run.table("gold", "dim_customers")
    products, sales = run.table("gold", "dim_products"), run.table("silver", "crm_sales_details")
    want = {q: q(fact, customers).collect() for q in (explore.revenue_by_customer, explore.items_sold_by_country)}
    monkeypatch.setattr("strata.operators.joins.fits_broadcast", lambda *sizes: False)
    built = gold.fact_sales(sales, products, customers)
    assert _scans(built, "sls_ord_num") == 1
    assert built.exceptAll(fact.select(built.columns)).isEmpty() and built.count() == fact.count()
    for query, rows in want.items():
        found = query(fact, customers)
        assert _scans(found, "sales_amount" if query is explore.revenue_by_customer else "quantity") == 1
        assert sorted(map(str, found.collect())) == sorted(map(str, rows))


def test_dense_keys_keep_rows_off_a_single_partition(spark):
    from pyspark.sql import functions as F

    from strata.operators import dense_keys

    df = spark.range(1000).select((F.col("id") * 7 % 1000).alias("v"))
    plan = dense_keys(df, [F.asc("v")], "k", num_ranges=4)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    # The range-partitioned, numbered rows come from the checkpoint, not recomputed.
    assert any("Scan ExistingRDD" in line for line in lines)
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            depth = len(line) - len(line.lstrip(" :+-"))
            ancestors = [
                earlier for earlier in lines[:i] if len(earlier) - len(earlier.lstrip(" :+-")) < depth
            ]
            # The only single-partition step is the per-range offsets table, which is broadcast.
            assert any("BroadcastExchange" in a for a in ancestors)


def test_customer_report_passes_on_one_row_per_customer(run):
    fact = run.table("gold", "fact_sales")
    plan = _plan(reports.report_customers(fact, run.table("gold", "dim_customers"), run.params.as_of))
    assert "partial_collect_set(order_number" in plan
    assert "partial_collect_set(product_key" in plan


def test_customer_scores_pass_on_one_row_per_customer(run, monkeypatch):
    fact, plans = run.table("gold", "fact_sales"), []
    checkpoint = type(fact).checkpoint
    monkeypatch.setattr(type(fact), "checkpoint", lambda df, eager=True: plans.append(_plan(df)) or checkpoint(df, eager))
    analytics.customer_rfm(fact)
    assert "partial_collect_set(order_number" in plans[0]
