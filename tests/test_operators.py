"""Operators: dense keys, deduplication plans, size-checked and skew-aware joins, top-k."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.joins import frequent_keys
from strata.operators import dense_keys, latest_per_key, left_join_lookup, measures_of_small_groups, measures_with_distinct, rows_up_to, top_k
from strata.plans.reports import report_products


def test_dense_keys_match_global_row_number(spark):
    rows = [(i % 7, f"n{(i * 37) % 101}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string, c int").repartition(5)
    order = [F.asc_nulls_first("a"), F.asc_nulls_first("b"), F.asc_nulls_first("c")]
    keyed = dense_keys(df, order, "k", num_ranges=4)
    expected = df.withColumn("k", F.row_number().over(Window.orderBy(*order)))
    assert sorted(keyed.select("k", "a", "b", "c").collect()) == sorted(expected.select("k", "a", "b", "c").collect())


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    values=st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=0, max_size=40),
    parts=st.integers(1, 6),
)
def test_dense_keys_are_one_to_n_for_any_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, i int").repartition(parts)
    keyed = dense_keys(df, [F.asc_nulls_first("v"), F.asc("i")], "k", num_ranges=3).collect()
    assert sorted(r.k for r in keyed) == list(range(1, len(values) + 1))
    by_key = sorted(keyed, key=lambda r: r.k)
    ordered = sorted(((r.v is not None, r.v if r.v is not None else 0, r.i) for r in by_key))
    assert [(r.v is not None, r.v if r.v is not None else 0, r.i) for r in by_key] == ordered


def test_latest_per_key_limits_rows_before_the_shuffle(spark):
    df = spark.createDataFrame([(1, 3), (1, 5), (2, 1), (None, 9)], "k int, v int")
    out = latest_per_key(df, "k", [F.desc("v")])
    assert sorted(tuple(r) for r in out.collect()) == [(1, 5), (2, 1)]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def _join_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_lookup_join_paths_agree(spark):
    # One hot key holding most rows, NULL keys and a repeated lookup key.
    left = spark.createDataFrame(
        [("hot", i) for i in range(300)] + [(None, i) for i in range(20)] + [("a", 1), ("b", 2), ("zz", 3)],
        "lk string, v int",
    )
    right = spark.createDataFrame([("hot", "H"), ("a", "A1"), ("a", "A2"), ("b", "B")], "rk string, label string")
    plain = left.join(right, F.col("lk") == F.col("rk"), "left")
    broadcast = left_join_lookup(left, right, "lk", "rk")
    skewed = left_join_lookup(left, right, "lk", "rk", broadcast_rows=0)
    assert _join_rows(broadcast) == _join_rows(plain)
    assert _join_rows(skewed) == _join_rows(plain)
    assert skewed.count() == 300 + 20 + 2 + 1 + 1
    assert frequent_keys(left, "lk", share=0.2) == ["hot"]
    assert frequent_keys(left.limit(0), "lk") == []


def test_top_k_orders_ties_and_nulls(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), (None, 5), ("c", None), ("d", 1)], "name string, x int")
    top = top_k(df, [F.desc_nulls_last("x"), F.asc_nulls_first("name")], 3).collect()
    assert [r.name for r in top] == [None, "a", "b"]
    bottom = top_k(df, [F.asc_nulls_first("x"), F.asc_nulls_first("name")], 2).collect()
    assert [r.name for r in bottom] == ["c", "d"]


def test_rows_up_to_a_value_across_blocks(spark):
    values = [5] * 300 + list(range(-20, 20)) + [None, None]
    got = rows_up_to(spark.createDataFrame([(v,) for v in values], "v int"), "v", "n", block_bits=2).collect()
    known = [v for v in values if v is not None]
    assert sorted(map(tuple, got)) == [(v, sum(x <= v for x in known)) for v in sorted(set(known))]


def test_distinct_counts_do_not_repeat_the_measures_for_every_row(spark):
    rows = [(i % 4 or None, i % 3 or None, f"o{i % 5}", None if i % 4 == 1 else i) for i in range(60)]
    df = spark.createDataFrame(rows, "k int, a int, b string, v int")
    out = measures_with_distinct(df, "k", [F.sum("v").alias("total"), F.min("v").alias("least")], {"as": "a", "bs": "b"})
    expected = df.groupBy("k").agg(F.sum("v"), F.min("v"), F.count_distinct("a"), F.count_distinct("b"))
    assert set(map(tuple, out.select("k", "total", "least", "as", "bs").collect())) == set(map(tuple, expected.collect()))
    assert out.count() == 4
    assert "Expand" not in out._jdf.queryExecution().executedPlan().toString()


def test_product_report_counts_orders_and_customers_apart(spark):
    fact = spark.createDataFrame(
        [("o1", 1, 7, dt.date(2024, 1, 5), 10, 1), ("o1", 1, 7, dt.date(2024, 1, 5), 10, 1), ("o2", 1, None, dt.date(2024, 3, 5), 20, 2)],
        "order_number string, product_key bigint, customer_key bigint, order_date date, sales_amount int, quantity int")
    products = spark.createDataFrame([(1, "Tent", "Outdoor", "Tents", 5)], "product_key bigint, product_name string, category string, subcategory string, cost int")
    report = report_products(fact, products, dt.date(2024, 5, 1))
    assert report.select("total_orders", "total_customers", "total_sales", "total_quantity").collect() == [(2, 1, 40, 4)]
    assert "Expand" not in report._jdf.queryExecution().executedPlan().toString()


def test_small_groups_are_counted_by_sets_and_large_ones_apart(spark):
    # Customers with one to four lines each, one with very many, and lines without a customer.
    rows = [(i // 4, f"o{i % 7}", i % 3 or None, i) for i in range(6000)]
    rows += [(-1, f"o{i}", i, None) for i in range(700)] + [(None, f"o{i % 50}", i % 9, i) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, a string, b int, v int")
    out = measures_of_small_groups(df, "k", [F.sum("v").alias("total")], {"as": "a", "bs": "b"})
    expected = df.groupBy("k").agg(F.sum("v"), F.count_distinct("a"), F.count_distinct("b"))
    assert sorted(map(str, out.collect())) == sorted(map(str, expected.toDF("k", "total", "as", "bs").collect()))
    nothing = measures_of_small_groups(df.limit(0), "k", [F.sum("v").alias("total")], {"as": "a"})
    assert nothing.collect() == []
