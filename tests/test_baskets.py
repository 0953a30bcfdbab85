"""Association rules against a brute-force version, on small orders made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from strata import jobs
from strata.plans import baskets


def _rules(orders, support, confidence):
    counts = Counter(s for items in orders for n in range(1, len(items) + 1) for s in combinations(sorted(items), n))
    total, out = len(orders), {}
    for items, n in counts.items():
        for one in items if len(items) > 1 else ():
            rest = tuple(i for i in items if i != one)
            if n >= Fraction(support) * total and Fraction(n, counts[rest]) >= Fraction(confidence):
                out[rest, one] = (n, n / counts[rest], n / counts[rest] / (counts[one,] / total))
    return out


def _found(rules):
    return {(tuple(r.antecedent), r.consequent): (r.orders, r.confidence, r.lift) for r in rules.collect()}


def _close(got, want):
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-12) for k in want)


@pytest.mark.parametrize(("support", "confidence"), [("0.1", "0.5"), ("0.07", "0.3"), ("0.01", "0")])
def test_rules_equal_brute_force(spark, support, confidence):
    rng = random.Random(4)
    orders = [set(rng.sample("abcdefgh", rng.choice([1, 2, 3, 5]))) | ({"a", "é"} if rng.random() < 0.3 else set()) for _ in range(100)]
    table = spark.createDataFrame([(list(o),) for o in orders], "items array<string>")
    want = _rules(orders, support, confidence)
    assert any(len(rest) > (support == "0.01") for rest, _ in want)
    _close(_found(baskets.basket_rules(table, support, confidence)), want)


def test_thresholds_are_met_exactly(spark):
    # 3 of 30 orders are exactly 0.1 of them, and 3 of 10 exactly 0.3, though not as floating-point numbers
    orders = [["a", "b"]] * 3 + [["a"]] * 7 + [["c"]] * 20
    table = spark.createDataFrame([(o,) for o in orders], "items array<string>")
    assert ("a",) in {k[0] for k in _found(baskets.basket_rules(table, 0.1, 0.3))}
    assert ("a",) not in {k[0] for k in _found(baskets.basket_rules(table, 0.1, 0.31))}
    assert not _found(baskets.basket_rules(table, 0.11, 0.3))


def test_an_order_of_thousands_of_products_does_not_explode(spark):
    orders = [[f"p{i}" for i in range(5000)]] + [["p1", "p2"]] * 50 + [["p3"]] * 50
    table = spark.createDataFrame([(o,) for o in orders], "items array<string>")
    assert _found(baskets.basket_rules(table, 0.1, 0.5)).keys() == {(("p1",), "p2"), (("p2",), "p1")}


def test_baskets_hold_each_product_number_once(spark):
    fact = spark.createDataFrame(
        [("o1", 1), ("o1", 1), ("o1", 2), ("o1", 3), ("o2", None), (None, 1), ("o3", 9), ("o4", 3)], "order_number string, product_key long")
    products = spark.createDataFrame([(1, "x"), (2, "x"), (3, "y"), (4, None)], "product_key long, product_number string")
    got = {r.order_number: sorted(r["items"]) for r in baskets.order_baskets(fact, products).collect()}
    assert got == {"o1": ["x", "y"], "o4": ["y"]}


def test_no_orders_give_no_rules(spark):
    assert baskets.basket_rules(spark.createDataFrame([], "items array<string>")).count() == 0


def test_rules_over_the_stored_fact(spark, data_root):
    source = f"{data_root}/sf0.01"
    got = _found(jobs.basket_rules(spark, source))
    run = jobs.current(spark, source)
    rows = run.table("gold", "fact_sales").join(run.table("gold", "dim_products"), "product_key").select("order_number", "product_number")
    orders = {}
    for order, product in rows.collect():
        if order is not None and product is not None:
            orders.setdefault(order, set()).add(product)
    want = _rules(list(orders.values()), "0.001", "0.1")
    assert want
    _close(got, want)
