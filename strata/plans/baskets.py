"""Which products are bought together: association rules over all orders.

Frequent item sets come from Spark's distributed FP-growth. Products that are too rare for any rule are left out
of a basket before item sets are formed, so an order of thousands of products costs no more than its frequent ones. Thresholds
are compared as whole numbers, and every rule is derived from the counts of its sets.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import left_join_lookup
from strata.sources.storage import ensure_checkpoint_dir

RULE_SCHEMA = "antecedent array<string>, consequent string, orders bigint, confidence double, lift double"


def order_baskets(fact: DataFrame, products: DataFrame) -> DataFrame:
    """The distinct product numbers of each order (``order_number``, ``items``); lines without either are left out."""
    numbers = products.select(F.col("product_key").alias("_key"), "product_number").filter("product_number is not null")
    lines = fact.select("order_number", "product_key").filter("order_number is not null and product_key is not null")
    matched = left_join_lookup(lines, numbers, "product_key", "_key").filter("product_number is not null")
    return matched.groupBy("order_number").agg(F.collect_set("product_number").alias("items"))


def _exact(share: float | str) -> Fraction:
    """The share as it is written: 0.001 is one thousandth."""
    return Fraction(str(share))


def frequent_item_sets(baskets: DataFrame, least: int, total: int) -> DataFrame:
    """``items`` (ascending) and ``orders`` of every set of products that ``least`` of ``total`` baskets hold."""
    # FP-growth rounds share * total up; half an order less gives the very number.
    growth = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total)
    found = growth.fit(baskets).freqItemsets
    return found.select(F.sort_array("items").alias("items"), F.col("freq").alias("orders"))


def basket_rules(baskets: DataFrame, min_support: float | str = 0.001, min_confidence: float | str = 0.1) -> DataFrame:
    """Rules "who buys ``antecedent`` also buys ``consequent``" that enough orders support.

    ``orders`` hold all of the products, ``confidence`` is their share of the orders with the antecedent, and ``lift``
    compares that with the consequent's share of all orders. Orders with one product count in all shares.
    """
    spark = baskets.sparkSession
    ensure_checkpoint_dir(spark)
    baskets = baskets.select("items").checkpoint()
    total = baskets.count()
    if not total:
        return spark.createDataFrame([], RULE_SCHEMA)
    support, confidence = _exact(min_support), _exact(min_confidence)
    least = max(1, -(-support.numerator * total // support.denominator))
    sets = frequent_item_sets(baskets, least, total).checkpoint()

    # Every part of a frequent set is frequent, so both sides of a rule are found among the sets.
    split = sets.filter(F.size("items") > 1).select(F.col("items").alias("_all"), "orders", F.explode("items").alias("consequent"))
    split = split.select(F.array_remove("_all", F.col("consequent")).alias("antecedent"), "consequent", "orders")
    parts = sets.select(F.col("items").alias("antecedent"), F.col("orders").alias("_with"))
    single = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("orders").alias("_bought"))
    rules = split.join(parts, "antecedent").join(single, "consequent")

    exact = "decimal(38,0)"
    enough = F.col("orders").cast(exact) * F.lit(confidence.denominator).cast("decimal(18,0)") >= F.col("_with").cast(exact) * F.lit(
        confidence.numerator).cast("decimal(18,0)")
    share = F.col("orders") / F.col("_with")
    return rules.filter(enough).select(
        "antecedent", "consequent", "orders", share.alias("confidence"), (share / (F.col("_bought") / F.lit(total))).alias("lift"))
