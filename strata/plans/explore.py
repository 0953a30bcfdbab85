"""Exploratory measures, breakdowns and rankings over the star schema.

Breakdowns by a dimension attribute aggregate the fact on its surrogate key
first - partial aggregation collapses the fact to one row per key per task -
then attach the attribute to that small result and aggregate again. The
large fact is never joined row by row just to be summed.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import round_half_away_div, whole_years
from strata.operators import left_join_lookup, top_k


def _attributes(dim: DataFrame, key: str, *cols: str) -> DataFrame:
    return dim.select(F.col(key).alias("_key"), *cols)


def _per_key(fact: DataFrame, key: str, *aggs) -> DataFrame:
    return fact.groupBy(key).agg(*aggs)


def customer_countries(customers: DataFrame) -> DataFrame:
    """Distinct country values; NULL (no location) and 'n/a' are separate rows."""
    return customers.select("country").distinct()


def product_hierarchy(products: DataFrame) -> DataFrame:
    """Distinct (category, subcategory, product_name), sorted ascending, NULL first."""
    return (
        products.select("category", "subcategory", "product_name")
        .distinct()
        .orderBy(*[F.asc_nulls_first(c) for c in ("category", "subcategory", "product_name")])
    )


def order_date_range(fact: DataFrame) -> DataFrame:
    """First and last order date and the completed years between them."""
    return fact.agg(
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date")
    ).select(
        "first_order_date",
        "last_order_date",
        whole_years("first_order_date", "last_order_date").alias("order_range_years"),
    )


def customer_age_range(customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Oldest and youngest birth dates and the ages they give at ``as_of``."""
    return customers.agg(
        F.min("birthdate").alias("oldest_birthdate"), F.max("birthdate").alias("youngest_birthdate")
    ).select(
        "oldest_birthdate",
        whole_years("oldest_birthdate", F.lit(as_of)).alias("oldest_age"),
        "youngest_birthdate",
        whole_years("youngest_birthdate", F.lit(as_of)).alias("youngest_age"),
    )


def total_sales(fact: DataFrame) -> DataFrame:
    return fact.agg(F.sum("sales_amount").cast("bigint").alias("total_sales"))


def total_quantity(fact: DataFrame) -> DataFrame:
    return fact.agg(F.sum("quantity").cast("bigint").alias("total_quantity"))


def average_price(fact: DataFrame) -> DataFrame:
    """Exact mean line price, rounded half away from zero."""
    return fact.agg(
        round_half_away_div(F.sum("price"), F.count("price")).alias("avg_price")
    )


def order_counts(fact: DataFrame) -> DataFrame:
    """Order lines with a number, and distinct order numbers."""
    return fact.agg(
        F.count("order_number").alias("total_order_lines"),
        F.count_distinct("order_number").alias("total_orders"),
    )


def product_counts(products: DataFrame) -> DataFrame:
    return products.agg(
        F.count("product_name").alias("named_products"), F.count("product_key").alias("total_products")
    )


def customer_count(customers: DataFrame) -> DataFrame:
    return customers.agg(F.count("customer_id").alias("total_customers"))


def ordering_customer_count(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count_distinct("customer_key").alias("total_customers"))


def key_metrics(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Six headline measures as (measure_name, measure_value) rows.

    One aggregate per table; the fact measures come from a single scan.
    """
    fact_measures = fact.agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        round_half_away_div(F.sum("price"), F.count("price")).alias("avg_price"),
        F.count_distinct("order_number").cast("bigint").alias("total_orders"),
    )
    labels = {
        "total_sales": "Total Sales",
        "total_quantity": "Total Quantity",
        "avg_price": "Avg Price",
        "total_orders": "Total Nr. Orders",
    }
    measure = None
    for column, label in labels.items():
        cond = F.col("measure_name") == F.lit(column)
        measure = F.when(cond, F.lit(label)) if measure is None else measure.when(cond, F.lit(label))
    parts = [
        fact_measures.unpivot([], list(labels), "measure_name", "measure_value").select(
            measure.alias("measure_name"), "measure_value"
        ),
        products.agg(F.count("product_key").alias("measure_value")).select(
            F.lit("Total Nr. Products").alias("measure_name"), "measure_value"
        ),
        customers.agg(F.count("customer_id").alias("measure_value")).select(
            F.lit("Total Nr. Customers").alias("measure_name"), "measure_value"
        ),
    ]
    return reduce(DataFrame.unionByName, parts).select(
        "measure_name", F.col("measure_value").cast("bigint").alias("measure_value")
    )


def customers_by_country(customers: DataFrame) -> DataFrame:
    return (
        customers.groupBy("country")
        .agg(F.count("customer_key").alias("total_customers"))
        .orderBy(F.desc("total_customers"))
    )


def customers_by_gender(customers: DataFrame) -> DataFrame:
    return customers.groupBy("gender").agg(F.count("customer_key").alias("total_customers"))


def products_by_category(products: DataFrame) -> DataFrame:
    return (
        products.groupBy("category")
        .agg(F.count("product_key").alias("total_products"))
        .orderBy(F.desc("total_products"))
    )


def avg_cost_by_category(products: DataFrame) -> DataFrame:
    """Exact mean cost per category, rounded half away from zero (spelling ``agv_cost`` kept)."""
    return (
        products.groupBy("category")
        .agg(round_half_away_div(F.sum("cost"), F.count("cost")).alias("agv_cost"))
        .orderBy(F.desc("agv_cost"))
    )


def _rollup_by_attribute(
    fact: DataFrame, dim: DataFrame, key: str, attributes: list[str], measure: str, out: str
) -> DataFrame:
    per_key = _per_key(fact, key, F.sum(measure).alias("_part"))
    joined = left_join_lookup(per_key, _attributes(dim, key, *attributes), key, "_key", grouped=True)
    return joined.groupBy(*attributes).agg(F.sum("_part").cast("bigint").alias(out))


def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per product category (unmatched and uncategorised lines: one NULL group)."""
    return _rollup_by_attribute(fact, products, "product_key", ["category"], "sales_amount", "total_revenue").orderBy(
        F.desc("total_revenue")
    )


def _revenue_per_customer(fact: DataFrame, customers: DataFrame) -> DataFrame:
    per_key = _per_key(fact, "customer_key", F.sum("sales_amount").cast("bigint").alias("total_revenue"))
    joined = left_join_lookup(
        per_key, _attributes(customers, "customer_key", "first_name", "last_name"), "customer_key", "_key", grouped=True
    )
    return joined.select("customer_key", "first_name", "last_name", "total_revenue")


def revenue_by_customer(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales per customer with names (unmatched lines: one NULL group), largest first."""
    return _revenue_per_customer(fact, customers).orderBy(F.desc("total_revenue"))


def items_sold_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Units sold per customer country, largest first."""
    return _rollup_by_attribute(
        fact, customers, "customer_key", ["country"], "quantity", "total_sold_items"
    ).orderBy(F.desc("total_sold_items"))


def revenue_by_product_name(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per product name: versions and keys sharing a name add up."""
    return _rollup_by_attribute(fact, products, "product_key", ["product_name"], "sales_amount", "total_revenue")


def top_products(fact: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The k product names with the highest revenue (ties: name ascending, NULL first)."""
    return top_k(
        revenue_by_product_name(fact, products),
        [F.desc_nulls_last("total_revenue"), F.asc_nulls_first("product_name")],
        k,
    )


def bottom_products(fact: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The k product names that sold with the lowest revenue (NULL revenue lowest)."""
    return top_k(
        revenue_by_product_name(fact, products),
        [F.asc_nulls_first("total_revenue"), F.asc_nulls_first("product_name")],
        k,
    )


def top_customers(fact: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest revenue (ties: key ascending, NULL first)."""
    return top_k(
        _revenue_per_customer(fact, customers),
        [F.desc_nulls_last("total_revenue"), F.asc_nulls_first("customer_key")],
        k,
    )


def customers_fewest_orders(fact: DataFrame, customers: DataFrame, k: int = 3) -> DataFrame:
    """The k customers with the fewest order lines (ties: key ascending, NULL first)."""
    per_key = _per_key(fact, "customer_key", F.count("order_number").alias("total_orders"))
    joined = left_join_lookup(
        per_key, _attributes(customers, "customer_key", "first_name", "last_name"), "customer_key", "_key", grouped=True
    ).select("customer_key", "first_name", "last_name", "total_orders")
    return top_k(joined, [F.asc("total_orders"), F.asc_nulls_first("customer_key")], k)
