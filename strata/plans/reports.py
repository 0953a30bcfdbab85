"""Customer and product KPI reports over dated sales lines.

Both reports aggregate the fact on the surrogate key first (partial
aggregation on the map side), and only then attach dimension attributes to
the much smaller per-key result. A customer has few orders and products, which
are kept as sets; a product has very many, so its distinct counts are made one by one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import (
    age_group,
    customer_segment,
    floor_div,
    product_segment,
    round_half_away_div,
    whole_months,
    whole_years,
)
from strata.operators import left_join_lookup, measures_of_small_groups, measures_with_distinct


def _dated(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("order_date").isNotNull())


def report_customers(fact: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per customer key with dated sales (unmatched lines: one NULL row)."""
    measures = [
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.min("order_date").alias("_first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ]
    distinct = {"total_orders": "order_number", "total_products": "product_key"}
    per_key = measures_of_small_groups(_dated(fact), "customer_key", measures, distinct)
    attrs = customers.select(
        F.col("customer_key").alias("_key"),
        "customer_number",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        whole_years(F.col("birthdate"), F.lit(as_of)).alias("age"),
    )
    joined = left_join_lookup(per_key, attrs, "customer_key", "_key", grouped=True)
    lifespan = whole_months(F.col("_first_order_date"), F.col("last_order_date"))
    return joined.withColumn("lifespan", lifespan).select(
        "customer_key",
        "customer_number",
        "customer_name",
        "age",
        age_group("age").alias("age_group"),
        customer_segment("lifespan", "total_sales").alias("customer_segment"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        "total_sales",
        "total_quantity",
        F.col("total_products").cast("bigint").alias("total_products"),
        "last_order_date",
        whole_months(F.col("last_order_date"), F.lit(as_of)).alias("recency"),
        "lifespan",
        F.when(F.col("total_orders") == 0, F.lit(0))
        .otherwise(floor_div("total_sales", "total_orders"))
        .cast("bigint")
        .alias("avg_order_value"),
        F.when(F.col("lifespan") == 0, F.lit(0))
        .otherwise(floor_div("total_sales", "lifespan"))
        .cast("bigint")
        .alias("avg_monthly_spend"),
    )


def _unit_price(sales: F.Column, quantity: F.Column) -> F.Column:
    # Exact per-line price as a decimal; zero quantities are skipped.
    return F.when(quantity != 0, sales.cast("decimal(38,18)") / quantity.cast("decimal(10,0)"))


def report_products(fact: DataFrame, products: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per product key with dated sales (unmatched lines: one NULL row)."""
    measures = [
        F.min("order_date").alias("_first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.avg(_unit_price(F.col("sales_amount"), F.col("quantity"))).alias("_avg_unit_price"),
    ]
    distinct = {"total_orders": "order_number", "total_customers": "customer_key"}
    per_key = measures_with_distinct(_dated(fact), "product_key", measures, distinct)
    attrs = products.select(
        F.col("product_key").alias("_key"), "product_name", "category", "subcategory", "cost"
    )
    joined = left_join_lookup(per_key, attrs, "product_key", "_key", grouped=True)
    lifespan = whole_months(F.col("_first_sale_date"), F.col("last_sale_date"))
    # Mean unit price to one decimal, halves to even; the 12-place step absorbs
    # the last-digit error of non-terminating per-line quotients.
    avg_price = F.bround(F.round(F.col("_avg_unit_price"), 12), 1).cast("double")
    return joined.withColumn("lifespan", lifespan).select(
        "product_key",
        "product_name",
        "category",
        "subcategory",
        "cost",
        "last_sale_date",
        whole_months(F.col("last_sale_date"), F.lit(as_of)).alias("recency_in_months"),
        product_segment("total_sales").alias("product_segment"),
        "lifespan",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        "total_sales",
        "total_quantity",
        F.col("total_customers").cast("bigint").alias("total_customers"),
        avg_price.alias("avg_selling_price"),
        F.when(F.col("total_orders") == 0, F.lit(0).cast("decimal(24,4)"))
        .otherwise(round_half_away_div("total_sales", "total_orders", 4))
        .cast("decimal(24,4)")
        .alias("avg_order_revenue"),
        F.when(F.col("lifespan") == 0, F.lit(0).cast("decimal(24,4)"))
        .otherwise(round_half_away_div("total_sales", "lifespan", 4))
        .cast("decimal(24,4)")
        .alias("avg_monthly_revenue"),
    )
