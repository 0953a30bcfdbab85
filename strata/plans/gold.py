"""Gold: the star schema - customer and product dimensions and the sales fact.

Dimension keys are dense (1..N) in a documented order and are computed with
the range-partitioned numbering of ``strata.operators.dense_keys`` rather
than a single-partition window. The fact replaces natural keys with the
surrogate keys of the dimensions it is published with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import dense_keys, left_join_lookup
from strata.operators.joins import DEFAULT_BROADCAST_ROWS


def prefer_source(master: F.Column, fallback: F.Column, unknown: str = "n/a") -> F.Column:
    """The master value unless it is ``unknown``; then the fallback; then ``unknown``."""
    return F.when(master != F.lit(unknown), master).otherwise(F.coalesce(fallback, F.lit(unknown)))


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers enriched with ERP birth date, gender and country (before keys).

    Both ERP tables join on the same conformed customer number, so the two
    joins share one partitioning of the customers. Repeated ERP numbers
    multiply rows; a missing match keeps the customer with NULLs.
    """
    demo = demographics.select(F.col("cid").alias("_demo_cid"), "bdate", "gen")
    loc = locations.select(F.col("cid").alias("_loc_cid"), "cntry")
    joined = customers.join(demo, F.col("cst_key") == F.col("_demo_cid"), "left").join(
        loc, F.col("cst_key") == F.col("_loc_cid"), "left"
    )
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_material_status").alias("material_status"),
        prefer_source(F.col("cst_gndr"), F.col("gen")).alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


# Columns whose ascending order (NULL first) numbers the customer dimension.
CUSTOMER_KEY_COLUMNS = (
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "material_status",
    "gender",
    "birthdate",
    "create_date",
)


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension keyed 1..N in ascending customer id (other columns break ties)."""
    rows = customer_rows(customers, demographics, locations)
    return dense_keys(rows, [F.asc_nulls_first(c) for c in CUSTOMER_KEY_COLUMNS], "customer_key")


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions (open validity end) with their category (before keys)."""
    current = products.filter(F.col("prd_end_dt").isNull())
    cats = categories.select(
        F.col("id").alias("_cat_id"), "cat", "subcat", F.col("maintenance").alias("_maintenance")
    )
    joined = left_join_lookup(current, cats, "cat_id", "_cat_id")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("_maintenance").alias("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


# Columns whose ascending order (NULL first) numbers the product dimension.
PRODUCT_KEY_COLUMNS = (
    "start_date",
    "product_number",
    "product_id",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
)


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension keyed 1..N by start date, then product number (others break ties)."""
    rows = product_rows(products, categories)
    return dense_keys(rows, [F.asc_nulls_first(c) for c in PRODUCT_KEY_COLUMNS], "product_key")


def fact_sales(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Sales lines with surrogate keys in place of product number and customer id.

    Lookups are broadcast when their checked size allows; otherwise lines with
    NULL or frequent keys (one product carries a large share of the lines) are
    spread over the shuffle. Unmatched lines keep NULL keys.
    """
    prod_keys = products.select(F.col("product_number").alias("_product_number"), "product_key")
    cust_keys = customers.select(F.col("customer_id").alias("_customer_id"), "customer_key")
    with_product = left_join_lookup(sales, prod_keys, "sls_prd_key", "_product_number", broadcast_rows)
    with_both = left_join_lookup(
        with_product, cust_keys, "sls_cust_id", "_customer_id", broadcast_rows, keys_from=sales
    )
    return with_both.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


def sales_star(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every fact line with all customer and product attributes (keys kept once)."""
    cust = customers.withColumnRenamed("customer_key", "_c_key")
    prod = products.withColumnRenamed("product_key", "_p_key")
    joined = left_join_lookup(fact, cust, "customer_key", "_c_key")
    joined = left_join_lookup(joined, prod, "product_key", "_p_key", keys_from=fact)
    return joined.select(
        *fact.columns,
        *[c for c in customers.columns if c != "customer_key"],
        *[c for c in products.columns if c != "product_key"],
    )
