"""Bronze: raw extracts as typed tables, nothing corrected.

Each load is one projection over the raw scan - no shuffle - followed by a
full overwrite of the bronze table. Text keeps its padding, case and carriage
returns; only the empty string becomes NULL. Integer columns follow the
source system's load rules: a 0 id or date means "missing", a blank quantity
loads as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import blank_to_null, parse_iso_date


def _zero_to_null(name: str, type_: str) -> F.Column:
    col = F.col(name).try_cast(type_)
    return F.nullif(col, F.lit(0).cast(type_))


def bronze_customers(raw: DataFrame) -> DataFrame:
    """CRM customer records; a 0 id and an unparseable create date become NULL."""
    return raw.select(
        _zero_to_null("cst_id", "bigint").alias("cst_id"),
        blank_to_null("cst_key").alias("cst_key"),
        blank_to_null("cst_firstname").alias("cst_firstname"),
        blank_to_null("cst_lastname").alias("cst_lastname"),
        blank_to_null("cst_material_status").alias("cst_material_status"),
        blank_to_null("cst_gndr").alias("cst_gndr"),
        parse_iso_date("cst_create_date").alias("cst_create_date"),
    )


def bronze_products(raw: DataFrame) -> DataFrame:
    """CRM product versions; end dates are kept as exported, however wrong."""
    return raw.select(
        _zero_to_null("prd_id", "bigint").alias("prd_id"),
        blank_to_null("prd_key").alias("prd_key"),
        blank_to_null("prd_nm").alias("prd_nm"),
        F.col("prd_cost").try_cast("bigint").alias("prd_cost"),
        blank_to_null("prd_line").alias("prd_line"),
        parse_iso_date("prd_start_dt").alias("prd_start_dt"),
        parse_iso_date("prd_end_dt").alias("prd_end_dt"),
    )


def bronze_sales(raw: DataFrame) -> DataFrame:
    """CRM sales lines; dates stay yyyyMMdd integers, a missing quantity loads as 0."""
    return raw.select(
        blank_to_null("sls_ord_num").alias("sls_ord_num"),
        blank_to_null("sls_prd_key").alias("sls_prd_key"),
        _zero_to_null("sls_cust_id", "bigint").alias("sls_cust_id"),
        _zero_to_null("sls_order_dt", "int").alias("sls_order_dt"),
        _zero_to_null("sls_ship_dt", "int").alias("sls_ship_dt"),
        _zero_to_null("sls_due_dt", "int").alias("sls_due_dt"),
        F.col("sls_sales").try_cast("int").alias("sls_sales"),
        F.coalesce(F.col("sls_quantity").try_cast("int"), F.lit(0)).alias("sls_quantity"),
        F.col("sls_price").try_cast("int").alias("sls_price"),
    )


def bronze_categories(raw: DataFrame) -> DataFrame:
    """ERP product categories, byte for byte."""
    return raw.select(*[blank_to_null(c).alias(c) for c in ("id", "cat", "subcat", "maintenance")])


def bronze_locations(raw: DataFrame) -> DataFrame:
    """ERP customer locations, byte for byte."""
    return raw.select(blank_to_null("cid").alias("cid"), blank_to_null("cntry").alias("cntry"))


def bronze_demographics(raw: DataFrame) -> DataFrame:
    """ERP customer demographics with the birth date parsed."""
    return raw.select(
        blank_to_null("cid").alias("cid"),
        parse_iso_date("bdate").alias("bdate"),
        blank_to_null("gen").alias("gen"),
    )


# bronze table name -> builder over the raw extract of the same name
BUILDERS = {
    "crm_cust_info": bronze_customers,
    "crm_prd_info": bronze_products,
    "crm_sales_details": bronze_sales,
    "erp_px_cat_g1v2": bronze_categories,
    "erp_loc_a101": bronze_locations,
    "erp_cust_az12": bronze_demographics,
}
