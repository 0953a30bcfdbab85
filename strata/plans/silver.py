"""Silver: cleansed and conformed copies of the bronze tables.

Each job is a DataFrame -> DataFrame function stamped with one load
timestamp. Only the customer job drops rows (one record per customer id);
every other job keeps one row per bronze row. All rules are built-in Column
expressions, so the jobs run inside whole-stage code generation; only the
customer deduplication and the product validity ranges shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import (
    decode,
    null_after,
    parse_int_date,
    product_category_id,
    product_number,
    remove_all,
    repaired_price,
    repaired_sales,
    standardize_country,
    strip_line_breaks,
    strip_prefix_ci,
    trim_spaces,
)
from strata.functions.text import CRM_GENDER, ERP_GENDER, MARITAL_STATUS, PRODUCT_LINE
from strata.operators import latest_per_key, with_validity_end


def load_stamp(loaded_at: dt.datetime) -> F.Column:
    """The ``dwh_create_date`` column: one timestamp for the whole run."""
    return F.lit(loaded_at).cast("timestamp_ntz").alias("dwh_create_date")


def customer_record_order() -> list[F.Column]:
    """Order that picks the surviving record of a customer id: newest create date
    (unknown dates lose), then the remaining columns ascending, NULL first."""
    return [
        F.desc_nulls_last("cst_create_date"),
        *[
            F.asc_nulls_first(c)
            for c in ("cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr")
        ],
    ]


def cleanse_customer_columns(df: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Trim names and decode status and gender (no deduplication)."""
    return df.select(
        "cst_id",
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode("cst_material_status", MARITAL_STATUS).alias("cst_material_status"),
        decode("cst_gndr", CRM_GENDER).alias("cst_gndr"),
        "cst_create_date",
        load_stamp(loaded_at),
    )


def silver_customers(bronze: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Newest record per customer id, trimmed names, decoded status and gender."""
    latest = latest_per_key(bronze, "cst_id", customer_record_order())
    return cleanse_customer_columns(latest, loaded_at)


def silver_products(bronze: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Split the product key, default the cost, decode the line, recompute end dates.

    The end date is derived from the next version of the same raw key; the
    exported end date is discarded, so the latest version is always current.
    """
    ties = [
        F.asc_nulls_first("prd_id"),
        F.asc_nulls_first("prd_nm"),
        F.asc_nulls_first("prd_cost"),
        F.asc_nulls_first("prd_line"),
        F.asc_nulls_first("prd_end_dt"),
    ]
    versioned = with_validity_end(bronze, "prd_key", "prd_start_dt", ties, "_next_end")
    return versioned.select(
        "prd_id",
        product_category_id("prd_key").alias("cat_id"),
        product_number("prd_key").alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0).cast("bigint")).alias("prd_cost"),
        decode("prd_line", PRODUCT_LINE).alias("prd_line"),
        "prd_start_dt",
        F.col("_next_end").alias("prd_end_dt"),
        load_stamp(loaded_at),
    )


def silver_sales(bronze: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Integer dates to dates; sales and price repaired from the raw values; every line kept."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return bronze.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        parse_int_date("sls_order_dt").alias("sls_order_dt"),
        parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_int_date("sls_due_dt").alias("sls_due_dt"),
        repaired_sales(s, q, p).alias("sls_sales"),
        q.alias("sls_quantity"),
        repaired_price(s, q, p).alias("sls_price"),
        load_stamp(loaded_at),
    )


def silver_demographics(
    bronze: DataFrame, as_of: dt.date, loaded_at: dt.datetime, strip_breaks: bool = False
) -> DataFrame:
    """Conform customer numbers (drop a leading 'NAS'), drop future birth dates, decode gender."""
    gen = strip_line_breaks("gen") if strip_breaks else F.col("gen")
    return bronze.select(
        strip_prefix_ci("cid", "NAS").alias("cid"),
        null_after("bdate", as_of).alias("bdate"),
        decode(gen, ERP_GENDER).alias("gen"),
        load_stamp(loaded_at),
    )


def silver_locations(bronze: DataFrame, loaded_at: dt.datetime, strip_breaks: bool = False) -> DataFrame:
    """Conform customer numbers (no hyphens) and standardise country names."""
    cntry = strip_line_breaks("cntry") if strip_breaks else F.col("cntry")
    return bronze.select(
        remove_all("cid", "-").alias("cid"),
        standardize_country(cntry).alias("cntry"),
        load_stamp(loaded_at),
    )


def silver_categories(bronze: DataFrame, loaded_at: dt.datetime, strip_breaks: bool = False) -> DataFrame:
    """Categories copied unchanged, with the load stamp."""
    maintenance = strip_line_breaks("maintenance") if strip_breaks else F.col("maintenance")
    return bronze.select("id", "cat", "subcat", maintenance.alias("maintenance"), load_stamp(loaded_at))


def line_break_repairs(demographics: DataFrame, locations: DataFrame, categories: DataFrame) -> DataFrame:
    """What the optional line-break repair changes: (source, row_id, raw_value, clean_value)
    for every row of the three ERP tables."""

    def part(df: DataFrame, source: str, row_id: str, value: str) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"),
            F.col(row_id).alias("row_id"),
            F.col(value).alias("raw_value"),
            strip_line_breaks(value).alias("clean_value"),
        )

    return (
        part(demographics, "erp_cust_az12", "cid", "gen")
        .unionByName(part(locations, "erp_loc_a101", "cid", "cntry"))
        .unionByName(part(categories, "erp_px_cat_g1v2", "id", "maintenance"))
    )
