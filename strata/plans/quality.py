"""Data-quality checks before and after cleansing.

Each check returns the offending rows (or the values to inspect) as a
DataFrame with a ``layer`` column, so bronze and silver findings sit side by
side. Checks over several columns of one table unpivot them and scan the
table once. ``summary`` counts every check's findings per layer.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import has_outer_spaces, plausible_int_date, standardize_country
from strata.plans.gold import prefer_source

# Birth dates before this day are implausibly old.
OLDEST_PLAUSIBLE_BIRTHDATE = dt.date(1924, 1, 1)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _layered(df: DataFrame, layer: str) -> DataFrame:
    return df.select(F.lit(layer).alias("layer"), *df.columns)


def key_duplicates(tables: dict[str, DataFrame], key: str) -> DataFrame:
    """(layer, key, row_count) for keys that are NULL or repeated in each layer."""
    parts = [
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col(key).isNull() | (F.col("row_count") > 1))
        .select(F.lit(layer).alias("layer"), key, "row_count")
        for layer, df in tables.items()
    ]
    return _union(parts)


def customer_id_duplicates(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    return key_duplicates({"bronze": bronze, "silver": silver}, "cst_id")


def product_id_duplicates(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    return key_duplicates({"bronze": bronze, "silver": silver}, "prd_id")


def _values_of(df: DataFrame, layer: str, table: str, columns: list[str]) -> DataFrame:
    """(layer, table_name, column_name, value) for every row and listed column."""
    return df.unpivot([], columns, "column_name", "value").select(
        F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "column_name", "value"
    )


def untrimmed_text(
    bronze_customers: DataFrame,
    silver_customers: DataFrame,
    bronze_products: DataFrame,
    silver_products: DataFrame,
    bronze_categories: DataFrame,
) -> DataFrame:
    """Values with leading or trailing spaces, with their row counts."""
    names = ["cst_firstname", "cst_lastname"]
    values = _union(
        [
            _values_of(bronze_customers, "bronze", "crm_cust_info", names),
            _values_of(silver_customers, "silver", "crm_cust_info", names),
            _values_of(bronze_products, "bronze", "crm_prd_info", ["prd_nm"]),
            _values_of(silver_products, "silver", "crm_prd_info", ["prd_nm"]),
            _values_of(bronze_categories, "bronze", "erp_px_cat_g1v2", ["cat", "subcat", "maintenance"]),
        ]
    )
    return (
        values.filter(has_outer_spaces("value"))
        .groupBy("layer", "table_name", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def negative_cost(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Product versions with negative cost; in bronze also missing cost."""
    cols = ["prd_id", "prd_key", "prd_cost"]
    return _union(
        [
            _layered(bronze.filter((F.col("prd_cost") < 0) | F.col("prd_cost").isNull()).select(*cols), "bronze"),
            _layered(silver.filter(F.col("prd_cost") < 0).select(*cols), "silver"),
        ]
    )


def product_date_order(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Product versions whose end date precedes their start date."""
    cols = ["prd_id", "prd_key", "prd_start_dt", "prd_end_dt"]
    bad = F.col("prd_end_dt") < F.col("prd_start_dt")
    return _union(
        [
            _layered(bronze.filter(bad).select(*cols), "bronze"),
            _layered(silver.filter(bad).select(*cols), "silver"),
        ]
    )


def sales_date_order(silver: DataFrame) -> DataFrame:
    """Cleansed lines ordered after they were shipped or due (NULL never flags)."""
    order = F.col("sls_order_dt")
    bad = (order > F.col("sls_ship_dt")) | (order > F.col("sls_due_dt"))
    return silver.filter(F.coalesce(bad, F.lit(False))).select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt"
    )


def invalid_sales_dates(bronze: DataFrame) -> DataFrame:
    """Raw integer dates that are not plausible yyyyMMdd values, with their line counts."""
    values = bronze.unpivot([], ["sls_order_dt", "sls_ship_dt", "sls_due_dt"], "column_name", "value")
    return (
        values.filter(F.col("value").isNotNull() & ~plausible_int_date("value"))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def sales_consistency(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Distinct (sales, quantity, price) breaking sales = quantity x price, per layer."""

    def offending(df: DataFrame, layer: str) -> DataFrame:
        s = F.col("sls_sales").cast("bigint")
        q = F.col("sls_quantity").cast("int")
        p = F.col("sls_price").cast("bigint")
        bad = (
            s.isNull()
            | q.isNull()
            | p.isNull()
            | (s <= 0)
            | (q <= 0)
            | (p <= 0)
            | (s != q.cast("bigint") * p)
        )
        return df.select(
            F.lit(layer).alias("layer"), s.alias("sls_sales"), q.alias("sls_quantity"), p.alias("sls_price")
        ).filter(bad)

    return (
        offending(bronze, "bronze")
        .unionByName(offending(silver, "silver"))
        .distinct()
        .orderBy(*[F.asc_nulls_first(c) for c in ("layer", "sls_sales", "sls_quantity", "sls_price")])
    )


def birthdate_range(bronze: DataFrame, silver: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct birth dates before 1924-01-01 or after ``as_of``, per layer."""
    bad = (F.col("bdate") < F.lit(OLDEST_PLAUSIBLE_BIRTHDATE)) | (F.col("bdate") > F.lit(as_of))
    return _union(
        [
            _layered(bronze.filter(bad).select("bdate"), "bronze"),
            _layered(silver.filter(bad).select("bdate"), "silver"),
        ]
    ).distinct()


# Coded columns profiled by value_domains: table -> columns.
CODED_COLUMNS = {
    "crm_cust_info": ["cst_material_status", "cst_gndr"],
    "crm_prd_info": ["prd_line"],
    "erp_cust_az12": ["gen"],
    "erp_loc_a101": ["cntry"],
    "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"],
}


def value_domains(bronze: dict[str, DataFrame], silver: dict[str, DataFrame]) -> DataFrame:
    """Distinct stored values of coded columns with row counts, per layer (NULL is a value)."""
    parts = []
    for layer, tables in (("bronze", bronze), ("silver", silver)):
        for table, cols in CODED_COLUMNS.items():
            parts.append(_values_of(tables[table], layer, table, cols))
    return (
        _union(parts)
        .groupBy("layer", "table_name", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def key_coverage(name: str, left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """(join_name, left_keys, matched_keys, unmatched_keys, null_rows) for one join."""
    keys = left.groupBy(F.col(left_key).alias("_k")).agg(F.count(F.lit(1)).alias("_rows"))
    partners = right.select(F.col(right_key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    partners = partners.withColumn("_hit", F.lit(1))
    return keys.join(partners, "_k", "left").agg(
        F.lit(name).alias("join_name"),
        F.count("_k").alias("left_keys"),
        F.count("_hit").alias("matched_keys"),
        F.count(F.when(F.col("_hit").isNull(), F.col("_k"))).alias("unmatched_keys"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_rows"))), F.lit(0)).alias("null_rows"),
    )


def join_key_coverage(
    customers: DataFrame,
    products: DataFrame,
    sales: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    categories: DataFrame,
    dim_products: DataFrame,
) -> DataFrame:
    """How many distinct keys of each warehouse join find a partner (silver tables)."""
    return _union(
        [
            key_coverage("product_category", products, "cat_id", categories, "id"),
            key_coverage("customer_demographics", customers, "cst_key", demographics, "cid"),
            key_coverage("customer_location", customers, "cst_key", locations, "cid"),
            key_coverage("sales_product", sales, "sls_prd_key", dim_products, "product_number"),
            key_coverage("sales_customer", sales, "sls_cust_id", customers, "cst_id"),
        ]
    )


def country_mapping_audit(bronze_locations: DataFrame) -> DataFrame:
    """Distinct raw country values beside their standardised value."""
    return bronze_locations.select(
        F.col("cntry").alias("raw_cntry"), standardize_country("cntry").alias("cntry")
    ).distinct()


def gender_source_audit(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Distinct (CRM gender, ERP gender, resulting gender) over the customer match."""
    demo = demographics.select(F.col("cid").alias("_cid"), "gen")
    return (
        customers.join(demo, F.col("cst_key") == F.col("_cid"), "left")
        .select("cst_gndr", "gen", prefer_source(F.col("cst_gndr"), F.col("gen")).alias("new_gndr"))
        .distinct()
    )


def orphan_fact_rows(fact: DataFrame) -> DataFrame:
    """Fact lines whose customer or product has no dimension row, with what is missing."""
    no_c = F.col("customer_key").isNull()
    no_p = F.col("product_key").isNull()
    missing = F.when(no_c & no_p, F.lit("both")).when(no_c, F.lit("customer")).otherwise(F.lit("product"))
    return fact.filter(no_c | no_p).select(*fact.columns, missing.alias("missing"))


# Checks in the scorecard and the layers each covers.
SUMMARY_LAYERS = {
    "dq_customer_id_duplicates": ("bronze", "silver"),
    "dq_product_id_duplicates": ("bronze", "silver"),
    "dq_untrimmed_text": ("bronze", "silver"),
    "dq_negative_cost": ("bronze", "silver"),
    "dq_product_date_order": ("bronze", "silver"),
    "dq_sales_date_order": ("silver",),
    "dq_invalid_sales_dates": ("bronze",),
    "dq_sales_consistency": ("bronze", "silver"),
    "dq_birthdate_range": ("bronze", "silver"),
}


def summary(findings: dict[str, DataFrame]) -> DataFrame:
    """(check_name, layer, findings, affected_rows) for every check and layer it covers.

    ``findings`` maps a check name to its output; outputs without a ``layer``
    column are attributed to the single layer the check covers. Affected rows
    sum ``row_count`` where the check has one, else equal the findings.
    """
    parts = []
    for check, df in findings.items():
        layer = F.col("layer") if "layer" in df.columns else F.lit(SUMMARY_LAYERS[check][0])
        weight = F.col("row_count") if "row_count" in df.columns else F.lit(1)
        parts.append(
            df.select(F.lit(check).alias("check_name"), layer.alias("layer"), weight.cast("bigint").alias("_w"))
        )
    counted = _union(parts).groupBy("check_name", "layer").agg(
        F.count(F.lit(1)).alias("findings"), F.sum("_w").alias("affected_rows")
    )
    spark = next(iter(findings.values())).sparkSession
    expected = spark.createDataFrame(
        [(c, layer) for c, layers in SUMMARY_LAYERS.items() if c in findings for layer in layers],
        "check_name string, layer string",
    )
    return expected.join(counted, ["check_name", "layer"], "left").select(
        "check_name",
        "layer",
        F.coalesce("findings", F.lit(0)).cast("bigint").alias("findings"),
        F.coalesce("affected_rows", F.lit(0)).cast("bigint").alias("affected_rows"),
    )


# A line's price is an outlier beyond this factor of its product's median price, either way.
PRICE_OUTLIER_FACTOR = 3
# Rank accuracy of the approximate median (relative rank error about 1 / accuracy).
MEDIAN_ACCURACY = 10000


def price_outliers(sales: DataFrame, factor: int = PRICE_OUTLIER_FACTOR) -> DataFrame:
    """Cleansed dated lines whose unit price is more than ``factor`` times, or less than
    1/``factor`` of, the median unit price of their product.

    The median per product is a quantile sketch (``percentile_approx``) merged
    across tasks, so memory per product stays bounded however many lines the
    product has; it is always one of the product's own prices. Medians, one row
    per product, are then looked up by the lines.
    """
    from strata.operators import left_join_lookup

    priced = sales.filter(
        F.col("sls_order_dt").isNotNull() & F.col("sls_prd_key").isNotNull() & (F.col("sls_price") > 0)
    )
    medians = priced.groupBy(F.col("sls_prd_key").alias("_product")).agg(
        F.percentile_approx("sls_price", 0.5, MEDIAN_ACCURACY).alias("median_price")
    )
    joined = left_join_lookup(priced, medians, "sls_prd_key", "_product")
    ratio = F.col("sls_price").cast("decimal(38,0)") / F.col("median_price").cast("decimal(38,0)")
    return joined.filter(
        (F.col("sls_price") > F.col("median_price") * factor) | (F.col("sls_price") * factor < F.col("median_price"))
    ).select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_order_dt",
        "sls_price",
        F.col("median_price").cast("bigint").alias("median_price"),
        F.round(ratio, 4).cast("decimal(24,4)").alias("price_ratio"),
    )
