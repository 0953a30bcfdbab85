"""Column layouts of every warehouse table, as Spark DDL strings.

Raw extracts bind their fields by position, so the raw layouts double as the
fixed read schemas of the CSV loader.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

RAW = {
    "crm_cust_info": (
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_material_status string, cst_gndr string, cst_create_date string"
    ),
    "crm_prd_info": (
        "prd_id bigint, prd_key string, prd_nm string, prd_cost bigint, prd_line string, "
        "prd_start_dt string, prd_end_dt string"
    ),
    "crm_sales_details": (
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    ),
    "erp_cust_az12": "cid string, bdate string, gen string",
    "erp_loc_a101": "cid string, cntry string",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string",
}

BRONZE = {
    "crm_cust_info": (
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_material_status string, cst_gndr string, cst_create_date date"
    ),
    "crm_prd_info": (
        "prd_id bigint, prd_key string, prd_nm string, prd_cost bigint, prd_line string, "
        "prd_start_dt date, prd_end_dt date"
    ),
    "crm_sales_details": (
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    ),
    "erp_cust_az12": "cid string, bdate date, gen string",
    "erp_loc_a101": "cid string, cntry string",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string",
}

SILVER = {
    "crm_cust_info": (
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_material_status string, cst_gndr string, cst_create_date date, "
        "dwh_create_date timestamp_ntz"
    ),
    "crm_prd_info": (
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost bigint, "
        "prd_line string, prd_start_dt date, prd_end_dt date, dwh_create_date timestamp_ntz"
    ),
    "crm_sales_details": (
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales bigint, sls_quantity int, "
        "sls_price bigint, dwh_create_date timestamp_ntz"
    ),
    "erp_cust_az12": "cid string, bdate date, gen string, dwh_create_date timestamp_ntz",
    "erp_loc_a101": "cid string, cntry string, dwh_create_date timestamp_ntz",
    "erp_px_cat_g1v2": (
        "id string, cat string, subcat string, maintenance string, dwh_create_date timestamp_ntz"
    ),
}

GOLD = {
    "dim_customers": (
        "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
        "last_name string, country string, material_status string, gender string, "
        "birthdate date, create_date date"
    ),
    "dim_products": (
        "product_key bigint, product_id bigint, product_number string, product_name string, "
        "category_id string, category string, subcategory string, maintenance string, "
        "cost bigint, product_line string, start_date date"
    ),
    "fact_sales": (
        "order_number string, product_key bigint, customer_key bigint, order_date date, "
        "shipping_date date, due_date date, sales_amount bigint, quantity int, price bigint"
    ),
    "report_customers": (
        "customer_key bigint, customer_number string, customer_name string, age bigint, "
        "age_group string, customer_segment string, total_orders bigint, total_sales bigint, "
        "total_quantity bigint, total_products bigint, last_order_date date, recency bigint, "
        "lifespan bigint, avg_order_value bigint, avg_monthly_spend bigint"
    ),
    "report_products": (
        "product_key bigint, product_name string, category string, subcategory string, "
        "cost bigint, last_sale_date date, recency_in_months bigint, product_segment string, "
        "lifespan bigint, total_orders bigint, total_sales bigint, total_quantity bigint, "
        "total_customers bigint, avg_selling_price double, avg_order_revenue decimal(24,4), "
        "avg_monthly_revenue decimal(24,4)"
    ),
}

RAW_TABLES = tuple(RAW)


def struct(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType."""
    return StructType.fromDDL(ddl)


def columns(ddl: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a DDL column list, in order, without a Spark session.

    Splits on commas outside parentheses, so ``decimal(24,4)`` stays whole.
    """
    parts, depth, current = [], 0, ""
    for ch in ddl:
        if ch == "," and depth == 0:
            parts.append(current)
            current = ""
            continue
        depth += {"(": 1, ")": -1}.get(ch, 0)
        current += ch
    parts.append(current)
    out = []
    for part in parts:
        name, type_ = part.strip().split(" ", 1)
        out.append((name, type_.strip()))
    return out


def column_names(ddl: str) -> list[str]:
    """Column names of a DDL column list, in order."""
    return [name for name, _ in columns(ddl)]
