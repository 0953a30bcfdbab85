"""Reference SQL (DuckDB dialect) for the warehouse queries, used to cross-check them.

Each statement reads the six raw extracts as views named after the tables and
restates a query's result in plain SQL. The reporting date is the current
date and the load stamp its midnight - the defaults of ``strata.jobs`` when no
run parameters are set. Integer rounding is written in integer arithmetic
(halves away from zero), and completed months use the packed month index
``(year * 12 + month) * 32 + day``.
"""

from __future__ import annotations

AS_OF = "CURRENT_DATE"
LOADED_AT = "CAST(CURRENT_DATE AS TIMESTAMP)"


def _months(a: str, b: str) -> str:
    """Completed months from date ``a`` to date ``b``."""
    na = f"((year({a}) * 12 + month({a})) * 32 + day({a}))"
    nb = f"((year({b}) * 12 + month({b})) * 32 + day({b}))"
    return f"CAST(floor(({nb} - {na}) / 32) AS BIGINT)"


def _years(a: str, b: str) -> str:
    return f"CAST(floor({_months(a, b)} / 12) AS BIGINT)"


def _round_div(num: str, den: str) -> str:
    """num / den rounded half away from zero (whole numbers), NULL for a zero divisor."""
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    return (
        f"CAST(CASE WHEN {d} = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
        f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END AS BIGINT)"
    )


def _floor_div(num: str, den: str) -> str:
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    return f"CAST(floor({n} / {d}) AS BIGINT)"


def _date_int(c: str) -> str:
    return (
        f"CASE WHEN {c} > 0 AND length(CAST({c} AS VARCHAR)) = 8 "
        f"THEN CAST(TRY_STRPTIME(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END"
    )


def _iso(c: str) -> str:
    return f"CAST(TRY_STRPTIME({c}, '%Y-%m-%d') AS DATE)"


def _decode(c: str, mapping: dict[str, str]) -> str:
    code = f"upper(trim({c}, ' '))"
    whens = " ".join(f"WHEN {code} = '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {whens} ELSE 'n/a' END"


STAR_CTES = f"""
b_cust AS (
  SELECT NULLIF(cst_id, 0) AS cst_id, NULLIF(cst_key, '') AS cst_key, NULLIF(cst_firstname, '') AS cst_firstname,
         NULLIF(cst_lastname, '') AS cst_lastname, NULLIF(cst_material_status, '') AS cst_material_status,
         NULLIF(cst_gndr, '') AS cst_gndr, {_iso('cst_create_date')} AS cst_create_date
  FROM crm_cust_info),
b_prd AS (
  SELECT NULLIF(prd_id, 0) AS prd_id, NULLIF(prd_key, '') AS prd_key, NULLIF(prd_nm, '') AS prd_nm,
         CAST(prd_cost AS BIGINT) AS prd_cost, NULLIF(prd_line, '') AS prd_line,
         {_iso('prd_start_dt')} AS prd_start_dt, {_iso('prd_end_dt')} AS prd_end_dt
  FROM crm_prd_info),
b_sales AS (
  SELECT NULLIF(sls_ord_num, '') AS sls_ord_num, NULLIF(sls_prd_key, '') AS sls_prd_key,
         CAST(NULLIF(sls_cust_id, 0) AS BIGINT) AS sls_cust_id,
         CAST(NULLIF(sls_order_dt, 0) AS INTEGER) AS sls_order_dt, CAST(NULLIF(sls_ship_dt, 0) AS INTEGER) AS sls_ship_dt,
         CAST(NULLIF(sls_due_dt, 0) AS INTEGER) AS sls_due_dt, CAST(sls_sales AS INTEGER) AS sls_sales,
         CAST(COALESCE(sls_quantity, 0) AS INTEGER) AS sls_quantity, CAST(sls_price AS INTEGER) AS sls_price
  FROM crm_sales_details),
b_cat AS (
  SELECT NULLIF(id, '') AS id, NULLIF(cat, '') AS cat, NULLIF(subcat, '') AS subcat,
         NULLIF(maintenance, '') AS maintenance
  FROM erp_px_cat_g1v2),
b_loc AS (SELECT NULLIF(cid, '') AS cid, NULLIF(cntry, '') AS cntry FROM erp_loc_a101),
b_demo AS (SELECT NULLIF(cid, '') AS cid, {_iso('bdate')} AS bdate, NULLIF(gen, '') AS gen FROM erp_cust_az12),
s_cust AS (
  SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
         {_decode('cst_material_status', {'S': 'Single', 'M': 'Married'})} AS cst_material_status,
         {_decode('cst_gndr', {'F': 'Female', 'M': 'Male'})} AS cst_gndr,
         cst_create_date, {LOADED_AT} AS dwh_create_date
  FROM (
    SELECT *, ROW_NUMBER() OVER (
      PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, cst_key NULLS FIRST,
      cst_firstname NULLS FIRST, cst_lastname NULLS FIRST, cst_material_status NULLS FIRST,
      cst_gndr NULLS FIRST) AS rn
    FROM b_cust WHERE cst_id IS NOT NULL) t
  WHERE rn = 1),
s_prd AS (
  SELECT prd_id, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id, substring(prd_key, 7) AS prd_key, prd_nm,
         COALESCE(prd_cost, 0) AS prd_cost,
         {_decode('prd_line', {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'})} AS prd_line,
         prd_start_dt,
         CAST(LEAD(prd_start_dt) OVER (
           PARTITION BY prd_key ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST,
           prd_cost NULLS FIRST, prd_line NULLS FIRST, prd_end_dt NULLS FIRST) - INTERVAL 1 DAY AS DATE) AS prd_end_dt,
         {LOADED_AT} AS dwh_create_date
  FROM b_prd),
s_sales AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id,
         {_date_int('sls_order_dt')} AS sls_order_dt, {_date_int('sls_ship_dt')} AS sls_ship_dt,
         {_date_int('sls_due_dt')} AS sls_due_dt,
         CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                     OR sls_sales != CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                   THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)) ELSE sls_sales END AS BIGINT)
           AS sls_sales,
         sls_quantity,
         CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN {_round_div('sls_sales', 'sls_quantity')}
                   ELSE sls_price END AS BIGINT) AS sls_price,
         {LOADED_AT} AS dwh_create_date
  FROM b_sales),
s_demo AS (
  SELECT CASE WHEN upper(substring(cid, 1, 3)) = 'NAS' THEN substring(cid, 4) ELSE cid END AS cid,
         CASE WHEN bdate <= {AS_OF} THEN bdate END AS bdate,
         CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
              WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
         {LOADED_AT} AS dwh_create_date
  FROM b_demo),
s_loc AS (
  SELECT replace(cid, '-', '') AS cid,
         CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
              WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
              WHEN trim(cntry, ' ') IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
              ELSE trim(cntry, ' ') END AS cntry,
         {LOADED_AT} AS dwh_create_date
  FROM b_loc),
s_cat AS (SELECT id, cat, subcat, maintenance, {LOADED_AT} AS dwh_create_date FROM b_cat),
cust_rows AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
         c.cst_lastname AS last_name, l.cntry AS country, c.cst_material_status AS material_status,
         CASE WHEN c.cst_gndr != 'n/a' THEN c.cst_gndr ELSE COALESCE(d.gen, 'n/a') END AS gender,
         d.bdate AS birthdate, c.cst_create_date AS create_date
  FROM s_cust c LEFT JOIN s_demo d ON c.cst_key = d.cid LEFT JOIN s_loc l ON c.cst_key = l.cid),
dim_customers AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST,
           first_name NULLS FIRST, last_name NULLS FIRST, country NULLS FIRST, material_status NULLS FIRST,
           gender NULLS FIRST, birthdate NULLS FIRST, create_date NULLS FIRST) AS BIGINT) AS customer_key, *
  FROM cust_rows),
prod_rows AS (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
         c.cat AS category, c.subcat AS subcategory, c.maintenance, p.prd_cost AS cost, p.prd_line AS product_line,
         p.prd_start_dt AS start_date
  FROM s_prd p LEFT JOIN s_cat c ON p.cat_id = c.id WHERE p.prd_end_dt IS NULL),
dim_products AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST,
           product_id NULLS FIRST, product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
           subcategory NULLS FIRST, maintenance NULLS FIRST, cost NULLS FIRST, product_line NULLS FIRST)
           AS BIGINT) AS product_key, *
  FROM prod_rows),
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
         s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
         s.sls_quantity AS quantity, s.sls_price AS price
  FROM s_sales s LEFT JOIN dim_products p ON p.product_number = s.sls_prd_key
       LEFT JOIN dim_customers c ON c.customer_id = s.sls_cust_id),
dated AS (SELECT * FROM fact_sales WHERE order_date IS NOT NULL),
fact_prod AS (SELECT f.*, p.product_name, p.category FROM fact_sales f LEFT JOIN dim_products p USING (product_key)),
fact_cust AS (
  SELECT f.*, c.first_name, c.last_name, c.country FROM fact_sales f LEFT JOIN dim_customers c USING (customer_key)),
cust_seg AS (
  SELECT customer_key, CAST(sum(sales_amount) AS BIGINT) AS total_spending,
         {_months('min(order_date)', 'max(order_date)')} AS lifespan
  FROM fact_sales GROUP BY customer_key)
"""


def _with(body: str) -> str:
    return f"WITH {STAR_CTES}\n{body}"


BRONZE_CUSTOMERS = _with("SELECT * FROM b_cust")
BRONZE_PRODUCTS = _with("SELECT * FROM b_prd")
BRONZE_SALES = _with("SELECT * FROM b_sales")
BRONZE_CATEGORIES = _with("SELECT * FROM b_cat")
BRONZE_LOCATIONS = _with("SELECT * FROM b_loc")
BRONZE_DEMOGRAPHICS = _with("SELECT * FROM b_demo")
SILVER_CUSTOMERS = _with("SELECT * FROM s_cust")
SILVER_PRODUCTS = _with("SELECT * FROM s_prd")
SILVER_SALES = _with("SELECT * FROM s_sales")
SILVER_DEMOGRAPHICS = _with("SELECT * FROM s_demo")
SILVER_LOCATIONS = _with("SELECT * FROM s_loc")
SILVER_CATEGORIES = _with("SELECT * FROM s_cat")
DIM_CUSTOMERS = _with("SELECT * FROM dim_customers")
DIM_PRODUCTS = _with("SELECT * FROM dim_products")
FACT_SALES = _with("SELECT * FROM fact_sales")
SALES_STAR_VIEW = _with(
    """SELECT f.*, c.customer_id, c.customer_number, c.first_name, c.last_name, c.country, c.material_status,
       c.gender, c.birthdate, c.create_date, p.product_id, p.product_number, p.product_name, p.category_id,
       p.category, p.subcategory, p.maintenance, p.cost, p.product_line, p.start_date
FROM fact_sales f LEFT JOIN dim_customers c USING (customer_key) LEFT JOIN dim_products p USING (product_key)"""
)

STRIP_LINE_BREAKS = _with(
    """SELECT 'erp_cust_az12' AS source, cid AS row_id, gen AS raw_value,
       replace(replace(gen, chr(13), ''), chr(10), '') AS clean_value FROM b_demo
UNION ALL SELECT 'erp_loc_a101', cid, cntry, replace(replace(cntry, chr(13), ''), chr(10), '') FROM b_loc
UNION ALL SELECT 'erp_px_cat_g1v2', id, maintenance, replace(replace(maintenance, chr(13), ''), chr(10), '')
FROM b_cat"""
)

BRONZE_LOAD_ALL = _with(
    """SELECT 'crm_cust_info' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM b_cust
UNION ALL SELECT 'crm_prd_info', count(*) FROM b_prd
UNION ALL SELECT 'crm_sales_details', count(*) FROM b_sales
UNION ALL SELECT 'erp_px_cat_g1v2', count(*) FROM b_cat
UNION ALL SELECT 'erp_loc_a101', count(*) FROM b_loc
UNION ALL SELECT 'erp_cust_az12', count(*) FROM b_demo"""
)
SILVER_LOAD_ALL = _with(
    """SELECT 'crm_cust_info' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM s_cust
UNION ALL SELECT 'crm_prd_info', count(*) FROM s_prd
UNION ALL SELECT 'crm_sales_details', count(*) FROM s_sales
UNION ALL SELECT 'erp_px_cat_g1v2', count(*) FROM s_cat
UNION ALL SELECT 'erp_loc_a101', count(*) FROM s_loc
UNION ALL SELECT 'erp_cust_az12', count(*) FROM s_demo"""
)
GOLD_PUBLISH = _with(
    """SELECT 'dim_customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(0 AS BIGINT) AS orphan_rows
FROM dim_customers
UNION ALL SELECT 'dim_products', count(*), 0 FROM dim_products
UNION ALL SELECT 'fact_sales', count(*), count(*) FILTER (WHERE customer_key IS NULL OR product_key IS NULL)
FROM fact_sales"""
)

REPORT_CUSTOMERS = _with(
    f"""SELECT a.customer_key, c.customer_number,
       c.first_name || ' ' || c.last_name AS customer_name,
       {_years('c.birthdate', AS_OF)} AS age,
       CASE WHEN {_years('c.birthdate', AS_OF)} < 20 THEN 'Under 20'
            WHEN {_years('c.birthdate', AS_OF)} BETWEEN 20 AND 29 THEN '20-29'
            WHEN {_years('c.birthdate', AS_OF)} BETWEEN 30 AND 39 THEN '30-39'
            WHEN {_years('c.birthdate', AS_OF)} BETWEEN 40 AND 49 THEN '40-49'
            ELSE '50 and above' END AS age_group,
       CASE WHEN a.lifespan >= 12 AND a.total_sales > 5000 THEN 'VIP'
            WHEN a.lifespan <= 12 AND a.total_sales <= 5000 THEN 'Regular' ELSE 'New' END AS customer_segment,
       a.total_orders, a.total_sales, a.total_quantity, a.total_products, a.last_order_date,
       {_months('a.last_order_date', AS_OF)} AS recency, a.lifespan,
       CASE WHEN a.total_orders = 0 THEN 0 ELSE {_floor_div('a.total_sales', 'a.total_orders')} END
         AS avg_order_value,
       CASE WHEN a.lifespan = 0 THEN 0 ELSE {_floor_div('a.total_sales', 'a.lifespan')} END AS avg_monthly_spend
FROM (SELECT customer_key, CAST(count(DISTINCT order_number) AS BIGINT) AS total_orders,
             CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
             CAST(count(DISTINCT product_key) AS BIGINT) AS total_products, max(order_date) AS last_order_date,
             {_months('min(order_date)', 'max(order_date)')} AS lifespan
      FROM dated GROUP BY customer_key) a
LEFT JOIN dim_customers c USING (customer_key)"""
)


def _round4(num: str, den: str) -> str:
    """num / den rounded half away from zero to 4 decimals, as DECIMAL(24,4)."""
    n, d = f"CAST({num} AS HUGEINT) * 10000", f"CAST({den} AS HUGEINT)"
    q = f"sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    return f"CAST(CAST({q} AS DECIMAL(38,0)) / 10000 AS DECIMAL(24,4))"


REPORT_PRODUCTS = _with(
    f"""SELECT a.product_key, p.product_name, p.category, p.subcategory, p.cost, a.last_sale_date,
       {_months('a.last_sale_date', AS_OF)} AS recency_in_months,
       CASE WHEN a.total_sales > 50000 THEN 'High-Performer' WHEN a.total_sales >= 10000 THEN 'Mid-Range'
            ELSE 'Low-Performer' END AS product_segment,
       a.lifespan, a.total_orders, a.total_sales, a.total_quantity, a.total_customers,
       CAST(round_even(CAST(round(a.avg_unit_price, 12) AS DECIMAL(38,12)), 1) AS DOUBLE) AS avg_selling_price,
       CASE WHEN a.total_orders = 0 THEN CAST(0 AS DECIMAL(24,4)) ELSE {_round4('a.total_sales', 'a.total_orders')} END
         AS avg_order_revenue,
       CASE WHEN a.lifespan = 0 THEN CAST(0 AS DECIMAL(24,4)) ELSE {_round4('a.total_sales', 'a.lifespan')} END
         AS avg_monthly_revenue
FROM (SELECT product_key, max(order_date) AS last_sale_date,
             {_months('min(order_date)', 'max(order_date)')} AS lifespan,
             CAST(count(DISTINCT order_number) AS BIGINT) AS total_orders,
             CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
             CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers,
             avg(CASE WHEN quantity != 0 THEN CAST(sales_amount AS DECIMAL(38,18)) / quantity END) AS avg_unit_price
      FROM dated GROUP BY product_key) a
LEFT JOIN dim_products p USING (product_key)"""
)

CUSTOMER_COUNTRIES = _with("SELECT DISTINCT country FROM dim_customers")
PRODUCT_HIERARCHY = _with(
    """SELECT DISTINCT category, subcategory, product_name FROM dim_products
ORDER BY category NULLS FIRST, subcategory NULLS FIRST, product_name NULLS FIRST"""
)
ORDER_DATE_RANGE = _with(
    f"""SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       {_years('min(order_date)', 'max(order_date)')} AS order_range_years FROM fact_sales"""
)
CUSTOMER_AGE_RANGE = _with(
    f"""SELECT min(birthdate) AS oldest_birthdate, {_years('min(birthdate)', AS_OF)} AS oldest_age,
       max(birthdate) AS youngest_birthdate, {_years('max(birthdate)', AS_OF)} AS youngest_age FROM dim_customers"""
)
TOTAL_SALES = _with("SELECT CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM fact_sales")
TOTAL_QUANTITY = _with("SELECT CAST(sum(quantity) AS BIGINT) AS total_quantity FROM fact_sales")
AVERAGE_PRICE = _with(f"SELECT {_round_div('sum(price)', 'count(price)')} AS avg_price FROM fact_sales")
ORDER_COUNTS = _with(
    """SELECT CAST(count(order_number) AS BIGINT) AS total_order_lines,
       CAST(count(DISTINCT order_number) AS BIGINT) AS total_orders FROM fact_sales"""
)
PRODUCT_COUNTS = _with(
    """SELECT CAST(count(product_name) AS BIGINT) AS named_products,
       CAST(count(product_key) AS BIGINT) AS total_products FROM dim_products"""
)
CUSTOMER_COUNT = _with("SELECT CAST(count(customer_id) AS BIGINT) AS total_customers FROM dim_customers")
ORDERING_CUSTOMER_COUNT = _with(
    "SELECT CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers FROM fact_sales"
)
KEY_METRICS = _with(
    f"""SELECT 'Total Sales' AS measure_name, CAST(sum(sales_amount) AS BIGINT) AS measure_value FROM fact_sales
UNION ALL SELECT 'Total Quantity', CAST(sum(quantity) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'Avg Price', {_round_div('sum(price)', 'count(price)')} FROM fact_sales
UNION ALL SELECT 'Total Nr. Orders', CAST(count(DISTINCT order_number) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'Total Nr. Products', CAST(count(product_key) AS BIGINT) FROM dim_products
UNION ALL SELECT 'Total Nr. Customers', CAST(count(customer_id) AS BIGINT) FROM dim_customers"""
)
CUSTOMERS_BY_COUNTRY = _with(
    """SELECT country, CAST(count(customer_key) AS BIGINT) AS total_customers FROM dim_customers
GROUP BY country ORDER BY total_customers DESC"""
)
CUSTOMERS_BY_GENDER = _with(
    "SELECT gender, CAST(count(customer_key) AS BIGINT) AS total_customers FROM dim_customers GROUP BY gender"
)
PRODUCTS_BY_CATEGORY = _with(
    """SELECT category, CAST(count(product_key) AS BIGINT) AS total_products FROM dim_products
GROUP BY category ORDER BY total_products DESC"""
)
AVG_COST_BY_CATEGORY = _with(
    f"""SELECT category, {_round_div('sum(cost)', 'count(cost)')} AS agv_cost FROM dim_products
GROUP BY category ORDER BY agv_cost DESC"""
)
REVENUE_BY_CATEGORY = _with(
    """SELECT category, CAST(sum(sales_amount) AS BIGINT) AS total_revenue FROM fact_prod
GROUP BY category ORDER BY total_revenue DESC"""
)
REVENUE_BY_CUSTOMER = _with(
    """SELECT customer_key, first_name, last_name, CAST(sum(sales_amount) AS BIGINT) AS total_revenue
FROM fact_cust GROUP BY customer_key, first_name, last_name ORDER BY total_revenue DESC"""
)
ITEMS_SOLD_BY_COUNTRY = _with(
    """SELECT country, CAST(sum(quantity) AS BIGINT) AS total_sold_items FROM fact_cust
GROUP BY country ORDER BY total_sold_items DESC"""
)
TOP_PRODUCTS = _with(
    """SELECT product_name, CAST(sum(sales_amount) AS BIGINT) AS total_revenue FROM fact_prod
GROUP BY product_name ORDER BY total_revenue DESC NULLS LAST, product_name NULLS FIRST LIMIT 5"""
)
BOTTOM_PRODUCTS = _with(
    """SELECT product_name, CAST(sum(sales_amount) AS BIGINT) AS total_revenue FROM fact_prod
GROUP BY product_name ORDER BY total_revenue ASC NULLS FIRST, product_name NULLS FIRST LIMIT 5"""
)
TOP_CUSTOMERS = _with(
    """SELECT customer_key, first_name, last_name, CAST(sum(sales_amount) AS BIGINT) AS total_revenue
FROM fact_cust GROUP BY customer_key, first_name, last_name
ORDER BY total_revenue DESC NULLS LAST, customer_key NULLS FIRST LIMIT 10"""
)
CUSTOMERS_FEWEST_ORDERS = _with(
    """SELECT customer_key, first_name, last_name, CAST(count(order_number) AS BIGINT) AS total_orders
FROM fact_cust GROUP BY customer_key, first_name, last_name
ORDER BY total_orders ASC, customer_key NULLS FIRST LIMIT 3"""
)
MONTHLY_SALES_TREND = _with(
    """SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM dated GROUP BY ALL ORDER BY order_year, order_month"""
)
CUMULATIVE_SALES = _with(
    f"""SELECT order_month, total_sales,
       CAST(sum(total_sales) OVER (ORDER BY order_month) AS BIGINT) AS running_total_sales,
       {_round_div('sum(mean_units) OVER (ORDER BY order_month)', 'count(mean_units) OVER (ORDER BY order_month) * 10000')}
         AS moving_average_price
FROM (SELECT strftime(order_date, '%Y-%m-01') AS order_month, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
             {_round_div('sum(price) * 10000', 'count(price)')} AS mean_units
      FROM dated GROUP BY 1) m
ORDER BY order_month"""
)
YEARLY_PRODUCT_PERFORMANCE = _with(
    f"""SELECT order_year, product_name, current_sales, avg_sales, current_sales - avg_sales AS diff_avg,
       CASE WHEN current_sales - avg_sales > 0 THEN 'Above Avg' WHEN current_sales - avg_sales < 0 THEN 'Below Avg'
            ELSE 'Avg' END AS avg_change,
       py_sales, current_sales - py_sales AS diff_py,
       CASE WHEN current_sales - py_sales > 0 THEN 'Increase' WHEN current_sales - py_sales < 0 THEN 'Decrease'
            ELSE 'No change' END AS py_hange
FROM (SELECT order_year, product_name, current_sales,
             {_round_div('sum(current_sales) OVER (PARTITION BY product_name)', 'count(current_sales) OVER (PARTITION BY product_name)')}
               AS avg_sales,
             lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_year) AS py_sales
      FROM (SELECT CAST(year(order_date) AS INTEGER) AS order_year, product_name,
                   CAST(sum(sales_amount) AS BIGINT) AS current_sales
            FROM fact_prod WHERE order_date IS NOT NULL GROUP BY ALL) y) z
ORDER BY product_name NULLS FIRST, order_year"""
)
CATEGORY_SALES_SHARE = _with(
    """SELECT category, total_sales, overall_sales,
       CAST(CAST(sign(total_sales * 100) * sign(overall_sales) *
            ((2 * abs(CAST(total_sales AS HUGEINT) * 10000) + abs(overall_sales)) // (2 * abs(overall_sales)))
            AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) || '%' AS perentage_of_total
FROM (SELECT category, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
             CAST(sum(sum(sales_amount)) OVER () AS BIGINT) AS overall_sales
      FROM fact_prod GROUP BY category) c
ORDER BY total_sales DESC"""
)
PRODUCT_COST_SEGMENTS = _with(
    """SELECT CASE WHEN cost < 100 THEN 'Below 100' WHEN cost BETWEEN 100 AND 500 THEN '100-500'
            WHEN cost > 500 AND cost <= 1000 THEN '500-1000' ELSE 'Above 1000' END AS cost_range,
       CAST(count(product_key) AS BIGINT) AS total_products
FROM dim_products GROUP BY 1 ORDER BY total_products DESC"""
)
CUSTOMER_SEGMENTS = _with(
    """SELECT customer_key, total_spending, lifespan,
       CASE WHEN lifespan >= 12 AND total_spending > 5000 THEN 'VIP'
            WHEN lifespan <= 12 AND total_spending <= 5000 THEN 'Regular' ELSE 'New' END AS customer_segment
FROM cust_seg"""
)
CUSTOMER_SEGMENT_COUNTS = _with(
    """SELECT customer_segment, CAST(count(customer_key) AS BIGINT) AS total_customers
FROM (SELECT customer_key, CASE WHEN lifespan >= 12 AND total_spending > 5000 THEN 'VIP'
            WHEN lifespan <= 12 AND total_spending <= 5000 THEN 'Regular' ELSE 'New' END AS customer_segment
      FROM cust_seg) s
GROUP BY customer_segment ORDER BY total_customers DESC"""
)
REVENUE_BY_COUNTRY_CATEGORY_YEAR = _with(
    """SELECT c.country, p.category, CAST(year(f.order_date) AS INTEGER) AS order_year,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       CAST(count(DISTINCT f.order_number) AS BIGINT) AS total_orders
FROM dated f LEFT JOIN dim_customers c USING (customer_key) LEFT JOIN dim_products p USING (product_key)
GROUP BY ALL"""
)
MONTHLY_SALES_BY_CATEGORY = _with(
    """SELECT category, order_year, order_month, total_sales, total_customers,
       CAST(sum(total_sales) OVER (PARTITION BY category ORDER BY order_year, order_month) AS BIGINT)
         AS running_total_sales
FROM (SELECT category, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
             CAST(sum(sales_amount) AS BIGINT) AS total_sales,
             CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers
      FROM fact_prod WHERE order_date IS NOT NULL GROUP BY ALL) m
ORDER BY category NULLS FIRST, order_year, order_month"""
)

DQ_CUSTOMER_ID_DUPLICATES = _with(
    """SELECT 'bronze' AS layer, cst_id, CAST(count(*) AS BIGINT) AS row_count FROM b_cust GROUP BY cst_id
HAVING cst_id IS NULL OR count(*) > 1
UNION ALL SELECT 'silver', cst_id, count(*) FROM s_cust GROUP BY cst_id HAVING cst_id IS NULL OR count(*) > 1"""
)
DQ_PRODUCT_ID_DUPLICATES = _with(
    """SELECT 'bronze' AS layer, prd_id, CAST(count(*) AS BIGINT) AS row_count FROM b_prd GROUP BY prd_id
HAVING prd_id IS NULL OR count(*) > 1
UNION ALL SELECT 'silver', prd_id, count(*) FROM s_prd GROUP BY prd_id HAVING prd_id IS NULL OR count(*) > 1"""
)
DQ_UNTRIMMED_TEXT = _with(
    """SELECT layer, table_name, column_name, value, CAST(count(*) AS BIGINT) AS row_count FROM (
  SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, cst_firstname AS value FROM b_cust
  UNION ALL SELECT 'bronze', 'crm_cust_info', 'cst_lastname', cst_lastname FROM b_cust
  UNION ALL SELECT 'silver', 'crm_cust_info', 'cst_firstname', cst_firstname FROM s_cust
  UNION ALL SELECT 'silver', 'crm_cust_info', 'cst_lastname', cst_lastname FROM s_cust
  UNION ALL SELECT 'bronze', 'crm_prd_info', 'prd_nm', prd_nm FROM b_prd
  UNION ALL SELECT 'silver', 'crm_prd_info', 'prd_nm', prd_nm FROM s_prd
  UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', 'cat', cat FROM b_cat
  UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', 'subcat', subcat FROM b_cat
  UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', 'maintenance', maintenance FROM b_cat) v
WHERE value IS NOT NULL AND value != trim(value, ' ')
GROUP BY ALL"""
)
DQ_NEGATIVE_COST = _with(
    """SELECT 'bronze' AS layer, prd_id, prd_key, prd_cost FROM b_prd WHERE prd_cost < 0 OR prd_cost IS NULL
UNION ALL SELECT 'silver', prd_id, prd_key, prd_cost FROM s_prd WHERE prd_cost < 0"""
)
DQ_PRODUCT_DATE_ORDER = _with(
    """SELECT 'bronze' AS layer, prd_id, prd_key, prd_start_dt, prd_end_dt FROM b_prd WHERE prd_end_dt < prd_start_dt
UNION ALL SELECT 'silver', prd_id, prd_key, prd_start_dt, prd_end_dt FROM s_prd WHERE prd_end_dt < prd_start_dt"""
)
DQ_SALES_DATE_ORDER = _with(
    """SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt FROM s_sales
WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt"""
)
DQ_INVALID_SALES_DATES = _with(
    """SELECT column_name, value, CAST(count(*) AS BIGINT) AS row_count FROM (
  SELECT 'sls_order_dt' AS column_name, sls_order_dt AS value FROM b_sales
  UNION ALL SELECT 'sls_ship_dt', sls_ship_dt FROM b_sales
  UNION ALL SELECT 'sls_due_dt', sls_due_dt FROM b_sales) v
WHERE value IS NOT NULL AND (value <= 0 OR length(CAST(value AS VARCHAR)) != 8 OR value > 20500101 OR value < 19000101)
GROUP BY ALL"""
)
DQ_SALES_CONSISTENCY = _with(
    """SELECT DISTINCT layer, sls_sales, sls_quantity, sls_price FROM (
  SELECT 'bronze' AS layer, CAST(sls_sales AS BIGINT) AS sls_sales, sls_quantity, CAST(sls_price AS BIGINT) AS sls_price
  FROM b_sales
  UNION ALL SELECT 'silver', sls_sales, sls_quantity, sls_price FROM s_sales) v
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0
   OR sls_price <= 0 OR sls_sales != CAST(sls_quantity AS BIGINT) * sls_price
ORDER BY layer NULLS FIRST, sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST"""
)
DQ_BIRTHDATE_RANGE = _with(
    f"""SELECT DISTINCT 'bronze' AS layer, bdate FROM b_demo WHERE bdate < DATE '1924-01-01' OR bdate > {AS_OF}
UNION SELECT DISTINCT 'silver', bdate FROM s_demo WHERE bdate < DATE '1924-01-01' OR bdate > {AS_OF}"""
)
DQ_VALUE_DOMAINS = _with(
    """SELECT layer, table_name, column_name, value, CAST(count(*) AS BIGINT) AS row_count FROM (
  SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, 'cst_material_status' AS column_name,
         cst_material_status AS value FROM b_cust
  UNION ALL SELECT 'bronze', 'crm_cust_info', 'cst_gndr', cst_gndr FROM b_cust
  UNION ALL SELECT 'bronze', 'crm_prd_info', 'prd_line', prd_line FROM b_prd
  UNION ALL SELECT 'bronze', 'erp_cust_az12', 'gen', gen FROM b_demo
  UNION ALL SELECT 'bronze', 'erp_loc_a101', 'cntry', cntry FROM b_loc
  UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', 'cat', cat FROM b_cat
  UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', 'subcat', subcat FROM b_cat
  UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', 'maintenance', maintenance FROM b_cat
  UNION ALL SELECT 'silver', 'crm_cust_info', 'cst_material_status', cst_material_status FROM s_cust
  UNION ALL SELECT 'silver', 'crm_cust_info', 'cst_gndr', cst_gndr FROM s_cust
  UNION ALL SELECT 'silver', 'crm_prd_info', 'prd_line', prd_line FROM s_prd
  UNION ALL SELECT 'silver', 'erp_cust_az12', 'gen', gen FROM s_demo
  UNION ALL SELECT 'silver', 'erp_loc_a101', 'cntry', cntry FROM s_loc
  UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', 'cat', cat FROM s_cat
  UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', 'subcat', subcat FROM s_cat
  UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', 'maintenance', maintenance FROM s_cat) v
GROUP BY ALL"""
)


def _coverage(name: str, left: str, lk: str, right: str, rk: str) -> str:
    return f"""SELECT '{name}' AS join_name,
       CAST(count(DISTINCT l.{lk}) AS BIGINT) AS left_keys,
       CAST(count(DISTINCT CASE WHEN r.k IS NOT NULL THEN l.{lk} END) AS BIGINT) AS matched_keys,
       CAST(count(DISTINCT l.{lk}) - count(DISTINCT CASE WHEN r.k IS NOT NULL THEN l.{lk} END) AS BIGINT)
         AS unmatched_keys,
       CAST(count(*) FILTER (WHERE l.{lk} IS NULL) AS BIGINT) AS null_rows
FROM {left} l LEFT JOIN (SELECT DISTINCT {rk} AS k FROM {right}) r ON l.{lk} = r.k"""


DQ_JOIN_KEY_COVERAGE = _with(
    "\nUNION ALL ".join(
        [
            _coverage("product_category", "s_prd", "cat_id", "s_cat", "id"),
            _coverage("customer_demographics", "s_cust", "cst_key", "s_demo", "cid"),
            _coverage("customer_location", "s_cust", "cst_key", "s_loc", "cid"),
            _coverage("sales_product", "s_sales", "sls_prd_key", "dim_products", "product_number"),
            _coverage("sales_customer", "s_sales", "sls_cust_id", "s_cust", "cst_id"),
        ]
    )
)
DQ_COUNTRY_MAPPING_AUDIT = _with(
    """SELECT DISTINCT b.cntry AS raw_cntry,
       CASE WHEN upper(trim(b.cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(b.cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            WHEN trim(b.cntry, ' ') IS NULL OR trim(b.cntry, ' ') = '' THEN 'n/a'
            ELSE trim(b.cntry, ' ') END AS cntry
FROM b_loc b"""
)
DQ_GENDER_SOURCE_AUDIT = _with(
    """SELECT DISTINCT c.cst_gndr, d.gen,
       CASE WHEN c.cst_gndr != 'n/a' THEN c.cst_gndr ELSE COALESCE(d.gen, 'n/a') END AS new_gndr
FROM s_cust c LEFT JOIN s_demo d ON c.cst_key = d.cid"""
)
DQ_ORPHAN_FACT_ROWS = _with(
    """SELECT *, CASE WHEN customer_key IS NULL AND product_key IS NULL THEN 'both'
                 WHEN customer_key IS NULL THEN 'customer' ELSE 'product' END AS missing
FROM fact_sales WHERE customer_key IS NULL OR product_key IS NULL"""
)


WAREHOUSE_FULL_REFRESH = _with(
    """SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM b_cust
UNION ALL SELECT 'bronze', 'crm_prd_info', count(*) FROM b_prd
UNION ALL SELECT 'bronze', 'crm_sales_details', count(*) FROM b_sales
UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', count(*) FROM b_cat
UNION ALL SELECT 'bronze', 'erp_loc_a101', count(*) FROM b_loc
UNION ALL SELECT 'bronze', 'erp_cust_az12', count(*) FROM b_demo
UNION ALL SELECT 'silver', 'crm_cust_info', count(*) FROM s_cust
UNION ALL SELECT 'silver', 'crm_prd_info', count(*) FROM s_prd
UNION ALL SELECT 'silver', 'crm_sales_details', count(*) FROM s_sales
UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', count(*) FROM s_cat
UNION ALL SELECT 'silver', 'erp_loc_a101', count(*) FROM s_loc
UNION ALL SELECT 'silver', 'erp_cust_az12', count(*) FROM s_demo
UNION ALL SELECT 'gold', 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'gold', 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'gold', 'fact_sales', count(*) FROM fact_sales
UNION ALL SELECT 'gold', 'report_customers', count(DISTINCT customer_key) + max(CASE WHEN customer_key IS NULL THEN 1 ELSE 0 END)
  FROM dated
UNION ALL SELECT 'gold', 'report_products', count(DISTINCT product_key) + max(CASE WHEN product_key IS NULL THEN 1 ELSE 0 END)
  FROM dated"""
)


def _row_text(table: str, columns: list[str]) -> str:
    text = [f"COALESCE(CAST({c} AS VARCHAR), '')" for c in columns]
    ok = " AND ".join(f"NOT regexp_matches({t}, '[,\r\n]')" for t in text)
    return f"SELECT '{table}' AS table_name, concat_ws(chr(31), {', '.join(text)}) AS row_text FROM {table} WHERE {ok}"


SOURCE_CSV_ROUNDTRIP = "WITH " + STAR_CTES + "\n" + "\nUNION ALL ".join(
    _row_text(t, cols)
    for t, cols in {
        "crm_cust_info": ["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr",
                          "cst_create_date"],
        "crm_prd_info": ["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"],
        "crm_sales_details": ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
                              "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"],
        "erp_cust_az12": ["cid", "bdate", "gen"],
        "erp_loc_a101": ["cid", "cntry"],
        "erp_px_cat_g1v2": ["id", "cat", "subcat", "maintenance"],
    }.items()
)

# Streamed and resumed loads end in the same rows as their batch counterparts.
SALES_STREAM_TO_SILVER = SILVER_SALES
CUSTOMERS_STREAM_UPSERT = SILVER_CUSTOMERS
MONTHLY_SALES_TREND_STREAM = MONTHLY_SALES_TREND
WAREHOUSE_RESTART = WAREHOUSE_FULL_REFRESH


PRODUCT_VERSION_SALES = _with(
    """SELECT v.prd_key AS product_number, v.prd_id, v.prd_start_dt AS version_start, v.prd_end_dt AS version_end,
       CAST(count(*) AS BIGINT) AS order_lines, CAST(sum(s.sls_sales) AS BIGINT) AS total_sales,
       CAST(sum(s.sls_quantity) AS BIGINT) AS total_quantity
FROM s_sales s LEFT JOIN s_prd v
  ON s.sls_prd_key = v.prd_key AND v.prd_start_dt <= s.sls_order_dt
 AND (v.prd_end_dt IS NULL OR s.sls_order_dt <= v.prd_end_dt)
WHERE s.sls_order_dt IS NOT NULL
GROUP BY ALL"""
)
PRODUCT_MARGINS = _with(
    """SELECT product_number, prd_id, version_start, version_end, cost, order_lines, total_sales, total_quantity,
       total_cost, total_sales - total_cost AS margin,
       CASE WHEN total_sales != 0 THEN CAST(CAST(sign(total_sales - total_cost) * sign(total_sales) *
            ((2 * abs(CAST(total_sales - total_cost AS HUGEINT)) * 10000 + abs(total_sales)) // (2 * abs(total_sales)))
            AS DECIMAL(38,0)) / 10000 AS DECIMAL(24,4)) END AS margin_rate
FROM (SELECT v.prd_key AS product_number, v.prd_id, v.prd_start_dt AS version_start, v.prd_end_dt AS version_end,
             v.prd_cost AS cost, CAST(count(*) AS BIGINT) AS order_lines,
             CAST(sum(s.sls_sales) AS BIGINT) AS total_sales, CAST(sum(s.sls_quantity) AS BIGINT) AS total_quantity,
             CAST(sum(CAST(s.sls_quantity AS BIGINT) * v.prd_cost) AS BIGINT) AS total_cost
      FROM s_sales s LEFT JOIN s_prd v
        ON s.sls_prd_key = v.prd_key AND v.prd_start_dt <= s.sls_order_dt
       AND (v.prd_end_dt IS NULL OR s.sls_order_dt <= v.prd_end_dt)
      WHERE s.sls_order_dt IS NOT NULL
      GROUP BY ALL) m"""
)
CUSTOMER_COHORTS = _with(
    """SELECT strftime(make_date(CAST(first_m // 12 AS INTEGER), CAST(first_m % 12 + 1 AS INTEGER), 1), '%Y-%m-01')
         AS cohort_month,
       CAST(offset_m AS INTEGER) AS months_since_first, active_customers, cohort_size,
       CAST(CAST((CAST(active_customers AS HUGEINT) * 20000 + cohort_size) // (2 * cohort_size) AS DECIMAL(38,0))
            / 10000 AS DECIMAL(24,4)) AS retention_rate
FROM (SELECT first_m, offset_m, active_customers,
             CAST(sum(CASE WHEN offset_m = 0 THEN active_customers END) OVER (PARTITION BY first_m) AS BIGINT)
               AS cohort_size
      FROM (SELECT first_m, m - first_m AS offset_m, CAST(count(*) AS BIGINT) AS active_customers
            FROM (SELECT customer_key, m, min(m) OVER (PARTITION BY customer_key) AS first_m
                  FROM (SELECT DISTINCT customer_key, year(order_date) * 12 + month(order_date) - 1 AS m
                        FROM dated WHERE customer_key IS NOT NULL) a) b
            GROUP BY first_m, m - first_m) c) d
ORDER BY cohort_month, months_since_first"""
)
ORDER_FULFILMENT_TIMES = _with(
    """SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, CAST(month(sls_order_dt) AS INTEGER) AS order_month,
       CAST(count(*) AS BIGINT) AS order_lines,
       CAST(CAST(sign(sum(sls_ship_dt - sls_order_dt)) *
            ((2 * abs(CAST(sum(sls_ship_dt - sls_order_dt) AS HUGEINT)) * 100 + count(sls_ship_dt - sls_order_dt))
             // (2 * count(sls_ship_dt - sls_order_dt))) AS DECIMAL(38,0)) / 100 AS DECIMAL(24,2)) AS avg_days_to_ship,
       CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_days_to_ship,
       CAST(count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS BIGINT) AS late_lines,
       CAST(count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS BIGINT) AS shipped_before_order
FROM s_sales WHERE sls_order_dt IS NOT NULL
GROUP BY ALL ORDER BY order_year, order_month"""
)


def _scorecard() -> str:
    checks = {
        "dq_customer_id_duplicates": (DQ_CUSTOMER_ID_DUPLICATES, ("bronze", "silver"), True),
        "dq_product_id_duplicates": (DQ_PRODUCT_ID_DUPLICATES, ("bronze", "silver"), True),
        "dq_untrimmed_text": (DQ_UNTRIMMED_TEXT, ("bronze", "silver"), True),
        "dq_negative_cost": (DQ_NEGATIVE_COST, ("bronze", "silver"), False),
        "dq_product_date_order": (DQ_PRODUCT_DATE_ORDER, ("bronze", "silver"), False),
        "dq_sales_date_order": (DQ_SALES_DATE_ORDER, ("silver",), False),
        "dq_invalid_sales_dates": (DQ_INVALID_SALES_DATES, ("bronze",), True),
        "dq_sales_consistency": (DQ_SALES_CONSISTENCY, ("bronze", "silver"), False),
        "dq_birthdate_range": (DQ_BIRTHDATE_RANGE, ("bronze", "silver"), False),
    }
    expected = ", ".join(f"('{c}', '{layer}')" for c, (_, layers, _) in checks.items() for layer in layers)
    parts = []
    for name, (sql, layers, counted) in checks.items():
        layer = "layer" if len(layers) > 1 else f"'{layers[0]}'"
        weight = "row_count" if counted else "1"
        parts.append(
            f"SELECT '{name}' AS check_name, {layer} AS layer, count(*) AS findings, sum({weight}) AS affected_rows "
            f"FROM ({sql}) GROUP BY ALL"
        )
    found = "\nUNION ALL ".join(parts)
    return (
        "SELECT e.check_name, e.layer, CAST(COALESCE(f.findings, 0) AS BIGINT) AS findings, "
        "CAST(COALESCE(f.affected_rows, 0) AS BIGINT) AS affected_rows "
        f"FROM (VALUES {expected}) AS e(check_name, layer) "
        f"LEFT JOIN ({found}) f ON f.check_name = e.check_name AND f.layer = e.layer"
    )


DQ_SUMMARY = _scorecard()


def _catalog() -> tuple[str, str]:
    from strata import schemas

    layouts = {"bronze": schemas.BRONZE, "silver": schemas.SILVER, "gold": schemas.GOLD}
    tables, columns = [], []
    for layer, tables_of_layer in layouts.items():
        for table, ddl in tables_of_layer.items():
            tables.append(f"('{layer}', '{table}', 'TABLE')")
            for pos, (column, type_) in enumerate(schemas.columns(ddl), start=1):
                columns.append(f"('{layer}', '{table}', '{column}', {pos}, '{type_}', 'YES')")
    return (
        "SELECT * FROM (VALUES " + ", ".join(tables) + ") AS t(table_schema, table_name, table_type)",
        "SELECT table_schema, table_name, column_name, CAST(ordinal_position AS INTEGER) AS ordinal_position, "
        "data_type, is_nullable FROM (VALUES "
        + ", ".join(columns)
        + ") AS c(table_schema, table_name, column_name, ordinal_position, data_type, is_nullable)",
    )


CUSTOMER_RFM = _with(
    """SELECT customer_key, last_order_date, total_orders, total_sales,
    CAST(ceil(5 * sum(1) OVER (ORDER BY last_order_date) / CAST(count(*) OVER () AS DOUBLE)) AS INTEGER) AS recency_score,
    CAST(ceil(5 * sum(1) OVER (ORDER BY total_orders) / CAST(count(*) OVER () AS DOUBLE)) AS INTEGER) AS frequency_score,
    CAST(ceil(5 * sum(1) OVER (ORDER BY total_sales) / CAST(count(*) OVER () AS DOUBLE)) AS INTEGER) AS monetary_score
FROM (SELECT customer_key, max(order_date) AS last_order_date, count(DISTINCT order_number) AS total_orders,
    CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
    FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY customer_key)"""
)

SALES_STAR_PUBLISH = _with(
    """SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, count(*) AS row_count,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT c.country) AS countries, count(DISTINCT p.category) AS categories
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1"""
)


def _implausible(c: str) -> str:
    return f"coalesce({c} <= 0 OR length(CAST({c} AS VARCHAR)) != 8 OR {c} > 20500101 OR {c} < 19000101, FALSE)"


SALES_QUARANTINE = _with(
    f"""SELECT * FROM (SELECT b.*, list_filter([
    CASE WHEN {_implausible('sls_order_dt')} OR {_implausible('sls_ship_dt')} OR {_implausible('sls_due_dt')} THEN 'invalid_date' END,
    CASE WHEN sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt THEN 'date_order' END,
    CASE WHEN sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
        OR sls_sales != CAST(sls_quantity AS BIGINT) * sls_price THEN 'amount' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM s_prd p WHERE p.prd_key = b.sls_prd_key) THEN 'unknown_product' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM s_cust c WHERE c.cst_id = b.sls_cust_id) THEN 'unknown_customer' END
    ], lambda x: x IS NOT NULL) AS reasons FROM b_sales b) WHERE len(reasons) > 0"""
)
SALES_RECONCILIATION = _with(
    f"""SELECT order_year, CAST(sum(raw) AS BIGINT) AS raw_sales, CAST(sum(filled) AS BIGINT) AS filled_sales,
    CAST(sum(silver) - sum(raw) - sum(filled) AS BIGINT) AS corrected_sales, CAST(sum(gold) - sum(silver) AS BIGINT) AS repeated_sales,
    CAST(sum(gold) AS BIGINT) AS gold_sales, CAST(sum(orphan) AS BIGINT) AS orphan_sales
FROM (SELECT CAST(year({_date_int('sls_order_dt')}) AS INTEGER) AS order_year, coalesce(sls_sales, 0) AS raw,
        CASE WHEN sls_sales IS NULL THEN coalesce(abs(sls_price) * CAST(sls_quantity AS BIGINT), 0) ELSE 0 END AS filled,
        0 AS silver, 0 AS gold, 0 AS orphan FROM b_sales
    UNION ALL SELECT CAST(year(sls_order_dt) AS INTEGER), 0, 0, coalesce(sls_sales, 0), 0, 0 FROM s_sales
    UNION ALL SELECT CAST(year(order_date) AS INTEGER), 0, 0, 0, coalesce(sales_amount, 0),
        CASE WHEN customer_key IS NULL OR product_key IS NULL THEN coalesce(sales_amount, 0) ELSE 0 END FROM fact_sales)
GROUP BY order_year"""
)

SALES_RESTATEMENT = f"""WITH log AS (
  SELECT *, date_trunc('month', {_date_int('sls_order_dt')}) AS order_month,
      CAST(coalesce(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
              OR sls_sales != CAST(coalesce(sls_quantity, 0) AS BIGINT) * abs(CAST(sls_price AS BIGINT))
          THEN coalesce(sls_quantity, 0) * abs(CAST(sls_price AS BIGINT)) ELSE sls_sales END, 0) AS BIGINT) AS amount
  FROM crm_sales_changes),
months AS (SELECT DISTINCT order_month AS m FROM log WHERE order_month IS NOT NULL),
states AS (
  SELECT m, closing, sls_ord_num, sls_line_num, chg_op, order_month, amount
  FROM months CROSS JOIN (VALUES (TRUE), (FALSE)) AS v(closing)
  JOIN log ON NOT closing OR chg_dt <= CAST(strftime(last_day(m), '%Y%m%d') AS INTEGER)
  QUALIFY row_number() OVER (PARTITION BY m, closing, sls_ord_num, sls_line_num ORDER BY chg_seq DESC, chg_dt NULLS FIRST,
      chg_op NULLS FIRST, sls_prd_key NULLS FIRST, sls_cust_id NULLS FIRST, sls_order_dt NULLS FIRST, sls_ship_dt NULLS FIRST,
      sls_due_dt NULLS FIRST, sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST) = 1),
sold AS (
  SELECT m, max(amount) FILTER (WHERE closing) AS was, max(amount) FILTER (WHERE NOT closing) AS now
  FROM states WHERE chg_op IS DISTINCT FROM 'D' AND order_month = m GROUP BY m, sls_ord_num, sls_line_num)
SELECT CAST(m AS DATE) AS order_month, CAST(coalesce(sum(was), 0) AS BIGINT) AS closed_sales,
    CAST(coalesce(sum(now) FILTER (WHERE was IS NULL), 0) AS BIGINT) AS late_sales,
    CAST(coalesce(sum(was) FILTER (WHERE now IS NULL), 0) AS BIGINT) AS withdrawn_sales,
    CAST(coalesce(sum(now - was), 0) AS BIGINT) AS corrected_sales, CAST(coalesce(sum(now), 0) AS BIGINT) AS current_sales
FROM sold GROUP BY m ORDER BY m"""

# The warehouse catalog after a full refresh: every stored table and column.
WAREHOUSE_TABLES, WAREHOUSE_COLUMNS = _catalog()

# Module constants that are building blocks, not statements.
_HELPERS = {"AS_OF", "LOADED_AT", "STAR_CTES"}


def queries() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {
        name.lower(): sql
        for name, sql in globals().items()
        if name.isupper() and name not in _HELPERS and isinstance(sql, str)
    }
