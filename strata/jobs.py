"""Runnable jobs: one function per warehouse job or query, taking (spark, source_dir).

``source_dir`` holds the six raw extracts as ``<table>.parquet``, or as
``<table>.csv`` (a file or a folder of files each) if ``strata.sourceFormat`` is ``csv``. Run
parameters come from the session so every job of a run agrees on them:

* ``strata.asOf``     - reporting date (yyyy-MM-dd); default: today (UTC).
* ``strata.loadedAt`` - load stamp of silver rows (yyyy-MM-dd HH:mm:ss);
  default: midnight of the reporting date.
* ``strata.warehouseRoot`` - where the layer tables are stored; default:
  ``strata/warehouse`` in the shared checkpoint folder.

Jobs that publish a table rewrite it (and bring what it reads up to date).
Queries bring the warehouse up to date - a no-op when every table is
current - and then read the stored gold, silver or bronze tables. The
``stream_*`` jobs take a landing folder of extract files instead.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from strata.plans import (
    analytics,
    baskets,
    customer_records,
    dictionary,
    explore,
    forecasts,
    gold,
    quality,
    recommendations,
    returns,
    sales_changes,
    sales_checks,
    silver,
)
from strata.plans.deliveries import apply_delivery
from strata.plans.pipeline import (
    BRONZE_TABLES,
    SILVER_TABLES,
    STAR,
    RunParams,
    WarehouseRun,
)
from strata.sources import Sources, Warehouse, run_folder
from strata.streaming import (
    read_extract_stream,
    stream_customers_upsert,
    stream_monthly_sales_trend,
    stream_sales_to_silver,
)


def run_params(spark: SparkSession) -> RunParams:
    """The run's parameters from the session settings (see module docs)."""
    as_of_text = spark.conf.get("strata.asOf", None)
    as_of = dt.date.fromisoformat(as_of_text) if as_of_text else RunParams.today().as_of
    loaded_text = spark.conf.get("strata.loadedAt", None)
    loaded_at = dt.datetime.fromisoformat(loaded_text) if loaded_text else dt.datetime.combine(as_of, dt.time())
    strip = (spark.conf.get("strata.stripLineBreaks", "false") or "false").lower() == "true"
    return RunParams(as_of=as_of, loaded_at=loaded_at, strip_line_breaks=strip)


def warehouse_for(spark: SparkSession) -> Warehouse:
    """The warehouse at ``strata.warehouseRoot``, or in the session's shared checkpoint folder."""
    root = spark.conf.get("strata.warehouseRoot", None)
    return Warehouse(spark, root) if root else Warehouse.default(spark)


def warehouse_run(spark: SparkSession, source_dir: str) -> WarehouseRun:
    """The warehouse run over the extracts in ``source_dir``."""
    if spark.conf.get("strata.sourceFormat", "parquet") == "csv":
        sources = Sources.csv_dir(spark, source_dir)
    else:
        sources = Sources.parquet_dir(spark, source_dir)
    return WarehouseRun(sources, warehouse_for(spark), run_params(spark))


def current(spark: SparkSession, source_dir: str) -> WarehouseRun:
    """The warehouse run, with every table brought up to date first."""
    run = warehouse_run(spark, source_dir)
    run.run(resume=True, report=False)
    return run


def _there(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return False
    return True


def _publish(spark: SparkSession, source_dir: str, layer: str, name: str) -> DataFrame:
    run = warehouse_run(spark, source_dir)
    run.run([(layer, name)], report=False)
    return run.table(layer, name)


# -- bronze ---------------------------------------------------------------------
def bronze_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the CRM customer extract into bronze.crm_cust_info (typed, uncorrected)."""
    return _publish(spark, source_dir, "bronze", "crm_cust_info")


def bronze_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the CRM product-version extract into bronze.crm_prd_info."""
    return _publish(spark, source_dir, "bronze", "crm_prd_info")


def bronze_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the CRM sales-line extract into bronze.crm_sales_details, dates kept as integers."""
    return _publish(spark, source_dir, "bronze", "crm_sales_details")


def bronze_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the ERP category extract into bronze.erp_px_cat_g1v2."""
    return _publish(spark, source_dir, "bronze", "erp_px_cat_g1v2")


def bronze_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the ERP location extract into bronze.erp_loc_a101."""
    return _publish(spark, source_dir, "bronze", "erp_loc_a101")


def bronze_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the ERP demographics extract into bronze.erp_cust_az12 with parsed birth dates."""
    return _publish(spark, source_dir, "bronze", "erp_cust_az12")


def bronze_load_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all six extracts into bronze; (table_name, row_count) per table."""
    counts = warehouse_run(spark, source_dir).run([("bronze", t) for t in BRONZE_TABLES])
    return counts.select("table_name", "row_count")


# -- silver ---------------------------------------------------------------------
def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish silver customers: newest record per id, trimmed names, decoded codes."""
    return _publish(spark, source_dir, "silver", "crm_cust_info")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish silver product versions: split keys, default costs, decoded lines, end dates."""
    return _publish(spark, source_dir, "silver", "crm_prd_info")


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish silver sales: real dates, repaired amounts and prices, every line kept."""
    return _publish(spark, source_dir, "silver", "crm_sales_details")


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish silver demographics: conformed numbers, no future birth dates, decoded gender."""
    return _publish(spark, source_dir, "silver", "erp_cust_az12")


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish silver locations: conformed numbers and standard country names."""
    return _publish(spark, source_dir, "silver", "erp_loc_a101")


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish silver categories with the load stamp."""
    return _publish(spark, source_dir, "silver", "erp_px_cat_g1v2")


def silver_load_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleanse all six bronze tables into silver; (table_name, row_count) per table."""
    counts = warehouse_run(spark, source_dir).run([("silver", t) for t in SILVER_TABLES])
    return counts.select("table_name", "row_count")


def strip_line_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the optional CR/LF repair changes in ERP gender, country and maintenance."""
    run = current(spark, source_dir)
    return silver.line_break_repairs(
        run.table("bronze", "erp_cust_az12"),
        run.table("bronze", "erp_loc_a101"),
        run.table("bronze", "erp_px_cat_g1v2"),
    )


# -- gold -----------------------------------------------------------------------
def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the customer dimension with dense surrogate keys."""
    return _publish(spark, source_dir, "gold", "dim_customers")


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the product dimension (current versions) with dense surrogate keys."""
    return _publish(spark, source_dir, "gold", "dim_products")


_STAR = [("gold", "dim_customers"), ("gold", "dim_products"), ("gold", "fact_sales")]


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the fact rebuilt together with both dimensions."""
    run = warehouse_run(spark, source_dir)
    run.run(_STAR, report=False)
    return run.table("gold", "fact_sales")


def gold_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish both dimensions and the fact as one set; row and orphan counts."""
    run = warehouse_run(spark, source_dir)
    counts = run.run(_STAR)
    fact = run.table("gold", "fact_sales")
    orphans = fact.agg(
        F.count(F.when(F.col("customer_key").isNull() | F.col("product_key").isNull(), 1)).alias("orphan_rows")
    ).select(F.lit("fact_sales").alias("table_name"), "orphan_rows")
    return (
        counts.join(orphans, "table_name", "left")
        .select("table_name", "row_count", F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"))
    )


def sales_star_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact line with all attributes of its customer and product."""
    run = current(spark, source_dir)
    return gold.sales_star(
        run.table("gold", "fact_sales"), run.table("gold", "dim_customers"), run.table("gold", "dim_products")
    )


def sales_star_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the star join as gold.sales_star for later sessions; its rows and sales per order year.

    From then on it is stored anew with every fact, in the same step, so it never mixes keys of two publications.
    """
    run = warehouse_run(spark, source_dir)
    run.run([STAR], report=False)
    return sales_checks.star_by_year(run.table(*STAR))


def report_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the customer KPI report (one row per customer with dated sales)."""
    return _publish(spark, source_dir, "gold", "report_customers")


def report_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the product KPI report (one row per product with dated sales)."""
    return _publish(spark, source_dir, "gold", "report_products")


def warehouse_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite every bronze, silver and gold table; (layer, table_name, row_count)."""
    return warehouse_run(spark, source_dir).run()


def warehouse_resume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finish a stopped run so every table equals a clean full refresh."""
    return warehouse_run(spark, source_dir).run(resume=True)


def warehouse_incremental_update(spark: SparkSession, delivery_dir: str, name: str | None = None) -> DataFrame:
    """Apply the delivery in ``delivery_dir`` (some of the raw tables) to the stored warehouse; the product report.

    The extracts that the warehouse was built from are not read. A ``name`` (default: the folder) is applied once.
    """
    delivered = [t for t in BRONZE_TABLES if _there(spark, f"{delivery_dir}/{t}.parquet")]
    warehouse = warehouse_for(spark)
    apply_delivery(warehouse, Sources.parquet_dir(spark, delivery_dir, delivered), name or delivery_dir.rstrip("/"), run_params(spark))
    return warehouse.table("gold", "report_products")


def warehouse_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored tables of the bronze, silver and gold namespaces, once the warehouse is current."""
    run = current(spark, source_dir)
    run.register()
    return dictionary.warehouse_tables(spark, tables=run.steps)


def warehouse_columns(spark: SparkSession, source_dir: str, table_name: str | None = None) -> DataFrame:
    """Columns of the stored warehouse tables, or of one, with position, type and nullability."""
    run = current(spark, source_dir)
    run.register()
    return dictionary.warehouse_columns(spark, table_name=table_name, tables=run.steps)


# -- exploration ------------------------------------------------------------------
def _fact(run: WarehouseRun) -> DataFrame:
    return run.table("gold", "fact_sales")


def _cust(run: WarehouseRun) -> DataFrame:
    return run.table("gold", "dim_customers")


def _prod(run: WarehouseRun) -> DataFrame:
    return run.table("gold", "dim_products")


def customer_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customer countries."""
    return explore.customer_countries(_cust(current(spark, source_dir)))


def product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct category / subcategory / product name combinations of current products, sorted."""
    return explore.product_hierarchy(_prod(current(spark, source_dir)))


def order_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last order date and the completed years between them."""
    return explore.order_date_range(_fact(current(spark, source_dir)))


def customer_age_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Oldest and youngest birth dates and their ages at the reporting date."""
    run = current(spark, source_dir)
    return explore.customer_age_range(_cust(run), run.params.as_of)


def total_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total sales amount over all fact lines."""
    return explore.total_sales(_fact(current(spark, source_dir)))


def total_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total units over all fact lines."""
    return explore.total_quantity(_fact(current(spark, source_dir)))


def average_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact mean line price, rounded half away from zero."""
    return explore.average_price(_fact(current(spark, source_dir)))


def order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with a number and distinct order numbers."""
    return explore.order_counts(_fact(current(spark, source_dir)))


def product_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products counted by name and by key."""
    return explore.product_counts(_prod(current(spark, source_dir)))


def customer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """All customers of the customer dimension."""
    return explore.customer_count(_cust(current(spark, source_dir)))


def ordering_customer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers with at least one sales line."""
    return explore.ordering_customer_count(_fact(current(spark, source_dir)))


def key_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six headline measures as name / value rows."""
    run = current(spark, source_dir)
    return explore.key_metrics(_fact(run), _prod(run), _cust(run))


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per country, largest first."""
    return explore.customers_by_country(_cust(current(spark, source_dir)))


def customers_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per gender."""
    return explore.customers_by_gender(_cust(current(spark, source_dir)))


def products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products per category, largest first."""
    return explore.products_by_category(_prod(current(spark, source_dir)))


def avg_cost_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean cost of current products per category, highest first."""
    return explore.avg_cost_by_category(_prod(current(spark, source_dir)))


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales revenue per product category, largest first."""
    run = current(spark, source_dir)
    return explore.revenue_by_category(_fact(run), _prod(run))


def revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales revenue per customer with names, largest first."""
    run = current(spark, source_dir)
    return explore.revenue_by_customer(_fact(run), _cust(run))


def items_sold_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold per customer country, largest first."""
    run = current(spark, source_dir)
    return explore.items_sold_by_country(_fact(run), _cust(run))


def top_products(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k product names with the highest revenue."""
    run = current(spark, source_dir)
    return explore.top_products(_fact(run), _prod(run), k)


def bottom_products(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k product names that sold with the lowest revenue."""
    run = current(spark, source_dir)
    return explore.bottom_products(_fact(run), _prod(run), k)


def top_customers(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k customers with the highest revenue."""
    run = current(spark, source_dir)
    return explore.top_customers(_fact(run), _cust(run), k)


def customers_fewest_orders(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The k customers with the fewest order lines."""
    run = current(spark, source_dir)
    return explore.customers_fewest_orders(_fact(run), _cust(run), k)


# -- trends and segments -------------------------------------------------------------
def monthly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, distinct customers and units per order month."""
    return analytics.monthly_sales_trend(_fact(current(spark, source_dir)))


def cumulative_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales with a running total and a running mean of monthly mean prices."""
    return analytics.cumulative_sales(_fact(current(spark, source_dir)))


def yearly_product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales per product name against its average and previous year."""
    run = current(spark, source_dir)
    return analytics.yearly_product_performance(_fact(run), _prod(run))


def category_sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's sales and share of all sales as percentage text."""
    run = current(spark, source_dir)
    return analytics.category_sales_share(_fact(run), _prod(run))


def product_cost_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products per cost band."""
    return analytics.product_cost_segments(_prod(current(spark, source_dir)))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """VIP / Regular / New per customer from spend and months of activity."""
    return analytics.customer_segments(_fact(current(spark, source_dir)))


def customer_segment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per spending segment, largest first."""
    return analytics.customer_segment_counts(_fact(current(spark, source_dir)))


def revenue_by_country_category_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and distinct orders per customer country, category and year."""
    run = current(spark, source_dir)
    return analytics.revenue_by_country_category_year(_fact(run), _cust(run), _prod(run))


def monthly_sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per category with a per-category running total."""
    run = current(spark, source_dir)
    return analytics.monthly_sales_by_category(_fact(run), _prod(run))


def approx_monthly_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact monthly sales with an approximate distinct customer count."""
    return analytics.approx_monthly_customers(_fact(current(spark, source_dir)))


def approx_product_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact sales with approximate distinct customers and orders per product."""
    return analytics.approx_product_reach(_fact(current(spark, source_dir)))


# -- data quality ---------------------------------------------------------------------
def _pair(run: WarehouseRun, name: str) -> tuple[DataFrame, DataFrame]:
    return run.table("bronze", name), run.table("silver", name)


def dq_customer_id_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated or missing customer ids, before and after cleansing."""
    return quality.customer_id_duplicates(*_pair(current(spark, source_dir), "crm_cust_info"))


def dq_product_id_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated or missing product version ids, before and after cleansing."""
    return quality.product_id_duplicates(*_pair(current(spark, source_dir), "crm_prd_info"))


def _untrimmed(run: WarehouseRun) -> DataFrame:
    bc, sc = _pair(run, "crm_cust_info")
    bp, sp = _pair(run, "crm_prd_info")
    return quality.untrimmed_text(bc, sc, bp, sp, run.table("bronze", "erp_px_cat_g1v2"))


def dq_untrimmed_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names and category values with outer spaces, before and after cleansing."""
    return _untrimmed(current(spark, source_dir))


def dq_negative_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions with negative (and in bronze missing) cost."""
    return quality.negative_cost(*_pair(current(spark, source_dir), "crm_prd_info"))


def dq_product_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions ending before they start, before and after end dates are recomputed."""
    return quality.product_date_order(*_pair(current(spark, source_dir), "crm_prd_info"))


def dq_sales_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed sales lines ordered after they were shipped or due."""
    return quality.sales_date_order(current(spark, source_dir).table("silver", "crm_sales_details"))


def dq_invalid_sales_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw integer sales dates that are not plausible yyyyMMdd values."""
    return quality.invalid_sales_dates(current(spark, source_dir).table("bronze", "crm_sales_details"))


def dq_sales_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct sales / quantity / price combinations breaking sales = quantity x price."""
    return quality.sales_consistency(*_pair(current(spark, source_dir), "crm_sales_details"))


def dq_birthdate_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Implausibly old or future birth dates, before and after cleansing."""
    run = current(spark, source_dir)
    return quality.birthdate_range(*_pair(run, "erp_cust_az12"), run.params.as_of)


def dq_value_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct values of coded columns with row counts, before and after decoding."""
    run = current(spark, source_dir)
    tables = list(quality.CODED_COLUMNS)
    return quality.value_domains(
        {t: run.table("bronze", t) for t in tables}, {t: run.table("silver", t) for t in tables}
    )


def dq_join_key_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many distinct keys of each warehouse join find a partner."""
    run = current(spark, source_dir)
    s = {t: run.table("silver", t) for t in SILVER_TABLES}
    return quality.join_key_coverage(
        s["crm_cust_info"],
        s["crm_prd_info"],
        s["crm_sales_details"],
        s["erp_cust_az12"],
        s["erp_loc_a101"],
        s["erp_px_cat_g1v2"],
        _prod(run),
    )


def dq_country_mapping_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw country value beside its standardised value."""
    return quality.country_mapping_audit(current(spark, source_dir).table("bronze", "erp_loc_a101"))


def dq_gender_source_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM and ERP gender combinations and the gender the dimension carries."""
    run = current(spark, source_dir)
    return quality.gender_source_audit(run.table("silver", "crm_cust_info"), run.table("silver", "erp_cust_az12"))


def dq_orphan_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines whose customer or product has no dimension row."""
    return quality.orphan_fact_rows(_fact(current(spark, source_dir)))


def dq_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Findings and affected rows of every quality check, per layer."""
    run = current(spark, source_dir)
    return quality.summary(
        {
            "dq_customer_id_duplicates": quality.customer_id_duplicates(*_pair(run, "crm_cust_info")),
            "dq_product_id_duplicates": quality.product_id_duplicates(*_pair(run, "crm_prd_info")),
            "dq_untrimmed_text": _untrimmed(run),
            "dq_negative_cost": quality.negative_cost(*_pair(run, "crm_prd_info")),
            "dq_product_date_order": quality.product_date_order(*_pair(run, "crm_prd_info")),
            "dq_sales_date_order": quality.sales_date_order(run.table("silver", "crm_sales_details")),
            "dq_invalid_sales_dates": quality.invalid_sales_dates(run.table("bronze", "crm_sales_details")),
            "dq_sales_consistency": quality.sales_consistency(*_pair(run, "crm_sales_details")),
            "dq_birthdate_range": quality.birthdate_range(*_pair(run, "erp_cust_az12"), run.params.as_of),
        }
    )



def sales_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the raw sales lines into quality.sales_quarantine, with reasons, and quality.sales_accepted; the former."""
    run = current(spark, source_dir)
    judged = sales_checks.judged_sales(
        run.table("bronze", "crm_sales_details"), run.table("silver", "crm_prd_info"), run.table("silver", "crm_cust_info")
    )
    run.warehouse.overwrite_split(judged, "quarantined", "quality", "sales_quarantine", "sales_accepted")
    return run.table("quality", "sales_quarantine")


def sales_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales amounts per order year from the raw extract to the fact, and what each step adds."""
    run = current(spark, source_dir)
    return sales_checks.sales_reconciliation(*_pair(run, "crm_sales_details"), _fact(run))


def sales_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each month's sales have changed since the month was closed, from ``crm_sales_changes.parquet``."""
    return sales_changes.sales_restatement(spark.read.parquet(f"{source_dir}/crm_sales_changes.parquet"))


# -- product history, cohorts and fulfilment ---------------------------------------------
def product_version_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated sales per product version valid on the order date."""
    run = current(spark, source_dir)
    return analytics.product_version_sales(run.table("silver", "crm_sales_details"), run.table("silver", "crm_prd_info"))


def product_margins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales against the cost of the version valid on the order date, per product version."""
    run = current(spark, source_dir)
    return analytics.product_margins(run.table("silver", "crm_sales_details"), run.table("silver", "crm_prd_info"))


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every buying customer scored from 1 to 5 on recency, frequency and money spent."""
    return analytics.customer_rfm(_fact(current(spark, source_dir)))


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by first-order month and how many order again in later months."""
    return analytics.customer_cohorts(_fact(current(spark, source_dir)))


def customer_data_export(spark: SparkSession, source_dir: str, requests: DataFrame) -> DataFrame:
    """Every stored row about the customers whose ``customer_id`` is in ``requests``."""
    return customer_records.customer_data_export(current(spark, source_dir), requests)


def order_fulfilment_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order month: days to ship, late lines and lines shipped before ordering."""
    return analytics.order_fulfilment_times(current(spark, source_dir).table("silver", "crm_sales_details"))


def basket_rules(
    spark: SparkSession, source_dir: str, min_support: float | str = 0.001, min_confidence: float | str = 0.1
) -> DataFrame:
    """Products that are bought together: association rules over all orders."""
    run = current(spark, source_dir)
    return baskets.basket_rules(baskets.order_baskets(_fact(run), _prod(run)), min_support, min_confidence)


def product_recommendations(spark: SparkSession, source_dir: str, k: int = 10, cutoff: dt.date | None = None) -> DataFrame:
    """The k products that each buying customer is most likely to buy next."""
    run = current(spark, source_dir)
    return recommendations.recommend_products(recommendations.purchases(_fact(run), _prod(run), cutoff), k)


def product_demand_forecast(spark: SparkSession, source_dir: str, cutoff: dt.date | None = None) -> DataFrame:
    """Units that each product will sell in the three months from ``cutoff`` on."""
    run = current(spark, source_dir)
    return forecasts.product_demand_forecast(run.table("silver", "crm_sales_details"), run.table("silver", "crm_prd_info"), cutoff)


def customer_return_forecast(spark: SparkSession, source_dir: str, cutoff: dt.date | None = None) -> DataFrame:
    """How likely each customer is to order again in the three months from ``cutoff`` on."""
    return returns.customer_return_forecast(_fact(current(spark, source_dir)), cutoff)


# -- streaming ------------------------------------------------------------------------------
def _stream_folder(spark: SparkSession, kind: str, landing_dir: str) -> str:
    key = hashlib.sha1(f"{warehouse_for(spark).root}|{landing_dir.rstrip('/')}".encode()).hexdigest()[:16]
    return run_folder(spark, f"streams/{kind}", key)


def stream_sales(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Cleanse every sales file landed in ``landing_dir`` into silver sales, exactly once.

    Progress is kept per landing folder, so calling it again processes only
    files that arrived since the last call.
    """
    stream = read_extract_stream(spark, landing_dir, "crm_sales_details", max_files_per_trigger=max_files_per_trigger)
    return stream_sales_to_silver(
        spark, stream, warehouse_for(spark), run_params(spark).loaded_at, _stream_folder(spark, "sales", landing_dir)
    )


def stream_customers(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert every customer file landed in ``landing_dir`` into silver customers (newest record per id)."""
    stream = read_extract_stream(spark, landing_dir, "crm_cust_info", max_files_per_trigger=max_files_per_trigger)
    return stream_customers_upsert(
        spark, stream, warehouse_for(spark), run_params(spark).loaded_at, _stream_folder(spark, "customers", landing_dir)
    )


def stream_trend(
    spark: SparkSession, landing_dir: str, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Monthly sales trend over every sales file landed in ``landing_dir``, keyed to the
    current dimensions of the warehouse built from ``source_dir``."""
    run = current(spark, source_dir)
    stream = read_extract_stream(spark, landing_dir, "crm_sales_details", max_files_per_trigger=max_files_per_trigger)
    return stream_monthly_sales_trend(
        spark,
        stream,
        run.table("gold", "dim_products"),
        run.table("gold", "dim_customers"),
        run.params.loaded_at,
        _stream_folder(spark, "monthly_trend", landing_dir),
    )


def dq_sales_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed sales lines priced far from their product's median price."""
    return quality.price_outliers(current(spark, source_dir).table("silver", "crm_sales_details"))
