"""Trend, running-total, year-over-year, share and segmentation analyses.

Windows here always run over already-aggregated rows (one per month, year or
category), so even the unpartitioned running totals see a calendar-bounded
number of rows, never the fact itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import (
    cost_range,
    customer_segment,
    month_label,
    percent_text,
    round_half_away_div,
    trend_label,
    whole_months,
)
from strata.operators import left_join_lookup, measures_of_small_groups, rows_up_to
from strata.operators.joins import DEFAULT_BROADCAST_ROWS, frequent_keys
from strata.sources.storage import ensure_checkpoint_dir

# Relative standard deviation of the approximate distinct counts (HyperLogLog++).
APPROX_RSD = 0.01


def _dated(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("order_date").isNotNull())


def _year_month(df: DataFrame) -> tuple[F.Column, F.Column]:
    return (
        F.year("order_date").cast("int").alias("order_year"),
        F.month("order_date").cast("int").alias("order_month"),
    )


def monthly_sales_trend(fact: DataFrame) -> DataFrame:
    """Sales, distinct customers and units per calendar month of order date."""
    return (
        _dated(fact)
        .groupBy(*_year_month(fact))
        .agg(
            F.sum("sales_amount").cast("bigint").alias("total_sales"),
            F.count_distinct("customer_key").cast("bigint").alias("total_customers"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
        )
        .orderBy("order_year", "order_month")
    )


def cumulative_sales(fact: DataFrame) -> DataFrame:
    """Monthly sales with a running total and a running mean of monthly mean prices.

    Each monthly mean price is held to 4 decimals (as an integer count of
    1/10000 units) so the running mean is exact before its final rounding.
    """
    monthly = (
        _dated(fact)
        .groupBy(month_label("order_date").alias("order_month"))
        .agg(
            F.sum("sales_amount").cast("bigint").alias("total_sales"),
            round_half_away_div(F.sum("price"), F.count("price"), 4).alias("_mean_price"),
        )
        .withColumn("_mean_units", (F.col("_mean_price") * 10000).cast("decimal(38,0)"))
    )
    upto = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "order_month",
        "total_sales",
        F.sum("total_sales").over(upto).cast("bigint").alias("running_total_sales"),
        round_half_away_div(
            F.sum("_mean_units").over(upto), F.count("_mean_units").over(upto) * 10000
        ).alias("moving_average_price"),
    ).orderBy("order_month")


def yearly_product_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly sales per product name against its average year and its previous year."""
    per_key = (
        _dated(fact)
        .groupBy(F.year("order_date").cast("int").alias("order_year"), "product_key")
        .agg(F.sum("sales_amount").alias("_part"))
    )
    names = products.select(F.col("product_key").alias("_key"), "product_name")
    yearly = (
        left_join_lookup(per_key, names, "product_key", "_key", grouped=True)
        .groupBy("order_year", "product_name")
        .agg(F.sum("_part").cast("bigint").alias("current_sales"))
    )
    by_name = Window.partitionBy("product_name")
    by_year = by_name.orderBy("order_year")
    scored = yearly.select(
        "order_year",
        "product_name",
        "current_sales",
        round_half_away_div(
            F.sum("current_sales").over(by_name), F.count("current_sales").over(by_name)
        ).alias("avg_sales"),
        F.lag("current_sales").over(by_year).alias("py_sales"),
    )
    return (
        scored.withColumn("diff_avg", F.col("current_sales") - F.col("avg_sales"))
        .withColumn("diff_py", F.col("current_sales") - F.col("py_sales"))
        .select(
            "order_year",
            "product_name",
            "current_sales",
            "avg_sales",
            "diff_avg",
            trend_label("diff_avg", "Above Avg", "Below Avg", "Avg").alias("avg_change"),
            "py_sales",
            "diff_py",
            trend_label("diff_py", "Increase", "Decrease", "No change").alias("py_hange"),
        )
        .orderBy(F.asc_nulls_first("product_name"), "order_year")
    )


def _sales_per_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    per_key = fact.groupBy("product_key").agg(F.sum("sales_amount").alias("_part"))
    cats = products.select(F.col("product_key").alias("_key"), "category")
    return (
        left_join_lookup(per_key, cats, "product_key", "_key", grouped=True)
        .groupBy("category")
        .agg(F.sum("_part").cast("bigint").alias("total_sales"))
    )


def category_sales_share(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's sales and its share of all sales as 'x.yy%' text."""
    per_cat = _sales_per_category(fact, products)
    everything = Window.partitionBy()
    return (
        per_cat.withColumn("overall_sales", F.sum("total_sales").over(everything).cast("bigint"))
        .select(
            "category",
            "total_sales",
            "overall_sales",
            percent_text("total_sales", "overall_sales").alias("perentage_of_total"),
        )
        .orderBy(F.desc("total_sales"))
    )


def product_cost_segments(products: DataFrame) -> DataFrame:
    """Current products per cost band, largest band first."""
    return (
        products.groupBy(cost_range("cost").alias("cost_range"))
        .agg(F.count("product_key").alias("total_products"))
        .orderBy(F.desc("total_products"))
    )


def customer_segments(fact: DataFrame) -> DataFrame:
    """VIP / Regular / New per customer key from spend and months of activity.

    All lines count, undated ones included; lines without a customer form one
    NULL-key group. Fact keys always refer to the customer dimension, so no
    join is needed.
    """
    per_key = fact.groupBy("customer_key").agg(
        F.sum("sales_amount").cast("bigint").alias("total_spending"),
        whole_months(F.min("order_date"), F.max("order_date")).alias("lifespan"),
    )
    return per_key.select(
        "customer_key",
        "total_spending",
        "lifespan",
        customer_segment("lifespan", "total_spending").alias("customer_segment"),
    )


def customer_segment_counts(fact: DataFrame) -> DataFrame:
    """Customers per segment, largest first (the NULL-key group counts 0)."""
    return (
        customer_segments(fact)
        .groupBy("customer_segment")
        .agg(F.count("customer_key").alias("total_customers"))
        .orderBy(F.desc("total_customers"))
    )


def revenue_by_country_category_year(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and distinct orders per customer country, category and order year.

    Equivalent to grouping the dated rows of the star join, but only the two
    attributes needed are looked up, so each lookup is as narrow as possible.
    """
    dated = _dated(fact).select(
        "customer_key",
        "product_key",
        "order_number",
        "sales_amount",
        "quantity",
        F.year("order_date").cast("int").alias("order_year"),
    )
    countries = customers.select(F.col("customer_key").alias("_c_key"), "country")
    categories = products.select(F.col("product_key").alias("_p_key"), "category")
    joined = left_join_lookup(dated, countries, "customer_key", "_c_key")
    joined = left_join_lookup(joined, categories, "product_key", "_p_key", keys_from=dated)
    return joined.groupBy("country", "category", "order_year").agg(
        F.sum("sales_amount").cast("bigint").alias("total_revenue"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count_distinct("order_number").cast("bigint").alias("total_orders"),
    )


def monthly_sales_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly sales and distinct customers per category, with a per-category running total."""
    dated = _dated(fact).select(
        "product_key",
        "customer_key",
        "sales_amount",
        F.year("order_date").cast("int").alias("order_year"),
        F.month("order_date").cast("int").alias("order_month"),
    )
    # Collapse lines to (product, customer, month) before attaching categories.
    slim = dated.groupBy("product_key", "customer_key", "order_year", "order_month").agg(
        F.sum("sales_amount").alias("_part")
    )
    cats = products.select(F.col("product_key").alias("_key"), "category")
    monthly = (
        left_join_lookup(slim, cats, "product_key", "_key")
        .groupBy("category", "order_year", "order_month")
        .agg(
            F.sum("_part").cast("bigint").alias("total_sales"),
            F.count_distinct("customer_key").cast("bigint").alias("total_customers"),
        )
    )
    upto = (
        Window.partitionBy("category")
        .orderBy("order_year", "order_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.withColumn(
        "running_total_sales", F.sum("total_sales").over(upto).cast("bigint")
    ).orderBy(F.asc_nulls_first("category"), "order_year", "order_month")


def approx_monthly_customers(fact: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Exact monthly sales with an approximate distinct customer count (HyperLogLog++)."""
    return (
        _dated(fact)
        .groupBy(*_year_month(fact))
        .agg(
            F.sum("sales_amount").cast("bigint").alias("total_sales"),
            F.approx_count_distinct("customer_key", rsd).cast("bigint").alias("approx_customers"),
        )
        .orderBy("order_year", "order_month")
    )


def approx_product_reach(fact: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Exact sales with approximate distinct customers and orders per product key.

    A sketch takes the same memory for every product. So lines are first brought together by product, and each task holds the sketches
    of its own products only. The few products with a large share of the lines stay spread over all tasks.
    """
    frequent = F.col("product_key").isNull() | F.col("product_key").isin(frequent_keys(fact, "product_key"))
    tasks = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = fact.select("product_key", "customer_key", "order_number", "sales_amount")

    def reach(part: DataFrame) -> DataFrame:
        return part.groupBy("product_key").agg(
            F.sum("sales_amount").cast("bigint").alias("total_sales"),
            F.approx_count_distinct("customer_key", rsd).cast("bigint").alias("approx_customers"),
            F.approx_count_distinct("order_number", rsd).cast("bigint").alias("approx_orders"),
        )

    return reach(lines.filter(frequent)).union(reach(lines.filter(~frequent).repartition(tasks, "product_key")))


def lines_with_valid_version(
    sales: DataFrame, products: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Dated sales lines with the product version valid on their order date.

    A version of a product number is valid from its start date through its
    end date (open when NULL). The lookup is an equi-join on the product
    number narrowed by the validity range, so each line meets only the few
    versions of its own product; a line matching no version keeps NULL
    version columns (``_v_*``).
    """
    dated = sales.filter(F.col("sls_order_dt").isNotNull()).select(
        "sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity"
    )
    versions = products.select(
        F.col("prd_key").alias("_v_number"),
        F.col("prd_id").alias("_v_id"),
        F.col("prd_start_dt").alias("_v_start"),
        F.col("prd_end_dt").alias("_v_end"),
        F.col("prd_cost").alias("_v_cost"),
    )
    valid = (F.col("_v_start") <= F.col("sls_order_dt")) & (
        F.col("_v_end").isNull() | (F.col("sls_order_dt") <= F.col("_v_end"))
    )
    return left_join_lookup(dated, versions, "sls_prd_key", "_v_number", broadcast_rows, extra=valid)


def _version_keys() -> list[F.Column]:
    return [
        F.col("_v_number").alias("product_number"),
        F.col("_v_id").alias("prd_id"),
        F.col("_v_start").alias("version_start"),
        F.col("_v_end").alias("version_end"),
    ]


def product_version_sales(
    sales: DataFrame, products: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Per product version: dated lines, sales and units attributed to the version valid
    on their order date; lines matching no version form one NULL group."""
    return (
        lines_with_valid_version(sales, products, broadcast_rows)
        .groupBy(*_version_keys())
        .agg(
            F.count(F.lit(1)).alias("order_lines"),
            F.sum("sls_sales").cast("bigint").alias("total_sales"),
            F.sum("sls_quantity").cast("bigint").alias("total_quantity"),
        )
    )


def product_margins(sales: DataFrame, products: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per product version: sales against the cost of the units sold at that version's
    cost, the margin and the margin rate (margin / sales, 4 decimals, halves away from
    zero; NULL without sales). Lines matching no version have no cost and form one
    NULL group."""
    lines = lines_with_valid_version(sales, products, broadcast_rows)
    per_version = lines.groupBy(*_version_keys(), F.col("_v_cost").alias("cost")).agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("sls_sales").cast("bigint").alias("total_sales"),
        F.sum("sls_quantity").cast("bigint").alias("total_quantity"),
        F.sum(F.col("sls_quantity").cast("bigint") * F.col("_v_cost")).cast("bigint").alias("total_cost"),
    )
    margin = F.col("total_sales") - F.col("total_cost")
    return per_version.select(
        "product_number",
        "prd_id",
        "version_start",
        "version_end",
        "cost",
        "order_lines",
        "total_sales",
        "total_quantity",
        "total_cost",
        margin.alias("margin"),
        F.when(F.col("total_sales") != 0, round_half_away_div(margin, F.col("total_sales"), 4))
        .cast("decimal(24,4)")
        .alias("margin_rate"),
    )


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first dated order, and how many of each
    cohort order again 0, 1, 2, ... months later.

    Each customer contributes one row per active month (at most one per
    calendar month, so no customer is ever a large group); the cohort month is
    a window minimum over those rows.
    """
    month_index = F.year("order_date") * 12 + F.month("order_date") - 1
    active = (
        fact.filter(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
        .select("customer_key", month_index.cast("int").alias("_month"))
        .distinct()
    )
    with_first = active.withColumn("_first", F.min("_month").over(Window.partitionBy("customer_key")))
    counts = with_first.groupBy(
        F.col("_first"), (F.col("_month") - F.col("_first")).alias("months_since_first")
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    cohort = Window.partitionBy("_first")
    size = F.sum(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(cohort)
    first_day = F.make_date(
        F.floor(F.col("_first") / 12).cast("int"), (F.pmod(F.col("_first"), F.lit(12)) + 1).cast("int"), F.lit(1)
    )
    return (
        counts.withColumn("cohort_size", size)
        .select(
            month_label(first_day).alias("cohort_month"),
            F.col("months_since_first").cast("int").alias("months_since_first"),
            F.col("active_customers").cast("bigint").alias("active_customers"),
            F.col("cohort_size").cast("bigint").alias("cohort_size"),
            round_half_away_div("active_customers", "cohort_size", 4).cast("decimal(24,4)").alias("retention_rate"),
        )
        .orderBy("cohort_month", "months_since_first")
    )


def order_fulfilment_times(sales: DataFrame) -> DataFrame:
    """Per order month: lines, mean and longest days from order to shipping, lines
    shipped after their due date and lines shipped before they were ordered."""
    dated = sales.filter(F.col("sls_order_dt").isNotNull())
    days = F.datediff("sls_ship_dt", "sls_order_dt")
    return (
        dated.groupBy(
            F.year("sls_order_dt").cast("int").alias("order_year"),
            F.month("sls_order_dt").cast("int").alias("order_month"),
        )
        .agg(
            F.count(F.lit(1)).alias("order_lines"),
            round_half_away_div(F.sum(days), F.count(days), 2).cast("decimal(24,2)").alias("avg_days_to_ship"),
            F.max(days).alias("max_days_to_ship"),
            F.count(F.when(F.col("sls_ship_dt") > F.col("sls_due_dt"), 1)).alias("late_lines"),
            F.count(F.when(F.col("sls_ship_dt") < F.col("sls_order_dt"), 1)).alias("shipped_before_order"),
        )
        .orderBy("order_year", "order_month")
    )


def customer_rfm(fact: DataFrame) -> DataFrame:
    """Customers with dated orders, scored from 1 to 5 by last order date, number of orders and sales.

    A score is the fifth of all customers that the value reaches: 5 times the share of customers with
    no higher value, rounded up. Equal values score alike.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    lines = _dated(fact).filter(F.col("customer_key").isNotNull())
    measures = [
        F.max("order_date").alias("last_order_date"),
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("total_sales"),
    ]
    rows = measures_of_small_groups(lines, "customer_key", measures, {"total_orders": "order_number"})
    rows = rows.select("customer_key", "last_order_date", "total_orders", "total_sales").checkpoint()
    customers = rows.count()
    scores = {"recency_score": "last_order_date", "frequency_score": "total_orders", "monetary_score": "total_sales"}
    scored = rows
    for score, measure in scores.items():
        reached = rows_up_to(rows.select(F.col(measure).alias("_value")), "_value", "_reached")
        values = reached.select("_value", F.ceil(F.col("_reached") * 5 / customers).cast("int").alias(score))
        scored = left_join_lookup(scored, values, measure, "_value", keys_from=rows).drop("_value")
    return scored.select(*rows.columns, *scores)
