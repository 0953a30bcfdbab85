"""Demand forecast: the units that each product will sell in the months ahead.

A single product sells too few units to show its own season. So its level comes from its own last year, and the season
and growth come from all products together: how the months after this time of the year compared, in earlier years, with the year
before them. All products are forecast in one pass over the monthly sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Months ahead, months that give a product's level, and earlier years that give the season.
AHEAD, LEVEL, YEARS = 3, 12, 3

FORECAST_SCHEMA = "product_number string, month date, forecast_units double"


def month_number(day: dt.date) -> int:
    return day.year * 12 + day.month - 1


def first_day(month: int) -> dt.date:
    return dt.date(month // 12, month % 12 + 1, 1)


def seasonal_factors(totals: dict[int, float], cutoff: int) -> list[float]:
    """How units of each month ahead compare with the mean month of the year before ``cutoff``, from earlier years.

    ``totals`` has the units of all products by month number. Without an earlier year to learn from, all factors are 1.
    """
    factors = []
    for ahead in range(AHEAD):
        found = []
        for year in range(1, YEARS + 1):
            start = cutoff - 12 * year
            level = sum(totals.get(m, 0) for m in range(start - LEVEL, start)) / LEVEL
            if level > 0 and min(totals) <= start - LEVEL:
                found.append(totals.get(start + ahead, 0) / level)
        factors.append(sum(found) / len(found) if found else 1.0)
    return factors


def product_demand_forecast(sales: DataFrame, products: DataFrame, cutoff: dt.date | None = None) -> DataFrame:
    """``forecast_units`` of every product with sales before ``cutoff``, for that month and the two after it.

    ``sales`` and ``products`` are the silver tables. Only lines before ``cutoff`` (the first day of a month; default: two months before
    the latest order month) are used. A product in its first year has its level from the months since its first sale.
    """
    known = products.select(F.col("prd_key").alias("sls_prd_key")).distinct()
    lines = sales.filter("sls_order_dt is not null and sls_prd_key is not null").select("sls_prd_key", "sls_order_dt", "sls_quantity")
    month = F.year("sls_order_dt") * 12 + F.month("sls_order_dt") - 1
    # Summed up before the join: one row for each product and month is left of the busiest product.
    monthly = lines.groupBy("sls_prd_key", month.alias("month")).agg(F.coalesce(F.sum("sls_quantity"), F.lit(0)).alias("units"))
    monthly = monthly.join(known, "sls_prd_key", "left_semi")
    totals = {r["month"]: float(r["units"]) for r in monthly.groupBy("month").agg(F.sum("units").alias("units")).collect()}
    if not totals:
        return sales.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    start = month_number(cutoff) if cutoff else max(totals) - 2
    totals = {m: units for m, units in totals.items() if m < start}

    recent = F.sum(F.when(F.col("month") >= start - LEVEL, F.col("units")).otherwise(0))
    months = F.least(F.lit(LEVEL), F.lit(start) - F.min("month"))
    levels = monthly.filter(F.col("month") < start).groupBy("sls_prd_key").agg((recent / months).alias("level"))
    ahead = F.array(*(
        F.struct(F.lit(first_day(start + i)).alias("month"), F.lit(factor).alias("factor"))
        for i, factor in enumerate(seasonal_factors(totals, start) if totals else [1.0] * AHEAD)
    ))
    return levels.select(F.col("sls_prd_key").alias("product_number"), "level", F.inline(ahead)).select(
        "product_number", "month", F.greatest(F.col("level") * F.col("factor"), F.lit(0.0)).alias("forecast_units"))
