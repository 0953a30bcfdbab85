"""Business classification rules shared by the analyses and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import ColumnLike, _col

# Spending segmentation thresholds: months of activity and total spend.
VIP_MIN_LIFESPAN = 12
VIP_MIN_SPEND_EXCLUSIVE = 5000

# Product performance thresholds on total sales.
HIGH_PERFORMER_ABOVE = 50000
MID_RANGE_FROM = 10000


def customer_segment(lifespan: ColumnLike, spending: ColumnLike) -> Column:
    """'VIP' for lifespan >= 12 and spend > 5000; 'Regular' for lifespan <= 12 and
    spend <= 5000; everything else, NULLs included, is 'New'."""
    life, spend = _col(lifespan), _col(spending)
    return (
        F.when((life >= VIP_MIN_LIFESPAN) & (spend > VIP_MIN_SPEND_EXCLUSIVE), F.lit("VIP"))
        .when((life <= VIP_MIN_LIFESPAN) & (spend <= VIP_MIN_SPEND_EXCLUSIVE), F.lit("Regular"))
        .otherwise(F.lit("New"))
    )


def age_group(age: ColumnLike) -> Column:
    """Age band; an unknown age falls into the last band."""
    a = _col(age)
    return (
        F.when(a < 20, F.lit("Under 20"))
        .when(a.between(20, 29), F.lit("20-29"))
        .when(a.between(30, 39), F.lit("30-39"))
        .when(a.between(40, 49), F.lit("40-49"))
        .otherwise(F.lit("50 and above"))
    )


def product_segment(total_sales: ColumnLike) -> Column:
    """'High-Performer' above 50000, 'Mid-Range' from 10000, else 'Low-Performer'."""
    s = _col(total_sales)
    return (
        F.when(s > HIGH_PERFORMER_ABOVE, F.lit("High-Performer"))
        .when(s >= MID_RANGE_FROM, F.lit("Mid-Range"))
        .otherwise(F.lit("Low-Performer"))
    )


def cost_range(cost: ColumnLike) -> Column:
    """Cost band: below 100, 100-500 inclusive, over 500 up to 1000, above 1000."""
    c = _col(cost)
    return (
        F.when(c < 100, F.lit("Below 100"))
        .when(c.between(100, 500), F.lit("100-500"))
        .when((c > 500) & (c <= 1000), F.lit("500-1000"))
        .otherwise(F.lit("Above 1000"))
    )


def trend_label(diff: ColumnLike, up: str, down: str, flat: str) -> Column:
    """Label a difference as rising, falling or flat; NULL counts as flat."""
    d = _col(diff)
    return F.when(d > 0, F.lit(up)).when(d < 0, F.lit(down)).otherwise(F.lit(flat))
