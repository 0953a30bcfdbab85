"""Structured Streaming variants of the sales and customer loads and the monthly trend."""

from strata.streaming.loads import stream_customers_upsert, stream_sales_to_silver
from strata.streaming.trend import monthly_trend_from_deltas, stream_monthly_sales_trend

__all__ = [
    "monthly_trend_from_deltas",
    "stream_customers_upsert",
    "stream_monthly_sales_trend",
    "stream_sales_to_silver",
]
