"""How likely each customer is to order again soon, learned from who came back in the months before.

The number of orders says most about that. Customers are put into bands by it, as they stood at an earlier date, and the share of a
band that ordered in the months after is the probability of those who are in the band now. Small bands lean towards the
share of all customers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans.forecasts import AHEAD, first_day, month_number
from strata.sources.storage import ensure_checkpoint_dir

#: Customers with this many orders or more share a band; customers that the overall share counts for in each band.
MOST_ORDERS, LEAN = 12, 20


def customer_return_forecast(fact: DataFrame, cutoff: dt.date | None = None) -> DataFrame:
    """``return_probability`` of every customer with a dated line before ``cutoff``: an order in the three months from then on.

    ``cutoff`` is the first day of a month; by default that of the month two before the latest order month. Only lines before it
    are used. An order counts from its first line on, however many lines it has. If nobody could be observed for three months
    yet, every customer gets one half.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    lines = fact.filter("order_date is not null and customer_key is not null")
    if cutoff is None:
        latest = lines.agg(F.max("order_date")).first()[0]
        cutoff = first_day(month_number(latest) - 2) if latest else dt.date.max
    earlier = first_day(month_number(cutoff) - AHEAD)
    lines = lines.filter(F.col("order_date") < F.lit(cutoff))
    orders = lines.groupBy("customer_key", "order_number").agg(F.min("order_date").alias("placed"), F.max("order_date").alias("last"))
    band = F.least(F.count("*"), F.lit(MOST_ORDERS))
    band_then = F.least(F.count(F.when(F.col("placed") < F.lit(earlier), 1)), F.lit(MOST_ORDERS))
    customers = orders.groupBy("customer_key").agg(
        F.max("last").alias("last_order_date"), band.alias("band"), band_then.alias("band_then")).checkpoint()

    came_back = F.count(F.when(F.col("last_order_date") >= F.lit(earlier), 1))
    seen = {r[0]: r[1:] for r in customers.filter("band_then > 0").groupBy("band_then").agg(came_back, F.count("*")).collect()}
    overall = (sum(back for back, _ in seen.values()) + 1) / (sum(n for _, n in seen.values()) + 2)
    chances = [(seen.get(b, (0, 0))[0] + LEAN * overall) / (seen.get(b, (0, 0))[1] + LEAN) for b in range(1, MOST_ORDERS + 1)]
    chance = F.element_at(F.array(*map(F.lit, chances)), F.col("band").cast("int"))
    return customers.select("customer_key", "last_order_date", chance.alias("return_probability"))
