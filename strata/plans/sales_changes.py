"""Sales lines that are kept as a log of changes: what each month's sales were when it closed, and what they are now.

An order number and a line number identify a line. Its latest change has the highest sequence number; of several such
rows, the first in ascending order of the columns counts, so copies and late arrivals make no difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import parse_int_date, repaired_sales

LINE = ("sls_ord_num", "sls_line_num")
CANCELLED = "D"


def _month(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _closed_from(day: Column) -> Column:
    """The first month whose last day, written yyyyMMdd, is not below ``day``. That need not be a real date."""
    year, month = F.floor(day / 10000).cast("int"), F.floor(day / 100).cast("int") % 100
    whole = F.make_date(year, F.greatest(F.lit(1), F.least(F.lit(12), month)), F.lit(1))
    late = F.when(month > 12, 1).when((month > 0) & (day % 100 > F.day(F.last_day(whole))), 1).otherwise(0)
    return _month(whole) + late


def sales_restatement(changes: DataFrame) -> DataFrame:
    """How the sales of each month have changed since its close, from the raw change log.

    A month closes with the changes up to its last day. ``late_sales`` are lines that are in the month only now, ``withdrawn_sales``
    those that were in it only then, and ``corrected_sales`` what has changed in the others. Dates and amounts follow the
    rules of the sales table; a missing amount counts as 0.

    Every line is asked for its state at the close of each month that it was ever dated in. The questions are sorted among
    the line's changes, so one running minimum answers all of them, and the log is shuffled once by line.
    """
    day = parse_int_date("sls_order_dt")
    amount = repaired_sales(F.col("sls_sales"), F.coalesce("sls_quantity", F.lit(0)), F.col("sls_price"))
    held = F.when(F.col("chg_op").eqNullSafe(CANCELLED), None).otherwise(_month(day))
    version = F.struct(
        (-F.col("chg_seq")).alias("latest"), *changes.columns, held.alias("month"), F.coalesce(amount, F.lit(0)).cast("bigint").alias("amount")
    )
    log = changes.select(*LINE, version.alias("version")).distinct()
    rows = log.select(*LINE, _closed_from(F.col("version.chg_dt")).alias("at"), "version")
    asked = log.filter("version.month is not null").select(*LINE, F.col("version.month").alias("at")).distinct()
    rows = rows.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)

    line = Window.partitionBy(*LINE)
    until_then = line.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("at", "asked", F.min("version").over(until_then).alias("then"), F.min("version").over(line).alias("now")).filter("asked")

    was, is_now = F.col("then.month").eqNullSafe(F.col("at")), F.col("now.month").eqNullSafe(F.col("at"))
    sums = {
        "closed_sales": F.when(was, F.col("then.amount")),
        "late_sales": F.when(is_now & ~was, F.col("now.amount")),
        "withdrawn_sales": F.when(was & ~is_now, F.col("then.amount")),
        "corrected_sales": F.when(was & is_now, F.col("now.amount") - F.col("then.amount")),
        "current_sales": F.when(is_now, F.col("now.amount")),
    }
    months = rows.filter(was | is_now).groupBy("at").agg(*(F.coalesce(F.sum(v), F.lit(0)).cast("bigint").alias(n) for n, v in sums.items()))
    first = F.make_date(F.floor(F.col("at") / 12).cast("int"), F.col("at") % 12 + 1, F.lit(1))
    return months.select(first.alias("order_month"), *sums).orderBy("order_month")
