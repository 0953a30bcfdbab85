"""What the warehouse holds about single customers: every past state, and every stored record on request."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import remove_all, strip_prefix_ci
from strata.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast
from strata.plans.pipeline import WarehouseRun
from strata.sources import Warehouse

HISTORY = ("history", "dim_customers")


def update_customer_history(warehouse: Warehouse, customers: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Take the customer dimension of a load into the stored history; returns the history.

    The history has one row for each unbroken stay of a dimension row (without its surrogate key): ``valid_from`` is the
    load that brought it, ``valid_to`` the first later one without it. Exact repeats count once, and a row that comes back
    starts a new stay. Loads are taken in one after another; repeating the last one changes nothing, an earlier one is refused.
    """
    rows, stamp = customers.drop("customer_key"), F.lit(loaded_at).cast("timestamp_ntz")
    nothing = F.lit(None).cast("timestamp_ntz")
    current = rows.select("*", nothing.alias("valid_from"), F.lit(True).alias("_loaded"))
    past = None
    if warehouse.stored(*HISTORY):
        history = warehouse.table(*HISTORY)
        last = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
        if last is not None and last > loaded_at:
            raise ValueError(f"the history already holds a load of {last}")
        past = history.filter("valid_to is not null")
        stays = history.filter("valid_to is null").drop("valid_to").withColumn("_loaded", F.lit(False))
        current = current.unionByName(stays)
    # Grouping takes NULLs as equal, so one shuffle finds the rows that stay, come and go.
    merged = current.groupBy(*rows.columns).agg(F.max("valid_from").alias("valid_from"), F.max("_loaded").alias("_loaded"))
    merged = merged.select(*rows.columns, F.coalesce("valid_from", stamp).alias("valid_from"), F.when(~F.col("_loaded"), stamp).alias("valid_to"))
    warehouse.overwrite(merged if past is None else past.unionByName(merged), *HISTORY)
    return warehouse.table(*HISTORY)


def _record(table: DataFrame) -> Column:
    """All fields of a row but its load stamp, as names with text values."""
    return F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in table.columns if c != "dwh_create_date"))


def customer_data_export(run: WarehouseRun, requests: DataFrame) -> DataFrame:
    """Every stored row about the requested customers (column ``customer_id``), from all layers of the warehouse.

    Columns: ``customer_id``, ``layer``, ``table_name`` and the ``record`` as names and values. A customer's records are found by id,
    by the customer numbers that the CRM holds for the id (also in rows without an id, and in the ERP tables after
    their numbers are conformed), and in gold by the keys of their dimension rows. A row that concerns several customers is
    given to each; repeated rows are kept. Each table is read once; the requests are broadcast if their size allows.
    """

    def small(keys: DataFrame) -> DataFrame:
        return F.broadcast(keys) if fits_broadcast(keys, DEFAULT_BROADCAST_ROWS) else keys

    def about(layer: str, name: str, keys: DataFrame, key: Column) -> DataFrame:
        table = run.table(layer, name)
        found = table.select(key.alias("_key"), _record(table).alias("record")).join(keys, "_key")
        return found.select("customer_id", F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "record")

    ids = small(requests.select("customer_id", F.col("customer_id").alias("_key")).filter("_key is not null").distinct())
    records = run.table("bronze", "crm_cust_info").select(F.col("cst_id").alias("_key"), "cst_key").filter("cst_key is not null")
    numbers = small(records.join(ids, "_key").select("customer_id", F.col("cst_key").alias("_key")).distinct())
    dimension = run.table("gold", "dim_customers").select(F.col("customer_id").alias("_key"), "customer_key")
    keys = small(dimension.join(ids, "_key").select("customer_id", F.col("customer_key").alias("_key")).distinct())

    parts = []
    for layer in ("bronze", "silver"):
        parts += [
            about(layer, "crm_cust_info", ids, F.col("cst_id")),
            about(layer, "crm_cust_info", numbers, F.when(F.col("cst_id").isNull(), F.col("cst_key"))),
            about(layer, "erp_cust_az12", numbers, strip_prefix_ci("cid", "NAS")),
            about(layer, "erp_loc_a101", numbers, remove_all("cid", "-")),
            about(layer, "crm_sales_details", ids, F.col("sls_cust_id")),
        ]
    parts.append(about("gold", "dim_customers", ids, F.col("customer_id")))
    parts += [about("gold", name, keys, F.col("customer_key")) for name in ("fact_sales", "report_customers")]
    return reduce(DataFrame.unionByName, parts)
