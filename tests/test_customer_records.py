"""Past states of customers, and the export of all that is stored about some of them."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from strata import jobs
from strata.plans.customer_records import customer_data_export, update_customer_history
from strata.schemas import GOLD
from strata.sources import Warehouse


def test_history_has_one_row_for_each_stay(spark, scratch):
    warehouse, days = Warehouse(spark, f"{scratch}/history"), [dt.datetime(2025, 1, n) for n in range(1, 5)]

    def row(key, name, country=None):
        return (key, 7, None, name, None, country, None, None, None, None)

    loads = [[row(1, "Ann"), row(2, "Ann"), row(3, "Bo")], [row(1, "Ann", "Peru"), row(2, "Bo")], [row(1, "Ann")], []]  # made-up people
    held = []
    for day, rows in zip(days, loads, strict=True):
        for _ in range(2):  # repeating a load changes nothing
            got = update_customer_history(warehouse, spark.createDataFrame(rows, GOLD["dim_customers"]), day).collect()
            found = Counter((r.first_name, r.country, r.valid_from.day, r.valid_to and r.valid_to.day) for r in got)
            assert len(got) == len(found)
        held.append({(name, country) for name, country, _, end in found if end is None})
    assert held == [{(r[3], r[5]) for r in rows} for rows in loads]
    assert set(found) == {("Ann", None, 1, 2), ("Bo", None, 1, 3), ("Ann", "Peru", 2, 3), ("Ann", None, 3, 4)}
    with pytest.raises(ValueError, match="already holds"):
        update_customer_history(warehouse, spark.createDataFrame([], GOLD["dim_customers"]), days[1])


def test_export_equals_a_search_of_every_table(spark, data_root):
    source = f"{data_root}/odd" if os.path.isdir(f"{data_root}/odd") else f"{data_root}/sf0.001"
    run = jobs.current(spark, source)
    tables = {key: run.table(*key).collect() for key in run.steps}
    ids = {r.cst_id for r in tables["bronze", "crm_cust_info"] if r.cst_id and r.cst_id % 3 == 0}
    numbers, keys = {}, {}
    for r in tables["bronze", "crm_cust_info"]:
        if r.cst_id in ids and r.cst_key is not None:
            numbers.setdefault(r.cst_key, set()).add(r.cst_id)
    for r in tables["gold", "dim_customers"]:
        if r.customer_id in ids:
            keys.setdefault(r.customer_key, set()).add(r.customer_id)

    def concerned(name, r):
        if name == "crm_cust_info":
            return {r.cst_id} & ids if r.cst_id is not None else numbers.get(r.cst_key, set())
        if name == "crm_sales_details":
            return {r.sls_cust_id} & ids
        if name in ("erp_cust_az12", "erp_loc_a101"):
            cid = r.cid or ""
            return numbers.get(cid.replace("-", "") if name == "erp_loc_a101" else cid[3:] if cid[:3].upper() == "NAS" else cid, set())
        if name == "dim_customers":
            return {r.customer_id} & ids
        return keys.get(r.customer_key, set()) if name in ("fact_sales", "report_customers") else set()

    want = Counter()
    for (layer, name), rows in tables.items():
        for r in rows:
            fields = tuple((c, None if v is None else str(v)) for c, v in r.asDict().items() if c != "dwh_create_date")
            want.update((i, layer, name, fields) for i in concerned(name, r))
    asked = spark.createDataFrame([(i,) for i in [*ids, *ids, None, -5]], "customer_id long")
    got = customer_data_export(run, asked).collect()
    assert want and Counter((r.customer_id, r.layer, r.table_name, tuple(tuple(f) for f in r.record)) for r in got) == want
