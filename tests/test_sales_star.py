"""The stored star join follows each publication, and split tables hold every line once."""

from __future__ import annotations

import datetime as dt

from strata import jobs
from strata.plans import gold
from strata.plans.pipeline import STAR, RunParams, WarehouseRun
from strata.sources import Sources, Warehouse
from tests.compare import bag

PARAMS = RunParams(as_of=dt.date(2024, 7, 1), loaded_at=dt.datetime(2024, 7, 1))


def test_the_star_is_stored_on_request_and_follows_the_fact(spark, scratch, data_root):
    raw, root = Sources.parquet_dir(spark, f"{data_root}/sf0.001"), f"{scratch}/star"
    fewer = Sources(raw.loaders | {"crm_cust_info": lambda: raw.read("crm_cust_info").filter("cst_id % 3 > 0")}, "fewer")
    first = WarehouseRun(fewer, Warehouse(spark, root), PARAMS)
    assert first.run().count() == 17
    assert not Warehouse(spark, root).stored(*STAR)
    first.run([STAR], report=False)

    def check():
        later = Warehouse(spark, root)  # as another session finds it
        want = gold.sales_star(*(later.table("gold", t) for t in ("fact_sales", "dim_customers", "dim_products")))
        assert later.table(*STAR).columns == want.columns
        assert bag(later.table(*STAR).collect()) == bag(want.collect())
        assert bag(spark.table("gold.sales_star").collect()) == bag(want.collect())
        return later.table(*STAR).filter("customer_id % 3 = 0").count()

    assert check() == 0
    WarehouseRun(raw, Warehouse(spark, root), PARAMS).run([("gold", t) for t in ("dim_customers", "dim_products", "fact_sales")], report=False)
    assert check() > 0


def test_quarantined_and_accepted_lines_are_all_lines(spark, data_root):
    source = f"{data_root}/sf0.001"
    jobs.sales_quarantine(spark, source)
    warehouse = jobs.warehouse_for(spark)
    quarantined, accepted = (warehouse.table("quality", t) for t in ("sales_quarantine", "sales_accepted"))
    lines = warehouse.table("bronze", "crm_sales_details")
    assert quarantined.filter("size(reasons) = 0").count() == accepted.filter("size(reasons) > 0").count() == 0
    assert accepted.count() > 0
    assert bag(quarantined.union(accepted).drop("reasons").collect()) == bag(lines.collect())


def test_a_side_without_rows_is_an_empty_table(spark, scratch):
    warehouse = Warehouse(spark, f"{scratch}/onesided")
    warehouse.overwrite_split(spark.createDataFrame([(1, True)], "n int, flag boolean"), "flag", "quality", "yes", "no")
    assert warehouse.table("quality", "yes").collect() == [(1,)]
    assert warehouse.table("quality", "no").columns == ["n"] and warehouse.table("quality", "no").count() == 0
