"""Warehouse runs: reruns are identical, a stopped run resumes to a clean refresh,
and CSV extracts round-trip into the same bronze tables as Parquet extracts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strata.plans.pipeline import RunParams, WarehouseRun
from strata.sources import Sources, Warehouse, read_csv_extract, row_text, writable_unquoted, write_csv_extract
from strata.schemas import RAW_TABLES
from tests.compare import bag

PARAMS = RunParams(as_of=dt.date(2024, 7, 1), loaded_at=dt.datetime(2024, 7, 1))


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = f"{data_root}/odd"
    if not os.path.isdir(path):
        path = f"{data_root}/sf0.001"
    return path


def _snapshot(run: WarehouseRun) -> dict:
    return {key: bag(run.table(*key).collect()) for key in run.steps}


def test_rerun_gives_identical_tables(spark, scratch, odd_dir):
    wh = Warehouse(spark, f"{scratch}/rerun")
    run = WarehouseRun(Sources.parquet_dir(spark, odd_dir), wh, PARAMS)
    counts = {(r.layer, r.table_name): r.row_count for r in run.run().collect()}
    assert len(counts) == 17
    raw = Sources.parquet_dir(spark, odd_dir)
    for table in RAW_TABLES:
        assert counts[("bronze", table)] == raw.read(table).count()
    assert counts[("silver", "crm_cust_info")] < counts[("bronze", "crm_cust_info")]
    first = _snapshot(run)
    run.run()
    assert _snapshot(run) == first
    dim = run.table("gold", "dim_customers")
    keys = sorted(r.customer_key for r in dim.select("customer_key").collect())
    assert keys == list(range(1, len(keys) + 1))


def test_stopped_run_resumes_to_a_clean_refresh(spark, scratch, odd_dir):
    sources = Sources.parquet_dir(spark, odd_dir)
    clean = WarehouseRun(sources, Warehouse(spark, f"{scratch}/clean"), PARAMS)
    clean.run()
    expected = _snapshot(clean)

    wh = Warehouse(spark, f"{scratch}/stopped")
    run = WarehouseRun(sources, wh, PARAMS)
    run.run([("silver", "crm_cust_info"), ("silver", "crm_sales_details")])
    # Stop in the middle of the fact: half its rows written, no completion logged.
    wh.log([("gold", "fact_sales")], "started")
    half = run.frame("silver", "crm_sales_details").limit(10)
    wh.write_rows(half.select(*[F.lit(None).cast("string").alias("order_number")]), "gold", "fact_sales")
    resumed = WarehouseRun(sources, wh, PARAMS)
    resumed.run(resume=True)
    assert _snapshot(resumed) == expected
    state_before = wh.state()
    resumed.run(resume=True)
    assert wh.state() == state_before


def test_csv_extracts_round_trip(spark, scratch, data_root):
    source = Sources.parquet_dir(spark, f"{data_root}/sf0.001")
    paths = {}
    for table in RAW_TABLES:
        rows = writable_unquoted(source.read(table))
        path = f"{scratch}/csv/{table}"
        write_csv_extract(rows, path)
        paths[table] = path
        read_back = read_csv_extract(spark, path, table)
        assert bag(row_text(read_back, table).collect()) == bag(row_text(rows, table).collect())
    csv = Sources.csv_files(spark, paths)
    for table in RAW_TABLES:
        from strata.plans import bronze

        via_csv = bronze.BUILDERS[table](csv.read(table))
        via_parquet = bronze.BUILDERS[table](writable_unquoted(source.read(table)))
        assert bag(via_csv.collect()) == bag(via_parquet.collect())


def test_csv_reader_keeps_padding_and_reads_unterminated_last_line(spark, scratch):
    # Invented rows written by hand: CRLF lines, padding, and no final line end.
    path = f"{scratch}/handmade/categories.csv"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(b"ID,CAT,SUBCAT,MAINTENANCE\r\nAC_BR, Accessories ,Bike Racks,Yes\r\nCO_PD,Components,,No")
    rows = read_csv_extract(spark, path, "erp_px_cat_g1v2").collect()
    assert [tuple(r) for r in rows] == [("AC_BR", " Accessories ", "Bike Racks", "Yes"), ("CO_PD", "Components", None, "No")]


def test_fact_build_without_broadcast_matches(spark, scratch, data_root):
    # Forcing the shuffle path (NULL keys routed around the join, hot product split off)
    # must give the same fact as the broadcast path.
    from strata.plans import gold

    run = WarehouseRun(Sources.parquet_dir(spark, f"{data_root}/sf0.01"), Warehouse(spark, f"{scratch}/skew"), PARAMS)
    run.run([("gold", "dim_customers"), ("gold", "dim_products"), ("silver", "crm_sales_details")])
    sales = run.table("silver", "crm_sales_details")
    prod, cust = run.table("gold", "dim_products"), run.table("gold", "dim_customers")
    broadcast = gold.fact_sales(sales, prod, cust)
    shuffled = gold.fact_sales(sales, prod, cust, broadcast_rows=0)
    assert "BroadcastHashJoin" in shuffled._jdf.queryExecution().executedPlan().toString()
    assert bag(shuffled.collect()) == bag(broadcast.collect())


def test_stored_tables_keep_their_declared_layouts(spark, scratch, data_root):
    from strata import schemas

    run = WarehouseRun(Sources.parquet_dir(spark, f"{data_root}/sf0.001"), Warehouse(spark, f"{scratch}/layout"), PARAMS)
    run.run()
    declared = {"bronze": schemas.BRONZE, "silver": schemas.SILVER, "gold": schemas.GOLD}
    for (layer, name) in run.steps:
        got = [(f.name, f.dataType.simpleString()) for f in run.table(layer, name).schema.fields]
        want = [(f.name, f.dataType.simpleString()) for f in schemas.struct(declared[layer][name]).fields]
        assert got == want, (layer, name)


def test_resume_rewrites_everything_downstream_of_a_stale_table(spark, scratch, data_root):
    wh = Warehouse(spark, f"{scratch}/downstream")
    run = WarehouseRun(Sources.parquet_dir(spark, f"{data_root}/sf0.001"), wh, PARAMS)
    run.run(report=False)
    # An interrupted rewrite of the product dimension: started, never finished.
    wh.log([("gold", "dim_products")], "started")
    run.run(resume=True, report=False)
    done = spark.read.option("recursiveFileLookup", "true").json(f"{wh.root}/_log").filter("event = 'done'").groupBy("layer", "table_name").count()
    rewritten = {(r.layer, r.table_name) for r in done.collect() if r["count"] == 2}
    assert rewritten == {
        ("gold", "dim_products"),
        ("gold", "fact_sales"),
        ("gold", "report_customers"),
        ("gold", "report_products"),
    }
    assert all(event == "done" for event, _ in wh.state().values())


def test_two_warehouse_roots_in_one_session_stay_apart(spark, scratch, data_root):
    small = WarehouseRun(Sources.parquet_dir(spark, f"{data_root}/sf0.001"), Warehouse(spark, f"{scratch}/w1"), PARAMS)
    larger = WarehouseRun(Sources.parquet_dir(spark, f"{data_root}/sf0.01"), Warehouse(spark, f"{scratch}/w2"), PARAMS)
    small.run(report=False)
    larger.run([("bronze", "crm_sales_details")], report=False)
    small.run(resume=True, report=False)
    raw = Sources.parquet_dir(spark, f"{data_root}/sf0.001").read("crm_sales_details").count()
    assert small.table("bronze", "crm_sales_details").count() == raw
    assert larger.table("bronze", "crm_sales_details").count() != raw


def test_results_survive_a_rebuild_and_a_changed_extract_is_noticed(spark, scratch, data_root):
    import shutil

    folder, wh = f"{scratch}/extracts", Warehouse(spark, f"{scratch}/rebuilt")
    os.makedirs(folder)
    for table in RAW_TABLES:  # contents only: the given files may be read-only
        shutil.copyfile(f"{data_root}/sf0.001/{table}.parquet", f"{folder}/{table}.parquet")

    def sales():
        run = WarehouseRun(Sources.parquet_dir(spark, folder), wh, PARAMS)
        run.run([("gold", "fact_sales")], resume=True, report=False)
        return run.table("gold", "fact_sales")

    before = sales()
    lines = before.count()
    fewer = spark.read.parquet(f"{folder}/crm_sales_details.parquet").limit(100).toPandas()
    fewer.to_parquet(f"{folder}/crm_sales_details.parquet")
    assert sales().count() < lines
    assert before.count() == lines


def test_queries_keep_appended_rows(spark, scratch, data_root):
    wh, sources = Warehouse(spark, f"{scratch}/appended"), Sources.parquet_dir(spark, f"{data_root}/sf0.001")
    WarehouseRun(sources, wh, PARAMS).run(report=False)
    silver = wh.table("silver", "crm_sales_details")
    lines = silver.count()
    for _ in range(2):  # the second time the batch replaces itself
        wh.append(silver.limit(10), "silver", "crm_sales_details", "batch")
    later = WarehouseRun(sources, Warehouse(spark, wh.root), PARAMS)
    later.run(resume=True, report=False)
    assert later.table("silver", "crm_sales_details").count() == lines + 10
    assert later.table("gold", "fact_sales").count() >= lines + 10


def test_average_selling_price_rounds_the_exact_mean(spark):
    import datetime as dt

    from strata.plans import reports

    # 19 lines of 1/3 and one of 2/3 have a mean of 0.35, which rounds to the even 0.4.
    lines = [(f"SO{i}", 1, 1, dt.date(2024, 1, 1), 1 if i else 2, 3, 1) for i in range(20)]
    fact = spark.createDataFrame(lines, "order_number string, product_key bigint, customer_key bigint, order_date date, "
                                        "sales_amount bigint, quantity int, price bigint")
    products = spark.createDataFrame([(1, "p", "c", "s", 1)], "product_key bigint, product_name string, category string, subcategory string, cost bigint")
    assert reports.report_products(fact, products, dt.date(2024, 7, 1)).first()["avg_selling_price"] == 0.4


def test_stored_tables_take_little_space(spark, scratch):
    lines = spark.range(20000).selectExpr("concat('order ', id) as number", "id % 7 as quantity")
    wh = Warehouse(spark, f"{scratch}/space")
    wh.overwrite(lines, "silver", "lines")
    wh.append(lines, "silver", "lines", "more")
    wh.overwrite_split(lines.withColumn("odd", F.col("quantity") % 2 == 1), "odd", "quality", "odd_lines", "even_lines")
    tables = [wh.table("silver", "lines"), wh.table("quality", "odd_lines"), wh.table("quality", "even_lines")]
    assert tables[0].count() == 40000
    assert all(file.endswith(".zstd.parquet") for table in tables for file in table.inputFiles())
