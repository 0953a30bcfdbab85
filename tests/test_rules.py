"""Cleansing and business rules on small invented rows with hand-derived answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.functions import (
    age_group,
    cost_range,
    customer_segment,
    parse_int_date,
    parse_iso_date,
    product_segment,
    repaired_price,
    repaired_sales,
    round_half_away_div,
    standardize_country,
    strip_prefix_ci,
    whole_months,
    whole_years,
)
from strata.plans import bronze, gold, silver

D = dt.date
LOADED = dt.datetime(2024, 7, 1)


def test_sales_repair_truth_table(spark):
    # (raw sales, quantity, raw price) -> (clean sales, clean price)
    cases = [
        ((60, 2, 30), (60, 30)),
        ((None, 2, 30), (60, 30)),
        ((0, 2, 30), (60, 30)),
        ((-60, 2, 30), (60, 30)),
        ((99, 2, 30), (60, 30)),
        ((60, 2, None), (60, 30)),
        ((60, 2, -30), (60, 30)),
        ((100, 2, -30), (60, 50)),
        ((60, 2, 0), (0, 30)),
        ((None, 2, -30), (60, None)),
        ((None, 2, None), (None, None)),
        ((60, 0, None), (60, None)),
        ((5, 2, None), (5, 3)),
        # A NULL price makes quantity x |price| NULL, so a non-positive amount becomes NULL.
        ((-5, 2, None), (None, -3)),
    ]
    df = spark.createDataFrame([c[0] for c in cases], "s int, q int, p int")
    got = df.select(
        repaired_sales("s", "q", "p").alias("s2"), repaired_price("s", "q", "p").alias("p2")
    ).collect()
    expected = [c[1] for c in cases]
    assert [(r.s2, r.p2) for r in got] == expected


def test_integer_dates(spark):
    df = spark.createDataFrame(
        [(20200229,), (0,), (-1234567,), (4321,), (20600101,), (20230230,), (20231301,), (20230132,), (None,)],
        "n int",
    )
    got = [r.d for r in df.select(parse_int_date("n").alias("d")).collect()]
    assert got == [D(2020, 2, 29), None, None, None, D(2060, 1, 1), None, None, None, None]


def test_iso_dates(spark):
    df = spark.createDataFrame([("2020-1-5",), ("0000-00-00",), ("",), (None,), ("2021-02-29",)], "s string")
    got = [r.d for r in df.select(parse_iso_date("s").alias("d")).collect()]
    assert got == [D(2020, 1, 5), None, None, None, None]


def test_completed_months_and_years(spark):
    df = spark.createDataFrame(
        [(D(2010, 12, 29), D(2014, 1, 28)), (D(2020, 1, 31), D(2020, 2, 29)), (D(2020, 1, 15), D(2020, 2, 15))],
        "a date, b date",
    )
    got = df.select(whole_years("a", "b").alias("y"), whole_months("a", "b").alias("m")).collect()
    assert [(r.y, r.m) for r in got] == [(3, 36), (0, 0), (0, 1)]


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (7, 3), (1, 0), (None, 3), (10, 4)], "n long, d long")
    got = [r.x for r in df.select(round_half_away_div("n", "d").alias("x")).collect()]
    assert got == [3, -3, 2, None, None, 3]


def test_customer_key_conforming_and_country(spark):
    df = spark.createDataFrame([("NASCU01", " USA "), ("nasCU02", "DE"), ("CU03", None), ("CU04", " Peru")], "cid string, c string")
    got = df.select(strip_prefix_ci("cid", "NAS").alias("k"), standardize_country("c").alias("c")).collect()
    assert [(r.k, r.c) for r in got] == [("CU01", "United States"), ("CU02", "Germany"), ("CU03", "n/a"), ("CU04", "Peru")]
    loc = silver.silver_locations(spark.createDataFrame([("CU-0-1", " ")], "cid string, cntry string"), LOADED)
    assert loc.collect()[0][:2] == ("CU01", "n/a")


def test_bands_and_segments(spark):
    df = spark.createDataFrame(
        [(99, 12, 5001, 19, 50001), (100, 12, 5000, 20, 50000), (500, 0, 10, 49, 10000), (501, 13, 5000, 50, 9999),
         (1000, 11, 5001, None, None), (1001, None, 10, 29, 10001)],
        "cost int, life int, spend int, age int, sales int",
    )
    got = df.select(
        cost_range("cost"), customer_segment("life", "spend"), age_group("age"), product_segment("sales")
    ).collect()
    assert [tuple(r) for r in got] == [
        ("Below 100", "VIP", "Under 20", "High-Performer"),
        ("100-500", "Regular", "20-29", "Mid-Range"),
        ("100-500", "Regular", "40-49", "Mid-Range"),
        ("500-1000", "New", "50 and above", "Low-Performer"),
        ("500-1000", "New", "50 and above", "Low-Performer"),
        ("Above 1000", "New", "20-29", "Mid-Range"),
    ]


def test_customer_deduplication_keeps_newest(spark):
    raw = spark.createDataFrame(
        [
            (1, "CU1", " Ann ", "Lee", "s", " f ", "2020-01-01"),
            (1, "CU1", "Ann", "Lee", "M", "Female", "2020-03-01"),
            (1, "CU1", None, None, None, None, None),
            (None, "CU9", "X", "Y", "S", "M", "2020-01-01"),
            (0, "CU8", "X", "Y", "S", "M", "2020-01-01"),
        ],
        "cst_id long, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_material_status string, cst_gndr string, cst_create_date string",
    )
    out = silver.silver_customers(bronze.bronze_customers(raw), LOADED).collect()
    assert len(out) == 1
    row = out[0]
    assert (row.cst_id, row.cst_firstname, row.cst_material_status, row.cst_gndr, row.cst_create_date) == (
        1, "Ann", "Married", "n/a", D(2020, 3, 1)
    )
    assert row.dwh_create_date == LOADED


def test_product_versions_and_key_split(spark):
    raw = spark.createDataFrame(
        [(1, "AA-BB-X-1", "n", 10, "m ", "2019-03-01", ""), (2, "AA-BB-X-1", "n", None, None, "2020-03-01", "2019-01-01")],
        "prd_id long, prd_key string, prd_nm string, prd_cost long, prd_line string, prd_start_dt string, prd_end_dt string",
    )
    out = silver.silver_products(bronze.bronze_products(raw), LOADED).orderBy("prd_id").collect()
    assert [(r.cat_id, r.prd_key, r.prd_cost, r.prd_line, r.prd_end_dt) for r in out] == [
        ("AA_BB", "X-1", 10, "Mountain", D(2020, 2, 29)),
        ("AA_BB", "X-1", 0, "n/a", None),
    ]


def test_demographics_gender_and_future_birthdates(spark):
    raw = spark.createDataFrame(
        [("NASCU1", "2030-01-01", " f "), ("CU2", "1920-01-01", "Female"), ("CU3", "1990-05-05", "M\r"), ("CU4", "", None)],
        "cid string, bdate string, gen string",
    )
    out = silver.silver_demographics(bronze.bronze_demographics(raw), D(2024, 7, 1), LOADED).collect()
    assert [(r.cid, r.bdate, r.gen) for r in out] == [
        ("CU1", None, "Female"),
        ("CU2", D(1920, 1, 1), "Female"),
        ("CU3", D(1990, 5, 5), "n/a"),
        ("CU4", None, "n/a"),
    ]
    stripped = silver.silver_demographics(bronze.bronze_demographics(raw), D(2024, 7, 1), LOADED, strip_breaks=True)
    assert stripped.collect()[2].gen == "Male"


def test_gender_precedence(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "crm string, erp string")
    got = [r.g for r in df.select(gold.prefer_source(F.col("crm"), F.col("erp")).alias("g")).collect()]
    assert got == ["Male", "Female", "n/a"]


def test_bronze_integer_rules(spark):
    raw = spark.createDataFrame(
        [("", "P1", 0, 0, 20200101, None, 0, None, 0)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt int, sls_ship_dt int, "
        "sls_due_dt int, sls_sales int, sls_quantity int, sls_price int",
    )
    row = bronze.bronze_sales(raw).collect()[0]
    assert row.sls_ord_num is None and row.sls_cust_id is None and row.sls_order_dt is None
    assert (row.sls_ship_dt, row.sls_due_dt, row.sls_sales, row.sls_quantity, row.sls_price) == (20200101, None, 0, 0, 0)


def test_price_outliers_against_brute_force(spark):
    from strata.plans import quality

    # Invented lines: product A mostly priced 10 with one 40 and one 2; product B all 5.
    rows = [(f"SO{i}", "A", D(2020, 1, 1 + i % 28), 10) for i in range(20)]
    rows += [("SO90", "A", D(2020, 2, 1), 40), ("SO91", "A", D(2020, 2, 2), 2), ("SO92", "A", None, 400)]
    rows += [(f"SB{i}", "B", D(2020, 3, 1), 5) for i in range(5)] + [("SB9", "B", D(2020, 3, 2), None)]
    sales = spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string, sls_order_dt date, sls_price long")
    got = {(r.sls_ord_num, r.median_price) for r in quality.price_outliers(sales).collect()}

    by_product: dict[str, list[int]] = {}
    for _, product, day, price in rows:
        if day is not None and price is not None and price > 0:
            by_product.setdefault(product, []).append(price)
    medians = {p: sorted(v)[(len(v) - 1) // 2] for p, v in by_product.items()}
    expected = {
        (order, medians[product])
        for order, product, day, price in rows
        if day is not None and price is not None and price > 0
        and (price > 3 * medians[product] or price * 3 < medians[product])
    }
    assert got == expected == {("SO90", 10), ("SO91", 10)}


def test_country_keeps_carriage_returns_and_non_ascii(spark):
    # Invented country values as typed in a source system: padding, CR, lower case, accents.
    df = spark.createDataFrame([(" DE\r",), ("usa",), (" Österreich ",), ("",), ("\r",)], "c string")
    got = [r.c for r in df.select(standardize_country("c").alias("c")).collect()]
    assert got == ["DE\r", "United States", "Österreich", "n/a", "\r"]


def test_invalid_sales_dates_profile(spark):
    from strata.plans import quality

    bronze_rows = spark.createDataFrame(
        [(19000101, 20500101, 20230132), (18991231, 20500102, None), (4321, -1234567, 4321)],
        "sls_order_dt int, sls_ship_dt int, sls_due_dt int",
    )
    got = {(r.column_name, r.value, r.row_count) for r in quality.invalid_sales_dates(bronze_rows).collect()}
    assert got == {
        ("sls_order_dt", 18991231, 1),
        ("sls_order_dt", 4321, 1),
        ("sls_ship_dt", 20500102, 1),
        ("sls_ship_dt", -1234567, 1),
        ("sls_due_dt", 4321, 1),
    }
