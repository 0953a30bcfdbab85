"""Every query with reference SQL returns the same rows as DuckDB over sf0.01."""

from __future__ import annotations

import pytest

from strata import jobs
from strata.plans import reference_sql
from tests.compare import diff, duck_connection

NAMES = sorted(name for name in reference_sql.queries() if hasattr(jobs, name))


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def duck(sf):
    return duck_connection(sf)


@pytest.fixture
def own_warehouse(spark, scratch, name):
    """For the data dictionary, whose SQL lists what a full refresh stores: a warehouse in which nothing more was published."""
    if name in ("warehouse_tables", "warehouse_columns"):
        spark.conf.set("strata.warehouseRoot", f"{scratch}/dictionary")
        yield
        spark.conf.unset("strata.warehouseRoot")
    else:
        yield


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, sf, duck, own_warehouse, name):
    expected = duck.execute(reference_sql.queries()[name]).fetchall()
    got = getattr(jobs, name)(spark, sf).collect()
    assert diff(got, expected) is None
