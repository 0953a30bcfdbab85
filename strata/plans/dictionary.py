"""Data dictionary of the warehouse: its tables and their columns.

The listing comes from the session catalog (table metadata only, never table
data), so its size is bounded by the number of warehouse tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from strata.sources.warehouse import LAYERS

TABLES_SCHEMA = "table_schema string, table_name string, table_type string"
COLUMNS_SCHEMA = (
    "table_schema string, table_name string, column_name string, ordinal_position int, "
    "data_type string, is_nullable string"
)


def _stored_tables(
    spark: SparkSession, layers: Iterable[str], tables: Iterable[tuple[str, str]] | None = None
) -> list[tuple[str, str, str]]:
    wanted = None if tables is None else set(tables)
    out = []
    for layer in layers:
        if not spark.catalog.databaseExists(layer):
            continue
        for t in spark.catalog.listTables(layer):
            if t.isTemporary or t.tableType == "TEMPORARY":
                continue
            if wanted is not None and (layer, t.name) not in wanted:
                continue  # of another warehouse that the session has used
            kind = "VIEW" if t.tableType == "VIEW" else "TABLE"
            out.append((layer, t.name, kind))
    return sorted(out)


def warehouse_tables(
    spark: SparkSession, layers: Iterable[str] = LAYERS, tables: Iterable[tuple[str, str]] | None = None
) -> DataFrame:
    """Stored tables and views of the layer namespaces (session-only views excluded), or those of them in ``tables``."""
    return spark.createDataFrame(_stored_tables(spark, layers, tables), TABLES_SCHEMA)


def warehouse_columns(
    spark: SparkSession,
    layers: Iterable[str] = LAYERS,
    table_name: str | None = None,
    tables: Iterable[tuple[str, str]] | None = None,
) -> DataFrame:
    """Columns of the stored tables with 1-based position, type and nullability."""
    rows = []
    for layer, name, _ in _stored_tables(spark, layers, tables):
        if table_name is not None and name != table_name:
            continue
        for pos, col in enumerate(spark.catalog.listColumns(f"{layer}.{name}"), start=1):
            rows.append((layer, name, col.name, pos, col.dataType, "YES" if col.nullable else "NO"))
    return spark.createDataFrame(rows, COLUMNS_SCHEMA)
