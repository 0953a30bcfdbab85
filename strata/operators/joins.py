"""Left outer joins of a large table to a lookup (dimension) table.

A lookup is broadcast only after its row count has been checked against a
row limit and, with an estimated row width, a byte budget. Beyond either the
join shuffles on the key. Rows without a key, and rows of keys that hold a
large share of the table, are then spread over all partitions by a salt, and
only the lookup rows of such frequent keys are repeated for every salt. The
large table is read once for the join, however its keys are distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lookups are broadcast to every task only within both budgets.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_FIXED_WIDTH = {
    T.BooleanType: 1,
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.DateType: 4,
    T.FloatType: 4,
    T.LongType: 8,
    T.DoubleType: 8,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
    T.DecimalType: 16,
}


def estimated_row_bytes(df: DataFrame, text_bytes: int = 32) -> int:
    """Rough in-memory width of one row: fixed-width types by size, text and others by ``text_bytes``."""
    return sum(_FIXED_WIDTH.get(type(f.dataType), text_bytes) + 8 for f in df.schema.fields)


def fits_broadcast(df: DataFrame, max_rows: int, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Count the rows and check them against both broadcast budgets."""
    rows = df.count()
    return rows <= max_rows and rows * estimated_row_bytes(df) <= max_bytes


def frequent_keys(df: DataFrame, key: str, share: float = 0.01) -> list:
    """Keys that may hold ``share`` of the rows or more, found with a sketch of bounded size in one pass over the column."""
    most = round(1 / share)
    found = df.filter(F.col(key).isNotNull()).agg(
        F.count(key).alias("rows"), F.expr(f"approx_top_k(`{key}`, {most}, {100 * most})").alias("top")
    ).first()
    return [r["item"] for r in found["top"] or [] if r["count"] >= share * found["rows"]]


def left_join_lookup(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    keys_from: DataFrame | None = None,
    grouped: bool = False,
    extra: F.Column | None = None,
) -> DataFrame:
    """``left LEFT JOIN right ON left[left_key] = right[right_key] [AND extra]``.

    Output columns: all of ``left`` then all of ``right``; their names must
    not overlap. Repeated right keys multiply left rows, as an SQL join does.
    ``extra`` narrows the match further (for example a validity range); a
    left row whose candidates all fail it is kept with NULLs.

    ``grouped`` says that ``left`` has few rows per key, so none is frequent.
    ``keys_from`` is a table with the same keys as ``left`` that is cheaper to
    read, such as the one that ``left`` was joined from.
    """
    overlap = set(left.columns) & set(right.columns)
    if overlap:
        raise ValueError(f"column names present on both sides: {sorted(overlap)}")
    cond = F.col(left_key) == F.col(right_key)
    if extra is not None:
        cond = cond & extra
    if fits_broadcast(right, broadcast_rows, broadcast_bytes):
        return left.join(F.broadcast(right), cond, "left")
    if grouped:
        return left.join(right, cond, "left")

    frequent = frequent_keys(left if keys_from is None else keys_from, left_key)
    salts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # From row values, so that a task that runs again deals its rows alike.
    salt = F.pmod(F.xxhash64(*left.columns), F.lit(salts)).cast("int")
    spread = left.withColumn("_salt", F.when(F.col(left_key).isNull() | F.col(left_key).isin(frequent), salt).otherwise(0))
    every = F.when(F.col(right_key).isin(frequent), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    repeated = right.withColumn("_right_salt", F.explode(every))
    joined = spread.join(repeated, cond & (F.col("_salt") == F.col("_right_salt")), "left")
    return joined.select(*left.columns, *right.columns)
