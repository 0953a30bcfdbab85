"""Dense surrogate keys 1..N in a global order, without a single-partition window.

``row_number()`` over an unpartitioned window plans every row into one task.
Instead the rows are range-partitioned on the ordering, sorted inside each
range, and tagged with their position inside the range. A reliable checkpoint
freezes the ranges (their bounds come from sampling), the per-range row
counts are prefix-summed into offsets - one row per range, so the table that
is broadcast is bounded by the partition count, not by the data - and the key
is offset + position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.storage import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def dense_keys(
    df: DataFrame,
    order: Sequence[Column],
    key_name: str,
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``key_name`` numbering all rows 1..N without gaps in ``order``.

    ``order`` is a list of sort expressions (e.g. ``F.asc_nulls_first("id")``);
    make it total over the columns so equal keys only go to identical rows.
    The key column comes first in the result.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if num_ranges is None:
        num_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(num_ranges, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
    ).checkpoint(eager=True)

    range_id = F.shiftright(F.col("_row_id"), _ROW_BITS)
    position = F.col("_row_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    counts = tagged.groupBy(range_id.alias("_range")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    columns = [c for c in df.columns]
    return (
        tagged.withColumn("_range", range_id)
        .withColumn("_position", position)
        .join(F.broadcast(offsets), "_range")
        .select(
            (F.col("_offset") + F.col("_position") + 1).cast("bigint").alias(key_name),
            *columns,
        )
    )


def rows_up_to(df: DataFrame, value: str, count_name: str, block_bits: int = 16) -> DataFrame:
    """For every different ``value``, how many rows have it or a lower one.

    Rows are counted by value first, so a value that most rows share is one row from then on. The counts are summed up
    within blocks of neighbouring values, and the far fewer sums of blocks over all of them. Rows without a value are left out.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count("*").alias("_rows"))
    numbered = dense_keys(counts, [F.asc(value)], "_number").withColumn("_block", F.shiftright("_number", block_bits))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = numbered.groupBy("_block").agg(F.sum("_rows").alias("_sum"))
    blocks = blocks.select("_block", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = F.sum("_rows").over(Window.partitionBy("_block").orderBy("_number"))
    return numbered.join(F.broadcast(blocks), "_block").select(value, (F.col("_before") + inside).cast("bigint").alias(count_name))
