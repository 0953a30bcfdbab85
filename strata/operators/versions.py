"""Validity ranges of versioned rows (type-2 history)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_validity_end(
    df: DataFrame,
    key: str | Column,
    start: str,
    ties: Sequence[Column],
    end_name: str,
) -> DataFrame:
    """Set ``end_name`` to the next version's start minus one day; NULL for the latest.

    Versions of a key are ordered by ``start`` then ``ties`` (NULLs first).
    A key has a handful of versions, so each window partition is small.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    w = Window.partitionBy(key_col).orderBy(F.asc_nulls_first(start), *ties)
    return df.withColumn(end_name, F.date_sub(F.lead(F.col(start)).over(w), 1))
