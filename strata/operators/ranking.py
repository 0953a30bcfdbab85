"""Top-k and bottom-k rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``; fewer when there are fewer rows.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task
    keeps only its own k best rows, so only k x tasks rows cross the network.
    Give a total order (tie-breakers last) to make the cut deterministic.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    return df.orderBy(*order).limit(k)
