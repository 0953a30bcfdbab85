"""Keep one winning row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per non-NULL ``key``: the first row under ``order``.

    ``order`` should be a total order over the remaining columns so that the
    winner is deterministic. Rows whose key is NULL are dropped.

    Catalyst turns the ``row_number() == 1`` filter into a partial
    ``WindowGroupLimit`` below the shuffle, so each map task forwards at most
    one row per key: a key holding a large share of the rows never funnels
    all of them into one reducer.
    """
    keys = [key] if isinstance(key, str) else list(key)
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.filter(not_null)
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )
