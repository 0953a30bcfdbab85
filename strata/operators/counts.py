"""Distinct counts next to other measures of the same groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import frequent_keys


def measures_with_distinct(df: DataFrame, key: str, measures: Sequence[Column], distinct: Mapping[str, str]) -> DataFrame:
    """``measures`` of every ``key``, and how many different values it has in each column of ``distinct`` (name -> column).

    Several distinct counts in one aggregation repeat every row for each of them, with room for all measures. Here each count
    is made from its own column alone, and only the finished figures, one row per key, are put together.
    """
    parts = [df.groupBy(key).agg(*measures)]
    parts += [df.groupBy(key).agg(F.count_distinct(column).alias(name)) for name, column in distinct.items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy(key).agg(*(F.max(c).alias(c) for c in rows.columns if c != key))


def measures_of_small_groups(df: DataFrame, key: str, measures: Sequence[Column], distinct: Mapping[str, str]) -> DataFrame:
    """The same result for a ``key`` such as the customer, most of whose groups have few rows.

    Each small group keeps its different values as sets, so tasks pass on one row per group instead of one for every
    value. Rows without a key, and those of groups with a thousandth of all rows or more, are counted without sets, so no set
    grows with a single large group.
    """
    large = F.col(key).isNull() | F.col(key).isin(frequent_keys(df, key, 0.001))
    counted = [F.count_distinct(column).alias(name) for name, column in distinct.items()]
    sets = [F.size(F.collect_set(column)).cast("bigint").alias(name) for name, column in distinct.items()]
    return df.filter(large).groupBy(key).agg(*measures, *counted).union(df.filter(~large).groupBy(key).agg(*measures, *sets))
