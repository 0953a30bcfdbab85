"""Intermediate tables that outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.sources.storage import ensure_checkpoint_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settled(table: DataFrame) -> DataFrame:
    """The table, computed now and kept in the shared checkpoint folder.

    What was shuffled to compute it is deleted at once, as nothing reads it again.
    """
    spark = table.sparkSession
    ensure_checkpoint_dir(spark)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        return table.select("*").checkpoint()
    finally:
        spark.conf.set(CLEANUP, before)
