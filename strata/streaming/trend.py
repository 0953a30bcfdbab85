"""Monthly sales trend kept current while raw sales lines stream in.

Streamed lines are cleansed by the silver rules and matched to the dimensions
as the fact is built, then two stateful queries keep the whole history:

* per month, the running sums of sales and units (update mode - a late line
  re-emits only its own month, however old);
* the distinct (month, customer id) pairs seen so far (``dropDuplicates`` state,
  no watermark, so no month is ever closed); every pair emitted is new, and
  its month's distinct-customer count grows by one. These pairs grow with the
  history, so they are kept in RocksDB, on disk, instead of the tasks' memory.

Each query appends small per-batch deltas (one row per touched month) to its
folder; the trend is read from the deltas: the latest sums per month and the
sum of new-customer counts. Replayed batches rewrite identical delta rows,
which the read deduplicates by batch id.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from strata.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast
from strata.plans import bronze, silver

_SUMS_SCHEMA = "batch_id bigint, order_year int, order_month int, total_sales bigint, total_quantity bigint"
_NEW_SCHEMA = "batch_id bigint, order_year int, order_month int, new_customers bigint"

_STATE = "spark.sql.streaming.stateStore"
# Each batch saves only what it changed, and all stores of an executor share one memory budget.
_STATE_ON_DISK = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streaming queries that are started inside keep their state in RocksDB; the session's settings come back afterwards."""
    before = {name: spark.conf.get(name, None) for name in _STATE_ON_DISK}
    for name, value in _STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _with_times(lines: DataFrame, key: str, dimension: DataFrame, dimension_key: str) -> DataFrame:
    """Multiply ``_times`` by how often the line's key is listed in the dimension, if at all."""
    listed = dimension.groupBy(F.col(dimension_key).alias("_listed")).agg(F.count(F.lit(1)).alias("_more")).filter("_more > 1")
    if fits_broadcast(listed, DEFAULT_BROADCAST_ROWS):
        listed = F.broadcast(listed)
    joined = lines.join(listed, F.col(key) == F.col("_listed"), "left")
    return joined.withColumn("_times", F.col("_times") * F.coalesce("_more", F.lit(1))).drop("_listed", "_more")


def dated_lines(raw_stream: DataFrame, products: DataFrame, customers: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Dated, cleansed sales lines with the amounts that the fact has for them.

    A product number or customer id that a dimension lists several times multiplies the line. Only such
    keys are joined, and they are few, so the lines of a best seller are not gathered in one task.
    """
    lines = silver.silver_sales(bronze.bronze_sales(raw_stream), loaded_at).filter(F.col("sls_order_dt").isNotNull())
    lines = _with_times(lines.withColumn("_times", F.lit(1)), "sls_prd_key", products, "product_number")
    lines = _with_times(lines, "sls_cust_id", customers, "customer_id")
    return lines.select(
        F.year("sls_order_dt").cast("int").alias("order_year"),
        F.month("sls_order_dt").cast("int").alias("order_month"),
        F.col("sls_cust_id").alias("customer_id"),
        (F.col("sls_sales") * F.col("_times")).alias("sales_amount"),
        (F.col("sls_quantity") * F.col("_times")).alias("quantity"),
    )


def _append_deltas(path: str, with_batch):
    def process(batch: DataFrame, batch_id: int) -> None:
        with_batch(batch, batch_id).write.mode("append").parquet(path)

    return process


def stream_monthly_sales_trend(
    spark: SparkSession,
    raw_stream: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    loaded_at: dt.datetime,
    folder: str,
) -> DataFrame:
    """Run both stateful queries over all available input; return the monthly trend."""
    lines = dated_lines(raw_stream, products, customers, loaded_at)

    sums = lines.groupBy("order_year", "order_month").agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    )
    (
        sums.writeStream.outputMode("update")
        .foreachBatch(
            _append_deltas(
                f"{folder}/sums",
                lambda b, i: b.select(F.lit(i).cast("bigint").alias("batch_id"), *b.columns),
            )
        )
        .option("checkpointLocation", f"{folder}/checkpoint_sums")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )

    known = customers.select("customer_id")
    pairs = (
        lines.select("order_year", "order_month", "customer_id")
        .join(known, "customer_id", "left_semi")
        .dropDuplicates(["order_year", "order_month", "customer_id"])
    )
    writer = (
        pairs.writeStream.outputMode("append")
        .foreachBatch(
            _append_deltas(
                f"{folder}/new_customers",
                lambda b, i: b.join(known, "customer_id").groupBy("order_year", "order_month").agg(
                    F.count(F.lit(1)).cast("bigint").alias("new_customers")
                ).select(F.lit(i).cast("bigint").alias("batch_id"), "order_year", "order_month", "new_customers"),
            )
        )
        .option("checkpointLocation", f"{folder}/checkpoint_customers")
        .trigger(availableNow=True)
    )
    with _state_on_disk(spark):
        query = writer.start()
    query.awaitTermination()
    return monthly_trend_from_deltas(spark, folder)


def monthly_trend_from_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """The current monthly trend from the deltas the two streaming queries wrote."""
    sums = spark.read.schema(_SUMS_SCHEMA).parquet(f"{folder}/sums").dropDuplicates(
        ["batch_id", "order_year", "order_month"]
    )
    latest = Window.partitionBy("order_year", "order_month").orderBy(F.desc("batch_id"))
    current_sums = (
        sums.withColumn("_r", F.row_number().over(latest)).filter(F.col("_r") == 1).drop("_r", "batch_id")
    )
    try:
        new = spark.read.schema(_NEW_SCHEMA).parquet(f"{folder}/new_customers")
    except AnalysisException:
        new = spark.createDataFrame([], _NEW_SCHEMA)
    counts = (
        new.dropDuplicates(["batch_id", "order_year", "order_month"])
        .groupBy("order_year", "order_month")
        .agg(F.sum("new_customers").cast("bigint").alias("total_customers"))
    )
    return (
        current_sums.join(counts, ["order_year", "order_month"], "left")
        .select(
            "order_year",
            "order_month",
            "total_sales",
            F.coalesce("total_customers", F.lit(0)).cast("bigint").alias("total_customers"),
            "total_quantity",
        )
        .orderBy("order_year", "order_month")
    )
