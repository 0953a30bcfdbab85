"""Streaming loads into silver: sales lines appended, customer records upserted.

Both run through ``foreachBatch``. The rows of a sales batch go to a folder named
by stream and batch, so a batch that Spark replays after a failure replaces itself
instead of being added twice. The customer upsert keeps the streamed winners in
the query folder and merges new ones into the stored table at the end of each run. Queries keep rows that came by a stream;
only a job that rewrites the table itself drops them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from strata import schemas
from strata.operators import latest_per_key
from strata.plans import bronze, silver
from strata.sources import Warehouse


def _marker(folder: str, batch_id: int) -> str:
    return f"{folder}#{batch_id}"


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _published(warehouse: Warehouse, layer: str, name: str, ddl: str) -> DataFrame:
    """The target table; an empty one when no batch has arrived yet."""
    if not warehouse.stored(layer, name):
        warehouse.overwrite(warehouse.spark.createDataFrame([], ddl), layer, name, "stream+")
    return warehouse.table(layer, name)


def stream_sales_to_silver(
    spark: SparkSession,
    raw_stream: DataFrame,
    warehouse: Warehouse,
    loaded_at: dt.datetime,
    folder: str,
) -> DataFrame:
    """Cleanse streamed raw sales lines into ``silver.crm_sales_details``.

    Each micro-batch goes through the bronze load rules and the silver
    cleansing (a per-row projection, so batches are independent) and is
    appended; every row carries the run's ``loaded_at``. Progress is kept in
    ``folder`` so a restart resumes exactly where the last committed batch
    ended. Returns the silver table.
    """
    layer, name = "silver", "crm_sales_details"
    _published(warehouse, layer, name, schemas.SILVER[name])

    def process(batch: DataFrame, batch_id: int) -> None:
        marker = _marker(folder, batch_id)
        if warehouse.has_batch(layer, name, marker):
            return
        rows = silver.silver_sales(bronze.bronze_sales(batch), loaded_at)
        warehouse.append(rows, layer, name, marker)

    _run(raw_stream.writeStream.foreachBatch(process), f"{folder}/checkpoint")
    return _published(warehouse, layer, name, schemas.SILVER["crm_sales_details"])


STATE_BUCKETS = 64


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64(F.col("cst_id")), F.lit(STATE_BUCKETS)).cast("int")


def stream_customers_upsert(
    spark: SparkSession,
    raw_stream: DataFrame,
    warehouse: Warehouse,
    loaded_at: dt.datetime,
    folder: str,
) -> DataFrame:
    """Keep ``silver.crm_cust_info`` at the newest record per customer id while
    raw customer records stream in.

    Streamed records compete with each other in their raw (bronze) form, because the silver ordering compares raw values. The
    winner of each id is kept in the query folder, in buckets by a hash of the id, and a micro-batch rewrites only the buckets
    that its ids fall in. At the end of a run, the winners that are new since the last one go into the silver table: an id that it
    lacks is inserted, and a row of another load is replaced unless it has a newer create date. All other customers
    stay as they are, load stamps included. Replaying or splitting the input anew ends in the same winners.
    Returns the silver table.
    """
    layer, name = "silver", "crm_cust_info"
    winners_path, done = f"{folder}/winners", f"{folder} published "
    state_schema = schemas.BRONZE[name] + ", _batch bigint, _bucket int"

    def current_winners() -> DataFrame | None:
        try:
            return spark.read.schema(state_schema).parquet(winners_path)
        except AnalysisException:
            return None

    def process(batch: DataFrame, batch_id: int) -> None:
        marker = _marker(folder, batch_id)
        if warehouse.has_batch(layer, name, marker):
            return
        incoming, previous = bronze.bronze_customers(batch).filter("cst_id is not null"), current_winners()
        incoming = incoming.withColumn("_batch", F.lit(batch_id).cast("bigint")).withColumn("_bucket", _bucket())
        touched = [r[0] for r in incoming.select("_bucket").distinct().collect()]
        if touched:
            if previous is not None:
                incoming = previous.filter(F.col("_bucket").isin(touched)).unionByName(incoming)
            merged = latest_per_key(incoming, "cst_id", [*silver.customer_record_order(), F.asc("_batch")])
            staging = f"{folder}/staging/{batch_id}"
            merged.write.mode("overwrite").partitionBy("_bucket").parquet(staging)
            (
                spark.read.schema(state_schema).parquet(staging)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("_bucket")
                .parquet(winners_path)
            )
        warehouse.log([(layer, name)], "batch", {(layer, name): marker})

    _run(raw_stream.writeStream.foreachBatch(process), f"{folder}/checkpoint")
    stored, winners = _published(warehouse, layer, name, schemas.SILVER[name]), current_winners()
    if winners is None:
        return stored
    last = warehouse.last_number(layer, name, done)
    new = winners if last is None else winners.filter(F.col("_batch") > last)
    newest = new.agg(F.max("_batch")).first()[0]
    if newest is None:
        return stored
    merged = merged_customers(stored, silver.cleanse_customer_columns(new, loaded_at))
    warehouse.overwrite(merged, layer, name, f"stream+{folder}")
    warehouse.log([(layer, name)], "batch", {(layer, name): f"{done}{newest}"})
    return warehouse.table(layer, name)


def merged_customers(stored: DataFrame, streamed: DataFrame) -> DataFrame:
    """Silver customers after streamed ones: a stored row stays only if no streamed row of its id is as new."""
    renamed = streamed.select(*(F.col(c).alias(f"_new_{c}") for c in stored.columns))
    older = F.col("_new_cst_create_date").isNull() & F.col("cst_create_date").isNotNull() | (F.col("_new_cst_create_date") < F.col("cst_create_date"))
    keep = F.col("_new_cst_id").isNull() | F.coalesce(older, F.lit(False))
    joined = stored.join(renamed, F.col("cst_id") == F.col("_new_cst_id"), "full").withColumn("_keep", keep)
    return joined.select(*(F.when(F.col("_keep"), F.col(c)).otherwise(F.col(f"_new_{c}")).alias(c) for c in stored.columns))
