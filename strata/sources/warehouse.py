"""The warehouse: bronze, silver and gold namespaces of Parquet tables.

Every build of a table gets a folder of its own, ``<root>/<layer>/<table>/<build>``, and finished files are
never changed: results read from an earlier build stay valid, and several jobs can share a warehouse. The
write log (``<root>/_log``, one folder per entry) says which build is the latest finished one: a ``started``
event before the data is written, a ``done`` event with fingerprint and folder after it, and a ``batch`` event
for rows that were appended since. Old builds are left in place; delete them when no job reads them.
"""

from __future__ import annotations

import hashlib
import itertools
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from strata.sources.storage import checkpoint_root

LAYERS = ("bronze", "silver", "gold")

_LOG_SCHEMA = "seq bigint, run_id string, layer string, table_name string, event string, fingerprint string, folder string"
_counter = itertools.count()

# Tables are written once and read often; this takes a quarter less space than Spark's default codec.
_COMPRESSION = "zstd"

# Catalog entries this process registered: (session, layer, table) -> folder.
_registered: dict[tuple[int, str, str], str] = {}


class Warehouse:
    """Catalog namespaces and storage of the warehouse tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = uuid.uuid4().hex
        self._builds: dict[tuple[str, str], str] = {}

    @staticmethod
    def default(spark: SparkSession) -> Warehouse:
        """A warehouse in the storage that the session's executors share."""
        return Warehouse(spark, checkpoint_root(spark).rstrip("/") + "/strata/warehouse")

    # -- catalog -----------------------------------------------------------------
    def create_namespaces(self, layers: Iterable[str] = LAYERS) -> None:
        for layer in layers:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    @staticmethod
    def qualified(layer: str, name: str) -> str:
        return f"`{layer}`.`{name}`"

    def stored(self, layer: str, name: str) -> bool:
        """Whether a finished build of the table is known."""
        if (layer, name) not in self._builds:
            self.state()
        return (layer, name) in self._builds

    def table(self, layer: str, name: str) -> DataFrame:
        """The rows of the table's latest build that this warehouse object has written or seen in the log."""
        if not self.stored(layer, name):
            raise LookupError(f"{layer}.{name} has not been built in {self.root}")
        self.register(layer, name)
        return self.spark.read.option("recursiveFileLookup", "true").parquet(self._builds[layer, name])

    def register(self, layer: str, name: str) -> None:
        """Point the session's catalog entry at the latest build; the files are not touched."""
        folder, entry = self._builds[layer, name], (id(self.spark), layer, name)
        if _registered.get(entry) != folder or not self.spark.catalog.tableExists(f"{layer}.{name}"):
            self.create_namespaces([layer])
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(layer, name)}")
            self.spark.sql(f"CREATE TABLE {self.qualified(layer, name)} USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{folder}'")
            _registered[entry] = folder

    # -- writes ------------------------------------------------------------------
    def overwrite(self, df: DataFrame, layer: str, name: str, fingerprint: str = "") -> None:
        """Replace a table's contents, logged so an interrupted write is detected."""
        self.log([(layer, name)], "started")
        self.write_rows(df, layer, name)
        self.log([(layer, name)], "done", {(layer, name): fingerprint})

    def append(self, df: DataFrame, layer: str, name: str, batch: str | None = None) -> None:
        """Add rows to a table, matched by name; a ``batch`` that is appended again replaces itself."""
        batch = batch or uuid.uuid4().hex
        columns = self.table(layer, name).columns
        part = hashlib.sha1(batch.encode()).hexdigest()
        df.select(columns).write.mode("overwrite").option("compression", _COMPRESSION).parquet(f"{self._builds[layer, name]}/{part}")
        self.log([(layer, name)], "batch", {(layer, name): batch})
        if self.spark.catalog.tableExists(f"{layer}.{name}"):
            self.spark.catalog.refreshTable(f"{layer}.{name}")

    def write_rows(self, df: DataFrame, layer: str, name: str) -> None:
        """Write a new build without logging it (use ``overwrite`` normally)."""
        folder = f"{self.path(layer, name)}/{uuid.uuid4().hex}"
        df.write.option("compression", _COMPRESSION).parquet(f"{folder}/rows")
        self._builds[layer, name] = folder

    def overwrite_split(self, df: DataFrame, flag: str, layer: str, true_name: str, false_name: str) -> None:
        """Replace two tables in one pass: the rows for which the column ``flag`` is true, and those for which it is false."""
        folder, tables = f"{self.root}/{layer}/{uuid.uuid4().hex}", {"true": true_name, "false": false_name}
        self.log([(layer, name) for name in tables.values()], "started")
        df.write.partitionBy(flag).option("compression", _COMPRESSION).parquet(folder)
        for value, name in tables.items():
            part = f"{folder}/{flag}={value}"
            try:
                self.spark.read.parquet(part)
            except AnalysisException:  # no row went there
                self.spark.createDataFrame([], df.drop(flag).schema).write.parquet(part)
            self._builds[layer, name] = part
        self.log([(layer, name) for name in tables.values()], "done")

    # -- write log ---------------------------------------------------------------
    def log(
        self,
        tables: Iterable[tuple[str, str]],
        event: str,
        fingerprints: dict[tuple[str, str], str] | None = None,
    ) -> None:
        fingerprints = fingerprints or {}
        self.log_events([(layer, name, event, fingerprints.get((layer, name), "")) for layer, name in tables])

    def log_events(self, events: Iterable[tuple[str, str, str, str]]) -> None:
        """Append (layer, table_name, event, fingerprint) events in one small write, in order."""
        base = time.time_ns()
        rows = [
            (base + i * 1000 + next(_counter) % 1000, self.run_id, layer, name, event, fingerprint,
             self._builds.get((layer, name)) if event == "done" else None)
            for i, (layer, name, event, fingerprint) in enumerate(events)
        ]
        if rows:
            self.spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.json(f"{self.root}/_log/{uuid.uuid4().hex}")

    def _log(self) -> DataFrame:
        return self.spark.read.schema(_LOG_SCHEMA).option("recursiveFileLookup", "true").json(f"{self.root}/_log")

    def has_batch(self, layer: str, name: str, batch: str) -> bool:
        """Whether a batch was logged for the table."""
        try:
            return not self._log().filter(
                (F.col("layer") == layer) & (F.col("table_name") == name) & (F.col("event") == "batch") & (F.col("fingerprint") == batch)
            ).isEmpty()
        except AnalysisException:
            return False

    def last_number(self, layer: str, name: str, prefix: str) -> int | None:
        """The largest number that follows ``prefix`` in the names of a table's batches."""
        named = (F.col("layer") == layer) & (F.col("table_name") == name) & F.col("fingerprint").startswith(prefix)
        number = F.substr("fingerprint", F.lit(len(prefix) + 1)).try_cast("bigint")
        return self._log().filter(named & (F.col("event") == "batch")).agg(F.max(number)).first()[0]

    def mark_applied(self, delivery: str) -> None:
        """Remember that a named delivery is in all tables."""
        self.log([("deliveries", "applied")], "batch", {("deliveries", "applied"): delivery})

    def applied(self, delivery: str) -> bool:
        """Whether a delivery was applied, and no bronze table has been built anew since."""
        mark = (F.col("layer") == "deliveries") & (F.col("fingerprint") == delivery)
        built = (F.col("layer") == "bronze") & (F.col("event") == "done")
        try:
            last = self._log().agg(F.max(F.when(mark, F.col("seq"))).alias("mark"), F.max(F.when(built, F.col("seq"))).alias("built")).first()
        except AnalysisException:
            return False
        return last["mark"] is not None and last["mark"] > (last["built"] or 0)

    def state(self) -> dict[tuple[str, str], tuple[str, str]]:
        """Latest (event, fingerprint) per table, from the write log.

        A ``+`` in the fingerprint says that the table holds rows which came in batches.
        """
        is_done, is_batch = F.col("event") == "done", F.col("event") == "batch"
        try:
            rows = self._log().groupBy("layer", "table_name").agg(
                F.max_by("event", F.when(~is_batch, F.col("seq"))).alias("event"),
                F.max_by(F.struct("seq", "fingerprint", "folder"), F.when(is_done, F.col("seq"))).alias("done"),
                F.collect_list(F.when(is_batch, F.struct("seq", "fingerprint"))).alias("batches"),
            ).collect()
        except AnalysisException:
            return {}
        out = {}
        for r in rows:
            fingerprint = ""
            if r["done"] and r["done"]["folder"]:
                self._builds[r["layer"], r["table_name"]] = r["done"]["folder"]
                fingerprint = r["done"]["fingerprint"] or ""
                later = sorted({b["fingerprint"] for b in r["batches"] if b["seq"] > r["done"]["seq"]})
                if later:
                    fingerprint += "+" + hashlib.sha1("|".join(later).encode()).hexdigest()
            out[r["layer"], r["table_name"]] = (r["event"] or "batch", fingerprint)
        return out

    def is_current(self, layer: str, name: str, fingerprint: str, state=None) -> bool:
        """True when the table's last write finished with this fingerprint."""
        state = self.state() if state is None else state
        return state.get((layer, name)) == ("done", fingerprint)
