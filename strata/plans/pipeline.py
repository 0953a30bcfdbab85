"""End-to-end warehouse run: raw extracts -> bronze -> silver -> gold -> reports.

A run has one ``as_of`` date and one ``loaded_at`` stamp. Every table gets a
fingerprint from its job, its parameters and the fingerprints of its inputs.
A full refresh rewrites every table. A resumed run (``resume=True``) keeps
tables whose last write finished with the expected fingerprint and rewrites
everything else plus all tables downstream of a rewrite - so a run stopped
part-way, even in the middle of a table, finishes as a clean full refresh.

Each layer reads its inputs from the stored tables of the layer before it,
which also cuts lineage between layers.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans import bronze, gold, reports, silver
from strata.sources import Sources, Warehouse

# Part of every fingerprint: raise it when a job starts producing different rows.
JOB_VERSION = "2"

# Tables of each layer, in the order they are written.
BRONZE_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_px_cat_g1v2",
    "erp_loc_a101",
    "erp_cust_az12",
)
SILVER_TABLES = BRONZE_TABLES
# The star join is stored once it has been asked for, and then with every new fact.
STAR = ("gold", "sales_star")
GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales", "report_customers", "report_products")


@dataclass(frozen=True)
class RunParams:
    """Parameters shared by every job of one run."""

    as_of: dt.date
    loaded_at: dt.datetime
    strip_line_breaks: bool = False

    @staticmethod
    def today() -> RunParams:
        """Reporting date today (UTC), load stamp its midnight."""
        day = dt.datetime.now(dt.timezone.utc).date()
        return RunParams(as_of=day, loaded_at=dt.datetime.combine(day, dt.time()))


def spread_over_cores(raw: DataFrame) -> DataFrame:
    """Give a raw extract at least one partition per core.

    A small extract may be a single file with one or two row groups, which
    would keep every layer built from it at one or two tasks. Large extracts
    already have more splits than cores and pass unchanged (no shuffle).
    """
    cores = raw.sparkSession.sparkContext.defaultParallelism
    if raw.rdd.getNumPartitions() < cores:
        return raw.repartition(cores)
    return raw


@dataclass(frozen=True)
class Step:
    layer: str
    name: str
    inputs: tuple[tuple[str, str], ...]
    params: tuple
    build: Callable[..., DataFrame]


class WarehouseRun:
    """The jobs of one warehouse run over given sources, storage and parameters.

    Without sources, the bronze tables count as current as they are stored.
    """

    def __init__(self, sources: Sources | None, warehouse: Warehouse, params: RunParams):
        self.sources = sources
        self.warehouse = warehouse
        self.params = params
        self.steps = self._steps()
        self._fingerprints: dict[tuple[str, str], str] = {}
        # Tables that are taken as stored, such as those with rows that came in batches: only a job that rewrites the
        # table itself may drop those.
        self._given: dict[tuple[str, str], str] = {}

    # -- job graph ---------------------------------------------------------------
    def _steps(self) -> dict[tuple[str, str], Step]:
        p = self.params
        steps: list[Step] = []
        for name in BRONZE_TABLES:
            steps.append(Step("bronze", name, (("raw", name),), (), bronze.BUILDERS[name]))
        strip = p.strip_line_breaks
        silver_jobs = {
            "crm_cust_info": ((p.loaded_at,), lambda b: silver.silver_customers(b, p.loaded_at)),
            "crm_prd_info": ((p.loaded_at,), lambda b: silver.silver_products(b, p.loaded_at)),
            "crm_sales_details": ((p.loaded_at,), lambda b: silver.silver_sales(b, p.loaded_at)),
            "erp_px_cat_g1v2": (
                (p.loaded_at, strip),
                lambda b: silver.silver_categories(b, p.loaded_at, strip),
            ),
            "erp_loc_a101": ((p.loaded_at, strip), lambda b: silver.silver_locations(b, p.loaded_at, strip)),
            "erp_cust_az12": (
                (p.as_of, p.loaded_at, strip),
                lambda b: silver.silver_demographics(b, p.as_of, p.loaded_at, strip),
            ),
        }
        for name in SILVER_TABLES:
            params, fn = silver_jobs[name]
            steps.append(Step("silver", name, (("bronze", name),), params, fn))
        steps += [
            Step(
                "gold",
                "dim_customers",
                (("silver", "crm_cust_info"), ("silver", "erp_cust_az12"), ("silver", "erp_loc_a101")),
                (),
                gold.dim_customers,
            ),
            Step(
                "gold",
                "dim_products",
                (("silver", "crm_prd_info"), ("silver", "erp_px_cat_g1v2")),
                (),
                gold.dim_products,
            ),
            Step(
                "gold",
                "fact_sales",
                (("silver", "crm_sales_details"), ("gold", "dim_products"), ("gold", "dim_customers")),
                (),
                gold.fact_sales,
            ),
            Step(
                "gold",
                "report_customers",
                (("gold", "fact_sales"), ("gold", "dim_customers")),
                (p.as_of,),
                lambda f, c: reports.report_customers(f, c, p.as_of),
            ),
            Step(
                "gold",
                "report_products",
                (("gold", "fact_sales"), ("gold", "dim_products")),
                (p.as_of,),
                lambda f, d: reports.report_products(f, d, p.as_of),
            ),
        ]
        return {(s.layer, s.name): s for s in steps}

    def fingerprint(self, layer: str, name: str) -> str:
        key = (layer, name)
        if key in self._given:
            return self._given[key]
        if key not in self._fingerprints:
            step = self.steps[key]
            upstream = [
                self.sources.identity + ":" + src if lay == "raw" else self.fingerprint(lay, src)
                for lay, src in step.inputs
            ]
            payload = json.dumps([JOB_VERSION, layer, name, [str(x) for x in step.params], upstream])
            self._fingerprints[key] = hashlib.sha1(payload.encode()).hexdigest()
        return self._fingerprints[key]

    # -- building ----------------------------------------------------------------
    def input_frame(self, layer: str, name: str) -> DataFrame:
        if layer == "raw":
            return spread_over_cores(self.sources.read(name))
        return self.warehouse.table(layer, name)

    def frame(self, layer: str, name: str) -> DataFrame:
        """The table's rows as its job computes them from the stored inputs."""
        step = self.steps[(layer, name)]
        return step.build(*[self.input_frame(lay, src) for lay, src in step.inputs])

    def run(
        self,
        targets: Iterable[tuple[str, str]] | None = None,
        resume: bool = False,
        report: bool = True,
        frames: dict[tuple[str, str], DataFrame] | None = None,
    ) -> DataFrame | None:
        """Write ``targets`` (default: every table) and whatever they need.

        Without ``resume`` every target is rewritten; with ``resume`` a target
        is kept when its last write finished with the expected fingerprint.
        Tables the targets read are kept when current and rewritten when
        stale, and anything reading a rewritten table is rewritten too.
        ``frames`` has the rows of tables that are known already, so that their jobs need not run.
        Returns (layer, table_name, row_count) of the targets, or None
        without ``report``.
        """
        wh = self.warehouse
        wh.create_namespaces(("bronze", "silver", "gold"))
        self.steps.pop(STAR, None)
        targets = list(self.steps) if targets is None else list(targets)
        state = wh.state()
        if STAR in state or STAR in targets:
            self.steps[STAR] = Step(*STAR, (("gold", "fact_sales"), ("gold", "dim_customers"), ("gold", "dim_products")), (), gold.sales_star)
        needed: set[tuple[str, str]] = set()
        stack = list(targets)
        while stack:
            key = stack.pop()
            if key in needed or key[0] == "raw":
                continue
            needed.add(key)
            stack.extend(self.steps[key].inputs)
            if STAR in self.steps and key == ("gold", "fact_sales"):
                stack.append(STAR)  # both become current together
        force = set() if resume else set(targets)
        self._fingerprints = {}
        self._given = {
            k: fp
            for k, (event, fp) in state.items()
            if event == "done" and k not in force and ("+" in fp or (self.sources is None and k[0] == "bronze"))
        }
        rewritten: set[tuple[str, str]] = set()
        plan: list[list[tuple[str, str]]] = []
        for layer in ("bronze", "silver", "gold"):
            todo = []
            # Steps are in dependency order, so a rewrite also reaches later tables of the same layer.
            for key, step in self.steps.items():
                if key[0] != layer or key not in needed:
                    continue
                if (
                    key in force
                    or (key not in self._given and any(i in rewritten for i in step.inputs))
                    or state.get(key) != ("done", self.fingerprint(*key))
                ):
                    todo.append(key)
                    rewritten.add(key)
            if todo:
                plan.append(todo)
        finished: list[tuple[str, str]] = []
        for todo in plan:
            # Completion of the previous layer and the start of this one go out together.
            wh.log_events(
                [(k[0], k[1], "done", self.fingerprint(*k)) for k in finished]
                + [(k[0], k[1], "started", "") for k in todo]
            )
            for key in todo:
                known = (frames or {}).get(key)
                wh.write_rows(self.frame(*key) if known is None else known, key[0], key[1])
            finished = todo
        if finished:
            wh.log_events([(k[0], k[1], "done", self.fingerprint(*k)) for k in finished])
        return self.row_counts(targets) if report else None

    def table(self, layer: str, name: str) -> DataFrame:
        """A stored table of this warehouse."""
        return self.warehouse.table(layer, name)

    def register(self) -> None:
        """Make every table of the run known to the session's catalog."""
        for layer, name in self.steps:
            self.warehouse.register(layer, name)

    def row_counts(self, tables: Iterable[tuple[str, str]]) -> DataFrame:
        """(layer, table_name, row_count) of stored tables, counted by Spark."""
        parts = [
            self.warehouse.table(layer, name).select(
                F.lit(layer).alias("layer"),
                F.lit(name).alias("table_name"),
            )
            .groupBy("layer", "table_name")
            .agg(F.count(F.lit(1)).alias("row_count"))
            for layer, name in tables
        ]
        # An empty table has no group; count it as 0.
        spark = self.warehouse.spark
        keys = spark.createDataFrame(
            [(layer, name) for layer, name in tables], "layer string, table_name string"
        )
        counted = reduce(DataFrame.unionByName, parts)
        return keys.join(counted, ["layer", "table_name"], "left").select(
            "layer", "table_name", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")
        )


def full_refresh(sources: Sources, warehouse: Warehouse, params: RunParams) -> DataFrame:
    """Rewrite every bronze, silver and gold table; returns row counts per table."""
    return WarehouseRun(sources, warehouse, params).run(resume=False)


def resume_refresh(sources: Sources, warehouse: Warehouse, params: RunParams) -> DataFrame:
    """Finish a stopped run: rewrite incomplete or stale tables and all downstream."""
    return WarehouseRun(sources, warehouse, params).run(resume=True)


def ensure_current(sources: Sources, warehouse: Warehouse, params: RunParams) -> WarehouseRun:
    """Bring every table up to date (resuming) and return the run for table access."""
    run = WarehouseRun(sources, warehouse, params)
    run.run(resume=True, report=False)
    return run
