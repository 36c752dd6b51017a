"""Simulate a write failure and a crash to verify on your own storage that readers never see a partial run."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from company_sync.operators.joins import union_all
from company_sync.plans.run import CHANGED_DATASETS, run_sync
from company_sync.queries.trial import SANDBOX_SETTINGS, Sandbox
from company_sync.reports import runs
from company_sync.settings import SyncSettings
from company_sync.sources.company import WriteResult
from company_sync.sources.literals import create_literal_df
from company_sync.sources.schemas import LONG, SCHEMAS, STRING, schema
from company_sync.sources.store import Store, StoreTransaction

# The dataset whose write is deferred until last and then made to fail.
FAULT_DATASET = "order_line"


class SimulatedCrash(BaseException):
    """Simulates process termination: the store neither commits nor cleans up the written data."""


def _with_write_error(rows: DataFrame) -> DataFrame:
    error = F.raise_error(F.lit("write error, forced as a drill")).cast("string")
    return union_all([rows, rows.sparkSession.range(1).select(error.alias("filler"))])


class FaultInjectingStore(Store):
    """A store whose first run writes all other datasets and then fails on `FAULT_DATASET`.

    `inject_fault` receives that dataset's rows and either raises or returns rows that fail on write.
    Afterwards, `planned` holds the number of rows the run would have inserted or updated, per dataset.
    """

    def __init__(
        self,
        store: Store,
        inject_fault: Callable[[DataFrame], DataFrame] = _with_write_error,
    ):
        super().__init__(store.spark, store.root, store.base)
        self.sabotage = inject_fault
        self.planned = dict.fromkeys(CHANGED_DATASETS, 0)
        self.struck = False

    def begin(self) -> StoreTransaction:
        """Begin a transaction. Those after the fault, such as the one that reports it, behave normally."""
        return super().begin() if self.struck else _FaultInjectingTransaction(self)


class _FaultInjectingTransaction(StoreTransaction):
    def __init__(self, store: FaultInjectingStore):
        super().__init__(store)
        self._drill = store
        self._held_back = create_literal_df(store.spark, SCHEMAS[FAULT_DATASET])

    def append(self, dataset: str, rows: DataFrame) -> WriteResult:
        # A run writes run_trace only after all changed datasets have been written.
        if dataset == "run_trace":
            self._drill.struck = True
            return super().append(FAULT_DATASET, self._drill.sabotage(self._held_back))
        if dataset == FAULT_DATASET:
            self._held_back = rows
            return self._noted(dataset, WriteResult(rows, rows.count()))
        return self._noted(dataset, super().append(dataset, rows))

    def update(
        self, dataset: str, values: DataFrame, column: str, add: bool = False
    ) -> WriteResult:
        return self._noted(dataset, super().update(dataset, values, column, add))

    def _noted(self, dataset: str, result: WriteResult) -> WriteResult:
        if dataset in CHANGED_DATASETS:
            self._drill.planned[dataset] = result.count
        return result


def sync_rollback(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Fail a run's last write and return its planned changes with the rows and stock visible after rollback."""
    sandbox = Sandbox(spark, folder, settings)
    faulty_store = FaultInjectingStore(sandbox.store)
    try:
        run_sync(sandbox.source, faulty_store, settings)
    except PySparkException:
        if not faulty_store.struck:
            raise
    counts = [
        {"dataset": dataset, "rows_planned": count}
        for dataset, count in faulty_store.planned.items()
    ]
    planned_df = create_literal_df(
        spark, schema((STRING, "dataset"), (LONG, "rows_planned")), counts
    )
    return planned_df.join(runs.visible_state(sandbox.store.snapshot()), "dataset")


def sync_restart(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Crash a run before its last write, restart it, and return all published headers with their lines."""

    def simulate_crash(rows: DataFrame) -> DataFrame:
        raise SimulatedCrash

    crashed_sandbox = Sandbox(spark, folder, settings)
    with suppress(SimulatedCrash):
        run_sync(
            crashed_sandbox.source,
            FaultInjectingStore(crashed_sandbox.store, simulate_crash),
            settings,
        )

    restarted_sandbox = Sandbox(spark, folder, settings)
    store = Store(spark, crashed_sandbox.store.root, restarted_sandbox.destination)
    run_sync(restarted_sandbox.source, store, settings)
    return runs.header_inventory(store.snapshot())
