"""Run one sync: import valid delivery notes, update stock, report rejections and commit atomically."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from company_sync.concurrency import parallel_map, run_concurrently
from company_sync.functions import messages
from company_sync.operators import ledger
from company_sync.operators.balances import STOCK_TABLES
from company_sync.plans.imports import INSERTED_DATASETS, ImportPlan
from company_sync.plans.postings import build_posting_records, update_stock
from company_sync.plans.rejections import report_rejections
from company_sync.settings import SyncSettings
from company_sync.sources.company import (
    Company,
    ConcurrentRun,
    Destination,
    Transaction,
    WriteResult,
)
from company_sync.sources.literals import create_literal_df
from company_sync.sources.schemas import SCHEMAS
from company_sync.sources.scratch import Scratch

CHANGED_DATASETS = (*INSERTED_DATASETS, *STOCK_TABLES, "error_ledger")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """Summary of a sync run.

    Attributes:
        run_no: The run's sequence number in the destination's audit trail, starting at 1.
        documents: The number of pending documents by verdict.
        inserted: The number of rows inserted, by dataset.
        updated: The number of rows updated, by stock table.
        was_reset: Whether the error ledger was cleared at the start of the run.
    """

    run_no: int
    documents: dict[str, int]
    inserted: dict[str, int]
    updated: dict[str, int]
    was_reset: bool


def run_sync(
    source: Company,
    destination: Destination,
    settings: SyncSettings,
    links: DataFrame | None = None,
) -> RunResult:
    """Atomically copy new, valid delivery notes from the source to the destination.

    Reruns are idempotent: nothing is copied or reported twice, and rejected documents are retried.
    On failure, the destination is unchanged except for a failure log entry and notification, and the
    error is re-raised. `links` restricts the run to the pending documents of those delivery links.
    """
    with reporting_failure(destination, settings), Scratch(
        destination.spark
    ) as scratch:
        with destination.transaction() as transaction:
            return publish(
                ImportPlan(source, transaction.before, settings, scratch, links),
                transaction,
            )


@contextmanager
def reporting_failure(
    destination: Destination, settings: SyncSettings
) -> Iterator[None]:
    """Write a failure log entry and notification if the block raises, then re-raise the error."""
    try:
        yield
    except Exception as error:
        _report_failure(destination, settings, error)
        raise


def publish(plan: ImportPlan, transaction: Transaction) -> RunResult:
    """Write all of a plan's changes and its audit records to a transaction."""
    spark = plan.scratch.spark
    verdict_counts, run_no = run_concurrently(
        spark, lambda: plan.verdict_counts, lambda: plan.run_no
    )
    has_imports = verdict_counts["valid"] > 0

    def write_dataset(dataset: str) -> WriteResult:
        # The other writes already block on number allocation. No write may start if the range is exhausted.
        if has_imports and dataset == "error_ledger":
            plan.allocate_numbers()
        return write_changes(plan, transaction, dataset)

    write_results = parallel_map(
        spark, write_dataset, CHANGED_DATASETS if has_imports else ["error_ledger"]
    )
    counts = {
        dataset: write_results[dataset].count if dataset in write_results else 0
        for dataset in CHANGED_DATASETS
    }
    result = RunResult(
        run_no=run_no,
        documents=verdict_counts,
        inserted={
            dataset: count
            for dataset, count in counts.items()
            if dataset not in STOCK_TABLES
        },
        updated={dataset: counts[dataset] for dataset in STOCK_TABLES},
        was_reset=plan.reset_is_due,
    )
    records = {
        name: create_literal_df(spark, SCHEMAS[name], rows)
        for name, rows in _build_audit_records(plan, result).items()
    }
    if has_imports:
        records["stock_postings"] = build_posting_records(
            spark, run_no, STOCK_TABLES.values()
        )
    parallel_map(spark, lambda name: transaction.append(name, records[name]), records)
    return result


def write_changes(
    plan: ImportPlan, transaction: Transaction, dataset: str
) -> WriteResult:
    """Write the plan's changes to one of `CHANGED_DATASETS`. The error ledger also writes logs and notifications."""
    if dataset == "error_ledger":
        return report_rejections(plan, transaction)
    if table := STOCK_TABLES.get(dataset):
        return update_stock(plan, transaction, table)
    return transaction.append(dataset, plan.inserts(dataset))


def _build_audit_records(
    plan: ImportPlan, result: RunResult
) -> dict[str, list[dict[str, object]]]:
    settings = plan.settings
    run_record = {
        "run_no": result.run_no,
        "run_time": settings.run_time,
        "source_name": plan.source.name,
        "order_books": ",".join(map(str, settings.order_books)),
        "document_type": settings.document_type,
        "recipients": settings.recipients,
        "n_pending": sum(result.documents.values()),
        **{f"n_{verdict}": count for verdict, count in result.documents.items()},
        "rows_inserted": sum(result.inserted.values()),
        "rows_updated": sum(result.updated.values()),
    }
    change_records = [
        {
            "run_no": result.run_no,
            "dataset": dataset,
            "rows_inserted": result.inserted.get(dataset, 0),
            "rows_updated": result.updated.get(dataset, 0),
        }
        for dataset in CHANGED_DATASETS
    ]
    return {"run_trace": [run_record], "run_changes": change_records}


def _report_failure(
    destination: Destination, settings: SyncSettings, error: Exception
) -> None:
    """Record the failure in a separate transaction. Best effort, since the destination itself may have failed."""
    is_storage_error = isinstance(
        error, (Py4JError, PySparkException, OSError, ConcurrentRun)
    )
    message = (
        messages.STORAGE_FAILURE_MESSAGE
        if is_storage_error
        else messages.GENERAL_FAILURE_MESSAGE
    )
    try:
        with destination.transaction() as transaction:
            transaction.append(
                "run_log",
                ledger.build_failure_log(destination.spark, error, settings.run_time),
            )
            transaction.append(
                "outbox",
                ledger.build_failure_notifications(
                    destination.spark, message, settings
                ),
            )
    except Exception:
        logger.exception(
            "the failure of the run at %s could not be recorded", settings.run_time
        )
