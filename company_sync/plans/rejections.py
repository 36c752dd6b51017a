"""Error ledger jobs: report new rejections, run the daily reset and remove stale entries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from company_sync.concurrency import parallel_map
from company_sync.keys import DOCUMENT_KEY, DOCUMENT_NUMBER
from company_sync.operators import ledger
from company_sync.operators.joins import having
from company_sync.plans.screening import Screening
from company_sync.sources.company import Transaction, WriteResult
from company_sync.sources.literals import create_literal_df
from company_sync.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class ResetResult:
    """Outcome of a reset check: the pending count, the ledger changes and the resulting last reset date."""

    n_pending: int
    was_reset: bool
    rows_deleted: int
    rows_kept: int
    last_reset: date | None


def reset_ledger(screening: Screening, transaction: Transaction) -> ResetResult:
    """Truncate the ledger if a reset is due, without validating or importing anything."""
    n_entries = screening.destination["error_ledger"].count()
    n_pending = screening.pending.count()
    if not screening.reset_is_due:
        return ResetResult(
            n_pending,
            False,
            0,
            n_entries,
            ledger.get_last_reset_date(screening.destination),
        )
    transaction.replace(
        "error_ledger",
        create_literal_df(screening.scratch.spark, SCHEMAS["error_ledger"]),
    )
    _record_reset(screening, transaction)
    return ResetResult(
        n_pending, True, n_entries, 0, screening.settings.run_time.date()
    )


def get_new_rejections(screening: Screening) -> DataFrame:
    """Return the rejected documents that haven't been reported yet."""
    return screening.verdicts.filter("verdict = 'rejected_new'").select(*DOCUMENT_KEY)


def get_rejections_to_report(screening: Screening) -> DataFrame:
    """Return the new rejections or, if a reset is due, all rejections with ``is_reminder`` flagging known ones."""
    if not screening.reset_is_due:
        return get_new_rejections(screening)
    is_reminder = (F.col("verdict") == "rejected_known").alias("is_reminder")
    return screening.verdicts.filter("verdict != 'valid'").select(
        *DOCUMENT_KEY, is_reminder
    )


def report_rejections(screening: Screening, transaction: Transaction) -> WriteResult:
    """Write the result of `get_rejections_to_report` to the ledger, run log and outbox; return the ledger rows.

    If a reset is due, these rows overwrite the ledger.
    """
    settings = screening.settings
    documents = get_rejections_to_report(screening)
    if screening.reset_is_due:
        _record_reset(screening, transaction)
        write_ledger = transaction.replace
    else:
        write_ledger = transaction.append
        if not screening.verdict_counts["rejected_new"]:
            return WriteResult(
                ledger.build_ledger_entries(documents, settings.run_time), 0
            )

    def write_dataset(dataset: str) -> WriteResult:
        if dataset == "error_ledger":
            return write_ledger(
                dataset, ledger.build_ledger_entries(documents, settings.run_time)
            )
        if dataset == "run_log":
            return transaction.append(
                dataset, ledger.build_rejection_log(documents, settings.run_time)
            )
        errors = screening.findings_of(documents).errors()
        return transaction.append(
            dataset, ledger.build_rejection_notifications(errors, settings)
        )

    return parallel_map(
        screening.scratch.spark, write_dataset, ["error_ledger", "run_log", "outbox"]
    )["error_ledger"]


def clean_ledger(screening: Screening, transaction: Transaction) -> DataFrame:
    """Remove ledger entries for documents that are no longer pending; return the status of each document number.

    The idle reset never triggers while a rejected note is pending, so the ledger would otherwise grow unbounded.
    """
    entries = screening.destination["error_ledger"]
    status = ledger.compute_ledger_status(
        entries, screening.destination["doc_header"], screening.verdicts
    )
    status = screening.scratch.keep(status, "ledger_status")
    pending = status.filter("status IN ('ready', 'rejected')")
    transaction.replace("error_ledger", having(entries, pending, DOCUMENT_NUMBER))
    return status


def _record_reset(screening: Screening, transaction: Transaction) -> None:
    reset_record = {"reset_date": screening.settings.run_time.date()}
    transaction.append(
        "ledger_resets",
        create_literal_df(
            screening.scratch.spark, SCHEMAS["ledger_resets"], [reset_record]
        ),
    )
