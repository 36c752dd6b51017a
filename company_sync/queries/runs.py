"""End-to-end sync runs, and the load job that prepares their extracts."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from company_sync.concurrency import run_concurrently
from company_sync.functions.quantities import coalesce_zero
from company_sync.keys import DOCUMENT_KEY
from company_sync.operators.joins import hint_shuffle_if_large
from company_sync.plans.edits import propagate_edits
from company_sync.plans.run import publish, run_sync
from company_sync.queries.trial import SANDBOX_SETTINGS, Sandbox
from company_sync.reports import runs
from company_sync.settings import SyncSettings
from company_sync.sources.loading import load_extracts, count_padded_rows

MULTI_BOOK_SETTINGS = replace(SANDBOX_SETTINGS, order_books=(105, 106, 110))


def sync_run(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Run the sync once and return each dataset's row count before and after."""
    sandbox = Sandbox(spark, folder, settings)
    result, sizes_before = run_concurrently(
        spark,
        lambda: run_sync(sandbox.source, sandbox.store, settings),
        lambda: sandbox.scratch.keep(
            runs.dataset_sizes(sandbox.destination, "rows_before"), "sizes"
        ),
    )
    return runs.published_changes(sizes_before, sandbox.store.snapshot(), result.run_no)


def sync_summary(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Dry run: count the rows that a run would insert or update in each dataset."""
    return runs.planned_changes(Sandbox(spark, folder, settings).plan)


def sync_rerun(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return the recorded counts of two runs a minute apart, showing that the rerun is idempotent."""
    sandbox = Sandbox(spark, folder, settings)
    for minutes in (0, 1):
        run_sync(
            sandbox.source,
            sandbox.store,
            replace(settings, run_time=settings.run_time + timedelta(minutes=minutes)),
        )
    return sandbox.store.snapshot()["run_trace"].select(
        "run_no",
        "n_pending",
        "n_valid",
        "n_rejected_new",
        "n_rejected_known",
        "rows_inserted",
        "rows_updated",
    )


def run_audit(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Run the sync and return its audit trail: run time, parameters and changes per dataset."""
    sandbox = Sandbox(spark, folder, settings)
    run_sync(sandbox.source, sandbox.store, settings)
    return runs.audit_trail(sandbox.store.snapshot())


def sync_several_order_books(
    spark: SparkSession, folder: str, settings: SyncSettings = MULTI_BOOK_SETTINGS
) -> DataFrame:
    """Sync several order books in one run and return each pending document's book, verdict and published header count."""
    sandbox = Sandbox(spark, folder, settings)
    with sandbox.store.transaction() as transaction:
        publish(sandbox.plan, transaction)
    header_counts = (
        sandbox.store.snapshot().published("doc_header").groupBy(*DOCUMENT_KEY).count()
    )
    return sandbox.plan.verdicts.join(
        hint_shuffle_if_large(header_counts), DOCUMENT_KEY, "left"
    ).select(
        *DOCUMENT_KEY,
        "order_book",
        "verdict",
        coalesce_zero("count").alias("n_headers"),
    )


def source_edit_propagation(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Propagate later source edits and voids to copied delivery notes, and return the outcome for each."""
    sandbox = Sandbox(spark, folder, settings)
    with sandbox.store.transaction() as transaction:
        return propagate_edits(sandbox.source, transaction, settings, sandbox.scratch)


def company_load(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Store each company's datasets separately, then count the rows read back and those that had trailing spaces."""
    sandbox = Sandbox(spark, folder, settings)
    loaded, padded_counts = run_concurrently(
        spark,
        lambda: load_extracts(sandbox.extracts, sandbox.scratch.new_path("companies")),
        lambda: sandbox.scratch.keep(
            count_padded_rows(sandbox.extracts), "padded_rows"
        ),
    )
    return loaded.row_counts().join(padded_counts, ["empresa", "dataset"])
