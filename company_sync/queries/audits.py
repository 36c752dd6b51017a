"""Reconciliation between the two companies, and checks for data quality issues that affect a sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from company_sync.queries.trial import SANDBOX_SETTINGS, Sandbox
from company_sync.reports import audits
from company_sync.settings import SyncSettings


def company_reconciliation(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return delivery notes present in both companies, flagging those edited or voided on one side since the copy."""
    sandbox = Sandbox(spark, folder, settings)
    return audits.reconcile_companies(
        sandbox.source, sandbox.destination, settings, sandbox.scratch
    )


def hidden_documents(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return delivery notes that will never be copied because their number exists in another destination book."""
    sandbox = Sandbox(spark, folder, settings)
    return audits.find_hidden_documents(sandbox.source, sandbox.destination, settings)


def duplicate_document_numbers(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return document numbers duplicated within a company, which make detection and order links ambiguous."""
    return audits.find_duplicate_numbers(Sandbox(spark, folder, settings).companies)


def orphan_rows(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return detail rows without a header. In the destination they distort stock and can block new imports."""
    return audits.find_orphan_rows(Sandbox(spark, folder, settings).companies)


def incomplete_imports(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return valid delivery notes with detail rows that a run skips due to insert guards or missing master data."""
    return audits.find_incomplete_imports(Sandbox(spark, folder, settings).plan)


def number_gaps(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return gaps in each company's internal number sequence, which indicate deleted headers."""
    return audits.find_number_gaps(Sandbox(spark, folder, settings).companies)


def trace_quantity_mismatches(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return lines whose quantity differs from their lot or serial movements, so stock and lot stock diverge."""
    return audits.find_trace_mismatches(Sandbox(spark, folder, settings).companies)
