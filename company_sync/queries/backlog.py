"""Backlog reports on pending and rejected delivery notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from company_sync.queries.trial import SANDBOX_SETTINGS, Sandbox
from company_sync.reports import backlog
from company_sync.settings import SyncSettings


def missing_master_worklist(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return each missing master record to create, with the number of delivery notes it blocks."""
    return backlog.build_master_worklist(Sandbox(spark, folder, settings).plan)


def master_fix_plan(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return the ten master data fixes that, applied in order, unblock the most delivery notes."""
    return backlog.build_fix_plan(Sandbox(spark, folder, settings).plan)


def backlog_aging(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return the count and value of rejected delivery notes by age and rejection reason."""
    return backlog.compute_backlog_aging(Sandbox(spark, folder, settings).plan)


def backlog_age_quantiles(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return the median and upper age quantiles of pending delivery notes, per book."""
    return backlog.compute_age_quantiles(Sandbox(spark, folder, settings).plan)


def daily_sync_coverage(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Count the delivery notes that are synced, ready to import or rejected, per delivery date."""
    return backlog.compute_daily_coverage(Sandbox(spark, folder, settings).plan)


def document_dependency_groups(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Split pending delivery notes into groups that share no order or new lot and can be imported independently."""
    return backlog.find_dependency_groups(Sandbox(spark, folder, settings).plan)
