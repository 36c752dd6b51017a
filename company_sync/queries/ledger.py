"""Error ledger, log and notification queries for rejected delivery notes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from company_sync.operators import ledger
from company_sync.plans import rejections
from company_sync.queries.trial import SANDBOX_SETTINGS, Sandbox
from company_sync.settings import ResetPolicy, SyncSettings

FIRST_POLL_SETTINGS = replace(
    SANDBOX_SETTINGS, run_time=SANDBOX_SETTINGS.run_time.replace(hour=0, minute=3)
)


def rejection_run(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Atomically record, log and notify new rejections, and return the ledger with them flagged by ``is_new``."""
    sandbox = Sandbox(spark, folder, replace(settings, reset_policy=ResetPolicy.NEVER))
    new_entries = sandbox.publish("error_ledger").withColumn("is_new", F.lit(True))
    return (
        sandbox.destination["error_ledger"]
        .withColumn("is_new", F.lit(False))
        .unionByName(new_entries)
    )


def rejection_log(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return the log entry written for each newly rejected delivery note."""
    sandbox = Sandbox(spark, folder, settings)
    log_entries = ledger.build_rejection_log(
        rejections.get_new_rejections(sandbox.plan), settings.run_time
    )
    with sandbox.store.transaction() as transaction:
        return transaction.append("run_log", log_entries).rows.drop("run_time")


def error_digest(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return the outbox rows that give each recipient the reasons for new rejections. No email is sent."""
    sandbox = Sandbox(spark, folder, settings)
    errors = sandbox.plan.findings_of(
        rejections.get_new_rejections(sandbox.plan)
    ).errors()
    notifications = ledger.build_rejection_notifications(errors, settings)
    with sandbox.store.transaction() as transaction:
        return transaction.append("outbox", notifications).rows.drop(
            "run_time", "notice_id"
        )


def daily_reminder_run(
    spark: SparkSession, folder: str, settings: SyncSettings = FIRST_POLL_SETTINGS
) -> DataFrame:
    """Return the error ledger after the day's first poll resets it and reports all unresolved rejections again."""
    return Sandbox(
        spark, folder, replace(settings, reset_policy=ResetPolicy.DAILY)
    ).publish("error_ledger")


def ledger_cleanup(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return the current status of each delivery note in the error ledger and delete stale entries."""
    sandbox = Sandbox(spark, folder, settings)
    with sandbox.store.transaction() as transaction:
        return rejections.clean_ledger(sandbox.plan, transaction)
