"""Build the error ledger entries, log lines and notifications that report each rejection or failure once."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from company_sync.functions import messages
from company_sync.functions.times import timestamp_ntz_literal
from company_sync.keys import DOCUMENT_KEY, DOCUMENT_NUMBER
from company_sync.operators.joins import flag_key_exists
from company_sync.settings import SyncSettings
from company_sync.sources.company import Company
from company_sync.sources.literals import create_literal_df
from company_sync.sources.schemas import SCHEMAS


def build_ledger_entries(documents: DataFrame, run_time: datetime) -> DataFrame:
    """Build one ledger row per document to mark it as reported."""
    non_key_columns = [
        column for column in documents.columns if column not in DOCUMENT_KEY
    ]
    return documents.select(
        *DOCUMENT_KEY, timestamp_ntz_literal(run_time).alias("fecha"), *non_key_columns
    )


def get_last_reset_date(destination: Company) -> date | None:
    """Return the date the ledger was last cleared."""
    return destination["ledger_resets"].agg(F.max("reset_date")).first()[0]


def build_rejection_log(documents: DataFrame, run_time: datetime) -> DataFrame:
    """Build one log line per rejected document."""
    line = messages.format_log_line(run_time, messages.rejection_heading())
    return documents.select(
        *DOCUMENT_KEY,
        line.alias("line"),
        timestamp_ntz_literal(run_time).alias("run_time"),
    )


def build_rejection_notifications(
    errors: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Build one outbox row per document and recipient, listing the document's errors in order."""
    numbered_message = F.struct("error_no", messages.error_message().alias("message"))
    notifications = (
        errors.groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(numbered_message)).alias("errors"))
        .withColumn(
            "body",
            messages.format_notification_body(
                messages.rejection_heading(), F.col("errors.message")
            ),
        )
    )
    return _explode_recipients(notifications, settings)


def build_reminder_notifications(
    rejections: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Build one outbox row per recipient and rejection, given its document number and ``notified_at``."""
    body = messages.format_notification_body(
        messages.rejection_heading(), F.array().cast("array<string>")
    )
    notifications = rejections.withColumns(
        {"talonario": F.lit(None).cast("int"), "body": body}
    )
    return _explode_recipients(notifications, settings, F.col("notified_at"))


def build_failure_log(
    spark: SparkSession, error: Exception, run_time: datetime
) -> DataFrame:
    """Build the log line for a failed run."""
    line = messages.format_log_line(run_time, F.lit(f"{type(error).__name__}: {error}"))
    return create_literal_df(
        spark, SCHEMAS["run_log"], [{"run_time": run_time}]
    ).withColumn("line", line)


def build_failure_notifications(
    spark: SparkSession, heading_and_message: tuple[str, str], settings: SyncSettings
) -> DataFrame:
    """Build one outbox row per recipient with the failure's heading and message."""
    body = messages.format_notification_body(*map(F.lit, heading_and_message))
    return _explode_recipients(
        create_literal_df(spark, SCHEMAS["outbox"], [{}]).withColumn("body", body),
        settings,
    )


def compute_ledger_status(
    ledger: DataFrame, headers: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return the current status and entry count for each document number in the ledger.

    ``status`` is 'arrived' if the number exists in the destination's `headers`, 'ready' or 'rejected'
    if it is pending, and 'unknown' otherwise.
    """
    entries = ledger.groupBy(*DOCUMENT_NUMBER).agg(
        F.count("*").alias("n_entries"),
        F.min("fecha").alias("first_fecha"),
        F.max("fecha").alias("last_fecha"),
    )
    pending = validation_results.groupBy(*DOCUMENT_NUMBER).agg(
        F.bool_or(F.col("verdict") == "valid").alias("ready")
    )
    status = (
        F.when(F.col("arrived"), "arrived")
        .when(F.col("ready"), "ready")
        .when(F.isnotnull("ready"), "rejected")
        .otherwise("unknown")
    )
    entries = entries.join(pending, DOCUMENT_NUMBER, "left")
    return flag_key_exists(
        entries, headers.filter("talonario IS NOT NULL"), DOCUMENT_NUMBER, "arrived"
    ).select(
        *DOCUMENT_NUMBER,
        status.alias("status"),
        "n_entries",
        "first_fecha",
        "last_fecha",
    )


def _explode_recipients(
    notifications: DataFrame, settings: SyncSettings, timestamp: Column | None = None
) -> DataFrame:
    return notifications.select(
        *DOCUMENT_KEY,
        F.explode(F.lit(settings.recipient_list).cast("array<string>")).alias(
            "recipient"
        ),
        F.lit(messages.SUBJECT).alias("subject"),
        "body",
        (
            timestamp_ntz_literal(settings.run_time) if timestamp is None else timestamp
        ).alias("run_time"),
        # Generated once, when the notification is written.
        F.uuid().alias("notice_id"),
    )
