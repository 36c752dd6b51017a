"""Streaming jobs, each run until all available files have been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from company_sync.queries.trial import SANDBOX_SETTINGS, Sandbox
from company_sync.settings import SyncSettings
from company_sync.sources.extracts import DESTINATION_CODE, SOURCE_CODE
from company_sync.streaming import alerts, stock


def stream_pending_documents(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return the queue of new delivery notes, each enqueued once both its header and an order link have arrived."""
    sandbox = Sandbox(spark, folder, settings)
    headers, links = (
        sandbox.extracts.stream(SOURCE_CODE, dataset)
        for dataset in ("doc_header", "delivery_link")
    )
    alerts.start_pending_queue(
        headers, links, sandbox.store, settings, poll_seconds=None
    ).awaitTermination()
    return sandbox.store.snapshot()["pending_queue"]


def stream_line_validation(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return source lines quarantined because their article or warehouse is invalid in the destination."""
    sandbox = Sandbox(spark, folder, settings)
    lines = sandbox.extracts.stream(SOURCE_CODE, "doc_line")
    alerts.start_line_quarantine(
        lines, sandbox.store, poll_seconds=None
    ).awaitTermination()
    return alerts.read_quarantined_lines(sandbox.store)


def stream_notifications(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Stream rejections from the error ledger and return one notification per delivery note per day."""
    sandbox = Sandbox(spark, folder, settings)
    rejections = sandbox.extracts.stream(DESTINATION_CODE, "error_ledger")
    alerts.start_daily_notices(
        rejections, sandbox.store, settings, poll_seconds=None
    ).awaitTermination()
    return sandbox.store.snapshot()["daily_notices"]


def stream_stock_balance(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return the destination's stock per article and warehouse, updated incrementally from a stream of its lines."""
    sandbox = Sandbox(spark, folder, settings)
    lines = sandbox.extracts.stream(DESTINATION_CODE, "doc_line")
    stock.start_live_stock(lines, sandbox.store, poll_seconds=None).awaitTermination()
    return sandbox.store.snapshot()["live_stock"]


def stream_lot_balance(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return the destination's stock per lot, updated incrementally from separate lot movement and line streams."""
    sandbox = Sandbox(spark, folder, settings)
    lot_lines, lines = (
        sandbox.extracts.stream(DESTINATION_CODE, dataset)
        for dataset in ("lot_line", "doc_line")
    )
    stock.start_live_lot_stock(
        lot_lines, lines, sandbox.store, poll_seconds=None
    ).awaitTermination()
    return sandbox.store.snapshot()["live_lot_stock"]
