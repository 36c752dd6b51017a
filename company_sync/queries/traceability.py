"""Lot and serial number traceability across both companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from company_sync.plans import repairs
from company_sync.queries.trial import SANDBOX_SETTINGS, Sandbox
from company_sync.reports import traceability
from company_sync.settings import SyncSettings


def lot_recipients(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return the customers who received each lot from either company, for product recalls."""
    sandbox = Sandbox(spark, folder, settings)
    return traceability.find_lot_recipients(
        sandbox.source, sandbox.destination, settings
    )


def serial_whereabouts(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return each serial number's current status, based on its latest movement."""
    return traceability.get_latest_serial_status(
        Sandbox(spark, folder, settings).companies
    )


def serial_backfill(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return destination serials with movements but no master row, backfilling it from the source if available."""
    sandbox = Sandbox(spark, folder, settings)
    with sandbox.store.transaction() as transaction:
        return repairs.backfill_serials(sandbox.source, transaction, sandbox.scratch)
