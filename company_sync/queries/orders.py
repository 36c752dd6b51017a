"""Sales order queries: fulfilment, lineage, and missing or stale data in copied orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from company_sync.plans import repairs
from company_sync.queries.trial import SANDBOX_SETTINGS, Sandbox
from company_sync.reports import orders
from company_sync.settings import SyncSettings


def order_fulfilment(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return ordered, delivered and copied quantities per order line, with the order book if there are several."""
    sandbox = Sandbox(spark, folder, settings)
    lines = orders.compute_fulfilment(sandbox.source, sandbox.destination, settings)
    return lines.drop("talon_ped") if len(settings.order_books) == 1 else lines


def order_origin_chains(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Trace each source order to its root order and report the ancestors missing from the destination."""
    sandbox = Sandbox(spark, folder, settings)
    return orders.trace_origin_chains(
        sandbox.source, sandbox.destination, sandbox.scratch
    )


def unmapped_order_addresses(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return copied orders whose address ID is missing or another customer's in the destination, with the correct ID."""
    sandbox = Sandbox(spark, folder, settings)
    copied_orders = sandbox.plan.inserts("order_header")
    return orders.find_unmapped_addresses(
        copied_orders, sandbox.source, sandbox.destination, sandbox.scratch
    )


def order_line_refresh(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Merge later source changes to the lines of copied orders into the destination, and return those changes."""
    sandbox = Sandbox(spark, folder, settings)
    with sandbox.store.transaction() as transaction:
        return repairs.refresh_order_lines(sandbox.source, transaction, sandbox.scratch)


def delivery_link_backfill(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Backfill missing order links for previously copied delivery notes, and return the appended rows."""
    sandbox = Sandbox(spark, folder, settings)
    with sandbox.store.transaction() as transaction:
        return repairs.backfill_delivery_links(sandbox.source, transaction, settings)
