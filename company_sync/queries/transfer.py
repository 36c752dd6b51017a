"""Queries for the rows appended to each destination dataset when valid delivery notes are imported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from company_sync.queries.trial import SANDBOX_SETTINGS, Sandbox
from company_sync.settings import SyncSettings


def document_key_map(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return the gapless, deterministic internal number and ID assigned to each imported header."""
    return Sandbox(spark, folder, settings).plan.key_map


def header_transfer(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return the imported headers with their new numbers and the destination's customer and address."""
    return Sandbox(spark, folder, settings).publish("doc_header")


def attachment_transfer(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return the imported scans with their new numbers, replacing each stored image with its size and SHA-256."""
    digest_cols = {
        "img_bytes": F.length("img_typ").cast("long"),
        "img_sha256": F.sha2("img_typ", 256),
    }
    return (
        Sandbox(spark, folder, settings)
        .publish("doc_attachment")
        .withColumns(digest_cols)
        .drop("img_typ")
    )


def line_transfer(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return the imported lines, remapped to the destination's header and article and identified by source ID."""
    return Sandbox(spark, folder, settings).publish("doc_line").drop("id_sta20")


def lot_transfer(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return the new lots, each linked to the first delivery note with a movement of that lot."""
    return Sandbox(spark, folder, settings).publish("lot")


def lot_line_transfer(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return the imported lot movements with their new numbers, omitting the generated IDs."""
    return Sandbox(spark, folder, settings).publish("lot_line").drop("id_sta09")


def serial_transfer(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return the serial numbers in imported movements that are missing from the destination."""
    return Sandbox(spark, folder, settings).publish("serial")


def serial_line_transfer(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return the deduplicated serial movements with their new numbers."""
    return Sandbox(spark, folder, settings).publish("serial_line")


def order_transfer(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return the linked orders missing from the destination, each with the customer of its first delivery note."""
    return Sandbox(spark, folder, settings).publish("order_header")


def order_line_transfer(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return the linked orders' lines that are missing from the destination."""
    return Sandbox(spark, folder, settings).publish("order_line")


def order_text_transfer(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return the linked orders' additional text rows that are missing from the destination."""
    return Sandbox(spark, folder, settings).publish("order_text")


def delivery_link_transfer(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return the links between order lines and delivery lines, remapped to the new numbers."""
    return Sandbox(spark, folder, settings).publish("delivery_link")


def order_doc_link_transfer(
    spark: SparkSession, folder: str, settings: SyncSettings = SANDBOX_SETTINGS
) -> DataFrame:
    """Return the links between orders and delivery notes, remapped to the destination's customer."""
    return Sandbox(spark, folder, settings).publish("order_doc_link")
