"""Detect source delivery notes that have not been synced to the destination yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from company_sync.keys import DOCUMENT_KEY, DOCUMENT_NUMBER, INTERNAL_KEY
from company_sync.operators.joins import (
    flag_key_exists,
    lacking,
    picked_by,
    hint_shuffle_if_large,
)
from company_sync.settings import SyncSettings
from company_sync.sources.company import Company

# Header columns used by validation and reporting; the rest are only copied through.
HEADER_COLUMNS = [
    *INTERNAL_KEY,
    *DOCUMENT_KEY,
    "cod_pro_cl",
    "id_direccion_entrega",
    "fecha_mov",
    "importe_to",
]


def filter_delivery_notes(headers: DataFrame, settings: SyncSettings) -> DataFrame:
    """Filter headers to the configured document type."""
    return headers.filter(F.col("t_comp") == settings.document_type)


def filter_order_book_links(links: DataFrame, settings: SyncSettings) -> DataFrame:
    """Filter delivery links to the configured order books."""
    return links.filter(F.col("talon_ped").isin(*settings.order_books))


def get_linked_headers(
    source: Company, settings: SyncSettings, links: DataFrame | None = None
) -> DataFrame:
    """Return source delivery notes linked to an order in a configured book, with the lowest such ``order_book``.

    `links` restricts the search to the given delivery links; it defaults to all links in the source.
    """
    links = filter_order_book_links(
        source["delivery_link"] if links is None else links, settings
    )
    order_books = links.groupBy(*INTERNAL_KEY).agg(
        F.min("talon_ped").alias("order_book")
    )
    return (
        filter_delivery_notes(source["doc_header"], settings)
        .select(*HEADER_COLUMNS)
        .join(hint_shuffle_if_large(order_books), INTERNAL_KEY)
    )


def get_synced_headers(destination: Company, settings: SyncSettings) -> DataFrame:
    """Return destination delivery notes whose number counts as already synced. Notes with a null book are excluded."""
    return filter_delivery_notes(destination["doc_header"], settings).filter(
        "talonario IS NOT NULL"
    )


def pending_headers(
    source: Company,
    destination: Company,
    settings: SyncSettings,
    links: DataFrame | None = None,
) -> DataFrame:
    """Return linked headers whose document number does not exist in any destination book."""
    return lacking(
        get_linked_headers(source, settings, links),
        get_synced_headers(destination, settings),
        DOCUMENT_NUMBER,
    )


def match_headers(
    source: Company, destination: Company, settings: SyncSettings
) -> DataFrame:
    """Return the source (``original``) and destination (``copy``) internal keys of each delivery note.

    Only notes with exactly one header in each company are matched, since duplicates would be ambiguous.
    """

    def get_unique_headers(company: Company, alias: str) -> DataFrame:
        return (
            filter_delivery_notes(company["doc_header"], settings)
            .groupBy(*DOCUMENT_KEY)
            .agg(F.min(F.struct(*INTERNAL_KEY)).alias(alias), F.count("*").alias("n"))
            .filter("n = 1")
            .drop("n")
        )

    return get_unique_headers(source, "original").join(
        get_unique_headers(destination, "copy"), DOCUMENT_KEY
    )


def flag_reported(headers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the header keys with ``tiene_errores``: 'Si' if the document number is in the ledger, else 'No'."""
    return flag_key_exists(headers, ledger, DOCUMENT_NUMBER, "reported").select(
        *INTERNAL_KEY,
        *DOCUMENT_KEY,
        F.when(F.col("reported"), "Si").otherwise("No").alias("tiene_errores"),
    )


def pending_documents(pending_headers: DataFrame) -> DataFrame:
    """Return the distinct document keys with their lowest ``order_book``, skipping those with a null book or number."""
    return (
        pending_headers.dropna(subset=DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.min("order_book").alias("order_book"))
    )


def get_document_headers(source: Company, documents: DataFrame) -> DataFrame:
    """Return all source headers of `documents`, linked or not. A document's headers pass or fail together."""
    return picked_by(
        source["doc_header"].select(*HEADER_COLUMNS), documents, DOCUMENT_KEY
    )


def get_document_lines(source: Company, headers: DataFrame) -> DataFrame:
    """Return the source lines of `headers`, each with its document key."""
    return picked_by(
        source["doc_line"], headers.select(*INTERNAL_KEY, *DOCUMENT_KEY), INTERNAL_KEY
    )
