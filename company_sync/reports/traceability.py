"""Traceability reports for lots and serial numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from company_sync.functions.quantities import is_inbound, coalesce_zero, total
from company_sync.keys import DOCUMENT_KEY, INTERNAL_KEY, LINE_KEY
from company_sync.operators.detection import filter_delivery_notes
from company_sync.operators.joins import lacking, lookup
from company_sync.settings import SyncSettings
from company_sync.sources.company import Company


def find_lot_recipients(
    source: Company, destination: Company, settings: SyncSettings
) -> DataFrame:
    """Aggregate both companies' non-voided shipments by lot and customer name, for product recalls.

    Destination copies of source notes are excluded to avoid counting the same shipment twice.
    """
    source_notes = filter_delivery_notes(source["doc_header"], settings)
    destination_only_notes = lacking(
        filter_delivery_notes(destination["doc_header"], settings),
        source_notes,
        DOCUMENT_KEY,
    )
    return (
        _aggregate_shipments(source, source_notes)
        .unionByName(_aggregate_shipments(destination, destination_only_notes))
        .groupBy("n_partida", "razon_soci")
        .agg(
            F.count("*").alias("n_notes"),
            coalesce_zero(total("cantidad")).alias("cantidad"),
            F.max("fecha_mov").alias("last_fecha_mov"),
        )
    )


def _aggregate_shipments(company: Company, headers: DataFrame) -> DataFrame:
    """Return one row per non-voided header and lot, with the quantity and customer name."""
    lot_quantities = (
        company["lot_line"]
        .filter("n_partida IS NOT NULL")
        .groupBy(*INTERNAL_KEY, "n_partida")
        .agg(F.sum("cantidad").alias("cantidad"))
    )
    shipments = lot_quantities.join(headers.filter("fecha_anu IS NULL"), INTERNAL_KEY)
    customers = company["customer"].withColumnRenamed("cod_client", "cod_pro_cl")
    customer_names = customers.groupBy("cod_pro_cl").agg(
        F.min("razon_soci").alias("razon_soci")
    )
    return lookup(shipments, customer_names, ["cod_pro_cl"], "left").select(
        "n_partida", "razon_soci", "cantidad", "fecha_mov"
    )


def get_latest_serial_status(companies: Company) -> DataFrame:
    """Return the latest line and resulting in-stock status for each company and serial number."""
    serial_key = ["empresa", "cod_articu", "n_serie"]
    line_key = ["empresa", *LINE_KEY]
    state = F.struct(
        "fecha_mov", "id_sta20", "cod_deposi", is_inbound().alias("in_stock")
    )
    lines = (
        companies["doc_line"]
        .groupBy(*line_key)
        .agg(F.count("*").alias("n_lines"), F.max(state).alias("last"))
    )
    return (
        lookup(
            companies["serial_line"].select(*serial_key, *LINE_KEY).dropna().distinct(),
            lines,
            line_key,
        )
        .groupBy(*serial_key)
        .agg(F.sum("n_lines").alias("n_lines"), F.max("last").alias("last"))
        .select(
            *serial_key,
            "n_lines",
            "last.id_sta20",
            "last.cod_deposi",
            "last.fecha_mov",
            "last.in_stock",
        )
    )
