"""Build the rows that an import inserts into the destination.

Every dataset is insert-if-absent: its *guard* is the set of key columns used to check whether a row
already exists. A row referenced by several documents, such as a lot or an order, is inserted once
and inherits its values from the first of those documents in import order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from company_sync.keys import (
    DELIVERY_LINK_KEY,
    DOCUMENT_KEY,
    DOCUMENT_NUMBER,
    INTERNAL_KEY,
    LINE_KEY,
    ORDER_KEY,
    ORDER_LINE_KEY,
    ORDER_TEXT_KEY,
    SERIAL_KEY,
    SOURCE_KEY,
)
from company_sync.operators.joins import (
    min_by_key,
    flag_key_exists,
    having,
    lacking,
    anti_join_without_pushdown,
    lookup,
    picked_by,
    hint_shuffle_if_large,
)
from company_sync.operators.validation import flag_known_masters
from company_sync.sources.company import Company
from company_sync.sources.schemas import get_columns


@dataclass(frozen=True)
class DetailSpec:
    """Copy rules for a detail dataset that references a header by its internal key.

    Attributes:
        guard: Key columns for the existence check. Rows that match a destination row are skipped.
        needs_masters: Whether to drop rows whose article or warehouse is missing from the destination.
        once: Whether to deduplicate identical rows.
    """

    guard: Sequence[str]
    needs_masters: bool = False
    once: bool = False


DETAIL_SPECS = {
    "doc_line": DetailSpec(guard=INTERNAL_KEY),
    "doc_attachment": DetailSpec(guard=INTERNAL_KEY),
    "lot_line": DetailSpec(guard=INTERNAL_KEY, needs_masters=True),
    "serial_line": DetailSpec(
        guard=[*LINE_KEY, "n_serie"], needs_masters=True, once=True
    ),
    "delivery_link": DetailSpec(guard=DELIVERY_LINK_KEY),
}


def build_new_headers(source: Company, imports: DataFrame) -> DataFrame:
    """Build the header rows for `imports`, the key map with each document's resolved customer and address."""
    source_headers = _rename_to_source_key(source["doc_header"]).drop(
        *DOCUMENT_KEY, "id_sta14", "cod_pro_cl", "id_direccion_entrega"
    )
    mapped_values = imports.withColumnRenamed("cod_client", "cod_pro_cl")
    return picked_by(source_headers, mapped_values, SOURCE_KEY).selectExpr(
        *get_columns("doc_header")
    )


def build_candidate_details(
    dataset: str, source: Company, destination: Company, key_map: DataFrame
) -> DataFrame:
    """Return the imported headers' rows from a `DETAIL_SPECS` dataset, with the new header number and id.

    ``accepted`` flags the rows to insert. ``usable`` is false for rows dropped because of an unknown
    article or warehouse. The destination may hold orphaned detail rows under the numbers it will
    allocate next, so the existence check is needed even for new headers.
    """
    spec = DETAIL_SPECS[dataset]
    new_keys = key_map.select(*SOURCE_KEY, "ncomp_in_s", "id_sta14")
    rows = picked_by(
        _rename_to_source_key(source[dataset]).drop("id_sta14"), new_keys, SOURCE_KEY
    )
    if spec.once:
        rows = rows.distinct()
    rows = flag_key_exists(
        rows,
        _filter_to_new_key_range(destination[dataset], key_map),
        spec.guard,
        "present",
    )
    usable = F.lit(True)
    if spec.needs_masters:
        rows = flag_known_masters(rows, destination)
        usable = F.col("known_article") & F.col("known_warehouse")
    return rows.withColumns({"usable": usable, "accepted": usable & ~F.col("present")})


def filter_accepted_details(dataset: str, candidates: DataFrame) -> DataFrame:
    """Return the accepted rows from `build_candidate_details`, projected to the dataset's schema."""
    return candidates.filter("accepted").selectExpr(*get_columns(dataset))


def with_article_ids(lines: DataFrame, destination: Company) -> DataFrame:
    """Add ``id_sta11``, the lowest destination id for each line's article."""
    article_ids = (
        destination["article"]
        .groupBy("cod_articu")
        .agg(F.min("id_sta11").alias("id_sta11"))
    )
    return lookup(lines, article_ids, ["cod_articu"], "left")


def build_new_lines(source: Company, line_map: DataFrame) -> DataFrame:
    """Build full line rows from `line_map`, which holds ``source_id_sta20`` and the columns that change.

    This way the many unchanged columns go through a single join, on a unique key.
    New lines have high ids, so the lower-bound filter lets Parquet skip most of the history.
    """
    changed_columns = [
        column for column in line_map.columns if column != "source_id_sta20"
    ]
    recent_lines = source["doc_line"].filter(
        F.col("id_sta20") >= line_map.agg(F.min("source_id_sta20")).scalar()
    )
    source_lines = recent_lines.withColumnRenamed("id_sta20", "source_id_sta20").drop(
        *changed_columns
    )
    return picked_by(source_lines, line_map, ["source_id_sta20"]).selectExpr(
        "source_id_sta20", *get_columns("doc_line")
    )


def build_new_lots(
    source: Company, destination: Company, candidate_lot_lines: DataFrame
) -> DataFrame:
    """Build the referenced lots missing from the destination, each linked to the first header that moves it.

    Their other foreign keys refer to source tables and are invalid in the destination, so they are set to null.
    """
    first_headers = (
        candidate_lot_lines.filter("known_warehouse")
        .groupBy("n_partida")
        .agg(F.min("id_sta14").alias("id_sta14"))
    )
    null_id = F.lit(None).cast("long")
    return (
        lookup(
            source["lot"].drop("id_sta14"),
            lacking(first_headers, destination["lot"], ["n_partida"]),
            ["n_partida"],
        )
        .withColumns({"id_cpa01": null_id, "id_sta13": null_id})
        .selectExpr(*get_columns("lot"))
        .distinct()
    )


def build_new_serials(
    source: Company, destination: Company, candidate_serial_lines: DataFrame
) -> DataFrame:
    """Build the referenced serial numbers missing from the destination."""
    serial_keys = candidate_serial_lines.filter("usable").select(*SERIAL_KEY).distinct()
    missing_keys = lacking(
        serial_keys, having(destination["serial"], serial_keys, SERIAL_KEY), SERIAL_KEY
    )
    return (
        having(source["serial"], missing_keys, SERIAL_KEY)
        .selectExpr(*get_columns("serial"))
        .distinct()
    )


def build_new_order_links(
    source: Company, destination: Company, imports: DataFrame
) -> DataFrame:
    """Build the imported documents' order links missing from the destination, with the new ``cod_client``.

    A link doesn't identify the book, so if several headers share its document number, the first is used.
    """
    first_headers = min_by_key(imports, DOCUMENT_NUMBER, ["id_sta14", "cod_client"])
    links = lookup(
        source["order_doc_link"].drop("cod_client"), first_headers, DOCUMENT_NUMBER
    )
    existing_links = having(destination["order_doc_link"], imports, DOCUMENT_NUMBER)
    return anti_join_without_pushdown(
        links, existing_links, [*DOCUMENT_NUMBER, *ORDER_KEY]
    ).selectExpr(*get_columns("order_doc_link"))


def get_referenced_orders(source: Company, key_map: DataFrame) -> DataFrame:
    """Return the orders linked to imported documents, each with the new ``id_sta14`` of its first header."""
    first_headers = key_map.groupBy(*DOCUMENT_NUMBER).agg(
        F.min("id_sta14").alias("id_sta14")
    )
    links = lookup(source["order_doc_link"], first_headers, DOCUMENT_NUMBER)
    return links.groupBy(*ORDER_KEY).agg(F.min("id_sta14").alias("id_sta14"))


def build_new_orders(
    source: Company, destination: Company, orders: DataFrame, imports: DataFrame
) -> DataFrame:
    """Build the referenced order headers missing from the destination, with the customer of their first note.

    The source address id is left unchanged.
    """
    rows = picked_by(source["order_header"].drop("cod_client"), orders, ORDER_KEY)
    rows = rows.join(
        hint_shuffle_if_large(imports.select("id_sta14", "cod_client")), "id_sta14"
    )
    return _exclude_existing_rows(
        "order_header", rows, destination, ORDER_KEY, orders.select(*ORDER_KEY)
    )


def build_new_order_lines(
    source: Company, destination: Company, orders: DataFrame
) -> DataFrame:
    """Build the referenced orders' lines missing from the destination, whether delivered or not."""
    keys = orders.select(*ORDER_KEY)
    return _exclude_existing_rows(
        "order_line",
        picked_by(source["order_line"], keys, ORDER_KEY),
        destination,
        ORDER_LINE_KEY,
        keys,
    )


def build_new_order_texts(
    source: Company, destination: Company, orders: DataFrame
) -> DataFrame:
    """Build the referenced orders' additional texts missing from the destination."""
    keys = orders.selectExpr("talon_ped AS talonario", "nro_pedido AS n_comp")
    return _exclude_existing_rows(
        "order_text",
        picked_by(source["order_text"], keys, keys.columns),
        destination,
        ORDER_TEXT_KEY,
        keys,
    )


def _exclude_existing_rows(
    dataset: str,
    rows: DataFrame,
    destination: Company,
    join_keys: Sequence[str],
    parent_keys: DataFrame,
) -> DataFrame:
    """Drop rows that match a destination row on `join_keys`. All `rows` must belong to `parent_keys`."""
    return anti_join_without_pushdown(
        rows, _filter_by_parent_keys(destination[dataset], parent_keys), join_keys
    ).selectExpr(*get_columns(dataset))


def _filter_by_parent_keys(existing: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Filter destination rows to the given distinct parent keys, the only history an existence check needs."""
    return picked_by(existing, parent_keys, parent_keys.columns, "left_semi")


def _filter_to_new_key_range(existing: DataFrame, key_map: DataFrame) -> DataFrame:
    """Keep destination rows at or above each type's first new number. One bound per type covers all new keys."""
    lower_bounds = key_map.groupBy("tcomp_in_s").agg(
        F.min("ncomp_in_s").alias("first_new")
    )
    return (
        existing.join(F.broadcast(lower_bounds), "tcomp_in_s")
        .filter("ncomp_in_s >= first_new")
        .drop("first_new")
    )


def _rename_to_source_key(rows: DataFrame) -> DataFrame:
    return rows.withColumnRenamed("ncomp_in_s", "source_ncomp_in_s")
