"""Propagate edits and voids of source notes to their imported copies, which regular runs never revisit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from company_sync.concurrency import parallel_map
from company_sync.functions.quantities import coalesce_zero, signed_quantity, total
from company_sync.keys import DOCUMENT_KEY, INTERNAL_KEY
from company_sync.operators import allocation, balances, detection, transfer, validation
from company_sync.operators.joins import (
    flag_key_exists,
    having,
    lacking,
    picked_by,
    union_all,
)
from company_sync.reports.audits import reconcile_companies
from company_sync.settings import SyncSettings
from company_sync.sources.company import Company, Transaction
from company_sync.sources.schemas import ID_COLUMNS, get_columns
from company_sync.sources.scratch import Scratch

# Header columns that can change in the source after a note has been imported.
HEADER_CONTENT_COLUMNS = ["importe_to", "fecha_anu", "estado_mov"]
REPLACED_DETAIL_DATASETS = ("doc_line", "lot_line", "serial_line", "delivery_link")


def propagate_edits(
    source: Company, transaction: Transaction, settings: SyncSettings, scratch: Scratch
) -> DataFrame:
    """Resync each copy that differs from its source note, and recompute the affected stock.

    The copy keeps its number and receives the note's total, void status, lines, movements and delivery links.
    It is skipped, with ``applied`` false, if the note uses an article or warehouse missing from the destination.
    Returns the edited documents with the copy's resulting header values, ``n_lines`` and ``stock_delta``.
    """
    destination = transaction.before
    spark = scratch.spark
    edits = _find_edited_notes(source, destination, settings, scratch)
    applied_edits = edits.filter("applied")
    copy_keys = applied_edits.select("copy.*")

    def get_rekeyed_source_rows(dataset: str) -> DataFrame:
        rows = picked_by(
            source[dataset], applied_edits.select(*INTERNAL_KEY, "copy"), INTERNAL_KEY
        )
        return rows.withColumns(
            {column: F.col("copy")[column] for column in INTERNAL_KEY}
        ).drop("copy", "id_sta14")

    header_updates = get_rekeyed_source_rows("doc_header").select(
        *INTERNAL_KEY, *HEADER_CONTENT_COLUMNS
    )
    headers = picked_by(destination["doc_header"], copy_keys, INTERNAL_KEY).drop(
        *HEADER_CONTENT_COLUMNS
    )
    headers = transaction.revise(
        "doc_header", headers.join(header_updates, INTERNAL_KEY)
    ).rows

    def replace_details(dataset: str) -> DataFrame:
        rows = _build_replacement_details(
            dataset, get_rekeyed_source_rows(dataset), headers, destination, scratch
        )
        return transaction.revise(dataset, rows, copy_keys).rows

    added_rows = parallel_map(spark, replace_details, REPLACED_DETAIL_DATASETS)
    _recompute_affected_stock(transaction, copy_keys, added_rows, scratch)
    return _summarize_edits(edits, destination, headers, added_rows["doc_line"])


def _find_edited_notes(
    source: Company, destination: Company, settings: SyncSettings, scratch: Scratch
) -> DataFrame:
    """Find order-book notes that differ from their only copy; return their keys, the ``copy`` key and ``applied``."""
    mismatches = reconcile_companies(source, destination, settings, scratch).filter(
        "NOT in_step"
    )
    pairs = detection.match_headers(source, destination, settings).join(
        mismatches, DOCUMENT_KEY, "left_semi"
    )
    links = detection.filter_order_book_links(source["delivery_link"], settings)
    pairs = scratch.keep(
        having(pairs.select(*DOCUMENT_KEY, "original.*", "copy"), links, INTERNAL_KEY),
        "pairs",
    )
    invalid_lines = validation.find_invalid_lines(
        detection.get_document_lines(source, pairs), destination
    )
    flagged_pairs = flag_key_exists(pairs, invalid_lines, INTERNAL_KEY, "refused")
    return scratch.keep(
        flagged_pairs.withColumn("applied", ~F.col("refused")).drop("refused"), "edits"
    )


def _build_replacement_details(
    dataset: str,
    rows: DataFrame,
    headers: DataFrame,
    destination: Company,
    scratch: Scratch,
) -> DataFrame:
    """Build the detail rows that an import would insert for `rows`, with destination ids."""
    spec = transfer.DETAIL_SPECS[dataset]
    if spec.needs_masters:
        rows = validation.flag_known_masters(rows, destination).filter(
            "known_article AND known_warehouse"
        )
    if spec.once:
        rows = rows.distinct()
    if dataset == "doc_line":
        rows = transfer.with_article_ids(rows.drop("id_sta11"), destination)
        rows = rows.join(headers.select(*INTERNAL_KEY, "id_sta14"), INTERNAL_KEY)
    if id_column := ID_COLUMNS.get(dataset):
        rows = allocation.assign_sequential_ids(
            rows, destination[dataset], id_column, scratch, [id_column]
        )
    return rows.select(*get_columns(dataset))


def _recompute_affected_stock(
    transaction: Transaction,
    copy_keys: DataFrame,
    added_rows: dict[str, DataFrame],
    scratch: Scratch,
) -> None:
    """Recompute stock for the articles on removed and added lines. A balance with no movements left is set to 0."""
    before = transaction.before
    movement_datasets = ("doc_line", "lot_line")

    def get_removed_rows(dataset: str) -> DataFrame:
        return scratch.keep(
            picked_by(before[dataset], copy_keys, INTERNAL_KEY), dataset
        )

    removed_rows = parallel_map(scratch.spark, get_removed_rows, movement_datasets)
    updated_movements = [
        before[name]
        .join(copy_keys, INTERNAL_KEY, "left_anti")
        .unionByName(added_rows[name])
        for name in movement_datasets
    ]
    articles = (
        removed_rows["doc_line"]
        .unionByName(added_rows["doc_line"])
        .select("cod_articu")
    )
    removed_balances = {
        balances.STOCK: balances.compute_stock_balances(removed_rows["doc_line"]),
        balances.LOT_STOCK: balances.compute_lot_balances(
            removed_rows["lot_line"],
            balances.compute_line_directions(removed_rows["doc_line"]),
        ),
    }

    def update_stock_table(table: balances.StockTable) -> None:
        affected_articles = articles.union(removed_balances[table].select("cod_articu"))
        recomputed = scratch.keep(
            balances.compute_article_balances(
                affected_articles, table, *updated_movements, scratch
            ),
            "balances",
        )
        zeroed = lacking(removed_balances[table], recomputed, table.keys).withColumn(
            "saldo", F.lit(0)
        )
        corrected = union_all([having(recomputed, articles, ["cod_articu"]), zeroed])
        transaction.update(
            table.dataset, balances.to_stock_values(corrected, table), table.column
        )

    parallel_map(scratch.spark, update_stock_table, removed_balances)


def _summarize_edits(
    edits: DataFrame, before: Company, new_headers: DataFrame, new_lines: DataFrame
) -> DataFrame:
    copies = edits.select(*DOCUMENT_KEY, "applied", "copy.*")
    skipped_keys = copies.filter("NOT applied").select(*INTERNAL_KEY)
    headers = picked_by(before["doc_header"], skipped_keys, INTERNAL_KEY).unionByName(
        new_headers
    )
    old_lines = picked_by(
        before["doc_line"], copies.select(*INTERNAL_KEY, "applied"), INTERNAL_KEY
    )
    line_deltas = [
        old_lines.select(
            *INTERNAL_KEY,
            ~F.col("applied"),
            F.when(F.col("applied"), -signed_quantity()),
        ),
        new_lines.select(*INTERNAL_KEY, F.lit(True), signed_quantity()),
    ]
    line_totals = (
        union_all([rows.toDF(*INTERNAL_KEY, "stays", "delta") for rows in line_deltas])
        .groupBy(*INTERNAL_KEY)
        .agg(F.count_if("stays").alias("n_lines"), total("delta").alias("stock_delta"))
    )
    return (
        copies.join(
            headers.select(*INTERNAL_KEY, "importe_to", "fecha_anu"), INTERNAL_KEY
        )
        .join(line_totals, INTERNAL_KEY, "left")
        .withColumns({name: coalesce_zero(name) for name in ("n_lines", "stock_delta")})
        .select(*copies.columns, "importe_to", "fecha_anu", "n_lines", "stock_delta")
    )
