"""Refresh a store with destination-side changes, so validation, numbering and balances use current data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from company_sync.concurrency import parallel_map
from company_sync.functions.quantities import coalesce_zero
from company_sync.keys import (
    DOCUMENT_KEY,
    DOCUMENT_NUMBER,
    INTERNAL_KEY,
    ORDER_KEY,
    ORDER_LINE_KEY,
    ORDER_TEXT_KEY,
    SERIAL_KEY,
)
from company_sync.operators import balances
from company_sync.operators.joins import having, lacking, picked_by
from company_sync.operators.transfer import DETAIL_SPECS
from company_sync.sources.company import Company
from company_sync.sources.extracts import DESTINATION_CODE, Extracts
from company_sync.sources.schemas import ERP_SCHEMAS, ID_COLUMNS, MASTER_DATASETS
from company_sync.sources.scratch import Scratch
from company_sync.sources.store import Snapshot, Store, StoreTransaction

MAX_REPORTED_COLLISIONS = 5
# Key columns needed to find an imported header in an extract and to join its related rows.
HEADER_KEYS = [*INTERNAL_KEY, *DOCUMENT_KEY, "id_sta14"]


class NumberCollision(ValueError):
    """Raised when a document created in the destination has the same number or id as an imported note."""


def refresh_destination(store: Store, folder: str) -> int:
    """Rebase the store onto a newer destination extract; return the number of imported headers missing from it.

    The extract is not copied: the folder becomes the store's base, including all inserts, updates and deletes,
    and must not change until the next refresh. Imports not yet in the extract remain published on top of it,
    with their details, orders, lots, serials and stock changes. The log, notices and trace are preserved.
    Repairs that are not in the extract are lost and can be rerun.

    Raises:
        NumberCollision: If a number or id conflicts with an imported note. The store is left unchanged.
    """
    spark = store.spark
    extract = Extracts(spark, folder).company(DESTINATION_CODE)
    # Opening a dataset validates it.
    parallel_map(spark, lambda dataset: extract[dataset], ERP_SCHEMAS)
    with Scratch(spark) as scratch, store.transaction() as transaction:
        before = transaction.before
        imports = scratch.keep(_get_imported_headers(before), "imports")
        outstanding = _anti_join_history(imports, extract["doc_header"], DOCUMENT_KEY)
        outstanding, n_outstanding = scratch.keep_measured(
            outstanding, "outstanding", F.count("*")
        )
        _raise_on_collisions(imports, outstanding, extract["doc_header"])

        transaction.rebase(folder)
        _carry_over_ledger(transaction, extract)
        if n_outstanding:
            unextracted_rows = _get_unextracted_import_rows(
                outstanding, before, extract
            )
            write_results = parallel_map(
                spark,
                lambda dataset: transaction.append(dataset, unextracted_rows[dataset]),
                unextracted_rows,
            )
            merged = transaction.so_far()
            appended_lines = write_results["doc_line"].rows
            for table in balances.STOCK_TABLES.values():
                recomputed = balances.compute_article_balances(
                    appended_lines,
                    table,
                    merged["doc_line"],
                    merged["lot_line"],
                    scratch,
                )
                transaction.update(
                    table.dataset,
                    balances.to_stock_values(recomputed, table),
                    table.column,
                )
    return n_outstanding


def refresh_masters(store: Store, current: Company) -> list[str]:
    """Refresh only the destination's master data. Overwrites just the changed datasets and returns their names."""

    def compute_checksum(rows: DataFrame) -> object:
        return rows.agg(
            F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)"))
        ).first()[0]

    with store.transaction() as transaction:

        def replace_if_changed(dataset: str) -> bool:
            if changed := compute_checksum(current[dataset]) != compute_checksum(
                transaction.before[dataset]
            ):
                transaction.replace(dataset, current[dataset])
            return changed

        return [
            dataset
            for dataset, changed in parallel_map(
                store.spark, replace_if_changed, MASTER_DATASETS
            ).items()
            if changed
        ]


def _get_imported_headers(before: Snapshot) -> DataFrame:
    """Return the `HEADER_KEYS` of published headers, excluding revisions of the base company's headers."""
    published = before.published("doc_header").select(*HEADER_KEYS)
    return (
        _anti_join_history(published, before.base["doc_header"], INTERNAL_KEY)
        if before.base
        else published
    )


def _raise_on_collisions(
    imports: DataFrame, outstanding: DataFrame, extract_headers: DataFrame
) -> None:
    def find_collisions(imported_headers: DataFrame, join_keys: list[str]) -> DataFrame:
        matches = picked_by(
            extract_headers,
            imported_headers.select(
                *join_keys, F.struct(*DOCUMENT_KEY).alias("imported")
            ),
            join_keys,
        )
        return matches.filter(F.struct(*DOCUMENT_KEY) != F.col("imported")).select(
            *INTERNAL_KEY, "imported.n_comp"
        )

    collisions = (
        find_collisions(imports, INTERNAL_KEY)
        .union(find_collisions(outstanding, ["id_sta14"]))
        .distinct()
    )
    if sample := collisions.orderBy(*collisions.columns).take(MAX_REPORTED_COLLISIONS):
        messages = (
            f"{doc_type} {number} has the number or id of the imported note {note}"
            for doc_type, number, note in sample
        )
        raise NumberCollision("the destination's own header " + "; ".join(messages))


def _get_unextracted_import_rows(
    headers: DataFrame, before: Snapshot, extract: Company
) -> dict[str, DataFrame]:
    """Return, per dataset, the published rows that belong to `headers` and are missing from the extract."""

    def get_published_rows(
        dataset: str, parents: DataFrame, parent_keys: list[str]
    ) -> DataFrame:
        return having(before.published(dataset, all_columns=True), parents, parent_keys)

    def get_missing_rows(
        dataset: str, parents: DataFrame, parent_keys: list[str], row_keys: list[str]
    ) -> DataFrame:
        return _anti_join_history(
            get_published_rows(dataset, parents, parent_keys),
            extract[dataset],
            row_keys,
        )

    serial_lines = having(before["serial_line"], headers, INTERNAL_KEY)
    order_links = having(before["order_doc_link"], headers, DOCUMENT_NUMBER)
    text_parents = order_links.selectExpr(
        "talon_ped AS talonario", "nro_pedido AS n_comp"
    )
    return {
        "doc_header": get_published_rows("doc_header", headers, INTERNAL_KEY),
        **{
            dataset: _reassign_conflicting_ids(
                dataset, get_published_rows(dataset, headers, INTERNAL_KEY), extract
            )
            for dataset in DETAIL_SPECS
        },
        "lot": get_missing_rows("lot", headers, ["id_sta14"], ["n_partida"]),
        "serial": get_missing_rows("serial", serial_lines, SERIAL_KEY, SERIAL_KEY),
        "order_doc_link": get_missing_rows(
            "order_doc_link", headers, DOCUMENT_NUMBER, [*DOCUMENT_NUMBER, *ORDER_KEY]
        ),
        "order_header": get_missing_rows(
            "order_header", order_links, ORDER_KEY, ORDER_KEY
        ),
        "order_line": get_missing_rows(
            "order_line", order_links, ORDER_KEY, ORDER_LINE_KEY
        ),
        "order_text": get_missing_rows(
            "order_text", text_parents, text_parents.columns, ORDER_TEXT_KEY
        ),
    }


def _reassign_conflicting_ids(
    dataset: str, rows: DataFrame, extract: Company
) -> DataFrame:
    """Shift overlapping movement ids past the extract's maximum, in order. Safe because nothing references them."""
    if (id_column := ID_COLUMNS.get(dataset)) is None:
        return rows
    overlap = (
        extract[dataset].agg(F.max(id_column)).scalar()
        - rows.agg(F.min(id_column)).scalar()
        + 1
    )
    return rows.withColumn(
        id_column, F.col(id_column) + F.greatest(coalesce_zero(overlap), F.lit(0))
    )


def _carry_over_ledger(transaction: StoreTransaction, extract: Company) -> None:
    """Preserve the ledger entries written by runs, without restoring entries that a reset has cleared."""
    before = transaction.before
    dataset = "error_ledger"
    published_entries = before.published(dataset)
    if dataset not in before.manifest.replaced:
        transaction.append(dataset, published_entries.exceptAll(extract[dataset]))
    else:
        new_entries = (
            extract[dataset].exceptAll(before.base[dataset])
            if before.base
            else extract[dataset]
        )
        transaction.replace(
            dataset, published_entries.union(new_entries.exceptAll(published_entries))
        )


def _anti_join_history(
    small_df: DataFrame, history: DataFrame, keys: list[str]
) -> DataFrame:
    """Anti-join `small_df` against `history`, pre-filtering the history by key so it is scanned but not shuffled."""
    return lacking(small_df, having(history, small_df, keys), keys)
