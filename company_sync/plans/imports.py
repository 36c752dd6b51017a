"""Second stage of a run: build the rows to insert for valid documents and compute the resulting stock."""

from __future__ import annotations

from pyspark.sql import DataFrame

from company_sync.concurrency import shared_property
from company_sync.keys import DOCUMENT_KEY, LINE_KEY, STOCK_KEY
from company_sync.operators import allocation, balances, parties, transfer
from company_sync.operators.joins import hint_shuffle_if_large
from company_sync.plans.screening import Screening

INSERTED_DATASETS = (
    "doc_header",
    "doc_attachment",
    "doc_line",
    "lot",
    "lot_line",
    "serial",
    "serial_line",
    "order_header",
    "order_line",
    "order_text",
    "delivery_link",
    "order_doc_link",
)

# Line columns needed to compute stock balances.
MOVEMENT_COLUMNS = [*LINE_KEY, *STOCK_KEY, "tipo_mov", "cantidad", "fecha_mov"]


class ImportPlan(Screening):
    """All changes required to import the valid documents, computed without modifying the destination.

    The result is equivalent to importing the documents one at a time in import order, but the number
    of Spark jobs is independent of the document count.
    """

    @shared_property
    def run_no(self) -> int:
        """This run's sequence number in the destination's run trace, starting at 1."""
        return (
            self.destination["run_trace"]
            .selectExpr("coalesce(max(run_no), 0) + 1")
            .first()[0]
        )

    @shared_property
    def key_map(self) -> DataFrame:
        """The new internal number and id of each imported header."""
        return allocation.key_map(
            self.valid_headers, self.destination["doc_header"], self.scratch
        )

    @shared_property
    def imports(self) -> DataFrame:
        """The key map joined with each header's resolved destination customer and address."""
        key_map, resolved_parties = self._together(
            lambda: self.key_map, self._resolve_parties
        )
        return self.scratch.keep(
            key_map.join(hint_shuffle_if_large(resolved_parties), DOCUMENT_KEY),
            "imports",
        )

    @shared_property
    def movements(self) -> DataFrame:
        """The lines to insert, projected to their keys and the columns needed to compute stock."""
        return self._offered_lines.filter("accepted")

    def allocate_numbers(self) -> DataFrame:
        """Compute `key_map` eagerly, raising if the number range is exhausted."""
        return self.key_map

    def offered(self, dataset: str) -> DataFrame:
        """Return the imported headers' candidate rows from a detail dataset, with an ``accepted`` flag."""
        return transfer.build_candidate_details(
            dataset, self.source, self.destination, self.key_map
        )

    def inserts(self, dataset: str) -> DataFrame:
        """Return the rows to insert into one of `INSERTED_DATASETS`."""
        source = self.source
        destination = self.destination
        match dataset:
            case "doc_header":
                return transfer.build_new_headers(source, self.imports)
            case "doc_line":
                return transfer.build_new_lines(source, self._line_map)
            case "doc_attachment" | "delivery_link":
                return transfer.filter_accepted_details(dataset, self.offered(dataset))
            case "lot":
                return transfer.build_new_lots(
                    source, destination, self._offered_lot_lines
                )
            case "lot_line":
                return allocation.assign_sequential_ids(
                    self._lot_lines, destination["lot_line"], "id_sta09", self.scratch
                )
            case "serial":
                return transfer.build_new_serials(
                    source, destination, self._offered_serial_lines
                )
            case "serial_line":
                return transfer.filter_accepted_details(
                    dataset, self._offered_serial_lines
                )
            case "order_header":
                orders, imports = self._together(
                    lambda: self._orders, lambda: self.imports
                )
                return transfer.build_new_orders(source, destination, orders, imports)
            case "order_line":
                return transfer.build_new_order_lines(source, destination, self._orders)
            case "order_text":
                return transfer.build_new_order_texts(source, destination, self._orders)
            case "order_doc_link":
                return transfer.build_new_order_links(source, destination, self.imports)
        raise ValueError(f"an import inserts nothing into {dataset}")

    def balances(self, table: balances.StockTable) -> DataFrame:
        """Compute post-import balances from the full history of every article on an imported note.

        Aggregating the full history instead of applying deltas also repairs any drift in these articles.
        """
        lot_lines = self.destination["lot_line"]
        if table == balances.LOT_STOCK:
            lot_lines = lot_lines.unionByName(
                self._together(lambda: self._lot_lines, lambda: self._all_lines)[0]
            )
        return balances.compute_article_balances(
            self._offered_lines, table, self._all_lines, lot_lines, self.scratch
        )

    def imported_balances(self, table: balances.StockTable) -> DataFrame:
        """Compute balances from the inserted movements only."""
        if table == balances.STOCK:
            return balances.compute_stock_balances(self.movements)
        lines, lot_lines = self._together(
            lambda: self.movements, lambda: self._lot_lines
        )
        return balances.compute_lot_balances(
            lot_lines, balances.compute_line_directions(lines)
        )

    def _resolve_parties(self) -> DataFrame:
        resolved_parties = parties.resolve_addresses(
            self.customers, self.deliveries, self.destination
        )
        return self.scratch.keep(resolved_parties, "resolved_parties")

    @shared_property
    def _offered_lines(self) -> DataFrame:
        columns = [
            "id_sta20 AS source_id_sta20",
            "id_sta14",
            *MOVEMENT_COLUMNS,
            "accepted",
        ]
        return self.scratch.keep(self.offered("doc_line").selectExpr(*columns), "lines")

    @shared_property
    def _all_lines(self) -> DataFrame:
        return (
            self.destination["doc_line"]
            .select(*MOVEMENT_COLUMNS)
            .unionByName(self.movements.select(*MOVEMENT_COLUMNS))
        )

    @shared_property
    def _line_map(self) -> DataFrame:
        """New line ids, assigned in entry order because that is the tiebreaker for same-day movements."""
        sort_columns = ["id_sta14", "source_id_sta20"]
        line_keys = transfer.with_article_ids(self.movements, self.destination).select(
            *sort_columns, "ncomp_in_s", "id_sta11"
        )
        return allocation.assign_sequential_ids(
            line_keys,
            self.destination["doc_line"],
            "id_sta20",
            self.scratch,
            sort_columns,
        )

    @shared_property
    def _offered_lot_lines(self) -> DataFrame:
        return self.scratch.keep(self.offered("lot_line"), "lot_lines")

    @shared_property
    def _lot_lines(self) -> DataFrame:
        return transfer.filter_accepted_details("lot_line", self._offered_lot_lines)

    @shared_property
    def _offered_serial_lines(self) -> DataFrame:
        return self.scratch.keep(self.offered("serial_line"), "serial_lines")

    @shared_property
    def _orders(self) -> DataFrame:
        return self.scratch.keep(
            transfer.get_referenced_orders(self.source, self.key_map), "orders"
        )
