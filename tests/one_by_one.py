"""Plain-Python reference implementation of a sync run.

Headers are imported sequentially, so each import sees the changes made by earlier ones. The code favours
clarity over speed and shares no logic with the library, whose set-based run must produce the same result.
"""

from collections import defaultdict

DOCUMENT_KEY = ("talonario", "n_comp", "t_comp")
NUMBER_KEY = ("n_comp", "t_comp")
INTERNAL_KEY = ("tcomp_in_s", "ncomp_in_s")
ORDER_KEY = ("talon_ped", "nro_pedido")
SERIAL_KEY = ("n_partida", "n_serie", "cod_articu")


def find(rows, **filters):
    """Return the rows with the given column values. As in SQL, null never matches."""
    return [
        row
        for row in rows
        if all(
            value is not None and row[name] == value for name, value in filters.items()
        )
    ]


def find_matching_rows(rows, row, key_columns):
    return find(rows, **{name: row[name] for name in key_columns})


def distinct(rows):
    return list({tuple(row.items()): row for row in rows}.values())


class ReferenceSync:
    def __init__(self, companies):
        self.b = companies.trimmed("B")
        self.a = companies.trimmed("A")

    def run(self, settings):
        """Sync into the destination `self.a` in place; return each pending document's lowest order book and status."""
        destination, source = self.a, self.b
        books_by_document = defaultdict(list)
        for header in find(source["doc_header"], t_comp="REM"):
            key = tuple(header[name] for name in DOCUMENT_KEY)
            if None not in key and all(
                match["talonario"] is None
                for match in find_matching_rows(
                    destination["doc_header"], header, NUMBER_KEY
                )
            ):
                for link in find_matching_rows(
                    source["delivery_link"], header, INTERNAL_KEY
                ):
                    if link["talon_ped"] in settings.order_books:
                        books_by_document[key].append(link["talon_ped"])

        outcomes = {}
        valid_headers = []
        known_errors = list(destination["error_ledger"])
        for key, linked_books in books_by_document.items():
            document = dict(zip(DOCUMENT_KEY, key))
            headers = find(source["doc_header"], **document)
            if all(map(self.passes, headers)):
                valid_headers += headers
                outcomes[key] = (min(linked_books), "valid")
            elif find_matching_rows(known_errors, document, NUMBER_KEY):
                outcomes[key] = (min(linked_books), "rejected_known")
            else:
                destination["error_ledger"].append(
                    document | {"fecha": settings.run_time}
                )
                outcomes[key] = (min(linked_books), "rejected_new")

        self.orders_done, self.numbers_done = set(), set()
        for header in sorted(
            valid_headers, key=lambda row: (row["tcomp_in_s"], row["ncomp_in_s"])
        ):
            new_header = self.copy_header(header)
            self.copy_details(header, new_header)
            self.copy_orders(new_header)
            self.recount(
                {
                    line["cod_articu"]
                    for line in find_matching_rows(
                        source["doc_line"], header, INTERNAL_KEY
                    )
                }
            )
        return outcomes

    def known(self, movement):
        warehouses = find(self.a["warehouse"], cod_sucurs=movement["cod_deposi"])
        return warehouses and find_matching_rows(
            self.a["article"], movement, ["cod_articu"]
        )

    def namesakes(self, header):
        """Return the matching destination customer codes for each name of the header's customer."""
        source_customers = find(self.b["customer"], cod_client=header["cod_pro_cl"])
        return [
            [
                row["cod_client"]
                for row in find_matching_rows(
                    self.a["customer"], customer, ["razon_soci"]
                )
            ]
            for customer in source_customers
        ]

    def addresses(self, header, customer_code):
        """Return the customer's matching destination address rows for each address code of the header."""
        codes = [
            row["cod_direccion_entrega"]
            for row in find_matching_rows(
                self.b["address"], header, ["id_direccion_entrega"]
            )
        ]
        customer_addresses = find(self.a["address"], cod_cliente=customer_code)
        return [
            find(customer_addresses, cod_direccion_entrega=code or "")
            for code in codes or [""]
        ]

    def passes(self, header):
        codes_per_name = self.namesakes(header)
        has_addresses = all(
            all(self.addresses(header, code))
            for codes in codes_per_name
            for code in codes
        )
        return (
            codes_per_name
            and all(codes_per_name)
            and has_addresses
            and all(
                map(
                    self.known,
                    find_matching_rows(self.b["doc_line"], header, INTERNAL_KEY),
                )
            )
        )

    def insert(self, dataset, rows, key_columns, id_column=None):
        existing_rows = self.a[dataset]
        for row in [
            row
            for row in rows
            if not find_matching_rows(existing_rows, row, key_columns)
        ]:
            if id_column:
                row = row | {
                    id_column: max(
                        (other[id_column] or 0 for other in existing_rows), default=0
                    )
                    + 1
                }
            existing_rows.append(row)

    def copy_header(self, header):
        siblings = find_matching_rows(self.b["doc_header"], header, DOCUMENT_KEY)
        customer_code = min(
            code
            for sibling in siblings
            for codes in self.namesakes(sibling)
            for code in codes
        )
        address_rows = [
            row
            for sibling in siblings
            for matches in self.addresses(sibling, customer_code)
            for row in matches
        ]
        used_numbers = [
            row["ncomp_in_s"]
            for row in find_matching_rows(self.a["doc_header"], header, ["tcomp_in_s"])
        ]
        overrides = {
            "ncomp_in_s": f"{max((int(n) for n in used_numbers if n.isdigit() and len(n) <= 8), default=0) + 1:08d}",
            "cod_pro_cl": customer_code,
            "id_direccion_entrega": min(
                {row["id_direccion_entrega"] for row in address_rows} - {None},
                default=None,
            ),
        }
        self.insert("doc_header", [header | overrides], INTERNAL_KEY, "id_sta14")
        return self.a["doc_header"][-1]

    def copy_details(self, header, new_header):
        destination, source = self.a, self.b

        def get_rekeyed_details(dataset):
            return [
                row | {"ncomp_in_s": new_header["ncomp_in_s"]}
                for row in find_matching_rows(source[dataset], header, INTERNAL_KEY)
            ]

        def remap_foreign_keys(line):
            article_ids = {
                row["id_sta11"]
                for row in find_matching_rows(
                    destination["article"], line, ["cod_articu"]
                )
            } - {None}
            return line | {
                "id_sta14": new_header["id_sta14"],
                "id_sta11": min(article_ids, default=None),
            }

        self.insert(
            "doc_attachment", get_rekeyed_details("doc_attachment"), INTERNAL_KEY
        )
        self.insert(
            "doc_line",
            list(map(remap_foreign_keys, get_rekeyed_details("doc_line"))),
            INTERNAL_KEY,
            "id_sta20",
        )
        self.insert(
            "lot_line",
            list(filter(self.known, get_rekeyed_details("lot_line"))),
            INTERNAL_KEY,
            "id_sta09",
        )
        self.insert(
            "delivery_link",
            get_rekeyed_details("delivery_link"),
            [*INTERNAL_KEY, *ORDER_KEY, "n_rengl_s", "n_reng_ped"],
        )
        lot_overrides = {
            "id_sta14": new_header["id_sta14"],
            "id_cpa01": None,
            "id_sta13": None,
        }
        for movement in get_rekeyed_details("lot_line"):
            if find(destination["warehouse"], cod_sucurs=movement["cod_deposi"]):
                lots = distinct(
                    lot | lot_overrides
                    for lot in find_matching_rows(
                        source["lot"], movement, ["n_partida"]
                    )
                )
                self.insert("lot", lots, ["n_partida"])
        serial_lines = distinct(filter(self.known, get_rekeyed_details("serial_line")))
        self.insert(
            "serial_line", serial_lines, [*INTERNAL_KEY, "n_rengl_s", "n_serie"]
        )
        for movement in serial_lines:
            self.insert(
                "serial",
                distinct(find_matching_rows(source["serial"], movement, SERIAL_KEY)),
                SERIAL_KEY,
            )

    def copy_orders(self, new_header):
        """Copy linked orders, processing each document number and order once so null-key rows aren't reinserted."""
        source = self.b
        customer_override = {"cod_client": new_header["cod_pro_cl"]}
        if new_header["n_comp"] in self.numbers_done:
            return
        self.numbers_done.add(new_header["n_comp"])
        links = find_matching_rows(source["order_doc_link"], new_header, NUMBER_KEY)
        self.insert(
            "order_doc_link",
            [link | customer_override for link in links],
            [*NUMBER_KEY, *ORDER_KEY],
        )
        for book, number in {
            (link["talon_ped"], link["nro_pedido"]) for link in links
        } - self.orders_done:
            self.orders_done.add((book, number))
            order_key = {"talon_ped": book, "nro_pedido": number}
            self.insert(
                "order_header",
                [
                    row | customer_override
                    for row in find(source["order_header"], **order_key)
                ],
                ORDER_KEY,
            )
            self.insert(
                "order_line",
                find(source["order_line"], **order_key),
                [*ORDER_KEY, "n_renglon"],
            )
            self.insert(
                "order_text",
                find(source["order_text"], talonario=book, n_comp=number),
                [*DOCUMENT_KEY, "n_renglon"],
            )

    def recount(self, article_codes):
        destination = self.a

        def update_balance(row, column, pairs):
            signs_and_quantities = [
                (1 if line["tipo_mov"] == "E" else -1, movement["cantidad"])
                for movement, line in pairs
            ]
            if signed_quantities := [
                sign * quantity
                for sign, quantity in signs_and_quantities
                if quantity is not None
            ]:
                row[column] = sum(signed_quantities)

        for row in destination["stock"]:
            if row["cod_articu"] in article_codes:
                lines = find_matching_rows(
                    destination["doc_line"], row, ["cod_articu", "cod_deposi"]
                )
                update_balance(row, "cant_stock", zip(lines, lines))
        for row in destination["lot_stock"]:
            if row["cod_articu"] in article_codes:
                movements = find_matching_rows(
                    destination["lot_line"],
                    row,
                    ["cod_articu", "cod_deposi", "n_partida"],
                )
                pairs = [
                    (m, line)
                    for m in movements
                    for line in find_matching_rows(
                        destination["doc_line"], m, [*INTERNAL_KEY, "n_rengl_s"]
                    )
                ]
                update_balance(row, "cantidad", pairs)
