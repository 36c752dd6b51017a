"""Small query test cases with hand-written expected rows, covering nulls, duplicates and ties. All data is synthetic."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from company_sync.queries.catalogue import QUERIES
from tests.support import Companies, to_multiset, internal_key

EXAMPLES = {}
JANUARY, MARCH, MAY = (datetime(2024, month, 1) for month in (1, 3, 5))


def example(build):
    """Register a function that returns the input data and expected rows for the query of the same name."""
    EXAMPLES[build.__name__] = build
    return build


def masters():
    return Companies().with_masters()


def add_header(companies, company, number, **values):
    defaults = {
        "id_sta14": number,
        "talonario": 1,
        "n_comp": f"R{number}",
        "t_comp": "REM",
        **internal_key(number),
    }
    return companies.add(company, "doc_header", **(defaults | values))


def add_movement(companies, company, dataset, number, **values):
    defaults = {
        "n_rengl_s": 1,
        "cod_articu": "NUT",
        "cod_deposi": "01",
        **internal_key(number),
    }
    if dataset == "doc_line":
        defaults |= {
            "id_sta20": 1000 + len(companies.rows[company, dataset]),
            "tipo_mov": "S",
        }
    return companies.add(company, dataset, **(defaults | values))


def notes_with_validation_errors():
    """Build four delivery notes, of which only R4 is valid.

    R1 has unknown articles, an unknown warehouse and an address missing for two customers with the same name.
    R2 has an unknown article and an unmatched customer name. R3 has no source customer.
    """
    companies = masters().note(
        1, article="b", cod_pro_cl="B2", fecha_mov=MARCH, importe_to=5
    )
    add_movement(companies, "B", "doc_line", 1, cod_articu=None, cod_deposi="99")
    add_movement(companies, "B", "doc_line", 1, cod_articu="Z", cod_deposi="99")
    for company, code, name in [
        ("B", "B2", "Dos"),
        ("A", "A3", "Dos"),
        ("A", "A2", "Dos"),
        ("B", "B3", "Tres"),
    ] * 2:
        companies.add(company, "customer", cod_client=code, razon_soci=name)
    return (
        companies.note(2, article="Z", cod_pro_cl="B3", fecha_mov=JANUARY)
        .note(3, cod_pro_cl=None)
        .note(4)
    )


@example
def company_reconciliation():
    companies = (
        Companies()
        .note(1, quantity=None, importe_to=0)
        .note(2, importe_to=7, fecha_anu=MAY)
    )
    companies.note(3, talonario=None)
    add_movement(add_header(companies, "A", 11, n_comp="R1"), "A", "doc_line", 11)
    add_header(
        add_header(companies, "A", 12, n_comp="R2"),
        "A",
        13,
        n_comp="R3",
        talonario=None,
    )
    for _ in range(3):
        add_movement(companies, "A", "doc_line", 12, cantidad=2)
    return companies, [
        (1, "R1", "REM", 0, 0, 0, False, True),
        (1, "R2", "REM", 0, 2, 7, True, False),
    ]


@example
def hidden_documents():
    companies = Companies().note(1).link(1).note(2).note(3).note(4, talonario=None)
    for number, (n_comp, book) in enumerate(
        [("R1", 5), ("R1", 3), ("R1", None), ("R2", 1), ("R2", 2), ("R3", None)]
    ):
        add_header(companies, "A", number, n_comp=n_comp, talonario=book)
    return add_header(companies, "A", 9, n_comp="R4"), [
        ("RE", "00000001", 1, "R1", "REM", 3, 2)
    ]


@example
def duplicate_document_numbers():
    companies = add_header(Companies(), "B", 1, n_comp="Z")
    rows = [
        ("X", 1, "C1"),
        ("X ", 1, None),
        ("Y", None, "C1"),
        ("Y", None, "C2"),
        ("Z", 1, None),
    ]
    for number, (n_comp, book, party) in enumerate(rows + [(None, 1, None)] * 2):
        add_header(
            companies, "A", number, n_comp=n_comp, talonario=book, cod_pro_cl=party
        )
    return companies, [
        ("A", "REM", "X", 2, 1, 1, True),
        ("A", "REM", "Y", 2, 0, 2, False),
    ]


@example
def orphan_rows():
    companies = add_movement(Companies().note(1).link(2).link(2), "A", "doc_line", 1)
    add_movement(companies, "B", "lot_line", 1, ncomp_in_s=None)
    return companies, [
        ("A", "doc_line", "RE", "00000001", 1),
        ("B", "delivery_link", "RE", "00000002", 2),
        ("B", "lot_line", "RE", None, 1),
    ]


@example
def incomplete_imports():
    companies = add_movement(masters().note(7), "A", "doc_line", 1)
    for article in ("NUT", None, None):
        add_movement(companies, "B", "lot_line", 7, cod_articu=article)
        add_movement(companies, "B", "serial_line", 7, cod_articu=article, n_serie="S1")
    counts = [("doc_line", 1, 0), ("lot_line", 3, 1), ("serial_line", 2, 1)]
    return companies, [("RE", "00000007", "00000001", *row) for row in counts]


@example
def number_gaps():
    companies = add_header(Companies(), "B", 6)
    for index, number in enumerate(
        ["00000003", "3", "00000004", "7", "00025000", "x5", "000000005"]
    ):
        add_header(companies, "A", index, ncomp_in_s=number)
    return companies, [("A", "RE", 5, 6, 2), ("A", "RE", 8, 24_999, 24_992)]


@example
def trace_quantity_mismatches():
    companies = Companies().note(1, quantity=2).note(2, quantity=None)
    for number, line, quantity in [
        (1, 1, 1),
        (1, 1, 1),
        (1, None, 9),
        (2, 1, None),
        (3, 1, None),
    ]:
        add_movement(
            companies, "B", "lot_line", number, n_rengl_s=line, cantidad=quantity
        )
    for serial in ("S1", "S1", None):
        add_movement(companies, "B", "serial_line", 1, n_serie=serial)
    return companies, [
        ("B", "serial_line", "RE", "00000001", 1, 1, 2),
        ("B", "lot_line", "RE", "00000003", 1, 0, None),
    ]


@example
def document_errors():
    return notes_with_validation_errors(), [
        (1, "R1", "REM", 1, "article", ", Z, b", None),
        (1, "R1", "REM", 2, "warehouse", "99", None),
        (1, "R1", "REM", 3, "address", "MAIN", "A2"),
        (1, "R1", "REM", 4, "address", "MAIN", "A3"),
        (1, "R2", "REM", 1, "article", "Z", None),
        (1, "R2", "REM", 2, "customer", "Tres", None),
        (1, "R3", "REM", 1, "customer_not_in_source", "", None),
    ]


@example
def error_digest():
    bodies = {
        "R1": "Hay errores en el remito R1<br>"
        "Los artículos , Z, b del remito NO existen en la empresa A<br>"
        "El deposito 99 del remito NO existen en la empresa A<br>"
        "La dirección con codigo MAIN del cliente A2 del remito NO existen en la empresa A<br>"
        "La dirección con codigo MAIN del cliente A3 del remito NO existen en la empresa A<br><br><br>Saludos",
        "R2": "Hay errores en el remito R2<br>"
        "Los artículos Z del remito NO existen en la empresa A<br>"
        "El cliente Tres del remito NO existen en la empresa A<br><br><br>Saludos",
    }
    recipients = "stock@example.invalid", "ventas@example.invalid"
    rows = [
        (1, note, "REM", recipient, "Error al sincronizar remito", bodies[note])
        for note in bodies
        for recipient in recipients
    ]
    return (
        notes_with_validation_errors().add(
            "A", "error_ledger", n_comp="R3", t_comp="REM"
        ),
        rows,
    )


@example
def missing_master_worklist():
    # Two distinct (customer, address code) pairs concatenate to the same item, "A/B/C".
    companies = notes_with_validation_errors()
    for number, customer, code in [(5, "A/B", "C"), (6, "A", "B/C")]:
        companies.note(number, cod_pro_cl=customer, id_direccion_entrega=number)
        companies.add(
            "B", "address", id_direccion_entrega=number, cod_direccion_entrega=code
        )
        for company in "AB":
            companies.add(company, "customer", cod_client=customer, razon_soci=customer)
    return companies, [
        *(("article", code, 1, 0, MARCH) for code in ("", "b")),
        ("article", "Z", 2, 0, JANUARY),
        ("warehouse", "99", 1, 0, MARCH),
        *(("address", f"{code}/MAIN", 1, 0, MARCH) for code in ("A2", "A3")),
        ("address", "A/B/C", 2, 2, None),
        ("customer", "Tres", 1, 0, JANUARY),
        ("customer_not_in_source", "", 1, 1, None),
    ]


@example
def backlog_aging():
    companies = notes_with_validation_errors().note(
        5, n_comp="R1", cod_pro_cl="B2", fecha_mov=MAY, importe_to=2
    )
    for number, timestamp in [
        (6, datetime(2024, 5, 25)),
        (7, datetime(2024, 7, 1)),
        (8, datetime(2024, 5, 24, 23)),
    ]:
        companies.note(number, article=None, fecha_mov=timestamp, importe_to=1)
    return companies, [
        ("article", "91+", 2, 7),
        ("article", "0-7", 2, 2),
        ("article", "8-30", 1, 1),
        ("customer_not_in_source", "unknown", 1, 0),
    ]


@example
def customer_crosswalk():
    companies = notes_with_validation_errors().add("A", "customer", razon_soci="Cinco")
    for code, name in [
        ("B4", "Taller Uno"),
        ("B4", None),
        ("B5", "Cinco"),
        ("B6", "dos"),
        (None, "Dos"),
    ]:
        companies.add("B", "customer", cod_client=code, razon_soci=name)
    unmatched = [(code, None, 0, "missing") for code in ("B3", "B5", "B6")]
    return companies, [
        ("B1", "A1", 1, "matched"),
        ("B2", "A2", 2, "ambiguous"),
        ("B4", "A1", 1, "missing"),
        *unmatched,
    ]


@example
def address_crosswalk():
    companies = notes_with_validation_errors()
    addresses = [
        ("B", 2, "B2"),
        ("B", 2, "B2"),
        ("B", 3, "B3"),
        ("B", 4, "B9"),
        ("B", 5, None),
        ("A", 90, "A1"),
    ]
    for company, address_id, customer in [*addresses, ("A", 92, "A2")]:
        companies.add(
            company,
            "address",
            id_direccion_entrega=address_id,
            cod_cliente=customer,
            cod_direccion_entrega="MAIN",
        )
    return companies.add("B", "address", cod_cliente="B1"), [
        (1, "B1", "MAIN", "A1", 90, "deliverable"),
        (2, "B2", "MAIN", "A2", 92, "address"),
        (3, "B3", "MAIN", None, None, "customer"),
        (4, "B9", "MAIN", None, None, "customer_not_in_source"),
        (5, None, "MAIN", None, None, "no_owner"),
        (None, "B1", "", "A1", None, "address"),
    ]


@example
def article_code_suggestions():
    companies = (
        masters()
        .add("A", "article", cod_articu="N.U.T")
        .add("A", "article", cod_articu="N.U.T")
    )
    for number, article in enumerate(["nút", "nút", "NUT", "BOLT", "--", None]):
        companies.note(number, article=article)
    return companies.add("A", "article", cod_articu="."), [("nút", 2, "N.U.T", 2)]


@example
def balance_gaps():
    companies = (
        masters()
        .add("A", "article", cod_articu="BOLT")
        .note(1)
        .note(2, article="BOLT", quantity=None)
    )
    add_movement(companies, "A", "doc_line", 50, cod_deposi=None, cantidad=0)
    add_movement(companies, "B", "lot_line", 1, cantidad=2)
    return companies.add("A", "lot_stock", cod_articu="NUT", cod_deposi="01"), [
        ("stock", "BOLT", "01", None, None, "null_balance"),
        ("stock", "NUT", None, None, 0, "no_stock_row"),
        ("lot_stock", "NUT", "01", None, -2, "no_stock_row"),
    ]


@example
def import_stock_shortfalls():
    companies = add_movement(masters(), "A", "doc_line", 50, tipo_mov="E", cantidad=2)
    add_movement(
        companies.note(1).note(2).note(3, quantity=None).note(4, quantity=-1),
        "B",
        "doc_line",
        2,
        cantidad=2,
    )
    add_movement(
        companies.note(5, quantity=0), "B", "doc_line", 5, tipo_mov=None, cantidad=1
    )
    return companies, [
        ("RE", "00000002", "R2", "NUT", "01", -4, -4),
        ("RE", "00000005", "R5", "NUT", "01", -1, -4),
    ]


@example
def heavy_articles():
    companies = Companies()
    for article in ["NUT"] * 995 + ["BOLT"] * 4 + ["RARE"] + [None] * 50:
        add_movement(companies, "A", "doc_line", 1, cod_articu=article)
    return companies.note(1), [("NUT", 995, 1000), ("BOLT", 4, 1000)]


@example
def backlog_age_quantiles():
    companies = Companies().note(20).note(21, talonario=None, fecha_mov=MAY)
    for number, day in enumerate([31, 31, 31, 31, 31, 30, 29, 28, 27, 1]):
        companies.note(number, fecha_mov=datetime(2024, 5, day))
    companies.note(22, talonario=2, fecha_mov=datetime(2024, 6, 3))
    return companies, [
        (1, 50, 10, 1),
        (1, 90, 10, 5),
        (1, 99, 10, 31),
        *((2, pct, 1, -2) for pct in (50, 90, 99)),
    ]


@example
def daily_sync_coverage():
    companies = (
        masters().note(1, fecha_mov=MAY).link(1).note(2, fecha_mov=MAY.replace(hour=23))
    )
    companies.note(3, fecha_mov=MAY, talonario=None).note(4, article=None).note(
        5, linked=False
    )
    return add_header(companies, "A", 2, talonario=9), [
        (date(2024, 5, 1), 3, 1, 1, 1),
        (None, 1, 0, 0, 1),
    ]


@example
def order_fulfilment():
    companies = Companies()
    order_key = {"talon_ped": 105, "nro_pedido": "P1"}
    for line, ordered_quantity in [
        (1, 3),
        (1, 4),
        (2, 1),
        (3, None),
        (4, 5),
        (5, 5),
        (None, 1),
    ]:
        companies.add(
            "B", "order_line", **order_key, n_renglon=line, cant_pedid=ordered_quantity
        )
    links = [
        ("B", 1, 1, 2),
        ("B", 1, 1, 2),
        ("B", 2, 1, 2),
        ("A", 1, 1, 2),
        ("B", 1, 2, 3),
        ("B", 1, 4, None),
    ]
    for company, number, line, quantity in [*links, ("B", 1, 5, 1)]:
        companies.add(
            company,
            "delivery_link",
            **order_key,
            **internal_key(number),
            n_reng_ped=line,
            cant_rem=quantity,
        )
    return companies, [
        ("P1", 1, 4, 4, 2, "complete"),
        ("P1", 2, 1, 3, 0, "over"),
        ("P1", 3, None, 0, 0, "unknown"),
        ("P1", 4, 5, 0, 0, "open"),
        ("P1", 5, 5, 1, 0, "partial"),
    ]


@example
def unmapped_order_addresses():
    companies = (
        masters().note(1).add("A", "address", id_direccion_entrega=7, cod_cliente="A9")
    )
    for order, address_id in [
        ("P1", 1),
        ("P1", 1),
        ("P2", 7),
        ("P3", 91),
        ("P4", None),
    ]:
        companies.add(
            "B",
            "order_header",
            talon_ped=105,
            nro_pedido=order,
            id_direccion_entrega=address_id,
        )
        companies.add(
            "B",
            "order_doc_link",
            talon_ped=105,
            nro_pedido=order,
            n_comp="R1",
            t_comp="REM",
        )
    return companies, [
        (105, "P1", 1, "A1", "absent", 91),
        (105, "P2", 7, "A1", "other_customer", None),
    ]


@example
def lot_recipients():
    companies = (
        masters()
        .note(1, fecha_mov=JANUARY)
        .note(2, fecha_anu=MAY)
        .note(3, cod_pro_cl=None)
    )
    add_header(
        add_header(companies, "A", 1, cod_pro_cl="A1", fecha_mov=MAY),
        "A",
        9,
        cod_pro_cl="A1",
        fecha_mov=MARCH,
    )
    for company, number, quantity in [
        ("B", 1, 2),
        ("B", 1, 2),
        ("B", 2, 50),
        ("B", 3, None),
        ("A", 1, 4),
        ("A", 9, 1),
    ]:
        add_movement(
            companies, company, "lot_line", number, n_partida="L1", cantidad=quantity
        )
    return add_movement(companies, "B", "lot_line", 1), [
        ("L1", "Taller Uno", 2, 5, MARCH),
        ("L1", None, 1, 0, None),
    ]


@example
def serial_whereabouts():
    companies = Companies()
    for number, timestamp, movement_type in [
        (1, MAY, "E"),
        (2, MAY, None),
        (3, None, "E"),
    ]:
        add_movement(
            companies,
            "A",
            "doc_line",
            number,
            id_sta20=number,
            fecha_mov=timestamp,
            tipo_mov=movement_type,
        )
    for number, serial in [
        (1, "S1"),
        (1, "S1"),
        (2, "S1"),
        (3, "S1"),
        (3, "S2"),
        (4, "S3"),
        (1, None),
    ]:
        add_movement(companies, "A", "serial_line", number, n_serie=serial)
    return companies, [
        ("A", "NUT", "S1", 3, 2, "01", MAY, False),
        ("A", "NUT", "S2", 1, 3, "01", None, True),
    ]


@example
def quantity_anomalies():
    companies = (
        Companies()
        .note(1, quantity=32)
        .note(2, quantity=16)
        .note(3, quantity=None)
        .note(4, quantity=-99)
    )
    for article, quantities in [
        ("NUT", [1, 4] * 5 + [None, 0]),
        ("EVEN", [1] * 10),
        ("FEW", [1, 4] * 4),
    ]:
        for quantity in quantities:
            add_movement(
                companies, "A", "doc_line", 50, cod_articu=article, cantidad=quantity
            )
    companies.note(5, article="EVEN", quantity=999).note(6, article="FEW", quantity=999)
    return companies, [(1, "R1", "NUT", 32, 2.0, 4 / math.sqrt(10 / 9))]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since a single example leaves most cores idle."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    input_paths = {
        name: EXAMPLES[name]()[0].write(tmp_path_factory.mktemp(name)) for name in names
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(
                lambda query: to_multiset(QUERIES[query](spark, input_paths[query])),
                name,
            )
            for name in names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == to_multiset(EXAMPLES[name]()[1])
