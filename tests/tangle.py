"""Generate randomized data for two small companies, combining many data quality problems in one input.

Keys have low cardinality, so duplicates and collisions are common. Apart from a few required columns,
any value may be null or space-padded, and rows may be duplicated. All data is synthetic.
"""

import random
from datetime import datetime, timedelta
from itertools import count

from tests.support import Companies

ARTICLES = (
    ["NUT"] * 12
    + ["BOLT"] * 8
    + ["ÑANDÚ", "GEAR", "PIN", "O'RING"] * 3
    + ["nut", " NUT", ""]
)
WAREHOUSES = ["01"] * 20 + ["02"] * 12 + ["99"]
QUANTITIES = ["1", "2", "2", "3", "3", "4", "5", "0", "-4", "0.3333333", "2.0000001"]
LOTS = ["", *(f"L{number}" for number in range(12))]
SERIALS = [f"S{number}" for number in range(4)]
ORDERS = [f"P{number:02d}" for number in range(25)]
BOOKS = [105] * 5 + [106, 110]

# Covers customers sharing a name, customers with two names, spelling mismatches, and null codes or names.
CUSTOMERS = {
    "B": [
        ("B1", "Uno"),
        ("B2", "Dos"),
        ("B3", "Uno"),
        ("B3", "Dos"),
        ("B4", "Tres S.A."),
        ("B5", "Cuatro"),
    ]
    + [
        ("B6", None),
        ("B6", "Uno"),
        (None, "Uno"),
        ("B7", "Cinco"),
        ("B7", "Seis"),
        ("B8", "Ñandú"),
        ("B8", ""),
    ],
    "A": [
        ("A1", "Uno"),
        ("A2", "Dos"),
        ("A3", "Dos"),
        ("A4", "TRES SA"),
        ("A5", "Cuatro"),
        (None, "Cuatro"),
    ]
    + [
        ("A6", "Cinco"),
        ("A6", "Seis"),
        ("A7", "Seis"),
        ("A8", None),
        ("B1", "Ñandús"),
    ],
}
SOURCE_ADDRESSES = [
    (1, "MAIN"),
    (2, "DEPOT"),
    (3, None),
    (4, "MAIN"),
    (4, "DEPOT"),
    (None, "MAIN"),
]
DESTINATION_ADDRESSES = [
    *[
        (11, "A1", "MAIN"),
        (12, "A1", "MAIN"),
        (11, "A1", "DEPOT"),
        (13, "A1", ""),
        (None, "A2", "MAIN"),
    ],
    *[
        (2, "A2", "DEPOT"),
        (1, "A3", "MAIN"),
        (16, "A5", "MAIN"),
        (17, "A6", "MAIN"),
        (18, "A7", "MAIN"),
    ],
    *[(19, None, "MAIN"), (20, "A7", None)],
]
NON_NULL_COLUMNS = {
    "doc_header": ("id_sta14", "tcomp_in_s", "ncomp_in_s"),
    "doc_line": ("id_sta20",),
}


def generate_random_companies(seed):
    return _RandomCompanyGenerator(seed).companies


class _RandomCompanyGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.companies = Companies()
        self.ids = count(1)
        self.add_masters()
        for company, num_documents in (("B", 260), ("A", 70)):
            for number in self.random.sample(
                range(1, num_documents + 25), num_documents
            ):
                self.add_document(company, number, has_header=number <= num_documents)
            self.add_orders(company, num_documents // 4)
            self.add_trace_masters(company, num_documents // 12)

    def add(self, company, dataset, **values):
        for name, value in values.items():
            if name not in NON_NULL_COLUMNS.get(dataset, ()):
                draw = self.random.random()
                values[name] = (
                    None
                    if draw < 0.03
                    else (
                        value + "  " if draw > 0.9 and isinstance(value, str) else value
                    )
                )
        for _ in range(
            2 if dataset not in NON_NULL_COLUMNS and self.random.random() < 0.1 else 1
        ):
            self.companies.add(company, dataset, **values)

    def moment(self):
        days = self.pick([-2, 0, 1, 7, 8, 30, 31, 32, 60, 90, 91, 200])
        return (
            datetime(2024, 6, 1)
            - timedelta(days=days)
            + self.pick([timedelta(0), timedelta(hours=23, minutes=59)])
        )

    def order(self):
        return {"talon_ped": self.pick(BOOKS), "nro_pedido": self.pick(ORDERS)}

    def place(self):
        return {"cod_articu": self.pick(ARTICLES), "cod_deposi": self.pick(WAREHOUSES)}

    def document_number(self):
        return {
            "n_comp": f"R{self.random.randrange(230):03d}",
            "t_comp": self.pick(["REM"] * 12 + ["FAC", "rem"]),
        }

    def add_masters(self):
        add = self.companies.add
        for article_id, code in [
            (9, "NUT"),
            (4, "NUT "),
            (5, "BOLT"),
            (None, "GEAR"),
            (6, "PIN"),
            (7, None),
        ]:
            add("A", "article", cod_articu=code, id_sta11=article_id)
        for code in ("ÑANDÚ", "O'RING", "O'RING"):
            add("A", "article", cod_articu=code, id_sta11=len(code))
        for code in ("01", "01 ", "02", None):
            add("A", "warehouse", cod_sucurs=code)
        for company, customers in CUSTOMERS.items():
            for code, name in customers + customers[:2]:
                add(company, "customer", cod_client=code, razon_soci=name)
        for address_id, code in SOURCE_ADDRESSES * 2:
            add(
                "B",
                "address",
                id_direccion_entrega=address_id,
                cod_cliente="B1",
                cod_direccion_entrega=code,
            )
        for address_id, customer_code, code in DESTINATION_ADDRESSES * 2:
            add(
                "A",
                "address",
                id_direccion_entrega=address_id,
                cod_cliente=customer_code,
                cod_direccion_entrega=code,
            )
        for _ in range(14):
            self.add("A", "stock", cant_stock=self.pick(QUANTITIES), **self.place())
        for _ in range(60):
            self.add(
                "A",
                "lot_stock",
                n_partida=self.pick(LOTS),
                cantidad=self.pick(QUANTITIES),
                **self.place(),
            )
            self.add(
                "A",
                "error_ledger",
                talonario=self.pick([1, 2]),
                fecha=self.moment(),
                **self.document_number(),
            )

    def add_document(self, company, number, has_header):
        internal_type = self.pick(["RE"] * 8 + ["RX", "RC" if company == "B" else "RE"])
        key = {
            "tcomp_in_s": internal_type,
            "ncomp_in_s": self.pick(
                [f"{number:08d}"] * 20 + [f"X{number}", f"9{number:08d}"]
            ),
        }
        number_key = self.document_number()
        if has_header:
            self.add(
                company,
                "doc_header",
                id_sta14=next(self.ids),
                talonario=self.pick([1, 1, 2]),
                cod_pro_cl=self.pick(
                    ["B1"] * 12
                    + ["B2", "B3", "B7"] * 3
                    + ["B4", "B5", "B6", "B8", "B9"]
                ),
                id_direccion_entrega=self.pick([1] * 8 + [2, 3, 4, 4, 5]),
                fecha_mov=self.moment(),
                fecha_anu=self.pick([None] * 9 + [self.moment()]),
                importe_to=self.pick(QUANTITIES),
                observacio=self.pick(["", 'two\nlines, "quoted"\t', "x" * 5000]),
                **key,
                **number_key,
            )
        for _ in range(self.pick([0, 1, 1, 2])):
            self.add(
                company,
                "order_doc_link",
                cod_client="B1",
                fecha_pedi=self.moment(),
                **number_key,
                **self.order(),
            )
            self.add(
                company,
                "doc_attachment",
                talonario=1,
                img_typ=self.pick([b"", b"\x00\xff ", b"scan"]),
                **key,
            )
        for _ in range(self.pick([0, 1, 2, 3])):
            self.add_line(company, key | {"n_rengl_s": self.pick([1, 1, 2])})
        for _ in range(self.pick([0, 1, 2, 2, 3])):
            line_numbers = {
                "n_rengl_s": self.pick([1, 1, 2]),
                "n_reng_ped": self.pick([1, 1, 2]),
            }
            order_key = self.pick(
                [self.order(), {"talon_ped": 105, "nro_pedido": ORDERS[0]}]
            )
            self.add(
                company,
                "delivery_link",
                cant_rem=self.pick(QUANTITIES),
                **key,
                **line_numbers,
                **order_key,
            )

    def add_line(self, company, line_key):
        stock_key = self.place()
        is_outlier = company == "B" and self.random.random() < 0.04
        self.add(
            company,
            "doc_line",
            id_sta20=next(self.ids),
            tipo_mov=self.pick(["S", "S", "S", "E", "E", "e"]),
            cantidad="123456789012.1234567" if is_outlier else self.pick(QUANTITIES),
            precio="9.5",
            fecha_mov=self.moment(),
            **line_key,
            **stock_key,
        )
        for _ in range(self.pick([0, 1, 2])):
            movement_key = line_key | self.pick([stock_key, stock_key, self.place()])
            quantity = self.pick(QUANTITIES)
            lot = self.pick(LOTS)
            self.add(
                company,
                "lot_line",
                n_partida=lot,
                cantidad=quantity,
                id_sta09=next(self.ids),
                **movement_key,
            )
            self.add(
                company,
                "serial_line",
                n_partida=self.pick(LOTS[:2]),
                n_serie=self.pick(SERIALS),
                **movement_key,
            )

    def add_orders(self, company, num_orders):
        for _ in range(num_orders):
            order_key = self.order()
            origin_key = self.pick([self.order(), {"talon_ped": 0, "nro_pedido": ""}])
            address_id = self.pick([1, 2, 3, 4, 5, 11])
            origin_fields = {
                "tal_pe_ori": origin_key["talon_ped"],
                "nro_pe_ori": origin_key["nro_pedido"],
            }
            self.add(
                company,
                "order_header",
                cod_client="B1",
                id_direccion_entrega=address_id,
                **order_key,
                **origin_fields,
            )
            for line_number in range(1, self.pick([1, 2, 3, 4])):
                quantity = self.pick(["2", "2", "2", "5"])
                self.add(
                    company,
                    "order_line",
                    n_renglon=line_number,
                    cod_articu="NUT",
                    cant_pedid=quantity,
                    **order_key,
                )
                text_fields = {
                    "talonario": order_key["talon_ped"],
                    "n_comp": order_key["nro_pedido"],
                    "descrip": "first\nsecond",
                }
                self.add(
                    company,
                    "order_text",
                    n_renglon=line_number,
                    t_comp=self.pick(["PED", "COT"]),
                    **text_fields,
                )

    def add_trace_masters(self, company, num_lots):
        for _ in range(num_lots):
            foreign_keys = {
                "id_sta14": next(self.ids),
                "id_cpa01": next(self.ids),
                "id_sta13": 1,
            }
            self.add(
                company,
                "lot",
                n_partida=self.pick(LOTS),
                pais=self.pick(["AR", "UY"]),
                **foreign_keys,
            )
            for _ in range(3):
                self.add(
                    company,
                    "serial",
                    n_partida=self.pick(LOTS[:2]),
                    n_serie=self.pick(SERIALS),
                    **self.place(),
                )
