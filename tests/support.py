"""Test helpers for building small extracts from Python rows and comparing results."""

import uuid
from collections import Counter, defaultdict
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from company_sync.concurrency import parallel_map
from company_sync.sources.extracts import TABLE_DATASETS, get_table_schema
from company_sync.sources.schemas import DECIMAL, ERP_SCHEMAS

# Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class Companies:
    """Test data builder for source company 'B' and destination company 'A'. All names and codes are synthetic."""

    def __init__(self):
        self.rows = defaultdict(list)

    def add(self, company, dataset, **values):
        """Add a row; unspecified columns default to null."""
        schema = ERP_SCHEMAS[dataset]
        row = dict.fromkeys(schema.fieldNames())
        for name, value in values.items():
            row[name] = (
                Decimal(value)
                if schema[name].dataType == DECIMAL and value is not None
                else value
            )
        self.rows[company, dataset].append(row)
        return self

    def with_masters(self):
        """Add the master data that documents created by `note` need to pass validation."""
        self.add("A", "article", cod_articu="NUT", id_sta11=7).add(
            "A", "warehouse", cod_sucurs="01"
        )
        self.add("A", "stock", cod_articu="NUT", cod_deposi="01", cant_stock=50)
        for company, code, address_id in (("B", "B1", 1), ("A", "A1", 91)):
            self.add(company, "customer", cod_client=code, razon_soci="Taller Uno")
            self.add(
                company,
                "address",
                id_direccion_entrega=address_id,
                cod_cliente=code,
                cod_direccion_entrega="MAIN",
            )
        return self

    def note(
        self, number, *, article="NUT", quantity=2, linked=True, **header_overrides
    ):
        """Add a single-line source delivery note, linked by default to an order in book 105."""
        key = internal_key(number)
        defaults = {
            "talonario": 1,
            "n_comp": f"R{number}",
            "cod_pro_cl": "B1",
            "id_direccion_entrega": 1,
        }
        self.add(
            "B",
            "doc_header",
            id_sta14=number,
            t_comp="REM",
            **key,
            **(defaults | header_overrides),
        )
        line = {
            "n_rengl_s": 1,
            "cod_articu": article,
            "cod_deposi": "01",
            "tipo_mov": "S",
            "cantidad": quantity,
        }
        self.add("B", "doc_line", id_sta20=number, **key, **line)
        return self.link(number) if linked else self

    def link(self, number, book=105):
        return self.add(
            "B",
            "delivery_link",
            talon_ped=book,
            nro_pedido="P1",
            n_rengl_s=1,
            **internal_key(number),
        )

    def trimmed(self, company):
        """Return one company's rows by dataset, with trailing spaces trimmed as the library does on read."""

        def trim(row):
            return {
                name: value.rstrip(" ") if isinstance(value, str) else value
                for name, value in row.items()
            }

        return {
            dataset: [trim(row) for row in self.rows[company, dataset]]
            for dataset in ERP_SCHEMAS
        }

    def write(self, folder):
        """Append the rows to the extracts in `folder`, writing one new Parquet file per table."""
        for table, datasets in TABLE_DATASETS.items():
            rows = [
                row | {"empresa": company, "kind": dataset}
                for (company, dataset), rows in self.rows.items()
                if dataset in datasets
                for row in rows
            ]
            write_rows(folder, table, rows)
        return str(folder)


def write_rows(folder, table, rows, schema=None):
    path = Path(folder) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    arrow_schema = to_arrow_schema(schema or get_table_schema(table))
    pq.write_table(
        pa.Table.from_pylist(rows, arrow_schema), path / f"{uuid.uuid4().hex}.parquet"
    )


def internal_key(number, internal_type="RE"):
    return {"tcomp_in_s": internal_type, "ncomp_in_s": f"{number:08d}"}


def to_multiset(rows):
    """Convert a DataFrame or iterable of rows to a multiset of tuples, rounding floats to nine decimal places."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def run_duckdb_query(sql, folder):
    """Run a DuckDB query over a folder of extracts and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_DATASETS:
            path = Path(folder) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(actual_df, sql, folder):
    """Assert that a DataFrame matches the result of a DuckDB query, and return the row count."""
    expected_columns, expected_rows = run_duckdb_query(sql, folder)
    assert actual_df.columns == expected_columns
    assert to_multiset(actual_df) == to_multiset(expected_rows)
    return len(expected_rows)


def collect_datasets(company, datasets):
    """Collect the given datasets in parallel, each as a multiset of rows."""
    return parallel_map(
        company[datasets[0]].sparkSession,
        lambda dataset: to_multiset(company[dataset]),
        datasets,
    )
