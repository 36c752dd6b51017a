"""DuckDB SQL reference implementations of the queries, used by the tests to cross-check results.

Each file in ``sql`` contains one SELECT over the extract tables. It can reference any other file by
name, and any dataset, with trailing spaces trimmed, as ``a_<dataset>`` (destination),
``b_<dataset>`` (source) or ``all_<dataset>`` (both).
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

from company_sync.sources.extracts import (
    DESTINATION_CODE,
    LEDGER_TABLE,
    SOURCE_CODE,
    DATASET_TO_TABLE,
    has_multiple_datasets,
)
from company_sync.sources.schemas import ERP_SCHEMAS, STRING


def list_statement_names() -> set[str]:
    """Return the names accepted by `build_statement`."""
    return set(_load_definitions())


def build_statement(name: str) -> str:
    """Build the named SQL query, with all of its dependencies as common table expressions."""
    definitions = _load_definitions()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", definitions[cte_name]):
            if table in definitions and table != cte_name and table not in ctes:
                add_cte(table)
        ctes[cte_name] = definitions[cte_name]

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{table} AS (\n{sql}\n)" for table, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


@cache
def _load_definitions() -> dict[str, str]:
    files = resources.files(__package__).joinpath("sql").iterdir()
    definitions = {
        file.name.removesuffix(".sql"): file.read_text("utf-8").strip()
        for file in files
    }
    for dataset, schema in ERP_SCHEMAS.items():
        table = DATASET_TO_TABLE[dataset]
        company_expr = (
            f"'{DESTINATION_CODE}'" if table == LEDGER_TABLE else "rtrim(empresa, ' ')"
        )
        columns = ", ".join(
            f"rtrim({f.name}, ' ') AS {f.name}" if f.dataType == STRING else f.name
            for f in schema
        )
        kind_filter = (
            f" WHERE rtrim(kind, ' ') = '{dataset}'"
            if has_multiple_datasets(table)
            else ""
        )
        definitions[f"all_{dataset}"] = (
            f"SELECT {company_expr} AS empresa, {columns} FROM {table}{kind_filter}"
        )
        for code in (SOURCE_CODE, DESTINATION_CODE):
            company_sql = f"SELECT * EXCLUDE (empresa) FROM all_{dataset} WHERE empresa = '{code}'"
            definitions[f"{code.lower()}_{dataset}"] = company_sql
    return definitions
