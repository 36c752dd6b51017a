"""Tests for reading raw extracts, validating their schemas and loading them per company."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from company_sync import Extracts
from company_sync.queries.catalogue import QUERIES
from company_sync.queries.runs import company_load
from company_sync.sources.extracts import SchemaMismatch, get_table_schema
from company_sync.sources.loading import load_extracts
from company_sync.sources.schemas import ERP_SCHEMAS, INT, STRING, schema
from tests.support import Companies, to_multiset, collect_datasets, write_rows


def test_only_trailing_spaces_are_trimmed(spark, tmp_path):
    companies = Companies()
    for code in ("01  ", " 01", "01\t", "01\u00a0", " ", None):
        companies.add("A ", "warehouse", cod_sucurs=code).add(
            "AB", "warehouse", cod_sucurs="other company"
        )
    warehouses_df = Extracts(spark, companies.write(tmp_path)).company("A")["warehouse"]
    assert to_multiset(warehouses_df) == to_multiset(
        (code,) for code in ("01", " 01", "01\t", "01\u00a0", "", None)
    )


def test_load_preserves_all_rows_and_values(spark, tangle, tangle_folder, tmp_path):
    extracts = Extracts(spark, tangle_folder)
    loaded = load_extracts(extracts, tmp_path / "loaded")

    for code in "AB":
        expected = {
            dataset: to_multiset(row.values() for row in rows)
            for dataset, rows in tangle.trimmed(code).items()
        }
        assert collect_datasets(loaded.company(code), list(ERP_SCHEMAS)) == expected
    with pytest.raises(AnalysisException, match="already exists"):
        load_extracts(extracts, tmp_path / "loaded")


def test_load_counts_include_unknown_companies_and_kinds(spark, tangle, tmp_path):
    extracts_path = tangle.write(tmp_path)
    write_rows(
        extracts_path,
        "stock_master",
        [{"empresa": "07", "kind": "kit "}, {"empresa": "07", "kind": "kit"}],
    )
    write_rows(
        extracts_path,
        "stock_master",
        [{"empresa": "", "kind": "article ", "cod_articu": "NUT"}],
    )

    def is_padded(row):
        return any(
            isinstance(value, str) and value.endswith(" ") for value in row.values()
        )

    expected = [
        (*key, len(rows), sum(map(is_padded, rows)))
        for key, rows in tangle.rows.items()
        if rows
    ]
    assert to_multiset(company_load(spark, extracts_path)) == Counter(
        [*expected, ("07", "kit", 2, 1), ("", "article", 1, 1)]
    )


def test_schema_mismatch_reports_missing_and_mistyped_columns(spark, samples, tmp_path):
    for table_path in (samples / "sf0.001").glob("*.parquet"):
        if table_path.stem != "stock_master":
            (tmp_path / table_path.name).symlink_to(table_path)
    write_rows(
        tmp_path,
        "stock_master",
        [],
        schema((STRING, "empresa kind cod_articu"), (INT, "id_sta11")),
    )

    with pytest.raises(
        SchemaMismatch,
        match="id_sta11 is int, not bigint; stock_master.cod_sucurs is missing",
    ):
        load_extracts(Extracts(spark, tmp_path), tmp_path / "loaded")
    assert not (tmp_path / "loaded").exists()


@pytest.mark.parametrize("name", ["sync_run", "stream_stock_balance"])
def test_job_fails_on_missing_column_instead_of_reading_null(
    spark, samples, tmp_path, name
):
    for table_path in (samples / "sf0.001").glob("*.parquet"):
        if table_path.stem != "doc_line":
            (tmp_path / table_path.name).symlink_to(table_path)
    fields = [
        field for field in get_table_schema("doc_line") if field.name != "tipo_mov"
    ]
    write_rows(tmp_path, "doc_line", [], StructType(fields))

    with pytest.raises(SchemaMismatch, match="doc_line.tipo_mov is missing"):
        QUERIES[name](spark, str(tmp_path))
