"""Guard against oversized query plans and against materializing full rows where key columns are enough."""

from pyspark.sql import DataFrameWriter

from company_sync.plans.refresh import refresh_destination
from company_sync.queries.trial import Sandbox
from company_sync.sources.extracts import Extracts
from company_sync.sources.store import Store
from tests.support import Companies, to_multiset, internal_key
from tests.test_scale import get_executed_plan


def test_missing_addresses_plan_has_only_two_joins(spark, tmp_path):
    companies = (
        Companies()
        .with_masters()
        .note(1)
        .add("A", "customer", cod_client="A2", razon_soci="Taller Uno")
    )
    missing_df = Sandbox(
        spark, companies.write(tmp_path)
    ).plan.findings.of_parties.missing_addresses()
    assert get_executed_plan(missing_df).count("Join") == 2
    assert to_multiset(missing_df) == to_multiset([(1, "R1", "REM", "A2", "MAIN")])


def test_refresh_compares_only_keys_and_writes_full_headers_once(
    spark, tmp_path, monkeypatch
):
    def write_extract(name, *numbers):
        companies = Companies()
        for number in numbers:
            header_values = {
                "talonario": 1,
                "n_comp": f"R{number}",
                "t_comp": "REM",
                "importe_to": 10 * number,
            }
            companies.add(
                "A",
                "doc_header",
                id_sta14=number,
                **internal_key(number),
                **header_values,
            )
        return companies.write(tmp_path / name)

    imported_df = Extracts(spark, write_extract("imported", 1, 2)).company("A")[
        "doc_header"
    ]
    store = Store(spark, tmp_path / "store")
    with store.transaction() as transaction:
        transaction.append("doc_header", imported_df)
    written_columns = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **options):
        written_columns.append(writer._df.columns)
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    assert refresh_destination(store, write_extract("newer", 1)) == 1
    assert sum("importe_to" in columns for columns in written_columns) == 1
    assert to_multiset(store.snapshot()["doc_header"]) == to_multiset(imported_df)
