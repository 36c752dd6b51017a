"""Tests that tables that grow with history are never broadcast, and that their joins shuffle few historical rows."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from company_sync.operators import joins, transfer
from company_sync.operators.sieve import bloom_prefilter
from company_sync.plans.refresh import refresh_destination
from company_sync.queries.runs import sync_run
from company_sync.queries.statements import build_statement
from company_sync.sources.extracts import Extracts
from company_sync.sources.store import Store
from tests import support
from tests.test_scale import make_large_company, get_executed_plan

LARGE_ROW_COUNT = 100_000


def get_broadcast_join_keys(df):
    """Return the first right-side join key of each broadcast hash join in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return set(re.findall(r"BroadcastHashJoin \[.*?\], \[(?:\w+\()*(\w+)", plan))


@pytest.mark.parametrize("join", [joins.having, joins.lookup, joins.picked_by])
def test_only_small_key_sets_are_broadcast_regardless_of_compression(
    spark, scratch, join
):
    history_df, large_df, small_df = (
        scratch.keep(spark.range(size, numPartitions=2), "rows")
        for size in (2 * LARGE_ROW_COUNT, LARGE_ROW_COUNT, 10)
    )
    assert "id" not in get_broadcast_join_keys(join(history_df, large_df, ["id"]))
    assert "id" in get_broadcast_join_keys(join(history_df, small_df, ["id"]))
    assert join(history_df, large_df, ["id"]).count() == LARGE_ROW_COUNT


@pytest.fixture
def broadcast_when_large(monkeypatch):
    """Treat every file as large, and record the broadcast join keys of every DataFrame written to Parquet."""
    keys = set()
    original_write = DataFrameWriter.parquet

    def record_keys_and_write(writer, *args, **kwargs):
        keys.update(get_broadcast_join_keys(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(joins, "SMALL_BYTES", 0)
    monkeypatch.setattr(DataFrameWriter, "parquet", record_keys_and_write)
    return keys


def test_refresh_does_not_broadcast_headers(spark, tmp_path, broadcast_when_large):
    header = {
        "talonario": 1,
        "n_comp": "R1",
        "t_comp": "REM",
        "id_sta14": 1,
        **support.internal_key(1),
    }
    folder = support.Companies().add("A", "doc_header", **header).write(tmp_path)
    store = Store(spark, tmp_path / "store")
    with store.transaction() as transaction:
        transaction.append(
            "doc_header", Extracts(spark, folder).company("A")["doc_header"]
        )
    assert refresh_destination(store, folder) == 0
    assert not broadcast_when_large


def test_snapshot_read_does_not_broadcast_keys_of_large_revision(spark, tmp_path):
    key_exprs = "string(id) AS cod_articu, '01' AS cod_deposi"
    store = Store(
        spark, tmp_path, make_large_company(spark, LARGE_ROW_COUNT + 1, stock=key_exprs)
    )
    with store.transaction() as transaction:
        transaction.revise(
            "stock",
            make_large_company(spark, LARGE_ROW_COUNT, stock=key_exprs)["stock"],
        )
    stock_df = store.snapshot()["stock"]
    assert (
        not get_broadcast_join_keys(stock_df)
        and stock_df.count() == LARGE_ROW_COUNT + 1
    )


@pytest.fixture(scope="module")
def many_imports(spark, tmp_path_factory):
    key_exprs = "'RE' AS tcomp_in_s, string(id) AS ncomp_in_s"
    header_exprs = f"{key_exprs}, 1 AS talonario, string(id) AS n_comp, 'REM' AS t_comp"
    company = make_large_company(
        spark, LARGE_ROW_COUNT, doc_header=header_exprs, doc_line=key_exprs
    )
    store = Store(spark, tmp_path_factory.mktemp("store"))
    with store.transaction() as transaction:
        for dataset in ("doc_header", "doc_line"):
            transaction.append(dataset, company[dataset])
    return store.snapshot()


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark, scratch):
    df = spark.range(5 * LARGE_ROW_COUNT).selectExpr(
        "id", "if(id % 1000 = 0, NULL, 'RE') AS kind", "string(id) AS number"
    )
    keys_df = scratch.keep(df.filter("id % 5 = 0").drop("id"), "keys")
    join_keys = ["kind", "number"]
    match_count, passed_count = (
        bloom_prefilter(df, keys_df, join_keys)
        .selectExpr("count_if(id % 5 = 0)", "count(*)")
        .first()
    )
    assert (
        match_count == LARGE_ROW_COUNT
        and passed_count - match_count < 0.06 * 4 * LARGE_ROW_COUNT
    )
    matched_df = joins.picked_by(df.union(df), keys_df, join_keys)
    assert get_broadcast_join_keys(matched_df) == {
        "sieve_row"
    } and matched_df.count() == 2 * (LARGE_ROW_COUNT - LARGE_ROW_COUNT // 200)


def test_bloom_prefilter_keeps_matches_when_key_types_differ(spark):
    assert (
        bloom_prefilter(
            spark.range(50), spark.range(50).selectExpr("int(id) AS id"), ["id"]
        ).count()
        == 50
    )


def test_duplicate_check_broadcasts_one_row_per_type_regardless_of_header_count(
    spark, scratch
):
    new_key_exprs = (
        "'RE' AS tcomp_in_s",
        "string(id) AS source_ncomp_in_s",
        "lpad(id + 5, 8, '0') AS ncomp_in_s",
    )
    key_map_df = scratch.keep(
        spark.range(LARGE_ROW_COUNT).selectExpr(*new_key_exprs, "id AS id_sta14"),
        "key_map",
    )
    source = make_large_company(
        spark, 4, doc_line="'RE' AS tcomp_in_s, string(id) AS ncomp_in_s"
    )
    existing_key_exprs = (
        "if(id = 6, 'FA', 'RE') AS tcomp_in_s, lpad(id, 8, '0') AS ncomp_in_s"
    )
    candidates_df = transfer.build_candidate_details(
        "doc_line",
        source,
        make_large_company(spark, 8, doc_line=existing_key_exprs),
        key_map_df,
    )
    assert (
        len(
            re.findall(
                r"BroadcastHashJoin .*sieve_row", get_executed_plan(candidates_df)
            )
        )
        == 1
    )
    accepted_by_number = dict(candidates_df.select("ncomp_in_s", "accepted").collect())
    assert accepted_by_number == {
        "00000005": False,
        "00000006": True,
        "00000007": False,
        "00000008": True,
    }


def test_large_run_broadcasts_only_bloom_filters_warehouses_and_types(
    spark, tangle_folder, broadcast_when_large
):
    support.assert_matches_sql(
        sync_run(spark, tangle_folder), build_statement("sync_run"), tangle_folder
    )
    assert (
        {"sieve_row"}
        <= broadcast_when_large
        <= {"sieve_row", "cod_deposi", "tcomp_in_s"}
    )
