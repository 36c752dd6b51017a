"""Test query plan properties that only matter on large or skewed data."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from company_sync import ImportPlan, Screening, run_sync
from company_sync.operators import balances, parties
from company_sync.operators.joins import flag_key_exists, having, lacking, picked_by
from company_sync.operators.spelling import find_fuzzy_matches
from company_sync.queries.trial import SANDBOX_SETTINGS, Sandbox
from company_sync.reports import backlog, masters
from company_sync.sources.company import Company
from company_sync.sources.literals import create_literal_df
from company_sync.sources.schemas import SCHEMAS
from tests.support import Companies, to_multiset

# A many-to-many join of this many rows on a single key would take hours.
HOT_KEY_ROW_COUNT = 200_000
SAME_NAME_CUSTOMER_SQL = "string(id) AS cod_client, 'Consumidor Final' AS razon_soci"


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def make_large_company(spark, size=HOT_KEY_ROW_COUNT, **dataset_exprs):
    """Build a company with `size` rows per given dataset, generated from SQL expressions over ``id``."""

    def read_dataset(dataset):
        empty_df = create_literal_df(spark, SCHEMAS[dataset])
        if dataset not in dataset_exprs:
            return empty_df
        return empty_df.unionByName(
            spark.sql(f"SELECT {dataset_exprs[dataset]} FROM range({size})"),
            allowMissingColumns=True,
        )

    return Company("crowded", read_dataset)


@pytest.mark.parametrize(
    "join", [having, lacking, lambda *args: flag_key_exists(*args, "found")]
)
def test_skewed_partition_is_split_when_broadcast_is_disabled(spark, configure, join):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "50",
        }
    )
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha(string(id)) AS text"
    )
    result_df = join(skewed_df, skewed_df.filter("key % 2 = 0"), ["key"])
    result_df.collect()
    assert "skew=true" in get_executed_plan(result_df)


def test_bloom_filter_prunes_history_when_selection_cannot_be_broadcast(
    spark, scratch, configure
):
    bloom_conf_prefix = "spark.sql.optimizer.runtime.bloomFilter"
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            f"{bloom_conf_prefix}.applicationSideScanSizeThreshold": "0",
        }
    )
    history_df, selection_df = (
        scratch.keep(spark.range(size), "rows") for size in (1000, 10)
    )
    filtered_df = picked_by(history_df, selection_df, ["id"])
    assert (
        "might_contain" in get_executed_plan(filtered_df) and filtered_df.count() == 10
    )


def make_same_name_customer_source(spark, size=HOT_KEY_ROW_COUNT, **dataset_exprs):
    """Build a source with `size` customers that share a name, each with one delivery note.

    Each note's delivery address ID equals its note number.
    """
    key_sql = "'RE' AS tcomp_in_s, string(id) AS ncomp_in_s"
    party_sql = "string(id) AS cod_pro_cl, id AS id_direccion_entrega"
    header_sql = (
        f"{key_sql}, 1 AS talonario, string(id) AS n_comp, 'REM' AS t_comp, {party_sql}"
    )
    link_sql = f"{key_sql}, 105 AS talon_ped"
    return make_large_company(
        spark,
        size,
        doc_header=header_sql,
        delivery_link=link_sql,
        customer=SAME_NAME_CUSTOMER_SQL,
        **dataset_exprs,
    )


def test_address_matching_avoids_join_explosion_for_same_name_customers(spark, scratch):
    address_sql = "id AS id_direccion_entrega, string(id) AS cod_direccion_entrega"
    source = make_same_name_customer_source(
        spark, 100_000, address=f"{address_sql}, string(id) AS cod_cliente"
    )
    single_customer_sql = "'A1' AS cod_client, 'Consumidor Final' AS razon_soci"
    destination = make_large_company(
        spark,
        100_000,
        customer=single_customer_sql,
        address=f"{address_sql}, 'A1' AS cod_cliente",
    )

    assert (
        ImportPlan(source, destination, SANDBOX_SETTINGS, scratch).key_map.count()
        == 100_000
    )
    status_counts_df = (
        masters.build_address_crosswalk(source, destination).groupBy("status").count()
    )
    assert to_multiset(status_counts_df) == to_multiset([("deliverable", 100_000)])


def test_note_customer_pairs_are_distributed_across_partitions(
    spark, scratch, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    source = make_same_name_customer_source(spark, 1000)
    destination = make_large_company(spark, 1000, customer=SAME_NAME_CUSTOMER_SQL)
    missing_addresses_df = Screening(
        source, destination, SANDBOX_SETTINGS, scratch
    ).findings.of_parties.missing_addresses()
    partition_sizes = [
        size
        for _, size in missing_addresses_df.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 1_000_000 and max(partition_sizes) < 200_000


def test_backlog_reports_do_not_materialize_note_customer_pairs(spark, scratch):
    destination = make_large_company(spark, customer=SAME_NAME_CUSTOMER_SQL)
    screening = Screening(
        make_same_name_customer_source(spark), destination, SANDBOX_SETTINGS, scratch
    )
    assert to_multiset(
        backlog.build_master_worklist(screening)
        .groupBy("n_documents", "n_sole")
        .count()
    ) == to_multiset([(HOT_KEY_ROW_COUNT, 0, HOT_KEY_ROW_COUNT)])
    assert to_multiset(backlog.build_fix_plan(screening, 2)) == to_multiset(
        [
            (1, "address", "0/", 0, HOT_KEY_ROW_COUNT),
            (2, "address", "1/", 0, HOT_KEY_ROW_COUNT),
        ]
    )


def test_lines_are_semi_joined_before_lot_balance_shuffle(spark, tangle_folder):
    plan = get_executed_plan(
        Sandbox(spark, tangle_folder).plan.balances(balances.LOT_STOCK)
    )
    pre_shuffle_plan = re.split(r"partial_sum\(CASE WHEN \(tipo_mov", plan)[1]
    assert re.search(
        r"BroadcastHashJoin \[tcomp_in_s.*n_rengl_s.*LeftSemi",
        pre_shuffle_plan.split("FileScan")[0],
    )


def test_poll_writes_only_changed_stock_rows(spark, tmp_path):
    companies = Companies().with_masters().note(1)
    for i in range(100):
        companies.add(
            "A", "stock", cod_articu=f"IDLE{i}", cod_deposi="01", cant_stock=1
        )
    sandbox = Sandbox(spark, companies.write(tmp_path))
    sandbox.publish("stock")
    snapshot = sandbox.store.snapshot()
    assert (
        list(snapshot.manifest.parts["stock"].values()) == [1]
        and snapshot["stock"].count() == 101
    )


def test_same_name_customers_are_counted_without_join_explosion(spark, scratch):
    source = make_same_name_customer_source(spark)
    even_customer_address_sql = (
        "string(id * 2) AS cod_cliente, '' AS cod_direccion_entrega"
    )
    destination = make_large_company(
        spark, customer=SAME_NAME_CUSTOMER_SQL, address=even_customer_address_sql
    )
    screening = Screening(source, destination, SANDBOX_SETTINGS, scratch)

    assert screening.verdict_counts["rejected_new"] == HOT_KEY_ROW_COUNT
    assert (
        screening.verdict_report().agg(F.sum("n_errors")).first()[0]
        == HOT_KEY_ROW_COUNT * HOT_KEY_ROW_COUNT // 2
    )
    candidates_df = parties.customer_candidates(
        screening.headers, screening.customer_matches
    )
    assert (
        candidates_df.agg(F.sum("n_matches")).first()[0]
        == HOT_KEY_ROW_COUNT * HOT_KEY_ROW_COUNT
    )


def test_fuzzy_matching_avoids_all_pairs_comparison_for_shared_prefix(spark, scratch):
    names_df = spark.range(HOT_KEY_ROW_COUNT // 4).selectExpr(
        "id", "repeat('cliente', 8) || left(sha(string(id)), 16) AS target"
    )
    misspelled_df = names_df.filter("id < 300").selectExpr(
        "overlay(target PLACING 'zz' FROM 60) AS probe"
    )
    matches_df = find_fuzzy_matches(misspelled_df, names_df, scratch)
    assert len(matches_df.collect()) == 300 and "Union" in get_executed_plan(matches_df)


def test_lot_balance_avoids_join_explosion_for_duplicate_line_numbers(spark):
    line_key_sql = "'RE' AS tcomp_in_s, '1' AS ncomp_in_s, 1 AS n_rengl_s"
    movement_sql = f"{line_key_sql}, CAST(0.0000001 AS DECIMAL(22,7)) AS cantidad"
    company = make_large_company(
        spark, doc_line=f"{line_key_sql}, 'E' AS tipo_mov", lot_line=movement_sql
    )
    [balance] = balances.compute_lot_balances(
        company["lot_line"], balances.compute_line_directions(company["doc_line"])
    ).collect()
    assert balance.saldo == HOT_KEY_ROW_COUNT * HOT_KEY_ROW_COUNT // 10**7


def test_run_has_no_cross_join_python_worker_or_unpartitioned_window(
    spark, tangle_folder, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    sandbox = Sandbox(spark, tangle_folder)
    run_sync(sandbox.source, sandbox.store, sandbox.settings)

    plan_text = "\n".join(plans)
    assert not re.search("CartesianProduct|NestedLoop|Python", plan_text)
    assert all(
        "partial_" in child_node
        for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan_text)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, samples, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    scans = re.findall(
        "FileScan.*",
        get_executed_plan(
            Sandbox(spark, str(samples / "sf0.001")).plan.pending.select("n_comp")
        ),
    )

    assert len(scans) == 3 and all(
        "StringStartsWith(empresa" in scan and "filler" not in scan for scan in scans
    )
    assert any("EqualTo(talon_ped,105)" in scan for scan in scans)
