"""Verify that store commits are atomic, including with concurrent writers."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest

from company_sync import Scratch, Store
from company_sync.sources.company import Company, ConcurrentRun
from company_sync.sources.literals import create_literal_df
from company_sync.sources.schemas import SCHEMAS
from company_sync.sources.scratch import get_shared_dir
from tests.support import to_multiset


@pytest.fixture
def warehouses(spark):
    return lambda *warehouse_codes: spark.sql(
        f"SELECT explode(array({', '.join(map(repr, warehouse_codes))})) AS cod_sucurs"
    )


@pytest.fixture
def store(spark, tmp_path, warehouses):
    return Store(
        spark, tmp_path / "store", Company("base", lambda dataset: warehouses("01"))
    )


def codes(snapshot):
    return sorted(row.cod_sucurs for row in snapshot["warehouse"].collect())


def test_changes_are_visible_on_commit_and_snapshots_are_immutable(store, warehouses):
    with store.transaction() as transaction:
        assert transaction.append("warehouse", warehouses("02", "02")).count == 2
        assert codes(store.snapshot()) == ["01"]
    earlier_snapshot = store.snapshot()
    with store.transaction() as transaction:
        transaction.replace("warehouse", warehouses("03"))
    with store.transaction() as transaction:
        transaction.append("warehouse", warehouses("04"))

    assert codes(earlier_snapshot) == ["01", "02", "02"]
    assert codes(store.snapshot()) == ["03", "04"]


def test_empty_append_does_not_create_version(store, warehouses):
    with store.transaction() as transaction:
        transaction.append("warehouse", warehouses("02").limit(0))
    assert store.snapshot().manifest.version == 0


def test_append_rejects_schema_mismatch(spark, store):
    with pytest.raises(
        TypeError, match="cod_sucurs"
    ), store.transaction() as transaction:
        transaction.append("warehouse", spark.sql("SELECT 1 AS cod_sucurs"))


def test_write_write_conflict_fails_later_commit(store, warehouses):
    with pytest.raises(ConcurrentRun), store.transaction() as slow_txn:
        slow_txn.append("warehouse", warehouses("slow"))
        with store.transaction() as fast_txn:
            fast_txn.append("warehouse", warehouses("fast"))
    assert codes(store.snapshot()) == ["01", "fast"]


def test_read_write_conflict_fails_commit(store, warehouses):
    with pytest.raises(ConcurrentRun), store.transaction() as slow_txn:
        slow_txn.append(
            "article",
            slow_txn.before["warehouse"].selectExpr(
                "cod_sucurs AS cod_articu", "1L AS id_sta11"
            ),
        )
        with store.transaction() as fast_txn:
            fast_txn.append("warehouse", warehouses("fast"))


def test_concurrent_writes_to_different_datasets_both_commit(spark, store, warehouses):
    with store.transaction() as slow_txn:
        slow_txn.claim_batch("slow", 0)
        slow_txn.append(
            "stock_postings", spark.sql("SELECT 1 AS run_no, 'stock' AS dataset")
        )
        with store.transaction() as fast_txn:
            fast_txn.claim_batch("fast", 4)
            fast_txn.replace("warehouse", warehouses("fast"))

    snapshot = store.snapshot()
    assert codes(snapshot) == ["fast"] and snapshot["stock_postings"].count() == 1
    assert snapshot.manifest.batches == {"slow": 0, "fast": 4}


def test_compaction_merges_only_small_parts(store, warehouses):
    store.max_small_parts, store.small_part_rows = 2, 3
    part_sizes = []
    for new_codes in (["02", "03", "04"], ["05"], ["05", "06"], ["07"]):
        with store.transaction() as transaction:
            assert transaction.append(
                "warehouse", warehouses(*new_codes)
            ).rows.count() == len(new_codes)
        part_sizes.append(sorted(store.snapshot().manifest.parts["warehouse"].values()))

    assert part_sizes == [[3], [1, 3], [1, 2, 3], [3, 4]]
    assert codes(store.snapshot()) == ["01", "02", "03", "04", "05", "05", "06", "07"]


def test_concurrent_commits_are_not_lost(store):
    barrier = Barrier(2)

    def commit_batches(writer_name):
        for i in range(50):
            with store.transaction() as transaction:
                transaction.claim_batch(f"{writer_name}{i}", 0)
                barrier.wait(60)

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(commit_batches, ["left", "right"]))
    manifest = store.snapshot().manifest
    assert manifest.version == len(manifest.batches) == 100


@pytest.mark.parametrize("hint", ["", "1", "99"])
def test_latest_version_is_found_despite_stale_or_invalid_hint(store, hint):
    for batch_id in range(3):
        with store.transaction() as transaction:
            transaction.claim_batch("stream", batch_id)
    Path(store.root, "versions", "recent").write_text(hint)
    assert store.snapshot().manifest.version == 3


def test_concurrent_log_appends_both_commit(spark, store):
    with store.transaction() as slow_txn:
        slow_txn.append(
            "run_log", create_literal_df(spark, SCHEMAS["run_log"], [{"line": "slow"}])
        )
        with store.transaction() as fast_txn:
            fast_txn.append(
                "run_log",
                create_literal_df(spark, SCHEMAS["run_log"], [{"line": "fast"}]),
            )
    assert to_multiset(store.snapshot()["run_log"].select("line")) == to_multiset(
        [("fast",), ("slow",)]
    )


@pytest.mark.parametrize(
    ("max_small_parts", "max_revised_rows"), [(24, 100), (1, 100), (1, 3)]
)
def test_compaction_preserves_revisions_and_undeclared_columns(
    spark, tmp_path, max_small_parts, max_revised_rows
):
    def make_stock_df(*rows):
        rows = [
            {"cod_articu": article, "cod_deposi": "01", "cant_stock": quantity}
            for article, quantity in rows
        ]
        return create_literal_df(spark, SCHEMAS["stock"], rows)

    base_company = Company(
        "base",
        lambda dataset: make_stock_df(
            ("A", 1), ("A", None), ("B", 2), ("C", 3), (None, 4)
        ),
    )
    store = Store(
        spark,
        tmp_path,
        base_company,
        max_small_parts,
        max_revised_rows=max_revised_rows,
    )
    with store.transaction() as transaction:
        transaction.append(
            "stock", make_stock_df(("D", 5)).selectExpr("*", "7L AS source_id_sta20")
        )
    for _ in range(2):
        with store.transaction() as transaction:
            assert (
                transaction.update(
                    "stock",
                    make_stock_df(("A", 10), ("B", None), ("Z", 1)),
                    "cant_stock",
                    True,
                ).count
                == 2
            )
    with store.transaction() as transaction:
        transaction.revise("stock", make_stock_df(), make_stock_df(("C", None)))

    snapshot = store.snapshot()
    stock_df = snapshot.whole("stock", all_columns=True).select(
        "cod_articu", "cant_stock", "source_id_sta20"
    )
    assert to_multiset(stock_df) == to_multiset(
        [("A", 21, None), ("A", 20, None), ("B", 2, None), (None, 4, None), ("D", 5, 7)]
    )
    assert snapshot.manifest.replaced == (["stock"] if max_revised_rows == 3 else [])


def test_expired_paths_lists_only_paths_unreferenced_by_recent_versions(
    store, warehouses
):
    data_dirs = []
    for code in ("02", "03", "04"):
        # Backdate all existing paths so they fall before the retention cutoff.
        for path in Path(store.root).glob("*/*"):
            os.utime(path, (0, 0))
        with store.transaction() as transaction:
            transaction.replace("warehouse", warehouses(code))
        data_dirs += store.snapshot().manifest.folders()

    expired_paths = store.expired_paths(datetime(2000, 1, 1))

    assert expired_paths == [
        f"{store.root}/versions/0000000001.json",
        f"{store.root}/{data_dirs[0]}",
    ]
    assert all(Path(path).exists() for path in expired_paths)


def test_scratch_does_not_modify_session_config(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    Scratch(session)
    assert session.conf.getAll == original_conf


def test_scratch_removes_only_its_own_directory(spark, tmp_path):
    (tmp_path / "other").mkdir()
    with Scratch(spark, str(tmp_path)) as scratch:
        assert scratch.keep(spark.range(3), "numbers").count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_scratch_paths_are_under_checkpoint_dir(spark, scratch):
    assert Path(scratch.new_path("table")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
