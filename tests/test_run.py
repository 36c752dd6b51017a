"""End-to-end sync tests: published output and the state after a repeated poll, failure or interruption."""

from dataclasses import replace
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from company_sync import StockMode, SyncSettings, run_sync
from company_sync.operators.allocation import InternalNumberOverflowError
from company_sync.plans.postings import post_lines
from company_sync.plans.run import CHANGED_DATASETS, publish
from company_sync.queries.runs import (
    MULTI_BOOK_SETTINGS,
    run_audit,
    sync_several_order_books,
)
from company_sync.queries.statements import build_statement
from company_sync.queries.trial import SANDBOX_SETTINGS, Sandbox
from company_sync.sources.company import Company
from company_sync.sources.schemas import get_columns
from tests.one_by_one import ReferenceSync, find
from tests.support import (
    Companies,
    assert_matches_sql,
    to_multiset,
    collect_datasets,
    internal_key,
)
from tests.tangle import generate_random_companies


@pytest.fixture
def trial(spark, tmp_path):
    """Create a sandbox with two valid delivery notes and one with an unknown article.

    The destination's last internal number is 40.
    """
    companies = Companies().with_masters().note(1).note(2, article="WASHER").note(3)
    companies.add("A", "doc_header", id_sta14=500, **internal_key(40))
    return Sandbox(spark, companies.write(tmp_path))


def get_published_header_keys(sandbox):
    return sorted(
        to_multiset(
            sandbox.store.snapshot()
            .published("doc_header")
            .select("n_comp", "ncomp_in_s", "id_sta14")
        )
    )


@pytest.mark.parametrize("seed", [2, 3])
def test_run_matches_sequential_reference_implementation(spark, tmp_path, seed):
    companies = generate_random_companies(seed)
    sandbox = Sandbox(spark, companies.write(tmp_path))
    reference = ReferenceSync(companies)
    reference.run(sandbox.settings)

    result = run_sync(sandbox.source, sandbox.store, sandbox.settings)

    assert all(result.inserted.values()) and all(result.updated.values())
    snapshot = sandbox.store.snapshot()
    # New IDs are assigned to lot movements in an unspecified order, so compare them separately.
    comparisons = [
        (dataset, [c for c in get_columns(dataset) if c != "id_sta09"])
        for dataset in CHANGED_DATASETS
    ]
    for dataset, columns in [*comparisons, ("lot_line", ["id_sta09"])]:
        expected = to_multiset(
            [row[column] for column in columns] for row in reference.a[dataset]
        )
        assert to_multiset(snapshot[dataset].select(*columns)) == expected, dataset


def test_multiple_order_books_sync_in_one_run(spark, tmp_path):
    companies = (
        generate_random_companies(seed=1)
        .note(9000, linked=False)
        .link(9000, book=110)
        .link(9000, book=104)
    )
    reference = ReferenceSync(companies)
    expected = [
        (
            book,
            number,
            doc_type,
            order_book,
            verdict,
            len(headers) if verdict == "valid" else 0,
        )
        for (book, number, doc_type), (order_book, verdict) in reference.run(
            MULTI_BOOK_SETTINGS
        ).items()
        for headers in [
            find(
                reference.b["doc_header"],
                talonario=book,
                n_comp=number,
                t_comp=doc_type,
            )
        ]
    ]
    assert {row[3] for row in expected} == {105, 106, 110}
    assert to_multiset(
        sync_several_order_books(spark, companies.write(tmp_path))
    ) == to_multiset(expected)


def test_rejected_note_is_reported_once_and_imported_after_repair(spark, trial):
    first_run = run_sync(trial.source, trial.store, trial.settings)
    idle_run = run_sync(trial.source, trial.store, trial.settings)
    with trial.store.transaction() as transaction:
        transaction.append(
            "article", spark.sql("SELECT 'WASHER' AS cod_articu, 8L AS id_sta11")
        )
    retry_run = run_sync(
        trial.source,
        trial.store,
        replace(trial.settings, run_time=datetime(2024, 6, 2, 9)),
    )

    assert first_run.documents == {"valid": 2, "rejected_new": 1, "rejected_known": 0}
    assert idle_run.documents == {"valid": 0, "rejected_new": 0, "rejected_known": 1}
    assert retry_run.documents == {"valid": 1, "rejected_new": 0, "rejected_known": 0}
    assert get_published_header_keys(trial) == [
        ("R1", "00000041", 501),
        ("R2", "00000043", 503),
        ("R3", "00000042", 502),
    ]
    snapshot = trial.store.snapshot()
    assert to_multiset(snapshot["stock"]) == to_multiset([("NUT", "01", -4)])
    assert to_multiset(snapshot["run_log"].select("line")) == to_multiset(
        [("01/06/2024 14:05:00.000 - Hay errores en el remito R2",)]
    )
    assert (
        sorted(row.recipient for row in snapshot["outbox"].collect())
        == trial.settings.recipient_list
    )
    assert sorted(
        to_multiset(
            snapshot["run_trace"].select(
                "run_no", "run_time", "order_books", "rows_inserted"
            )
        )
    ) == [
        (1, trial.settings.run_time, "105", 7),
        (2, trial.settings.run_time, "105", 0),
        (3, datetime(2024, 6, 2, 9), "105", 3),
    ]


@pytest.mark.parametrize(
    ("mode", "stock", "lots"),
    [(StockMode.RECOMPUTE, -2, -2), (StockMode.INCREMENTAL, 48, 8)],
)
def test_published_lines_are_not_posted_twice(spark, tmp_path, mode, stock, lots):
    lot_key = {"cod_articu": "NUT", "cod_deposi": "01", "n_partida": "L1"}
    companies = (
        Companies().with_masters().note(1).add("A", "lot_stock", **lot_key, cantidad=10)
    )
    companies.add(
        "B", "lot_line", **lot_key, **internal_key(1), n_rengl_s=1, cantidad=2
    )
    sandbox = Sandbox(spark, companies.write(tmp_path))

    result = run_sync(
        sandbox.source, sandbox.store, replace(sandbox.settings, stock_mode=mode)
    )
    with sandbox.store.transaction() as transaction:
        assert post_lines(
            transaction, transaction.before.published("doc_line"), result.run_no
        ).isEmpty()

    snapshot = sandbox.store.snapshot()
    assert (
        snapshot["stock"].first().cant_stock,
        snapshot["lot_stock"].first().cantidad,
    ) == (stock, lots)


def test_audit_records_all_parameters(spark, tangle_folder):
    audit_df = run_audit(spark, tangle_folder)
    assert_matches_sql(
        audit_df.drop("source_name"), build_statement("first_run_record"), tangle_folder
    )
    assert set(to_multiset(audit_df.select("source_name"))) == {(f"{tangle_folder}#B",)}


def test_failed_run_publishes_only_failure_notification(trial):
    def read_with_failing_prices(dataset):
        df = trial.source[dataset]
        error_expr = F.raise_error(F.concat(F.lit("disk full at "), "id_sta20")).cast(
            "decimal(22,7)"
        )
        return df.withColumn("precio", error_expr) if dataset == "doc_line" else df

    with pytest.raises(PySparkException, match="disk full"):
        run_sync(
            Company("broken", read_with_failing_prices), trial.store, trial.settings
        )

    snapshot = trial.store.snapshot()
    assert collect_datasets(snapshot, CHANGED_DATASETS) == collect_datasets(
        trial.destination, CHANGED_DATASETS
    )
    assert snapshot["run_trace"].isEmpty()
    [log_entry] = snapshot["run_log"].collect()
    assert (
        log_entry.line.startswith("01/06/2024 14:05:00.000 - ")
        and "disk full" in log_entry.line
    )
    assert [row.body.split("<br>")[0] for row in snapshot["outbox"].collect()] == [
        "Hay errores de conexion: "
    ] * 2
    assert len(list(Path(trial.store.root, "data").iterdir())) == 1


def test_task_retries_do_not_change_rows_or_counts(spark, tangle_folder):
    @F.udf("decimal(22,7)")
    def fail_on_first_attempt(value, line_id):
        if line_id > 500 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return value

    def read_with_task_failures(dataset):
        flaky_columns = {
            column: fail_on_first_attempt(column, "id_sta20")
            for column in ("cantidad", "precio")
        }
        return baseline_sandbox.source[dataset].withColumns(
            flaky_columns if dataset == "doc_line" else {}
        )

    baseline_sandbox = Sandbox(spark, tangle_folder)
    flaky_sandbox = Sandbox(spark, tangle_folder)
    result = run_sync(
        Company("unreliable", read_with_task_failures),
        flaky_sandbox.store,
        flaky_sandbox.settings,
    )

    assert result == run_sync(
        baseline_sandbox.source, baseline_sandbox.store, baseline_sandbox.settings
    )
    datasets = ["doc_header", "doc_line", "stock", "lot_stock"]
    assert collect_datasets(
        flaky_sandbox.store.snapshot(), datasets
    ) == collect_datasets(baseline_sandbox.store.snapshot(), datasets)


def test_interrupted_run_commits_nothing_and_consumes_no_sequence_numbers(trial):
    with pytest.raises(KeyboardInterrupt), trial.store.transaction() as transaction:
        publish(trial.plan, transaction)
        raise KeyboardInterrupt
    assert (
        list(Path(trial.store.root).glob("data/*/doc_header-*"))
        and get_published_header_keys(trial) == []
    )

    assert run_sync(trial.source, trial.store, trial.settings).run_no == 1
    assert get_published_header_keys(trial) == [
        ("R1", "00000041", 501),
        ("R3", "00000042", 502),
    ]


def test_max_internal_number_is_allocated_and_overflow_fails_run(spark, tmp_path):
    companies = (
        Companies()
        .with_masters()
        .note(1)
        .add("A", "doc_header", id_sta14=1, **internal_key(99_999_998))
    )
    assert (
        Sandbox(spark, companies.write(tmp_path)).plan.key_map.first().ncomp_in_s
        == "99999999"
    )

    sandbox = Sandbox(
        spark, Companies().note(2).note(3, article="WASHER").write(tmp_path)
    )
    with pytest.raises(InternalNumberOverflowError):
        publish(sandbox.plan, sandbox.store.begin())
    assert not Path(sandbox.store.root).exists()

    with pytest.raises(InternalNumberOverflowError):
        run_sync(sandbox.source, sandbox.store, sandbox.settings)
    snapshot = sandbox.store.snapshot()
    assert set(snapshot.manifest.parts) == {"run_log", "outbox"}
    assert (
        snapshot["outbox"].first().body
        == "Hay errores generales: <br>Error en el codigo<br><br><br>Saludos"
    )


def test_settings_are_validated():
    with pytest.raises(ValueError, match="order book"):
        SyncSettings(order_books=())
    with pytest.raises(ValueError, match="reset policy"):
        SyncSettings((1,), reset_policy="weekly")
    with pytest.raises(ValueError, match="zone"):
        replace(SANDBOX_SETTINGS, run_time=datetime.now(timezone.utc))
    duplicate_recipients = " a@example.invalid;;b@example.invalid; a@example.invalid"
    assert SyncSettings((1,), duplicate_recipients).recipient_list == [
        "a@example.invalid",
        "b@example.invalid",
    ]
