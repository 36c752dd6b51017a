"""Tests for the error ledger's reset policies and cleanup."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from company_sync import ResetPolicy, Screening, run_sync
from company_sync.operators.ledger import get_last_reset_date
from company_sync.plans.rejections import clean_ledger, reset_ledger
from company_sync.queries.runs import sync_run, sync_summary
from company_sync.queries.trial import Sandbox
from tests.support import Companies, to_multiset, internal_key


def add_ledger_entries(companies, *document_numbers):
    for number in document_numbers:
        companies.add(
            "A",
            "error_ledger",
            talonario=1,
            n_comp=number,
            t_comp="REM",
            fecha=datetime(2024, 5, 1),
        )
    return companies


def run_ledger_reset(sandbox, run_time, policy=ResetPolicy.WHEN_IDLE):
    settings = replace(sandbox.settings, run_time=run_time, reset_policy=policy)
    with sandbox.store.transaction() as transaction:
        return reset_ledger(
            Screening(sandbox.source, transaction.before, settings, sandbox.scratch),
            transaction,
        ).was_reset


def test_idle_reset_runs_once_a_day_in_first_six_minutes(spark, tmp_path):
    sandbox = Sandbox(
        spark, add_ledger_entries(Companies(), "R1", "R1", None).write(tmp_path)
    )

    assert not run_ledger_reset(sandbox, datetime(2024, 6, 1, 0, 6))
    assert not run_ledger_reset(sandbox, datetime(2024, 6, 1, 12), "when-idle")
    assert not run_ledger_reset(sandbox, datetime(2024, 6, 1, 0, 1), ResetPolicy.NEVER)
    assert sandbox.store.snapshot()["error_ledger"].count() == 3
    assert run_ledger_reset(sandbox, datetime(2024, 6, 1, 0, 0))
    assert not run_ledger_reset(sandbox, datetime(2024, 6, 1, 0, 1))
    assert run_ledger_reset(sandbox, datetime(2024, 6, 2, 0, 5, 59, 999_999))

    snapshot = sandbox.store.snapshot()
    assert (
        snapshot["error_ledger"].isEmpty()
        and snapshot["error_ledger"].dtypes
        == sandbox.destination["error_ledger"].dtypes
    )
    assert get_last_reset_date(snapshot) == date(2024, 6, 2)


@pytest.mark.parametrize("book", [1, None])
def test_any_pending_header_blocks_idle_reset(spark, tmp_path, book):
    sandbox = Sandbox(
        spark,
        add_ledger_entries(Companies().note(1, talonario=book), "R1").write(tmp_path),
    )
    assert not run_ledger_reset(sandbox, datetime(2024, 6, 1, 0, 3))


def test_idle_run_at_midnight_resets_ledger(spark, tmp_path):
    sandbox = Sandbox(spark, add_ledger_entries(Companies(), "R1").write(tmp_path))
    run_sync(
        sandbox.source,
        sandbox.store,
        replace(sandbox.settings, run_time=datetime(2024, 6, 1, 0, 3)),
    )
    assert sandbox.store.snapshot()["error_ledger"].isEmpty()


def test_daily_policy_notifies_once_a_day(spark, tmp_path):
    sandbox = Sandbox(
        spark,
        add_ledger_entries(
            Companies().with_masters().note(1, article=None), "R1", "R9"
        ).write(tmp_path),
    )
    # In the test time zone, DST starts on 2024-09-08 and clocks skip from 00:00 to 01:00.
    run_times = [
        datetime(2024, 9, 7, 8),
        datetime(2024, 9, 7, 9),
        datetime(2024, 9, 8, 0, 30, 0, 250_000),
    ]
    for run_time in run_times:
        settings = replace(
            sandbox.settings, run_time=run_time, reset_policy=ResetPolicy.DAILY
        )
        run_sync(
            sandbox.source,
            sandbox.store,
            replace(settings, recipients="stock@example.invalid"),
        )

    snapshot = sandbox.store.snapshot()
    assert to_multiset(snapshot["error_ledger"]) == to_multiset(
        [(1, "R1", "REM", run_times[2])]
    )
    assert to_multiset(snapshot["outbox"].select("run_time")) == to_multiset(
        [(run_times[0],), (run_times[2],)]
    )
    assert max(row.line for row in snapshot["run_log"].collect()).startswith(
        "08/09/2024 00:30:00.250 - "
    )
    assert sorted(row.run_time for row in snapshot["run_trace"].collect()) == run_times


def test_run_and_dry_run_counts_account_for_reset(spark, tmp_path):
    extracts_path = add_ledger_entries(
        Companies().note(1).note(2), "R1", "R1", "R9"
    ).write(tmp_path)
    settings = replace(
        Sandbox(spark, extracts_path).settings, reset_policy=ResetPolicy.DAILY
    )
    assert ("error_ledger", 3, 2, 0, 2) in to_multiset(
        sync_run(spark, extracts_path, settings)
    )
    assert ("error_ledger", "insert", 2) in to_multiset(
        sync_summary(spark, extracts_path, settings)
    )


def test_cleanup_retains_entries_for_pending_notes(spark, tmp_path):
    companies = Companies().with_masters().note(1).note(2, article="WASHER").note(3)
    companies.add(
        "A",
        "doc_header",
        id_sta14=1,
        talonario=2,
        n_comp="R3",
        t_comp="REM",
        **internal_key(1),
    )
    sandbox = Sandbox(
        spark,
        add_ledger_entries(companies, "R1", "R2", "R2", "R3", "R4", None).write(
            tmp_path
        ),
    )
    with sandbox.store.transaction() as transaction:
        clean_ledger(sandbox.plan, transaction)
    assert sorted(
        row.n_comp for row in sandbox.store.snapshot()["error_ledger"].collect()
    ) == ["R1", "R2", "R2"]
