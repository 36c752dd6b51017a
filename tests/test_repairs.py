"""Verify that each repair persists the changes it reports and is idempotent."""

import pytest
from company_sync.operators.balances import LOT_STOCK, STOCK
from company_sync.plans import postings
from company_sync.queries.trial import Sandbox
from tests.support import to_multiset, internal_key


@pytest.fixture
def trial(spark, tangle_folder):
    return Sandbox(spark, tangle_folder)


def run_repair_twice(sandbox, repair_fn):
    """Run a repair twice in separate transactions and return the rows reported by each run."""
    reports = []
    for _ in range(2):
        with sandbox.store.transaction() as transaction:
            reports.append(repair_fn(transaction).collect())
    return reports


def test_post_lines_is_idempotent(trial):
    lines_df = trial.source["doc_line"]
    first_report, second_report = run_repair_twice(
        trial, lambda transaction: postings.post_lines(transaction, lines_df, run_no=7)
    )

    assert first_report and not second_report
    stock_before = to_multiset(
        (row.cod_articu, row.cod_deposi, row.cant_stock_before) for row in first_report
    )
    stock_after = to_multiset(
        (row.cod_articu, row.cod_deposi, row.cant_stock) for row in first_report
    )
    assert (
        to_multiset(trial.store.snapshot()["stock"])
        == to_multiset(trial.destination["stock"]) - stock_before + stock_after
    )
