"""Verify that streaming results match batch results regardless of arrival order, restarts and replays."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from company_sync import Extracts
from company_sync.queries.statements import build_statement
from company_sync.queries.streams import stream_pending_documents
from company_sync.queries.trial import Sandbox
from company_sync.streaming import alerts, stock
from company_sync.streaming.sync import start_sync
from tests.support import Companies, assert_matches_sql, to_multiset, run_duckdb_query


@pytest.fixture
def trial(spark, tangle_folder):
    return Sandbox(spark, tangle_folder)


def delete_last_checkpoint_commit(store):
    """Simulate a crash after a micro-batch is published but before Spark commits it to the checkpoint."""
    for commits_dir in Path(store.root).glob("streams/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def deliver_in_parts(spark, tangle, trial, tmp_path):
    """Return a function that delivers the rows in three random batches.

    The stream is started once per batch, with a simulated crash after the second.
    """

    def deliver_batches(start_query):
        batches = [Companies() for _ in range(3)]
        random_choice = random.Random(5).choice
        for dataset, rows in tangle.rows.items():
            for row in rows:
                random_choice(batches).rows[dataset].append(row)
        for batch in batches:
            start_query(Extracts(spark, batch.write(tmp_path))).awaitTermination()
            if batch is batches[1]:
                delete_last_checkpoint_commit(trial.store)
        return trial.store.snapshot()

    return deliver_batches


def test_pending_notes_are_enqueued_exactly_once(
    spark, trial, tangle_folder, deliver_in_parts
):
    def start_query(extracts):
        headers_df = extracts.stream("B", "doc_header")
        links_df = extracts.stream("B", "delivery_link")
        return alerts.start_pending_queue(
            headers_df, links_df, trial.store, trial.settings, None
        )

    for queue_df in (
        deliver_in_parts(start_query)["pending_queue"],
        stream_pending_documents(spark, tangle_folder),
    ):
        assert_matches_sql(
            queue_df, build_statement("pending_documents"), tangle_folder
        )


def test_invalid_lines_are_quarantined_exactly_once(
    trial, tangle_folder, deliver_in_parts
):
    deliver_in_parts(
        lambda extracts: alerts.start_line_quarantine(
            extracts.stream("B", "doc_line"), trial.store, None
        )
    )
    assert_matches_sql(
        alerts.read_quarantined_lines(trial.store),
        build_statement("stream_line_validation"),
        tangle_folder,
    )


def test_notifications_are_deduplicated_by_note_and_day(
    trial, tangle_folder, deliver_in_parts
):
    def start_query(extracts):
        return alerts.start_daily_notices(
            extracts.stream("A", "error_ledger"), trial.store, trial.settings, None
        )

    snapshot = deliver_in_parts(start_query)
    notices_df = snapshot["daily_notices"]
    outbox_rows = snapshot["outbox"].drop("talonario").collect()
    assert (
        len({row.notice_id for row in outbox_rows if None not in row})
        == 2 * notices_df.count()
    )
    _, expected = run_duckdb_query(
        build_statement("stream_notifications"), tangle_folder
    )
    assert to_multiset(notices_df.drop("notified_at")) == to_multiset(
        row[:3] for row in expected
    )
    assert set(to_multiset(notices_df.drop("notice_date"))) <= set(
        to_multiset(trial.destination["error_ledger"].drop("talonario"))
    )


def test_live_stock_counts_each_line_once(trial, tangle_folder, deliver_in_parts):
    snapshot = deliver_in_parts(
        lambda extracts: stock.start_live_stock(
            extracts.stream("A", "doc_line"), trial.store, None
        )
    )
    assert_matches_sql(
        snapshot["live_stock"], build_statement("stream_stock_balance"), tangle_folder
    )


def test_live_lot_stock_counts_each_joined_pair_once(
    trial, tangle_folder, deliver_in_parts
):
    def start_query(extracts):
        return stock.start_live_lot_stock(
            extracts.stream("A", "lot_line"),
            extracts.stream("A", "doc_line"),
            trial.store,
            None,
        )

    assert_matches_sql(
        deliver_in_parts(start_query)["live_lot_stock"],
        build_statement("stream_lot_balance"),
        tangle_folder,
    )


def run_streaming_sync(trial, source_factory=None, **options):
    """Run the streaming sync over the available delivery links and return the sorted destination header keys."""
    links_df = trial.extracts.stream("B", "delivery_link")
    source_factory = source_factory or (lambda: trial.extracts.company("B"))
    start_sync(
        links_df,
        source_factory,
        trial.store,
        trial.settings,
        poll_seconds=None,
        **options,
    ).awaitTermination()
    return sorted(
        to_multiset(trial.store.snapshot()["doc_header"].select("n_comp", "ncomp_in_s"))
    )


def test_late_duplicate_and_replayed_links_import_each_note_once(spark, tmp_path):
    companies = (
        Companies()
        .with_masters()
        .note(1, linked=False)
        .note(2)
        .note(3, article="WASHER")
    )
    sandbox = Sandbox(spark, companies.write(tmp_path))
    assert run_streaming_sync(sandbox, max_attempts=1) == [("R2", "00000001")]

    delete_last_checkpoint_commit(sandbox.store)
    Companies().link(1).link(2).link(3).note(4).write(tmp_path)
    assert run_streaming_sync(sandbox, max_attempts=1) == [
        ("R1", "00000002"),
        ("R2", "00000001"),
        ("R4", "00000003"),
    ]

    snapshot = sandbox.store.snapshot()
    assert to_multiset(snapshot["stock"]) == to_multiset([("NUT", "01", -6)])
    assert snapshot["error_ledger"].count() == 1 and snapshot["outbox"].count() == len(
        sandbox.settings.recipient_list
    )


def test_link_is_buffered_until_its_header_arrives(spark, tmp_path):
    sandbox = Sandbox(spark, Companies().with_masters().link(1).write(tmp_path))
    assert run_streaming_sync(sandbox, max_attempts=1) == []

    Companies().note(1, linked=False).link(2).write(tmp_path)
    assert run_streaming_sync(sandbox, max_attempts=1) == [("R1", "00000001")]
    assert to_multiset(sandbox.store.snapshot()["waiting_links"]) == to_multiset(
        [("RE", "00000002", 105)]
    )


def test_failed_batch_is_retried_without_data_loss(spark, tmp_path):
    sandbox = Sandbox(spark, Companies().with_masters().note(1).write(tmp_path))
    pending_errors = [OSError("source unreachable")] * 3

    def open_flaky_source():
        if pending_errors:
            raise pending_errors.pop()
        return sandbox.source

    with pytest.raises(StreamingQueryException, match="source unreachable"):
        run_streaming_sync(
            sandbox, open_flaky_source, retry_seconds=0.01, max_attempts=2
        )
    assert run_streaming_sync(
        sandbox, open_flaky_source, retry_seconds=0.01, max_attempts=2
    ) == [("R1", "00000001")]
