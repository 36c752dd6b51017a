"""Streaming alerts for new delivery notes, invalid lines, and daily rejection notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from company_sync.concurrency import parallel_map
from company_sync.functions.times import to_calendar_date
from company_sync.keys import DOCUMENT_KEY, DOCUMENT_NUMBER, INTERNAL_KEY, STOCK_KEY
from company_sync.operators import detection, ledger
from company_sync.operators.joins import having, lacking, union_all
from company_sync.operators.validation import find_invalid_lines
from company_sync.settings import POLL_INTERVAL_SECONDS, SyncSettings
from company_sync.sources.schemas import SCHEMAS
from company_sync.sources.store import Store, StoreTransaction
from company_sync.streaming.sinks import (
    publish_batches,
    lookup_batch_state,
    create_stream_writer,
)


def start_pending_queue(
    headers_df: DataFrame,
    links_df: DataFrame,
    store: Store,
    settings: SyncSettings,
    poll_seconds: float | None = POLL_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Append each new delivery note to ``pending_queue`` once its header and an order link have both arrived.

    Only unmatched headers and links are buffered as state, and only their keys are stored.
    """
    input_streams = [
        detection.filter_delivery_notes(headers_df, settings).select(
            *INTERNAL_KEY, *DOCUMENT_KEY
        ),
        detection.filter_order_book_links(links_df, settings).select(
            *INTERNAL_KEY, "talon_ped"
        ),
    ]

    def enqueue_pending_notes(
        batch_df: DataFrame, transaction: StoreTransaction
    ) -> None:
        snapshot = transaction.before
        new_notes_df = batch_df.filter("talon_ped IS NULL").drop("talon_ped")
        new_links_df = (
            batch_df.filter("talon_ped IS NOT NULL").select(*INTERNAL_KEY).distinct()
        )
        # Filter the large state tables to this batch's keys first, so they are scanned but not shuffled.
        all_notes_df = new_notes_df.unionByName(
            lookup_batch_state(snapshot["unlinked_notes"], batch_df, INTERNAL_KEY)
        ).distinct()
        all_links_df = new_links_df.unionByName(
            lookup_batch_state(snapshot["early_links"], batch_df, INTERNAL_KEY)
        )
        queued_df = lookup_batch_state(
            snapshot["pending_queue"], batch_df, INTERNAL_KEY
        )
        synced_df = having(
            detection.get_synced_headers(snapshot, settings),
            all_notes_df,
            DOCUMENT_NUMBER,
        )
        newly_matched_df = lacking(
            having(all_notes_df, all_links_df, INTERNAL_KEY), queued_df, INTERNAL_KEY
        )
        pending_df = lacking(newly_matched_df, synced_df, DOCUMENT_NUMBER)
        dfs_to_append = {
            "pending_queue": detection.flag_reported(
                pending_df, snapshot["error_ledger"]
            ),
            "unlinked_notes": lacking(new_notes_df, all_links_df, INTERNAL_KEY),
            "early_links": lacking(new_links_df, all_notes_df, INTERNAL_KEY),
        }
        parallel_map(
            store.spark,
            lambda dataset: transaction.append(dataset, dfs_to_append[dataset]),
            dfs_to_append,
        )

    return publish_batches(
        union_all(input_streams).dropna(subset=INTERNAL_KEY),
        store,
        "pending_queue",
        enqueue_pending_notes,
        poll_seconds,
    )


def start_line_quarantine(
    lines_df: DataFrame,
    store: Store,
    poll_seconds: float | None = POLL_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Quarantine lines whose article or warehouse was missing from the destination when the stream started."""
    invalid_lines_df = find_invalid_lines(lines_df, store.snapshot()).selectExpr(
        "id_sta20",
        *INTERNAL_KEY,
        *STOCK_KEY,
        "NOT known_article AS missing_article",
        "NOT known_warehouse AS missing_warehouse",
    )
    writer = create_stream_writer(
        invalid_lines_df, store, "line_quarantine", poll_seconds
    )
    return writer.format("parquet").start(_quarantine_path(store))


def read_quarantined_lines(store: Store) -> DataFrame:
    """Read the quarantined lines. Spark's file sink exposes only committed micro-batches."""
    return store.spark.read.schema(SCHEMAS["line_quarantine"]).parquet(
        _quarantine_path(store)
    )


def start_daily_notices(
    rejections_df: DataFrame,
    store: Store,
    settings: SyncSettings,
    poll_seconds: float | None = POLL_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Append one notification to the outbox per delivery note, rejection date and recipient.

    ``daily_notices`` holds the deduplication state, keyed by note and calendar date. Each micro-batch
    checks only the state on or after its own earliest date.
    """
    notice_key = [*DOCUMENT_NUMBER, "notice_date"]
    dated_rejections_df = rejections_df.select(
        *DOCUMENT_NUMBER, to_calendar_date("fecha").alias("notice_date"), "fecha"
    ).dropna()

    def enqueue_notifications(
        batch_df: DataFrame, transaction: StoreTransaction
    ) -> None:
        notices_df = batch_df.groupBy(*notice_key).agg(
            F.min("fecha").alias("notified_at")
        )
        min_notice_date = batch_df.agg(F.min("notice_date")).scalar()
        existing_notices_df = transaction.before["daily_notices"].filter(
            F.col("notice_date") >= min_notice_date
        )
        result = transaction.append(
            "daily_notices",
            notices_df.join(existing_notices_df, notice_key, "left_anti"),
        )
        transaction.append(
            "outbox", ledger.build_reminder_notifications(result.rows, settings)
        )

    return publish_batches(
        dated_rejections_df, store, "daily_notices", enqueue_notifications, poll_seconds
    )


def _quarantine_path(store: Store) -> str:
    return f"{store.root}/line_quarantine"
