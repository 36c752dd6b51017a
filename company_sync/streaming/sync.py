"""Incrementally sync the destination from a stream of delivery links."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from company_sync.keys import INTERNAL_KEY
from company_sync.operators.detection import filter_order_book_links
from company_sync.operators.joins import having, lacking, union_all
from company_sync.plans.run import run_sync
from company_sync.settings import (
    PAUSE_SECONDS,
    POLL_INTERVAL_SECONDS,
    ResetPolicy,
    SyncSettings,
)
from company_sync.sources.company import Company
from company_sync.sources.scratch import Scratch
from company_sync.sources.store import Store
from company_sync.streaming.sinks import create_stream_writer

MAX_ATTEMPTS = 12

logger = logging.getLogger(__name__)


def start_sync(
    links: DataFrame,
    open_source: Callable[[], Company],
    store: Store,
    settings: SyncSettings,
    *,
    headers: DataFrame | None = None,
    poll_seconds: float | None = POLL_INTERVAL_SECONDS,
    retry_seconds: float = PAUSE_SECONDS,
    max_attempts: int = MAX_ATTEMPTS,
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Start a query that syncs the pending documents referenced by each micro-batch of `links`.

    Links act only as triggers: all rows are read from the source, which is reopened for each batch to
    pick up its latest files. Sync runs are idempotent, so duplicate links and replayed batches are
    safe. A batch sees only a subset of the pending documents and therefore never resets the ledger.
    A failed batch is retried after `retry_seconds`; after `max_attempts` the query stops, and the
    batch is reprocessed on restart.

    A link that arrives before its header is buffered in the store and retried with each later batch.
    If a stream of the source's `headers` is provided, new headers also trigger a batch.
    """

    def sync_batch(batch_df: DataFrame, batch_id: int) -> None:
        for attempt in range(1, max_attempts + 1):
            try:
                with Scratch(store.spark) as scratch:
                    run_settings = replace(
                        settings, run_time=clock(), reset_policy=ResetPolicy.NEVER
                    )
                    _run_with_waiting_links(
                        filter_order_book_links(batch_df, settings),
                        open_source(),
                        store,
                        run_settings,
                        scratch,
                    )
                return
            except Exception:
                if attempt == max_attempts:
                    raise
                logger.exception(
                    "batch %d failed; trying again in %g seconds",
                    batch_id,
                    retry_seconds,
                )
                time.sleep(retry_seconds)

    triggers = filter_order_book_links(links, settings).select(
        *INTERNAL_KEY, "talon_ped"
    )
    if headers is not None:
        triggers = union_all([triggers, headers.select(*INTERNAL_KEY)])
    return (
        create_stream_writer(triggers, store, "sync", poll_seconds)
        .foreachBatch(sync_batch)
        .start()
    )


def _run_with_waiting_links(
    links: DataFrame,
    source: Company,
    store: Store,
    settings: SyncSettings,
    scratch: Scratch,
) -> None:
    """Sync new and buffered links, then buffer those that still have no header.

    ``waiting_links`` is updated only after the sync, so a batch that fails in between sees the same links on retry.
    """
    candidate_links = scratch.keep(
        links.unionByName(store.snapshot()["waiting_links"]).dropna().distinct(),
        "links",
    )
    run_sync(source, store, settings, candidate_links)
    with store.transaction() as transaction:
        matched_headers = having(source["doc_header"], candidate_links, INTERNAL_KEY)
        transaction.replace(
            "waiting_links", lacking(candidate_links, matched_headers, INTERNAL_KEY)
        )
