"""Streaming sinks that commit each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from company_sync.operators.joins import having
from company_sync.sources.scratch import Scratch
from company_sync.sources.store import Store, StoreTransaction


def create_stream_writer(
    stream_df: DataFrame, store: Store, name: str, poll_seconds: float | None
) -> DataStreamWriter:
    """Create a writer that triggers every `poll_seconds`, or processes available data and stops if it is None.

    The checkpoint is kept inside the store because batch IDs are only meaningful when the two stay together.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{store.root}/streams/{name}"
    )
    if poll_seconds is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{poll_seconds} seconds")


def publish_batches(
    stream_df: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[DataFrame, StoreTransaction], object],
    poll_seconds: float | None,
) -> StreamingQuery:
    """Start a streaming query that calls `write_batch` on each micro-batch inside a store transaction.

    The batch ID is committed atomically with the batch's changes, so batches replayed by Spark are skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(store.spark) as scratch, store.transaction() as transaction:
            if transaction.claim_batch(name, batch_id):
                write_batch(scratch.keep(batch_df, "batch"), transaction)

    return (
        create_stream_writer(stream_df, store, name, poll_seconds)
        .foreachBatch(commit_batch)
        .start()
    )


def lookup_batch_state(
    state_df: DataFrame, batch_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the state rows that match the batch on `join_keys`, which must include ``ncomp_in_s``.

    New rows mostly have high ``ncomp_in_s`` values, so the lower bound enables Parquet data skipping on older files.
    """
    return having(
        state_df.filter(
            F.col("ncomp_in_s") >= batch_df.agg(F.min("ncomp_in_s")).scalar()
        ),
        batch_df,
        join_keys,
    )
