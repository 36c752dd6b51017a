"""Incrementally update stock balances from streams of movements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from company_sync.functions.quantities import total
from company_sync.keys import LINE_KEY, LOT_STOCK_KEY, STOCK_KEY
from company_sync.operators.balances import (
    compute_line_directions,
    compute_lot_balances,
    compute_stock_balances,
)
from company_sync.operators.joins import having, union_all
from company_sync.settings import POLL_INTERVAL_SECONDS
from company_sync.sources.schemas import get_columns
from company_sync.sources.store import Store, StoreTransaction
from company_sync.streaming.sinks import publish_batches, lookup_batch_state

LOT_MOVEMENT_COLUMNS = [*LINE_KEY, *LOT_STOCK_KEY, "cantidad"]


def start_live_stock(
    lines: DataFrame, store: Store, poll_seconds: float | None = POLL_INTERVAL_SECONDS
) -> StreamingQuery:
    """Start a query that maintains ``live_stock``, the balance per article and warehouse, from a stream of lines."""

    def upsert_balances(batch_df: DataFrame, transaction: StoreTransaction) -> None:
        partial_balances = [
            having(transaction.before["live_stock"], batch_df, STOCK_KEY),
            compute_stock_balances(batch_df),
        ]
        agg_exprs = total("saldo"), F.sum("n_movements"), F.max("last_fecha_mov")
        balances = union_all(partial_balances).groupBy(*STOCK_KEY).agg(*agg_exprs)
        transaction.revise("live_stock", balances.toDF(*get_columns("live_stock")))

    movements = lines.dropna(subset=STOCK_KEY).select(
        *STOCK_KEY, "tipo_mov", "cantidad", "fecha_mov"
    )
    return publish_batches(
        movements, store, "live_stock", upsert_balances, poll_seconds
    )


def start_live_lot_stock(
    lot_lines: DataFrame,
    lines: DataFrame,
    store: Store,
    poll_seconds: float | None = POLL_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Start a query that maintains ``live_lot_stock`` from separate streams of lot movements and lines.

    Lines determine the sign of each movement. A stream-stream join would hold all rows for a line key
    in one task and emit every pair. Instead, both sides are persisted in state tables, with lines
    pre-aggregated to one direction per line key. Each batch adds the incremental join result: new
    movements joined to all lines, plus previous movements joined to new lines.
    """
    tagged_streams = [
        lot_lines.dropna(subset=LOT_STOCK_KEY).select(
            *LOT_MOVEMENT_COLUMNS, F.lit(False).alias("is_line")
        ),
        lines.select(*LINE_KEY, "tipo_mov", F.lit(True).alias("is_line")),
    ]

    def upsert_balances(batch_df: DataFrame, transaction: StoreTransaction) -> None:
        snapshot = transaction.before
        new_movements = transaction.append(
            "seen_lot_lines",
            batch_df.filter("NOT is_line").select(*LOT_MOVEMENT_COLUMNS),
        ).rows
        new_directions = transaction.append(
            "seen_directions", compute_line_directions(batch_df.filter("is_line"))
        ).rows
        partial_directions = lookup_batch_state(
            snapshot["seen_directions"], new_movements, LINE_KEY
        ).unionByName(new_directions)
        all_directions = partial_directions.groupBy(*LINE_KEY).agg(
            F.sum("direction").alias("direction")
        )
        previous_movements = lookup_batch_state(
            snapshot["seen_lot_lines"], new_directions, LINE_KEY
        )
        deltas = compute_lot_balances(new_movements, all_directions).unionByName(
            compute_lot_balances(previous_movements, new_directions)
        )
        partial_balances = having(
            snapshot["live_lot_stock"], deltas, LOT_STOCK_KEY
        ).unionByName(deltas)
        transaction.revise(
            "live_lot_stock",
            partial_balances.groupBy(*LOT_STOCK_KEY).agg(total("saldo").alias("saldo")),
        )

    return publish_batches(
        union_all(tagged_streams).dropna(subset=LINE_KEY),
        store,
        "live_lot_stock",
        upsert_balances,
        poll_seconds,
    )
