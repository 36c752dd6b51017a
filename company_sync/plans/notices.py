"""Send outbox notices through a transport and record which were delivered."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from company_sync.functions.quantities import coalesce_zero
from company_sync.functions.times import timestamp_ntz_literal
from company_sync.operators.joins import picked_by
from company_sync.sources.company import Company, Destination
from company_sync.sources.scratch import Scratch

#: Takes outbox rows and returns the ``notice_id`` of those delivered successfully. The result is evaluated once.
Transport = Callable[[DataFrame], DataFrame]

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DispatchResult:
    """Counts of attempted and successful notice deliveries."""

    n_offered: int
    n_delivered: int


def dispatch_notices(
    destination: Destination, transport: Transport, now: datetime
) -> DispatchResult:
    """Make one delivery attempt for each published, undelivered notice. Failures are retried on the next dispatch.

    Attempts are committed before the transport is called, and deliveries afterwards. A delivered notice is
    resent only if a task or the job fails in between; its id is stable, so the transport can deduplicate
    on it. Dispatches must not overlap, but sync runs may execute concurrently with one.
    """
    with Scratch(destination.spark) as scratch:
        with destination.transaction() as read_transaction:
            outbox = read_transaction.before["outbox"]
            delivered = read_transaction.before["notice_deliveries"]
            pending_ids = scratch.keep(
                outbox.select("notice_id").join(delivered, "notice_id", "left_anti"),
                "undelivered",
            )
            pending, n_attempted = scratch.keep_measured(
                picked_by(outbox, pending_ids, ["notice_id"]), "notices", F.count("*")
            )
        if not n_attempted:
            return DispatchResult(0, 0)
        with destination.transaction() as transaction:
            transaction.append(
                "notice_offers",
                pending.select(
                    "notice_id", timestamp_ntz_literal(now).alias("offered_at")
                ),
            )
        sent = pending.join(
            scratch.keep(transport(pending).select("notice_id"), "accepted"),
            "notice_id",
            "left_semi",
        )
        with destination.transaction() as transaction:
            deliveries = sent.select(
                "notice_id", timestamp_ntz_literal(now).alias("sent_at")
            )
            return DispatchResult(
                n_attempted, transaction.append("notice_deliveries", deliveries).count
            )


def make_per_row_transport(send: Callable[[Row], object]) -> Transport:
    """Create a transport that calls `send` for each notice on the executors. `send` signals failure by raising."""

    def try_send(notice: Row) -> bool:
        try:
            send(notice)
        except Exception:
            logger.exception(
                "notice %s to %s was refused", notice.notice_id, notice.recipient
            )
            return False
        return True

    # Mark the UDF nondeterministic so Spark evaluates it once per row and doesn't move it in the plan.
    return lambda notices: notices.filter(
        F.udf(try_send, "boolean", useArrow=False).asNondeterministic()(F.struct("*"))
    )


def get_delivery_status(destination: Company) -> DataFrame:
    """Return each outbox notice with ``n_attempts`` and ``sent_at``, which is null until it is delivered."""
    attempt_counts = (
        destination["notice_offers"]
        .groupBy("notice_id")
        .agg(F.count("*").alias("n_attempts"))
    )
    return (
        destination["outbox"]
        .join(attempt_counts, "notice_id", "left")
        .join(destination["notice_deliveries"], "notice_id", "left")
        .withColumn("n_attempts", coalesce_zero("n_attempts").cast("int"))
    )
