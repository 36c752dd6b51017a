"""Configuration for a sync run."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from enum import Enum

# The interval between polls, and the backoff after a failed poll.
POLL_INTERVAL_SECONDS = 60.0
PAUSE_SECONDS = 300.0


class ResetPolicy(str, Enum):
    """When a poll clears the error ledger so that rejections are reported again."""

    WHEN_IDLE = "when-idle"
    AT_MIDNIGHT = "at-midnight"
    DAILY = "daily"
    NEVER = "never"


class StockMode(str, Enum):
    """How a run updates the stored stock balances."""

    RECOMPUTE = "recompute"
    INCREMENTAL = "incremental"


@dataclass(frozen=True)
class SyncSettings:
    """Document filters, run time, notification recipients and update policies for a sync run.

    Attributes:
        order_books: Only documents that deliver an order from one of these books are copied.
        recipients: Notification addresses, separated by ``;``.
        run_time: Timezone-naive local time of the run, like all ERP timestamps.
        document_type: The type of document to copy; ``REM`` is a delivery note.
        reset_policy: ``WHEN_IDLE`` clears the ledger just after midnight if nothing is pending;
            ``AT_MIDNIGHT`` does so even with pending documents, and ``DAILY`` on each day's first poll at any hour.
        stock_mode: ``RECOMPUTE`` sums the full history of each affected article, which also corrects drift;
            ``INCREMENTAL`` adds the imported movements to the stored balances without reading the history.
    """

    order_books: tuple[int, ...]
    recipients: str = ""
    run_time: datetime = field(default_factory=datetime.now)
    document_type: str = "REM"
    reset_policy: ResetPolicy = ResetPolicy.WHEN_IDLE
    stock_mode: StockMode = StockMode.RECOMPUTE

    def __post_init__(self) -> None:
        if not self.order_books:
            raise ValueError("at least one order book is needed")
        if self.reset_policy not in list(ResetPolicy):
            raise ValueError(f"{self.reset_policy!r} is no reset policy")
        if self.stock_mode not in list(StockMode):
            raise ValueError(f"{self.stock_mode!r} is no stock mode")
        if self.run_time.tzinfo is not None:
            raise ValueError("run_time is local time and takes no zone")

    @property
    def recipient_list(self) -> list[str]:
        """The deduplicated recipients, in their original order."""
        addresses = (address.strip() for address in self.recipients.split(";"))
        return list(dict.fromkeys(address for address in addresses if address))
