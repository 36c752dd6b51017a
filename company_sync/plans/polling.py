"""Run the sync job unattended on a polling interval."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from datetime import datetime

from company_sync.plans.refresh import refresh_masters
from company_sync.plans.run import RunResult, reporting_failure, run_sync
from company_sync.settings import PAUSE_SECONDS, POLL_INTERVAL_SECONDS, SyncSettings
from company_sync.sources.company import Company
from company_sync.sources.store import Store

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Timer:
    """Polling schedule: wait `poll_seconds` after each poll, plus a `pause_seconds` backoff after a failure."""

    poll_seconds: float = POLL_INTERVAL_SECONDS
    pause_seconds: float = PAUSE_SECONDS
    now: Callable[[], datetime] = datetime.now
    sleep: Callable[[float], None] = time.sleep


@dataclass(frozen=True)
class PollOutcome:
    """The start time and result of a poll. `result` is None if the poll failed."""

    time: datetime
    result: RunResult | None


def poll(
    job: Callable[[SyncSettings], RunResult],
    settings: SyncSettings,
    timer: Timer = Timer(),
) -> Iterator[PollOutcome]:
    """Run `job` repeatedly with the current time as its run time, yielding outcomes while the caller iterates."""
    while True:
        run_settings = replace(settings, run_time=timer.now())
        try:
            result = job(run_settings)
        except Exception:
            logger.exception("the poll at %s failed", run_settings.run_time)
            result = None
        yield PollOutcome(run_settings.run_time, result)
        timer.sleep(timer.poll_seconds + (timer.pause_seconds if result is None else 0))


def keep_in_step(
    open_source: Callable[[], Company],
    store: Store,
    settings: SyncSettings,
    timer: Timer = Timer(),
    open_masters: Callable[[], Company] | None = None,
) -> Iterator[PollOutcome]:
    """Continuously sync a source into a store using `poll`.

    Each poll reopens the source and validates all pending documents, so rejected notes are retried and
    files may arrive in any order. If `open_masters` is given, the destination's master data is refreshed
    from it first. A failed poll writes a log entry and a notice.
    """

    def job(run_settings: SyncSettings) -> RunResult:
        with reporting_failure(store, run_settings):
            source = open_source()
            if open_masters:
                refresh_masters(store, open_masters())
        return run_sync(source, store, run_settings)

    return poll(job, settings, timer)
