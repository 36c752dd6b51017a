"""Synchronize delivery notes between two companies using Spark."""

from company_sync.plans.imports import ImportPlan
from company_sync.plans.notices import dispatch_notices
from company_sync.plans.polling import Timer, keep_in_step
from company_sync.plans.refresh import refresh_destination
from company_sync.plans.run import RunResult, run_sync
from company_sync.plans.screening import Screening
from company_sync.session import build_session
from company_sync.settings import ResetPolicy, StockMode, SyncSettings
from company_sync.sources.company import Company
from company_sync.sources.extracts import Extracts
from company_sync.sources.scratch import Scratch
from company_sync.sources.store import Store

__all__ = [
    "Company",
    "Extracts",
    "ImportPlan",
    "ResetPolicy",
    "RunResult",
    "Scratch",
    "Screening",
    "StockMode",
    "Store",
    "SyncSettings",
    "Timer",
    "build_session",
    "dispatch_notices",
    "keep_in_step",
    "refresh_destination",
    "run_sync",
]
