"""Sandbox environment for running the queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from company_sync.plans.imports import ImportPlan
from company_sync.plans.run import write_changes
from company_sync.settings import SyncSettings
from company_sync.sources.extracts import DESTINATION_CODE, SOURCE_CODE, Extracts
from company_sync.sources.scratch import Scratch
from company_sync.sources.store import Store

# Use a fixed run time and undeliverable placeholder addresses so that sandbox runs are deterministic.
SANDBOX_SETTINGS = SyncSettings(
    order_books=(105,),
    recipients="stock@example.invalid;ventas@example.invalid",
    run_time=datetime(2024, 6, 1, 14, 5),
)


class Sandbox:
    """Source and destination companies read from extracts, with a new, empty store layered over the destination."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: SyncSettings = SANDBOX_SETTINGS,
    ):
        self.settings = settings
        self.extracts = Extracts(spark, folder)
        self.source = self.extracts.company(SOURCE_CODE)
        self.destination = self.extracts.company(DESTINATION_CODE)
        self.companies = self.extracts.all_companies()
        self.scratch = Scratch(spark)
        self.store = Store(
            spark, self.scratch.new_path("destination"), self.destination
        )
        self.plan = ImportPlan(
            self.source, self.store.snapshot(), settings, self.scratch
        )

    def publish(self, dataset: str) -> DataFrame:
        """Commit a run's changes to a single dataset and return the rows as written."""
        with self.store.transaction() as transaction:
            return write_changes(self.plan, transaction, dataset).rows
