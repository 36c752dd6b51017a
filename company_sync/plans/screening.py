"""First stage of a run: detect pending documents and validate them for import."""

from __future__ import annotations

from collections.abc import Callable
from datetime import time

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from company_sync.concurrency import shared_property, run_concurrently
from company_sync.functions.quantities import coalesce_zero
from company_sync.keys import DOCUMENT_KEY
from company_sync.operators import detection, ledger, parties, validation
from company_sync.operators.findings import (
    ValidationResults,
    PartyValidationErrors,
    validate_lines,
    validate_parties,
)
from company_sync.operators.joins import hint_shuffle_if_large, union_all
from company_sync.settings import ResetPolicy, SyncSettings
from company_sync.sources.company import Company
from company_sync.sources.scratch import Scratch

# Exclusive end of the time window in which a midnight reset can run.
MIDNIGHT_WINDOW_END = time(0, 6)


class Screening:
    """Read-only detection and validation of all pending documents in one batch.

    Each step is evaluated lazily on first access. Shared intermediate results are materialized in
    `scratch` to avoid rescanning the large tables. `links` restricts the screening to the pending
    documents of those delivery links.
    """

    def __init__(
        self,
        source: Company,
        destination: Company,
        settings: SyncSettings,
        scratch: Scratch,
        links: DataFrame | None = None,
    ):
        self.source = source
        self.destination = destination
        self.settings = settings
        self.scratch = scratch
        self._links = links

    @shared_property
    def pending(self) -> DataFrame:
        """Linked headers missing from the destination, including those without a book or number."""
        return detection.pending_headers(
            self.source, self.destination, self.settings, self._links
        )

    @shared_property
    def reset_is_due(self) -> bool:
        """Whether the reset policy requires this run to clear the error ledger (at most once a day)."""
        policy = self.settings.reset_policy
        now = self.settings.run_time
        if policy == ResetPolicy.NEVER or (
            policy != ResetPolicy.DAILY and now.time() >= MIDNIGHT_WINDOW_END
        ):
            return False
        if ledger.get_last_reset_date(self.destination) == now.date():
            return False
        return policy != ResetPolicy.WHEN_IDLE or self.pending.isEmpty()

    @shared_property
    def documents(self) -> DataFrame:
        """The pending documents, each with the minimum ``order_book`` of its linked orders."""
        return self.scratch.keep(detection.pending_documents(self.pending), "documents")

    @shared_property
    def headers(self) -> DataFrame:
        """All headers of the pending documents."""
        return self.scratch.keep(
            detection.get_document_headers(self.source, self.documents), "headers"
        )

    @shared_property
    def lines(self) -> DataFrame:
        """All lines of the pending documents."""
        return detection.get_document_lines(self.source, self.headers)

    @shared_property
    def deliveries(self) -> DataFrame:
        """The customers and delivery address codes of the pending documents."""
        return parties.deliveries(self.headers, self.source)

    @shared_property
    def customer_matches(self) -> DataFrame:
        """The mapping from source customers to destination customers."""
        return self.scratch.keep(
            parties.customer_matches(self.source, self.destination), "customer_matches"
        )

    @shared_property
    def customers(self) -> DataFrame:
        """The resolved destination customer for each pending document that has a match."""
        return parties.resolve_customers(
            *self._together(lambda: self.headers, lambda: self.customer_matches)
        )

    def customer_candidates(self) -> DataFrame:
        """Return `customers` with the number of candidates that share each customer's name."""
        return parties.customer_candidates(
            *self._together(lambda: self.headers, lambda: self.customer_matches)
        )

    def address_candidates(self) -> DataFrame:
        """Return `customers` with the resolved destination address and the number of candidate address IDs."""
        customers = self.scratch.keep(self.customers, "customers")
        return parties.address_candidates(customers, self.deliveries, self.destination)

    @shared_property
    def findings(self) -> ValidationResults:
        """The validation errors of all pending documents."""
        return self._explain(lambda: self.headers)

    def findings_of(self, documents: DataFrame) -> ValidationResults:
        """Return the validation errors for a subset of pending documents, given as distinct document keys."""
        return self._explain(
            lambda: self.headers.join(
                hint_shuffle_if_large(documents), DOCUMENT_KEY, "left_semi"
            )
        )

    @property
    def verdicts(self) -> DataFrame:
        """Each pending document with its ``order_book`` and ``verdict``."""
        return self._counted_verdicts[0]

    @property
    def verdict_counts(self) -> dict[str, int]:
        """The number of pending documents by verdict."""
        return self._counted_verdicts[1].asDict()

    @shared_property
    def valid_headers(self) -> DataFrame:
        """The headers of the documents that pass validation."""
        valid_documents = self.verdicts.filter("verdict = 'valid'")
        return self.headers.join(
            hint_shuffle_if_large(valid_documents), DOCUMENT_KEY, "left_semi"
        )

    def verdict_report(self) -> DataFrame:
        """Return each document's verdict with its error, header and line counts."""
        one = F.lit(1)
        count_dfs = [
            self.findings.error_counts(),
            self.headers.select(*DOCUMENT_KEY, one.alias("n_headers")),
            self.lines.select(*DOCUMENT_KEY, one.alias("n_lines")),
        ]
        count_cols = ["n_errors", "n_headers", "n_lines"]
        totals = (
            union_all(count_dfs)
            .groupBy(*DOCUMENT_KEY)
            .agg(*(coalesce_zero(F.sum(name)).alias(name) for name in count_cols))
        )
        return validation.with_verdict(
            totals, F.col("n_errors") > 0, self.destination["error_ledger"]
        ).select(*DOCUMENT_KEY, "verdict", *count_cols)

    @shared_property
    def _counted_verdicts(self) -> tuple[DataFrame, Row]:
        invalid_lines, common_addresses = self._together(
            lambda: validation.find_invalid_lines(self.lines, self.destination),
            lambda: self.scratch.keep(
                validation.get_common_addresses_by_name(self.destination),
                "offered_addresses",
            ),
        )
        invalid_dfs = [
            invalid_lines,
            validation.find_invalid_deliveries(
                self.deliveries, self.source, common_addresses
            ),
        ]
        verdicts = validation.verdicts(
            self.documents, invalid_dfs, self.destination["error_ledger"]
        )
        counts = F.struct(
            *(
                F.count_if(F.col("verdict") == name).alias(name)
                for name in validation.VERDICTS
            )
        )
        return self.scratch.keep_measured(verdicts, "verdicts", counts)

    def _explain(self, get_headers: Callable[[], DataFrame]) -> ValidationResults:
        deliveries, matches = self._together(
            lambda: self.scratch.keep(
                parties.deliveries(get_headers(), self.source).distinct(), "deliveries"
            ),
            lambda: self.customer_matches,
        )
        party_errors, line_errors = self._together(
            lambda: self.scratch.keep(
                validate_parties(deliveries, matches, self.destination),
                "party_findings",
            ),
            lambda: validate_lines(
                detection.get_document_lines(self.source, get_headers()),
                self.destination,
            ),
        )
        return ValidationResults(
            line_errors,
            PartyValidationErrors(
                party_errors, deliveries, self.destination, self.scratch
            ),
        )

    def _together(self, *steps: Callable[[], DataFrame]) -> list[DataFrame]:
        return run_concurrently(self.scratch.spark, *steps)
