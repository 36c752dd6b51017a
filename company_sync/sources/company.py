"""Interfaces for reading and writing a company's datasets."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from company_sync.concurrency import once


class ConcurrentRun(RuntimeError):
    """Raised when another job has modified the destination since this job read it."""


class Company:
    """A company's datasets, accessed by name as in ``company["doc_line"]``; each is loaded lazily, only once."""

    def __init__(self, name: str, reader: Callable[[str], DataFrame]):
        self.name = name
        self._read = reader
        self._outcomes: dict[str, object] = {}

    def __getitem__(self, dataset: str) -> DataFrame:
        return once(self._outcomes, dataset, lambda: self._read(dataset))


@dataclass(frozen=True)
class WriteResult:
    """The result of a write: the stored rows and the number of rows inserted or updated."""

    rows: DataFrame
    count: int


class Transaction(Protocol):
    """A set of changes to multiple datasets that becomes visible to readers atomically.

    `before` is a snapshot of the company at the start of the transaction and excludes the transaction's own writes.
    """

    before: Company

    def append(self, dataset: str, df: DataFrame) -> WriteResult:
        """Append `df` to a dataset."""

    def replace(self, dataset: str, df: DataFrame) -> WriteResult:
        """Overwrite a dataset with `df`."""

    def revise(
        self, dataset: str, df: DataFrame, keys: DataFrame | None = None
    ) -> WriteResult:
        """Upsert `df`, replacing the rows that match its `REVISION_KEYS`, or those that match `keys` if given."""

    def update(
        self, dataset: str, values: DataFrame, column: str, add: bool = False
    ) -> WriteResult:
        """Set `column`, or increment it if `add`, on existing rows whose key is in `values`; return the updated rows."""


class Destination(Protocol):
    """A company that sync runs write to."""

    spark: SparkSession

    def transaction(self) -> AbstractContextManager[Transaction]:
        """Open a transaction that commits when the block exits, or rolls back if it raises."""
