"""Commit changes to multiple Parquet datasets atomically, on top of a read-only base company.

A transaction writes to its own directory and commits by adding one small manifest::

    <root>/data/job-<id>/<dataset>-<id>/     a part: rows written by one transaction
    <root>/versions/0000000007.json          the parts that make up each dataset

Readers follow the latest manifest, so they never see the output of a failed or stopped job. Concurrency
control is optimistic: a job can commit on top of a newer version only if nothing it used has changed.

Upserts are merge-on-read. Only the changed rows are written, as a *revision*, and readers filter out
all earlier rows with the revised keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from company_sync.operators.joins import (
    hint_shuffle_if_large,
    union_all,
    compute_row_updates,
)
from company_sync.sources.company import Company, ConcurrentRun, WriteResult
from company_sync.sources.extracts import DESTINATION_CODE, Extracts
from company_sync.sources.files import SharedPath
from company_sync.sources.literals import create_literal_df
from company_sync.sources.schemas import ERP_SCHEMAS, LONG, REVISION_KEYS, SCHEMAS
from company_sync.sources.scratch import Scratch, write_table
from company_sync.sources.versions import Manifest, Parts, Versions

MAX_COMMIT_ATTEMPTS = 50
# In datasets that support revisions, each row records the version its transaction intended to commit.
WRITE_VERSION_COLUMN = "written_in"
# Concurrent append-only writes to these datasets don't conflict.
LOG_DATASETS = ("outbox", "run_log")


class Store:
    """A versioned Parquet destination: the rows of `base` plus everything committed under `root`.

    Every poll adds parts. Once a dataset has more than `max_small_parts` parts with fewer than
    `small_part_rows` rows each, the transaction writing to it compacts them. Once its revisions
    exceed `max_revised_rows` rows, the dataset is rewritten to limit the keys readers must filter out.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: Company | None = None,
        max_small_parts: int = 24,
        small_part_rows: int = 10_000_000,
        max_revised_rows: int = 1_000_000,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.base = base
        self.max_small_parts = max_small_parts
        self.small_part_rows = small_part_rows
        self.max_revised_rows = max_revised_rows
        self.versions = Versions(spark, self.root)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest version, isolated from later commits."""
        return Snapshot(self, self.versions.latest())

    def begin(self) -> StoreTransaction:
        """Start a transaction on the latest version; the caller must commit it or roll it back."""
        return StoreTransaction(self)

    @contextmanager
    def transaction(self) -> Iterator[StoreTransaction]:
        """Commit the block's changes as one new version, or roll them back if it raises."""
        transaction = self.begin()
        try:
            yield transaction
        except Exception:
            transaction.rollback()
            raise
        transaction.commit()

    def expired_paths(self, cutoff: datetime) -> list[str]:
        """List the paths a retention job may delete, provided no reader or writer started before `cutoff` is active."""
        return self.versions.expired(cutoff.timestamp())

    def read_parts(self, schema: StructType, parts: Iterable[str]) -> DataFrame:
        """Read the columns in `schema` from the given parts."""
        paths = [f"{self.root}/{part}" for part in parts]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_df(self.spark, schema)
        )

    def read_whole_parts(self, parts: Iterable[str]) -> DataFrame:
        """Read all columns from one or more parts, merging their schemas."""
        return self.spark.read.parquet(
            *(f"{self.root}/{part}" for part in parts), mergeSchema=True
        )


class Snapshot(Company):
    """The datasets at one committed version, layered on top of its `base` company."""

    def __init__(self, store: Store, manifest: Manifest):
        super().__init__(store.root, self.whole)
        self.manifest = manifest
        self.base = (
            Extracts(store.spark, manifest.base).company(DESTINATION_CODE)
            if manifest.base
            else store.base
        )
        self.opened: set[str] = set()
        self._store = store

    def published(self, dataset: str, all_columns: bool = False) -> DataFrame:
        """Return only the rows that jobs have appended or upserted; `all_columns` includes undeclared columns."""
        return self._current(dataset, [self._parts(dataset, all_columns)])

    def whole(self, dataset: str, all_columns: bool = False) -> DataFrame:
        """Return the `published` rows plus the base company's rows that have not been superseded."""
        if (
            self.base is None
            or dataset not in ERP_SCHEMAS
            or dataset in self.manifest.replaced
        ):
            return self.published(dataset, all_columns)
        layers = [self.base[dataset]]
        if self.manifest.parts.get(dataset) or self.manifest.revisions.get(dataset):
            layers.append(self._parts(dataset, all_columns))
        return self._current(dataset, layers)

    def _parts(self, dataset: str, all_columns: bool) -> DataFrame:
        parts = self.manifest.parts.get(dataset, {})
        if parts and all_columns:
            return self._store.read_whole_parts(parts)
        return self._store.read_parts(_with_version_field(SCHEMAS[dataset]), parts)

    def _current(self, dataset: str, layers: Sequence[DataFrame]) -> DataFrame:
        self.opened.add(dataset)
        df = union_all(layers)
        if revisions := self.manifest.revisions.get(dataset):
            key_columns = REVISION_KEYS[dataset]
            revisions_df = self._store.read_parts(_revision_schema(dataset), revisions)
            revisions_df = revisions_df.select(
                F.struct(*key_columns).alias("revised_key"),
                F.col(WRITE_VERSION_COLUMN).alias("revised_in"),
            )
            revisions_df = hint_shuffle_if_large(
                revisions_df.groupBy("revised_key").agg(
                    F.max("revised_in").alias("revised_in")
                )
            )
            key_conditions = [
                F.col(key) == F.col("revised_key")[key] for key in key_columns
            ]
            df = df.join(
                revisions_df,
                [
                    *key_conditions,
                    F.coalesce(WRITE_VERSION_COLUMN, F.lit(0)) < F.col("revised_in"),
                ],
                "left_anti",
            )
        return df.drop(WRITE_VERSION_COLUMN)


class StoreTransaction:
    """The staged writes of one job. Different datasets may be written from different threads.

    Columns outside a dataset's declared schema are also stored, as an audit trail of where values
    came from; they are hidden from readers by default.
    """

    def __init__(self, store: Store):
        self.before = store.snapshot()
        self._store = store
        self._folder = Scratch(store.spark, f"{store.root}/data")
        self._changes = Manifest()

    def so_far(self) -> Snapshot:
        """Return a snapshot that includes this transaction's uncommitted writes."""
        return Snapshot(self._store, self.before.manifest.followed_by(self._changes))

    def append(self, dataset: str, df: DataFrame) -> WriteResult:
        """Append rows to a dataset."""
        return self._add_part(dataset, df)[0]

    def replace(self, dataset: str, df: DataFrame) -> WriteResult:
        """Overwrite a dataset with `df`."""
        result, self._changes.parts[dataset] = self._write(
            dataset, self._checked(dataset, df)
        )
        self._changes.revisions[dataset] = {}
        self._changes.replaced.append(dataset)
        return result

    def revise(
        self, dataset: str, df: DataFrame, keys_df: DataFrame | None = None
    ) -> WriteResult:
        """Upsert `df`, replacing all rows from earlier transactions that match on the dataset's `REVISION_KEYS`.

        The keys to replace come from `keys_df` if given, otherwise from `df`. A key in `keys_df` with
        no rows in `df` is deleted.
        """
        result, part = self._add_part(dataset, df)
        if keys_df is not None:
            _, part = self._write(
                dataset, self._stamp(keys_df.select(*REVISION_KEYS[dataset]))
            )
        if sum(part.values()):
            revisions = self.so_far().manifest.revisions.get(dataset, {}) | part
            if len(revisions) > self._store.max_small_parts:
                revisions_df = self._store.read_parts(
                    _revision_schema(dataset), revisions
                )
                _, revisions = self._write(dataset, revisions_df.hint("rebalance"))
            self._changes.revisions[dataset] = revisions
            if sum(revisions.values()) > self._store.max_revised_rows:
                self.replace(dataset, self.so_far().whole(dataset, all_columns=True))
        return result

    def update(
        self, dataset: str, updates_df: DataFrame, column: str, add: bool = False
    ) -> WriteResult:
        """Set `column` (or increment it, with `add`) on existing rows matching `updates_df` by key; return those rows."""
        snapshot = self.so_far() if self._changes.base else self.before
        return self.revise(
            dataset,
            compute_row_updates(
                snapshot[dataset], updates_df, REVISION_KEYS[dataset], column, add
            ),
        )

    def rebase(self, extracts_dir: str) -> None:
        """Use the destination company in `extracts_dir` as the new base and drop all published ERP rows."""
        self._changes.base = SharedPath(
            self._store.spark, str(extracts_dir)
        ).qualified()
        self._changes.replaced.clear()
        for dataset in ERP_SCHEMAS:
            self._changes.parts[dataset], self._changes.revisions[dataset] = {}, {}

    def claim_batch(self, stream_name: str, batch_id: int) -> bool:
        """Record a micro-batch ID in this transaction; return False if the batch was already committed."""
        if batch_id <= self.before.manifest.batches.get(stream_name, -1):
            return False
        self._changes.batches[stream_name] = batch_id
        return True

    def commit(self) -> None:
        """Make the writes visible to readers. A transaction with no changes adds no version."""
        if self._changes == Manifest():
            return
        for _ in range(MAX_COMMIT_ATTEMPTS):
            latest = self._store.versions.latest()
            manifest = latest.followed_by(self._changes_to(latest))
            if self._store.versions.try_to_add(
                manifest, self._folder.new_path("manifest")
            ):
                return
        raise OSError(f"could not add a version to {self._store.root}")

    def rollback(self) -> None:
        """Delete the files written by this transaction."""
        self._folder.discard()

    def _changes_to(self, latest: Manifest) -> Manifest:
        """Reconcile the changes with `latest`, which may be newer than the transaction's starting version.

        On a conflict, roll back and raise `ConcurrentRun`.
        """
        start_manifest = self.before.manifest
        parts = dict(self._changes.parts)
        accessed_datasets = {*parts, *self._changes.revisions, *self.before.opened}
        for dataset in {*LOG_DATASETS} & parts.keys() - self.before.opened - {
            *self._changes.replaced
        }:
            start_parts, latest_parts = start_manifest.parts.get(
                dataset, {}
            ), latest.parts.get(dataset, {})
            compacted_parts = start_parts.keys() - parts[dataset].keys()
            if compacted_parts <= latest_parts.keys():
                added_parts = {
                    part: n_rows
                    for part, n_rows in parts[dataset].items()
                    if part not in start_parts
                }
                parts[dataset] = {
                    part: n_rows
                    for part, n_rows in latest_parts.items()
                    if part not in compacted_parts
                } | added_parts
                accessed_datasets.remove(dataset)
        if conflicts := sorted(
            name
            for name in accessed_datasets
            if latest.state_of(name) != start_manifest.state_of(name)
        ):
            self.rollback()
            raise ConcurrentRun(
                f"another job changed {', '.join(conflicts)} in {self._store.root} meanwhile"
            )
        return replace(self._changes, parts=parts)

    def _add_part(self, dataset: str, df: DataFrame) -> tuple[WriteResult, Parts]:
        result, part = self._write(dataset, self._checked(dataset, df))
        if result.count:
            existing_parts = self._changes.parts.get(
                dataset, self.before.manifest.parts.get(dataset, {})
            )
            self._changes.parts[dataset] = self._merge_small(
                dataset, existing_parts | part
            )
        return result, part

    def _merge_small(self, dataset: str, parts: Parts) -> Parts:
        small_parts = [
            part
            for part, n_rows in parts.items()
            if n_rows < self._store.small_part_rows
        ]
        if len(small_parts) <= self._store.max_small_parts:
            return parts
        _, compacted_part = self._write(
            dataset, self._store.read_whole_parts(small_parts).hint("rebalance")
        )
        return {
            part: n_rows for part, n_rows in parts.items() if part not in small_parts
        } | compacted_part

    def _checked(self, dataset: str, df: DataFrame) -> DataFrame:
        actual_types = {field.name: field.dataType for field in df.schema}
        if invalid_columns := [
            field.name
            for field in SCHEMAS[dataset]
            if actual_types.get(field.name) != field.dataType
        ]:
            raise TypeError(
                f"rows for {dataset} lack or mistype {', '.join(invalid_columns)}"
            )
        return self._stamp(df) if dataset in REVISION_KEYS else df

    def _stamp(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            WRITE_VERSION_COLUMN, F.lit(self.before.manifest.version + 1).cast(LONG)
        )

    def _write(self, dataset: str, df: DataFrame) -> tuple[WriteResult, Parts]:
        """Write a new part; return the write result and the part's manifest entry."""
        path = self._folder.new_path(dataset)
        written_df, n_rows = write_table(self._store.spark, df, path, F.count("*"))
        return WriteResult(written_df.drop(WRITE_VERSION_COLUMN), n_rows), {
            path.removeprefix(f"{self._store.root}/"): n_rows
        }


def _with_version_field(fields: Iterable[StructField]) -> StructType:
    return StructType([*fields, StructField(WRITE_VERSION_COLUMN, LONG)])


def _revision_schema(dataset: str) -> StructType:
    return _with_version_field(SCHEMAS[dataset][key] for key in REVISION_KEYS[dataset])
