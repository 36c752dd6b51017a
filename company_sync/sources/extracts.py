"""Read the raw ERP extracts: one Parquet table per file or directory, containing both companies."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from company_sync.concurrency import parallel_map, once
from company_sync.functions.text import rtrim_column_exprs
from company_sync.sources.company import Company
from company_sync.sources.schemas import ERP_SCHEMAS, STRING

SOURCE_CODE = "B"
DESTINATION_CODE = "A"

# Datasets in each extract table. Tables with two datasets use `kind` as the discriminator column.
TABLE_DATASETS = {
    "doc_header": ("doc_header",),
    "doc_line": ("doc_line",),
    "trace_line": ("lot_line", "serial_line"),
    "order_link": ("delivery_link", "order_doc_link"),
    "doc_annex": ("doc_attachment", "order_text"),
    "order_header": ("order_header",),
    "order_line": ("order_line",),
    "trace_master": ("lot", "serial"),
    "stock_master": ("article", "warehouse"),
    "party_master": ("customer", "address"),
    "stock_level": ("stock", "lot_stock"),
    "error_ledger": ("error_ledger",),
}
DATASET_TO_TABLE = {
    dataset: table for table, datasets in TABLE_DATASETS.items() for dataset in datasets
}

# Only the destination has an error ledger, so this table has no company column.
LEDGER_TABLE = "error_ledger"


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an extract or has the wrong type."""


def has_multiple_datasets(table: str) -> bool:
    """Return whether an extract table contains more than one dataset."""
    return len(TABLE_DATASETS[table]) > 1


def get_table_schema(table: str) -> StructType:
    """Return an extract table's declared schema: its discriminator columns and its datasets' columns."""
    column_types = {} if table == LEDGER_TABLE else {"empresa": STRING}
    if has_multiple_datasets(table):
        column_types["kind"] = STRING
    for dataset in TABLE_DATASETS[table]:
        column_types.update(
            {field.name: field.dataType for field in ERP_SCHEMAS[dataset]}
        )
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


class Extracts:
    """Reader for the extract tables in one directory.

    The ERP ignores trailing spaces, so datasets are right-trimmed on read and downstream code can
    compare strings exactly. Parquet would read a missing column as null, so each table's schema is
    validated on first access, raising `SchemaMismatch` for missing or mistyped columns.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._checked: dict[str, object] = {}

    def table(self, table: str) -> DataFrame:
        """Read a raw extract table without trimming its strings."""
        self._require([table])
        return _with_company(
            table,
            self.spark.read.schema(get_table_schema(table)).parquet(self._path(table)),
        )

    def company(self, code: str) -> Company:
        """Return the datasets for the given company code."""
        return Company(
            f"{self.folder}#{code}",
            lambda dataset: _select_dataset_rows(
                self.table(DATASET_TO_TABLE[dataset]), dataset, code
            ),
        )

    def all_companies(self) -> Company:
        """Return the datasets for all companies, with each row's company code in ``empresa``."""
        return Company(
            self.folder,
            lambda dataset: _select_dataset_rows(
                self.table(DATASET_TO_TABLE[dataset]), dataset, None
            ),
        )

    def stream(self, code: str, dataset: str, **options: str | int) -> DataFrame:
        """Stream one company's dataset as files arrive in its extract table.

        `options` are passed to Spark's file source, e.g. ``maxBytesPerTrigger``.
        """
        table = DATASET_TO_TABLE[dataset]
        self._require([table])
        reader = self.spark.readStream.schema(get_table_schema(table)).options(
            **options
        )
        # A glob pattern can match a single file, whereas a plain path must be a directory.
        stream_df = reader.parquet(f"{self.folder}/{{{table}.parquet}}")
        return _select_dataset_rows(_with_company(table, stream_df), dataset, code)

    def check(self) -> None:
        """Eagerly validate every table's schema and report all missing or mistyped columns in one error."""
        parallel_map(self.spark, self._problems, TABLE_DATASETS)
        self._require(TABLE_DATASETS)

    def _problems(self, table: str) -> list[str]:
        return once(self._checked, table, lambda: self._mismatches(table))

    def _require(self, tables: Iterable[str]) -> None:
        if mismatches := [
            mismatch for table in tables for mismatch in self._problems(table)
        ]:
            raise SchemaMismatch(f"extracts in {self.folder}: " + "; ".join(mismatches))

    def _mismatches(self, table: str) -> list[str]:
        try:
            actual_types = dict(self.spark.read.parquet(self._path(table)).dtypes)
        except AnalysisException as error:
            # A stream may start before the table's first file has arrived.
            if error.getCondition() in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
                return []
            raise
        mismatches = []
        for field in get_table_schema(table):
            expected_type = field.dataType.simpleString()
            if field.name not in actual_types:
                mismatches.append(f"{table}.{field.name} is missing")
            elif actual_types[field.name] != expected_type:
                mismatches.append(
                    f"{table}.{field.name} is {actual_types[field.name]}, not {expected_type}"
                )
        return mismatches

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"


def _with_company(table: str, df: DataFrame) -> DataFrame:
    return (
        df.withColumn("empresa", F.lit(DESTINATION_CODE))
        if table == LEDGER_TABLE
        else df
    )


def _select_dataset_rows(df: DataFrame, dataset: str, code: str | None) -> DataFrame:
    select_exprs = rtrim_column_exprs(ERP_SCHEMAS[dataset])
    predicates = (
        [_build_tag_predicate("kind", dataset)]
        if has_multiple_datasets(DATASET_TO_TABLE[dataset])
        else []
    )
    if code is None:
        select_exprs.insert(0, "rtrim(empresa) AS empresa")
    else:
        predicates.append(_build_tag_predicate("empresa", code))
    return (df.filter(" AND ".join(predicates)) if predicates else df).selectExpr(
        *select_exprs
    )


def _build_tag_predicate(column: str, tag: str) -> str:
    """Build a SQL equality predicate that ignores trailing spaces.

    The prefix check can be pushed down to Parquet, and the exact match skips the trim for most values.
    """
    if not re.fullmatch(r"\w+", tag):
        raise ValueError(f"{tag!r} is no valid value of {column}")
    return f"startswith({column}, '{tag}') AND ({column} = '{tag}' OR rtrim({column}) = '{tag}')"
