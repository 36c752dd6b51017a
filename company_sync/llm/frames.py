"""DataFrame helpers shared by several operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Value = TypeVar("Value")

SAMPLE_HASH_BUCKETS = 2**40


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(column: str) -> Column:
    """Cast the column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_id_and_text(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, to avoid name collisions with intermediate columns."""
    return documents.select(
        F.col(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )


def exclude_ids(documents: DataFrame, id_col: str, excluded_df: DataFrame) -> DataFrame:
    """Anti-join `documents` against the ``doc_id`` values in `excluded_df`, preserving all document columns."""
    ids = excluded_df.select(F.col("doc_id").alias("unwanted_id"))
    return documents.join(ids, documents[id_col] == ids["unwanted_id"], "left_anti")


def bounded_sample(
    df: DataFrame, key: str, size: int, seed: int, n_rows: int | None = None
) -> DataFrame:
    """Return the `size` rows with the lowest `key` hash, a deterministic sample independent of partitioning.

    The table is prefiltered to slightly more than `size` rows, so only those are shuffled to a single partition.
    Pass `n_rows`, if known, to avoid a count.
    """
    n_rows = df.count() if n_rows is None else n_rows
    fraction = min(1.0, (size + 6 * size**0.5 + 20) / max(n_rows, 1))
    key_hash = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(SAMPLE_HASH_BUCKETS))
    return (
        df.where(key_hash < fraction * SAMPLE_HASH_BUCKETS)
        .orderBy(key_hash, key)
        .limit(size)
    )


def broadcast_value(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast a model of bounded size and return a getter for it. Tasks on the same worker share one copy."""
    broadcast = spark.sparkContext.broadcast(_PickleByValueWrapper(value))
    return lambda: broadcast.value


def to_pyarrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema, for building a task's output batches."""
    return to_arrow_schema(StructType.fromDDL(ddl))


class _PickleByValueWrapper:
    """Serialize a value with cloudpickle. Unpickling the wrapper returns the value itself.

    A plain broadcast pickles the value's class by reference, and executors may not be able to import it.
    """

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple[Callable[[bytes], object], tuple[bytes]]:
        return pickle.loads, (cloudpickle.dumps(self._value),)
