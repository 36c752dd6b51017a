"""Join helpers that tolerate data skew.

The right side is always reduced per key first. Spark does this before the shuffle, so duplicates
there cause neither fan-out nor skew. A side may be broadcast only if its input files are small.
Otherwise it is shuffled, and adaptive query execution (AQE) splits the skewed partitions.
As in SQL, null keys never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from company_sync.functions.quantities import add_exact
from company_sync.operators.sieve import bloom_prefilter
from company_sync.sources.files import input_size_exceeds

# Parquet files of this size hold a few thousand keys.
SMALL_BYTES = 2**17


def hint_shuffle_if_large(side: DataFrame, strategy: str = "shuffle_hash") -> DataFrame:
    """Hint the right side of a join so that neither side is broadcast unless this one is small.

    Spark estimates size from the compressed files, so millions of keys can look like a few megabytes.
    All broadcasts are built on the driver, and a run executes dozens of joins concurrently.
    If the side may have many rows per key, set `strategy` to ``merge``, which can spill to disk.
    """
    return side.hint(strategy) if input_size_exceeds(side, SMALL_BYTES) else side


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    few: bool = False,
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup `table` with one or a few rows per key.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle. A
    table just grouped by the join keys would reuse its partitioning instead, sending the whole hot
    key to one task. ``greatest(key, key)`` preserves the key but hides its partitioning from the planner.

    Set `few` for low-cardinality tables, such as warehouses, to allow a broadcast regardless of file size.
    """
    select_exprs = [
        f"greatest({name}, {name}) AS {name}" if name in keys else name
        for name in table.columns
    ]
    table = table.selectExpr(*select_exprs)
    return rows.join(table if few else hint_shuffle_if_large(table), list(keys), how)


def picked_by(
    history: DataFrame, selection: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large `history` to a materialized `selection` that is unique on `keys` and matches few of its rows.

    For a large selection, only history rows that pass `bloom_prefilter` are shuffled. A small one is broadcast.
    If the session disables broadcasts, Spark injects its own runtime Bloom filter, but only when the
    selection has a comparison predicate, so one is added that every non-null key satisfies.
    """
    if input_size_exceeds(selection, SMALL_BYTES):
        return bloom_prefilter(history, selection, keys).join(
            selection.hint("shuffle_hash"), list(keys), how
        )
    return history.join(selection.filter(f"length({keys[-1]}) >= 0"), list(keys), how)


def having(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other` (left semi join)."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_semi")


def lacking(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key doesn't exist in `other` (left anti join)."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_anti")


def flag_key_exists(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    flag_column: str,
    few: bool = False,
) -> DataFrame:
    """Add a boolean `flag_column` indicating whether each row's key exists in `other`."""
    existing_keys = other.select(*keys).distinct().withColumn(flag_column, F.lit(True))
    return lookup(rows, existing_keys, keys, "left", few).withColumn(
        flag_column, F.isnotnull(flag_column)
    )


def anti_join_without_pushdown(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join like `lacking`, for rows produced by a selective join on a large table.

    Spark would push a regular anti join below that join and shuffle the whole table.
    """
    return flag_key_exists(rows, other, keys, "found").filter("NOT found").drop("found")


def min_by_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the `order` columns of the first row per key, sorted by those columns.

    Unlike a ranking window, an aggregation reduces each key before the shuffle.
    """
    return (
        rows.groupBy(*keys)
        .agg(F.min(F.struct(*order)).alias("first"))
        .select(*keys, "first.*")
    )


def compute_row_updates(
    target: DataFrame, values: DataFrame, keys: Sequence[str], column: str, add: bool
) -> DataFrame:
    """Return the `target` rows that have a non-null `column` in `values`, with that value set or added.

    `values` must be unique on `keys`. The result also includes ``<column>_before`` and, when adding,
    ``delta``. Addition treats a null as 0.
    """
    updates = values.select(*keys, F.col(column).alias("delta")).filter(
        "delta IS NOT NULL"
    )
    before_column = f"{column}_before"
    new_value = (add_exact(before_column, "delta") if add else F.col("delta")).cast(
        target.schema[column].dataType
    )
    updated_rows = (
        lookup(target, updates, keys)
        .withColumnRenamed(column, before_column)
        .withColumn(column, new_value)
    )
    return updated_rows if add else updated_rows.drop("delta")


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows before a fan-out. AQE would otherwise coalesce the small input into one task."""
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )
