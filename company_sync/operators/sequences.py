"""Compute row numbers and running totals without moving a whole sequence into a single partition.

Both split the ordered rows into partitions, compute within each one, and add an offset for the
preceding partitions. Spark samples the range boundaries and may choose different ones on a retry,
so the rows are materialized with their partition ID before anything is derived from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from company_sync.functions.quantities import add_exact
from company_sync.sources.scratch import Scratch

# Number of low bits in which monotonically_increasing_id() stores the row's index within its partition.
ROW_INDEX_BITS = 33


def add_row_number(
    rows: DataFrame, scratch: Scratch, order: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, a consecutive 1-based row number, sorted by `order` if given."""
    if order:
        rows = rows.orderBy(*order)
    rows_with_id = scratch.keep(
        rows.withColumn("slot", F.monotonically_increasing_id()), "numbered"
    )
    partition_id = F.shiftright("slot", ROW_INDEX_BITS).cast("int")
    # Collects only one count per partition, regardless of the number of rows.
    partition_sizes = dict(rows_with_id.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    partition_offset = F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    return rows_with_id.withColumn(
        "position",
        partition_offset + F.col("slot").bitwiseAND((1 << ROW_INDEX_BITS) - 1),
    ).drop("slot")


def running_total(
    rows: DataFrame,
    scratch: Scratch,
    keys: Sequence[str],
    order: Sequence[str],
    quantity_column: str,
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of `quantity_column` per key, including the current row.

    Keys must be non-null, and `order` must be unique within each key. Nulls sort first.
    """
    range_partitioned = rows.repartitionByRange(*keys, *order)
    materialized = scratch.keep(
        range_partitioned.withColumn("block", F.spark_partition_id()), "blocks"
    )

    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        materialized.groupBy(*keys, "block")
        .agg(F.sum(quantity_column).alias("block_total"))
        .select(
            *keys, "block", F.sum("block_total").over(offset_window).alias("carried")
        )
        .filter("carried IS NOT NULL")
    )
    cumulative_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        materialized.withColumn(
            "running_total", F.sum(quantity_column).over(cumulative_window)
        )
        # Safe to broadcast: only keys spanning a partition boundary have an offset, so at most one row per partition.
        .join(F.broadcast(offsets), [*keys, "block"], "left")
        .withColumn("running_total", add_exact("carried", "running_total"))
        .drop("block", "carried")
    )
