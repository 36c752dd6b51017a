"""Allocate destination internal numbers and ids to imported rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from company_sync.concurrency import run_concurrently
from company_sync.functions.quantities import coalesce_zero
from company_sync.functions.text import (
    NUMBER_DIGITS,
    parse_internal_number,
    format_internal_number,
)
from company_sync.keys import DOCUMENT_KEY, INTERNAL_KEY
from company_sync.operators.joins import lookup, union_all
from company_sync.operators.sequences import add_row_number
from company_sync.sources.scratch import Scratch

MAX_INTERNAL_NUMBER = 10**NUMBER_DIGITS - 1


class InternalNumberOverflowError(OverflowError):
    """Raised when an internal number would exceed the ERP's digit limit."""


def key_map(headers: DataFrame, existing: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each header to be imported to its new ``ncomp_in_s`` and ``id_sta14``.

    Headers are ordered by their source internal key, so allocation is deterministic and the new ids
    preserve that order. Numbers continue from the maximum for their internal type among the
    `existing` headers; gaps below it aren't reused.

    Raises:
        InternalNumberOverflowError: If a number exceeds the digit limit. Raised before anything is
            written to the destination.
    """
    max_by_type = existing.groupBy("tcomp_in_s").agg(
        F.max(parse_internal_number()).alias("used"), F.max("id_sta14").alias("id")
    )
    numbered, (max_by_type, max_id) = run_concurrently(
        scratch.spark,
        lambda: add_row_number(
            headers.select(*INTERNAL_KEY, *DOCUMENT_KEY), scratch, INTERNAL_KEY
        ),
        lambda: scratch.keep_measured(
            max_by_type, "highest_numbers", coalesce_zero(F.max("id"))
        ),
    )
    # Row numbers are consecutive within a type, so one offset per type maps them to its next internal numbers.
    offsets = (
        union_all([numbered.select("tcomp_in_s", "position"), max_by_type])
        .groupBy("tcomp_in_s")
        .agg((coalesce_zero(F.max("used")) - F.min("position") + 1).alias("shift"))
    )
    mapping = lookup(numbered, offsets, ["tcomp_in_s"], few=True).select(
        "tcomp_in_s",
        F.col("ncomp_in_s").alias("source_ncomp_in_s"),
        *DOCUMENT_KEY,
        (F.col("position") + F.col("shift")).alias("ncomp_in_s"),
        (F.col("position") + max_id).alias("id_sta14"),
    )
    materialized, max_number = scratch.keep_measured(
        mapping, "key_map", F.max("ncomp_in_s")
    )
    if max_number is not None and max_number > MAX_INTERNAL_NUMBER:
        raise InternalNumberOverflowError(
            f"internal number {max_number} exceeds {NUMBER_DIGITS} digits"
        )
    return materialized.withColumn(
        "ncomp_in_s", format_internal_number(F.col("ncomp_in_s"))
    )


def assign_sequential_ids(
    df: DataFrame,
    existing: DataFrame,
    column: str,
    scratch: Scratch,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Set `column` to consecutive ids starting after the maximum id in `existing`."""
    numbered, max_id = run_concurrently(
        scratch.spark,
        lambda: add_row_number(df, scratch, order_by),
        lambda: existing.agg(coalesce_zero(F.max(column))).first()[0],
    )
    return numbered.withColumn(column, F.col("position") + max_id).drop("position")
