"""Exact decimal arithmetic on quantities and amounts.

Spark reduces the scale of a decimal result whose precision would exceed 38 digits. These helpers cast
their operands to a lower precision first to preserve all seven decimal places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUANTITY_TYPE = "decimal(22,7)"
TOTAL_TYPE = "decimal(38,7)"
ADDEND_TYPE = "decimal(37,7)"
FACTOR_TYPE = "decimal(15,0)"

# Movement type for inbound stock. Any other type, including null, is treated as outbound.
INBOUND_MOVEMENT = "E"


def is_inbound() -> Column:
    """Return whether a line is an inbound stock movement."""
    return F.col("tipo_mov").eqNullSafe(INBOUND_MOVEMENT)


def is_outbound() -> Column:
    """Return whether a line is an outbound stock movement with a positive quantity."""
    return ~is_inbound() & (F.col("cantidad") > 0)


def signed_quantity() -> Column:
    """Return a line's stock delta: its quantity, negated unless the movement is inbound."""
    return F.when(is_inbound(), F.col("cantidad")).otherwise(-F.col("cantidad"))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Return the exact sum, or null if all values are null."""
    return F.sum(value).cast(TOTAL_TYPE)


def add_exact(left: Column | str, right: Column | str) -> Column:
    """Add two totals without losing scale, treating null as 0."""
    return coalesce_zero(left).cast(ADDEND_TYPE) + coalesce_zero(right).cast(
        ADDEND_TYPE
    )


def multiply_exact(quantity_col: str, count_col: str) -> Column:
    """Multiply a quantity by an integer count without losing scale."""
    return F.col(quantity_col) * F.col(count_col).cast(FACTOR_TYPE)
