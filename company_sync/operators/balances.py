"""Compute stock balances from movements, per warehouse and per lot, and reconcile them with the stored stock."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from company_sync.functions.quantities import (
    QUANTITY_TYPE,
    is_inbound,
    coalesce_zero,
    signed_quantity,
    multiply_exact,
    total,
)
from company_sync.keys import LINE_KEY, LOT_STOCK_KEY, STOCK_KEY
from company_sync.operators.joins import (
    flag_key_exists,
    having,
    lookup,
    picked_by,
    union_all,
)
from company_sync.sources.scratch import Scratch


@dataclass(frozen=True)
class StockTable:
    """A stock table's dataset name, key columns and quantity column."""

    dataset: str
    keys: Sequence[str]
    column: str


STOCK = StockTable("stock", tuple(STOCK_KEY), "cant_stock")
LOT_STOCK = StockTable("lot_stock", tuple(LOT_STOCK_KEY), "cantidad")
STOCK_TABLES = {table.dataset: table for table in (STOCK, LOT_STOCK)}


def compute_stock_balances(lines: DataFrame) -> DataFrame:
    """Compute ``saldo``, ``n_movements`` and ``last_fecha_mov`` per article and warehouse. Supports streaming input."""
    return lines.groupBy(*STOCK_KEY).agg(
        total(signed_quantity()).alias("saldo"),
        F.count("*").alias("n_movements"),
        F.max("fecha_mov").alias("last_fecha_mov"),
    )


def compute_line_directions(lines: DataFrame) -> DataFrame:
    """Compute ``direction``, the inbound minus the outbound line count, per document line key.

    A lot movement counts once for every line with its key. Multiplying by ``direction`` is equivalent
    to joining all those lines, but avoids join fan-out on duplicate keys.
    """
    return lines.groupBy(*LINE_KEY).agg(
        F.sum(F.when(is_inbound(), 1).otherwise(-1)).alias("direction")
    )


def compute_lot_balances(lot_lines: DataFrame, directions: DataFrame) -> DataFrame:
    """Compute ``saldo`` per article, warehouse and lot. Movements with no matching line are excluded."""
    return (
        lookup(lot_lines, directions, LINE_KEY)
        .groupBy(*LOT_STOCK_KEY)
        .agg(total(multiply_exact("cantidad", "direction")).alias("saldo"))
    )


def compute_article_balances(
    articles: DataFrame,
    table: StockTable,
    lines: DataFrame,
    lot_lines: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Compute the balances of `articles` for the given stock table from the full movement history."""
    if table == STOCK:
        return having(compute_stock_balances(lines), articles, ["cod_articu"])
    movements = having(lot_lines, articles, ["cod_articu"]).select(
        *LINE_KEY, *LOT_STOCK_KEY, "cantidad"
    )
    movements = scratch.keep(movements, "lot_history")
    # Semi-join so that only lines with a matching lot movement are shuffled. Lines can't be filtered by
    # article, because a line's article may differ from its lot movement's.
    return compute_lot_balances(
        movements,
        compute_line_directions(
            picked_by(lines, movements.select(*LINE_KEY), LINE_KEY, "left_semi")
        ),
    )


def to_stock_values(balances: DataFrame, table: StockTable) -> DataFrame:
    """Convert non-null balances to values for the stock table's quantity column."""
    return balances.filter("saldo IS NOT NULL").select(
        *table.keys, F.col("saldo").cast(QUANTITY_TYPE).alias(table.column)
    )


def find_unapplied_balances(
    balances: DataFrame, stored_stock: DataFrame, table: StockTable
) -> DataFrame:
    """Return the balances that an update-only merge would skip, each with a ``reason``."""
    reason = F.when(F.isnull("saldo"), "null_balance").when(
        ~F.col("stored"), "no_stock_row"
    )
    return (
        flag_key_exists(balances, stored_stock, table.keys, "stored")
        .select(
            F.lit(table.dataset).alias("kind"),
            *table.keys,
            "saldo",
            reason.alias("reason"),
        )
        .filter("reason IS NOT NULL")
    )


def to_stock_deltas(balances: DataFrame, table: StockTable) -> DataFrame:
    """Convert the balances of a batch of movements to deltas for the stock table's quantity column."""
    return balances.select(*table.keys, coalesce_zero("saldo").alias(table.column))


def recompute_stock_table(
    balances: DataFrame, stored_stock: DataFrame, table: StockTable
) -> DataFrame:
    """Rebuild the stock table from the balances of its movement history, with one row per key.

    ``stored_quantity``, ``saldo`` and ``action`` (insert, keep or update) describe each correction.
    Stored rows with a null key column match no history and pass through unchanged, with a null action.
    """
    keys = list(table.keys)
    stored_quantities = (
        stored_stock.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.max(table.column).alias("stored_quantity"),
            (
                (F.min(table.column) == F.max(table.column))
                & F.bool_and(F.isnotnull(table.column))
            ).alias("agreed"),
        )
    )
    action = (
        F.when(F.isnull("agreed"), "insert")
        .when(F.col("agreed") & (F.col("stored_quantity") == F.col("saldo")), "keep")
        .otherwise("update")
    )
    rebuilt = (
        balances.dropna(subset=keys)
        .join(stored_quantities, keys, "full")
        .withColumn("saldo", coalesce_zero("saldo"))
        .withColumn(table.column, F.col("saldo").cast(QUANTITY_TYPE))
        .select(*keys, table.column, "stored_quantity", "saldo", action.alias("action"))
    )
    return union_all(
        [rebuilt, stored_stock.filter(" OR ".join(f"{key} IS NULL" for key in keys))]
    )
