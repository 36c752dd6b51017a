"""Apply a run's movements to the stock tables idempotently."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from company_sync.operators.balances import (
    STOCK,
    StockTable,
    compute_stock_balances,
    to_stock_deltas,
    to_stock_values,
)
from company_sync.plans.imports import ImportPlan
from company_sync.settings import StockMode
from company_sync.sources.company import Transaction, WriteResult
from company_sync.sources.literals import create_literal_df
from company_sync.sources.schemas import SCHEMAS


def update_stock(
    plan: ImportPlan, transaction: Transaction, table: StockTable
) -> WriteResult:
    """Update the existing rows of one stock table according to the plan's stock mode."""
    if plan.settings.stock_mode == StockMode.INCREMENTAL:
        return _apply_deltas_once(
            transaction, table, plan.imported_balances(table), plan.run_no
        )
    return transaction.update(
        table.dataset, to_stock_values(plan.balances(table), table), table.column
    )


def post_lines(transaction: Transaction, lines: DataFrame, run_no: int) -> DataFrame:
    """Post one run's lines to the stock table and return the updated stock rows.

    This is a no-op if the lines were already applied, either by an earlier posting or by publishing
    the run in either stock mode.
    """
    result = _apply_deltas_once(
        transaction, STOCK, compute_stock_balances(lines), run_no
    )
    if result.count:
        transaction.append(
            "stock_postings", build_posting_records(lines.sparkSession, run_no, [STOCK])
        )
    return result.rows


def build_posting_records(
    spark: SparkSession, run_no: int, tables: Iterable[StockTable]
) -> DataFrame:
    """Build the records that mark a run's movements as applied to the given stock tables."""
    postings = [{"run_no": run_no, "dataset": table.dataset} for table in tables]
    return create_literal_df(spark, SCHEMAS["stock_postings"], postings)


def _apply_deltas_once(
    transaction: Transaction, table: StockTable, balances: DataFrame, run_no: int
) -> WriteResult:
    is_same_posting = (F.col("run_no") == run_no) & (F.col("dataset") == table.dataset)
    existing_postings = transaction.before["stock_postings"].filter(is_same_posting)
    deltas = to_stock_deltas(balances, table)
    return transaction.update(
        table.dataset,
        deltas if existing_postings.isEmpty() else deltas.limit(0),
        table.column,
        add=True,
    )
