"""Reports on stock movements: running balances, shortfalls and volume by article and warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from company_sync.functions.quantities import (
    coalesce_zero,
    add_exact,
    signed_quantity,
    total,
)
from company_sync.functions.times import to_calendar_date
from company_sync.keys import INTERNAL_KEY, SOURCE_KEY, STOCK_KEY
from company_sync.operators.balances import compute_stock_balances
from company_sync.operators.joins import having, lookup
from company_sync.operators.sequences import running_total
from company_sync.plans.imports import ImportPlan
from company_sync.sources.company import Company
from company_sync.sources.scratch import Scratch

# Sketches of 2^14 registers have a standard error of 0.8%.
HLL_PRECISION_BITS = 14


def build_stock_card(company: Company, scratch: Scratch) -> DataFrame:
    """Return each line with the running balance (``saldo``) of its article and warehouse, in date and id order."""
    lines = company["doc_line"].dropna(subset=STOCK_KEY)
    lines = lines.select(
        "id_sta20",
        *STOCK_KEY,
        "fecha_mov",
        coalesce_zero(signed_quantity()).alias("signed_quantity"),
    )
    stock_card = running_total(
        lines, scratch, STOCK_KEY, ["fecha_mov", "id_sta20"], "signed_quantity"
    )
    return stock_card.select(*lines.columns, F.col("running_total").alias("saldo"))


def find_import_shortfalls(plan: ImportPlan) -> DataFrame:
    """Find imported headers whose outbound movements leave an article's warehouse balance negative."""
    deltas = plan.movements.groupBy("id_sta14", *STOCK_KEY).agg(
        coalesce_zero(total(signed_quantity())).alias("delta")
    )
    outflows = running_total(
        deltas, plan.scratch, STOCK_KEY, ["id_sta14"], "delta"
    ).filter("delta < 0")
    opening_balances = having(
        compute_stock_balances(plan.destination["doc_line"]), plan.movements, STOCK_KEY
    )
    return (
        lookup(outflows, opening_balances, STOCK_KEY, "left")
        .withColumn("saldo_after", add_exact("saldo", "running_total"))
        .filter("saldo_after < 0")
        .join(plan.key_map, "id_sta14")
        .select(*SOURCE_KEY, "n_comp", *STOCK_KEY, "delta", "saldo_after")
    )


def find_heavy_hitter_articles(company: Company, min_share: float = 0.003) -> DataFrame:
    """Find articles on at least `min_share` of the lines; their history dominates each stock recomputation.

    Lines are pre-aggregated per partition before the shuffle, so exact counts are cheap.
    """
    lines = company["doc_line"].filter("cod_articu IS NOT NULL")
    counts = lines.groupBy("cod_articu").agg(F.count("*").alias("approx_lines"))
    return counts.withColumn(
        "total_lines", counts.agg(F.sum("approx_lines")).scalar()
    ).filter(F.col("approx_lines") >= min_share * F.col("total_lines"))


def compute_warehouse_activity(companies: Company) -> DataFrame:
    """Count lines and estimate distinct articles and documents per company, warehouse and month."""
    return (
        companies["doc_line"]
        .dropna(subset=["cod_deposi", "fecha_mov"])
        .groupBy(
            "empresa",
            "cod_deposi",
            F.trunc(to_calendar_date("fecha_mov"), "month").alias("month_start"),
        )
        .agg(
            F.count("*").alias("n_lines"),
            _estimate_distinct_count("cod_articu").alias("approx_articles"),
            _estimate_distinct_count(*INTERNAL_KEY).alias("approx_documents"),
        )
    )


def _estimate_distinct_count(*columns: str) -> Column:
    """Estimate the distinct count of `columns` with a HyperLogLog sketch, ignoring rows where any is null."""
    all_not_null = F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))
    return F.hll_sketch_estimate(
        F.hll_sketch_agg(F.when(all_not_null, F.xxhash64(*columns)), HLL_PRECISION_BITS)
    )
