"""Data quality checks for records that the sync silently skips or would process incorrectly.

Functions that take `companies` read all companies at once and expect the column ``empresa``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from company_sync.functions.quantities import TOTAL_TYPE, coalesce_zero, total
from company_sync.functions.text import parse_internal_number
from company_sync.keys import (
    DOCUMENT_KEY,
    DOCUMENT_NUMBER,
    INTERNAL_KEY,
    LINE_KEY,
    SOURCE_KEY,
)
from company_sync.operators import detection
from company_sync.operators.joins import lacking, lookup, union_all
from company_sync.operators.transfer import DETAIL_SPECS
from company_sync.plans.imports import ImportPlan
from company_sync.settings import SyncSettings
from company_sync.sources.company import Company
from company_sync.sources.scratch import Scratch

# Columns that must match between a source line and its destination copy.
LINE_CONTENT_COLUMNS = [
    "n_rengl_s",
    "cod_articu",
    "cod_deposi",
    "tipo_mov",
    "cantidad",
    "precio",
]

# Internal numbers have eight digits, so this caps both the numbers per block and the blocks per type.
NUMBERS_PER_BLOCK = 10_000


def reconcile_companies(
    source: Company, destination: Company, settings: SyncSettings, scratch: Scratch
) -> DataFrame:
    """Compare the lines, total and void status of every note present in both companies.

    Source rows are weighted +1 and destination rows -1, so matching lines cancel out in a single aggregation.
    """

    def union_sides(dataset: str) -> DataFrame:
        sides = ((source, 1), (destination, -1))
        return union_all(
            [
                company[dataset].withColumn("side", F.lit(side))
                for company, side in sides
            ]
        )

    headers = detection.filter_delivery_notes(
        union_sides("doc_header"), settings
    ).dropna(subset=DOCUMENT_KEY)
    is_source = F.col("side") == 1
    is_voided = F.isnotnull("fecha_anu")
    shared_documents = (
        headers.groupBy(*DOCUMENT_KEY)
        .agg(
            (F.min("side") != F.max("side")).alias("in_both"),
            coalesce_zero(total(F.col("importe_to") * F.col("side"))).alias(
                "importe_diff"
            ),
            (
                F.bool_or(is_source & is_voided) != F.bool_or(~is_source & is_voided)
            ).alias("void_differs"),
        )
        .filter("in_both")
    )
    shared_documents = scratch.keep(shared_documents, "shared_documents")
    shared_headers = lookup(
        headers.select("side", *INTERNAL_KEY, *DOCUMENT_KEY),
        shared_documents,
        DOCUMENT_KEY,
        "left_semi",
    )
    line_diffs = (
        union_sides("doc_line")
        .join(shared_headers, ["side", *INTERNAL_KEY])
        .groupBy(*DOCUMENT_KEY, *LINE_CONTENT_COLUMNS)
        .agg(F.sum("side").alias("surplus"))
        .filter("surplus != 0")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.expr("sum(greatest(surplus, 0)) AS only_b"),
            F.expr("sum(greatest(-surplus, 0)) AS only_a"),
        )
    )
    return shared_documents.join(line_diffs, DOCUMENT_KEY, "left").select(
        *DOCUMENT_KEY,
        coalesce_zero("only_b").alias("lines_only_b"),
        coalesce_zero("only_a").alias("lines_only_a"),
        "importe_diff",
        "void_differs",
        F.expr("only_b IS NULL AND importe_diff = 0 AND NOT void_differs").alias(
            "in_step"
        ),
    )


def find_hidden_documents(
    source: Company, destination: Company, settings: SyncSettings
) -> DataFrame:
    """Find source notes that never become pending because another book uses their number in the destination."""
    synced_headers = detection.get_synced_headers(destination, settings)
    blocking_numbers = synced_headers.groupBy(*DOCUMENT_NUMBER).agg(
        F.min("talonario").alias("blocking_talonario"), F.count("*").alias("n_blocking")
    )
    linked_headers = detection.get_linked_headers(source, settings).filter(
        "talonario IS NOT NULL"
    )
    return lookup(
        lacking(linked_headers, synced_headers, DOCUMENT_KEY),
        blocking_numbers,
        DOCUMENT_NUMBER,
    ).select(*INTERNAL_KEY, *DOCUMENT_KEY, "blocking_talonario", "n_blocking")


def find_duplicate_numbers(companies: Company) -> DataFrame:
    """Find document numbers used by more than one header within a company.

    Nearly all numbers are unique, so a plain count filters to the duplicates before the distinct counts run.
    """
    number_key = ["empresa", "t_comp", "n_comp"]
    headers = companies["doc_header"]
    duplicates = headers.groupBy(*number_key).count().filter("count > 1")
    return (
        lookup(headers, duplicates, number_key, "left_semi")
        .groupBy(*number_key)
        .agg(
            F.count("*").alias("n_headers"),
            F.count_distinct("talonario").alias("n_books"),
            F.count_distinct("cod_pro_cl").alias("n_parties"),
            (F.count("talonario") > F.count_distinct("talonario")).alias("same_book"),
        )
    )


def find_orphan_rows(companies: Company) -> DataFrame:
    """Count the detail rows with no matching header in their company, per dataset and internal key."""
    header_key = ["empresa", *INTERNAL_KEY]
    details = union_all(
        [
            companies[name].select(*header_key, F.lit(name).alias("dataset"))
            for name in DETAIL_SPECS
        ]
    )
    counts = details.groupBy(*header_key).agg(
        *(F.count_if(F.col("dataset") == name).alias(name) for name in DETAIL_SPECS)
    )
    return (
        counts.join(companies["doc_header"], header_key, "left_anti")
        .unpivot(header_key, list(DETAIL_SPECS), "dataset", "n_rows")
        .filter("n_rows > 0")
        .select("empresa", "dataset", *INTERNAL_KEY, "n_rows")
    )


def find_incomplete_imports(plan: ImportPlan) -> DataFrame:
    """Find the imported headers and datasets for which the plan inserts fewer rows than the source has."""
    header_key = [*SOURCE_KEY, "ncomp_in_s"]
    candidate_dfs = [
        plan.offered(name).select(*header_key, F.lit(name).alias("dataset"), "accepted")
        for name in DETAIL_SPECS
    ]
    return (
        union_all(candidate_dfs)
        .groupBy(*header_key, "dataset")
        .agg(F.count("*").alias("n_source"), F.count_if("accepted").alias("n_inserted"))
        .filter("n_inserted < n_source")
    )


def find_number_gaps(companies: Company) -> DataFrame:
    """Find gaps in the internal number sequence, per company and internal type.

    The data is heavily skewed towards one type, so numbers are bucketed into blocks. Consecutive numbers
    are compared within each block, and then across block boundaries.
    """
    series_key = ["empresa", "tcomp_in_s"]
    blocks = (
        companies["doc_header"]
        .select(*series_key, parse_internal_number().alias("number"))
        .filter("number IS NOT NULL")
        .groupBy(*series_key, F.expr(f"number DIV {NUMBERS_PER_BLOCK}").alias("block"))
        .agg(F.sort_array(F.collect_set("number")).alias("used"))
    )
    adjacent_pairs = F.transform(
        "used",
        lambda number, i: F.struct(
            F.get("used", i - 1).alias("low"), number.alias("high")
        ),
    )
    intra_block_pairs = blocks.select(*series_key, F.inline(adjacent_pairs))
    block_bounds = blocks.select(
        *series_key,
        "block",
        F.array_min("used").alias("high"),
        F.array_max("used").alias("last"),
    )
    block_window = Window.partitionBy(*series_key).orderBy("block")
    inter_block_pairs = block_bounds.select(
        *series_key, F.lag("last").over(block_window).alias("low"), "high"
    )
    return (
        intra_block_pairs.unionByName(inter_block_pairs)
        .selectExpr(
            *series_key,
            "low + 1 AS first_missing",
            "high - 1 AS last_missing",
            "high - low - 1 AS n_missing",
        )
        .filter("n_missing > 0")
    )


def find_trace_mismatches(companies: Company) -> DataFrame:
    """Find lines whose quantity differs from their lot total or serial count, and orphaned lot or serial movements."""
    line_key = ["empresa", *LINE_KEY]
    measures = {
        "lot_line": coalesce_zero(F.sum("cantidad")),
        "serial_line": F.count_distinct("n_serie"),
    }
    traced_dfs = [
        companies[dataset]
        .dropna(subset=line_key)
        .groupBy(*line_key)
        .agg(measure.cast(TOTAL_TYPE).alias("traced"), F.lit(dataset).alias("kind"))
        for dataset, measure in measures.items()
    ]
    quantities = (
        companies["doc_line"]
        .groupBy(*line_key)
        .agg(coalesce_zero(total("cantidad")).alias("line_quantity"))
    )
    return (
        union_all(traced_dfs)
        .join(quantities, line_key, "left")
        .filter("line_quantity IS DISTINCT FROM traced")
        .select("empresa", "kind", *LINE_KEY, "traced", "line_quantity")
    )
