"""Backlog reports: blocked documents, their age, their causes and the priority of fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from company_sync.concurrency import run_concurrently
from company_sync.functions.quantities import coalesce_zero, total
from company_sync.functions.times import age_in_days, to_calendar_date
from company_sync.keys import (
    ADDRESS_KEY,
    DOCUMENT_KEY,
    DOCUMENT_NUMBER,
    INTERNAL_KEY,
    ORDER_KEY,
)
from company_sync.operators import detection
from company_sync.operators.findings import COHORT_ADDRESS_KEY, ERROR_CODES, error_rank
from company_sync.operators.graphs import find_connected_components
from company_sync.operators.joins import (
    flag_key_exists,
    anti_join_without_pushdown,
    lookup,
    picked_by,
    union_all,
)
from company_sync.operators.sequences import add_row_number
from company_sync.plans.screening import Screening
from company_sync.sources.literals import create_literal_df
from company_sync.sources.schemas import INT, LONG, STRING, schema

BLOCKER_KEY = ["item_type", "item"]
FIX_PLAN_SCHEMA = schema(
    (INT, "step_no"), (STRING, "item_type item"), (LONG, "n_released n_still_blocked")
)


def get_blocker_groups(screening: Screening) -> tuple[DataFrame, DataFrame]:
    """Return the missing master records (blockers) in groups that block the same rejected documents.

    The first DataFrame maps each document to its groups (``bundle``) and their ``n_blockers``. The second maps
    each group to its ``item_type`` and ``item``. The addresses of a cohort of same-name customers form one
    group, which avoids the fan-out of joining each address to each document.
    """
    scratch = screening.scratch
    findings = screening.findings
    # Codes containing a slash can make two keys concatenate to the same item, which then belongs to both gaps.
    addresses = (
        findings.of_parties.lacking_members()
        .groupBy(F.concat_ws("/", *ADDRESS_KEY).alias("item"))
        .agg(F.sort_array(F.collect_set(F.struct(*COHORT_ADDRESS_KEY))).alias("gaps"))
        .withColumns({"item_type": F.lit("address"), "bundle": F.to_json("gaps")})
    )
    other_items = (
        findings.missing_items().withColumnRenamed("error_code", "item_type").distinct()
    )
    addresses, other_items = run_concurrently(
        scratch.spark,
        lambda: scratch.keep(addresses, "missing_addresses"),
        lambda: scratch.keep(
            other_items.withColumn("bundle", F.to_json(F.struct(*BLOCKER_KEY))),
            "missing_items",
        ),
    )
    group_sizes = (
        addresses.groupBy("bundle", "gaps")
        .count()
        .select("bundle", "count", F.inline("gaps"))
    )
    document_blockers = lookup(
        findings.of_parties.address_gaps(), group_sizes, COHORT_ADDRESS_KEY
    )
    document_blockers = document_blockers.selectExpr(
        *DOCUMENT_KEY, "bundle", "count AS n_blockers"
    ).distinct()
    document_blockers = scratch.keep(
        document_blockers.union(other_items.select(*DOCUMENT_KEY, "bundle", F.lit(1))),
        "blockers",
    )
    return document_blockers, addresses.select("bundle", *BLOCKER_KEY).union(
        other_items.select("bundle", *BLOCKER_KEY).distinct()
    )


def build_master_worklist(screening: Screening) -> DataFrame:
    """List each missing master record with its blocked document count, sole-blocker count and oldest document date."""
    document_blockers, group_items = get_blocker_groups(screening)
    documents = (
        union_all(
            [document_blockers, screening.headers.select(*DOCUMENT_KEY, "fecha_mov")]
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sum("n_blockers").alias("n_in_all"), F.min("fecha_mov").alias("fecha_mov")
        )
        .filter("n_in_all > 0")
    )
    group_stats = (
        lookup(document_blockers, documents, DOCUMENT_KEY)
        .groupBy("bundle")
        .agg(
            F.count("*").alias("n_documents"),
            F.count_if(F.col("n_in_all") == 1).alias("n_sole"),
            F.min("fecha_mov").alias("oldest_fecha_mov"),
        )
    )
    return lookup(group_items, group_stats, ["bundle"]).drop("bundle")


def build_fix_plan(screening: Screening, max_steps: int = 10) -> DataFrame:
    """Greedily select up to `max_steps` repairs that unblock the most documents.

    Ties are broken by the most documents blocked, then by ascending type and item. Documents with more
    than `max_steps` blockers can't be unblocked, so they are only counted; the rest are grouped by their
    set of blockers. Each step then collects only the selected row to the driver. The plan ends early
    when no blockers remain.
    """
    scratch = screening.scratch
    document_blockers, group_items = get_blocker_groups(screening)
    # From here on, each blocker is identified by its position in the tie-break order.
    document_counts = document_blockers.groupBy("bundle").agg(
        (-F.count("*")).alias("fewer_documents")
    )
    blockers = lookup(
        group_items.select("bundle", F.struct(*BLOCKER_KEY).alias("blocker")),
        document_counts,
        ["bundle"],
    )
    ranked = add_row_number(blockers, scratch, ["fewer_documents", "blocker"])
    blocker_counts = document_blockers.groupBy(*DOCUMENT_KEY).agg(
        F.sum("n_blockers").alias("count")
    )
    blocker_counts, n_blocked = scratch.keep_measured(
        blocker_counts, "blocker_counts", F.count("*")
    )
    fixable = lookup(
        document_blockers,
        blocker_counts.filter(F.col("count") <= max_steps),
        DOCUMENT_KEY,
        "left_semi",
    )
    blocker_sets = (
        fixable.join(ranked, "bundle")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list("position")).alias("positions"))
        .groupBy("positions")
        .count()
    )
    repairs = _select_repairs_greedily(
        scratch.keep(blocker_sets, "blocker_sets"), max_steps
    )

    blocker_by_position = dict(
        ranked.filter(F.col("position").isin(*repairs))
        .select("position", "blocker")
        .take(max_steps)
    )
    plan = []
    for position, gain in repairs.items():
        if position not in blocker_by_position:
            break
        n_blocked -= gain
        step = {
            "step_no": len(plan) + 1,
            "n_released": gain,
            "n_still_blocked": n_blocked,
        }
        plan.append(step | blocker_by_position[position].asDict())
    return create_literal_df(scratch.spark, FIX_PLAN_SCHEMA, plan)


def compute_backlog_aging(screening: Screening) -> DataFrame:
    """Aggregate the count and value of rejected documents by first error and age band."""
    first_errors = (
        screening.findings.failed_checks()
        .groupBy(*DOCUMENT_KEY)
        .agg(F.min(error_rank()).alias("rank"))
    )
    documents = screening.headers.groupBy(*DOCUMENT_KEY).agg(
        F.min("fecha_mov").alias("fecha_mov"), F.sum("importe_to").alias("importe")
    )
    age = age_in_days("fecha_mov", screening.settings.run_time.date())
    age_band = (
        F.when(age <= 7, "0-7")
        .when(age <= 30, "8-30")
        .when(age <= 90, "31-90")
        .when(age > 90, "91+")
        .otherwise("unknown")
    )
    error_code = F.element_at(F.lit(list(ERROR_CODES)), F.col("rank").cast("int"))
    return (
        documents.join(first_errors, DOCUMENT_KEY)
        .groupBy(error_code.alias("error_code"), age_band.alias("age_band"))
        .agg(
            F.count("*").alias("n_documents"),
            coalesce_zero(total("importe")).alias("importe"),
        )
    )


def compute_age_quantiles(
    screening: Screening, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute percentiles of pending header age, in days, for each book.

    Ages are whole days, so a per-day histogram is as compact as a quantile sketch and gives exact results.
    """
    grouped_by_age = screening.pending.dropna(
        subset=["talonario", "fecha_mov"]
    ).groupBy(
        "talonario",
        age_in_days("fecha_mov", screening.settings.run_time.date()).alias("age_days"),
    )
    book_window = Window.partitionBy("talonario")
    return (
        grouped_by_age.count()
        .withColumn("up_to_here", F.sum("count").over(book_window.orderBy("age_days")))
        .withColumn("n_headers", F.sum("count").over(book_window))
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .filter("100 * up_to_here >= pct * n_headers")
        .groupBy("talonario", "pct", "n_headers")
        .agg(F.min("age_days").alias("age_days"))
    )


def compute_daily_coverage(screening: Screening) -> DataFrame:
    """Count the order books' headers that are synced, ready to import or blocked, per delivery date."""
    linked_headers = detection.get_linked_headers(screening.source, screening.settings)
    synced_headers = detection.get_synced_headers(
        screening.destination, screening.settings
    )
    linked_headers = flag_key_exists(
        linked_headers, screening.valid_headers, INTERNAL_KEY, "ready"
    )
    linked_headers = flag_key_exists(
        linked_headers, synced_headers, DOCUMENT_NUMBER, "arrived"
    )
    return linked_headers.groupBy(
        to_calendar_date("fecha_mov").alias("delivery_date")
    ).agg(
        F.count("*").alias("n_headers"),
        F.count_if("arrived").alias("n_arrived"),
        F.count_if("ready").alias("n_ready"),
        F.count_if(F.expr("NOT arrived AND NOT ready")).alias("n_stuck"),
    )


def find_dependency_groups(screening: Screening) -> DataFrame:
    """Group the pending documents that share orders or new lots, directly or transitively.

    Import order matters only within a group, so groups can be imported in any order.
    Each group is identified by its smallest document key.
    """
    source = screening.source
    documents = add_row_number(
        screening.headers.select(*DOCUMENT_KEY).distinct(),
        screening.scratch,
        ["n_comp", "talonario"],
    )
    documents = documents.withColumnRenamed("position", "node")

    # Order links don't include the document's book, so connect all documents with that number to the first one.
    first_nodes = documents.groupBy(*DOCUMENT_NUMBER).agg(F.min("node").alias("node"))
    order_refs = lookup(
        source["order_doc_link"].dropna(subset=ORDER_KEY), first_nodes, DOCUMENT_NUMBER
    )
    order_refs = screening.scratch.keep(
        order_refs.select("node", *DOCUMENT_NUMBER, *ORDER_KEY), "order_uses"
    )
    linked_first_nodes = order_refs.select(
        *DOCUMENT_NUMBER, F.col("node").alias("neighbour")
    ).distinct()
    same_number_edges = lookup(documents, linked_first_nodes, DOCUMENT_NUMBER).select(
        "node", "neighbour"
    )

    headers = lookup(screening.headers, documents, DOCUMENT_KEY).select(
        *INTERNAL_KEY, "node"
    )
    lot_lines = picked_by(source["lot_line"], headers, INTERNAL_KEY)
    lot_refs = anti_join_without_pushdown(
        lot_lines, screening.destination["lot"], ["n_partida"]
    )
    lot_refs = screening.scratch.keep(lot_refs.select("node", "n_partida"), "lot_uses")

    edges = union_all(
        [
            same_number_edges,
            _build_star_edges(order_refs, ORDER_KEY),
            _build_star_edges(lot_refs, ["n_partida"]),
        ]
    )
    components = find_connected_components(edges, screening.scratch)
    members = documents.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    groups = documents.selectExpr(
        "node AS root", "n_comp AS group_n_comp", "talonario AS group_talonario"
    ).join(components.groupBy("root").count(), "root", "left")
    return lookup(members, groups, ["root"]).select(
        *DOCUMENT_KEY,
        "group_n_comp",
        "group_talonario",
        (coalesce_zero("count") + 1).alias("group_size"),
    )


def _select_repairs_greedily(blocker_sets: DataFrame, max_steps: int) -> dict[int, int]:
    """Map each step's selected position to its unblocked document count, falling back to the lowest unused position."""
    repairs: dict[int, int] = {}
    for _ in range(max_steps):
        remaining = F.array_except(
            "positions", F.lit(list(repairs)).cast("array<long>")
        )
        best = (
            blocker_sets.filter(F.size(remaining) == 1)
            .groupBy(F.get(remaining, 0).alias("position"))
            .agg(F.sum("count").alias("gain"))
            .orderBy(F.desc("gain"), "position")
            .first()
        )
        position, gain = best or (min(set(range(1, max_steps + 1)) - set(repairs)), 0)
        repairs[position] = gain
    return repairs


def _build_star_edges(refs: DataFrame, resource_key: list[str]) -> DataFrame:
    """Connect all nodes that share a resource to the smallest of them, using one edge per node."""
    first_nodes = refs.groupBy(*resource_key).agg(F.min("node").alias("neighbour"))
    return lookup(refs, first_nodes, resource_key).select("node", "neighbour")
