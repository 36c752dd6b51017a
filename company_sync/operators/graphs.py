"""Find connected components and the roots of parent chains in a logarithmic number of iterations.

Each iteration is materialized to a table, so query plans stay short and losing an executor
recomputes at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from company_sync.operators.joins import lookup, union_all
from company_sync.sources.scratch import Scratch


def find_connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component. Roots are omitted.

    `edges` has integer columns ``node`` and ``neighbour``. Iterations alternate the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), until
    each component is a star centred on its root. Neighbours are only aggregated or joined, never
    collected into a list, so nodes can have any degree.
    """
    oriented_edges = edges.filter("node != neighbour").select(
        F.greatest("node", "neighbour").alias("node"),
        F.least("node", "neighbour").alias("neighbour"),
    )
    edges = scratch.keep(oriented_edges.distinct(), "edges")
    changed = True
    while changed:
        edges, changed = scratch.keep_measured(
            _small_star(_large_star(edges)), "edges", F.bool_or("moved")
        )
    return edges.select("node", F.col("neighbour").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("neighbour").alias("lowest")
    )
    return lookup(
        edges.select("node", F.col("neighbour").alias("via")),
        min_neighbours,
        ["via"],
        "left",
    ).select(
        "node",
        F.coalesce("lowest", "via").alias("neighbour"),
        F.isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))
    is_min_neighbour = F.col("neighbour") == F.col("lowest")
    return (
        lookup(edges, min_neighbours, ["node"])
        .select(
            F.when(is_min_neighbour, F.col("node"))
            .otherwise(F.col("neighbour"))
            .alias("node"),
            F.col("lowest").alias("neighbour"),
            (F.col("moved") | ~is_min_neighbour).alias("moved"),
        )
        .groupBy("node", "neighbour")
        .agg(F.bool_or("moved").alias("moved"))
    )


def find_chain_roots(parent_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Resolve each ``node`` to the root of its ``parent`` chain using pointer jumping.

    `parent_edges` has one row per node that has a parent, with the ``weight`` of that edge. The result has
    the same nodes with ``root``, ``depth``, the summed ``weight`` and ``in_loop``; the first three are
    null if the chain leads into a cycle. Each iteration doubles the distance covered.
    """
    active_paths = scratch.keep(
        parent_edges.selectExpr("node", "parent AS root", "weight", "1L AS depth"),
        "walks",
    )
    resolved_paths: list[DataFrame] = []
    while True:
        next_hops = union_all(
            [active_paths.withColumn("done", F.lit(False)), *resolved_paths]
        ).selectExpr(
            "node AS root",
            "root AS next_root",
            "weight AS next_weight",
            "depth AS next_depth",
            "done AS next_done",
        )
        extended_paths = active_paths.join(next_hops, "root", "left").selectExpr(
            "node",
            "coalesce(next_root, root) AS root",
            "weight + coalesce(next_weight, 0) AS weight",
            "depth + coalesce(next_depth, 0) AS depth",
            "coalesce(next_done, true) AS done",
        )
        progress_metrics = F.struct(
            F.count_if("done").alias("done"), F.count("*").alias("total")
        )
        extended_paths, counts = scratch.keep_measured(
            extended_paths, "walks", progress_metrics
        )
        resolved_paths.append(extended_paths.filter("done"))
        active_paths = extended_paths.filter("NOT done").drop("done")
        # Each iteration resolves at least the active path closest to a root. If none resolved, only cycles remain.
        if counts["done"] in (0, counts["total"]):
            cyclic_nodes = active_paths.select("node", F.lit(False).alias("done"))
            return union_all([*resolved_paths, cyclic_nodes]).selectExpr(
                "node", "root", "depth", "weight", "NOT done AS in_loop"
            )
