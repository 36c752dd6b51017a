"""Compare rows pairwise within each index cell (bucket), without shuffling or materializing the pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from company_sync.llm.batches import enumerate_ranges, split_ranges_by_size
from company_sync.operators.graphs import find_connected_components
from company_sync.sources.scratch import Scratch

PAIRS_PER_BATCH = 2**15
TILE_KEY = ("cell", "low_block", "high_block")

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def filter_comparable_cells(members_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Keep rows whose ``cell`` has a pair to compare, and add the cell's ``n_open`` and ``n_settled`` row counts.

    Rows marked ``settled`` need not be compared with each other, e.g. because they are already known to be linked.
    """
    counts = F.count_if(~F.col("settled")).alias("n_open"), F.count_if("settled").alias(
        "n_settled"
    )
    cell_sizes_df = (
        members_df.groupBy("cell")
        .agg(*counts)
        .filter("n_open > 0 AND n_open + n_settled > 1")
    )
    return members_df.join(scratch.keep(cell_sizes_df, "cells"), "cell")


def compare_within_cells(
    members_df: DataFrame,
    compare: Callable[[pa.RecordBatch, PairBatches], pa.RecordBatch],
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Apply `compare` once to each ``node`` pair in a cell, skipping pairs where both are settled.

    `members_df` is the output of `filter_comparable_cells`. Large cells are split into blocks of at most about
    `block_rows` rows, and each pair of blocks forms a tile that any task can process. `compare` receives
    a batch of complete tiles and an iterator over bounded-size chunks of row index pairs.
    """

    def num_blocks(size_col: str) -> Column:
        """Grow blocks with the square root of the cell size, up to `block_rows`, as rows are replicated per block."""
        return F.greatest(
            F.ceil(F.col(size_col) / block_rows), F.floor(F.sqrt(size_col) / 4)
        )

    blocks_df = assign_blocks(
        members_df, num_blocks("n_open"), num_blocks("n_settled")
    ).drop("n_open", "n_settled")
    return map_tiles(
        blocks_df.repartition("cell", "block"),
        lambda batch: compare(batch, _generate_tile_pairs(batch)),
        schema,
    )


def assign_blocks(
    members_df: DataFrame, n_open_blocks: Column, n_settled_blocks: Column
) -> DataFrame:
    """Hash each row into a ``block`` of its cell and add ``n_partners``, the number of blocks to compare it with."""
    settled = F.col("settled")
    node_hash = F.xxhash64("node")
    block = F.when(
        settled, n_open_blocks + F.pmod(node_hash, n_settled_blocks)
    ).otherwise(F.pmod(node_hash, n_open_blocks))
    n_partners = F.when(settled, n_open_blocks).otherwise(
        n_open_blocks + n_settled_blocks
    )
    return members_df.withColumns({"block": block, "n_partners": n_partners})


def map_tiles(
    blocks_df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Replicate `assign_blocks` rows to their tiles and apply `func` to batches of complete tiles, sorted by block."""
    tiles_df = (
        blocks_df.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.col("n_partners") - 1))
        )
        .withColumns(
            {
                "low_block": F.least("block", "partner"),
                "high_block": F.greatest("block", "partner"),
            }
        )
        .drop("partner", "n_partners", "settled")
    )
    sorted_df = tiles_df.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY, "block")
    return sorted_df.mapInArrow(
        lambda batches: map(func, _rebatch_by_tile(batches)), schema
    )


def find_run_ends(*columns: np.ndarray) -> np.ndarray:
    """Return, for each row, the exclusive end index of its run of consecutive rows with equal values in `columns`."""
    bounds = np.append(_find_run_starts(*columns), len(columns[0]))
    return np.repeat(bounds[1:], np.diff(bounds))


def find_tile_ends(batch: pa.RecordBatch) -> np.ndarray:
    """Return the exclusive end index of each row's tile in a batch of complete tiles."""
    return find_run_ends(*(batch[name].to_numpy() for name in TILE_KEY))


def generate_pairs_in_ranges(
    range_starts: np.ndarray, range_ends: np.ndarray
) -> PairBatches:
    """Pair each row ``i`` with the rows in ``[range_starts[i], range_ends[i])``, yielding bounded-size chunks."""
    paired_rows = np.flatnonzero(range_ends > range_starts)
    pair_counts = (range_ends - range_starts)[paired_rows]
    for start, stop in split_ranges_by_size(pair_counts, PAIRS_PER_BATCH):
        range_indices, offsets = enumerate_ranges(pair_counts[start:stop])
        left_rows = paired_rows[start + range_indices]
        yield left_rows, range_starts[left_rows] + offsets


class UnionFind:
    """Vectorized union-find that reduces any number of edges between a batch's rows to one edge per node."""

    def __init__(self, nodes: np.ndarray):
        self.nodes, self.node_of_row = np.unique(nodes, return_inverse=True)
        self._root = np.arange(len(self.nodes))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Merge the sets containing each pair of rows."""
        left = self.node_of_row[left_rows]
        right = self.node_of_row[right_rows]
        while (disjoint := self._root[left] != self._root[right]).any():
            left = self._root[left[disjoint]]
            right = self._root[right[disjoint]]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents

    def roots(self) -> np.ndarray:
        """Return the root of each node in `nodes`, which is the smallest node in its set."""
        return self.nodes[self._root]


def with_component_ids(
    nodes_df: DataFrame, edges_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add ``component_id`` to each ``node``: the minimum ``first_id`` in its connected component."""
    roots_df = find_connected_components(edges_df, scratch)
    labeled_df = scratch.keep(
        nodes_df.join(roots_df, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        ),
        "rooted",
    )
    # Materialize both sides of the join so that Spark can split the skewed partition of a very large component.
    min_ids_df = scratch.keep(
        labeled_df.groupBy("root").agg(F.min("first_id").alias("component_id")),
        "smallest",
    )
    return scratch.keep(labeled_df.join(min_ids_df, "root").drop("root"), "components")


def _find_run_starts(*columns: np.ndarray) -> np.ndarray:
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Re-split sorted batches at tile boundaries so that no tile spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = _find_run_starts(
            *(combined[name].to_numpy() for name in TILE_KEY)
        )[-1]
        if last_tile_start:
            yield combined.slice(0, last_tile_start)
        pending = [combined.slice(last_tile_start)]
    yield from pending


def _generate_tile_pairs(batch: pa.RecordBatch) -> PairBatches:
    """Pair each row with the later rows in its tile; in a two-block tile, only with those in the other block."""
    is_single_block = batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
    ends = find_tile_ends(batch)
    starts = np.where(
        is_single_block,
        np.arange(batch.num_rows) + 1,
        find_run_ends(ends, batch["block"].to_numpy()),
    )
    return generate_pairs_in_ranges(starts, ends)
