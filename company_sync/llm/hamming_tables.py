"""Two-level similarity self-join of binary codes using multi-index Hamming tables.

Shuffling each code once per table would move many times more data than the vectors themselves. Instead, a code
is shuffled once per *route*, a short substring that acts as the partition key for a cell of many thousands of
codes. The task that processes a cell builds all of its tables locally.

Each row has a ``node`` id, the `CODE_COLUMNS`, a ``crowd`` (its dense cluster of similar codes) and a ``clique``
(a group whose members need not be compared with each other). The last two are nullable.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from company_sync.llm.cells import (
    PairBatches,
    assign_blocks,
    map_tiles,
    generate_pairs_in_ranges,
    find_run_ends,
    find_tile_ends,
)
from company_sync.llm.quantisation import (
    CODE_BITS,
    CODE_WORDS,
    BinaryCoder,
    pack_code_bits,
    extract_substrings,
)
from company_sync.sources.scratch import Scratch

CODE_COLUMNS = tuple(f"word_{number}" for number in range(CODE_WORDS))
PROBED_TABLES = 8

Pair = tuple[np.ndarray, np.ndarray]


def hash_buckets(position_lists: Iterable[np.ndarray]) -> Column:
    """Return an array with one hash per list of bit positions, computed from ``space`` and those bits of the code."""
    hashes = []
    for i, positions in enumerate(position_lists):
        masks = pack_code_bits(np.isin(np.arange(CODE_BITS), positions))
        masked = (f"{col} & {mask}L" for col, mask in zip(CODE_COLUMNS, masks))
        hashes.append(f"xxhash64(space, {i}, {', '.join(masked)})")
    return F.expr(f"array({', '.join(hashes)})")


def explode_routes(encoded: DataFrame, coder: BinaryCoder) -> DataFrame:
    """Explode each row into one row per ``route``, replacing ``space`` with that route's ``cell`` key."""
    return encoded.select(
        "*", F.posexplode(hash_buckets(coder.routes)).alias("route", "cell")
    ).drop("space")


def plan_cells(
    entries: DataFrame, cell_rows: int, block_rows: int, scratch: Scratch
) -> DataFrame:
    """Plan how to split each ``cell`` that has at least one pair to compare.

    Return the cell's ``largest`` clique and the block counts for that clique (``settled_blocks``) and for the
    remaining rows (``open_blocks``). A block holds at most about `cell_rows` rows, and two blocks produce at
    most about `block_rows` squared pairs from within dense clusters.
    """
    group_counts = scratch.keep(
        entries.groupBy("cell", "crowd", "clique").count(), "shares"
    )
    count = F.col("count").cast("double")
    in_clique = F.isnotnull("clique")

    cliques = group_counts.groupBy("cell", "clique").agg(F.sum("count").alias("count"))
    sizes = cliques.groupBy("cell").agg(
        F.sum(count).alias("n_rows"),
        F.max_by("clique", F.when(in_clique, count)).alias("largest"),
        F.max(F.when(in_clique, count).otherwise(0)).alias("n_settled"),
    )
    n_pairs = F.sum(count) ** 2 - F.sum(F.when(in_clique, count**2).otherwise(count))
    clusters = (
        group_counts.filter("crowd IS NOT NULL")
        .groupBy("cell", "crowd")
        .agg(n_pairs.alias("meetings"))
    )
    min_blocks = clusters.groupBy("cell").agg(
        F.ceil(F.sqrt(F.sum("meetings")) / block_rows).alias("spread")
    )

    def count_blocks(size: Column) -> Column:
        return F.least(F.ceil(size), F.greatest(F.ceil(size / cell_rows), "spread"))

    cells = sizes.filter("n_rows > greatest(n_settled, 1)").join(
        min_blocks, "cell", "left"
    )
    open_blocks = count_blocks(F.col("n_rows") - F.col("n_settled")).alias(
        "open_blocks"
    )
    settled_blocks = count_blocks(F.col("n_settled")).alias("settled_blocks")
    return scratch.keep(
        cells.select("cell", "largest", open_blocks, settled_blocks), "cells"
    )


def compare_candidates(
    entries: DataFrame,
    cells: DataFrame,
    coder: BinaryCoder,
    compare: Callable[[pa.RecordBatch, PairBatches], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Pass each candidate pair of `entries` (from `explode_routes`) to `compare` once, and return its results."""
    members = entries.join(cells, "cell").withColumn(
        "settled", F.expr("coalesce(clique = largest, false)")
    )
    blocks = assign_blocks(members, F.col("open_blocks"), F.col("settled_blocks"))
    blocks = blocks.drop("largest", "open_blocks", "settled_blocks")
    return map_tiles(
        blocks,
        lambda rows: compare(rows, _generate_candidate_pairs(rows, coder)),
        schema,
    )


def _generate_candidate_pairs(rows: pa.RecordBatch, coder: BinaryCoder) -> PairBatches:
    """Generate candidate pairs within the Hamming radius, emitting each only for the first route it shares."""
    codes = np.column_stack([rows[col].to_numpy() for col in CODE_COLUMNS]).view(
        np.uint64
    )
    words = codes.T.copy()
    route_keys = extract_substrings(codes, coder.routes)
    route = rows["route"].to_numpy()
    block = rows["block"].to_numpy()
    is_diagonal_tile = rows["low_block"].to_numpy() == rows["high_block"].to_numpy()

    def filter_pairs(left: np.ndarray, right: np.ndarray) -> Pair:
        belongs_to_tile = is_diagonal_tile[left] | (block[left] != block[right])
        left, right = left[belongs_to_tile], right[belongs_to_tile]
        within_radius = (
            sum(np.bitwise_count(word[left] ^ word[right]) for word in words)
            <= coder.radius
        )
        left, right = left[within_radius], right[within_radius]
        is_first_route = (
            route_keys.take(left, axis=0) == route_keys.take(right, axis=0)
        ).argmax(axis=1) == route[left]
        return left[is_first_route], right[is_first_route]

    clique = rows["clique"].fill_null(-1).to_numpy()
    return _LookupTables(
        extract_substrings(codes, coder.tables), find_tile_ends(rows), clique
    ).pairs(filter_pairs)


class _LookupTables:
    """Lookup tables for a batch of complete tiles, built from each row's `keys`. A negative `clique` means none."""

    def __init__(self, keys: np.ndarray, tile: np.ndarray, clique: np.ndarray):
        self._keys, self._tile = keys, tile
        self._clique = np.where(clique < 0, ~np.arange(len(clique)), clique)
        self._by_clique = np.lexsort((self._clique, tile))

    def pairs(
        self, filter_pairs: Callable[[np.ndarray, np.ndarray], Pair]
    ) -> PairBatches:
        """Yield each tile's distinct pairs that share a bucket or are both hot rows, and that pass `filter_pairs`.

        Pairs within a clique are excluded. Hot rows would collide in table after table, so they are paired
        with each other once up front and those pairs are skipped in the table lookups.
        """
        hot = self._busy()
        yield from starmap(
            filter_pairs,
            self._within_buckets(
                self._by_clique[hot[self._by_clique]], hot, self._clique
            ),
        )
        group = np.where(hot, np.iinfo(np.int64).min, self._clique)
        by_group = np.lexsort((group, self._tile))
        for table_idx, keys in enumerate(self._keys.T):
            for left, right in starmap(
                filter_pairs, self._within_buckets(by_group, keys.copy(), group)
            ):
                is_new = (
                    self._keys[left, :table_idx] != self._keys[right, :table_idx]
                ).all(axis=1)
                yield left[is_new], right[is_new]

    def _busy(self) -> np.ndarray:
        """Flag hot rows: per tile, the top n rows with more than n estimated collisions each, plus their cliques."""
        probed = self._keys.T[:PROBED_TABLES]
        collisions = np.zeros(len(self._tile))
        for keys in probed:
            order, clique_ends, bucket_ends = self._buckets(
                self._by_clique, keys, self._clique
            )
            collisions[order] += (
                np.bincount(bucket_ends)[bucket_ends]
                - np.bincount(clique_ends)[clique_ends]
            )
        ranked = np.lexsort((-collisions, self._tile))
        rank = np.arange(len(ranked)) - np.searchsorted(self._tile, self._tile[ranked])
        hot_rows = ranked[
            collisions[ranked] * self._keys.shape[1] / len(probed) > rank + 1
        ]
        group_ids = np.empty(len(ranked), np.int64)
        group_ids[self._by_clique] = find_run_ends(
            self._tile, self._clique[self._by_clique]
        )
        return np.isin(group_ids, group_ids[hot_rows])

    def _buckets(
        self, by_group: np.ndarray, keys: np.ndarray, group: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the row indices sorted by bucket and group, with each row's group and bucket end offsets."""
        order = by_group[np.argsort(keys[by_group], kind="stable")]
        bucket_ends = find_run_ends(keys[order], self._tile[order])
        return order, find_run_ends(bucket_ends, group[order]), bucket_ends

    def _within_buckets(
        self, by_group: np.ndarray, keys: np.ndarray, group: np.ndarray
    ) -> PairBatches:
        order, group_ends, bucket_ends = self._buckets(by_group, keys, group)
        return (
            (order[left], order[right])
            for left, right in generate_pairs_in_ranges(group_ends, bucket_ends)
        )
