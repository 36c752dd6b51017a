"""Near-duplicate detection with SimHash, using a range join on per-segment bit counts.

Each fingerprint maps to a point whose coordinates are the number of set bits in each segment. Flipping
one bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on
the Hamming distance between their fingerprints. A range join on the points has no false negatives.

The range join uses grids of unit cells. The axes are assigned round-robin to
``max_distance + agreeing_groups`` groups. Points within range differ in at most ``max_distance`` groups,
so they share a cell in at least one grid, where each grid spans ``agreeing_groups`` groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from company_sync.llm.cells import (
    UnionFind,
    PairBatches,
    compare_within_cells,
    filter_comparable_cells,
    with_component_ids,
)
from company_sync.llm.frames import select_id_and_text
from company_sync.sources.scratch import Scratch

BITS = 64
SHINGLES_PER_BATCH = 2**16 - 1


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters. `shingle_words` and `max_distance` determine the result; the rest only affect performance."""

    shingle_words: int = 3
    max_distance: int = 2
    #: Narrower segments give a tighter lower bound and fewer fingerprints per cell.
    segment_bits: int = 2
    #: More groups give fewer fingerprints per cell, but require more grids.
    agreeing_groups: int = 3
    #: Maximum number of fingerprints on each side of a block comparison within a cell.
    block_rows: int = 4096

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.agreeing_groups, self.block_rows) < 1
            or self.max_distance < 0
        ):
            raise ValueError(
                "the distance must not be negative, and the other settings must be positive"
            )
        if self.segment_bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError(
                "segment_bits must divide a fingerprint into several equal segments"
            )


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the unsigned SimHash of UTF-8 text. A bit is set if it is set in more than half of the shingle hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(BITS, np.int64)
    for _ in range(0, n_shingles, SHINGLES_PER_BATCH):
        hash_batch = np.fromiter(islice(hashes, SHINGLES_PER_BATCH), "<u8")
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes(), "little")


def find_near_duplicate_groups(
    documents: DataFrame,
    scratch: Scratch,
    settings: SimHashSettings = SimHashSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the hex ``fingerprint``, ``component_id`` and ``kept`` for each input row.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. ``component_id`` is the
    smallest id in the connected component, and ``kept`` flags the document with that id. Text is split
    on ASCII whitespace with A-Z lowercased, and is never truncated.

    A text shorter than one shingle is treated as a single shingle. Null and blank texts have fingerprint
    zero and are linked normally. Duplicate rows are preserved. Rows with a null id are linked normally,
    but are kept only if every id in the component is null. Other columns are ignored, and empty input
    produces empty output.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [
                compute_simhash(text.as_py(), settings.shingle_words)
                for text in batch["text"].cast(pa.binary())
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "node": np.array(hashes, np.uint64).view(np.int64),
                }
            )

    texts = select_id_and_text(documents, id_col, text_col)
    fingerprints = scratch.keep(
        texts.mapInArrow(fingerprint_batches, "doc_id long, node long"), "fingerprints"
    )
    # Deduplicate by fingerprint so that any number of exact copies enters the join as a single point.
    nodes = scratch.keep(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id")), "points"
    )
    points = nodes.select("node", _packed_point(settings.segment_bits).alias("point"))
    members = points.select(
        "node",
        F.explode(_grid_cells(settings)).alias("cell"),
        F.lit(False).alias("settled"),
    )
    members = filter_comparable_cells(members, scratch)
    edges = compare_within_cells(
        members,
        partial(_links, settings),
        "node long, neighbour long",
        settings.block_rows,
    )
    return fingerprints.join(with_component_ids(nodes, edges, scratch), "node").select(
        "doc_id",
        F.lower(F.lpad(F.hex("node"), BITS // 4, "0")).alias("fingerprint"),
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    scratch: Scratch,
    settings: SimHashSettings = SimHashSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each `find_near_duplicate_groups` group, with all its columns.

    Rows with the same id and text are deduplicated. Different texts that share an id are all kept if any
    of them is. Rows with a null id cannot be identified as near duplicates and are kept. Full texts are
    compared only for ids that occur more than once.
    """
    groups = find_near_duplicate_groups(
        documents, scratch, settings, id_col=id_col, text_col=text_col
    )
    should_keep = F.bool_or(F.col("kept") | F.isnull("doc_id"))
    id_stats = groups.groupBy("doc_id").agg(
        should_keep.alias("stays"), F.count("*").alias("n_rows")
    )
    duplicate_ids = scratch.keep(
        id_stats.filter("NOT stays OR n_rows > 1").drop("n_rows"), "duplicates"
    )
    same_id = documents[id_col].eqNullSafe(duplicate_ids["doc_id"])
    repeated = documents.join(
        duplicate_ids, same_id & duplicate_ids["stays"], "left_semi"
    )
    return documents.join(duplicate_ids, same_id, "left_anti").union(
        repeated.dropDuplicates([id_col, text_col])
    )


def count_segment_bits(fingerprints: np.ndarray, segment_bits: int) -> np.ndarray:
    """Map each unsigned fingerprint to a point by counting the set bits in each segment."""
    shifts = np.arange(0, BITS, segment_bits, dtype=np.uint64)
    return np.bitwise_count(
        fingerprints[:, None] >> shifts & np.uint64(2**segment_bits - 1)
    ).view(np.int8)


def _packed_point(segment_bits: int) -> Column:
    """Pack the point for ``node`` into one long by replacing each segment with its bit count."""
    shifts = range(0, BITS, segment_bits)
    counts = (
        f"bit_count(shiftrightunsigned(node, {shift}) & {2**segment_bits - 1})"
        for shift in shifts
    )
    return F.expr(
        " | ".join(
            f"shiftleft(bigint({count}), {shift})"
            for count, shift in zip(counts, shifts)
        )
    )


def _grid_cells(settings: SimHashSettings) -> Column:
    """Return the cell key of the packed ``point`` in each grid. Hash collisions only cause extra comparisons."""
    n_groups = settings.max_distance + settings.agreeing_groups
    bit_to_group = np.arange(BITS) // settings.segment_bits % n_groups
    cells = []
    for grid_id, groups in enumerate(
        combinations(range(n_groups), settings.agreeing_groups)
    ):
        axis_mask = (
            np.packbits(np.isin(bit_to_group, groups), bitorder="little")
            .view("<i8")
            .item()
        )
        cells.append(F.xxhash64(F.lit(grid_id), F.col("point").bitwiseAND(axis_mask)))
    return F.array(*cells)


def _links(
    settings: SimHashSettings, rows: pa.RecordBatch, pairs: PairBatches
) -> pa.RecordBatch:
    """Filter candidate pairs by Manhattan distance, verify their Hamming distance and return a spanning forest."""
    nodes = rows["node"].to_numpy()
    fingerprints = nodes.view(np.uint64)
    points = count_segment_bits(fingerprints, settings.segment_bits)
    forest = UnionFind(nodes)
    for left, right in pairs:
        in_range = (
            np.abs(points[left] - points[right]).sum(axis=1) <= settings.max_distance
        )
        left, right = left[in_range], right[in_range]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right])
            <= settings.max_distance
        )
        forest.link(left[is_match], right[is_match])
    roots = forest.roots()
    return pa.record_batch({"node": forest.nodes, "neighbour": roots}).filter(
        roots != forest.nodes
    )
