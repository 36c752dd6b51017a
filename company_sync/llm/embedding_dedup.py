"""Find near-duplicate vectors using binary codes, multi-index Hamming tables and exact cosine verification.

A large cluster of near-duplicates would skew the same buckets in every table. To avoid this, vectors within
half the threshold angle of a common leader are first grouped into a *clique*. By the triangle inequality,
all members of a clique are linked, so their links are counted without pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from company_sync.llm.batches import (
    enumerate_ranges,
    sizes_to_offsets,
    split_ranges_by_size,
)
from company_sync.llm.cells import (
    UnionFind,
    PairBatches,
    compare_within_cells,
    filter_comparable_cells,
    with_component_ids,
)
from company_sync.llm.frames import bounded_sample, broadcast_value
from company_sync.llm.hamming_tables import (
    CODE_COLUMNS,
    hash_buckets,
    compare_candidates,
    plan_cells,
    explode_routes,
)
from company_sync.llm.latent import unit_rows
from company_sync.llm.quantisation import BinaryCoder, fit_coder
from company_sync.operators.graphs import find_connected_components
from company_sync.sources.scratch import Scratch

COMPONENTS_PER_BATCH = 2**21
# Size limits for one block of a cell. A task processes two blocks at a time.
MAX_CELL_ROWS = 2**17
MAX_CELL_COMPONENTS = 2**23
SUBSTRING_BITS = 16
# About one in LEADER_STRIDE vectors is a candidate clique leader. A bucket with enough candidates gets a leader.
LEADER_STRIDE = 16
DENSE_BUCKET_MIN_LEADERS = 12
# Dense bucket detection uses this many tables, with routes shortened to give a few dozen unrelated vectors per bucket.
DENSE_BUCKET_TABLES = 32
EXTRA_ROUTE_BITS = 5
# Distinct counts are only used to size the sample and the cells, so this relative error is acceptable.
COUNT_ERROR = 0.1
LINK_SCHEMA = "node long, neighbour long, n_links long"


@dataclass(frozen=True)
class EmbeddingDedupSettings:
    """Similarity threshold and search settings for embedding deduplication."""

    min_cosine: float = 0.93
    #: Target recall for pairs at exactly `min_cosine`. More similar pairs are missed far less often.
    recall: float = 0.99
    #: Maximum number of distinct vectors used to fit the coder. All vectors are still indexed.
    sample_size: int = 8192
    #: Maximum number of vectors from one dense cluster on each side of a task's pairwise comparison.
    block_rows: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not (0 < self.min_cosine <= 1 and 0 < self.recall <= 1)
            or min(self.sample_size, self.block_rows) < 1
        ):
            raise ValueError(
                "min_cosine and recall must lie in (0, 1], and the sizes must be positive"
            )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    scratch: Scratch,
    settings: EmbeddingDedupSettings = EmbeddingDedupSettings(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Group near-duplicates and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two vectors are linked if they have the same label and dimension, the index retrieves the pair, and their
    double-precision cosine similarity is at least `min_cosine`. If `label_col` is None, labels are ignored.
    ``component_id`` is the smallest id in the connected component, and ``kept`` flags the vector with that id.

    Rows with a null label are never linked, nor are vectors that are null, empty, all zeros or contain
    a null or non-finite element. Otherwise exact duplicates, including repeated rows, are always linked.
    Rows with a null id are linked as usual. Other columns are ignored, and empty input gives an empty result.
    """
    rows = _add_vector_keys(embeddings, id_col, vector_col, label_col)
    rows = scratch.keep(
        rows.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )
    coder = _fit_coder_on_sample(rows.filter("usable"), settings)
    nodes = scratch.keep(
        _merge_exact_duplicates(_encode(rows.filter("usable"), coder)), "codes"
    )

    vectors = rows.select("node", "vector")
    encoded = nodes.drop("identity", "first_id")
    cliques = _find_cliques(vectors, encoded, coder, settings.min_cosine, scratch)
    links = scratch.keep(
        _links(vectors, encoded, cliques, coder, settings, scratch), "links"
    )

    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("found"))
    node_stats = nodes.join(link_counts, "node", "left").join(cliques, "node", "left")
    n_links = "coalesce(found, 0) + coalesce(clique_size, copies) - 1 AS n_links"
    edges = links.select("node", "neighbour").union(
        cliques.select("node", "clique").dropna()
    )
    components = with_component_ids(
        node_stats.selectExpr("identity", "node", "first_id", n_links), edges, scratch
    )
    valid_df = rows.filter("usable").join(components, "identity")
    invalid_df = rows.filter("NOT usable").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return (
        valid_df.select(*invalid_df.columns)
        .union(invalid_df)
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )


def measure_link_recall(
    embeddings: DataFrame,
    groups: DataFrame,
    scratch: Scratch,
    settings: EmbeddingDedupSettings = EmbeddingDedupSettings(),
    *,
    every: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> float:
    """Return the link recall of `groups`, the output of `find_near_duplicate_vectors`, or 1 if no true links exist.

    The ground truth is computed by brute force: each row whose id is divisible by `every` is compared with
    all rows of the same label, block by block. Ids must be unique.
    """
    rows = _add_vector_keys(embeddings, id_col, vector_col, label_col).filter(
        "usable AND vec_id IS NOT NULL"
    )
    non_query_flag = f"vec_id % {every} != 0 AS settled"
    members = rows.selectExpr(
        "vec_id AS node", "space AS cell", "vector", "1 AS copies", non_query_flag
    )
    members = filter_comparable_cells(members, scratch)
    compare = partial(_verify_links, min_cosine=settings.min_cosine)
    exact = compare_within_cells(
        members, compare, LINK_SCHEMA, settings.block_rows
    ).withColumnRenamed("node", "vec_id")

    def count_query_links(links: DataFrame) -> int:
        return (
            links.filter(F.col("vec_id") % every == 0).agg(F.sum("n_links")).first()[0]
            or 0
        )

    n_true_links = count_query_links(exact)
    return count_query_links(groups) / n_true_links if n_true_links else 1.0


def _add_vector_keys(
    embeddings: DataFrame, id_col: str, vector_col: str, label_col: str | None
) -> DataFrame:
    """Add the ``usable`` flag, the blocking key ``space`` and the 128-bit deduplication hash ``identity``.

    Vectors are only compared within the same ``space``.
    """
    label = F.col(label_col) if label_col else F.lit(0)
    rows = embeddings.select(F.col(id_col).cast("long"), vector_col, label).toDF(
        "vec_id", "vector", "label"
    )
    hash_parts = [
        F.xxhash64(F.lit(part), "label", "vector").alias(part)
        for part in ("high", "low")
    ]
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    is_usable = F.isnotnull("label") & is_finite & F.exists("vector", lambda x: x != 0)
    return rows.select(
        "vec_id",
        "vector",
        F.coalesce(is_usable, F.lit(False)).alias("usable"),
        F.xxhash64("label", F.size("vector")).alias("space"),
        F.struct(*hash_parts).alias("identity"),
    )


def _fit_coder_on_sample(
    rows: DataFrame, settings: EmbeddingDedupSettings
) -> BinaryCoder:
    sizes = rows.groupBy("space").agg(
        F.approx_count_distinct("identity.low", COUNT_ERROR).alias("size")
    )
    n_distinct, max_space_size = (
        size or 1 for size in sizes.agg(F.sum("size"), F.max("size")).first()
    )
    # Spark pushes the sampling filter below this aggregate, so only sampled vectors are shuffled.
    distinct = rows.groupBy("identity").agg(F.first("vector").alias("vector"))
    sample = bounded_sample(
        distinct, "identity", settings.sample_size, settings.seed, n_distinct
    ).select("vector")
    vectors = sample.toArrow()["vector"].combine_chunks()
    if not len(vectors):
        vectors = pa.array([[1.0]])
    unit_vectors = _normalize_vectors(
        vectors, int(np.median(vectors.value_lengths().to_numpy()))
    )
    # Larger cells need fewer routes but give fewer tasks, so scale them with the square root of the largest space.
    target_cell_rows = min(
        32 * max_space_size**0.5, _max_rows_per_cell(unit_vectors.shape[1]) / 2
    )
    route_bits = max(0, math.ceil(math.log2(max_space_size / target_cell_rows)))
    return fit_coder(
        unit_vectors,
        settings.min_cosine,
        settings.recall,
        SUBSTRING_BITS,
        settings.seed,
        route_bits,
    )


def _max_rows_per_cell(dimensions: int) -> int:
    return min(MAX_CELL_ROWS, math.ceil(MAX_CELL_COMPONENTS / dimensions))


def _encode(rows: DataFrame, coder: BinaryCoder) -> DataFrame:
    """Replace the ``vector`` column with its binary code, stored in `CODE_COLUMNS`."""
    get_coder = broadcast_value(rows.sparkSession, coder)
    base_schema = rows.drop("vector").schema

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_coder = get_coder()
        for batch in batches:
            codes = local_coder.codes(
                _normalize_vectors(batch["vector"], len(local_coder.centre))
            )
            yield pa.record_batch(
                {name: batch[name] for name in base_schema.names}
                | dict(zip(CODE_COLUMNS, codes.T))
            )

    return rows.mapInArrow(
        encode_partition,
        ", ".join([base_schema.toDDL(), *(f"{col} long" for col in CODE_COLUMNS)]),
    )


def _merge_exact_duplicates(encoded: DataFrame) -> DataFrame:
    """Collapse exact duplicates into one ``node`` before indexing. This shuffles only codes, not vectors."""
    min_aggs = (F.min(name).alias(name) for name in ("node", *CODE_COLUMNS))
    duplicate_aggs = F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    return encoded.groupBy("identity", "space").agg(*min_aggs, *duplicate_aggs)


def _find_cliques(
    vectors: DataFrame,
    encoded: DataFrame,
    coder: BinaryCoder,
    min_cosine: float,
    scratch: Scratch,
) -> DataFrame:
    """Assign each ``node`` in a dense bucket to a cluster (``crowd``).

    Nodes close enough to a leader also get a ``clique`` and ``clique_size``.
    """
    half_angle_cosine = np.sqrt((1 + min_cosine) / 2) + 1e-9

    def flag_close(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node_vectors, leader_vectors = (
                _normalize_vectors(batch[name]) for name in ("vector", "leading")
            )
            is_close = pa.array(
                (node_vectors * leader_vectors).sum(axis=1) >= half_angle_cosine
            )
            yield batch.select(["node", "copies", "leader"]).append_column(
                "close", is_close
            )

    bit_positions = map(
        np.concatenate,
        zip(
            cycle(coder.routes[:, EXTRA_ROUTE_BITS:]),
            coder.tables[:DENSE_BUCKET_TABLES],
        ),
    )
    entries = encoded.select(
        "node", "copies", F.explode(hash_buckets(bit_positions)).alias("bucket")
    )
    eligible_leaders = entries.filter(
        F.pmod(F.xxhash64("node"), F.lit(LEADER_STRIDE)) == 0
    )
    dense_buckets = eligible_leaders.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    dense_buckets = scratch.keep(
        dense_buckets.filter(F.col("n") >= DENSE_BUCKET_MIN_LEADERS), "crowds"
    )
    pairs = scratch.keep(
        entries.join(dense_buckets, "bucket")
        .select("node", "copies", "leader")
        .distinct(),
        "offers",
    )
    # A leader belongs to its own bucket, so one scan of the vectors covers both members and leaders.
    dense_nodes = scratch.keep(
        vectors.join(pairs.select("node", "copies").distinct(), "node"), "in_crowds"
    )
    leaders = dense_nodes.select(
        F.col("node").alias("leader"), F.col("vector").alias("leading")
    )
    leaders = scratch.keep(
        leaders.join(dense_buckets, "leader", "left_semi"), "leaders"
    )
    pairs = _propagate_first_leaders(pairs.drop("copies"), scratch).join(
        dense_nodes, "node"
    )
    pairs = pairs.join(leaders, "leader").mapInArrow(
        flag_close, "node long, copies long, leader long, close boolean"
    )
    leader_aggs = F.min("leader").alias("crowd"), F.min(
        F.when(F.col("close"), F.col("leader"))
    ).alias("clique")
    members = scratch.keep(pairs.groupBy("node", "copies").agg(*leader_aggs), "members")
    sizes = members.dropna().groupBy("clique").agg(F.sum("copies").alias("clique_size"))
    return scratch.keep(
        members.drop("copies").join(scratch.keep(sizes, "sizes"), "clique", "left"),
        "cliques",
    )


def _propagate_first_leaders(candidates: DataFrame, scratch: Scratch) -> DataFrame:
    """Also pair each ``node`` with the smallest ``leader`` of all overlapping buckets, so a cluster forms one clique."""
    min_leaders = scratch.keep(
        candidates.groupBy("node").agg(F.min("leader").alias("first")), "firsts"
    )
    overlaps = (
        candidates.join(min_leaders, "node")
        .selectExpr("leader AS node", "first AS neighbour")
        .distinct()
    )
    roots = find_connected_components(overlaps, scratch).selectExpr(
        "node AS first", "root AS leader"
    )
    return scratch.keep(
        candidates.union(
            min_leaders.join(roots, "first").select("node", "leader")
        ).distinct(),
        "offers",
    )


def _links(
    vectors: DataFrame,
    encoded: DataFrame,
    cliques: DataFrame,
    coder: BinaryCoder,
    settings: EmbeddingDedupSettings,
    scratch: Scratch,
) -> DataFrame:
    """Find links outside cliques, as rows of ``node``, a partial ``n_links`` count and a spanning-forest ``neighbour``.

    The first pass probes the tables with codes only. Only nodes with a candidate are reshuffled with their vectors.
    """
    entries = explode_routes(
        encoded.join(cliques.drop("clique_size"), "node", "left"), coder
    )
    columns = entries.columns

    def build_cell_plan(df: DataFrame) -> DataFrame:
        return plan_cells(
            df, _max_rows_per_cell(len(coder.centre)), settings.block_rows, scratch
        )

    def filter_candidates(rows: pa.RecordBatch, pairs: PairBatches) -> pa.RecordBatch:
        has_candidate = np.zeros(rows.num_rows, bool)
        for left, right in pairs:
            has_candidate[left] = has_candidate[right] = True
        return rows.select(columns).filter(has_candidate)

    hits = compare_candidates(
        entries,
        build_cell_plan(entries),
        coder,
        filter_candidates,
        entries.schema.toDDL(),
    )
    hits = scratch.keep(hits.distinct(), "hits")
    hits_with_vectors = hits.join(vectors, "node")
    verify = partial(_verify_links, min_cosine=settings.min_cosine)
    return compare_candidates(
        hits_with_vectors, build_cell_plan(hits), coder, verify, LINK_SCHEMA
    )


def _verify_links(
    rows: pa.RecordBatch, pairs: PairBatches, min_cosine: float
) -> pa.RecordBatch:
    lengths = rows["vector"].value_lengths().to_numpy()
    copies = rows["copies"].to_numpy()
    vectors = np.empty((rows.num_rows, lengths.max()))
    for start, stop in split_ranges_by_size(lengths, COMPONENTS_PER_BATCH):
        vectors[start:stop] = _normalize_vectors(
            rows["vector"][start:stop], vectors.shape[1]
        )
    forest = UnionFind(rows["node"].to_numpy())
    n_links = np.zeros(len(forest.nodes), np.int64)
    for left_indices, right_indices in pairs:
        for start, stop in split_ranges_by_size(
            np.full(len(left_indices), vectors.shape[1]), COMPONENTS_PER_BATCH
        ):
            left = left_indices[start:stop]
            right = right_indices[start:stop]
            is_linked = (
                np.einsum("ij,ij->i", vectors[left], vectors[right]) >= min_cosine
            )
            left, right = left[is_linked], right[is_linked]
            np.add.at(n_links, forest.node_of_row[left], copies[right])
            np.add.at(n_links, forest.node_of_row[right], copies[left])
            forest.link(left, right)
    return pa.record_batch(
        {"node": forest.nodes, "neighbour": forest.roots(), "n_links": n_links}
    ).filter(n_links > 0)


def _normalize_vectors(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Convert usable vectors to a matrix of L2-normalized rows with `width` columns (default: the longest vector).

    Shorter vectors are zero-padded. Elements of longer vectors are summed by index modulo `width`.
    """
    lengths = vectors.value_lengths().to_numpy()
    width = width or int(lengths.max(initial=1))
    values = vectors.flatten().to_numpy().astype(np.float64)
    row_idx, col_idx = enumerate_ranges(lengths)
    # Scale by the largest absolute value first to avoid overflow or underflow when squaring.
    values /= np.maximum.reduceat(np.abs(values), sizes_to_offsets(lengths)[:-1])[
        row_idx
    ]
    return unit_rows(
        np.bincount(
            row_idx * width + col_idx % width, values, len(vectors) * width
        ).reshape(-1, width)
    )
