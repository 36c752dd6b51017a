"""Latent semantic analysis on Spark: document frequencies and a randomised SVD.

The matrix stays on the executors. Only arrays sized by the number of terms are broadcast, shuffled or collected.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from company_sync.llm.batches import (
    build_list_array,
    sizes_to_offsets,
    split_text_batches,
    get_bytes_and_offsets,
)
from company_sync.llm.frames import broadcast_value

SPARSE_ROWS_SCHEMA = "terms array<int>, weights array<float>"
#: Sparse rows with each array packed as binary, which Spark stores and transfers without per-element overhead.
PACKED_ROWS_SCHEMA = "terms binary, weights binary"
NUM_SLICES = 64
ROWS_PER_BATCH = 256

Batches = Iterable[pa.RecordBatch]


class TermStatistics(NamedTuple):
    """Smoothed inverse document frequency and occurrence count for each term in a corpus."""

    idf: np.ndarray
    occurrences: np.ndarray
    n_texts: int

    def usual_length(self, n_words: int) -> float:
        """Return the typical L2 norm of a TF-IDF vector of `n_words` distinct words from this corpus."""
        return math.sqrt(
            n_words * (self.occurrences @ self.idf**2) / max(self.occurrences.sum(), 1)
        )


def sum_arrays(
    rows: DataFrame,
    partition_fn: Callable[[Batches], Iterable[np.ndarray]],
    *shape: int,
) -> np.ndarray:
    """Return the element-wise sum of the arrays that `partition_fn` yields for each partition.

    Each partition's sum is split into slices that are reduced in parallel, so the driver collects
    only one array's worth of data regardless of the number of partitions.
    """

    def to_record_batch(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
        values = pa.array([chunk.tobytes() for chunk in slices.values()], pa.binary())
        return pa.record_batch(
            {"slice": pa.array(list(slices), pa.int32()), "values": values}
        )

    def sum_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for array in partition_fn(batches):
            total += array
        yield to_record_batch(
            {
                slice_id: chunk
                for slice_id, chunk in enumerate(
                    np.array_split(total.ravel(), NUM_SLICES)
                )
                if chunk.any()
            }
        )

    def reduce_slices(batches: Batches) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            for slice_id, values in zip(batch["slice"].to_pylist(), batch["values"]):
                totals[slice_id] += np.frombuffer(values.as_py())
        yield to_record_batch(totals)

    schema = "slice int, values binary"
    result = np.zeros(math.prod(shape))
    slices = np.array_split(result, NUM_SLICES)
    for slice_id, values in (
        rows.mapInArrow(sum_partition, schema)
        .repartition("slice")
        .mapInArrow(reduce_slices, schema)
        .collect()
    ):
        slices[slice_id][:] = np.frombuffer(values)
    return result.reshape(shape)


def count_terms(
    row_ids: np.ndarray, term_ids: np.ndarray, n_terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row ids, term ids and counts of the distinct (row, term) pairs, in sorted order."""
    term_bits = n_terms.bit_length()
    pairs, counts = np.unique(
        row_ids.astype(np.int64) << term_bits | term_ids, return_counts=True
    )
    return pairs >> term_bits, pairs & (2**term_bits - 1), counts


def compute_term_statistics(
    texts: DataFrame,
    extract_terms: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    n_terms: int,
    floor: float,
) -> TermStatistics:
    """Compute term statistics over the ``text`` column. A term present in every text has an IDF of `floor`.

    `extract_terms` returns the text index and term id of every term occurrence in a batch.
    """

    def count_frequencies(batches: Batches) -> Iterator[np.ndarray]:
        for batch in split_text_batches(batches):
            _, terms, counts = count_terms(*extract_terms(batch["text"]), n_terms)
            yield np.hstack(
                (
                    np.bincount(terms, None, n_terms),
                    np.bincount(terms, counts, n_terms),
                    batch.num_rows,
                )
            )

    totals = sum_arrays(texts.select("text"), count_frequencies, 2 * n_terms + 1)
    doc_frequencies, occurrences, n_texts = np.split(totals, [n_terms, 2 * n_terms])
    idf = floor + np.log((1 + n_texts) / (1 + doc_frequencies))
    return TermStatistics(idf.astype(np.float32), occurrences, int(n_texts[0]))


def build_sparse_rows(
    n_rows: int, row_ids: np.ndarray, term_ids: np.ndarray, weight: np.ndarray
) -> pa.RecordBatch:
    """Build a `SPARSE_ROWS_SCHEMA` batch from matrix entries, which must be sorted by row."""
    offsets = sizes_to_offsets(np.bincount(row_ids, minlength=n_rows))
    return pa.record_batch(
        {
            "terms": build_list_array(term_ids.astype(np.int32), offsets),
            "weights": build_list_array(weight.astype(np.float32), offsets),
        }
    )


def pack_rows(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Convert a batch from `SPARSE_ROWS_SCHEMA` to `PACKED_ROWS_SCHEMA`."""

    def to_binary_array(list_array: pa.ListArray) -> pa.Array:
        values = list_array.flatten().to_numpy()
        offsets = (
            sizes_to_offsets(list_array.value_lengths().to_numpy()) * values.itemsize
        ).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(list_array),
            [None, pa.py_buffer(offsets), pa.py_buffer(values)],
        )

    return pa.record_batch(
        {name: to_binary_array(rows[name]) for name in ("terms", "weights")}
    )


def project(rows: pa.RecordBatch, basis: np.ndarray) -> np.ndarray:
    """Multiply a `SPARSE_ROWS_SCHEMA` batch by a basis matrix with one row per term."""
    return np.concatenate(
        [
            basis[:0],
            *(
                block @ basis[terms]
                for terms, block in _iter_dense_blocks(rows, len(basis))
            ),
        ]
    )


def randomised_svd(
    rows: DataFrame,
    n_terms: int,
    rank: int,
    *,
    power_passes: int = 2,
    oversampling: int = 16,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values of a sparse matrix and its right singular vectors as columns.

    Uses randomised subspace iteration (Halko, Martinsson and Tropp, "Finding Structure with Randomness", 2011).
    `rows` may use `SPARSE_ROWS_SCHEMA` or `PACKED_ROWS_SCHEMA` and is scanned ``power_passes + 1`` times.
    Fewer than `rank` vectors are returned if the matrix has a lower rank.
    """

    def multiply_by_gram_matrix(basis: np.ndarray) -> np.ndarray:
        get_basis = broadcast_value(rows.sparkSession, basis.astype(np.float32))

        def multiply_partition(batches: Batches) -> Iterator[np.ndarray]:
            local_basis = get_basis()
            total = np.zeros(local_basis.shape)
            for batch in batches:
                for terms, block in _iter_dense_blocks(_unpack_rows(batch), n_terms):
                    total[terms] += block.T @ (block @ local_basis[terms])
            yield total

        return sum_arrays(
            rows.select("terms", "weights"), multiply_partition, *basis.shape
        )

    basis = np.linalg.qr(
        np.random.default_rng(seed).normal(
            size=(n_terms, min(n_terms, rank + oversampling))
        )
    )[0]
    for _ in range(power_passes):
        basis = np.linalg.qr(multiply_by_gram_matrix(basis))[0]
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ multiply_by_gram_matrix(basis))
    top_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues.max(initial=0))[::-1][
        :rank
    ]
    return np.sqrt(eigenvalues[top_indices]), (
        basis @ eigenvectors[:, top_indices]
    ).astype(np.float32)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row, leaving zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _unpack_rows(rows: pa.RecordBatch) -> pa.RecordBatch:
    def to_list_array(column: pa.Array, dtype: type[np.number]) -> pa.Array:
        if pa.types.is_list(column.type):
            return column
        data, offsets = get_bytes_and_offsets(column)
        return build_list_array(data.view(dtype), offsets // np.dtype(dtype).itemsize)

    terms = to_list_array(rows["terms"], np.int32)
    weights = to_list_array(rows["weights"], np.float32)
    return pa.record_batch({"terms": terms, "weights": weights})


def _iter_dense_blocks(
    rows: pa.RecordBatch, n_terms: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each chunk of rows, yield the term ids it uses and a dense matrix restricted to those terms."""
    for start in range(0, rows.num_rows, ROWS_PER_BATCH):
        chunk = rows.slice(start, ROWS_PER_BATCH)
        terms = chunk["terms"].flatten().to_numpy()
        is_used = np.bincount(terms, minlength=n_terms) > 0
        row_ids = np.repeat(
            np.arange(chunk.num_rows), chunk["terms"].value_lengths().to_numpy()
        )
        block = np.zeros((chunk.num_rows, is_used.sum()), np.float32)
        block[row_ids, (np.cumsum(is_used) - 1)[terms]] = (
            chunk["weights"].flatten().to_numpy()
        )
        yield np.flatnonzero(is_used), block
