"""Latent semantic index for retrieving benchmark passages similar to a corpus passage.

Texts are split into TF-IDF-weighted passages with 50% overlap. The latent space is fitted by a
randomised SVD of the benchmark passages and corpus documents, restricted to the benchmark vocabulary.
Out-of-vocabulary words cannot contribute to a match and only increase a passage vector's norm.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from company_sync.llm import latent
from company_sync.llm.batches import (
    enumerate_ranges,
    sizes_to_offsets,
    split_text_batches,
)
from company_sync.llm.frames import broadcast_value
from company_sync.llm.words import Words, hash_to_bucket
from company_sync.sources.scratch import Scratch

#: Words per block. Passages are sliding windows of two blocks with a stride of one block.
BLOCK_WORDS = 16
FREQUENCY_BITS = 18
# Words found in nearly every document make unrelated passages look similar, so keep their weight near zero.
IDF_FLOOR = 0.1
PASSAGES_PER_BATCH = 512
PRODUCTS_PER_BATCH = 2**19


def compute_word_statistics(texts: DataFrame) -> latent.TermStatistics:
    """Compute term statistics over all texts, with one term per word hash bucket."""

    def extract_buckets(text_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.normalised(text_array)
        return words.text_of_each(), hash_to_bucket(words.hashes, FREQUENCY_BITS)

    return latent.compute_term_statistics(
        texts, extract_buckets, 2**FREQUENCY_BITS, IDF_FLOOR
    )


class Vocabulary:
    """Maps words to term ids: benchmark words first, then hash buckets for all other words, then a padding id."""

    def __init__(self, benchmark_words: Words, bucket_idf: np.ndarray):
        self._hashes = np.unique(benchmark_words.hashes)
        self.n_known = len(self._hashes)
        known_idf = bucket_idf[hash_to_bucket(self._hashes, FREQUENCY_BITS)]
        self.idf = np.concatenate((known_idf, bucket_idf, [0]), dtype=np.float32)
        self.padding = len(self.idf) - 1

    def terms_of(self, words: Words) -> np.ndarray:
        """Return the term id of each word."""
        known_ids = (
            pc.index_in(words.hashes, value_set=pa.array(self._hashes))
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(
            known_ids >= 0,
            known_ids,
            self.n_known + hash_to_bucket(words.hashes, FREQUENCY_BITS),
        ).astype(np.int32)

    def text_rows(self, words: Words, norm: float) -> pa.RecordBatch:
        """Return each text's square-root TF-IDF vector, scaled to `norm` and then restricted to benchmark words."""
        row_ids, term_ids, counts = latent.count_terms(
            words.text_of_each(), self.terms_of(words), len(self.idf)
        )
        weights = np.sqrt(counts) * self.idf[term_ids]
        weights *= norm / np.sqrt(np.bincount(row_ids, weights**2))[row_ids]
        is_known = term_ids < self.n_known
        return latent.build_sparse_rows(
            len(words.counts), row_ids[is_known], term_ids[is_known], weights[is_known]
        )


class Passages:
    """The passages in a batch of texts. Passage ``p`` starts at word ``start[p]`` of text ``text[p]``.

    ``lengths[p]`` is the L2 norm of its TF-IDF vector.
    """

    def __init__(self, words: Words, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._offsets = words.offsets
        self._terms = vocabulary.terms_of(words)
        n_blocks = np.maximum(-(-words.counts // BLOCK_WORDS), 2) * (words.counts > 0)
        block_offsets = sizes_to_offsets(n_blocks)
        self._blocks = np.full(
            (block_offsets[-1], BLOCK_WORDS), vocabulary.padding, np.int32
        )
        shifts = np.repeat(
            (block_offsets * BLOCK_WORDS - words.offsets)[:-1], words.counts
        )
        self._blocks.ravel()[np.arange(len(shifts)) + shifts] = self._terms
        # Deduplicate terms within each block so that a repeated word cannot dominate the vector.
        self._blocks.sort()
        self._blocks[:, 1:][
            self._blocks[:, 1:] == self._blocks[:, :-1]
        ] = vocabulary.padding

        self.text, position_in_text = enumerate_ranges(np.maximum(n_blocks - 1, 0))
        self.start, self._block = (
            position_in_text * BLOCK_WORDS,
            block_offsets[self.text] + position_in_text,
        )
        self._entries = row_ids, _, weights = self._tf_idf()
        self.lengths = np.sqrt(np.bincount(row_ids, weights**2)).astype(np.float32)

    def terms_of_text(self, text_index: int) -> np.ndarray:
        """Return all term ids of one text, in order."""
        return self._terms[self._offsets[text_index] : self._offsets[text_index + 1]]

    def unit_rows(self) -> pa.RecordBatch:
        """Return each passage's TF-IDF vector, L2-normalised and then restricted to benchmark words."""
        row_ids, term_ids, weights = self._entries
        weights = weights / self.lengths[row_ids]
        is_known = term_ids < self._vocabulary.n_known
        return latent.build_sparse_rows(
            len(self.text), row_ids[is_known], term_ids[is_known], weights[is_known]
        )

    def latent_vectors(
        self, word_vectors: np.ndarray, batch_size: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Project the passages' unit vectors into the latent space, yielding (start index, vectors) per batch."""
        for start in range(0, len(self.text), batch_size):
            block_ids = self._block[start : start + batch_size]
            # The projection is linear, so each block is summed once and reused by both passages that contain it.
            block_sums = np.zeros(
                (block_ids[-1] - block_ids[0] + 2, word_vectors.shape[1]), np.float32
            )
            for terms in self._blocks[block_ids[0] : block_ids[-1] + 2].T:
                block_sums += word_vectors.take(terms, axis=0, mode="clip")
            yield start, (block_sums[:-1] + block_sums[1:])[
                block_ids - block_ids[0]
            ] / self.lengths[start : start + batch_size, None]

    def _tf_idf(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passages' TF-IDF matrix in coordinate format: passage indices, term ids and weights."""
        terms = np.sort(
            np.hstack((self._blocks[self._block], self._blocks[self._block + 1]))
        )
        is_run_start = np.ones(terms.shape, bool)
        np.not_equal(terms[:, 1:], terms[:, :-1], out=is_run_start[:, 1:])
        run_starts = np.flatnonzero(is_run_start)
        term_ids = terms.take(run_starts)
        return (
            run_starts // (2 * BLOCK_WORDS),
            term_ids,
            np.diff(run_starts, append=terms.size)
            * self._vocabulary.idf.take(term_ids),
        )


@dataclass(frozen=True)
class PassageIndex:
    """Searchable index of benchmark passages in the latent space."""

    vocabulary: Vocabulary
    #: One IDF-weighted latent vector per benchmark word, plus a final zero vector for out-of-vocabulary words.
    word_vectors: np.ndarray
    #: One latent vector per passage, scaled so that the passage's similarity to itself is 1.
    vectors: np.ndarray
    #: Minimum cosine for a candidate. Lower for short or low-IDF passages, which surrounding text can outweigh.
    thresholds: np.ndarray
    item: np.ndarray
    start: np.ndarray

    def search(self, passages: Passages) -> dict[tuple[int, int, int], float]:
        """Return the highest cosine per candidate, keyed by (text, item, item's implied word offset in the text)."""
        best_cosines: dict[tuple[int, int, int], float] = {}
        scaled_vectors = (self.vectors / self.thresholds[:, None]).T
        batch_size = min(PASSAGES_PER_BATCH, 1 + PRODUCTS_PER_BATCH // len(self.item))
        for batch_start, query_vectors in passages.latent_vectors(
            self.word_vectors, batch_size
        ):
            scores = query_vectors @ scaled_vectors
            hits = np.flatnonzero(scores >= 1)
            query_ids, match_ids = np.divmod(hits, len(self.item))
            key_columns = (
                passages.text[batch_start + query_ids],
                self.item[match_ids],
                passages.start[batch_start + query_ids] - self.start[match_ids],
            )
            cosines = np.minimum(scores.take(hits) * self.thresholds[match_ids], 1)
            for key, cosine in zip(
                zip(*(column.tolist() for column in key_columns)), cosines.tolist()
            ):
                best_cosines[key] = max(cosine, best_cosines.get(key, 0))
        return best_cosines


def build_index(
    items: pa.Array,
    corpus: DataFrame,
    n_texts: int,
    word_stats: latent.TermStatistics,
    scratch: Scratch,
    rank: int,
    min_cosine: float,
    seed: int,
) -> PassageIndex:
    """Build a passage index over benchmark texts, at least one of which must contain a word.

    Each of the `n_texts` texts in `corpus` adds a row to the matrix used to fit the latent space. Weights and
    thresholds are derived from `word_stats`, the result of `compute_word_statistics` for the corpus.
    """
    spark = corpus.sparkSession
    item_words = Words.normalised(items)
    vocabulary = Vocabulary(item_words, word_stats.idf)
    get_vocabulary = broadcast_value(spark, vocabulary)
    item_passages = Passages(item_words, vocabulary)
    # Cap the corpus's total weight at the benchmark's so that the latent space retains rare benchmark words.
    corpus_row_norm = min(1.0, len(item_passages.text) / max(n_texts, 1)) ** 0.5

    def vectorise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_vocabulary = get_vocabulary()
        for batch in split_text_batches(batches):
            yield latent.pack_rows(
                local_vocabulary.text_rows(
                    Words.normalised(batch["text"]), corpus_row_norm
                )
            )

    matrix_df = corpus.select("text").mapInArrow(
        vectorise_partition, latent.PACKED_ROWS_SCHEMA
    )
    matrix_df = matrix_df.union(
        spark.createDataFrame(
            pa.Table.from_batches([latent.pack_rows(item_passages.unit_rows())])
        ).coalesce(1)
    )
    with Scratch(spark, scratch.new_path("fit")) as fit_scratch:
        _, basis = latent.randomised_svd(
            fit_scratch.keep(matrix_df, "matrix"), vocabulary.n_known, rank, seed=seed
        )

    word_vectors = np.pad(
        basis * vocabulary.idf[: vocabulary.n_known, None], ((0, 1), (0, 0))
    )
    vectors = np.concatenate(
        [
            chunk
            for _, chunk in item_passages.latent_vectors(
                word_vectors, PASSAGES_PER_BATCH
            )
        ]
    )
    vectors /= np.maximum((vectors**2).sum(axis=1, keepdims=True), 1e-12)
    thresholds = (
        min_cosine
        * item_passages.lengths
        / np.maximum(item_passages.lengths, word_stats.usual_length(2 * BLOCK_WORDS))
    )
    return PassageIndex(
        vocabulary,
        word_vectors,
        vectors,
        thresholds,
        item_passages.text,
        item_passages.start,
    )
