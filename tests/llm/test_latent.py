"""Tests that tokenisation, document frequencies and the SVD match reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from company_sync.llm import latent
from company_sync.llm.frames import bounded_sample
from company_sync.llm.passage_index import (
    FREQUENCY_BITS,
    IDF_FLOOR,
    compute_word_statistics,
)
from company_sync.llm.words import Words, hash_to_bucket
from tests.llm.corpus import make_df
from tests.support import to_multiset

TEXTS = st.lists(
    st.lists(st.sampled_from([*"aB1é É_,\n“—\xa0。中", "abcdefgh"]), max_size=20).map(
        "".join
    ),
    max_size=4,
)


def assert_same_words(words, expected):
    expected_words = [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected_words
    assert (
        len(set(expected_words))
        == len(set(words.hashes))
        == len(set(zip(expected_words, words.hashes)))
    )


@given(TEXTS)
def test_tokenisation_matches_regex_and_hashes_are_consistent(texts):
    array = pa.array(texts, pa.string())
    assert_same_words(
        Words.normalised(array),
        [re.findall(r"[^\W_]+", text.lower()) for text in texts],
    )
    assert_same_words(
        Words.as_written(array), [re.findall(r"[^ \n]+", text) for text in texts]
    )


def test_idf_counts_each_document_once(spark):
    idf = compute_word_statistics(
        make_df(spark, enumerate(["a a b", "A", "c a", ""]))
    ).idf
    buckets = hash_to_bucket(
        Words.normalised(pa.array(["a b unseen"])).hashes, FREQUENCY_BITS
    )
    assert np.allclose(idf[buckets], IDF_FLOOR + np.log([5 / 4, 5 / 2, 5 / 1]))


def test_expected_norm_is_weighted_by_term_frequency(spark):
    statistics = compute_word_statistics(
        make_df(spark, enumerate(["a a b", "A", "c a", ""]))
    )
    common_idf, rare_idf = IDF_FLOOR + np.log([5 / 4, 5 / 2])
    assert np.isclose(
        statistics.usual_length(6), np.sqrt(4 * common_idf**2 + 2 * rare_idf**2)
    )
    assert compute_word_statistics(make_df(spark, [(1, "")])).usual_length(6) == 0


def test_randomised_svd_matches_exact_svd(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(600, 5)) @ rng.normal(size=(5, 80)) + 0.05 * rng.normal(
        size=(600, 80)
    )
    matrix[np.abs(matrix) < 0.1] = 0
    sparse_df = make_df(
        spark,
        [(np.flatnonzero(row).tolist(), row[row != 0].tolist()) for row in matrix],
        latent.SPARSE_ROWS_SCHEMA,
    )

    values, vectors = latent.randomised_svd(sparse_df, 80, rank=5)

    _, exact_values, exact_vectors = np.linalg.svd(matrix, full_matrices=False)
    assert np.allclose(values, exact_values[:5], rtol=1e-4)
    assert np.allclose(np.abs(exact_vectors[:5] @ vectors), np.eye(5), atol=1e-3)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        to_multiset(
            bounded_sample(spark.range(0, 5000, numPartitions=n), "id", 50, seed=1)
        )
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and samples[0].total() == 50
