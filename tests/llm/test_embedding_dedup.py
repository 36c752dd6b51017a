"""Tests that the index has high recall and no false positives compared with exact cosine similarity."""

import numpy as np
import pytest

from company_sync.llm.embedding_dedup import (
    EmbeddingDedupSettings,
    measure_link_recall,
    find_near_duplicate_vectors,
)
from company_sync.llm.latent import unit_rows
from company_sync.llm.quantisation import fit_coder, learn_rotation, extract_substrings
from tests.llm.corpus import connected_components, make_df
from tests.support import to_multiset

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def rotate_to_cosine(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to the corresponding input vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_rotation_is_orthogonal_balanced_and_reduces_quantisation_loss():
    points = np.random.default_rng(0).normal(size=(2000, 16)) * np.linspace(0.2, 2, 16)
    initial, learned = (
        learn_rotation(points, np.random.default_rng(1), iterations)
        for iterations in (0, 25)
    )

    def quantisation_loss(rotation):
        return ((np.sign(points @ rotation) - points @ rotation) ** 2).sum()

    assert np.allclose(learned.T @ learned, np.eye(16)) and quantisation_loss(
        learned
    ) < quantisation_loss(initial)
    assert np.allclose((points @ learned > 0).mean(axis=0), 0.5, atol=0.05)


@pytest.mark.parametrize(("dimensions", "shift"), [(64, 0), (64, 1), (2, 0), (200, 0)])
def test_hash_tables_retrieve_pairs_at_similarity_threshold(dimensions, shift):
    rng = np.random.default_rng(2)
    train, held_out = unit_rows(rng.normal(size=(2000, dimensions)) + shift).reshape(
        2, 1000, -1
    )
    coder = fit_coder(train, 0.93, 0.99, 16, seed=0)
    assert (
        coder.encode(held_out) == coder.encode(rotate_to_cosine(held_out, 0.93, rng))
    ).any(axis=1).mean() >= 0.95


@pytest.mark.parametrize("route_bits", [0, 4, 10, 18])
def test_recall_stays_high_across_route_bit_counts(route_bits):
    rng = np.random.default_rng(6)
    train, held_out = unit_rows(rng.normal(size=(4000, 64))).reshape(2, 2000, -1)
    coder = fit_coder(train, 0.93, 0.99, 16, seed=0, route_bits=route_bits)
    left_codes = coder.codes(held_out)
    right_codes = coder.codes(rotate_to_cosine(held_out, 0.93, rng))

    is_retrieved = (
        np.bitwise_count((left_codes ^ right_codes).view(np.uint64)).sum(axis=1)
        <= coder.radius
    )
    for positions in (coder.routes, coder.tables):
        is_retrieved &= (
            extract_substrings(left_codes, positions)
            == extract_substrings(right_codes, positions)
        ).any(axis=1)
    assert coder.routes.shape[1] == route_bits and is_retrieved.mean() >= 0.97


def test_cluster_spanning_many_tiles_counts_each_link_once(spark, scratch):
    rng = np.random.default_rng(7)
    centre = unit_rows(rng.normal(size=(1, 32)))
    cluster_layers = [
        rotate_to_cosine(np.repeat(centre, size, 0), cosine, rng)
        for size, cosine in ((600, 0.999), (1500, 0.97))
    ]
    vectors = np.concatenate([*cluster_layers, unit_rows(rng.normal(size=(4000, 32)))])
    exact_counts = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1

    embeddings_df = make_df(
        spark,
        [(i, vector, 0) for i, vector in enumerate(vectors.tolist())],
        EMBEDDING_SCHEMA,
    )
    result_df = find_near_duplicate_vectors(
        embeddings_df, scratch, EmbeddingDedupSettings(block_rows=200)
    )

    n_links = np.array([row.n_links for row in sorted(result_df.collect())])
    assert (
        n_links <= exact_counts
    ).all() and n_links.sum() >= 0.97 * exact_counts.sum()


def test_recall_against_brute_force_without_false_positives(spark, scratch):
    rng = np.random.default_rng(3)
    base = unit_rows(rng.normal(size=(400, 64)))
    vectors = np.concatenate(
        [
            base,
            rotate_to_cosine(base[:300], 0.9301, rng),
            rotate_to_cosine(base[300:], 0.9299, rng),
        ]
    )
    exact_counts = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1

    embeddings_df = make_df(
        spark,
        [(i, vector.tolist(), i) for i, vector in enumerate(vectors)],
        EMBEDDING_SCHEMA,
    )
    result_df = find_near_duplicate_vectors(
        embeddings_df, scratch, EmbeddingDedupSettings(sample_size=300), label_col=None
    )

    n_links = np.array([row.n_links for row in sorted(result_df.collect())])
    assert (
        n_links <= exact_counts
    ).all() and n_links.sum() >= 0.95 * exact_counts.sum()
    measured_recall = measure_link_recall(
        embeddings_df, result_df.filter("vec_id > 0"), scratch, label_col=None
    )
    assert measured_recall == n_links[20::20].sum() / exact_counts[::20].sum() < 1


def test_clusters_chains_and_edge_cases_match_brute_force(spark, scratch):
    rng = np.random.default_rng(4)
    centre, *chain = unit_rows(rng.normal(size=(2, 32)))
    for _ in range(15):
        chain.append(rotate_to_cosine(chain[-1][None], 0.955, rng)[0])
    cluster = rotate_to_cosine(np.tile(centre, (80, 1)), 0.998, rng)
    valid_rows = [
        (vector, 1) for vector in [*chain, *cluster, *[cluster[0]] * 5, centre * 1e200]
    ]
    valid_rows += [(centre, 2), (np.ones(3), 1), (np.ones(3) * 2, 1), (np.ones(40), 1)]
    normalised = [
        unit_rows(vector[None] / np.abs(vector).max())[0] for vector, _ in valid_rows
    ]

    def is_linked(a, b):
        return (
            a != b
            and (valid_rows[a][1], len(normalised[a]))
            == (valid_rows[b][1], len(normalised[b]))
            and normalised[a] @ normalised[b] >= 0.93
        )

    ids = range(len(valid_rows))
    components = connected_components(ids, is_linked)
    expected = [
        (
            i,
            sum(is_linked(i, j) for j in ids),
            min(components[i]),
            i == min(components[i]),
        )
        for i in ids
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        [None] + [1.0] * 31,
        [float("nan")] * 32,
        [float("inf")] * 32,
    ]
    singletons = list(
        enumerate(
            [(vector, 1) for vector in invalid_vectors * 2]
            + [(centre.tolist(), None)] * 2,
            start=1000,
        )
    )
    rows = [(i, vector.tolist(), label) for i, (vector, label) in enumerate(valid_rows)]
    rows = make_df(
        spark,
        rows + [(i, *row) for i, row in singletons],
        EMBEDDING_SCHEMA,
        clashing=["vector", "node", "kept"],
    )

    result_df = find_near_duplicate_vectors(
        rows, scratch, EmbeddingDedupSettings(recall=1.0, block_rows=30)
    )

    assert to_multiset(result_df) == to_multiset(
        expected + [(i, 0, i, True) for i, _ in singletons]
    )


def test_counts_links_in_large_cluster_without_pairwise_comparison(spark, scratch):
    rng = np.random.default_rng(5)
    centre = unit_rows(rng.normal(size=(1, 16)))
    # Comparing all pairs of the core in every hash table would take hours. Border points link to only part of the core.
    core, border = (
        rotate_to_cosine(np.repeat(centre, size, 0), cosine, rng)
        for size, cosine in ((30_000, 0.9995), (9, 0.93))
    )
    vectors = np.concatenate([core, border])
    border_links = vectors @ border.T >= 0.93
    exact_counts = (
        np.concatenate(
            [
                len(core) + border_links[: len(core)].sum(axis=1),
                border_links.sum(axis=0),
            ]
        )
        - 1
    )

    embeddings_df = make_df(
        spark,
        [(i, vector, 0) for i, vector in enumerate(vectors.tolist())],
        EMBEDDING_SCHEMA,
    )
    result_df = find_near_duplicate_vectors(
        embeddings_df, scratch, EmbeddingDedupSettings(sample_size=500)
    )

    n_links = np.array([row.n_links for row in sorted(result_df.collect())])
    assert (n_links <= exact_counts).all() and (
        n_links[: len(core)] >= len(core) - 1
    ).all()
    assert n_links[len(core) :].sum() >= 0.9 * exact_counts[len(core) :].sum()


def test_repeated_rows_and_null_ids_are_linked_as_duplicates(spark, scratch):
    embeddings_df = make_df(
        spark, [(1, [1.0, 2.0], 0)] * 2 + [(None, [1.0, 2.0], 0)], EMBEDDING_SCHEMA
    )
    assert to_multiset(
        find_near_duplicate_vectors(embeddings_df, scratch)
    ) == to_multiset([(1, 2, 1, True)] * 2 + [(None, 2, 1, False)])


def test_empty_input_returns_no_rows(spark, scratch):
    assert (
        find_near_duplicate_vectors(
            make_df(spark, [], EMBEDDING_SCHEMA), scratch
        ).count()
        == 0
    )
