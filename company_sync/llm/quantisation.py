"""Encode vectors as binary codes by iterative quantisation, split into substrings for multi-index hashing.

Iterative quantisation (Gong and Lazebnik, 2011) centres the vectors, applies PCA and learns the rotation
that brings them closest to the vertices of a hypercube. The signs then form a code with balanced bits.
Similar vectors have codes with a small Hamming distance, which very likely match on a whole substring, so
each substring is the key of one hash table (Norouzi, Punjani and Fleet, "Multi-Index Hashing", 2012).
Substrings may overlap, so adding tables does not lengthen the code.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from company_sync.llm.latent import unit_rows

CODE_WORDS = 3
CODE_BITS = 64 * CODE_WORDS
MAX_AXES = 128
MAX_TABLES = 256
ITERATIONS = 25
TRIAL_PAIRS = 4000


@dataclass(frozen=True)
class BinaryCoder:
    """Maps unit vectors to codes. Candidate pairs share a routing key and a table key, and are within `radius`."""

    centre: np.ndarray
    #: One column per bit: the principal axes under each learned rotation, concatenated.
    projection: np.ndarray
    #: One row of bit positions per routing key, a short substring used to partition codes across tasks.
    routes: np.ndarray
    #: One row of bit positions per hash table built within a task.
    tables: np.ndarray
    #: Maximum Hamming distance of a candidate pair.
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's binary code as a row of `CODE_WORDS` 64-bit words."""
        return pack_code_bits((vectors - self.centre) @ self.projection > 0)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row per vector, containing its key in each hash table."""
        return extract_substrings(self.codes(vectors), self.tables)


def pack_code_bits(bits: np.ndarray) -> np.ndarray:
    """Pack rows of `CODE_BITS` booleans into rows of signed 64-bit words."""
    return np.packbits(bits, axis=-1).view(np.int64)


def extract_substrings(codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """For each code, return the integer key formed by its bits at each row of `positions`."""
    bits = np.unpackbits(codes.view(np.uint8), axis=1).T.copy()
    keys = np.zeros(
        (len(positions), len(codes)), np.min_scalar_type(2 ** positions.shape[1] - 1)
    )
    for bit_indices in positions.T:
        keys <<= 1
        keys |= bits[bit_indices]
    return keys.T.copy()


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, iterations: int = ITERATIONS
) -> np.ndarray:
    """Learn a rotation by alternately binarising the centred `points` and solving an orthogonal Procrustes problem."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))[0]
    for _ in range(iterations):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation


def fit_coder(
    sample: np.ndarray,
    min_cosine: float,
    recall: float,
    substring_bits: int,
    seed: int,
    route_bits: int = 0,
) -> BinaryCoder:
    """Fit a coder on unit vectors, with enough routing keys and hash tables to reach `recall` on worst-case pairs.

    Worst-case pairs have a similarity of exactly `min_cosine`. They are generated from a held-out quarter of
    the sample, because a rotation fits its training vectors better than unseen ones. A single rotation yields
    too few bits for these pairs, so additional rotations are learned from different random initialisations.
    """
    rng = np.random.default_rng(seed)
    held_out = sample[: 1 + len(sample) // 4]
    training = sample[len(sample) // 4 :]
    centre = training.mean(axis=0)
    centred = training - centre
    principal_axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :MAX_AXES]
    points = centred @ principal_axes
    left, right = (
        vectors - centre
        for vectors in _sample_pairs_at_cosine(min_cosine, held_out, rng)
    )

    rotations = [
        learn_rotation(points, rng)
        for _ in range(0, CODE_BITS, principal_axes.shape[1])
    ]
    projection = (principal_axes @ np.hstack(rotations))[:, :CODE_BITS]
    bit_diffs = (left @ projection > 0) != (right @ projection > 0)
    routes, shares_route = _choose_substrings(
        bit_diffs, route_bits, TRIAL_PAIRS * recall**0.5, rng
    )
    tables, _ = _choose_substrings(
        bit_diffs[shares_route], substring_bits, TRIAL_PAIRS * recall, rng
    )
    return BinaryCoder(
        centre, projection, routes, tables, int(bit_diffs.sum(axis=1).max())
    )


def _choose_substrings(
    bit_diffs: np.ndarray, max_bits: int, min_matches: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample substrings until `min_matches` pairs match on at least one; return the bit positions and match mask.

    If `MAX_TABLES` substrings are not enough, as with very low-dimensional vectors, retry with shorter ones.
    The final fallback is the empty substring, which matches every pair.
    """
    for width in range(max_bits, 0, -1):
        substrings_per_permutation = CODE_BITS // width
        permutations = [
            rng.permutation(CODE_BITS)[: substrings_per_permutation * width]
            for _ in range(0, MAX_TABLES, substrings_per_permutation)
        ]
        positions = np.concatenate(permutations).reshape(-1, width)[:MAX_TABLES]
        is_matched = np.zeros(len(bit_diffs), bool)
        for n_substrings, bit_indices in enumerate(positions, start=1):
            is_matched |= ~bit_diffs[:, bit_indices].any(axis=1)
            if is_matched.sum() >= min_matches:
                return positions[:n_substrings], is_matched
    return np.zeros((1, 0), int), np.ones(len(bit_diffs), bool)


def _sample_pairs_at_cosine(
    cosine: float, sample: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs with the given cosine similarity by rotating each sampled vector towards another one."""
    anchors, targets = sample[rng.integers(len(sample), size=(2, TRIAL_PAIRS))]
    targets = targets + 1e-6 * rng.normal(size=targets.shape)
    orthogonal = unit_rows(
        targets - anchors * (anchors * targets).sum(axis=1, keepdims=True)
    )
    return anchors, unit_rows(cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal)
