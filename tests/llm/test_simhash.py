"""Tests that SimHash near-duplicate groups match a brute-force comparison of all fingerprints."""

import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from company_sync.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    compute_simhash,
    find_near_duplicate_groups,
    count_segment_bits,
)
from tests.llm.corpus import connected_components, make_df, generate_prose
from tests.support import to_multiset


def reference_fingerprint(text, shingle_size=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def make_near_duplicate_chain(n):
    """Yield `n` texts, each differing from the previous one by one word, so near-duplicate pairs form chains."""
    rng = random.Random(1)
    words = generate_prose(1, 400).split()
    for i in range(n):
        words[rng.randrange(len(words))] = f"edit{i}"
        yield " ".join(words)


@given(st.text(alphabet="aB É\t\n\x0b\x1c\x85\xa0😀", max_size=40), st.integers(1, 4))
def test_fingerprint_matches_reference(text, shingle_size):
    assert compute_simhash(text.encode(), shingle_size) == reference_fingerprint(
        text, shingle_size
    )


@given(
    st.integers(0, 2**64 - 1), st.integers(0, 2**64 - 1), st.sampled_from([1, 2, 8, 32])
)
def test_manhattan_distance_is_lower_bound_of_hamming_distance(
    first, second, segment_bits
):
    points = count_segment_bits(np.array([first, second], np.uint64), segment_bits)
    assert np.abs(points[0] - points[1]).sum() <= (first ^ second).bit_count()


@pytest.mark.parametrize(
    "settings",
    [
        SimHashSettings(),
        SimHashSettings(
            max_distance=3, segment_bits=8, agreeing_groups=1, block_rows=7
        ),
    ],
)
def test_groups_match_brute_force(spark, scratch, configure, settings):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    edge_cases = [None, "", " \n", "one", "ONE", "two words", generate_prose(2, 70_000)]
    rows = list(
        enumerate(
            [
                *make_near_duplicate_chain(120),
                *edge_cases,
                *[generate_prose(3, 50)] * 40,
            ],
            start=-5,
        )
    )
    rows += [rows[7], (None, generate_prose(3, 50))]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = connected_components(
        range(len(rows)),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count()
        <= settings.max_distance,
    )
    min_doc_ids = [
        min(rows[member][0] for member in groups[i] if rows[member][0] is not None)
        for i in range(len(rows))
    ]

    groups_df = find_near_duplicate_groups(
        make_df(spark, rows, clashing=["node", "fingerprint", "cell"]),
        scratch,
        settings,
    )

    expected = zip((row[0] for row in rows), fingerprints, min_doc_ids)
    assert to_multiset(groups_df) == to_multiset(
        (doc_id, f"{bits:016x}", root, doc_id == root)
        for doc_id, bits, root in expected
    )
    assert (
        max(
            len({fingerprints[member] for member in group}) for group in groups.values()
        )
        > 3
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark, scratch):
    rows = [
        (3, "a b c d"),
        (2, "A b  c d"),
        (2, "A b  c d"),
        (5, "something else"),
        (None, "a b c d"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, rows, clashing=["kept", "unwanted_id"]), scratch
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        (*row, "clash", "clash") for row in rows[2:]
    )


def test_duplicate_and_null_ids_with_broadcast_disabled(spark, scratch, like_a_cluster):
    retained_rows = [
        (1, "a b c d"),
        (2, generate_prose(1, 40)),
        (2, generate_prose(2, 40)),
        (None, "a b c d"),
        (None, None),
    ]
    rows = retained_rows * 3 + [(3, "a b c d")] * 2 + [(4, generate_prose(3, 40))]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, rows, clashing=["stays", "n_rows"]), scratch
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        (*row, "clash", "clash") for row in [*retained_rows, rows[-1]]
    )


def test_empty_input(spark, scratch):
    assert drop_near_duplicates(make_df(spark, []), scratch).count() == 0
