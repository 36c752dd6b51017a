"""Compare the generic operators with brute-force reference implementations on multi-partition input."""

import random
import re
import unicodedata
from collections import defaultdict
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from company_sync.functions.text import (
    normalize_name,
    normalize_name_words,
    parse_internal_number,
)
from company_sync.operators.graphs import find_chain_roots, find_connected_components
from company_sync.operators.sequences import add_row_number, running_total
from company_sync.operators.spelling import find_fuzzy_matches
from tests.brute_force import edit_distance, connected_component_labels
from tests.support import to_multiset

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.mark.parametrize("size", [0, 1, 500])
def test_row_numbers_are_gapless_and_ordered(spark, scratch, size):
    keys = random.Random(size).sample(range(10**6), size)
    df = spark.createDataFrame([(key,) for key in keys], "key long")
    assert to_multiset(add_row_number(df, scratch, ["key"])) == to_multiset(
        zip(sorted(keys), range(1, size + 1))
    )


def test_duplicate_rows_get_distinct_row_numbers(spark, scratch):
    df = (
        spark.range(0, 90, numPartitions=9)
        .filter("id NOT BETWEEN 20 AND 49")
        .selectExpr("'same' AS value")
    )
    assert sorted(
        row.position for row in add_row_number(df, scratch).collect()
    ) == list(range(1, 61))


def test_running_total_accumulates_across_partitions(spark, scratch):
    choice = random.Random(1).choice
    quantities = [
        Decimal("0.0000001"),
        Decimal("-3"),
        Decimal("999999999999999.9999999"),
    ]
    rows = [
        (choice("hhhhhhaz"), choice([None, 1, 2, 3]), position, choice(quantities))
        for position in range(400)
    ]
    expected, totals = [], defaultdict(Decimal)
    for key, day, position, quantity in sorted(
        rows, key=lambda row: (row[1] or 0, row[2])
    ):
        totals[key] += quantity
        expected.append((position, totals[key]))

    df = spark.createDataFrame(
        rows, "key string, day int, place int, quantity decimal(22,7)"
    )
    result_df = running_total(df, scratch, ["key"], ["day", "place"], "quantity")
    assert to_multiset(result_df.select("place", "running_total")) == to_multiset(
        expected
    )


def test_connected_components_on_path_star_and_random_graphs(spark, scratch):
    rng = random.Random(2)
    path_edges = list(pairwise(rng.sample(range(1000, 1150), 150)))
    star_edges = [(2999, leaf) for leaf in range(2000, 2100)]
    random_edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    edges = path_edges + star_edges + random_edges + random_edges[:9] + [(5000, 5000)]

    roots_df = find_connected_components(
        spark.createDataFrame(edges, "node long, neighbour long"), scratch
    )
    assert to_multiset(roots_df) == to_multiset(
        (node, root)
        for node, root in connected_component_labels(edges).items()
        if node != root
    )


def test_chains_resolve_to_root_or_detect_cycle(spark, scratch):
    rng = random.Random(3)
    parents = {node: node - 1 for node in range(1, 65)} | {
        100: 100,
        101: 102,
        102: 103,
        103: 101,
        104: 103,
    }
    parents |= {node: rng.randrange(200, 290) for node in range(200, 280)}

    def traverse_chain(start):
        node, weights = start, []
        while node in parents and len(weights) <= len(parents):
            weights.append(node % 3)
            node = parents[node]
        return (
            (start, None, None, None, True)
            if node in parents
            else (start, node, len(weights), sum(weights), False)
        )

    edges = [(node, parent, node % 3) for node, parent in parents.items()]
    result_df = find_chain_roots(
        spark.createDataFrame(edges, "node long, parent long, weight long"), scratch
    )
    assert to_multiset(result_df) == to_multiset(map(traverse_chain, parents))


@pytest.mark.parametrize("crowd", [1, 500])
def test_fuzzy_matching_finds_all_pairs_within_edit_distance(spark, scratch, crowd):
    rng = random.Random(4)

    def apply_random_edits(text):
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", "a", "c"])
                + text[index + rng.randrange(2) :]
            )
        return text

    targets = {
        "".join(rng.choices("ab", k=length))
        for length in [*range(1, 20)] * 5 + [33, 64, 200]
    }
    targets |= {f"cliente{number:04b}" for number in range(16)} | {
        "x" * 60 + apply_random_edits("abcabcabc") for _ in range(9)
    }
    probes = {
        apply_random_edits(target) for target in sorted(targets) for _ in range(4)
    } - {""}
    candidate_pairs = [
        (p, t, edit_distance(p, t))
        for p in probes
        for t in targets
        if abs(len(p) - len(t)) <= 2
    ]

    result_df = find_fuzzy_matches(
        spark.createDataFrame([(probe,) for probe in probes], "probe string"),
        spark.createDataFrame([(target,) for target in targets], "target string"),
        scratch,
        crowd,
    )
    assert to_multiset(result_df) == to_multiset(
        pair for pair in candidate_pairs if pair[2] <= 2
    )


def test_normalize_name_matches_unicode_decomposition(spark):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(1, 0x30000)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    [(result,)] = (
        spark.createDataFrame([(all_chars,)], "name string")
        .select(normalize_name(F.col("name")))
        .collect()
    )
    assert (
        result
        == re.sub("[^A-Za-z0-9]", "", unicodedata.normalize("NFD", all_chars)).lower()
    )


def test_normalize_name_words_splits_on_any_whitespace(spark):
    words = (
        spark.range(1)
        .select(normalize_name_words(F.lit(" Ñandú  D'Oro\u00a0& Hnos.\tS.R.L.")))
        .first()[0]
    )
    assert words == ["nandu", "doro", "hnos", "srl"]


def test_parse_internal_number_accepts_only_one_to_eight_ascii_digits(spark):
    expected = {
        "7": 7,
        "00000012": 12,
        "123456789": None,
        "": None,
        " 7": None,
        "7\n": None,
        "-7": None,
        "٧": None,
    }
    df = spark.createDataFrame([(text,) for text in expected], "ncomp_in_s string")
    assert dict(df.select("ncomp_in_s", parse_internal_number()).collect()) == expected
