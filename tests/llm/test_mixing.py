"""Tests that source targets equal the capped weighted shares and that sampling approximates them deterministically."""

import random
from collections import Counter

import pytest

from company_sync.llm.mixing import MixSettings, mix_sources, plan_mix, water_fill
from tests.llm.corpus import make_df
from tests.support import to_multiset

SOURCE_DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def reference_targets(sizes, weights, budget, max_epochs=2):
    targets, uncapped = {}, set(sizes)
    while uncapped:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = {
            source
            for source in uncapped
            if scale * weights[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= {source: max_epochs * sizes[source] for source in over_cap}
        uncapped -= over_cap
    return targets


@pytest.mark.parametrize(
    ("budget", "expected"),
    [
        (0, [0, 0, 0, 0]),
        (8, [5, 2, 1, 0]),
        (60, [10, 30, 20, 0]),
        (500, [10, 30, 100, 0]),
    ],
)
def test_water_fill_redistributes_excess_within_caps(spark, budget, expected):
    sources = spark.sql(
        "SELECT * FROM VALUES (5D, 10D), (2D, 30D), (1D, 100D), (0D, 50D) AS sources(weight, cap)"
    )
    assert [
        row.target for row in water_fill(sources, budget).collect()
    ] == pytest.approx(expected)


def test_plan_meets_targets_regardless_of_partitioning(spark, scratch):
    rng = random.Random(0)
    source_names = ["", "B", "a", "hot", "void", "é", None]
    rows = [
        (i, rng.choice(["hot", "hot", *source_names]), "w\xa0x \t" * rng.randrange(30))
        for i in range(600)
    ]
    rows = [(i, source, None if source == "void" else text) for i, source, text in rows]
    sizes = Counter(dict.fromkeys(source_names, 0))
    for _, source, text in rows:
        sizes[source] += (text or "").count("w")
    targets = reference_targets(
        sizes, dict(zip(source_names, [5, 2, 1] * 3)), 1.5 * sizes.total()
    )

    documents = make_df(
        spark, rows, SOURCE_DOCUMENT_SCHEMA, clashing=["size", "target", "position"]
    )
    plan = plan_mix(documents, (5, 2, 1), scratch).collect()

    assert {row.doc_id: row.size for row in plan} == {
        i: (text or "").count("w") for i, _, text in rows
    }
    assert {row.source: row.source_size for row in plan} == dict(sizes)
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    for source in source_names:
        source_rows = [row for row in plan if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= 15
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
    assert all(row.taken == row.copies * row.size and row.copies <= 2 for row in plan)
    assert to_multiset(
        plan_mix(documents.repartition(7), (5, 2, 1), scratch)
    ) == to_multiset(plan)
    assert to_multiset(
        plan_mix(documents, (5, 2, 1), scratch, MixSettings(seed=1)).select(
            "doc_id", "copies"
        )
    ) != to_multiset((row.doc_id, row.copies) for row in plan)


def test_mix_upsamples_rows_and_preserves_columns(spark, scratch):
    included_rows = [
        (1, "a", "x " * 100_000),
        (2, "a", "y"),
        (2, "a", "y"),
        (None, "a", None),
        (3, None, "z"),
    ]
    documents = make_df(
        spark,
        [*included_rows, (4, "b", "v"), (5, "c", "v")],
        SOURCE_DOCUMENT_SCHEMA,
        clashing=["row", "draw", "copies"],
    )
    weights = make_df(
        spark,
        [("a", 1.0), ("a", 1.0), (None, 1.0), ("b", None)],
        "source string, weight double",
    )

    mixed_df = mix_sources(
        documents, weights, scratch, MixSettings(budget=10, max_epochs=3)
    )

    assert mixed_df.columns == documents.columns
    assert to_multiset(mixed_df) == to_multiset(
        (*row, "clash", "clash", "clash") for row in included_rows * 3
    )


@pytest.mark.parametrize("budget", [0, 0.4, 1.5])
def test_mix_matches_plan_without_shuffling_documents(spark, scratch, budget):
    rng = random.Random(1)
    settings = MixSettings(budget=budget)
    ids = [None, *range(150)]
    rows = [
        (
            rng.choice(ids),
            rng.choice(["a", "hot", "hot", None]),
            "w " * rng.randrange(9),
        )
        for _ in range(400)
    ]
    documents = make_df(
        spark, rows, SOURCE_DOCUMENT_SCHEMA, clashing=["name", "last", "place"]
    )
    plan = plan_mix(documents, (5, 2, 1), scratch, settings).collect()

    mixed_df = mix_sources(documents, (5, 2, 1), scratch, settings)

    expected = +Counter(
        {
            (row.doc_id, row.source, "w " * row.size): row.copies * row.n_rows
            for row in plan
        }
    )
    assert to_multiset(mixed_df.select("doc_id", "source", "text")) == expected
    assert (
        "hashpartitioning"
        not in mixed_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input_returns_no_rows(spark, scratch):
    assert (
        mix_sources(
            make_df(spark, [], SOURCE_DOCUMENT_SCHEMA), (5, 2, 1), scratch
        ).count()
        == 0
    )
