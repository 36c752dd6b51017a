"""Tests that the k-nearest-neighbours quality classifier separates prose from junk on held-out documents."""

import numpy as np
import pytest

from company_sync.llm.latent import unit_rows
from company_sync.llm.quality import (
    QualityModel,
    QualitySettings,
    drop_low_quality,
    fit_quality_model,
    quality_score,
)
from tests.llm.corpus import make_df, generate_prose
from tests.support import to_multiset

LABEL_SCHEMA = "doc_id long, quality int"


def document(number):
    """Return a (doc_id, text) row; every fourth text is deliberately corrupted in one of three synthetic ways."""
    words = generate_prose(number, 30 + number % 170).split()
    corrupted = [
        [f"{word.upper()}!!" for word in words],
        [f"{word} |" for word in words],
        sorted(words[:5] * 20),
    ]
    return number, " ".join(words if number % 4 else corrupted[number % 3])


def test_vote_matches_brute_force_and_includes_all_ties():
    rng = np.random.default_rng(0)
    examples = unit_rows(rng.normal(size=(50, 6)))
    vectors = unit_rows(rng.normal(size=(9, 6)))
    labels = rng.random(50)
    expected = []
    for vector in vectors:
        nearest = sorted(zip(examples @ vector, labels))[-5:]
        expected.append(
            sum(cosine * label for cosine, label in nearest)
            / sum(cosine for cosine, _ in nearest)
        )
    assert np.allclose(
        QualityModel(None, None, examples, labels, 5).vote(vectors), expected
    )

    tied_model = QualityModel(
        None, None, np.array([[1.0, 0.0]] * 4), np.array([1.0, 1.0, 1.0, 0.0]), 2
    )
    assert tied_model.vote(np.array([[1.0, 0.0], [-1.0, 0.0]])).tolist() == [0.75, 0.5]


def test_held_out_accuracy_and_edge_cases(spark, scratch):
    edge_cases = [
        (1000, None),
        (1001, " \n"),
        (1002, generate_prose(5, 200_000)),
        (None, generate_prose(6, 80)),
        document(1),
    ]
    rows = [*map(document, range(400)), *edge_cases]
    labels = [(number, int(number % 4 > 0)) for number in range(250)]
    labels += [(1, 1), (2, None), (3, 7), (None, 0), (1000, 1), (5000, 0)]
    documents_df = make_df(spark, rows, clashing=["label", "score", "quality"])

    settings = QualitySettings(max_examples=200, neighbours=5)
    model = fit_quality_model(
        documents_df,
        make_df(spark, labels, LABEL_SCHEMA, clashing=["text"]),
        scratch,
        settings,
    )

    scores = dict(documents_df.select("doc_id", quality_score(spark, model)).collect())
    assert len(model.labels) == 200 and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        sum((scores[number] >= 0.5) == (number % 4 > 0) for number in range(250, 400))
        >= 147
    )
    assert (
        (scores[1000], scores[1001]) == (0, 0)
        and scores[1002] > 0.5
        and scores[None] > 0.5
    )
    expected = [
        (*row, "clash", "clash", "clash") for row in rows if scores[row[0]] >= 0.5
    ]
    assert to_multiset(drop_low_quality(documents_df, model)) == to_multiset(expected)


@pytest.mark.parametrize("rows", [[], [(1, "some words")]])
def test_score_is_neutral_without_labels(spark, scratch, rows):
    documents_df = make_df(spark, rows)
    model = fit_quality_model(documents_df, make_df(spark, [], LABEL_SCHEMA), scratch)
    assert to_multiset(documents_df.select(quality_score(spark, model))) == to_multiset(
        [(0.5,)] * len(rows)
    )
