"""Tests that automata accept exactly the text their templates allow. All notices and copyright holders are fictional."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from company_sync.llm.license_scan import scan_licenses
from company_sync.llm.license_templates import TEMPLATES, wildcard, one_of, optional
from company_sync.llm.template_automata import (
    MAX_REPLACED_WORDS,
    Automaton,
    split_words,
)
from tests.llm.corpus import make_df
from tests.support import to_multiset

# Pairs of (template markup, equivalent regex). The regex expects a trailing space after every word.
TEMPLATE_FRAGMENTS = st.recursive(
    st.sampled_from(
        [
            (" a ", "a "),
            (" B, c ", "b c "),
            (one_of("choice", "a b", "c"), "(?:a b |c )"),
            (wildcard("holder"), rf"(?:\w ){{1,{MAX_REPLACED_WORDS}}}"),
            (
                '<<var;name="bullet";original="1.";match=".{0,20}">>',
                rf"(?:\w ){{0,{MAX_REPLACED_WORDS}}}",
            ),
        ]
    ),
    lambda children: st.lists(children, max_size=2).map(
        lambda parts: (
            optional("".join(part[0] for part in parts)),
            f"(?:{''.join(part[1] for part in parts)})?",
        )
    ),
    max_leaves=3,
)


def match_license_labels(text):
    words = split_words(text.encode())
    return {
        label for label, template in TEMPLATES if Automaton(template).matches(words)
    }


@given(
    st.lists(TEMPLATE_FRAGMENTS, max_size=2),
    st.lists(TEMPLATE_FRAGMENTS, max_size=2),
    st.lists(st.sampled_from("abcd"), max_size=16),
)
def test_automaton_matches_same_positions_as_regex(prefix, suffix, words):
    markup, pattern = map("".join, zip(*prefix, (" d ", "d "), *suffix))
    spans = [
        range(start, end)
        for start in range(len(words))
        for end in range(start + 1, len(words) + 1)
    ]
    matching_spans = [
        span
        for span in spans
        if re.fullmatch(pattern, "".join(f"{words[i]} " for i in span))
    ]
    expected_positions = {i for span in matching_spans for i in span}
    matches = Automaton(markup).matches([word.encode() for word in words])
    assert [i for start, end in matches for i in range(start, end)] == sorted(
        expected_positions
    )


@pytest.mark.parametrize(
    "template", ["", optional("a"), "a <<beginOptional>> b", "a <<endOptional>>"]
)
def test_rejects_invalid_templates(template):
    with pytest.raises(ValueError):
        Automaton(template)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Released under the MIT License.", {"mit"}),
        ("// LICENSED UNDER\n// the Apache License, Version 2.0", {"apache-2.0"}),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            {"gpl-3.0"},
        ),
        (
            "Distributed under the terms of the GNU Lesser General Public License v2.1",
            {"lgpl-2.1"},
        ),
        (
            "Licensed under CC BY-NC 4.0. All rights reserved.",
            {"cc-by-nc-4.0", "all-rights-reserved"},
        ),
        ("Licensed under the Apache License, Version 1.1", set()),
        ("I never read the MIT License.", set()),
    ],
)
def test_detects_license_notices(text, expected):
    assert match_license_labels(text) == expected


def test_full_text_may_vary_only_where_the_markup_allows():
    template = dict(TEMPLATES)["bsd-3-clause"]
    text = re.sub(
        "<<.*?>>", "", template.replace(wildcard("holder"), "Taller Ñandú Ltd.")
    )
    assert (
        match_license_labels(text)
        == match_license_labels(re.sub(r"\d\.", "*", text))
        == {"bsd-3-clause"}
    )
    assert (
        match_license_labels(text.replace("are permitted", "are not permitted"))
        == set()
    )


def test_scan_handles_edge_cases(spark):
    long_text = "x " * 300_000 + "All rights reserved"
    notice = (
        "é, released under the MIT_License; mit license! Smit license, mit licenseé"
    )
    rows = [
        (1, notice),
        (1, notice),
        (2, None),
        (3, ""),
        (None, "GENERAL\npublic-license"),
        (4, long_text),
    ]

    results = scan_licenses(
        make_df(spark, rows, clashing=["score", "matches"])
    ).collect()

    actual = [
        (
            *row[:2],
            tuple(map(tuple, row.mentions)),
            tuple(map(tuple, row.matches)),
            row.score,
        )
        for row in results
    ]
    assert to_multiset(actual) == to_multiset(
        [
            *[(1, 12, (("mit", 4, 6), ("mit", 6, 8)), (("mit", 1, 6),), 1.0)] * 2,
            (2, 0, (), (), 0.0),
            (3, 0, (), (), 0.0),
            (None, 3, (("gpl", 0, 3),), (), 0.5),
            (4, 300_003, (), (("all-rights-reserved", 300_000, 300_003),), 1.0),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_df(spark, [])).count() == 0
