"""Tests that injected benchmark items are detected, even when paraphrased, and clean documents are not flagged."""

import random
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from company_sync.llm import latent
from company_sync.llm.decontamination import (
    Item,
    LeakSettings,
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from company_sync.llm.passage_index import IDF_FLOOR
from tests.llm.corpus import make_df, generate_prose
from tests.support import to_multiset

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_lcs(left, right):
    row = [0] * (len(right) + 1)
    for left_term in left:
        prev_row, row = row, [0]
        for j, right_term in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_term == right_term
                else max(row[-1], prev_row[j + 1])
            )
    return row[-1]


def embed_in_prose(passage, seed, before=100):
    return f"{generate_prose(seed, before)} {passage} {generate_prose(-seed - 0.5, 60)}"


def replace_random_words(text, fraction, seed):
    """Replace a random fraction of the words in `text` with synthetic ones."""
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), int(fraction * len(words))):
        words[i] = f"other{seed}x{i}"
    return " ".join(words)


@given(
    st.lists(st.integers(0, 4), min_size=1, max_size=80),
    st.lists(st.integers(0, 5), max_size=80),
)
def test_longest_common_subsequence(item_terms, doc_terms):
    assert Item(item_terms, [], np.ones(5), LeakSettings()).longest_common_subsequence(
        doc_terms
    ) == reference_lcs(item_terms, doc_terms)


def test_classifies_leaks_and_handles_edge_cases(spark, scratch):
    question = " ".join(f"ask{i}" for i in range(28))
    long_item = generate_prose(901, 120)
    half_reworded = " ".join(
        word if i % 2 else "other" for i, word in enumerate(question.split())
    )
    items = [
        (1, question, "forty two"),
        (2, long_item, None),
        (2, long_item, None),
        (3, None, None),
        (4, "?!", ""),
    ]
    items += [(None, generate_prose(902, 30), None)]
    texts = {
        1: embed_in_prose(long_item.upper().replace(" ", " —\n"), 1),
        2: embed_in_prose(replace_random_words(long_item, 0.25, 2), 2),
        3: embed_in_prose(" ".join(long_item.split()[40:60]), 3),
        4: embed_in_prose(f"{half_reworded} Forty-two!", 4),
        5: embed_in_prose(half_reworded, 5),
        6: embed_in_prose(" ".join(long_item.split()[40:47]), 6),
        7: embed_in_prose(" ".join(sorted(long_item.split())), 7),
        8: embed_in_prose(f"{long_item} {generate_prose(902, 30)}", 8, before=200_000),
        9: None,
        10: "",
        None: long_item,
    }
    rows = [
        *texts.items(),
        (1, texts[1]),
        *((i, generate_prose(i, 300)) for i in range(20, 80)),
    ]
    documents = make_df(spark, rows, clashing=["item_id", "kind", "unwanted_id"])
    benchmark = make_df(
        spark,
        items,
        f"{BENCHMARK_SCHEMA}, solution string",
        clashing=["doc_id", "answer"],
    )

    leaks = find_leaks(documents, benchmark, scratch, answer_col="solution")

    expected_copies = [(doc_id, 2, "copy") for doc_id in (1, 1, 8, None)] + [
        (8, None, "copy")
    ]
    expected_partial_matches = [
        (2, 2, "paraphrase"),
        (3, 2, "excerpt"),
        (4, 1, "paraphrase"),
    ]
    assert to_multiset(leaks.select("doc_id", "item_id", "kind")) == to_multiset(
        expected_copies + expected_partial_matches
    )
    report = build_contamination_report(documents, leaks)
    assert report.count() == len(rows)
    assert dict(
        report.filter("contaminated").select("doc_id", "n_items").collect()
    ) == {1: 1, 2: 1, 3: 1, 4: 1, 8: 2}
    clean_rows = [
        (*row, "clash", "clash", "clash")
        for row in rows
        if row[0] not in (1, 2, 3, 4, 8)
    ]
    assert to_multiset(drop_contaminated(documents, leaks)) == to_multiset(clean_rows)


def test_recall_against_brute_force(spark, scratch):
    items = [generate_prose(1000 + i, 15 + i % 45) for i in range(160)]
    texts = [
        embed_in_prose(replace_random_words(items[i], i % 4 / 10, i), i, before=i % 40)
        for i in range(60)
    ]
    texts += [generate_prose(i, 80) for i in range(60, 90)]
    settings = LeakSettings(rank=48, sample_documents=20, block_bytes=25_000)

    leaks = find_leaks(
        make_df(spark, enumerate(texts)),
        make_df(spark, enumerate(items), BENCHMARK_SCHEMA),
        scratch,
        settings,
    )

    vocabulary = {}
    item_terms, text_terms = (
        [
            [
                vocabulary.setdefault(word, len(vocabulary))
                for word in re.findall(r"\w+", text)
            ]
            for text in corpus
        ]
        for corpus in (items, texts)
    )
    doc_frequencies = np.bincount(
        [term for terms in text_terms for term in set(terms)], minlength=len(vocabulary)
    )
    idf = IDF_FLOOR + np.log((1 + len(texts)) / (1 + doc_frequencies))
    benchmark_items = [Item(terms, [], idf, settings) for terms in item_terms]
    expected = {
        (doc_id, item_id)
        for doc_id, terms in enumerate(map(np.array, text_terms))
        for item_id, item in enumerate(benchmark_items)
        if any(item.check(terms, start, 1.0) for start in range(0, len(terms), 16))
    }
    actual = {(row.doc_id, row.item_id) for row in leaks.collect()}
    assert len(expected) >= 50 and len(actual & expected) >= 0.95 * len(expected)
    assert all(doc_id == item_id for doc_id, item_id in actual)


def test_searches_all_blocks_across_full_and_partial_scans(spark, scratch):
    items = [generate_prose(2000 + i, 30) for i in range(18)]
    texts = [embed_in_prose(item, i) for i, item in enumerate(items)]
    block_bytes = sum(len(item.encode()) for item in items) * 2 // 5
    settings = LeakSettings(
        sample_documents=5, block_bytes=block_bytes, blocks_per_scan=2
    )

    leaks = find_leaks(
        make_df(spark, enumerate(texts)),
        make_df(spark, enumerate(items), BENCHMARK_SCHEMA),
        scratch,
        settings,
    )

    assert to_multiset(leaks.select("doc_id", "item_id", "kind")) == to_multiset(
        (i, i, "copy") for i in range(18)
    )


def test_detects_short_items_despite_repeated_words_or_high_document_frequency(
    spark, scratch
):
    items = [generate_prose(700 + i, 15) for i in range(20)]
    texts = [
        embed_in_prose(items[0] if i % 3 == 0 else "", i, before=i) for i in range(90)
    ]
    texts.append(f"{'stutter ' * 41} {items[1]} {'stutter ' * 40}")

    leaks = find_leaks(
        make_df(spark, enumerate(texts)),
        make_df(spark, enumerate(items), BENCHMARK_SCHEMA),
        scratch,
    )

    assert to_multiset(leaks.select("doc_id", "item_id")) == to_multiset(
        [*((i, 0) for i in range(0, 90, 3)), (90, 1)]
    )


def test_svd_is_fitted_on_all_documents(spark, scratch, monkeypatch):
    item = generate_prose(800, 20)
    fitted_row_counts = []
    original_svd = latent.randomised_svd

    def svd_spy(df, *args, **kwargs):
        fitted_row_counts.append(df.filter("length(terms) > 0").count())
        return original_svd(df, *args, **kwargs)

    monkeypatch.setattr(latent, "randomised_svd", svd_spy)
    texts = [item, *(f"{item.split()[i % 20]} filler{i}" for i in range(1200))]

    leaks = find_leaks(
        make_df(spark, enumerate(texts)),
        make_df(spark, [(1, item)], BENCHMARK_SCHEMA),
        scratch,
    )

    assert fitted_row_counts == [len(texts) + 1]
    assert to_multiset(leaks.select("doc_id", "kind")) == to_multiset([(0, "copy")])


def test_empty_input_returns_no_rows(spark, scratch):
    assert (
        find_leaks(
            make_df(spark, []),
            make_df(spark, [(1, "a b c")], BENCHMARK_SCHEMA),
            scratch,
        ).count()
        == 0
    )
    assert (
        find_leaks(
            make_df(spark, [(1, "a b c")]),
            make_df(spark, [], BENCHMARK_SCHEMA),
            scratch,
        ).count()
        == 0
    )
