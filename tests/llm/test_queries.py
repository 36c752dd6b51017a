"""Tests for the queries and pipeline on the sample tables, and for the pipeline on edge-case and empty input."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from company_sync.llm import queries
from company_sync.llm.frames import read_table
from tests.llm.corpus import make_df, generate_prose
from tests.support import to_multiset

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return dict(
        read_table(spark, folder, "documents").select("doc_id", "text").collect()
    )


def write_tables(spark, folder, documents, labels, benchmark_items):
    make_df(
        spark, documents, DOCUMENT_SCHEMA, clashing=["score", "node"]
    ).write.parquet(f"{folder}/documents.parquet")
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    make_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_warc_round_trip_matches_reference_sql(spark, folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/pages.parquet").create_view("pages")
        assert to_multiset(queries.warc_round_trip(spark, folder)) == to_multiset(
            connection.sql(queries.ARCHIVED_PAGES_SQL).fetchall()
        )


def test_license_labels(spark, folder, texts):
    for row in queries.license_labels(spark, folder).collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (row.first_word is None) == (row.n_base == 0)
        if "Licensed under the Apache License, Version 2.0." in texts[row.doc_id]:
            assert "apache,apache-2.0" in row.labels and row.score == 1


def test_contamination_flags_exactly_the_documents_containing_benchmark_text(
    spark, folder, texts
):
    benchmark_texts = [
        row.text for row in read_table(spark, folder, "benchmark").collect()
    ]
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_texts)
    }
    contaminated_df = queries.benchmark_contamination(spark, folder).filter(
        "contaminated"
    )
    assert {row.doc_id for row in contaminated_df.collect()} == expected_ids != set()


def test_held_out_quality_accuracy(spark, folder):
    scored_rows = (
        queries.quality_scores(spark, folder)
        .join(read_table(spark, folder, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_rows
    )
    is_correct = [row.predicted == row.quality for row in scored_rows if row.held_out]
    assert sum(is_correct) >= 0.93 * len(is_correct)


def test_each_stage_outputs_expected_documents(spark, scratch, tmp_path):
    benchmark_text = generate_prose(500, 40)
    texts = {doc_id: generate_prose(doc_id, 120) for doc_id in range(60)}
    # Deliberately corrupted texts.
    corrupted = {
        doc_id: generate_prose(doc_id, 120).upper().replace(" ", "!! ")
        for doc_id in range(60, 100)
    }
    edge_cases = {
        100: texts[0],
        101: f"{generate_prose(101, 80)} {benchmark_text}",
        102: None,
        103: "",
        104: generate_prose(104, 30_000),
    }
    documents = [
        (doc_id, text, None, [None, "a"][doc_id % 2], None)
        for doc_id, text in (texts | corrupted | edge_cases).items()
    ]
    documents += [documents[1], (None, generate_prose(105, 90), None, "a", None)]
    labels = [(doc_id, int(doc_id in texts)) for doc_id in range(100)]
    folder = write_tables(spark, tmp_path, documents, labels, [(1, benchmark_text)])

    documents_df, ids_by_stage = read_table(spark, folder, "documents"), {}
    columns = documents_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == columns
        documents_df = scratch.keep(stage(spark, documents_df, folder), name)
        ids_by_stage[name] = Counter(
            row.doc_id for row in documents_df.select("doc_id").collect()
        )

    clean_ids = [*texts, 104, None]
    assert ids_by_stage["quality_classifier"] == Counter([*clean_ids, 1, 100, 101])
    assert ids_by_stage["simhash_near_dedup"] == Counter([*clean_ids, 101])
    assert ids_by_stage["benchmark_decontamination"] == Counter(clean_ids)
    assert (
        set(ids_by_stage["source_mixing"]) == set(clean_ids)
        and ids_by_stage["source_mixing"][1] == 2
    )
    assert ids_by_stage["token_output"] == ids_by_stage["source_mixing"]


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).count()
        == 0
    )
