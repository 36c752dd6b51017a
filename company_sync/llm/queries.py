"""Queries that run each operator with its production settings on the full tables in a directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from company_sync.llm.chat import rotate_perspectives
from company_sync.llm.decontamination import build_contamination_report, find_leaks
from company_sync.llm.embedding_dedup import find_near_duplicate_vectors
from company_sync.llm.frames import read_table
from company_sync.llm.license_scan import scan_licenses
from company_sync.llm.mixing import plan_mix
from company_sync.llm.quality import fit_quality_model, quality_score
from company_sync.llm.simhash import find_near_duplicate_groups
from company_sync.llm.token_shards import read_token_shards, write_token_shards
from company_sync.llm.warc import read_archives, write_archives
from company_sync.sources.scratch import Scratch

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

#: DuckDB reference query for the expected output of `warc_round_trip`.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
held AS (
  SELECT *, if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS holder FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
  if(holder = page_id, 'response', 'revisit') AS record_type, nullif(holder, page_id) AS refers_to
FROM held
"""


def get_tokenizer_path() -> Path:
    """Return the path of the production tokenizer under the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third holdout set used to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC files, read them back and return each record's metadata."""
    scratch = Scratch(spark)
    archive_path = scratch.new_path("archives")
    write_archives(read_table(spark, folder, "pages"), archive_path, scratch)
    records = read_archives(spark, archive_path, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item count and evidence for the strongest match."""
    documents = read_table(spark, folder, "documents")
    leaks = find_leaks(
        documents, read_table(spark, folder, "benchmark"), Scratch(spark)
    )
    return build_contamination_report(documents, leaks)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to token shards, decode them and return each document's metadata."""
    shard_path = Scratch(spark).new_path("tokens")
    write_token_shards(
        read_table(spark, folder, "documents"),
        shard_path,
        get_tokenizer_path(),
        END_OF_DOCUMENT,
    )
    return read_token_shards(spark, shard_path, ids=False)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"), Scratch(spark)
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's group and its number of near duplicates with the same label."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), Scratch(spark)
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation as training text from each participant's perspective, with a loss mask."""
    return rotate_perspectives(
        read_table(spark, folder, "conversations"), Scratch(spark)
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license mention positions and its labels with and without template matches."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "matches.label")).alias("labels"),
        "score",
        F.size("matches").cast("long").alias("n_matches"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the mix takes from each document, with its source's size and target."""
    plan = plan_mix(
        read_table(spark, folder, "documents"), SOURCE_WEIGHTS, Scratch(spark)
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a quality model trained without the holdout labels."""
    documents = read_table(spark, folder, "documents")
    model = fit_quality_model(
        documents,
        read_table(spark, folder, "labels").filter(~is_held_out()),
        Scratch(spark),
    )
    scored = documents.select(
        "doc_id",
        is_held_out().alias("held_out"),
        quality_score(spark, model).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
