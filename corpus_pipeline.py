"""Convert raw documents to token shards: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the Spark session, the output of the previous stage, and the directory containing
the labels and benchmark tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from company_sync.llm.decontamination import drop_contaminated, find_leaks
from company_sync.llm.frames import read_table
from company_sync.llm.mixing import mix_sources
from company_sync.llm.quality import drop_low_quality, fit_quality_model
from company_sync.llm.queries import (
    END_OF_DOCUMENT,
    SOURCE_WEIGHTS,
    is_held_out,
    get_tokenizer_path,
)
from company_sync.llm.simhash import drop_near_duplicates
from company_sync.llm.token_shards import read_token_shards, write_token_shards
from company_sync.sources.scratch import Scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality by a vote of their nearest labelled neighbours."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_low_quality(docs, fit_quality_model(docs, train_labels, Scratch(spark)))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs, Scratch(spark))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"), Scratch(spark))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source meets its target share."""
    return mix_sources(docs, SOURCE_WEIGHTS, Scratch(spark))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token shards to a new shared directory and return a summary of each document decoded from them.

    The ``folder`` column contains the directory's path.
    """
    output_dir = Scratch(spark).new_path("tokens")
    write_token_shards(docs, output_dir, get_tokenizer_path(), END_OF_DOCUMENT)
    return read_token_shards(spark, output_dir, ids=False).withColumn(
        "folder", F.lit(output_dir)
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each stage's output as Parquet for the next."""
    scratch = Scratch(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir), name)
    return docs
