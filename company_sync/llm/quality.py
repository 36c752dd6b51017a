"""Score text quality with a k-nearest-neighbours classifier in a latent semantic space.

The features are hashed words, word shapes and word-shape bigrams. Shape features distinguish prose
from all-caps text, tables, symbol runs and repeated words in any language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from company_sync.llm import latent
from company_sync.llm.batches import build_list_array, split_text_batches
from company_sync.llm.frames import (
    bounded_sample,
    broadcast_value,
    text_or_empty,
    select_id_and_text,
)
from company_sync.llm.words import Words, hash_to_bucket, mix_hash
from company_sync.sources.scratch import Scratch

FAMILY_BITS = 11
N_TERMS = 3 * 2**FAMILY_BITS
PRODUCTS_PER_BATCH = 2**20
NEUTRAL_SCORE = 0.5

# Letters and digits map to their character class, other ASCII to itself, and non-ASCII bytes to lowercase letters.
_CHAR_SHAPE_TABLE = np.array(
    [
        ord("A" if c.isupper() else "0" if c.isdigit() else "a" if c.islower() else c)
        for c in map(chr, range(128))
    ]
    + [ord("a")] * 128
)


@dataclass(frozen=True)
class QualitySettings:
    """Model hyperparameters. The broadcast model takes ``4 * rank * (max_examples + N_TERMS)`` bytes."""

    #: Maximum number of labelled documents to train on, sampled by a seeded hash of their ids.
    max_examples: int = 10_000
    rank: int = 48
    neighbours: int = 15
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Labelled training examples as unit vectors, and the projection from terms into their latent space."""

    idf: np.ndarray
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the similarity-weighted mean label of each text's nearest neighbours."""
        rows = _tf_idf(texts, self.idf)
        vectors = latent.unit_rows(latent.project(rows, self.basis))
        batch_size = max(1, PRODUCTS_PER_BATCH // max(len(self.labels), 1))
        scores = np.concatenate(
            [
                self.vote(vectors[start : start + batch_size])
                for start in range(0, len(vectors), batch_size)
            ]
        )
        return np.where(
            rows["terms"].value_lengths().to_numpy() > 0, scores.round(4), 0.0
        )

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Score a batch of unit vectors by brute-force weighted k-NN voting, including ties with the k-th neighbour."""
        if not len(self.labels):
            return np.full(len(vectors), NEUTRAL_SCORE)
        cosines = vectors @ self.examples.T
        kth = max(len(self.labels) - self.neighbours, 0)
        row_ids, example_ids = np.divmod(
            np.flatnonzero(cosines >= np.partition(cosines, kth)[:, [kth]]),
            len(self.labels),
        )
        weights = cosines[row_ids, example_ids].clip(min=0)
        positive_votes, total_votes = (
            np.bincount(row_ids, votes, len(vectors))
            for votes in (weights * self.labels[example_ids], weights)
        )
        return np.divide(
            positive_votes,
            total_votes,
            out=np.full(len(vectors), NEUTRAL_SCORE),
            where=total_votes > 0,
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    scratch: Scratch,
    settings: QualitySettings = QualitySettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit a model on documents labelled good (1) or bad (0), joining `labels` on `id_col`.

    Document frequencies are computed over all documents; the latent space and training examples come from a
    bounded sample. Labels that are null, neither 0 nor 1, or match no document are ignored. Multiple labels for
    a document are averaged. If several texts share an id, the lexicographically smallest is used as the example.
    """
    texts = select_id_and_text(documents, id_col, text_col)
    idf = latent.compute_term_statistics(texts, _terms, N_TERMS, floor=1.0).idf

    labels_df = labels.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(label_col).cast("double").alias("label"),
    )
    labels_df = (
        labels_df.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    labels_df = scratch.keep(
        labels_df.join(texts.select("doc_id").distinct(), "doc_id", "left_semi"),
        "labels",
    )
    sample_df = F.broadcast(
        bounded_sample(labels_df, "doc_id", settings.max_examples, settings.seed)
    )
    training_df = (
        texts.join(sample_df, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )

    def vectorise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            rows = _tf_idf(batch["text"], idf)
            yield rows.append_column("doc_id", batch["doc_id"]).append_column(
                "label", batch["label"]
            )

    matrix_df = scratch.keep(
        training_df.mapInArrow(
            vectorise_partition,
            f"{latent.SPARSE_ROWS_SCHEMA}, doc_id long, label double",
        ),
        "examples",
    )
    _, basis = latent.randomised_svd(
        matrix_df, N_TERMS, settings.rank, power_passes=1, seed=settings.seed
    )

    def embed_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = latent.unit_rows(latent.project(batch, basis))
            offsets = np.arange(batch.num_rows + 1) * basis.shape[1]
            yield batch.select(["doc_id", "label"]).append_column(
                "vector", build_list_array(vectors.ravel(), offsets)
            )

    examples = (
        matrix_df.mapInArrow(
            embed_partition, "doc_id long, label double, vector array<float>"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    vectors = (
        examples["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(examples.num_rows, basis.shape[1])
    )
    return QualityModel(
        idf, basis, vectors, examples["label"].to_numpy(), settings.neighbours
    )


def quality_score(
    spark: SparkSession, model: QualityModel, text_col: str = "text"
) -> Column:
    """Return a column that scores each full text from 0 to 1, without a shuffle.

    Null texts and texts with no words score 0. A text with no similar example scores 0.5, including when
    the model has no examples.
    """
    get_model = broadcast_value(spark, model)

    def scores(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = get_model()
        for texts in text_arrays:
            batch_scores = [
                local_model.score(batch["text"])
                for batch in split_text_batches([pa.record_batch({"text": texts})])
            ]
            yield pa.array(np.concatenate([np.empty(0), *batch_scores]))

    return F.arrow_udf(scores, "double")(text_or_empty(text_col))


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    min_score: float = 0.5,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Filter to rows whose `quality_score` is at least `min_score`, preserving all columns and duplicates."""
    return documents.filter(
        quality_score(documents.sparkSession, model, text_col) >= min_score
    )


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and term id of every term occurrence."""
    words = Words.as_written(texts)
    first, last = words.starts, words.ends - 1
    shapes = np.minimum(last - first, 2)
    for byte_offsets in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        shapes = shapes << 7 | _CHAR_SHAPE_TABLE.take(words.data[byte_offsets])
    # Left context: the previous word's shape, 1 if the previous word is identical, or 0 at the start of a text.
    context = np.where(words.hashes == np.roll(words.hashes, 1), 1, np.roll(shapes, 1))
    context[words.offsets[:-1][words.counts > 0]] = 0
    feature_families = words.hashes, mix_hash(shapes), mix_hash(context << 32 | shapes)
    terms = [
        hash_to_bucket(hashes, FAMILY_BITS) + (family_id << FAMILY_BITS)
        for family_id, hashes in enumerate(feature_families)
    ]
    return np.tile(words.text_of_each(), len(feature_families)), np.concatenate(terms)


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> pa.RecordBatch:
    """Return L2-normalised TF-IDF rows. Square-root term frequencies keep long and short texts comparable."""
    row_ids, term_ids, counts = latent.count_terms(*_terms(texts), N_TERMS)
    weights = np.sqrt(counts) * idf[term_ids]
    return latent.build_sparse_rows(
        len(texts),
        row_ids,
        term_ids,
        weights / np.sqrt(np.bincount(row_ids, weights**2))[row_ids],
    )
