"""Detect benchmark contamination in a corpus, including paraphrased items.

Latent semantic retrieval generates candidate positions for each item. Candidates are then verified with a
word-level longest common subsequence (LCS) and a check for the item's answer.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from company_sync.llm.batches import split_text_batches
from company_sync.llm.frames import (
    to_pyarrow_schema,
    bounded_sample,
    broadcast_value,
    text_or_empty,
    select_id_and_text,
    exclude_ids,
)
from company_sync.llm.passage_index import (
    BLOCK_WORDS,
    PassageIndex,
    Passages,
    build_index,
    compute_word_statistics,
)
from company_sync.llm.words import Words
from company_sync.operators.joins import union_all
from company_sync.sources.scratch import Scratch

LEAK_SCHEMA = "doc_id long, item_id long, lcs_share double, cosine double, answer_found boolean, kind string, near_word long"


@dataclass(frozen=True)
class LeakSettings:
    """Leak classification thresholds and candidate retrieval settings."""

    #: A ``copy`` must match this fraction of the item's words in order, and the same fraction of its IDF weight.
    copy_share: float = 0.9
    #: A ``paraphrase`` must match this fraction, or `answered_share` if the answer is also present.
    paraphrase_share: float = 0.6
    answered_share: float = 0.45
    #: Minimum LCS length for a copy or paraphrase. Shorter items must match in full.
    min_words: int = 10
    #: An ``excerpt`` must match this many consecutive words of the item.
    excerpt_words: int = 13
    #: Number of trailing words used as the answer when an item has none.
    closing_words: int = 3

    min_cosine: float = 0.3
    rank: int = 128
    #: Optional cap, for quick trials, on the documents used to fit the latent space.
    #: By default it is fitted on the benchmark and all documents.
    sample_documents: int | None = None
    #: Larger benchmarks are indexed and broadcast in blocks of about this size, each matched against all documents.
    #: Larger blocks need a higher `rank` to avoid many false positive candidates.
    block_bytes: int = 2**16
    #: Number of blocks processed per corpus scan. Each block uses several megabytes on every worker.
    blocks_per_scan: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.rank, self.block_bytes, self.blocks_per_scan) < 1:
            raise ValueError("rank, block_bytes and blocks_per_scan must be positive")


class LeakEvidence(NamedTuple):
    """Match metrics for a document span and a benchmark item. Stronger evidence compares as greater."""

    lcs_share: float
    cosine: float
    answer_found: bool
    kind: str
    near_word: int


class Item:
    """A tokenized benchmark item with precomputed lookups for exact verification."""

    def __init__(
        self,
        terms: Sequence[int],
        answer: Sequence[int],
        idf: np.ndarray,
        settings: LeakSettings,
    ):
        self.n_words = len(terms)
        self._settings = settings
        self._answer = tuple(answer or terms[-settings.closing_words :])
        self._excerpts = set(_ngrams(terms, settings.excerpt_words))
        self._weights = {
            term: count * float(idf[term]) for term, count in Counter(terms).items()
        }
        self._weight = sum(self._weights.values())
        self._places = dict.fromkeys(terms, 0)
        for position, term in enumerate(terms):
            self._places[term] |= 1 << position

    def longest_common_subsequence(self, terms: Iterable[int]) -> int:
        """Return the LCS length using a bit-parallel algorithm, one bit per item word (Crochemore et al., 2001)."""
        unmatched = full_mask = (1 << self.n_words) - 1
        for term_mask in filter(None, map(self._places.get, terms)):
            matches = unmatched & term_mask
            unmatched = (unmatched + matches | unmatched - matches) & full_mask
        return self.n_words - unmatched.bit_count()

    def check(
        self, document: np.ndarray, start: int, cosine: float
    ) -> LeakEvidence | None:
        """Verify the candidate around word offset `start`. Return its evidence, or None if it is not a leak."""
        settings = self._settings
        margin = 2 * BLOCK_WORDS + self.n_words // 4
        terms = document[
            max(start - margin, 0) : start + self.n_words + margin
        ].tolist()
        shared_weight = sum(
            self._weights[term] for term in self._weights.keys() & terms
        )
        lcs_length = self.longest_common_subsequence(terms)
        if lcs_length < min(settings.min_words, settings.excerpt_words, self.n_words):
            return None
        # Cap the ratio by IDF weight: stop words can match by chance, but they carry little weight.
        match_ratio = min(
            lcs_length / self.n_words, round(shared_weight / self._weight, 9)
        )
        answer_found = self._answer in _ngrams(terms, len(self._answer))
        if match_ratio >= settings.copy_share:
            kind = "copy"
        elif match_ratio >= (
            settings.answered_share if answer_found else settings.paraphrase_share
        ):
            kind = "paraphrase"
        elif not self._excerpts.isdisjoint(_ngrams(terms, settings.excerpt_words)):
            kind = "excerpt"
        else:
            return None
        return LeakEvidence(
            lcs_length / self.n_words,
            round(cosine, 3),
            answer_found,
            kind,
            max(start, 0),
        )


class BenchmarkBlock:
    """A block of benchmark rows (``item_id``, ``text``, ``answer``) and its passage index."""

    def __init__(self, rows: pa.Table, index: PassageIndex, settings: LeakSettings):
        self._index = index
        self._item_ids = rows["item_id"].to_pylist()

        def tokenize(column: str) -> list[list[int]]:
            passages = Passages(
                Words.normalised(rows[column].combine_chunks()), index.vocabulary
            )
            return [passages.terms_of_text(i).tolist() for i in range(rows.num_rows)]

        self._items = [
            Item(*pair, index.vocabulary.idf, settings)
            for pair in zip(tokenize("text"), tokenize("answer"))
        ]

    def leaks(self, words: Words) -> list[tuple[int, int | None, LeakEvidence]]:
        """Return ``(text index, item id, strongest evidence)`` for each text and each item it leaks."""
        passages = Passages(words, self._index.vocabulary)
        best: dict[tuple[int, int], LeakEvidence] = {}
        for (text_idx, item_idx, start), cosine in self._index.search(passages).items():
            if evidence := self._items[item_idx].check(
                passages.terms_of_text(text_idx), start, cosine
            ):
                best[text_idx, item_idx] = max(
                    evidence, best.get((text_idx, item_idx), evidence)
                )
        return [
            (text_idx, self._item_ids[item_idx], evidence)
            for (text_idx, item_idx), evidence in best.items()
        ]


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    scratch: Scratch,
    settings: LeakSettings = LeakSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    answer_col: str | None = None,
) -> DataFrame:
    """Return one `LEAK_SCHEMA` row, with the strongest evidence, for each document and each item it leaks.

    `benchmark` must have ``item_id`` and ``text`` columns. If `answer_col` is set, the answer is appended
    to the item's text. Matching ignores case and punctuation, and texts are never truncated. Documents
    and items that are null or contain no words never match. Duplicate items are deduplicated, duplicate
    documents each produce their own rows, and null ids are preserved. Other columns are ignored. If
    either input is empty, the result is empty.
    """
    texts = select_id_and_text(documents, id_col, text_col)
    answer = text_or_empty(answer_col) if answer_col else F.lit("")
    full_text = F.concat_ws(" ", text_or_empty("text"), answer)
    items = benchmark.select(
        F.col("item_id").cast("long"), full_text.alias("text"), answer.alias("answer")
    ).distinct()
    items = scratch.keep(items, "items")
    n_blocks = (
        1
        + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
        // settings.block_bytes
    )

    word_stats = compute_word_statistics(texts)
    corpus, n_texts = texts, word_stats.n_texts
    if settings.sample_documents is not None:
        corpus = scratch.keep(
            bounded_sample(texts, "doc_id", settings.sample_documents, settings.seed),
            "sample",
        )
        n_texts = min(n_texts, settings.sample_documents)

    def build_blocks(block_ids: range) -> Iterator[BenchmarkBlock]:
        for block_id in block_ids:
            rows = items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
            ).toArrow()
            rows = rows.sort_by("text")
            item_texts = rows["text"].combine_chunks()
            if Words.normalised(item_texts).counts.any():
                index = build_index(
                    item_texts,
                    corpus,
                    n_texts,
                    word_stats,
                    scratch,
                    settings.rank,
                    settings.min_cosine,
                    settings.seed,
                )
                yield BenchmarkBlock(rows, index, settings)

    leak_dfs = [
        documents.sparkSession.createDataFrame(
            to_pyarrow_schema(LEAK_SCHEMA).empty_table()
        )
    ]
    for start in range(0, n_blocks, settings.blocks_per_scan):
        if blocks := list(
            build_blocks(range(start, min(start + settings.blocks_per_scan, n_blocks)))
        ):
            leak_dfs.append(_search_blocks(texts, blocks))
    return scratch.keep(union_all(leak_dfs), "leaks")


def build_contamination_report(
    documents: DataFrame, leaks: DataFrame, *, id_col: str = "doc_id"
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the leaked item count ``n_items`` and the strongest leak for each row."""
    strongest = F.max(
        F.struct("lcs_share", "cosine", "answer_found", "kind", "item_id")
    )
    stats = leaks.groupBy("doc_id").agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"), strongest.alias("leak")
    )
    return (
        documents.select(F.col(id_col).cast("long").alias("doc_id"))
        .join(stats, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "leak IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "leak.*",
        )
    )


def drop_contaminated(
    documents: DataFrame, leaks: DataFrame, *, id_col: str = "doc_id"
) -> DataFrame:
    """Drop documents whose id appears in `leaks`, preserving all columns. Rows with a null id are kept."""
    return exclude_ids(documents, id_col, leaks.select("doc_id").distinct())


def _search_blocks(texts: DataFrame, blocks: list[BenchmarkBlock]) -> DataFrame:
    get_blocks = broadcast_value(texts.sparkSession, blocks)
    schema = to_pyarrow_schema(LEAK_SCHEMA)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_blocks = get_blocks()
        for batch in split_text_batches(batches):
            words, doc_ids = Words.normalised(batch["text"]), batch["doc_id"]
            leaks = [leak for block in local_blocks for leak in block.leaks(words)]
            if rows := [
                (doc_ids[text_idx].as_py(), item_id, *evidence)
                for text_idx, item_id, evidence in leaks
            ]:
                yield pa.record_batch(list(zip(*rows)), schema)

    return texts.mapInArrow(search_partition, LEAK_SCHEMA)


def _ngrams(terms: Sequence[int], length: int) -> Iterator[tuple[int, ...]]:
    return zip(*(terms[offset:] for offset in range(length)))
