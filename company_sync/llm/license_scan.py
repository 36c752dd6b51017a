"""Detect licence name mentions and exact licence template matches in texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from company_sync.llm.frames import (
    to_pyarrow_schema,
    broadcast_value,
    select_id_and_text,
)
from company_sync.llm.license_templates import TEMPLATES
from company_sync.llm.template_automata import Automaton, spaced, split_words

#: Maps each licence name phrase to its label.
LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
MENTION_SCORE = 0.5

_SPANS_TYPE = "array<struct<label: string, start: long, end: long>>"
SCAN_SCHEMA = f"doc_id long, n_words long, mentions {_SPANS_TYPE}, matches {_SPANS_TYPE}, score double"


def scan_licenses(
    documents: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Scan each document for mentions of `phrases` and matches of `templates`.

    Returns ``doc_id``, ``n_words``, ``mentions``, ``matches`` and ``score`` for each row. Mentions and matches
    are spans with a ``label`` and ``start`` and exclusive ``end`` word offsets, sorted by start, end and label.
    A template matches only if all of its required text appears exactly. The score is 1 for a template match,
    `MENTION_SCORE` if a licence is only mentioned, and 0 otherwise.

    Texts are scanned in full regardless of length, without a shuffle. Null and empty texts have zero words.
    Duplicate rows and null ids are preserved. Other columns are ignored, and empty input gives empty output.
    """
    get_automata = broadcast_value(
        documents.sparkSession,
        [(label, Automaton(template)) for label, template in templates],
    )
    tokenised_phrases = [
        (label, split_words(phrase.encode())) for phrase, label in phrases.items()
    ]
    schema = to_pyarrow_schema(SCAN_SCHEMA)

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata_by_anchor: dict[bytes, list[tuple[str, Automaton]]] = {}
        for label, automaton in get_automata():
            automata_by_anchor.setdefault(automaton.anchor, []).append(
                (label, automaton)
            )
        for batch in batches:
            id_text_pairs = zip(
                batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())
            )
            rows = [
                {
                    "doc_id": doc_id,
                    **_scan_text(text.as_py(), tokenised_phrases, automata_by_anchor),
                }
                for doc_id, text in id_text_pairs
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return select_id_and_text(documents, id_col, text_col).mapInArrow(
        scan_partition, SCAN_SCHEMA
    )


def _scan_text(
    text: bytes,
    phrases: Sequence[tuple[str, list[bytes]]],
    automata_by_anchor: Mapping[bytes, Sequence[tuple[str, Automaton]]],
) -> dict[str, Any]:
    words = split_words(text)
    spaced_text = spaced(words)
    mentions = [
        (start, start + len(phrase), label)
        for label, phrase in phrases
        for start in _find_phrase_starts(spaced_text, spaced(phrase))
    ]
    candidates = [
        candidate
        for anchor, group in automata_by_anchor.items()
        if anchor in spaced_text
        for candidate in group
    ]
    matches = [
        (start, end, label)
        for label, automaton in candidates
        for start, end in automaton.matches(words)
    ]
    return {
        "n_words": len(words),
        "mentions": [
            (label, start, end) for start, end, label in sorted(set(mentions))
        ],
        "matches": [(label, start, end) for start, end, label in sorted(set(matches))],
        "score": 1.0 if matches else MENTION_SCORE if mentions else 0.0,
    }


def _find_phrase_starts(text: bytes, phrase: bytes) -> Iterator[int]:
    """Yield the starting word index of each occurrence of `phrase`. Both arguments must come from `spaced`."""
    word_index = 0
    prev_offset = 0
    match_offset = text.find(phrase)
    while match_offset >= 0:
        word_index = word_index + text.count(b" ", prev_offset, match_offset)
        prev_offset = match_offset
        yield word_index
        match_offset = text.find(phrase, match_offset + 1)
