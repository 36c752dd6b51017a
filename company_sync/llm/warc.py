"""Read and write web pages as dictionary-compressed WARC files.

Each record is a separate Zstandard frame, so it can be fetched by offset. Small records compress poorly
on their own, so a dictionary trained on the archived records is embedded at the start of every file to
capture their common markup and headers.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain, cycle, islice
from typing import Any

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from company_sync.llm.frames import to_pyarrow_schema, bounded_sample, text_or_empty
from company_sync.llm.shard_files import (
    commit_index,
    create_file,
    resolve_folder_uri,
    open_file,
    read_index,
)
from company_sync.llm.warc_records import (
    RECORD_SCHEMA,
    build_dictionary_frame,
    parse_records,
    read_dictionary_frame,
    render_record,
)
from company_sync.operators.joins import repartition_for_fanout
from company_sync.sources.scratch import Scratch

INDEX_SCHEMA = "page_id long, file string, offset long, length long"
RECORDS_PER_BATCH = 256
# Zstandard dictionary training fails if there are too few samples.
MIN_TRAINING_RECORDS = 64


@dataclass(frozen=True)
class WarcSettings:
    """Deduplication and compression settings for WARC output."""

    #: Identical payloads of at least this size are stored only once.
    min_revisit_bytes: int = 1000
    dictionary_bytes: int = 112_640
    #: Maximum sample size for dictionary training. Payloads larger than `max_training_bytes` are excluded.
    training_records: int = 2000
    max_training_bytes: int = 2**16
    level: int = 6
    #: Roll over to a new file after the record that brings the current file to this size.
    file_bytes: int = 2**30
    seed: int = 0


def write_archives(
    pages: DataFrame,
    folder: str,
    scratch: Scratch,
    settings: WarcSettings = WarcSettings(),
    *,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new directory and return its index.

    The index maps each ``page_id`` to the ``file``, ``offset`` and ``length`` of its record. Identical payloads
    of at least `min_revisit_bytes` are deduplicated: the page with the largest id is a response record and the
    others are revisit records that refer to it. Records are timestamped with `captured_at`, which defaults to now.

    Null html becomes an empty payload, and a null or empty URL becomes ``about:blank``. Payloads are never
    truncated. Duplicate rows each get a record, and rows tied for the largest id are all responses. Null ids
    sort lowest. Other columns are ignored. Empty input produces an empty index and no WARC files.
    """
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_or_empty("html").cast("binary")
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    pages = pages.withColumns(
        {"digest": F.unhex(F.sha2("payload", 256)), "size": F.length("payload")}
    )
    page_metadata = scratch.keep(pages.drop("payload"), "captures")
    revisits = scratch.keep(
        _find_revisits(page_metadata, scratch, settings), "revisits"
    )
    dictionary = _train_dictionary(pages, page_metadata, warc_date, settings)
    schema = to_pyarrow_schema(INDEX_SCHEMA)
    folder_uri = resolve_folder_uri(pages.sparkSession, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = _write_records(
            _batches_to_rows(batches), folder_uri, dictionary, warc_date, settings
        )
        return _rows_to_batches(entries, schema)

    join_condition = F.col("page_id").eqNullSafe(F.col("revisit_id")) & (
        F.col("digest") == F.col("revisit_digest")
    )
    records = pages.join(revisits, join_condition, "left")
    records = records.select("page_id", "url", "payload", "refers_to", "refers_to_url")
    return commit_index(records.mapInArrow(write_partition, INDEX_SCHEMA), folder)


def read_archives(
    spark: SparkSession, folder: str, *, payloads: bool = True
) -> DataFrame:
    """Return one `RECORD_SCHEMA` row per record in the directory's WARC files.

    Every payload is decompressed and verified against its digest, even when `payloads` is false. Reading
    fails if a file's record count differs from the index. A revisit record has no payload, but carries the
    size and SHA-1 of the payload it ``refers_to``.
    """
    schema_ddl = (
        RECORD_SCHEMA if payloads else RECORD_SCHEMA.removesuffix(", payload binary")
    )
    schema = to_pyarrow_schema(schema_ddl)
    folder_uri = resolve_folder_uri(spark, folder)

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _batches_to_rows(batches):
            n_read = 0
            with open_file(folder_uri, row["file"]) as file:
                stream = read_dictionary_frame(file).stream_reader(
                    file, read_across_frames=True
                )
                for records in _rows_to_batches(
                    parse_records(io.BufferedReader(stream)), schema
                ):
                    n_read += records.num_rows
                    yield records
            if n_read != row["count"]:
                raise ValueError(
                    f"{row['file']} has {n_read} records, and its index {row['count']}"
                )

    return repartition_for_fanout(
        read_index(spark, folder).groupBy("file").count()
    ).mapInArrow(read_files, schema_ddl)


def fetch_record(
    folder_uri: str, file_name: str, offset: int, length: int
) -> dict[str, Any]:
    """Read the record that an index entry points to. `folder_uri` may be a URI or an absolute path."""
    with open_file(folder_uri, file_name) as stream:
        record = read_dictionary_frame(stream).decompress(
            stream.read_at(length, offset)
        )
    return next(parse_records(io.BytesIO(record)))


def _find_revisits(
    page_metadata: DataFrame, scratch: Scratch, settings: WarcSettings
) -> DataFrame:
    """Map each page with a duplicate payload to the page that stores it. Only metadata is shuffled by digest."""
    eligible = page_metadata.filter(F.col("size") >= settings.min_revisit_bytes)
    groups = eligible.groupBy("digest").agg(
        F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")
    )
    return (
        eligible.select("page_id", "digest")
        .distinct()
        .join(scratch.keep(groups.filter("n > 1"), "originals"), "digest")
        .filter("NOT page_id <=> original.page_id")
        .select("page_id", "digest", "original.*")
        .toDF("revisit_id", "revisit_digest", "refers_to", "refers_to_url")
    )


def _train_dictionary(
    pages: DataFrame, page_metadata: DataFrame, warc_date: str, settings: WarcSettings
) -> bytes:
    is_small = F.col("size") <= settings.max_training_bytes
    candidates = pages.filter(is_small).select("page_id", "url", "payload")
    n_candidates = page_metadata.filter(is_small).count()
    sample = bounded_sample(
        candidates, "page_id", settings.training_records, settings.seed, n_candidates
    )
    rows = [row.asDict() for row in sample.collect()] or [
        {"page_id": 0, "url": None, "payload": b""}
    ]
    records = [
        render_record(row, warc_date)
        for row in islice(cycle(rows), max(len(rows), MIN_TRAINING_RECORDS))
    ]
    # Fix the segment size (k) and match length (d) to skip the trainer's parameter search.
    return zstandard.train_dictionary(
        settings.dictionary_bytes, records, k=200, d=8, level=settings.level
    ).as_bytes()


def _write_records(
    pages: Iterator[dict[str, Any]],
    folder_uri: str,
    dictionary: bytes,
    warc_date: str,
    settings: WarcSettings,
) -> Iterator[dict[str, Any]]:
    """Write a partition's pages, rolling over to new files as needed, and yield an index entry per page."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        settings.level, compression_dict, write_checksum=True
    )
    for first_page in pages:
        file_name, file = create_file(folder_uri, ".warc.zst")
        with file:
            offset = file.write(build_dictionary_frame(dictionary))
            for page in chain([first_page], pages):
                length = file.write(compressor.compress(render_record(page, warc_date)))
                yield {
                    "page_id": page["page_id"],
                    "file": file_name,
                    "offset": offset,
                    "length": length,
                }
                offset += length
                if offset >= settings.file_bytes:
                    break


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for start in range(0, batch.num_rows, RECORDS_PER_BATCH):
            yield from batch.slice(start, RECORDS_PER_BATCH).to_pylist()


def _rows_to_batches(
    rows: Iterator[dict[str, Any]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, RECORDS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)
