"""Store a corpus's token ids in grammar-compressed binary shards that support random access.

Each task writes one ``.tokens`` file of concatenated shards. A shard contains whole documents and has
its own grammar. All values are little-endian:

    header          see `HEADER_FORMAT`
    doc_ids         int64 per document; null ids come first and are stored as zero
    doc_offsets     int64 per document: its token offset in the shard, plus a final end offset
    seek_table      int64 per `SEEK_INTERVAL` symbols: the token offset of that symbol
    terminals       uint32 per distinct token id
    rule_lengths    uint32 per rule
    rules           two symbols per rule
    symbols         the compressed sequence
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from company_sync.llm.batches import (
    build_list_array,
    sizes_to_offsets,
    split_ranges_by_size,
    split_text_batches,
)
from company_sync.llm.frames import (
    to_pyarrow_schema,
    broadcast_value,
    select_id_and_text,
)
from company_sync.llm.grammar import Grammar, compress
from company_sync.llm.shard_files import (
    commit_index,
    create_file,
    resolve_folder_uri,
    open_file,
    read_index,
)
from company_sync.llm.tokenizing import Encoder
from company_sync.operators.joins import repartition_for_fanout

MAGIC = b"RPT1"
#: Magic bytes, bytes per symbol, and the counts of documents, null ids, terminals, rules and symbols.
HEADER_FORMAT = "<4sI5Q"
SEEK_INTERVAL = 512
TOKENS_PER_BATCH = 2**18
INDEX_SCHEMA = "part int, file string, offset long, n_bytes long, n_documents long, n_tokens long, start_in_file long"


def encode_shard(
    doc_ids: pa.Array, tokens: np.ndarray, doc_offsets: np.ndarray
) -> bytes:
    """Compress the tokens and serialize them as one shard."""
    grammar, symbols = compress(tokens)
    lengths = np.concatenate(
        (np.ones(len(grammar.terminals), np.uint32), grammar.rule_lengths)
    )
    seek_table = sizes_to_offsets(
        np.add.reduceat(
            lengths.take(symbols), np.arange(0, len(symbols), SEEK_INTERVAL)
        )
    )[:-1]
    counts = (
        len(doc_ids),
        doc_ids.null_count,
        len(grammar.terminals),
        len(grammar.rules),
        len(symbols),
    )
    ids = doc_ids.fill_null(0).to_numpy()
    arrays = (
        ids,
        doc_offsets,
        seek_table,
        grammar.terminals,
        grammar.rule_lengths,
        grammar.rules,
        symbols,
    )
    body = (
        array.astype(array.dtype.newbyteorder("<"), copy=False).tobytes()
        for array in arrays
    )
    return b"".join(
        (struct.pack(HEADER_FORMAT, MAGIC, symbols.itemsize, *counts), *body)
    )


class Shard:
    """Reader for the shard at a given offset in an open file. Symbols are read lazily when tokens are requested."""

    def __init__(self, file: pa.NativeFile, offset: int):
        def read_array(count: int, dtype: str) -> np.ndarray:
            return np.frombuffer(
                file.read(count * np.dtype(dtype).itemsize), dtype, count
            )

        file.seek(offset)
        header = file.read(struct.calcsize(HEADER_FORMAT))
        magic, width, n_documents, n_null_ids, n_terminals, n_rules, n_symbols = (
            struct.unpack(HEADER_FORMAT, header)
        )
        if magic != MAGIC:
            raise ValueError(f"no token shard starts at offset {offset}")
        self.doc_ids = pa.array(
            read_array(n_documents, "<i8"), mask=np.arange(n_documents) < n_null_ids
        )
        self.doc_offsets = read_array(n_documents + 1, "<i8")
        self._marks = read_array(-(-n_symbols // SEEK_INTERVAL), "<i8")
        terminals = read_array(n_terminals, "<u4")
        rule_lengths = read_array(n_rules, "<u4")
        self.grammar = Grammar(
            terminals,
            read_array(2 * n_rules, f"<u{width}").reshape(-1, 2),
            rule_lengths,
        )
        self._file = file
        self._symbols_at = file.tell()
        self._n_symbols = n_symbols

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the symbol blocks that cover the range."""
        if not 0 <= start <= stop <= self.doc_offsets[-1]:
            raise IndexError(f"the shard has no tokens {start} to {stop}")
        seek_index = int(np.searchsorted(self._marks, start, side="right")) - 1
        first = seek_index * SEEK_INTERVAL
        last = min(
            int(np.searchsorted(self._marks, stop)) * SEEK_INTERVAL, self._n_symbols
        )
        dtype = self.grammar.rules.dtype
        buffer = self._file.read_at(
            (last - first) * dtype.itemsize, self._symbols_at + first * dtype.itemsize
        )
        base_offset = self._marks[seek_index]
        return self.grammar.expand(
            np.frombuffer(buffer, dtype, last - first),
            start - base_offset,
            stop - base_offset,
        )

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at `index` in the shard, including its end-of-document token."""
        return self.tokens(*self.doc_offsets[index : index + 2])


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    eod_token_id: int,
    *,
    shard_text_bytes: int = 6 * 2**20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append `eod_token_id` and write the shards to a new directory in ascending id order.

    Returns the index from `read_shard_index`. Each shard covers about `shard_text_bytes` of text, and a
    longer text gets its own shard. A null or empty text produces only the end-of-document token. Null ids
    sort first. Duplicate rows are preserved, and rows with the same id are ordered by a hash of their text.
    Other columns are ignored. Empty input produces an empty index and no shard files.
    """
    spark = documents.sparkSession
    get_encoder = broadcast_value(
        spark, Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    schema = to_pyarrow_schema(INDEX_SCHEMA)
    folder_uri = resolve_folder_uri(spark, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_batches = split_text_batches(batches, shard_text_bytes)
        if (first_batch := next(shard_batches, None)) is None:
            return
        encoder = get_encoder()
        partition_id = TaskContext.get().partitionId()
        file_name, file = create_file(folder_uri, ".tokens")
        with file:
            byte_offset = token_offset = 0
            for batch in chain([first_batch], shard_batches):
                tokens, doc_offsets = encoder.encode(batch["text"])
                tokens = np.insert(tokens, doc_offsets[1:], eod_token_id)
                # Release Arrow's freed memory so it is available to the grammar arrays and the worker's later tasks.
                pa.default_memory_pool().release_unused()
                n_bytes = file.write(
                    encode_shard(
                        batch["doc_id"],
                        tokens,
                        doc_offsets + np.arange(len(doc_offsets)),
                    )
                )
                entry = (
                    partition_id,
                    file_name,
                    byte_offset,
                    n_bytes,
                    batch.num_rows,
                    len(tokens),
                    token_offset,
                )
                yield pa.record_batch([[value] for value in entry], schema)
                byte_offset, token_offset = byte_offset + n_bytes, token_offset + len(
                    tokens
                )

    sorted_texts = select_id_and_text(documents, id_col, text_col).orderBy(
        "doc_id", F.xxhash64("text")
    )
    commit_index(sorted_texts.mapInArrow(write_partition, INDEX_SCHEMA), folder)
    return read_shard_index(spark, folder)


def read_shard_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard with its ``file``, ``offset``, sizes and ``start`` (its token offset in the corpus)."""
    shards = read_index(spark, folder)
    # An unpartitioned window is safe here because it only sees one row per write task.
    preceding = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    part_totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    file_starts = part_totals.select(
        "part", F.coalesce(F.sum("total").over(preceding), F.lit(0)).alias("file_start")
    )
    start = F.col("file_start") + F.col("start_in_file")
    return (
        shards.join(file_starts, "part")
        .withColumn("start", start)
        .drop("part", "file_start", "start_in_file")
    )


def read_token_shards(
    spark: SparkSession, folder: str, *, ids: bool = True
) -> DataFrame:
    """Decode each document into ``doc_id``, ``start`` (corpus token offset), ``n_tokens``, ``ids_crc32`` and ``ids``.

    The checksum is computed over the decoded ids as little-endian 32-bit integers, even when `ids` is false.
    """
    schema_ddl = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<int>" if ids else ""
    )
    folder_uri = resolve_folder_uri(spark, folder)

    def decode_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(folder_uri, entry["file"]) as file:
                yield from _decode_documents(
                    Shard(file, entry["offset"]), entry["start"], ids
                )

    return repartition_for_fanout(read_shard_index(spark, folder)).mapInArrow(
        decode_shards, schema_ddl
    )


def _decode_documents(
    shard: Shard, start: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for first, stop in split_ranges_by_size(
        np.diff(shard.doc_offsets), TOKENS_PER_BATCH
    ):
        bounds = shard.doc_offsets[first : stop + 1]
        tokens, offsets = (
            shard.tokens(bounds[0], bounds[-1]).astype("<u4", copy=False),
            bounds - bounds[0],
        )
        columns = {
            "doc_id": shard.doc_ids[first:stop],
            "start": start + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids_crc32": [
                zlib.crc32(doc_tokens) for doc_tokens in np.split(tokens, offsets[1:-1])
            ],
        }
        yield pa.record_batch(
            columns
            | (
                {"ids": build_list_array(tokens.astype(np.int32), offsets)}
                if with_ids
                else {}
            )
        )
