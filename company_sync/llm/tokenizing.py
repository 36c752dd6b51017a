"""Batch-encode texts with a `tokenizers` file, caching results so each distinct word is tokenized only once."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from company_sync.llm.batches import (
    sizes_to_offsets,
    split_text_batches,
    get_bytes_and_offsets,
)

MAX_CACHE_BYTES = 20 * 2**20
PIECES_PER_TEXT = 32
TEXTS_PER_BATCH = 64
DELIMITERS = " \n.,;:!?"

_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_GRAPHIC = np.array([0x20 < byte < 0x7F for byte in range(256)])
_IS_DELIMITER = np.array([chr(byte) in DELIMITERS for byte in range(256)])


class Encoder:
    """Caching encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated.

    A plain byte-level BPE never merges across word boundaries, so texts are split into pieces at those
    boundaries and only uncached pieces are tokenized. Other tokenizers encode whole texts without caching.
    """

    def __init__(self, tokenizer_json: str, remembered_bytes: int = MAX_CACHE_BYTES):
        self._remembered_bytes = remembered_bytes
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = (
            _bytes_per_token(self._tokenizer)
            if _is_plain_byte_bpe(self._tokenizer)
            else None
        )
        self._known = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of one or more texts, and each text's offset into them."""
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if self._token_bytes is None:
            ids = self._tokenise(texts)
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()
        # Split one chunk at a time to keep temporary arrays small, then look up all distinct pieces together.
        pieces, piece_offsets = zip(
            *(
                _split_into_pieces(batch["text"])
                for batch in split_text_batches([pa.record_batch({"text": texts})])
            )
        )
        unified_chunks = pa.chunked_array(pieces).unify_dictionaries().chunks
        piece_token_ids = self._look_up(unified_chunks[0].dictionary)
        tokens, lengths = [], []
        for chunk, chunk_offsets in zip(unified_chunks, piece_offsets):
            ids = piece_token_ids.take(chunk.indices)
            tokens.append(ids.flatten().to_numpy())
            lengths.append(np.diff(ids.offsets.to_numpy()[chunk_offsets]))
        return np.concatenate(tokens), sizes_to_offsets(np.concatenate(lengths))

    def _look_up(self, distinct_pieces: pa.Array) -> pa.LargeListArray:
        while self._known.nbytes > self._remembered_bytes:
            # Evict the newest entries, since the pieces seen first are the most likely to recur.
            n_retained = len(self._known) * 3 // 4
            self._known, self._ids = self._known[:n_retained], self._ids[:n_retained]
        input_indices = (
            pc.index_in(self._known, value_set=distinct_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = distinct_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays([self._ids, self._tokenise_pieces(cache_misses)])
        self._known, self._ids = pa.concat_arrays([self._known, cache_misses]), ids
        return ids.take(cache_indices)

    def _tokenise_pieces(self, pieces: pa.Array) -> pa.LargeListArray:
        """Tokenize pieces, concatenating them at safe split points to amortize the per-call overhead."""
        data, offsets = get_bytes_and_offsets(pieces)
        can_merge = _find_safe_splits(data)[offsets]
        can_merge[::PIECES_PER_TEXT] = False
        ids = self._tokenise(_build_string_array(data, offsets[~can_merge])).flatten()
        token_offsets = sizes_to_offsets(self._token_bytes[ids.to_numpy()])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_offsets, offsets), ids
        )

    def _tokenise(self, texts: pa.Array) -> pa.LargeListArray:
        ids, lengths = [np.empty(0, np.uint32)], []
        for start in range(0, len(texts), TEXTS_PER_BATCH):
            batch = texts.slice(start, TEXTS_PER_BATCH).to_pylist()
            id_lists = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            lengths += map(len, id_lists)
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(lengths), np.concatenate(ids)
        )


def _is_plain_byte_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether tokens reproduce the text byte for byte and never span a `_find_safe_splits` boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(model.token_to_id, pre_tokenizer.alphabet())
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or set(token.content) & set(DELIMITERS)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _bytes_per_token(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length. Byte-level tokens use one character per byte; added tokens are plain text."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _split_into_pieces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at safe boundaries and return the dictionary-encoded pieces and each text's offset into them."""
    data, text_offsets = get_bytes_and_offsets(texts)
    is_split = _find_safe_splits(data)
    is_split[text_offsets] = True
    split_offsets = np.flatnonzero(is_split)
    return _build_string_array(
        data, split_offsets
    ).dictionary_encode(), np.searchsorted(split_offsets, text_offsets)


def _build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where the byte-level regex always splits, regardless of the wider context.

    These lie between an ASCII letter or digit and one of `DELIMITERS`, or before a space that follows a
    non-whitespace character. Characters with lead byte C2 or E1 to E3 may be whitespace, so they are skipped.
    """
    positions = np.flatnonzero(_IS_DELIMITER.take(data[3:])) + 3
    last = data[positions - 1]
    second_last = data[positions - 2]
    third_last = data[positions - 3]
    after_non_space = _GRAPHIC.take(last) | (
        (second_last >= 0xC3) & (second_last <= 0xDF)
    )
    after_non_space |= (third_last == 0xE0) | (
        (third_last >= 0xE4) & (third_last <= 0xEF)
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[positions] = _ALPHANUMERIC.take(last) | (
        after_non_space & (data[positions] == ord(" "))
    )
    return is_split
