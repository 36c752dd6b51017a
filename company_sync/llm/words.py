"""Vectorized word tokenization and hashing for batches of texts, with no per-word Python objects."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from company_sync.llm.batches import enumerate_ranges, get_bytes_and_offsets

_NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_ALPHANUMERIC = np.array(
    [byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)]
)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Words:
    """A tokenized batch of texts, with words stored in input order.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and its 64-bit hash is ``hashes[i]``. Text ``t`` contains
    the words from ``offsets[t]`` up to, but excluding, ``offsets[t + 1]``.
    """

    def __init__(
        self, data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
    ):
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        self.data = data
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)
        self.hashes = _hash_ranges(data, self.starts, self.ends - self.starts)

    @classmethod
    def as_written(cls, texts: pa.Array) -> Words:
        """Tokenize on ASCII whitespace, preserving case and punctuation."""
        data, offsets = _pad_text_bytes(texts)
        return cls(data, offsets, _NOT_SPACE.take(data))

    @classmethod
    def normalised(cls, texts: pa.Array) -> Words:
        """Tokenize into lowercase runs of letters and digits."""
        data, offsets = _pad_text_bytes(pc.utf8_lower(texts))
        word_mask = _ALPHANUMERIC.take(data)
        # Non-ASCII delimiters: the symbols in U+0080..00BF and the punctuation in U+2000..203F and U+3000..303F.
        two_byte = np.flatnonzero(data == 0xC2)
        three_byte = np.flatnonzero((data | 1) == 0xE3)
        three_byte = three_byte[data[three_byte + 1] == 0x80]
        word_mask[
            np.concatenate(
                (two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2)
            )
        ] = False
        return cls(data, offsets, word_mask)

    def text_of_each(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to integers, so that any subset of the output bits can serve as a hash."""
    values = values.astype(np.uint64)
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        values *= np.uint64(multiplier)
        values ^= values >> np.uint64(32)
    return values


def hash_to_bucket(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Return the top `num_bits` bits of each hash as its bucket index."""
    return (hashes >> np.uint64(64 - num_bits)).view(np.int64)


def _pad_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of the texts, each padded with eight trailing spaces.

    The padding terminates a text's last word and makes it safe to read any word in 8-byte chunks.
    """
    return get_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " " * 8)
    )


def _hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    hashes = mix_hash(uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
    long_words = np.flatnonzero(lengths > 8)
    range_idx, chunk_idx = enumerate_ranges((lengths[long_words] - 1) // 8)
    word_idx = long_words[range_idx]
    offsets = 8 * (chunk_idx + 1)
    chunks = uint64_view[starts[word_idx] + offsets] & _LOW_BYTE_MASKS.take(
        lengths[word_idx] - offsets, mode="clip"
    )
    np.add.at(hashes, word_idx, mix_hash(chunks + mix_hash(offsets)))
    return hashes
