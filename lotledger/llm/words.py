"""Vectorised word splitting and hashing for batches of texts, without allocating word strings."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lotledger.llm.arrays import lengths_to_offsets, flatten_bytes, mix64, concat_ranges

WHITESPACE = " \t\n\x0b\x0c\r"

# Lookup tables marking which byte values can be part of a word.
NOT_WHITESPACE = bytes(chr(byte) not in WHITESPACE for byte in range(256))
NOT_PUNCTUATION = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Word spans: word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` starts at word ``bounds[t]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or its first ``max_bytes``, read in 8-byte blocks."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )

        def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            blocks = uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(mix64(blocks) + remaining.astype(np.uint64))

        lengths = np.minimum(self.ends - self.starts, max_bytes or len(self.data))
        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_block_counts)
        block_offsets = 8 * concat_ranges(1, tail_block_counts)
        tail_hashes = hash_blocks(
            self.starts[word_indices] + block_offsets,
            lengths[word_indices] - block_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_block_counts)[:-1]
        )
        return hashes


def split_words(texts: pa.Array, word_bytes: bytes = NOT_WHITESPACE) -> Words:
    """Split each text into maximal runs of the bytes marked in ``word_bytes``."""
    data, text_bounds = flatten_bytes(texts)
    is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    is_continuation[text_bounds] = False
    starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
    ends = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, text_bounds), text_bounds)


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` consecutive words."""
    num_ngrams = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_ngrams, np.uint64)
    for offset in range(width):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + num_ngrams]
    return mix64(combined)


def pad_sequences(
    values: np.ndarray, counts: np.ndarray, padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word values with ``padding`` zeros after each text, and the new start offsets."""
    offsets = lengths_to_offsets(counts + padding)
    padded = np.zeros((offsets[-1], *values.shape[1:]), values.dtype)
    padded[concat_ranges(offsets[:-1], counts)] = values
    return padded, offsets[:-1]
