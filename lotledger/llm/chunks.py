"""Text chunking and caching, so that each distinct word in a batch is encoded only once.

Byte-level BPE first splits text into pre-tokens with a regex, and tokens never cross pre-token
boundaries. Some positions are always boundaries, regardless of the wider context:

* before a whitespace character that is directly followed by non-whitespace, and
* between an ASCII letter and a following ASCII non-letter.

Texts are split at these positions into chunks, mostly single pre-tokens, which can be encoded
independently.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from lotledger.llm.arrays import to_binary_array, flatten_bytes, to_list_array
from lotledger.llm.words import WHITESPACE

# The byte-level BPE pre-tokenization pattern for which the chunk boundaries are safe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Characters of context needed before and after a position to detect a chunk boundary.
CONTEXT_BEFORE, CONTEXT_AFTER = 1, 2

# Larger batches have a higher proportion of duplicate words.
ENCODING_BATCH_SIZE = 4 << 20

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"

_IS_SPACE = bytes(chr(byte) in WHITESPACE for byte in range(256))
_IS_NO_SPACE = bytes(byte > 32 and byte not in _WIDE_SPACE_LEADS for byte in range(256))
_IS_LETTER = bytes(chr(byte) in ascii_letters for byte in range(256))
_IS_NO_LETTER = bytes(
    byte < 128 and chr(byte) not in ascii_letters for byte in range(256)
)

_MEMO_BYTES = 32 << 20
_CHUNKS_PER_CALL = 20_000


def split_pretokens(texts: list[str]) -> list[list[str]]:
    """Split each text into pre-tokens using ``SPLIT_PATTERN``.

    Regex engines differ in which recent Unicode characters they classify as letters and digits.
    The ``tokenizers`` engine classifies them the same way as tiktoken's.
    """
    split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
    return [[pretoken for pretoken, _ in split(text)] for text in texts]


def split_into_chunks(
    texts: pa.Array, no_split: np.ndarray | None = None
) -> tuple[pa.Array, np.ndarray]:
    """Return all chunks and per-text chunk offsets. Texts flagged in ``no_split`` stay whole."""
    data, text_offsets = flatten_bytes(texts)

    def match_bytes(lookup_table: bytes) -> np.ndarray:
        return np.frombuffer(data.translate(lookup_table), bool)

    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[text_offsets] = True
    is_boundary = np.zeros_like(is_text_start)
    is_boundary[:-2] = (
        match_bytes(_IS_SPACE)[:-1]
        & match_bytes(_IS_NO_SPACE)[1:]
        & ~is_text_start[1:-1]
    )
    is_boundary[1:-1] |= match_bytes(_IS_LETTER)[:-1] & match_bytes(_IS_NO_LETTER)[1:]
    if no_split is not None:
        is_boundary[:-1] &= ~np.repeat(no_split, np.diff(text_offsets))
    offsets = np.flatnonzero(is_boundary | is_text_start)
    chunks = to_binary_array(data, offsets).view(pa.large_string())
    return chunks, np.searchsorted(offsets, text_offsets)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of consecutive lists delimited by ``offsets``."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])


class ChunkCache:
    """Size-bounded cache around a function that encodes chunks as lists of token ids."""

    def __init__(self, encode: Callable[[list[str]], pa.ListArray]):
        self._encode = encode
        self._forget()

    def encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        if self._chunks.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget()
        num_cached = len(self._chunks)
        dict_encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        # Dictionary encoding allocates a large hash table whose memory Arrow would otherwise keep.
        pa.default_memory_pool().release_unused()
        self._chunks = dict_encoded.dictionary
        batch_starts = range(num_cached, len(self._chunks), _CHUNKS_PER_CALL)
        new_ids = [
            self._encode(self._chunks.slice(i, _CHUNKS_PER_CALL).to_pylist())
            for i in batch_starts
        ]
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(dict_encoded.indices[num_cached:])

    def encode_texts(
        self, texts: pa.Array, no_split: np.ndarray | None = None
    ) -> pa.ListArray:
        chunks, offsets = split_into_chunks(texts, no_split)
        return concat_lists(self.encode_chunks(chunks), offsets)

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))
