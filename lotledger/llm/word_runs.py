"""Batch encoding of plain words with a byte-level BPE model from ``tokenizers``.

Pre-tokenization, byte-to-Unicode mapping and offset tracking cost more than the BPE merges. A plain
word (letters with an optional leading space) needs no pre-tokenization, so these words are mapped
in bulk and passed to the model in concatenated runs, with a separator token that is never merged.
"""

from __future__ import annotations

import json
from functools import cache, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lotledger.llm.arrays import flatten_bytes, to_list_array

# Byte-level vocabularies map visible Latin-1 bytes to themselves, and the rest to U+0100 onwards.
_IS_VISIBLE = np.isin(
    np.arange(256), [*range(33, 127), *range(161, 173), *range(174, 256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype("<u2")
_SEPARATOR = " "
_WORDS_PER_RUN = 128

# These options add per-word processing beyond merging bytes by rank.
_WORD_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def build_run_tokenizer_definition(definition: str) -> str | None:
    """Return a model-only definition with the separator added, or None if runs could alter ids."""
    model = json.loads(definition)["model"]
    if model.get("type") != "BPE" or any(map(model.get, _WORD_OPTIONS)):
        return None
    if _SEPARATOR in model["vocab"]:
        return None
    model["vocab"][_SEPARATOR] = max(model["vocab"].values(), default=0) + 1
    return json.dumps({"model": model})


class WordRunEncoder:
    """Detects and encodes plain words using :func:`build_run_tokenizer_definition` output."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._is_letter = cache(partial(_is_letter, ByteLevel(add_prefix_space=False)))

    def are_words(self, chunks: pa.Array) -> np.ndarray:
        letters = "".join(
            filter(self._is_letter, set(flatten_bytes(chunks)[0].decode()))
        )
        is_word = pc.match_substring_regex(chunks, f"^ ?[a-z{letters}]+$")
        return is_word.to_numpy(zero_copy_only=False)

    def encode(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        code_points = np.insert(
            _BYTE_TO_UNICODE[np.frombuffer(data, np.uint8)],
            offsets[1:],
            ord(_SEPARATOR),
        )
        mapped_text = code_points.tobytes().decode("utf-16-le")
        run_starts = (offsets[:-1] + np.arange(len(words)))[::_WORDS_PER_RUN]
        runs = (
            mapped_text[start:stop]
            for start, stop in pairwise([*run_starts, len(mapped_text)])
        )
        ids = np.fromiter(chain.from_iterable(map(self._encode_run, runs)), np.int32)
        separator_indices = np.flatnonzero(
            ids == self._tokenizer.token_to_id(_SEPARATOR)
        )
        return to_list_array(
            np.delete(ids, separator_indices),
            np.append(0, separator_indices - np.arange(len(words))),
        )

    def _encode_run(self, run: str) -> list[int]:
        # Encode one run per call: larger batches are parallelised over cores used by other tasks.
        return self._tokenizer.encode_batch_fast([run], add_special_tokens=False)[0].ids


def _is_letter(splitter: ByteLevel, character: str) -> bool:
    """Check for a letter with the pre-tokenizer, as regex engines differ on newer Unicode."""
    return len(splitter.pre_tokenize_str(f"a{character}")) == 1
