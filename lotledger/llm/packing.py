"""Pack tokenized documents into fixed-length training sequences with minimal splitting.

A document is split only if it exceeds the sequence length. Pieces are hashed into shards, and each
shard is packed with bounded-space best fit (Csirik and Johnson, Algorithmica 2001): a piece goes to
the open sequence with the tightest fit, and the fullest sequence is closed when too many are open.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from lotledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    parent_indices,
    concat_ranges,
)
from lotledger.llm.chunks import ENCODING_BATCH_SIZE, ChunkCache
from lotledger.llm.frames import (
    Columns,
    split_batches,
    select_texts_with_id,
    map_groups,
    map_partitions,
)
from lotledger.llm.word_runs import WordRunEncoder, build_run_tokenizer_definition

_PIECES = "doc_id long, piece int, start long, length long, ids binary"
_BYTES_PER_TOKEN = 4


class OpenSequences:
    """Open bins for best-fit packing. Bitmask bit ``n`` is set if a bin has ``n`` free tokens."""

    def __init__(self, capacity: int, max_open: int):
        self._capacity = capacity
        self._vacancies = max_open
        self._free_bits = 0
        self._by_free: dict[int, list[int]] = defaultdict(list)
        self._numbers = count()

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence, returning the sequence number and the piece's offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens fits no sequence of {self._capacity}"
            )
        if fit_mask := self._free_bits >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            sequence = self._take(free_space)
        else:
            free_space = self._capacity
            sequence = next(self._numbers)
        if free_space > length:
            self._put(sequence, free_space - length)
        return sequence, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        sequence = self._by_free[free_space].pop()
        if not self._by_free[free_space]:
            self._free_bits ^= 1 << free_space
        self._vacancies += 1
        return sequence

    def _put(self, sequence: int, free_space: int) -> None:
        if not self._vacancies:
            self._take(_lowest_set_bit(self._free_bits))
        self._by_free[free_space].append(sequence)
        self._free_bits |= 1 << free_space
        self._vacancies -= 1


def tokenize_into_pieces(
    documents: DataFrame, tokenizer: str | Path, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize with a ``tokenizers`` file, append ``end_id``, and split to fit ``capacity``.

    Returns (doc_id, piece, start, length, ids), with token ids as little-endian 32-bit integers.
    Only a document's first piece can be shorter than ``capacity``. A null or empty text yields only
    ``end_id``. Rows with a null id are dropped, and duplicate input rows produce duplicate pieces.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")
    definitions = {
        "definition": definition,
        "for_runs": build_run_tokenizer_definition(definition),
    }
    tokenize = partial(
        _tokenize_batches, **definitions, capacity=capacity, end_id=end_id
    )
    return map_partitions(select_texts_with_id(documents), tokenize, _PIECES)


def estimate_piece_count(documents: DataFrame, capacity: int = 2048) -> int:
    """Estimate from text sizes how many pieces :func:`tokenize_into_pieces` will produce.

    Every token is at least one byte, so the actual count is at most four times the estimate.
    """
    pieces_per_doc = 1 + F.floor(F.octet_length("text") / (_BYTES_PER_TOKEN * capacity))
    return select_texts_with_id(documents).select(F.sum(pieces_per_doc)).first()[0] or 0


def pack_pieces(
    pieces: DataFrame, expected: int, capacity: int = 2048, max_open: int = 8192
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with (doc_id, piece, length).

    ``expected`` is the estimated piece count, used to size shards so that most of a shard fits in
    the open sequences. Each shard is packed longest first with ties broken by id, so the result is
    deterministic across runs and executor failures. Other columns, such as ``ids``, pass through.
    """
    shards = max(ceil(expected / (2 * max_open)), 1)
    shard_id = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards))
    # Before packing, sequence_id holds the shard id, which is also the shard's first sequence id.
    sharded = pieces.drop("sequence_id", "offset").withColumn("sequence_id", shard_id)
    pack_shard = partial(
        _assign_to_sequences, shards=shards, capacity=capacity, max_open=max_open
    )
    schema = StructType([*sharded.schema]).add("offset", "long")
    sort_cols = [F.desc("length"), "doc_id", "piece"]
    return map_groups(sharded, "sequence_id", shards, pack_shard, schema, sort_cols)


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _assign_to_sequences(
    batches: Iterator[pa.RecordBatch], shards: int, capacity: int, max_open: int
) -> Iterator[Columns]:
    sequences = OpenSequences(capacity, max_open)
    for batch in batches:
        placements = [sequences.place(length) for length in batch["length"].to_pylist()]
        local_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
        global_ids = batch["sequence_id"].to_numpy() + local_ids * shards
        yield dict(
            zip(batch.column_names, batch.columns),
            sequence_id=global_ids,
            offset=offsets,
        )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    definition: str,
    for_runs: str | None,
    capacity: int,
    end_id: int,
) -> Iterator[Columns]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if for_runs and _is_plain_byte_level(tokenizer):
        cache = ChunkCache(
            partial(_encode_with_word_runs, tokenizer, WordRunEncoder(for_runs))
        )
    else:
        cache = ChunkCache(partial(_encode_chunks, tokenizer))
    for batch in split_batches(batches, size=ENCODING_BATCH_SIZE):
        encoded = cache.encode_texts(
            batch["text"], _needs_whole_text(tokenizer, batch["text"])
        )
        lengths = encoded.value_lengths().to_numpy().astype(np.int64)
        ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(lengths), end_id
        ).astype("<u4")

        full_pieces, remainders = np.divmod(lengths, capacity)
        doc_idx = parent_indices(full_pieces + 1)
        piece_idx = concat_ranges(0, full_pieces + 1)
        stops = remainders[doc_idx] + 1 + piece_idx * capacity
        starts = np.maximum(stops - capacity, 0)
        yield {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx,
            "start": starts,
            "length": stops - starts,
            "ids": to_binary_array(
                ids, ids.itemsize * lengths_to_offsets(stops - starts)
            ),
        }


def _encode_chunks(tokenizer: Tokenizer, chunks: list[str]) -> pa.ListArray:
    encoding = tokenizer.encode(chunks, is_pretokenized=True, add_special_tokens=False)
    lengths = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(chunks))
    return to_list_array(np.array(encoding.ids, np.int32), lengths_to_offsets(lengths))


def _encode_with_word_runs(
    tokenizer: Tokenizer, runs: WordRunEncoder, chunks: list[str]
) -> pa.ListArray:
    """Return the same ids as :func:`_encode_chunks`, using a word-run fast path for plain words."""
    texts = pa.array(chunks, pa.large_string())
    is_word = runs.are_words(texts) & ~_needs_whole_text(tokenizer, texts)
    word_tokens = runs.encode(texts.filter(is_word))
    other_tokens = _encode_chunks(tokenizer, texts.filter(~is_word).to_pylist())
    indices = (
        np.where(is_word, np.cumsum(is_word), len(word_tokens) + np.cumsum(~is_word))
        - 1
    )
    return pa.concat_arrays([word_tokens, other_tokens]).take(indices)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    required_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    return tokenizer.normalizer is None and required_config.items() <= config.items()


def _needs_whole_text(tokenizer: Tokenizer, texts: pa.Array) -> np.ndarray:
    """Return a mask of the texts that must be encoded without chunking.

    Chunking gives the same ids only with plain byte-level pre-tokenization, and only for texts
    that contain no added tokens.
    """
    mask = np.full(len(texts), not _is_plain_byte_level(tokenizer))
    for token in tokenizer.get_added_tokens_decoder().values():
        mask |= pc.match_substring(texts, token.content).to_numpy(zero_copy_only=False)
    return mask
