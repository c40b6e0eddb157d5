"""Byte-level BPE encoding and decoding.

Each pre-token has a segment tree over its byte positions. A leaf stores the rank of the pair that
starts there, and each internal node stores the leftmost minimum in its subtree, so the root gives
the next merge. A merge updates three leaves at O(log n) each. Pre-tokens of similar length are
batched into a forest, where one vectorized NumPy step applies the next merge to every tree. Rare
long pre-tokens are merged individually.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Mapping
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lotledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    parent_indices,
    concat_ranges,
)
from lotledger.llm.chunks import ENCODING_BATCH_SIZE, ChunkCache, split_pretokens
from lotledger.llm.frames import Columns, add_columns, null_to_empty

_NO_TOKEN = -1
_NO_MERGE = np.iinfo(np.int64).max
# Below this many trees, NumPy overhead outweighs the speedup. Both paths produce the same ids.
_MIN_FOREST = 16


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return a file path in ``directory`` (default: TOKENIZER_DIR). Executors need no access."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """BPE vocabulary of ranked byte strings. A rank is both a token id and its merge order."""

    def __init__(self, ranks: Mapping[bytes, int]):
        by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(by_rank.get, range(max(by_rank) + 1)), pa.large_binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._pair_ranks = np.array([*pairs, (_NO_MERGE, 0)]).T.copy()

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as token ids. Pre-tokens already in the vocabulary skip merging."""
        matches = split_pretokens(texts)
        pretokens = pa.array(list(chain.from_iterable(matches)), pa.large_binary())
        data, offsets = flatten_bytes(pretokens)
        starts, lengths = offsets[:-1], np.diff(offsets)
        pretoken_ids = (
            pc.index_in(pretokens, self._tokens).fill_null(_NO_TOKEN).to_numpy()
        )

        # Store each token id at the position of the token's first byte.
        ids = np.full(len(data), _NO_TOKEN, np.int32)
        ids[starts] = pretoken_ids
        byte_ids = self._byte_ids[np.frombuffer(data, np.uint8)]
        heights = np.where(pretoken_ids == _NO_TOKEN, np.frexp(lengths - 1)[1], 0)
        for height in np.unique(heights[heights > 0]).tolist():
            mask = heights == height
            positions = concat_ranges(starts[mask], lengths[mask])
            if np.count_nonzero(mask) >= _MIN_FOREST:
                ids[positions] = self._merge_forest(
                    byte_ids[positions], lengths[mask], height
                )
            else:
                for span in np.split(positions, np.cumsum(lengths[mask])[:-1]):
                    ids[span] = self._merge_tree(byte_ids[span].tolist(), height)

        token_starts = np.flatnonzero(ids != _NO_TOKEN)
        text_offsets = offsets[lengths_to_offsets(np.fromiter(map(len, matches), int))]
        return to_list_array(
            ids[token_starts], np.searchsorted(token_starts, text_offsets)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        data, offsets = flatten_bytes(self._tokens.take(ids.flatten()).fill_null(b""))
        return to_binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._pair_ranks.tolist()))

    def _merge_tree(self, byte_ids: list[int], height: int) -> list[int]:
        """Apply BPE merges to a pre-token of at most ``2 ** height`` bytes until none remain."""
        length, width = len(byte_ids), 1 << height
        # The sentinel serves as the neighbor at both ends, at index ``length`` and index -1.
        ids = [*byte_ids, _NO_TOKEN]
        next_pos = list(range(1, length + 2))
        prev_pos = list(range(-1, length))
        tree = [_NO_MERGE] * (2 * width)

        def update(pos: int) -> None:
            rank = self._rank_of_pair.get(ids[pos] << 32 | ids[next_pos[pos]])
            node = width + pos
            min_key = _NO_MERGE if rank is None else rank << height | pos
            while node and tree[node] != min_key:
                tree[node] = min_key
                node, min_key = node >> 1, min(min_key, tree[node ^ 1])

        for pos in range(length):
            update(pos)
        while tree[1] != _NO_MERGE:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            ids[left], ids[right] = rank, _NO_TOKEN
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (max(prev_pos[left], 0), left, right):
                update(pos)
        return ids[:length]

    def _merge_forest(
        self, byte_ids: np.ndarray, lengths: np.ndarray, height: int
    ) -> np.ndarray:
        """Run a vectorized :meth:`_merge_tree`, with one array row per pre-token."""
        count, width = len(lengths), 1 << height
        indices = parent_indices(lengths), concat_ranges(0, lengths)
        ids = np.full((count, width + 1), _NO_TOKEN)
        ids[indices] = byte_ids
        next_pos = np.tile(np.arange(1, width + 2), (count, 1))
        prev_pos = next_pos - 2

        def compute_leaf_keys(rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
            pairs = ids[rows, positions] << 32 | ids[rows, next_pos[rows, positions]]
            pair_indices = np.searchsorted(self._pairs, pairs)
            merge_keys = self._pair_ranks[pair_indices] << height | positions
            return np.where(self._pairs[pair_indices] == pairs, merge_keys, _NO_MERGE)

        trees = np.full((count, 2 * width), _NO_MERGE)
        trees[indices[0], width + indices[1]] = compute_leaf_keys(*indices)
        for level in reversed(range(height)):
            children = trees[:, 2 << level : 4 << level]
            trees[:, 1 << level : 2 << level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        rows = np.arange(count)
        while len(rows := rows[trees[rows, 1] != _NO_MERGE]):
            rank, left = np.divmod(trees[rows, 1], width)
            right = next_pos[rows, left]
            successor = next_pos[rows, right]
            ids[rows, left], ids[rows, right] = rank, _NO_TOKEN
            next_pos[rows, left], prev_pos[rows, successor] = successor, left

            updated_positions = np.stack(
                [np.maximum(prev_pos[rows, left], 0), left, right]
            )
            nodes = width + updated_positions
            trees[rows, nodes] = compute_leaf_keys(rows, updated_positions)
            for _ in range(height):
                trees[rows, nodes >> 1] = np.minimum(
                    trees[rows, nodes], trees[rows, nodes ^ 1]
                )
                nodes >>= 1
        return ids[indices]


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the ``text`` column with token ``ids``; null or empty text yields an empty list.

    No special tokens are used. Rows are independent, so document ids may be null or duplicated.
    """
    cache = ChunkCache(vocabulary.encode)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return {"ids": cache.encode_texts(batch["text"])}

    texts_df = docs_df.withColumn("text", null_to_empty("text"))
    return add_columns(
        texts_df,
        encode_batch,
        "ids array<int>",
        drop=["text"],
        size=ENCODING_BATCH_SIZE,
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the ``ids`` column with ``decoded`` bytes, which may not be valid UTF-8.

    Null lists and null ids produce no bytes. An id outside the vocabulary range raises an error.
    """

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return {"decoded": vocabulary.decode(batch["ids"])}

    return add_columns(
        encoded_df, decode_batch, "decoded binary", drop=["ids"], sized_by="ids"
    )
