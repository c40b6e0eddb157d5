"""Update token counts incrementally after edits, without re-encoding the whole document.

Each document stores a segment tree whose leaves are short runs of whole pre-tokens, and whose nodes
sum their character and token counts. The leaves affected by an edit are located using the character
sums. They are re-encoded with enough context that their outer boundaries remain pre-token
boundaries, and their ancestors' sums are updated. The root holds the document's total.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from lotledger.llm.bpe import Vocabulary
from lotledger.llm.chunks import (
    CONTEXT_AFTER,
    CONTEXT_BEFORE,
    ENCODING_BATCH_SIZE,
    ChunkCache,
    split_into_chunks,
)
from lotledger.llm.frames import Columns, add_columns, null_to_empty

_CHUNKS_PER_LEAF = 8
_CHARACTERS, _TOKENS = 0, 1


class Edit(NamedTuple):
    """Replace the characters from ``start`` to ``stop`` (exclusive) with ``replacement``."""

    start: int
    stop: int
    replacement: str


@dataclass
class Region:
    """A run of consecutive leaves, its character range, and the edits within it."""

    first_leaf: int
    last_leaf: int
    start: int
    stop: int
    edits: list[Edit]

    def leaf_count(self) -> int:
        return self.last_leaf - self.first_leaf + 1


@dataclass
class CountTree:
    """A segment tree of (characters, tokens). Node 1 is the root; ``n`` has left child ``2n``."""

    sums: np.ndarray

    @classmethod
    def over(cls, leaves: np.ndarray) -> CountTree:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        sums = np.zeros((2 * width, 2), "<i4")
        sums[width : width + len(leaves)] = leaves
        while width := width // 2:
            children = sums[2 * width : 4 * width]
            sums[width : 2 * width] = children[::2] + children[1::2]
        return cls(sums)

    @classmethod
    def from_bytes(cls, data: bytes) -> CountTree:
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    def total(self, measure: int) -> int:
        return self.sums.item(1, measure)

    def locate(self, offset: int) -> tuple[int, int, int]:
        """Return the index, start and stop of the leaf at ``offset``, clamped to the text."""
        offset = max(min(offset, self.total(_CHARACTERS) - 1), 0)
        node, start, width = 1, 0, len(self.sums) // 2
        while node < width:
            node *= 2
            if offset >= (middle := start + self.sums.item(node, _CHARACTERS)):
                node, start = node + 1, middle
        return node - width, start, start + self.sums.item(node, _CHARACTERS)

    def regions(self, edits: list[Edit]) -> list[Region]:
        """Group sorted edits into leaf regions, extended to boundaries with unchanged context."""
        regions: list[Region] = []
        for edit in edits:
            first_leaf, start, _ = self.locate(edit.start - CONTEXT_AFTER)
            last_leaf, _, stop = self.locate(edit.stop + CONTEXT_BEFORE - 1)
            if not regions or first_leaf > regions[-1].last_leaf:
                regions.append(Region(first_leaf, last_leaf, start, stop, []))
            regions[-1].last_leaf, regions[-1].stop = last_leaf, stop
            regions[-1].edits.append(edit)
        return regions

    def replace(self, region: Region, leaves: np.ndarray) -> None:
        """Replace a region's leaves. Leaves before the region keep their indices."""
        width = len(self.sums) // 2
        low = width + region.first_leaf
        high = width + region.last_leaf
        if len(leaves) != region.leaf_count():
            trailing_leaves = self.sums[high + 1 :]
            spliced = [
                self.sums[width:low],
                leaves,
                trailing_leaves[trailing_leaves[:, _CHARACTERS] > 0],
            ]
            self.sums = CountTree.over(np.concatenate(spliced)).sums
            return
        self.sums[low : high + 1] = leaves
        while low > 1:
            low, high = low // 2, high // 2
            children = self.sums[2 * low : 2 * high + 2]
            self.sums[low : high + 1] = children[::2] + children[1::2]


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens`` and the ``tree`` that :func:`apply_edits` needs, to be stored with the text.

    Null text becomes an empty string with zero tokens. Rows are processed independently, so ids
    may be null or duplicated.
    """
    cache = ChunkCache(vocabulary.encode)

    def process_batch(batch: pa.RecordBatch) -> Columns:
        leaves_per_text = _compute_leaf_counts(
            cache, batch["text"], np.zeros(len(batch), np.int64)
        )
        return _tree_columns([CountTree.over(leaves) for leaves in leaves_per_text])

    texts = documents.withColumn("text", null_to_empty("text"))
    return add_columns(
        texts, process_batch, "n_tokens long, tree binary", size=ENCODING_BATCH_SIZE
    )


def attach_edits(documents: DataFrame, edits: DataFrame) -> DataFrame:
    """Join (doc_id, start, stop, replacement) rows onto each document as an ``edits`` array."""
    edit_list = F.collect_list(F.struct(*Edit._fields)).alias("edits")
    return documents.drop("edits").join(
        edits.groupBy("doc_id").agg(edit_list), "doc_id", "left"
    )


def apply_edits(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply each row's ``edits``, updating ``text``, ``tree`` and ``n_tokens``.

    ``n_reencoded`` is the number of characters re-encoded. All offsets are 0-based code point
    offsets into the original text. Edits are applied in (start, stop, replacement) order; any part
    that overlaps an earlier edit or lies outside the text is ignored. A null stop inserts, a null
    replacement deletes, and a null start or edit list is a no-op. Rows without a tree are encoded
    in full.
    """
    process_batch = partial(_apply_edits_to_batch, memo=ChunkCache(vocabulary.encode))
    added_schema = "text string, n_tokens long, tree binary, n_reencoded long"
    return add_columns(
        documents.withColumn("text", null_to_empty("text")),
        process_batch,
        added_schema,
        drop=["edits"],
    )


def _apply_edits_to_batch(batch: pa.RecordBatch, memo: ChunkCache) -> Columns:
    texts, trees, pending_regions = [], [], []
    rows = zip(*(batch[name].to_pylist() for name in ("text", "tree", "edits")))
    for row, (text, serialized_tree, raw_edits) in enumerate(rows):
        edits = _sort_edits(raw_edits or [], len(text))
        texts.append(_apply_edits_to_text(text, 0, len(text), edits))
        if serialized_tree is None:
            tree, regions = CountTree.over(np.zeros((1, 2))), [
                Region(0, 0, 0, len(text), edits)
            ]
        else:
            tree = CountTree.from_bytes(serialized_tree)
            regions = tree.regions(edits)
        trees.append(tree)
        pending_regions += [
            (
                row,
                region,
                _apply_edits_to_text(text, region.start, region.stop, region.edits),
            )
            for region in regions
        ]

    region_texts = pa.array([text for _, _, text in pending_regions], pa.large_string())
    n_existing_leaves = np.array(
        [region.leaf_count() for _, region, _ in pending_regions], np.int64
    )
    n_reencoded = [0] * len(batch)
    for (row, region, text), leaves in reversed(
        list(
            zip(
                pending_regions,
                _compute_leaf_counts(memo, region_texts, n_existing_leaves),
            )
        )
    ):
        trees[row].replace(region, leaves)
        n_reencoded[row] += len(text)
    return {"text": texts, "n_reencoded": n_reencoded, **_tree_columns(trees)}


def _sort_edits(raw_edits: list[dict | None], text_length: int) -> list[Edit]:
    parsed_edits = [
        Edit(edit["start"], edit["stop"] or edit["start"], edit["replacement"] or "")
        for edit in raw_edits
        if edit and edit["start"] is not None
    ]
    edits, cursor = [], 0
    for start, stop, replacement in sorted(parsed_edits):
        start = min(max(start, cursor), text_length)
        cursor = min(max(stop, start), text_length)
        edits.append(Edit(start, cursor, replacement))
    return edits


def _apply_edits_to_text(text: str, start: int, stop: int, edits: list[Edit]) -> str:
    parts = []
    for edit in edits:
        parts += [text[start : edit.start], edit.replacement]
        start = edit.stop
    return "".join([*parts, text[start:stop]])


def _compute_leaf_counts(
    memo: ChunkCache, texts: pa.Array, n_existing_leaves: np.ndarray
) -> list[np.ndarray]:
    """Encode each text and return its (characters, tokens) counts per leaf.

    Chunks are distributed evenly over ``n_existing_leaves``, or more if those would be oversized.
    """
    chunks, bounds = split_into_chunks(texts)
    chunk_lengths = pc.utf8_length(chunks), memo.encode_chunks(chunks).value_lengths()
    prefix_sums = np.stack(
        [lengths_to_offsets(lengths.to_numpy()) for lengths in chunk_lengths], axis=1
    )
    n_chunks = np.diff(bounds)
    n_leaves = np.where(
        n_chunks > 2 * _CHUNKS_PER_LEAF * n_existing_leaves,
        -(-n_chunks // _CHUNKS_PER_LEAF),
        n_existing_leaves,
    )
    text_indices = parent_indices(n_leaves)
    leaf_stops = (
        bounds[text_indices]
        + concat_ranges(1, n_leaves) * n_chunks[text_indices] // n_leaves[text_indices]
    )
    leaves = np.diff(prefix_sums[leaf_stops], axis=0, prepend=0)
    return np.split(leaves, np.cumsum(n_leaves))[:-1]


def _tree_columns(trees: list[CountTree]) -> Columns:
    return {
        "n_tokens": [tree.total(_TOKENS) for tree in trees],
        "tree": [tree.sums.tobytes() for tree in trees],
    }
