"""A distributed suffix tree, built as independent subtrees.

As in ERA (Mansour, Allam, Skiadopoulos and Kalnis, VLDB 2011), suffixes are partitioned by
prefixes that are extended until each partition fits in memory, and small subtrees share a task.
A subtree is stored as its sorted leaves and their longest common prefix (LCP) array.

Each suffix is truncated to the minimum repeat length. Its path is encoded as a sequence of symbols,
each the 64-bit hash of a short word n-gram. Two different paths therefore compare equal only if
every n-gram in which they differ has a hash collision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import (
    to_binary_array,
    run_start_mask,
    flatten_bytes,
    mix64,
    parent_indices,
    concat_ranges,
)
from lotledger.llm.frames import (
    Columns,
    split_batches,
    range_partition_and_sort,
    map_groups,
    map_partitions,
    map_texts,
)
from lotledger.llm.words import hash_ngrams, split_words

# Words ``start`` to ``stop`` of a document. ``likeness`` is a hash that similar passages tend to share.
PASSAGE_SCHEMA = "likeness long, doc_id long, start int, stop int, text string"

_RUN_SCHEMA = "doc_id long, start int, suffixes int"
_PATH_SYMBOLS = 4
# Maximum number of hot prefixes to collect and broadcast, regardless of corpus size.
_MAX_HOT_PREFIXES = 1 << 21
# Expected number of occurrences in the sample for a prefix right at the hot threshold.
_HOT_PREFIX_SAMPLE_HITS = 32


class Suffixes(NamedTuple):
    """A batch of suffixes: their paths (one row of symbols each) and start positions."""

    paths: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray

    def take(self, selection: np.ndarray) -> Suffixes:
        return Suffixes(*(column[selection] for column in self))


class Subtree(NamedTuple):
    """Sorted leaves, and the length of each leaf's common prefix with the previous leaf."""

    leaves: Suffixes
    branch_depths: np.ndarray

    @classmethod
    def build(cls, suffixes: Suffixes) -> Subtree:
        n_suffixes, depth = suffixes.paths.shape
        sort_keys = np.ascontiguousarray(suffixes.paths).view(f"S{8 * depth}").ravel()
        leaves = suffixes.take(np.argsort(sort_keys))
        branch_depths = np.zeros(n_suffixes, np.int8)
        prefix_matches = True
        for symbols in leaves.paths.T:
            prefix_matches = prefix_matches & (symbols[1:] == symbols[:-1])
            branch_depths[1:] += prefix_matches
        return cls(leaves, branch_depths)

    def repeated_leaves(self) -> np.ndarray:
        """Return a mask of leaves whose full path also occurs at an earlier (doc_id, start)."""
        paths, doc_ids, starts = self.leaves
        is_node_start = self.branch_depths < paths.shape[1]
        node_offsets = np.flatnonzero(is_node_start)
        node_ids = np.cumsum(is_node_start) - 1
        in_later_doc = doc_ids > np.minimum.reduceat(doc_ids, node_offsets)[node_ids]
        candidate_starts = np.where(in_later_doc, np.iinfo(starts.dtype).max, starts)
        return in_later_doc | (
            starts > np.minimum.reduceat(candidate_starts, node_offsets)[node_ids]
        )


def find_repeated_suffixes(
    passages: DataFrame, depth: int, group_size: int
) -> DataFrame:
    """Find suffixes whose first ``depth`` words also occur at an earlier position.

    Returns runs of consecutive suffixes as (doc_id, start, suffixes). ``passages`` is scanned
    several times. Each task holds about ``group_size`` suffixes; neither ``group_size`` nor the
    ``likeness`` column affects the result.
    """
    sc = passages.sparkSession.sparkContext
    n_suffixes = (
        passages.select(F.sum(passages.stop - passages.start - depth + 1)).first()[0]
        or 0
    )
    groups = max(ceil(n_suffixes / group_size), sc.defaultParallelism)
    hot_prefixes = sc.broadcast(
        find_hot_prefixes(passages, depth, max(group_size // 8, 1))
    )
    route = partial(
        _route_suffixes,
        depth=depth,
        crowded=hot_prefixes,
        groups=groups,
        group_size=group_size,
    )
    clustered = range_partition_and_sort(
        passages, groups, "likeness", "doc_id", "start"
    )
    routed = map_partitions(clustered, route, f"group int, path binary, {_RUN_SCHEMA}")
    return map_groups(
        routed,
        "group",
        groups,
        partial(_search_subtrees, size=2 * group_size),
        _RUN_SCHEMA,
    )


def find_hot_prefixes(passages: DataFrame, depth: int, limit: int) -> np.ndarray:
    """Return the sorted hashes of prefixes with over ``limit`` suffixes, estimated by sampling."""
    sample_interval = max(limit // _HOT_PREFIX_SAMPLE_HITS, 1)

    def sample_prefixes(batch: pa.RecordBatch) -> Columns:
        paths, doc_ids, starts = extract_suffixes(batch, depth)
        paths = paths[
            _hash_positions(doc_ids, starts) % np.uint64(sample_interval) == 0
        ]
        return {"prefix": _hash_prefixes(paths)[:, :-1].ravel().view(np.int64)}

    prefix_counts = (
        map_texts(passages, sample_prefixes, "prefix long").groupBy("prefix").count()
    )
    hot_prefixes = (
        prefix_counts.filter(F.col("count") * sample_interval > limit)
        .select("prefix")
        .limit(_MAX_HOT_PREFIXES)
    )
    return np.sort(hot_prefixes.toArrow()["prefix"].to_numpy().view(np.uint64))


def get_partition_prefixes(paths: np.ndarray, crowded: np.ndarray) -> np.ndarray:
    """Return the hash of each path's shortest prefix that is not a hot prefix in ``crowded``."""
    prefix_hashes = _hash_prefixes(paths)
    partition_keys = prefix_hashes[:, 0]
    for longer_prefixes in prefix_hashes.T[1:]:
        is_hot = np.searchsorted(crowded, partition_keys, "right") > np.searchsorted(
            crowded, partition_keys
        )
        partition_keys = np.where(is_hot, longer_prefixes, partition_keys)
    return partition_keys


def extract_suffixes(passages: pa.RecordBatch, depth: int) -> Suffixes:
    """Return every suffix with at least ``depth`` words within its passage."""
    words = split_words(passages["text"])
    suffix_counts = np.maximum(words.counts() - depth + 1, 0)
    ngram_size = ceil(depth / _PATH_SYMBOLS)
    # The last n-gram ends exactly at ``depth``, even if it then overlaps the previous one.
    offsets = np.minimum(np.arange(0, depth, ngram_size), depth - ngram_size)
    paths = hash_ngrams(words.hashes(), ngram_size)[
        concat_ranges(words.bounds[:-1], suffix_counts)[:, None] + offsets
    ]
    starts = concat_ranges(passages["start"].to_numpy(), suffix_counts).astype(np.int32)
    return Suffixes(
        paths, passages["doc_id"].to_numpy()[parent_indices(suffix_counts)], starts
    )


def _route_suffixes(
    batches: Iterator[pa.RecordBatch],
    depth: int,
    crowded: Broadcast,
    groups: int,
    group_size: int,
) -> Iterator[Columns]:
    """Assign each suffix to a group based on its prefix.

    Prefix partitioning cannot split up copies of one passage, so each task first deduplicates its
    own, similar passages with a local tree. Suffixes repeated locally need no further comparison,
    so they are spread across groups with a null path.
    """
    for suffixes in _rebatch_suffixes(
        (extract_suffixes(batch, depth) for batch in split_batches(batches)), group_size
    ):
        tree = Subtree.build(suffixes)
        is_repeated = tree.repeated_leaves()
        local_repeats = _to_runs(tree.leaves.take(is_repeated))
        salted_groups = _hash_positions(
            local_repeats["doc_id"], local_repeats["start"]
        ) % np.uint64(groups)
        yield {
            "group": salted_groups,
            "path": pa.nulls(len(salted_groups)),
            **local_repeats,
        }

        paths, doc_ids, starts = tree.leaves.take(~is_repeated)
        yield {
            "group": get_partition_prefixes(paths, crowded.value) % np.uint64(groups),
            "path": to_binary_array(
                paths.ravel(), np.arange(len(paths) + 1) * paths[0].nbytes
            ),
            "doc_id": doc_ids,
            "start": starts,
            "suffixes": np.ones_like(starts),
        }


def _search_subtrees(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[Columns]:
    """Build a group's subtrees and yield the repeated suffixes.

    Repeats are flushed early whenever the buffer grows by more than ``size`` suffixes.
    """
    buffer: list[Suffixes] = []

    def flush_repeats() -> Columns:
        tree = Subtree.build(_concat_suffixes(buffer))
        is_repeated = tree.repeated_leaves()
        buffer[:] = [tree.leaves.take(~is_repeated)]
        _, doc_ids, starts = tree.leaves.take(is_repeated)
        return {"doc_id": doc_ids, "start": starts, "suffixes": np.ones_like(starts)}

    for batch in batches:
        yield batch.filter(batch["path"].is_null())
        if len(batch := batch.drop_null()):
            paths = np.frombuffer(flatten_bytes(batch["path"])[0], np.uint64).reshape(
                len(batch), -1
            )
            buffer.append(
                Suffixes(paths, batch["doc_id"].to_numpy(), batch["start"].to_numpy())
            )
            if sum(len(part.starts) for part in buffer[1:]) > size:
                yield flush_repeats()
    if buffer:
        yield flush_repeats()


def _rebatch_suffixes(parts: Iterable[Suffixes], size: int) -> Iterator[Suffixes]:
    """Combine ``parts`` into batches of about ``size`` suffixes."""
    buffer, n_buffered = [], 0
    for part in parts:
        if n_buffered and n_buffered + len(part.starts) > size:
            yield _concat_suffixes(buffer)
            buffer, n_buffered = [], 0
        buffer.append(part)
        n_buffered += len(part.starts)
    if n_buffered:
        yield _concat_suffixes(buffer)


def _concat_suffixes(parts: list[Suffixes]) -> Suffixes:
    return Suffixes(*map(np.concatenate, zip(*parts)))


def _hash_prefixes(paths: np.ndarray) -> np.ndarray:
    """Hash every prefix of each path, from shortest to longest."""
    prefix_hashes = paths.copy()
    for level in range(1, paths.shape[1]):
        prefix_hashes[:, level] += mix64(prefix_hashes[:, level - 1])
    return prefix_hashes


def _to_runs(suffixes: Suffixes) -> Columns:
    order = np.lexsort([suffixes.starts, suffixes.doc_ids])
    doc_ids = suffixes.doc_ids[order]
    starts = suffixes.starts[order]
    run_starts = np.flatnonzero(
        run_start_mask(doc_ids) | run_start_mask(starts - np.arange(len(starts)))
    )
    run_lengths = np.diff(run_starts, append=len(starts))
    return {
        "doc_id": doc_ids[run_starts],
        "start": starts[run_starts],
        "suffixes": run_lengths,
    }


def _hash_positions(doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return mix64(mix64(doc_ids) + starts.astype(np.uint64))
