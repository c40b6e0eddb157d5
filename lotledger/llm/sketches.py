"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, FOCS 2017).

In each of the first ``size`` rounds, every shingle is hashed to one bin of the sketch, and a bin
keeps the minimum value from the earliest round that hit it. Each later round assigns all shingles
to one fixed bin, which guarantees that every bin is filled. Two sketches match in a bin with
probability equal to the Jaccard similarity, and the number of matching bins obeys Chernoff bounds
as if they were independent. A set's sketch is complete once all its bins are filled, after
O(size log size + shingles) hashes.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotledger.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    mix64,
    parent_indices,
    concat_ranges,
)
from lotledger.llm.words import pad_sequences, hash_ngrams, split_words

_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 40


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, and the set sizes.

    Only ASCII letters are lower-cased. A text with fewer than ``width`` words yields one shingle,
    and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = words.counts()
    hashes, text_starts = pad_sequences(words.hashes(), word_counts, width - 1)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = hash_ngrams(hashes, width)[concat_ranges(text_starts, shingle_counts)]
    text_indices = parent_indices(shingle_counts)
    for start, stop in pairwise(lengths_to_offsets(shingle_counts).tolist()):
        shingles[start:stop].sort()
    is_distinct = run_start_mask(shingles) | run_start_mask(text_indices)
    return shingles[is_distinct], np.bincount(
        text_indices[is_distinct], minlength=len(texts)
    )


def compute_minhash_sketches(
    shingles: np.ndarray, set_sizes: np.ndarray, size: int
) -> np.ndarray:
    """Return one sketch of ``size`` bins per set. The bins of an empty set stay empty."""
    sketches = np.full((len(set_sizes), size), _EMPTY_BIN)
    pending_sets = np.flatnonzero(set_sizes)
    sketch_offsets = parent_indices(set_sizes) * size
    for round_index, seed in enumerate(mix64(np.arange(1, 2 * size + 1))):
        if not len(pending_sets):
            break
        hashes = mix64(shingles ^ seed).view(np.int64)
        values = (round_index << _VALUE_BITS) | (hashes & ((1 << _VALUE_BITS) - 1))
        bins = (
            (hashes >> _VALUE_BITS) % size if round_index < size else round_index - size
        )
        np.minimum.at(
            sketches.reshape(-1), sketch_offsets + bins, values.view(np.uint64)
        )
        has_empty_bins = sketches[pending_sets].max(axis=1) == _EMPTY_BIN
        if not has_empty_bins.all():
            is_pending = np.repeat(has_empty_bins, set_sizes[pending_sets])
            shingles = shingles[is_pending]
            sketch_offsets = sketch_offsets[is_pending]
            pending_sets = pending_sets[has_empty_bins]
    return sketches


def choose_band_width(size: int, threshold: float, miss_rate: float) -> int:
    """Return the largest LSH band width with a false negative rate within ``miss_rate``.

    The rate is the probability that a pair with similarity ``threshold`` shares no band.
    """
    for width in range(size, 0, -1):
        if (1 - threshold**width) ** (size // width) <= miss_rate:
            return width
    raise ValueError(f"{size} bins are too few to find pairs of similarity {threshold}")


def band_keys(sketches: np.ndarray, width: int) -> np.ndarray:
    """Return a row of LSH bucket keys per sketch, hashing each band's index and bins."""
    n_bands = sketches.shape[1] // width
    keys = mix64(np.arange(n_bands))
    for offset in range(width):
        keys = mix64(keys + sketches[:, offset : n_bands * width : width])
    return keys.view(np.int64)
