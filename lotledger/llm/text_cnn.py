"""A convolutional text classifier in numpy (Kim, EMNLP 2014), with hashed word embeddings.

A word's embedding is the sum of three rows of one table: two indexed by hashes of the word, which
limits the impact of a collision, and one by its stem, which its inflections share. Filters of
several widths are convolved over the embeddings, followed by global max pooling and a logistic
output layer, so a short passage can affect the score even in a very long text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotledger.llm.arrays import mix64
from lotledger.llm.training import optimize_with_adam
from lotledger.llm.words import NOT_PUNCTUATION, pad_sequences, split_words

ROWS_PER_WORD = 3

_TABLE_ROWS, _DIMENSIONS = 1 << 19, 8
_WIDTHS, _FILTERS_PER_WIDTH = (1, 2, 3), 8
_SPAN = max(_WIDTHS)
_STEM_BYTES = 5
_WORDS_PER_BLOCK = 1 << 15

_BATCH_TEXTS = 32
_DENSE_RATE = 0.02
_TABLE_RATE = 0.05
_WEIGHT_DECAY = 1e-4
# Smoothing pseudo-count: each word starts with this many texts at the sample's positive rate.
_PRIOR_TEXTS = 10


def get_embedding_indices(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all words' embedding indices and each text's word count. Index 0 is for padding."""
    words = split_words(pc.utf8_lower(texts), NOT_PUNCTUATION)
    word_hashes = words.hashes()
    hashes = np.stack(
        [word_hashes, word_hashes >> np.uint64(32), mix64(words.hashes(_STEM_BYTES))],
        axis=1,
    )
    return (1 + hashes % np.uint64(_TABLE_ROWS - 1)).astype(np.int32), words.counts()


@dataclass(frozen=True)
class TextCnn:
    """Model weights, 17 MB in total. Narrower filters are right-padded with zeros to the widest."""

    table: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        sample_weights: np.ndarray,
        steps: int,
    ) -> TextCnn:
        """Train on each text's :func:`get_embedding_indices`, 0/1 label and sample weight."""
        rng = np.random.default_rng(0)
        model = cls._initial(texts, labels, rng)

        def compute_gradients() -> list[np.ndarray]:
            batch = rng.integers(len(texts), size=_BATCH_TEXTS)
            return model._learn(
                [texts[i] for i in batch], labels[batch], sample_weights[batch]
            )

        dense_params = [
            model.filters,
            model.filter_biases,
            model.output,
            model.output_bias,
        ]
        optimize_with_adam(
            dense_params, compute_gradients, steps if len(texts) else 0, _DENSE_RATE
        )
        return model

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        indices, text_starts = pad_sequences(*get_embedding_indices(texts), _SPAN)
        pooled = np.zeros((len(self.filters), len(texts)), np.float32)
        for start in range(0, len(indices) - _SPAN + 1, _WORDS_PER_BLOCK):
            _, feature_maps = self._convolve(
                indices[start : start + _WORDS_PER_BLOCK + _SPAN - 1]
            )
            last_position = start + feature_maps.shape[1] - 1
            next_text, stop_text = np.searchsorted(
                text_starts, [start, last_position], "right"
            )
            block_texts = slice(next_text - 1, stop_text)
            block_pooled = np.maximum.reduceat(
                feature_maps, np.maximum(text_starts[block_texts] - start, 0), axis=1
            )
            np.maximum(pooled[:, block_texts], block_pooled, out=pooled[:, block_texts])
        return self._probabilities(pooled)

    @classmethod
    def _initial(
        cls, texts: Sequence[np.ndarray], labels: np.ndarray, rng: np.random.Generator
    ) -> TextCnn:
        """Initialise weights, setting embedding dimension 0 to a word's association with label 1.

        Max pooling propagates gradients to one position per text, and with random initialisation
        that is rarely the right one (Li et al., EMNLP 2017).
        """
        text_counts = np.zeros(_TABLE_ROWS)
        positive_counts = np.zeros(_TABLE_ROWS)
        for indices, label in zip(texts, labels):
            text_counts[indices] += 1
            positive_counts[indices] += label
        positive_rate = (labels.sum() + 1) / (len(labels) + _PRIOR_TEXTS)
        association = (
            (positive_counts - text_counts * positive_rate)
            / (text_counts + _PRIOR_TEXTS)
            / (1 - positive_rate)
        )
        table = rng.standard_normal((_TABLE_ROWS, _DIMENSIONS), np.float32) / 100
        table[:, 0], table[0] = np.maximum(association, 0), 0

        n_filters = len(_WIDTHS) * _FILTERS_PER_WIDTH
        filters = rng.standard_normal((n_filters, _SPAN * _DIMENSIONS), np.float32) / 10
        filters[:, ::_DIMENSIONS] += 0.5
        output = np.full(n_filters, 0.1, np.float32)
        prior_logit = np.array(
            [np.log(positive_rate / (1 - positive_rate))], np.float32
        )
        return cls(
            table,
            filters * _build_filter_masks(),
            np.zeros(n_filters, np.float32),
            output,
            prior_logit,
        )

    def _convolve(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated embeddings of each window, and one feature map per filter."""
        embeddings = sum(self.table.take(column, axis=0) for column in indices.T)
        n_windows = len(indices) - _SPAN + 1
        windows = np.concatenate(
            [embeddings[offset : offset + n_windows] for offset in range(_SPAN)], axis=1
        )
        return windows, self.filters @ windows.T + self.filter_biases[:, None]

    def _probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = (self.output @ pooled + self.output_bias).astype(np.float64)
        return np.exp(-np.logaddexp(0, -logits))

    def _learn(
        self, texts: list[np.ndarray], labels: np.ndarray, sample_weights: np.ndarray
    ) -> list[np.ndarray]:
        """Apply a batch's sparse embedding update in place and return the dense gradients."""
        indices, text_starts = pad_sequences(
            np.concatenate(texts), np.array(list(map(len, texts))), _SPAN
        )
        windows, feature_maps = self._convolve(indices)
        maps_per_text = np.split(feature_maps, text_starts[1:], axis=1)
        max_positions = text_starts + np.stack(
            [maps.argmax(axis=1) for maps in maps_per_text], axis=1
        )
        pooled = np.maximum(np.take_along_axis(feature_maps, max_positions, axis=1), 0)

        logit_grads = (
            (self._probabilities(pooled) - labels)
            * sample_weights
            / sample_weights.sum()
        )
        conv_grads = np.outer(self.output, logit_grads) * (pooled > 0)
        embedding_grads = (conv_grads[..., None] * self.filters[:, None]).reshape(
            -1, 1, _DIMENSIONS
        )
        update_indices = indices[max_positions[..., None] + np.arange(_SPAN)].reshape(
            -1, ROWS_PER_WORD
        )
        np.subtract.at(
            self.table,
            update_indices,
            (_TABLE_RATE * embedding_grads).astype(np.float32),
        )
        self.table[0] = 0
        filter_grads = (
            np.einsum("ft,ftw->fw", conv_grads, windows[max_positions])
            * _build_filter_masks()
        )
        return [
            filter_grads + _WEIGHT_DECAY * self.filters,
            conv_grads.sum(axis=1),
            pooled @ logit_grads + _WEIGHT_DECAY * self.output,
            logit_grads.sum(keepdims=True),
        ]


def _build_filter_masks() -> np.ndarray:
    """Return a mask per filter selecting the weights that fall within its width."""
    widths = np.repeat(_WIDTHS, _FILTERS_PER_WIDTH)
    return np.arange(_SPAN * _DIMENSIONS) < widths[:, None] * _DIMENSIONS
