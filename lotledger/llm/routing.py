"""Learned partitions of a vector space (Dong, Indyk, Razenshteyn and Wagner, ICLR 2020).

The k-NN graph of a sample is split into balanced partitions with few edges between them. A small
neural network is then trained to predict which partitions contain a vector's neighbours, which
generalises the partitioning from the sample to the whole space.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lotledger.llm.arrays import lengths_to_offsets
from lotledger.llm.training import optimize_with_adam

_GRAPH_DEGREE = 30
_DISTANCES_PER_BLOCK = 1 << 21
_DIFFUSION_STEPS, _REFINEMENTS = 40, 5
_HIDDEN_UNITS = 256
_BATCH_VECTORS = 256
_EPOCHS = 20
_MIN_STEPS = 200
_RATE = 0.002


def build_knn_graph(vectors: np.ndarray, degree: int = _GRAPH_DEGREE) -> np.ndarray:
    """Return, for each vector, the row indices of itself and up to ``degree`` nearest neighbours."""
    k = min(degree + 1, len(vectors))
    half_squared_norms = (vectors**2).sum(axis=1) / 2
    blocks = np.array_split(vectors, len(vectors) ** 2 // _DISTANCES_PER_BLOCK + 1)
    return np.concatenate(
        [
            np.argpartition(half_squared_norms - block @ vectors.T, k - 1)[:, :k].copy()
            for block in blocks
        ]
    )


def partition_graph(graph: np.ndarray, halvings: int) -> np.ndarray:
    """Assign nodes to ``2 ** halvings`` partitions whose sizes differ by at most one.

    Uses spectral bisection: each partition is split at the median of the signal that diffuses most
    slowly over its edges. Refinement then swaps nodes to the side with most of their neighbours.
    """
    rng = np.random.default_rng(0)
    n_nodes = len(graph)
    nodes = np.repeat(np.arange(n_nodes), graph.shape[1])
    src, dst = np.concatenate([nodes, graph.ravel()]), np.concatenate(
        [graph.ravel(), nodes]
    )
    partition_ids = np.zeros(n_nodes, np.int64)

    def diffuse(signal: np.ndarray) -> np.ndarray:
        return signal / 4 + np.bincount(src, signal[dst], n_nodes) / degrees

    def is_in_upper_half(signal: np.ndarray) -> np.ndarray:
        ranks = (
            np.argsort(np.lexsort([signal, partition_ids]))
            - lengths_to_offsets(sizes)[partition_ids]
        )
        return 2 * ranks >= sizes[partition_ids]

    for _ in range(halvings):
        same_partition = partition_ids[src] == partition_ids[dst]
        src, dst = src[same_partition], dst[same_partition]
        degrees, sizes = np.bincount(src, minlength=n_nodes).clip(1), np.bincount(
            partition_ids
        )
        signal = rng.standard_normal(n_nodes)
        for _ in range(_DIFFUSION_STEPS):
            signal = diffuse(signal)
            signal -= (
                np.bincount(partition_ids, signal)[partition_ids] / sizes[partition_ids]
            )
        for _ in range(_REFINEMENTS):
            signal = diffuse(is_in_upper_half(signal) - 0.5)
        partition_ids = 2 * partition_ids + is_in_upper_half(signal)
    return partition_ids


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer that predicts the partitions of a vector's neighbours."""

    centre: np.ndarray
    spread: float
    hidden: np.ndarray
    hidden_biases: np.ndarray
    output: np.ndarray
    output_biases: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, halvings: int) -> Router:
        """Partition a non-empty sample and train a router on the result."""
        rng = np.random.default_rng(0)
        n_partitions = 1 << halvings

        def init_layer(n_inputs: int, n_outputs: int) -> list[np.ndarray]:
            weights = (
                rng.standard_normal((n_inputs, n_outputs), np.float32) / n_inputs**0.5
            )
            return [weights, np.zeros(n_outputs, np.float32)]

        weights = init_layer(sample.shape[1], _HIDDEN_UNITS) + init_layer(
            _HIDDEN_UNITS, n_partitions
        )
        centre = np.median(sample, axis=0)
        spread = np.median(np.abs(sample - centre).mean(axis=1)) or 1.0
        router = cls(centre, spread, *weights)
        inputs = router._standardised(sample)
        graph = build_knn_graph(inputs)
        neighbour_partitions = partition_graph(graph, halvings)[graph]

        def compute_gradients() -> list[np.ndarray]:
            batch = rng.integers(len(inputs), size=_BATCH_VECTORS)
            activations, logits = router._forward(inputs[batch])
            logit_grads = np.exp((logits - logits.max(axis=1, keepdims=True)).clip(-30))
            logit_grads /= logit_grads.sum(axis=1, keepdims=True)
            targets = np.arange(len(batch))[:, None], neighbour_partitions[batch]
            np.subtract.at(logit_grads, targets, np.float32(1 / graph.shape[1]))
            hidden_grads = logit_grads @ router.output.T * (activations > 0)
            return [
                inputs[batch].T @ hidden_grads,
                hidden_grads.sum(0),
                activations.T @ logit_grads,
                logit_grads.sum(0),
            ]

        optimize_with_adam(
            weights,
            compute_gradients,
            max(_EPOCHS * len(inputs) // _BATCH_VECTORS, _MIN_STEPS),
            _RATE,
        )
        return router

    def partitions(self) -> int:
        return len(self.output_biases)

    def route(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """Return the top ``probes`` partitions for each vector, most probable first."""
        _, logits = self._forward(self._standardised(vectors))
        if probes == 1:
            return logits.argmax(axis=1, keepdims=True)
        return np.argsort(-logits, axis=1, kind="stable")[:, :probes]

    def _standardised(self, vectors: np.ndarray) -> np.ndarray:
        """Centre and scale vectors, clipping extreme outliers so that products cannot overflow."""
        return (
            ((vectors - self.centre) / self.spread).clip(-1e3, 1e3).astype(np.float32)
        )

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(inputs @ self.hidden + self.hidden_biases, 0)
        return activations, activations @ self.output + self.output_biases
