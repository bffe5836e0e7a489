"""A conditional random field with multiple edge types, using loopy belief propagation for inference.

Label 0 is the background class, against which the other labels are scored. Edges only penalize disagreement and
never reward agreement, so repetition alone cannot turn nodes with no supporting evidence into an entity.
Arrays indexed by label have the label as their first axis.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

NUM_ITERATIONS = 8


@dataclass(frozen=True)
class Graph:
    """A CRF input graph. ``features[:, node]`` holds feature IDs; ``edges[kind]`` holds source and target nodes."""

    features: np.ndarray
    edges: tuple[np.ndarray, ...]

    def restricted_to(self, mask: np.ndarray) -> Graph:
        new_ids = np.cumsum(mask) - 1
        return Graph(
            self.features[:, mask],
            tuple(new_ids[edges[:, mask[edges].all(axis=0)]] for edges in self.edges),
        )


@dataclass(frozen=True)
class ConditionalRandomField:
    """A CRF with log potentials ``unary[label, feature]`` and ``pairwise[kind, source_label, target_label]``."""

    unary: np.ndarray
    pairwise: np.ndarray

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
        steps: int = 120,
    ) -> ConditionalRandomField:
        """Maximize the likelihood of ``labels`` with Adam, clipping each unary weight to its bounds."""
        num_labels = len(lower_bounds)
        off_diagonal = 1 - np.eye(num_labels)
        model = cls(
            np.clip(upper_bounds - 4, lower_bounds, 0),
            np.stack([-2 * off_diagonal] * len(graph.edges)),
        )
        params = (model.unary, model.pairwise)
        bounds = ((lower_bounds, upper_bounds), (-12 * off_diagonal, 0))
        first_moments, second_moments = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )
        for step in range(1, steps + 1):
            gradients = model._gradients(graph, np.eye(num_labels)[:, labels])
            for param, gradient, m, v, (low, high) in zip(
                params, gradients, first_moments, second_moments, bounds
            ):
                m += 0.2 * (gradient - m)
                v += 0.05 * (gradient**2 - v)
                param += (
                    0.3 * m / (1 - 0.8**step) / (np.sqrt(v / (1 - 0.95**step)) + 0.1)
                )
                np.clip(param, low, high, out=param)
        return model

    def scores(self, graph: Graph) -> np.ndarray:
        """Return the unary score for each label and node, based only on the node's own features."""
        return sum(
            self.unary.take(feature_ids, axis=1) for feature_ids in graph.features
        )

    def decode(self, graph: Graph) -> np.ndarray:
        """Return the most likely labels using max-product message passing."""
        return self._propagate(graph, _max_product)[0].argmax(axis=0)

    def marginals(self, graph: Graph) -> np.ndarray:
        return _softmax(self._propagate(graph, _sum_product)[0])

    def _gradients(
        self, graph: Graph, one_hot_labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unary and pairwise log-likelihood gradients: observed minus expected counts."""
        beliefs, cavities = self._propagate(graph, _sum_product)
        errors = one_hot_labels - _softmax(beliefs)
        unary = sum(
            _sum_by_group(errors, feature_ids, self.unary.shape[1])
            for feature_ids in graph.features
        )
        pairwise = []
        for (sources, targets), edge_cavities, potentials in zip(
            graph.edges, cavities, np.exp(self.pairwise)
        ):
            src_probs, dst_probs = map(_softmax, edge_cavities)
            expected = potentials * (
                src_probs
                / (src_probs * (potentials @ dst_probs)).sum(axis=0)
                @ dst_probs.T
            )
            pairwise.append(
                one_hot_labels[:, sources] @ one_hot_labels[:, targets].T - expected
            )
        return unary, np.stack(pairwise)

    def _propagate(
        self, graph: Graph, message_fn: Callable
    ) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Return node log beliefs and each edge's cavity beliefs (endpoint beliefs excluding that edge's messages)."""
        beliefs = scores = self.scores(graph)
        cavities = [
            (scores.take(sources, axis=1), scores.take(targets, axis=1))
            for sources, targets in graph.edges
        ]
        for _ in range(NUM_ITERATIONS):
            messages = [
                (message_fn(weights.T, dst), message_fn(weights, src))
                for weights, (src, dst) in zip(self.pairwise, cavities)
            ]
            incoming = [
                list(zip(edge_messages, endpoints))
                for edge_messages, endpoints in zip(messages, graph.edges)
            ]
            beliefs = scores + sum(
                _sum_by_group(*pair, scores.shape[1])
                for pairs in incoming
                for pair in pairs
            )
            cavities = [
                tuple(beliefs.take(nodes, axis=1) - message for message, nodes in pairs)
                for pairs in incoming
            ]
        return beliefs, cavities


def _sum_product(potentials: np.ndarray, beliefs: np.ndarray) -> np.ndarray:
    return np.log(np.exp(potentials).T @ _softmax(beliefs))


def _max_product(potentials: np.ndarray, beliefs: np.ndarray) -> np.ndarray:
    return (potentials[:, :, None] + (beliefs - beliefs.max(axis=0))[:, None, :]).max(
        axis=0
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=0))
    return weights / weights.sum(axis=0)


def _sum_by_group(
    values: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.stack([np.bincount(group_ids, row, num_groups) for row in values])
