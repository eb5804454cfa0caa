"""A skip-chain conditional random field (Sutton and McCallum, 2004) with loopy belief propagation for inference."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricelake.llm.arrays import lengths_to_offsets

# A fixed number of sweeps keeps a document's labels independent of the other documents in its batch.
N_SWEEPS = 4
LEARNING_RATE = 0.3
REG_PARAM = 0.1
# Rarer features would let the model overfit to names in the training set instead of using the edge potentials.
MIN_OCCURRENCES = 8


@dataclass(frozen=True)
class Graph:
    """A CRF input graph, with one row of feature hashes per template and two rows of node indices per edge type.

    Nodes flagged by ``is_echo`` receive messages from any neighbour but send them only to other flagged nodes,
    so frequent uses of the word "will" cannot override the name label in "Dr. Will".
    """

    features: np.ndarray
    chain: np.ndarray
    skips: np.ndarray
    other_edges: tuple[np.ndarray, ...] = ()
    is_echo: np.ndarray | bool = False

    @property
    def edges(self) -> tuple[np.ndarray, ...]:
        return self.chain, self.skips, *self.other_edges

    @classmethod
    def joined(cls, graphs: Sequence["Graph"]) -> "Graph":
        """Return the disjoint union of the graphs, with nodes renumbered consecutively."""
        sizes = [graph.features.shape[1] for graph in graphs]
        shifted_edges = (
            [edges + offset for edges in graph.edges]
            for graph, offset in zip(graphs, lengths_to_offsets(sizes))
        )
        chain, skips, *other_edges = map(np.hstack, zip(*shifted_edges))
        is_echo = np.hstack(
            [np.broadcast_to(graph.is_echo, size) for graph, size in zip(graphs, sizes)]
        )
        return cls(
            np.hstack([graph.features for graph in graphs]),
            chain,
            skips,
            tuple(other_edges),
            is_echo,
        )


@dataclass(frozen=True)
class SkipChainField:
    """A skip-chain CRF with one weight per label and known feature, and one pairwise potential matrix per edge type."""

    known_features: np.ndarray
    weights: np.ndarray
    potentials: np.ndarray

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probability of each label (rows) at each node (columns)."""
        return self._propagate(graph, self._columns(graph))[0]

    @classmethod
    def fit(
        cls, graph: Graph, labels: np.ndarray, n_labels: int, steps: int = 80
    ) -> "SkipChainField":
        """Maximise the L2-regularised log-likelihood with AdaGrad. The gradient is observed minus expected counts."""
        hashes, counts = np.unique(graph.features, return_counts=True)
        known_features = hashes[counts >= MIN_OCCURRENCES]
        weights = np.zeros((n_labels, len(known_features) + 1), "f4")
        potentials = np.zeros((len(graph.edges), n_labels, n_labels), "f4")
        model = cls(known_features, weights, potentials)
        one_hot = np.eye(n_labels, dtype="f4")[:, labels]
        feature_indices = model._columns(graph)
        accumulators = [np.ones_like(weights), np.ones_like(potentials)]
        observed_pairs = np.array(
            [one_hot[:, left] @ one_hot[:, right].T for left, right in graph.edges]
        )
        for _ in range(steps):
            beliefs, expected_pairs = model._propagate(graph, feature_indices)
            weight_grads = np.zeros(weights.shape)
            for label_grad, residuals in zip(
                weight_grads, (one_hot - beliefs).astype(weight_grads.dtype)
            ):
                for indices in feature_indices:
                    np.add.at(label_grad, indices, residuals)
            weight_grads[:, -1] = 0
            for params, grad, acc in zip(
                (weights, potentials),
                (weight_grads, observed_pairs - expected_pairs),
                accumulators,
            ):
                grad = grad - REG_PARAM * params
                acc += np.square(grad)
                params += LEARNING_RATE * grad / np.sqrt(acc)
        return model

    def _columns(self, graph: Graph) -> np.ndarray:
        """Return each feature's column index in ``weights``. Unknown features map to the last, all-zero column."""
        indices = pc.index_in(graph.features.ravel(), pa.array(self.known_features))
        return (
            indices.fill_null(len(self.known_features))
            .to_numpy()
            .reshape(graph.features.shape)
        )

    def _propagate(
        self, graph: Graph, feature_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run belief propagation and return the node marginals and expected label-pair counts per edge type."""
        beliefs = sum(self.weights.take(indices, axis=1) for indices in feature_indices)
        factors = np.exp(self.potentials)
        edge_messages = [
            np.zeros((2, len(beliefs), edges.shape[1]), "f4") for edges in graph.edges
        ]
        is_echo = np.broadcast_to(graph.is_echo, beliefs.shape[1])
        send_masks = [~is_echo[edges] | is_echo[edges[::-1]] for edges in graph.edges]
        for _ in range(N_SWEEPS):
            for edges, factor, messages, can_send in zip(
                graph.edges, factors, edge_messages, send_masks
            ):
                for sender, receiver, directed_factor in (
                    (1, 0, factor),
                    (0, 1, factor.T),
                ):
                    new_messages = np.log(
                        directed_factor
                        @ _softmax(
                            beliefs.take(edges[sender], axis=1) - messages[sender]
                        )
                    )
                    new_messages *= can_send[sender]
                    for label_beliefs, delta in zip(
                        beliefs, new_messages - messages[receiver]
                    ):
                        np.add.at(label_beliefs, edges[receiver], delta)
                    messages[receiver] = new_messages

        def compute_expected_pairs(
            edges: np.ndarray, factor: np.ndarray, messages: np.ndarray
        ) -> np.ndarray:
            left, right = (
                _softmax(beliefs.take(nodes, axis=1) - incoming)
                for nodes, incoming in zip(edges, messages)
            )
            return factor * ((left / (left * (factor @ right)).sum(axis=0)) @ right.T)

        return _softmax(beliefs), np.array(
            list(map(compute_expected_pairs, graph.edges, factors, edge_messages))
        )


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
