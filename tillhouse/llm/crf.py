"""A binary linear-chain conditional random field (CRF), vectorized across chains.

``features`` has one row per node across all chains, and ``offsets`` holds the chain boundaries. Chains
must be non-empty. The forward and backward passes are parallel prefix products, so a chain of a
million nodes takes twenty vectorized steps instead of a million sequential ones.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.optimize import minimize

# Beyond these log-odds, probabilities are saturated in floating point and products would overflow.
_MAX_EMISSION_SCORE = 200.0


@dataclass(frozen=True)
class ChainCrf:
    """CRF model. ``weights`` has one column each for the features of the current, previous and next node.

    ``transitions[a, b]`` is the score of a transition from label ``a`` to label ``b``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        penalty: float,
    ) -> ChainCrf:
        """Fit the model by maximizing conditional log-likelihood with L2 regularization of strength ``penalty``."""
        n_before, n_after = _get_chain_positions(offsets)
        successors = np.flatnonzero(n_before)
        observed_counts = np.bincount(
            2 * labels[successors - 1] + labels[successors], minlength=4
        ).reshape(2, 2)

        def build_model(params: np.ndarray) -> ChainCrf:
            return cls(params[4:].reshape(-1, 3), params[:4].reshape(2, 2))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            crf = build_model(params)
            emissions = crf._evidence([features], n_before, n_after)
            lattice = _Lattice(emissions, crf.transitions, n_before, n_after)
            loss = (
                lattice.log_partition()
                - emissions @ labels
                - (observed_counts * crf.transitions).sum()
            )
            error = lattice.marginals() - labels
            score_grads = np.column_stack(
                [
                    error,
                    np.roll(error, -1) * (n_after > 0),
                    np.roll(error, 1) * (n_before > 0),
                ]
            )
            gradient = np.append(
                lattice.expected_transitions() - observed_counts,
                features.T @ score_grads,
            )
            return loss + penalty * (params @ params) / 2, gradient + penalty * params

        return build_model(minimize(objective, np.zeros(4 + 3 * features.shape[1])))

    def marginals(
        self, features: Iterable[np.ndarray], offsets: np.ndarray
    ) -> np.ndarray:
        """Return each node's marginal probability of label 1 given its chain. Feature batches may be any size."""
        n_before, n_after = _get_chain_positions(offsets)
        return _Lattice(
            self._evidence(features, n_before, n_after),
            self.transitions,
            n_before,
            n_after,
        ).marginals()

    def _evidence(
        self, features: Iterable[np.ndarray], n_before: np.ndarray, n_after: np.ndarray
    ) -> np.ndarray:
        """Compute each node's emission score for label 1. The score for label 0 is fixed at zero."""
        for_current, for_next, for_previous = np.vstack(
            [batch @ self.weights for batch in features]
        ).T
        emissions = (
            for_current
            + np.roll(for_next, 1) * (n_before > 0)
            + np.roll(for_previous, -1) * (n_after > 0)
        )
        return emissions.clip(-_MAX_EMISSION_SCORE, _MAX_EMISSION_SCORE)


class _Lattice:
    """Forward and backward messages indexed by label and node. Both include the node's own emission potential."""

    def __init__(
        self,
        emissions: np.ndarray,
        transitions: np.ndarray,
        n_before: np.ndarray,
        n_after: np.ndarray,
    ) -> None:
        self.local = np.stack([np.ones_like(emissions), np.exp(emissions)])
        self.moves = np.exp(transitions)
        self.later = np.flatnonzero(n_before)
        self.forward = _compute_messages(self.local, self.moves, n_before)
        self.backward = _compute_messages(
            self.local[:, ::-1], self.moves.T, n_after[::-1]
        )[:, ::-1]

    def marginals(self) -> np.ndarray:
        joint = self.forward * self.backward / self.local
        return joint[1] / joint.sum(axis=0)

    def log_partition(self) -> float:
        incoming_messages = np.ones_like(self.local)
        incoming_messages[:, self.later] = (
            self.moves.T @ self.forward[:, self.later - 1]
        )
        return np.log((incoming_messages * self.local).sum(axis=0)).sum()

    def expected_transitions(self) -> np.ndarray:
        left = self.forward[:, self.later - 1]
        right = self.backward[:, self.later]
        return self.moves * (
            (left / (self.moves.T @ left * right).sum(axis=0)) @ right.T
        )


def _get_chain_positions(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of nodes before and after each node in its chain."""
    lengths = np.diff(offsets)
    index = np.arange(offsets[-1])
    return (
        index - np.repeat(offsets[:-1], lengths),
        np.repeat(offsets[1:], lengths) - 1 - index,
    )


def _compute_messages(
    node_potentials: np.ndarray, edge_potentials: np.ndarray, n_before: np.ndarray
) -> np.ndarray:
    """Compute each node's label distribution given the nodes up to it, using a prefix scan of 2 x 2 matrix products."""
    products = np.where(n_before > 0, edge_potentials[:, :, None], 1.0) * (
        node_potentials / node_potentials.sum(axis=0)
    )
    stride, active_nodes = 1, np.flatnonzero(n_before)
    while len(active_nodes):
        left = products.take(active_nodes - stride, axis=2)
        right = products.take(active_nodes, axis=2)
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, active_nodes] = combined / combined.sum(axis=(0, 1))
        stride *= 2
        active_nodes = active_nodes[n_before[active_nodes] >= stride]
    return products[0] / products[0].sum(axis=0)
