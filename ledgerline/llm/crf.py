"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001)."""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np

from ledgerline.llm import arrays

Features = Sequence[Sequence[str]]


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: feature `weights` for label 1 and `transitions[from_label][to_label]`."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, items: Features) -> list[bool]:
        """Return the highest-scoring label sequence using Viterbi decoding. Ties go to label 0."""
        if not items:
            return []
        (t00, t01), (t10, t11) = self.transitions
        emissions = [
            sum(map(self.weights.get, features, repeat(0.0))) for features in items
        ]
        best0, best1, backpointers = 0.0, emissions[0], []
        for emission in emissions[1:]:
            backpointers.append((best1 + t10 > best0 + t00, best1 + t11 > best0 + t01))
            best0, best1 = (
                max(best0 + t00, best1 + t10),
                max(best0 + t01, best1 + t11) + emission,
            )
        labels = [best1 > best0]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[int(labels[-1])])
        return labels[::-1]


def fit_chain_model(
    chains: Sequence[tuple[Features, Sequence[bool]]],
    l2_reg: float = 0.3,
    max_iter: int = 80,
) -> ChainModel:
    """Fit a CRF by maximising the L2-regularised conditional log likelihood of the labels."""
    likelihood = ChainLikelihood(chains)

    def regularised_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = likelihood.loss(params)
        return loss + l2_reg / 2 * params @ params, gradient + l2_reg * params

    fitted_params = _minimize(
        regularised_loss, np.zeros(4 + len(likelihood.names)), max_iter
    )
    weights = dict(zip(likelihood.names, fitted_params[4:].tolist()))
    return ChainModel(weights, fitted_params[:4].reshape(2, 2).tolist())


class ChainLikelihood:
    """Negative log likelihood of labelled chains, using forward-backward vectorised across chains.

    The parameter vector holds the four transition scores, then one weight per feature in `names`.
    """

    def __init__(self, chains: Sequence[tuple[Features, Sequence[bool]]]):
        chains = [(items, labels) for items, labels in chains if labels]
        groups: dict[tuple[str, ...], int] = {}
        # Group items with identical features so that each group is scored only once.
        self._kinds = np.array(
            [
                groups.setdefault(tuple(item), len(groups))
                for items, _ in chains
                for item in items
            ],
            int,
        )
        self.names = sorted(set(chain.from_iterable(groups)))
        feature_ids = {name: index for index, name in enumerate(self.names)}
        self._features = np.array(
            [feature_ids[name] for group in groups for name in group], int
        )
        self._sizes = np.array(list(map(len, groups)), int)
        self._labels = np.array(
            [label for _, labels in chains for label in labels], int
        )
        lengths = np.array([len(labels) for _, labels in chains], int)
        offsets = arrays.lengths_to_offsets(lengths)
        self._lasts = offsets[1:] - 1
        self._chains = arrays.segment_ids(lengths)
        self._steps = [
            offsets[:-1][lengths > t] + t for t in range(1, lengths.max(initial=0))
        ]
        self._later = np.setdiff1d(np.arange(offsets[-1]), offsets)

    def loss(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the negative log likelihood and its gradient."""
        transitions = params[:4].reshape(2, 2, 1)
        next_idx = self._later
        labels = self._labels
        emissions = np.zeros((2, len(labels)))
        emissions[1] = arrays.segment_sums(
            params[4:][self._features], self._sizes, float
        )[self._kinds]
        # Forward and backward log scores, indexed [label, item]. Both include the item's emission.
        alpha, beta = emissions.copy(), emissions.copy()
        for idx in self._steps:
            alpha[:, idx] += np.logaddexp(*(alpha[:, None, idx - 1] + transitions))
        for idx in reversed(self._steps):
            beta[:, idx - 1] += np.logaddexp(
                *(beta[:, idx] + transitions).swapaxes(0, 1)
            )
        chain_log_z = np.logaddexp(*alpha[:, self._lasts])
        log_z = chain_log_z[self._chains]

        residuals = np.exp(alpha[1] + beta[1] - emissions[1] - log_z) - labels
        group_grad = np.repeat(
            np.bincount(self._kinds, residuals, len(self._sizes)), self._sizes
        )
        pair_probs = np.exp(
            alpha[:, None, next_idx - 1]
            + transitions
            + beta[:, next_idx]
            - log_z[next_idx]
        )
        pair_counts = np.bincount(
            2 * labels[next_idx - 1] + labels[next_idx], minlength=4
        )
        feature_grad = np.bincount(self._features, group_grad, len(self.names))
        loss = chain_log_z.sum() - emissions[1] @ labels - params[:4] @ pair_counts
        return loss, np.concatenate(
            [pair_probs.sum(axis=2).ravel() - pair_counts, feature_grad]
        )


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise `objective` using L-BFGS with backtracking line search.

    The objective must be strictly convex and return (loss, gradient).
    """
    loss, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_iter):
        if np.linalg.norm(gradient) < 1e-3:
            break
        direction = -gradient
        alphas = []
        scale = 1 / np.linalg.norm(gradient)
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            scale = step @ grad_diff / (grad_diff @ grad_diff)
        direction = direction * scale
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (trial := objective(x + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        if direction @ (trial[1] - gradient) <= 0:
            break
        history.append((direction, trial[1] - gradient))
        x, (loss, gradient) = x + direction, trial
    return x
