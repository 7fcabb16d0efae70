"""A log-bilinear language model (Mnih and Hinton, 2007), trained by noise-contrastive estimation (Mnih and Teh, 2012).

The context embeddings are multiplied by position-specific matrices and summed into a predicted vector. A token's score
is its log frequency plus the dot product of that vector and its embedding, so an untrained model is the unigram model.

Tokens are grouped into classes by frequency, and ``P(token) = P(class) P(token | class)``. Training discriminates the
true class and token from a few noise samples drawn by frequency, without normalising. Scoring normalises both factors
exactly, using two small matrix multiplications instead of one over the full vocabulary.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from skymart.llm.arrays import (
    lengths_to_offsets,
    list_parent_indices,
    list_positions,
    find_run_offsets,
    sigmoid,
    sum_lists,
)

# Tokens of one class are trained in groups that share noise samples, so the noise terms become matrix multiplications.
GROUP_TOKENS, STEP_GROUPS = 32, 64
# Maximum number of logits held in memory at once during normalisation.
PRODUCT_CELLS = 1 << 17


@dataclass(frozen=True)
class Architecture:
    context: int = 2
    dimensions: int = 16
    classes: int = 64
    noise_samples: int = 8
    learning_rate: float = 0.2
    seed: int = 0


class LogBilinear:
    """Log-bilinear model over token IDs ``0 .. len(frequencies) - 1``. Weights are stored separately in one matrix.

    The matrix rows hold the context embeddings, position matrices, token embeddings and class embeddings. The last
    column is each row's AdaGrad accumulator (sum of squared gradients). The first element of a predicted vector is
    fixed at 1, so the first element of a token or class embedding acts as its bias.
    """

    def __init__(self, frequencies: np.ndarray, architecture: Architecture):
        self.architecture = architecture
        probs = frequencies / frequencies.sum()
        # Binning by equal square-root frequency mass puts frequent tokens in small classes, minimising softmax cost.
        sqrt_probs = np.sqrt(probs)
        self.class_bounds = find_run_offsets(
            np.floor(
                (np.cumsum(sqrt_probs) - sqrt_probs)
                / sqrt_probs.sum()
                * architecture.classes
            )
        )
        self.class_of = list_parent_indices(np.diff(self.class_bounds)).astype(
            np.uint16
        )
        self.cumulative = np.concatenate([[0], np.cumsum(probs)])
        class_probs = sum_lists(probs, self.class_bounds)
        self.class_prior = np.log(class_probs).astype(np.float32)
        self.token_prior = np.log(probs / class_probs[self.class_of]).astype(np.float32)
        self.start_row = len(probs)
        self.position_rows = (
            self.start_row
            + 1
            + np.arange(architecture.context * architecture.dimensions)
        )
        self.first_token_row = int(self.position_rows[-1]) + 1
        self.first_class_row = self.first_token_row + len(probs)

    def initial_weights(self) -> np.ndarray:
        context_size = self.architecture.context
        dimensions = self.architecture.dimensions
        rng = np.random.default_rng(self.architecture.seed)
        weights = np.zeros(
            (self.first_class_row + len(self.class_prior), dimensions + 1), np.float32
        )
        weights[: self.start_row + 1, :-1] = rng.normal(
            0, 0.1, (self.start_row + 1, dimensions)
        )
        weights[self.position_rows, :-1] = np.tile(
            np.eye(dimensions), (context_size, 1)
        ) / math.sqrt(context_size)
        weights[:, -1] = 1
        # Every token in a mini-batch updates the position matrices, so they start with a lower effective learning rate.
        weights[self.position_rows, -1] = GROUP_TOKENS * STEP_GROUPS
        return weights

    def train(
        self,
        weights: np.ndarray,
        tokens: np.ndarray,
        lengths: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Update the weights in place with one shuffled pass over texts of the given lengths."""
        contexts = self.contexts(tokens, lengths)
        groups = self._groups(tokens, rng)
        vectors = weights[:, :-1].copy()
        accumulators = weights[:, -1].copy()
        for start in range(0, len(groups), STEP_GROUPS):
            indices = groups[start : start + STEP_GROUPS]
            rows, gradients = self._gradients(
                vectors, contexts[indices], tokens[indices], indices >= 0, rng
            )
            _apply_adagrad_update(
                vectors, accumulators, rows, gradients, self.architecture.learning_rate
            )
        weights[:, :-1], weights[:, -1] = vectors, accumulators

    def log_probabilities(
        self, weights: np.ndarray, tokens: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each token's normalised natural log probability, given the preceding tokens in its text."""
        return self.log_probabilities_after(
            weights, self.contexts(tokens, lengths), tokens
        )

    def log_probabilities_after(
        self, weights: np.ndarray, contexts: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        """Return each token's normalised natural log probability, given the corresponding row of ``contexts``."""
        vectors = weights[:, :-1].copy()
        class_vectors = vectors[self.first_class_row :]
        log_probs = np.empty(len(tokens))
        order, offsets = self._by_class(tokens)
        for class_id, (low, high) in enumerate(pairwise(self.class_bounds)):
            token_vectors = vectors[
                self.first_token_row + low : self.first_token_row + high
            ]
            batch_size = max(PRODUCT_CELLS // max(high - low, len(class_vectors)), 1)
            for start in range(offsets[class_id], offsets[class_id + 1], batch_size):
                indices = order[start : min(start + batch_size, offsets[class_id + 1])]
                predicted = self._predict(vectors, contexts[indices])[1].T
                class_log_probs = _log_softmax(
                    class_vectors @ predicted, self.class_prior, class_id
                )
                token_log_probs = _log_softmax(
                    token_vectors @ predicted,
                    self.token_prior[low:high],
                    tokens[indices] - low,
                )
                log_probs[indices] = class_log_probs + token_log_probs
        return log_probs

    def contexts(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's context window: the preceding tokens in its text, nearest first."""
        positions = list_positions(lengths)
        lags = range(1, self.architecture.context + 1)
        return np.stack(
            [
                np.where(positions >= lag, np.roll(tokens, lag), self.start_row)
                for lag in lags
            ],
            axis=1,
        )

    def _by_class(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        classes = self.class_of[tokens]
        return np.argsort(classes, kind="stable"), lengths_to_offsets(
            np.bincount(classes, minlength=len(self.class_prior))
        )

    def _groups(self, tokens: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Arrange all token indices into shuffled single-class rows, padded with -1."""
        shuffled = rng.permutation(len(tokens))
        order, offsets = self._by_class(tokens[shuffled])
        counts = np.diff(offsets)
        padded_offsets = lengths_to_offsets(-(-counts // GROUP_TOKENS) * GROUP_TOKENS)
        groups = np.full(padded_offsets[-1], -1)
        groups[np.repeat(padded_offsets[:-1], counts) + list_positions(counts)] = (
            shuffled[order]
        )
        return rng.permutation(groups.reshape(-1, GROUP_TOKENS))

    def _predict(
        self, vectors: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        context_vectors = vectors.take(contexts.ravel(), axis=0).reshape(
            -1, len(self.position_rows)
        )
        predicted = context_vectors @ vectors[self.position_rows]
        predicted[:, 0] = 1
        return context_vectors, predicted

    def _draw(
        self, low: np.ndarray, high: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample noise tokens from each ID range ``[low, high)`` in proportion to their frequency."""
        shape = (len(low), self.architecture.noise_samples)
        samples = rng.uniform(
            self.cumulative[low, None], self.cumulative[high, None], shape
        )
        return (
            np.minimum(
                np.searchsorted(self.cumulative, samples, "right"), high[:, None]
            )
            - 1
        )

    def _gradients(
        self,
        vectors: np.ndarray,
        contexts: np.ndarray,
        tokens: np.ndarray,
        valid_mask: np.ndarray,
        rng: np.random.Generator,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return weight row indices, possibly repeated, and the gradient of the NCE log likelihood for each.

        The noise distribution equals the prior term in the scores, so it cancels out of the log odds.
        """
        context_vectors, predicted = self._predict(vectors, contexts)
        predicted = predicted.reshape(*tokens.shape, -1)
        classes = self.class_of[tokens[:, 0]].astype(np.int64)
        noise_tokens = self._draw(
            self.class_bounds[classes], self.class_bounds[classes + 1], rng
        )
        noise_classes = self.class_of[
            self._draw(
                np.zeros_like(classes), np.full_like(classes, self.start_row), rng
            )
        ]
        # Rows shared within a group, in order: true class, noise classes, noise tokens.
        shared_rows = np.hstack(
            [
                self.first_class_row + np.column_stack([classes, noise_classes]),
                self.first_token_row + noise_tokens,
            ]
        )
        target_rows = self.first_token_row + tokens
        shared_vectors = vectors.take(shared_rows, axis=0)
        target_vectors = vectors.take(target_rows, axis=0)
        log_k = math.log(self.architecture.noise_samples)
        shared_error = -sigmoid(predicted @ shared_vectors.transpose(0, 2, 1) - log_k)
        shared_error[:, :, 0] += 1
        shared_error[~valid_mask] = 0
        target_error = (
            sigmoid(log_k - np.einsum("gtd,gtd->gt", predicted, target_vectors))
            * valid_mask
        )[:, :, None]
        grad_predicted = (
            shared_error @ shared_vectors + target_error * target_vectors
        ).reshape(len(context_vectors), -1)
        grad_predicted[:, 0] = 0
        updates = [
            (shared_rows, shared_error.transpose(0, 2, 1) @ predicted),
            (target_rows, target_error * predicted),
            (self.position_rows, context_vectors.T @ grad_predicted),
            (contexts, grad_predicted @ vectors[self.position_rows].T),
        ]
        return (
            np.concatenate([rows.ravel() for rows, _ in updates]),
            np.concatenate(
                [gradient.reshape(-1, vectors.shape[1]) for _, gradient in updates]
            ),
        )


def _apply_adagrad_update(
    vectors: np.ndarray,
    accumulators: np.ndarray,
    rows: np.ndarray,
    gradients: np.ndarray,
    learning_rate: float,
) -> None:
    update_mask = np.zeros(len(vectors), bool)
    update_mask[rows] = True
    unique_rows = np.flatnonzero(update_mask)
    width = vectors.shape[1]
    row_offsets = np.empty(len(vectors), np.int64)
    row_offsets[unique_rows] = np.arange(len(unique_rows)) * width
    grad_sums = np.zeros((len(unique_rows), width), np.float32)
    np.add.at(
        grad_sums.ravel(),
        (row_offsets[rows, None] + np.arange(width)).ravel(),
        gradients.ravel(),
    )
    accumulators[unique_rows] += np.einsum("rd,rd->r", grad_sums, grad_sums) / width
    vectors[unique_rows] = vectors.take(unique_rows, axis=0) + grad_sums * (
        learning_rate / np.sqrt(accumulators[unique_rows, None])
    )


def _log_softmax(
    logits: np.ndarray, log_prior: np.ndarray, targets: np.ndarray | int
) -> np.ndarray:
    """Return the log probability of the target row for each column of logits."""
    logits += log_prior[:, None]
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(logits.shape[1])]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))
