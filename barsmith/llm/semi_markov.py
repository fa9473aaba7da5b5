"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over hashed span features.

A labelling splits a token sequence into typed segments of bounded length and single outside tokens.
Its score is the sum of the segments' feature weights and the label transition weights.
Label 0 is "outside". Outside tokens and transitions between them score 0.
"""

from __future__ import annotations

from collections.abc import Iterable
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 18
_LOG_ZERO = -1e4


class Segments(NamedTuple):
    """Candidate segments, each with a start token index, a length and a row of feature indices."""

    firsts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


class SemiMarkovCrf:
    """A semi-Markov CRF over segments of types 1 to ``types``, up to ``longest`` tokens long."""

    def __init__(self, types: int, longest: int):
        self.longest = longest
        self.weights = np.zeros((1 << FEATURE_BITS, types), np.float32)
        self.transitions = np.zeros((types + 1, types + 1), np.float32)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each candidate's score for each segment type."""
        return sum(self.weights.take(column, axis=0) for column in features.T)

    def best_segments(
        self, candidates: Iterable[Segments]
    ) -> list[tuple[int, int, int]]:
        """Return ``(start, end, type)`` for each segment in the highest-scoring labelling.

        Runs Viterbi decoding on a sparse lattice. A segment is pruned if labelling its tokens as
        outside scores higher whatever the neighbouring labels, as it cannot be on the best path.
        """
        trans = self.transitions
        max_gain = (
            (trans - trans[:, :1]).max(axis=0) + (trans - trans[:1]).max(axis=1)
        )[1:]
        viable = []
        for starts, lengths, features in candidates:
            scores = self.scores(features)
            rows, types = np.nonzero(scores + max_gain > 0)
            columns = (
                starts[rows],
                starts[rows] + lengths[rows],
                types + 1,
                scores[rows, types],
            )
            viable += zip(*(column.tolist() for column in columns), strict=True)
        viable.sort()

        # A path is stored as (score, last segment index) and recovered through ``backpointers``.
        trans, backpointers = trans.tolist(), []
        best_outside, pending = (0.0, -1), []
        for idx, (start, end, label, score) in enumerate(
            [*viable, (np.inf, np.inf, 0, 0.0)]
        ):
            while pending and pending[0][0] < start:
                _, prev_label, total, prev_idx = heappop(pending)
                best_outside = max(
                    best_outside, (total + trans[prev_label][0], prev_idx)
                )
            adjacent = [
                (s + trans[k][label], i) for stop, k, s, i in pending if stop == start
            ]
            total, prev_idx = max(
                [(best_outside[0] + trans[0][label], best_outside[1]), *adjacent]
            )
            backpointers.append(prev_idx)
            heappush(pending, (end, label, total + score, idx))
        path, prev_idx = [], backpointers[-1]
        while prev_idx >= 0:
            path.append(viable[prev_idx][:3])
            prev_idx = backpointers[prev_idx]
        return path[::-1]

    def marginals(
        self, candidates: Segments, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's marginal probability per type, and expected transition counts.

        Sequence ``i`` spans tokens ``bounds[i]:bounds[i + 1]``. The forward-backward algorithm
        runs on all sequences as one batch, padded with outside tokens.
        """
        starts, lengths, features = candidates
        seq_ids = np.searchsorted(bounds, starts, side="right") - 1
        num_steps = np.diff(bounds).max() + 1
        max_span = self.longest
        shape = len(bounds) - 1, len(self.transitions)
        # Index the lattice by segment end, then by start relative to ``end - max_span``.
        cells = (
            starts + lengths - bounds[seq_ids],
            max_span - lengths,
            seq_ids,
            slice(1, None),
        )
        lattice = np.full((num_steps + 1, max_span, *shape), _LOG_ZERO, np.float32)
        lattice[:, -1, :, 0] = 0
        lattice[cells] = self.scores(features)

        # Forward pass: log-sum-exp over the paths that start a label at each position, offset by
        # ``max_span``. The lattice is overwritten with each start's probability given the end.
        log_alpha = np.full((max_span + num_steps + 1, *shape), _LOG_ZERO, np.float32)
        log_alpha[max_span] = self.transitions[0]
        trans_probs = np.zeros((num_steps + 1, shape[1], *shape), np.float32)
        for end in range(1, num_steps + 1):
            end_scores, lattice[end] = _logsumexp_and_softmax(
                log_alpha[end : end + max_span] + lattice[end]
            )
            pairwise = end_scores.T[:, :, None] + self.transitions[:, None]
            log_alpha[max_span + end], trans_probs[end] = _logsumexp_and_softmax(
                pairwise
            )

        # Backward pass: propagate mass from the final outside token using those probabilities.
        start_probs = np.zeros_like(log_alpha)
        trans_counts = np.zeros_like(self.transitions)
        for end in range(num_steps, 0, -1):
            pairwise = trans_probs[end] * start_probs[max_span + end]
            trans_counts += pairwise.sum(axis=1)
            end_probs = pairwise.sum(axis=2).T
            end_probs[:, 0] += end == num_steps
            lattice[end] *= end_probs
            start_probs[end : end + max_span] += lattice[end]
        return lattice[cells], trans_counts

    def fit(
        self,
        batches: Iterable[tuple[Segments, np.ndarray, np.ndarray]],
        learning_rate: float,
    ) -> None:
        """Maximise the conditional likelihood with one AdaGrad step per batch.

        Each batch holds candidates, sequence bounds and each candidate's true type (0 for none).
        """
        grad_sq_sum = np.ones_like(self.weights)
        trans_sq_sum = np.ones_like(self.transitions)
        for candidates, bounds, labels in batches:
            errors, trans_grad = self.marginals(candidates, bounds)
            gold_idx = np.flatnonzero(labels)
            errors[gold_idx, labels[gold_idx] - 1] -= 1
            start_labels, end_labels = np.zeros((2, bounds[-1] + 1), np.int64)
            start_labels[candidates.firsts[gold_idx]] = labels[gold_idx]
            end_labels[(candidates.firsts + candidates.lengths)[gold_idx]] = labels[
                gold_idx
            ]
            np.subtract.at(trans_grad, (end_labels, start_labels), 1)
            trans_grad[0, 0] = 0

            has_error = np.abs(errors).max(axis=1) > 1e-5
            features, inverse = np.unique(
                candidates.features[has_error], return_inverse=True
            )
            repeated = np.repeat(
                errors[has_error], candidates.features.shape[1], axis=0
            )
            grad = np.stack(
                [np.bincount(inverse.ravel(), column) for column in repeated.T], axis=1
            )
            grad = grad.clip(-2, 2)
            trans_grad = trans_grad.clip(-2, 2)
            grad_sq_sum[features] += grad**2
            trans_sq_sum += trans_grad**2
            self.weights[features] -= (
                learning_rate * grad / np.sqrt(grad_sq_sum[features])
            )
            self.transitions -= learning_rate * trans_grad / np.sqrt(trans_sq_sum)


def _logsumexp_and_softmax(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-sum-exp and softmax of ``values`` along the first axis."""
    max_value = values.max(axis=0)
    terms = np.exp(values - max_value)
    # Flush tiny terms to zero, because arithmetic on subnormal numbers is very slow.
    terms[terms < 1e-12] = 0
    total = terms.sum(axis=0)
    return max_value + np.log(total), terms / total
