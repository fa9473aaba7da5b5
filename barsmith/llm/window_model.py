"""A text classifier that scores overlapping word windows and takes the maximum score.

Each word is represented by the word itself plus its character prefixes and suffixes, so
out-of-vocabulary spellings and compounds still have features. All features are hashed into one
table that holds a learned embedding and a log-count ratio (Wang and Manning, 2012).

Labels apply to whole texts (multiple-instance learning). Training therefore alternates between
selecting each text's highest-scoring window and fitting the network to the selected windows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barsmith.llm.arrays import GOLDEN, lengths_to_offsets, mix64, concat_ranges
from barsmith.llm.recurrent import Adam, AttentiveGru, sigmoid
from barsmith.llm.words import NOT_ALPHANUMERIC, Words

WINDOW_WORDS = 32
STRIDE_WORDS = 24

_AFFIX_BYTES = (3, 4, 5, 6, 7)
_SLOTS = 1 + 2 * len(_AFFIX_BYTES)
_TABLE_BITS = 20
_EMBEDDING_DIM = 4
_HIDDEN_DIM = 8
# Additive smoothing for the log-count ratios: a pseudocount of texts per hash bucket.
_SMOOTHING = 6.0

_PASSES = 3
_STEPS_PER_PASS = 120
_POSITIVES_PER_STEP = 32
_NETWORK_LEARNING_RATE = 0.01
_EMBEDDING_LEARNING_RATE = 2.0
_WINDOWS_PER_BATCH = 512
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class Windows:
    """Sliding windows over a batch of texts; text ``i`` has windows ``bounds[i]:bounds[i + 1]``.

    ``entries`` holds each distinct word's hashed feature IDs; ``tokens`` maps each word to its row.
    """

    entries: np.ndarray
    tokens: np.ndarray
    word_counts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Windows:
        """Build windows that cover every word. A text's last window ends at its last word."""
        words = Words.of(texts, NOT_ALPHANUMERIC)
        encoded = pa.array(words.hashes()).dictionary_encode()
        tokens = encoded.indices.to_numpy()
        word_indices = np.zeros(len(encoded.dictionary), np.int64)
        word_indices[tokens] = np.arange(len(tokens))
        starts, lengths = words.starts[word_indices], words.lengths[word_indices]
        features = [encoded.dictionary.to_numpy()]
        for size in (np.minimum(lengths, size) for size in _AFFIX_BYTES):
            features += [
                words.packed(starts, size),
                words.packed(starts + lengths - size, size),
            ]
        salted = (
            np.stack(features, axis=1) + np.arange(_SLOTS, dtype=np.uint64) * GOLDEN
        )
        feature_ids = (mix64(salted) >> (64 - _TABLE_BITS)).astype(np.int32)

        max_offsets = np.maximum(words.counts - WINDOW_WORDS, 0)
        counts = np.where(words.counts > 0, -(-max_offsets // STRIDE_WORDS) + 1, 0)
        offsets = np.minimum(
            concat_ranges(0, counts) * STRIDE_WORDS, np.repeat(max_offsets, counts)
        )
        starts = np.repeat(words.bounds[:-1], counts) + offsets
        lengths = np.repeat(words.counts - max_offsets, counts)
        return cls(
            feature_ids,
            tokens,
            words.counts,
            starts,
            lengths,
            lengths_to_offsets(counts),
        )

    @classmethod
    def sliced(cls, texts: pa.ChunkedArray) -> list[Windows]:
        """Build windows in slices of a few megabytes of text, dropping slices with no windows."""
        slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _SLICE_BYTES
        bounds = [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(texts)]
        slices = (
            cls.of(texts[start:end].combine_chunks()) for start, end in pairwise(bounds)
        )
        return [windows for windows in slices if len(windows.starts)]

    def words_of(self, indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the given windows' tokens, shaped (time, window), and a non-padding mask."""
        steps = np.arange(WINDOW_WORDS)[:, None]
        tokens = self.tokens.take(self.starts[indices] + steps, mode="clip")
        return tokens, steps < self.lengths[indices]

    def highest(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window for each text that has words."""
        counts = np.diff(self.bounds)
        order = np.lexsort((-scores, np.repeat(np.arange(len(counts)), counts)))
        return order[self.bounds[:-1][counts > 0]]

    def text_counts(self) -> np.ndarray:
        """Return the document frequency of each hash bucket."""
        text_keys = np.repeat(
            np.arange(len(self.word_counts)) << _TABLE_BITS, self.word_counts
        )
        counts = np.zeros(1 << _TABLE_BITS, np.float32)
        for feature_ids in self.entries.T:
            sorted_keys = np.sort(text_keys | feature_ids[self.tokens])
            deduped_ids = sorted_keys[np.diff(sorted_keys, prepend=-1) > 0] % len(
                counts
            )
            counts += np.bincount(deduped_ids, minlength=len(counts))
        return counts


class WindowModel:
    """Scores texts from 0 to 1. Until it is fitted, every text with words gets the prior."""

    def __init__(self, prior_odds: float, seed: int = 0):
        self._random = np.random.default_rng(seed)
        self._prior = np.log(prior_odds)
        self._ratios = np.zeros(1 << _TABLE_BITS, np.float32)
        self._vectors = np.zeros((1 << _TABLE_BITS, _EMBEDDING_DIM), np.float32)
        self._network = AttentiveGru(
            _SLOTS + 2 * _EMBEDDING_DIM, _HIDDEN_DIM, self._random
        )
        self._network.weights["bias"] += self._prior

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return each text's ``score`` (the maximum over its windows) and ``n_windows``."""
        windows = Windows.of(texts)
        logits = self._logits(windows, self._ratios)
        counts = np.diff(windows.bounds)
        scores = np.zeros(len(texts))
        scores[counts > 0] = sigmoid(logits[windows.highest(logits)].astype(np.float64))
        return {"score": scores, "n_windows": counts}

    def fit(self, negatives: list[Windows], positives: list[Windows]) -> bool:
        """Train on both classes. If either is empty, leave the model unchanged and return False."""
        classes = negatives, positives
        if not all(classes):
            return False
        neg_counts, pos_counts = (
            sum(part.text_counts() for part in parts) for parts in classes
        )
        self._ratios = _log_ratios(neg_counts, pos_counts)
        # Use leave-one-out counts so a text does not contribute to its own ratios, as at inference.
        ratios = [
            _log_ratios(neg_counts, pos_counts, left_out)
            for left_out in ((1, 0), (0, 1))
        ]

        # Batches have two hard negatives per positive, so correct the bias to the prior afterwards.
        bias = self._network.weights["bias"]
        sample_log_odds = np.log(0.5)
        bias[:] = sample_log_odds
        optimiser = Adam(self._network.weights, _NETWORK_LEARNING_RATE)
        for pass_index in range(_PASSES):
            score_fn = self._logits if pass_index else _max_word_score
            self._fit_picked(
                _Examples.picked(positives, ratios[1], score_fn, label=1),
                _Examples.picked(negatives, ratios[0], score_fn, label=0),
                _Examples.picked(negatives, ratios[0], self._by_chance, label=0),
                optimiser,
            )
        bias += self._prior - sample_log_odds
        return True

    def _fit_picked(
        self,
        positives: _Examples,
        hard_negatives: _Examples,
        random_negatives: _Examples,
        optimiser: Adam,
    ) -> None:
        for _ in range(_STEPS_PER_PASS):
            samples = (
                positives.draw(_POSITIVES_PER_STEP, self._random),
                hard_negatives.draw(2 * _POSITIVES_PER_STEP, self._random),
                random_negatives.draw_unfamiliar(_POSITIVES_PER_STEP, self._random),
            )
            self._descend(
                *(np.concatenate(arrays, axis=1) for arrays in zip(*samples)), optimiser
            )

    def _inputs(self, feature_ids: np.ndarray, ratios: np.ndarray) -> np.ndarray:
        """Concatenate each word's log-count ratios, word embedding and mean affix embedding."""
        embeddings = [
            self._vectors.take(feature_ids[..., slot], axis=0) for slot in range(_SLOTS)
        ]
        return np.concatenate(
            [ratios, embeddings[0], sum(embeddings[1:]) / (_SLOTS - 1)], axis=-1
        )

    def _logits(self, windows: Windows, ratios: np.ndarray) -> np.ndarray:
        inputs = self._inputs(windows.entries, ratios.take(windows.entries))
        logits = np.zeros(len(windows.starts), np.float32)
        for start in range(0, len(logits), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            tokens, mask = windows.words_of(batch)
            batch_inputs = inputs.take(tokens, axis=0).swapaxes(1, 2)
            logits[batch] = self._network.forward(batch_inputs, mask)[0]
        return logits

    def _by_chance(self, windows: Windows, _: np.ndarray) -> np.ndarray:
        return self._random.random(len(windows.starts))

    def _descend(
        self,
        feature_ids: np.ndarray,
        ratios: np.ndarray,
        mask: np.ndarray,
        labels: np.ndarray,
        optimiser: Adam,
    ) -> None:
        """Take one gradient step on the cross-entropy loss of a batch of windows."""
        inputs = self._inputs(feature_ids, ratios).swapaxes(1, 2)
        logits, backward = self._network.forward(inputs, mask)
        gradients, d_inputs = backward((sigmoid(logits) - labels[0]) / len(logits))
        optimiser.step(gradients)
        # Plain SGD barely changes the embeddings of rare words, which Adam would overfit.
        d_word, d_affixes = np.split(
            d_inputs[:, _SLOTS:].swapaxes(1, 2) * _EMBEDDING_LEARNING_RATE, 2, axis=2
        )
        updates = np.stack([d_word, *[d_affixes / (_SLOTS - 1)] * (_SLOTS - 1)], axis=2)
        flat_indices = feature_ids[..., None] * _EMBEDDING_DIM + np.arange(
            _EMBEDDING_DIM
        )
        np.subtract.at(self._vectors.reshape(-1), flat_indices.ravel(), updates.ravel())


@dataclass(frozen=True)
class _Examples:
    """Training examples for one class: one window per text, as (time, window) arrays."""

    entries: np.ndarray
    present: np.ndarray
    ratios: np.ndarray
    label: int

    @classmethod
    def picked(
        cls, parts: list[Windows], ratios: np.ndarray, score_fn: Callable, label: int
    ) -> _Examples:
        """Select each text's highest-scoring window according to ``score_fn``."""
        feature_ids, masks = [], []
        for windows in parts:
            tokens, mask = windows.words_of(windows.highest(score_fn(windows, ratios)))
            feature_ids.append(windows.entries[tokens])
            masks.append(mask)
        return cls(
            np.concatenate(feature_ids, axis=1),
            np.concatenate(masks, axis=1),
            ratios,
            label,
        )

    def draw(self, count: int, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
        indices = rng.integers(self.present.shape[1], size=count)
        feature_ids = self.entries[:, indices]
        labels = np.full((1, count), self.label, np.float32)
        return (
            feature_ids,
            self.ratios.take(feature_ids),
            self.present[:, indices],
            labels,
        )

    def draw_unfamiliar(
        self, count: int, rng: np.random.Generator
    ) -> tuple[np.ndarray, ...]:
        """Sample windows augmented with truncation and unseen words, so neither becomes a signal."""
        feature_ids, ratios, mask, labels = self.draw(count, rng)
        oov_mask = rng.random(mask.shape) < rng.random(count)
        feature_ids[oov_mask] = rng.integers(
            1 << _TABLE_BITS, size=feature_ids[oov_mask].shape
        )
        ratios[oov_mask] = 0
        lengths = (2 * WINDOW_WORDS) ** rng.random(count) // 1
        return (
            feature_ids,
            ratios,
            mask & (np.arange(WINDOW_WORDS)[:, None] < lengths),
            labels,
        )


def _max_word_score(windows: Windows, ratios: np.ndarray) -> np.ndarray:
    tokens, mask = windows.words_of(slice(None))
    return np.where(
        mask, ratios.take(windows.entries).sum(axis=1)[tokens], -np.inf
    ).max(axis=0)


def _log_ratios(
    neg_counts: np.ndarray, pos_counts: np.ndarray, left_out: tuple[int, int] = (0, 0)
) -> np.ndarray:
    """Return each hash bucket's smoothed positive-to-negative log-count ratio."""
    total = neg_counts.sum() + pos_counts.sum()
    log_neg, log_pos = (
        np.log(np.maximum(counts - excluded, 0) * (total / counts.sum()) + _SMOOTHING)
        for counts, excluded in zip((neg_counts, pos_counts), left_out, strict=True)
    )
    return log_pos - log_neg
