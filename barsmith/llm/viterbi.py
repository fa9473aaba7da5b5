"""Batched segmentation of words into vocabulary pieces, using vectorised Viterbi search in NumPy.

Words of equal length are stacked into a matrix and processed one character position at a time. At
each step, the hashes of all substrings ending there are looked up in the sorted piece keys, and
the best candidate is stored as each word's backpointer.

For a unigram model, the best path has the highest total score. BPE scores are merge ranks, so
their sum is meaningless. However, the BPE segmentation is the only path on which every pair of
adjacent pieces would stay unmerged, so the search disallows all other transitions.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import numpy as np

from barsmith.llm.arrays import GOLDEN, SortedKeys, lengths_to_offsets, mix64

# SentencePiece scores an unknown character this much below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
# Longer words are padded to a power of two, since few of them would have the same length.
_EXACT_LENGTHS = 16
# Longer words are too rare to batch, so vectorised steps cost more than a plain loop.
_MAX_BATCHED_LENGTH = 1024
# Characters per matrix, chosen so that each step's arrays fit in the CPU cache.
_MATRIX_CHARS = 1 << 16
_MEMO_BITS = 20


class Segmenter:
    """Viterbi segmenter over ``pieces``, which maps piece text to its index in ``scores``."""

    def __init__(
        self,
        pieces: Mapping[str, int],
        scores: np.ndarray,
        unknown_id: int,
        is_bpe: bool,
    ):
        self._pieces = dict(pieces)
        self._unknown = unknown_id
        self._longest = max(map(len, pieces))
        self._keys = SortedKeys(
            np.array([_text_hash(text) for text in pieces], np.uint64)
        )
        # A failed lookup returns -1, which indexes the sentinel appended to these two arrays.
        self._ids = np.array([*pieces.values(), -1])
        self._scores = np.append(scores, -np.inf).astype(np.float32)
        self._scores[unknown_id] = scores[self._ids[:-1]].min() - _UNKNOWN_PENALTY
        self._widths = np.ones(len(scores), np.int64)
        self._widths[self._ids[:-1]] = [len(text) for text in pieces]
        self._merges = _MergeOrder(pieces, scores) if is_bpe else None
        if self._merges:
            self._scores[:-1] = np.where(self._merges.reachable, 0, -np.inf)

    def segment(self, chars: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the id of the piece ending at each code point of the concatenated words, or -1."""
        piece_ids = np.full(len(chars), -1)
        starts = lengths_to_offsets(lengths)[:-1]
        rounded_lengths = 1 << np.ceil(np.log2(lengths)).astype(np.int64)
        padded_lengths = np.where(lengths <= _EXACT_LENGTHS, lengths, rounded_lengths)
        for length in np.unique(padded_lengths).tolist():
            bucket = np.flatnonzero(padded_lengths == length)
            batch_size = max(_MATRIX_CHARS // length, 64)
            for words in np.split(bucket, range(batch_size, len(bucket), batch_size)):
                matrix = chars.take(
                    starts[words] + np.arange(length)[:, None], mode="clip"
                )
                if length <= _MAX_BATCHED_LENGTH:
                    backpointers = self._last_pieces(matrix.astype(np.uint64))
                else:
                    backpointers = np.array(
                        [self._last_pieces_alone(word) for word in matrix.T]
                    ).T
                columns = np.arange(len(words))
                ends = lengths[words]
                while len(columns):
                    pieces = backpointers[ends, columns]
                    piece_ids[starts[words[columns]] + ends - 1] = pieces
                    ends = ends - self._widths[pieces]
                    columns, ends = columns[ends > 0], ends[ends > 0]
        return piece_ids

    def _last_pieces(self, matrix: np.ndarray) -> np.ndarray:
        """Compute backpointers: the last piece on the best path for each prefix of each column."""
        length, num_words = matrix.shape
        best_scores = np.zeros((length + 1, num_words), np.float32)
        backpointers = np.full((length + 1, num_words), self._unknown)
        hashes = np.ones((length, num_words), np.uint64)
        columns = np.arange(num_words)
        for end in range(1, length + 1):
            starts = slice(max(end - self._longest, 0), end)
            hashes[starts] += matrix[end - 1]
            hashes[starts] *= GOLDEN
            pieces = self._ids.take(self._keys.find(hashes[starts]))
            pieces[-1, pieces[-1] < 0] = self._unknown
            path_scores = best_scores[starts] + self._scores.take(pieces)
            if self._merges:
                edges = np.flatnonzero(path_scores > -np.inf)
                allowed = self._merges.stay_apart(
                    backpointers[starts].take(edges), pieces.take(edges)
                )
                path_scores.put(edges[~allowed], -np.inf)
            best = path_scores.argmax(axis=0)
            best_scores[end], backpointers[end] = (
                path_scores[best, columns],
                pieces[best, columns],
            )
        return backpointers

    def _last_pieces_alone(self, chars: np.ndarray) -> list[int]:
        """Compute backpointers for a single very long word, such as a run of one letter."""

        @lru_cache(1 << 16)
        def score_transition(prev: int, piece: int) -> float:
            allowed = (
                not self._merges
                or self._merges.stay_apart(*np.array([[prev], [piece]]))[0]
            )
            return float(self._scores[piece]) if allowed else -np.inf

        word = "".join(map(chr, chars.tolist()))
        best_scores = [0.0]
        backpointers = [self._unknown]
        for end in range(1, len(word) + 1):
            starts = range(max(end - self._longest, 0), end)
            pieces = [self._pieces.get(word[start:end]) for start in starts]
            pieces[-1] = self._unknown if pieces[-1] is None else pieces[-1]
            path_score, _, piece = max(
                (
                    best_scores[start] + score_transition(backpointers[start], piece),
                    -start,
                    piece,
                )
                for start, piece in zip(starts, pieces, strict=True)
                if piece is not None
            )
            best_scores.append(path_score)
            backpointers.append(piece)
        return backpointers


class _MergeOrder:
    """Determines which pieces can be adjacent in BPE output, from each piece's merge sequence.

    BPE always merges the adjacent pair that forms the highest-scoring piece, leftmost on a tie.
    """

    def __init__(self, pieces: Mapping[str, int], scores: np.ndarray):
        if missing := {char for text in pieces for char in text} - pieces.keys():
            raise ValueError(
                f"pieces hold characters that are not pieces: {sorted(missing)}"
            )
        self._size = len(scores)
        steps = max(map(len, pieces))
        # Per piece and merge step: the next merge's score, and the current first and last parts.
        self._next = np.full((self._size, steps), -np.inf, np.float32)
        self._heads = np.repeat(
            np.arange(self._size, dtype=np.int32)[:, None], steps, axis=1
        )
        self._tails = self._heads.copy()
        self.reachable = np.ones(self._size, bool)
        score_by_text = {text: float(scores[piece]) for text, piece in pieces.items()}
        for text, piece in pieces.items():
            parts = list(text)
            for step in range(len(text) - 1):
                pair_scores = [
                    score_by_text.get(left + right, -np.inf)
                    for left, right in pairwise(parts)
                ]
                best = pair_scores.index(max(pair_scores))
                if pair_scores[best] == -np.inf:
                    self.reachable[piece] = False
                    break
                self._next[piece, step] = pair_scores[best]
                self._heads[piece, step] = pieces[parts[0]]
                self._tails[piece, step] = pieces[parts[-1]]
                parts[best : best + 2] = [parts[best] + parts[best + 1]]

        merge_scores = {
            pieces[text[:split]] * self._size + pieces[text[split:]]: score
            for text, score in score_by_text.items()
            for split in range(1, len(text))
            if text[:split] in pieces and text[split:] in pieces
        }
        self._joins = SortedKeys(mix64(np.array(list(merge_scores), np.uint64)))
        self._join_scores = np.array([*merge_scores.values(), -np.inf], np.float32)
        # Direct-mapped cache of recent results, each encoded as 2 * pair key + result.
        self._memo = np.full(1 << _MEMO_BITS, -1)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE segments each pair's concatenated text into the same two pieces."""
        pair_keys = left * self._size + right
        slots = (pair_keys.view(np.uint64) * GOLDEN >> (64 - _MEMO_BITS)).view(np.int64)
        entries = self._memo.take(slots)
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            entries[misses] = 2 * pair_keys[misses] + self._replay(
                left[misses], right[misses]
            )
            self._memo[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in order, checking that no cross-boundary merge runs first."""
        unmerged = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        left = left * self._next.shape[1]
        right = right * self._next.shape[1]
        while len(pairs):
            left_scores = self._next.take(left)
            right_scores = self._next.take(right)
            boundary_keys = self._tails.take(left).astype(
                np.int64
            ) * self._size + self._heads.take(right)
            boundary_scores = self._join_scores.take(
                self._joins.find(mix64(boundary_keys.view(np.uint64)))
            )
            merged = (boundary_scores > left_scores) & (boundary_scores >= right_scores)
            unmerged[pairs[merged]] = False
            active = ~merged & (np.maximum(left_scores, right_scores) > -np.inf)
            left = left + (left_scores >= right_scores)
            right = right + (left_scores < right_scores)
            pairs = pairs[active]
            left = left[active]
            right = right[active]
        return unmerged


def _text_hash(text: str) -> int:
    """Hash ``text`` with the same incremental hash that the search uses for substrings."""
    value = 1
    for char in text:
        value = (value + ord(char)) * int(GOLDEN) % 2**64
    return value
