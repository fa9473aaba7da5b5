"""The candidate segments for personal data, and the features that describe each as a whole."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

from barsmith.llm.arrays import GOLDEN, lengths_to_offsets, mix64
from barsmith.llm.pii_patterns import extract_digits, luhn_sum
from barsmith.llm.semi_markov import FEATURE_BITS, Segments

MAX_ENTITY_TOKENS = 16
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Mme", "Sr", "Sra")
# Every entity of a built-in kind contains or closely follows a match of this pattern.
ANCHOR = rf"[0-9@]|[\[(]at[\])]|\b(?:[Nn]ame|{'|'.join(TITLES)})\b"

_CONTEXT = 3
_MARGIN_CHARS = 200
_TOKENS_PER_BATCH = 4096
_ANCHOR = re.compile(ANCHOR)
_TOKEN = re.compile(r"[\[(](?:at|dot)[\])]|[^\W_]+|[\S\n]")
_SHAPES = {
    "hex": re.compile(r"(?=.*[0-9])[0-9a-f]{1,4}"),
    "code": re.compile(r"[A-Z]{2}[0-9]{2}"),
    "long_code": re.compile(r"[A-Z]{2}[0-9]{13,32}"),
    "numbered": re.compile(r"[^\W\d]+[0-9]{1,4}"),
}
_ATTRIBUTES = "word shape sort digits luhn luhn_shifted large anchor cue alnum".split()


def find_anchored_regions(text: str) -> Iterator[tuple[int, int]]:
    """Yield the merged character ranges around anchors, where entities can occur."""
    start = end = None
    for anchor in _ANCHOR.finditer(text):
        if end is None or anchor.start() - _MARGIN_CHARS > end:
            if end is not None:
                yield start, end
            start = max(anchor.start() - _MARGIN_CHARS, 0)
        end = anchor.end() + _MARGIN_CHARS
    if end is not None:
        yield start, end


def is_anchored(text: str, start: int, end: int) -> bool:
    """Return whether a span of ``text`` contains or closely follows an anchor."""
    tokens = _TOKEN.findall(text, 0, start)[-_CONTEXT:] + _TOKEN.findall(
        text, start, end
    )
    return any(map(_ANCHOR.search, tokens))


class Tokens:
    """A batch of texts as one flat token sequence; text ``i`` spans ``bounds[i]:bounds[i + 1]``.

    Entities never cross a line break, so newline padding isolates each text and its context.
    Candidates must contain or closely follow an anchor unless ``include_unanchored`` is set.
    """

    def __init__(self, texts: Sequence[str], include_unanchored: bool = False):
        self._everywhere = include_unanchored
        separator = "\n" * _CONTEXT
        matches = list(_TOKEN.finditer("".join(text + separator for text in texts)))
        text_offsets = lengths_to_offsets(
            [len(text) + len(separator) for text in texts]
        )
        spans = np.array([match.span() for match in matches]).reshape(-1, 2)
        self.bounds = np.searchsorted(spans[:, 0], text_offsets)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.starts, self.ends = spans.T - text_offsets[self.owners]

        table = np.array([_token_attributes(match[0]) for match in matches], np.uint64)
        self._of = attrs = dict(
            zip(_ATTRIBUTES, table.reshape(-1, len(_ATTRIBUTES)).T, strict=True)
        )
        attrs["glued"] = (spans[:, 0] == np.roll(spans[:, 1], 1)).astype(np.uint64)
        is_newline = attrs["word"] == _hash_feature("\n")
        attrs["glued"][is_newline | np.roll(is_newline, 1)] = 0
        self._opens = (attrs["alnum"] > 0) | np.isin(
            attrs["word"], [_hash_feature("+"), _hash_feature("(")]
        )

        # Precompute prefix sums so that summing over any span takes one subtraction.
        parity = np.cumsum(attrs["digits"]) % 2
        per_token_values = {
            **{name: attrs[name] for name in ("digits", "large", "anchor")},
            "breaks": is_newline,
            "words": (attrs["alnum"] > 0) & (attrs["sort"] != _hash_feature("9")),
            "ats": np.isin(
                attrs["word"], [_hash_feature(at) for at in ("@", "[at]", "(at)")]
            ),
            "colons": attrs["word"] == _hash_feature(":"),
            "blanks": attrs["glued"] == 0,
            "luhn_even": np.where(parity == 0, attrs["luhn"], attrs["luhn_shifted"]),
            "luhn_odd": np.where(parity == 1, attrs["luhn"], attrs["luhn_shifted"]),
        }
        self._totals = {
            name: lengths_to_offsets(values)
            for name, values in per_token_values.items()
        }

    def candidates(self) -> Iterator[Segments]:
        """Yield all candidate segments in batches of bounded size."""
        for start in range(0, len(self.starts), _TOKENS_PER_BATCH):
            yield self.candidates_from(slice(start, start + _TOKENS_PER_BATCH))

    def candidates_from(self, token_slice: slice) -> Segments:
        """Return single-line candidates starting in the slice and ending on a word or number."""
        attrs, prefix_sums = self._of, self._totals
        starts = np.flatnonzero(self._opens[token_slice])[:, None] + token_slice.start
        last_idx = np.minimum(
            starts + np.arange(MAX_ENTITY_TOKENS), len(self.starts) - 1
        )
        anchored = (
            prefix_sums["anchor"][last_idx + 1]
            > prefix_sums["anchor"][np.maximum(starts - _CONTEXT, 0)]
        )
        is_valid = (
            (attrs["alnum"][last_idx] > 0)
            & (prefix_sums["breaks"][last_idx + 1] == prefix_sums["breaks"][starts])
            & (anchored | self._everywhere)
        )

        def hash_spans(attribute: str) -> np.ndarray:
            """Hash each span's sequence of ``attribute`` values and the spacing between tokens."""
            salts = mix64(np.arange(1, MAX_ENTITY_TOKENS + 1, dtype=np.uint64))
            terms = mix64(
                2 * attrs[attribute][last_idx]
                + attrs["glued"][last_idx] * (last_idx > starts)
                + salts
            )
            return np.cumsum(terms, axis=1)[is_valid]

        span_starts = np.broadcast_to(starts, last_idx.shape)[is_valid]
        span_ends = last_idx[is_valid] + 1
        templates = self._templates(
            span_starts, span_ends, hash_spans("shape"), hash_spans("sort")
        )
        features = np.empty((len(span_starts), len(templates)), np.int32, order="F")
        for template_idx, template in enumerate(templates):
            hashes = np.full(len(span_starts), template_idx + 1, np.uint64)
            for values in template:
                hashes = hashes * GOLDEN + values.astype(np.uint64)
            features[:, template_idx] = mix64(hashes) >> (64 - FEATURE_BITS)
        return Segments(span_starts, span_ends - span_starts, features)

    def _templates(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        shape_hash: np.ndarray,
        class_hash: np.ndarray,
    ) -> list[tuple[np.ndarray, ...]]:
        """Return the feature templates, each a tuple of values to hash into one feature."""
        words, shapes, classes, adjacent = (
            self._of[name] for name in ("word", "shape", "sort", "glued")
        )
        sums = {
            name: prefix_sum[ends] - prefix_sum[starts]
            for name, prefix_sum in self._totals.items()
        }
        luhn_valid = (
            np.where(
                self._totals["digits"][ends] % 2, sums["luhn_odd"], sums["luhn_even"]
            )
            % 10
            == 0
        )
        num_gaps = sums["blanks"] - (adjacent[starts] == 0)
        before = (classes[starts - 1], adjacent[starts])
        after = (classes[ends], adjacent[ends])
        return [
            (),
            (shape_hash,),
            (class_hash,),
            (class_hash, sums["large"] > 0),
            (np.minimum(sums["digits"], 24), sums["words"] > 0),
            (sums["digits"] >= 14, sums["digits"] > 19, sums["words"] > 0, luhn_valid),
            (
                sums["anchor"] > 0,
                self._of["cue"][starts - 1] | self._of["cue"][starts - 2],
            ),
            (ends - starts, sums["words"]),
            (sums["ats"], sums["colons"], num_gaps),
            (words[starts],),
            (words[ends - 1],),
            (shapes[starts], num_gaps),
            (shapes[ends - 1], sums["ats"]),
            (words[ends - 2], ends - starts > 1),
            before,
            after,
            (*before, classes[starts - 2], adjacent[starts - 1]),
            (*after, classes[ends + 1], adjacent[ends + 1]),
            (words[starts - 1],),
            (words[starts - 1], words[starts - 2]),
            (words[starts - 1], words[starts - 2], words[starts - 3]),
            (words[starts - 1], class_hash),
            (words[starts - 1], words[starts - 2], class_hash),
            (words[ends],),
        ]


def _hash_feature(text: str) -> int:
    return zlib.crc32(text.encode())


@lru_cache(1 << 16)
def _token_attributes(token: str) -> tuple[int, ...]:
    """Return a token's ``_ATTRIBUTES``. Numbers are hashed by length, so no value is memorised."""
    digits = extract_digits(token)
    if digits == token:
        shape = "9" * min(len(token), 24)
        token_class = "9"
    elif token.isalpha():
        shape = token_class = (
            "a" if token.islower() else "A" if token.isupper() else "Aa"
        )
    elif token.isalnum():
        shape = token_class = next(
            (name for name, pattern in _SHAPES.items() if pattern.fullmatch(token)),
            "a9",
        )
    else:
        shape = token_class = token
    return (
        _hash_feature(shape if digits else token.lower()),
        _hash_feature(shape),
        _hash_feature(token_class),
        len(digits),
        luhn_sum(digits),
        luhn_sum(digits, shifted=True),
        (len(digits), digits) > (3, "255"),
        bool(_ANCHOR.search(token)),
        bool(token.isalpha() and _ANCHOR.search(token)),
        token.isalnum(),
    )
