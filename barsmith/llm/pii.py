"""Finding and masking personal data with a semi-Markov conditional random field.

The field scores whole candidate segments and chooses their boundaries and types together. It finds
what no fixed pattern does, such as local phone numbers, disguised e-mail addresses or a name after
a title. The matches of the fixed patterns are always reported as well.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache, partial
from itertools import islice
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, shiftright, xxhash64

from barsmith.llm.batches import map_batches
from barsmith.llm.corpus import (
    text_or_empty,
    pack_row_without_text,
    select_texts,
    with_new_text,
)
from barsmith.llm.pii_examples import ENTITY_KINDS, generate_synthetic_examples
from barsmith.llm.pii_features import (
    ANCHOR,
    MAX_ENTITY_TOKENS,
    Tokens,
    find_anchored_regions,
    is_anchored,
)
from barsmith.llm.pii_patterns import Span, find_pattern_spans
from barsmith.llm.sampling import take_by_rank
from barsmith.llm.semi_markov import Segments, SemiMarkovCrf

Example = tuple[str, Sequence[Span]]

STEPS = 400

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "by_pattern": pa.bool_(),
}
_FINDINGS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "spans": pa.list_(pa.struct(_SPAN_FIELDS))}
)
_EXAMPLES_PER_STEP = 32
_LEARNING_RATE = 0.5
_CHARS_PER_BATCH = 200_000


class Tagger:
    """A PII tagger that holds a trained CRF and its entity types.

    If ``everywhere`` is true, it scans the full text instead of only the anchored regions.
    """

    def __init__(
        self, labelled: Sequence[Example] = (), steps: int = STEPS, seed: int = 0
    ):
        """Train on synthetic examples, mixed equally with ``labelled`` examples if provided."""
        labelled_kinds = sorted({span.kind for _, spans in labelled for span in spans})
        self.kinds = tuple(dict.fromkeys([*ENTITY_KINDS, *labelled_kinds]))
        self.everywhere = not all(
            is_anchored(text, span.start, span.end)
            for text, spans in labelled
            for span in spans
        )
        self.field = SemiMarkovCrf(len(self.kinds), MAX_ENTITY_TOKENS)
        rng = Random(seed)
        synthetic = generate_synthetic_examples(seed)

        def sample_examples() -> list[Example]:
            labelled_sample = (
                rng.choices(labelled, k=_EXAMPLES_PER_STEP) if labelled else []
            )
            return [*islice(synthetic, _EXAMPLES_PER_STEP), *labelled_sample]

        self.field.fit(
            (self._batch(sample_examples()) for _ in range(steps)), _LEARNING_RATE
        )

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the non-overlapping entity spans of each text, ordered by position."""
        spans_by_row: list[list[Span]] = [[] for _ in texts]
        for regions in _batch_regions(texts, self.everywhere):
            region_texts = [texts[row][start:end] for row, start, end in regions]
            tokens = Tokens(region_texts, self.everywhere)
            for first_token, end, label in self.field.best_segments(
                tokens.candidates()
            ):
                row, offset, _ = regions[tokens.owners[first_token]]
                start, stop = offset + int(tokens.starts[first_token]), offset + int(
                    tokens.ends[end - 1]
                )
                spans_by_row[row].append(Span(self.kinds[label - 1], start, stop))
        return spans_by_row

    def _batch(
        self, examples: list[Example]
    ) -> tuple[Segments, np.ndarray, np.ndarray]:
        tokens = Tokens([text for text, _ in examples], self.everywhere)
        candidates = tokens.candidates_from(slice(0, None))
        first_tokens = candidates.firsts
        starts = tokens.starts[first_tokens]
        ends = tokens.ends[first_tokens + candidates.lengths - 1]
        labels = np.zeros(len(first_tokens), np.int64)
        offsets = np.searchsorted(first_tokens, tokens.bounds)
        for row, (_, spans) in enumerate(examples):
            row_slice = slice(offsets[row], offsets[row + 1])
            for kind, start, end in spans:
                labels[row_slice][
                    (starts[row_slice] == start) & (ends[row_slice] == end)
                ] = (self.kinds.index(kind) + 1)
        return candidates, tokens.bounds, labels


@cache
def default_tagger() -> Tagger:
    """Return the cached tagger trained only on synthetic examples."""
    return Tagger()


def train_tagger(
    labelled: DataFrame, sample_rows: int = 10_000, steps: int = STEPS
) -> Tagger:
    """Train a tagger on sentences with a ``text`` and ``spans`` of ``(kind, start, end)``.

    At most ``sample_rows`` rows are used. Spans that are too long or split a word are not candidate
    segments and are treated as unlabelled. If any span has no ``ANCHOR`` in or just before it (a
    bare name, for example), the tagger scores segments at every word, which is much slower.
    """
    rows = labelled.select("text", "spans").dropna()
    hash_rank = shiftright(xxhash64("text"), 1) + (1 << 62)
    examples = [
        (text, [Span(span.kind, span.start, span.end) for span in spans])
        for text, spans in take_by_rank(rows, sample_rows, hash_rank)
    ]
    return Tagger(examples, steps)


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` of ``(kind, start, end, by_pattern)``.

    Spans are sorted by start. Offsets are in code points, with the end exclusive. Pattern matches
    may overlap each other; a predicted span is added unless pattern matches already cover it. Null
    and empty texts have no spans. Rows are processed independently, so null and duplicate ids pass
    through unchanged.
    """
    find_pii = partial(_find_pii_batch, tagger=_broadcast_tagger(docs, tagger))
    return map_batches(select_texts(docs), find_pii, _FINDINGS_SCHEMA)


def mask_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Replace each PII span in ``docs`` with a placeholder such as ``<EMAIL>``, without a shuffle.

    Overlapping spans are merged and use the first span's placeholder. The ``n_chars`` column is
    updated if present. Other columns and rows without PII, including null texts, are unchanged.
    """
    rows = docs.select(
        pack_row_without_text().alias("row"), text_or_empty().alias("text")
    )
    schema = rows.withColumn("masked", lit(True)).schema
    mask_pii = partial(_mask_batch, tagger=_broadcast_tagger(docs, tagger))
    return with_new_text(map_batches(rows, mask_pii, schema), changed=col("masked"))


def _broadcast_tagger(docs: DataFrame, tagger: Tagger | None) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast(tagger or default_tagger())


def _batch_regions(
    texts: Sequence[str], full_scan: bool
) -> Iterator[list[tuple[int, int, int]]]:
    batch, n_chars = [], 0
    for row, text in enumerate(texts):
        for start, end in (
            [(0, len(text))] if full_scan else find_anchored_regions(text)
        ):
            batch.append((row, start, end))
            n_chars += end - start
            if n_chars >= _CHARS_PER_BATCH:
                yield batch
                batch, n_chars = [], 0
    if batch:
        yield batch


def _find_spans(texts: pa.Array, tagger: Tagger) -> list[list[tuple]]:
    rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, "." if tagger.everywhere else ANCHOR)
    )
    candidates = texts.take(rows).to_pylist()
    spans_by_row: list[list[tuple]] = [[] for _ in range(len(texts))]
    for row, text, predicted in zip(
        rows.to_pylist(), candidates, tagger.tag(candidates), strict=True
    ):
        pattern_spans, covered = find_pattern_spans(text), np.zeros(len(text), bool)
        for span in pattern_spans:
            covered[span.start : span.end] = True
        model_spans = [
            (*span, False)
            for span in predicted
            if not covered[span.start : span.end].all()
        ]
        spans_by_row[row] = sorted(
            [*((*span, True) for span in pattern_spans), *model_spans],
            key=lambda s: s[1],
        )
    return spans_by_row


def _find_pii_batch(docs: pa.RecordBatch, tagger: Broadcast) -> pa.RecordBatch:
    spans = _find_spans(docs["text"], tagger.value)
    return pa.record_batch([docs["doc_id"], spans], schema=_FINDINGS_SCHEMA)


def _mask_batch(rows: pa.RecordBatch, tagger: Broadcast) -> pa.RecordBatch:
    spans = _find_spans(rows["text"], tagger.value)
    masked = pa.array(map(_mask_text, rows["text"].to_pylist(), spans), pa.string())
    return pa.record_batch(
        {"row": rows["row"], "text": masked, "masked": list(map(bool, spans))}
    )


def _mask_text(text: str, spans: list[tuple]) -> str:
    parts, last_end = [], 0
    for kind, start, end, _ in spans:
        if start >= last_end:
            parts += [text[last_end:start], f"<{kind.upper()}>"]
        last_end = max(last_end, end)
    return "".join([*parts, text[last_end:]])
