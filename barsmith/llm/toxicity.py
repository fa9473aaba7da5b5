"""Document toxicity scoring with a recurrent network over overlapping text windows."""

from __future__ import annotations

import logging
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from barsmith.llm.batches import map_batches
from barsmith.llm.corpus import deduplicate_by_id, text_or_empty, select_texts
from barsmith.llm.sampling import take_by_rank
from barsmith.llm.window_model import WindowModel, Windows
from barsmith.sources.scratch import materialize

log = logging.getLogger(__name__)

THRESHOLD = 0.5


def held_out() -> Column:
    """Flag the 20% of ids held out for model evaluation. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = 15_000,
    sample_bytes: int = 24 << 20,
    seed: int = 0,
) -> WindowModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id, toxic``).

    The training sample is capped at ``sample_documents`` whole texts and ``sample_bytes``, with a
    third of each budget reserved for toxic texts. Sampling favours short texts, whose labels give
    a clearer training signal. The sample does not depend on partitioning.

    Other label values, including null, are ignored, and conflicting labels for an id resolve to
    toxic. If either class has no texts, a warning is logged and the model predicts the prior.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())
    model = WindowModel(
        (class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 2), seed
    )

    docs = select_texts(deduplicate_by_id(docs))
    doc_sizes = docs.select("doc_id", octet_length("text").alias("bytes"))
    labelled_sizes = materialize(doc_sizes.join(doc_labels, "doc_id"), "labelled-sizes")
    sampled_labels = [
        {"doc_id": doc_id, "toxic": toxic}
        for toxic, fraction in ((0, 2 / 3), (1, 1 / 3))
        for doc_id in _sample_ids(
            labelled_sizes.where(col("toxic") == toxic),
            int(fraction * sample_documents),
            int(fraction * sample_bytes),
            seed,
        )
    ]
    negatives, positives = _fetch_windows(docs, sampled_labels)
    pa.default_memory_pool().release_unused()
    if not model.fit(negatives, positives):
        log.warning(
            "there are no labelled texts of both kinds, so all texts get the same score"
        )
    return model


def score_toxicity(docs: DataFrame, model: WindowModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``n_windows`` for every row.

    The score is the maximum over all windows, regardless of position, and depends only on the
    text. Null texts and texts without words score 0. Rows are scored independently, so null and
    duplicate ids pass through unchanged.
    """
    score_fn = partial(
        _score_batch, model=docs.sparkSession.sparkContext.broadcast(model)
    )
    return map_batches(
        select_texts(docs), score_fn, "doc_id long, score double, n_windows long"
    )


def drop_toxic(
    docs: DataFrame, model: WindowModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to the rows that score below ``threshold``, without a shuffle."""
    rows = docs.select(struct("*").alias("row"), text_or_empty().alias("text"))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    filter_fn = partial(_filter_non_toxic, model=broadcast_model, threshold=threshold)
    return map_batches(rows, filter_fn, rows.select("row").schema).select("row.*")


def _sample_ids(
    doc_sizes: DataFrame, max_documents: int, max_bytes: int, seed: int
) -> list[int]:
    id_hash = pmod(xxhash64("doc_id", lit(seed)), 1 << 30)
    eligible_docs = doc_sizes.where(col("bytes").between(1, max_bytes))
    top_rows = take_by_rank(
        eligible_docs, max_documents, id_hash * col("bytes"), "doc_id"
    )
    cumulative_bytes = accumulate(row.bytes for row in top_rows)
    return [
        row.doc_id
        for row, total in zip(top_rows, cumulative_bytes, strict=True)
        if total <= max_bytes
    ]


def _fetch_windows(docs: DataFrame, sampled_labels: list[dict]) -> list[list[Windows]]:
    """Return the windows of the sampled non-toxic and toxic texts, without retaining the texts."""
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    labels = docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(sampled_labels, schema)
    )
    # At most ``sample_documents`` ids are broadcast, and at most ``sample_bytes`` are collected.
    sample = docs.join(broadcast(labels), "doc_id").toArrow()
    id_order = np.argsort(sample["doc_id"].to_numpy())
    targets = sample["toxic"].to_numpy()[id_order]
    return [
        Windows.sliced(sample["text"].take(id_order[targets == toxic]))
        for toxic in (0, 1)
    ]


def _score_batch(docs: pa.RecordBatch, model: Broadcast) -> pa.RecordBatch:
    return pa.record_batch(
        {"doc_id": docs["doc_id"], **model.value.score(docs["text"])}
    )


def _filter_non_toxic(
    rows: pa.RecordBatch, model: Broadcast, threshold: float
) -> pa.RecordBatch:
    return rows.select(["row"]).filter(
        model.value.score(rows["text"])["score"] < threshold
    )
