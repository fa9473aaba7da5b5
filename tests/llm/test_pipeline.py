"""Corpus pipeline tests. The "toxic" word and the benchmark item are synthetic."""

from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from barsmith.llm.corpus import read_table
from barsmith.llm.pieces import PieceModel, decode_pieces
from barsmith.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    collect_ids,
    random_words,
    table,
)


def write_corpus(spark, folder, rows, labels, benchmark_items) -> str:
    make_documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, doc_id="int64", toxic="int32").write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, benchmark_items, item_id="int64", text="string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    rng = Random(1)
    return {doc_id: " ".join(random_words(rng, 80)) for doc_id in range(10, 410)}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    benchmark_text = " ".join(random_words(Random(2), 15))
    toxic_ids = range(350, 410)
    rows = [
        *(
            (doc_id, f"{text} grobnak" if doc_id in toxic_ids else text)
            for doc_id, text in texts.items()
        ),
        (500, texts[10].replace(" ", "")),
        (501, texts[11] + " more"),
        (502, f"{texts[12][:200]}. {benchmark_text}."),
        (503, benchmark_text),
        (504, " ".join(random_words(Random(3), 100_000))),
        *EDGE_CASE_ROWS,
    ]
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(10, 400)]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels, [(1, benchmark_text)]
    )


def test_each_stage_removes_only_expected_documents(spark, folder, texts):
    docs = read_table(spark, folder, "documents")
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        output = materialize(stage(spark, docs, folder))
        assert output.dtypes == docs.dtypes or name == "sentencepiece"
        docs, removed_ids[name] = output, set(collect_ids(docs)) - set(
            collect_ids(output)
        )
    assert removed_ids == {
        "toxicity": set(range(350, 410)),
        "exact_dedup": {None, 1, 2, 500},
        "jaccard_join": {501},
        "decontamination": {503},
        "sentencepiece": set(),
    }
    decoded = collect_by_id(decode_pieces(docs, PieceModel.read(spark)))
    assert len(decoded) == docs.count()
    assert (decoded[10].text, decoded[502].text) == (
        texts[10],
        f"{texts[12][:200]}. ….",
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert (
        result.columns == ["doc_id", "ids", "n_tokens", "lossless"]
        and result.collect() == []
    )
