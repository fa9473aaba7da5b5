"""Encoding and decoding tests, using the SentencePiece library as the reference."""

from __future__ import annotations

from itertools import product
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from barsmith.llm.pieces import (
    PieceModel,
    decode_pieces,
    default_model_path,
    encode_pieces,
)
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, make_documents
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def model(spark):
    return PieceModel.read(spark, default_model_path())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_model_path())


def make_random_model(
    model_type: int, seed: int, user_defined: tuple[str, ...] = ()
) -> bytes:
    """Build a random serialized model. For BPE, scores can tie and merges can outrank their parts."""
    rng, model = Random(seed), ModelProto()
    model.trainer_spec.model_type = model_type
    model.normalizer_spec.remove_extra_whitespaces = bool(seed % 2)
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    ngrams = [
        "".join(chars) for size in (2, 3, 4) for chars in product("ab▁", repeat=size)
    ]
    for piece in [*"ab▁", *rng.sample(ngrams, 60)]:
        score = (
            rng.randrange(12)
            if model_type == TrainerSpec.BPE
            else rng.randrange(1, 9999) / 64
        )
        if piece not in user_defined:
            model.pieces.add(piece=piece, score=-score)
    for piece in user_defined:
        model.pieces.add(piece=piece, type=ModelProto.SentencePiece.USER_DEFINED)
    return model.SerializeToString()


def test_token_ids_match_sentencepiece(model, library):
    rng = Random(1)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, 32_000)
    ]
    texts = [
        *(
            "".join(rng.choices(pieces[:limit], k=9))
            for limit in [50, 500, None] * 1500
        ),
        *(
            " " * spaces + "a" * letters
            for spaces in range(36)
            for letters in (0, 1, 17, 70)
        ),
        *("w" * 3001, "=" * 1500 + " x", "".join(rng.choices("ACGT", k=2500))),
        "\x00\r\n\t😀 ▁x 123 <s> 漢字かな",
    ]
    encoded = model.encode(pa.array(texts))
    assert encoded.to_pylist() == library.encode(texts)
    assert model.decode(encoded).to_pylist() == library.decode(encoded.to_pylist())


@pytest.mark.parametrize("kind", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
@pytest.mark.parametrize("seed", range(4))
def test_random_models_match_sentencepiece(kind, seed):
    model_bytes = make_random_model(kind, seed)
    rng = Random(seed)
    texts = [
        "".join(rng.choices("aaabbb  é", k=rng.randrange(30))) for _ in range(1000)
    ]
    texts.append("".join(rng.choices("ab", k=1100)))
    expected = SentencePieceProcessor(model_proto=model_bytes).encode(texts)
    assert PieceModel(model_bytes).encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("kind", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
@pytest.mark.parametrize("seed", range(4))
def test_user_defined_pieces_are_not_split(kind, seed):
    model_bytes = make_random_model(
        kind, seed, ("<turn>", "<turn>*", "\n", "\n\n", "▁▁▁", "aba", "«é")
    )
    rng = Random(seed)
    parts = [*"aaabbb  é«*\n", "<turn>", "<turn"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1000)]
    model = PieceModel(model_bytes)
    library = SentencePieceProcessor(model_proto=model_bytes)
    encoded = model.encode(pa.array(texts))
    assert encoded.to_pylist() == library.encode(texts)
    assert model.decode(encoded).to_pylist() == library.decode(encoded.to_pylist())
    assert model.encode(pa.array([""])).to_pylist() == [[]]


def test_rejects_word_model():
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceModel(make_random_model(TrainerSpec.WORD, 0))


def test_edge_case_rows_round_trip(spark, model):
    docs = make_documents(spark, [*EDGE_CASE_ROWS, (8, LONG_TEXT), (9, "ab" * 100_000)])
    encoded = encode_pieces(docs, model, verify=True)
    assert collect_tuples(decode_pieces(encoded, model)) == collect_tuples(
        docs, "doc_id", "coalesce(text, '')"
    )
    assert collect_tuples(encoded.where("NOT lossless OR n_tokens = 0"), "doc_id") == [
        (1,),
        (2,),
    ]
    assert encode_pieces(make_documents(spark, []), model).collect() == []


def test_invalid_ids_decode_to_placeholders(spark, model):
    rows = [(1, None), (2, [1, 264, 2]), (3, [264, None, 99_999]), (4, [3 + 0xFF])]
    decoded = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), model
    )
    assert collect_tuples(decoded) == [(1, ""), (2, "a"), (3, "a ⁇  ⁇ "), (4, "�")]
