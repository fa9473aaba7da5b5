"""SentencePiece encoding and decoding, producing the same ids as the SentencePiece library."""

from __future__ import annotations

import os
import re
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from barsmith.llm.arrays import (
    lengths_to_offsets,
    list_array,
    concat_ranges,
    utf8_bytes,
)
from barsmith.llm.batches import map_batches
from barsmith.llm.corpus import select_texts
from barsmith.llm.viterbi import Segmenter

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_PieceType = ModelProto.SentencePiece
# Unigram score per byte after the first of a user-defined piece, so that it takes precedence.
_USER_BONUS = 0.1


def default_model_path() -> str:
    """Return the default model's path, based on the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder of {DEFAULT_MODEL}, or name a model"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


class PieceModel:
    """A unigram or BPE model loaded from the bytes of a ``.model`` file.

    User-defined pieces, such as chat turn markers, are never split. A unigram model scores them
    above all other pieces; a BPE model extracts them before segmentation by leftmost-longest match.
    """

    def __init__(self, content: bytes):
        model = ModelProto.FromString(content)
        trainer = model.trainer_spec
        normaliser = model.normalizer_spec
        if (
            trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
            or trainer.treat_whitespace_as_suffix
            or any(piece.type == _PieceType.UNUSED for piece in model.pieces)
        ):
            raise ValueError(
                "only unigram and BPE models without unused pieces are supported"
            )
        self._unknown = trainer.unk_id
        self._prefix = " " if normaliser.add_dummy_prefix else ""
        needs_normaliser = (
            normaliser.precompiled_charsmap or normaliser.remove_extra_whitespaces
        )
        self._rewriter = (
            SentencePieceProcessor(model_proto=content) if needs_normaliser else None
        )

        surfaces = [_surface(piece, trainer.unk_surface) for piece in model.pieces]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        vocab_by_type: dict[int, dict[bytes, int]] = {
            _PieceType.BYTE: {},
            _PieceType.USER_DEFINED: {},
        }
        for piece_id, (piece, surface) in enumerate(
            zip(model.pieces, surfaces, strict=True)
        ):
            vocab_by_type.setdefault(piece.type, {})[surface] = piece_id
        self._byte_ids = np.array(
            [piece_id for _, piece_id in sorted(vocab_by_type[_PieceType.BYTE].items())]
        )

        is_bpe = trainer.model_type == TrainerSpec.BPE
        vocab, user_defined = (
            vocab_by_type[_PieceType.NORMAL],
            vocab_by_type[_PieceType.USER_DEFINED],
        )
        scores = np.array([piece.score for piece in model.pieces], np.float32)
        scores[list(user_defined.values())] = [
            _user_score(surface) for surface in user_defined
        ]
        self._reserved = (
            _ReservedPieces(user_defined) if is_bpe and user_defined else None
        )
        vocab = (
            self._reserved.without(vocab) if self._reserved else vocab | user_defined
        )

        # Text can be split between two bytes unless they share a character or are adjacent in a piece.
        self._cuts = np.ones((256, 256), bool)
        self._cuts[:, 0x80:0xC0] = False
        for surface in vocab:
            self._cuts[list(surface[:-1]), list(surface[1:])] = False
        piece_to_id = {
            surface.decode(): piece_id for surface, piece_id in vocab.items()
        }
        self._segmenter = Segmenter(piece_to_id, scores, self._unknown, is_bpe)

    @classmethod
    def read(cls, spark: SparkSession, path: str | None = None) -> PieceModel:
        """Load a model from any Spark-readable path, defaulting to the one in ``TOKENIZER_DIR``."""
        if path is None:
            with open(default_model_path(), "rb") as file:
                return cls(file.read())
        return cls(
            bytes(spark.read.format("binaryFile").load(str(path)).first().content)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as piece ids, segmenting each distinct word in the batch only once."""
        data, offsets = utf8_bytes(self._normalise(texts))
        split_mask = np.ones(len(data) + 1, bool)
        split_mask[1:-1] = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        split_mask[offsets] = True
        if self._reserved:
            self._reserved.cut_out(data, offsets, split_mask)
        word_offsets = np.flatnonzero(split_mask)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1, buffers)
        distinct = words.dictionary_encode()
        encoded = self._encode_words(distinct.dictionary).take(distinct.indices)
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        if len(self._byte_ids):
            return list_array(offsets, ids)
        # Without byte fallback, consecutive unknown characters collapse into one unknown piece.
        keep_mask = np.append(
            (ids != self._unknown) | (np.roll(ids, 1) != self._unknown), True
        )
        keep_mask[offsets] = True
        return list_array(lengths_to_offsets(keep_mask)[offsets], ids[keep_mask[:-1]])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text."""
        flat_ids = pc.list_flatten(ids).fill_null(self._unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, self._unknown
        )
        data, piece_offsets = utf8_bytes(self._surfaces.take(flat_ids))
        offsets = piece_offsets[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        parts = np.split(data, offsets[1:])[:-1]
        decoded = [
            str(part, "utf-8", "replace").removeprefix(self._prefix) for part in parts
        ]
        return pa.array(decoded, pa.string())

    def _normalise(self, texts: pa.Array) -> pa.Array:
        if self._rewriter is not None:
            texts = pa.array(
                map(self._rewriter.normalize, texts.to_pylist()), pa.string()
            )
        else:
            prefixes = pc.if_else(pc.equal(texts, ""), "", self._prefix)
            texts = pc.binary_join_element_wise(prefixes, texts.cast(pa.string()), "")
        return pc.replace_substring(texts, _SPACE_MARK, " ")

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = utf8_bytes(words)
        is_lead_byte = data & 0xC0 != 0x80
        char_offsets = lengths_to_offsets(is_lead_byte)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
        ids_by_end = self._segmenter.segment(
            code_points, np.diff(char_offsets[offsets])
        )
        if self._reserved:
            self._reserved.keep_whole(words, char_offsets[offsets], ids_by_end)
        ids_by_byte = ids_by_end[char_offsets[1:] - 1]
        ids = np.where(is_lead_byte, ids_by_byte, -1)
        if len(self._byte_ids):
            is_unknown = ids_by_byte == self._unknown
            ids[is_unknown] = self._byte_ids[data[is_unknown]]
        return list_array(
            lengths_to_offsets(ids >= 0)[offsets], ids[ids >= 0].astype(np.int32)
        )


class _ReservedPieces:
    """Pieces that are never split or merged with their neighbours, keyed by surface form."""

    def __init__(self, pieces: dict[bytes, int]):
        longest_first = sorted(pieces, key=len, reverse=True)
        self._pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        self._surfaces = pa.array(list(pieces), pa.large_string())
        self._ids = np.array(list(pieces.values()))

    def without(self, vocab: dict[bytes, int]) -> dict[bytes, int]:
        """Filter out ``vocab`` entries containing a reserved piece, since they are unreachable."""
        return {
            text: piece_id
            for text, piece_id in vocab.items()
            if not self._pattern.search(text)
        }

    def cut_out(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> None:
        """Update ``split_mask`` in place so that each reserved piece becomes a separate word."""
        for text_start, text_end in pairwise(offsets.tolist()):
            for match in self._pattern.finditer(data, text_start, text_end):
                start, end = match.span()
                split_mask[start:end] = False
                split_mask[start] = split_mask[end] = True

    def keep_whole(
        self, words: pa.Array, offsets: np.ndarray, ids_by_end: np.ndarray
    ) -> None:
        """Update ``ids_by_end`` in place so a word that is a reserved piece gets only that id."""
        piece_indices = pc.index_in(words, self._surfaces).fill_null(-1).to_numpy()
        word_indices = np.flatnonzero(piece_indices >= 0)
        ids_by_end[
            concat_ranges(offsets[word_indices], np.diff(offsets)[word_indices])
        ] = -1
        ids_by_end[offsets[word_indices + 1] - 1] = self._ids[
            piece_indices[word_indices]
        ]


def encode_pieces(
    docs: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Tokenize each row and return ``doc_id, ids, n_tokens``, without BOS or EOS tokens.

    Null and empty texts produce no ids. Rows are encoded independently, so null and duplicate
    document ids pass through unchanged. With ``verify``, the ids are decoded again and a
    ``lossless`` column reports whether the text round-trips. It does not if normalisation changes
    the text, or if the text contains U+2581, which SentencePiece treats as a space.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = (
        "doc_id long, ids array<int>, n_tokens long" + ", lossless boolean" * verify
    )
    return map_batches(
        select_texts(docs),
        partial(_encode, model=broadcast_model, verify=verify),
        schema,
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id, text``.

    Null and empty lists decode to an empty string, and control pieces are omitted. Null or
    out-of-range ids decode as the unknown piece, and invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)
    rows = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<long>"))
    return map_batches(
        rows, partial(_decode, model=broadcast_model), "doc_id long, text string"
    )


def _surface(piece: _PieceType, unk_surface: str) -> bytes:
    """Return the bytes a piece decodes to. Byte pieces have the form ``<0x0A>``."""
    if piece.type == _PieceType.BYTE:
        return bytes.fromhex(piece.piece[3:5])
    surface_by_type = {_PieceType.UNKNOWN: unk_surface, _PieceType.CONTROL: ""}
    return surface_by_type.get(
        piece.type, piece.piece.replace(_SPACE_MARK, " ")
    ).encode()


def _user_score(surface: bytes) -> float:
    return _USER_BONUS * (len(surface.replace(b" ", _SPACE_MARK.encode())) - 1)


def _encode(docs: pa.RecordBatch, model: Broadcast, verify: bool) -> pa.RecordBatch:
    ids = model.value.encode(docs["text"])
    columns = {
        "doc_id": docs["doc_id"],
        "ids": ids,
        "n_tokens": ids.value_lengths().cast("int64"),
    }
    if verify:
        columns["lossless"] = pc.equal(model.value.decode(ids), docs["text"])
    return pa.record_batch(columns)


def _decode(rows: pa.RecordBatch, model: Broadcast) -> pa.RecordBatch:
    return pa.record_batch(
        {"doc_id": rows["doc_id"], "text": model.value.decode(rows["ids"])}
    )
