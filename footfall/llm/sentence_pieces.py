"""SentencePiece encoding and decoding that matches the output of the ``sentencepiece`` library."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from footfall.llm.arrays import RaggedArray, prefix_sums
from footfall.llm.frames import batch_udf, broadcast_object, with_text_columns
from footfall.llm.viterbi import NO_PIECE, Segmenter, code_points

_SPACE_MARKER = "▁"
# Python's surrogateescape decodes each invalid byte to one of these surrogates, whereas SentencePiece uses U+FFFD.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def _decode_utf8(raw: pa.Array) -> pa.Array:
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [
                text.decode(errors="surrogateescape").translate(
                    _INVALID_BYTE_REPLACEMENTS
                )
                for text in raw.to_pylist()
            ]
        )


class PieceCodec:
    """Encoder and decoder for one model. Ids decode via ``surfaces``, or ``initial_surfaces`` at the start of a text."""

    def __init__(
        self,
        segmenter: Segmenter,
        surfaces: list[bytes],
        initial_surfaces: list[bytes],
        byte_ids: list[int],
        prefix: str,
    ) -> None:
        self._segmenter = segmenter
        self._byte_ids = np.array(byte_ids, np.int32)
        self._prefix = prefix
        self._size = len(surfaces)
        self._surfaces = RaggedArray.of_bytes(
            pa.array(surfaces + initial_surfaces, pa.binary())
        )

    def _with_byte_fallback(
        self, words: RaggedArray, pieces: RaggedArray
    ) -> RaggedArray:
        is_unknown = pieces.values == NO_PIECE
        unknown_chars = words.values[words.offsets[pieces.rows[is_unknown]]]
        utf8_bytes = RaggedArray.of_bytes(
            pa.array(map(chr, unknown_chars.tolist()), pa.string())
        )
        repeats = np.ones(len(is_unknown), np.int64)
        repeats[is_unknown] = utf8_bytes.lengths
        ids = np.repeat(pieces.values, repeats)
        ids[ids == NO_PIECE] = self._byte_ids[utf8_bytes.values]
        return RaggedArray(ids, prefix_sums(repeats)[pieces.offsets])

    def encode(self, texts: pa.Array) -> RaggedArray:
        characters = code_points(
            [
                text and self._prefix + text.replace(" ", _SPACE_MARKER)
                for text in texts.to_pylist()
            ]
        )
        words = self._segmenter.words(characters)
        dict_encoded = words.to_binary().dictionary_encode()
        word_bytes = RaggedArray.of_bytes(dict_encoded.dictionary)
        distinct_words = RaggedArray(
            word_bytes.values.view("<u4"), word_bytes.offsets // 4
        )
        pieces = self._with_byte_fallback(
            distinct_words, self._segmenter.segment(distinct_words)
        )
        return pieces.take(dict_encoded.indices.to_numpy()).joined(
            np.searchsorted(words.offsets, characters.offsets)
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        if ((ids.values < 0) | (ids.values >= self._size)).any():
            raise ValueError(f"Piece ids must lie between 0 and {self._size - 1}")
        is_control = self._surfaces.lengths[ids.values] == 0
        content_ids = ids.where(~is_control)
        content_ids.values[
            content_ids.offsets[:-1][content_ids.lengths > 0]
        ] += self._size
        # Split at control pieces so bytes on either side are not decoded as one character.
        control_positions = np.flatnonzero(is_control)
        segment_offsets = np.union1d(
            content_ids.offsets, control_positions - np.arange(len(control_positions))
        )
        text = RaggedArray.of_bytes(
            _decode_utf8(
                self._surfaces.take(content_ids.values)
                .joined(segment_offsets)
                .to_binary()
            )
        )
        return (
            text.joined(np.searchsorted(segment_offsets, content_ids.offsets))
            .to_binary()
            .view(pa.string())
        )


def load_codec(model_file: str) -> PieceCodec:
    """Load a lossless unigram or BPE model, i.e. one with byte fallback and no text normalisation."""
    model = ModelProto.FromString(Path(model_file).read_bytes())
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    piece_types = ModelProto.SentencePiece
    vocab = {
        entry.piece: piece_id
        for piece_id, entry in enumerate(model.pieces)
        if entry.type == piece_types.NORMAL
    }
    unsupported = {
        "is neither unigram nor BPE": trainer.model_type
        not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE),
        "has no byte fallback": not trainer.byte_fallback,
        "normalises text": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces,
        "marks spaces in an unusual way": trainer.treat_whitespace_as_suffix
        or not normalizer.escape_whitespaces,
        "has user-defined or unused pieces": any(
            e.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for e in model.pieces
        ),
        "has pieces with unlisted characters": not set("".join(vocab)) <= set(vocab),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"Cannot use {model_file}: the model {' and '.join(reasons)}")

    prefix = _SPACE_MARKER if normalizer.add_dummy_prefix else ""
    surfaces = []
    initial_surfaces = []
    byte_ids = [0] * 256
    for piece_id, entry in enumerate(model.pieces):
        if entry.type == piece_types.BYTE:
            surfaces.append(bytes.fromhex(entry.piece[3:5]))
            byte_ids[surfaces[-1][0]] = piece_id
        else:
            surface = {
                piece_types.CONTROL: "",
                piece_types.UNKNOWN: trainer.unk_surface,
            }.get(entry.type, entry.piece)
            surfaces.append(surface.replace(_SPACE_MARKER, " ").encode())
        initial_surfaces.append(
            surfaces[-1][1:] if entry.piece[0] == prefix else surfaces[-1]
        )
    segmenter = Segmenter(
        vocab,
        [entry.score for entry in model.pieces],
        is_bpe=trainer.model_type == TrainerSpec.BPE,
    )
    return PieceCodec(segmenter, surfaces, initial_surfaces, byte_ids, prefix)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``piece_ids``, ``n_pieces`` and ``round_trip`` columns, replacing any existing columns with those names.

    No BOS or EOS token is added. ``round_trip`` is true if the ids decode back to the text, which holds unless the text
    contains U+2581 (a space to SentencePiece). Null and empty texts produce no pieces, and long texts are not
    truncated. Only ``text`` is read, so nulls in other columns and duplicate rows pass through. Empty input gives
    empty output. There is no shuffle, and the model file is read only on the driver.
    """
    codec = broadcast_object(docs.sparkSession, load_codec(model_file))

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = codec.value.encode(texts)
        return [
            ids.to_arrow(),
            pa.array(ids.lengths),
            pc.equal(codec.value.decode(ids), texts),
        ]

    return with_text_columns(
        docs, encode, "piece_ids array<int>, n_pieces long, round_trip boolean"
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``piece_ids`` into the ``text`` column.

    Null arrays, null ids and control pieces decode to an empty string, and invalid UTF-8 bytes decode to U+FFFD.
    An out-of-range id fails the job, since it means the ids were produced by a different model.
    """
    codec = broadcast_object(encoded.sparkSession, load_codec(model_file))
    decode_udf = batch_udf(
        lambda ids: codec.value.decode(RaggedArray.of_arrow(ids)), "string", 1 << 20
    )
    return encoded.withColumn(
        "text", decode_udf(F.coalesce(F.array_compact("piece_ids"), F.array()))
    )
