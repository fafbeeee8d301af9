"""SentencePiece encoding and decoding as column expressions, without a shuffle.

Pieces never span words, so a task deduplicates the words in each chunk of texts, segments each
once with `piece_viterbi`, and maps the ids back to every occurrence.
"""

from __future__ import annotations

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from saldoflow.llm.batches import (
    map_texts,
    sizes_to_offsets,
    iter_chunks_by_size,
    texts_to_buffers,
    buffers_to_texts,
)
from saldoflow.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    PieceModel,
    parse_model,
)
from saldoflow.llm.piece_normalizer import CharacterMap
from saldoflow.llm.piece_viterbi import Segmenter, to_code_points

DEFAULT_MODEL = "piece_bpe_32k.model"
# Larger chunks have a higher share of duplicate words, so deduplication saves more work.
_CHUNK_BYTES = 6 << 20
_IDS_PER_CHUNK = 1 << 20
_SPACE = ord(" ")


def load_tokenizer(path: str | None = None) -> PieceTokenizer:
    """Load a tokenizer from a local model file, by default `DEFAULT_MODEL` in `$TOKENIZER_DIR`.

    The vocabulary is serialized with the tasks, so executors do not need the file.
    """
    model_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    return PieceTokenizer(parse_model(model_path.read_bytes()))


class PieceTokenizer:
    """A tokenizer that produces the same ids as SentencePiece. Rows are processed independently."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._segmenter = Segmenter(model)
        self._characters = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        surfaces = [piece.encode() for piece in model.pieces]
        surfaces[model.unknown_id] = model.unknown_surface.encode()
        self._byte_ids = np.full(256, model.unknown_id, np.int32)
        for id_ in np.flatnonzero(model.types == BYTE):
            surfaces[id_] = bytes([int(model.pieces[id_].strip("<>"), 16)])
            self._byte_ids[ord(surfaces[id_])] = id_
        self._surfaces = pc.if_else(model.types == CONTROL, b"", pa.array(surfaces))
        self._is_visible = (model.types != CONTROL) & [
            piece != " " for piece in model.pieces
        ]

    def encode(self, text: Column) -> Column:
        """Encode each full text as piece ids, without BOS or EOS tokens. Null text gives no ids."""
        return map_texts(self.encode_texts, text, "array<int>", _CHUNK_BYTES)

    def decode(self, ids: Column) -> Column:
        """Decode each array of ids to text.

        A null array decodes to an empty string, and a null or out-of-range id to the unknown piece.
        Each invalid UTF-8 byte is replaced with U+FFFD.
        """

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return self.decode_ids(id_lists)

        return F.arrow_udf(decode_batch, "string")(ids.cast("array<int>"))

    def round_trip(self, text: Column) -> Column:
        """Return a struct of the `ids` that `encode` produces and the text `decoded` from them.

        The decoded text equals the input unless the model is lossy. Every model treats a literal
        `SPACE_MARK` as a space; some also collapse spaces, normalize characters, or lack byte
        fallback for unknown characters.
        """

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = self.encode_texts(texts)
            return pa.StructArray.from_arrays(
                [ids, self.decode_ids(ids)], ["ids", "decoded"]
            )

        return map_texts(
            round_trip_batch,
            text,
            "struct<ids: array<int>, decoded: string>",
            _CHUNK_BYTES,
        )

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        data, text_starts = texts_to_buffers(self._normalize(texts))
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_word_start[text_starts] = True
        word_starts = np.flatnonzero(is_word_start)

        words = buffers_to_texts(data, word_starts).dictionary_encode()
        ids_by_word = self._encode_words(words.dictionary).take(words.indices)
        offsets = ids_by_word.offsets.take(np.searchsorted(word_starts, text_starts))
        return pa.ListArray.from_arrays(offsets, ids_by_word.values)

    def decode_ids(self, id_lists: pa.Array) -> pa.Array:
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        return pa.concat_arrays(
            [
                self._decode(id_lists[chunk].flatten(), sizes[chunk])
                for chunk in iter_chunks_by_size(sizes, _IDS_PER_CHUNK)
            ]
        )

    def _normalize(self, texts: pa.Array) -> pa.Array:
        is_empty = pc.equal(texts, "")
        texts = (self._characters.apply(texts) if self._characters else texts).cast(
            pa.string()
        )
        if self._model.squeeze_spaces:
            texts = pc.replace_substring_regex(pc.ascii_ltrim(texts, " "), "  +", " ")
            texts = pc.utf8_rtrim(texts, " " + SPACE_MARK)
            is_empty = pc.equal(texts, "")
        if self._model.dummy_prefix:
            texts = pc.if_else(
                is_empty, "", pc.binary_join_element_wise("", texts, " ")
            )
        return pc.replace_substring(texts, SPACE_MARK, " ")

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        characters = to_code_points(texts_to_buffers(words)[0].tobytes().decode())
        offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
        positions, ids = self._segmenter.segment(characters, offsets)

        is_unknown = ids == self._model.unknown_id
        repeats = np.ones(len(ids), int)
        if self._model.byte_fallback:
            unknown_characters = characters[positions[is_unknown]]
            repeats[is_unknown] += np.searchsorted(
                [0x80, 0x800, 0x10000], unknown_characters, side="right"
            )
            utf8_bytes = unknown_characters.tobytes().decode("utf-32-le").encode()
            ids = ids.repeat(repeats)
            ids[is_unknown.repeat(repeats)] = self._byte_ids[
                np.frombuffer(utf8_bytes, np.uint8)
            ]
        else:
            # Collapse consecutive unknown characters into a single unknown piece.
            repeats[1:] -= (
                is_unknown[1:] & is_unknown[:-1] & ~np.isin(positions[1:], offsets)
            )
            ids = ids.repeat(repeats)
        id_offsets = np.searchsorted(positions.repeat(repeats), offsets)
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)

    def _decode(self, flat_ids: pa.Array, sizes: np.ndarray) -> pa.Array:
        model = self._model
        ids = flat_ids.fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(model.types)), ids, model.unknown_id)
        surfaces = self._surfaces.take(ids)
        id_offsets = sizes_to_offsets(sizes)
        if model.squeeze_spaces:
            # Drop single-space pieces that precede a text's first visible piece.
            visible_counts = sizes_to_offsets(self._is_visible[ids])
            surfaces = pc.if_else(
                visible_counts[1:] == visible_counts[id_offsets[:-1]].repeat(sizes),
                b"",
                surfaces,
            )
        data, piece_starts = texts_to_buffers(surfaces)
        text_starts = piece_starts[id_offsets]
        content = buffers_to_texts(data, text_starts).view(pa.large_binary())
        if model.dummy_prefix or model.squeeze_spaces:
            # Strip the leading space added during encoding, unless it comes from a byte piece.
            first_piece = (
                np.searchsorted(piece_starts, text_starts[:-1], side="right") - 1
            )
            should_strip = np.append(model.types[ids] == NORMAL, False)[first_piece]
            content = pc.if_else(
                should_strip, pc.replace_substring_regex(content, "^ ", ""), content
            )
        try:
            return content.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in content.to_pylist()
            )
            return pa.array(
                [re.sub("[\udc80-\udcff]", "\ufffd", text) for text in escaped]
            )
