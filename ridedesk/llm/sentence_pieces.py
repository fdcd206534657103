"""Encode and decode SentencePiece ids in a single pass without a shuffle."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ridedesk.llm.arrays import to_list_array, counts_to_offsets, concat_ranges
from ridedesk.llm.frames import make_text_udf, with_struct_fields
from ridedesk.llm.piece_lattice import Lattice
from ridedesk.llm.texts import Texts, encode_distinct, split_by_bytes

_WORD_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ "
_BATCH_BYTES = 2**24
_LATTICE_BYTES = 2**19

# Field numbers and enum values from the SentencePiece model protobuf.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE, _MARK_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _ADDS_PREFIX, _SQUEEZES_SPACES = 2, 3, 4
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model with byte fallback, serialized to executors in the task closure.

    ``pieces``, ``scores`` and ``ids`` describe the pieces that can match text, and ``surfaces``
    holds the decoded bytes for each id. ``normalizer`` holds the serialized model if it normalizes
    text before encoding.
    """

    pieces: list[str]
    scores: list[float]
    ids: list[int]
    byte_ids: list[int]
    surfaces: list[bytes]
    merges: bool
    adds_prefix: bool
    normalizer: bytes | None

    @classmethod
    def read(cls, path: str | Path) -> "PieceModel":
        """Read a local ``.model`` file."""
        content = Path(path).read_bytes()
        sections = list(_iter_protobuf_fields(content))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in sections
            if field_number == _PIECE
        ]
        trainer, normalizer = (
            dict(_iter_protobuf_fields(dict(sections)[n]))
            for n in (_TRAINER, _NORMALIZER)
        )
        texts = [entry[_TEXT].decode() for entry in entries]
        types = [entry.get(_TYPE, _NORMAL) for entry in entries]
        if (
            set(types) - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
            or types.count(_BYTE) != 256
            or trainer.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE)
            or trainer.get(_MARK_AS_SUFFIX)
        ):
            raise ValueError(
                "expected unigram or BPE with byte fallback and no user-defined piece"
            )
        ids = [i for i, kind in enumerate(types) if kind == _NORMAL]
        normalizes_text = normalizer.get(_CHARACTER_MAP) or normalizer.get(
            _SQUEEZES_SPACES, True
        )
        return cls(
            pieces=[texts[i] for i in ids],
            scores=[
                np.frombuffer(entries[i].get(_SCORE, bytes(4)), "<f4").item()
                for i in ids
            ],
            ids=ids,
            byte_ids=[texts.index(f"<0x{byte:02X}>") for byte in range(256)],
            surfaces=list(map(_surface_form, texts, types)),
            merges=trainer.get(_MODEL_TYPE) == _BPE,
            adds_prefix=bool(normalizer.get(_ADDS_PREFIX, True)),
            normalizer=content if normalizes_text else None,
        )


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``ids``, the SentencePiece token ids of the full text, and a ``round_trip`` flag.

    The flag is true if decoding the ids reproduces the text. It is false if normalization changes
    the text or the text contains the word boundary marker U+2581. Empty text has no ids, and null
    text gives null in both columns. Rows are encoded independently, so duplicate rows and ids are
    allowed. Text is never truncated, empty input produces empty output, and existing columns are
    kept unless an output has the same name.
    """

    def make_encoder():
        encode, decode = _Encoder(model), _Decoder(model)

        def encode_and_check(column: pa.Array) -> pa.Array:
            ids = encode(column.fill_null(""))
            round_trip = pc.equal(decode(ids), column.cast(pa.binary()))
            fields = ["ids", "round_trip"]
            return pa.StructArray.from_arrays(
                [ids, round_trip], fields, mask=column.is_null()
            )

        return encode_and_check

    encode_udf = make_text_udf(
        make_encoder, "struct<ids: array<int>, round_trip: boolean>", _BATCH_BYTES
    )
    return with_struct_fields(docs, encode_udf(F.make_valid_utf8("text")))


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``text``, decoded from the ``ids`` column; a null array gives null text.

    Control ids decode to an empty string, null or out-of-vocabulary ids to the unknown piece
    marker, and invalid UTF-8 bytes to U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = _Decoder(model)
        return (pc.if_else(ids.is_valid(), decode(ids), None) for ids in batches)

    decoded = F.arrow_udf(decode_batches, "binary")(F.col("ids").cast("array<long>"))
    return df.withColumn("text", F.make_valid_utf8(decoded.cast("string")))


class _Encoder:
    def __init__(self, model: PieceModel):
        self._model = model
        self._lattice = Lattice(model.pieces, model.scores, model.merges)
        self._ids = np.array([*model.ids, -1], np.int32)
        self._byte_ids = np.array(model.byte_ids, np.int32)
        self._normalizer = model.normalizer and SentencePieceProcessor(
            model_proto=model.normalizer
        )
        self._spans_words = re.search(
            f"[^\0{_WORD_MARK}]{_WORD_MARK}", "\0".join(model.pieces)
        )

    def __call__(self, column: pa.Array) -> pa.ListArray:
        # Use a space for the word boundary marker until words are deduplicated, to save bytes.
        if self._normalizer:
            normalized = pa.array(
                [self._normalizer.normalize(text) for text in column.to_pylist()]
            )
            column = pc.replace_substring(normalized, _WORD_MARK, " ")
        texts = Texts.of(column)
        if self._model.adds_prefix and not self._normalizer:
            non_empty = texts.lengths > 0
            prefixed = np.insert(texts.data, texts.offsets[:-1][non_empty], 0x20)
            texts = Texts(prefixed, counts_to_offsets(texts.lengths + non_empty))
        can_split = (texts.data == 0x20) & (not self._spans_words)
        return encode_distinct(
            texts, 1 + np.flatnonzero(can_split[1:] > can_split[:-1]), self._encode
        )

    def _encode(self, words: pa.Array) -> pa.ListArray:
        words = pc.replace_substring(words, " ", _WORD_MARK)
        chunks = split_by_bytes(words, _LATTICE_BYTES)
        return pa.concat_arrays([self._cut(words[chunk]) for chunk in chunks])

    def _cut(self, words: pa.Array) -> pa.ListArray:
        code_points = np.frombuffer(
            "\0".join([*words.to_pylist(), ""]).encode("utf-32-le"), "<u4"
        )
        starts, pieces = self._lattice.segment(code_points)
        word_offsets = np.searchsorted(
            starts, counts_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        )

        # Word separators produce no id; unknown characters fall back to one id per UTF-8 byte.
        id_counts = np.ones(len(pieces), np.int64)
        id_counts[word_offsets[1:] - 1] = 0
        is_unknown = (pieces == self._lattice.unknown) & (id_counts > 0)
        unknown_bytes = [
            chr(code).encode() for code in code_points[starts[is_unknown]].tolist()
        ]
        id_counts[is_unknown] = list(map(len, unknown_bytes))
        offsets = counts_to_offsets(id_counts)
        ids = np.repeat(self._ids[pieces], id_counts)
        fallback_ids = self._byte_ids[np.frombuffer(b"".join(unknown_bytes), np.uint8)]
        ids[concat_ranges(offsets[:-1][is_unknown], id_counts[is_unknown])] = (
            fallback_ids
        )
        return to_list_array(ids, offsets[word_offsets])


class _Decoder:
    def __init__(self, model: PieceModel):
        self._unknown = len(model.surfaces)
        surfaces = [*model.surfaces, _UNKNOWN_SURFACE.encode()]
        self._is_silent = np.array([not surface for surface in surfaces])
        # The second half of the lookup table decodes a text's first piece without its dummy prefix.
        leading_surfaces = list(surfaces)
        for i in model.ids if model.adds_prefix else ():
            leading_surfaces[i] = surfaces[i].removeprefix(b" ")
        self._surfaces = pa.array(surfaces + leading_surfaces, pa.large_binary())

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        starts, ends = offsets[:-1], offsets[1:]
        while (pending := starts < ends).any():
            starts, ends = starts[pending], ends[pending]
            is_empty = self._is_silent[ids[starts]]
            ids[starts[~is_empty]] += self._unknown + 1
            starts = starts[is_empty] + 1
            ends = ends[is_empty]
        decoded = Texts.of(self._surfaces.take(ids))
        return (
            Texts(decoded.data, decoded.offsets[offsets]).to_arrow().cast(pa.binary())
        )


def _surface_form(text: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes([int(text[1:-1], 16)])
    surfaces = {
        _NORMAL: text.replace(_WORD_MARK, " "),
        _UNKNOWN: _UNKNOWN_SURFACE,
        _CONTROL: "",
    }
    return surfaces[kind].encode()


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialized protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] & 0x80:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[pos : pos + size]
            pos += size
