"""Tests for tokenizer parity with the reference libraries and for sequence packing invariants."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ridedesk.llm.jobs import BYTE_BPE_FILE, PIECE_MODEL_FILE, tokenizer_path
from ridedesk.llm.packing import (
    pack_pieces,
    plan_packs,
    tokenize_and_split,
    build_training_sequences,
)
from ridedesk.llm.piece_lattice import Lattice, suffix_array
from ridedesk.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from ridedesk.llm.token_ids import Encoder, TokenizerFile
from ridedesk.operators.frames import create_small_df
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, sorted_tuples

FRAGMENTS = [
    *"the The there's 'll internationalization naïve Größe привет λόγος 日本語 한국 🙂 ꙮ ٣ 2026".split(),
    *". , !!! == ---- ( <|endoftext|> <s> <0x41> ² ×".split(),
    *[" "] * 12,
    *[
        "   ",
        " " * 20,
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\xa0",
        " ",
        "　",
        "\x85",
        "\x1c",
        "\0",
    ],
]


def generate_random_texts(count):
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(count)]


LONG_TEXTS = [(8000, "a" * 20_000), (8001, "so on " * 30_000)]
ROWS = [*enumerate(generate_random_texts(400)), *EDGE_CASE_DOCUMENTS, *LONG_TEXTS]


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    path = tokenizer_path(name)
    tokenizer_file = TokenizerFile.read(path)
    reference = Tokenizer.from_file(path)
    code_point_texts = [
        f"a b{chr(code)}c {chr(code)}1 x{chr(code)} d" for code in range(0x600)
    ]
    texts = [*generate_random_texts(2_000), *code_point_texts, "", None]
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert Encoder(tokenizer_file)(pa.array(texts)).to_pylist() == expected
    assert Encoder(tokenizer_file)(pa.array(["", None])).to_pylist() == [[], []]
    assert bool(tokenizer_file.ranks) == (name == BYTE_BPE_FILE)


def test_packed_sequences_contain_every_token_exactly_once(spark):
    path = tokenizer_path(BYTE_BPE_FILE)
    capacity = 64
    eos_id = 1
    pad_id = 70_000
    pieces_df = tokenize_and_split(
        make_documents_df(spark, ROWS), TokenizerFile.read(path), eos_id, capacity
    )
    packed_df = pack_pieces(
        pieces_df.withColumns({"rank": F.lit("extra"), "offset": F.lit("old")}),
        capacity,
    )
    packed_rows = packed_df.orderBy("sequence_id", "offset").collect()

    reference = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in ROWS:
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, eos_id]
        starts = range(0, len(ids), capacity)
        expected += [
            (doc_id, start, len(ids), ids[start : start + capacity]) for start in starts
        ]
    ids_per_row = [np.frombuffer(row.ids, "<u4").tolist() for row in packed_rows]
    actual = [
        (row.doc_id, row.start, row.doc_tokens, ids)
        for row, ids in zip(packed_rows, ids_per_row)
    ]
    assert sorted_tuples(actual) == sorted_tuples(expected)

    sequences = defaultdict(list)
    for row, ids in zip(packed_rows, ids_per_row):
        assert (row.offset, row.length) == (len(sequences[row.sequence_id]), len(ids))
        sequences[row.sequence_id] += ids
    assert list(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) <= capacity
    assert sum(map(len, ids_per_row)) >= 0.99 * capacity * len(sequences)
    for row in build_training_sequences(packed_df, pad_id, capacity).collect():
        ids = sequences[row.sequence_id]
        padding = [] if len(ids).bit_count() == 1 else [pad_id] * (capacity - len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids + padding


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**12)))
def test_packing_plan_assigns_every_piece_within_capacity(histogram):
    patterns = plan_packs(histogram, 40)
    packed_counts = Counter()
    for pattern in patterns:
        assert (
            pattern.used == sum(length * count for length, count in pattern.items) <= 40
        )
        packed_counts.update(
            {length: count * pattern.packs for length, count in pattern.items}
        )
    assert packed_counts == Counter(histogram)
    assert len(patterns) <= 3 * len(histogram)


def test_shortest_pack_is_filled_first():
    assert {pattern.items for pattern in plan_packs({8: 1, 6: 1, 2: 1}, 10)} == {
        ((8, 1),),
        ((6, 1), (2, 1)),
    }
    with pytest.raises(ValueError, match="capacity"):
        plan_packs({11: 1}, 10)


def test_packing_handles_empty_input(spark):
    tokenizer_file = TokenizerFile.read(tokenizer_path(BYTE_BPE_FILE))
    assert (
        pack_pieces(
            tokenize_and_split(make_documents_df(spark, []), tokenizer_file, end_id=1)
        ).collect()
        == []
    )
    assert (
        pack_pieces(create_small_df(spark, [(None,), (0,)], "length int")).collect()
        == []
    )


@pytest.fixture(scope="module")
def model():
    return PieceModel.read(tokenizer_path(PIECE_MODEL_FILE))


def test_encoding_matches_sentencepiece_and_round_trips(spark, model):
    reference = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL_FILE))
    rows = [*ROWS, (8002, "a word▁mark ▁ becomes a space")]
    encoded_df = encode_pieces(make_documents_df(spark, rows), model).withColumnRenamed(
        "text", "original"
    )
    decoded_rows = decode_pieces(encoded_df, model).collect()
    assert sorted_tuples(
        (row.doc_id, row.original) for row in decoded_rows
    ) == sorted_tuples(rows)
    for row in decoded_rows:
        if row.original is None:
            assert (row.ids, row.round_trip, row.text) == (None, None, None)
        else:
            assert row.ids == reference.encode(row.original)
            assert row.text == row.original.replace("▁", " ")
            assert row.round_trip == (row.text == row.original)


def test_whitespace_normalization_matches_sentencepiece(spark, tmp_path):
    # Append a normalizer spec that enables remove_extra_whitespaces.
    model_proto = (
        Path(tokenizer_path(PIECE_MODEL_FILE)).read_bytes() + b"\x1a\x02\x20\x01"
    )
    path = tmp_path / "squeezing.model"
    path.write_bytes(model_proto)
    model = PieceModel.read(path)
    reference = SentencePieceProcessor(model_proto=model_proto)
    rows = [*ROWS, (8002, "  two   words "), (8003, "   ")]
    encoded_df = encode_pieces(make_documents_df(spark, rows), model).withColumnRenamed(
        "text", "original"
    )
    decoded_rows = decode_pieces(encoded_df, model).dropna(subset="original").collect()
    assert [row.text for row in decoded_rows if row.doc_id == 8002] == ["two words"]
    for row in decoded_rows:
        assert row.ids == reference.encode(row.original)
        assert row.text == reference.decode(row.ids)
        assert row.round_trip == (row.text == row.original)


def test_decoding_handles_special_and_invalid_ids(spark, model):
    word_id = model.ids[model.pieces.index("▁the")]
    bos_id = 1
    lead_byte_id = model.byte_ids[0xC3]
    cases = {
        "the the": [bos_id, word_id, word_id],
        "the ⁇  ⁇  ⁇ ": [word_id, -1, 10**6, None],
        "�": [lead_byte_id],
        "": [bos_id],
    }
    cases_df = create_small_df(
        spark, list(cases.items()), "expected string, ids array<int>"
    )
    assert all(
        row.text == row.expected for row in decode_pieces(cases_df, model).collect()
    )
    assert encode_pieces(make_documents_df(spark, []), model).collect() == []


@settings(deadline=None, database=None)
@given(st.text("ab", min_size=1, max_size=9))
def test_unigram_lattice_finds_optimal_segmentation(text):
    scores = {"a": -3.0, "b": -2.5, "ab": -4.0, "ba": -3.5, "aba": -6.25, "bb": -6.0}

    def find_best_score(suffix):
        candidate_scores = (
            scores[p] + find_best_score(suffix[len(p) :])
            for p in scores
            if suffix.startswith(p)
        )
        return max(candidate_scores, default=0)

    code_points = np.frombuffer(f"{text}\0".encode("utf-32-le"), "<u4")
    assert suffix_array(code_points, 16).tolist() == sorted(
        range(len(code_points)), key=lambda i: text[i:]
    )
    _, piece_indices = Lattice(
        list(scores), list(scores.values()), merges=False
    ).segment(code_points)
    pieces = [list(scores)[index] for index in piece_indices[:-1]]
    assert "".join(pieces) == text and sum(map(scores.get, pieces)) == find_best_score(
        text
    )
