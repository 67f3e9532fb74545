"""Test unigram encoding against an exhaustive search and the SentencePiece library."""

import math
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from skyledger.llm.double_array import DoubleArrayTrie
from skyledger.llm.queries import PIECE_MODEL, tokenizer_file
from skyledger.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from tests.llm.corpus import documents, edge_case_rows, prose, with_conflicting_columns
from tests.worlds import collect_sorted_rows


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.from_file(tokenizer_file(PIECE_MODEL))


def build_unigram_model(piece_scores: dict[str, float]) -> bytes:
    """Build a protobuf-encoded unigram model with byte fallback and no normalisation."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_entry(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    entries = [
        encode_entry("<unk>", 0, 2),
        *(encode_entry(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    entries += [encode_entry(text, score, 1) for text, score in piece_scores.items()]
    return (
        b"".join(entries)
        + encode_field(2, b"\x18\x01\x98\x02\x01")
        + encode_field(3, b"\x20\x00")
    )


@settings(max_examples=200)
@given(st.sets(st.binary(min_size=1, max_size=4), max_size=60), st.randoms())
def test_trie_occurrences_match_brute_force_search(keys, rng):
    entries = {key: index for index, key in enumerate(sorted(keys))}
    content = b"".join(rng.choices([*entries, b"\0", b"\xff"], k=20))
    remaining_bytes = np.arange(len(content), 0, -1)
    matches = DoubleArrayTrie.of(entries).occurrences(
        np.frombuffer(content, np.uint8), remaining_bytes
    )
    assert {pair for _, starts, values in matches for pair in zip(starts, values)} == {
        (start, value)
        for key, value in entries.items()
        for start in range(len(content))
        if content.startswith(key, start)
    }


@pytest.mark.parametrize("across_words", [False, True])
def test_unigram_encoding_matches_sentencepiece(tmp_path, across_words):
    rng = random.Random(3)
    alphabet = "abcé日▁" if across_words else "abcé日"
    stems = ["".join(rng.choices(alphabet, k=n % 4)) for n in range(300)]
    pieces = {rng.choice(["", "▁"]) + stem for stem in stems}
    piece_scores = {
        text: rng.uniform(-12, -2) for text in sorted({*pieces, *"abcé日▁"} - {""})
    }
    (tmp_path / "unigram.model").write_bytes(build_unigram_model(piece_scores))
    reference = SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    piece_model = PieceModel.from_file(str(tmp_path / "unigram.model"))
    texts = ["".join(rng.choices("aabbcé日  😀\n", k=size)) for size in range(120)]
    assert piece_model.within_words != across_words
    # Ignore order: permutations of the same pieces tie, and rounding may break the tie either way.
    actual = piece_model.encode(pa.array(texts)).to_pylist()
    assert list(map(sorted, actual)) == list(map(sorted, reference.encode(texts)))
    assert [reference.decode(ids) for ids in actual[1:]] == texts[1:]


def test_encoding_selects_highest_scoring_segmentation(model):
    scores = dict(zip(model.surfaces.to_pylist()[259:], model.scores[259:]))
    texts = [prose(seed, 12) + "  International  newspapers" for seed in range(20)]
    for text, ids in zip(texts, model.encode(pa.array(texts)).to_pylist()):
        content, best_scores = f" {text}".encode(), [0.0]
        for end in range(1, len(content) + 1):
            best_scores.append(
                max(
                    best_scores[start] + scores.get(content[start:end], -math.inf)
                    for start in range(end)
                )
            )
        assert model.scores[ids].sum() == pytest.approx(best_scores[-1])
    assert np.exp(model.scores[259:]).sum() == pytest.approx(1)


@settings(max_examples=200)
@given(st.lists(st.text() | st.text(" ▁a\n")))
def test_arbitrary_text_round_trips(model, texts):
    decoded = model.decode(model.encode(pa.array(texts, pa.string())))
    assert decoded.to_pylist() == [text.encode() for text in texts]


def test_edge_case_rows_round_trip_and_decode_with_sentencepiece(spark, model):
    docs_df = with_conflicting_columns(documents(spark, edge_case_rows()), "ids")
    encoded_df = encode_pieces(docs_df, model, keep=docs_df.columns, verify=True)
    reference = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    for row in encoded_df.collect():
        assert row.round_trip and row.n_tokens == len(row.ids)
        assert (reference.decode(row.ids) if row.ids else "") == (row.text or "")
    expected_df = docs_df.select("doc_id", "text").fillna("")
    assert collect_sorted_rows(decode_pieces(encoded_df, model)) == collect_sorted_rows(
        expected_df
    )
    assert encode_pieces(documents(spark, []), model).collect() == []


def test_decode_handles_null_empty_and_invalid_ids(spark, model):
    utf8_lead_byte_id = int(model.byte_ids[0xC3])
    id_lists = [None, [], [1, None, -5, 10**6, 2], [utf8_lead_byte_id]]
    df = spark.createDataFrame(list(enumerate(id_lists)), "doc_id long, ids array<int>")
    assert collect_sorted_rows(decode_pieces(df, model)) == [
        (0, ""),
        (1, ""),
        (2, ""),
        (3, "�"),
    ]
