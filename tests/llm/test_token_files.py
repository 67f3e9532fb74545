"""Test lossless round trips and corruption detection for entropy coding and token files."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import rans, word_tokenizer
from skyledger.llm.queries import WORD_TOKENIZER, tokenizer_file
from skyledger.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.corpus import documents, edge_case_rows, prose, with_conflicting_columns

EOS_TOKEN_ID = 2


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def by_words(tokenizer) -> word_tokenizer.WordTokenizer:
    return word_tokenizer.WordTokenizer(tokenizer.to_str())


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> tuple[list, Path]:
    rows = [*((-7 * n, prose(n, 5 * n)) for n in range(300)), *edge_case_rows()]
    output_dir = tmp_path_factory.mktemp("tokens") / "odd [name]"
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    docs_df = with_conflicting_columns(documents(session, rows), "ids", "start")
    write_token_files(
        docs_df,
        str(output_dir),
        tokenizer_file(WORD_TOKENIZER),
        EOS_TOKEN_ID,
        file_tokens=60_000,
    )
    return rows, output_dir


@pytest.mark.parametrize(
    "size", [1, 33, rans.BLOCK_TOKENS, 129 * rans.BLOCK_TOKENS + 5]
)
@pytest.mark.parametrize("vocabulary", [1, 3, 70_000])
def test_rans_round_trips_and_compresses_near_entropy_limit(size, vocabulary):
    ids = (np.random.default_rng(size).zipf(1.2, size) % vocabulary).astype(np.uint32)
    counts = np.bincount(ids)
    frequency_table = rans.FrequencyTable.of(counts)
    blocks = rans.encode(ids, frequency_table)
    assert np.array_equal(rans.decode(blocks, size, frequency_table), ids)
    assert 32 * len(blocks.words) <= 1.01 * -np.log2(counts[ids] / size).sum()


@settings(max_examples=200)
@given(st.lists(st.text() | st.text("aA'sΣ \ń \x1c1.")))
def test_per_word_encoding_matches_full_text_encoding(
    tokenizer, by_words, monkeypatch, texts
):
    monkeypatch.setattr(word_tokenizer, "_REMEMBERED_WORDS", 50)
    ids, offsets = by_words.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert by_words.by_words
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_whitespace_preserving_tokenizer_falls_back_to_full_text_encoding():
    reference = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    ids, _ = word_tokenizer.WordTokenizer(reference.to_str()).encode(
        pa.array(["a  b\nc"])
    )
    assert ids.tolist() == reference.encode("a  b\nc").ids


def test_documents_round_trip_in_doc_id_order(spark, stored, tokenizer):
    rows, output_dir = stored
    (output_dir / "left-by-a-lost-task.rans").write_bytes(b"not in the manifest")
    expected, start = [], 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        ]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    actual = (
        read_token_files(spark, str(output_dir), share_tokens=20_000)
        .orderBy("start")
        .collect()
    )
    assert list(map(tuple, actual)) == expected
    packed_rows = (
        read_token_files(spark, str(output_dir), packed=True).orderBy("start").collect()
    )
    assert [
        (*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in packed_rows
    ] == expected
    assert len(list(output_dir.glob("*.rans"))) > 6


@pytest.mark.parametrize("damage", ["index", "words", "cut", "emptied"])
def test_corruption_is_detected_and_intact_blocks_remain_readable(
    stored, tmp_path, damage
):
    source_path = max(stored[1].glob("*.rans"), key=lambda path: path.stat().st_size)
    content = bytearray(source_path.read_bytes())
    corrupt_path = tmp_path / "damaged.rans"
    content[100 if damage == "index" else -100] ^= 1
    corrupt_path.write_bytes(content[: {"cut": -200, "emptied": 0}.get(damage)])
    with pytest.raises(rans.CorruptTokensError):
        corrupt_file = TokenFile(f"file:{corrupt_path}")
        corrupt_file.read(0, corrupt_file.bounds[-1])
    if damage in ("words", "cut"):
        assert np.array_equal(
            corrupt_file.read(5, 20_000),
            TokenFile(f"file:{source_path}").read(5, 20_000),
        )


def test_empty_input_round_trips_and_existing_output_is_rejected(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path),
        tokenizer_file(WORD_TOKENIZER),
        EOS_TOKEN_ID,
    )
    assert write_token_files(*args).collect() == []
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(*args)
