"""Test that a task's results are independent of batch boundaries, even for batches with no words."""

import pyarrow as pa
import pytest

from skyledger.llm import decontamination, simhash
from skyledger.llm.batches import SPACED_WORD_TRANSLATION, Words, rebatch
from skyledger.llm.queries import PIECE_MODEL, tokenizer_file
from skyledger.llm.sentence_pieces import PieceModel
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

ITEM = prose("item", 12)
TEXTS = pa.array([*EDGE_CASE_TEXTS, f"a {ITEM} b", None, ITEM, prose(1, 50)])


@pytest.fixture(scope="module")
def kernels(tmp_path_factory) -> dict:
    index_dir = f"file:{tmp_path_factory.mktemp('automaton')}"
    items = pa.table({"item_id": ["1"], "text": [ITEM], "part": [0]})
    decontamination._build_partition_index(index_dir, 10, 1.0, items)
    scanner = decontamination._ContaminationScanner([f"{index_dir}/0.arrow"])
    model = PieceModel.from_file(tokenizer_file(PIECE_MODEL))

    def tokenize(texts: pa.Array) -> list:
        encoded = Words.of(texts, SPACED_WORD_TRANSLATION)
        tokens = encoded.distinct.take(encoded.codes).to_pylist()
        return [
            tokens[start:end] for start, end in zip(encoded.bounds, encoded.bounds[1:])
        ]

    return {
        "words": tokenize,
        "fingerprints": lambda texts: simhash.fingerprint_texts(texts, 3).tolist(),
        "leaks": lambda texts: pa.table(
            scanner.describe(texts), list("abcdef")
        ).to_pylist(),
        "pieces": lambda texts: model.encode(texts).to_pylist(),
    }


@pytest.mark.parametrize("rows", [1, 3])
@pytest.mark.parametrize("name", ["words", "fingerprints", "leaks", "pieces"])
def test_sliced_results_match_full_batch(kernels, name, rows):
    texts = TEXTS if name == "leaks" else TEXTS.fill_null("")
    slice_results = (
        kernels[name](texts.slice(start, rows)) for start in range(0, len(texts), rows)
    )
    assert sum(slice_results, []) == kernels[name](texts)


def test_rebatch_preserves_rows_when_splitting_and_merging():
    batch = pa.record_batch({"text": TEXTS})
    split_batches = list(rebatch([batch.slice(0, 0), batch], "text", size=50))
    assert len(split_batches) > 3 and pa.concat_batches(split_batches) == batch
    assert list(rebatch(split_batches, "text", size=20_000)) == [batch]
