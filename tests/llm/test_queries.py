"""Test the built-in corpus report queries on the sample tables."""

import hashlib
import html
import re
import zlib
from importlib.resources import files

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from skyledger.llm import queries
from skyledger.llm.mentions import find_seed_spans
from tests.comparison import assert_matches_sql, connect_duckdb
from tests.llm.corpus import whitespace_tokens
from tests.llm.test_simhash import reference_simhash
from tests.worlds import collect_sorted_rows


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    rows = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.mark.parametrize(
    ("query", "statement", "columns"),
    [
        (queries.quality_verdicts, "quality_counts", 7),
        (queries.license_scan, "license_phrases", 6),
        (queries.benchmark_leaks, "benchmark_hits", 6),
    ],
)
def test_leading_columns_match_reference_sql(spark, folder, query, statement, columns):
    sql = (files("skyledger.llm") / "sql" / f"{statement}.sql").read_text("utf-8")
    actual = query(spark, folder).toArrow().select(range(columns))
    assert_matches_sql(actual, connect_duckdb(folder), sql)


@pytest.mark.parametrize("query", [queries.quality_verdicts, queries.license_scan])
def test_row_level_rules_use_single_scan_without_python_udfs(spark, folder, query):
    plan = (
        query(spark, folder)
        .where("n_words > 5")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("FileScan") == 1 and not re.search(
        "Python|Pandas|Arrow|Join|Aggregate", plan
    )


def test_fingerprints_are_sixteen_hex_digits(spark, folder, texts):
    actual = collect_sorted_rows(
        queries.simhash_groups(spark, folder), "doc_id", "fingerprint"
    )
    assert actual == [
        (doc_id, f"{reference_simhash(text):016x}") for doc_id, text in texts.items()
    ]


def test_language_model_training_excludes_held_out_split(spark, folder, texts):
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts}
    token_counts = {
        doc_id: len(whitespace_tokens(text)) + 1 for doc_id, text in texts.items()
    }
    train_tokens = sum(
        count for doc_id, count in token_counts.items() if not held_out[doc_id]
    )
    scores = queries.language_model_scores(spark, folder)
    assert collect_sorted_rows(
        scores, "doc_id", "held_out", "n_tokens", "train_tokens"
    ) == [
        (doc_id, held_out[doc_id], token_counts[doc_id], train_tokens)
        for doc_id in texts
    ]


def test_seed_spans_are_ordered_by_kind_and_start(spark, folder, texts):
    def serialize_and_hash_spans(text: str) -> tuple[str, str]:
        spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in find_seed_spans(text)
        )
        return spans, hashlib.sha256(spans.encode()).hexdigest()

    actual = collect_sorted_rows(
        queries.personal_data(spark, folder), "doc_id", "spans", "base_sha256"
    )
    assert actual == [
        (doc_id, *serialize_and_hash_spans(text)) for doc_id, text in texts.items()
    ]


def test_token_checksums_match_reference_tokenizer(spark, folder, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.WORD_TOKENIZER))
    expected, offset = [], 0
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert collect_sorted_rows(queries.token_files(spark, folder)) == expected


def test_extracted_text_matches_article_elements_of_sample_pages(spark, data_root):
    def extract_expected_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<br?>", " ", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = (
        pq.read_table(data_root / "sf0.1" / "pages.parquet")
        .sort_by("page_id")
        .to_pylist()
    )
    actual = collect_sorted_rows(
        queries.main_texts(spark, str(data_root / "sf0.1")), "page_id", "text"
    )
    assert actual == [
        (page["page_id"], extract_expected_text(page["html"])) for page in pages
    ]
