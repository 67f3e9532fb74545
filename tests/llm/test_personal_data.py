"""Test PII seeds and bootstrapping. All addresses, numbers and identifiers are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.mentions import find_mention_spans, passes_luhn, find_seed_spans
from skyledger.llm.personal_data import find_personal_data
from tests.llm.corpus import documents, edge_case_rows, prose, with_conflicting_columns
from tests.worlds import collect_sorted_rows


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def is_card(text: str) -> bool:
    return 16 <= len(extract_digits(text)) <= 19 and passes_luhn(extract_digits(text))


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}

TEXT_FRAGMENTS = [
    "a@b.c",
    "_x",
    "@",
    ".",
    " ",
    "-",
    "+1",
    "(",
    "0",
    "255.",
    "256",
    "1.2.3",
    "é",
]
TEXT_FRAGMENTS += ["41114111", "4111 1111-1111 1111", "555 0100"]


def collect_spans(result) -> dict[int, list[tuple[str, str]]]:
    return {
        row.doc_id: [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        for row in result.documents.collect()
    }


def test_validates_luhn_checksum():
    assert passes_luhn("4111111111111111") and passes_luhn("79927398713")
    assert not passes_luhn("4111111111111112")


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))
def test_seed_spans_match_reference_patterns(text):
    assert list(find_seed_spans(text)) == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.mark.parametrize(
    "unit", ["a", "1", "a.", "1.", "1 ", "12-", "+1(", "a@", "a_", "é-"]
)
def test_scans_long_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    list(find_mention_spans(f"@ {unit * 200_000} 1"))
    assert time.process_time() - start_time < 5


def test_bootstrapping_iteratively_discovers_new_identifiers(shuffling):
    sentences = [f"Please write to user{n}@mail.example" for n in range(8)]
    sentences += [f"Please write to @handle_{n}" for n in range(6)]
    sentences += [f"Account holder: @handle_{n}" for n in range(6)]
    sentences += ["Account holder: ZX-99-1234", "Found in passing ZX-99-1234"]
    sentences += [f"the host{n}@mail.example" for n in range(5)]
    sentences += ["the order A1234567 of 2026-03-04", "Please write to us"]
    rows = [
        (n, f"{prose(n, 20)} 𝔸. {text} x{prose(-n, 20)}")
        for n, text in enumerate(sentences)
    ]
    result = find_personal_data(documents(shuffling, rows))
    spans = collect_spans(result)
    assert spans[0] == [("email", "user0@mail.example")]
    assert spans[8] == spans[14] == [("identifier", "@handle_0")]
    assert spans[20] == spans[21] == [("identifier", "ZX-99-1234")]
    assert spans[27] == spans[28] == []
    patterns = collect_sorted_rows(result.patterns, "side", "phrase")
    assert ("before", "write to") in patterns and (
        "before",
        "account holder",
    ) in patterns
    assert ("before", "the") not in patterns


def test_learns_patterns_from_custom_seeds_but_not_duplicate_documents(spark):
    texts = ["reach me at one@mail.example"] * 50 + ["reach me at AB123456"]
    texts += [f"{n} badge number B-{n}0000" for n in range(4)]
    seeds = spark.createDataFrame([(f"B-{n}0000",) for n in range(3)], "value string")
    spans = collect_spans(find_personal_data(documents(spark, enumerate(texts)), seeds))
    assert spans[50] == [] and spans[54] == [("identifier", "B-30000")]


def test_identifier_after_keyword_becomes_seed_unless_token_is_common(spark):
    texts = [
        'password = "hunter22"',
        "my token ERC-20",
        *(f"{n} ERC-20 {n}x" for n in range(60)),
    ]
    spans = collect_spans(
        find_personal_data(documents(spark, enumerate([*texts, "just hunter22"])))
    )
    assert {
        doc_id: doc_spans for doc_id, doc_spans in spans.items() if doc_spans
    } == dict.fromkeys([0, 62], [("identifier", "hunter22")])


def test_detects_secret_after_keyword_regardless_of_frequency(spark):
    # These secrets are synthetic test data.
    texts = [f"{prose(n, 5)} token tk_00aa11 {prose(-n, 5)}" for n in range(100)]
    texts += ["password pw_22bb33", *["it was pw_22bb33 all along"] * 100]
    texts += ["api key ak_44cc55"] * 10 + [
        f"{prose(n, 5)} ak_44cc55" for n in range(100, 200)
    ]
    spans = collect_spans(find_personal_data(documents(spark, enumerate(texts))))
    secrets = ["tk_00aa11"] * 100 + ["pw_22bb33"] * 101 + ["ak_44cc55"] * 110
    assert spans == {n: [("identifier", secret)] for n, secret in enumerate(secrets)}


def test_counts_learned_pattern_support_once_per_mention(shuffling):
    # The addresses, handle and model number are synthetic test data.
    sentences = [f"please write to user{n}@mail.example" for n in range(8)]
    sentences += ["please write to @handle_1"] * 200
    sentences += ["please write to XR-2000", *["XR-2000"] * 99]
    texts = [
        f"{prose(n, 5)} {text} {prose(-n - 999, 5)}" for n, text in enumerate(sentences)
    ]
    spans = collect_spans(find_personal_data(documents(shuffling, enumerate(texts))))
    assert [spans[n] for n in range(8, 308)] == [
        [("identifier", "@handle_1")]
    ] * 200 + [[]] * 100


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    rows = [*edge_case_rows(), *[(1, "10.0.0.1")] * 2, (None, "+1 555 010 0000")]
    result_df = find_personal_data(
        with_conflicting_columns(documents(spark, rows), "spans", "kind")
    ).documents
    assert result_df.count() == len(rows)
    assert collect_sorted_rows(
        result_df.filter("size(spans) > 0"), "doc_id", "spans.kind", "kind"
    ) == [
        (None, ["phone"], "extra"),
        *[(1, ["ip"], "extra")] * 2,
    ]
    assert find_personal_data(documents(spark, [])).documents.collect() == []
