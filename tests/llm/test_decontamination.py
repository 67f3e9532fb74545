"""Test the suffix automaton and decontamination against a brute-force n-gram search."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.decontamination import decontaminate
from skyledger.llm.suffix_automaton import SuffixAutomaton, build_automaton
from tests.llm.corpus import (
    normalized_tokens,
    documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.worlds import collect_sorted_rows


def make_benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def occurrences(
    words: list, items: list[list], widths: list[int]
) -> set[tuple[int, int, int]]:
    """Return (start, end, item index) for every benchmark n-gram that occurs in `words`."""
    return {
        (start, start + width, item_index)
        for item_index, (item, width) in enumerate(zip(items, widths))
        if item
        for windows in [
            {tuple(item[k : k + width]) for k in range(len(item) - width + 1)}
        ]
        for start in range(len(words) - width + 1)
        if tuple(words[start : start + width]) in windows
    }


@settings(max_examples=300)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=6),
    st.lists(st.integers(-1, 3), max_size=40),
    st.integers(1, 5),
)
def test_automaton_finds_longest_matches_and_all_windows(items, words, max_width):
    widths = [min(max_width, len(item)) for item in items]
    automaton = SuffixAutomaton(build_automaton(items, widths))
    substrings = {()} | {
        tuple(item[a:b]) for item in items for a in range(12) for b in range(a, 13)
    }
    expected_lengths = [
        max(n for n in range(end + 1) if tuple(words[end - n : end]) in substrings)
        for end in range(1, len(words) + 1)
    ]
    assert [length for _, length in automaton.matches(words)] == expected_lengths
    windows = automaton.windows(words)
    actual = {
        (a, b, item)
        for a, b, window, _ in windows
        for item in automaton.items_of(window)
    }
    assert actual == occurrences(words, items, widths)


@pytest.mark.parametrize(("coverage", "part_bytes"), [(1.0, 1 << 20), (0.5, 100)])
def test_matches_brute_force_search_and_removes_contamination(
    spark, coverage, part_bytes
):
    rng = random.Random(2)

    def random_text(n_words: int) -> str:
        separators = rng.choices([" ", ", ", "\n", "_"], k=n_words)
        return "".join(rng.choice("aAbé") + separator for separator in separators)

    items = [*enumerate(random_text(n) for n in (7, 9, 10, 11, 25, 25))]
    items += [(10, "two"), (11, None), (9, "?"), items[0], (None, "ONE")]
    rows = [
        *enumerate(random_text(300) for _ in range(60)),
        (70, f"x {items[4][1]} y"),
        *edge_case_rows(),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "n_hit").selectExpr(
        "*", "text AS original"
    )
    actual = decontaminate(
        docs, make_benchmark(spark, items), 10, coverage, part_bytes
    ).collect()
    item_tokens = [normalized_tokens(text) for _, text in items]
    widths = [min(10, math.ceil(coverage * len(item))) for item in item_tokens]
    assert len(actual) == len(rows) and sum(row.n_hit > 0 for row in actual) > 10
    for row in actual:
        words = normalized_tokens(row.original)
        matches = occurrences(words, item_tokens, widths)
        hit_positions = sorted(
            {pos for start, end, _ in matches for pos in range(start, end)}
        )
        assert [pos for span in row.spans for pos in range(*span)] == hit_positions
        assert (row.n_words, row.n_hit) == (len(words), len(hit_positions))
        assert row.item_ids == sorted(
            {str(items[n][0]) for _, _, n in matches} - {"None"}
        )
        assert (row.text == row.original) == (not hit_positions)
        assert not (
            hit_positions
            and occurrences(normalized_tokens(row.text), item_tokens, widths)
        )


def test_bigram_prefilter_causes_no_false_negatives_or_positives(spark):
    """Documents share the benchmark's vocabulary, so only bigrams can identify text to skip."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(150)]
    items = [rng.choices(vocabulary, k=length) for length in (1, 2, 9, 10, *[30] * 20)]

    def mix_excerpts_with_noise() -> list[str]:
        excerpts = (
            item[rng.randrange(2) : rng.randrange(25)] for item in rng.sample(items, 4)
        )
        return sum(
            (
                excerpt + rng.choices(vocabulary, k=rng.randrange(9))
                for excerpt in excerpts
            ),
            [],
        )

    texts = [
        items[5][:12] + ["w0"] + items[5][12:],
        *(mix_excerpts_with_noise() for _ in range(150)),
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    actual = decontaminate(docs, make_benchmark(spark, enumerate(map(" ".join, items))))
    actual = sorted(actual.collect())
    assert actual[0].longest_match == 18
    for row, words in zip(actual, texts, strict=True):
        matches = occurrences(words, items, [min(10, len(item)) for item in items])
        hit_positions = sorted(
            {pos for start, end, _ in matches for pos in range(start, end)}
        )
        assert [pos for span in row.spans for pos in range(*span)] == hit_positions
        assert row.item_ids == sorted({str(item) for _, _, item in matches})


def test_removes_contaminated_passage_and_preserves_surrounding_text(spark):
    item = prose("item", 30)
    short_prefix = " ".join(item.split()[:9])
    rows = [
        (1, f"Before it: {item.title()}. After it."),
        (2, f"Top\n{item}!\nEnd"),
        (3, short_prefix),
    ]
    result_df = decontaminate(
        documents(spark, rows), make_benchmark(spark, [(1, item)])
    )
    assert collect_sorted_rows(result_df, "doc_id", "text", "longest_match") == [
        (1, "Before it: After it.", 30),
        (2, "Top\n\nEnd", 30),
        (3, short_prefix, 0),
    ]


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert (
        decontaminate(documents(spark, []), make_benchmark(spark, [(1, "a")])).collect()
        == []
    )
    result_df = decontaminate(documents(spark, [(1, "a b")]), make_benchmark(spark, []))
    assert collect_sorted_rows(result_df) == [(1, "a b", 2, 0, 0, [], [])]
