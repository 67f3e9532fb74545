"""Test deduplication of repeated chunks of lines."""

import random

import pytest
from pyspark.sql import functions as F

from skyledger.llm.line_chunks import remove_repeated_chunks
from tests.llm.corpus import documents, edge_case_rows, prose, with_conflicting_columns
from tests.worlds import collect_sorted_rows


def make_lines(seed_prefix: str, count: int) -> list[str]:
    return [prose(f"{seed_prefix}{i}", 8) for i in range(count)]


def run_deduplication(spark, *texts: list[str], **options) -> list[list[str]]:
    docs = documents(spark, enumerate(map("\n".join, texts)))
    rows = collect_sorted_rows(
        remove_repeated_chunks(docs, **options), "doc_id", "text"
    )
    return [text.split("\n") if text else [] for _, text in rows]


@pytest.mark.parametrize("options", [{}, {"window": 3, "radius": 2}])
def test_keeps_first_occurrence_and_removes_duplicates_at_any_offset(spark, options):
    passage = make_lines("long", 40)
    pair = make_lines("pair", 2)
    a = make_lines("a", 5)
    b = make_lines("b", 5)
    c = make_lines("c", 5)
    texts = a[:3] + passage + a[3:] + pair, b[:2] + passage + b[2:], pair + c + passage
    assert run_deduplication(spark, *texts, **options) == [texts[0], b, c]


def test_splits_duplicate_passage_from_adjacent_repeated_lines(spark):
    pair, (a, b, *unique) = make_lines("pair", 2), make_lines("other", 8)
    texts = (
        [a, unique[0]],
        [b, unique[1]],
        [a, unique[2]],
        [b, unique[3]],
        [a, *pair],
        [b, *pair],
    )
    assert run_deduplication(spark, *texts) == [*texts[:5], [b]]


def test_removes_excerpt_of_heavily_duplicated_document(spark):
    body = make_lines("body", 3)
    unique = make_lines("own", 2)
    actual = run_deduplication(spark, *[body] * 200, [unique[0], *body[:2], unique[1]])
    assert actual == [body, *[[]] * 199, unique]


def test_removes_overlapping_excerpts(spark):
    a, b, c, x, y, u, v = (prose(seed, 30) for seed in "abcxyuv")
    actual = run_deduplication(spark, [a, b, c], [x, a, b, y], [u, b, c, v])
    assert actual == [[a, b, c], [x, y], [u, v]]


def test_removes_exactly_the_lines_of_previously_seen_passages(shuffling):
    rng = random.Random(7)
    line_pool = make_lines("stock", 25)
    texts = [
        line_pool[:1] * 3,
        line_pool[1:2] * 5,
        line_pool[:1] * 3,
        line_pool[2:4] * 3,
    ]
    texts += [rng.choices(line_pool, k=rng.randrange(1, 12)) for _ in range(150)]
    first_end_by_pair, expected = {}, []
    for doc_id, text in enumerate(texts):
        removed = set()
        for n, pair in enumerate(zip(text, text[1:])):
            if first_end_by_pair.setdefault(pair, (doc_id, n + 1)) < (doc_id, n):
                removed |= {n, n + 1}
        expected.append([line for n, line in enumerate(text) if n not in removed])
    assert run_deduplication(shuffling, *texts) == expected


def test_removes_single_duplicate_line_only_above_paragraph_threshold(spark):
    paragraph = prose("paragraph", 51)
    short_line = prose("shorter", 50)
    unique = make_lines("own", 3)
    texts = [paragraph, unique[0], short_line], [
        short_line,
        unique[1],
        paragraph,
        "",
        unique[2],
    ]
    assert run_deduplication(spark, *texts) == [
        texts[0],
        [short_line, unique[1], unique[2]],
    ]
    assert run_deduplication(spark, *texts, paragraph_words=None) == [*texts]


def test_chunk_boundaries_resynchronize_after_shift(spark):
    """Every line is duplicated, so only the rolling hash can determine chunk boundaries."""
    passage = make_lines("passage", 300)
    first, rotated = run_deduplication(spark, passage, passage[101:] + passage[:101])
    assert first == passage
    assert len(rotated) <= 20


def test_handles_exact_duplicates_single_lines_blank_lines_and_internal_repeats(
    shuffling,
):
    header, (x, y, z), (p, q) = (
        ["Home | News"],
        make_lines("own", 3),
        make_lines("twice", 2),
    )
    body = make_lines("body", 7)
    with_blanks = ["first", "", " ", "second"]
    actual = run_deduplication(
        shuffling,
        body,
        body,
        header + [x],
        header + [y],
        [p, q, z, p, q],
        with_blanks,
        [*with_blanks, "", "end"],
    )
    assert actual == [
        body,
        [],
        header + [x],
        header + [y],
        [p, q, z],
        with_blanks,
        ["end"],
    ]


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    real_hash = F.xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda *c: real_hash(*c) if len(c) > 1 else real_hash(F.lit(0))
    )
    texts = make_lines("a", 3), make_lines("b", 3), make_lines("a", 3)
    assert run_deduplication(spark, *texts) == [texts[0], texts[1], []]


def test_removes_only_duplicate_chunks_and_preserves_every_distinct_line(spark):
    rng = random.Random(4)
    passages = [make_lines(f"p{n}-", rng.randrange(1, 9)) for n in range(30)]
    texts = [sum(rng.choices(passages, k=rng.randrange(1, 6)), []) for _ in range(60)]
    docs = documents(spark, enumerate(map("\n".join, texts)))
    actual = sorted(remove_repeated_chunks(docs).collect())
    for row, text in zip(actual, texts, strict=True):
        removed = {
            first + offset
            for first, count in row.removed_lines
            for offset in range(count)
        }
        assert row.text == "\n".join(
            line for n, line in enumerate(text) if n not in removed
        )
        assert (row.n_lines, row.n_removed_lines) == (len(text), len(removed))
        for n in removed:
            pair_starts = [
                start for start in (n - 1, n) if {start, start + 1} <= removed
            ]
            assert any(
                "\n".join(text[start : start + 2]) in "\n".join(earlier)
                for start in pair_starts
                for earlier in [*texts[: row.doc_id], text[: start + 1]]
            )
    assert {line for row in actual for line in row.text.splitlines()} == set(
        sum(texts, [])
    )
    assert sum(row.n_removed_lines for row in actual) > sum(map(len, texts)) / 3


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [*edge_case_rows(), (1, "\n".join(make_lines("many", 20_000)))]
    docs = with_conflicting_columns(documents(spark, rows), "gone", "n_lines")
    result_df = remove_repeated_chunks(docs)
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "gone"
    ) == collect_sorted_rows(docs, "doc_id", "text", "gone")
    assert result_df.columns.count("n_lines") == 1
    assert remove_repeated_chunks(documents(spark, [])).collect() == []
