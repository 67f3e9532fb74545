"""Test text statistics against reference counts, and each quality rule on text that violates it."""

import random
from collections import Counter

from pyspark.sql import functions as F

from skyledger.llm.quality_rules import RULES, Rule, assess_quality, drop_low_quality
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    prose,
    whitespace_tokens,
    with_conflicting_columns,
)
from tests.worlds import collect_sorted_rows


def counts(text: str | None) -> tuple:
    words = whitespace_tokens(text)
    lines = [line for line in (text or "").split("\n") if whitespace_tokens(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    starts = [
        start for start, window in enumerate(windows) if window_counts[window] > 1
    ]
    repeated = {start + offset for start in starts for offset in range(8)}
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_statistics_match_reference_counts(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a\n", "b\t", "#𝔸<\n", "\r\n", " "]
    random_texts = [
        "".join(rng.choices(fragments, k=size)) for size in range(0, 400, 3)
    ]
    rows = [
        *enumerate([*random_texts, "a " * 8, "a " * 9, "ab c " * 30_000]),
        *edge_case_rows(),
    ]
    actual = assess_quality(
        with_conflicting_columns(documents(spark, rows), "n_words", "kept")
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        stats = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert stats == counts(row.text)
        assert row.kept == (not row.broken_rules)


def test_each_rule_flags_its_violation_and_clean_text_passes(spark):
    words = prose(1, 100).split()
    lines = [prose(n, 10) for n in range(10)]
    failing_texts = {
        "too_short": " ".join(words[:19]),
        "word_length": " ".join(word * 3 if len(word) > 3 else word for word in words),
        "symbols": " ".join(word + "#" * (len(word) > 3) for word in words),
        "shouting": " ".join(words).upper(),
        "few_letters": " ".join(f"the {n * 7919}" for n in range(20, 70)),
        "few_stop_words": " ".join(word for word in words if len(word) > 3),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "repeated_passages": " ".join(words + words[:30]),
        "repeated_lines": "\n".join(f"{line}\nsame\nother" for line in lines),
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}... " for line in lines),
    }
    assert list(failing_texts) == [rule.name for rule in RULES]
    short_text = " ".join(failing_texts["few_stop_words"].split()[:30])
    passing_texts = ["\n".join(lines), " ".join(words[:20]), f"- {short_text}..."]
    docs = documents(spark, enumerate([*failing_texts.values(), *passing_texts, None]))
    actual = [
        violations
        for _, violations in collect_sorted_rows(
            assess_quality(docs), "doc_id", "broken_rules"
        )
    ]
    assert actual == [*([name] for name in failing_texts), [], [], [], ["too_short"]]


def test_threshold_is_inclusive(spark):
    passage = prose(1, 15)
    rows = [(n, f"{passage} x {prose(2, n - 2)} y {passage}") for n in (69, 70)]
    result_df = assess_quality(documents(spark, rows))
    assert collect_sorted_rows(result_df, "n_words", "n_repeat_words", "kept") == [
        (99, 30, False),
        (100, 30, True),
    ]


def test_stop_word_rule_skips_non_english_documents(spark):
    text = " ".join(word for word in prose(1, 100).split() if len(word) > 3)
    docs = documents(spark, [(1, text)]).withColumn(
        "lang", F.explode(F.lit(["en", "fi", None]))
    )
    assert collect_sorted_rows(drop_low_quality(docs), "lang") == [("fi",)]


def test_custom_rules_filter_rows_and_preserve_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a b"), (1, "a b"), (2, "a b c")]), "kept"
    )
    filtered_df = drop_low_quality(docs, [Rule("too_long", "n_words", high=2)])
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs.filter("doc_id = 1")
    )
    assert drop_low_quality(documents(spark, [])).collect() == []


def test_quality_predictions_match_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    labeled_df = assess_quality(docs).filter("n_words >= 20").join(labels, "doc_id")
    assert labeled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] >= 0.99
