"""Quality rules: a table of thresholds on text statistics, compiled into one projection.

Everything is a built-in expression over a single row, so there is no shuffle and no Python on
executors. The signals follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import (
    SPACED_WORD_PATTERN,
    find_all,
    has_word,
    let,
    text_or_empty,
    expand_struct,
)

WINDOW_WORDS = 8

# The most common function words of each language.
STOP_WORDS = {
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
}


@dataclass(frozen=True)
class Rule:
    """A document passes if ``count``, divided by ``per`` if given, lies within the bounds.

    Ratios over a few words or lines are unreliable, so the rule is skipped if ``per`` is below
    ``min_per``.
    """

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    min_per: int = 1

    def is_broken(self) -> Column:
        """Return true on a violation, and null (a pass) if the count is null or the rule is skipped."""
        value = F.col(self.count)
        if self.per:
            value = F.when(
                F.col(self.per) >= self.min_per, F.try_divide(value, self.per)
            )
        return (value < F.lit(self.low)) | (value > F.lit(self.high))


RULES = (
    Rule("too_short", "n_words", low=20),
    Rule("word_length", "word_chars", "n_words", low=3, high=12),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("shouting", "n_capitals", "word_chars", high=0.5),
    Rule("few_letters", "n_letters", "word_chars", low=0.5),
    Rule("few_stop_words", "n_stop_words", "n_words", low=0.02, min_per=50),
    Rule("stuttering", "n_doubled_words", "n_words", high=0.3),
    Rule("repeated_passages", "n_repeat_words", "n_words", high=0.3),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", high=0.9, min_per=3),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", high=0.5, min_per=3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Add text statistics, the names of any ``broken_rules`` and a ``kept`` flag to every row.

    Words are delimited by ASCII whitespace, and lines count only if they contain a word. The counts:

    * ``n_words``; ``word_chars``, the code points in them; ``n_letters``; ``n_capitals``.
    * ``n_symbols``: characters among ``#*$%&|<>``.
    * ``n_stop_words``: words on any of the lists. Null if a ``lang`` column names a language
      without a list, so that such a text isn't rejected for its language.
    * ``n_doubled_words``: words equal to the previous word.
    * ``n_repeat_words``: words in any eight-word window that occurs more than once in the text.
    * ``n_lines``, ``n_dup_lines`` (duplicates of an earlier line), ``n_bullet_lines`` and
      ``n_ellipsis_lines``.

    Bounds are inclusive. A null text is treated as empty: its counts are zero and it fails
    ``too_short``. Texts are never truncated, duplicate rows are each assessed, and the new
    columns replace input columns of the same names.
    """
    is_supported_lang = F.lit(True)
    if "lang" in docs.columns:
        is_supported_lang = F.coalesce(
            F.col("lang").cast("string").isin(*stop_words), is_supported_lang
        )
    all_stop_words = sorted(
        {word for words in stop_words.values() for word in words.split()}
    )
    text = text_or_empty()
    tokenized = F.struct(
        find_all(text, SPACED_WORD_PATTERN).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: has_word(line)).alias("lines"),
    )
    with_counts = expand_struct(
        docs,
        let(
            tokenized,
            lambda doc: _compute_quality_counts(
                text, doc["words"], doc["lines"], all_stop_words, is_supported_lang
            ),
        ),
    )
    rule_results = F.array(*(F.when(rule.is_broken(), rule.name) for rule in rules))
    broken_rules = F.array_compact(rule_results.cast("array<string>"))
    return with_counts.withColumns(
        {"broken_rules": broken_rules, "kept": F.size(broken_rules) == 0}
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with the input columns unchanged."""
    input_cols = [name for name in ("text", "lang") if name in docs.columns]
    packed = docs.select(F.struct("*").alias("doc"), *input_cols)
    return assess_quality(packed, rules).filter("kept").select("doc.*")


def _compute_quality_counts(
    text: Column,
    words: Column,
    lines: Column,
    stop_words: Sequence[str],
    is_supported_lang: Column,
) -> Column:
    def count_chars(char_class: str) -> Column:
        return F.length(F.array_join(find_all(text, f"{char_class}+"), ""))

    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    def ends_with_ellipsis(line: Column) -> Column:
        return F.right(F.rtrim(line, F.lit(" \t\r")), F.lit(3)).rlike(r"\.\.\.|…$")

    matched_stop_words = F.filter(words, lambda word: F.lower(word).isin(*stop_words))
    doubled_words = F.filter(words, lambda word, i: word == F.get(words, i - 1))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_letters": F.length(F.regexp_replace(text, r"\P{L}+", "")),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_stop_words": F.when(is_supported_lang, F.size(matched_stop_words)),
        "n_doubled_words": F.size(doubled_words),
        "n_repeat_words": F.when(
            _has_duplicate_window_hash(words), _count_repeated_words(words)
        ).otherwise(0),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦▪]\s"),
        "n_ellipsis_lines": F.size(F.filter(lines, ends_with_ellipsis)),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _window_starts(words: Column) -> Column:
    return F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1))


def _has_duplicate_window_hash(words: Column) -> Column:
    """Check whether two windows share a hash. Most texts have no such pair and can skip the sort."""
    hashes = F.transform(
        _window_starts(words),
        lambda start: F.xxhash64(F.slice(words, start, WINDOW_WORDS)),
    )
    n_windows = F.size(words) - (WINDOW_WORDS - 1)
    return F.when(n_windows > 1, F.size(F.array_distinct(hashes)) < n_windows)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows, sorting to make duplicates adjacent."""

    def build_window(start: Column) -> Column:
        window_text = F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS))
        return F.struct(window_text.alias("words"), start.alias("start"))

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            before = F.get(windows, i - 1)
            after = F.get(windows, i + 1)
            return (window["words"] == before["words"]) | (
                window["words"] == after["words"]
            )

        return F.sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    windows = F.sort_array(F.transform(_window_starts(words), build_window))
    return let(let(windows, find_duplicate_starts), count_covered_words)
