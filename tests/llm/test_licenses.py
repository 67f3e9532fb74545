"""Test the license scan against a brute-force scan that applies every rule to every text."""

import random
import re

from skyledger.llm.licenses import default_signatures, parse_signatures, scan_licenses
from tests.llm.corpus import (
    normalized_tokens,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.worlds import collect_sorted_rows

SIGNATURES = default_signatures()
PATTERNS = [
    re.compile(rf"(?<!\S)(?:{signature.pattern})(?!\S)") for signature in SIGNATURES
]


def generate_matching_text(pattern: str, rng: random.Random) -> str:
    """Generate random text that matches a rule's regex pattern."""

    def expand_quantifier(choices: list[str], quantifier: str) -> str:
        bounds = (
            re.findall(r"\d+", quantifier)
            or {"": [1], "?": [0, 1], "+": [1, 3]}[quantifier]
        )
        return "".join(rng.choices(choices, k=int(rng.choice(bounds))))

    def expand_char_class(match: re.Match) -> str:
        return expand_quantifier(re.findall(match[1], "0123456789acsz"), match[2])

    quantifier = r"([?+]|\{[0-9,]+\}|)"
    text = re.sub(r"(\[[^]]+\])" + quantifier, expand_char_class, f"({pattern})")
    text = re.sub(r"([^)])\?", lambda match: expand_quantifier([match[1]], "?"), text)
    while "(" in text:
        text = re.sub(
            r"\(([^()]*)\)" + quantifier,
            lambda m: expand_quantifier(m[1].split("|"), m[2]),
            text,
        )
    return text


def reference_scan(text: str | None) -> tuple[list, list]:
    normalized = " ".join(normalized_tokens(text))
    matches = sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) + 1,
            rule,
        )
        for rule, pattern in enumerate(PATTERNS)
        for match in pattern.finditer(normalized)
    )
    maximal_matches = [
        (a, b, rule)
        for a, b, rule in matches
        if not any(c <= a and b <= d and d - c > b - a for c, d, _ in matches)
    ]
    detections = [
        (a, b, rule)
        for a, b, rule in maximal_matches
        if not any(
            c < b and a < d and other_rule < rule
            for c, d, other_rule in maximal_matches
        )
    ]
    return matches, detections


def test_every_rule_matches_and_prefilter_has_no_false_negatives(spark):
    rng = random.Random(1)
    examples = [
        generate_matching_text(signature.pattern, rng)
        for signature in SIGNATURES
        for _ in range(6)
    ]
    mixed = [
        rng.choice([" ", ".\n", "--"]).join(rng.sample(examples, 5)) for _ in range(150)
    ]
    rows = [
        *enumerate([*dict.fromkeys(examples), *map(str.title, mixed)]),
        *edge_case_rows(),
    ]
    actual = scan_licenses(
        with_conflicting_columns(documents(spark, rows), "labels", "score")
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        spans = (
            [match[:3] for match in matches]
            for matches in (row.matches, row.detections)
        )
        assert tuple(spans) == reference_scan(row.text), row.text
        assert row.n_words == len(normalized_tokens(row.text))
    assert {match.rule for row in actual for match in row.matches} == set(
        range(len(SIGNATURES))
    )
    assert len(SIGNATURES) > 250


def test_selects_most_specific_license(spark):
    notices = {
        "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
        "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
        "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
        "Dual: MIT License or Apache License, Version 2.0": ["apache-2.0", "mit"],
        "© 2020 Nobody. Tous droits réservés.": ["all-rights-reserved", "copyright"],
        "Ein Fahrer mit Lizenz sah ein Gnu und einen Apache.": [],
        "They submit license plates; acc by noon.": [],
    }
    actual = scan_licenses(documents(spark, enumerate(notices))).collect()
    assert {row.text: row.labels for row in actual} == notices
    assert all((0.5 < row.score <= 1) == bool(row.labels) for row in actual)


def test_earlier_rule_takes_precedence_in_repeated_overlaps(spark):
    rules = parse_signatures("[0.9]\nlate b b c\n[0.5]\nearly b a b\nlone b b")
    docs = documents(spark, [(1, "a b c " * 20_000), (2, "a b"), (3, "b")])
    result_df = scan_licenses(docs, rules).selectExpr(
        "labels", "score", "size(detections)"
    )
    assert collect_sorted_rows(result_df) == [
        (["early"], 0.5, 1),
        (["late"], 0.9, 20_000),
        (["lone"], 0.5, 1),
    ]
    assert scan_licenses(documents(spark, [])).collect() == []
