"""License scanning with prioritized regular-expression signatures and a keyword prefilter.

The scan is one built-in expression per row, with no shuffle and no Python on executors. The rules
are a constant array in that expression, and a rule runs only on texts that contain its keyword.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import (
    BARE_WORD_PATTERN,
    find_all,
    let,
    lower_ascii,
    text_or_empty,
    expand_struct,
)

_RULES_TYPE = "array<struct<rule:int,label:string,keyword:string,pattern:string,confidence:double>>"


@dataclass(frozen=True)
class Signature:
    """A license detection rule. See ``license_rules.txt`` for the pattern and keyword syntax."""

    label: str
    keyword: str
    pattern: str
    confidence: float


def parse_signatures(table: str) -> list[Signature]:
    """Parse a table in the ``license_rules.txt`` format into signatures, in priority order."""
    signatures, confidence = [], 1.0
    for line in table.splitlines():
        if heading := re.match(r"\[([0-9.]+)\]", line):
            confidence = float(heading[1])
        elif line.strip() and not line.startswith("#"):
            signatures.append(Signature(*line.strip().split(maxsplit=2), confidence))
    return signatures


def default_signatures() -> list[Signature]:
    """Load the signatures bundled with the library."""
    return parse_signatures(
        (files(__package__) / "license_rules.txt").read_text("utf-8")
    )


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """Annotate each row with the licenses and rights notices mentioned in its text.

    Words are runs of ASCII letters, digits and non-ASCII characters. Adds:

    * ``n_words``.
    * ``matches``: every match of every rule, sorted by position, with ``start`` and ``end``
      (zero-based word offsets, end exclusive), ``rule`` (its index in ``signatures``), ``label``
      and ``confidence``.
    * ``detections``: the matches left after dropping those contained in a longer match, then those
      that overlap a match of an earlier rule. So "CC BY-NC" is not also reported as "CC BY".
    * ``labels``: the distinct labels of the detections, sorted.
    * ``score``: their highest confidence, or 0.

    Null and empty texts have no words and no matches. Texts are never truncated, duplicate rows
    are each scanned, and the new columns replace input columns of the same names.
    """
    signatures = default_signatures() if signatures is None else signatures

    def build_result(words: Column, matches: Column, detections: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            matches.alias("matches"),
            detections.alias("detections"),
            F.sort_array(F.array_distinct(detections["label"])).alias("labels"),
            F.coalesce(F.array_max(detections["confidence"]), F.lit(0.0)).alias(
                "score"
            ),
        )

    def scan_words(words: Column) -> Column:
        def resolve_matches(matches: Column) -> Column:
            return let(
                _resolve_overlaps(matches),
                lambda detections: build_result(words, matches, detections),
            )

        return let(_matches(words, signatures), resolve_matches)

    return expand_struct(
        docs, let(find_all(lower_ascii(text_or_empty()), BARE_WORD_PATTERN), scan_words)
    )


def _build_position_pattern(pattern: str) -> str:
    """Adapt a pattern to indexed text ("0:first 1:second"), so matches include word positions."""
    return r"(?<!\S)\d++:(?:" + pattern.replace(" ", r"(?:\x20\d++:)") + r")(?!\S)"


def _matches(words: Column, signatures: Sequence[Signature]) -> Column:
    rule_records = [
        asdict(signature)
        | {"rule": index, "pattern": _build_position_pattern(signature.pattern)}
        for index, signature in enumerate(signatures)
    ]
    rules = F.from_json(F.lit(json.dumps(rule_records)), _RULES_TYPE)
    keywords = sorted({signature.keyword for signature in signatures})
    present_keywords = F.array_distinct(
        F.filter(words, lambda word: word.isin(keywords))
    )

    def prefilter_rules(found_keywords: Column) -> Column:
        candidate_rules = F.filter(
            rules, lambda rule: F.array_contains(found_keywords, rule["keyword"])
        )
        return F.when(F.size(found_keywords) > 0, candidate_rules)

    def apply_rule(rule: Column, indexed_text: Column) -> Column:
        def parse_match(match: Column) -> Column:
            first = F.substring_index(match, ":", 1)
            last = F.substring_index(F.substring_index(match, " ", -1), ":", 1)
            span = first.cast("int").alias("start"), (last.cast("int") + 1).alias("end")
            rule_fields = (
                rule[name].alias(name) for name in ("rule", "label", "confidence")
            )
            return F.struct(*span, *rule_fields)

        return F.transform(find_all(indexed_text, rule["pattern"]), parse_match)

    def apply_rules(candidate_rules: Column) -> Column:
        indexed_text = F.concat_ws(
            " ", F.transform(words, lambda w, i: F.concat_ws(":", i, w))
        )
        rule_matches = let(
            indexed_text,
            lambda text: F.transform(
                candidate_rules, lambda rule: apply_rule(rule, text)
            ),
        )
        return F.when(
            candidate_rules.isNotNull(), F.sort_array(F.flatten(rule_matches))
        ).otherwise(F.array())

    return let(let(present_keywords, prefilter_rules), apply_rules)


def _resolve_overlaps(matches: Column) -> Column:
    def strictly_contains(other: Column, match: Column) -> Column:
        contains = (other["start"] <= match["start"]) & (match["end"] <= other["end"])
        return contains & (_match_length(other) > _match_length(match))

    def takes_priority(other: Column, match: Column) -> Column:
        overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
        return overlaps & (other["rule"] < match["rule"])

    return let(
        _drop_dominated_matches(matches, strictly_contains),
        lambda outermost: _drop_dominated_matches(outermost, takes_priority),
    )


def _match_length(match: Column) -> Column:
    return match["end"] - match["start"]


def _drop_dominated_matches(matches: Column, dominates) -> Column:
    """Drop each match that an overlapping match ``dominates``, in time linear in the match count.

    A rule starts at most one match per word. So when sorted by position, two overlapping matches
    are no farther apart than the longest match length times the number of rules that matched.
    """

    def filter_within_radius(radius: Column) -> Column:
        def is_undominated(match: Column, index: Column) -> Column:
            neighbors = F.slice(
                matches, F.greatest(index + 1 - radius, F.lit(1)), 2 * radius + 1
            )
            return ~F.exists(neighbors, lambda other: dominates(other, match))

        return F.filter(matches, is_undominated)

    max_length = F.array_max(F.transform(matches, _match_length))
    return let(
        max_length * F.size(F.array_distinct(matches["rule"])), filter_within_radius
    )
