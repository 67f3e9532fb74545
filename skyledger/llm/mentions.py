"""Pattern-based detection of personal data (PII) and candidate identifiers in a single text.

The patterns are written to run in linear time on any text, however long its runs of letters or
digits.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

KINDS = ("email", "ip", "card", "phone")
CANDIDATE = "identifier"

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AFTER_GAP = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Matches grouped digits, or a token containing a digit, an at sign or an underscore.
_CANDIDATE = re.compile(
    r"(?<![\w@])(?:\(?[0-9]{2,5}\)?(?:[\x20-][0-9]{2,5}){2,5}(?![\w@])"
    r"|(?<!\w[./+-])(?=(?:[^\W\d_]++[./+-]?)*+[0-9@_])@?\w++(?:[@./+-]\w++)*+)"
)
_DATE_OR_AMOUNT = re.compile(
    r"[12][0-9]{3}([./-])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([./-])[0-3]?[0-9]\2[0-9]{2,4}"
    r"|[0-9]++\.[0-9]++"
)
_MIN_CANDIDATE_LENGTH = 6
_STRIP_SEPARATORS = str.maketrans("", "", "+ ().-")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit for the others."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def find_seed_spans(text: str) -> Iterator[Span]:
    """Yield ``(kind, start, end)`` for each valid PII match.

    Within a kind, matches are leftmost and non-overlapping.
    """
    search_start = 0 if "@" in text else len(text)
    while match := _EMAIL.match(text, search_start) or _EMAIL_AFTER_GAP.search(
        text, search_start
    ):
        search_start = match.end()
        yield "email", *match.span()
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        if all(len(octet) < 4 and int(octet or 0) <= 255 for octet in octets):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        digits = match[0].translate(_STRIP_SEPARATORS)
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 8 <= len(match[0].translate(_STRIP_SEPARATORS)) <= 15:
            yield "phone", *match.span()


def find_mention_spans(text: str) -> Iterator[Span]:
    """Yield the ``find_seed_spans`` results, then identifier-like tokens that overlap none of them."""
    seeds = sorted(find_seed_spans(text), key=lambda span: span[1])
    yield from seeds
    starts = [start for _, start, _ in seeds]
    running_max_end = [0, *accumulate((end for _, _, end in seeds), max)]
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        is_disjoint = running_max_end[bisect_left(starts, end)] <= start
        if (
            is_disjoint
            and end - start >= _MIN_CANDIDATE_LENGTH
            and not _DATE_OR_AMOUNT.fullmatch(match[0])
        ):
            yield CANDIDATE, start, end
