"""Wrapper induction: infer a union-free regular expression that describes a site's pages.

As in RoadRunner (Crescenzi, Mecca and Merialdo, 2001), the first page is the initial wrapper, which
is generalised by aligning it with each subsequent page. A tag mismatch becomes a repeated group if
it repeats its neighbours, and an optional group otherwise. Text shared by all pages is template
text; any other text marks a data slot. Two wrappers align the same way as a wrapper and a page, so
partial wrappers can be built from subsets of a site's pages and then merged.
"""

import json
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from skyledger.llm.html_blocks import PROSE_TAGS, Element

# Maximum number of distinct page fingerprints kept as evidence that a text is template text.
MAX_CONTENT_FINGERPRINTS = 8

# These limit how precisely a wrapper captures element order. They never cause text to be dropped:
# a longer sequence is collapsed into a single repeated group.
_MAX_REPEAT_PERIOD = 3
_MAX_TERMS = 48


@dataclass(slots=True, eq=False)
class Node:
    """A wrapper element and its sequence of child ``terms``.

    Attributes:
        pages, count: number of pages containing the element, and its total occurrences.
        prose: character count of its direct non-link text, summed over all occurrences.
        fixed: hash to non-link length, for each text it contains on every one of those pages.
        witnesses: the smallest content fingerprints of those pages, so duplicates count once.
    """

    label: str
    terms: list["Term"]
    pages: int
    count: int
    prose: int
    fixed: dict[int, int]
    witnesses: list[int]

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]

    def shape(self) -> set[str]:
        """Return the labels of the node's children and the label paths of its grandchildren."""
        children = [node for term in self.terms for node in term.members.values()]
        paths = (
            f"{n.label} {label}"
            for n in children
            for t in n.terms
            for label in t.members
        )
        return {*(node.label for node in children), *paths}

    def __str__(self) -> str:
        """Render the expression, with TEXT for template text and SLOT for variable text."""
        fixed_chars = (
            self.pages * sum(self.fixed.values()) if len(self.witnesses) > 1 else 0
        )
        parts = ["TEXT"] * (fixed_chars > 0) + ["SLOT"] * (self.prose > fixed_chars)
        return (
            f"<{self.label}>{' '.join(parts + list(map(str, self.terms)))}</{self.tag}>"
        )


@dataclass(slots=True, eq=False)
class Term:
    """A single element, or a repeated group whose elements are optional in each repetition."""

    members: dict[str, Node]
    optional: bool = False
    repeated: bool = False

    def __str__(self) -> str:
        nodes = list(map(str, self.members.values()))
        body = nodes[0] if len(nodes) == 1 else " ".join(f"({node})?" for node in nodes)
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body


def digest(text: str) -> int:
    return zlib.crc32(text.encode())


def build_wrapper(element: Element, fingerprint: int) -> Node:
    """Build one page's wrapper, collapsing repeats. ``fingerprint`` identifies its content."""
    text_lengths = {
        digest(text.value): len(text.value) - text.linked for text in element.texts
    }
    terms = [
        Term({child.label: build_wrapper(child, fingerprint)})
        for child in element.children
    ]
    terms = _collapse_tandem_repeats(terms, one_page=True) if len(terms) > 1 else terms
    return Node(
        element.label,
        terms,
        1,
        1,
        sum(text_lengths.values()),
        text_lengths,
        [fingerprint],
    )


def generalise(wrapper: Node, other: Node, one_page: bool = False) -> None:
    """Generalise ``wrapper`` in place to also cover ``other``, which must not be reused.

    The nodes come from different pages or, if ``one_page`` is set, are repetitions within a page.
    """
    wrapper.count += other.count
    wrapper.prose += other.prose
    if one_page:
        wrapper.fixed |= other.fixed
    else:
        wrapper.pages += other.pages
        wrapper.fixed = {
            key: size for key, size in wrapper.fixed.items() if key in other.fixed
        }
        wrapper.witnesses = sorted({*wrapper.witnesses, *other.witnesses})[
            :MAX_CONTENT_FINGERPRINTS
        ]
    if not (wrapper.terms or other.terms):
        return
    terms, has_mismatch = [], False
    for left, right in _align_terms(wrapper.terms, other.terms):
        if left and right:
            _merge_term(left, right, one_page)
            left.optional |= right.optional
        else:
            (left or right).optional = has_mismatch = True
        terms.append(left or right)
    wrapper.terms = _collapse_tandem_repeats(terms, one_page) if has_mismatch else terms


def match(element: Element, node: Node) -> Iterator[tuple[Element, Node, Term]]:
    """Match a page to a wrapper, yielding each descendant of ``element`` with its node and term."""
    cursor = 0
    for child in element.children:
        candidates = [
            index
            for index, term in enumerate(node.terms)
            if child.label in term.members
        ]
        if len(candidates) > 1:
            shape = _element_shape(child)
            scores = {
                i: _shape_similarity(shape, node.terms[i].members[child.label].shape())
                for i in candidates
            }
            candidates.sort(key=lambda index: (index < cursor) / 2 - scores[index])
        if candidates:
            term = node.terms[candidates[0]]
            cursor = candidates[0] + (not term.repeated)
        else:
            term = Term({child.label: build_wrapper(child, 0)}, optional=True)
        yield child, term.members[child.label], term
        if child.children:
            yield from match(child, term.members[child.label])


def dumps(wrapper: Node) -> str:
    """Serialize a wrapper to JSON."""

    def encode(node: Node) -> list:
        terms = [
            [list(map(encode, term.members.values())), term.optional, term.repeated]
            for term in node.terms
        ]
        counts = node.pages, node.count, node.prose
        return [node.label, terms, counts, list(node.fixed.items()), node.witnesses]

    return json.dumps(encode(wrapper), separators=(",", ":"))


def loads(text: str) -> Node:
    """Deserialize a wrapper from the JSON produced by ``dumps``."""

    def decode(
        label: str, terms: list, counts: list, fixed: list, fingerprints: list
    ) -> Node:
        terms = [
            Term({m[0]: decode(*m) for m in members}, *flags)
            for members, *flags in terms
        ]
        return Node(label, terms, *counts, dict(fixed), fingerprints)

    return decode(*json.loads(text))


def _element_shape(element: Element) -> set[str]:
    """Return the equivalent of ``Node.shape`` for a page element."""
    paths = (
        f"{child.label} {sub.label}"
        for child in element.children
        for sub in child.children
    )
    return {*(child.label for child in element.children), *paths}


def _shape_similarity(left: set[str], right: set[str]) -> float:
    """Return the Jaccard similarity of two shapes, or 0 if only one contains ``h1``."""
    if ("h1" in left) != ("h1" in right):
        return 0.0
    return len(left & right) / len(left | right) if left or right else 1.0


def _alignment_score(one: Term, other: Term) -> float:
    """Return 0 if the terms share no label, otherwise 1 plus their best shape similarity."""
    shared = one.members.keys() & other.members.keys()
    scores = (
        _shape_similarity(one.members[label].shape(), other.members[label].shape())
        for label in shared
    )
    return 1 + max(scores, default=-1)


def _is_repetition(one: Term, other: Term) -> bool:
    """Return whether ``other`` repeats ``one``: both are prose, or their structure is similar."""
    ends = (
        next(order(term.members.values()))
        for term in (one, other)
        for order in (iter, reversed)
    )
    return (
        all(node.tag in PROSE_TAGS for node in ends)
        or _alignment_score(one, other) >= 1.5
    )


def _merge_term(term: Term, other: Term, one_page: bool) -> None:
    for label, node in other.members.items():
        if term.members.setdefault(label, node) is not node:
            generalise(term.members[label], node, one_page)
    term.repeated |= other.repeated


def _collapse_tandem_repeats(terms: Sequence[Term], one_page: bool) -> list[Term]:
    """Collapse each tandem repeat (two adjacent, similar runs of terms) into a repeated group."""
    collapsed: list[Term] = []

    def collapse_tail(size: int) -> None:
        group, *others = collapsed[-size:]
        for other in others:
            _merge_term(group, other, one_page)
            group.optional &= other.optional
        group.repeated = True
        collapsed[-size:] = [group]

    for term in terms:
        collapsed.append(term)
        for period in range(1, min(_MAX_REPEAT_PERIOD, len(collapsed) // 2) + 1):
            if all(
                map(
                    _is_repetition,
                    collapsed[-2 * period : -period],
                    collapsed[-period:],
                )
            ):
                collapse_tail(2 * period)
                break
    if len(collapsed) > _MAX_TERMS:
        collapse_tail(len(collapsed))
    return collapsed


def _align_terms(
    left: list[Term], right: list[Term]
) -> list[tuple[Term | None, Term | None]]:
    """Return the highest-scoring sequence alignment, pairing unmatched terms with None."""
    if len(left) == len(right):
        if all(a.members.keys() >= b.members.keys() for a, b in zip(left, right)):
            return list(zip(left, right))
    scores = [[_alignment_score(a, b) for b in right] for a in left]
    best = [[0.0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in reversed(range(len(left))):
        for j in reversed(range(len(right))):
            best[i][j] = max(
                best[i + 1][j], best[i][j + 1], best[i + 1][j + 1] + scores[i][j]
            )
    pairs, i, j = [], 0, 0
    while i < len(left) and j < len(right):
        is_match = scores[i][j] > 0 and best[i][j] == best[i + 1][j + 1] + scores[i][j]
        take_left = is_match or best[i][j] == best[i + 1][j]
        take_right = is_match or not take_left
        pairs.append((left[i] if take_left else None, right[j] if take_right else None))
        i, j = i + take_left, j + take_right
    return (
        pairs
        + [(term, None) for term in left[i:]]
        + [(None, term) for term in right[j:]]
    )
