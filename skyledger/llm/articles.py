"""Extract the article from an HTML page using the wrapper induced for its site.

The wrapper identifies template text, the containers that hold most of the site's non-template
prose, and repeated records such as comments and teasers. Tags and element names that explicitly
mark an element as boilerplate are also used.
"""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

from skyledger.llm.html_blocks import (
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    TextBlock,
    extract_page_title,
    parse_page,
)
from skyledger.llm.wrappers import (
    MAX_CONTENT_FINGERPRINTS,
    Node,
    digest,
    match,
    build_wrapper,
)

_BOILERPLATE_TAGS = frozenset("aside dialog fieldset footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adbox adslot advert adverts advertisement advertising alert alertdialog banner"
    " breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie"
    " cookies dialog disclaimer disqus foot footer gdpr masthead menu menubar modal nav navbar"
    " navigation newsletter notice notices pager pagination popup promo recommended related replies"
    " reply respond search share sharing side sidebar signup social sponsor sponsored subscribe"
    " toolbar topbar widget widgets".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())

# Names that describe a layout or a topic rather than the element: "has-sidebar", "tag-social".
_QUALIFIER = re.compile(r"(?:has|no|with|without|tag|category)[-_]", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Minimum number of distinct pages that must share a standalone text to classify it as template.
_FINGERPRINT_THRESHOLD = 3

# Minimum fraction of the top prose score that makes a container a candidate for the article body.
_CANDIDATE_SHARE = 0.25

# Score multiplier for prose in a list of records or in a box that starts with a minor heading.
_BOX_DISCOUNT = 0.2

# Record metadata fields (author, date, link) have fewer characters than this.
_FIELD_CHARS = 60

_MINOR_HEADINGS = HEADING_TAGS - {"h1", "h2"}
_BOILERPLATE_HEADING = re.compile(
    r"[\W\d]*+(comments?|replies|responses|related)[\W\d]*", re.IGNORECASE
)
_ITEM_TAGS = frozenset("caption dd dt figcaption li td th tr".split())


def build_page_wrapper(root: Element) -> Node:
    """Build a single-page wrapper, fingerprinted by its link-free, non-boilerplate text blocks."""
    texts = (text for element in _get_content_elements(root) for text in element.texts)
    return build_wrapper(
        root, digest("".join(text.value for text in texts if not text.linked))
    )


def extract_article_blocks(html: str, wrapper: Node | None = None) -> list[str]:
    """Return the headline and text blocks in order. The default wrapper is built from the page."""
    root = parse_page(html)
    return list(
        _PageMatch(
            root, wrapper or build_page_wrapper(root), extract_page_title(html)
        ).blocks()
    )


@lru_cache(maxsize=4096)
def _tokenize_names(names: str) -> frozenset[str]:
    relevant_names = (name for name in names.split() if not _QUALIFIER.match(name))
    return frozenset(
        word.lower() for name in relevant_names for word in _NAME_WORD.findall(name)
    )


@lru_cache(maxsize=16)
def _count_non_link_chars(element: Element) -> int:
    return sum(
        len(text.value) - text.linked for el in element.walk() for text in el.texts
    )


def _is_boilerplate(element: Element) -> bool:
    """Detect boilerplate by tag or name, exempting elements that wrap the whole page layout."""
    words = _tokenize_names("" if element.tag in HEADING_TAGS else element.names)
    if element.tag == "header" or "header" in words:
        if not words & _BOILERPLATE_WORDS and any(map(_is_article, element.lineage())):
            return False
    elif element.tag not in _BOILERPLATE_TAGS and words.isdisjoint(_BOILERPLATE_WORDS):
        return False
    subtree_tags = {el.tag for el in element.walk()}
    if "h1" in subtree_tags and element.tag in ("article", "div", "form", "section"):
        *_, root = element.lineage()
        return "main" not in subtree_tags and 2 * _count_non_link_chars(
            element
        ) <= _count_non_link_chars(root)
    return "main" not in subtree_tags


def _is_article(element: Element) -> bool:
    return element.tag in ("article", "main") or bool(
        _tokenize_names(element.names) & _ARTICLE_WORDS
    )


def _get_content_elements(root: Element) -> list[Element]:
    """Return the elements outside boilerplate subtrees, in document order."""
    elements, stack = [], [root]
    while stack:
        element = stack.pop()
        if not _is_boilerplate(element):
            elements.append(element)
            stack.extend(reversed(element.children))
    return elements


def _count_link_chars(element: Element) -> int:
    return sum(text.linked for el in element.walk() for text in el.texts)


def _is_prose(element: Element) -> bool:
    """Return whether the element is a paragraph, list, table or similar, but not a layout table."""
    if element.tag not in PROSE_TAGS and element.tag not in _ITEM_TAGS:
        return False
    if element.tag not in ("table", "tr", "td"):
        return True
    table = next((el for el in element.lineage() if el.tag == "table"), element)
    return not _is_layout_table(table)


@lru_cache(maxsize=16)
def _is_layout_table(table: Element) -> bool:
    subtree = table.walk()
    has_complex_cell = any(el.tag == "td" and len(el.walk()) > 3 for el in subtree)
    return has_complex_cell or any(el.tag in ("h1", "article") for el in subtree)


def _is_box(element: Element) -> bool:
    """Check for a child form or a leading minor heading, typical of comment and teaser boxes."""
    if element.tag in PROSE_TAGS or not element.children:
        return False
    starts_with_heading = getattr(element.content[0], "tag", None) in _MINOR_HEADINGS
    return starts_with_heading or any(child.tag == "form" for child in element.children)


class _PageMatch:
    """A parsed page matched against its wrapper."""

    def __init__(self, root: Element, wrapper: Node, title: str):
        self.root, self.title = root, title
        self.place = {
            element: index for index, element in enumerate(_get_content_elements(root))
        }
        self.node, self.repeated = {root: wrapper}, set()
        sibling_counts = Counter((el.parent, el.label) for el in self.place)
        for element, node, term in match(root, wrapper):
            self.node[element], parent = node, self.node[element.parent]
            is_repeated = (
                term.repeated and node.count * parent.pages > parent.count * node.pages
            )
            if is_repeated or sibling_counts[element.parent, element.label] > 1:
                self.repeated.add(element)
        self.names_furniture = any(
            el.tag != "form" for el in self.node.keys() - self.place.keys()
        )
        self.trusts_template = True
        self.headline = self._headline()
        if self.headline is None:
            self._allow_for_versions()
        self.above_headline = set(self.headline.lineage()) if self.headline else set()
        self.records = set(filter(self._is_record, self.repeated - self.above_headline))
        self.body = self._body()
        self.spine = self.above_headline | set(self.body.lineage() if self.body else ())

    def blocks(self) -> Iterator[str]:
        if self.body is not None:
            articles = (el for el in self.body.lineage() if el.tag == "article")
            yield from self._along_spine(self.root, next(articles, self.body))

    def _template(self, node: Node) -> dict[int, int]:
        """Return a node's template texts, requiring more pages if it also has variable text.
        Rare unnamed nodes are skipped because they may come from duplicates of one article.
        """
        is_rare = (
            node.label == node.tag and 2 * node.pages <= self.node[self.root].pages
        )
        if is_rare or not (self.trusts_template and node.fixed):
            return {}
        all_fixed = node.prose <= node.pages * sum(node.fixed.values())
        return (
            node.fixed
            if len(node.witnesses)
            >= (_FINGERPRINT_THRESHOLD if all_fixed else MAX_CONTENT_FINGERPRINTS)
            else {}
        )

    def _is_template(self, element: Element, text: TextBlock) -> bool:
        template_texts = self._template(self.node[element])
        return bool(template_texts) and digest(text.value) in template_texts

    def _varying(self, element: Element) -> int:
        """Count the non-template, non-link characters in the element's own text blocks."""
        texts = (text for text in element.texts if not self._is_template(element, text))
        return sum(len(text.value) - text.linked for text in texts)

    def _headline(self) -> Element | None:
        """Find the non-template heading that best matches the page title, falling back to an h1."""

        def score_heading(heading: Element) -> tuple:
            text = heading.texts[0].value
            in_title = text in self.title and (
                heading.tag == "h1" or 2 * len(text) > len(self.title)
            )
            in_article = any(map(_is_article, heading.lineage()))
            if (
                in_title
                or heading.tag == "h1"
                and (in_article or self._varying(heading))
            ):
                return in_article, in_title * len(text), 0 if in_article else len(text)
            return ()

        headings = [el for el in self.place if el.tag in HEADING_TAGS and el.texts]
        candidates = (el for el in headings if not self._is_template(el, el.texts[0]))
        return max(filter(score_heading, candidates), key=score_heading, default=None)

    def _allow_for_versions(self) -> None:
        """Disable template removal if the site's pages are near-duplicates of one article, i.e.
        they share a headline and the shared text under it makes up most of the page."""
        variable_chars = {element: self._varying(element) for element in self.place}
        self.trusts_template = False
        if headline := self._headline():
            subtree = [el for el in headline.parent.walk() if el in variable_chars]
            shared_chars = sum(self._varying(el) - variable_chars[el] for el in subtree)
            if 3 * shared_chars > 2 * sum(map(self._varying, self.place)):
                self.headline = headline
                return
        self.trusts_template = True

    def _is_record(self, element: Element) -> bool:
        """Return whether a repeated element has metadata, such as a comment's author or link."""
        if (
            element.tag in PROSE_TAGS
            or element.tag in ("tr", "td")
            or len(element.content) < 2
        ):
            return False
        short_children = [
            child
            for child in element.children
            if _count_non_link_chars(child) < _FIELD_CHARS
        ]
        fields = [
            el
            for el in short_children
            if el.names or el.tag not in PROSE_TAGS or _count_link_chars(el)
        ]
        is_uniform = (
            len({child.label for child in element.children}) == 1 and not element.texts
        )
        return not is_uniform and any(
            not el.children and el not in self.repeated for el in fields
        )

    def _flows(self, element: Element) -> bool:
        """Check if the element continues its parent's text, as prose or a repeated prose container."""
        if _is_prose(element):
            return True
        is_container = element in self.repeated and element.tag not in (
            "article",
            "td",
            "tr",
        )
        if (
            not is_container
            or element in self.above_headline
            or element in self.records
        ):
            return False
        is_unnamed_box = element.label == "div" and _is_box(element)
        return not is_unnamed_box and all(map(_is_prose, element.children))

    def _weights(self) -> dict[Element, float]:
        """Score each container by its prose length on this page plus the site-wide mean."""
        weights = Counter()
        containers = {}
        seen = set()
        penalized = set()
        for element in self.place:
            if element.parent and element not in self.above_headline:
                if (
                    element.parent in penalized
                    or element in self.records
                    or _is_box(element)
                ):
                    penalized.add(element)
            container = containers[element] = (
                containers[element.parent] if self._flows(element) else element
            )
            weights[container] += self._varying(element)
            node = self.node[element]
            if (container, node) not in seen:
                seen.add((container, node))
                template_chars = node.pages * sum(self._template(node).values())
                weights[container] += (
                    max(node.prose - template_chars, 0) / self.node[container].count
                )
        for container in penalized:
            weights[container] *= _BOX_DISCOUNT
        return +weights

    def _scope(self) -> Element:
        """Return the ``article`` or ``main`` element that holds the article, or else the root."""
        if self.headline:
            candidates = [
                el for el in self.headline.lineage() if el.tag in ("article", "main")
            ]
            if candidates:
                return candidates[0]
        for tag in ("article", "main"):
            candidates = [
                el
                for el in self.place
                if el.tag == tag
                and all(ancestor.tag != tag for ancestor in el.parent.lineage())
            ]
            if len(candidates) == 1 and candidates[0] not in self.records:
                return candidates[0]
        return self.root

    def _body(self) -> Element | None:
        """Select the candidate container nearest the headline, or the top scorer if no headline."""
        scope = set(self._scope().walk())
        weights = {el: weight for el, weight in self._weights().items() if el in scope}
        best = max(weights, key=weights.get, default=None)
        if not (best and self.headline):
            return best
        distances = {
            el: distance for distance, el in enumerate(self.headline.lineage())
        }

        def rank_candidate(el: Element) -> tuple:
            distance = next(
                distances[ancestor]
                for ancestor in el.lineage()
                if ancestor in distances
            )
            before_headline = (
                el not in distances and self.place[el] < self.place[self.headline]
            )
            only_headline = el in distances and _count_non_link_chars(
                el
            ) < 2 * _count_non_link_chars(self.headline)
            return only_headline, before_headline, distance, self.place[el]

        min_weight = _CANDIDATE_SHARE * weights[best]
        return min(
            (el for el in weights if weights[el] >= min_weight), key=rank_candidate
        )

    def _along_spine(self, element: Element, main: Element) -> Iterator[str]:
        """Yield the headline, ``main`` and adjacent prose by descending through their ancestors."""
        if element is main or element is self.headline:
            yield from self._texts(element)
            return
        is_parent = (
            element is main.parent or self.headline and element is self.headline.parent
        )
        started = past_main = False
        for child in element.children:
            if child in self.spine:
                started = True
                past_main = past_main or child in main.lineage()
                yield from self._along_spine(child, main)
            elif (
                is_parent
                and child in self.place
                and not (past_main and main.tag == "article")
            ):
                continues_main = (child.tag, child.names) == (
                    main.tag,
                    main.names,
                ) and self._flows(child)
                is_intro = not past_main and all(map(_is_prose, child.children))
                if (
                    continues_main
                    and (started or main.names)
                    or started
                    and (is_intro or _is_prose(child))
                ):
                    yield from self._texts(child)

    def _is_aside(self, element: Element) -> bool:
        """Return whether an element in the article is a link list, unrelated box or record list."""
        if (
            element.tag in HEADING_TAGS
            or element.tag in _ITEM_TAGS
            or element.tag == "p"
        ):
            return False
        if element.tag == "article" or not self.records.isdisjoint(
            [element, *element.children]
        ):
            return True
        return self._is_foreign_box(element) or _count_link_chars(
            element
        ) > _count_non_link_chars(element)

    def _is_foreign_box(self, element: Element) -> bool:
        """Return whether a box is boilerplate rather than an article section: it has a form or a
        boilerplate heading, or is standalone on a page with no explicitly marked boilerplate.
        """
        if not _is_box(element):
            return False
        heading = element.children[0]
        boilerplate_matches = (
            self._is_template(heading, text)
            or _BOILERPLATE_HEADING.fullmatch(text.value)
            for text in heading.texts
        )
        if any(boilerplate_matches) or any(
            child.tag == "form" for child in element.children
        ):
            return True
        return not (
            self.names_furniture or element.tag == "section" or self._flows(element)
        )

    def _texts(self, element: Element) -> Iterator[str]:
        if (
            element not in self.place
            or element not in self.spine
            and self._is_aside(element)
        ):
            return
        for part in element.content:
            if isinstance(part, Element):
                yield from self._texts(part)
            elif not self._is_template(element, part):
                yield part.value
