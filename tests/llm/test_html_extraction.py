"""Test wrapper inference and article extraction on synthetic sites with known content."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import wrappers
from skyledger.llm.articles import extract_article_blocks, build_page_wrapper
from skyledger.llm.html_blocks import parse_page
from skyledger.llm.html_extraction import extract_main_text, infer_wrappers
from tests.llm.corpus import prose, with_conflicting_columns
from tests.llm.sites import STYLES, generate_site
from tests.worlds import collect_sorted_rows


def learn_test_wrapper(*pages: str) -> wrappers.Node:
    wrapper, *others = (build_page_wrapper(parse_page(page)) for page in pages)
    for other in others:
        wrappers.generalise(wrapper, other)
    return wrappers.loads(wrappers.dumps(wrapper))


def extract_article_text(page: str, wrapper: wrappers.Node | None = None) -> str:
    return "\n".join(extract_article_blocks(page, wrapper))


def table(spark, rows):
    return spark.createDataFrame(
        list(rows), "page_id long, url string, html string"
    ).coalesce(2)


def test_generalises_mismatches_to_slots_and_optional_or_repeated_groups():
    first = "<div id=a>Books</div><div id=b>Ann</div><dl><dt>one<dd>1</dl>"
    second = "<div id=a>Books</div><div id=b>Bo</div><aside>New</aside><dl><dt>two<dd>2<dt>six<dd>6"
    assert str(learn_test_wrapper(first, second)) == (
        "<body><div.a>TEXT</div> <div.b>SLOT</div> (<aside>SLOT</aside>)? "
        "<dl>((<dt>SLOT</dt>)? (<dd>SLOT</dd>)?)+</dl></body>"
    )


@pytest.mark.parametrize("seed", range(12))
@pytest.mark.parametrize("style", STYLES)
def test_wrapper_extracts_exact_text_from_training_and_held_out_pages(style, seed):
    pages = generate_site(style, seed, 20)
    wrapper = learn_test_wrapper(*(page for page, _ in pages[:12]))
    assert [extract_article_text(page, wrapper) for page, _ in pages] == [
        text for _, text in pages
    ]


@pytest.mark.parametrize("style", ["semantic", "named"])
def test_extracts_single_page_without_wrapper(style):
    for seed in range(20):
        ((page, text),) = generate_site(style, seed, 1)
        assert extract_article_text(page) == text


def test_keeps_subsection_and_removes_unnamed_comment_section():
    body = prose(1, 30)
    sections = "<div><h3>More</h3>Detail</div><div><h3>2 comments</h3>Nice</div>"
    assert (
        extract_article_text(f"<nav>Menu</nav><article><p>{body}</p>{sections}")
        == f"{body}\nMore\nDetail"
    )


def test_keeps_blockquote_repeated_on_minority_of_pages():
    pages = [f"<article><h1>{n}</h1><p>{prose(n, 50)}</p>" for n in range(20)]
    pages[:5] = [f"{page}<blockquote>Quoted</blockquote>" for page in pages[:5]]
    assert extract_article_text(pages[0], learn_test_wrapper(*pages)).endswith(
        "\nQuoted"
    )


def test_removes_sitewide_boilerplate_inside_long_article():
    articles = [
        [prose(f"{n}-{k}", 30) for k in range(4 if n else 40)] for n in range(12)
    ]
    pages = []
    for n, blocks in enumerate(articles):
        midpoint = len(blocks) // 2
        body = "<p>".join(
            [*blocks[:midpoint], "Please support our work.", *blocks[midpoint:]]
        )
        pages.append(f"<article><h1>Title {n}</h1><p>{body}</article>")
    wrapper = learn_test_wrapper(*pages)
    for n, page in enumerate(pages):
        assert extract_article_blocks(page, wrapper) == [f"Title {n}", *articles[n]]


def test_removes_boilerplate_from_pages_with_over_1000_distinct_elements():
    names = map("".join, product("abcdefghijk", repeat=3))
    menu = "".join(f"<div class={name}><a href=/>{name}</a></div>" for name in names)
    pages = [
        f"<nav>{menu}</nav><article><h1>Title {n}</h1><p>{prose(n, 60)}<p>Please support our work."
        for n in range(12)
    ]
    assert (
        extract_article_text(pages[0], learn_test_wrapper(*pages))
        == f"Title 0\n{prose(0, 60)}"
    )


def test_duplicated_article_is_not_treated_as_boilerplate():
    body = prose("body", 200)
    pages = [
        f"<div>{prose(n, 9)}</div><div><h1>Title</h1><p>{body}</p></div>"
        for n in range(20)
    ]
    assert (
        extract_article_text(pages[0], learn_test_wrapper(*pages)) == f"Title\n{body}"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just  text\n", "just text"),
        ("<p>a<b>b</b> <i>c<br>d<p>e<br> <br>f", "ab c d\ne\nf"),
        ("&amp;amp; &#x1F600; &lt;p&gt; &#0000000065; &am", "&amp; 😀 <p> A &am"),
        (
            '<P title="a>b">1 < 2<!-- <p>no --><SCRIPT>"</p>"</SCRIPT> 3</P><style>p{}',
            "1 < 2 3",
        ),
        (
            "<p>a<span hidden>b</span><button>c</button><svg><text>d</text></svg> e",
            "a e",
        ),
        ("<nav><a href=/>Home</a></nav><footer>Legal</footer>", ""),
        (
            "<form><nav>Menu</nav><div><h1>Title</h1><p>In a form.</div>",
            "Title\nIn a form.",
        ),
        (
            "<article><header><h1>A</h1></header><p>b</p><footer>c</footer></article>",
            "A\nb",
        ),
        (
            "<article><p>a</p><table><tr><td>b<td>c<tr><td>d<td>e</table></article>",
            "a\nb\nc\nd\ne",
        ),
        ("<article>" + "<section><h2>a</h2><p>b</p></section>" * 2, "a\nb\na\nb"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_markup(page, text):
    assert extract_article_text(page) == text


TAG_SOUP = "<p> </p> <div> </div> <li> <ul> </ul> <td> <h1> <article> <main> <nav> </nav> <select> <br>"
TAG_SOUP_FRAGMENTS = [
    *TAG_SOUP.split(),
    "<a href=x>",
    "</a>",
    "<p hidden>",
    "<div id=a>",
    "<",
    "one",
    "two ",
]


@settings(max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TAG_SOUP_FRAGMENTS), max_size=60).map("".join),
        min_size=1,
    )
)
def test_malformed_html_yields_non_empty_trimmed_blocks(pages):
    wrapper = learn_test_wrapper(*pages)
    for page in pages:
        assert all(
            block and block == block.strip()
            for block in extract_article_blocks(page, wrapper)
        )


def test_handles_crawl_with_skewed_host_and_edge_case_rows(shuffling):
    crawl = [
        (f"https://{s}.example/", *page)
        for s in STYLES
        for page in generate_site(s, 1, 12)
    ]
    crawl += [
        ("HTTP://me@Big.example:80?a=b", *page)
        for page in generate_site("opaque", 2, 90)
    ]
    paragraphs = [prose(n, 10) for n in range(20_000)]
    crawl += [
        (None, None, ""),
        ("", "", ""),
        ("x", "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    rows = [(page_id, *page) for page_id, page in enumerate(crawl)]
    rows += [rows[0], (None, *crawl[1])]
    pages = with_conflicting_columns(
        table(shuffling, (row[:3] for row in rows)), "host", "wrapper", "text"
    )
    wrappers_df = infer_wrappers(pages, group_pages=4)
    hosts = ["", "x", *(f"{name}.example" for name in ("big", *STYLES))]
    assert collect_sorted_rows(wrappers_df, "host") == sorted((host,) for host in hosts)
    assert collect_sorted_rows(wrappers_df) == collect_sorted_rows(
        infer_wrappers(pages.repartition(5), group_pages=4)
    )
    actual = extract_main_text(pages, wrappers_df.filter("host != 'x'")).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(
        ((n, u, t) for n, u, _, t in rows), key=str
    )


def test_handles_empty_input(spark):
    assert extract_main_text(table(spark, [])).collect() == []
