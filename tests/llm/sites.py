"""Synthetic websites with known article text, in several markup styles."""

import html
import random

from tests.llm.corpus import prose

STYLES = ("semantic", "named", "opaque", "bare", "table")

_SEMANTIC_TAGS = {
    "masthead": "header",
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
    "post": "article",
    "content": "main",
}


def generate_site(style: str, seed: int, num_pages: int) -> list[tuple[str, str]]:
    """Return each page's HTML and main text. Opaque, bare and table styles have no semantic hints."""
    layout_rng = random.Random(f"{style}{seed}")
    sidebar_first, wrap_body, comments_inside, promo_inside = layout_rng.choices(
        [True, False], k=4
    )

    def render_box(role: str, *content: str) -> str:
        tag = _SEMANTIC_TAGS.get(role, "div") if style == "semantic" else "div"
        class_name = (
            role
            if style in ("semantic", "named")
            else prose(role, 9).replace(" ", "")[:12]
        )
        opening_tag = (
            tag if style == "bare" or tag != "div" else f'div class="{class_name}"'
        )
        return f"<{opening_tag}>\n{''.join(content)}</{tag}>\n"

    def render_links(link_seed, num_links: int, num_words: int) -> str:
        items = (
            f'<li><a href="/{n}">{prose(f"{link_seed}{n}", num_words)}</a>'
            for n in range(num_links)
        )
        return f"<ul>{''.join(items)}</ul>"

    def generate_page(page_number: int) -> tuple[str, str]:
        rng = random.Random(f"{style}{seed}/{page_number}")

        def generate_text(low: int, high: int) -> str:
            return prose(rng.random(), rng.randrange(low, high))

        title = generate_text(4, 9)
        blocks = []
        markup = []
        for block_index in range(rng.randrange(1, 9)):
            tag = (
                rng.choice(["p"] * 6 + ["h2", "blockquote", "ul"])
                if block_index
                else "p"
            )
            texts = [
                f"{generate_text(3, 8) if tag == 'h2' else generate_text(15, 70)} & <é>"
            ]
            texts += [generate_text(4, 12) for _ in range(2 * (tag == "ul"))]
            inner_html = [html.escape(text).replace("é", "&eacute;") for text in texts]
            inner_html[0] = inner_html[0].replace(" of ", ' <a href="/x">of</a>\n  ')
            inner_html[0] = inner_html[0].replace("the", "<i>the</i>")
            content = (
                "".join(f"<li>{item}</li>" for item in inner_html)
                if tag == "ul"
                else inner_html[0]
            )
            markup.append(f"<{tag}>{content}</{tag}>")
            blocks += texts
        if promo_inside:
            markup.insert(1, render_box("promo", prose(f"promo{seed}", 25)))
        comment_items = (
            render_box(
                "comment",
                render_box("author", generate_text(1, 3)),
                f"<p>{generate_text(10, 90)}</p>",
            )
            for _ in range(rng.randrange(8))
        )
        comments = render_box(
            "comments",
            "<h3>Readers say</h3>",
            *comment_items,
            "<form>Name <input></form>",
        )
        body = render_box("text", *markup) if wrap_body else "".join(markup)
        post = render_box("post", f"<h1>{title}</h1>", body, comments * comments_inside)
        content = render_box("content", post, comments * (not comments_inside))
        about = f"<h3>About</h3><p>{prose(f'about{seed}', 150)}</p>"
        sidebar = render_box(
            "sidebar", about, render_links(rng.random(), rng.randrange(2, 9), 8)
        )
        columns = [sidebar, content] if sidebar_first else [content, sidebar]
        if style == "table":
            columns = [
                "<table><tr>",
                *(f"<td>{column}" for column in columns),
                "</table>",
            ]
        parts = [
            f'<!DOCTYPE html><head><title>{title}</title><script>if (1<2) s="</p>"</script></head>',
            render_box(
                "masthead",
                '<h1><a href="/">Site</a></h1>',
                render_box("menu", render_links(seed, 6, 1)),
            ),
            render_box("cookie-notice", f"<p>{prose(f'notice{seed}', 60)}</p>")
            * (rng.random() < 0.7),
            render_box("ad", generate_text(5, 20)) * (rng.random() < 0.5),
            render_box("layout", *columns),
            render_box(
                "footer",
                f"<p>{prose(f'legal{seed}', 80)}</p><p>Page {page_number} <!-- end --></p>",
            ),
        ]
        return "".join(parts), "\n".join([title, *blocks])

    return [generate_page(page_number) for page_number in range(num_pages)]
