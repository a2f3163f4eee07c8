"""Tests for article extraction from HTML. All pages are synthetic."""

import html
import math
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from mashtun.llm.html_extraction import extract_main_text, main_text
from mashtun.llm.queries import html_extraction
from tests.llm.corpus import collect_sorted, read_rows, table, with_clashing_columns

FIRST_PARAGRAPH = "The mash rests for an hour before the wort is drawn off and boiled with the first of the hops."
SECOND_PARAGRAPH = "Cooling takes the rest of the day, and the yeast goes in only when the tank has stopped steaming."
BODY = f"<h1>Brewing</h1><p>{FIRST_PARAGRAPH}</p><p>Wait.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"Brewing\n\n{FIRST_PARAGRAPH}\n\nWait.\n\n{SECOND_PARAGRAPH}"
LINKS = "<ul>" + "<li><a href='/x'>Some other page</a>" * 6 + "</ul>"
USER_COMMENTS = (
    "<p>I tried this at home last winter and it went very badly indeed, as the neighbours will confirm.</p>"
    * 5
)
HTML_FRAGMENTS = "< > </ <p> </p> <a href=x <![ <!-- ]> & &# x <br> <li> <nav> <script> <td> ' / </a> <div> </div>".split()


@pytest.mark.parametrize(
    "page",
    [
        f"<title>T</title><style>p{{}}</style><script>a='</p>'</script><nav>{LINKS}</nav><article>{BODY}</article>",
        f"<div>{LINKS}</div><div>{BODY}</div><div>Buy our glasses today.</div><div>{LINKS}(c) Us</div>",
        f"<header><h1>Site</h1></header><main>{BODY}<section id='readerComments'>{USER_COMMENTS}</section></main>",
        f"<div class='cookie-notice'>{USER_COMMENTS}</div><div>{BODY}</div><aside>{USER_COMMENTS}</aside><footer>{USER_COMMENTS}",
        f"<form><div class='has-sidebar'><div>{BODY}</div><div class=sidebar>{USER_COMMENTS}</div></div></form>",
        f"<article>{BODY}<div class=ad>Buy</div>{LINKS}<form><label>Mail</label><input></form></article>",
        f"<article><header><h1>Brewing</h1></header><div><p>{FIRST_PARAGRAPH}<p>Wait.</div><div><p>{SECOND_PARAGRAPH}</div></article>",
        f"<div><div>{LINKS}</div><h1>Brewing</h1><div>{FIRST_PARAGRAPH}<br><br>Wait.<br> <br>{SECOND_PARAGRAPH}</div></div>",
        f"<table><tr><td>{LINKS}<td>{BODY}<p hidden>No</p><p style='display: none'>No</table>",
        f"<article>{BODY}</article><div id=discussion>{USER_COMMENTS}</div>",
        f"<article>{BODY}</article><div>{USER_COMMENTS}</div>",
        f"<div class='cookie-law-info'><p>{FIRST_PARAGRAPH}</div><div>{BODY}</div>",
        "<div>" * 5000 + BODY,
    ],
)
def test_extracts_full_article_without_boilerplate(page):
    assert main_text(page) == ARTICLE


def test_includes_sections_that_meet_density_threshold():
    extra_section = f"<div class=text><p>{SECOND_PARAGRAPH}<p>{FIRST_PARAGRAPH}</div>"
    page = f"{LINKS}<div><div class=text>{BODY}</div></div>{LINKS}<div>{extra_section}</div><div class=text>{LINKS}</div>"
    assert main_text(page) == f"{ARTICLE}\n\n{SECOND_PARAGRAPH}\n\n{FIRST_PARAGRAPH}"


@pytest.mark.parametrize("menu", ["", LINKS, f"<nav>{LINKS * 9}</nav>"])
@pytest.mark.parametrize(
    "article",
    [
        f"<article class='post comments-open'><h2>Hops</h2><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article>",
        f"<div class='content no-sidebar'><h2>Hops</h2><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>",
        f"<div class='widget Blog'><h2>Hops</h2><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>",
        f"<h1>Hops</h1><div class='post tag-cookies'>{f'<p>{FIRST_PARAGRAPH}' * 4}</div>",
        f"<article>{BODY}<section id='social-history'><p>{FIRST_PARAGRAPH}</section><section id=discussion><p>So.</article>",
        f"<div>{BODY}<p>See <a class='related-term' href=x>lager</a> for <span class=related-word>more</span>.</div>",
        f"<main><p>{FIRST_PARAGRAPH}</p><div>{USER_COMMENTS}</div><p>Cheers.</p></main>",
        f"<div><p>{FIRST_PARAGRAPH}</p><div><div>{USER_COMMENTS}</div></div><p>Cheers.</p></div>",
        f"<section class=a>{USER_COMMENTS}</section><section class=b><h2>More</h2><p>{SECOND_PARAGRAPH}</section>",
        f"<div><p>Do this.</p><ol>{f'<li>{FIRST_PARAGRAPH}' * 12}</ol><p>{SECOND_PARAGRAPH}</p></div>",
        f"<div><p>{FIRST_PARAGRAPH}</p><blockquote>{USER_COMMENTS}<p>{FIRST_PARAGRAPH}</blockquote><p>Quite.</p></div>",
    ],
)
def test_preserves_content_with_misleading_attributes_or_structure(menu, article):
    blocks = (
        re.sub("<[^>]*>", "", block) for block in re.split("<(?:p|h1|h2|li)>", article)
    )
    assert main_text(f"{menu}{article}{menu}") == "\n\n".join(filter(None, blocks))


def test_extraction_depends_on_text_density(monkeypatch):
    page = f"<nav>{LINKS}</nav><div class=ad>Buy</div><article>{BODY}</article>"
    assert main_text(page) == ARTICLE
    monkeypatch.setattr("mashtun.llm.html_extraction.composite_density", lambda *_: 1.0)
    assert main_text(page) != ARTICLE


class Tree:
    """A random DOM tree of divs and paragraphs, with a recursive reference implementation of the extraction."""

    def __init__(self, rng: random.Random, depth: int):
        self.children = (
            [Tree(rng, rng.randrange(depth)) for _ in range(rng.randint(2, 4))]
            if depth
            else []
        )
        self.text = "w" * rng.randint(2, 900)
        is_link = rng.random() < 0.4
        self.html = (
            f"<p><a href=x>{self.text}</a></p>" if is_link else f"<p>{self.text}</p>"
        )
        self.counts = [len(self.text), len(self.text) * is_link, is_link, is_link]
        if self.children:
            self.html = f"<div>{''.join(child.html for child in self.children)}</div>"
            self.counts = list(
                map(
                    sum,
                    zip(
                        [0, 0, len(self.children), 0],
                        *(child.counts for child in self.children),
                    ),
                )
            )

    def nodes(self) -> list["Tree"]:
        return [self, *(node for child in self.children for node in child.nodes())]

    def article(self) -> list[str]:
        def density(node: Tree) -> float:
            chars, link_chars, tags, links = node.counts
            base = (
                chars / max(chars - link_chars, 1) * link_chars
                + max(self.counts[1] / self.counts[0] * chars, 1)
                + math.e
            )
            inverse_link_ratio = (
                chars / max(link_chars, 1) * (max(tags, 1) / max(links, 1))
            )
            return chars / max(tags, 1) * math.log(inverse_link_ratio, math.log(base))

        def density_sum(node: Tree) -> float:
            return sum(map(density, node.children or [node]))

        def select_content_nodes(node: Tree) -> list[Tree]:
            best = [
                candidate
                for candidate in [max(node.nodes(), key=density_sum)]
                if density_sum(candidate)
            ]
            return (
                best
                + [
                    selected
                    for child in node.children
                    for selected in select_content_nodes(child)
                ]
                if density(node) >= threshold
                else []
            )

        def collect_text(node: Tree, in_content: bool) -> list[str]:
            chars, link_chars, _, links = node.counts
            if (
                node is not self
                and density(node) < threshold
                and links > 1
                and link_chars >= 0.9 * chars
            ):
                return []
            in_content |= node in content_nodes
            child_texts = [
                text
                for child in node.children
                for text in collect_text(child, in_content)
            ]
            return child_texts if node.children else [node.text] * in_content

        main_node = max(self.nodes(), key=density_sum)
        path = [node for node in self.nodes() if main_node in node.nodes()]
        threshold = min(map(density, path))
        content_nodes = [
            main_node,
            *select_content_nodes(self),
            *(child for child in path[-2:][0].children if not child.children),
        ]
        return collect_text(self, False)


def test_random_trees_match_recursive_reference():
    for seed in range(500):
        body = Tree(random.Random(seed), 5)
        assert main_text("".join(child.html for child in body.children)) == "\n\n".join(
            body.article()
        )


def test_long_page_is_not_truncated():
    assert main_text(f"{LINKS}<div>{BODY * 10_000}</div>") == "\n\n".join(
        [ARTICLE] * 10_000
    )


def test_decodes_entities_and_collapses_whitespace():
    page = "<article><p> a&amp;b \n\t <b>c</b><i>d</i> <a href=x>e</a>&#233;&lt;p&gt;<br>f <!-- g --><ul><li>h<li>i"
    assert main_text(page) == "a&b cd eé<p> f\n\nh\n\ni"


@pytest.mark.parametrize(
    ("markup", "block"),
    [
        (
            "<pre><code>boil() <span class='hljs-comment'># an hour</span></code></pre>",
            "boil() # an hour",
        ),
        (
            "<p>Set <code><span class='token comment'>--dry</span></code> first.</p>",
            "Set --dry first.",
        ),
        ("<h2 id='related-work'>Related work</h2>", "Related work"),
        ("<h2><span id='Social_history'>Social history</span></h2>", "Social history"),
        ("<h2><a class='header' href='#hops'>Hops</a></h2>", "Hops"),
        (
            "<p>Stir.<span class='share'>Tell a friend</span></p><h2 class='promo'>Buy</h2>",
            "Stir.",
        ),
    ],
)
def test_anchors_and_highlighted_code_are_not_treated_as_boilerplate(markup, block):
    assert (
        main_text(f"<nav>{LINKS}</nav><article>{BODY}{markup}</article>")
        == f"{ARTICLE}\n\n{block}"
    )


@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, " "])))
def test_arbitrary_markup_returns_trimmed_text(fragments):
    text = main_text("".join(fragments))
    assert text == text.strip()


def test_pages_without_an_article_return_empty_text(spark):
    pages = [
        None,
        "",
        "<html><body></body></html>",
        f"<nav>{LINKS}</nav><footer>Us</footer>",
        "Plain text",
    ]
    pages_df = table(
        spark, "pages", ((page_id, None, page) for page_id, page in enumerate(pages))
    )
    rows = collect_sorted(
        extract_main_text(with_clashing_columns(pages_df).selectExpr("*", "1 AS text")),
        "page_id",
    )
    assert [row["text"] for row in rows] == ["", "", "", "", "Plain text"]


def test_sample_page_output_matches_article_element_text(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        parts = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        normalized = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split())
            for part in parts
        )
        return "\n\n".join(filter(None, normalized))

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_rows(sample_dir, "pages")
    }
    assert {
        row.page_id: row.text for row in html_extraction(spark, sample_dir).collect()
    } == expected
