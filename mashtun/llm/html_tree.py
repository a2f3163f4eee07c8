"""A lenient HTML parser that builds a tree of block elements with text runs as leaves.

Inline elements do not become nodes; they are counted in the text run that they mark up. The parser is iterative,
so it supports arbitrarily deep nesting.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Standard HTML tags, grouped by their role in text extraction.
HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
PROSE_TAGS = HEADING_TAGS | _name_set(
    "blockquote caption dd details dl dt figcaption figure hgroup li ol p pre section summary table tbody tfoot th"
    " thead tr ul"
)
_BLOCK_TAGS = PROSE_TAGS | _name_set(
    "address article aside center dialog div fieldset footer form header hr legend main menu nav td"
)
_INLINE_TAGS = _name_set("a abbr b cite code dfn em i mark q strong sub sup u")
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_HIDDEN_TAGS = _name_set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea"
    " title video"
)
_BOILERPLATE_TAGS = _name_set("aside dialog footer menu nav")
_CODE_TAGS = _name_set("code pre")
# A start tag implicitly closes an open element in the first set, unless one in the second set was opened after it.
_IMPLIED_END_TAGS = {
    "li": (_name_set("li"), _name_set("menu ol ul")),
    "dd": (_name_set("dd dt"), _name_set("dl")),
    "dt": (_name_set("dd dt"), _name_set("dl")),
    "td": (_name_set("td th"), _name_set("table")),
    "th": (_name_set("td th"), _name_set("table")),
    "tr": (_name_set("tr"), _name_set("table")),
    "a": (_name_set("a"), _BLOCK_TAGS),
}

# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)
_BOILERPLATE_WORDS = _name_set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies copyright footer"
    " masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share sidebar"
    " social sponsor sponsored subscribe toolbar widget"
)
_COMMENT_WORDS = _name_set(
    "comment commentlist comments discussion disqus replies reply respond"
)
# Class/id keywords for article content, generic layout, and state or topic, respectively.
_ARTICLE_WORDS = _name_set("article blog body content entry main post story text")
_LAYOUT_WORDS = _ARTICLE_WORDS | _name_set(
    "area articles author bar block bottom box button buttons col column container form global header holder icons"
    " info inner item items left link links list media message mobile outer page panel posts primary reader right row"
    " secondary section side signup site slot stories thread top unit user wrap wrapper"
)
_STATE_WORDS = _name_set(
    "category closed disabled enabled has is no open tag topic with without"
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """A block element, or a text run if `tag` is empty. Initially, only text runs have counts.

    `label` classifies an element by its markup: "furniture" (boilerplate), "comments", "header", "suspect" (likely
    boilerplate), "doubtful" (possible boilerplate) or an empty string.
    """

    tag: str
    parent: int
    label: str = ""
    pieces: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: float = 0
    tags: int = 0
    link_tags: float = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.pieces).split())


class _OpenElement(NamedTuple):
    tag: str
    block: int
    in_link: bool
    unseen: bool


def parse_blocks(html: str) -> list[Node]:
    """Parse a page into nodes in document order, starting with the body. `parent` is an index into the result."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return parser.nodes


def _classify_element(tag: str, role: str | None, names: str) -> str:
    """Return an element's label based on its tag, ARIA role and class/id names.

    A name is a strong hint if it is unambiguous, like `cookie-notice`, and no other name indicates an article.
    """
    if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        return "furniture"
    name_words = [
        {part.lower() for part in _NAME_PART.findall(name)} for name in names.split()
    ]
    keywords = [
        words - _LAYOUT_WORDS for words in name_words if not words & _STATE_WORDS
    ]
    hints = [
        words for words in keywords if words & (_BOILERPLATE_WORDS | _COMMENT_WORDS)
    ]
    is_article = any(words and words <= _ARTICLE_WORDS for words in name_words)
    strong_hints = set().union(
        *(
            words
            for words in hints
            if words <= _BOILERPLATE_WORDS | _COMMENT_WORDS and not is_article
        )
    )
    if strong_hints & _COMMENT_WORDS and (tag, strong_hints) != (
        "section",
        {"discussion"},
    ):
        return "comments"
    if tag == "form" or strong_hints & _BOILERPLATE_WORDS:
        return "suspect"
    if tag == "header" or (
        tag in _BLOCK_TAGS
        and any("header" in words and words <= _LAYOUT_WORDS for words in name_words)
    ):
        return "header"
    return "doubtful" if hints else ""


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("body", -1)]
        self._open = [_OpenElement("body", 0, False, False)]
        self._depths: dict[str, list[int]] = {}
        self._run: Node | None = None
        self._inline = Counter()
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if (depth := self._innermost(tags_to_close)) and depth > self._innermost(
                scope_tags
            ):
                self._close(depth)
        if (
            tag in _BLOCK_TAGS
            and not self._open[-1].unseen
            and (depth := self._innermost(("p",)))
        ):
            self._close(depth)
        parent, attributes = self._open[-1], dict(attrs)
        names = self._telling_names(tag, attributes) if attrs else ""
        label = (
            _classify_element(tag, attributes.get("role"), names)
            if attrs or tag in _BLOCK_TAGS
            else ""
        )
        hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )
        is_widget = (
            label not in ("", "doubtful")
            and tag not in _BLOCK_TAGS
            and tag not in _INLINE_TAGS
        )
        is_skipped = parent.unseen or tag in _HIDDEN_TAGS or bool(hidden) or is_widget
        block = parent.block
        if tag in _BLOCK_TAGS and not is_skipped:
            block, self._run = len(self.nodes), None
            self.nodes.append(Node(tag, parent.block, label))
        elif tag == "br" and not is_skipped:
            self._line_break()
        elif not is_skipped:
            self._inline[tag] += 1
        if tag not in _VOID_TAGS:
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(
                _OpenElement(
                    tag,
                    block,
                    parent.in_link or (tag == "a" and "href" in attributes),
                    is_skipped,
                )
            )

    def handle_endtag(self, tag: str) -> None:
        depth = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        if depth and (
            tag in _BLOCK_TAGS
            or self._open[depth].block == self._open[-1].block
            or tag == "a"
        ):
            self._close(depth)

    def handle_data(self, data: str) -> None:
        parent = self._open[-1]
        if parent.unseen or (self._run is None and not data.strip()):
            return
        if self._run is None:
            self._run = Node("", parent.block)
            self.nodes.append(self._run)
        chars, run = len(data.strip()), self._run
        run.pieces.append(data)
        run.chars += chars
        run.link_chars += chars * parent.in_link
        if self._inline:
            run.tags += self._inline.total()
            run.link_tags += self._inline["a"]
            self._inline.clear()
        self._after_break &= chars == 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class may reject it."""
        return self.parse_bogus_comment(start, report)

    def _telling_names(self, tag: str, attributes: dict[str, str | None]) -> str:
        """Return the class and id values that are useful for classifying an element.

        Skip syntax highlighting names inside code, such as `hljs-comment`, and heading ids, which are generated
        from the heading text.
        """
        if tag not in _BLOCK_TAGS and self._innermost(_CODE_TAGS):
            return ""
        is_anchor = tag in HEADING_TAGS or self._open[-1].tag in HEADING_TAGS
        return " ".join(
            attributes.get(name) or ""
            for name in (("class",) if is_anchor else ("class", "id"))
        )

    def _line_break(self) -> None:
        """Treat a single `<br>` as whitespace and two consecutive ones as the end of the text run."""
        if self._after_break:
            self._run = None
        elif self._run is not None:
            self._run.pieces.append(" ")
        self._after_break = True

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def _close(self, depth: int) -> None:
        block = self._open[-1].block
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
        if self._open[-1].block != block:
            self._run = None
