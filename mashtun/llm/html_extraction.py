"""Main text extraction from web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

A node's density is its characters per tag, weighted to penalize links. The subtree whose children have the highest
density sum is the core of the article, and the minimum density on the path from the body to the core is the
threshold. Every other subtree that meets the threshold contributes its own highest-scoring node, and links within
the article must meet it to be kept.

Markup hints can only lower density. Text marked as boilerplate, such as `nav` or `class="ad"`, counts as link text.
So does most text under an ambiguous class or id, such as `social-history`, or outside the page's `article` or `main`.
"""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from mashtun.llm.arrays import rebatch_by_bytes
from mashtun.llm.columns import sanitize_text
from mashtun.llm.html_tree import PROSE_TAGS, Node, parse_blocks

# Fraction of a node's text and tags counted as links when the markup only weakly suggests boilerplate.
_BOILERPLATE_LINK_SHARE = 0.8
_MAIN_CONTENT_TAGS = ("article", "main")


def extract_main_text(
    pages: DataFrame, html: str = "html", text: str = "text"
) -> DataFrame:
    """Add each page's main text as the column `text`, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in document
    order, separated by a blank line. Null, empty and boilerplate-only pages produce an empty string, and malformed
    markup is parsed on a best-effort basis. Pages of any length and depth are processed in full, in linear time and
    memory. Duplicate rows are processed independently, and empty input produces empty output. Other columns are
    preserved, but an existing column with the output name is overwritten.
    """

    @arrow_udf("string")
    def main_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for documents in rebatch_by_bytes(batches):
            yield pa.array(map(main_text, documents.to_pylist()), pa.string())

    return pages.withColumn(text, main_text_udf(sanitize_text(html)))


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    nodes = parse_blocks(html)
    shares = _link_shares(nodes)
    _accumulate_subtree_counts(nodes, shares)
    link_share = nodes[0].link_chars / max(nodes[0].chars, 1)
    density = [composite_density(node, link_share) for node in nodes]
    sums, best = _density_sums(nodes, density)
    path = _ancestor_path(nodes, best[0])
    threshold = min(density[i] for i in path)

    dense = _propagate_down(
        nodes, lambda i, parent_dense: parent_dense and density[i] >= threshold, True
    )
    extra_nodes = {
        best[i]
        for i in range(len(nodes))
        if dense[i] and sums[best[i]] > 0 and _has_content_markup(nodes[best[i]])
    }
    selected_roots = _expand_selection(nodes, path, extra_nodes)

    is_low_density = lambda i: density[i] < threshold or density[i] == 0
    is_boilerplate = lambda i: is_low_density(i) and (
        shares[i] == 1 or _is_list_of_links(nodes[i])
    )
    selected = _propagate_down(
        nodes,
        lambda i, parent_selected: parent_selected or i in selected_roots,
        0 in selected_roots,
    )
    excluded = _propagate_down(
        nodes, lambda i, parent_excluded: parent_excluded or is_boilerplate(i), False
    )
    return "\n\n".join(
        node.text
        for i, node in enumerate(nodes)
        if node.pieces and selected[i] and not excluded[i]
    )


def composite_density(node: Node, link_share: float) -> float:
    """Return characters per tag times the log of the inverse link ratio, using a base that grows with link text."""
    if node.chars == 0:
        return 0.0
    tags = max(node.tags, 1)
    non_link_chars = max(node.chars - node.link_chars, 1)
    inverse_link_ratio = (
        node.chars / max(node.link_chars, 1) * (tags / max(node.link_tags, 1))
    )
    base = math.log(
        node.chars / non_link_chars * node.link_chars
        + max(link_share * node.chars, 1)
        + math.e
    )
    return node.chars / tags * math.log(inverse_link_ratio, base)


def _link_shares(nodes: list[Node]) -> list[float]:
    """Return the fraction of each node to count as links given its markup, ignoring class and id on article wrappers."""
    has_title = [node.tag in ("h1", "main") for node in nodes]
    has_article = [node.tag == "article" for node in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        has_title[nodes[i].parent] |= has_title[i]
        has_article[nodes[i].parent] |= has_article[i]
    in_article = _propagate_down(
        nodes,
        lambda i, parent_inside: parent_inside or nodes[i].tag in _MAIN_CONTENT_TAGS,
        False,
    )

    def get_label_share(i: int) -> float:
        match nodes[i].label:
            case "comments":
                return not has_title[i]
            case "suspect":
                return not (has_title[i] or has_article[i])
            case "doubtful":
                return 0 if has_title[i] or has_article[i] else _BOILERPLATE_LINK_SHARE
            case "header":
                return not (in_article[i] or has_article[i])
            case label:
                return label == "furniture"

    shares = _propagate_down(
        nodes, lambda i, parent_share: max(parent_share, get_label_share(i)), 0.0
    )
    if not any(
        node.chars > node.link_chars and in_article[i] and shares[i] < 1
        for i, node in enumerate(nodes)
    ):
        return shares
    return [
        share if inside else max(share, _BOILERPLATE_LINK_SHARE)
        for share, inside in zip(shares, in_article)
    ]


def _propagate_down[Value](
    nodes: list[Node], rule: Callable[[int, Value], Value], root_value: Value
) -> list[Value]:
    """Compute a value for every node top-down by applying `rule` to the node's index and its parent's value."""
    values = [root_value]
    for i in range(1, len(nodes)):
        values.append(rule(i, values[nodes[i].parent]))
    return values


def _accumulate_subtree_counts(nodes: list[Node], shares: list[float]) -> None:
    for node, share in zip(nodes, shares):
        node.link_chars += share * (node.chars - node.link_chars)
        node.link_tags += share * (node.tags - node.link_tags)
    for i in range(len(nodes) - 1, 0, -1):
        node = nodes[i]
        parent = nodes[nodes[i].parent]
        is_element = nodes[i].tag != ""
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + is_element
        parent.link_tags += node.link_tags + is_element * shares[i]


def _density_sums(
    nodes: list[Node], density: list[float]
) -> tuple[list[float], list[int]]:
    """Return each node's sum of child densities and the node with the highest sum in each subtree (first on ties)."""
    sums = [0.0] * len(nodes)
    best = list(range(len(nodes)))
    for i in range(1, len(nodes)):
        sums[nodes[i].parent] += density[i]
    for i in range(len(nodes) - 1, 0, -1):
        parent = nodes[i].parent
        best[parent] = max(
            best[parent],
            best[i],
            key=lambda node_index: (sums[node_index], -node_index),
        )
    return sums, best


def _ancestor_path(nodes: list[Node], node_index: int) -> list[int]:
    """Return the indices of a node and its ancestors, up to the body."""
    path = [node_index]
    while path[-1] != 0:
        path.append(nodes[path[-1]].parent)
    return path


def _expand_selection(
    nodes: list[Node], path: list[int], extra_nodes: set[int]
) -> set[int]:
    """Expand the core and extra nodes to include related content that is too short to meet the density threshold.

    If an `article` or `main` encloses the core, select only that. Otherwise, add the prose in the core's container.
    """
    core = nodes[path[0]]
    if (
        article_root := next(
            (i for i in path if nodes[i].tag in _MAIN_CONTENT_TAGS), None
        )
    ) is not None:
        return {article_root}
    is_container = lambda node: node.tag == "td" or (
        node.tag not in PROSE_TAGS and node.chars > core.chars
    )
    container = next((i for i in path if is_container(nodes[i])), 0)
    return {
        path[0],
        *extra_nodes,
        *(
            i
            for i, node in enumerate(nodes)
            if node.parent == container and node.tag in PROSE_TAGS
        ),
    }


def _has_content_markup(node: Node) -> bool:
    """Check for a prose tag or nested tags. Bare text in its own container is dense, but usually a label or an ad."""
    return node.tag in PROSE_TAGS or node.tags > 0


def _is_list_of_links(node: Node) -> bool:
    return (
        node.tag in ("ul", "ol", "div")
        and node.link_tags > 1
        and node.link_chars >= 0.9 * node.chars
    )
