"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, penalized by its proportion of link text and link tags. Its density sum is
the total density of its children, which peaks at the element containing an article's paragraphs. The minimum density
on the path from the body to that peak node is the threshold for any additional content block.

Inline formatting such as ``<b>`` creates no node, and a block that is the only child of a wrapper adds no tag, so
neither lowers a paragraph's density. Boilerplate detected by ``furniture`` (menus, adverts, comments and so on) counts
as link text and is never returned.
"""

import math
from collections import Counter
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from shoptide.llm.dom import HEADING_TAGS, Node, parse_html
from shoptide.llm.furniture import mark_boilerplate
from shoptide.llm.workers import with_text_fields

# Tags for text structure rather than page layout. A peak inside one is attributed to the enclosing block.
_TEXT_STRUCTURE_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl figure li ol p pre section table tbody tr ul".split()
)
# The fraction of the peak's density sum that an additional content block must exceed.
_MIN_CANDIDATE_RATIO = 0.5
# Boost for the text following the title, so that a long discussion doesn't outrank a short article.
_TITLE_WEIGHT = 4


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``: the blocks of the article in ``html``, in page order, one per line, with whitespace collapsed.

    Null pages, empty pages and pages without an article produce an empty string. Pages of any size and depth are parsed
    in full, and malformed markup is repaired much as in a browser. Ties between peaks go to the first. Rows are
    processed independently, so duplicates, nulls in other columns and empty tables need no special handling. An
    existing ``text`` column is replaced; all other columns are preserved.
    """

    def extract_batch(html_batch: pa.Array) -> list:
        return [[extract_main_text(html or "") for html in html_batch.to_pylist()]]

    return with_text_fields(pages, "html", extract_batch, "text string")


def extract_main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    nodes = parse_html(html)
    mark_boilerplate(nodes)
    _accumulate_subtree_counts(nodes)
    densities = [composite_density(node, nodes[0]) for node in nodes]
    content_roots = _find_content_roots(nodes, densities)
    content_roots.update(_find_preceding_headings(nodes, min(content_roots)))

    keep_mask = [0 in content_roots] * len(nodes)
    for index, node in enumerate(nodes[1:], 1):
        keep_mask[index] = (
            index in content_roots or keep_mask[node.parent] and not _is_link_list(node)
        )
    return "\n".join(
        node.text
        for node, keep in zip(nodes, keep_mask)
        if keep and node.text and not node.is_furniture
    )


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, scaled by a log factor that grows as links get rarer relative to the whole page."""
    if node.chars == node.link_chars:
        return 0.0
    tags = max(node.tags, 1)
    plain_chars = node.chars - node.link_chars
    expected_links = node.chars * (
        node.link_chars / plain_chars + max(body.link_chars, 1) / body.chars
    )
    inverse_link_ratio = (
        node.chars / max(node.link_chars, 1) * tags / max(node.link_tags, 1)
    )
    return (
        node.chars
        / tags
        * math.log(inverse_link_ratio, math.log(expected_links + math.e))
    )


def _find_content_roots(nodes: list[Node], densities: list[float]) -> set[int]:
    """Find the subtree with the highest density sum, plus same-style subtrees reachable at the density threshold."""
    sums = _compute_density_sums(nodes, densities)
    containers = _find_containers(nodes)
    after_title = _find_node_after_title(nodes, sums)
    peak = max(
        range(len(nodes)),
        key=lambda index: sums[index] * (_TITLE_WEIGHT if index == after_title else 1),
    )
    threshold = min(densities[index] for index in _path_to_body(nodes, peak))

    roots = {containers[peak]}
    reachable = [True] * len(nodes)
    style = nodes[peak].tag, nodes[peak].classes
    for index, node in enumerate(nodes[1:], 1):
        reachable[index] = reachable[node.parent] and densities[index] >= threshold
        if (
            reachable[index]
            and sums[index] > _MIN_CANDIDATE_RATIO * sums[peak]
            and (node.tag, node.classes) == style
        ):
            roots.add(containers[index])
    # Exclude the peak's ancestors: their density sums come from the peak itself, not from additional content.
    return roots.difference(_path_to_body(nodes, containers[peak])[1:])


def _find_node_after_title(nodes: list[Node], sums: list[float]) -> int | None:
    """Return the index of the node whose children include the first text after the page title, if any."""
    text_runs = [
        index
        for index, node in enumerate(nodes)
        if node.text and node.link_chars < node.chars
    ]
    first_run = next(
        (
            run
            for prev_run, run in pairwise(text_runs)
            if nodes[nodes[prev_run].parent].tag == "h1"
        ),
        None,
    )
    return first_run and next(
        (i for i in _path_to_body(nodes, first_run) if sums[i] and nodes[i].tags), None
    )


def _accumulate_subtree_counts(nodes: list[Node]) -> None:
    """Replace each node's counts with the totals for its subtree, in place."""
    child_counts = Counter(node.parent for node in nodes)
    for node in reversed(nodes[1:]):
        parent = nodes[node.parent]
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + (bool(node.tag) and child_counts[node.parent] > 1)
        parent.link_tags += node.link_tags


def _compute_density_sums(nodes: list[Node], densities: list[float]) -> list[float]:
    """Sum the densities of each node's children. A block with only a single text run is a leaf, with a sum of 0."""
    sums = [0.0] * len(nodes)
    child_counts = [0] * len(nodes)
    for node, density in zip(nodes[1:], densities[1:]):
        sums[node.parent] += density
        child_counts[node.parent] += 1
    for node in nodes[1:]:
        if node.text and child_counts[node.parent] == 1:
            sums[node.parent] = 0.0
    return sums


def _path_to_body(nodes: list[Node], index: int) -> list[int]:
    path = [index]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    return path


def _find_containers(nodes: list[Node]) -> list[int]:
    """Map each node to the subtree to extract if it is a peak: its enclosing article, or else its layout block."""
    containers = [0] * len(nodes)
    for index, node in enumerate(nodes[1:], 1):
        parent_container = containers[node.parent]
        inherits_container = (
            nodes[parent_container].tag == "article"
            or node.text
            or node.tag in _TEXT_STRUCTURE_TAGS
        )
        containers[index] = parent_container if inherits_container else index
    return containers


def _find_preceding_headings(nodes: list[Node], start: int) -> list[int]:
    """Return the indices of the heading text runs immediately before a node."""
    headings = []
    for index in range(start - 1, 0, -1):
        node = nodes[index]
        if node.text and not node.is_furniture:
            if node.link_chars or nodes[node.parent].tag not in HEADING_TAGS:
                break
            headings.append(index)
    return headings


def _is_link_list(node: Node) -> bool:
    return (
        bool(node.tag)
        and node.tag != "p"
        and node.link_tags > 1
        and 5 * node.link_chars > 3 * node.chars
    )
