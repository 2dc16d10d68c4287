"""Boilerplate detection that depends on page structure rather than a single element's markup.

Prose in a sidebar or comment thread has the same text density as an article, so density alone would misclassify it as
main content. It is counted as link text instead, which gives it zero density.
"""

import re

from shoptide.llm.dom import HEADING_TAGS, Node

# Headings that commonly start a comment section.
_COMMENT_HEADING_PATTERN = re.compile(
    r"(\d+ )?(readers?'? )?comments?( \(\d+\))?:?|\d+ (replies|responses)|(add|leave|post) a (comment|reply)",
    re.IGNORECASE,
)
# Character thresholds, set above the length of a banner or login form, and of a commenter's name plus a date.
_LEAST_ARTICLE, _LONGEST_BYLINE = 500, 60
_MIN_THREAD_POSTS = 3


def mark_boilerplate(nodes: list[Node]) -> None:
    """Finalize ``is_furniture`` on every node, and count text in boilerplate and comment threads as link text."""
    children = [[] for _ in nodes]
    for idx, node in enumerate(nodes[1:], 1):
        children[node.parent].append(idx)
    _mark_comment_sections(nodes, children)
    _unmark_article_wrappers(nodes)

    in_thread = [False] * len(nodes)
    seen_heading = False
    seen_article = False
    is_post = _detect_posts(nodes, children)
    for idx, node in enumerate(nodes[1:], 1):
        parent = nodes[node.parent]
        node.is_furniture |= parent.is_furniture
        in_thread[idx] = (
            in_thread[node.parent]
            or seen_article
            and _is_comment_thread(nodes, children[idx], is_post)
        )
        if node.is_furniture or in_thread[idx]:
            node.link_chars = node.chars
        elif node.chars > node.link_chars:
            seen_article |= seen_heading and parent.tag not in HEADING_TAGS
            seen_heading |= parent.tag in HEADING_TAGS


def _mark_comment_sections(nodes: list[Node], children: list[list[int]]) -> None:
    """Mark each comment heading and its following siblings, up to the next heading of the same or a higher level."""
    for siblings in children:
        comment_heading_tag = ""
        for idx in siblings:
            node = nodes[idx]
            if node.tag in HEADING_TAGS and (
                not comment_heading_tag or node.tag <= comment_heading_tag
            ):
                text = " ".join(nodes[child].text for child in children[idx])
                comment_heading_tag = (
                    node.tag
                    if node.tag != "h1" and _COMMENT_HEADING_PATTERN.fullmatch(text)
                    else ""
                )
            node.is_furniture |= bool(comment_heading_tag)


def _unmark_article_wrappers(nodes: list[Node]) -> None:
    """Clear the boilerplate flag on article wrappers, such as a page-wide form or a "content-sidebar-wrap"."""
    prose_chars = [node.chars - node.link_chars for node in nodes]
    in_boilerplate = [False] * len(nodes)
    for idx, node in enumerate(nodes[1:], 1):
        in_boilerplate[idx] = node.is_furniture or in_boilerplate[node.parent]
    total_chars = sum(prose_chars)
    unmarked_chars = sum(
        n for n, marked in zip(prose_chars, in_boilerplate) if not marked
    )

    has_main, has_title = (
        [node.tag == tag for node in nodes] for tag in ("main", "h1")
    )
    for idx in range(len(nodes) - 1, 0, -1):
        node, subtree_chars = nodes[idx], prose_chars[idx]
        if node.is_furniture:
            exceeds_unmarked = subtree_chars > unmarked_chars and node.tag not in (
                "header",
                "nav",
            )
            is_long = subtree_chars >= _LEAST_ARTICLE
            is_majority = 2 * subtree_chars > total_chars
            if has_title[idx]:
                is_wrapper = (
                    node.tag == "article"
                    or exceeds_unmarked
                    and (is_long or is_majority)
                )
            else:
                is_wrapper = (
                    node.tag == "form" and exceeds_unmarked and is_long and is_majority
                )
            node.is_furniture = not (is_wrapper or has_main[idx])
        if not node.is_furniture:
            prose_chars[node.parent] += subtree_chars
            has_main[node.parent] |= has_main[idx]
            has_title[node.parent] |= has_title[idx]


def _detect_posts(nodes: list[Node], children: list[list[int]]) -> list[bool]:
    """Return a mask of nodes structured like a user comment: a short, non-heading byline followed by more text."""
    run_counts = [int(bool(node.text)) for node in nodes]
    has_byline = [0 < node.chars <= _LONGEST_BYLINE for node in nodes]
    for idx in range(len(nodes) - 1, -1, -1):
        if nonempty_children := [child for child in children[idx] if run_counts[child]]:
            run_counts[idx] = sum(run_counts[child] for child in nonempty_children)
            has_byline[idx] = (
                has_byline[nonempty_children[0]] and nodes[idx].tag not in HEADING_TAGS
            )
    return [
        has_byline[i] and run_counts[i] > 1 and node.tag in ("article", "div")
        for i, node in enumerate(nodes)
    ]


def _is_comment_thread(
    nodes: list[Node], siblings: list[int], is_post: list[bool]
) -> bool:
    """Return whether the siblings, ignoring headings and boilerplate, are just several posts of one tag and class."""
    if len(siblings) < _MIN_THREAD_POSTS:
        return False
    candidates = [
        idx
        for idx in siblings
        if nodes[idx].tag not in HEADING_TAGS and not nodes[idx].is_furniture
    ]
    signatures = {(nodes[idx].tag, nodes[idx].classes) for idx in candidates}
    return (
        len(candidates) >= _MIN_THREAD_POSTS
        and len(signatures) == 1
        and all(is_post[idx] for idx in candidates)
    )
