"""Lenient HTML parsing into a block-level DOM tree, stored in flat lists to avoid recursion on deeply nested pages."""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from itertools import takewhile

# HTML tags grouped by their role in text extraction.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements with optional end tags: start tag -> (tags it implicitly closes, tags that limit the search scope).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}

# Keywords in a class, id, role or custom tag name that commonly indicate article content or boilerplate.
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies dialog disqus foot footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies respond share
    sidebar signup social sponsor sponsored subscribe topbar widget""".split()
)
# Keywords after these qualifiers, as in "has-comments" or "tag-cookies", don't describe the element itself.
_QUALIFIERS = frozenset("category has no tag topic with without".split())
_KEYWORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Node:
    """A block element, or an inline text run if ``text`` is set. Counts initially exclude descendants."""

    parent: int
    tag: str
    text: str = ""
    is_furniture: bool = False
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    classes: str | None = None


def parse_html(html: str) -> list[Node]:
    """Parse HTML into a list of nodes in document order. The first node is the root ``body``."""
    builder = _DomBuilder()
    # Treat marked sections as comments, as browsers do; HTMLParser raises an error on unknown ones.
    builder.feed(html.replace("<![", "<!-["))
    builder.close()
    builder.end_run()
    return builder.nodes


def _extract_keywords(tag: str, attributes: dict) -> frozenset[str]:
    """Extract keywords from an element's attributes and custom tag name. ``aria-label`` must be one word to count."""
    names = [attributes.get(attr) or "" for attr in ("class", "id", "role", "itemprop")]
    label = attributes.get("aria-label") or ""
    return _split_keywords(
        " ".join([*names, label if label.isalpha() else "", tag if "-" in tag else ""])
    )


@lru_cache(maxsize=1024)
def _split_keywords(names: str) -> frozenset[str]:
    tokenized = (
        map(str.lower, _KEYWORD_PATTERN.findall(name)) for name in names.split()
    )
    return frozenset(
        word
        for words in tokenized
        for word in takewhile(lambda word: word not in _QUALIFIERS, words)
    )


@dataclass(slots=True)
class _OpenElement:
    """An open element, with the index of the block that receives its text and the flags its descendants inherit."""

    tag: str
    block: int
    is_link: bool = False
    is_unseen: bool = False
    in_article: bool = False


class _DomBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(-1, "body")]
        self._open = [_OpenElement("body", 0)]
        self._depths = defaultdict(list)
        self._last_run = 0
        self._run = []
        self._link_chars = 0
        self._links = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr") and not self._open[-1].is_unseen:
                self.end_run()
            return
        self._close_implied_by(tag)
        parent, attributes = self._open[-1], dict(attrs)
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        is_link = parent.is_link or tag == "a" and "href" in attributes
        element = _OpenElement(
            tag,
            parent.block,
            is_link,
            parent.is_unseen or is_hidden or tag in _IGNORED_TAGS,
        )
        if not element.is_unseen:
            keywords = _extract_keywords(tag, attributes)
            element.in_article = (
                parent.in_article
                or tag in ("article", "main")
                or not keywords.isdisjoint(_ARTICLE_KEYWORDS)
            )
            is_boilerplate = self._is_furniture(element, keywords)
            if tag in _BLOCK_TAGS or is_boilerplate and self._is_between_texts():
                self.end_run()
                element.block = len(self.nodes)
                self.nodes.append(
                    Node(
                        parent.block,
                        tag,
                        is_furniture=is_boilerplate,
                        classes=attributes.get("class"),
                    )
                )
            self._links += tag == "a" and is_link
        self._depths[tag].append(len(self._open))
        self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self._depths[tag]:
            self._close(self._depths[tag][-1])

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen and (self._run or not data.isspace()):
            self._run.append(data)
            if self._open[-1].is_link:
                self._link_chars += len(data.strip())

    def end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            counts = (
                len(text),
                min(self._link_chars, len(text)),
                self._links,
                self._links,
            )
            self._last_run = len(self.nodes)
            self.nodes.append(Node(self._open[-1].block, "", text, False, *counts))
        self._run, self._link_chars, self._links = [], 0, 0

    def _is_furniture(self, element: _OpenElement, names: frozenset[str]) -> bool:
        if element.tag in HEADING_TAGS or element.tag == "main":
            return False
        # Per the HTML spec, a nested article is a comment on the outer article or other related content.
        if (
            element.tag == "article"
            and 0 < self._open[self._innermost(("article",))].block < self._last_run
        ):
            return True
        indicators = names & _BOILERPLATE_KEYWORDS | _BOILERPLATE_TAGS & {element.tag}
        # A header inside an article contains its title, so it is not boilerplate.
        return bool(indicators - {"header"} if element.in_article else indicators)

    def _is_between_texts(self) -> bool:
        """Return whether an inline element here would be standalone, rather than part of a sentence or code block."""
        block = self.nodes[self._open[-1].block]
        if block.tag not in (
            "article",
            "body",
            "div",
            "main",
            "section",
        ) or self._innermost(("code", "pre")):
            return False
        return not self._run

    def _close_implied_by(self, tag: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            target_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if target_depth > scope_depth:
                self._close(target_depth)
        if tag in _BLOCK_TAGS and self._depths["p"]:
            paragraph_depth = self._depths["p"][-1]
            if self._open[paragraph_depth].is_unseen == self._open[-1].is_unseen:
                self._close(paragraph_depth)

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close(self, depth: int) -> None:
        if self._open[-1].block != self._open[depth - 1].block:
            self.end_run()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
