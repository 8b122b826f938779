"""Parse an HTML page into an element tree with text blocks and candidate article containers.

Like a browser, the parser tolerates malformed markup. It runs in linear time on any input.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import accumulate


def _names(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tags, grouped by how the parser handles them.
_VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _names("iframe noembed noframes noscript script style textarea title")
_DOCUMENT_TAGS = _names("body head html")
_CONTAINER_TAGS = _names("article center div main section td")
_LIST_TAGS = _names("dl ol ul")
_BOILERPLATE_TAGS = _names(
    "aside audio button canvas dialog footer form header label menu nav object select svg "
    "template video"
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _LIST_TAGS
    | _names(
        "address aside blockquote caption dd details dialog dt fieldset figcaption figure footer form "
        "h1 h2 h3 h4 h5 h6 header hr li menu nav p pre summary table tbody tfoot th thead tr"
    )
)
# Elements that each start tag implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = _names(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "disclaimer disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "notices pagination popup promo related replies share sidebar signup social sponsor sponsored "
    "subscribe toolbar widget"
)
# CSS classes that describe an element's state or layout rather than its purpose.
_STATE_CLASS = re.compile(
    r"(?i:has|is|js|no|with|tag|category)(?:[-_]|[A-Z][a-z])|(?i:active|even|first|last|odd)$"
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_RAW_END = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}

_PATH_STEPS = 8
# Fraction of a container's score that propagates to its parent.
_SCORE_DECAY = 0.7
_TAG_WEIGHTS = {"article": 2.0, "main": 1.3}
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning ``blocks[first:stop]`` of its page. Counts include descendants."""

    tag: str
    parent: "Element | None"
    path: tuple[str, ...]
    first: int
    stop: int = 0
    is_furniture: bool = False
    holds_article: bool = False
    n_links: int = 0
    n_chars: int = 0
    link_chars: int = 0
    score: float = 0.0


class Page:
    """A parsed page whose containers and their text are addressed by normalized DOM path.

    A path lists the tags and classes from the body down, ignoring numbers and state classes, so
    that all pages built from the same template share it.
    """

    def __init__(self, html: str):
        parser = _PageParser(html)
        self._blocks = parser.blocks
        _unmark_page_wrappers(parser.elements, parser.blocks)
        _propagate_element_stats(parser.elements)
        self._containers = [
            element
            for element in parser.elements
            if (element.tag in _CONTAINER_TAGS or not element.parent)
            and not element.is_furniture
        ]

    def candidates(self, limit: int) -> list[tuple[str, float]]:
        """Return the paths and scores of the top non-overlapping containers, best first."""
        selected = []
        for element in sorted(self._containers, key=_weighted_score, reverse=True):
            if len(selected) == limit or element.score <= 0:
                break
            if all(
                element.stop <= other.first or other.stop <= element.first
                for other in selected
            ):
                selected.append(element)
        return [
            (">".join(element.path), _weighted_score(element)) for element in selected
        ]

    def text_at(self, path: str) -> str | None:
        """Return the non-boilerplate text of all containers at ``path``, or None if none match."""
        segments = tuple(path.split(">"))
        texts = None
        last_stop = 0
        for element in self._containers:
            if element.path == segments:
                blocks = self._blocks[max(last_stop, element.first) : element.stop]
                texts = texts or []
                texts += [text for text, parent in blocks if not parent.is_furniture]
                last_stop = max(last_stop, element.stop)
        return None if texts is None else "\n".join(texts)


class _PageParser:
    """Parse HTML into ``elements``, parents first, and ``blocks`` of (text, parent) pairs."""

    def __init__(self, html: str):
        self.elements = [Element("body", None, ("body",), 0)]
        self.blocks: list[tuple[str, Element]] = []
        self._open, self._open_blocks = self.elements[:], self.elements[:]
        self._n_open, self._n_muted = Counter(), 0
        self._pieces, self._link_chars = [], 0

        position = 0
        while markup := _MARKUP.search(html, position):
            self._text(html[position : markup.start()])
            position = markup.end()
            if not markup[2] or (tag := markup[2].lower()) in _DOCUMENT_TAGS:
                continue
            if markup[1]:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS:
                position = _RAW_END[tag].search(html, position).end()
            else:
                self._start(tag, markup[3])
        self._text(html[position:])
        while self._open:
            self._close_last()

    def _text(self, raw: str) -> None:
        if raw and not self._n_muted:
            self._pieces.append(text := _decode_references(raw))
            self._link_chars += len(text.strip()) if self._n_open["a"] else 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_block()
        if tag in _BLOCK_TAGS:
            while self._open_blocks[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._end(self._open_blocks[-1].tag)
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return

        segment, is_boilerplate, is_header = _classify_element(tag, attributes)
        parent = self._open[-1]
        path = self._open_blocks[-1].path[1 - _PATH_STEPS :] + (segment,)
        element = Element(tag, parent, path, len(self.blocks))
        element.is_furniture = is_boilerplate or (
            is_header and not self._n_open["article"]
        )
        element.holds_article = tag == "main" or (
            tag == "h1" and self._n_open["article"] > 0
        )
        self.elements.append(element)
        self._open.append(element)
        self._n_open[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)
        else:
            self._n_muted += element.is_furniture

    def _end(self, tag: str) -> None:
        if not self._n_open[tag]:
            return
        # An inline element's end tag never closes a block that was opened inside it.
        while (
            tag in _BLOCK_TAGS
            or self._open[-1] is not self._open_blocks[-1]
            or self._n_muted
        ):
            if self._close_last().tag == tag:
                break

    def _close_last(self) -> Element:
        element = self._open.pop()
        if element is self._open_blocks[-1]:
            self._end_block()
            self._open_blocks.pop()
        else:
            self._n_muted -= element.is_furniture
        self._n_open[element.tag] -= 1
        element.stop = len(self.blocks)
        return element

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            parent = self._open_blocks[-1]
            link_chars = min(self._link_chars, len(text))
            self.blocks.append((text, parent))
            parent.n_chars += len(text)
            parent.link_chars += link_chars
            parent.score += len(text) - link_chars
        self._pieces, self._link_chars = [], 0


def _unmark_page_wrappers(
    elements: list[Element], blocks: list[tuple[str, Element]]
) -> None:
    """Clear the boilerplate flag on forms and divs that wrap the headline and most of the text."""
    headlines = [element for element in elements if element.tag == "h1"]
    if not headlines or any(element.holds_article for element in elements):
        return
    text_lengths = (0 if parent.tag == "h1" else len(text) for text, parent in blocks)
    offsets = [0, *accumulate(text_lengths)]
    wrapper = headlines[-1]
    while wrapper := wrapper.parent:
        has_most_text = (
            2 * (offsets[wrapper.stop] - offsets[wrapper.first]) > offsets[-1]
        )
        if (
            wrapper.tag in ("div", "form")
            and has_most_text
            and wrapper.first <= headlines[0].first
        ):
            wrapper.is_furniture = False


def _propagate_element_stats(elements: list[Element]) -> None:
    """Aggregate counts and scores bottom-up, then propagate the boilerplate flag top-down."""
    for element in reversed(elements[1:]):
        parent = element.parent
        is_menu = (
            (element.tag in _LIST_TAGS or element.tag == "div")
            and element.n_links >= _MENU_LINKS
            and element.link_chars > _MENU_LINK_SHARE * element.n_chars
        )
        element.is_furniture = (
            element.is_furniture or is_menu
        ) and not element.holds_article
        parent.holds_article |= element.holds_article
        if not element.is_furniture:
            parent.n_links += element.n_links + (element.tag == "a")
            parent.n_chars += element.n_chars
            parent.link_chars += element.link_chars
            parent.score += element.score * (
                _SCORE_DECAY if element.tag in _CONTAINER_TAGS else 1
            )
    for element in elements[1:]:
        element.is_furniture |= element.parent.is_furniture


def _weighted_score(element: Element) -> float:
    return element.score * _TAG_WEIGHTS.get(element.tag, 1.0)


def _decode_references(raw: str) -> str:
    try:
        return unescape(raw)
    except ValueError:
        # Python won't parse integers with thousands of digits; they are invalid code points anyway.
        return unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", raw))


@lru_cache(maxsize=2**10)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return the element's path segment, whether it is boilerplate, and whether it is a header."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = [
        name for name in attrs.get("class", "").split() if not _STATE_CLASS.match(name)
    ]
    # Ignore heading and paragraph ids, which are anchors generated from their text.
    element_id = (
        attrs.get("id", "") if tag in _CONTAINER_TAGS or tag in _LIST_TAGS else ""
    )
    names = " ".join([*classes, element_id, attrs.get("role", "")])
    # Match camelCase names both whole ("sideBar") and split into words ("adSlot").
    split_names = re.sub("(?<=[a-z])(?=[A-Z][a-z]{2})", " ", names)
    words = set(re.findall("[a-z]+", f"{names} {split_names}".lower()))
    is_boilerplate = (
        (tag in _BOILERPLATE_TAGS and tag != "header")
        or not words.isdisjoint(_BOILERPLATE_KEYWORDS)
        or "hidden" in attrs
        or bool(_HIDING_STYLE.search(attrs.get("style", "").lower()))
    )
    normalized_classes = sorted(
        {re.sub(r"[\d>]+", "#", name.lower()) for name in classes}
    )
    return (
        ".".join([tag, *normalized_classes]),
        is_boilerplate,
        tag == "header" or "header" in words,
    )
