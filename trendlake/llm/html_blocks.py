"""Parse HTML into blocks of visible text, each annotated with its position in the page layout."""

import re
import zlib
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
# Every alternative can terminate at the end of the input, so malformed markup causes no backtracking.
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})(?:>|\Z)"
    r"|[!?][^>]*(?:>|\Z))",
    re.DOTALL | re.IGNORECASE,
)
_NAME_ATTRIBUTES_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""",
    re.IGNORECASE,
)
_HIDDEN_PATTERN = re.compile(
    r"""(?:^|["'])\s+hidden(?![\w-])|display\s*:\s*none|aria-hidden\s*=\s*["']?true""",
    re.IGNORECASE,
)

# HTML tags by category.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td tfoot th thead tr "
    "ul".split()
)
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
_INVISIBLE_TAGS = frozenset("audio canvas object svg template video".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select".split()
)

# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sidebar social sponsor sponsored subscribe".split()
)
_ARTICLE_NAMES = frozenset("article entry post story".split())


class Block(NamedTuple):
    """Text between two block boundaries, with whitespace collapsed to single spaces."""

    text: str
    slot: int
    """Hash of the ancestor container path. Pages that share a template have the same slots."""
    declared: int
    """2 inside an article, 1 elsewhere in the main region, otherwise 0."""
    furniture: int
    """Number of enclosing elements marked as boilerplate, such as menus, adverts or comments."""
    headline: bool
    mostly_links: bool


class _Element(NamedTuple):
    tag: str = ""
    step: str = ""
    slot: int = 0
    declared: int = 0
    furniture: int = 0
    headline: bool = False
    link: bool = False
    hidden: bool = False
    breaks_flow: bool = True


def _create_child_element(parent: _Element, tag: str, attributes: str) -> _Element:
    attributes = "" if tag in ("html", "body") else attributes
    names = [
        name
        for value in _NAME_ATTRIBUTES_PATTERN.findall(attributes.lower())
        for name in value.strip("\"'").split()
    ]
    # Ignore modifiers such as "has-sidebar", which describe the layout state rather than the element.
    names = [name for name in names if not name.startswith(("has-", "no-", "with-"))]
    keywords = set(re.findall("[a-z]+", " ".join(names)))

    content_level = (
        2
        if tag == "article" or "articlebody" in names
        else int(tag == "main" or "main" in names)
    )
    is_page_header = (
        "header" in (tag, *keywords)
        and not parent.declared
        and not keywords & _ARTICLE_NAMES
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or is_page_header
        or bool(keywords & _BOILERPLATE_NAMES)
    )
    is_container = is_boilerplate or (
        tag not in _INLINE_TAGS and (tag not in _PROSE_TAGS or bool(names))
    )
    path_segment = re.sub(r"\d+", "", f"{tag}.{names[0]}") if names else tag
    slot = (
        zlib.crc32(path_segment.encode(), parent.slot) if is_container else parent.slot
    )
    if parent.step == "div" and path_segment in _PROSE_TAGS:
        # Unnamed containers can only be distinguished by whether their text is wrapped in prose tags.
        slot = zlib.crc32(b"prose", slot)
    return _Element(
        tag=tag,
        step=path_segment,
        slot=slot,
        declared=max(parent.declared, content_level),
        furniture=0 if tag == "main" else parent.furniture + is_boilerplate,
        headline=parent.headline or tag == "h1",
        link=parent.link or tag == "a",
        hidden=parent.hidden
        or tag in _INVISIBLE_TAGS
        or bool(_HIDDEN_PATTERN.search(attributes)),
        breaks_flow=is_container or tag not in _INLINE_TAGS,
    )


# Pages that share a template repeat the same elements. Long attributes, such as inline images, bypass the cache.
_cached_child_element = lru_cache(maxsize=2**12)(_create_child_element)
_MAX_CACHED_CHARS = 256


class _PageParser:
    """Parser state for one page: the stack of open elements and the blocks emitted so far."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._pieces, self._link_chars = [], 0

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].hidden:
            self._pieces.append(unescape(text))
            self._link_chars += (
                len(self._pieces[-1].strip()) if self._open[-1].link else 0
            )

    def end_block(self) -> None:
        if self._pieces:
            parent = self._open[-1]
            if text := " ".join("".join(self._pieces).split()):
                mostly_links = 2 * self._link_chars > len(text) and not parent.headline
                self.blocks.append(
                    Block(
                        text,
                        parent.slot,
                        parent.declared,
                        parent.furniture,
                        parent.headline,
                        mostly_links,
                    )
                )
            self._pieces, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE_TAGS and tag not in _VOID_TAGS:
            self.close("p")
        if tag in _SIBLING_CLOSED_TAGS and self._open[-1].tag == tag:
            self.close(tag)
        create_element = (
            _cached_child_element
            if len(attributes) <= _MAX_CACHED_CHARS
            else _create_child_element
        )
        element = create_element(self._open[-1], tag, attributes)
        if element.breaks_flow:
            self.end_block()
        if tag not in _VOID_TAGS and not (
            tag in _INVISIBLE_TAGS and attributes.endswith("/")
        ):
            self._open.append(element)
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        while self._open_tags[tag]:
            if self._open[-1].breaks_flow:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break


def parse_page_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order, with character references decoded. Accepts malformed HTML."""
    parser, position = _PageParser(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        parser.add_text(html[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks
