"""Flatten an HTML page into text blocks, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr q ruby"
    " s samp small span strike strong sub sup time tt u var wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags and ARIA roles, followed by class/id keywords, that indicate boilerplate.
_BOILERPLATE_ELEMENTS = frozenset(
    "aside banner complementary contentinfo dialog footer form header menu nav navigation"
    " search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies copyright footer masthead menu modal nav navbar navigation newsletter notice popup"
    " promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
# Equivalent markers for main-content containers. A higher rank is more specific.
_CONTAINER_ELEMENTS = {"main": 1, "article": 2}
_CONTAINER_NAMES = frozenset("article content entry main post story".split())

_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# References far outside the Unicode range mean U+FFFD, like &#0, but may exceed Python's
# integer parsing limit.
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,}")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Block(NamedTuple):
    """Text between two block-level tags.

    ``markup_hint`` is 1 inside a main-content container, -1 outside it or inside boilerplate such
    as menus and comments, and 0 when the markup gives no signal.
    """

    text: str
    words: int
    link_density: float
    is_heading: int
    markup_hint: int


def flatten(html: str) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments, but some HTMLParser versions raise an error.
    parser.feed(_OVERLONG_REFERENCE.sub("&#0", html.replace("<![", "<! [")))
    parser.close()
    parser.end_block()

    prose_counts = [
        words * (1 - link_density) for _, words, link_density, _ in parser.found
    ]
    total_prose_words = sum(prose_counts)
    boilerplate_mask = [
        context.is_furniture(total_prose_words) for *_, context in parser.found
    ]
    prose_by_rank = [0.0] * 3
    for (*_, context), words, is_boilerplate in zip(
        parser.found, prose_counts, boilerplate_mask, strict=True
    ):
        prose_by_rank[context.rank] += 0 if is_boilerplate else words
    # Treat containers with only a small share of the non-link text as teasers, not main content.
    rank = max(
        (n for n in (1, 2) if 3 * sum(prose_by_rank[n:]) > sum(prose_by_rank)),
        default=0,
    )
    return [
        Block(
            *fields,
            int(context.is_heading),
            -1 if is_boilerplate else context.side_of(rank),
        )
        for (*fields, context), is_boilerplate in zip(
            parser.found, boilerplate_mask, strict=True
        )
    ]


@dataclass
class _BoilerplateElement:
    """Content statistics for an element marked as boilerplate, excluding nested boilerplate."""

    prose: float = 0
    has_title: bool = False


class _Context(NamedTuple):
    """Parser state inherited from the currently open elements."""

    is_hidden: bool = False
    is_link: bool = False
    is_heading: bool = False
    rank: int = 0
    block_tag: str = ""
    furniture: _BoilerplateElement | None = None

    def is_furniture(self, total_prose_words: float) -> bool:
        """Return whether this context is inside boilerplate.

        An element containing the title and most of the non-link text is a page wrapper, even if
        it is marked as boilerplate.
        """
        elem = self.furniture
        return elem is not None and not (
            elem.has_title and 2 * elem.prose > total_prose_words
        )

    def side_of(self, content_rank: int) -> int:
        return 0 if not content_rank else 1 if self.rank >= content_rank else -1

    def enter(self, tag: str, attributes: dict[str, str | None]) -> "_Context":
        tag_and_role = {tag, attributes.get("role")}
        keywords = set()
        if attributes and tag not in ("html", "body"):
            class_and_id = (
                f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
            )
            keywords = {part.lower() for part in _NAME_PART.findall(class_and_id)}
        is_boilerplate = (
            tag_and_role & _BOILERPLATE_ELEMENTS or keywords & _BOILERPLATE_NAMES
        )
        boilerplate = (
            _BoilerplateElement()
            if is_boilerplate and tag not in _INLINE_TAGS
            else self.furniture
        )
        if boilerplate and tag in ("h1", "main"):
            boilerplate.has_title = True
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )
        ranks = (_CONTAINER_ELEMENTS.get(name, 0) for name in tag_and_role)
        return _Context(
            self.is_hidden or tag in _NON_TEXT_TAGS or bool(is_hidden),
            self.is_link or (tag == "a" and "href" in attributes),
            tag in _HEADING_TAGS or (self.is_heading and tag in _INLINE_TAGS),
            max(self.rank, bool(keywords & _CONTAINER_NAMES), *ranks),
            self.block_tag if tag in _INLINE_TAGS else tag,
            boilerplate,
        )


class _BlockParser(HTMLParser):
    """Collects ``(text, word count, link density, context)`` tuples without building a DOM."""

    def __init__(self):
        super().__init__()
        self.found: list[tuple[str, int, float, _Context]] = []
        self._stack = [("", _Context())]
        self._open_tags = Counter()
        self._pieces, self._linked_words = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if _is_block_boundary(tag):
            self.end_block()
            if tag not in _VOID_TAGS and not self._context.is_hidden:
                self._close("p")
        if tag == "a" or (
            tag in _IMPLICITLY_CLOSED_TAGS and tag == self._context.block_tag
        ):
            self._close(tag)
        if tag not in _VOID_TAGS:
            self._stack.append((tag, self._context.enter(tag, dict(attrs))))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if _is_block_boundary(tag):
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._context.is_hidden:
            self._pieces.append(data)
            self._linked_words += len(data.split()) if self._context.is_link else 0

    def end_block(self) -> None:
        """Flush the buffered text as a block."""
        if not self._pieces:
            return
        if words := "".join(self._pieces).split():
            context = self._context
            num_linked = min(self._linked_words, len(words))
            self.found.append(
                (" ".join(words), len(words), num_linked / len(words), context)
            )
            if context.furniture and not context.is_heading:
                context.furniture.prose += len(words) - num_linked
        self._pieces, self._linked_words = [], 0

    @property
    def _context(self) -> _Context:
        return self._stack[-1][1]

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its open descendants."""
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag, _ = self._stack.pop()
            self._open_tags[closed_tag] -= 1


def _is_block_boundary(tag: str) -> bool:
    return tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS
