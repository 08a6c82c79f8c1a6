"""Flatten an HTML page into its blocks of visible text, each described by shallow features.

See Kohlschütter, Fankhauser and Nejdl, "Boilerplate Detection using Shallow Text Features" (2010). In addition to the
paper's word counts and link densities, each block has features derived from its enclosing markup.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that begin and end a block of text; all others are inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements implicitly closed by the next sibling with the same tag.
_SIBLING_TAGS = frozenset("dd dt li td th tr".split())
# Elements whose content is not part of the page's body text.
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags, roles, and class or id tokens that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer form header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply search share sharing sidebar "
    "social sponsor sponsored subscribe widget".split()
)
# Class or id tokens that suggest article content.
_ARTICLE_NAMES = frozenset("article content entry main post story".split())

# Minimum share of the page's non-link, non-boilerplate words for an element to qualify as the article.
_MIN_ARTICLE_SHARE = 0.25

_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Features(NamedTuple):
    """Block features. The last three flag a block in boilerplate, in the article, or outside a detected article."""

    words: int
    link_density: float
    words_before: int
    link_density_before: float
    words_after: int
    link_density_after: float
    is_heading: bool
    in_furniture: bool
    in_article: bool
    beside_article: bool


def extract_text_blocks(html: str) -> list[tuple[str, Features]]:
    """Return the page's blocks in order, with entities decoded and whitespace collapsed. Tolerates malformed HTML."""
    parser = _PageParser()
    parser.feed(_OVERLONG_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff")))
    parser.close()
    has_article = any(
        block.parent.in_article and not block.parent.in_furniture
        for block in parser.blocks
    )
    stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in parser.blocks),
        (0, 0.0),
    ]
    featurized = []
    for block, before, current, after in zip(
        parser.blocks, stats, stats[1:], stats[2:]
    ):
        parent = block.parent
        markup_flags = (
            parent.in_furniture,
            parent.in_article,
            has_article and not parent.in_article,
        )
        featurized.append(
            (
                block.text,
                Features(
                    *current,
                    *before,
                    *after,
                    parent.tag in _HEADING_TAGS,
                    *markup_flags,
                ),
            )
        )
    return featurized


@dataclass(slots=True)
class _Element:
    """An HTML element. ``parent`` is its nearest block ancestor. Counts and flags are final only after parsing."""

    tag: str
    parent: "_Element | None" = None
    unseen: bool = False
    role: str = ""
    names: frozenset[str] = frozenset()
    in_furniture: bool = False
    in_article: bool = False
    holds_title: bool = False
    words: int = 0
    prose_words: float = 0


class _Block(NamedTuple):
    text: str
    words: int
    link_density: float
    parent: _Element


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[_Block] = []
        self._open = [_Element("html")]
        self._open_tags: Counter[str] = Counter()
        self._block_elements: list[_Element] = []
        self._parts: list[str] = []
        self._linked_words = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            parent_tag = self._enclosing_block().tag
            if (
                parent_tag == "p"
                and tag != "br"
                or parent_tag == tag
                and tag in _SIBLING_TAGS
            ):
                self.handle_endtag(parent_tag)
        if tag in _VOID_TAGS:
            return
        attr_map = {name: value or "" for name, value in attrs}
        hidden = (
            tag in _IGNORED_TAGS
            or "hidden" in attr_map
            or bool(_HIDDEN_STYLE.search(attr_map.get("style", "")))
        )
        element = _Element(
            tag, self._enclosing_block(), unseen=hidden or self._open[-1].unseen
        )
        if tag in _BLOCK_TAGS:
            element.holds_title, element.role = (
                tag in ("h1", "main"),
                attr_map.get("role") or tag,
            )
            attr_text = " ".join(
                attr_map.get(attribute, "") for attribute in ("class", "id", "role")
            )
            element.names = frozenset(
                (tag, *map(str.lower, _NAME_PART.findall(attr_text)))
            )
            self._block_elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(target_depth, 0):
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._linked_words += len(data.split()) if self._open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as the start of a comment, as browsers do."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()
        self._mark_furniture()
        for element in self._find_article():
            element.in_article = True
        for element in self._block_elements:
            element.in_article |= element.parent.in_article
            if (
                element.in_article
                and element.tag == "h1"
                and "header" in element.parent.names
            ):
                element.in_furniture = element.parent.parent.in_furniture

    def _mark_furniture(self) -> None:
        """Flag boilerplate elements by name, exempting wrappers that contain the title and most of the words."""
        for element in reversed(self._block_elements):
            element.parent.words += element.words
            element.parent.holds_title |= element.holds_title
        for element in self._block_elements:
            wraps_content = (
                element.holds_title
                and element.tag != "header"
                and 2 * element.words > self._open[0].words
            )
            is_wrapper = wraps_content or element.tag in ("html", "body", "main")
            has_boilerplate_name = not element.names.isdisjoint(_BOILERPLATE_NAMES)
            element.in_furniture = (
                element.parent.in_furniture or has_boilerplate_name and not is_wrapper
            )

    def _find_article(self) -> list[_Element]:
        """Find the article by semantic markup if plausible, else by the title's container, else by class or id."""
        for block in self.blocks:
            block.parent.prose_words += (
                0
                if block.parent.in_furniture
                else block.words * (1 - block.link_density)
            )
        for element in reversed(self._block_elements):
            element.parent.prose_words += element.prose_words
        root = self._open[0]
        elements = [element for element in self._block_elements if element.prose_words]
        min_words = _MIN_ARTICLE_SHARE * root.prose_words
        for role in ("article", "main"):
            matches = [element for element in elements if element.role == role]
            if (
                any(el.holds_title for el in matches)
                or sum(el.prose_words for el in matches) >= min_words
            ):
                return matches
        candidates = [
            el
            for el in elements
            if el.prose_words >= min_words and el.words < root.words and el.tag != "h1"
        ]
        return [el for el in candidates if el.holds_title][-1:] or [
            el for el in candidates if el.names & _ARTICLE_NAMES
        ]

    def _enclosing_block(self) -> _Element:
        innermost = self._open[-1]
        return innermost if innermost.tag in _BLOCK_TAGS else innermost.parent

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            parent = self._enclosing_block()
            parent.words += len(words)
            self.blocks.append(
                _Block(
                    " ".join(words),
                    len(words),
                    min(self._linked_words / len(words), 1),
                    parent,
                )
            )
        self._parts, self._linked_words = [], 0
