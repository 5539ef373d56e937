"""Parse a web page into a container tree and a list of text blocks, in a single pass that tolerates malformed HTML."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from xxhash import xxh64_intdigest

from cartmill.llm.batches import BoundedCache

# HTML tags, grouped by their role in extraction. Any other tag is inline.
_CONTAINERS = frozenset("article center div form main section td".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCKS = frozenset(
    "address blockquote caption dd dt figcaption legend li p pre summary th".split()
)
_GROUPS = frozenset(
    "details dl fieldset figure header hgroup ol table tbody tfoot thead tr ul".split()
)
_BLOCKS = (
    _CONTAINERS
    | _HEADINGS
    | _TEXT_BLOCKS
    | _GROUPS
    | {"aside", "dialog", "footer", "hr", "menu", "nav"}
)
_NON_NESTING_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
_NON_CONTENT_TAGS = "iframe noscript script style textarea title".split()
# Open elements that a start tag implicitly closes, because their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"tr": ("td", "th", "tr"), "a": ("a",)}
# Such a start tag also closes any element left open within the item or cell, unless it is one of these.
_SCOPES = _BOILERPLATE_TAGS | frozenset(
    "article dd dl dt li main ol table td th tr ul".split()
)

# Words in a class, id or role that indicate boilerplate, and those that indicate the article.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment commentlist comments
    complementary consent contentinfo cookie cookies dialog footer gdpr masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply respond share sharing sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())

_TAG = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# A slash that ends an unquoted value belongs to that value.
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])[^\s"'=/]*+/$""")
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _NON_CONTENT_TAGS
}
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Classes that describe a page's state or topic rather than the element's role.
_STATE_CLASS = re.compile(r"(?:has|is|no|with|category|tag)-")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+|\d{3,}")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python rejects integer strings with thousands of digits. Eight significant digits already exceed the Unicode range.
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")

# The fraction of a container's score passed to its parent, and the multiplier for being article-like or having a title.
_SCORE_DECAY = 0.6
_SCORE_BOOST = 2.0


class StartTag(NamedTuple):
    """Labels and classification flags parsed from an element's start tag."""

    tag: str
    label: str
    general_label: str
    unseen: bool
    suspect: bool
    is_header: bool
    is_article: bool


def _parse_start_tag(source: tuple[str, str]) -> StartTag:
    tag, raw_attrs = source
    attributes = {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(raw_attrs))
    }
    classes = sorted(
        {
            name
            for name in attributes.get("class", "").split()
            if not _STATE_CLASS.match(name)
        }
    )
    # Names in body text often describe its topic, as in <h2 id="cookie-recipes">, so only whole names match there.
    names = [
        *classes,
        attributes.get("role", ""),
        "" if tag in _HEADINGS else attributes.get("id", ""),
    ]
    words = {
        word.lower()
        for word in (_NAME_WORD.findall(" ".join(names)) if tag in _BLOCKS else names)
    }
    label = "".join(f".{name}" for name in classes) or (
        f"#{attributes['id']}" if "id" in attributes else ""
    )
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return StartTag(
        tag,
        label,
        tag + _SERIAL_NUMBER.sub("*", label),
        unseen=tag in _BOILERPLATE_TAGS
        or is_hidden
        or bool(_HIDING_STYLE.search(attributes.get("style", ""))),
        suspect=tag == "form" or not words.isdisjoint(_BOILERPLATE_WORDS),
        is_header=tag == "header" or "header" in words,
        is_article=tag in ("article", "main") or not words.isdisjoint(_ARTICLE_WORDS),
    )


@dataclass(slots=True, eq=False)
class Element:
    opening: StartTag
    parent: Element | None
    first_block: int
    scope: str = ""
    end_block: int = 0
    prose: int = 0
    linked: int = 0
    n_links: int = 0
    holds_main: bool = False
    holds_title: bool = False
    in_article: bool = False
    in_header: bool = False
    in_heading: bool = False
    dropped: bool = False
    container: Element | None = None
    path: int = 0
    has_title: bool = False
    mass: float = 0.0

    @property
    def score(self) -> float:
        return self.mass * _SCORE_BOOST ** (self.opening.is_article + self.has_title)


class Block(NamedTuple):
    element: Element
    text: str
    linked: int


class Page:
    """A parsed page. ``containers`` are the candidate article elements. A container's ``path`` hashes the tags and
    classes on its DOM path, ignoring serial numbers so that it is stable across pages with the same template.
    """

    def __init__(self, markup: str, tag_cache: BoundedCache) -> None:
        self._root = Element(tag_cache["body", ""], None, 0)
        self._elements, self._blocks = [self._root], []
        self._current = self._root
        self._open_tags = Counter()
        self._pieces = []
        self._linked = 0
        self._unseen_depth = 0
        self._parse(markup, tag_cache)
        self._drop_furniture()
        self.containers = self._score()

    @staticmethod
    def openings() -> BoundedCache:
        """Create a cache of parsed start tags to share across pages."""
        return BoundedCache(_parse_start_tag, 10_000)

    def best(self) -> Element | None:
        """Return the highest-scoring container (the outermost on ties), or None if the page has no article text."""
        return max(
            (elem for elem in self.containers if elem.mass > 0),
            key=lambda elem: elem.score,
            default=None,
        )

    def paths(self) -> list[int]:
        """Return the distinct paths of containers with text, by descending score, so the ``best`` path comes first."""
        ranked = sorted(
            (elem for elem in self.containers if elem.mass > 0),
            key=lambda elem: -elem.score,
        )
        return list(dict.fromkeys(elem.path for elem in ranked))

    def text(self, preferred_path: int | None = None) -> str:
        """Return the text under ``preferred_path``, falling back to the best container if that path has no text."""
        matches = (
            elem
            for elem in self.containers
            if elem.path == preferred_path and elem.mass > 0
        )
        selected = (
            max(matches, key=lambda elem: elem.score, default=None) or self.best()
        )
        if selected is None:
            return ""
        # An article may span containers with the same label, but unlabelled layout elements match only by coincidence.
        is_named = selected.opening.label or selected.opening.tag in (
            "article",
            "section",
        )
        parts = [
            elem
            for elem in self.containers
            if (elem.path, elem.opening) == (selected.path, selected.opening)
        ]
        spans = (
            self._blocks[part.first_block : part.end_block]
            for part in (parts if is_named else [selected])
        )
        return "\n".join(
            block.text for span in spans for block in span if _should_keep_block(block)
        )

    def _parse(self, markup: str, tag_cache: BoundedCache) -> None:
        position = 0
        while match := _TAG.search(markup, position):
            if match.start() > position:
                self._add_text(markup[position : match.start()])
            position = match.end()
            closing, tag, raw_attrs = match.groups("")
            tag = tag.lower()
            if tag in _BLOCKS:
                self._end_block()
            if tag == "br":
                self._add_text(" ")
            elif closing:
                self._close(
                    self._current.opening.tag
                    if {tag, self._current.opening.tag} <= _HEADINGS
                    else tag
                )
            elif tag in _END_TAG_PATTERNS:
                position = (
                    position
                    if _SELF_CLOSING.search(raw_attrs)
                    else _END_TAG_PATTERNS[tag].search(markup, position).end()
                )
            elif (
                tag
                and tag not in _NON_NESTING_TAGS
                and not (tag == "svg" and raw_attrs.endswith("/"))
            ):
                self._open(tag_cache[tag, raw_attrs])
        self._add_text(markup[position:])
        self._end_block()
        while self._current is not self._root:
            self._pop()
        self._root.end_block = len(self._blocks)

    def _open(self, start_tag: StartTag) -> None:
        if start_tag.suspect and (self._open_tags["pre"] or self._open_tags["code"]):
            # In source code, a class such as "comment" is only for syntax highlighting.
            start_tag = start_tag._replace(suspect=False)
        if start_tag.tag in _BLOCKS and not self._unseen_depth:
            self._close("p")
        tags_to_close = _IMPLIED_END_TAGS.get(start_tag.tag, ())
        while (
            self._current.opening.tag in tags_to_close
            or self._current.scope in tags_to_close
        ):
            self._pop()
        scope = start_tag.tag if start_tag.tag in _SCOPES else self._current.scope
        self._current = Element(start_tag, self._current, len(self._blocks), scope)
        self._elements.append(self._current)
        self._open_tags[start_tag.tag] += 1
        self._unseen_depth += _hides_text(start_tag)

    def _close(self, tag: str) -> None:
        """Close ``tag``, ignoring unmatched end tags. An inline end tag does not close a block nested inside it."""
        closes_blocks = tag in _BLOCKS or tag in _BOILERPLATE_TAGS
        while self._open_tags[tag] and (
            closes_blocks or self._current.opening.tag not in _BLOCKS
        ):
            if self._pop() == tag:
                return

    def _pop(self) -> str:
        element = self._current
        tag = self._current.opening.tag
        parent = self._current = element.parent
        element.end_block = len(self._blocks)
        element.holds_main |= tag == "main"
        element.holds_title |= tag == "h1"
        parent.holds_main |= element.holds_main
        parent.holds_title |= element.holds_title
        parent.prose += element.prose
        parent.linked += element.linked
        parent.n_links += element.n_links + (tag == "a")
        self._open_tags[tag] -= 1
        self._unseen_depth -= _hides_text(element.opening)
        return tag

    def _add_text(self, raw: str) -> None:
        if not self._unseen_depth:
            text = (
                html.unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._pieces.append(text)
            self._linked += len(text.strip()) if self._open_tags["a"] else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            n_link_chars = min(self._linked, len(text))
            self._blocks.append(Block(self._current, text, n_link_chars))
            self._current.prose += len(text) - n_link_chars
            self._current.linked += n_link_chars
        self._pieces, self._linked = [], 0

    def _drop_furniture(self) -> None:
        """Drop elements with boilerplate names or high link density, unless they wrap the article."""
        for element in self._elements[1:]:
            start_tag = element.opening
            parent = element.parent
            has_most_text = element.prose > self._root.prose / 2
            wraps_article = element.holds_main or (
                has_most_text and (element.holds_title or start_tag.tag == "form")
            )
            is_menu = (
                element.n_links >= 3
                and element.prose < element.linked / 2
                and start_tag.tag in ("div", "ol", "ul")
            )
            is_header = start_tag.is_header and not wraps_article
            element.dropped = parent.dropped or (is_header and not parent.in_article)
            element.dropped |= (start_tag.suspect or is_menu) and not wraps_article
            element.in_article = parent.in_article or start_tag.is_article
            element.in_header = parent.in_header or is_header
            element.in_heading = parent.in_heading or start_tag.tag in _HEADINGS

    def _score(self) -> list[Element]:
        """Score containers by their own text length, down-weighting links, plus a fraction of their nested scores."""
        containers = [self._root]
        self._root.container = self._root
        for element in self._elements[1:]:
            enclosing = element.container = element.parent.container
            if element.dropped:
                continue
            if element.opening.tag in _CONTAINERS:
                element.container = element
                element.path = (
                    xxh64_intdigest(
                        element.opening.general_label.encode(), enclosing.path
                    )
                    >> 1
                )
                containers.append(element)
            elif element.opening.tag == "h1" and enclosing is not self._root:
                (
                    enclosing.parent.container if enclosing.in_header else enclosing
                ).has_title = True
        for block in filter(_should_keep_block, self._blocks):
            block.element.container.mass += len(block.text) - 0.9 * block.linked
        for container in reversed(containers[1:]):
            container.parent.container.mass += _SCORE_DECAY * container.mass
        return containers


def _hides_text(start_tag: StartTag) -> bool:
    return start_tag.unseen or (start_tag.suspect and start_tag.tag not in _BLOCKS)


def _should_keep_block(block: Block) -> bool:
    """Return whether a block is content. Within an article's own header, only headings are kept."""
    return not block.element.dropped and (
        block.element.in_heading or not block.element.in_header
    )
