"""A lenient, single-pass HTML parser that extracts a page's block structure in linear time."""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Block-level tags. Custom elements also start a text block; all other tags are inline.
CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div fieldset footer form header main menu nav section".split()
)
PROSE_TAGS = frozenset(
    """blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre summary
    table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# The contents of raw text tags are not parsed as markup; those of non-content tags are not rendered as text.
RAW_TEXT_TAGS = frozenset("iframe noembed noframes script style textarea title".split())
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist noscript object select svg template video".split()
)
_DOCUMENT_STRUCTURE_TAGS = frozenset(("html", "head", "body"))

# Indicators of boilerplate around the main content: tags, ARIA roles, and keywords in classes and ids.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog disqus footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies search share sharing sidebar social sponsor
    sponsored subscribe toolbar""".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" describe the page rather than identify a section.
_MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())

_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Maps a start tag to the open blocks it implicitly closes. Every block tag closes an open paragraph.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_HEADING_TAGS, ("p", *_HEADING_TAGS)),
    **dict.fromkeys(("dd", "dt"), ("p", "dd", "dt")),
    **dict.fromkeys(("td", "th"), ("p", "td", "th")),
    **dict.fromkeys(
        ("tbody", "tfoot"), ("p", "td", "th", "tr", "tbody", "thead", "caption")
    ),
    "tr": ("p", "td", "th", "tr", "caption"),
    "li": ("p", "li"),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')? )*+) (?:>|\Z)
           | !-- (?:-?>|.*?(?:--!?>|\Z))
           | [!?/] [^>]*+ (?:>|\Z) )""",
    re.VERBOSE | re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class TagFeatures(NamedTuple):
    """Start tag features: a ``label`` that is stable across a site's pages, and boilerplate, content and hidden flags."""

    label: str
    is_surrounding: bool
    is_content: bool
    is_silent: bool


@dataclass(slots=True)
class Element:
    """A block element. ``n_chars`` and ``n_link_chars`` count only the text directly inside it."""

    tag: str
    traits: TagFeatures
    parent: int
    children: list[int] = field(default_factory=list)
    n_chars: int = 0
    n_link_chars: int = 0


class Page(NamedTuple):
    """A parsed page: ``elements`` in document order, root first, and ``blocks`` as (element index, text) pairs."""

    elements: list[Element]
    blocks: list[tuple[int, str]]

    def pack(self) -> bytes:
        """Serialise the page as compressed JSON, which is much smaller than its HTML."""
        elements = [
            (e.tag, e.traits, e.parent, e.children, e.n_chars, e.n_link_chars)
            for e in self.elements
        ]
        return zlib.compress(
            json.dumps([elements, self.blocks], ensure_ascii=False).encode(), 1
        )

    @classmethod
    def unpack(cls, packed: bytes) -> Page:
        elements, blocks = json.loads(zlib.decompress(packed))
        return cls(
            [
                Element(tag, TagFeatures(*features), *rest)
                for tag, features, *rest in elements
            ],
            list(map(tuple, blocks)),
        )


class _OpenElement(NamedTuple):
    tag: str
    element: int
    is_linked: bool
    is_silent: bool


class PageParser:
    """A reusable HTML parser that caches start tag features across pages."""

    _MAX_REMEMBERED = 10_000

    def __init__(self):
        self._known: dict[tuple[str, str], TagFeatures] = {}

    def read(self, html: str) -> Page:
        """Parse a page, inferring missing end tags and ignoring unmatched ones. Whitespace and ``<br>`` become one space."""
        self._page = Page([Element("body", self._traits("body", ""), -1)], [])
        self._open, self._n_open = [_OpenElement("body", 0, False, False)], Counter()
        self._pieces, self._n_link_chars = [], 0
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            is_end_tag, tag, attributes = markup.groups()
            if tag is None or (tag := tag.lower()) in _DOCUMENT_STRUCTURE_TAGS:
                continue
            if is_end_tag:
                self._end(tag)
            elif tag not in RAW_TEXT_TAGS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
        self._add_text(html[position:])
        self._end_block()
        return self._page

    def _add_text(self, text: str) -> None:
        if not (parent := self._open[-1]).is_silent:
            self._pieces.append(_unescape_html(text) if "&" in text else text)
            if parent.is_linked:
                self._n_link_chars += len(self._pieces[-1])

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                element_index = self._open[-1].element
                self._page.blocks.append((element_index, text))
                self._page.elements[element_index].n_chars += len(text)
                self._page.elements[element_index].n_link_chars += min(
                    self._n_link_chars, len(text)
                )
            self._pieces, self._n_link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS:
            if tag == "br":
                self._add_text(" ")
            elif tag == "hr":
                self._end_block()
            return
        features = self._traits(tag, attributes)
        elements = self._page.elements
        parent = self._open[-1]
        if _is_block_tag(tag) and not (
            parent.is_silent and parent.tag in NON_CONTENT_TAGS
        ):
            self._end_block()
            while (
                unclosed_tag := elements[self._open[-1].element].tag
            ) in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._end(unclosed_tag)
            parent = self._open[-1]
            elements[parent.element].children.append(len(elements))
            open_element = _OpenElement(
                tag,
                len(elements),
                parent.is_linked,
                parent.is_silent or features.is_silent,
            )
            elements.append(Element(tag, features, parent.element))
        elif attributes == "/" or attributes.endswith((" /", '"/', "'/")):
            return
        else:
            skip_text = (
                parent.is_silent or features.is_silent or features.is_surrounding
            )
            open_element = _OpenElement(
                tag, parent.element, parent.is_linked or tag == "a", skip_text
            )
        self._open.append(open_element)
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if not self._n_open[tag]:
            if tag == "p":
                self._end_block()
            return
        while True:
            if self._open[-1].element != self._open[-2].element:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _traits(self, tag: str, attributes: str) -> TagFeatures:
        if (features := self._known.get((tag, attributes))) is None:
            if len(self._known) >= self._MAX_REMEMBERED:
                self._known.clear()
            features = self._known[tag, attributes] = _extract_tag_features(
                tag, attributes
            )
        return features


def _is_block_tag(tag: str) -> bool:
    return tag in PROSE_TAGS or tag in CONTAINER_TAGS or "-" in tag


def _extract_tag_features(tag: str, attributes: str) -> TagFeatures:
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    # Ignore digits, since names such as "post-17" differ from page to page.
    tokenized_names = [
        [token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)] for name in names
    ]
    keywords = {
        token
        for tokens in tokenized_names
        if _MODIFIER_KEYWORDS.isdisjoint(tokens)
        for token in tokens
    }
    return TagFeatures(
        label=".".join(
            [tag, *sorted({"-".join(tokens) for tokens in tokenized_names if tokens})]
        ),
        is_surrounding=tag in BOILERPLATE_TAGS
        or (tag not in _HEADING_TAGS and not keywords.isdisjoint(BOILERPLATE_KEYWORDS)),
        is_content=tag in ("article", "main") or attrs.get("role") == "main",
        is_silent=tag in NON_CONTENT_TAGS
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))),
    )


def _unescape_html(text: str) -> str:
    """Decode character references, first truncating overlong numeric ones that Python would refuse to parse."""
    return unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text) if "&#" in text else text)
