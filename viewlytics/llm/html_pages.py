"""Parse HTML into block elements and text blocks, the tokens used for template detection."""

import html
import re
from dataclasses import dataclass, field

import xxhash

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|template|iframe|svg|video|audio|canvas)
        (?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    |[!?][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
# Python rejects integer strings with thousands of digits, which are not valid code points anyway.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{1000,};?")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)\s*+(?:=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_LABEL_ATTRIBUTES = ("class", "id", "role", "itemprop")
_LABEL_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I
)
_HIDDEN_KEYWORD_PATTERN = re.compile("hidden|none", re.IGNORECASE)

# Prose elements, container elements, and elements treated only as line breaks.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure figcaption address summary".split()
)
_GROUPING_TAGS = frozenset(
    "div section article main center details table caption tr td th".split()
)
_BREAK_TAGS = frozenset("br hr html head body".split())
# Void elements have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
# Tags that are never article content, and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav menu aside footer dialog fieldset button select".split()
)
_LIKELY_BOILERPLATE_TAGS = frozenset("header form".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner footer
    contentinfo sidebar complementary widget related share social cookie cookies consent notice
    newsletter subscribe popup modal ad ads advert advertisement sponsor sponsored promo comment
    comments reply replies""".split()
)
_BLOCK_TAGS = PROSE_TAGS | _GROUPING_TAGS | _BOILERPLATE_TAGS | _LIKELY_BOILERPLATE_TAGS
# Open elements that each start tag implicitly closes, in addition to any open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"})


@dataclass(slots=True, eq=False)
class Element:
    """A block element. Its ``role`` is a hash of its tag and labels and those of its ancestors."""

    tag: str
    role: int
    parent: "Element | None"
    position: int
    labels: frozenset[str] = frozenset()
    hidden: bool = False

    @property
    def is_furniture(self) -> bool:
        return self.hidden or self.tag in _BOILERPLATE_TAGS

    @property
    def looks_like_furniture(self) -> bool:
        """Whether this is likely boilerplate. May also match page wrappers like ``has-sidebar``."""
        return self.tag in _LIKELY_BOILERPLATE_TAGS or not self.labels.isdisjoint(
            _BOILERPLATE_KEYWORDS
        )


@dataclass(slots=True)
class Block:
    """Text between two block tags. Its ``token`` is a hash of the text and its element's role."""

    text: str
    token: int
    element: Element
    position: int
    unlinked_chars: int


@dataclass
class Page:
    """A page's elements and text blocks in document order. The first element is the root."""

    elements: list[Element] = field(
        default_factory=lambda: [Element("body", 0, None, 0)]
    )
    blocks: list[Block] = field(default_factory=list)


def parse_page(source: str) -> Page:
    """Parse HTML in linear time, tolerating malformed markup."""
    page = Page()
    stack = [page.elements[0]]
    open_counts = dict.fromkeys(_BLOCK_TAGS, 0)
    text_parts, linked_chars, in_link = [], 0, False
    # Tag of the currently open hidden inline element, repeated once per nesting level.
    hidden_tags = []

    def close_element() -> str:
        open_counts[stack[-1].tag] -= 1
        return stack.pop().tag

    fragments = iter([*_MARKUP_PATTERN.split(source), None, "/", "html", ""])
    for position, (text, _, closing_slash, tag, attributes) in enumerate(
        zip(*[fragments] * 5), 1
    ):
        if text and not hidden_tags:
            text_parts.append(
                html.unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("�", text))
                if "&" in text
                else text
            )
            linked_chars += len(text) * in_link
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not closing_slash and "href" in attributes.lower()
        if tag not in _BLOCK_TAGS and tag not in _BREAK_TAGS:
            matches_hidden_tag = hidden_tags[-1:] == [tag]
            if closing_slash and matches_hidden_tag:
                hidden_tags.pop()
            elif not closing_slash and (
                matches_hidden_tag
                or (not hidden_tags and _is_hidden_start_tag(tag, attributes))
            ):
                hidden_tags.append(tag)
            continue
        if hidden_tags and tag == "br":
            continue

        if text_parts and (block_text := " ".join("".join(text_parts).split())):
            token = _hash(block_text, stack[-1].role)
            unlinked_chars = max(0, len(block_text) - linked_chars)
            page.blocks.append(
                Block(block_text, token, stack[-1], 2 * position - 1, unlinked_chars)
            )
        text_parts, linked_chars, hidden_tags = [], 0, []
        if tag in _BREAK_TAGS:
            continue
        if closing_slash:
            in_link = False
            while open_counts[tag] and close_element() != tag:
                pass
            continue
        while stack[-1].tag == "p" or stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            close_element()
        stack.append(_build_element(tag, attributes, stack[-1], 2 * position))
        page.elements.append(stack[-1])
        open_counts[tag] += 1
    return page


def _build_element(
    tag: str, attributes: str, parent: Element, position: int
) -> Element:
    if not attributes:
        return Element(tag, _hash(tag, parent.role), parent, position)
    attribute_values = _parse_attributes(attributes)
    labels = " ".join(
        attribute_values[name] for name in _LABEL_ATTRIBUTES if name in attribute_values
    )
    label_words = frozenset(
        word.lower() for word in _LABEL_WORD_PATTERN.findall(labels)
    )
    # Strip numeric ids from labels, as in "post-1234": they identify content rather than layout.
    role = _hash(f"{tag} {re.sub(r'[-_][0-9]+|[0-9]{3,}', '', labels)}", parent.role)
    return Element(
        tag, role, parent, position, label_words, _is_hidden(attribute_values)
    )


def _parse_attributes(attributes: str) -> dict[str, str]:
    """Map lowercase attribute names to unquoted values, keeping the first of any duplicates."""
    pairs = reversed(_ATTRIBUTE_PATTERN.findall(attributes))
    return {name.lower(): value.strip("\"'") for name, value in pairs}


def _is_hidden(attribute_values: dict[str, str]) -> bool:
    has_hidden_attribute = (
        "hidden" in attribute_values
        or attribute_values.get("aria-hidden", "").lower() == "true"
    )
    return has_hidden_attribute or bool(
        _HIDDEN_STYLE_PATTERN.search(attribute_values.get("style", ""))
    )


def _is_hidden_start_tag(tag: str | None, attributes: str | None) -> bool:
    """Return whether an inline start tag opens a hidden element."""
    if not attributes or tag in _VOID_TAGS or attributes.endswith("/"):
        return False
    return bool(_HIDDEN_KEYWORD_PATTERN.search(attributes)) and _is_hidden(
        _parse_attributes(attributes)
    )


def _hash(text: str, seed: int) -> int:
    return xxhash.xxh64_intdigest(text.encode(), seed) >> 1
