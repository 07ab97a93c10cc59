"""Match a page against its host's template and extract the article from the remaining slots."""

from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from viewlytics.llm.html_pages import PROSE_TAGS, Block, Element, Page

# Minimum number of pages that must share a text for it to count as template text.
MIN_PAGES_FOR_TEXT = 4
# Weight of text in repeated records, such as comments and teasers, when scoring a slot.
REPEATED_RECORD_WEIGHT = 0.2
# Slot score multiplier, applied once for article markup and again for containing the headline.
ARTICLE_BONUS = 4
# A role is classified as a menu if its fraction of non-link text is below this threshold.
MIN_NON_LINK_RATIO = 0.2
# A role is boilerplate (e.g. rotating ads) if its novelty is below this fraction of its slot's.
MIN_RELATIVE_NOVELTY = 0.25
# Layout-only tags with no semantic meaning.
_CONTAINER_TAGS = frozenset("div center table tr td".split())


class Template:
    """A host's equivalence classes, each with its tokens in document order.

    Classes nest like their elements. An element that occurs at most once per page is a fixed
    frame whose content forms one slot; other elements are repeated parts of the enclosing slot.
    """

    def __init__(self, classes: Sequence[Sequence[Mapping[str, Any]]] | None):
        classes = classes or []
        self.elements = {
            t["token"]: t for tokens in classes for t in tokens if t["is_element"]
        }
        self.classes_with_text = [
            [token["token"] for token in tokens]
            for tokens in classes
            if tokens[0]["pages"] >= MIN_PAGES_FOR_TEXT
            and not all(t["is_element"] for t in tokens)
        ]

    def fixed_tokens(self, page: Page) -> set[int]:
        """Return the page's tokens that belong to a class and appear in that class's order."""
        if not self.classes_with_text:
            return set()
        positions = {block.token: block.position for block in reversed(page.blocks)}
        positions |= {
            element.role: element.position for element in reversed(page.elements)
        }
        fixed = set()
        for tokens in self.classes_with_text:
            present = [token for token in tokens if token in positions]
            fixed.update(
                present[i]
                for i in _longest_increasing_subsequence(
                    [positions[token] for token in present]
                )
            )
        return fixed

    def copied_tokens(self, blocks: list[Block]) -> set[int]:
        """Return the tokens of classes that represent duplicated articles, not template text.

        Such a class contains the title, or most of the text, in roles that other pages also use.
        """
        duplicates = set()
        for tokens in map(set, self.classes_with_text):
            page_count = next(
                self.elements[t]["pages"] for t in tokens if t in self.elements
            )
            common_roles = {
                role for role, e in self.elements.items() if e["pages"] > page_count
            }
            content = [block for block in blocks if block.element.role in common_roles]
            matched = [block for block in content if block.token in tokens]
            is_majority = 2 * sum(len(b.text) for b in matched) > sum(
                len(b.text) for b in content
            )
            if is_majority or any(block.element.tag == "h1" for block in matched):
                duplicates |= tokens
        return duplicates

    def novelty(self, roles: set[int]) -> float | None:
        """Return the fraction of non-repeated text in ``roles``, or None without enough data."""
        stats = [self.elements[role] for role in roles & self.elements.keys()]
        stats = [element for element in stats if element["pages"] >= MIN_PAGES_FOR_TEXT]
        all_chars = sum(element["all_chars"] for element in stats)
        return (
            sum(element["fresh_chars"] for element in stats) / all_chars
            if all_chars
            else None
        )

    def usual_chars(self, role: int) -> float | None:
        """Return a role's mean non-repeated characters per page, or None if not in the template."""
        element = self.elements.get(role)
        return element and element["fresh_chars"] / element["pages"]


class Layout:
    """The nesting of a page's elements into frames and the repeated records within them.

    Attributes:
        frames: each element's nearest enclosing element that occurs at most once per page.
        weights: the weight of each element's text when scoring a slot.
        articles: each element's enclosing non-repeated ``article`` element, if any.
        in_boxed_records: the elements inside a repeated ``div``.
    """

    def __init__(self, page: Page, template: Template):
        role_counts = Counter(element.role for element in page.elements)
        root = page.elements[0]
        self.frames = {root: root}
        self.weights = {root: 1.0}
        self.articles = {root: None}
        self.in_boxed_records, repeated = set(), set()
        for element in page.elements[1:]:
            stats = template.elements.get(element.role)
            parent = element.parent
            is_unique = (stats["most"] if stats else role_counts[element.role]) == 1
            weight = self.weights[parent] * (
                REPEATED_RECORD_WEIGHT if parent in repeated else 1
            )
            is_frame = element.tag not in PROSE_TAGS and is_unique and weight == 1
            self.frames[element] = element if is_frame else self.frames[parent]
            self.weights[element] = weight
            if element.tag not in PROSE_TAGS and not is_frame:
                repeated.add(element)
            if parent in self.in_boxed_records or (
                parent in repeated and parent.tag == "div"
            ):
                self.in_boxed_records |= {parent, element}
            is_article = element.tag == "article" and role_counts[element.role] == 1
            self.articles[element] = element if is_article else self.articles[parent]


def extract_article_text(page: Page, template: Template) -> str:
    """Extract the article text, one block per line, excluding template text and boilerplate."""
    boilerplate, fixed = _find_boilerplate(page), template.fixed_tokens(page)
    blocks = [block for block in page.blocks if block.element not in boilerplate]
    if not blocks:
        return ""
    layout = Layout(page, template)
    frame = _select_content_frame(blocks, layout, template)
    in_frame = _with_descendants(page, {layout.articles[frame] or frame})
    duplicates = template.copied_tokens(
        [block for block in blocks if block.element in in_frame]
    )
    fixed -= duplicates
    content = [block for block in blocks if block.token not in fixed]
    slot = layout.articles[frame] or _narrow_content_slot(frame, page, content, layout)
    in_slot = _with_descendants(page, {slot})
    body = _remove_menus([block for block in blocks if block.element in in_slot])
    body = _remove_trailing_records(
        _remove_template_text(body, fixed, duplicates, template), layout
    )

    if body and not any(block.element.tag == "h1" for block in body):
        preceding_h1s = [
            b
            for b in page.blocks
            if b.element.tag == "h1" and b.position < body[0].position
        ]
        titles = [
            b
            for b in preceding_h1s
            if b.element in in_slot or b.element not in boilerplate
        ]
        body = [block for block in titles[-1:] if block.token not in fixed] + body
    return "\n".join(block.text for block in body)


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements whose markup indicates boilerplate, including their descendants."""
    confirmed = _with_descendants(page, {e for e in page.elements if e.is_furniture})
    candidates = {element for element in page.elements if element.looks_like_furniture}
    if candidates:
        # A candidate that contains the main content is just a wrapper with a misleading name.
        h1_ancestors = _with_ancestors(
            e for e in page.elements if e.tag == "h1" and e not in confirmed
        )
        candidates -= _with_ancestors(
            element for element in page.elements if element.tag == "main"
        )
        chars = Counter()
        for block in page.blocks:
            chars[block.element] += block.unlinked_chars * (
                block.element not in confirmed
            )
        for element in reversed(page.elements[1:]):
            if element.tag != "h1" and (
                element in h1_ancestors or element not in candidates
            ):
                chars[element.parent] += chars[element]
        half_page_chars = chars[page.elements[0]] / 2
        candidates -= {
            e for e in h1_ancestors if e.tag != "header" and chars[e] > half_page_chars
        }
    articles = {element for element in page.elements if element.tag == "article"}
    if len(articles) > 1:
        # Per the HTML standard, a nested article represents a comment on the outer article.
        in_article = _with_descendants(page, articles)
        candidates |= {article for article in articles if article.parent in in_article}
    return _with_descendants(page, confirmed | candidates)


def _remove_menus(blocks: list[Block]) -> list[Block]:
    unlinked_chars, chars = Counter(), Counter()
    for block in blocks:
        unlinked_chars[block.element.role] += block.unlinked_chars
        chars[block.element.role] += len(block.text)
    menus = {
        role
        for role in chars
        if unlinked_chars[role] < MIN_NON_LINK_RATIO * chars[role]
    }
    return [
        b
        for b in blocks
        if b.element.role not in menus or b.element.tag in ("h1", "h2", "h3")
    ]


def _select_content_frame(
    blocks: list[Block], layout: Layout, template: Template
) -> Element:
    """Select the frame that varies most across pages. Without a template, score this page only."""
    page_chars, element_by_role = Counter(), {}
    for block in blocks:
        page_chars[block.element.role] += block.unlinked_chars
        element_by_role[block.element.role] = block.element
    scores = defaultdict(float)
    for role, element in element_by_role.items():
        avg_chars = template.usual_chars(role)
        chars = page_chars[role] if avg_chars is None else avg_chars
        scores[layout.frames[element]] += layout.weights[element] * chars
    h1_frames = {
        layout.frames[block.element] for block in blocks if block.element.tag == "h1"
    }

    def score_frame(frame: Element) -> float:
        return scores[frame] * ARTICLE_BONUS ** (
            bool(layout.articles[frame]) + (frame in h1_frames)
        )

    return max(scores, key=score_frame)


def _narrow_content_slot(
    slot: Element, page: Page, blocks: list[Block], layout: Layout
) -> Element:
    """Descend into the highest-scoring child while the slot holds only layout containers.

    Such children share a role, even though one may be the article and the next a sidebar.
    """
    scores = Counter()
    block_counts = Counter()
    children = defaultdict(list)
    for block in blocks:
        scores[block.element] += block.unlinked_chars * layout.weights[block.element]
        block_counts[block.element] += 1
    has_text = {element for element, score in scores.items() if score}
    for element in reversed(page.elements[1:]):
        if scores[element]:
            scores[element.parent] += scores[element]
            block_counts[element.parent] += block_counts[element]
            children[element.parent].append(element)
    h1_ancestors = _with_ancestors(
        block.element for block in blocks if block.element.tag == "h1"
    )
    while (
        children[slot]
        and slot not in has_text
        and all(c.tag in _CONTAINER_TAGS for c in children[slot])
    ):
        best = max(
            reversed(children[slot]),
            key=lambda c: scores[c] * ARTICLE_BONUS ** (c in h1_ancestors),
        )
        if block_counts[best] < 2 or (best.labels and len(children[slot]) > 1):
            break
        slot = best
    return slot


def _remove_trailing_records(blocks: list[Block], layout: Layout) -> list[Block]:
    """Remove repeated records after the body text, which are comments or teasers."""
    body_idx = [
        i
        for i, block in enumerate(blocks)
        if block.element not in layout.in_boxed_records
    ]
    has_paragraphs = sum(blocks[i].element.tag == "p" for i in body_idx) > 1
    return blocks[: body_idx[-1] + 1] if has_paragraphs else blocks


def _remove_template_text(
    blocks: list[Block], fixed: set[int], duplicates: set[int], template: Template
) -> list[Block]:
    """Remove template text and low-novelty roles that rotate through a few texts."""
    roles = {block.element.role for block in blocks}
    threshold = MIN_RELATIVE_NOVELTY * (template.novelty(roles) or 0)
    low_novelty = {
        r for r in roles - duplicates if (template.novelty({r}) or 1) < threshold
    }
    blocks = [
        b
        for b in blocks
        if b.element.role not in low_novelty or b.element.tag[0] == "h"
    ]

    # Duplicate pages also share text, so keep it if it dominates the slot or includes the title.
    shared = [block for block in blocks if block.token in fixed]
    content = [block for block in blocks if block.token not in fixed]
    avg_chars = sum(template.usual_chars(role) or 0 for role in roles)
    mostly_shared = sum(len(b.text) for b in shared) > max(
        avg_chars, sum(len(b.text) for b in content)
    )
    return (
        blocks
        if mostly_shared or not content or any(b.element.tag == "h1" for b in shared)
        else content
    )


def _with_descendants(page: Page, elements: set[Element]) -> set[Element]:
    result = set(elements)
    for element in page.elements:
        if element.parent in result:
            result.add(element)
    return result


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    result = set()
    for element in elements:
        while element is not None and element not in result:
            result.add(element)
            element = element.parent
    return result


def _longest_increasing_subsequence(values: list[int]) -> list[int]:
    """Return the indices of a longest increasing subsequence, in reverse order."""
    tails, predecessors = [], []
    for position, value in enumerate(values):
        length = bisect(tails, value, key=values.__getitem__)
        predecessors.append(tails[length - 1] if length else None)
        tails[length : length + 1] = [position]
    indices = tails[-1:]
    while indices and predecessors[indices[-1]] is not None:
        indices.append(predecessors[indices[-1]])
    return indices
