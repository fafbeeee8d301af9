"""Extract the article from a page's slots, the variable content not covered by its template.

Ads, teasers and comments also fill slots. The article body is the container whose slots have the
most page-unique text across the host. Markup that identifies boilerplate is trusted. Without a
template, page-level statistics are used in place of host-level ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate, islice, pairwise

from saldoflow.llm.html_classes import Template
from saldoflow.llm.html_page import HEADING_TAGS, PROSE_TAGS, Block, Element, Page

# Minimum number of distinct articles that must share a text for it to count as template text.
# Paragraphs and first words match by chance more often than headings or a layout box's full text.
_STORIES_FOR_BOX = 2
_STORIES_FOR_HEADING = 3
_STORIES_FOR_PROSE = 8
# Weight multipliers for each scoring signal.
_OPENS_STORY = 4
_HOLDS_HEADLINE = 2
_IN_ARTICLE = 3
_IN_RECORD = 0.2
_IN_LABELLED_BOX = 0.2
_SEEN_ELSEWHERE = 0.1
# Weight of a slot's mean length across the host, relative to its length on this page.
_HOST_TEMPLATE_CONFIDENCE = 0.75
# Below these fractions of non-link and unique text, an element is a menu or a rotating ad.
_MIN_OWN_SHARE, _MIN_FRESH_SHARE = 0.4, 0.3
_MIN_OPENING_CHARS = 60


def article_text(page: Page, template: Template) -> str:
    """Return the article text with one block per line, or an empty string if there is no article."""
    return "\n".join(block.text for block in extract_article_blocks(page, template))


def extract_article_blocks(page: Page, template: Template) -> list[Block]:
    """Return the article's blocks in document order."""
    return _SlotIndex(page, template).article()


class _SlotIndex:
    """Precomputes per-element features so that extraction is linear even on deeply nested pages."""

    def __init__(self, page: Page, template: Template) -> None:
        self._page, self._members = page, template.members
        self._copies = Counter(element.role for element in page.elements)
        self._tag_classes = {
            tag.class_id for tag in map(self._members.get, self._copies) if tag
        }
        self._story = self._nearest(lambda element: element.tag in ("article", "main"))
        self._fixed = set(filter(self._is_template_text, page.blocks))

        self._main = self._nearest(lambda element: element.tag == "main")
        self._box = self._nearest(
            lambda element: element.tag not in PROSE_TAGS or bool(element.names)
        )
        self._record = self._nearest(self._is_record)
        self._container = self._nearest(self._is_container)

        self._chars = self._summed(lambda block: len(block.text))
        self._own_chars = self._summed(lambda block: block.own_chars)
        self._headlines = self._summed(self._is_headline)
        self._main_blocks = self._summed(
            lambda block: self._main[block.element] is not None
        )
        self._furniture = self._nearest(self._is_furniture)

    def article(self) -> list[Block]:
        content_blocks = [
            block for block in self._page.blocks if block not in self._fixed
        ]
        lead = self._lead_slot(
            [block for block in content_blocks if not self._furniture[block.element]]
        )
        if lead is None:
            return []
        body = self._container[lead]
        lead_path_roles = {element.role for element in _iter_self_and_ancestors(lead)}
        nearest_aside = self._nearest(
            lambda e: e.role not in lead_path_roles and self._is_aside(e, lead)
        )

        start, end = self._extent(body)
        title_indices = self._title(self._story[body] or body)
        blocks = self._page.blocks[min([start, *title_indices]) : end]
        article_blocks = {block for block in blocks if not nearest_aside[block.element]}
        article_blocks.update(self._page.blocks[index] for index in title_indices)
        return [block for block in content_blocks if block in article_blocks]

    def _lead_slot(self, blocks: list[Block]) -> Element | None:
        """Return the top-weighted slot of the top-scoring container, or None if there is no text."""
        weights = self._weigh(blocks)
        scores: Counter[Element] = Counter()
        for slot, weight in weights.items():
            scores[self._container[slot]] += weight

        # An article starts after a headline or at the page's first substantial paragraph.
        candidates = [
            block
            for block in blocks
            if self._is_headline(block) or self._may_open(block)
        ]
        after_headline = [
            current
            for previous, current in pairwise(candidates)
            if self._is_headline(previous)
        ]
        opening_containers = {
            self._container[block.element] for block in after_headline or candidates[:1]
        }
        headline_containers = {
            self._container[block.element]
            for block in filter(self._is_headline, candidates)
        }
        for container in scores:
            scores[container] *= (
                (_OPENS_STORY if container in opening_containers else 1)
                * (_HOLDS_HEADLINE if container in headline_containers else 1)
                * (_IN_ARTICLE if self._story[container] else 1)
                * (_IN_LABELLED_BOX if self._is_labelled(container) else 1)
            )
        body = max(scores, key=scores.get, default=None)
        slots = (
            slot for slot in weights if weights[slot] and self._container[slot] is body
        )
        return max(slots, key=weights.get, default=None)

    def _weigh(self, blocks: list[Block]) -> dict[Element, float]:
        """Compute the weight of each slot (a role within a container), keyed by its first element."""
        slots: dict[tuple[Element, int], Element] = {}
        chars_by_slot: Counter[Element] = Counter()
        chars_by_role: Counter[int] = Counter()
        for block in blocks:
            element = block.element
            slot = slots.setdefault((self._container[element], element.role), element)
            chars_by_slot[slot] += block.own_chars
            chars_by_role[element.role] += block.own_chars

        weights = {}
        for slot, chars in chars_by_slot.items():
            member, ratio = self._members.get(slot.role), 1.0
            if member and chars:
                ratio = (
                    member.fresh_chars + _SEEN_ELSEWHERE * member.chars
                ) / chars_by_role[slot.role]
            weights[slot] = (
                chars
                * ratio**_HOST_TEMPLATE_CONFIDENCE
                * (_IN_RECORD if self._record[slot] else 1)
            )
        return weights

    def _extent(self, body: Element) -> tuple[int, int]:
        """Return the block range of the article element, or else of the body and matching siblings."""
        if article_element := self._story[body]:
            return article_element.start, article_element.end
        sibling_key = body.parent, body.role, body.names
        siblings = [
            e for e in self._page.elements if (e.parent, e.role, e.names) == sibling_key
        ]
        return siblings[0].start, siblings[-1].end

    def _title(self, region: Element) -> list[int]:
        """Return the title's block index, if any. It may be in a header or just above the region."""
        blocks = self._page.blocks
        if self._headlines(region):
            indices, may_be_in_header = range(region.start, region.end), region.parent
        else:
            ancestors = [
                element
                for element in islice(_iter_self_and_ancestors(region.parent), 2)
                if element.parent
            ]
            min_index = min(
                [max(region.start - 2, 0), *(element.start for element in ancestors)]
            )
            indices = range(region.start - 1, min_index - 1, -1)
            may_be_in_header = (
                ancestors
                and self._story[ancestors[0]]
                and self._headlines(ancestors[0])
            )
        headline_indices = (
            index for index in indices if self._is_headline(blocks[index])
        )
        return [
            i
            for i in headline_indices
            if may_be_in_header or not self._furniture[blocks[i].element]
        ][:1]

    def _is_template_text(self, block: Block) -> bool:
        """Check whether the text, or its leading label, is in an equivalence class that has tags.

        A text-only class indicates an article that was published many times, not template text.
        """
        tag = block.element.tag
        is_label = tag in HEADING_TAGS and not (
            tag == "h1" and self._story[block.element]
        )
        prose_threshold = _STORIES_FOR_HEADING if is_label else _STORIES_FOR_PROSE
        thresholds = (
            prose_threshold if tag in PROSE_TAGS else _STORIES_FOR_BOX
        ), _STORIES_FOR_PROSE
        return any(
            member
            and member.class_id in self._tag_classes
            and member.stories >= min_articles
            for member, min_articles in zip(
                map(self._members.get, block.tokens), thresholds
            )
        )

    def _is_headline(self, block: Block) -> bool:
        return block.element.tag == "h1" and block not in self._fixed

    def _may_open(self, block: Block) -> bool:
        return block.own_chars >= _MIN_OPENING_CHARS and not self._is_stale(
            block.element
        )

    def _is_stale(self, element: Element) -> bool:
        member = self._members.get(element.role)
        return (
            member is not None and member.fresh_chars < _MIN_FRESH_SHARE * member.chars
        )

    def _repeats(self, element: Element) -> bool:
        member = self._members.get(element.role)
        return self._copies[element.role] > 2 or (member is not None and member.repeats)

    def _heading_of(self, element: Element) -> Block | None:
        first = self._page.blocks[element.start] if element.block_count > 1 else None
        return (
            first
            if first and first.own_chars and first.element.tag in HEADING_TAGS
            else None
        )

    def _is_labelled(self, element: Element) -> bool:
        """Check whether the element starts with a static template heading and has no headline."""
        return self._heading_of(element) in self._fixed and not self._headlines(element)

    def _is_record(self, element: Element) -> bool:
        """Check for a repeated item, such as a comment. Unlike an article section, it has no heading."""
        is_item = element.tag in ("div", "article", "li") and element.block_count > 1
        return is_item and self._repeats(element) and not self._heading_of(element)

    def _is_container(self, element: Element) -> bool:
        """Check whether the element is a layout container rather than part of the text flow."""
        if element.parent is None or element.tag in ("article", "main"):
            return True
        is_paragraph = not element.names and element.block_count < 2
        return not (element.tag in PROSE_TAGS or is_paragraph or self._repeats(element))

    def _is_furniture(self, element: Element) -> bool:
        """Check for boilerplate. Some layouts wrap the whole page in a boilerplate class or a form."""
        if not element.is_furniture:
            return False
        contains_main = self._main_blocks(element) and not self._main[element.parent]
        is_large = 2 * self._own_chars(element) > self._own_chars(
            self._page.elements[0]
        )
        is_wrapper = element.tag == "article" or (
            is_large and element.tag in ("div", "form", "section")
        )
        return not (contains_main or (is_wrapper and self._headlines(element)))

    def _is_aside(self, element: Element, lead: Element) -> bool:
        """Check whether an element within the article's block range should be excluded."""
        in_other_box = self._box[element].role != self._box[lead].role
        lead_in_record = self._record[lead] is not self._record[self._container[lead]]
        is_record = self._record[element] is element and in_other_box
        in_other_container = self._container[element] is not self._container[lead]
        may_be_menu = element.tag not in PROSE_TAGS or element.tag in ("ul", "ol")
        return bool(
            self._furniture[element]
            or (is_record and (in_other_container or not lead_in_record))
            or (
                may_be_menu
                and self._own_chars(element) < _MIN_OWN_SHARE * self._chars(element)
            )
            or (
                in_other_box and element.tag in ("div", "p") and self._is_stale(element)
            )
            or (element.start > lead.start and self._is_labelled(element))
        )

    def _summed(self, value_fn: Callable[[Block], int]) -> Callable[[Element], int]:
        """Return a function that sums `value_fn` over an element's blocks using prefix sums."""
        prefix_sums = list(accumulate(map(value_fn, self._page.blocks), initial=0))
        return lambda element: prefix_sums[element.end] - prefix_sums[element.start]

    def _nearest(
        self, predicate: Callable[[Element], bool]
    ) -> dict[Element | None, Element | None]:
        """Map each element to its nearest ancestor, including itself, that satisfies `predicate`."""
        nearest: dict[Element | None, Element | None] = {None: None}
        for element in self._page.elements:
            nearest[element] = (
                element if predicate(element) else nearest[element.parent]
            )
        return nearest


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
