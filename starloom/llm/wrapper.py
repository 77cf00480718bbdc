"""Wrapper induction: merge page trees to separate constant template text from variable content."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

from starloom.llm.page_tree import HEADING_TAGS, PROSE_TAGS, TABLE_TAGS, Node

# Weight given to likely template text when locating the article.
TEMPLATE_WEIGHT = 0.05
# Fraction of link text that makes a slot a menu, or of recurring text that makes it constant.
TEMPLATE_THRESHOLD = 0.8
# Lines averaging fewer characters than this are names, dates or captions, not prose.
SHORT_LINE_LENGTH = 48
# A text is recurring if it appears on multiple pages and on more than this fraction of the pages
# with its slot. This keeps a large host's reprinted or revised articles from looking like template.
RECURRENCE_THRESHOLD = 1 / 32

_RECORD_TAGS = ("div", "li", "article", "section")


class PageCounts(NamedTuple):
    """Counts of distinct pages that have a given text in a slot, and that have the slot at all."""

    with_text: int
    with_slot: int

    @property
    def recurs(self) -> bool:
        return self.with_text > max(1, RECURRENCE_THRESHOLD * self.with_slot)


type Tallies = dict[Node, dict[str, set[PageCounts]]]


class Slot:
    """A node of the merged tree, with the texts seen at that position across pages.

    ``followers`` holds the sibling paragraph slots that follow it on at least one page.
    """

    def __init__(self, label: tuple):
        self.label = label
        self.tag, self.name, self.is_furniture = label
        self.children: list[Slot] = []
        self.followers: set[Slot] = set()
        self.texts = Counter()
        self.counted: dict[str, set[PageCounts]] = {}
        self.pages = self.instances = self.blocks = self.chars = self.linked = 0

    def learn(self, node: Node) -> None:
        self.pages += 1
        self.instances += node.instances
        if node.blocks:
            self.texts.update({block.text for block in node.blocks})
            self.blocks += len(node.blocks)
            self.chars += sum(len(block.text) for block in node.blocks)
            self.linked += sum(block.linked for block in node.blocks)

    def tallies(self, text: str) -> set[PageCounts]:
        """Return a text's page counts: host-wide if available, otherwise on the wrapper's pages."""
        return self.counted.get(text) or {PageCounts(self.texts[text], self.pages)}

    @property
    def is_menu(self) -> bool:
        return self.linked > TEMPLATE_THRESHOLD * self.chars

    @property
    def is_constant(self) -> bool:
        return self.recurring >= TEMPLATE_THRESHOLD

    @property
    def is_prose(self) -> bool:
        has_long_lines = self.chars > SHORT_LINE_LENGTH * self.blocks
        return has_long_lines and not (
            self.is_menu or self.is_furniture or self.tag in HEADING_TAGS
        )

    @cached_property
    def recurring(self) -> float:
        """The fraction of the slot's text that recurs on other pages."""
        sizes = [
            (len(text) * num_pages, any(counts.recurs for counts in self.tallies(text)))
            for text, num_pages in self.texts.items()
        ]
        return sum(size for size, recurs in sizes if recurs) / (
            sum(size for size, _ in sizes) or 1
        )

    @cached_property
    def weight(self) -> float:
        """The average number of non-link characters per page, discounted for recurring text."""
        discount = 1 - self.recurring * (1 - TEMPLATE_WEIGHT)
        return (self.chars - self.linked) * discount / (self.pages or 1)

    @cached_property
    def is_listing(self) -> bool:
        """Whether the slot is a list of links, or a list of records not followed by more prose."""
        if (
            self.tag in TABLE_TAGS
            or not self.children
            or (self.tag in PROSE_TAGS and not self.name)
        ):
            return False
        is_followed_by_prose = any(
            slot.is_prose and not slot.is_constant for slot in self.followers
        )
        return self._is_all_entries(with_records=not is_followed_by_prose)

    def _is_all_entries(self, with_records: bool) -> bool:
        if (self.is_menu and not self.children) or (with_records and self._is_record):
            return True
        variable_children = [
            child
            for child in self.children
            if not (child.is_furniture or child.tag in HEADING_TAGS) and child._may_vary
        ]
        if not variable_children or (
            self.chars and not (self.is_menu or self.is_constant)
        ):
            return False
        return all(child._is_all_entries(with_records) for child in variable_children)

    @property
    def _may_vary(self) -> bool:
        return (
            bool(self.children)
            or self.is_menu
            or (self.chars > 0 and not self.is_constant)
        )

    @cached_property
    def _is_record(self) -> bool:
        """Whether the slot is a repeated record with a byline or link and prose, like a comment."""
        if self.tag not in _RECORD_TAGS or self.instances <= self.pages:
            return False
        fields = [
            slot
            for slot in walk(self)
            if slot.blocks >= TEMPLATE_THRESHOLD * self.instances
        ]
        has_byline = any(
            slot.is_menu or not (slot.is_prose or slot.tag in PROSE_TAGS | TABLE_TAGS)
            for slot in fields
        )
        has_lead_in = self in fields and not self.is_prose
        return (has_byline or has_lead_in) and any(slot.is_prose for slot in fields)


class Wrapper:
    """A page template induced by aligning each page with the merged tree of the previous pages.

    ``slots`` maps every node of those pages to its slot. If the pages are only a sample from a
    host, ``host_counts`` gives the page counts of their texts across the whole host.
    """

    def __init__(self, pages: Sequence[Node], host_counts: Tallies | None = None):
        self.slots: dict[Node, Slot] = {}
        self.root = Slot(pages[0].label)
        seen = set()
        for page in pages:
            self.slots.update(match_trees(self.root, page)[1])
            self._grow(page)
            # Skip duplicate pages so that their article text does not look constant.
            content = content_of(page)
            if content not in seen:
                seen.add(content)
                self._learn(page)
        if host_counts:
            for node, slot in self.slots.items():
                for text, counts in host_counts.get(node, {}).items():
                    slot.counted.setdefault(text, set()).update(counts)

    def _learn(self, node: Node) -> float:
        """Update slot statistics from a subtree and return the position of its first text block."""
        self.slots[node].learn(node)
        start = node.blocks[0].position if node.blocks else math.inf
        paragraphs = [
            child for child in node.children if child.tag == "p" and child.blocks
        ]
        for child in node.children:
            child_start = self._learn(child)
            start = min(start, child_start)
            if child.children:
                following = (
                    sibling
                    for sibling in paragraphs
                    if sibling.blocks[-1].position > child_start
                )
                self.slots[child].followers.update(
                    self.slots[sibling] for sibling in following
                )
        return start

    def _grow(self, node: Node) -> None:
        """Insert a new slot for each unmatched node, after the slot of its previous sibling."""
        siblings, index = self.slots[node].children, 0
        for child in node.children:
            if child in self.slots:
                index = siblings.index(self.slots[child], index)
            else:
                self.slots[child] = Slot(child.label)
                siblings.insert(index, self.slots[child])
            index += 1
            self._grow(child)


def match_trees(slot: Slot, node: Node) -> tuple[int, tuple[tuple[Node, Slot], ...]]:
    """Find the largest top-down matching that preserves sibling order.

    Uses simple tree matching (Yang, 1991) and returns the score and the matched pairs. A pair
    counts twice if the slot has already seen the node's first text block.
    """
    row = [(0, ())] * (len(node.children) + 1)
    labels = [child.label for child in node.children]
    for candidate in slot.children:
        if candidate.label not in labels:
            continue
        prev_row, row = row, row[:1]
        for index, child in enumerate(node.children):
            best = (
                row[index]
                if row[index][0] > prev_row[index + 1][0]
                else prev_row[index + 1]
            )
            if candidate.label == labels[index]:
                score, pairs = match_trees(candidate, child)
                if prev_row[index][0] + score > best[0]:
                    best = prev_row[index][0] + score, prev_row[index][1] + pairs
            row.append(best)
    has_text_match = bool(node.blocks) and node.blocks[0].text in slot.texts
    return row[-1][0] + 1 + has_text_match, (*row[-1][1], (node, slot))


def walk[Tree: (Node, Slot)](tree: Tree) -> Iterator[Tree]:
    """Yield a node or slot and all of its descendants in document order."""
    yield tree
    for child in tree.children:
        yield from walk(child)


def is_page_container(node: Node) -> bool:
    """Whether what looks like furniture may hold the article, as a page-wide form does."""
    if node.tag not in ("div", "form", "section", "main"):
        return False
    has_regions = (
        node.tag == "form" and sum(bool(child.children) for child in node.children) > 1
    )
    content_tags = (
        ("article", "main", "h1", "h2") if has_regions else ("article", "main", "h1")
    )
    return any(descendant.tag in content_tags for descendant in walk(node))


def content_of(page: Node) -> tuple[str, ...]:
    """Return the page's candidate article texts, which serve as its deduplication key."""
    return tuple(
        block.text for node in _iter_candidate_nodes(page) for block in node.blocks
    )


def _iter_candidate_nodes(node: Node) -> Iterator[Node]:
    """Yield the node and all descendants that may contain the article."""
    yield node
    for child in node.children:
        if not child.is_furniture or is_page_container(child):
            yield from _iter_candidate_nodes(child)
