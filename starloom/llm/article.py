"""Article extraction from the variable slots of a page's wrapper.

Comments, teasers and sidebars vary across pages as much as the article does, and may be longer.
The search therefore starts at the headline, finds the nearest ancestor with a sufficient share of
the page's variable text, and descends from there to the nodes that contain that text.
"""

from collections.abc import Iterable, Iterator

from starloom.llm.page_tree import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    PROSE_TAGS,
    TABLE_TAGS,
    TextBlock,
    Node,
)
from starloom.llm.wrapper import TEMPLATE_WEIGHT, Slot, Wrapper, walk, is_page_container

# Minimum share of the page's weight that the article container must have.
FRAME_SHARE = 0.25
# Weight multiplier for <article>, and the minimum ratio to the top weight to count as content.
ARTICLE_WEIGHT = 10
RUNNER_UP_RATIO = 0.4
# A plain article paragraph is boilerplate only if it appears on at least this share, and at least
# this number, of the pages that have its slot.
BOILERPLATE_SHARE = 0.9
MIN_SUPPORT = 3
# Pages with an <article> need higher support, since a few articles may quote the same passage.
ARTICLE_MIN_SUPPORT = 8


def article_text(page: Node, wrapper: Wrapper) -> str:
    """Extract the main text of one of a wrapper's pages: its content slots, minus boilerplate."""
    return _ArticleSearch(page, wrapper).text()


class _ArticleSearch:
    def __init__(self, page: Node, wrapper: Wrapper):
        self._page, self._slots = page, wrapper.slots
        has_article = any(node.tag == "article" for node in walk(page))
        self._witnesses = ARTICLE_MIN_SUPPORT if has_article else MIN_SUPPORT
        self._weights: dict[Node, float] = {}
        self._path = max(
            self._headline_paths((page,)), key=self._headline_rank, default=(page,)
        )
        # Treat listings as the article when there is no other text, as in an interview or thread.
        self._skips_listings = True
        self._skips_listings = any(self._has_text(node) for node in self._path)

    def text(self) -> str:
        extra_nodes = [self._path[-1]] if self._is_own_headline() else []
        nodes = [
            node for node in self._content(self._frame(), extra_nodes) if node.blocks
        ]
        if not nodes:
            return ""
        main = max(nodes, key=lambda node: self._slots[node].weight)
        # If even the main text recurs, the pages are near-duplicates of the same article.
        is_near_duplicate = self._slots[main].recurring > 0.5
        for node in extra_nodes:
            slot = self._slots[node]
            if node.tag == "h1" and is_near_duplicate:
                nodes.append(node)
            elif not slot.is_constant and (
                node.tag in HEADING_TAGS or not slot.is_menu
            ):
                nodes.append(node)
        blocks = {
            b
            for node in nodes
            for b in self._varying(node, node is main, is_near_duplicate)
        }
        return "\n".join(block.text for block in sorted(blocks))

    def _headline_paths(self, path: tuple[Node, ...]) -> Iterator[tuple[Node, ...]]:
        """Yield the path to each variable heading that is an ``h1`` or matches the page title."""
        for child in path[-1].children:
            if child.tag not in HEADING_TAGS:
                if (
                    not child.is_furniture
                    or child.tag == "header"
                    or is_page_container(child)
                ):
                    yield from self._headline_paths((*path, child))
            elif child.blocks and not self._slots[child].is_constant:
                if child.tag == "h1" or self._title_share(child) > RUNNER_UP_RATIO:
                    yield *path, child

    def _headline_rank(self, path: tuple[Node, ...]) -> tuple:
        in_listing = any(self._slots[node].is_listing for node in path[1:])
        in_article = any(node.tag == "article" for node in path)
        in_content = not any(node.is_furniture for node in path)
        return (
            not in_listing,
            in_content or in_article,
            self._title_share(path[-1]),
            in_article,
        )

    def _title_share(self, heading: Node) -> float:
        text = heading.blocks[0].text
        title = self._page.title
        return len(text) / len(title) if text in title else 0.0

    def _is_own_headline(self) -> bool:
        """Return whether the page has a headline other than the site name in its header."""
        headline = self._path[-1]
        if not any(node.is_furniture for node in self._path):
            return headline is not self._page
        return self._slots[headline].pages > 1 and self._title_share(headline) > 0

    def _frame(self) -> Node:
        """Return the headline's enclosing ``article``, or its nearest ancestor with enough text."""
        articles = [node for node in self._path if node.tag == "article"]
        if articles:
            return articles[-1]
        container = self._page
        min_weight = FRAME_SHARE * self._weight(self._page)
        for node in self._path[1:-1]:
            if node.tag == "header":
                break
            if node.is_furniture:
                min_weight = self._weight(self._page)
            if self._weight(node) >= min_weight and self._has_text(node):
                container = node
        return container

    def _has_text(self, node: Node) -> bool:
        slots = (
            self._slots[descendant]
            for descendant in self._inside(node)
            if descendant.blocks
        )
        return any(
            not (slot.tag in HEADING_TAGS or slot.is_menu or slot.is_constant)
            for slot in slots
        )

    def _is_listing(self, node: Node) -> bool:
        is_exempt = node in self._path or (
            node.tag == "article" and node.instances == 1
        )
        return self._skips_listings and not is_exempt and self._slots[node].is_listing

    def _weight(self, node: Node) -> float:
        if node not in self._weights:
            weight = self._slots[node].weight + sum(map(self._weight, node.children))
            if node.is_furniture:
                weight *= TEMPLATE_WEIGHT if is_page_container(node) else 0
            elif self._is_listing(node):
                weight *= TEMPLATE_WEIGHT
            elif node.tag not in PROSE_TAGS and node.tag != "tr":
                # Down-weight repeated containers so they do not score as one long text.
                weight /= node.instances**0.5 if node.children else 1
                weight *= ARTICLE_WEIGHT if node.tag == "article" else 1
            self._weights[node] = weight
        return self._weights[node]

    def _content(self, node: Node, extra_nodes: list[Node]) -> Iterator[Node]:
        """Descend to the subtrees that contain the variable text and yield their nodes.

        Headlines and prose found along the way are appended to ``extra_nodes``.
        """
        sections = [
            child for child in node.children if not self._is_paragraph(child, node)
        ]
        max_weight = max(map(self._weight, sections), default=0)
        sections_weight = sum(map(self._weight, sections))
        own_weight = (
            self._slots[node].weight
            + sum(map(self._weight, node.children))
            - sections_weight
        )
        if node.tag == "article" or own_weight >= RUNNER_UP_RATIO * max_weight:
            yield from self._inside(node)
            if node.tag != "body":
                extra_nodes += self._headlines(
                    child for child in node.children if child.is_furniture
                )
            return
        has_article = any(
            descendant.tag == "article" for descendant in self._inside(node)
        )
        candidates = [
            child
            for child in node.children
            if self._weight(child) >= RUNNER_UP_RATIO * max_weight
        ]
        # Include paragraphs between the headline and the last candidate, regardless of weight.
        in_content_range = False
        for child in node.children:
            if child in candidates:
                yield from self._content(child, extra_nodes)
                in_content_range &= child is not candidates[-1]
            elif not (child.is_furniture or has_article or self._is_listing(child)):
                is_text = child.tag in PROSE_TAGS or (
                    in_content_range and self._is_passage(child)
                )
                extra_nodes += (
                    self._inside(child) if is_text else self._headlines([child])
                )
                in_content_range |= child is self._path[-1]

    def _inside(self, node: Node, in_article: bool = False) -> Iterator[Node]:
        """Yield a node and its descendants, skipping page chrome, listings and article comments."""
        yield node
        in_article |= (
            node.tag == "article" and node in self._path and self._holds_prose(node)
        )
        for child in node.children:
            is_comment = in_article and child.tag == "article"
            if not (child.is_furniture or is_comment or self._is_listing(child)):
                yield from self._inside(child, in_article)

    def _holds_prose(self, node: Node) -> bool:
        return any(
            child.tag == "p" and self._slots[child].is_prose for child in node.children
        )

    def _is_passage(self, node: Node) -> bool:
        headings = [
            self._slots[child] for child in node.children if child.tag in HEADING_TAGS
        ]
        return not headings[0].is_constant if headings else self._holds_prose(node)

    def _headlines(self, nodes: Iterable[Node]) -> list[Node]:
        return [
            node for root in nodes for node in self._inside(root) if node.tag == "h1"
        ]

    def _is_paragraph(self, node: Node, parent: Node) -> bool:
        """Return whether a node is prose, or one of several single-line siblings with one label."""
        if node.tag in PROSE_TAGS:
            return True
        slot = self._slots[node]
        if node.children or node.name or slot.blocks >= 1.5 * slot.pages:
            return False
        return any(
            other.label == node.label for other in parent.children if other is not node
        )

    def _varying(
        self, node: Node, is_main: bool, is_near_duplicate: bool
    ) -> list[TextBlock]:
        slot = self._slots[node]
        if node.tag not in PARAGRAPH_TAGS and slot.is_menu:
            return []
        is_plain = not node.name and (node.tag in PROSE_TAGS or node.tag in TABLE_TAGS)
        if is_main or is_plain or node.tag == "h1":
            if is_near_duplicate:
                return node.blocks
        elif slot.is_constant:
            return []
        return [
            block for block in node.blocks if not self._is_constant(slot, block.text)
        ]

    def _is_constant(self, slot: Slot, text: str) -> bool:
        return any(
            pages_with_text >= max(self._witnesses, BOILERPLATE_SHARE * pages_with_slot)
            for pages_with_text, pages_with_slot in slot.tallies(text)
        )
