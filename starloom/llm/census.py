"""Fingerprints for counting layouts, slots and texts across all pages of a host.

A slot is identified by its label path from the root, so no tree alignment is needed.
"""

from collections.abc import Iterator, Mapping
from hashlib import blake2b

from starloom.llm.page_tree import HEADING_TAGS, PROSE_TAGS, TABLE_TAGS, Node
from starloom.llm.wrapper import (
    Tallies,
    PageCounts,
    content_of,
    walk,
    is_page_container,
)


def layout_key(page: Node) -> int:
    """Return a hash of the page's structural elements, independent of their prose content."""

    def iter_layout_paths(node: Node, path: tuple) -> Iterator[tuple]:
        for child in node.children:
            child_path = (*path, *child.label)
            if child.tag == "h1" or not (
                child.tag in PROSE_TAGS or child.tag in TABLE_TAGS
            ):
                yield child_path
            is_page_chrome = child.is_furniture and not is_page_container(child)
            if not (
                is_page_chrome or child.tag in PROSE_TAGS or child.tag == "article"
            ):
                yield from iter_layout_paths(child, child_path)

    return _hash_text(repr(sorted(set(iter_layout_paths(page, ())))))


def content_key(page: Node) -> int:
    """Return a content hash for detecting duplicate pages."""
    return _hash_text("\n".join(content_of(page)))


def marks(page: Node) -> list[int]:
    """Return the distinct fingerprints of a page's slots and (slot, text) pairs."""
    return list(
        {
            h
            for _, slot_hash, text_hashes in _iter_node_fingerprints(page)
            for h in (slot_hash, *text_hashes.values())
        }
    )


def tallies(page: Node, *count_maps: Mapping[int, int]) -> Tallies:
    """Look up text and slot page counts in each mapping. Missing fingerprints default to 1."""
    return {
        node: {
            text: {
                PageCounts(counts.get(text_hash, 1), counts.get(slot_hash, 1))
                for counts in count_maps
            }
            for text, text_hash in text_hashes.items()
        }
        for node, slot_hash, text_hashes in _iter_node_fingerprints(page)
    }


def _iter_node_fingerprints(
    node: Node, parent_hash: int = 0
) -> Iterator[tuple[Node, int, dict[str, int]]]:
    """Yield each node that may affect the article or headline, with its slot and text hashes."""
    slot_hash = _hash_text(f"{parent_hash}/{node.label}")
    yield node, slot_hash, {
        block.text: _hash_text(f"{slot_hash}:{block.text}") for block in node.blocks
    }
    for child in node.children:
        may_have_content = not child.is_furniture or is_page_container(child)
        if may_have_content or any(
            descendant.tag in HEADING_TAGS for descendant in walk(child)
        ):
            yield from _iter_node_fingerprints(child, slot_hash)


def _hash_text(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)
