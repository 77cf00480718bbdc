"""Parse HTML into a tree of block elements, merging repeated siblings into a single node."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Text nested beyond this depth is attached to the deepest node.
MAX_DEPTH = 100
# Above this count, siblings with the same label are treated as a list, even without list markup.
MAX_POSITIONAL = 8
# Above this many distinct sibling names, the names are treated as per-item IDs and ignored.
MAX_NAMES = 64

# HTML tag categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset("p pre figcaption caption summary".split())
PROSE_TAGS = PARAGRAPH_TAGS | frozenset(
    "ul ol li dl dt dd blockquote figure details".split()
)
TABLE_TAGS = frozenset("table thead tbody tfoot tr td th".split())
_BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog".split())
_SECTION_TAGS = frozenset(
    "div section article main center address fieldset hgroup".split()
)
_BLOCK_TAGS = PROSE_TAGS | TABLE_TAGS | _BOILERPLATE_TAGS | _SECTION_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset("script style title textarea".split())
_NON_TEXT_TAGS = frozenset(
    "template noscript svg iframe object canvas audio video select button".split()
)
# Elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that indicate boilerplate.
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset("""
    nav navbar navigation menu menubar topbar toolbar breadcrumb breadcrumbs pagination pager search
    header masthead banner footer contentinfo copyright sidebar aside complementary widget
    cookie cookies consent gdpr notice alert newsletter subscribe signup login popup modal dialog
    share sharing social related recommended trending comment comments reply replies respond disqus
    """.split())
# Common prefixes and suffixes of those keywords, as in "topnav" or "commentlist".
_AFFIX_PATTERN = re.compile(
    r"^(?:main|site|page|top|bottom|left|right|sub|user|reader)"
    r"|(?:area|bar|block|box|container|form|links|list|posts|section|slot|unit|wrap|wrapper)$"
)
# Modifier classes such as "has-sidebar" or "comments-open" do not describe the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S+|\b[a-z]+[-_](?:open|closed|enabled|disabled|free)\b"
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{100,}")

# Matches a comment, tag or declaration. As in a browser, unterminated markup runs to the end of the
# page, so nothing is rescanned; html.parser takes quadratic time on such pages.
_MARKUP_PATTERN = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?+|'[^']*+'?+)?+)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)\s*(?:=\s*("[^"]*"?|'[^']*'?|\S*))?""")


class TextBlock(NamedTuple):
    """Text between block boundaries. ``linked`` is the number of characters inside links."""

    position: int
    text: str
    linked: int


@dataclass(slots=True, eq=False)
class Node:
    """A block element, or ``instances`` merged siblings. Only nodes with equal labels can align.

    ``is_furniture`` flags boilerplate. The root node also stores the page ``title``.
    """

    tag: str
    name: str = ""
    is_furniture: bool = False
    instances: int = 1
    children: list["Node"] = field(default_factory=list)
    blocks: list[TextBlock] = field(default_factory=list)
    title: str = ""

    @property
    def label(self) -> tuple:
        return self.tag, self.name, self.is_furniture


def parse_page(html: str) -> Node:
    """Parse a page into a tree, tolerating malformed HTML and decoding character references."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        builder.add_text(html[position : markup.start()])
        (is_end_tag, tag, attributes), position = markup.groups(""), markup.end()
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
        elif (tag in _RAW_TEXT_TAGS or tag in _NON_TEXT_TAGS) and attributes.endswith(
            "/"
        ):
            continue
        elif tag in _RAW_TEXT_TAGS:
            position = (
                re.compile(rf"</{tag}|\Z", re.IGNORECASE).search(html, position).start()
            )
            if tag == "title" and not builder.root.title:
                builder.root.title = " ".join(
                    _unescape_html(html[markup.end() : position]).split()
                )
        elif tag:
            builder.start(tag, attributes)
    builder.add_text(html[position:])
    builder.end_block()
    return _merge_repeated_siblings(builder.root)


class _OpenElement(NamedTuple):
    tag: str
    node: Node
    is_muted: bool
    is_link: bool


class _TreeBuilder:
    def __init__(self):
        self.root = Node("body")
        self._open = [_OpenElement("", self.root, False, False)]
        self._open_tags = Counter()
        self._text = []
        self._linked = 0
        self._position = 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self.end_block()
            return
        name, has_boilerplate_hint, is_hidden = _classify_element(tag, attributes)
        is_block = tag in _BLOCK_TAGS
        is_boilerplate = has_boilerplate_hint or tag in _BOILERPLATE_TAGS
        is_hidden |= tag in _NON_TEXT_TAGS
        if is_block:
            self._close_implied(tag)
        elif not (
            tag == "a" or has_boilerplate_hint or is_hidden or self._open_tags[tag]
        ):
            return
        _, node, skip_text, is_link = self._open[-1]
        skip_text |= is_hidden
        if is_block and not skip_text and len(self._open) < MAX_DEPTH:
            node.children.append(node := Node(tag, name, is_boilerplate))
        else:
            skip_text |= is_boilerplate
        self._open.append(
            _OpenElement(tag, node, skip_text, tag == "a" or (is_link and not is_block))
        )
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if self._open_tags[tag]:
            while self._close() != tag:
                pass

    def add_text(self, text: str) -> None:
        current = self._open[-1]
        if text and not current.is_muted:
            text = _unescape_html(text)
            self._text.append(text)
            self._linked += len(text) if current.is_link else 0

    def end_block(self) -> None:
        if self._text and not self._open[-1].is_muted:
            if text := " ".join("".join(self._text).split()):
                self._position += 1
                block = TextBlock(self._position, text, min(self._linked, len(text)))
                self._open[-1].node.blocks.append(block)
            self._text, self._linked = [], 0

    def _close_implied(self, tag: str) -> None:
        self.end_block()
        while (
            open_tag := self._open[-1].tag
        ) in PARAGRAPH_TAGS or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close()

    def _close(self) -> str:
        if self._open[-1].tag in _BLOCK_TAGS:
            self.end_block()
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag


def _unescape_html(text: str) -> str:
    return (
        unescape(_OVERSIZED_CHARREF_PATTERN.sub("&#65533", text))
        if "&" in text
        else text
    )


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return ``(name, has_boilerplate_hint, is_hidden)``, stripping numeric IDs from the name."""
    values = {
        key: value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    # Ignore a heading's id: it is an anchor derived from the heading text, such as "related-work".
    keys = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    identifiers = " ".join(values.get(key, "") for key in keys)
    words = re.findall("[a-z]+", _MODIFIER_CLASS_PATTERN.sub("", identifiers))
    words += [_AFFIX_PATTERN.sub("", word) for word in words]
    has_boilerplate_hint = not (
        _BOILERPLATE_WORDS if tag in _BLOCK_TAGS else _ADVERT_WORDS
    ).isdisjoint(words)
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return (
        re.sub(r"[-_]\d+", "", "".join(identifiers.split()[:1])),
        has_boilerplate_hint,
        is_hidden,
    )


def _merge_repeated_siblings(node: Node) -> Node:
    """Merge repeated siblings so that the tree structure does not depend on article length."""
    if not node.children:
        return node
    if len({child.name for child in node.children}) > MAX_NAMES:
        for child in node.children:
            child.name = ""
    label_counts = Counter(child.label for child in node.children)
    first_by_label, children = {}, []
    for child in node.children:
        is_list_item = node.instances > 1 or label_counts[child.label] > MAX_POSITIONAL
        first = (
            first_by_label.setdefault(child.label, child)
            if is_list_item or _is_repeatable_item(child)
            else child
        )
        if first is not child:
            first.instances += 1
            first.children += child.children
            first.blocks += child.blocks
        else:
            children.append(child)
    node.children = [_merge_repeated_siblings(child) for child in children]
    return node


def _is_repeatable_item(node: Node) -> bool:
    """Return whether the node can merge with same-label siblings. Layout table rows cannot."""
    if node.tag == "tr":
        return not any(cell.children for cell in node.children)
    return (
        bool(node.name) or node.tag in PROSE_TAGS or node.tag in ("section", "article")
    )
