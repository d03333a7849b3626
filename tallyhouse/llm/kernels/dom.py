"""Parse a web page into a tree of block elements (its shape) and their text, and align these trees."""

import json
import re
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

# A label and the shapes of the children. Nodes are numbered in document order, with the root as 0.
Shape = tuple[str, tuple["Shape", ...]]

# Label prefix for boilerplate ("furniture"): an element whose own markup shows that it is not article content.
FURNITURE = "!"

# HTML tags grouped by their role in a page.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd tr blockquote pre figure figcaption".split()
)
_BOX_TAGS = frozenset(
    "address article caption center details div fieldset main section summary table td th".split()
)
_FURNITURE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select textarea".split()
)
_UNSEEN_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = (
    PROSE_TAGS | _BOX_TAGS | (_FURNITURE_TAGS - {"button", "select", "textarea"})
)

# The open elements that each start tag implicitly closes, in addition to a paragraph.
_ENDS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Words in a class, id or role that mark boilerplate.
_FURNITURE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright footer gdpr masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies share sidebar signup social sponsor sponsored subscribe
    toolbar topbar""".split()
)
# A header is boilerplate too, unless it is inside the article or its name contains one of these words.
_ARTICLE_WORDS = frozenset("article content entry post story".split())
# A class that starts with one of these, like "has-sidebar", describes an element's contents rather than its role.
_QUALIFIERS = frozenset("category has no tag with without".split())

# These may wrap a whole article even if they are a form or have a name such as "sidebar-right".
_WRAPPING_TAGS = _BOX_TAGS | {"form"}
# Text shorter than this next to a headline is treated as a site tagline rather than an article.
_MIN_WRAPPED_CHARS = 100

# Deeper elements are flattened into siblings, and beyond this many children identical shapes always share a node.
_MAX_DEPTH, _MAX_WIDTH = 100, 32


@dataclass(eq=False)
class _Element:
    tag: str
    name: str = ""
    parent: "_Element | None" = None
    depth: int = 0
    is_furniture: bool = False
    holds_text: bool = False
    children: list["_Element"] = field(default_factory=list)
    offset: int = 0
    # The nearest ancestor that was marked as boilerplate when this element was opened.
    within: "_Element | None" = None

    def furniture(self) -> Iterator["_Element"]:
        """Yield the boilerplate elements among this element and its ancestors, innermost first."""
        element = self
        while element:
            if element.is_furniture:
                yield element
            element = element.within

    def lineage(self) -> list["_Element"]:
        elements = [self]
        while elements[-1].parent:
            elements.append(elements[-1].parent)
        return elements

    def fold(self) -> tuple[Shape, int]:
        """Return the shape and node count of the text-bearing subtree. Repeats such as paragraphs share one node."""
        shapes, offsets, size = [], {}, 1
        for child in (child for child in self.children if child.holds_text):
            shape, child_size = child.fold()
            if shape not in offsets or not (
                child.tag in PROSE_TAGS or child.name or len(shapes) >= _MAX_WIDTH
            ):
                offsets[shape] = size
                shapes.append(shape)
                size += child_size
            child.offset = offsets[shape]
        return (
            f"{FURNITURE * self.is_furniture}{self.tag} {self.name}",
            tuple(shapes),
        ), size


class _BlockTreeParser(HTMLParser):
    """Builds the tree of block elements, tolerating unclosed tags and unmatched end tags."""

    def __init__(self):
        super().__init__()
        self.root = _Element("body")
        self.blocks: list[tuple[_Element, str, int]] = []
        self._deep: list[_Element] = []
        # Stack of open tags: (tag, its own or enclosing block element, whether its text is hidden).
        self._open = [("", self.root, False)]
        self._open_tags = Counter()
        self._parts = []
        self._link_chars = 0

    def handle_starttag(self, tag, attrs):
        if tag in _VOID_TAGS:
            self._parts.append(" " * (tag in ("br", "hr")))
            return
        if tag in ("html", "head", "body"):
            return
        while tag in _BLOCK_TAGS and (open_tag := self._open[-1][1].tag) in (
            "p",
            *_ENDS.get(tag, ()),
        ):
            self.handle_endtag(open_tag)
        _, element, parent_hidden = self._open[-1]
        attributes = dict(attrs)
        is_hidden = (
            tag in _UNSEEN_TAGS
            or "hidden" in attributes
            or "display:none" in _normalised_style(attributes)
        )
        names = _attribute_tokens(attributes)
        is_boilerplate = self._is_furniture(tag, names)
        if tag in _BLOCK_TAGS or is_boilerplate:
            self.end_block()
            element = self._add(
                element, tag, "-".join(names[0]) if names else "", is_boilerplate
            )
        self._open.append((tag, element, parent_hidden or is_hidden))
        self._open_tags[tag] += 1

    def _is_furniture(self, tag: str, names: list[list[str]]) -> bool:
        words = {word for name in names if name[0] not in _QUALIFIERS for word in name}
        if words & _FURNITURE_WORDS:
            return True
        if tag == "header" or "header" in words and tag not in PROSE_TAGS:
            return not (
                self._open_tags["article"]
                or self._open_tags["main"]
                or words & _ARTICLE_WORDS
            )
        return tag in _FURNITURE_TAGS

    def _add(
        self, parent: _Element, tag: str, name: str, is_boilerplate: bool
    ) -> _Element:
        element = _Element(tag, name, parent, parent.depth + 1, is_boilerplate)
        element.within = parent if parent.is_furniture else parent.within
        (self._deep if element.depth > _MAX_DEPTH else parent.children).append(element)
        # A wrapper around the main content is not boilerplate, even if it is a form or is named like a sidebar.
        if (
            tag == "main"
            or tag == "h1"
            and self._open_tags["article"]
            and not self._open_tags["aside"]
        ):
            for wrapper in element.furniture():
                wrapper.is_furniture = False
        return element

    def handle_endtag(self, tag):
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag, element, _ = self._open[-1]
            if closed_tag in _BLOCK_TAGS or element is not self._open[-2][1]:
                self.end_block()
            self._open.pop()
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data):
        if not self._open[-1][2]:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._open[-1][1]
            self.blocks.append((element, text, min(self._link_chars, len(text))))
            while element and not element.holds_text:
                element.holds_text, element = True, element.parent
        self._parts, self._link_chars = [], 0

    def free_article(self) -> None:
        """Recover an article whose wrappers were misclassified as boilerplate.

        If every headline is inside boilerplate, unmark the wrappers of the headline with the most text, provided
        they contain more text than all non-boilerplate elements combined.
        """
        char_counts, headline_wrappers = Counter(), []
        for element, text, link_chars in self.blocks:
            if element.tag == "h1":
                headline_wrappers.append(list(element.furniture()))
            else:
                char_counts[next(element.furniture(), None)] += len(text) - link_chars

        def count_chars(wrappers: list[_Element]) -> int:
            return sum(char_counts[wrapper] for wrapper in wrappers)

        candidates = (
            wrappers
            for wrappers in headline_wrappers
            if all(w.tag in _WRAPPING_TAGS for w in wrappers)
        )
        best_wrappers = max(candidates, key=count_chars, default=[])
        if all(headline_wrappers) and count_chars(best_wrappers) > max(
            char_counts[None], _MIN_WRAPPED_CHARS
        ):
            for wrapper in best_wrappers:
                wrapper.is_furniture = False

    def lift_deep_elements(self) -> None:
        """Cap the tree's depth to bound recursion. Reparented elements stay nodes and inherit any boilerplate flag."""
        for element in self._deep:
            if element.parent.depth > _MAX_DEPTH:
                element.is_furniture |= element.parent.is_furniture
                element.parent = element.parent.parent
            element.parent.children.append(element)


def _normalised_style(attributes: dict) -> str:
    return (attributes.get("style") or "").replace(" ", "").lower()


def _attribute_tokens(attributes: dict) -> list[list[str]]:
    """Split each class, id and role into lower-case words."""
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role")
    ).split()
    return [
        words
        for name in names
        if (words := [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)])
    ]


def parse_page(html: str) -> tuple[str, list[tuple[int, str, int]], int]:
    """Return the page's shape as JSON, its ``(node, text, link character count)`` blocks, and a checksum of the text.

    The checksum excludes boilerplate, so copies of an article with different adverts have the same checksum.
    """
    parser = _BlockTreeParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    parser.free_article()
    parser.lift_deep_elements()
    shape, _ = parser.root.fold()
    blocks, checksum = [], 0
    for element, text, link_chars in parser.blocks:
        path_to_root = element.lineage()
        blocks.append((sum(node.offset for node in path_to_root), text, link_chars))
        if not any(node.is_furniture for node in path_to_root):
            checksum = zlib.crc32(text.encode(), checksum)
    return json.dumps(shape, separators=(",", ":")), blocks, checksum


def match_trees(page: Shape, template: Shape) -> tuple[int, dict]:
    """Find the largest node matching that preserves labels, parents and order (simple tree matching; Yang, 1991).

    Returns its size and a mapping from each matched page child index to ``(template child index, subtree matching)``.
    Only children with the same label are compared, so a page with thousands of named sections stays cheap.
    """
    if page[0] != template[0]:
        return 0, {}
    if page == template:
        pairs = [match_trees(child, child) for child in page[1]]
        return 1 + sum(size for size, _ in pairs), {
            i: (i, submatches) for i, (_, submatches) in enumerate(pairs)
        }
    indices_by_label = defaultdict(list)
    for j, child in enumerate(template[1]):
        indices_by_label[child[0]].append(j)
    # The best matchings so far, ordered by the last template child they use. One that ends later must be larger.
    ends, sizes, chains = [-1], [0], [None]
    for i, child in enumerate(page[1]):
        for j in reversed(indices_by_label[child[0]]):
            size, submatches = match_trees(child, template[1][j])
            prev = bisect_left(ends, j) - 1
            if (size := size + sizes[prev]) > sizes[bisect_right(ends, j) - 1]:
                dominated = slice(prev + 1, bisect_right(sizes, size))
                ends[dominated], sizes[dominated], chains[dominated] = (
                    [j],
                    [size],
                    [(chains[prev], i, (j, submatches))],
                )
    matches, chain = {}, chains[-1]
    while chain:
        chain, i, match = chain
        matches[i] = match
    return sizes[-1] + 1, matches


def slots_of(page: Shape, template: Shape) -> list[int]:
    """Return a slot id for each page node. Nodes matched to the same template node share a slot id.

    An unmatched node is identified by its parent's slot, its label and how many such siblings precede it.
    """

    def assign_slots(node: Shape, matches: dict, slot: int) -> list[int]:
        slots, unmatched_counts = [slot], Counter()
        for index, child in enumerate(node[1]):
            unmatched_counts[child[0]] += index not in matches
            child_key, submatches = matches.get(
                index, (f"{child[0]} {unmatched_counts[child[0]]}", {})
            )
            slots += assign_slots(
                child, submatches, zlib.crc32(f"{child_key}/".encode(), slot)
            )
        return slots

    return assign_slots(page, match_trees(page, template)[1], 0)
