"""Extract the main text of web pages using per-host wrapper induction.

A host's most common DOM shape is its template. Every other shape is aligned to it by simple tree matching, which
maps the text of all the host's pages to shared slots. A slot with constant text is part of the template.
Ads and teasers vary too, so a varying slot counts as content only if it is in the subtree that holds the
headline or most of the varying text. Link lists, rotating widgets and elements marked as boilerplate are excluded.

Each page is parsed once. Shapes are aligned independently and slot statistics use regular aggregations, so no
task has to collect all the pages of a host.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, monotonically_increasing_id, xxhash64

from tallyhouse.llm.kernels.dom import (
    FURNITURE,
    PROSE_TAGS,
    Shape,
    parse_page,
    slots_of,
)
from tallyhouse.llm.tasks import Columns, map_slices, step
from tallyhouse.operators.dedup import top_n_per_key
from tallyhouse.operators.lookup import lookup
from tallyhouse.sources.scratch import stage

# Text is constant if it appears on at least this fraction of the pages with its slot, unless all are duplicates.
CONSTANT_SHARE = 0.9

# Minimum page count for dropping constant text from a varying slot, as it could be a passage a few articles share.
MIN_PAGES_AMONG_VARYING = 5

# A slot whose link density exceeds this value is treated as navigation.
MAX_LINK_SHARE = 0.8

# A container with more than this fraction of its text repeated across pages is treated as rotating ads or notices.
MAX_RECURRING_SHARE = 0.8

# A container with the headline and this many more characters per page holds the article, not just its summary.
ARTICLE_CHARS = 300

_INLINE_PROSE_TAGS = PROSE_TAGS - {"tr"}
_HOST_HASH_EXPR = r"xxhash64(lower(regexp_extract(url, '^(?:(?:[^:/?#]+:)?//)?(?:[^/?#@]*@)?([^/?#:]*)', 1))) AS host"
_LAYOUT_KEYS = ["host", "layout"]
_SLOT_KEYS = ["host", "slot"]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``(page_id, url, text)`` for each ``(page_id, url, html)`` input row.

    The text consists of the article's blocks in document order, including the headline, with character references
    decoded and whitespace between and within blocks collapsed to one space. The whole page is parsed, even if it
    is very long or malformed.

    Null or empty HTML, or a page without an article, yields empty text. Pages without a URL are grouped as one
    host, and a host's only page is evaluated on its own structure. Ties between equally common shapes are broken
    by hash. Each input row yields one output row, even if it is a duplicate or has no id. Empty input yields empty
    output. Other columns are ignored.
    """
    parsed = _parse_pages(pages)
    with_wrappers = lookup(
        parsed, _induce_wrappers(parsed), _LAYOUT_KEYS, row_id=["entry"]
    )
    is_content = "array_contains(content, block.node) AND NOT array_contains(constants, xxhash64(block.text))"
    return with_wrappers.selectExpr(
        "page_id",
        "url",
        f"array_join(filter(blocks, block -> {is_content}).text, ' ') AS text",
    )


@step
def _parse_pages(pages: DataFrame) -> DataFrame:
    def parse_batch(batch: pa.RecordBatch) -> Columns:
        return [
            list(column)
            for column in zip(
                *(parse_page(html or "") for html in batch["html"].to_pylist())
            )
        ]

    html_df = pages.selectExpr(
        "page_id", "url", _HOST_HASH_EXPR, "string(html) AS html"
    )
    output_schema = "shape string, blocks array<struct<node: int, text: string, link_chars: int>>, checksum long"
    parsed = map_slices(
        html_df, parse_batch, output_schema, keep=["page_id", "url", "host"], by="html"
    )
    return parsed.withColumns(
        {"layout": xxhash64("shape"), "entry": monotonically_increasing_id()}
    )


@step
def _induce_wrappers(parsed: DataFrame) -> DataFrame:
    """For each host and layout, return the ``content`` nodes and the text hashes (``constants``) to skip in them."""
    layouts = _align_layouts(parsed)
    nodes = layouts.selectExpr(
        *_LAYOUT_KEYS, "pages", "posexplode(slots) AS (node, slot)"
    )
    profiled_nodes = lookup(
        nodes, _profile_slots(parsed, layouts, nodes), _SLOT_KEYS, "inner", ["layout"]
    )
    profile_expr = "struct(node, slot_pages, varying_chars, link_chars, recurring_chars, constant_chars, constants)"
    profiles = profiled_nodes.groupBy(*_LAYOUT_KEYS).agg(
        expr(f"collect_list({profile_expr}) AS nodes")
    )
    profiled_layouts = layouts.join(profiles, _LAYOUT_KEYS, "left")

    def build_wrappers(batch: pa.RecordBatch) -> Columns:
        shapes = map(json.loads, batch["shape"].to_pylist())
        return [
            list(column)
            for column in zip(*map(_build_wrapper, shapes, batch["nodes"].to_pylist()))
        ]

    return map_slices(
        profiled_layouts,
        build_wrappers,
        "content array<int>, constants array<long>",
        keep=_LAYOUT_KEYS,
        by="shape",
    )


def _align_layouts(parsed: DataFrame) -> DataFrame:
    """Return each host's distinct shapes with their page counts (``pages``) and the ``slots`` their nodes align to."""
    layouts = stage(
        parsed.groupBy(*_LAYOUT_KEYS, "shape").agg(expr("count(*) AS pages"))
    )
    templates = top_n_per_key(layouts, ["host"], [desc("pages"), "layout"]).selectExpr(
        "host", "shape AS template"
    )

    def align_batch(batch: pa.RecordBatch) -> Columns:
        trees = (
            map(json.loads, batch[name].to_pylist()) for name in ("shape", "template")
        )
        return [list(map(slots_of, *trees))]

    with_templates = lookup(layouts, templates, ["host"], row_id=["layout"])
    return stage(
        map_slices(
            with_templates,
            align_batch,
            "slots array<long>",
            keep=layouts.columns,
            by="shape",
        )
    )


def _profile_slots(
    parsed: DataFrame, layouts: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Count each slot's varying, link, recurring and constant characters across all pages of its host."""
    block_stats = "struct(b.node, xxhash64(b.text) AS text, length(b.text) AS chars, b.link_chars)"
    distinct_blocks = f"array_distinct(transform(blocks, b -> {block_stats})) AS blocks"
    pages = parsed.selectExpr(*_LAYOUT_KEYS, "entry", "checksum", distinct_blocks)
    with_slots = lookup(
        pages, layouts.select(*_LAYOUT_KEYS, "slots"), _LAYOUT_KEYS, "inner", ["entry"]
    )
    blocks = with_slots.selectExpr(
        "host", "slots", "checksum", "inline_outer(blocks)"
    ).filter("node IS NOT NULL")
    text_stats = blocks.groupBy("host", expr("slots[node] AS slot"), "text").agg(
        expr("if(min(checksum) < max(checksum), count(*), 0) AS sharing_pages"),
        expr("sum(chars) AS chars"),
        expr("sum(link_chars) AS link_chars"),
    )
    page_counts = nodes.groupBy(*_SLOT_KEYS).agg(expr("sum(pages) AS slot_pages"))
    text_stats = stage(
        text_stats.withColumn("text", expr("if(sharing_pages > 0, text, NULL)"))
    )
    is_constant = f"sharing_pages >= {CONSTANT_SHARE} * slot_pages"
    # Constants appear on nearly every page, so the collected list is roughly bounded by one page's block count.
    profiles = (
        lookup(text_stats, page_counts, _SLOT_KEYS, row_id=["text", "chars"])
        .groupBy(*_SLOT_KEYS, "slot_pages")
        .agg(
            expr(f"sum(if({is_constant}, 0, chars)) AS varying_chars"),
            expr(f"sum(if({is_constant}, 0, link_chars)) AS link_chars"),
            expr(
                f"sum(if({is_constant} OR sharing_pages = 0, 0, chars)) AS recurring_chars"
            ),
            expr(f"sum(if({is_constant}, chars, 0)) AS constant_chars"),
            expr(f"collect_list(if({is_constant}, text, NULL)) AS constants"),
        )
    )
    return stage(profiles)


@dataclass(eq=False)
class _Node:
    """A non-boilerplate DOM node. ``weight`` counts the varying, non-link characters per page in its subtree."""

    number: int
    label: str
    profile: dict | None
    children: list["_Node"]
    weight: float

    @property
    def tag(self) -> str:
        return self.label.split()[0]

    def subtree(self) -> Iterator["_Node"]:
        yield self
        for child in self.children:
            yield from child.subtree()

    def headline_weight(self) -> float:
        return sum(node.weight for node in self.subtree() if node.tag == "h1")


def _build_weighted_tree(
    shape: Shape, node_ids: Iterator[int], profiles: dict[int, dict]
) -> _Node | None:
    label, node_id = shape[0], next(node_ids)
    children = [
        node
        for child in shape[1]
        if (node := _build_weighted_tree(child, node_ids, profiles))
    ]
    if label.startswith(FURNITURE):
        return None
    profile = profiles.get(node_id)
    own_weight = (
        (profile["varying_chars"] - profile["link_chars"]) / profile["slot_pages"]
        if profile
        else 0
    )
    return _Node(
        node_id,
        label,
        profile,
        children,
        own_weight + sum(child.weight for child in children),
    )


def _find_article_node(root: _Node) -> _Node:
    """Find the node that holds the article.

    Prefer an ``<article>`` or ``<main>`` element with enough text, then the headline's container, then the
    container with most of the text.
    """
    for tag in ("article", "main"):
        if candidates := [
            node
            for node in root.subtree()
            if node.tag == tag and _is_substantial(node.weight, root)
        ]:
            root = max(
                candidates, key=lambda node: (node.headline_weight() > 0, node.weight)
            )
            break
    while root.tag != "article" and (
        child := _find_headline_container(root) or _find_dominant_container(root)
    ):
        root = child
    return (
        root
        if root.tag == "article"
        else replace(root, children=_trim_to_article_span(root))
    )


def _trim_to_article_span(parent: _Node) -> list[_Node]:
    """Return the children, dropping small containers before the headline or after the one with most of the text."""
    headline_indices = [
        index for index, node in enumerate(parent.children) if node.headline_weight()
    ]
    if len(headline_indices) != 1:
        return parent.children
    body = max(
        parent.children[headline_indices[0] :],
        key=lambda node: node.weight - node.headline_weight(),
    )
    is_whole_body = _is_container(body) and 3 * body.weight > 2 * (
        parent.weight - parent.headline_weight()
    )
    end_index = (
        parent.children.index(body)
        if is_whole_body and not body.headline_weight()
        else len(parent.children)
    )
    return [
        node
        for index, node in enumerate(parent.children)
        if headline_indices[0] <= index <= end_index
        or node.tag in _INLINE_PROSE_TAGS
        or node.label == body.label
        and index > end_index
        or 3 * node.weight >= parent.weight
    ]


def _is_container(node: _Node) -> bool:
    return bool(node.children) and node.tag not in _INLINE_PROSE_TAGS


def _is_substantial(weight: float, ancestor: _Node) -> bool:
    return weight >= min(ARTICLE_CHARS, ancestor.weight / 3)


def _find_headline_container(parent: _Node) -> _Node | None:
    """Return the child with both the headline and a body, even if a sibling comment section is longer."""
    candidates = [node for node in parent.children if node.headline_weight()]
    if len(candidates) == 1 and _is_substantial(
        candidates[0].weight - candidates[0].headline_weight(), parent
    ):
        return candidates[0]
    return None


def _find_dominant_container(parent: _Node) -> _Node | None:
    """Return the child with over two thirds of the varying text, unless a sibling is prose or has a headline."""
    *siblings, heaviest = sorted(parent.children, key=lambda node: node.weight) or [
        parent
    ]
    has_content_sibling = any(
        node.weight and node.tag in _INLINE_PROSE_TAGS or node.headline_weight()
        for node in siblings
    )
    return (
        heaviest
        if _is_container(heaviest)
        and not has_content_sibling
        and 3 * heaviest.weight > 2 * parent.weight
        else None
    )


def _has_content(node: _Node, article: _Node) -> bool:
    profile = node.profile
    if node.tag == "h1":
        # Revisions of an article share a headline, so a constant headline is not necessarily part of the template.
        return profile["varying_chars"] > 0 or article.number > 0
    is_navigation = (
        profile["link_chars"] > MAX_LINK_SHARE * profile["varying_chars"]
        and node.tag != "p"
    )
    is_small_container = (
        node.tag in ("div", "section") and 2 * node.weight < article.weight
    )
    is_recurring = (
        profile["recurring_chars"] > MAX_RECURRING_SHARE * profile["varying_chars"]
    )
    is_boilerplate = (
        is_recurring
        and is_small_container
        and profile["slot_pages"] >= MIN_PAGES_AMONG_VARYING
    )
    return profile["varying_chars"] > 0 and not is_navigation and not is_boilerplate


def _build_wrapper(
    shape: Shape, profiles: list[dict] | None
) -> tuple[list[int], list[int]]:
    article = _find_article_node(
        _build_weighted_tree(
            shape, count(), {profile["node"]: profile for profile in profiles or ()}
        )
    )
    content_slots = [
        node.profile
        for node in article.subtree()
        if node.profile and _has_content(node, article)
    ]
    # If a slot is mostly constant text, the pages are revisions of one article, so that text is kept.
    constant_hashes = [
        text_hash
        for slot in content_slots
        if slot["constant_chars"] < slot["varying_chars"]
        and slot["slot_pages"] >= MIN_PAGES_AMONG_VARYING
        for text_hash in slot["constants"]
    ]
    return [slot["node"] for slot in content_slots], constant_hashes
