"""Group documents by the Jaccard similarity of their word shingles, using an exact T-occurrence search.

A set of n shingles can only be similar to one that shares at least T = ceil(similarity * n) of them.

1. Deduplicate documents with identical shingle sets into a single node.
2. Apply a prefix filter, which prunes most nodes because too many of their prefix shingles are unique.
3. Compute posting list lengths for the remaining nodes. Each node drops its T - 1 longest lists, so boilerplate
   generates no candidates. Two similar nodes are guaranteed to share one of the remaining short lists.
4. Partition co-occurring nodes into blocks of bounded size, and run DivideSkip on each block's lists.
5. Where a short list still spans multiple groups, run a cross-block search for its nodes.

No link that could merge two groups is missed, but links within a group are never enumerated.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    monotonically_increasing_id,
    struct,
    to_json,
)

from tallyhouse.llm.documents import KEY, wrap_rows_with_key, unwrap_rows
from tallyhouse.llm.kernels.arrays import (
    lengths_to_bounds,
    chained,
    from_lists,
    concat_ranges,
    row_counts,
    row_sums,
    run_bounds,
    mix64,
    sliding_reduce,
    to_lists,
)
from tallyhouse.llm.kernels.divide_skip import ceil_fraction, find_spanning_links
from tallyhouse.llm.kernels.text import Words
from tallyhouse.llm.tasks import Columns, map_groups, map_slices, step
from tallyhouse.operators.dedup import top_n_per_key
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.lookup import HotKeySalter, lookup
from tallyhouse.sources.scratch import stage

# Target number of shingles per block. A task adds about as many again for query nodes from other blocks.
BLOCK_SHINGLES = 65_536

_DIGEST = ["digest", "check"]

# Length filter: whether a node's set size allows a match with any of the nodes aggregated from one of its lists.
_SIZES_FIT = "smallest <= reach AND size <= widest_reach"


def similar_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` per row: its set size and the minimum id in its component.

    A document's set is the distinct runs of ``shingle_words`` words in its whole text, with A-Z lower-cased; a
    shorter text is one shingle. Sets are linked if their Jaccard similarity is at least ``similarity``, and groups
    are the resulting connected components.

    A null text or one without words has an empty set and no links. Each input row produces one output row, even if
    it is a duplicate, and rows that share an id are compared by their own texts. A null id is a group's minimum
    only if the group has no other id. Empty input produces empty output. Other columns are ignored.
    """
    members = _members(
        wrap_rows_with_key(docs),
        Shingler(shingle_words, Fraction(str(similarity))),
        block_shingles,
    )
    return members.selectExpr(
        "doc_id", "size AS n_shingles", "first.doc_id AS component_id"
    )


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep one unchanged row per :func:`similar_groups` group, choosing the lowest id, then the lowest text hash."""
    rows = wrap_rows_with_key(docs)
    members = _members(
        rows, Shingler(shingle_words, Fraction(str(similarity))), BLOCK_SHINGLES
    )
    return rows.join(
        members.filter("struct(id, variant, doc_id) > first"), KEY, "left_anti"
    ).transform(_deduplicate_by_key)


def _deduplicate_by_key(rows: DataFrame) -> DataFrame:
    return unwrap_rows(top_n_per_key(rows, KEY, [to_json("row")]))


@dataclass(frozen=True)
class Shingler:
    """Converts texts to sorted sets of shingle hashes."""

    words: int
    similarity: Fraction

    def __post_init__(self):
        if (
            self.words < 1
            or not 0 < self.similarity <= 1
            or self.similarity.denominator > 10**6
        ):
            raise ValueError(
                "Shingles need a word, and the similarity must lie in (0, 1] with up to six decimals."
            )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle sets and their bounds. Shingles with more bytes sort first, as long words are rare."""
        words = Words(texts, fold_case=True)
        padding = self.words - 1
        # Zero-pad each text so that a short one still produces one full-width shingle.
        padded_bounds = lengths_to_bounds(words.counts + padding)
        hashes = np.zeros(padded_bounds[-1], np.uint64)
        lengths = np.zeros(padded_bounds[-1], np.int64)
        positions = concat_ranges(padded_bounds[:-1], words.counts)
        hashes[positions], lengths[positions] = words.hashes, words.ends - words.starts

        counts = np.maximum(words.counts - padding, np.minimum(words.counts, 1))
        starts = concat_ranges(padded_bounds[:-1], counts)
        bounds = lengths_to_bounds(counts)
        offsets = lengths_to_bounds(lengths)
        widths = np.minimum(offsets[starts + self.words] - offsets[starts], 127)
        shingles = -widths << 56 | (
            sliding_reduce(hashes, self.words, chained)[starts] >> 8
        ).view(np.int64)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[bounds] = True
        return shingles[is_first[:-1]], lengths_to_bounds(
            row_counts(is_first[:-1], bounds)
        )

    def sketches(self, batch: pa.RecordBatch) -> Columns:
        """Return each set's size, 128-bit digest, prefix, and the number of prefix shingles allowed to be unique.

        If two sets share T shingles, the k-th of those is among the first n - T + k of each. Prefixes get a margin
        k that grows with n, so two similar sets share at least the margin of the smaller one.
        """
        shingles, bounds = self.sets(batch["text"])
        sizes = np.diff(bounds)
        min_overlaps = ceil_fraction(self.similarity, sizes)
        margin, min_margin = (
            np.maximum(ceil_fraction((1 - self.similarity) / 3, n), 1)
            for n in (sizes, min_overlaps)
        )
        lengths = np.minimum(sizes - min_overlaps + margin, sizes)
        prefixes = to_lists(
            shingles[concat_ranges(bounds[:-1], lengths)], lengths_to_bounds(lengths)
        )
        mixed = mix64(shingles)
        return (
            sizes,
            row_sums(mixed, bounds),
            row_sums(mix64(mixed), bounds),
            prefixes,
            lengths - min_margin,
        )


@step
def _members(rows: DataFrame, shingler: Shingler, block_shingles: int) -> DataFrame:
    """Return each row's key, ``doc_id`` and ``size``, plus the key and id of the ``first`` document in its group."""
    texts = rows.selectExpr(*KEY, "bigint(row.doc_id) AS doc_id", "text")
    sketch_schema = "size long, digest long, check long, prefix array<long>, spare long"
    sketches = stage(
        map_slices(texts, shingler.sketches, sketch_schema, keep=[*KEY, "doc_id"])
    )
    nodes = _build_nodes(sketches)
    groups = _find_node_groups(
        _build_shingle_sets(texts, nodes.filter("is_suspect"), shingler),
        shingler.similarity,
        block_shingles,
    )

    grouped = nodes.join(groups, "node", "left").withColumn(
        "group", coalesce("group", "node")
    )
    doc_key = struct(*KEY, "doc_id")
    first_by_group = grouped.groupBy("group").agg(F.min(doc_key).alias("first"))
    first_by_digest = stage(
        lookup(grouped, first_by_group, ["group"], row_id=["node"]).select(
            *_DIGEST, "first"
        )
    )
    members = lookup(sketches.drop("prefix"), first_by_digest, _DIGEST, row_id=KEY)
    return members.select(
        *KEY, "doc_id", "size", coalesce("first", doc_key).alias("first")
    )


@step
def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Assign a node id to the first document of each distinct set, and flag nodes that pass the prefix filter."""
    representatives = top_n_per_key(sketches.filter("size > 0"), _DIGEST, KEY)
    nodes = stage(representatives.withColumn("node", monotonically_increasing_id()))
    posting_lists = nodes.selectExpr("node", "explode(prefix) AS shingle").groupBy(
        "shingle"
    )
    singletons = posting_lists.agg(
        expr("min(node) AS node"), expr("count(*) AS length")
    ).filter("length = 1")
    nodes_with_counts = nodes.drop("prefix").join(
        singletons.groupBy("node").count(), "node", "left"
    )
    return nodes_with_counts.selectExpr(
        "node", *KEY, "doc_id", *_DIGEST, "coalesce(count, 0) <= spare AS is_suspect"
    )


@step
def _build_shingle_sets(
    texts: DataFrame, nodes: DataFrame, shingler: Shingler
) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        shingles, bounds = shingler.sets(batch["text"])
        return np.diff(bounds), to_lists(shingles, bounds)

    node_texts = texts.join(nodes.select(*KEY, "node"), KEY).select("node", "text")
    return map_slices(
        node_texts, shingle_batch, "size long, shingles array<long>", keep=["node"]
    ).dropDuplicates(["node"])


@step
def _find_node_groups(
    sets: DataFrame, similarity: Fraction, block_shingles: int
) -> DataFrame:
    """Return ``(node, group)`` for at least every linked node. A group's id is the id of one of its nodes."""
    postings = _short_posting_lists(sets, similarity)
    homes = stage(_assign_blocks(postings, block_shingles))
    unpivot_expr = (
        "stack(3, centre, block, node, block, node, second_block) AS (node, tile)"
    )
    tile_assignments = homes.selectExpr("centre", unpivot_expr).distinct()
    tiles = tile_assignments.selectExpr(
        "node", "node AS group", "tile", "node != centre AS is_late"
    )
    homes = homes.selectExpr("node", "block", "node AS group")
    homes = stage(
        _merge_groups(homes, _search_tiles(tiles, sets, similarity, among_all=True))
    )
    queries = stage(_visits(postings, homes))
    if not queries.isEmpty():
        homes = _merge_groups(
            homes,
            _search_tiles(
                _build_tiles(queries, homes, block_shingles),
                sets,
                similarity,
                among_all=False,
            ),
        )
    return homes.select("node", "group")


@step
def _short_posting_lists(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return each node's postings with ``count`` and ``rank``, excluding singleton lists and its T - 1 longest lists.

    A match that shares no shorter list shares at most ``rank`` shingles, so its set size is at most ``reach``.
    """
    postings = sets.selectExpr("node", "size", "explode(shingles) AS shingle")
    list_lengths = stage(postings.groupBy("shingle").count().filter("count > 1"))
    rank_expr = (
        "row_number() OVER (PARTITION BY node ORDER BY count DESC, shingle) AS rank"
    )
    ranked = lookup(postings, list_lengths, ["shingle"], "inner", ["node"]).selectExpr(
        "*", rank_expr
    )
    max_union_size = f"rank * {similarity.denominator}L DIV {similarity.numerator}"
    return ranked.filter(f"{max_union_size} >= size").selectExpr(
        "*", f"{max_union_size} + rank - size AS reach"
    )


def _assign_blocks(postings: DataFrame, block_shingles: int) -> DataFrame:
    """Cluster nodes by the minimum node id on their short lists, and hash-partition large clusters into blocks.

    To connect those blocks in one pass, each node also gets a ``second_block``, and the cluster's ``centre`` is
    replicated to every block. The centre is the node with the most common shingles: the original among edited copies.
    """
    list_stats = postings.groupBy("shingle").agg(
        expr("min(node) AS head"), expr("count(*) AS length"), *_size_limits()
    )
    candidates = lookup(
        postings, list_stats.filter("length > 1"), ["shingle"], "inner", ["node"]
    ).filter(_SIZES_FIT)
    rarity = expr("struct(size - max(rank), -min(count)) AS oddity")
    nodes = stage(
        candidates.groupBy("node", "size").agg(expr("min(head) AS hub"), rarity)
    )
    clusters = nodes.groupBy("hub").agg(
        _parts(block_shingles), expr("min_by(node, oddity) AS centre")
    )
    clustered = lookup(nodes, clusters, ["hub"], row_id=["node"])
    block_expr = "xxhash64(hub, pmod(xxhash64(node, {}), parts))"
    return clustered.selectExpr(
        "node",
        "centre",
        f"{block_expr.format(1)} AS block",
        f"{block_expr.format(2)} AS second_block",
    )


def _parts(block_shingles: int) -> Column:
    """Build the ``parts`` aggregate: the number of partitions needed for a group of nodes."""
    return expr(
        f"least(ceil(sum(size) / {block_shingles}), ceil(count(*) / 2)) AS parts"
    )


def _size_limits() -> list[Column]:
    return [expr("min(size) AS smallest"), expr("max(reach) AS widest_reach")]


def _visits(postings: DataFrame, homes: DataFrame) -> DataFrame:
    """Return cross-block queries ``(node, size, group, block)`` that could still link a node to another group.

    On each posting list, nodes in the largest group issue no queries. The others query that group's blocks, and any
    higher-numbered blocks that contain another group. A list whose nodes are all in one group thus causes no work.
    """
    block_postings = stage(
        postings.select("shingle", "node", "size", "reach").join(homes, "node")
    )
    salter = HotKeySalter(block_postings, ["shingle"])
    group_counts = block_postings.groupBy("shingle", "group").count().groupBy("shingle")
    list_stats = group_counts.agg(
        expr("max(struct(count, group)).group AS largest"), expr("count(*) AS groups")
    )
    unresolved = stage(
        lookup(
            block_postings,
            list_stats.filter("groups > 1"),
            ["shingle"],
            "inner",
            ["node"],
            salter,
        )
    )
    target_blocks = unresolved.groupBy("shingle", expr("block AS host")).agg(
        expr("bool_or(group = largest) AS has_largest"),
        expr("if(min(group) = max(group), min(group), NULL) AS only_group"),
        *_size_limits(),
    )
    candidates = lookup(
        unresolved.filter("group != largest"),
        target_blocks,
        ["shingle"],
        "inner",
        ["node"],
        salter,
    )
    queries = candidates.filter(
        "host != block AND (has_largest OR host > block AND NOT only_group <=> group)"
    )
    return (
        queries.filter(_SIZES_FIT)
        .selectExpr("node", "size", "group", "host AS block")
        .distinct()
    )


def _build_tiles(
    queries: DataFrame, homes: DataFrame, block_shingles: int
) -> DataFrame:
    """Partition each block's queries into bounded tiles, replicating the block's own nodes to every tile."""
    partition_counts = queries.groupBy("block").agg(_parts(block_shingles))
    queries_with_counts = lookup(queries, partition_counts, ["block"], row_id=["node"])
    query_nodes = queries_with_counts.withColumn(
        "part", expr("pmod(xxhash64(node), parts)")
    )
    target_nodes = homes.join(partition_counts, "block").withColumn(
        "part", expr("explode(sequence(0L, parts - 1))")
    )
    columns = "node", "group", "xxhash64(block, part) AS tile"
    return query_nodes.selectExpr(*columns, "true AS is_late").union(
        target_nodes.selectExpr(*columns, "false AS is_late")
    )


def _search_tiles(
    tiles: DataFrame, sets: DataFrame, similarity: Fraction, among_all: bool
) -> DataFrame:
    """Find ``(source, target)`` links between groups.

    Each query node (``is_late``) is matched against its tile's non-query nodes, or all of its nodes if ``among_all``.
    """

    def search_batch(batch: pa.RecordBatch) -> Columns:
        links = []
        for start, end in pairwise(run_bounds(batch["tile"].to_numpy())):
            tile = batch.slice(start, end - start)
            groups, queries = tile["group"].to_numpy(), range(
                tile["is_late"].false_count, len(tile)
            )
            n_targets = len(tile) if among_all else queries.start
            pairs = find_spanning_links(
                *from_lists(tile["shingles"]), groups, queries, n_targets, similarity
            )
            links += [(groups[query], groups[match]) for query, match in pairs]
        return np.array(links, np.int64).reshape(-1, 2).T

    return map_groups(
        tiles.join(sets, "node"),
        "tile",
        ["is_late"],
        search_batch,
        "source long, target long",
    )


def _merge_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    components = stage(connected_components(links.distinct())).withColumnRenamed(
        "node", "group"
    )
    joined = lookup(nodes, components, ["group"], row_id=["node"])
    return joined.withColumn("group", coalesce("component", "group")).drop("component")
