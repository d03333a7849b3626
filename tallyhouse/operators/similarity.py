"""Find all pairs of texts within an edit distance of two without a full cross join.

Texts in a small block are compared pairwise. Every other text gets a set of signatures such that
two texts within two edits always share one. Joining on signature produces candidate pairs, and
the exact Levenshtein distance is then computed on the full texts.

A short text's signatures are what remains after deleting up to two characters. Their number grows
quadratically with length, so a long text uses another scheme: characters are hashed into ten
classes, two edits affect at most four of them, and a signature is what remains after deleting every
character in four classes.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import levenshtein, xxhash64

from tallyhouse.operators.frames import union_all
from tallyhouse.operators.lookup import broadcast_if_small, salted_join
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import stage

MAX_EDITS = 2
MAX_SHORT_TEXT_LENGTH = 40
CHARACTER_CLASSES = 10

# Comparing a text with this many others is cheaper than staging and shuffling its hundred or more signatures.
MAX_SMALL_BLOCK_SIZE = 1000


def _deletion_signatures(texts: DataFrame) -> DataFrame:
    """Generate signatures by deleting up to two characters. Deleting position ``length + 1`` is a no-op."""

    def delete_char(text: str, position: str) -> str:
        return (
            f"concat(substr({text}, 1, {position} - 1), substr({text}, {position} + 1))"
        )

    first_deletions = (
        f"transform(sequence(1, length(text) + 1), i -> {delete_char('text', 'i')})"
    )
    second_deletions = f"transform(sequence(kept + 1, length(once) + 1), j -> xxhash64({delete_char('once', 'j')}))"
    signatures = f"array_distinct(flatten(transform({first_deletions}, (once, kept) -> {second_deletions})))"
    return texts.selectExpr("*", f"explode({signatures}) AS signature")


def _class_signatures(texts: DataFrame) -> DataFrame:
    """Generate signatures by deleting character classes. Each mask has one bit set per deleted class."""
    masks = (
        sum(1 << c for c in classes)
        for classes in combinations(range(CHARACTER_CLASSES), 2 * MAX_EDITS)
    )
    alphabets = texts.selectExpr(
        "*", "array_distinct(regexp_extract_all(text, '(?s).', 0)) AS alphabet"
    )
    masked = alphabets.selectExpr(
        "*", f"explode(array({', '.join(map(str, masks))})) AS mask"
    )
    deleted_chars = f"array_join(filter(alphabet, c -> bit_get(mask, pmod(hash(c), {CHARACTER_CLASSES})) = 1), '')"
    return masked.selectExpr(
        *texts.columns,
        f"xxhash64(mask, translate(text, {deleted_chars}, '')) AS signature",
    )


def _generate_signatures(texts: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    """Generate and stage signatures. Pairs with a short text match on deletion signatures, others on class signatures.

    Each text explodes into a hundred rows or more, so even a small input is repartitioned across all tasks first.
    The partition key is a hash because Spark would skip a repartition on the columns it just grouped by.
    A text's signatures are already distinct when generated, so no task has to buffer them for deduplication.
    """
    num_partitions = shuffle_partitions(texts.sparkSession)
    repartitioned = texts.select(*block_keys, "text").repartition(
        num_partitions, xxhash64(*block_keys, "text")
    )
    short_sigs = _deletion_signatures(
        repartitioned.filter(f"length(text) <= {MAX_SHORT_TEXT_LENGTH + MAX_EDITS}")
    )
    long_sigs = _class_signatures(
        repartitioned.filter(f"length(text) > {MAX_SHORT_TEXT_LENGTH}")
    )
    return stage(short_sigs.union(long_sigs))


def find_similar_texts(
    left: DataFrame, right: DataFrame, block_keys: Sequence[str] = ()
) -> DataFrame:
    """Return every ``(left_text, right_text, edit_distance)`` within two edits and with matching ``block_keys``.

    Both sides must be deduplicated on the blocking keys and ``text``, so that duplicate texts are
    compared only once. An edit inserts, deletes or replaces one code point.
    """
    candidates = (
        _candidates_by_block(left, right, list(block_keys))
        if block_keys
        else _candidates_by_signature(left, right, block_keys)
    )
    scored = candidates.withColumn(
        "edit_distance", levenshtein("left_text", "right_text", MAX_EDITS)
    )
    return scored.filter("edit_distance >= 0")


def _candidates_by_block(
    left: DataFrame, right: DataFrame, block_keys: list[str]
) -> DataFrame:
    """Return all similar-length pairs in blocks that are small on both sides, and signature matches in the rest."""
    sides = [
        side.select(*block_keys, "text")
        for side in ([left] if right is left else [left, right])
    ]
    block_sizes = union_all(side.groupBy(block_keys).count() for side in sides)
    large_blocks = broadcast_if_small(
        stage(block_sizes.filter(f"count > {MAX_SMALL_BLOCK_SIZE}").select(block_keys))
    )
    small_block_dfs = [
        side.join(large_blocks, block_keys, "left_anti") for side in sides
    ]
    pairs = (
        small_block_dfs[0]
        .withColumnRenamed("text", "left_text")
        .join(small_block_dfs[-1].withColumnRenamed("text", "right_text"), block_keys)
    )
    pairs = pairs.filter(f"abs(length(left_text) - length(right_text)) <= {MAX_EDITS}")
    if large_blocks.isEmpty():
        return pairs
    large_block_dfs = [
        side.join(large_blocks, block_keys, "left_semi") for side in sides
    ]
    return pairs.unionByName(
        _candidates_by_signature(large_block_dfs[0], large_block_dfs[-1], block_keys)
    )


def _candidates_by_signature(
    left: DataFrame, right: DataFrame, block_keys: Sequence[str]
) -> DataFrame:
    left_sigs = _generate_signatures(left, block_keys)
    right_sigs = left_sigs if right is left else _generate_signatures(right, block_keys)
    # Staged signatures are far smaller on disk than in memory, so force a sort-merge join to prevent a broadcast.
    sides = left_sigs.withColumnRenamed(
        "text", "left_text"
    ), right_sigs.withColumnRenamed("text", "right_text").hint("merge")
    matches = salted_join(
        *sides, [*block_keys, "signature"], ["left_text"], ["right_text"]
    )
    return matches.select(*block_keys, "left_text", "right_text").distinct()
